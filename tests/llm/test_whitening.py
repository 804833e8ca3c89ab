"""Whitened embeddings against a plain numpy version."""

import numpy as np

from tickwise.llm.whitening import whiten


def plain(vectors, components, weigh_copies):
    x = np.array([[int(np.floor(256 * c)) for c in v] for v in vectors])
    distinct, weight = np.unique(x, axis=0, return_counts=True)
    weight = weight if weigh_copies else np.ones(len(distinct), int)
    n, sums = int(weight.sum()), weight @ distinct
    centred = distinct - sums / n
    values, axes = np.linalg.eigh((centred * weight[:, None]).T @ centred / n)
    best = np.argsort(-values)[:components]
    deviation = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    return n, deviation, (x - sums / n) @ axes[:, best] / np.sqrt(values[best]), values[best] / values.sum()


def test_whitening(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    vectors += [vectors[0]] * 150
    rows = [(i, v, "x", 1.0) for i, v in enumerate(vectors)]
    unusable = [None, [], [None] * 6, [float("nan")] * 6, [1.0] * 5 + [float("inf")], [1e300] * 6, [1.0, 2.0]]
    rows += [(1000 + i, v, "odd", 0.0) for i, v in enumerate(unusable)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, weight string, whitened double").repartition(5)
    for weigh_copies in (False, True):
        found = sorted(whiten(table, 4, weigh_copies).collect())
        n, deviation, whitened, shares = plain(vectors, 4, weigh_copies)
        assert [r["vec_id"] for r in found] == list(range(450))
        assert {r["n"] for r in found} == {n} == {450 if weigh_copies else 300}
        assert [r["deviation"] for r in found] == deviation
        got = np.array([r["whitened"] for r in found])
        assert np.allclose(got * np.sign(got[0]), whitened * np.sign(whitened[0]), atol=1e-9)
        assert np.allclose(found[0]["explained"], shares) and found[0]["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    equal = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in equal] == [(1, 0, [])] * 3
    # Three vectors spread along two components at most.
    three = spark.createDataFrame([(i, [float(i == j) for j in range(5)]) for i in range(3)], schema)
    assert {len(r["whitened"]) for r in whiten(three).collect()} == {2}
    assert whiten(three.where("false")).count() == 0


def test_deviations_are_exact_or_null(spark):
    table = spark.createDataFrame([(1, [8e6, 0.0]), (2, [-8e6, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    far = 256 * 8_000_000
    expected = {1: (3 * far) ** 2 + 256**2, 2: (3 * far) ** 2 + 256**2, 3: (2 * 256) ** 2}
    assert {r["vec_id"]: r["deviation"] for r in whiten(table).collect()} == {i: d if d < 2**63 else None for i, d in expected.items()}
