"""Chat formatting and nearest neighbours against plain versions."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from tickwise.llm import chat, nearest


def test_conversations_read_back(spark, monkeypatch):
    # All turns are made up; some hold the template's own control strings.
    rng = random.Random(1)
    texts = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<\\", "<", "\\|<|", "<\\n", "é\U0001f600\n", "a" * 5000, "<<|", "<|<|<\\\\|"]
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(texts)) for c in (*range(20), None) for t in range(rng.randrange(1, 9))]
    rows += [(99, t, "assistant", "x" * 100) for t in range(400)] + [(5, None, None, "no turn"), (6, 0, "a\nb<|", "odd role"), (7, 3, "user", "same"), (7, 3, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    monkeypatch.setattr(chat, "BLOCK_BYTES", 1000)
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    by_conversation = defaultdict(list)
    for c, t, role, text in rows:
        by_conversation[c].append((-1 if t is None else t, role or "", text or ""))
    assert found.keys() == by_conversation.keys()
    for c, conversation in by_conversation.items():
        conversation.sort()
        loss = "".join(text for _, role, text in conversation if role == "assistant")
        assert found[c]["n_turns"] == len(conversation)
        assert found[c]["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for _, r, t in conversation).encode()).hexdigest()
        assert (found[c]["loss_chars"], found[c]["loss_sha256"]) == (len(loss), sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(chat.format_conversations(turns.where("false"))).count() == 0


def test_formatted_text(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 1, "assistant", "a <|b|>"), (1, 0, "user", "é")], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).collect()
    assert "".join(r["formatted"] for r in sorted(row, key=lambda r: r["turn"])) == "<|im_start|>user\né<|im_end|>\n<|im_start|>assistant\na <\\|b|><|im_end|>\n"


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BUCKET_VECTORS", 100)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 32))
    vectors[100:140] = vectors[100]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) / rng.uniform(0.5, 1, (1500, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 32), (2040, [float("nan")] * 32), (2060, [None] * 32), (2080, [1.0, 2.0]), (None, rows[0][1]), (2100, [float("inf")] * 32), rows[20], (2120, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, table["vec_id"] % 20 == 0).collect():
        found[r["query_id"]].append(r)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, near in found.items():
        near.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in near] == list(range(1, 21))
        score = vectors @ vectors[q]
        score[q] = -9
        assert np.allclose([r["score"] for r in near], [score[r["vec_id"]] for r in near], atol=1e-12)
        keys = [(-r["score"], r["vec_id"]) for r in near]
        assert keys == sorted(keys)
        hits += len({r["vec_id"] for r in near} & set(np.lexsort((np.arange(1500), -score.round(12)))[:20]))
    assert hits >= 0.9 * 20 * len(found)
    assert [r["vec_id"] for r in found[100]] == list(range(101, 121))
    assert nearest.nearest_neighbours(table.where("false"), table["vec_id"] == 0).count() == 0


def test_every_query_gets_all_neighbours_that_are_due(spark):
    # Sixteen vectors at right angles: each has the other fifteen as neighbours, all with score 0.
    table = spark.createDataFrame([(i, [float(i == j) for j in range(16)]) for i in range(16)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table["vec_id"] >= 0).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(i, j) for i in range(16) for j in range(16) if i != j}


def test_one_long_vector_does_not_hide_the_others(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BUCKET_VECTORS", 30)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 10
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest.nearest_neighbours(table, table["vec_id"] % 20 == 0).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert all(len(found[q]) == 20 for q in range(0, 1500, 20))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -99)
    assert sum(len(found[q] & set(np.argsort(-scores[q])[:20].tolist())) for q in found) >= 0.9 * 20 * len(found)
