"""Periodic runs against a version that tries every period."""

import random
from hashlib import sha256

from tests.llm.rows import documents, odd_texts, words
from tickwise.llm.repeats import SuffixAutomaton, find_periodic_runs, periodic_runs, run_digests


def plain_runs(w):
    """Every stretch that a period spans, unless a smaller period spans the same one."""
    found = {}
    for period in range(1, len(w) // 4 + 1):
        start = 0
        while start + period < len(w):
            stop = start
            while stop + period < len(w) and w[stop] == w[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng):
    letters = rng.choice([1, 2, 3])
    w = [rng.randrange(letters) for _ in range(rng.randrange(50))]
    return w[:7] * rng.randrange(1, 7) + w[:4] + w if rng.random() < 0.5 else w


def test_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(1500):
        w = random_words(rng)
        assert periodic_runs(w) == sorted(plain_runs(w), key=lambda run: (run[0], run[2])), w


def test_states_know_their_previous_end():
    rng = random.Random(2)
    for _ in range(100):
        automaton, w = SuffixAutomaton(), random_words(rng)
        for at, word in enumerate(w):
            shorter, previous = 0, {}
            for end, length in sorted(automaton.append(word), key=lambda segment: segment[1]):
                previous |= dict.fromkeys(range(shorter + 1, length + 1), end)
                shorter = length
            for length in range(1, at + 1):
                ends = [e for e in range(length - 1, at) if w[e + 1 - length : e + 1] == w[at + 1 - length : at + 1]]
                assert previous.get(length) == max(ends, default=None)


def test_documents(spark):
    rng = random.Random(3)
    texts = [t for t in odd_texts() if len(words(t)) < 5000]
    texts += ["\n".join(f"w{i}" for i in random_words(rng)) for _ in range(60)]
    texts += ["a b " * 2 + "a", "é\xa0x " * 6, "x\x1fy\x0bz " * 9, "so it goes on " * 300, " ".join(map(str, range(300))) + " go" * 6]
    found = {r["doc_id"]: r for r in run_digests(find_periodic_runs(documents(spark, texts))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        w = words(text)
        runs = sorted(plain_runs(w), key=lambda run: (run[0], run[2]))
        dropped = {p for start, length, period in runs for p in range(start + period, start + length)}
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert found[i]["n_runs"] == len(runs), text
        assert (found[i]["start"], found[i]["length"], found[i]["period"]) == longest
        assert found[i]["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert found[i]["runs_sha256"] == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert found[i]["collapsed_sha256"] == sha256(" ".join(x for p, x in enumerate(w) if p not in dropped).encode()).hexdigest()


def test_very_long_run_and_repeated_rows(spark):
    period = [f"w{i}" for i in range(700)]
    docs = documents(spark, [" ".join(period * 100), None, None], ids=[1, 2, 2])
    rows = sorted(find_periodic_runs(docs).collect())
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]]) for r in rows] == [(1, 70_000, [(0, 70_000, 700)]), (2, 0, []), (2, 0, [])]
    assert rows[0]["collapsed"] == " ".join(period)
    assert run_digests(find_periodic_runs(docs.where("false"))).count() == 0
