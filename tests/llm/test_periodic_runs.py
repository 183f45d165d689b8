"""Runs against a comparison of all words at all distances."""

import random
import time

import numpy as np
import pytest

from actiontally.llm import periodic_runs
from actiontally.llm.periodic_runs import PRIME, find_periodic_runs, transform


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        at = 0
        while at < n - q:
            end = at
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(12, 2 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def described(text):
    (row,) = periodic_runs._described([text.encode().split()])
    return [tuple(r) for r in row[0]], row[1]


def made_text(rng):
    """Words with planted repeats of many lengths, some inside others, some with a changed word."""
    words = [rng.choice("abcdefgh" if rng.random() < 0.5 else "ab") for _ in range(rng.randrange(0, 60))]
    for _ in range(rng.randrange(0, 4)):
        unit = [rng.choice("abcdefghijklmnop") for _ in range(rng.choice([1, 2, 3, 7, 15, 16, 17, 31, 32, 33, 60, 64, 100]))]
        if rng.random() < 0.3:
            unit = (["a"] * len(unit)) + ["b"]
        repeat = (unit * 5)[: int(len(unit) * rng.choice([1.5, 2, 2.3, 3, 4.7])) + 1]
        if rng.random() < 0.2:
            repeat[rng.randrange(len(repeat))] = "é"
        at = rng.randrange(len(words) + 1)
        words[at:at] = repeat
    return " ".join(words)


def test_equals_comparing_all_words():
    rng = random.Random(9)
    for _ in range(400):
        text = made_text(rng)
        expected = plain_runs(text.split())
        assert described(text) == (expected, plain_collapse(text.split(), expected)), text


@pytest.mark.parametrize("size", [2, 8, 64])
def test_transform_gives_exact_cyclic_convolutions(size):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, PRIME, (2, 3, size))
    found = transform(transform(a) * transform(b) % PRIME, inverse=True)
    expected = [[sum(int(x[i]) * int(y[(k - i) % size]) for i in range(size)) % PRIME for k in range(size)] for x, y in zip(a, b)]
    assert found.tolist() == expected


def test_every_row_has_its_own_runs(spark, monkeypatch):
    rng = random.Random(3)
    texts = [made_text(rng) for _ in range(60)]
    rows = [*enumerate(texts), *enumerate(texts[:9]), (None, texts[3]), (90, None), (91, ""), (92, " \t\n"), (93, "a b " * 20)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(3)
    for batch_words in (500_000, 100):
        monkeypatch.setattr(periodic_runs, "BATCH_WORDS", batch_words)
        found = find_periodic_runs(docs)
        assert found.columns == ["doc_id", "runs", "collapsed"]
        expected = [(i, runs := plain_runs(w := (t or "").replace(" ", "_").split()), plain_collapse(w, runs)) for i, t in rows]
        got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed.replace(" ", "_")) for r in found.collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert find_periodic_runs(docs.limit(0)).collect() == []


def test_long_texts_take_time_in_proportion():
    rng = random.Random(4)
    noise = [str(rng.randrange(500)) for _ in range(60_000)]
    for words in (["same"] * 60_000, noise[:20_000] * 3, noise, (["a"] * 999 + ["b"]) * 60):
        start = time.perf_counter()
        found, collapsed = described(" ".join(words))
        assert time.perf_counter() - start < 30
        assert (found == [] and len(collapsed.split()) == 60_000) if words is noise else any(s == 0 and n == 60_000 for s, n, _ in found)
