import random
from collections import Counter

import pytest

from actiontally.llm import repeated_passages
from actiontally.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string"


def plain_removal(texts, window):
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in datas for i in range(len(d) - window + 1))
    results = []
    for d in datas:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        results.append((bytes(b for b, g in zip(d, gone) if not g), sum(g and not p for g, p in zip(gone, [False, *gone]))))
    return results


def made_texts(rng):
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(30) for _ in range(4)]
    texts = [None, "", "short", "a" * 300, "a" * 40, "ab" * 90]
    for _ in range(60):
        parts = [prose(rng.randrange(0, 40))]
        for _ in range(rng.randrange(0, 4)):
            p = rng.choice(passages)
            a = rng.randrange(0, 60)
            parts += [p[a : a + rng.randrange(20, 200)], prose(rng.randrange(0, 30))]
        texts.append("".join(parts))
    near = texts[-1] + prose(60)
    texts += [near, near.replace("a", "b", 1), near[:150] + "X" + near[150:], near]
    return texts


@pytest.mark.parametrize("together, piece", [(2000, 1 << 17), (3, 1 << 17), (50, 128)])
def test_equals_brute_force(spark, monkeypatch, together, piece):
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    texts = made_texts(random.Random(together))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA + ", start int")
    found = {r.doc_id: r for r in remove_repeated_passages(docs, window=40, gram=12, together=together, of_trigger=together).collect()}
    expected = plain_removal(texts, 40)
    assert len(found) == len(texts)
    assert {i: (bytes(r.kept), len(r.spans)) for i, r in found.items()} == dict(enumerate(expected))


def test_repeated_rows_and_ids_are_documents_of_their_own(spark):
    text = "".join(random.Random(5).choice("abcdefgh ") for _ in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[:50]), (2, "other" * 3), (None, None)], SCHEMA)
    found = remove_repeated_passages(docs, window=40, gram=12).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in found) == [(0, 0, 0), (1, 100, 0), (1, 100, 0), (2, 15, 15), (2, 50, 0)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
