"""Ranked search against a plain count of every term in every document."""

import math
import random
import re

import pytest

from actiontally.llm import lexical_search
from actiontally.llm.lexical_search import search

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, top):
    found = [(i, terms_of(t)) for i, t in docs if terms_of(t)]
    n, total, out = len(found), sum(len(t) for _, t in found), []
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(terms_of(text))
    for item_id, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in found) + 1))) for t in terms}
        scores = []
        for doc_id, own in found:
            m = 50 + 50 * len(own) * n // total
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t, w in weight.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = ["a", "B", "b", "é", "É", "x1", "Straße", "the", "THE", "tea", "日本"] + [f"w{i}" for i in range(30)]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-_", "."]) for _ in range(n))
    docs = [(i, prose(rng.randrange(0, 60))) for i in range(150)]
    docs += [(i + 500, docs[7][1]) for i in range(20)] + [(900, None), (901, ""), (901, "tea"), (901, "tea"), (None, "tea a"), (902, "the " * 5000)]
    items = [(i, prose(rng.randrange(0, 9))) for i in range(12)] + [(50, None), (51, "!?"), (52, "tea"), (52, "the tea"), (None, "é"), (53, "unseen")]
    return docs, items


@pytest.mark.parametrize("top, term_chars, cells", [(5, 2_000_000, 4_000_000), (50, 20, 60)])
def test_equals_a_plain_count(spark, monkeypatch, corpus, top, term_chars, cells):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "MAX_TERM_CHARS", term_chars)
    monkeypatch.setattr(lexical_search, "SCORE_CELLS", cells)
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS + ", score string, rank int").repartition(5)
    found = search(table, spark.createDataFrame(items, ITEMS), top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, top)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some text")], DOCS), spark.createDataFrame([(1, "text")], ITEMS)
    assert search(docs, items.limit(0)).collect() == []
    assert search(docs.limit(0), items).collect() == []
