import numpy as np
from pyspark.sql import functions as F

from actiontally.llm.mixing import calibrate, mix, rake, tokens_of

SCHEMA = "doc_id long, text string, lang string, source string"


def test_marginals_meet_their_targets():
    tokens = np.random.default_rng(1).uniform(50, 150, (4, 3, 2))
    targets = [np.array([0.3, 0.3, 0.2, 0.2]), np.array([0.4, 0.3, 0.3]), np.array([0.5, 0.5])]
    kept = rake(tokens, targets, 0.5) * tokens
    assert np.isclose(kept.sum(), tokens.sum() / 2)
    for axis, target in enumerate(targets):
        share = kept.sum(axis=tuple(a for a in range(3) if a != axis)) / kept.sum()
        assert np.allclose(share, target, atol=1e-6)


def test_no_cell_gives_more_than_it_has():
    keep = rake(np.array([[1.0, 1000.0]]), [np.array([1.0]), np.array([0.5, 0.5])], 0.5)
    assert keep.max() <= 1 and keep[0, 0] == 1


def test_sample_follows_given_targets(spark):
    rows = [(i, "one two three four", "en", "web" if i % 5 else "books") for i in range(5000)]
    rows += [(9000, None, None, None), (9001, " \n", "en", "web")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", topic int")
    rated = calibrate(docs, {"source": {"web": 0.5, "books": 0.5}}, 0.3).collect()
    assert len(rated) == len(rows)
    kept = [r for r in rated if r.kept]
    books = sum(r.tokens for r in kept if r.source == "books") / sum(r.tokens for r in kept)
    assert 0.44 < books < 0.56 and 1300 < len(kept) < 1700
    sample = mix(docs, {"source": {"web": 0.5, "books": 0.5}}, 0.3)
    assert sample.columns == docs.columns
    assert {r.doc_id for r in sample.collect()} == {r.doc_id for r in kept}


def test_columns_of_any_name_come_through(spark):
    names = ["_source", "_lang", "_topic", "_mix", "_probability", "mix", "row", "probability", "tokens", "draw", "a.b"]
    rows = [(i, "one two", "en", "web", *[f"{n}{i}" for n in names]) for i in range(40)]
    docs = spark.createDataFrame(rows, [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), *names])
    kept = mix(docs, keep_share=0.5)
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert 5 < len(found) < 35 and set(found) <= set(rows)


def test_given_topics_are_used(spark):
    docs = spark.createDataFrame([(i, "one two", "en", "web", None if i == 0 else f"t{i % 2}") for i in range(1000)], SCHEMA + ", topic string")
    rated = calibrate(docs, {"topic": {"t0": 0.9, "t1": 0.1}}, 0.3).collect()
    chance = {r.topic: r.probability for r in rated}
    assert np.isclose(chance["t0"] * 499, 9 * chance["t1"] * 500) and chance["(none)"] == 0


def test_each_of_many_sources_has_its_own_target(spark):
    rows = [(1000 * i + k, "one two three", "en", f"host{i}") for i in range(520) for k in range(8 if i < 510 else 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    chance = {r.source: r.probability for r in calibrate(docs, keep_share=0.1).collect()}
    assert len(chance) == 520 and np.isclose(chance["host519"] / chance["host0"], 8**0.3)
    given = {r.source: r.probability for r in calibrate(docs, {"source": {"host0": 0.5, "host519": 0.5}}, 0.0004).collect()}
    assert np.isclose(given["host519"], 8 * given["host0"]) and given["host1"] == 0


def test_tokens_and_empty_table(spark):
    texts = [(None,), ("",), (" a  b\n\tc ",), ("word",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(tokens_of(F.col("t"))).collect()] == [0, 0, 3, 1]
    assert calibrate(spark.createDataFrame([], SCHEMA)).collect() == []
