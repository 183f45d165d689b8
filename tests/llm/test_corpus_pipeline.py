import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    seen = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        now = {r.doc_id for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert now < seen, name
        seen = now
    sharded = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in sharded.collect()} == seen and sharded.columns[-1] == "shard"


# Made-up rows: nulls in every column, blank and repeated texts, a repeated row, one very long text.
PLAIN = "people of the town met to talk about the new bridge and its cost for farms number"
ODD_ROWS = [
    (1, None, None, None, None, "a"),
    (2, "", "en", "web", 0, None),
    (3, " \n\t", "en", None, 3, "a"),
    (None, f"{PLAIN} zero", None, "web", 1, "b"),
    (5, "word " * 100_000, "en", "web", 500_000, "b"),
    (6, f"{PLAIN} six", "en", "web", 1, "c"),
    (6, f"{PLAIN} six", "en", "web", 1, "c"),
    (7, f"{PLAIN} six", "en", "books", 1, "c"),
]
ODD_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, {} string"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_missing_rows(spark, sf001, name, stage):
    clashing = {"toxicity": "score", "near_duplicates": "component_id", "decontamination": "n_hit", "mixing": "probability"}
    columns = ODD_COLUMNS.format(clashing.get(name, "slot"))
    docs = spark.createDataFrame(ODD_ROWS, columns)
    kept = stage(spark, docs, sf001)
    found = [tuple(r)[:6] for r in kept.collect()]
    assert kept.columns[:6] == docs.columns and set(found) <= set(ODD_ROWS)
    if name == "near_duplicates":
        # Texts without words share a fingerprint; a repeated row stays with its twin.
        assert sorted(r[0] or 0 for r in found) == [0, 1, 5, 6, 6]
    elif name != "mixing":
        assert len(found) == len(ODD_ROWS)
    assert stage(spark, spark.createDataFrame([], columns), sf001).collect() == []
