"""From raw documents to a sharded training set.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
the next one reads. ``run`` writes every stage's result to the shared folder,
so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.llm.decontamination import drop_contaminated
from actiontally.llm.mixing import mix
from actiontally.llm.sharding import with_shard
from actiontally.llm.simhash_dedup import drop_near_duplicates
from actiontally.llm.tables import read, stored
from actiontally.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the folder's labels, does not call toxic."""
    return drop_toxic(docs, read(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the folder's benchmark."""
    return drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares of tokens."""
    return mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return with_shard(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
