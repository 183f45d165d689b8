"""Assign documents to shards by jump consistent hashing.

A document's key and the number of shards decide its shard; no table of the
ring is kept. When a shard is appended, only the rows that it takes move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiontally.llm.tables import read

SHARDS = 40
# Bytes that a shard needs for a document besides its text.
ROW_OVERHEAD = 16
# Rows numbered together within a shard.
RUN_ROWS = 20_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64)
    shard = np.full(len(state), -1, np.int64)
    reached = np.zeros(len(state), np.int64)
    moving = reached < shards
    while moving.any():
        shard[moving] = reached[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        reached[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = reached < shards
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a whole-number key; a null key counts as 0."""

    @F.pandas_udf("int")
    def of_batch(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return of_batch(F.coalesce(key.cast("long"), F.lit(0)))


def number_in_shards(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``shard``, without a gap.

    A shard is numbered in runs of about ``RUN_ROWS`` rows: each run is sorted
    by itself and starts where the runs before it end, so no task holds a
    whole shard.
    """
    runs = F.lit(max(1, rows.count() // RUN_ROWS))
    dealt = rows.withColumn("_run", F.pmod(F.xxhash64(*order), runs))
    sizes = dealt.groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_run")) - F.col("_rows")
    starts = sizes.select("shard", "_run", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(starts, ["shard", "_run"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_run", "_place", "_start")
    )


def shard_plan(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard, slot and size of every row of ``docs(doc_id, text)``.

    ``grown_shard`` is the shard after one more is appended: the same, or the
    new one. ``size`` is the text's UTF-8 bytes plus ``ROW_OVERHEAD``; a null
    text counts as empty. Rows that repeat a ``doc_id`` share its shard and
    take slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sized.withColumn("shard", shard_of(F.col("doc_id"), shards)).withColumn(
        "grown_shard", shard_of(F.col("doc_id"), shards + 1)
    )
    return number_in_shards(placed, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard plan of every document."""
    return shard_plan(read(spark, tables_dir, "documents"))


def with_shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with its ``shard``, replacing a column of that name; rows stay where they are."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
