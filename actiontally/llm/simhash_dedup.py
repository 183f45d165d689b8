"""Near-duplicate documents by SimHash, found with covering bit masks.

A document's fingerprint has 64 bits: each is the majority vote of that bit
over the hashes of the document's word shingles. Documents are linked when
their fingerprints differ in at most ``max_bits`` bits.

The masks come from a covering code, so no link can be missed. Every bit
position i gets a non-zero vector m(i) of ``max_bits + 1`` bits, and each
non-zero vector v gives the mask of the positions whose m(i) has odd overlap
with v. The at most ``max_bits`` positions in which two fingerprints differ
always leave some v that overlaps evenly with all of them: under that v's mask
both fingerprints are equal.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.graph import block_labels, components, in_block_pairs
from actiontally.llm.tables import read, stored

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints compared with each other in one piece of work.
BLOCK_ROWS = 1024


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of one text; 0 when it has no word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    span = min(shingle_words, len(words))
    starts = [0, *(end + 1 for end in ends[: len(words) - span])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[span - 1 :])]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit column with the same bits."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of_batch(text)


def covering_masks(max_bits: int) -> list[int]:
    """Masks (as signed 64-bit numbers) one of which hides any ``max_bits`` positions."""
    vectors = 2 ** (max_bits + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        mask = sum(1 << i for i in range(64) if (((i % vectors) + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def linked_fingerprints(fingerprints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprints(fp)`` within ``max_bits`` bits.

    Not every pair is listed: within each masked group, a fingerprint is
    linked to the first one it is connected to.
    """
    tables = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("mask")) for k, m in enumerate(covering_masks(max_bits))])
    masked = fingerprints.select("fp", F.explode(tables).alias("t")).select(
        "fp", F.col("t.k").alias("k"), F.col("fp").bitwiseAND(F.col("t.mask")).alias("masked")
    )
    parts = (
        in_block_pairs(masked, ["k", "masked"], "fp", block_rows)
        .groupBy("k", "masked", "part_a", "part_b")
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )

    def links(batches):
        for batch in batches:
            a, b = [], []
            for fps in batch["fps"]:
                bits = fps.astype(np.int64)
                near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
                labels = block_labels(near)
                moved = np.flatnonzero(labels != np.arange(len(bits)))
                a.append(bits[moved])
                b.append(bits[labels[moved]])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": [], "b": []}, dtype="int64")

    return parts.mapInPandas(links, "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Null and blank texts share fingerprint zero and
    are linked like any others. Copies are compared once, by their shared
    fingerprint. A null ``doc_id`` keeps its row but never names a group.
    """
    printed = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = printed.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    roots = components(linked_fingerprints(distinct.select("fp"), max_bits, block_rows))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_doc", F.coalesce("component", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    by_print = rooted.join(named, "root").select("fp", "component_id")
    return printed.join(by_print, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash_groups(read(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    All columns stay. Rows without a ``doc_id`` stay too, since nothing tells
    them apart.
    """
    extra = simhash_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_extra_doc")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["_extra_doc"], "left_anti")
