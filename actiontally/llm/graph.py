"""Groups of linked items: links found in blocks, joined up across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiontally.llm.tables import stored

# A node is a hub beyond this many links and this share of all links, so there are at most 2,000 hubs.
HUB_LINKS = 1000
HUB_SHARE = 0.001


def block_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix: per row, the lowest row number it is connected to."""
    labels = np.arange(len(linked))
    while True:
        lowest = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked)))
        lowest = lowest[lowest]
        if np.array_equal(lowest, labels):
            return labels
        labels = lowest


def in_block_pairs(members: DataFrame, group: list[str], item: str, block_rows: int) -> DataFrame:
    """Deal each group's members out so that any two of them meet in a bounded part.

    A group of up to ``block_rows`` members is one part. A larger one is cut
    into blocks by the hash of ``item``, and a part is made for each two
    blocks. Groups of one member are left out. Adds ``part_a`` and ``part_b``,
    which with ``group`` identify a part, and ``block``, the member's own.
    """
    sizes = (
        members.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_members"))
        .where("_members > 1")
        .withColumn("_blocks", F.ceil(F.col("_members") / block_rows).cast("int"))
        .drop("_members")
    )
    own = F.pmod(F.xxhash64(F.col(item), F.lit("deal")), F.col("_blocks")).cast("int")
    return (
        members.join(sizes, group)
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("part_a", F.least("block", "_other"))
        .withColumn("part_b", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )


def with_smallest(links: DataFrame, hub_links: float) -> DataFrame:
    """``links(u, v)`` with ``m``, the smallest ``v`` that its ``u`` is linked to.

    The minima of nodes with more than ``hub_links`` links are broadcast, and
    these links are dealt by their other end, so no task gets all of a hub's.
    """
    smallest = links.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    hubs = smallest.where(F.col("n") > hub_links).select("u", F.col("m").alias("hub_m"))
    others = smallest.where(F.col("n") <= hub_links).select(F.col("u").alias("key"), F.col("m").alias("other_m"))
    dealt = links.join(F.broadcast(hubs), "u", "left").withColumn(
        "key", F.when(F.col("hub_m").isNull(), F.col("u")).otherwise(F.col("v"))
    )
    return dealt.join(others, "key", "left").select("u", "v", F.coalesce("hub_m", "other_m").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node it can reach.

    Alternates two steps on the edge list until it is a set of stars: every
    larger neighbour of a node is linked to the node's smallest neighbour,
    then every smaller one is. Minima are combined before the shuffle, and a
    hub's links are spread over all tasks.
    Links of a node to itself and links with a null end are ignored.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    seen = _summary(now)
    while True:
        hub_links = max(HUB_LINKS, HUB_SHARE * seen[0])
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        raised = with_smallest(both, hub_links).where("v > u")
        raised = raised.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        lowered = with_smallest(raised, hub_links)
        lowered = lowered.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        now = stored(lowered.distinct(), "links")
        last, seen = seen, _summary(now)
        if seen == last:
            roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
