"""Near-duplicate embeddings, found by hashing to lattice points.

In each of several tables, vectors are projected at random onto eight
dimensions per block and every block is decoded to the nearest point of the E8
lattice, the densest packing there. The points of a table's blocks name a
cell. Since close vectors may fall on two sides of a cell's border, each one is
also filed under the neighbouring cell that it is nearest to. Vectors that
share a cell are compared by their cosine in double precision.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.graph import block_labels, components, in_block_pairs
from actiontally.llm.tables import read, stored

MIN_COSINE = 0.95
# With these, over 99 % of pairs at the least cosine share a cell, and few unrelated ones do.
TABLES = 24
BLOCKS = 2
SCALE = 0.7
# Vectors compared with each other in one piece of work.
BLOCK_ROWS = 1024
# Filed vectors that a task receives at a time.
TASK_ROWS = 8_192
SEED = 11


def _minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    pairs = [(i, j, a, b) for i, j in combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in enumerate(pairs):
        whole[row, i], whole[row, j] = a, b
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.vstack([whole, signs[signs.prod(axis=1) > 0] / 2])


NEIGHBOURS = _minimal_vectors()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum of coordinates."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x - near)[odd].argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: even points, or even points moved by a half."""
    even, moved = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - even) ** 2).sum(axis=1) <= ((x - moved) ** 2).sum(axis=1)
    return np.where(nearer[:, None], even, moved)


def cells_of(unit: np.ndarray, tables: int, blocks: int, scale: float) -> np.ndarray:
    """Two cells for each vector and table: its own and the nearest neighbouring one."""
    rng = np.random.default_rng(SEED)
    size = unit.shape[1]
    weights = rng.integers(1, 1 << 62, (blocks, 8)) * 2 + 1
    found = np.empty((len(unit), tables, 2), np.int64)
    for table in range(tables):
        own, moves, gains = np.full(len(unit), table, np.int64), [], []
        for block in range(blocks):
            projected = unit @ rng.normal(size=(size, 8)) * scale + rng.uniform(0, 2, 8)
            point = nearest_e8(projected)
            # Squared distances to the neighbouring points differ by twice this product.
            towards = (projected - point) @ NEIGHBOURS.T
            best = towards.argmax(axis=1)
            own += (2 * point).astype(np.int64) @ weights[block]
            moves.append((2 * NEIGHBOURS[best]).astype(np.int64) @ weights[block])
            gains.append(towards.max(axis=1))
        which = np.argmax(gains, axis=0)
        found[:, table, 0] = own
        found[:, table, 1] = own + np.array(moves)[which, np.arange(len(unit))]
    return found


def _usable(vector) -> bool:
    return vector is not None and len(vector) > 0 and bool(np.isfinite(vector).all()) and bool(np.any(vector))


def _compare_part(part: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each vector of one cell's part: the links first met here, and a vector it is connected to."""
    table, cell, low, high = (part[c].iloc[0] for c in ("table", "cell", "part_a", "part_b"))
    unit, cells = np.vstack(part["unit"]), np.vstack(part["cells"])
    vector, copies, block = (part[c].to_numpy() for c in ("vector", "copies", "block"))
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(np.triu(linked))
    # A pair counts once: in the first table and the lowest cell that it shares.
    before = (block[a] == block[b]) & (low != high)
    for t in range(table + 1):
        for i in (2 * t, 2 * t + 1):
            for j in (2 * t, 2 * t + 1):
                shared = cells[a, i] == cells[b, j]
                before |= shared if t < table else shared & (cells[a, i] < cell)
    a, b = a[~before], b[~before]
    links = np.bincount(a, copies[b], len(part)) + np.bincount(b, copies[a], len(part))
    return pd.DataFrame({"vector": vector, "links": links.astype(np.int64), "root": vector[block_labels(linked)]})


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    blocks: int = BLOCKS,
    scale: float = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Links and groups of ``vectors(vec_id, embedding)``.

    Returns ``vec_id``, ``n_links`` (other vectors found with a cosine of at
    least ``min_cosine``), ``component_id`` (the smallest ``vec_id`` reachable
    over links) and ``kept`` (whether that is its own). Vectors that are null,
    empty, zero or hold a null or non-finite number link with nothing, nor do
    vectors of different lengths. Equal vectors are compared once and counted
    as often as they occur; rows without a ``vec_id`` are counted as links but
    never name a group.
    """

    def clean(batches):
        for batch in batches:
            values = [None if v is None else np.asarray(v, dtype=np.float64) for v in batch["embedding"]]
            kept = [v if _usable(v) else None for v in values]
            yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "embedding": kept})

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    rows = stored(
        rows.mapInPandas(clean, "vec_id long, embedding array<double>").withColumn("vector", F.xxhash64("embedding")),
        "vectors",
    )
    usable = rows.where(F.col("embedding").isNotNull())
    distinct = usable.groupBy("vector", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))

    def file(batches):
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                unit = np.vstack(part["embedding"])
                # Scaled first, so that squares of very small or large numbers stay finite.
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                cells = cells_of(unit, tables, blocks, scale).reshape(len(part), -1)
                yield pd.DataFrame(
                    {"vector": part["vector"], "size": size, "copies": part["copies"], "unit": list(unit), "cells": list(cells)}
                )

    filed = stored(
        distinct.mapInPandas(file, "vector long, size int, copies long, unit array<double>, cells array<long>"), "cells"
    )
    members = filed.select("vector", "size", F.posexplode("cells").alias("place", "cell")).select(
        "vector", "size", F.floor(F.col("place") / 2).cast("int").alias("table"), "cell"
    )
    parts = in_block_pairs(members.distinct(), ["table", "size", "cell"], "vector", block_rows)
    group = ["table", "size", "cell", "part_a", "part_b"]
    tasks = F.lit(max(1, members.count() // TASK_ROWS))
    together = parts.join(filed.drop("size"), "vector").withColumn("task", F.pmod(F.xxhash64(*group), tasks))

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        found = [_compare_part(part, min_cosine) for _, part in task.groupby(group, sort=False) if len(part) > 1]
        return pd.concat(found) if found else pd.DataFrame({"vector": [], "links": [], "root": []}, dtype="int64")

    found = stored(
        together.groupBy("task").applyInPandas(compare, "vector long, links long, root long"), "vector-links"
    )
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("vector").alias("a"), F.col("root").alias("b")))
    known = (
        distinct.select("vector", "copies", "first_id")
        .join(links, "vector", "left")
        .join(roots.withColumnRenamed("node", "vector"), "vector", "left")
        .withColumn("root", F.coalesce("component", "vector"))
    )
    first = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(first, "root").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        rows.withColumn("vector", F.when(F.col("embedding").isNotNull(), F.col("vector")))
        .join(known, "vector", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all rows of ``embeddings``."""
    return link_vectors(read(spark, tables_dir, "embeddings"))
