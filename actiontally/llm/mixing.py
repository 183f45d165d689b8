"""Mix documents so that sources, languages and topics get their target shares.

Token counts are summed per cell (source, language, topic). Iterative
proportional fitting scales the cells until every marginal matches its target;
no cell may exceed the tokens it has, since documents are sampled and never
repeated. A document is kept with the probability that its cell was given, by
a draw that depends on the document alone.

Every category has its own target. The driver fits the cells that occur, so its
memory grows with their number, not with that of the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.tables import read, stored

DIMENSIONS = ("source", "lang", "topic")
NONE = "(none)"
# Target share of a category: its present share to this power, made to sum to one.
FLATTENING = {"source": 0.7, "lang": 0.8, "topic": 0.8}
KEEP_SHARE = 0.6
ROUNDS = 500
# Up to so many cells are sent to every executor; more are joined by a shuffle.
BROADCAST_CELLS = 500_000


def topic_of(text: Column) -> Column:
    """The kind of writing, which stands in for a topic where the corpus has none."""
    return (
        F.when(F.coalesce(F.length(F.trim(text)), F.lit(0)) == 0, "empty")
        .when(text.contains(" | "), "table")
        .when((F.upper(text) == text) & (F.lower(text) != text), "capitals")
        .when(text.rlike(r"[#$%&*]{3}"), "symbols")
        .when(F.length(text) < 500, "note")
        .when(F.length(text) < 10_000, "article")
        .otherwise("book")
    )


def tokens_of(text: Column) -> Column:
    """White-space separated words; none in a null or blank text."""
    trimmed = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, 0).otherwise(
        F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "))) + 1
    ).cast("long")


def rake(
    tokens: np.ndarray,
    targets: list[np.ndarray],
    keep_share: float,
    rounds: int = ROUNDS,
    places: list[np.ndarray] | None = None,
) -> np.ndarray:
    """The share of each cell to keep.

    ``tokens`` has one axis per dimension, or is a list of cells whose
    positions in each dimension are in ``places``; ``targets`` holds each
    dimension's shares. Where a target needs more than there is, all of it is
    kept, and the other marginals are met as closely as the cells allow.
    """
    shape = tokens.shape
    if places is None:
        places = list(np.indices(shape).reshape(len(shape), -1))
    tokens = tokens.ravel()
    total = tokens.sum() * keep_share
    kept = tokens * keep_share
    for _ in range(rounds):
        before = kept
        for place, target in zip(places, targets):
            now = np.bincount(place, kept, len(target))
            factor = np.divide(target * total, now, out=np.ones(len(target)), where=now > 0)
            kept = np.minimum(kept * factor[place], tokens)
        if np.abs(kept - before).max(initial=0) <= 1e-9 * max(total, 1):
            break
    return np.divide(kept, tokens, out=np.ones_like(kept), where=tokens > 0).reshape(shape)


def _cells(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole, as ``row``, beside its cell, tokens and draw as ``mix``.

    The documents' own columns may therefore have any names.
    """
    topic = F.coalesce(F.col("topic").cast("string"), F.lit(NONE)) if "topic" in docs.columns else topic_of(F.col("text"))
    cell = F.struct(
        *[F.coalesce(F.col(c).cast("string"), F.lit(NONE)).alias(c) for c in ("source", "lang")],
        topic.alias("topic"),
        tokens_of(F.col("text")).alias("tokens"),
        (
            F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(1 << 53)) / float(1 << 53)
        ).alias("draw"),
    )
    return docs.select(F.struct("*").alias("row"), cell.alias("mix"))


def _with_probability(docs: DataFrame, targets: dict[str, dict[str, float]], keep_share: float) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``mix`` and the calibrated ``probability`` of keeping it."""
    rows = _cells(docs)
    sums = stored(rows.select("mix.*").groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    cells = sums.toArrow().sort_by([(d, "ascending") for d in DIMENSIONS])
    tokens = cells["tokens"].to_numpy().astype(float)
    places, shares = [], []
    for dim in DIMENSIONS:
        coded = cells[dim].combine_chunks().dictionary_encode()
        places.append(coded.indices.to_numpy(zero_copy_only=False))
        if dim in targets:
            wanted = np.array([targets[dim].get(n, 0.0) for n in coded.dictionary.to_pylist()])
        else:
            wanted = np.bincount(places[-1], tokens, len(coded.dictionary)) ** FLATTENING[dim]
        shares.append(wanted / max(wanted.sum(), 1e-12))
    keep = rake(tokens, shares, keep_share, places=places)
    table = rows.sparkSession.createDataFrame(
        pa.table([*[cells[d] for d in DIMENSIONS], pa.array(keep, pa.float64())], names=[*DIMENSIONS, "probability"])
    )
    same_cell = [F.col(f"mix.{d}") == F.col(d) for d in DIMENSIONS]
    joined = rows.join(F.broadcast(table) if len(keep) <= BROADCAST_CELLS else table, same_cell, "left")
    return joined.select("row", "mix", "probability")


def calibrate(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep_share: float = KEEP_SHARE
) -> DataFrame:
    """The probability of keeping each row of ``docs(doc_id, text, source, lang)``, and the decision.

    Returns ``doc_id, source, lang, topic, tokens, probability, kept``. Topics
    are taken from a column ``topic`` if there is one; without it, the kind of
    writing stands in. ``targets`` may give the shares of a dimension's
    categories; without them, present shares are flattened. Null categories
    count as ``(none)``. Cells without any token, such as empty texts, are kept
    whole. The same document always gets the same draw, so a repeated row is
    kept or dropped with its twin.
    """
    return _with_probability(docs, targets or {}, keep_share).select(
        "row.doc_id",
        "mix.source",
        "mix.lang",
        "mix.topic",
        "mix.tokens",
        "probability",
        (F.col("mix.draw") < F.col("probability")).alias("kept"),
    )


def mix(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep_share: float = KEEP_SHARE
) -> DataFrame:
    """The sampled rows of ``docs``, with all its columns; see ``calibrate``."""
    rated = _with_probability(docs, targets or {}, keep_share)
    return rated.where(F.col("mix.draw") < F.col("probability")).select("row.*")


def calibrated_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its calibrated probability and whether the sample keeps it."""
    return calibrate(read(spark, tables_dir, "documents"))
