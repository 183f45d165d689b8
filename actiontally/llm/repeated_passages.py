"""Remove long passages that occur more than once in a corpus.

A byte goes when a string of ``WINDOW`` bytes that covers it also starts
anywhere else, in another document or in the same one. This is the question a
suffix array of the corpus answers: do two neighbouring suffixes share their
first ``WINDOW`` bytes? The array is never built for the corpus. By prefix-free
parsing, it follows from a dictionary of phrases and a parse that says where
each phrase stands:

1. A rolling hash is taken of every ``GRAM`` bytes. The smallest hash within a
   window is its trigger. Consecutive windows with the same trigger form one
   phrase, so every window lies in exactly one phrase, and equal windows lie
   in phrases with equal triggers at equal distance.
2. Phrases that occur twice repeat as a whole. Text whose trigger is unique
   repeats nowhere. Both are settled by counting phrases.
3. What is left are different phrases around the same trigger, which hold the
   ends of the repeated passages. The suffixes of these dictionary entries are
   put in the order of their first ``WINDOW`` bytes, each weighted by how often
   the parse has its phrase; equal neighbours are repeats. The order uses
   64-bit hashes of those bytes, since only equality matters.

Highly repetitive text makes many copies of few phrases, so the dictionary and
the work in step 3 stay small.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.tables import read, stored

WINDOW = 400
GRAM = 128
# Bytes hashed at a time; longer documents are cut into overlapping pieces.
PIECE = 1 << 17
# Dictionary phrases that one task compares at a time. One trigger's phrases
# stay together up to the second number, which takes about 100 MB of a task's
# memory; beyond it they are split, and their windows compared across tasks.
PHRASES_TOGETHER = 2_000
TRIGGER_PHRASES = 10_000

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """Hashes of any substrings of ``data``, from one pass over it."""

    def __init__(self, data: bytes):
        letters = np.frombuffer(data, np.uint8)
        up, self.down = _powers(max(PIECE, 1 << len(data).bit_length()) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[letters] * up[: len(data)], out=self.sums[1:])

    def of(self, first, end):
        """Of the substrings from ``first`` up to ``end`` (arrays or slices of equal length)."""
        return _mixed((self.sums[end] - self.sums[first]) * self.down[first])


def phrases_in(data: bytes, pieces: np.ndarray, window: int, gram: int):
    """Phrases of the pieces of equal documents' text that lie one after another in ``data``.

    ``pieces`` are the pieces' lengths, each at least ``window``. Returns
    arrays: piece, first byte in ``data``, number of windows, trigger, content.
    """
    rolling = RollingHash(data)
    size, grams = len(data), window - gram + 1
    windows = size - window + 1
    triggers = rolling.of(slice(0, size - gram + 1), slice(gram, size + 1))
    # Smallest hash in each run of grams; its place is in the low bits, so the first one wins.
    place_bits = np.uint64((1 << size.bit_length()) - 1)
    ranked = np.full(-(-len(triggers) // grams) * grams, ~np.uint64(0))
    ranked[: len(triggers)] = (triggers & ~place_bits) | np.arange(len(triggers), dtype=np.uint64)
    blocks = ranked.reshape(-1, grams)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    trigger_at = (np.minimum(to_come[:windows], so_far[grams - 1 : grams - 1 + windows]) & place_bits).astype(np.int64)
    ends = np.cumsum(pieces)
    owner = np.repeat(np.arange(len(pieces)), pieces)[:windows]
    inside = np.flatnonzero(np.arange(windows) + window <= ends[owner])
    owner, trigger_at = owner[inside], trigger_at[inside]
    new = np.flatnonzero(np.r_[True, (trigger_at[1:] != trigger_at[:-1]) | (owner[1:] != owner[:-1])])
    count = np.diff(np.r_[new, len(inside)])
    first, at = inside[new], trigger_at[new]
    shape = _mixed((count * (1 << 20) + (at - first)).astype(np.uint64))
    return owner[new], first, count, triggers[at], rolling.of(first, first + count + window - 1) ^ shape


def cut_into_phrases(window: int, gram: int):
    """The mapping from documents ``(doc, twin, data)`` to their phrases."""

    def run(batches):
        for batch in batches:
            doc, twin = batch["doc"].to_numpy(np.int64), batch["twin"].to_numpy(np.int64)
            parts, rows, offsets, held, out = [], [], [], 0, []

            def flush():
                lengths = np.array([len(p) for p in parts])
                piece, first, count, trigger, content = phrases_in(b"".join(parts), lengths, window, gram)
                start = first - (np.cumsum(lengths) - lengths)[piece] + np.array(offsets)[piece]
                row = np.array(rows)[piece]
                out.append((doc[row], twin[row], start, count, trigger.view(np.int64), content.view(np.int64)))

            for row, data in enumerate(batch["data"]):
                for at in range(0, len(data) - window + 1, PIECE - window + 1):
                    part = data[at : at + PIECE]
                    if held + len(part) > PIECE and parts:
                        flush()
                        parts, rows, offsets, held = [], [], [], 0
                    parts.append(part)
                    rows.append(row)
                    offsets.append(at)
                    held += len(part)
            if parts:
                flush()
            if out:
                names = ["doc", "twin", "start", "windows", "trigger", "content"]
                yield pd.DataFrame({n: np.concatenate([o[i] for o in out]) for i, n in enumerate(names)})

    return run


def order_suffixes(window: int):
    """Compare the windows of one part of the dictionary.

    Rows are phrases with their bytes and their ``copies`` in the parse. For
    phrases that the parse has once, returns the runs of window starts whose
    window occurs again. For phrases marked ``split``, whose trigger has more
    phrases in other parts, returns each distinct window with its hash instead.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["data"].map(len).to_numpy(np.int64)
        begins = np.cumsum(lengths) - lengths
        counts = lengths - window + 1
        phrase = np.repeat(np.arange(len(part)), counts)
        offset = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = begins[phrase] + offset
        suffixes = RollingHash(b"".join(part["data"])).of(at, at + window)
        _, example, order, = np.unique(suffixes, return_index=True, return_inverse=True)
        copies = part["copies"].to_numpy(np.int64)
        weight = np.bincount(order, copies[phrase]).astype(np.int64)
        doc, twin, start, split = (part[c].to_numpy() for c in ("doc", "twin", "start", "split"))
        again = np.flatnonzero((weight[order] > 1) & (copies[phrase] == 1))
        new = np.r_[True, (phrase[again][1:] != phrase[again][:-1]) | (np.diff(offset[again]) != 1)][: len(again)]
        heads, tails = again[new], again[np.r_[new[1:], True][: len(again)]]
        found = {"doc": doc[phrase[heads]], "twin": twin[phrase[heads]], "first": start[phrase[heads]] + offset[heads]}
        found |= {"last": start[phrase[tails]] + offset[tails], "suffix": 0, "copies": 0}
        example = example[split[phrase[example]]]
        rest = {"doc": doc[phrase[example]], "twin": twin[phrase[example]], "first": start[phrase[example]] + offset[example]}
        rest |= {"last": rest["first"], "suffix": suffixes[example].view(np.int64), "copies": weight[order[example]]}
        return pd.concat([pd.DataFrame(found), pd.DataFrame(rest)]).astype("int64")

    return run


def repeated_starts(docs: DataFrame, window: int, gram: int, together: int, of_trigger: int) -> DataFrame:
    """Runs ``(doc, twin, first, last)`` of window starts whose window occurs again.

    ``docs`` has the text as ``data``, and ``doc`` and ``twin`` that together
    name a row; rows with equal names have equal text.
    """
    parse = stored(
        docs.mapInPandas(
            cut_into_phrases(window, gram), "doc long, twin long, start int, windows int, trigger long, content long"
        ),
        "phrases",
    )
    dictionary = parse.groupBy("trigger", "content").agg(F.count(F.lit(1)).alias("copies"))
    triggers = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("uses"))
    settled = dictionary.join(triggers.where("uses > 1"), "trigger").select("content", "trigger", "copies", "variants")
    uses = stored(parse.drop("trigger").join(settled, "content"), "repeated-phrases")
    whole = uses.where("copies > 1").select(
        "doc", "twin", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")
    )
    once = uses.where("variants > 1 and copies = 1").select("content", "trigger", "copies", "variants", F.struct("doc", "twin", "start", "windows").alias("use"))
    often = uses.where("variants > 1 and copies > 1").groupBy("content", "trigger", "copies", "variants").agg(
        F.min(F.struct("doc", "twin", "start", "windows")).alias("use")
    )
    entries = once.union(often)
    parts = max(1, entries.count() // together)
    by_doc = entries.groupBy("use.doc", "use.twin").agg(
        F.collect_list(F.struct("use.start", "use.windows", "content", "trigger", "copies", "variants")).alias("entries")
    )
    spelled = (
        docs.join(by_doc, ["doc", "twin"])
        .dropDuplicates(["doc", "twin"])
        .select("doc", "twin", "data", F.explode("entries").alias("e"))
        .select(
            "doc",
            "twin",
            "e.start",
            "e.copies",
            (F.col("e.variants") > of_trigger).alias("split"),
            F.pmod(
                F.xxhash64("e.trigger", F.pmod("e.content", F.ceil(F.col("e.variants") / of_trigger))), F.lit(parts)
            ).alias("part"),
            F.substring("data", F.col("e.start") + 1, F.col("e.windows") + (window - 1)).alias("data"),
        )
    )
    ends = stored(
        spelled.groupBy("part").applyInPandas(
            order_suffixes(window), "doc long, twin long, first int, last int, suffix long, copies long"
        ),
        "repeated-ends",
    )
    across = ends.where("copies > 0")
    again = across.groupBy("suffix").agg(F.sum("copies").alias("uses")).where("uses > 1").select("suffix")
    names = ["doc", "twin", "first", "last"]
    return (
        whole.union(ends.where("copies = 0").select(*names))
        .union(across.where("copies = 1").join(again, "suffix").select(*names))
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    gram: int = GRAM,
    together: int = PHRASES_TOGETHER,
    of_trigger: int = TRIGGER_PHRASES,
) -> DataFrame:
    """``docs(doc_id, text)`` without the bytes that any repeated ``window`` covers.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (byte offsets, end
    exclusive) and ``kept``, the remaining bytes joined. Texts are UTF-8 bytes
    and a null text is empty; matches never run from one document into the
    next. Each row is a document: repeated rows are copies of each other. A
    removed span may begin or end inside a character.
    """
    text = F.coalesce("text", F.lit(""))
    named = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
        F.xxhash64(text).alias("twin"),
        text.cast("binary").alias("data"),
    )
    runs = repeated_starts(named.drop("doc_id"), window, gram, together, of_trigger)
    by_doc = runs.groupBy("doc", "twin").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, data, runs in zip(batch["doc_id"], batch["data"], batch["runs"]):
                spans, kept, at = [], [], 0
                for run in sorted((r["first"], r["last"] + window) for r in runs) if runs is not None else ():
                    if spans and run[0] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], run[1])
                    else:
                        spans.append({"start": run[0], "end": run[1]})
                for span in spans:
                    kept.append(data[at : span["start"]])
                    at = span["end"]
                out.append((doc_id, len(data), spans, b"".join([*kept, data[at:]])))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"], dtype=object)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        named.join(by_doc, ["doc", "twin"], "left")
        .select("doc_id", "data", "runs")
        .mapInPandas(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes, removed spans, and the digest of what is kept."""
    kept = remove_repeated_passages(read(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
