"""Find benchmark questions and answers that leaked into documents.

All windows of consecutive benchmark words form an Aho-Corasick automaton
whose alphabet is the benchmark's own vocabulary. Each document is normalised,
its words become letters of that alphabet, and one pass over them reports
every window. The words found are mapped back to offsets in the original text.
A large benchmark is dealt into several automata of bounded size; every
document passes all of them, and what they find in it is united.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.tables import read

WINDOW_WORDS = 10
# Benchmark text held by one automaton, of which a task has one (about 60 bytes of memory a character).
MAX_BENCHMARK_CHARS = 10_000_000

_SPACES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_ORIGINAL_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# Runs of hit words, ``first`` to ``last`` exclusive, with their character offsets.
RUNS = "array<struct<first:int,last:int,start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and any character beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACES).split()


class Automaton:
    """Every window of the benchmark items, to be found in one pass over a document's words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int):
        self.letters: dict[bytes, int] = {}
        windows: dict[tuple, set] = {}
        for item_id, text in items:
            letters = tuple(self.letters.setdefault(w, len(self.letters) + 1) for w in words_of(text))
            for at in range(max(1, len(letters) - window_words + 1) if letters else 0):
                windows.setdefault(letters[at : at + window_words], set()).add(item_id)
        self.found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for letters, ids in windows.items():
            self.found.add_word(letters, (len(letters), ids))
        self.found.make_automaton()
        self.empty = not windows

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Runs ``[first, end)`` of words inside any window, and the items whose windows occur."""
        runs: list[list[int]] = []
        items: set = set()
        if self.empty or not words:
            return runs, items
        for last, (size, ids) in self.found.iter(tuple(map(self.letters.get, words, repeat(0)))):
            items |= ids
            first = last + 1 - size
            while runs and runs[-1][0] >= first:
                runs.pop()
            if runs and runs[-1][1] >= first:
                runs[-1][1] = last + 1
            else:
                runs.append([first, last + 1])
        return runs, items


class BenchmarkPart:
    """Some of the benchmark's items. A worker builds their automaton once and keeps it while it has tasks for them."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self.items, self.window_words = items, window_words

    @cached_property
    def automaton(self) -> Automaton:
        return Automaton(self.items, self.window_words)


def pieces(text: str, window_words: int, chars: int) -> Iterator[str]:
    """``text`` in pieces of about ``chars`` characters that overlap, so that each window is whole in one of them."""
    at = [m.start() for m in _ORIGINAL_WORD.finditer(text)] if len(text) > chars else []
    first = 0
    while len(at) - first > window_words and len(text) - at[first] > chars:
        end = max(first + window_words, bisect_right(at, at[first] + chars) - 1)
        yield text[at[first] : at[end]]
        first = end - window_words + 1
    yield text[at[first] :] if at else text


def benchmark_parts(benchmark: DataFrame, window_words: int) -> list[Broadcast]:
    """The distinct items of a benchmark, dealt into parts of up to ``MAX_BENCHMARK_CHARS``; one part at least."""
    context = benchmark.sparkSession.sparkContext
    parts, items, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).distinct()
    for item_id, text in rows.toLocalIterator(prefetchPartitions=True):
        for piece in pieces(text, window_words, MAX_BENCHMARK_CHARS):
            if items and size + len(piece) > MAX_BENCHMARK_CHARS:
                parts.append(context.broadcast(BenchmarkPart(items, window_words)))
                items, size = [], 0
            items.append((item_id, piece))
            size += len(piece)
    return [*parts, context.broadcast(BenchmarkPart(items, window_words))]


def _scan(docs: DataFrame, part: Broadcast) -> DataFrame:
    """``doc_id, row, n_words, item_ids, runs`` of each row of ``docs(doc_id, row, text)`` for one part."""

    def scan(batches):
        automaton = part.value.automaton
        for batch in batches:
            rows = []
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                words = words_of(text)
                runs, ids = automaton.scan(words)
                at = [m.span() for m in _ORIGINAL_WORD.finditer(text)] if runs else []
                found = [{"first": a, "last": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in runs]
                rows.append((doc_id, row, len(words), sorted(i for i in ids if i is not None), found))
            yield pd.DataFrame(rows, columns=["doc_id", "row", "n_words", "item_ids", "runs"], dtype=object)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(scan, f"doc_id {kind}, row long, n_words long, item_ids array<string>, runs {RUNS}")


def _united(found: pd.Series) -> pd.Series:
    """Runs that overlap or touch, as one."""

    def unite(runs):
        out: list[dict] = []
        for run in sorted(runs, key=lambda r: (r["first"], r["last"])):
            if out and out[-1]["last"] >= run["first"]:
                if run["last"] > out[-1]["last"]:
                    out[-1] |= {"last": run["last"], "end": run["end"]}
            else:
                out.append({k: run[k] for k in ("first", "last", "start", "end")})
        return out

    return pd.Series([unite(runs) for runs in found], dtype=object)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each row of ``docs(doc_id, text)`` belong to ``benchmark(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole of
    a shorter item; a document word inside any occurrence of a window is hit.
    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``item_ids`` found and
    ``spans``, the character offsets of the hit runs in the original text.
    Texts that are null have no words; an item without an id counts its words
    but is not listed. The documents are read once per ``MAX_BENCHMARK_CHARS``
    of benchmark text.
    """
    named = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    found, *others = [_scan(named, part) for part in benchmark_parts(benchmark, window_words)]
    if others:
        # Rows with equal id and text have equal hits, so one of them stands for all.
        more = (
            reduce(DataFrame.union, others)
            .where(F.size("runs") > 0)
            .groupBy("row")
            .agg(F.flatten(F.collect_set("item_ids")).alias("more_ids"), F.flatten(F.collect_set("runs")).alias("more_runs"))
        )
        ids = F.array_union("item_ids", F.coalesce("more_ids", F.array().cast("array<string>")))
        runs = F.when(F.col("more_runs").isNull(), F.col("runs")).otherwise(
            F.pandas_udf(_united, RUNS)(F.concat("runs", F.coalesce("more_runs", F.array().cast(RUNS))))
        )
        found = found.join(more, "row", "left").select("doc_id", "n_words", F.array_sort(ids).alias("item_ids"), runs.alias("runs"))
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"]).alias("n_hit"),
        "item_ids",
        F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, hit words, and the number and digest of the benchmark items found."""
    found = find_benchmark_text(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs``, with all columns, without the rows that hold benchmark text."""
    first, *others = benchmark_parts(benchmark, window_words)

    def leaked(part: Broadcast):
        @F.pandas_udf("boolean")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = part.value.automaton
            for texts in batches:
                yield texts.map(lambda text: bool(automaton.scan(words_of(text))[0])).astype(bool)

        return run("text")

    kept = docs.where(~leaked(first))
    if others:
        # Each part has tasks of its own, so that no task holds two automata.
        key = F.sha2(F.col("text").cast("binary"), 256)
        found = reduce(DataFrame.union, [docs.select("text").where(leaked(p)).select(key.alias("_leaked")) for p in others])
        kept = kept.join(found.distinct(), F.coalesce(key, F.lit("")) == F.col("_leaked"), "left_anti")
    return kept
