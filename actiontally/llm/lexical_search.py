"""Ranked full-text search without an index of the documents.

All terms of the queries form one Aho-Corasick automaton. Each term is stored
between two spaces, and every text is reduced to its terms with spaces around
them, so the automaton reports whole terms only. One scan of the texts gives
how often each query term occurs in each document. A second, over those counts
alone, scores every document for every query and keeps each task's best.
Many queries are dealt into several automata of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiontally.llm.tables import read, stored

TOP = 50
# Term characters held by one automaton, of which a task has one (about 100 bytes of memory a character).
MAX_TERM_CHARS = 2_000_000
# Scores that a task holds at once: queries times documents.
SCORE_CELLS = 4_000_000
# Parts in which a query's best documents of all tasks are ranked before the last ranking.
RANK_PARTS = 64

_SPACES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
COUNTED = "doc_id long, terms long, found array<int>, times array<int>"


def plain(text: str | None) -> str:
    """A text's terms in lower case with spaces between; one character for each byte.

    Terms are runs of ASCII letters, digits and any character beyond ASCII;
    only A to Z change case.
    """
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACES).decode("latin-1")


class Queries:
    """Some of the queries: the terms of each, numbered, and their automaton."""

    def __init__(self, terms_of: list[set[str]]):
        self.numbers = {term: n for n, term in enumerate(sorted(set().union(*terms_of)))}
        pairs = sorted((self.numbers[t], q) for q, terms in enumerate(terms_of) for t in terms)
        self.by_term = {t: np.array([q for _, q in group]) for t, group in _grouped(pairs)}
        self.size = len(terms_of)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, number in self.numbers.items():
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found

    def count(self, text: str) -> Counter:
        """How often each query term occurs in a ``plain`` text."""
        return Counter(map(itemgetter(1), self.automaton.iter(f" {text} "))) if self.numbers else Counter()


def _grouped(pairs: list[tuple[int, int]]) -> Iterator[tuple[int, list]]:
    start = 0
    for at in range(1, len(pairs) + 1):
        if at == len(pairs) or pairs[at][0] != pairs[start][0]:
            yield pairs[start][0], pairs[start:at]
            start = at


def _dealt(items: DataFrame) -> Iterator[tuple[list, int, Broadcast]]:
    """Ids, number of terms and ``Queries`` of parts of up to ``MAX_TERM_CHARS``; the driver holds one part at a time."""

    def part() -> tuple[list, int, Broadcast]:
        queries = Queries(terms_of)
        return ids, len(queries.numbers), items.sparkSession.sparkContext.broadcast(queries)

    ids: list = []
    terms_of: list[set[str]] = []
    chars = 0
    rows = items.groupBy("item_id").agg(F.array_sort(F.collect_set("text")).alias("texts"))
    for item_id, texts in rows.toLocalIterator():
        terms = {term for text in texts for term in plain(text).split(" ") if term}
        size = sum(map(len, terms))
        if ids and chars + size > MAX_TERM_CHARS:
            yield part()
            ids, terms_of, chars = [], [], 0
        ids.append(item_id)
        terms_of.append(terms)
        chars += size
    if ids:
        yield part()


def _counted(docs: DataFrame, queries: Broadcast) -> DataFrame:
    """Per document: its id, number of terms, and the query terms found with how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, sizes, found, times = [], [0], [], []
            for text in batch.column("text"):
                terms = plain(text.as_py())
                counts = queries.value.count(terms)
                totals.append(len(terms.split()))
                found.extend(counts.keys())
                times.extend(counts.values())
                sizes.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(v, pa.int32())) for v in (found, times)]
            columns = [batch.column("doc_id"), pa.array(totals, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "terms", "found", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTED)


def _merged(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores with their ids, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


def _best(counted: DataFrame, queries: Broadcast, weights: np.ndarray, docs: int, terms: int, top: int) -> DataFrame:
    """``(query, score, doc_id)``: the ``top`` documents of each task for each query, by its number."""

    def block(frame: dict[str, np.ndarray], ids: np.ndarray, best: list) -> None:
        scores = np.zeros((queries.value.size, len(ids)), np.int64)
        order = np.argsort(frame["term"], kind="stable")
        term, row, gain = (frame[c][order] for c in ("term", "row", "gain"))
        edges = np.flatnonzero(np.diff(term, prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:]):
            scores[queries.value.by_term[term[start]][:, None], row[start:end]] += gain[start:end]
        # Once a query has enough documents, only those that reach its last one matter.
        least = np.array([s[-1] if len(s) == top else 1 for s, _ in best])
        query, doc = np.nonzero(scores >= least[:, None])
        numbers, starts = np.unique(query, return_index=True)
        for q, start, end in zip(numbers, starts, [*starts[1:], len(query)]):
            chosen = doc[start:end]
            best[q] = _merged(np.append(best[q][0], scores[q, chosen]), np.append(best[q][1], ids[chosen]), top)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in range(queries.value.size)]
        width = max(1, SCORE_CELLS // queries.value.size)
        for batch in batches:
            for at in range(0, len(batch), width):
                part = batch.slice(at, width)
                # 100 - 50 + 50 times the length over the mean length, rounded down; whole numbers of any size.
                lengths = [50 + 50 * n * docs // terms for n in part.column("terms").to_pylist()]
                found, times = part.column("found"), part.column("times")
                row = np.repeat(np.arange(len(part)), np.diff(found.offsets.to_numpy()))
                term, tf = found.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * np.array(lengths, np.int64)[row]))
                block({"term": term, "row": row, "gain": gain}, part.column("doc_id").to_numpy(), best)
        columns = [np.repeat(np.arange(len(best)), [len(s) for s, _ in best]), *(np.concatenate(c) for c in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "score", "doc_id"])

    return counted.mapInArrow(score, "query long, score long, doc_id long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text)`` for each query of ``items(item_id, text)``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, highest
    scores first and equal ones by ascending ``doc_id``. A rare term weighs
    more, repeats of a term count less and less, and long documents need more
    of them. Only documents that share a term with the query are listed.

    Null texts have no terms. Items with the same id, or with none, are one
    query with the terms of all. Every row of ``docs`` is a document; rows
    without an id count for the weights of terms, but cannot be listed.
    The texts are scanned once per ``MAX_TERM_CHARS`` of distinct query terms.
    """
    spark = docs.sparkSession
    results = [spark.createDataFrame([], items.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).schema)]
    for ids, n_query_terms, queries in _dealt(items):
        counted = stored(_counted(docs, queries), "query-terms")
        n_docs, n_terms = counted.where("terms > 0").agg(F.count(F.lit(1)), F.sum("terms")).first()
        if not n_docs:
            break
        weights = np.zeros(n_query_terms, np.int64)
        for term, holders in counted.select(F.explode("found").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
        best = _best(counted.where("doc_id is not null"), queries, weights, n_docs, n_terms, top)
        names = spark.createDataFrame(list(enumerate(ids)), items.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        results.append(best.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    highest = [F.desc("score"), F.col("doc_id")]
    # A query's rows of all tasks are first cut down in parts, so that no task ranks them all.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS))
    first = F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*highest))
    last = F.row_number().over(Window.partitionBy("item_id").orderBy(*highest))
    short = reduce(DataFrame.union, results).withColumn("part", part).withColumn("place", first).where(F.col("place") <= top)
    return short.withColumn("rank", last).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that answer each item of the folder's ``benchmark`` best."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
