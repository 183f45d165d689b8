"""The language of a text, by hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds
those of its letters: each is rotated by its place, then all are multiplied.
A text's profile is the sum over its trigrams, a language's the sum of its
texts' profiles at equal length. Random vectors of this size are nearly
orthogonal, so the cosine of two profiles tells how alike their trigrams are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.tables import read

DIMENSIONS = 1024
# Texts that each language is learned from, about; scoring covers every text.
MAX_TEXTS = 4_000
# Characters that are profiled together; a longer text is taken in pieces of this size.
PIECE_CHARS = 500_000
# Texts and different trigrams that are multiplied at once, which bounds a task's memory.
SLICE_TEXTS = 500
SLICE_TRIGRAMS = 8_192
FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"


@lru_cache(maxsize=200_000)
def _letter(code: int) -> int:
    """A character's lower-case letter, by number; 0 for what is no letter."""
    lower = chr(code).lower()[:1]
    return ord(lower) if lower.isalpha() else 0


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a letter, the same in every task. What is no letter counts as one more letter."""
    return np.random.Generator(np.random.PCG64(code)).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _trigram_vectors(letters: np.ndarray) -> np.ndarray:
    """One row for each row of three letters."""
    known, number = np.unique(letters, return_inverse=True)
    vectors = np.stack([letter_vector(int(c)) for c in known])
    first, middle, last = number.reshape(letters.shape).T
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[middle] * vectors[last]


def _pieces(texts: Iterator[str | None]) -> Iterator[tuple[int, str, bool, bool]]:
    """Each text's number and its pieces, and whether a piece starts or ends with a character of the next one.

    With one neighbour on each side, every trigram is whole in the piece that owns its middle.
    """
    for number, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE_CHARS):
            end = at + PIECE_CHARS
            yield number, text[max(0, at - 1) : end + 1], at > 0, end < len(text)


def _add(pieces: list[tuple[int, str, bool, bool]], into: np.ndarray) -> None:
    """Add the trigram vectors of all pieces to their texts' rows of ``into``."""
    numbers, texts, shared_start, shared_end = zip(*pieces)
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.flatnonzero(np.bincount(codes))
    letters, number = np.unique([0, *map(_letter, seen.tolist())], return_inverse=True)
    table = np.zeros(seen[-1] + 1, np.int64)
    table[seen] = number[1:]
    own = table[codes]

    # A trigram has a letter in its middle; its neighbours may be gaps between words.
    middle = own > 0
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = np.append(1, ends[:-1] + 1)
    middle[starts[list(shared_start)]] = False
    middle[ends[list(shared_end)] - 1] = False
    at = np.flatnonzero(middle)
    if not len(at):
        return
    n = len(letters)
    grams, gram = np.unique((own[at - 1] * n + own[at]) * n + own[at + 1], return_inverse=True)
    rows, row = np.unique(numbers, return_inverse=True)
    row = row[np.searchsorted(ends, at)]
    places = np.stack([grams // n**2, grams // n % n, grams % n], axis=1)
    for start in range(0, len(grams), SLICE_TRIGRAMS):
        vectors = _trigram_vectors(letters[places[start : start + SLICE_TRIGRAMS]])
        chosen = (gram >= start) & (gram < start + len(vectors))
        cell = row[chosen] * len(vectors) + gram[chosen] - start
        counts = np.bincount(cell, minlength=len(rows) * len(vectors)).reshape(len(rows), -1)
        into[rows] += counts.astype(np.float32) @ vectors.astype(np.float32)


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text, at length 1; all zeros for a text without a letter."""
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    waiting, chars = [], 0
    for piece in _pieces(texts):
        waiting.append(piece)
        chars += len(piece[1])
        if chars >= PIECE_CHARS or len(waiting) == SLICE_TEXTS:
            _add(waiting, found)
            waiting, chars = [], 0
    if waiting:
        _add(waiting, found)
    length = np.linalg.norm(found, axis=1, keepdims=True)
    return np.divide(found, length, out=found, where=length > 0)


def held_out(doc_id: Column) -> Column:
    """One of ``FOLDS`` parts of the documents, which is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages named in ``docs(doc_id, text, lang)``, sorted, and the profile of each.

    Each language is learned from about ``MAX_TEXTS`` of its texts, always the
    same ones, or from all if there are no more. Rows that are held out, or
    lack a text or a language, are not used. The profiles take four kilobytes
    a language.
    """
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.col("texts")) < MAX_TEXTS
    chosen = usable.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            found = profiles(list(batch["text"]))
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + found[rows].sum(axis=0, dtype=np.float64)
        # Rounded, so that the order in which sums arrive changes nothing.
        yield pd.DataFrame({"lang": list(sums), "sums": [np.round(s * 2**20).astype(np.int64) for s in sums.values()]})

    parts = chosen.mapInPandas(bundle, "lang string, sums array<long>").select("lang", F.posexplode("sums").alias("at", "part"))
    summed = parts.groupBy("lang", "at").agg(F.sum("part").alias("total"))
    rows = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "total"))).alias("sums")).orderBy("lang").collect()
    known = np.array([[total for _, total in r.sums] for r in rows], np.float64).reshape(len(rows), DIMENSIONS)
    length = np.linalg.norm(known, axis=1, keepdims=True)
    return [r.lang for r in rows], np.divide(known, length, out=np.zeros_like(known), where=length > 0)


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs(doc_id, text, lang)``.

    The language is the one whose profile has the greatest cosine with the
    text's, of equal ones the first by name, and ``score`` is that cosine, 0
    at least. It depends on the text alone. Null texts and texts without a
    letter are ``und`` with score 0, and so is every text if no language could
    be learned. A null ``doc_id`` is never held out.
    """
    languages, known = learn(docs)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = profiles(list(texts))
        cosines = found @ known.T.astype(np.float32) if languages else np.zeros((len(texts), 1))
        names = np.array([*languages, UNKNOWN], dtype=object)
        best = np.where(found.any(axis=1), cosines.argmax(axis=1), len(languages))
        score = np.where(best < len(languages), cosines.max(axis=1), 0)
        return pd.DataFrame({"lang_pred": names[best], "score": np.clip(score, 0, 1).astype(float)})

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), nearest("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the folder's own ``lang`` column."""
    return identify(read(spark, tables_dir, "documents"))
