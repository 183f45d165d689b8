"""Find where a text repeats itself: stretches of words with a period.

A run with period q equals itself q words on. At each dyadic scale the text is
cut into blocks of b words, and each block is sought 2b to 4b words further on.
Of the numbers that stand for words, the squared differences between block and
window are summed by a convolution, done as a number-theoretic transform in a
prime field; a sum of zero marks an occurrence. The distances found are seeds:
the words themselves are then compared from there outwards, which gives a
run's exact ends. Distances too short for blocks are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
# Runs with a shorter period are found by comparing all words at that distance.
SHORT_PERIODS = 16
# Words searched together, unless one text has more.
BATCH_WORDS = 500_000
# Numbers transformed at once, which bounds a task's memory.
TRANSFORM_CELLS = 1 << 20

# A prime that allows transforms of up to 2^27 numbers, and a generator of its multiplicative group.
PRIME, GENERATOR = 2_013_265_921, 31

FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, where ``count`` is a power of two."""
    found = np.ones(1, np.int64)
    while len(found) < count:
        found = np.append(found, found * pow(base, len(found), PRIME) % PRIME)
    return found


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; its length is a power of two."""
    count, size = rows.shape
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = _powers(pow(root, -1, PRIME) if inverse else root, max(1, size // 2))
    now, half = rows % PRIME, size // 2
    while half:
        # Halves are added and subtracted; results of both kinds take turns, which leaves them in order.
        first, second = now[:, : size // 2].reshape(count, half, -1), now[:, size // 2 :].reshape(count, half, -1)
        turned = (first - second) % PRIME * powers[:: size // 2 // half, None] % PRIME
        now = np.stack([(first + second) % PRIME, turned], axis=2).reshape(count, size)
        half //= 2
    return now * pow(size, -1, PRIME) % PRIME if inverse else now


def _occurrences(code: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of ``size`` words recurs ``2 * size`` to ``4 * size - 1`` words on: blocks' starts and distances.

    Sums of squared differences are kept modulo the prime: no occurrence is
    missed, and the rare other sum that comes out as zero is left to the
    comparison of words.
    """
    # No word has the number 0, which stands past the end.
    code = np.append(code, np.zeros(5 * size, np.int64))
    ahead = np.arange(3 * size - 1)
    lags = np.arange(2 * size)
    found = []
    step = max(1, TRANSFORM_CELLS // (4 * size))
    for at in range(0, len(starts), step):
        some = starts[at : at + step, None]
        block = np.zeros((len(some), 4 * size), np.int64)
        window = np.zeros_like(block)
        # Turned back to front, the block's convolution with the window is their correlation.
        block[:, :size] = code[some + np.arange(size)[::-1]]
        window[:, : len(ahead)] = code[some + 2 * size + ahead]
        both = transform(transform(block) * transform(window) % PRIME, inverse=True)[:, size - 1 + lags]
        sums = np.cumsum(np.pad(window**2 % PRIME, ((0, 0), (1, 0))), axis=1)
        squares = (block**2 % PRIME).sum(axis=1, keepdims=True) + sums[:, lags + size] - sums[:, lags]
        row, lag = np.nonzero((squares - 2 * both) % PRIME == 0)
        found.append((some[row, 0], lag + 2 * size))
    starts, distances = zip(*found) if found else ([np.empty(0, np.int64)], [np.empty(0, np.int64)])
    return np.concatenate(starts), np.concatenate(distances)


def _equal_stretch(word: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on (back, if ``step`` is -1) equal those ``distance`` further on."""
    length = np.zeros(len(at), np.int64)
    going, width = np.arange(len(at)), 16
    while len(going):
        here = at[going, None] + step * (length[going, None] + np.arange(width))
        there = here + distance[going, None]
        inside = (here >= 0) & (there < len(word))
        same = inside & (word[np.where(inside, here, 0)] == word[np.where(inside, there, 0)])
        equal = np.where(same.all(axis=1), width, same.argmin(axis=1))
        length[going] += equal
        going = going[equal == width]
        # Few stretches are long; the rest end within the first words.
        width = min(2 * width, max(16, TRANSFORM_CELLS // max(1, len(going))))
    return length


def _short(word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Starts and lengths of stretches with each period below ``SHORT_PERIODS``."""
    for period in range(1, min(SHORT_PERIODS, len(word))):
        edges = np.flatnonzero(np.diff(word[:-period] == word[period:], prepend=False, append=False))
        yield edges[::2], edges[1::2] - edges[::2] + period, period


def _covered(found: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each stretch from ``start`` to ``end`` lies in one of the runs, which are sorted by start."""
    reach = np.append(0, np.maximum.accumulate(found[:, 0] + found[:, 1]))
    return reach[np.searchsorted(found[:, 0], start, side="right")] >= end


def runs(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period, by start, then period.

    ``word`` numbers the words of all texts in a row so that words of
    different texts never have the same number; ``text`` is each one's text.
    """
    found = [np.stack([s, n, np.full(len(s), p)], axis=1) for s, n, p in _short(word)]
    found = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    found = found[found[:, 1] >= np.maximum(MIN_LENGTH, 2 * found[:, 2])]
    order = np.argsort(word, kind="stable")
    # How far on each word comes next: a block can only recur where all its words do.
    onward = np.full(len(word), len(word))
    again = word[order[1:]] == word[order[:-1]]
    onward[order[:-1][again]] = np.diff(order)[again]
    code = np.random.default_rng(7).integers(1, PRIME, len(word))[word]
    longest = np.bincount(text).max(initial=0)
    size = SHORT_PERIODS // 2
    while 4 * size <= longest:
        starts = np.arange(0, len(word) - size + 1, size)
        starts = starts[np.maximum.reduceat(onward, starts) < 4 * size]
        # Inside a run with a period of up to a block, a block recurs at that run's distances only.
        inner = found[found[:, 2] <= size]
        inner = inner[np.argsort(inner[:, 0])]
        at, distance = _occurrences(code, starts[~_covered(inner, starts, starts + 5 * size)], size)
        new = ~_covered(inner, at, at + distance + size)
        at, distance = at[new], distance[new]
        # Seeds of one run lie at one distance, a block apart; the first of them stands for all.
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        first = (np.diff(distance, prepend=-1) != 0) | (np.diff(at, prepend=-1) != size)
        at, distance = at[first], distance[first]
        after = _equal_stretch(word, at, distance, 1)
        before = _equal_stretch(word, at - 1, distance, -1)
        more = np.stack([at - before, before + after + distance, distance], axis=1)
        more = more[(after >= size) & (before + after >= distance)]
        found = np.concatenate([found, np.unique(more, axis=0)])
        size *= 2
    # A run also repeats at multiples of its period; the least one is it.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.any(np.diff(found[:, :2], axis=0, prepend=-1) != 0, axis=1)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _described(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple], str]]:
    """Each text's runs, and its kept words joined by one space."""
    sizes = np.array([len(t) for t in texts])
    words = np.array([w for t in texts for w in t], dtype=object)
    text = np.repeat(np.arange(len(texts)), sizes)
    number, known = pd.factorize(words)
    word = np.unique(text * len(known) + number, return_inverse=True)[1]
    found = runs(word, text)
    start, length, period = found.T
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    keep = np.cumsum(depth)[:-1] == 0
    ends = np.cumsum(sizes)
    of_text = np.searchsorted(start, [0, *ends])
    for at, (first, last) in enumerate(zip(ends - sizes, ends)):
        own = found[of_text[at] : of_text[at + 1]] - [first, 0, 0]
        yield own.tolist(), b" ".join(words[first:last][keep[first:last]]).decode("utf-8", "surrogatepass")


def _batched(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    waiting, count = [], 0
    for text in texts:
        # White space is a blank or a control character from tab to carriage return, as for bytes.
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if waiting and count + len(words) > BATCH_WORDS:
            yield waiting
            waiting, count = [], 0
        waiting.append(words)
        count += len(words)
    if waiting:
        yield waiting


def periodic_runs(text: Column) -> Column:
    """``runs`` and ``collapsed`` of each text.

    A run is a stretch of words with least period ``period``, at least 12
    words and two periods long, that no neighbouring word extends. Words are
    numbered from 0 and end at ASCII white space. Runs are listed by start,
    then period. ``collapsed`` has one space between its words and leaves out
    those that any run repeats, all but its first period. Null and empty texts
    have no runs and an empty ``collapsed``.
    """

    @F.pandas_udf(FOUND)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        rows = [row for batch in _batched(texts) for row in _described(batch)]
        lists = [[dict(zip(("start", "length", "period"), run)) for run in found] for found, _ in rows]
        return pd.DataFrame({"runs": pd.Series(lists, dtype=object), "collapsed": pd.Series([c for _, c in rows], dtype=object)})

    return of_batch(text)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs(doc_id, text)``; see ``periodic_runs``."""
    return docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
