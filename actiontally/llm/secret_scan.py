"""Find credentials in documents, by their form and by the randomness of their characters.

Known forms are matched by patterns. Any other token that mixes letters and
digits is a candidate. Its encoding is inferred from its characters, and a
battery of tests asks whether it could have been drawn at random from that
alphabet: a chi-squared test of uniform symbols, a runs test around the middle
of the alphabet, and a test of correlation between neighbouring symbols.

Short tokens give these tests little to go by, so passing them is not enough. A
candidate must also be unlike composed text: the chance that words and numbers
of the corpus spell it is compared with that of a random draw. Many candidates
are tested, so this evidence is called by false-discovery control, separately
for each range of lengths. It bounds the composed tokens among those reported
as ``random``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.spans import SPANS, count_kind, in_order, of_kinds, spelled
from actiontally.llm.tables import read, stored

KINDS = ("assign", "access", "hex")
FOUND_KINDS = (*KINDS, "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED = 8

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
# Alphabets of encodings, from the narrowest; a token has the first that holds all its characters.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
# Largest expected share of composed tokens among those reported as random.
FALSE_DISCOVERY = 0.01
# Share of truly random tokens that the battery may turn down.
TURNED_DOWN = 0.01
# Probabilities are kept as halvings of one, up to this many.
MOST_HALVINGS = 60

# Symbols of composed text: each letter, any digit, and anything else, which parts words.
DIGIT, BREAK = 26, 27
SYMBOLS = 28
SYMBOL_OF = np.full(256, BREAK)
SYMBOL_OF[ord("a") : ord("z") + 1] = np.arange(26)
SYMBOL_OF[ord("A") : ord("Z") + 1] = np.arange(26)
SYMBOL_OF[ord("0") : ord("9") + 1] = DIGIT
# Composed tokens start a new part without a mark between, or change case, at this share of their symbols, as in
# camel case; this share of parts are numbers, which go on with another digit half of the time.
NEW_PART = 1 / 8
CASE_CHANGE = 1 / 4
NUMBER = 1 / 4


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def encoding(body: str) -> str | None:
    """The narrowest alphabet with all the characters; none for a token that doesn't mix letters and digits."""
    if not re.search("[0-9]", body) or not re.search("[A-Za-z]", body):
        return None
    return next((a for a in ALPHABETS if set(body) <= set(a)), None)


def randomness(token: str) -> float:
    """The probability that random symbols of the token's encoding look at least as uneven; 0 if it has none."""
    body = token.rstrip("=")
    alphabet = encoding(body)
    if alphabet is None:
        return 0.0
    codes = np.array([alphabet.index(c) for c in body], float)
    n, size = len(codes), len(alphabet)
    # Neighbouring symbols share a bin, so that each bin expects five or more.
    bins = max(2, min(size, n // 5))
    edges = np.arange(bins + 1) * size // bins
    expected = np.diff(edges) * n / size
    chi = float(((np.histogram(codes, edges)[0] - expected) ** 2 / expected).sum())
    spread = 2 / (9 * (bins - 1))
    uniform = 0.5 * math.erfc(((chi / (bins - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    high = codes >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    mean = 2 * a * b / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    runs = _two_sided((1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(variance)) if variance > 0 else 0.0
    centred = codes - codes.mean()
    power = float((centred**2).sum())
    serial = _two_sided((float((centred[1:] * centred[:-1]).sum()) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uniform, runs, serial))


def symbol_pairs(texts) -> np.ndarray:
    """How often each symbol follows each other one, as a flat array; every text starts after a break."""
    symbols = SYMBOL_OF[np.frombuffer("".join(f" {t}" for t in texts if t).encode("utf-8", "replace"), np.uint8)]
    return np.bincount(symbols[:-1] * SYMBOLS + symbols[1:], minlength=SYMBOLS**2)


def spelling_bits(pairs: np.ndarray) -> np.ndarray:
    """For each symbol and the next, minus the binary logarithm of the chance that composed text goes on so.

    How letters follow each other is learned from ``pairs``; numbers and marks have fixed shares.
    """
    counts = pairs.reshape(SYMBOLS, SYMBOLS).astype(float)
    part = np.zeros(SYMBOLS)
    part[:DIGIT] = counts[BREAK, :DIGIT] + 0.5
    part *= (1 - NUMBER) / part.sum()
    part[DIGIT] = NUMBER
    marked = 0.9 * part
    marked[BREAK] += 0.1
    chance = (counts + marked) / (counts.sum(axis=1, keepdims=True) + 1)
    chance[BREAK] = marked
    chance[DIGIT] = marked / 2
    chance[DIGIT, DIGIT] += 1 / 2
    chance = (1 - NEW_PART) * chance + NEW_PART * part
    chance[:, DIGIT] /= 10
    # Tokens part words by one of four marks.
    chance[:, BREAK] /= 4
    return -np.log2(chance)


def unlikeness(token: str, bits: np.ndarray) -> float:
    """By how many halvings composed text is less likely to spell the token than a random draw is.

    A composed token reaches ``h`` with a probability of at most ``2 ** -h``,
    whatever its length, as the mean ratio of the two chances is at most one.
    """
    body = token.rstrip("=")
    alphabet = encoding(body)
    if alphabet is None:
        return 0.0
    symbols = SYMBOL_OF[np.frombuffer(f" {body}".encode(), np.uint8)]
    cases = [c.isupper() for c in body if c.isalpha()]
    changes = sum(a != b for a, b in zip(cases, cases[1:]))
    composed = float(bits[symbols[:-1], symbols[1:]].sum()) + 1
    composed -= changes * math.log2(CASE_CHANGE) + (len(cases) - 1 - changes) * math.log2(1 - CASE_CHANGE)
    return composed - len(body) * math.log2(len(alphabet)) - math.log2(len(ALPHABETS))


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known forms, leftmost first and without overlap within a form."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[re.Match]:
    """Tokens that mix letters and digits and touch no known secret."""
    starts = sorted((start, end) for _, start, end in known)
    furthest = list(accumulate((end for _, end in starts), max, initial=0))
    return [
        m
        for m in CANDIDATE.finditer(text)
        if furthest[bisect_left(starts, (m.end(),))] <= m.start() and encoding(m[0].rstrip("="))
    ]


def _count_pairs(batches):
    total = np.zeros(SYMBOLS**2, np.int64)
    for batch in batches:
        total += symbol_pairs(batch["text"])
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"pair": seen, "n": total[seen]})


def _scanner(bits: np.ndarray):
    def scan(batches):
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                known = known_secrets(text)
                found = []
                for m in candidates(text, known):
                    halvings = min(MOST_HALVINGS, max(0, int(unlikeness(m[0], bits))))
                    if halvings and randomness(m[0]) < TURNED_DOWN:
                        halvings = 0
                    found.append((m.start(), m.end(), len(m[0]).bit_length(), halvings))
                out.append((doc_id, known, found))
            yield pd.DataFrame(out, columns=["doc_id", "known", "candidates"], dtype=object)

    return scan


def random_from(counts: dict[int, dict[int, int]], rate: float = FALSE_DISCOVERY) -> dict[int, int]:
    """By length range, the number of halvings from which a candidate is reported as random.

    ``counts`` has the candidates by length range and halvings. The cut is the
    lowest at which the composed tokens expected beyond it are at most ``rate``
    of all candidates found there (the Benjamini-Hochberg rule).
    """
    cuts = {}
    for length, by_halvings in counts.items():
        total = sum(by_halvings.values())
        beyond = lambda h: sum(n for k, n in by_halvings.items() if k >= h)
        cuts[length] = next((h for h in range(1, MOST_HALVINGS + 1) if total * 2.0**-h <= rate * beyond(h)), MOST_HALVINGS + 1)
    return cuts


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    Each span has its ``kind`` and its character offsets, end exclusive; they
    are sorted by start, then kind. A null text is empty and has none. What
    composed text looks like is learned from all texts of ``docs``, so among a
    few words no token is called random.
    """
    pairs = np.zeros(SYMBOLS**2, np.int64)
    # At most one row per pair of symbols.
    for pair, n in docs.select("text").mapInPandas(_count_pairs, "pair int, n long").groupBy("pair").sum("n").collect():
        pairs[pair] = n
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, known {SPANS}, candidates array<struct<start:int,end:int,length:int,halvings:int>>"
    scan = _scanner(spelling_bits(pairs))
    scanned = stored(docs.select("doc_id", "text").mapInPandas(scan, schema), "secret-candidates")
    counts: dict[int, dict[int, int]] = {}
    # At most one row per length range and number of halvings.
    for r in scanned.select(F.explode("candidates").alias("c")).groupBy("c.length", "c.halvings").count().collect():
        counts.setdefault(r[0], {})[r[1]] = r[2]
    cuts = random_from(counts, rate)
    drawn = F.transform(
        F.filter("candidates", lambda c: _reaches_cut(c, cuts)),
        lambda c: F.struct(F.lit("random").alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )
    order = F.array(*[F.lit(k) for k in FOUND_KINDS])
    return scanned.select(
        "doc_id", in_order(F.concat("known", drawn), lambda s: (s["start"], F.array_position(order, s["kind"]))).alias("spans")
    )


def _reaches_cut(candidate, cuts: dict[int, int]):
    cut = F.lit(MOST_HALVINGS + 1)
    for length, halvings in cuts.items():
        cut = F.when(candidate["length"] == length, halvings).otherwise(cut)
    return candidate["halvings"] >= cut


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each known form, their digest, and all spans."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    known = of_kinds(F.col("spans"), KINDS)
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spelled(known), 256).alias("base_sha256"),
        spelled(F.col("spans")).alias("spans"),
    )
