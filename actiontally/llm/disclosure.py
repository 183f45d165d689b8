"""Find personal data, and the words that give away whom it belongs to.

Addresses and numbers are matched by patterns. Removing them is not enough if
words that stay behind identify the same person: a rare name that stands next
to one phone number again and again points to it wherever it is written. The
corpus itself tells how strongly. Of all occurrences of a term, the share next
to one and the same address or number is the chance of naming it from the term
alone. The fewer different places a term is seen in, the closer that chance is
taken to even odds. Terms above one threshold are removed, and those above a
lower one are replaced by what kind of thing they point to. A term whose every
use is in one passage, next to the value, links no other text to it and stays.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.spans import SPANS, count_kind, in_order, of_kinds, spelled
from actiontally.llm.tables import read, stored

KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("general", "remove")
# Words on either side of an address or number that are said to stand next to it.
NEAR_WORDS = 5
GENERALISE_FROM = 0.5
REMOVE_FROM = 0.8
# Bits of the table that thins out words before they are counted (1 MB).
SIEVE_BITS = 1 << 23

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str):
    """Matches of ``[local]+@domain(.domain)+``, found from each ``@`` outwards."""
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        domain = _DOMAIN.match(text, at)
        before = text[free:at]
        size = len(before) - len(before.rstrip(_LOCAL))
        free = at = at + 1
        if domain and size:
            yield at - 1 - size, domain.end()
            free = domain.end()


def _luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """Spans of addresses and numbers by kind, each leftmost first and without overlap."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = list(map(int, _DIGIT.findall(m[0]))) if m.end() - m.start() >= 16 else []
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _sieve_place(term: str) -> int:
    return zlib.crc32(term.encode("utf-8", "surrogatepass")) % SIEVE_BITS


def _neighbours(text: str, found: list[tuple[str, int, int]]):
    """``(term, value, surroundings)`` for the terms next to each found span."""
    for kind, start, end in found:
        before = text[max(0, start - 40 * NEAR_WORDS) : start].lower()
        after = text[end : end + 40 * NEAR_WORDS].lower()
        terms = _TERM.findall(before)[-NEAR_WORDS:] + _TERM.findall(after)[:NEAR_WORDS]
        surroundings = zlib.crc32(" ".join(terms).encode("utf-8", "surrogatepass"))
        for term in terms:
            yield term, f"{kind}:{text[start:end]}", surroundings


def _find(batches):
    for batch in batches:
        out = []
        for doc_id, doc, twin, text in zip(batch["doc_id"], batch["doc"], batch["twin"], batch["text"]):
            found = personal_data(text)
            out.append((doc_id, doc, twin, found, list(_neighbours(text, found))))
        yield pd.DataFrame(out, columns=["doc_id", "doc", "twin", "found", "near"], dtype=object)


def _sieve(terms: DataFrame) -> bytes:
    """A table of ``SIEVE_BITS`` bits, however many terms there are, in which each term's place is set."""

    def places(batches):
        bits = np.zeros(SIEVE_BITS // 8, np.uint8)
        for batch in batches:
            for place in map(_sieve_place, batch["term"]):
                bits[place >> 3] |= 1 << (place & 7)
        yield pd.DataFrame({"byte": (used := np.flatnonzero(bits)), "bits": bits[used]})

    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    for r in terms.mapInPandas(places, "byte int, bits int").groupBy("byte").agg(F.bit_or("bits")).toLocalIterator():
        sieve[r[0]] = r[1]
    return sieve.tobytes()


def _sifted(terms: list[str], sieve: bytes) -> set[str]:
    """The terms whose place in the sieve is set: all that are wanted, and a few others."""
    return {t for t in set(terms) if sieve[(p := _sieve_place(t)) >> 3] >> (p & 7) & 1}


def _count_uses(sieve: bytes):
    def run(batches):
        for batch in batches:
            uses: Counter[str] = Counter()
            for text in batch["text"]:
                terms = _TERM.findall(text.lower())
                if wanted := _sifted(terms, sieve):
                    uses.update(t for t in terms if t in wanted)
            yield pd.DataFrame(list(uses.items()), columns=["term", "uses"])

    return run


def _find_places(sieve: bytes):
    def run(batches):
        for batch in batches:
            out = []
            for doc, twin, text in zip(batch["doc"], batch["twin"], batch["text"]):
                # Lower-casing can change a text's length, so offsets are taken from the original.
                if wanted := _sifted(_TERM.findall(text.lower()), sieve):
                    out += [(doc, twin, t, *m.span()) for m in _TERM.finditer(text) if (t := m[0].lower()) in wanted]
            yield pd.DataFrame(out, columns=["doc", "twin", "term", "start", "end"])

    return run


def find_disclosures(
    docs: DataFrame, generalise_from: float = GENERALISE_FROM, remove_from: float = REMOVE_FROM
) -> DataFrame:
    """``(doc_id, doc, twin, spans)`` for every row of ``docs(doc_id, text)``.

    Spans are of a kind of personal data, or of a term that discloses some:
    ``general`` where it is to be generalised, ``remove`` where removed. They
    have character offsets, end exclusive, and are sorted by kind, then start.
    ``doc`` and ``twin`` name the row. A null text is empty. Terms count in
    the whole corpus, repeated rows included, but copies of one passage are
    the same surroundings.
    """
    text = F.coalesce("text", F.lit(""))
    named = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), F.xxhash64(text).alias("twin"), text.alias("text")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    near = "array<struct<term:string,value:string,surroundings:long>>"
    found = stored(named.mapInPandas(_find, f"doc_id {kind}, doc long, twin long, found {SPANS}, near {near}"), "personal-data")
    pairs = (
        found.select(F.explode("near").alias("n"))
        .groupBy("n.term", "n.value", "n.surroundings")
        .agg(F.count(F.lit(1)).alias("together"))
        .groupBy("term", "value")
        .agg(F.count(F.lit(1)).alias("surroundings"), F.sum("together").alias("together"))
    )
    # A common term stands next to many values, but with few different counts.
    together = stored(pairs.select("term", "surroundings", "together").distinct(), "terms-near-data")
    uses = named.select("text").mapInPandas(_count_uses(_sieve(together)), "term string, uses long")
    share = F.col("together") / F.greatest("uses", "together")
    places_seen = F.col("surroundings") + F.greatest(F.col("uses") - F.col("together"), F.lit(0))
    chance = 0.5 + (share - 0.5) * (1 - 1 / places_seen)
    disclosing = stored(
        uses.groupBy("term")
        .agg(F.sum("uses").alias("uses"))
        .join(together, "term")
        .where(places_seen > 1)
        .groupBy("term")
        .agg(F.max(chance).alias("chance"))
        .where(F.col("chance") >= generalise_from)
        .select("term", F.when(F.col("chance") >= remove_from, "remove").otherwise("general").alias("kind")),
        "disclosing-terms",
    )
    places = named.drop("doc_id").mapInPandas(
        _find_places(_sieve(disclosing)), "doc long, twin long, term string, start int, end int"
    )
    by_doc = (
        places.join(disclosing, "term").groupBy("doc", "twin").agg(F.collect_set(F.struct("kind", "start", "end")).alias("terms"))
    )
    order = F.array(*[F.lit(k) for k in (*KINDS, *TERM_KINDS)])
    spans = F.concat("found", F.coalesce("terms", F.array().cast(SPANS)))
    return found.join(by_doc, ["doc", "twin"], "left").select(
        "doc_id", "doc", "twin", in_order(spans, lambda s: (F.array_position(order, s["kind"]), s["start"])).alias("spans")
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with personal data and disclosing terms replaced or removed.

    Personal data becomes its kind in brackets, a generalised term ``[name]``;
    of overlapping spans, the one that starts first decides.
    """
    text = F.coalesce("text", F.lit(""))
    named = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"), F.xxhash64(text).alias("twin"))
    spans = find_disclosures(docs).select("doc", "twin", "spans").dropDuplicates(["doc", "twin"])

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            parts, at = [], 0
            for s in sorted(found, key=lambda s: (s["start"], -s["end"])) if text else ():
                if s["start"] >= at:
                    instead = {"remove": "", "general": "[name]"}.get(s["kind"], f"[{s['kind']}]")
                    parts += [text[at : s["start"]], instead]
                    at = s["end"]
            out.append(text and "".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    return named.join(spans, ["doc", "twin"]).select("doc_id", replaced("text", "spans").alias("text"))


def document_disclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data of each kind, its digest, and all spans."""
    found = find_disclosures(read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("spans"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spelled(of_kinds(F.col("spans"), KINDS)), 256).alias("base_sha256"),
        spelled(F.col("spans")).alias("spans"),
    )
