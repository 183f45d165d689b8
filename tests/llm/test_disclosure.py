"""All names, addresses and numbers here are made up for the tests."""

import random
import re

from actiontally.llm.disclosure import find_disclosures, personal_data, sanitise

SCHEMA = "doc_id long, text string"


def plain_personal_data(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_patterns_equal_plain_versions():
    rng = random.Random(1)
    pieces = ["a.b", "@", "x-1.de", ".", " ", "-", "+49 (30) 123-4567", "10.0.0.1", "256", "4111 1111 1111 1111", "7", "é", "a@b.c@d.e", "001.2.3.4.5"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 12)))
        assert personal_data(text) == plain_personal_data(text), text


def test_long_runs_take_linear_time():
    assert personal_data("a" * 300_000 + " @ " + "1" * 300_000 + ".") == []


def made_docs():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    prose = lambda: " ".join(word() for _ in range(8))
    texts = [f"{prose()} Zorvath +49 30 1234567 {prose()}" for _ in range(6)]
    texts += [f"{prose()} common x@example.com {prose()}" for _ in range(4)] + [f"common {prose()}" for _ in range(20)]
    copied = f"{prose()} Quendle 10.1.2.3 {prose()}"
    return texts + [copied] * 9 + [f"about zorvath {prose()}", None, ""]


def test_only_terms_that_point_to_one_value_are_found(spark):
    texts = made_docs()
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_disclosures(docs).collect()}
    assert len(found) == len(texts)
    assert found[0] == [("phone", "+49 30 1234567"), ("remove", "Zorvath")]
    assert found[len(texts) - 3] == [("remove", "zorvath")]
    assert {t for spans in found.values() for k, t in spans if k in ("remove", "general")} == {"Zorvath", "zorvath"}
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert "[phone]" in clean[0] and "Zorvath" not in clean[0] and clean[len(texts) - 2] is None


def test_little_evidence_counts_less_but_counts(spark):
    texts = ["ask Brimwald +49 30 7654321 today", "later brimwald slept", "Ostrava a@b.example", "near ostrava c@d.example", "over ostrava"]
    texts += [f"{w} Tellmont +49 40 1112223 {w}" for w in ("red", "blue")]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {(s.kind, texts[r.doc_id][s.start : s.end]) for r in find_disclosures(docs).collect() for s in r.spans}
    assert {f for f in found if f[0] in ("general", "remove")} == {("general", t) for t in ("Brimwald", "brimwald", "Tellmont")}


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (None, "x"), (1, None)]
    found = find_disclosures(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(len(r.spans) for r in found) == [0, 0, 1, 1]
    assert find_disclosures(spark.createDataFrame([], SCHEMA)).collect() == []
