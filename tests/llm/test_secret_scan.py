"""All credentials here are made up for the tests."""

import random
import string

from actiontally.llm.secret_scan import (
    candidates,
    find_secrets,
    known_secrets,
    random_from,
    randomness,
    spelling_bits,
    symbol_pairs,
    unlikeness,
)

SCHEMA = "doc_id long, text string"
WORDS = """the quick report of last year was written by people who count every user and each file that their
service handles while another group keeps storage small because old data has little value for most readers
update component version final account settings value request order handler image backup customer server""".split()


def composed_token(rng, size):
    """Words and numbers joined by marks or by capitals."""
    style = rng.choice(["_", "-", ""])
    parts = []
    while len(style.join(parts)) < size:
        word = rng.choice(WORDS) if rng.random() < 0.8 else str(rng.randrange(3000))
        parts.append(word if style else word.capitalize())
    return style.join([*parts, str(rng.randrange(100))])


def made_token(rng, size=40, letters=string.ascii_letters + string.digits):
    return "".join(rng.choice(letters) for _ in range(size))


def test_known_forms():
    text = "é Api_Key = 'abcdefgh' token: short AKIA0123456789AB " + "0a" * 16 + " password=token:abcdefghij " + "ab" * 15
    found = [(k, text[a:b]) for k, a, b in known_secrets(text)]
    assert found == [("assign", "Api_Key = 'abcdefgh"), ("access", "AKIA0123456789AB"), ("hex", "0a" * 16)]
    assert known_secrets("") == []


def test_random_tokens_pass_and_composed_ones_fail():
    rng = random.Random(1)
    drawn = [randomness(made_token(rng)) for _ in range(400)]
    assert sum(p < 0.05 for p in drawn) < 40
    assert randomness("component_component_component_1") < 1e-3
    assert randomness("a" * 40 + "1") < 1e-6
    assert randomness("justalongwordwithoutanydigits") == 0


def test_cut_follows_false_discovery_rule():
    assert random_from({6: {0: 50, 1: 25, 2: 13, 30: 100}}, 0.01) == {6: 8}
    assert random_from({5: {0: 10}}) == {5: 61}


def test_few_composed_tokens_are_reported_at_any_length(spark):
    rng = random.Random(5)
    rows, made = [], {}
    for i in range(6000):
        size = rng.choice([14, 20, 28, 40])
        drawn = i % 10 == 0
        token = made_token(rng, size) if drawn else composed_token(rng, size)
        made[i] = drawn, size, bool(candidates(token, []))
        rows.append((i, " ".join(rng.choice(WORDS) for _ in range(30)) + " " + token))
    found = {r.doc_id for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).where("size(spans) > 0").collect()}
    wrong = sum(not made[i][0] for i in found)
    assert wrong <= 0.01 * len(found)
    for size in (14, 20, 28, 40):
        random_ones = [i for i, (drawn, n, mixed) in made.items() if drawn and n == size and mixed]
        assert sum(i in found for i in random_ones) > 0.9 * len(random_ones), size


def test_composed_text_rarely_seems_drawn():
    bits = spelling_bits(symbol_pairs([" ".join(WORDS * 20), None, ""]))
    rng = random.Random(6)
    marks = [unlikeness(composed_token(rng, rng.randrange(12, 50)), bits) for _ in range(2000)]
    assert all(sum(m >= h for m in marks) <= 2000 * 2.0**-h + 3 for h in range(1, 20))


def test_candidates_touch_no_known_secret():
    text = "token=abcdefgh12345678 abcdefgh12345679 x" + "0a" * 20 + " 12345678abcdefgh"
    assert [m[0] for m in candidates(text, known_secrets(text))] == ["abcdefgh12345679", "12345678abcdefgh"]


def test_spans_of_documents(spark):
    rng = random.Random(2)
    token = made_token(rng)
    while randomness(token) < 0.5:
        token = made_token(rng)
    rows = [(1, f"see {token} and secret=abcdefgh12"), (2, None), (3, ""), (3, " ".join(WORDS * 20)), (None, "version_1_version_1_version_1_version_1")]
    found = {(r.doc_id, i): [tuple(s) for s in r.spans] for i, r in enumerate(find_secrets(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect())}
    assert found[(1, 1)] == [("random", 4, 44), ("assign", 49, 66)]
    assert sum(map(len, found.values())) == 2


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
