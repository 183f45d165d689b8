import random
import re

from actiontally.llm import decontamination
from actiontally.llm.decontamination import drop_contaminated, find_benchmark_text

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        for window in {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else ():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_equals_brute_force(spark):
    rng = random.Random(1)
    prose = lambda n: "".join(rng.choice(["a", "B", "é", "x1"]) + rng.choice([" ", ", ", "\n", "-_"]) for _ in range(n))
    items = [(i, prose(rng.randrange(0, 9))) for i in range(12)] + [(99, None), (98, "!?")]
    docs = [(i, prose(rng.randrange(0, 60))) for i in range(80)] + [(200, None), (201, ""), (201, "")]
    found = find_benchmark_text(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 4).collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in found] == [plain_hits(t, items, 4) for _, t in docs]
    for (_, text), r in zip(docs, found):
        assert sum(len(plain_words(text[s.start : s.end])) for s in r.spans) == r.n_hit


def test_only_documents_with_benchmark_text_go(spark):
    question = "What is the name of the long river that runs past the old town?"
    docs = [(1, f"Quiz: {question.upper()} ..."), (2, "the name of the river"), (3, None)]
    table = spark.createDataFrame([(*d, "x") for d in docs], DOCS + ", n_hit string")
    kept = drop_contaminated(table, spark.createDataFrame([(7, question)], ITEMS))
    assert kept.columns == table.columns and [r.doc_id for r in kept.collect()] == [2, 3]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "some text")], DOCS), spark.createDataFrame([], ITEMS)
    assert find_benchmark_text(docs, none).first().n_hit == 0
    assert find_benchmark_text(docs.limit(0), none).collect() == []


def test_a_benchmark_of_several_parts_finds_the_same(spark, monkeypatch):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["a", "B", "é", "x1"]) for _ in range(n))
    items = [(i, prose(rng.randrange(0, 9))) for i in range(12)] + [(50, prose(60)), (99, None)]
    texts = [(i, prose(rng.randrange(0, 60))) for i in range(60)] + [(200, None), (201, ""), (7, "a a"), (7, "a a")]
    docs, benchmark = spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, ITEMS)
    by_id = lambda rows: sorted(map(tuple, rows), key=str)
    whole, kept = by_id(find_benchmark_text(docs, benchmark, 5).collect()), by_id(drop_contaminated(docs, benchmark, 5).collect())
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_CHARS", 60)
    assert len(decontamination.benchmark_parts(benchmark, 5)) > 2
    assert by_id(find_benchmark_text(docs, benchmark, 5).collect()) == whole
    assert by_id(drop_contaminated(docs, benchmark, 5).collect()) == kept
    assert 0 < len(kept) < len(texts)


def test_pieces_hold_every_window():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["a", "bcd", "é9", "long" * 5]) + rng.choice([" ", " - "]) for _ in range(rng.randrange(0, 40)))
        size, windows = rng.randrange(1, 6), lambda t: {tuple(w[i : i + size]) for w in [plain_words(t)] for i in range(max(1, len(w) - size + 1))}
        parts = list(decontamination.pieces(text, size, rng.randrange(1, 80)))
        assert set().union(*map(windows, parts)) == windows(text)
