import random

import pytest
import xxhash

from actiontally.llm.simhash_dedup import (
    covering_masks,
    drop_near_duplicates,
    fingerprint_of,
    linked_fingerprints,
    simhash_groups,
)
from actiontally.llm.graph import components

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    words, word = [], ""
    for c in text or "":
        if c in "\x20\x09\x0a\x0b\x0c\x0d":
            words, word = words + [word] * bool(word), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    words += [word] * bool(word)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(items, linked):
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_equals_plain_version():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one Two", "É a\x0bb c d", "x " * 5000]
    texts += [" ".join(rng.choice("ab cd ÉF g\th".split(" ")) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    assert [fingerprint_of(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_some_mask_hides_any_three_bits():
    masks = covering_masks(3)
    assert len(masks) == 15
    for a in range(64):
        for b in range(a, 64):
            for c in range(b, 64):
                assert any(not (m >> a & 1 or m >> b & 1 or m >> c & 1) for m in masks)


@pytest.mark.parametrize("block_rows", [3, 1024])
def test_links_connect_what_brute_force_connects(spark, block_rows):
    rng = random.Random(2)
    prints = set()
    for _ in range(12):
        now = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):
            prints.add(now)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                now ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), 3, block_rows)
    found = {r.node: r.component for r in components(links).collect()}
    expected = plain_components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {p: found.get(p, p) for p in signed} == expected


def test_groups_of_documents(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    edited = base[:150] + ["other"] + base[151:]
    rows = [(5, " ".join(base)), (3, " ".join(base)), (9, " ".join(edited)), (1, None), (2, "  "), (7, "quite alone here")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", component_id string, fp int")
    found = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []
