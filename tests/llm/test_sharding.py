import zlib
from collections import defaultdict

import numpy as np

from actiontally.llm import sharding
from actiontally.llm.sharding import jump_hash, shard_plan, with_shard

SCHEMA = "doc_id long, text string"


def plain_jump(key, shards):
    key, shard, reached = key % 2**64, -1, 0
    while reached < shards:
        shard = reached
        key = (key * 2862933555777941757 + 1) % 2**64
        reached = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_jump_hash():
    keys = np.array([0, 1, -1, 7, 2**62, *range(100, 3000)], np.int64)
    now, grown = jump_hash(keys, 40), jump_hash(keys, 41)
    assert now.tolist() == [plain_jump(int(k), 40) for k in keys]
    moved = now != grown
    assert set(grown[moved]) == {40} and 0 < moved.mean() < 0.05
    assert np.bincount(now, minlength=40).min() > 30


def test_plan_numbers_every_shard_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_ROWS", 50)
    rows = [(i, f"té {i % 7}") for i in range(600)] + [(3, "té 3"), (3, None), (None, "x"), (None, None)]
    found = shard_plan(spark.createDataFrame(rows, SCHEMA), 5).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.law == "key" and r.grown_shard in (r.shard, 5)
    assert len(found) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    one = next(r for r in found if r.doc_id == 5)
    assert (one.size, one.text_crc32) == (5 + 16, zlib.crc32("té 5".encode()))


def test_all_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a", "old")], SCHEMA + ", shard string")
    assert with_shard(docs, 3).columns == docs.columns
    assert shard_plan(spark.createDataFrame([], SCHEMA)).collect() == []
