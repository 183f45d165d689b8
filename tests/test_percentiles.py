"""Exact nearest-rank percentiles against sorting, on built groups with ties and extremes."""

import math
import random

from actiontally.operators.activity import nearest_rank_percentiles

QS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def test_matches_sorting(spark):
    rng = random.Random(7)
    # Made-up totals: one-row groups, all-equal groups, zeros, heavy tails.
    groups = {
        "one": [5],
        "two": [0, 1_000_000_000],
        "ties": [3] * 40,
        "zeros": [0] * 9 + [1],
        "tail": [rng.choice([0, 1, 2, 3, 7, 8, 15, 16, 1023, 1024, 65535]) for _ in range(301)],
        "wide": [rng.randrange(0, 5_000_000) for _ in range(997)],
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, total bigint")
    got = {r["g"]: r for r in nearest_rank_percentiles(df, "g", "total", QS).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        ordered = sorted(values)
        n = len(ordered)
        assert got[g]["users"] == n and got[g]["max_total"] == ordered[-1]
        for name, q in QS.items():
            k = math.ceil(round(q * 100) * n / 100)
            assert got[g][name] == ordered[k - 1], (g, name)
