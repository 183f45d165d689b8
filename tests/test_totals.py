"""Totals at all levels, publishable totals, volume breaks and misspelt addresses, on made-up logs."""

import datetime as dt
import itertools
import math
import random
import statistics

import pytest
from actiontally.plans.addresses import probable_address_typos
from actiontally.plans.inputs import lines
from actiontally.plans.totals import activity_totals_all_levels, publishable_weekly_totals
from actiontally.schemas import ACTIONS

from .test_user_insights import DAY0, write_log


def test_every_subtotal_equals_its_own_count(spark, sf001):
    raw = [(r.log_file.split("/")[0], r.day, r.email, r.action) for r in lines(spark, sf001, columns=("log_file", "email", "action")).collect()]
    expected = {}
    for collector, day, email, action in raw:
        at = email.strip(" ").rpartition("@") if email and "@" in email else None
        values = (day - dt.timedelta(days=day.weekday()), collector, at and at[2].lower())
        for left_out in itertools.product([False, True], repeat=3):
            key = (*[None if out else v for v, out in zip(values, left_out)], *left_out)
            users, counts = expected.setdefault(key, (set(), [0] * 5))
            users.add(email)
            counts[0] += 1
            if action in ACTIONS:
                counts[1 + ACTIONS.index(action)] += 1
    found = activity_totals_all_levels(spark, sf001).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found} == {k: (len(u - {None}), *c) for k, (u, c) in expected.items()}


def test_published_totals_bound_each_user_and_have_the_stated_noise(spark, scratch):
    # One user with very many lines in several spellings, one with few, in the first and third of three weeks.
    rows = [("c1", DAY0, e, "READ", None) for e in ["big@x.org", "BIG@x.org ", None, ""] for _ in range(30)]
    rows += [("c1", DAY0 + dt.timedelta(days=15), "small@x.org", "DELETE", None)] * 3
    write_log(spark, scratch, rows)
    exact = [(0, 10, 0, 0), (0, 0, 0, 0), (0, 0, 0, 3)]
    report = lambda key, **more: [tuple(r)[1:] for r in publishable_weekly_totals(spark, scratch, key, limit=5, **more).orderBy("week").collect()]
    assert [v for r in report("made-up key", epsilon=1e12) for v in r] == pytest.approx([v for r in exact for v in r], abs=1e-6)
    assert report("made-up key") == report("made-up key") != report("other key")
    noise = [abs(v - e) for n in range(40) for row, own in zip(report(f"key {n}"), exact) for v, e in zip(row, own)]
    signs = [v > e for row, own in zip(report("made-up key"), exact) for v, e in zip(row, own)]
    assert len(set(signs)) == 2
    for x in (0.5, 1, 2):
        assert sum(size > x * 20 for size in noise) / len(noise) == pytest.approx(math.exp(-x), abs=0.08)


def plain_periods(values, shortest, penalty):
    n = len(values)
    cuts = [c for k in range(n // shortest) for c in itertools.combinations(range(shortest, n - shortest + 1), k)]
    best = []
    for cut in cuts:
        parts = list(zip([0, *cut], [*cut, n]))
        if all(b - a >= shortest for a, b in parts):
            cost = sum(abs(v - statistics.median(values[a:b])) for a, b in parts for v in values[a:b]) + penalty * len(parts)
            best.append((round(cost, 7), len(parts), parts))
    return min(best)[2]


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misspelt_addresses_equal_comparing_all(spark, scratch):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé@") for _ in range(rng.randrange(0, 5))) for _ in range(60)} | {"😀a", "😀b", "x" * 500, "x" * 501}
    counts = {w: rng.randrange(1, 6) for w in sorted(words)}
    write_log(spark, scratch, [("c1", DAY0, w, "READ", None) for w, n in counts.items() for _ in range(n)] + [("c1", DAY0, None, "READ", None)] * 9)
    expected = set()
    for a, n in counts.items():
        near = [(-counts[b], b.encode(), b) for b in counts if one_apart(a, b) and counts[b] > n]
        if near:
            expected.add((a, n, min(near)[2], -min(near)[0]))
    assert len(expected) > 20
    assert {tuple(r) for r in probable_address_typos(spark, scratch).collect()} == expected
