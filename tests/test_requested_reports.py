"""Reports of any date and window length from each user's running totals."""

import datetime as dt

from actiontally import schemas
from actiontally.operators.rollup import requested_reports


def test_overlapping_windows_sum_their_own_days_and_copy_no_daily_row(spark):
    day = lambda n: dt.date(2025, 2, n)
    rows = [(day(n), email, n, None, 1, 0) for n in (1, 2, 5, 9) for email in ("a@x.org", None)] + [(day(9), "b@x.org", 7, 0, 0, 0)]
    asked = [(day(3), 1), (day(6), 7), (day(10), 1), (day(10), 5), (day(10), 4000), (day(1), 7), (day(20), 7)]
    daily = spark.createDataFrame(rows, schemas.DAILY_COUNTS)
    reports = requested_reports(daily, spark.createDataFrame(asked, "report_date date, window_days int"))

    expected = set()
    for t, w in asked:
        for email in ("a@x.org", "b@x.org", None):
            found = [r for r in rows if r[1] == email and t - dt.timedelta(days=w) <= r[0] < t]
            if found:
                expected.add((t, w, email, *[sum(r[i] or 0 for r in found) for i in range(2, 6)]))
    got = [tuple(r) for r in reports.collect()]
    assert len(got) == len(expected) and set(got) == expected
    # Rows are shuffled once, by user, before they meet the requests.
    plan = reports._jdf.queryExecution().sparkPlan().toString() + reports._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(email" in plan and "hashpartitioning(report_date" not in plan
