"""What a second delivery changes in the reports, on a made-up log."""

import datetime as dt

from actiontally import schemas
from actiontally.compare import differences
from actiontally.plans.corrections import report_diff_after_redelivery

DAY0 = dt.date(2025, 2, 3)


def test_reports_are_summed_only_for_users_whose_lines_changed(spark, scratch):
    landed = lambda hour: dt.datetime.combine(DAY0 + dt.timedelta(days=2), dt.time(hour))
    deliveries = [
        (1, DAY0, 6, [(None, "READ"), ("a", "CREATE")]),
        (2, DAY0, 9, [(None, "READ"), (None, "READ"), ("a", "CREATE"), ("b", "DELETE")]),
        (3, DAY0 + dt.timedelta(days=1), 6, [(None, "UPDATE"), ("a", "READ")]),
    ]
    log = [(f, f"c/{day}.csv", n, email, action, None, landed(hour)) for f, day, hour, lines in deliveries for n, (email, action) in enumerate(lines)]
    spark.createDataFrame(log, schemas.ACTION_LOG).write.parquet(f"{scratch}/action_log.parquet")
    spark.createDataFrame([], schemas.COUNT_STORE).write.parquet(f"{scratch}/count_store.parquet")
    found = report_diff_after_redelivery(spark, scratch)
    expected = []
    for i in range(1, 8):
        row, later = (f"c/{DAY0}.csv", DAY0 + dt.timedelta(days=i)), int(i > 1)
        expected.append((*row, None, 0, 1, later, 0, 0, 2, later, 0))
        expected.append((*row, "b", None, None, None, None, 0, 0, 0, 1))
    assert differences([tuple(r) for r in found.collect()], expected) == ""
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
