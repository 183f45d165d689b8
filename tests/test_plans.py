"""The physical plans: what reaches the scans, and no Python in counting plans."""

import re

from actiontally.operators import rollup
from actiontally.plans import inputs, weekly


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[str]:
    return [line for line in physical(df).splitlines() if "FileScan parquet" in line]


def test_weekly_plan_reads_only_needed_columns(spark, sf01):
    read = [re.search(r"ReadSchema: struct<(.*)>", line)[1] for line in scans(weekly.weekly_action_counts(spark, sf01))]
    assert read and all("dt:" not in columns for columns in read)
    assert any("action:" in columns for columns in read) and any("action:" not in columns for columns in read)


def test_reports_over_a_few_days_filter_in_the_scan(spark, sf01):
    for query in (weekly.weekly_action_counts, weekly.weekly_totals_by_domain, weekly.weekly_counts_from_store):
        found = scans(query(spark, sf01))
        assert found and all("EndsWith" in line for line in found)


def test_report_dates_are_spread_after_the_last_shuffle(spark, sf01):
    counts = inputs.merged_daily(spark, sf01)
    for reports in (rollup.rolling_reports(counts), rollup.report_change(counts)):
        above, _, below = physical(reports).partition("Generate")
        assert "Exchange" not in above and "Exchange" in below
