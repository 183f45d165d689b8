"""The shared ``events`` table read as an action log.

Each row is one line: the address is ``user<user_id>@example.com``; event
types signup, view, click and purchase stand for CREATE, READ, UPDATE and
DELETE, anything else is an uncounted action; the day is the date of ``ts``.
Every row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally import schemas
from actiontally.sources.tables import read_table

# Event types and the action each stands for.
EVENT_ACTIONS = {"signup": "CREATE", "view": "READ", "click": "UPDATE", "purchase": "DELETE"}


def events_as_lines(events: DataFrame) -> DataFrame:
    action = F.lit(None).cast("string")
    for event_type, name in reversed(list(EVENT_ACTIONS.items())):
        action = F.when(F.col("event_type") == event_type, F.lit(name)).otherwise(action)
    return events.select(
        F.concat(F.lit("user"), F.col("user_id").cast("string"), F.lit("@example.com")).alias("email"),
        action.alias("action"),
        F.col("ts").alias("dt"),
        F.to_date("ts").alias("day"),
    )


def read_event_lines(spark: SparkSession, tables_dir: str, ts_filter=None) -> DataFrame:
    """Events as lines; ``ts_filter`` applies to the raw ``ts`` so the scan can use it."""
    events = read_table(spark, tables_dir, "events", schemas.EVENTS)
    return events_as_lines(events.where(ts_filter) if ts_filter is not None else events)
