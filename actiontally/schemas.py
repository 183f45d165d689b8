"""Declared schemas, the counted action vocabulary and counter names."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The counted actions, in report order, and the column each is counted under.
ACTIONS = ("CREATE", "READ", "UPDATE", "DELETE")
COUNTERS = ("create_count", "read_count", "update_count", "delete_count")


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


ACTION_LOG = _struct(
    ("file_id", LongType()),
    ("log_file", StringType()),
    ("line_no", IntegerType()),
    ("email", StringType()),
    ("action", StringType()),
    ("dt", StringType()),
    ("landed_at", TimestampNTZType()),
)

LOG_MANIFEST = _struct(
    ("file_id", LongType()),
    ("log_file", StringType()),
    ("landed_at", TimestampNTZType()),
)

COUNT_STORE = _struct(
    ("count_file", StringType()),
    ("email", StringType()),
    *[(c, LongType()) for c in COUNTERS],
    ("written_at", TimestampNTZType()),
)

REPORT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("report_date", StringType()),
    ("window_days", IntegerType()),
    ("requested_at", TimestampNTZType()),
)

ACTION_TYPES = _struct(
    ("action", StringType()),
    ("ordinal", IntegerType()),
    ("counter", StringType()),
)

LOG_PROFILES = _struct(
    ("profile", StringType()),
    ("start_day", DateType()),
    ("days_count", IntegerType()),
    ("users_count", IntegerType()),
    ("events_per_day", IntegerType()),
    ("draw_key", LongType()),
    ("domains", ArrayType(StringType())),
)

EVENTS = _struct(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
)

# Raw log CSV files: headerless email,action,dt; the day is in the file name.
RAW_LOG_CSV = _struct(
    ("email", StringType()),
    ("action", StringType()),
    ("dt", TimestampNTZType()),
)

# Daily counts and reports as CSV: the date is in the file name.
COUNTS_CSV = _struct(("email", StringType()), *[(c, LongType()) for c in COUNTERS])

DAILY_COUNTS = _struct(
    ("day", DateType()),
    ("email", StringType()),
    *[(c, LongType()) for c in COUNTERS],
)

WEEKLY_REPORT = _struct(
    ("report_date", DateType()),
    ("email", StringType()),
    *[(c, LongType()) for c in COUNTERS],
)

INGESTED_LOG = _struct(
    ("day", DateType()),
    ("log_file", StringType()),
    ("line_no", IntegerType()),
    ("email", StringType()),
    ("action", StringType()),
    ("event_time", TimestampNTZType()),
    ("landed_at", TimestampNTZType()),
)

DAY_COVERAGE = _struct(
    ("report_date", DateType()),
    ("day", DateType()),
    ("present", BooleanType()),
)

ACTIVITY_CALENDAR = _struct(
    ("report_date", DateType()),
    ("email", StringType()),
    ("active_bits", LongType()),
)

# The ingested log with a token in place of the address.
SHARED_LOG = _struct(
    ("day", DateType()),
    ("log_file", StringType()),
    ("line_no", IntegerType()),
    ("user_token", StringType()),
    ("action", StringType()),
    ("event_time", TimestampNTZType()),
)
