"""Writers and readers for stored tables and dated CSV files.

Tables are Parquet partitioned by a date column and written with dynamic
partition overwrite, so a job replaces only the dates it produced. Dated CSV
files (``yyyy-MM-dd.csv``) are written to a hidden staging folder and then
renamed into place through the Hadoop FileSystem API, which works on any
cluster file system; a failed run leaves no partial file under the final name.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from actiontally import schemas
from actiontally.functions.dates import day_spellings, file_day
from actiontally.operators.counts import union_by_name
from actiontally.settings import run_dir
from actiontally.sources.tables import SchemaMismatch

DATED_FILE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\.csv")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Text goes through CSV files unchanged: spaces, quotes and line breaks stay, and
# an empty text (written in quotes) is told from a null one.
EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
}
# An unquoted empty field reads as this mark and so as null, a quoted one as an empty text.
READ_EXACTLY = {**EXACT_TEXT, "multiLine": True, "nullValue": "\0"}


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once below the session's shared folder and read it from there.

    Later steps read files instead of repeating the work, also after an
    executor is lost. Each call uses a fresh folder.
    """
    return written(frame, run_dir(frame.sparkSession, name))


def written(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to the new folder ``path`` and read it from there."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def complete_tables(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Paths of the tables in ``folder`` whose name starts with ``prefix`` and that were written to the end."""
    jvm, _, fs = _fs(spark, folder)
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/{prefix}*/_SUCCESS"))
    return [entry.getPath().getParent().toString() for entry in done or []]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    _, found, fs = _fs(spark, path)
    fs.delete(found, True)


def write_partitions(
    frame: DataFrame,
    path: str,
    column: str | Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda placed: placed,
    in_place: bool = False,
) -> None:
    """Replace the partitions (by ``column``, one name or several) present in ``frame``.

    All other partitions are left as they are. The rebalance hint lets
    adaptive execution cluster rows by partition value while splitting an
    oversized partition across several writers. ``finish`` makes the rows to
    write from those of ``frame`` once they are with their writer; it neither
    shuffles nor changes ``column``. With ``in_place``, tasks write the rows
    they hold, each its own file per partition: it saves that shuffle where
    rows are spread evenly by another key and go to few partitions. Zstandard
    keeps random text, such as digests, at half the size that the default
    leaves.
    """
    columns = [column] if isinstance(column, str) else list(column)
    (
        finish(frame if in_place else frame.hint("rebalance", *columns))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_partitions`` in the declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` onto ``dst``, replacing an existing ``dst`` in one step."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_p = jvm.org.apache.hadoop.fs.Path(src)
    dst_p = jvm.org.apache.hadoop.fs.Path(dst)
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_p.toUri(), conf)
    ctx.mkdir(dst_p.getParent(), None, True)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(src_p, dst_p, opts)


def write_dated_csv(
    frame: DataFrame,
    out_dir: str,
    date_column: str,
    columns: Sequence[str],
    header: bool,
    sort_by: Sequence[str] = (),
) -> list[str]:
    """Write one ``<out_dir>/yyyy-MM-dd.csv`` per value of ``date_column``.

    Each date's rows go through one task, sorted by ``sort_by`` (binary
    order, nulls first); a file for the same date is replaced. Returns the
    dates written. Timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
    """
    spark = frame.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (
        frame.select(date_column, *columns)
        .repartition(date_column)
        .sortWithinPartitions(date_column, *[F.col(c).asc_nulls_first() for c in sort_by])
        .write.options(header=header, **EXACT_TEXT)
        .option("timestampNTZFormat", TIME_FORMAT)
        .partitionBy(date_column)
        .csv(staging)
    )
    jvm, staging_p, fs = _fs(spark, staging)
    written = []
    for entry in fs.listStatus(staging_p):
        name = entry.getPath().getName()
        if not entry.isDirectory() or not name.startswith(f"{date_column}="):
            continue
        day = name.split("=", 1)[1]
        parts = [s.getPath() for s in fs.listStatus(entry.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {day}, found {len(parts)}")
        _replace(spark, parts[0].toString(), f"{out_dir.rstrip('/')}/{day}.csv")
        written.append(day)
    fs.delete(staging_p, True)
    return sorted(written)


def export_counts_csv(frame: DataFrame, out_dir: str, date_column: str) -> list[str]:
    """Dated CSV files of per-user counts: header, no date column, sorted by email."""
    return write_dated_csv(frame, out_dir, date_column, schemas.COUNTS_CSV.names, header=True, sort_by=["email"])


def dated_headers(spark: SparkSession, folder: str, days=None) -> dict[str, tuple[str, ...]]:
    """Column names of each dated file in ``folder`` (only of ``days`` when given), by file name.

    Reads one line per file, so at most one per calendar day. A file without
    any line is left out, and so is everything if there is no such folder.
    """
    jvm, path, fs = _fs(spark, folder)
    wanted = None if days is None else {f"{name}.csv" for d in days for name in day_spellings(d)}
    found = {}
    for entry in fs.listStatus(path) if fs.exists(path) else []:
        name = entry.getPath().getName()
        if not DATED_FILE.fullmatch(name) or (wanted is not None and name not in wanted):
            continue
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(entry.getPath()), "UTF-8"))
        try:
            header = lines.readLine()
        finally:
            lines.close()
        if header:
            found[name] = tuple(next(csv.reader([header])))
    return found


def read_dated_counts_csv(spark: SparkSession, folder: str, date_column: str = "day", days=None) -> DataFrame:
    """Read dated count files (only ``days`` when given), each by the column names in its own header.

    Files may list their columns in any order. A counter that a file lacks is
    0 and other columns are ignored; a file without ``email`` is refused.
    Files with equal headers are read in one scan.
    """
    files_of: dict[tuple[str, ...], list[str]] = {}
    for name, header in dated_headers(spark, folder, days).items():
        if "email" not in header:
            raise SchemaMismatch(f"{folder}/{name}: missing column email")
        files_of.setdefault(header, []).append(name)
    types = {c: LongType() for c in schemas.COUNTERS}
    frames = [spark.createDataFrame([], schemas.COUNTS_CSV).withColumn(date_column, F.lit(None).cast("date"))]
    for header, names in files_of.items():
        rows = (
            spark.read.schema(StructType([StructField(c, types.get(c, StringType())) for c in header]))
            .options(header=True, **READ_EXACTLY)
            .option("pathGlobFilter", "{" + ",".join(names) + "}")
            .csv(folder)
        )
        known = [c for c in schemas.COUNTS_CSV.names if c in header]
        frames.append(rows.select(*known, file_day(F.col("_metadata.file_name")).alias(date_column)))
    return union_by_name(frames[1:] or frames).select(*schemas.COUNTS_CSV.names, date_column)


def dated_glob(days=None) -> str:
    """A file-name glob for ``yyyy-M-d.csv`` files of ``days`` (any padding), or all of them."""
    if days is None:
        return "*.csv"
    names = sorted({name for d in days for name in day_spellings(d)})
    if not names:
        return "{}"
    return "{" + ",".join(names) + "}.csv"


def read_raw_log_csv(spark: SparkSession, folder: str, days=None) -> DataFrame:
    """Headerless raw log files ``yyyy-MM-dd.csv``: email, action, dt, plus ``day`` from the name.

    With ``days``, only files named for those days are listed and read;
    absent days are simply skipped. A bad ``dt`` reads as null and the line
    still counts; a folder without matching files gives no rows.
    """
    return (
        spark.read.schema(schemas.RAW_LOG_CSV)
        .options(header=False, **READ_EXACTLY)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("pathGlobFilter", dated_glob(days))
        .csv(folder)
        .withColumn("day", file_day(F.col("_metadata.file_name")))
    )
