"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiontally.settings import run_dir
from actiontally.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder, with the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the session's shared folder and read it from there.

    Later steps read files instead of repeating the work, also after an
    executor is lost. Each call uses a fresh folder.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
