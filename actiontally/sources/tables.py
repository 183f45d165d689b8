"""Read landing tables with declared schemas and check them first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or has it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Fail unless every declared column exists in ``found`` with the same type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with a declared schema, no inference.

    The file footer is checked against the declaration so that a renamed or
    retyped column fails loudly instead of reading as nulls.
    """
    path = table_path(tables_dir, name)
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)
