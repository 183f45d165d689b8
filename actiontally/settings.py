"""Where the library keeps what it writes.

Jobs that store tables write below the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless the caller passes an explicit path, so a
cluster run never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder or pass output paths explicitly"
        )
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/actiontally/{name}-{uuid.uuid4().hex[:12]}"
