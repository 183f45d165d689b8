"""DuckDB over a folder of test tables, each registered as a view under its name."""

import os

import duckdb

TABLES = ("action_log", "log_manifest", "count_store", "report_requests", "action_types", "log_profiles", "events")


def connect(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
