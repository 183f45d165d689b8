"""Equivalent SQL for the plans, as DuckDB statements over the tables registered as views.

Each ``sql/<query>.sql`` states independently what the plan of the same
name returns at its default parameters; tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def equivalent_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
