"""Typed readers and writers: landing tables, stored counts, dated CSV files."""
