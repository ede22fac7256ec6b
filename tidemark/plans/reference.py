"""Reference SQL for the read-only jobs, for checking them on another engine.

Each ``sql/NAME.sql`` states what job ``NAME`` returns, written directly
from its definition over views named after the input tables.  The test suite
runs these statements in DuckDB over the same Parquet files and compares the
rows with the Spark job's.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
