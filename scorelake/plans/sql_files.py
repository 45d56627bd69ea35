"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file computes one job's result over the raw tables
registered as views under their own names; ``{common}`` expands to the
shared spine and contact definitions.  The test-suite compares the Spark
jobs against these statements.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The reference statement of one job, with shared parts expanded."""
    with open(os.path.join(SQL_DIR, "_common.sql")) as f:
        common = "\n".join(line for line in f.read().splitlines() if not line.startswith("--"))
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read().replace("{common}", common)


def reference_names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql") and not n.startswith("_"))
