"""Reference SQL queries for the jobs that produce exact results.

Each query is stored in the ``sql`` directory of the job's package and named after the job. Queries
target DuckDB, assume the default profile and favour clarity over scalability, so they serve as
documentation and as an independent check of the Spark plan.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_plain_sql(job: Callable[..., object]) -> str | None:
    """Return the reference query for ``job``, or None if it has none. It reads tables by name."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
