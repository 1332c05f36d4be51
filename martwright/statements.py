"""Reference SQL that defines the expected output of each job.

A job with an exact result has a DuckDB statement of the same name in its package's `sql` folder.
It reads an extract's tables, is written for clarity rather than scale, and serves as the test
oracle for the job. `$name` is a placeholder for the subquery in `model/sql/name.sql`.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_job_statement(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if the job is approximate or not expressible in SQL."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        expand_subqueries(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each `$name` placeholder with the shared subquery of that name."""

    def load_subquery(match: re.Match) -> str:
        sql_file = files("martwright.model") / "sql" / f"{match[1]}.sql"
        return f"(\n{expand_subqueries(sql_file.read_text(encoding='utf-8'))})"

    return re.sub(r"\$([a-z_]+)", load_subquery, sql)
