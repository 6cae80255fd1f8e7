"""Reference DuckDB SQL over the input tables for jobs with exactly specified results.

The queries favour clarity over speed, and the tests compare each job's output with its query. They
are stored in the ``sql`` directory next to the job; a ``{{name}}`` placeholder expands to the
contents of ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = (files("cohortlens.plans") / "sql", files("cohortlens.streaming") / "sql")


def load_job_sql(job: str) -> str:
    """Load a job's reference SQL with all includes expanded."""
    for sql_dir in _SQL_DIRS:
        if (sql_dir / f"{job}.sql").is_file():
            return _expand_includes(
                (sql_dir / f"{job}.sql").read_text(encoding="utf-8")
            )
    raise KeyError(f"No SQL states the result of {job}.")


def list_sql_jobs() -> list[str]:
    """Return the sorted job names accepted by ``load_job_sql``."""
    filenames = (entry.name for sql_dir in _SQL_DIRS for entry in sql_dir.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def _expand_includes(sql: str) -> str:
    def load_include(match: re.Match) -> str:
        include_path = _SQL_DIRS[0] / "shared" / f"{match[1]}.sql"
        return _expand_includes(include_path.read_text(encoding="utf-8").strip())

    return re.sub(r"\{\{(\w+)\}\}", load_include, sql)
