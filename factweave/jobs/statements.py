"""Reference DuckDB queries that define each job's expected output with default options.

The queries favor clarity over speed, and the tests compare each job's output against its query.
``sql/<job>.sql`` may include a fragment from ``sql/shared/`` as ``{{fragment}}``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def sql_statement(job: str) -> str:
    """Render a job's reference query, which reads from views named after the dataset's tables."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: (_SQL_DIR / "shared" / f"{match[1]}.sql")
        .read_text("utf-8")
        .strip(),
        (_SQL_DIR / f"{job}.sql").read_text("utf-8"),
    )
