"""Reference SQL for each job, used as documentation and to validate job output.

The queries live in the ``sql`` folders next to the jobs and run in DuckDB, on views named after
the input tables. They favour readability over scalability. Shared CTEs live in
``plans/sql/shared``; a query declares the ones it depends on in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*/*.sql"))
}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL definition."""
    return [name for name, path in _SQL_FILES.items() if path.parent.name != "shared"]


def build_job_sql(job: str) -> str:
    """Build a job's SQL definition as a single statement, with its dependencies as CTEs."""
    *cte_names, _ = _resolve_dependencies(job)
    ctes = ",\n".join(f"{name} AS (\n{_read_sql(name)})" for name in cte_names)
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(job)})"
        if cte_names
        else _read_sql(job)
    )


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.*)", _read_sql(name), re.MULTILINE)
    deps = [
        cte
        for dep in (match[1].split(", ") if match else [])
        for cte in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*deps, name]))
