"""Reference SQL for the jobs, kept beside the code that computes them.

Each ``<job>.sql`` file states a job's result as one standard SQL query
over the tables (registered as views under their names).  The test suite
runs it in DuckDB and compares with the Spark job row for row.
"""

from __future__ import annotations

from importlib import resources

# Packages that hold reference SQL files, searched in this order.
_PACKAGES = ("loopsense.operators", "loopsense.plans", "loopsense.sources")


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    for package in _PACKAGES:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None


def all_reference_sql() -> dict[str, str]:
    """Every job name with reference SQL, mapped to the SQL text."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found.setdefault(entry.name[: -len(".sql")], entry.read_text(encoding="utf-8"))
    return found
