"""Reference SQL queries that the tests run in DuckDB and compare with each job's output.

Each ``.sql`` file under ``plans/sql`` and ``streaming/sql`` is named after its job and references the
tables of a data directory by name. All of them can use the shared definitions in ``terms.sql``.
"""

from __future__ import annotations

from importlib import resources


def load_expected_sql() -> dict[str, str]:
    """Return the complete reference query for each job, keyed by job name."""
    package = resources.files("starloom")
    shared_sql = (package / "terms.sql").read_text(encoding="utf-8")
    files = (
        file
        for subpackage in ("plans", "streaming")
        for file in (package / subpackage / "sql").iterdir()
    )
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in sorted(files, key=lambda file: file.name)
    }
