"""The reports and loads.

Each module holds the DataFrame functions of one family of reports, a
``*_job(spark, tables_dir)`` runner per report, and, where a report's result
can be stated in plain SQL, a ``<report>.sql`` file beside it that computes
the same rows over the raw tables (used by the tests as an independent
check).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all reports that have a SQL statement of their result."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
