"""SQL statements that state what some queries return, kept beside the queries.

Each ``sql/<name>.sql`` file is standard SQL over the tables registered as views
under their own names (``addons``, ``id_lines`` and so on). The test suite runs
them in DuckDB and compares the rows with the Spark query of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text for the query ``name``."""
    return resources.files("idresolve.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    folder = resources.files("idresolve.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
