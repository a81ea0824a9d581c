"""Reference SQL (DuckDB dialect) stating what each exactly-defined query returns.

Each ``<query>.sql`` file reads the source tables as views named after them
(``click_log``, ``click_csv_lines``, ...). Tests run the SQL and the Spark query on
the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
