"""Models, audits and the jobs that run them over a folder of tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns, where one exists.

    It reads the input tables as views under their own names and serves as an
    independent check of the Spark job in the test suite."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
