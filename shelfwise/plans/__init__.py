"""Jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the stored tables, reads
what it needs with fixed schemas and returns the result DataFrame. The SQL
files beside these modules state the same results in plain SQL over the
tables (registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
