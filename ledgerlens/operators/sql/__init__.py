"""Plain-SQL statements of what some reports return, written for DuckDB over
the exported tables registered as views under their own names.  They state
each result in the simplest join-and-distinct form and serve as independent
checks of the Spark plans."""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """Text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
