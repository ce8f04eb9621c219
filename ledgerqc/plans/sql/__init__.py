"""DuckDB SQL that states what a ledger query returns, over the tables registered as views.

Each ``<name>.sql`` computes the same result as the job of that name, written
independently in set terms; the tests compare the two. Rows keep their
position in the table through ``row_number() OVER ()`` on the scan.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have SQL here."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
