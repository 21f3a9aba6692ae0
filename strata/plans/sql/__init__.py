"""DuckDB statements that state what each query returns, straight from the raw fetch tables.

They are an independent second implementation used to test the Spark plans: the statements
read the fetch tables registered as views under their own names. ``warehouse_tables.sql`` is a
shared WITH clause (landed documents, the twelve tables, debut eras, entry events); each query
file continues it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
SHARED = "warehouse_tables"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != SHARED)


def statement(name: str) -> str:
    """The complete statement for ``name``: the shared WITH clause followed by the query file."""
    shared = (_HERE / f"{SHARED}.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return shared.rstrip() + "\n" + body


def table_statement(table: str) -> str:
    """All rows of one warehouse table as DuckDB computes them (without link ids)."""
    shared = (_HERE / f"{SHARED}.sql").read_text()
    return shared.rstrip() + f"\nSELECT * FROM t_{table}\n"
