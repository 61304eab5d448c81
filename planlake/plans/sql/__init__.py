"""Plain-SQL statements of some reports, for DuckDB over the landed tables as views.

They state what a report returns independently of the Spark code, and the
tests compare the two.  ``statement(name)`` returns the text of ``<name>.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
