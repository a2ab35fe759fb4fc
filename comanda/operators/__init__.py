"""Analytic operators over the order tables, one module per subject."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The independent SQL statement of what a query returns (DuckDB dialect).

    Each lives beside the code of its query as ``<name>.sql`` over views
    named after the tables; the tests compare the Spark result with it.
    """
    for path in sorted(_HERE.parent.glob(f"*/{name}.sql")):
        return path.read_text()
    raise KeyError(name)


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.parent.glob("*/*.sql"))
