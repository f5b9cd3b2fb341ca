"""Jobs: each reads the tables of a store folder, composes operators and returns a
DataFrame; the ones that maintain the store also write their results."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named like the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
