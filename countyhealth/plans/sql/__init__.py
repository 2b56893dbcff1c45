"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named after the input tables.

Each ``<job>.sql`` file is an independent statement of that job's result, used
to test the Spark job; the jobs themselves never run it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def query(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
