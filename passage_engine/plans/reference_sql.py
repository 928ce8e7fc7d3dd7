"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes, over views named after the tables,
what the job of that name returns.  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
