"""Expected-result SQL that states what some jobs return.

Each ``<job>.sql`` file beside the plan modules is DuckDB SQL over the raw
tables registered as views under their own names.  The SQL is a test of the
Spark job, never the way the job runs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def sql_for(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
