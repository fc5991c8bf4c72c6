"""Independent DuckDB SQL for the study's queries, used to test the Spark plans.

Each query's SQL is its own file in ``sql/``, named after the query.  A file
continues the shared ``WITH`` list of ``sql/study_inputs.sql``, which parses
the raw views ``rating_lines``, ``movie_payloads`` and ``movie_list`` the way
the Spark plans do, written independently in DuckDB's dialect.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "study_inputs"


def query_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prelude}\n{body}"


def all_queries() -> dict[str, str]:
    """Every query that has DuckDB SQL, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)
    return {name: query_sql(name) for name in names}
