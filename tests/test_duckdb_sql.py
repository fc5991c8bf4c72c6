"""Every query that has DuckDB SQL returns the same rows as DuckDB running it.

The SQL is written independently in DuckDB's dialect (``filmpulse/plans/sql``)
and reads the same raw tables.  Doubles are compared to nine decimals.
"""

from __future__ import annotations

import pytest

from filmpulse import jobs
from filmpulse.plans import duckdb_sql
from study_rows import duck, duck_rows, rows_of

NAMES = sorted(duckdb_sql.all_queries())

# Sample deviations are summed in a different order by the two engines.
LOOSE = {"profile_catalog": 6, "profile_ratings": 6}


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql_on_small_data(spark, small_dir, name):
    digits = LOOSE.get(name, 9)
    got = rows_of(getattr(jobs, name)(spark, small_dir), digits)
    want = duck_rows(duck(small_dir), duckdb_sql.query_sql(name), digits)
    assert got == want


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, name):
    digits = LOOSE.get(name, 9)
    got = rows_of(getattr(jobs, name)(spark, odd_dir), digits)
    want = duck_rows(duck(odd_dir), duckdb_sql.query_sql(name), digits)
    assert got == want
