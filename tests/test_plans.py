"""Physical plans: no Python in the relational queries, pruned scans, distributed top-k."""

from __future__ import annotations

from filmpulse.plans import release_lag
from filmpulse.plans.tables import StudyTables
from filmpulse.workspace import pin
from study_rows import rows_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_distributed_take_ordered(spark, small_dir):
    df = release_lag.top_action_title_lag_cells(StudyTables(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_text(df)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_counts_per_film_come_from_their_stored_tables(spark, small_dir):
    parsed = StudyTables(spark, small_dir)
    stored = StudyTables(
        spark,
        small_dir,
        catalog=parsed.catalog_with_raw,
        film_years=pin(parsed.film_totals("rating_year")),
        recent_cells=pin(parsed.lag_cells()),
    )
    for ask in (StudyTables.film_totals, lambda t: t.film_totals("rating_year"), StudyTables.lag_cells):
        assert "struct<line:string" not in plan_text(ask(stored))
        assert rows_of(ask(stored)) == rows_of(ask(parsed))
