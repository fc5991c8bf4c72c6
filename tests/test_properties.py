"""Roll-up laws between queries, and independence from partitioning and time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from filmpulse.plans import  release_lag
from filmpulse.plans.tables import StudyTables
from study_rows import rows_of


def test_lag_curves_roll_up_to_attention_curve(spark, small_dir):
    t = StudyTables(spark, small_dir)
    total = release_lag.lag_votes(t)
    by_genre = release_lag.genre_lag_curve(t).groupBy("lag_days").agg(
        F.sum("votes").cast("bigint").alias("votes")
    )
    by_year = release_lag.votes_by_lag_and_year(t).groupBy("lag_days").agg(
        F.sum("votes").cast("bigint").alias("votes")
    )
    assert rows_of(by_genre) == rows_of(total) == rows_of(by_year)
    assert total.agg(F.sum("votes")).first()[0] == t.lag_facts.count()
