"""Tables stored by film: same results, no shuffle, no bucket with a whole busy film."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from filmpulse.plans.film_store import store_by_film
from filmpulse.plans.tables import StudyTables
from study_rows import rows_of


def test_stored_tables_join_without_a_shuffle_and_spread_the_busiest_film(spark, small_dir):
    t = StudyTables(spark, small_dir)
    stored = store_by_film(t, f"study_{uuid.uuid4().hex[:8]}", buckets=8, rows_per_part=50)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for got, want in ((stored.joined, t.joined), (stored.lag_facts, t.lag_facts)):
            assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
            assert rows_of(got.select(sorted(got.columns))) == rows_of(want.select(sorted(want.columns)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert stored.catalog.count() == t.catalog.count()
    films = stored._ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("part").alias("parts"))
    busiest = films.orderBy(F.desc("n")).first()
    assert busiest["parts"] == -(-busiest["n"] // 50) > 1
