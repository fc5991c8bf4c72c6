"""Small hand-built tables with answers worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from filmpulse.plans import ingest, release_lag
from filmpulse.plans.tables import StudyTables

UTC = datetime.timezone.utc
RELEASE = datetime.date(2015, 6, 10)


def rating_at(lag: int, hour: int = 12) -> datetime.datetime:
    day = RELEASE + datetime.timedelta(days=lag)
    return datetime.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def tables(spark, ratings, films):
    r = spark.createDataFrame(
        [(u, m, score, rating_at(lag), rating_at(lag).year) for u, m, score, lag in ratings],
        "user_id string, movie_id string, rating int, rated_at timestamp, rating_year int",
    )
    c = spark.createDataFrame(
        [
            (m, title, genre, Decimal("7.0"), 2015, "USA", 10, None, RELEASE, rating_at(0))
            for m, title, genre in films
        ],
        "movie_id string, title string, genre string, catalog_rating decimal(3,1), "
        "movie_year int, country string, catalog_votes bigint, box_office decimal(18,2), "
        "released_on date, fetched_at timestamp",
    ).withColumn("raw", F.lit(None).cast("struct<Genre:string>"))
    return StudyTables(spark, ratings=r, catalog=c.select(*ingest.CATALOG_COLUMNS, "raw"))


# Made-up ratings: film A is rated before release, film B is not; film C
# shares A's title but is another film.
RATINGS = [
    ("u1", "ttA", 10, -1),
    ("u2", "ttA", 6, 1),
    ("u3", "ttA", 8, 1),
    ("u1", "ttB", 2, 0),
    ("u2", "ttB", 4, 2),
    ("u4", "ttC", 9, 3),
]
FILMS = [("ttA", "Same Title", "Biography"), ("ttB", "Other", "Biography"), ("ttC", "Same Title", "Drama")]


def test_preview_effect_compares_film_means(spark):
    t = tables(spark, RATINGS, FILMS)
    got = {
        (r.genre, r.previewed): (r.films, r.avg_film_rating)
        for r in release_lag.preview_effect(t).collect()
    }
    assert got == {
        ("Biography", True): (1, 8.0),
        ("Biography", False): (1, 3.0),
        ("Drama", False): (1, 9.0),
    }


def test_preview_and_post_release_scores(spark):
    t = tables(spark, RATINGS, FILMS)
    assert release_lag.preview_score(t).first().preview_avg == 8.5
    # Films A (6, 8 after release) and B (4 after release): mean of 7 and 4.
    assert release_lag.post_release_score(t).first().post_avg == 5.5
    curves = {(r.movie_id, r.lag_days) for r in release_lag.previewed_title_curves(t).collect()}
    assert curves == {("ttA", -1), ("ttA", 1)}


def test_lag_just_before_midnight_utc(spark):
    late = [("u9", "ttA", 5, -1)]
    t = tables(spark, late, FILMS)
    r = spark.createDataFrame(
        [("u9", "ttA", 5, datetime.datetime(2015, 6, 9, 23, 0, tzinfo=UTC), 2015),
         ("u9", "ttA", 6, datetime.datetime(2015, 6, 10, 0, 0, tzinfo=UTC), 2015)],
        "user_id string, movie_id string, rating int, rated_at timestamp, rating_year int",
    )
    t = StudyTables(spark, ratings=r, catalog=t.catalog_with_raw)
    assert sorted(row.lag_days for row in t.lag_facts.collect()) == [-1, 0]
