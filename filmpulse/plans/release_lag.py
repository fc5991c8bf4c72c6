"""Days since release: when do people rate a film, and do previews pay off?

``lag_days`` is the UTC calendar date of a rating minus the film's release
date, negative before release (a rating at 23:00 UTC the day before release
has lag -1).  Only films from 2013 on take part (L).

Curves and cells are built from the per-(film, rating day) partial aggregates
of :meth:`~filmpulse.plans.tables.StudyTables.lag_cells`, so a film with a
large share of ratings is collapsed map-side before any join.  Per-film
questions (previews, peaks) then work on one row per film and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmpulse.functions import columns as X
from filmpulse.operators.smoothing import small_robust_line
from filmpulse.operators.stats import centered_bins
from filmpulse.plans.tables import StudyTables, votes_and_mean

PREVIEW_GENRE = "Biography"
ACTION_GENRE = "Action"


def build_release_lag_facts(t: StudyTables) -> DataFrame:
    """L: one row per rating of a recent catalog film, with ``lag_days``."""
    return t.lag_facts


def votes_by_lag_and_year(t: StudyTables) -> DataFrame:
    """Ratings per (film year, lag), most first."""
    return (
        t.lag_cells()
        .groupBy("movie_year", "lag_days")
        .agg(F.sum("n").cast("bigint").alias("votes"))
        .orderBy(F.desc("votes"), "movie_year", "lag_days")
    )


def lag_votes(t: StudyTables) -> DataFrame:
    """``(lag_days, votes)`` over L, unordered."""
    return t.lag_cells().groupBy("lag_days").agg(F.sum("n").cast("bigint").alias("votes"))


def votes_by_lag(t: StudyTables) -> DataFrame:
    """The attention curve: ratings per day relative to release, most first."""
    return lag_votes(t).orderBy(F.desc("votes"), "lag_days")


def genre_lag_curve(t: StudyTables) -> DataFrame:
    """Mean rating and votes per (genre, lag), most votes first."""
    return (
        t.lag_cells()
        .groupBy("genre", "lag_days")
        .agg(*votes_and_mean())
        .select("genre", "lag_days", "avg_rating", "votes")
        .orderBy(F.desc("votes"), F.asc_nulls_last("genre"), "lag_days")
    )


def genre_cells(t: StudyTables, genre: str) -> DataFrame:
    """``(movie_id, title, lag_days, avg_rating, votes)`` for one genre (exact match)."""
    cells = t.lag_cells().where(F.col("genre") == F.lit(genre))
    return cells.select(
        "movie_id",
        "title",
        "lag_days",
        X.exact_mean(F.col("rating_sum"), F.col("n")).alias("avg_rating"),
        F.col("n").cast("bigint").alias("votes"),
    )


def top_title_lag_cells(t: StudyTables, genre: str, k: int = 1000) -> DataFrame:
    """The ``k`` busiest (film, lag) cells of a genre; ties by film then lag."""
    return genre_cells(t, genre).orderBy(F.desc("votes"), "movie_id", "lag_days").limit(k)


def top_action_title_lag_cells(t: StudyTables, k: int = 1000) -> DataFrame:
    return top_title_lag_cells(t, ACTION_GENRE, k)


def top_biography_title_lag_cells(t: StudyTables, k: int = 1000) -> DataFrame:
    return top_title_lag_cells(t, PREVIEW_GENRE, k)


def title_lag_curve(t: StudyTables, genre: str = PREVIEW_GENRE) -> DataFrame:
    """Mean rating per (film, lag) of a genre, at all lags."""
    return genre_cells(t, genre).select("movie_id", "title", "lag_days", "avg_rating")


def preview_cells(t: StudyTables, genre: str = PREVIEW_GENRE) -> DataFrame:
    """Cells before release day (lag < 0) of a genre."""
    return title_lag_curve(t, genre).where(F.col("lag_days") < 0)


def previewed_title_curves(t: StudyTables, genre: str = PREVIEW_GENRE) -> DataFrame:
    """Whole curves, all lags, of the films of a genre rated before release.

    The window spans the days of one film, of which there are few.
    """
    first_lag = F.min("lag_days").over(Window.partitionBy("movie_id"))
    return title_lag_curve(t, genre).withColumn("first_lag", first_lag).where("first_lag < 0").drop("first_lag")


def preview_score(t: StudyTables, genre: str = PREVIEW_GENRE) -> DataFrame:
    """Mean of the cell means of previewed films, each (film, lag) cell once."""
    return previewed_title_curves(t, genre).agg(F.avg("avg_rating").alias("preview_avg"))


def post_release_score(t: StudyTables, genre: str = PREVIEW_GENRE) -> DataFrame:
    """Mean over films of each film's mean rating after release day (lag > 0)."""
    after = t.lag_cells().where((F.col("genre") == F.lit(genre)) & (F.col("lag_days") > 0))
    per_film = after.groupBy("movie_id").agg(
        X.exact_mean(F.sum("rating_sum"), F.sum("n")).alias("film_avg")
    )
    return per_film.agg(F.avg("film_avg").alias("post_avg"))


def preview_effect(t: StudyTables) -> DataFrame:
    """Like-for-like comparison per genre: mean film rating of films rated
    before release versus films that were not."""
    cells = t.lag_cells().where(F.col("genre").isNotNull())
    per_film = cells.groupBy("movie_id", "genre").agg(
        F.bool_or(F.col("lag_days") < 0).alias("previewed"),
        X.exact_mean(F.sum("rating_sum"), F.sum("n")).alias("film_avg"),
    )
    return per_film.groupBy("genre", "previewed").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.avg("film_avg").alias("avg_film_rating"),
    )


def lag_histogram(t: StudyTables, width: int = 200) -> DataFrame:
    """The attention curve in right-closed bins centred on multiples of ``width``."""
    return (
        lag_votes(t)
        .groupBy(centered_bins("lag_days", width).alias("bin_center"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lags"),
            F.sum("votes").cast("bigint").alias("votes"),
        )
        .orderBy("bin_center")
    )


def top_title_series(t: StudyTables, genre: str = ACTION_GENRE, k: int = 5) -> DataFrame:
    """Every cell of the ``k`` films of a genre with the busiest single day."""
    cells = genre_cells(t, genre)
    peaks = cells.groupBy("movie_id").agg(F.max("votes").alias("peak"))
    # ``limit(k)`` bounds the film list at k rows, so it is broadcast.
    top = peaks.orderBy(F.desc("peak"), "movie_id").limit(k).select("movie_id")
    return cells.join(F.broadcast(top), "movie_id", "inner").orderBy("movie_id", "lag_days")


def compat_title_lag_cells(t: StudyTables) -> DataFrame:
    """Action and Biography cells keyed by title, as first published: films that
    share a title merge, and votes count only for films with a score entry."""
    films = t.catalog_with_raw.where(F.col("movie_year") >= t.min_year).select(
        "movie_id",
        "title",
        "released_on",
        X.compat_genre("raw.Genre").alias("genre_compat"),
        F.col("raw.imdbRating").isNotNull().alias("scored"),
    )
    cells = t.lag_cells(films.where(F.col("genre_compat").isin(ACTION_GENRE, PREVIEW_GENRE)))
    return cells.groupBy("genre_compat", "title", "lag_days").agg(
        X.exact_mean(F.sum("rating_sum"), F.sum("n")).alias("avg_rating"),
        F.sum(F.when(F.col("scored"), F.col("n")).otherwise(0)).cast("bigint").alias("votes"),
    )


def robust_trend_biography_by_lag(t: StudyTables) -> DataFrame:
    """:func:`robust_trend_rating_by_lag` for Biography films."""
    return robust_trend_rating_by_lag(t, PREVIEW_GENRE)


def robust_trend_rating_by_lag(t: StudyTables, genre: str = ACTION_GENRE, k: int = 1000) -> DataFrame:
    """Robust local line of cell mean rating against ln lag for the ``k``
    busiest cells of a genre, those after release day."""
    cells = top_title_lag_cells(t, genre, k).where(F.col("lag_days") > 0)
    pts = cells.select(
        "movie_id",
        "lag_days",
        X.positive_ln("lag_days").alias("lx"),
        F.col("avg_rating").alias("ly"),
    )
    fitted = small_robust_line(pts, "lx", "ly", by=[], keep=["movie_id", "lag_days"])
    return fitted.select("movie_id", "lag_days", "x", "y", "fit")
