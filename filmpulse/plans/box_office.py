"""Box-office questions: does attention on the social platform track gross?

Every table here is keyed by film (``movie_id``), so films that share a title
or a gross stay separate.  Only films with a known gross take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmpulse.functions import columns as X
from filmpulse.operators.ranking import sequential_ranks
from filmpulse.operators.rank_residuals import residual_spread
from filmpulse.operators.smoothing import local_regression, robust_local_line
from filmpulse.operators.stats import correlation, linear_fit, rank_correlation
from filmpulse.plans.overview import compat_votes_and_score
from filmpulse.plans.tables import StudyTables, votes_and_mean
from filmpulse.workspace import pin


def _grossing_films(t: StudyTables) -> DataFrame:
    return t.catalog.where(F.col("box_office").isNotNull())


def box_office_film_measures(t: StudyTables) -> DataFrame:
    """``(movie_id, title, box_office, genre, votes, avg_rating)`` per grossing film."""
    cells = t.film_totals_with_catalog(catalog=_grossing_films(t))
    return cells.select(
        "movie_id",
        "title",
        "box_office",
        "genre",
        F.col("n").cast("bigint").alias("votes"),
        X.exact_mean(F.col("rating_sum"), F.col("n")).alias("avg_rating"),
    )


def box_office_by_votes(t: StudyTables) -> DataFrame:
    """Gross beside social votes and mean rating per film, most rated first."""
    return box_office_film_measures(t).select(
        "movie_id", "title", "box_office", "votes", "avg_rating"
    ).orderBy(F.desc("votes"), "movie_id")


def box_office_by_rating(t: StudyTables) -> DataFrame:
    """The same film table, best mean rating first."""
    return box_office_film_measures(t).select(
        "movie_id", "title", "box_office", "votes", "avg_rating"
    ).orderBy(F.desc("avg_rating"), F.desc("votes"), "movie_id")


def box_office_by_genre(t: StudyTables) -> DataFrame:
    """Gross, genre, social votes and mean rating per film."""
    return box_office_film_measures(t).select(
        "movie_id", "title", "box_office", "genre", "votes", "avg_rating"
    ).orderBy(F.desc("votes"), "movie_id")


def catalog_grossing_films(t: StudyTables) -> DataFrame:
    """Catalog films with known gross and votes, beside their catalog score (unordered)."""
    return t.catalog.where(
        F.col("box_office").isNotNull() & F.col("catalog_votes").isNotNull()
    ).select(
        "movie_id",
        "title",
        "box_office",
        "genre",
        "movie_year",
        F.col("catalog_votes").alias("total_votes"),
        F.col("catalog_rating").cast("double").alias("avg_catalog"),
    )


def catalog_box_office(t: StudyTables) -> DataFrame:
    """Catalog films with known gross and votes, most voted first."""
    return catalog_grossing_films(t).orderBy(F.desc("total_votes"), "movie_id")


def _films_with_gross_text(t: StudyTables) -> DataFrame:
    """Films whose answer holds a gross, with the text fields the first publication grouped by."""
    return t.catalog_with_raw.select(
        "movie_id",
        F.col("raw.BoxOffice").alias("box_office_text"),
        X.compat_genre("raw.Genre").alias("genre_compat"),
        F.col("raw.Year").alias("year_text"),
        F.col("raw.imdbVotes").alias("votes_text"),
        F.col("raw.imdbRating").alias("rating_text"),
    ).where(
        F.col("box_office_text").isNotNull() & (F.col("box_office_text") != F.lit(X.MISSING))
    )


def compat_box_office_by_gross_text(t: StudyTables) -> DataFrame:
    """Gross table keyed by the raw gross text, as first published: films
    whose gross is written the same way merge into one row."""
    cells = t.film_totals().join(_films_with_gross_text(t), "movie_id", "inner")
    return cells.groupBy("box_office_text").agg(*votes_and_mean()).orderBy(
        F.desc("votes"), "box_office_text"
    )


def compat_box_office_by_gross_and_genre(t: StudyTables) -> DataFrame:
    """The same table keyed by raw gross text and genre, as first published."""
    cells = t.film_totals().join(_films_with_gross_text(t), "movie_id", "inner")
    return cells.groupBy("box_office_text", "genre_compat").agg(*votes_and_mean())


def compat_catalog_box_office(t: StudyTables) -> DataFrame:
    """Catalog votes and score keyed by raw gross text, genre and year text, as
    first published; groups without a vote count in plain digits are left out."""
    groups = _films_with_gross_text(t).groupBy("box_office_text", "genre_compat", "year_text")
    return groups.agg(*compat_votes_and_score()).where("total_votes_compat is not null")


def box_office_rank_series(t: StudyTables) -> DataFrame:
    """Numeric gross per film against its rank by votes and by mean rating.

    Ranks run 1..n with ties broken by ``movie_id``; they are computed with a
    range-partitioned sequential rank, not a single-task window.
    """
    films = box_office_film_measures(t).select(
        "movie_id", "votes", "avg_rating", F.col("box_office").cast("double").alias("gross")
    )
    ranked = sequential_ranks(
        films,
        [
            ("vote_rank", ["votes", "movie_id"], [False, True]),
            ("rating_rank", ["avg_rating", "movie_id"], [False, True]),
        ],
    )
    return ranked.select("movie_id", "votes", "avg_rating", "gross", "vote_rank", "rating_rank")


def genre_log_features(t: StudyTables) -> DataFrame:
    """Per film two rows, ``ln_votes`` and ``ln_rating``, beside ``ln_gross``."""
    films = box_office_film_measures(t).select(
        "movie_id",
        "genre",
        X.positive_ln("box_office").alias("ln_gross"),
        X.positive_ln("votes").alias("ln_votes"),
        X.positive_ln("avg_rating").alias("ln_rating"),
    )
    return films.unpivot(
        ["movie_id", "genre", "ln_gross"], ["ln_votes", "ln_rating"], "feature", "value"
    ).select("movie_id", "feature", "genre", "ln_gross", "value")


def box_office_linear_fit(t: StudyTables) -> DataFrame:
    """Per genre, least squares of ln gross on votes and on mean rating."""
    films = box_office_film_measures(t).where(
        (F.col("box_office") > 0) & F.col("genre").isNotNull()
    ).select(
        "genre",
        X.positive_ln("box_office").alias("y"),
        F.col("votes").cast("double").alias("votes"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
    )
    long = films.unpivot(["genre", "y"], ["votes", "avg_rating"], "predictor", "x")
    return linear_fit(long, ["genre", "predictor"], "x", "y")


def _gross_by_rank(t: StudyTables) -> DataFrame:
    """``curve``, ``x`` (1 to n) and ``gross``: each film by its vote rank and by its rating rank."""
    return box_office_rank_series(t).select(
        F.explode(
            F.array(
                F.struct(F.lit("votes").alias("curve"), F.col("vote_rank").alias("x")),
                F.struct(F.lit("rating").alias("curve"), F.col("rating_rank").alias("x")),
            )
        ).alias("p"),
        "gross",
    ).select("p.curve", "p.x", "gross")


def box_office_loess_by_rank(t: StudyTables, span: float = 0.75, points: int = 80) -> DataFrame:
    """LOESS (degree 2) of gross against vote rank and against rating rank."""
    return local_regression(_gross_by_rank(t), "x", "gross", by=["curve"], span=span, points=points, place="x")


def box_office_loess_band(t: StudyTables, span: float = 0.75, points: int = 80) -> DataFrame:
    """The same curves with their standard error and 95% confidence band."""
    films = pin(_gross_by_rank(t), "gross-by-rank")
    curves = local_regression(films, "x", "gross", by=["curve"], span=span, points=points, place="x", with_weights=True)
    spread = residual_spread(films, "x", "gross", by=["curve"], span=span)
    reach = F.lit(1.96) * F.col("se")
    return (
        curves.join(spread, "curve", "left")
        .withColumn("se", F.col("spread") * F.sqrt("squared_weights"))
        .select("curve", "point", "x0", "fit", "se", (F.col("fit") - reach).alias("lower"), (F.col("fit") + reach).alias("upper"))
    )


def robust_trend_gross_by_votes(t: StudyTables) -> DataFrame:
    """Robust local line of ln gross against log10 votes per genre, on the
    social platform (votes = ratings) and in the catalog (catalog votes)."""
    social = box_office_film_measures(t).select(
        F.lit("social").alias("platform"), "genre", "movie_id", "votes", "box_office"
    )
    catalog = catalog_grossing_films(t).select(
        F.lit("catalog").alias("platform"),
        "genre",
        "movie_id",
        F.col("total_votes").alias("votes"),
        "box_office",
    )
    pts = (
        social.unionByName(catalog)
        .where((F.col("votes") > 0) & (F.col("box_office") > 0) & F.col("genre").isNotNull())
        .select(
            "platform",
            "genre",
            "movie_id",
            X.positive_log10("votes").alias("lx"),
            X.positive_ln("box_office").alias("ly"),
        )
    )
    fitted = robust_local_line(pts, "lx", "ly", by=["platform", "genre"], keep=["movie_id"])
    return fitted.select("platform", "genre", "movie_id", "x", "y", "fit")


def exposure_timing_vs_gross(t: StudyTables) -> DataFrame:
    """Per genre and phase (before release, opening week, later), how the number of
    ratings in that phase goes along with gross."""
    lag = F.col("lag_days")
    phases = {"preview": lag < 0, "opening": lag.between(0, 7), "later": lag > 7}
    films = (
        t.lag_cells()
        .where("box_office > 0 and genre is not null")
        .groupBy("movie_id", "genre", "box_office")
        .agg(*(F.sum(F.when(during, F.col("n")).otherwise(0)).alias(phase) for phase, during in phases.items()))
    )
    long = films.unpivot(["genre", "box_office"], list(phases), "phase", "n")
    return long.groupBy("genre", "phase").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.sum("n").cast("bigint").alias("votes"),
        correlation(X.positive_ln("box_office"), F.log1p("n")).alias("corr"),
    )


def popularity_vs_score(t: StudyTables) -> DataFrame:
    """Rank correlation of votes and score, per platform over all films and per genre."""
    social = t.film_totals_with_catalog().select(
        F.lit("social").alias("platform"),
        "genre",
        F.col("n").alias("votes"),
        X.exact_mean(F.col("rating_sum"), F.col("n")).alias("score"),
    )
    catalog = t.catalog.where("catalog_votes is not null and catalog_rating is not null").select(
        F.lit("catalog").alias("platform"),
        "genre",
        F.col("catalog_votes").alias("votes"),
        F.col("catalog_rating").cast("double").alias("score"),
    )
    films = pin(social.unionByName(catalog), "film-votes-and-scores")
    overall = films.select("platform", F.lit("all").alias("level"), F.lit("").alias("group"), "votes", "score")
    by_genre = films.where("genre is not null").select(
        "platform", F.lit("genre").alias("level"), F.col("genre").alias("group"), "votes", "score"
    )
    found = rank_correlation(overall.union(by_genre), ["platform", "level", "group"], "votes", "score")
    return found.select(
        "platform",
        "level",
        F.when(F.col("level") == "genre", F.col("group")).alias("genre"),
        F.col("n").cast("bigint").alias("films"),
        "rank_corr",
    )
