"""One entry point per published result: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw inputs ``rating_lines.parquet``,
``movie_payloads.parquet`` and ``movie_list.parquet``.  Each job parses what
it needs, builds its plan and returns the result lazily.  Jobs whose result is
also a stored table or a published file write it first, below a fresh folder
of ``spark.checkpoint.dir`` (see :mod:`filmpulse.workspace`), and return the
table read back from storage, which also cuts the lineage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmpulse.plans import (
    activity,
    ages,
    audience,
    box_office,
    catalog_fetch,
    catalog_store,
    countries,
    genres,
    ingest,
    overview,
    prediction,
    release_lag,
    sketches,
    verdicts,
)
from filmpulse.plans.tables import StudyTables
from filmpulse.sources import lines as text_lines
from filmpulse.sources import tsv
from filmpulse.workspace import pin, run_folder

# Fetches from this instant on (2018-01-01 00:00 UTC, in epoch seconds) form
# the refetch batch of the catalog merge.
REFETCH_FROM_EPOCH = 1514764800


def _tables(spark: SparkSession, data_dir: str) -> StudyTables:
    return StudyTables(spark, data_dir)


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, publish it as headerless TSV and return the computed rows."""
    stored = pin(df, name)
    tsv.write_tsv(stored, f"{run_folder(spark, name)}/{name}")
    return stored


# ---------------------------------------------------------------------------
# Ingestion
# ---------------------------------------------------------------------------


def parse_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated ratings; writes the table partitioned by
    ``rating_year`` and the rejected lines beside it.

    The rebalance gathers each year in few files and splits large years.
    """
    t = _tables(spark, data_dir)
    out = run_folder(spark, "parse_rating_log")
    t.rejected_lines.write.parquet(f"{out}/rejected_lines")
    (
        t.ratings.hint("rebalance", "rating_year")
        .write.partitionBy("rating_year")
        .parquet(f"{out}/ratings")
    )
    return spark.read.schema(t.ratings.schema).parquet(f"{out}/ratings").select(*ingest.RATINGS_COLUMNS)


def parse_catalog_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per dated film; writes the catalog keyed by ``movie_id``
    and the rejected answers with their reasons."""
    t = _tables(spark, data_dir)
    out = run_folder(spark, "parse_catalog_payloads")
    t.rejected_payloads.write.parquet(f"{out}/rejected_payloads")
    catalog_store.write_keyed(t.catalog, f"{out}/catalog")
    return catalog_store.read_catalog_table(spark, f"{out}/catalog")


def merge_catalog_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from fetches before :data:`REFETCH_FROM_EPOCH`, merge the
    later fetches into it, then merge them once more (a no-op)."""
    t = _tables(spark, data_dir)
    cutoff = F.timestamp_seconds(F.lit(REFETCH_FROM_EPOCH))
    early = t.payloads.where(F.col("fetched_at") < cutoff)
    late = t.payloads.where(F.col("fetched_at") >= cutoff)
    out = run_folder(spark, "merge_catalog_refetches")
    catalog_store.write_keyed(catalog_store.newest_answers(early), f"{out}/snapshot-0")
    for version in (1, 2):
        stored = catalog_store.read_answers(spark, f"{out}/snapshot-{version - 1}")
        merged = catalog_store.upsert_catalog(stored, late)
        catalog_store.write_keyed(merged, f"{out}/snapshot-{version}")
    return catalog_store.read_catalog_table(spark, f"{out}/snapshot-2")


def load_movie_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each canonical catalog ID of the film list once."""
    return ingest.canonical_ids(_tables(spark, data_dir).id_list)


def pending_fetch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs still lacking a usable catalog answer; writes the retry list as text lines."""
    t = _tables(spark, data_dir)
    path = f"{run_folder(spark, 'pending_fetch_ids')}/retry"
    text_lines.write_lines(ingest.pending_ids(t.id_list, t.payloads), "movie_id", path)
    return text_lines.read_lines(spark, path, "movie_id")


def build_release_lag_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per rating of a recent film with ``lag_days``; writes the table."""
    t = _tables(spark, data_dir)
    path = f"{run_folder(spark, 'build_release_lag_facts')}/lag_facts"
    release_lag.build_release_lag_facts(t).write.parquet(path)
    return spark.read.parquet(path)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.ingest_quality_report(_tables(spark, data_dir))


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.profile_ratings(_tables(spark, data_dir))


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.profile_catalog(_tables(spark, data_dir))


def user_rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.user_rating_frequency(_tables(spark, data_dir))


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rating_revisions(_tables(spark, data_dir))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.arrival_lateness_profile(_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# Coverage and genres
# ---------------------------------------------------------------------------


def rated_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.rated_movie_count(_tables(spark, data_dir))


def catalog_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.catalog_movie_count(_tables(spark, data_dir))


def catalog_vote_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.catalog_vote_total(_tables(spark, data_dir))


def social_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.social_rating_by_genre(_tables(spark, data_dir))


def social_votes_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.social_votes_by_genre(_tables(spark, data_dir))


def social_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship table, also published as a headerless TSV file."""
    result = genres.social_genre_profile(_tables(spark, data_dir))
    return _published(spark, result, "social_genre_profile")


def catalog_rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.catalog_rating_by_genre(_tables(spark, data_dir))


def catalog_votes_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.catalog_votes_by_genre(_tables(spark, data_dir))


def catalog_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.catalog_genre_profile(_tables(spark, data_dir))


def top_genres_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.top_genres_highlight(_tables(spark, data_dir))


def compare_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.compare_platforms(_tables(spark, data_dir))


def compat_catalog_genre_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.compat_catalog_genre_measures(_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# Film age, calendar year and country
# ---------------------------------------------------------------------------


def votes_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ages.votes_by_movie_age(_tables(spark, data_dir))


def votes_by_age_and_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return ages.votes_by_age_and_movie(_tables(spark, data_dir))


def genre_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ages.genre_by_rating_year(_tables(spark, data_dir))


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ages.genre_rating_trend(_tables(spark, data_dir))


def catalog_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.catalog_country_share(_tables(spark, data_dir))


def social_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.social_country_share(_tables(spark, data_dir))


def catalog_rating_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.catalog_rating_by_country(_tables(spark, data_dir))


def social_rating_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.social_rating_by_country(_tables(spark, data_dir))


def compat_single_country_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.compat_single_country_rating(_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# Box office
# ---------------------------------------------------------------------------


def box_office_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross beside social votes per film, also published as a TSV file."""
    result = box_office.box_office_by_votes(_tables(spark, data_dir))
    return _published(spark, result, "box_office_by_votes")


def box_office_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.box_office_by_rating(_tables(spark, data_dir))


def box_office_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.box_office_by_genre(_tables(spark, data_dir))


def catalog_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.catalog_box_office(_tables(spark, data_dir))


def compat_box_office_by_gross_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.compat_box_office_by_gross_text(_tables(spark, data_dir))


def compat_box_office_by_gross_and_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.compat_box_office_by_gross_and_genre(_tables(spark, data_dir))


def compat_catalog_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.compat_catalog_box_office(_tables(spark, data_dir))


def box_office_rank_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.box_office_rank_series(_tables(spark, data_dir))


def genre_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.genre_log_features(_tables(spark, data_dir))


def box_office_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.box_office_linear_fit(_tables(spark, data_dir))


def box_office_loess_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.box_office_loess_by_rank(_tables(spark, data_dir))


def box_office_loess_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression curves of gross by rank with their 95% confidence band."""
    return box_office.box_office_loess_band(_tables(spark, data_dir))


def robust_trend_gross_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.robust_trend_gross_by_votes(_tables(spark, data_dir))


TSV_PROBE_ROW = ("tt0000000", None, "1.00", 1, 1.0)


def tsv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gross table plus one row with a NULL title as headerless TSV
    and return what reading the folder back gives."""
    result = box_office.box_office_by_votes(_tables(spark, data_dir))
    probe_schema = "movie_id string, title string, b string, votes long, avg_rating double"
    probe = spark.createDataFrame([TSV_PROBE_ROW], probe_schema).select(
        "movie_id",
        "title",
        F.col("b").cast("decimal(18,2)").alias("box_office"),
        "votes",
        "avg_rating",
    )
    rows = result.unionByName(probe)
    path = f"{run_folder(spark, 'tsv_round_trip')}/box_office_by_votes"
    tsv.write_tsv(rows, path)
    return tsv.read_tsv(spark, path, rows.schema)


# ---------------------------------------------------------------------------
# Days since release and previews
# ---------------------------------------------------------------------------


def votes_by_lag_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.votes_by_lag_and_year(_tables(spark, data_dir))


def votes_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attention curve, also published as a TSV file."""
    result = release_lag.votes_by_lag(_tables(spark, data_dir))
    return _published(spark, result, "votes_by_lag")


def genre_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.genre_lag_curve(_tables(spark, data_dir))


def top_action_title_lag_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.top_action_title_lag_cells(_tables(spark, data_dir))


def top_biography_title_lag_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.top_biography_title_lag_cells(_tables(spark, data_dir))


def title_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biography cells at all lags, also published as a TSV file."""
    result = release_lag.title_lag_curve(_tables(spark, data_dir))
    return _published(spark, result, "title_lag_curve")


def preview_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.preview_cells(_tables(spark, data_dir))


def previewed_title_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves of previewed Biography films, also published as a TSV file."""
    result = release_lag.previewed_title_curves(_tables(spark, data_dir))
    return _published(spark, result, "previewed_title_curves")


def preview_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.preview_score(_tables(spark, data_dir))


def post_release_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.post_release_score(_tables(spark, data_dir))


def preview_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.preview_effect(_tables(spark, data_dir))


def lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.lag_histogram(_tables(spark, data_dir))


def top_title_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.top_title_series(_tables(spark, data_dir))


def robust_trend_rating_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.robust_trend_rating_by_lag(_tables(spark, data_dir))


def robust_trend_biography_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.robust_trend_biography_by_lag(_tables(spark, data_dir))


def compat_title_lag_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_lag.compat_title_lag_cells(_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# What drives attention, and what the data lacks
# ---------------------------------------------------------------------------


def ratings_lost_in_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.ratings_lost_in_join(_tables(spark, data_dir))


def catalog_refetch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.catalog_refetch_drift(_tables(spark, data_dir))


def country_attitude_within_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_attitude_within_genre(_tables(spark, data_dir))


def exposure_timing_vs_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.exposure_timing_vs_gross(_tables(spark, data_dir))


def predict_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction.predict_user_ratings(_tables(spark, data_dir))


def popularity_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_office.popularity_vs_score(_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# Sketches
# ---------------------------------------------------------------------------


def approx_distinct_raters_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_raters_by_genre(_tables(spark, data_dir))


def approx_rating_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_rating_quantiles_by_genre(_tables(spark, data_dir))


def approx_lag_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_lag_quantiles_by_genre(_tables(spark, data_dir))


def frequent_films_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.frequent_films_approx(_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# Audiences and verdicts
# ---------------------------------------------------------------------------


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.audience_reach(_tables(spark, data_dir))


def user_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_rating_bursts(_tables(spark, data_dir))


def preview_payoff_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.preview_payoff_verdict(_tables(spark, data_dir))


def preview_matched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.preview_matched_films(_tables(spark, data_dir))


def genre_trend_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.genre_trend_verdict(_tables(spark, data_dir))


def gross_by_votes_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.gross_by_votes_and_rating(_tables(spark, data_dir))


def platform_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.platform_agreement(_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# The whole study
# ---------------------------------------------------------------------------

# Results written by :func:`study_run_all_results`, with the plan that makes each.
STUDY_RESULTS = {
    "rated_movie_count": genres.rated_movie_count,
    "catalog_movie_count": genres.catalog_movie_count,
    "catalog_vote_total": genres.catalog_vote_total,
    "social_rating_by_genre": genres.social_rating_by_genre,
    "social_votes_by_genre": genres.social_votes_by_genre,
    "social_genre_profile": genres.social_genre_profile,
    "catalog_rating_by_genre": genres.catalog_rating_by_genre,
    "catalog_votes_by_genre": genres.catalog_votes_by_genre,
    "catalog_genre_profile": genres.catalog_genre_profile,
    "top_genres_highlight": genres.top_genres_highlight,
    "compare_platforms": genres.compare_platforms,
    "votes_by_movie_age": ages.votes_by_movie_age,
    "votes_by_age_and_movie": ages.votes_by_age_and_movie,
    "genre_by_rating_year": ages.genre_by_rating_year,
    "genre_rating_trend": ages.genre_rating_trend,
    "catalog_country_share": countries.catalog_country_share,
    "social_country_share": countries.social_country_share,
    "catalog_rating_by_country": countries.catalog_rating_by_country,
    "social_rating_by_country": countries.social_rating_by_country,
    "box_office_by_votes": box_office.box_office_by_votes,
    "box_office_by_rating": box_office.box_office_by_rating,
    "box_office_by_genre": box_office.box_office_by_genre,
    "catalog_box_office": box_office.catalog_box_office,
    "box_office_rank_series": box_office.box_office_rank_series,
    "genre_log_features": box_office.genre_log_features,
    "box_office_linear_fit": box_office.box_office_linear_fit,
    "votes_by_lag_and_year": release_lag.votes_by_lag_and_year,
    "votes_by_lag": release_lag.votes_by_lag,
    "genre_lag_curve": release_lag.genre_lag_curve,
    "top_action_title_lag_cells": release_lag.top_action_title_lag_cells,
    "top_biography_title_lag_cells": release_lag.top_biography_title_lag_cells,
    "title_lag_curve": release_lag.title_lag_curve,
    "preview_cells": release_lag.preview_cells,
    "previewed_title_curves": release_lag.previewed_title_curves,
    "preview_score": release_lag.preview_score,
    "post_release_score": release_lag.post_release_score,
    "preview_effect": release_lag.preview_effect,
    "lag_histogram": release_lag.lag_histogram,
    "top_title_series": release_lag.top_title_series,
    "rating_revisions": activity.rating_revisions,
    "arrival_lateness_profile": activity.arrival_lateness_profile,
    "ingest_quality_report": overview.ingest_quality_report,
    "profile_ratings": overview.profile_ratings,
    "profile_catalog": overview.profile_catalog,
    "user_rating_frequency": overview.user_rating_frequency,
    "box_office_loess_by_rank": box_office.box_office_loess_by_rank,
    "box_office_loess_band": box_office.box_office_loess_band,
    "robust_trend_gross_by_votes": box_office.robust_trend_gross_by_votes,
    "robust_trend_rating_by_lag": release_lag.robust_trend_rating_by_lag,
    "robust_trend_biography_by_lag": release_lag.robust_trend_biography_by_lag,
    "approx_distinct_raters_by_genre": sketches.approx_distinct_raters_by_genre,
    "approx_rating_quantiles_by_genre": sketches.approx_rating_quantiles_by_genre,
    "approx_lag_quantiles_by_genre": sketches.approx_lag_quantiles_by_genre,
    "frequent_films_approx": sketches.frequent_films_approx,
    "compat_catalog_genre_measures": overview.compat_catalog_genre_measures,
    "compat_single_country_rating": countries.compat_single_country_rating,
    "compat_box_office_by_gross_text": box_office.compat_box_office_by_gross_text,
    "compat_box_office_by_gross_and_genre": box_office.compat_box_office_by_gross_and_genre,
    "compat_catalog_box_office": box_office.compat_catalog_box_office,
    "compat_title_lag_cells": release_lag.compat_title_lag_cells,
    "ratings_lost_in_join": overview.ratings_lost_in_join,
    "catalog_refetch_drift": overview.catalog_refetch_drift,
    "country_attitude_within_genre": countries.country_attitude_within_genre,
    "exposure_timing_vs_gross": box_office.exposure_timing_vs_gross,
    "predict_user_ratings": prediction.predict_user_ratings,
    "popularity_vs_score": box_office.popularity_vs_score,
    "audience_reach": audience.audience_reach,
    "user_rating_bursts": audience.user_rating_bursts,
    "preview_payoff_verdict": verdicts.preview_payoff_verdict,
    "preview_matched_films": verdicts.preview_matched_films,
    "genre_trend_verdict": verdicts.genre_trend_verdict,
    "gross_by_votes_and_rating": verdicts.gross_by_votes_and_rating,
    "platform_agreement": verdicts.platform_agreement,
    "fetch_catalog_payloads": lambda t: catalog_fetch.fetch_outcomes(ingest.canonical_ids(t.id_list), t.payloads),
}


# Results computed at the same time: most are short, and one alone leaves executors idle.
RESULTS_AT_ONCE = 4


def study_run_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log once, store R, C and the counts per film, then write every
    study result to its own TSV folder.  Returns one row per result: name, folder and rows."""
    out = run_folder(spark, "study")
    parsed = _tables(spark, data_dir)
    arrivals = pin(parsed.arrivals, "study-ratings")
    catalog_store.write_keyed(parsed.catalog_with_raw, f"{out}/catalog")
    catalog = spark.read.parquet(f"{out}/catalog")
    ratings = StudyTables(spark, data_dir, arrivals=arrivals, catalog=catalog)
    stored = StudyTables(
        spark,
        data_dir,
        arrivals=arrivals,
        catalog=catalog,
        film_years=pin(ratings.film_totals("rating_year"), "study-film-years"),
        recent_cells=pin(ratings.lag_cells(), "study-lag-cells"),
    )

    def write(name: str) -> tuple[str, str, int]:
        path = f"{out}/results/{name}"
        tsv.write_tsv(STUDY_RESULTS[name](stored), path)
        return name, path, tsv.read_tsv(spark, path, "c0 string").count()

    with ThreadPoolExecutor(RESULTS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write), name) for name in STUDY_RESULTS]
        try:
            summary = [result.result() for result in running]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
    return spark.createDataFrame(summary, "result string, path string, rows long")
