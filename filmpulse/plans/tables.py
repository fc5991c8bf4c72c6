"""The study's working tables, built once per job from the raw inputs.

Names used throughout the package:

* **R** ``ratings``    distinct typed social ratings
* **C** ``catalog``    one typed catalog row per dated film
* **J** ``joined``     every R row with its C row (ratings of unknown films vanish)
* **L** ``lag_facts``  J restricted to films from 2013 on, with ``lag_days``

Most questions aggregate J or L by catalog attributes (genre, country, gross,
release date).  Shuffling every rating to a join first would move the whole
log and put a film that holds a large share of it into one task.  The
``film_*`` helpers therefore reduce R per film (and per rating year or rating
day) *before* the join: partial aggregation collapses the hot film map-side,
the join then works on one small row per film, and the roll-up to the final
groups is exact because counts and integer sums add up.  When the reduced
catalog side is small, adaptive execution turns the join into a broadcast
after measuring it; otherwise it stays a shuffled join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmpulse.functions import columns as X
from filmpulse.plans import ingest
from filmpulse.sources import raw

# Films from this year on are "recent" for the release-lag questions.
RECENT_FROM_YEAR = 2013

LAG_FACT_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "rated_at",
    "rating_year",
    "title",
    "genre",
    "catalog_rating",
    "movie_year",
    "country",
    "catalog_votes",
    "box_office",
    "released_on",
    "lag_days",
]


class StudyTables:
    """Lazily built working tables over one set of raw inputs.

    Construct from a data folder holding ``rating_lines.parquet``,
    ``movie_payloads.parquet`` and ``movie_list.parquet``, or pass DataFrames
    directly (any of them may be omitted when a job does not need it).
    ``ratings`` and ``catalog`` accept already parsed, stored tables (the
    catalog with its ``raw`` column) so that later jobs skip parsing.
    ``film_years`` and ``recent_cells`` accept the stored results of
    ``film_totals("rating_year")`` and ``lag_cells()``, so that jobs which ask for
    counts per film don't read every rating again.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        *,
        lines: DataFrame | None = None,
        payloads: DataFrame | None = None,
        id_list: DataFrame | None = None,
        ratings: DataFrame | None = None,
        arrivals: DataFrame | None = None,
        catalog: DataFrame | None = None,
        film_years: DataFrame | None = None,
        recent_cells: DataFrame | None = None,
        min_year: int = RECENT_FROM_YEAR,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._lines = lines
        self._payloads = payloads
        self._id_list = id_list
        self._ratings = ratings
        self._arrivals = arrivals
        self._catalog = catalog
        self._film_years = film_years
        self._recent_cells = recent_cells
        self.min_year = min_year

    # raw inputs ------------------------------------------------------------

    @cached_property
    def lines(self) -> DataFrame:
        if self._lines is not None:
            return self._lines
        return raw.read_rating_lines(self.spark, raw.table_path(self._need_dir(), "rating_lines"))

    @cached_property
    def payloads(self) -> DataFrame:
        if self._payloads is not None:
            return self._payloads
        return raw.read_movie_payloads(
            self.spark, raw.table_path(self._need_dir(), "movie_payloads")
        )

    @cached_property
    def id_list(self) -> DataFrame:
        if self._id_list is not None:
            return self._id_list
        return raw.read_movie_list(self.spark, raw.table_path(self._need_dir(), "movie_list"))

    def _need_dir(self) -> str:
        if self.data_dir is None:
            raise ValueError("no data folder given and the input DataFrame was not passed")
        return self.data_dir

    # parsed tables ---------------------------------------------------------

    @cached_property
    def _ratings_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return ingest.parse_rating_lines(self.lines)

    @property
    def arrivals(self) -> DataFrame:
        """R with the number of lines and the first arrival of each rating, and one
        row without a user for the invalid lines (or the stored table passed in)."""
        if self._arrivals is not None:
            return self._arrivals
        return ingest.rating_arrivals(self.lines)

    @property
    def ratings(self) -> DataFrame:
        """R: distinct typed ratings (or the stored ratings or arrivals passed in)."""
        if self._ratings is not None:
            return self._ratings
        if self._arrivals is not None:
            return self._arrivals.where("user_id is not null").select(*ingest.RATINGS_COLUMNS)
        return self._ratings_and_rejects[0]

    @property
    def rejected_lines(self) -> DataFrame:
        return self._ratings_and_rejects[1]

    @cached_property
    def _catalog_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return ingest.parse_payloads(self.payloads)

    @property
    def catalog_with_raw(self) -> DataFrame:
        """C plus the ``raw`` text fields of each film's chosen answer
        (or the stored catalog table passed in)."""
        if self._catalog is not None:
            return self._catalog
        return self._catalog_and_rejects[0]

    @property
    def catalog(self) -> DataFrame:
        """C: one typed row per dated film."""
        return self.catalog_with_raw.select(*ingest.CATALOG_COLUMNS)

    @property
    def rejected_payloads(self) -> DataFrame:
        return self._catalog_and_rejects[1]

    @property
    def joined(self) -> DataFrame:
        """J: every rating with its film's catalog row."""
        return self.ratings.join(self.catalog.drop("fetched_at"), "movie_id", "inner")

    @property
    def recent_catalog(self) -> DataFrame:
        return self.catalog.where(F.col("movie_year") >= F.lit(self.min_year))

    @property
    def lag_facts(self) -> DataFrame:
        """L: one row per rating of a recent film with its signed ``lag_days``."""
        return self._with_lag(self.ratings.join(self.recent_catalog.drop("fetched_at"), "movie_id", "inner"))

    @staticmethod
    def _with_lag(facts: DataFrame) -> DataFrame:
        return facts.withColumn("lag_days", X.lag_days("rated_at", "released_on")).select(
            *LAG_FACT_COLUMNS
        )

    def register_views(self, prefix: str = "") -> list[str]:
        """Name the working tables for SQL: ``ratings``, ``catalog``,
        ``joined`` and ``lag_facts`` (each with ``prefix``); returns the names."""
        views = {
            "ratings": self.ratings,
            "catalog": self.catalog,
            "joined": self.joined,
            "lag_facts": self.lag_facts,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{name}" for name in views]

    # per-film partial aggregates --------------------------------------------

    def film_totals(self, *keys: str) -> DataFrame:
        """Per film (and ``keys`` of R): ``n`` ratings and their ``rating_sum``."""
        if self._film_years is not None and set(keys) <= {"rating_year"}:
            return self._film_years.groupBy("movie_id", *keys).agg(
                F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")
            )
        return self.ratings.groupBy("movie_id", *keys).agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")
        )

    def film_totals_with_catalog(self, *keys: str, catalog: DataFrame | None = None) -> DataFrame:
        """:meth:`film_totals` joined to the catalog: the pre-aggregated form of J."""
        cat = self.catalog if catalog is None else catalog
        return self.film_totals(*keys).join(cat.drop("fetched_at"), "movie_id", "inner")

    def lag_cells(self, films: DataFrame | None = None) -> DataFrame:
        """Per recent film and ``lag_days``: ``n`` and ``rating_sum``, the
        pre-aggregated form of L.  ``films`` replaces the recent catalog."""
        if self._recent_cells is not None and films is None:
            return self._recent_cells
        daily = self.ratings.groupBy("movie_id", X.utc_date("rated_at").alias("rated_on")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")
        )
        recent = self.recent_catalog.drop("fetched_at") if films is None else films
        cells = daily.join(recent, "movie_id", "inner").withColumn(
            "lag_days", F.datediff("rated_on", "released_on")
        )
        return cells.drop("rated_on")


def votes_and_mean(n: str = "n", rating_sum: str = "rating_sum") -> list:
    """Aggregates rolling partial counts up to ``votes`` and ``avg_rating``."""
    return [
        F.sum(n).cast("bigint").alias("votes"),
        X.exact_mean(F.sum(rating_sum), F.sum(n)).alias("avg_rating"),
    ]
