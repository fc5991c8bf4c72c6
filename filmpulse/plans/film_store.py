"""Ratings and catalog stored by film, so that joining them again needs no shuffle.

Both tables are bucketed on the film and a part number.  Most films are one part.
A film with more than ROWS_PER_PART ratings has as many parts as it needs, and its
catalog row is stored once for each, so a film that holds a tenth of the log is
spread over many buckets and never lands in one task.

Use it when ratings are joined to the catalog row by row more than once, such as
for ad-hoc SQL.  Questions that group by film first don't need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmpulse.plans.tables import StudyTables
from filmpulse.workspace import pin_bucketed

ROWS_PER_PART = 2_000_000
KEY = ["movie_id", "part"]


def store_by_film(t: StudyTables, name: str, buckets: int, rows_per_part: int = ROWS_PER_PART) -> StudyTables:
    """Store R and C as the tables ``NAME_ratings`` and ``NAME_catalog`` and return working tables over them.

    ``joined`` and ``lag_facts`` of the result join bucket by bucket.  ``buckets``
    should be such that one holds a few hundred megabytes of ratings.
    """
    ratings, catalog = t.ratings, t.catalog_with_raw
    # At most one film per ``rows_per_part`` ratings, so the list is small for any log.
    large = F.broadcast(
        ratings.groupBy("movie_id")
        .agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("parts"))
        .where("parts > 1")
    )
    parts = F.coalesce("parts", F.lit(1))
    stored_ratings = ratings.join(large, "movie_id", "left").select(
        *ratings.columns, F.pmod(F.xxhash64("user_id", "rated_at"), parts).alias("part")
    )
    stored_catalog = catalog.join(large, "movie_id", "left").select(
        *catalog.columns, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    )
    return StoredByFilm(
        t.spark,
        t.data_dir,
        ratings=pin_bucketed(stored_ratings, f"{name}_ratings", KEY, buckets),
        catalog=pin_bucketed(stored_catalog, f"{name}_catalog", KEY, buckets),
        min_year=t.min_year,
    )


class StoredByFilm(StudyTables):
    """Working tables over ratings and a catalog that are bucketed by film and part."""

    @property
    def ratings(self) -> DataFrame:
        return self._ratings.drop("part")

    @property
    def catalog_with_raw(self) -> DataFrame:
        return self._catalog.where("part = 0").drop("part")

    @property
    def joined(self) -> DataFrame:
        return self._ratings.join(self._catalog.drop("fetched_at", "raw"), KEY).drop("part")

    @property
    def lag_facts(self) -> DataFrame:
        return self._with_lag(self.joined.where(F.col("movie_year") >= self.min_year))
