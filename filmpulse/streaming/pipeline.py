"""Structured Streaming versions of ingestion and the live study results.

The pipeline has two layers:

1. **Ingest** (:func:`start_rating_ingest`) reads rating lines as they land,
   validates them exactly like the batch parser, drops repeats across batches
   with stateful de-duplication on the rating key, and appends the distinct
   ratings to a Parquet table partitioned by ``rating_year``.  Invalid lines
   go to a quarantine table.  Both sinks are Spark's file sink, whose commit
   log makes the output exactly-once across stops, restarts and lost
   executors.  Re-deliveries may come hundreds of days late, so the
   de-duplication state keeps every key.

2. **Live results** count ratings per film, or per film and day, and keep the
   counts current in update mode.  A film that holds a large share of the log is
   counted before the shuffle, so it costs no more than any other.  Each
   micro-batch appends the changed counts, tagged with the batch id, to a
   changelog table; :func:`current_result` reads the newest row per key.  A
   replayed batch appends the same rows again, which the view ignores, so no
   output is ever rewritten or deleted.  :func:`compact_changelog` keeps the
   changelog small for long-running streams.  The catalog is joined when a
   result is read, so streams never parse it and a new catalog takes effect at once.

   The daily per-genre counts read the raw lines instead of the ingested table,
   because lateness is judged by arrival time: a rating counts only when some
   line carrying it arrived within seven days of the rating.  A day closes when
   these seven days are over, and its keys and counts leave the state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from filmpulse.functions import columns as X
from filmpulse.plans import ingest
from filmpulse.plans.tables import RECENT_FROM_YEAR
from filmpulse.sources.raw import RATING_LINES_SCHEMA

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("rating_year", T.IntegerType()),
    ]
)

#: How long after it was made a rating may arrive and still count for its day (whole days).
LATENESS = "7 days"

#: Files may land this much out of the order in which their lines arrived.
DISORDER = "1 day"


def rating_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rating lines landing as Parquet files below ``landing`` (glob patterns allowed)."""
    reader = spark.readStream.schema(RATING_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def ratings_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """The ingested ratings table read as a stream of newly committed rows."""
    return spark.readStream.schema(RATINGS_SCHEMA).parquet(table)


#: State lives on local disk; all its partitions on an executor share one bounded cache.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

#: State that keeps every key only grows.  Counting its rows would cost another read per
#: update, so the progress reports of these queries give no ``numRowsTotal``.
GROWING_STATE = {**STATE_STORE, "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


@contextmanager
def _state_settings(spark: SparkSession, store: dict[str, str], partitions: int | None) -> Iterator[None]:
    """Run a query start with the settings of its state ``store`` and ``partitions`` shuffle partitions.

    A streaming query copies the session settings when it starts, and its
    stateful operators keep their store and partition count for the life of their
    checkpoint, so the settings only need to hold during ``start()``.
    """
    settings = dict(store)
    if partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    old = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in old.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _start(
    writer,
    spark: SparkSession,
    trigger: dict | None,
    path: str | None = None,
    state_partitions: int | None = None,
    store: dict[str, str] = GROWING_STATE,
) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    writer = writer.trigger(**trigger)
    # A run that ends by itself closes each state partition when its task is done.  Left open,
    # the partitions of finished runs would fill the executors' memory beside those of the next.
    ends = bool(trigger.get("availableNow") or trigger.get("once"))
    store = {**store, "spark.sql.streaming.stateStore.unloadOnCommit": str(ends).lower()}
    with _state_settings(spark, store, state_partitions):
        return writer.start(path) if path else writer.start()


def start_rating_ingest(
    lines: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the two ingest queries (ratings, quarantine) and return them.

    ``state_partitions`` sets the number of de-duplication state partitions
    (default: the session's shuffle partitions); it is fixed at the first
    start of a checkpoint.
    """
    spark = lines.sparkSession
    ratings = (
        ingest.valid_ratings(lines)
        .select(*ingest.RATINGS_COLUMNS)
        .dropDuplicates(ingest.RATING_KEY)
    )
    # The state holds a digest per rejected line, not its text.
    rejects = (
        ingest.rejected_lines(lines)
        .withColumn("digest", F.sha2("line", 256))
        .dropDuplicates(["digest", "arrived_at"])
        .drop("digest")
    )
    q1 = _start(
        ratings.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/ratings")
        .partitionBy("rating_year")
        .outputMode("append"),
        spark,
        trigger,
        table,
        state_partitions,
    )
    q2 = _start(
        rejects.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append"),
        spark,
        trigger,
        quarantine,
        state_partitions,
    )
    return [q1, q2]


def _changelog_sink(path: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            path
        )

    return append


def _start_changelog(
    df: DataFrame,
    changelog: str,
    checkpoint: str,
    trigger: dict | None,
    state_partitions: int | None,
    store: dict[str, str] = GROWING_STATE,
) -> StreamingQuery:
    return _start(
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_changelog_sink(changelog)),
        df.sparkSession,
        trigger,
        None,
        state_partitions,
        store,
    )


def _votes() -> tuple[Column, Column]:
    return F.count(F.lit(1)).alias("votes"), F.sum("rating").alias("rating_sum")


def start_film_votes(
    ratings: DataFrame,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``(movie_id, votes, rating_sum)`` current from the ratings stream."""
    per_film = ratings.groupBy("movie_id").agg(*_votes())
    return _start_changelog(per_film, changelog, checkpoint, trigger, state_partitions)


def start_film_day_votes(
    ratings: DataFrame,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``(movie_id, day, votes, rating_sum)`` current from a stream of distinct ratings; days are UTC."""
    per_day = ratings.groupBy("movie_id", X.utc_date("rated_at").alias("day")).agg(*_votes())
    return _start_changelog(per_day, changelog, checkpoint, trigger, state_partitions)


def on_time_ratings(lines: DataFrame, lateness: str = LATENESS, disorder: str = DISORDER) -> DataFrame:
    """The distinct ratings of a line stream that first arrived within ``lateness`` of being made.

    Each comes with ``closes_at``, the end of its lateness, and is remembered until then.
    Spark goes by the lower of all watermarks of a query.  Here they follow two clocks:
    the latest rating time, and the latest arrival, less ``disorder`` between files.
    So a line dated in the future closes nothing early, and its own key stays until
    its own time has come.
    """
    closes_at = F.col("rated_at") + F.expr(f"INTERVAL {lateness}")
    ratings = (
        ingest.valid_ratings(lines)
        .where(F.col("arrived_at") <= closes_at)
        .select(*ingest.RATING_KEY, closes_at.alias("closes_at"))
    )
    # Moves the arrival watermark and adds no row: nothing arrived in year 1.
    arrivals = (
        lines.select(*(F.lit(None).cast(ratings.schema[c].dataType).alias(c) for c in ingest.RATING_KEY), F.col("arrived_at").alias("closes_at"))
        .withWatermark("closes_at", disorder)
        .where("closes_at < timestamp '0001-01-02'")
    )
    return ratings.withWatermark("closes_at", lateness).union(arrivals).dropDuplicates([*ingest.RATING_KEY, "closes_at"])


def start_daily_votes(
    lines: DataFrame,
    changelog: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Keep ``(movie_id, day, votes, rating_sum)`` of on-time ratings current until each day closes.

    A UTC day closes when the lateness of its last moment is over.  Its counts then
    leave the state and stay in the changelog as they are.
    """
    per_day = (
        on_time_ratings(lines, lateness)
        .groupBy("movie_id", F.window("closes_at", "1 day").alias("open"))
        .agg(*_votes())
        .select("movie_id", X.utc_date(F.col("open.start") - F.expr(f"INTERVAL {lateness}")).alias("day"), "votes", "rating_sum")
    )
    return _start_changelog(per_day, changelog, checkpoint, trigger, state_partitions, STATE_STORE)


def current_result(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a changelog table (latest batch wins)."""
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_changelog(
    spark: SparkSession, changelog: str, keys: Sequence[str], target: str
) -> DataFrame:
    """Write the newest row per key of ``changelog`` to ``target`` and return it.

    A long-running stream appends one row per changed group per batch; a
    compacted copy keeps reads of the current result small.  Its rows carry
    the newest ``batch_id`` of each key, so new batches can keep appending to
    a changelog that starts from the compacted copy.
    """
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).write.parquet(target)
    return spark.read.parquet(target)


def _genre_votes(counts: DataFrame, catalog: DataFrame, keys: Sequence[str]) -> DataFrame:
    joined = counts.join(catalog.select("movie_id", "genre"), "movie_id")
    sums = joined.groupBy(*keys).agg(F.sum("votes").alias("votes"), F.sum("rating_sum").alias("rating_sum"))
    return sums.select(
        *keys, F.col("votes").cast("bigint").alias("votes"), X.exact_mean(F.col("rating_sum"), F.col("votes")).alias("avg_rating")
    )


def genre_profile_view(spark: SparkSession, changelog: str, catalog: DataFrame) -> DataFrame:
    """``(genre, votes, avg_rating)`` from the changelog of :func:`start_film_votes`."""
    return _genre_votes(current_result(spark, changelog, ["movie_id"]), catalog, ["genre"])


def daily_genre_votes_view(spark: SparkSession, changelog: str, catalog: DataFrame) -> DataFrame:
    """``(day, genre, votes, avg_rating)`` from the changelog of :func:`start_daily_votes`."""
    return _genre_votes(current_result(spark, changelog, ["movie_id", "day"]), catalog, ["day", "genre"])


def lag_attention_view(
    spark: SparkSession, changelog: str, catalog: DataFrame, min_year: int = RECENT_FROM_YEAR
) -> DataFrame:
    """``(lag_days, votes)`` of recent films from the changelog of :func:`start_film_day_votes`."""
    recent = catalog.where(F.col("movie_year") >= F.lit(min_year)).select("movie_id", "released_on")
    joined = current_result(spark, changelog, ["movie_id", "day"]).join(recent, "movie_id")
    return joined.groupBy(F.date_diff("day", "released_on").alias("lag_days")).agg(
        F.sum("votes").cast("bigint").alias("votes")
    )


def read_ratings_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested ratings table as a batch DataFrame (committed files only)."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table).select(*ingest.RATINGS_COLUMNS)
