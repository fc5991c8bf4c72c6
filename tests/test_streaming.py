"""Streaming ingest and live results on built arrival batches, with restarts."""

from __future__ import annotations

import datetime
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from filmpulse.plans import ingest
from filmpulse.sources.raw import MOVIE_PAYLOADS_SCHEMA, RATING_LINES_SCHEMA
from filmpulse.streaming import pipeline
from test_ingest import payload

UTC = datetime.timezone.utc
T0 = 1400000000  # 2014-05-13 16:53:20 UTC


def arrived(seconds_after: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(T0 + seconds_after, tz=UTC)


DAY = 86400

# Made-up log lines in arrival order, in three landing batches.
BATCHES = [
    [
        ("1::0000001::8::%d" % T0, arrived(60)),
        ("2::0000001::6::%d" % T0, arrived(60)),
        ("2::0000001::6::%d" % T0, arrived(60)),  # exact repeat
        ("bad line", arrived(70)),
    ],
    [
        ("1::0000001::8::%d" % T0, arrived(3 * DAY)),  # delivered again
        ("3::0000002::9::%d" % (T0 + DAY), arrived(DAY + 6 * DAY)),  # 6 days late: counts
        ("4::0000002::5::%d" % (T0 + DAY), arrived(DAY + 8 * DAY)),  # 8 days late: dropped daily
    ],
    [
        ("5::0000001::7::%d" % (T0 - 300 * DAY), arrived(20 * DAY)),  # 300 days late
        ("1::0000001::8::%d" % T0, arrived(21 * DAY)),  # delivered a third time
        ("6::0000003::x::%d" % T0, arrived(21 * DAY)),
    ],
]


def catalog(spark):
    rows = [
        ("tt0000001", arrived(0), 200, payload("tt0000001"), None),
        ("tt0000002", arrived(0), 200, payload("tt0000002").replace("Sci-Fi", "Drama"), None),
    ]
    c, _ = ingest.parse_payloads(spark.createDataFrame(rows, MOVIE_PAYLOADS_SCHEMA))
    return c.select(*ingest.CATALOG_COLUMNS)


def test_streams_reach_the_batch_results_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing = f"{root}/landing"
    cat = catalog(spark)
    for k, batch in enumerate(BATCHES):
        spark.createDataFrame(batch, RATING_LINES_SCHEMA).coalesce(1).write.parquet(
            f"{landing}/arrivals-{k}"
        )
        glob = f"{landing}/*/*.parquet"
        for q in pipeline.start_rating_ingest(
            pipeline.rating_line_stream(spark, glob), f"{root}/ratings", f"{root}/quarantine", f"{root}/ck/ingest"
        ):
            q.awaitTermination()
        for q in [
            pipeline.start_film_votes(
                pipeline.ratings_table_stream(spark, f"{root}/ratings"), f"{root}/profile", f"{root}/ck/profile"
            ),
            pipeline.start_film_day_votes(
                pipeline.ratings_table_stream(spark, f"{root}/ratings"), f"{root}/lag", f"{root}/ck/lag"
            ),
            pipeline.start_daily_votes(pipeline.rating_line_stream(spark, glob), f"{root}/daily", f"{root}/ck/daily"),
        ]:
            q.awaitTermination()

    all_lines = spark.createDataFrame([r for b in BATCHES for r in b], RATING_LINES_SCHEMA)
    want, _ = ingest.parse_rating_lines(all_lines)
    got = pipeline.read_ratings_table(spark, f"{root}/ratings")
    assert sorted(got.collect()) == sorted(want.collect())
    assert spark.read.parquet(f"{root}/quarantine").count() == 2

    profile = {r.genre: (r.votes, r.avg_rating) for r in pipeline.genre_profile_view(spark, f"{root}/profile", cat).collect()}
    assert profile == {"Sci-Fi": (3, 7.0), "Drama": (2, 7.0)}

    lag = {r.lag_days: r.votes for r in pipeline.lag_attention_view(spark, f"{root}/lag", cat).collect()}
    assert sum(lag.values()) == 5

    daily = {(r.day, r.genre): r.votes for r in pipeline.daily_genre_votes_view(spark, f"{root}/daily", cat).collect()}
    day0 = datetime.date(2014, 5, 13)
    assert daily == {(day0, "Sci-Fi"): 2, (day0 + datetime.timedelta(days=1), "Drama"): 1}
    assert got.where(F.col("user_id") == "5").count() == 1


def test_days_close_and_leave_the_state(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up lines: one dated 100 days ahead arrives first and again 90 and 120 days later.
    ahead = "9::0000001::4::%d" % (T0 + 100 * DAY)
    days = {0: [ahead], 1: [], 30: [], 60: [], 90: [ahead], 120: [ahead], 121: []}
    rows = []
    for k, (day, extra) in enumerate(days.items()):
        lines = [*extra, *("%d::0000001::8::%d" % (user, T0 + day * DAY) for user in range(1, 6))]
        spark.createDataFrame([(line, arrived(day * DAY + 60)) for line in lines], RATING_LINES_SCHEMA).write.parquet(f"{root}/landing/{k}")
        query = pipeline.start_daily_votes(
            pipeline.rating_line_stream(spark, f"{root}/landing/*/*.parquet"), f"{root}/daily", f"{root}/ck", state_partitions=2
        )
        query.awaitTermination()
        rows.append([op["numRowsTotal"] for op in query.lastProgress["stateOperators"]])
    # Counts per day, and keys of ratings: only days still open and the line ahead of its time are held.
    assert all(counts <= 3 and keys <= 11 for counts, keys in rows), rows
    counts = pipeline.current_result(spark, f"{root}/daily", ["movie_id", "day"]).collect()
    day0 = datetime.date(2014, 5, 13)
    assert {(r.day - day0).days: r.votes for r in counts} == {0: 5, 1: 5, 30: 5, 60: 5, 90: 5, 100: 1, 120: 5, 121: 5}


def state_metrics(query) -> set[str]:
    query.awaitTermination()
    return {name for op in query.lastProgress["stateOperators"] for name in op["customMetrics"]}


def test_ingest_keeps_its_state_on_disk(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(BATCHES[0], RATING_LINES_SCHEMA).write.parquet(f"{root}/landing/0")
    settings = {name: spark.conf.get(name, None) for name in pipeline.STATE_STORE}
    lines = pipeline.rating_line_stream(spark, f"{root}/landing/*/*.parquet")
    for query in pipeline.start_rating_ingest(lines, f"{root}/ratings", f"{root}/quarantine", f"{root}/ck"):
        assert "rocksdbPutCount" in state_metrics(query)
    assert settings == {name: spark.conf.get(name, None) for name in pipeline.STATE_STORE}


def test_ingest_writes_its_state_without_counting_it(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(BATCHES[0], RATING_LINES_SCHEMA).write.parquet(f"{root}/landing/0")
    lines = pipeline.rating_line_stream(spark, f"{root}/landing/*/*.parquet")
    for query in pipeline.start_rating_ingest(lines, f"{root}/ratings", f"{root}/quarantine", f"{root}/ck"):
        query.awaitTermination()
        first = query.recentProgress[0]["stateOperators"][0]
        assert first["numRowsUpdated"] > 0 and first["numRowsTotal"] == 0


def test_a_finished_run_leaves_no_state_open(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(BATCHES[0], RATING_LINES_SCHEMA).write.parquet(f"{root}/landing/0")
    # Open state has a working folder of its own below Spark's local folder.
    local = spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark.sparkContext._jsc.sc().conf())
    before = set(Path(local).glob("StateStoreId*"))
    lines = pipeline.rating_line_stream(spark, f"{root}/landing/*/*.parquet")
    for query in pipeline.start_rating_ingest(lines, f"{root}/ratings", f"{root}/quarantine", f"{root}/ck"):
        query.awaitTermination()
        assert query.lastProgress["stateOperators"]
    assert set(Path(local).glob("StateStoreId*")) <= before


def live_counts_metrics(spark, start) -> set[str]:
    root = tempfile.mkdtemp(prefix="run-")
    lines = spark.createDataFrame(BATCHES[0], RATING_LINES_SCHEMA)
    ingest.valid_ratings(lines).select(*ingest.RATINGS_COLUMNS).write.parquet(f"{root}/ratings")
    return state_metrics(start(pipeline.ratings_table_stream(spark, f"{root}/ratings"), f"{root}/counts", f"{root}/ck"))


def test_film_counts_keep_their_state_on_disk(spark):
    assert "rocksdbPutCount" in live_counts_metrics(spark, pipeline.start_film_votes)


def test_film_day_counts_keep_their_state_on_disk(spark):
    assert "rocksdbPutCount" in live_counts_metrics(spark, pipeline.start_film_day_votes)


def test_compacted_changelog_keeps_the_newest_rows(spark):
    root = tempfile.mkdtemp(prefix="run-")
    log = f"{root}/changelog"
    # Made-up changelog rows of three batches for two keys.
    rows = [("a", 1, 0), ("b", 5, 0), ("a", 2, 1), ("a", 3, 2)]
    spark.createDataFrame(rows, "genre string, votes long, batch_id long").write.parquet(log)
    compact = pipeline.compact_changelog(spark, log, ["genre"], f"{root}/compact")
    assert sorted((r.genre, r.votes, r.batch_id) for r in compact.collect()) == [("a", 3, 2), ("b", 5, 0)]
    assert sorted(pipeline.current_result(spark, log, ["genre"]).collect()) == sorted(
        compact.drop("batch_id").collect()
    )
