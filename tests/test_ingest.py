"""Parsing of rating lines, catalog answers and the ID list on built rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from filmpulse.plans import ingest
from filmpulse.sources.raw import MOVIE_LIST_SCHEMA, MOVIE_PAYLOADS_SCHEMA, RATING_LINES_SCHEMA

UTC = datetime.timezone.utc


def at(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2014, 1, day, hour, tzinfo=UTC)


# Made-up log lines for the test: valid ones, repeats and every kind of damage.
LINES = [
    ("1::0012345::8::1400000000", at(1)),
    ("1::0012345::8::1400000000", at(1)),  # exact repeat
    ("1::0012345::8::1400000000", at(9)),  # delivered again later
    ("1::0012345::6::1400000500", at(2)),  # same user and film, another second
    (" 2::0012345::7::1400000000\r", at(3)),  # white space and carriage return
    ("3 :: 0099999 :: 10 :: 1400000000", at(3)),  # spaces around fields
    ("4::0012345::7::1400000000::", at(3)),  # extra empty field
    ("5::0012345::8.5::1400000000", at(3)),
    ("6::0012345::x::1400000000", at(3)),
    ("7::0012345::11::1400000000", at(3)),
    ("8::0012345::::1400000000", at(3)),
    ("9::0012345::7", at(3)),
    ("::0012345::7::1400000000", at(3)),
    ("10::12a45::7::1400000000", at(3)),
    ("", at(3)),
    ("user::movie::rating::time", at(3)),
    ("11:::0012345::8::1400000000", at(3)),  # the movie field is ":0012345"
    ("12::0012345::010::99999999999999999999", at(3)),  # epoch beyond a long
    ("13::0012345::100::1400000000", at(3)),
    ("1:x::0012345::007::1400000000", at(4)),  # a colon inside the user field
]


def test_rating_lines_are_validated_and_counted_once(spark):
    lines = spark.createDataFrame(LINES, RATING_LINES_SCHEMA)
    ratings, rejects = ingest.parse_rating_lines(lines)
    got = sorted((r.user_id, r.movie_id, r.rating, r.rating_year) for r in ratings.collect())
    assert got == [
        ("1", "tt0012345", 6, 2014),
        ("1", "tt0012345", 8, 2014),
        ("1:x", "tt0012345", 7, 2014),
        ("2", "tt0012345", 7, 2014),
        ("3", "tt0099999", 10, 2014),
    ]
    assert rejects.count() == 13
    assert rejects.where(F.col("reason").isNull()).count() == 0
    assert ratings.where(F.col("rated_at") == F.timestamp_seconds(F.lit(1400000000))).count() == 4
    checked = ingest.check_rating_lines(lines)
    valid_by_reason = sorted(
        (r.user_id, r.movie_id, r.rating) for r in ingest.typed_ratings(checked).collect()
    )
    valid_fast = sorted(
        (r.user_id, r.movie_id, r.rating) for r in ingest.valid_ratings(lines).collect()
    )
    assert valid_fast == valid_by_reason


def payload(movie_id, released="05 Jun 2013", votes="1,234", extra=""):
    return (
        '{"Title":" A \\"quoted\\" title, yes ","Year":"2013","Released":"%s","Genre":"Sci-Fi, Drama",'
        '"Country":"South Korea","imdbRating":"7.5","imdbVotes":"%s","imdbID":"%s",'
        '"BoxOffice":"$7,579.00","Response":"True"%s}' % (released, votes, movie_id, extra)
    )


def fetch(spark, rows):
    return spark.createDataFrame(rows, MOVIE_PAYLOADS_SCHEMA)


def test_newest_valid_answer_wins_and_rejects_get_reasons(spark):
    rows = [
        ("tt1", at(1), 200, payload("tt1", votes="10"), None),
        ("tt1", at(2), 200, payload("tt1", votes="20"), None),
        ("tt1", at(3), 200, payload("tt1")[:40], None),  # cut off
        ("tt1", at(4), None, None, "read timeout"),
        ("tt2", at(1), 200, payload("tt2"), None),
        ("tt2", at(5), 200, payload("tt2", released="N/A"), None),  # newest is undated
        ("tt3", at(1), 200, '{"Response":"False","Error":"Title not found"}', None),
        ("tt4", at(1), 200, payload(""), None),
        ("tt5", at(1), 200, "[1, 2]", None),
    ]
    catalog, rejects = ingest.parse_payloads(fetch(spark, rows))
    got = {r.movie_id: r for r in catalog.collect()}
    assert set(got) == {"tt1"}
    film = got["tt1"]
    assert film.catalog_votes == 20
    assert film.title == ' A "quoted" title, yes '
    assert film.genre == "Sci-Fi"
    assert film.country == "South Korea"
    assert film.released_on == datetime.date(2013, 6, 5)
    assert str(film.box_office) == "7579.00"
    reasons = sorted(r.reason for r in rejects.collect())
    assert len(reasons) == 4
    assert "no imdbID" in reasons and "not a JSON object" in reasons
    assert any(r.startswith("refused") for r in reasons)


def test_pending_ids(spark):
    id_list = spark.createDataFrame(
        [(0, "'0000001'", "A (2013)", None), (1, " '0000002' ", "B (2013)", None),
         (2, "'0000002'", "B (2013)", None), (3, "'0000009'", "C (2013)", None)],
        MOVIE_LIST_SCHEMA,
    )
    rows = [
        ("tt0000001", at(1), 200, payload("tt0000001", released="N/A"), None),
        ("tt0000002", at(1), None, None, "HTTP 503 Service Unavailable"),
    ]
    assert sorted(r.movie_id for r in ingest.canonical_ids(id_list).collect()) == [
        "tt0000001", "tt0000002", "tt0000009"
    ]
    pending = ingest.pending_ids(id_list, fetch(spark, rows))
    assert sorted(r.movie_id for r in pending.collect()) == ["tt0000002", "tt0000009"]


def test_very_long_user_text_is_judged_without_failing(spark):
    # Made-up log lines: emoji alternate with letters, once in a valid line.
    long_user = "\U0001f600a" * 30_000
    lines = [f"{long_user}::0001::7::1400000000", long_user, "1::0001::7::253402300800"]
    df = spark.createDataFrame([(line,) for line in lines], "line string").select("line", ingest.valid_line("line").alias("ok"))
    assert [r["ok"] for r in df.collect()] == [True, False, True]


def test_text_after_a_json_object_is_rejected(spark):
    body = '{"Title":"A","imdbID":"tt1","Response":"True"}'
    rows = [(body,), (body + " x",), (body + body,), (body + "," + body,), (f" {body}\n",)]
    df = spark.createDataFrame(rows, "payload string").selectExpr("'tt1' AS requested_id", "timestamp'2018-01-01' AS fetched_at", "payload")
    assert [r["reason"] is None for r in ingest.check_payloads(df).collect()] == [True, False, False, False, True]


def test_id_list_is_read_by_column_name(spark, tmp_path):
    from filmpulse.sources import raw

    (tmp_path / "list.csv").write_text(",movie_id,title\n1,'0012345',A film\n2,'0000007',Another\n")
    ids = ingest.canonical_ids(raw.read_id_list_csv(spark, str(tmp_path / "list.csv")))
    assert {r["movie_id"] for r in ids.collect()} == {"tt0012345", "tt0000007"}
