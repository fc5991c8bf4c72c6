"""Ingestion: raw rating lines and catalog answers to typed, de-duplicated tables.

``parse_rating_lines`` and ``parse_payloads`` do all validation with built-in
Column expressions, in one projection per input.  Invalid records are never
dropped silently: they are returned beside the clean rows with a reason, so a
job can write them to a quarantine.

Design notes for large inputs:

* Ratings are de-duplicated on their full key ``(user_id, movie_id, rating,
  rated_at)``.  Hashing on all four columns spreads a film that holds a large
  share of the log over every partition, so the one shuffle this needs is
  balanced even under heavy skew, and map-side partial aggregation removes
  repeats before they cross the network.
* The catalog keeps the newest valid answer per film with a grouped ``max`` of
  a struct ordered by fetch time and requested ID, which is deterministic on
  ties and combines map-side; a film is requested only a few times, so groups
  stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmpulse.functions import columns as X

RATING_KEY = ["user_id", "movie_id", "rating", "rated_at"]

RATINGS_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "rating_year"]

CATALOG_COLUMNS = [
    "movie_id",
    "title",
    "genre",
    "catalog_rating",
    "movie_year",
    "country",
    "catalog_votes",
    "box_office",
    "released_on",
    "fetched_at",
]

# Keys of a catalog answer that the study reads; other keys are skipped by the parser.
PAYLOAD_KEYS = [
    "Title",
    "Year",
    "Released",
    "Genre",
    "Country",
    "imdbRating",
    "imdbVotes",
    "imdbID",
    "BoxOffice",
    "Response",
    "Error",
]

_CORRUPT = "_unparsed"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in PAYLOAD_KEYS]
    + [T.StructField(_CORRUPT, T.StringType())]
)


# --------------------------------------------------------------------------
# Rating log
# --------------------------------------------------------------------------


def _line_checks(line: Column) -> tuple[dict[str, Column], Column]:
    text = X.strip_space(line)
    user = X.field(text, 1)
    movie = X.field(text, 2)
    rating = X.field(text, 3)
    epoch = X.field(text, 4)
    rating_value = rating.try_cast("int")
    epoch_value = epoch.try_cast("bigint")
    reason = (
        F.when(line.isNull(), F.lit("empty line"))
        .when(X.field_count(text) != 4, F.lit("not four fields"))
        .when(F.length(user) == 0, F.lit("empty user"))
        .when(~X.digits(movie), F.lit("movie key is not digits"))
        .when(
            ~X.digits(rating) | ~F.coalesce(rating_value.between(0, 10), F.lit(False)),
            F.lit("rating is not an integer 0 to 10"),
        )
        .when(
            ~X.digits(epoch)
            | ~F.coalesce(epoch_value <= F.lit(X.MAX_EPOCH_SECONDS), F.lit(False)),
            F.lit("time is not epoch seconds"),
        )
    )
    parsed = {
        "user_id": user,
        "movie_id": F.concat(F.lit("tt"), movie),
        "rating": rating_value,
        "epoch": epoch_value,
    }
    return parsed, reason


# What follows the user in a valid stripped log line: three fields of digits
# with optional white space around them, the rating 0 to 10.  The user is cut
# off before matching: free text of any length must not reach the pattern.
_WS = "[ \\t\\n\\x0B\\f\\r]*"
AFTER_USER_PATTERN = f"^::{_WS}[0-9]+{_WS}::{_WS}0*(?:[0-9]|10){_WS}::{_WS}[0-9]+{_WS}$"


def _accepted_field(text: Column, n: int) -> Column:
    """Field ``n`` (1 to 4) of a line the pattern accepted, white space stripped.

    Such a line holds exactly three separators and none of them overlap, so
    cutting at the separators with ``substring_index`` gives the same fields
    as splitting, at a fraction of the cost.
    """
    sep = X.LOG_SEPARATOR
    if n == 1:
        part = F.substring_index(text, sep, 1)
    elif n == 4:
        part = F.substring_index(text, sep, -1)
    else:
        part = F.substring_index(F.substring_index(text, sep, n), sep, -1)
    return X.strip_space(part)


def _accepted_fields(text: Column) -> list[Column]:
    """The columns of a rating, cut from a stripped line the pattern accepted."""
    epoch = _accepted_field(text, 4).try_cast("bigint")
    return [
        _accepted_field(text, 1).alias("user_id"),
        F.concat(F.lit("tt"), _accepted_field(text, 2)).alias("movie_id"),
        _accepted_field(text, 3).try_cast("int").alias("rating"),
        F.timestamp_seconds(epoch).alias("rated_at"),
        F.year(X.utc_date_of_epoch(epoch)).alias("rating_year"),
    ]


def _valid_line(text: Column) -> Column:
    """True for a stripped line that parses as a rating (never NULL)."""
    epoch = _accepted_field(text, 4).try_cast("bigint")
    user = F.substring_index(text, X.LOG_SEPARATOR, 1)
    return F.coalesce(
        F.substr(text, F.char_length(user) + 1).rlike(AFTER_USER_PATTERN)
        & (F.length(_accepted_field(text, 1)) > 0)
        & (epoch <= F.lit(X.MAX_EPOCH_SECONDS)),
        F.lit(False),
    )


def valid_line(line: Column | str) -> Column:
    """True for a raw log line that parses as a rating, False otherwise."""
    c = F.col(line) if isinstance(line, str) else line
    return _valid_line(X.strip_space(c))


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Typed rating rows of the valid lines, one per line (repeats kept).

    Equivalent to keeping the lines :func:`check_rating_lines` finds valid,
    but tested with one precompiled pattern, so the fields are extracted only
    for lines that pass.
    """
    text = X.strip_space(F.col("line"))
    return lines.where(_valid_line(text)).select(*_accepted_fields(text), "arrived_at")


def rating_arrivals(lines: DataFrame) -> DataFrame:
    """How each distinct rating reached the log, in one pass over the lines.

    Added to the rating's columns: ``lines``, the number of lines that carry it,
    and ``first_arrival``.  All invalid lines share one row of NULLs, so the
    table also tells how many there are.
    """
    text = X.strip_space(F.col("line"))
    parsed = lines.select(
        F.when(_valid_line(text), F.struct(*_accepted_fields(text))).alias("r"), "arrived_at"
    )
    return (
        parsed.groupBy("r")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("arrived_at").alias("first_arrival"))
        .select("r.*", "lines", "first_arrival")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with their raw text, arrival time and the reason.

    The cheap pattern test picks the invalid lines first, so the detailed
    checks that name the reason run only on them.
    """
    invalid = lines.where(~_valid_line(X.strip_space(F.col("line"))))
    return check_rating_lines(invalid).select("line", "arrived_at", "reason")


def check_rating_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its parsed fields and ``reason`` (NULL when valid)."""
    parsed, reason = _line_checks(F.col("line"))
    return lines.select(
        "line",
        "arrived_at",
        reason.alias("reason"),
        *[c.alias(n) for n, c in parsed.items()],
    )


def typed_ratings(checked: DataFrame) -> DataFrame:
    """Valid checked lines as typed rating rows, one per line (repeats kept)."""
    return checked.where(F.col("reason").isNull()).select(
        "user_id",
        "movie_id",
        "rating",
        F.timestamp_seconds("epoch").alias("rated_at"),
        F.year(X.utc_date_of_epoch(F.col("epoch"))).alias("rating_year"),
        "arrived_at",
    )


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw log into distinct typed ratings and rejected lines.

    Returns ``(ratings, rejects)``.  ``ratings`` holds one row per distinct
    valid ``(user_id, movie_id, rating, rated_at)``: exact repeats and
    re-delivered lines count once, while a user rating the same film at
    another second is another row.  ``rejects`` keeps the raw text, arrival
    time and reason of every invalid line.
    """
    ratings = valid_ratings(lines).select(*RATINGS_COLUMNS).dropDuplicates(RATING_KEY)
    return ratings, rejected_lines(lines)


# --------------------------------------------------------------------------
# Catalog answers
# --------------------------------------------------------------------------


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Every fetch row with the parsed body ``j`` and a ``reason`` when it is unusable.

    A body is usable when it parses as one JSON object whose ``Response`` is
    ``True`` and whose ``imdbID`` is not empty.  Failed requests (no body) get
    the reason ``request failed``.
    """
    j = F.from_json(
        "payload",
        PAYLOAD_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT},
    )
    parsed = payloads.select("requested_id", "fetched_at", "payload", j.alias("j"))
    reason = (
        F.when(F.col("payload").isNull(), F.lit("request failed"))
        .when(
            # The parser stops after the first object; as an array, text behind it shows.
            F.col(f"j.{_CORRUPT}").isNotNull()
            | F.col("j").isNull()
            | (F.coalesce(F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))), F.lit(0)) != 1),
            F.lit("not a JSON object"),
        )
        .when(
            F.coalesce(F.col("j.Response"), F.lit("")) != F.lit("True"),
            F.concat(F.lit("refused: "), F.coalesce(F.col("j.Error"), F.lit("no Response"))),
        )
        .when(F.coalesce(F.length("j.imdbID"), F.lit(0)) == 0, F.lit("no imdbID"))
    )
    return parsed.withColumn("reason", reason)


def latest_valid_payloads(checked: DataFrame) -> DataFrame:
    """The newest usable answer per film: ``(movie_id, fetched_at, j)``.

    Ties on fetch time are broken by the requested ID; rows equal in both are
    copies of one answer, so the choice is deterministic without carrying the
    body text through the shuffle.  A missing ID becomes empty text: a key that
    can't be NULL keeps later joins from parsing each body again to test it.  Unusable answers are masked inside the
    aggregate rather than filtered before it: a filter on fields of the
    parsed body would be pushed below the projection and parse every body
    once per condition.
    """
    usable = F.when(F.col("reason").isNull(), F.struct("fetched_at", "requested_id", "j"))
    newest = checked.groupBy(F.coalesce("j.imdbID", F.lit("")).alias("movie_id")).agg(
        F.max(usable).alias("best")
    )
    return newest.where(F.col("best").isNotNull()).select("movie_id", "best.fetched_at", "best.j")


def typed_catalog(latest: DataFrame) -> DataFrame:
    """Typed catalog rows from the chosen answers, undated films included.

    Adds ``raw``: the chosen answer's text fields, which the compatibility
    queries read.
    """
    j = F.col("j")
    return latest.select(
        "movie_id",
        j.Title.alias("title"),
        X.primary_genre(j.Genre).alias("genre"),
        X.score(j.imdbRating).alias("catalog_rating"),
        X.four_digit_year(j.Year).alias("movie_year"),
        X.country_list(j.Country).alias("country"),
        X.vote_count(j.imdbVotes).alias("catalog_votes"),
        X.money(j.BoxOffice).alias("box_office"),
        X.release_date(j.Released).alias("released_on"),
        "fetched_at",
        F.struct(
            j.Genre.alias("Genre"),
            j.Country.alias("Country"),
            j.imdbRating.alias("imdbRating"),
            j.imdbVotes.alias("imdbVotes"),
            j.BoxOffice.alias("BoxOffice"),
            j.Year.alias("Year"),
        ).alias("raw"),
    )


def parse_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the fetch log into the catalog and rejected answers.

    Returns ``(catalog, rejects)``.  ``catalog`` has one row per film whose
    newest usable answer carries a release date, with :data:`CATALOG_COLUMNS`
    plus ``raw``.  ``rejects`` holds answers that did not parse or were
    refused, with the reason; failed requests are not rejects.
    """
    checked = check_payloads(payloads)
    catalog = typed_catalog(latest_valid_payloads(checked)).where(
        F.col("released_on").isNotNull()
    )
    rejects = checked.where(
        F.col("reason").isNotNull() & F.col("payload").isNotNull()
    ).select("requested_id", "fetched_at", "payload", "reason")
    return catalog, rejects


def valid_payload_ids(payloads: DataFrame) -> DataFrame:
    """Distinct film IDs that have at least one usable answer, dated or not."""
    checked = check_payloads(payloads)
    per_id = checked.groupBy(F.col("j.imdbID").alias("movie_id")).agg(
        F.bool_or(F.col("reason").isNull()).alias("usable")
    )
    return per_id.where(F.col("usable")).select("movie_id")


# --------------------------------------------------------------------------
# ID list
# --------------------------------------------------------------------------


def canonical_ids(id_list: DataFrame) -> DataFrame:
    """Each canonical catalog ID of the list once, as ``movie_id``."""
    return id_list.select(X.canonical_id("movie_id").alias("movie_id")).distinct()


def pending_ids(id_list: DataFrame, payloads: DataFrame) -> DataFrame:
    """IDs of the list that no usable answer covers yet, to be fetched next."""
    return canonical_ids(id_list).join(valid_payload_ids(payloads), "movie_id", "left_anti")
