"""Column expressions that turn the study's raw text into typed values.

Everything here returns a Spark ``Column`` built from built-in functions, so
parsing runs inside whole-stage code generation on the executors; no Python
code runs per row.  Results never depend on the session time zone: dates and
years of instants are derived from epoch seconds, not from local clocks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the catalog service writes for an unknown value.
MISSING = "N/A"

# Pattern of a release date such as "05 Jun 2013" (English month abbreviations).
RELEASE_DATE_PATTERN = "d MMM yyyy"

# Largest epoch second that a timestamp in microseconds can hold.
MAX_EPOCH_SECONDS = 9223372036854

SECONDS_PER_DAY = 86400

# White space stripped around raw fields: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

# Field separator of the rating log.
LOG_SEPARATOR = "::"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space, carriage returns included, at both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def known(c: Column | str) -> Column:
    """NULL when the value is the catalog's ``N/A`` marker, else the value."""
    c = _col(c)
    return F.when(strip_space(c) != F.lit(MISSING), c)


def canonical_id(c: Column | str) -> Column:
    """Catalog ID from a quoted list key: ``'0012345'`` gives ``tt0012345``.

    White space and single quotes are removed at both ends; the digits stay as
    written, leading zeros included.
    """
    return F.concat(F.lit("tt"), F.btrim(_col(c), F.lit(WHITE_SPACE + "'")))


def field_count(text: Column | str, separator: str = LOG_SEPARATOR) -> Column:
    """Number of ``separator``-delimited fields, counting separators left to right."""
    t = _col(text)
    removed = F.length(t) - F.length(F.replace(t, F.lit(separator), F.lit("")))
    return (removed / F.lit(len(separator))).cast("int") + F.lit(1)


def field(text: Column | str, n: int, separator: str = LOG_SEPARATOR) -> Column:
    """The ``n``-th field (from 1), white space stripped; empty past the last field."""
    return strip_space(F.split_part(_col(text), F.lit(separator), F.lit(n)))


def digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits."""
    c = _col(c)
    return (F.length(c) > 0) & (F.length(F.translate(c, "0123456789", "")) == 0)


def utc_date_of_epoch(epoch_seconds: Column | str) -> Column:
    """Calendar date in UTC of an epoch second count, rounding down."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_date_of_epoch(F.unix_seconds(_col(ts)))


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def primary_genre(genre_list: Column | str) -> Column:
    """First item of a comma genre list, trimmed; ``Sci-Fi`` stays whole."""
    first = strip_space(F.split_part(known(genre_list), F.lit(","), F.lit(1)))
    return first


def compat_genre(genre_list: Column | str) -> Column:
    """The genre as a word-splitting parser sees it: text up to the first
    character that is not a letter, digit or underscore (``Sci-Fi`` gives
    ``Sci``, ``N/A`` gives ``N``)."""
    return F.regexp_extract(_col(genre_list), r"^([A-Za-z0-9_]*)", 1)


def country_list(c: Column | str) -> Column:
    """The whole production-country list, trimmed, order kept."""
    return strip_space(known(c))


def country_items(c: Column | str) -> Column:
    """The items of a comma country list."""
    return F.split(_col(c), r"\s*,\s*")


def word_count(c: Column | str) -> Column:
    """Number of white-space separated words; 0 for empty or NULL text."""
    t = strip_space(_col(c))
    return F.when(F.coalesce(F.length(t), F.lit(0)) == 0, F.lit(0)).otherwise(
        F.size(F.split(t, r"\s+"))
    )


def release_date(c: Column | str) -> Column:
    """Release date from ``05 Jun 2013``; also before 1900; NULL when unreadable."""
    return F.try_to_date(strip_space(known(c)), RELEASE_DATE_PATTERN)


def four_digit_year(c: Column | str) -> Column:
    """Year only when written as exactly four digits; ranges like ``2014–2016`` give NULL."""
    t = strip_space(_col(c))
    return F.when((F.length(t) == 4) & digits(t), t.cast("int"))


def vote_count(c: Column | str) -> Column:
    """Vote count with thousands commas removed; NULL when not a number."""
    return F.replace(strip_space(known(c)), F.lit(","), F.lit("")).try_cast("bigint")


def money(c: Column | str) -> Column:
    """Gross such as ``$1,234,567.00`` as DECIMAL(18,2); cents kept."""
    return F.translate(strip_space(known(c)), "$,", "").try_cast("decimal(18,2)")


def score(c: Column | str) -> Column:
    """Catalog score ``d.d`` as DECIMAL(3,1)."""
    return strip_space(known(c)).try_cast("decimal(3,1)")


def lag_days(rated_at: Column | str, released_on: Column | str) -> Column:
    """Signed whole days from release to the UTC date of rating; negative before release."""
    return F.datediff(utc_date(rated_at), _col(released_on))


def movie_age(rating_year: Column | str, movie_year: Column | str) -> Column:
    """Years between the film's year and the rating year; NULL when either is unknown."""
    return _col(rating_year) - _col(movie_year)


def positive_ln(c: Column | str) -> Column:
    """Natural log, NULL at or below zero instead of an error or minus infinity."""
    c = _col(c).cast("double")
    return F.when(c > 0, F.ln(c))


def positive_log10(c: Column | str) -> Column:
    """Base-10 log, NULL at or below zero."""
    c = _col(c).cast("double")
    return F.when(c > 0, F.log10(c))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double quotient that is NULL instead of an error when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact (integer or decimal) sum and a count, as DOUBLE.

    Summing exactly and dividing once keeps the result independent of the
    order in which partitions are combined.
    """
    return ratio(total, count)
