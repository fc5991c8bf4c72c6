"""Comparable rows of Spark and DuckDB results, for the tests of the study's queries."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ["rating_lines", "movie_payloads", "movie_list"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(value, digits: int = 9):
    """Comparable form of a result value: doubles rounded, NaN as NULL, UTC-naive times."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df, digits: int = 9):
    return sorted((tuple(normalise(v, digits) for v in r) for r in df.collect()), key=sort_key)


def duck_rows(con, sql: str, digits: int = 9):
    return sorted(
        (tuple(normalise(v, digits) for v in r) for r in con.sql(sql).fetchall()), key=sort_key
    )
