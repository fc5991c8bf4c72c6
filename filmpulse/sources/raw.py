"""Readers for the study's three raw inputs, always with a fixed schema.

* ``rating_lines``   the social rating log: one text line per rating event and
  the time the line reached the log.
* ``movie_payloads`` the catalog fetch log: one row per request to the film
  catalog service with its status, JSON body or error text.
* ``movie_list``     the film ID list the fetch starts from.

Parquet copies are read with ``spark.read.schema(...)``, so no job ever runs
schema inference; text and CSV variants cover the formats the raw data is
first delivered in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MOVIE_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("requested_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

MOVIE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet copy of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """The rating log as ``(line, arrived_at)`` rows from Parquet."""
    return spark.read.schema(RATING_LINES_SCHEMA).parquet(path)


def read_movie_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The catalog fetch log from Parquet."""
    return spark.read.schema(MOVIE_PAYLOADS_SCHEMA).parquet(path)


def read_movie_list(spark: SparkSession, path: str) -> DataFrame:
    """The film ID list from Parquet."""
    return spark.read.schema(MOVIE_LIST_SCHEMA).parquet(path)


def read_rating_log_text(spark: SparkSession, path: str) -> DataFrame:
    """The rating log as delivered: plain text files of ``::`` lines.

    Each line keeps its raw text; the arrival time is the modification time of
    the file that carried it, the moment the line became visible to readers.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def read_catalog_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Catalog answers saved one JSON object per line, as payload rows.

    The text is kept whole so that cut-off bodies reach the quarantine instead
    of failing the read; the file time stands in for the fetch time.
    """
    return spark.read.text(path).select(
        F.lit(None).cast("string").alias("requested_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("payload"),
        F.lit(None).cast("string").alias("error"),
    )


def read_id_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """The film ID list as a comma CSV file with a header row.

    Only ``movie_id`` is read, found by its name in the header; other columns,
    such as a leading row number, may stand anywhere.
    """
    return spark.read.option("header", True).csv(path).select("movie_id")
