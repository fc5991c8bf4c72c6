"""Plain text lines: one value per line, as used for retry lists and saved payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one column of ``df`` as text lines below ``path`` (NULL rows are skipped)."""
    df.select(F.col(column).cast("string").alias("value")).where(
        F.col("value").isNotNull()
    ).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """Read text lines written by :func:`write_lines` into one string column."""
    return spark.read.text(path).withColumnRenamed("value", column)
