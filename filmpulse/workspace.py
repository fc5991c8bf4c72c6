"""Where jobs write the tables they materialise.

Jobs that must persist a table (the parsed ratings, the catalog, result files)
write below the shared folder the cluster names in ``spark.checkpoint.dir``.
Each run takes a fresh sub-folder, so nothing is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job called ``name``."""
    return f"{shared_root(spark)}/filmpulse/{name}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame, name: str = "pinned") -> DataFrame:
    """Write ``df`` once as a table in a fresh run folder and read it back.

    The written table has fixed rows, cuts the lineage and survives lost
    executors; unlike ``checkpoint()`` it computes its input only once.  It is
    read with the schema of ``df``, so an empty table works too.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin_bucketed(df: DataFrame, name: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` once as the session's table ``name``, bucketed and sorted by ``keys``.

    Joins and groupings on ``keys`` read the result without a shuffle.  The files
    lie in a fresh run folder; the table is known to this session's catalog.
    """
    spark = df.sparkSession
    (
        df.repartition(buckets, *keys)  # one file a bucket
        .write.bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", run_folder(spark, name))
        .saveAsTable(name)
    )
    return spark.table(name)
