"""Global ranks without moving a table into one task.

A window ``row_number() OVER (ORDER BY ...)`` with no partition key sends
every row to a single task.  :func:`sequential_rank` numbers rows 1..n in a
total order while keeping the work spread out:

1. range-partition the rows on the order keys, sort each partition, and write
   every row with its partition and its place there as a table in the shared
   folder (range bounds are sampled anew by each job, so places are only good
   once they are written);
2. count the rows of each partition in that table and turn the counts into
   starting offsets (one small row per partition);
3. rank = offset of the partition + place in it.

This holds at every size.  Every order must end in a unique key so that the
same rows get the same ranks in every run.
:func:`place_in_group` numbers the rows of each group in the same way, so a group
that holds a large share of the rows is still spread over many tasks.
:func:`small_rank` is the plain window form, for inputs with a proven small
size such as the result of ``limit(k)`` or one row per genre.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmpulse.workspace import pin


def order_columns(columns: Sequence[str], ascending: Sequence[bool]) -> list[Column]:
    """Sort orders with NULLs last in both directions."""
    return [
        F.asc_nulls_last(c) if up else F.desc_nulls_last(c)
        for c, up in zip(columns, ascending, strict=True)
    ]


# ``monotonically_increasing_id`` puts the partition index above this bit.
_PARTITION_SHIFT = 33


def _placed(df: DataFrame, order: Sequence[Column], partitions: int) -> DataFrame:
    """``df`` in order, written with each row's partition and its place there."""
    part = F.spark_partition_id()
    # Within a partition the generated id counts up from the partition's base.
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _PARTITION_SHIFT)
    return pin(
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .select("*", part.alias("_part"), place.alias("_place")),
        "ranked",
    )


def _number(df: DataFrame, columns, ascending, name: str, partitions: int) -> DataFrame:
    placed = _placed(df, order_columns(columns, ascending), partitions)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        placed.join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumn(name, (F.col("_offset") + F.col("_place") + 1).cast("int"))
        .drop("_part", "_place", "_offset")
    )


def sequential_ranks(
    df: DataFrame,
    ranks: Sequence[tuple[str, Sequence[str], Sequence[bool]]],
    partitions: int | None = None,
) -> DataFrame:
    """Add one 1..n rank column per ``(name, columns, ascending)`` entry."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for name, columns, ascending in ranks:
        df = _number(df, columns, ascending, name, n)
    return df


def sequential_rank(
    df: DataFrame,
    columns: Sequence[str],
    ascending: Sequence[bool],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n following the order, with no two rows sharing a rank."""
    return sequential_ranks(df, [(name, columns, ascending)], partitions)


def place_in_group(
    df: DataFrame,
    group: Sequence[str],
    columns: Sequence[str],
    name: str = "place",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 0, 1, 2... (BIGINT) within each ``group``, following ``columns`` in ascending order.

    NULLs come first, and NULL group values form a group.  Rows that are equal
    in ``group`` and ``columns`` take consecutive places in any order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = _placed(df, [F.col(c).asc_nulls_first() for c in [*group, *columns]], n)
    # A group's rows form one run per partition: at most ``n`` rows a group.
    runs = placed.groupBy("_part", *group).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        F.col("_part").alias("_run_part"),
        *(F.col(c).alias(f"_run_{c}") for c in group),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_part") == F.col("_run_part")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_run_{c}"))
    return placed.join(starts, same).select(*df.columns, (F.col("_place") + F.col("_shift")).alias(name))


def small_rank(
    df: DataFrame, columns: Sequence[str], ascending: Sequence[bool], name: str = "rank"
) -> DataFrame:
    """``row_number`` over the whole input; only for inputs with a proven small size."""
    window = Window.orderBy(*order_columns(columns, ascending))
    return df.withColumn(name, F.row_number().over(window).cast("int"))
