"""Interleave the documents of many sources at target weights, in SQL functions only.

Training should see every source at its target weight all along, not just on
average.  Proportionate-fair (Pfair) scheduling gives that: a source of weight
``w`` gets its ``i``-th block (from 1) no earlier than slot ``floor((i - 1) / w)``
and no later than slot ``ceil(i / w)``.  Filling each slot with the released
block of the earliest deadline meets every deadline, so no source is ever a
whole block ahead of or behind its weight.

Slots are filled in frames of FRAME_SLOTS, each on its own.  How many blocks of a
source lie before a frame follows from its weight: the whole part of weight times
slots, and one more for the sources with the largest remainders until all slots are
used.  So every frame knows where it starts and ends, and no error adds up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmpulse.workspace import pin

FRAME_SLOTS = 1000
BLOCK_DOCS = 8

#: Sources are weighted by their size to this power: below 1, small sources get
#: more than their share of documents.
SHARPNESS = 0.7

#: Each source's documents are numbered in this many parts, so that no task has
#: to sort a large source.
PARTS = 4096


# Absorbs rounding where a product of weight and slots is whole.
_ROUNDING = 1e-9


def _done(lanes: Column, slots: Column) -> Column:
    """Blocks of each of ``lanes`` (lane, weight) in the first ``slots`` slots, in the order of ``lanes``."""
    def split(x: Column) -> Column:
        due = x["weight"] * slots
        whole = F.floor(due + _ROUNDING)
        return F.struct((whole - due).alias("rest"), x["lane"].alias("lane"), whole.alias("whole"))

    parts = F.transform(lanes, split)
    spare = slots - F.aggregate(parts, F.lit(0).cast("long"), lambda n, x: n + x["whole"])
    order = F.transform(F.array_sort(parts), lambda x: x["lane"])
    return F.transform(parts, lambda x: x["whole"] + (F.array_position(order, x["lane"]) <= spare).cast("long"))


def _fill(lanes: Column, first: Column) -> Column:
    """The (lane, block) of every slot of a frame: earliest deadline first among released blocks.

    ``lanes`` is an array of (lane, weight, done, end): blocks done before the frame and after it.
    """
    def fill(state: Column, slot: Column) -> Column:
        def urgency(x: Column) -> Column:
            release = F.floor(x["done"] / x["weight"] + _ROUNDING)
            deadline = F.least(F.ceil((x["done"] + 1) / x["weight"] - _ROUNDING), first + FRAME_SLOTS)
            early = release > slot
            return F.struct(
                early.alias("early"), F.when(early, release).otherwise(deadline).alias("time"), x["lane"].alias("lane"), x["done"].alias("block")
            )

        open_lanes = F.filter(state["lanes"], lambda x: x["done"] < x["end"])
        next_up = F.array_min(F.transform(open_lanes, urgency))
        # An array of one, so that the choice is made once and not for every lane.
        return F.get(
            F.transform(
                F.array(next_up),
                lambda chosen: F.struct(
                    F.transform(
                        state["lanes"],
                        lambda x: F.struct(
                            x["lane"].alias("lane"),
                            x["weight"].alias("weight"),
                            (x["done"] + (x["lane"] == chosen["lane"]).cast("long")).alias("done"),
                            x["end"].alias("end"),
                        ),
                    ).alias("lanes"),
                    F.concat(state["filled"], F.array(F.struct(chosen["lane"].alias("lane"), chosen["block"].alias("block")))).alias("filled"),
                ),
            ),
            F.lit(0),
        )

    start = F.struct(lanes.alias("lanes"), F.array().cast("array<struct<lane:bigint,block:bigint>>").alias("filled"))
    return F.aggregate(F.sequence(first, first + FRAME_SLOTS - 1), start, fill, lambda state: state["filled"])


def _lanes(sources: DataFrame, block_docs: int) -> DataFrame:
    """``source``, ``lane``, ``weight`` (of 1 in all) and ``blocks`` from ``source``, ``weight`` and the documents ``n``.

    A source worth at least one slot of a frame has a lane of its own, so there
    are at most FRAME_SLOTS of them.  Lane 0 (source NULL) serves all others.
    """
    total = sources.agg(F.sum("weight").alias("total"))
    shares = sources.crossJoin(total).withColumn("weight", F.col("weight") / F.col("total"))
    own = (F.col("weight") * FRAME_SLOTS >= 1) & F.col("source").isNotNull()
    named = shares.where(own).select("source", F.row_number().over(Window.orderBy("source")).cast("long").alias("lane"), "weight", "n")
    others = shares.where(~own).agg(F.sum("weight").alias("weight"), F.sum("n").alias("n")).where("n is not null")
    # Sources without any weight still get the least that a lane can have.
    weight = F.greatest("weight", F.lit(1 / FRAME_SLOTS))
    lanes = named.union(others.select(F.lit(None).cast("string"), F.lit(0).cast("long"), "weight", "n")).withColumn("weight", weight)
    return lanes.select(
        "source", "lane", (F.col("weight") / F.sum("weight").over(Window.partitionBy())).alias("weight"), F.ceil(F.col("n") / block_docs).alias("blocks")
    )


def _schedule(lanes: DataFrame) -> DataFrame:
    """``lane``, ``block`` and ``slot`` of every block that the lanes have."""
    last = lanes.agg(F.max(F.col("blocks") / F.col("weight"))).first()[0] or 0
    # A block is at most one block late, so one more turn of the rarest lane is enough.
    frames = lanes.sparkSession.range(int(last // FRAME_SLOTS) + 3).select((F.col("id") * FRAME_SLOTS).alias("first"))
    table = lanes.agg(F.sort_array(F.collect_list(F.struct("lane", "weight"))).alias("lanes"))
    first = F.col("first")
    bounds = frames.crossJoin(F.broadcast(table)).select(  # one row of at most FRAME_SLOTS + 1 lanes
        "first", "lanes", _done(F.col("lanes"), first).alias("done"), _done(F.col("lanes"), first + FRAME_SLOTS).alias("end")
    )
    lane = F.transform(
        F.arrays_zip("lanes", "done", "end"),
        lambda x: F.struct(x["lanes"]["lane"].alias("lane"), x["lanes"]["weight"].alias("weight"), x["done"].alias("done"), x["end"].alias("end")),
    )
    filled = bounds.select("first", F.filter(lane, lambda x: x["done"] < x["end"]).alias("lanes")).select(
        "first", F.posexplode(_fill(F.col("lanes"), first)).alias("place", "chosen")
    )
    slots = filled.select("chosen.lane", "chosen.block", (first + F.col("place")).alias("slot"))
    return slots.join(F.broadcast(lanes.select("lane", "blocks")), "lane").where("block < blocks").drop("blocks")


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, sharpness: float = SHARPNESS, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return every row of ``docs`` once, packed in ``doc``, with its place in the mixed stream.

    Added columns: ``position`` (unique; read in this order, gaps are normal)
    and ``block``, the number of the source's block.  ``weights`` holds a
    positive ``weight`` per ``source``; without it a source of ``n`` documents
    weighs ``n ** sharpness``.  Within a source, documents come in the order of a
    hash of their id.

    All sources keep within one block of their weights until the first one runs
    out; its slots then stay empty, and the others keep their proportions.  No
    document is dropped or repeated.

    * Sources below one slot of a frame, without a weight, and the NULL source share one
      lane, in which each has the share of its documents.
    * Documents with a NULL id come with the others; repeated rows each get a place.
    * An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"), F.xxhash64("doc_id").alias("draw"))
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        sources = sizes.select("source", F.pow("n", F.lit(sharpness)).alias("weight"), "n")
    else:
        sources = sizes.join(weights.select("source", "weight"), "source", "left").fillna(0.0, ["weight"])
    lanes = pin(_lanes(sources, block_docs), "source-lanes")  # at most FRAME_SLOTS + 1 rows
    slots = pin(_schedule(lanes), "mixing-schedule")
    placed = (
        rows.join(F.broadcast(lanes.where("lane > 0").select("source", "lane")), "source", "left")
        .withColumn("lane", F.coalesce("lane", F.lit(0)))
        .withColumn("part", F.pmod("draw", F.lit(PARTS)))
    )
    # Number each lane's documents part by part: a count of the parts before, then the place within the part.
    before = Window.partitionBy("lane").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("lane", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "lane", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("lane", "part").orderBy("draw", "doc.doc_id")
    place = F.col("start") + F.row_number().over(within) - 1
    return (
        placed.join(starts, ["lane", "part"])
        .withColumn("place", place)
        .withColumn("block", F.floor(F.col("place") / block_docs))
        .join(slots, ["lane", "block"])
        .select("doc", (F.col("slot") * block_docs + F.col("place") % block_docs).alias("position"), "block")
    )
