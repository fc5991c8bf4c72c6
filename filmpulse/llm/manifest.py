"""A Merkle manifest of a data set: prove that a row is unchanged without the other rows.

Every row has a digest, its leaf.  In each group (such as a source) the leaves
in order form runs of FAN_OUT; the digest of a run is its parent, and parents
form runs in turn until one node is left, the group's subroot.  The subroots
lead to one root in the same way.  Whoever holds the root can check a row with
its proof: the digests beside its path to the root.

Each level is one window over runs.  ``lag`` and ``lead`` at the fixed offsets
1 to FAN_OUT - 1 give a node its siblings; the window ends with the run, so
offsets beyond its first slot or its length are NULL.  The first child of each
run hashes the parent.  Rows are numbered within their group first and a window
holds FAN_OUT rows, so a group with a large share of all rows is spread like any
other.  Proofs are put together from the top down: the nodes above a run are
joined once for its FAN_OUT children.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmpulse.operators.ranking import place_in_group
from filmpulse.workspace import pin

FAN_OUT = 16

_PROOF = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 over ``fields``, each written as its length in bytes, a colon and its value, or ``-`` for NULL."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add each node's ``run``, the digests to its ``left`` and ``right`` in it, and whether its group has no other node."""
    nodes = nodes.withColumn("run", F.expr(f"place div {fan_out}"))
    run = Window.partitionBy("group", "run")
    ordered = run.orderBy("place")
    offsets = range(1, fan_out)
    return nodes.select(
        "*",
        F.concat_ws("", *(F.lag("digest", k).over(ordered) for k in reversed(offsets))).alias("left"),
        F.concat_ws("", *(F.lead("digest", k).over(ordered) for k in offsets)).alias("right"),
        ((F.col("run") == 0) & (F.count(F.lit(1)).over(run) == 1)).alias("alone"),
    )


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The nodes of every level, leaves first; the last level has one node a group.

    A group that is down to one node keeps it as it is.
    """
    levels = [leaves]
    most = (leaves.agg(F.max("place")).first()[0] or 0) + 1
    while most > 1 or len(levels) == 1:
        parent = F.when(F.col("alone"), F.col("digest")).otherwise(F.sha2(F.concat("digest", "right"), 256))
        firsts = _with_siblings(levels[-1], fan_out).where(F.col("place") % fan_out == 0)
        levels.append(pin(firsts.select("group", F.col("run").alias("place"), parent.alias("digest")), "manifest-level"))
        most = -(-most // fan_out)
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """The leaves with their ``proof``; ``tops`` has each group's ``proof`` from its last node on, and columns to hand down."""
    above = tops.withColumnRenamed("place", "run")
    handed = [c for c in tops.columns if c not in ("group", "place", "proof")]
    for nodes in reversed(levels[:-1]):
        own = F.array(F.struct("left", "right"))
        found = _with_siblings(nodes, fan_out).join(above, ["group", "run"])
        kept = nodes.columns if nodes is levels[0] else ["group", "place"]
        above = found.select(
            *kept, *handed, F.when(F.col("alone"), F.col("proof")).otherwise(F.concat(own, "proof")).alias("proof")
        )
        if nodes is not levels[0]:
            above = above.withColumnRenamed("place", "run")
    return above


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], digest: str, fan_out: int = FAN_OUT) -> DataFrame:
    """Return one row per row of ``rows``: the row itself packed in the struct ``row``, ``subroot``, ``root`` and ``proof``.

    ``digest`` names the column with each row's digest (not NULL, such as from
    :func:`row_digest`), ``order`` the columns that order the rows of a group.
    ``proof`` is an array from the leaf's run up to the root's children, of the
    digests to the ``left`` and to the ``right`` in each run, joined as text.

    * Groups are ordered bytewise by their text; NULL is a group and comes first.
    * NULLs come first in ``order``; rows that tie follow by digest, so
      repeated rows give the same root in any order.
    * A group of one row has its leaf as subroot; a table of one row has it as root.
    * An empty table gives an empty result.
    """
    # The group as text that is never NULL and sorts alike, so joins and windows share one partitioning.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Written first: numbering reads its input twice, and digests are costly.
    leaves = pin(rows.select(named.alias("group"), F.col(digest).alias("digest"), F.struct("*").alias("row")), "manifest-leaves")
    levels = _levels(place_in_group(leaves, ["group"], [*(f"row.`{c}`" for c in order), "digest"]), fan_out)

    subroots = levels[-1].select(F.lit("").alias("group"), F.col("group").alias("member"), "digest")
    upper = _levels(place_in_group(subroots, ["group"], ["member"]), fan_out)
    top = upper[-1].select("group", "place", F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    tops = _proofs(upper, top, fan_out).select(
        F.col("member").alias("group"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "proof"
    )
    return _proofs(levels, tops, fan_out).select("row", "subroot", "root", "proof")


def root_from(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's ``digest`` and ``proof``; the row is unchanged if it equals the manifest's."""
    return F.aggregate(proof, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"]))), 256)
