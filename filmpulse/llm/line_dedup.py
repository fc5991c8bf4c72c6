"""Drop lines that many documents share, keeping one holder of each.

Boilerplate such as menus, notices and copied paragraphs shows up as equal
lines in different documents.  The operator

1. explodes every text into lines and hashes each normalised line,
2. finds per hash whether more than one document holds it, and the smallest
   document id among them (partial aggregation: a line that stands in every
   document is one row per task before it is shuffled),
3. joins the shared hashes back to the line positions and drops those lines
   everywhere but in that document,
4. reassembles each text from its remaining lines, in order.

Only hashes, ids and positions are shuffled for the first three steps; each
text moves once, in the last.  The shared hashes are written to the run folder
first, so adaptive execution can split the partition of a very common line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmpulse.llm.text import WHITESPACE, ascii_lower, lines_of
from filmpulse.workspace import pin

#: Lines with shorter keys (blank lines, brackets, single words) are never dropped.
MIN_KEY_CHARS = 10

_LAST = 2**63 - 1


def _line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(WHITESPACE)))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return one row per row of ``docs`` with its text after dropping shared lines.

    ``docs`` needs an integer ``doc_id`` and a string ``text``; all its columns
    come back packed in the struct ``doc``, so no column name can clash.  Added:
    ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``.

    Two lines are equal if they match after stripping white space at both ends
    and lower-casing A-Z.  Keys shorter than ``min_chars`` code points are left
    alone, and a line repeated only within one document stays.

    * NULL or empty text is one empty line.
    * Rows with a NULL id count as one document that comes after all others.
    * Repeated rows are the same document and keep the same lines.
    * An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
        F.xxhash64("text").alias("version"),
    )
    key = F.col("key")
    lines = (
        rows.select("id", "version", F.posexplode(lines_of(F.col("doc.text"))).alias("pos", "line"))
        .select("id", "version", "pos", _line_key(F.col("line")).alias("key"))
        .where(F.char_length(key) >= min_chars)
        # Two 64-bit hashes with different seeds: no false match at any corpus size.
        .select("id", "version", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
    )
    shared = pin(
        lines.groupBy("h1", "h2")
        .agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
        .where("last > keeper")
        .drop("last"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where("id > keeper")
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"),
        lambda i: F.get("lines", i),
    )
    return (
        rows.join(dropped, ["id", "version"], "left")
        .withColumn("lines", lines_of(F.col("doc.text")))
        .select(
            "doc",
            F.size("lines").cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
            F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit("")))
            .otherwise(F.concat_ws("\n", kept))
            .alias("kept_text"),
        )
    )
