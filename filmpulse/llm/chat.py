"""Render multi-party dialogues once from the perspective of each participant.

A dialogue between several speakers holds one training example per speaker: in
each, that speaker is the assistant whose words are learned, and all others are
users under their own names.  System turns belong to nobody and stay as they are.

Dialogues of more than PART_TURNS turns are cut into parts, so a row never grows
with a dialogue's length.  Every later part starts with the system turns of the
first, and every participant gets every part, also those without a word in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmpulse.operators.ranking import place_in_group

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNNAMED = "unknown"

PART_TURNS = 1024


def escape(text: Column) -> Column:
    """Keep text from looking like a marker: ``<|`` gets one more bar; :func:`unescape` takes it off."""
    return F.regexp_replace(text, r"<(\|+)", r"<$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)\|", "<$1")


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Return one row per conversation, part and participant.

    Columns: ``conv_id``, ``part``, ``assistant`` (the participant), ``text``
    (the rendered dialogue) and ``learned``, an array of (start, end) in code
    points that covers what the assistant says, with each closing marker.

    A turn is written as ``<|im_start|>HEAD`` line feed TEXT ``<|im_end|>`` line
    feed, where HEAD is ``assistant``, ``system`` or ``user name=SPEAKER``.

    * Turns are ordered by ``turn``, NULL first; ties by speaker, then text.  Repeated rows are said twice.
    * NULL text is an empty turn, a NULL role a speaker named ``unknown``.
    * A NULL ``conv_id`` is one conversation.
    * A conversation in which only the system speaks has no participant and no row.
    * Other columns are ignored; an empty table gives an empty result.
    """
    turns = conversations.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"),
        "turn",
        F.coalesce("role", F.lit(UNNAMED)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    placed = place_in_group(turns, ["conv"], ["turn", "speaker", "text"]).withColumn("part", F.expr(f"place div {part_turns}"))
    parts = placed.groupBy("conv", "part").agg(F.sort_array(F.collect_list(F.struct("place", "speaker", "text"))).alias("said"))
    rules = parts.where("part = 0").select("conv", F.filter("said", lambda turn: turn["speaker"] == SYSTEM).alias("rules"))
    later = parts.where("part > 0").join(rules, "conv").select("conv", "part", F.concat("rules", "said").alias("said"))
    participants = placed.where(F.col("speaker") != SYSTEM).select("conv", F.col("speaker").alias("assistant")).distinct()
    dialogues = parts.where("part = 0").union(later).join(participants, "conv")
    conv_id = F.when(F.col("conv") != "", F.substr("conv", F.lit(2)).cast(conversations.schema["conv_id"].dataType))

    def render(turn: Column) -> Column:
        own = turn["speaker"] == F.col("assistant")
        head = (
            F.when(own, "assistant")
            .when(turn["speaker"] == SYSTEM, SYSTEM)
            .otherwise(F.concat(F.lit("user name="), escape(turn["speaker"])))
        )
        return F.struct(
            F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"),
            F.concat(escape(turn["text"]), F.lit(CLOSE)).alias("body"),
            own.alias("own"),
        )

    def advance(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["head"])
        end = start + F.char_length(piece["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + 1).alias("at"),
            F.when(piece["own"], F.concat(state["learned"], F.array(span))).otherwise(state["learned"]).alias("learned"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learned"))
    return (
        dialogues.withColumn("pieces", F.transform("said", render))
        .select(
            conv_id.alias("conv_id"),
            "part",
            "assistant",
            F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n")))).alias("text"),
            F.aggregate("pieces", nothing, advance, lambda state: state["learned"]).alias("learned"),
        )
    )
