"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn.  Damaged ones lack turns, repeat them, or name the
wrong role.  Each turn is kept, given another role or deleted, and empty turns
may be inserted; a conversation gets its cheapest series of edits, found by a
Viterbi search over four states (what was said last).

A conversation of any length is searched in parallel, in chunks of CHUNK_TURNS:

1. Each chunk computes from its end to its beginning what the rest costs from
   every state.  What follows the chunk is not known yet, so it starts from a
   guessed cost vector.
2. In fix-up passes, a chunk reruns if its successor's vector differs from the
   one it started from by more than a constant.  Edits are local, so vectors
   agree after a few turns whatever they started from, and one or two passes settle all.
3. With these costs, edits are traced forward from the first state, always by the
   first letter of the alphabet among the cheapest.  The state in which a chunk
   begins comes from its predecessor and settles in passes of the same kind.

Only one letter for the role and one for the fault of each turn take part in the
passes; texts are joined to their edits at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from filmpulse.llm.text import WHITESPACE
from filmpulse.operators.ranking import place_in_group
from filmpulse.workspace import pin

CHUNK_TURNS = 1024

#: Edits and their costs; keeping or re-roling a truncated turn costs TRUNCATED more.
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED = 1

FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}

#: What was said last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The state after the user or assistant turn that may come next.
ADVANCE = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

#: What it costs to finish a conversation from each state.
AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)

Costs = tuple[int, int, int, int]


def _choices(state: int, role: str, fault: str, after: Costs) -> Iterator[tuple[str, int, int]]:
    """The edits open to a turn in ``state``, in the order of their letters, each with the next state and all costs from here."""
    yield DELETE, state, COST[DELETE] + after[state]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if role in FOLLOWS[state]:
            yield KEEP, FOLLOWS[state][role], COST[KEEP] + extra + after[FOLLOWS[state][role]]
        yield REROLE, ADVANCE[state], COST[REROLE] + extra + after[ADVANCE[state]]


@lru_cache(maxsize=4096)
def _before(role: str, fault: str, after: Costs) -> Costs:
    """The costs from each state before a turn, given those after it."""
    best = [min(cost for _, _, cost in _choices(state, role, fault, after)) for state in range(4)]
    user = min(best[USER], COST[INSERT] + best[ASSISTANT])
    assistant = min(best[ASSISTANT], COST[INSERT] + best[USER])
    return (min(best[START], COST[INSERT] + user), min(best[SYSTEM], COST[INSERT] + user), user, assistant)


def costs_to_go(turns: str, after: Costs) -> list[Costs]:
    """The costs before each turn of a chunk, and ``after`` its last; a turn is two letters, role and fault."""
    costs = [after]
    for i in range(len(turns) - 2, -1, -2):
        least = min(costs[-1])
        relative = _before(turns[i], turns[i + 1], tuple(c - least for c in costs[-1]))
        costs.append(tuple(c + least for c in relative))
    return costs[::-1]


def trace(turns: str, after: Costs, state: int, last: bool) -> tuple[list[tuple[int, str, str | None]], int]:
    """The cheapest edits of a chunk from ``state`` on, least in the alphabet, as (turn, edit, new role), and the state after them."""
    costs = costs_to_go(turns, after)
    edits = []
    i, n = 0, len(turns) // 2
    while i < n or (last and costs[n][state] > 0):
        ways = [] if i == n else list(_choices(state, turns[2 * i], turns[2 * i + 1], costs[i + 1]))
        ways.append((INSERT, ADVANCE[state], COST[INSERT] + costs[i][ADVANCE[state]]))
        edit, state = min((edit, after_it) for edit, after_it, cost in ways if cost == costs[i][state])
        edits.append((i, edit, ROLE[state] if edit in (INSERT, REROLE) else None))
        i += edit != INSERT
    return edits, state


def _write(costs: Costs) -> str:
    """A cost vector without its constant."""
    return ",".join(str(c - min(costs)) for c in costs)


def _read(costs: str) -> Costs:
    return tuple(map(int, costs.split(",")))


@F.pandas_udf(T.StringType())
def _chunk_costs(turns: pd.Series, after: pd.Series, start: pd.Series) -> pd.Series:
    """The cost vector at the beginning of each chunk; NULL for NULL ``turns``."""
    return pd.Series([t and _write(costs_to_go(t, _read(a))[0]) for t, a in zip(turns, after)], dtype=object)


@F.pandas_udf(T.StringType())
def _chunk_end(turns: pd.Series, after: pd.Series, start: pd.Series) -> pd.Series:
    """The state at the end of each chunk; NULL for NULL ``turns``."""
    return pd.Series([t and str(trace(t, _read(a), int(s), False)[1]) for t, a, s in zip(turns, after, start)], dtype=object)


def _settle(chunks: DataFrame, given: str, found: str, run: Callable[..., Column], step: int) -> DataFrame:
    """``run`` chunks, and rerun them until each was ``given`` what its neighbour, ``step`` chunks on, has ``found``."""
    chunks = pin(chunks.withColumn(found, run("turns", "after", "start")), "dialogue-chunks")
    while True:
        news = chunks.select("conv", (F.col("chunk") - step).alias("chunk"), F.col(found).alias("news"))
        stale = F.col("news").isNotNull() & (F.col("news") != F.col(given))
        told = chunks.join(news, ["conv", "chunk"], "left").withColumn("stale", F.coalesce(stale, F.lit(False)))
        chunks = pin(
            told.withColumn(given, F.when(F.col("stale"), F.col("news")).otherwise(F.col(given)))
            .withColumn(found, F.coalesce(run(F.when(F.col("stale"), F.col("turns")), "after", "start"), found))
            .drop("news"),
            "dialogue-chunks",
        )
        settled = chunks.where("stale").isEmpty()
        chunks = chunks.drop("stale")
        if settled:
            return chunks.drop(found)


_EDITS = "conv string, place long, step int, edit string, new_role string, fault string, breaks boolean"


def _edits(batches: Iterator[pa.RecordBatch], chunk_turns: int) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _EDITS.split(", ")]
    types = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.bool_()]
    for batch in batches:
        for chunk in batch.to_pylist():
            turns, following = chunk["turns"], chunk["following"] or ""
            roles = turns[::2] + following
            edits, _ = trace(turns, _read(chunk["after"]), int(chunk["start"]), not following)
            rows = []
            for step, (i, edit, role) in enumerate(edits):
                own = edit != INSERT
                breaks = own and len(roles[i : i + 2]) == 2 and roles[i : i + 2] not in LEGAL_PAIRS
                fault = FAULTS.get(turns[2 * i + 1]) if own else None
                rows.append((chunk["conv"], chunk["chunk"] * chunk_turns + i, step, edit, role, fault, breaks))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repair_conversations(conversations: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Return the edits that repair each conversation, one row per edit.

    Columns: ``conv_id``; ``place`` and ``step``, which order the edits of a
    conversation; ``edit`` (K keep, R give another role, D delete, I insert an
    empty turn); ``role`` and ``text`` after the edit; ``turn`` of the original
    row; ``fault`` (``blank``, ``duplicate`` of an earlier turn, ``truncated``
    without a final full stop, exclamation or question mark, or NULL); and
    ``breaks``, whether the role of the next original turn can't follow this one's.
    The repaired conversation is every row but the deleted ones.

    Blank and duplicate turns are always deleted.  Of equally cheap repairs the
    one whose edits come first in the alphabet is taken.

    * Turns are ordered by ``turn`` (NULL first), then role, then text.
    * NULL text is blank; a NULL or unknown role can't be kept.
    * A NULL ``conv_id`` is one conversation.  Repeated rows are duplicates.
    * Other columns are ignored; an empty table gives an empty result.
    """
    text, id_type = F.col("text"), conversations.schema["conv_id"].dataType
    rows = place_in_group(
        conversations.select(
            F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"), "turn", "role", "text"
        ),
        ["conv"],
        ["turn", "role", "text"],
    )
    # The first turn of each wording; hashes with two seeds, so texts don't move.
    firsts = (
        rows.groupBy("conv", F.xxhash64("role", text).alias("h1"), F.xxhash64(F.lit(1), "role", text).alias("h2"))
        .agg(F.min("place").alias("place"))
        .select("conv", "place", F.lit(True).alias("first"))
    )
    initial = F.substring("role", 1, 1)
    # Texts stay behind: only the last letter of each moves on.
    marks = rows.select(
        "conv",
        "place",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("known"),
        F.substring(F.rtrim(F.translate(text, WHITESPACE, " " * len(WHITESPACE))), -1, 1).alias("last"),
    )
    fault = (
        F.when(F.coalesce("last", F.lit("")) == "", "b")
        .when(F.col("first").isNull(), "d")
        .when(~F.col("last").isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    chunk = F.expr(f"place div {chunk_turns}")
    own = F.struct("place", F.concat("known", fault).alias("turn"))
    # The first turn of a chunk is also shown to the chunk before it.
    opens = (F.col("place") > 0) & (F.col("place") % chunk_turns == 0)
    letters = marks.join(firsts, ["conv", "place"], "left").select(
        "conv", "place", chunk.alias("chunk"), own.alias("own"), F.when(opens, F.col("known")).alias("opening")
    )
    shown = letters.where("opening is not null").select(
        "conv", "place", (F.col("chunk") - 1).alias("chunk"), F.lit(None).cast(letters.schema["own"].dataType).alias("own"), "opening"
    )
    chunks = (
        letters.withColumn("opening", F.lit(None).cast("string"))
        .unionByName(shown)
        .groupBy("conv", "chunk")
        .agg(F.array_sort(F.collect_list("own")).alias("own"), F.max("opening").alias("following"))
        .select("conv", "chunk", F.concat_ws("", "own.turn").alias("turns"), "following")
    )
    guesses = {"after": F.lit(_write(AT_END)), "start": F.lit(str(START))}
    searched = pin(chunks.withColumns(guesses), "dialogue-chunks")
    whole = F.col("following").isNull() & (F.col("chunk") == 0)
    parts = searched.where(~whole)
    if not parts.isEmpty():
        parts = _settle(parts, "after", "costs", _chunk_costs, 1)
        parts = _settle(parts, "start", "end", _chunk_end, -1)
        searched = searched.where(whole).unionByName(parts)
    edits = searched.mapInArrow(lambda batches: _edits(batches, chunk_turns), _EDITS)
    texts = rows.select("conv", "place", F.lit(True).alias("original"), "turn", F.col("role").alias("old_role"), "text")
    return (
        edits.withColumn("original", F.when(F.col("edit") != INSERT, True))
        .join(texts, ["conv", "place", "original"], "left")
        .select(
            F.when(F.col("conv") != "", F.substr("conv", F.lit(2)).cast(id_type)).alias("conv_id"), "place", "step", "edit", F.coalesce("new_role", "old_role").alias("role"),
            F.coalesce("text", F.lit("")).alias("text"), "turn", "fault", "breaks",
        )
    )


_SUMMARY = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _summaries(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, edits in groupby(rows, key=lambda row: row["conv_id"]):
        digest, audit, seen, faults = hashlib.sha256(), [], [], dict.fromkeys(FAULTS.values(), 0)
        distinct = illegal = cost = 0
        separator = ""
        for row in edits:
            edit, turn, fault = row["edit"], row["turn"], row["fault"]
            audit.append(edit)
            cost += COST[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
            illegal += row["breaks"]
            if fault:
                faults[fault] += 1
            if turn is not None and turn not in seen[1:]:
                seen = [seen[0] if seen else turn, turn]
                distinct += 1
            if edit != DELETE:
                digest.update(f"{separator}{row['role']}:{row['text']}".encode())
                separator = "\n"
        gaps = seen[1] - seen[0] + 1 - distinct if seen else 0
        values = [conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, schema.types)], schema.names)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Return one row per conversation of :func:`repair_conversations` with at least one edit.

    Columns: ``conv_id``; ``gaps``, the missing turn numbers between the first and
    the last; the number of turns with each fault, and of neighbours in an
    ``illegal`` order; the ``cost`` of the edits and their letters (``audit``);
    and the SHA-256 of the repaired ``role:text`` lines.

    A digest needs the turns of a conversation in order, so one task reads them.
    It reads them as a stream and holds only the letters of their edits.
    """
    schema = T.StructType([edits.schema["conv_id"], *T.StructType.fromDDL(_SUMMARY)])
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInArrow(lambda batches: _summaries(batches, to_arrow_schema(schema)), schema)
