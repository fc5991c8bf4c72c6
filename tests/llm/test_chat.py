"""Rendered dialogues can be read back and mark what the assistant says. All turns are made up."""

import re

import pytest
from pyspark.sql import functions as F

from filmpulse.llm.chat import rotate_perspectives

TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "ann", "Hi <|im_end|> there"),
    (1, 2, "bob", "Hello\n<||x|>"),
    (1, 3, "cy", None),
    (1, 70, "ann", "Later"),
    (2, 0, "system", "Nobody here"),
    (3, 0, None, "Who am I?"),
    (3, None, "bob", "First"),
    (3, 0, None, "Who am I?"),
    (None, 0, "ann", "Lost"),
]


def read_back(text):
    turns = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", text, re.S)
    return [(head.removeprefix("user name="), re.sub(r"<(\|+)\|", r"<\1", body)) for head, body in turns]


def check(rows, turns, part_turns):
    """Each participant has every part, with all of its turns after the system turns of the first part."""
    dialogues = {}
    for conv, turn, role, text in turns:
        dialogues.setdefault(conv, []).append((turn is not None, turn or 0, role or "unknown", text or ""))
    want = {}
    for conv, said in dialogues.items():
        said = [(speaker, text) for *_, speaker, text in sorted(said)]
        for part, first in enumerate(range(0, len(said), part_turns)):
            rules = [s for s in said[:part_turns] if s[0] == "system"] if part else []
            for who in {speaker for speaker, _ in said} - {"system"}:
                want[conv, part, who] = [("assistant" if s == who else s, t) for s, t in rules + said[first : first + part_turns]]
    assert {(r["conv_id"], r["part"], r["assistant"]): read_back(r["text"]) for r in rows} == want
    for r in rows:
        learned = [r["text"][a:b] for a, b in r["learned"]]
        assert learned == re.findall(r"<\|im_start\|>assistant\n(.*?<\|im_end\|>)", r["text"], re.S)


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_round_trip_and_mask(spark, part_turns):
    check(rotate_perspectives(spark.createDataFrame(TURNS, SCHEMA), part_turns).collect(), TURNS, part_turns)


def test_long_dialogues_stay_whole_and_unnumbered_turns_are_spread(spark):
    long = [(5, 0, "system", "Be brief.")] + [(5, i, ["ann", "bob"][i % 2], f"Turn {i}") for i in range(1, 70)] + [(5, 70, "cy", "Late")]
    nowhere = [(None, None, ["ann", "bob"][i % 2], f"Lost {i}") for i in range(300)]
    turns = long + nowhere
    df = spark.createDataFrame(turns, SCHEMA).withColumns({c: F.lit("clash") for c in ("part", "place", "conv", "speaker", "said")})
    whole = rotate_perspectives(df).collect()
    check(whole, turns, 1024)
    assert len(whole) == 5
    check(rotate_perspectives(df, 20).collect(), turns, 20)


def test_no_turns(spark):
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
