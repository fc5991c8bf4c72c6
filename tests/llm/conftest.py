"""Small made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest
from llm_text import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Column names that the operators use themselves.
CLASHING = ["id", "version", "key", "lines", "block", "pattern", "seed", "words", "lane", "part", "start", "doc"]


@pytest.fixture(scope="session")
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def texts(rng):
    """Texts by document id: plain, copied, nearly copied, NULL, empty, blank, repeated words, very long."""
    base = [prose(rng, 80) for _ in range(12)]
    notice = "This Paragraph is on every page of the site"
    made = {i: text for i, text in enumerate(base)}
    made[20] = f"{base[0]}\n  {notice}\t\n{base[1]}"
    made[21] = f"{notice.upper()}\nown line number one\nown line number one\nshort"
    made[22] = base[3]
    made[23] = " ".join([*base[4].split()[:70], "other", *base[4].split()[71:]])
    made[24] = None
    made[25] = ""
    made[26] = " \n\t\n"
    made[27] = "from " * 3000
    made[28] = "x" * 200_000
    made[29] = "É" + notice[1:] + "\n" + "é" + notice[1:]
    made[30] = "\n".join([prose(rng, 9) for _ in range(3000)] + [notice])
    return made


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "a"][i % 4], None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def odd_documents(spark, documents):
    """The documents with a repeated row, rows without an id, and columns whose names clash."""
    from pyspark.sql import functions as F

    again = documents.where("doc_id in (3, 20)")
    nameless = documents.where("doc_id in (1, 21)").withColumn("doc_id", F.lit(None).cast("long"))
    return documents.union(again).union(nameless).withColumns({c: F.lit("clash") for c in CLASHING}).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
