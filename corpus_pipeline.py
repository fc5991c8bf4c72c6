"""Prepare a training corpus: five stages from raw documents to a mixed stream.

Each stage takes the session, the documents that its predecessor kept, and the
data folder, and returns a table that is written before the next stage reads it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmpulse.llm.decontamination import find_benchmark_passages
from filmpulse.llm.language import UNKNOWN, language_of, learn_languages
from filmpulse.llm.line_dedup import dedup_lines
from filmpulse.llm.mixing import mix_sources
from filmpulse.llm.simhash import near_duplicates
from filmpulse.workspace import pin


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the language of documents that lack it, and drop those without a letter, which are in none.

    The model learns from the documents that have a ``lang``.  If none has one, it
    can't name languages: ``lang`` stays NULL and no document with a letter is dropped.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guessed = docs.select(F.struct("*").alias("doc"), language_of(model, F.col("text"), spark)["language"].alias("guess"))
    named = {"lang": F.coalesce("doc.lang", "guess")}
    return guessed.where(F.col("guess") != UNKNOWN).select(*(named.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds too; documents stay, even if nothing is left of them."""
    deduped = dedup_lines(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return deduped.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and those without an id."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in the order of the mixed stream, with their ``position`` in it."""
    mixed = mix_sources(docs)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "position"]
    return mixed.select(*kept, "position").orderBy("position")


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = pin(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
