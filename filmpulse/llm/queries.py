"""The corpus operators, each applied to its table in a data folder.

Every function takes the session and a folder with ``documents``, ``benchmark``,
``labels`` and ``conversations`` as Parquet, works on whole tables, and returns
one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmpulse.llm.chat import rotate_perspectives
from filmpulse.llm.decontamination import find_benchmark_passages
from filmpulse.llm.language import language_of, learn_languages
from filmpulse.llm.licenses import find_licenses
from filmpulse.llm.line_dedup import dedup_lines
from filmpulse.llm.mixing import mix_sources
from filmpulse.llm.personal_data import BASE_KINDS, KINDS, find_personal_data, span_list
from filmpulse.llm.quality import apply_quality_rules
from filmpulse.llm.simhash import near_duplicates


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of the text that is left."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of e-mail and IP addresses, cards and phone numbers, and where all spans lie."""
    found = find_personal_data(_table(spark, data_dir, "documents"))

    def of_kind(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(of_kind(kind) for kind in BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        *(of_kind(kind) for kind in KINDS if kind not in BASE_KINDS),
        F.array_max(F.col("spans.score")).alias("max_score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash in hexadecimal and the smallest document of its near-duplicate group."""
    groups = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a stream that keeps all sources at their target weights."""
    mixed = mix_sources(_table(spark, data_dir, "documents").select("doc_id", "source"))
    return mixed.select("doc.doc_id", "doc.source", "position", "block")


def language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language predicted from its text, learned from three quarters of the documents."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    guess = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text"), spark).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.language").alias("lang_pred"), "guess.score")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: quality measures and whether the fixed and the learned rules keep it."""
    judged = apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with words replaced."""
    return find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts and notices found in documents, with the share of each that is present."""
    return find_licenses(_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation rendered once per participant, with the spans that participant says."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))
