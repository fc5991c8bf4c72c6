"""Fingerprint likeness against the exact Jaccard similarity of word shingles."""

import re

from llm_text import prose
from pyspark.sql import functions as F

from filmpulse.llm.fingerprints import BINS, SHINGLE_WORDS, as_text, fingerprint, likeness

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^ \t\n\x0b\x0c\r]+", (text or "").translate(UPPER))
    return {tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1)))}


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a or b else 1.0


def compare(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    prints = df.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    rows = prints.select("i", as_text(F.col("a")).alias("a"), as_text(F.col("b")).alias("b"), likeness(F.col("a"), F.col("b")).alias("near"))
    return [r for r in rows.orderBy("i").collect()]


def test_likeness_estimates_jaccard_at_every_length_and_share(spark, rng):
    pairs = []
    for n_words in (12, 40, 300, 3000):
        for changed in (0.1, 0.3, 0.6, 0.9):
            for _ in range(5):
                words = prose(rng, n_words).split()
                at = int(n_words * (1 - changed))
                pairs.append((" ".join(words), " ".join([*words[:at], *prose(rng, n_words - at).split()])))
    errors = [abs(r["near"] - jaccard(*pair)) for r, pair in zip(compare(spark, pairs), pairs, strict=True)]
    # Five standard errors of a share estimated from all bins; the mean of many errors is below one.
    assert max(errors) < 5 * 0.5 / BINS**0.5 / (15 / 16)
    assert sum(errors) / len(errors) < 0.5 / BINS**0.5


def test_odd_texts_have_defined_results(spark, texts):
    pairs = [
        (None, ""), (" \n\t", None), (None, "one"), ("one", "ONE "), ("one two", "one three"),
        (texts[28], texts[28]), (texts[27], "from " * 9), (texts[30], texts[30].upper()), ("É b c d e", "é b c d e"),
    ]
    near = [r["near"] for r in compare(spark, pairs)]
    assert near[:4] + near[5:8] == [1, 1, 0, 1, 1, 1, 1]
    assert near[4] < 0.1 and near[8] < 0.1


def test_equal_texts_have_equal_fingerprints_of_one_digit_a_bin(odd_documents, no_documents):
    prints = odd_documents.select("text", as_text(fingerprint(F.col("text"))).alias("print"))
    assert {len(r["print"]) for r in prints.collect()} == {BINS}
    assert prints.groupBy("text").agg(F.count_distinct("print").alias("n")).where("n > 1").count() == 0
    assert no_documents.select(fingerprint(F.col("text"))).count() == 0
