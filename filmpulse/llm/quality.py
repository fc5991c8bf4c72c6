"""Quality rules whose cutoffs limit how many good documents they reject.

A rule rejects a document if a measure (share of symbols, of repeated lines, of
repeated words, mean word length) reaches a cutoff.  The cutoffs are not guessed:

1. A quarter of the labelled documents proposes them.  Per measure it picks the
   cutoff that tells poor documents from good ones best; measures that hardly
   tell them apart are left out.
2. The rest, the holdout, says per stratum (language) how many of its ``n`` good
   documents a proposed rule would reject.  An exact binomial test gives the
   chance to see so few if the true rate of false rejection were above the limit.
   The rule holds in a stratum only if that chance is below the allowed error,
   divided by the number of all tests made (Bonferroni), so that all rules in
   force hold together.

A stratum with too few labels proves nothing and rejects nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmpulse.workspace import pin

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

#: The base rules: fewer words, or more repeated words (percent), always fail.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Candidate cutoffs per measure.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3],
    "dup_line_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7],
    "repeat_share": [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5],
    "mean_word_chars": [8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0, 50.0],
}

#: At most this share of a stratum's good documents may be rejected by all
#: learned rules together, with this chance of any cutoff breaking its limit.
MAX_FALSE_REJECTION = 0.05
ERROR = 0.05

#: One labelled document in PROPOSERS proposes cutoffs.  A proposed rule must
#: reject a share of the poor documents that is larger by MIN_GAIN than that of the
#: good ones: all rules share one allowance for false rejections, so weak ones cost the others.
PROPOSERS = 4
MIN_GAIN = 0.25

_MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, code points in words, symbols, lines with a word, repeats among them, words in repeated windows."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    word_chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    repeated = 0
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + WINDOW_WORDS - max(i, covered)
                covered = i + WINDOW_WORDS
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated


def safe_cutoff(n: int, rejected: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``n`` or fewer has a chance of at most ``error`` at a true rate of ``limit``."""
    if rejected >= n * limit:
        return False
    log_p, log_q = math.log(limit), math.log1p(-limit)
    terms = (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * log_p + (n - k) * log_q
        for k in range(rejected + 1)
    )
    return math.fsum(map(math.exp, terms)) <= error


def _safe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        cases = zip(rows["n"], rows["rejected"], MAX_FALSE_REJECTION / rows["rules"], ERROR / rows["tests"])
        yield rows.loc[[safe_cutoff(*case) for case in cases], ["stratum", "measure", "cutoff"]]


def learn_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The proven cutoffs: one row per ``stratum`` and a column per measure, NULL where no rule holds.

    ``labels`` says by ``quality`` whether a document is good (1) or poor (0).
    Labelled rows become counts per stratum, measure and cutoff before anything
    is chosen or tested.
    """
    quality = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    candidates = F.explode(
        F.array(
            *(
                F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff"), (F.col(m) >= c).cast("long").alias("over"))
                for m, cutoffs in CUTOFFS.items()
                for c in cutoffs
            )
        )
    )
    counts = pin(
        measured.join(quality, "doc_id")
        .where("not base_failed")
        .select("stratum", "good", (F.pmod(F.xxhash64("doc_id"), F.lit(PROPOSERS)) == 0).alias("proposes"), candidates.alias("x"))
        .groupBy("stratum", "good", "proposes", "x.measure", "x.cutoff")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("x.over").alias("rejected")),
        "quality-counts",
    )

    def rejected_share(good: Column) -> Column:
        return F.try_divide(F.sum(F.when(good, F.col("rejected"))), F.sum(F.when(good, F.col("n"))))

    proposed = (
        counts.where("proposes")
        .groupBy("measure", "cutoff")
        .agg((rejected_share(~F.col("good")) - rejected_share(F.col("good"))).alias("gain"))
        .where(F.col("gain") >= MIN_GAIN)
        .groupBy("measure")
        .agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff"))  # of equal ones the mildest
    )
    tried = counts.where("good and not proposes").join(proposed, ["measure", "cutoff"])
    sizes = tried.agg(F.count_distinct("measure").alias("rules"), F.count(F.lit(1)).alias("tests"))
    return (
        tried.crossJoin(sizes)  # one row
        .mapInPandas(_safe, "stratum string, measure string, cutoff double")
        .groupBy("stratum")
        .pivot("measure", list(CUTOFFS))
        .agg(F.first("cutoff"))
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``stratum`` (the language), the counts of :func:`measure_text`, their shares and ``base_failed``."""

    @F.pandas_udf(_MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in _MEASURES.split(", ")]
        return pd.DataFrame([measure_text(t) for t in texts], columns=names)

    def share(part: str, whole: str):
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return (
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), measure("text").alias("m"))
        .select("doc_id", "stratum", "m.*")
        .withColumns(
            {
                "symbol_share": share("n_symbols", "word_chars"),
                "dup_line_share": share("n_dup_lines", "n_lines"),
                "repeat_share": share("n_repeat_words", "n_words"),
                "mean_word_chars": share("word_chars", "n_words"),
                "base_failed": (F.col("n_words") < MIN_WORDS)
                | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
            }
        )
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per row of ``docs``: the measures of :func:`measure_documents`, ``kept`` and ``failed_rules``.

    * NULL text counts as empty: no words, so the base rules reject it.
    * Documents without a language form a stratum of their own.
    * Documents with a NULL id are judged, but no label can refer to them.
    * Repeated rows are judged alike; repeated or contradicting labels count as
      good if any of them says so.
    * Without usable labels only the base rules reject; an empty table gives an empty result.
    """
    measured = pin(measure_documents(docs), "measures")
    limits = learn_cutoffs(measured, labels).select("stratum", *(F.col(m).alias(f"max_{m}") for m in CUTOFFS))
    failed = F.filter(
        F.array(*(F.when(F.col(m) >= F.col(f"max_{m}"), m) for m in CUTOFFS)), lambda rule: rule.isNotNull()
    )
    return (
        measured.join(limits, "stratum", "left")
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(*(f"max_{m}" for m in CUTOFFS))
    )
