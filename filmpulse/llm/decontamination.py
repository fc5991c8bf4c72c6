"""Find benchmark passages in training text with spaced seeds, in SQL functions only.

A benchmark item that leaked into the corpus often differs in a few words.  A
spaced seed hashes only some of the words of a window: the fixed masks in MASKS
say which positions count (1) and which are ignored (0), so a substitution at an
ignored position does not hide the match.

1. Hash every window of every benchmark item and of every document, per mask.
   Documents are cut into short stretches for that, each with the words around it.
2. Join the hashes.  The benchmark side is broadcast in blocks of at most
   ``BLOCK_SEEDS`` rows, counted beforehand; a benchmark of any size takes as
   many passes as it has blocks.
3. Lay item and document over each other around each hit, compare word by word,
   and keep the hit if enough words of its best stretch of OVERLAP_WORDS agree.

Items too short for a mask are found by their first words and must agree whole.

Every word is hashed once; windows and comparisons work on these numbers.  The
words around a hit travel with it, so documents are read once per block and no
text is ever shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmpulse.llm.text import WHITESPACE
from filmpulse.workspace import pin

#: Word positions that count, in windows of ten words.
MASKS = ("1101110111", "1110101011")

#: An overlap is a stretch of this many words of which MIN_AGREEMENT agree, or a whole shorter text.
OVERLAP_WORDS = 13
MIN_AGREEMENT = 0.8

#: Items with fewer words than a mask are found by this many first words; still shorter ones say too little.
SHORT_WORDS = 5

#: Benchmark seeds per broadcast: with the words around them some 250 bytes each,
#: 50 MB in all.
BLOCK_SEEDS = 200_000

#: Windows that share one stretch of a document.
STRETCH = 16


def _words(text: Column) -> Column:
    """The words of ``text`` in lower case, as hashes."""
    words = F.split(F.btrim(F.lower(text), F.lit(WHITESPACE)), f"[{WHITESPACE}]+", -1)
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed_rows(rows: DataFrame, masks: tuple[str, ...], around: int) -> DataFrame:
    """Explode ``words`` into one row per window and mask.

    Added to the key columns: ``n_words`` of the row, ``start`` (the window's first word), ``seed``, and
    ``near``, the words of a stretch that holds the window and ``around`` words
    on both sides, beginning at word ``near_start``.
    """
    keys = [c for c in rows.columns if c != "words"]
    span = len(masks[0])
    last = F.size("words") - span

    def word(place: Column) -> Column:
        return F.get("words", place)

    def stretch(first: Column) -> Column:
        near_start = F.greatest(first - around, F.lit(0))
        return F.struct(
            first.alias("first"),
            F.least(first + STRETCH - 1, last).alias("final"),
            near_start.alias("near_start"),
            # Word by word: inside a lambda, slice() copies the whole array first.
            F.transform(F.sequence(near_start, F.least(first + STRETCH - 2 + span + around, F.size("words") - 1)), word).alias("near"),
        )

    def seeds(start: Column) -> Column:
        window = [F.get("near", start - F.col("near_start") + i) for i in range(span)]
        return F.array(
            *(
                F.struct(start.alias("start"), F.xxhash64(F.lit(m), *(w for w, bit in zip(window, m) if bit == "1")).alias("seed"))
                for m in masks
            )
        )

    # Cut before exploding, so that no row carries the whole text; a short text gives NULL and no row.
    firsts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(STRETCH)))
    return (
        rows.select(*keys, F.size("words").alias("n_words"), F.explode(F.transform(firsts, stretch)).alias("stretch"))
        .select(*keys, "n_words", "stretch.*")
        .select(*keys, "n_words", "near", "near_start", F.explode(F.flatten(F.transform(F.sequence("first", "final"), seeds))).alias("window"))
        .select(*keys, "n_words", "near", "near_start", "window.*")
    )


def _overlaps(
    texts: DataFrame, items: DataFrame, masks: tuple[str, ...], around: int, min_agreement: float, block_seeds: int, whole: bool = False
) -> DataFrame:
    """Pairs of a document and an item with a common seed, the words compared and the share that agrees.

    ``whole`` compares whole items instead of stretches of OVERLAP_WORDS.
    """
    seeds = pin(_seed_rows(items, masks, around).withColumn("draw", F.xxhash64("item_id", "near")), "benchmark-seeds")
    blocks = max(1, math.ceil(seeds.count() / block_seeds))
    theirs = seeds.select(
        "item_id",
        "seed",
        F.pmod("draw", F.lit(blocks)).alias("block"),
        F.col("n_words").alias("item_words"),
        F.col("start").alias("item_start"),
        F.col("near").alias("item_near"),
        F.col("near_start").alias("item_near_start"),
    )
    hits = reduce(
        DataFrame.union,
        (
            _seed_rows(texts, masks, around).join(F.broadcast(theirs.where(F.col("block") == b).drop("block")), "seed")
            for b in range(blocks)
        ),
    )
    # Both sides from ``around`` words before the hit to ``around`` after it, cut where either text ends.
    before = F.least("start", "item_start", F.lit(around))
    length = before + len(masks[0]) + around
    mine = F.slice("near", F.col("start") - before - F.col("near_start") + 1, length)
    theirs = F.slice("item_near", F.col("item_start") - before - F.col("item_near_start") + 1, length)
    same = F.zip_with("mine", "theirs", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    both = F.least(F.size("mine"), F.size("theirs"))
    needed = F.col("item_words") if whole else F.least("n_words", "item_words", F.lit(OVERLAP_WORDS))
    # The best run of ``needed`` words; there is none where a text ends too early.
    runs = F.transform(
        F.sequence(F.lit(1), F.col("both") - F.col("needed") + 1),
        lambda first: F.aggregate(F.slice("same", first, F.col("needed")), F.lit(0), lambda n, s: n + s),
    )
    return (
        hits.select("doc_id", "item_id", needed.alias("needed"), mine.alias("mine"), theirs.alias("theirs"))
        .select("doc_id", "item_id", "needed", both.alias("both"), same.alias("same"))
        .where("both >= needed")
        .select("doc_id", "item_id", F.col("needed").alias("n_words"), (F.array_max(runs) / F.col("needed")).alias("agreement"))
        .where(F.col("agreement") >= min_agreement)
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    min_agreement: float = MIN_AGREEMENT,
    block_seeds: int = BLOCK_SEEDS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_words`` and ``agreement`` per document and item that overlap.

    ``n_words`` and ``agreement`` are the length of the best stretch that both
    share and the share of its words that agree.  Runs of OVERLAP_WORDS equal
    words are always found.

    * Items of SHORT_WORDS words up to a mask's length must stand in a text as they are; shorter ones,
      NULL and empty texts have no passages.
    * Rows with a NULL ``doc_id`` are searched too and reported under NULL, as are items without an id.
    * Repeated rows of either table give one result row.
    * Other columns are ignored; an empty table on either side gives an empty result.
    """
    span = len(masks[0])
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).distinct()
    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    found = _overlaps(texts, items.where(F.size("words") >= span), masks, OVERLAP_WORDS - span, min_agreement, block_seeds)
    short = items.where(F.size("words").between(SHORT_WORDS, span - 1))
    if not short.isEmpty():
        # One seed an item: its first words.  The rest of it lies within ``around`` words.
        found = found.union(_overlaps(texts, short, ("1" * SHORT_WORDS,), span - 1 - SHORT_WORDS, 1.0, block_seeds, whole=True))
    best = F.max(F.struct("agreement", "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.n_words", "best.agreement")
