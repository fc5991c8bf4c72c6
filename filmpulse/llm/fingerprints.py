"""Compact fingerprints that tell how alike two texts are: one-permutation MinHash.

The share of bins in which two fingerprints agree estimates the Jaccard
similarity of the texts' sets of word shingles.

1. Every shingle is hashed once.  The top bits of the hash name one of BINS
   bins, and each bin keeps its smallest hash.
2. Short texts leave bins empty.  An empty bin copies a filled one, chosen by
   probes that depend on the bin alone (optimal densification), so that two
   texts which fill the same bins also copy alike.
3. Only the lowest four bits of each bin are stored: one hexadecimal digit a
   bin.  Unequal bins agree by chance in one of 16 cases; :func:`likeness`
   takes that share off again.

Everything is an expression on one text, so fingerprints need no shuffle and
are computed where the text is read.  With 512 bins the estimate has a standard
error of at most 0.024.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmpulse.llm.text import WHITESPACE, ascii_lower

SHINGLE_WORDS = 5

#: Bins of a fingerprint: two to the power of BIN_BITS.
BIN_BITS = 9
BINS = 1 << BIN_BITS

#: Bits stored for each bin, and bins packed into one 64-bit number.
KEPT_BITS = 4
BINS_A_WORD = 64 // KEPT_BITS

#: Bins that an empty bin looks at before it compares all filled ones.
PROBES = 32

_VALUE_BITS = 64 - BIN_BITS
_LOWEST_OF_EACH = int("1" * BINS_A_WORD, 16)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingle_hashes(text: Column, shingle_words: int) -> Column:
    words = F.filter(F.split(ascii_lower(text), f"[{WHITESPACE}]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        # A text shorter than a shingle is one shingle: places past its end are NULL, which the hash skips.
        starts = F.slice(h, 1, F.greatest(F.size(h) - (shingle_words - 1), F.least(F.size(h), F.lit(1))))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, shingle_words))))

    return _let(hashes, shingles)


def _empty_bins() -> Column:
    """One entry per bin, larger than any hash in it."""
    return F.transform(
        F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
        lambda b: F.shiftleft(b.cast("long"), _VALUE_BITS).bitwiseOR(F.lit((1 << _VALUE_BITS) - 1)),
    )


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, in the order of the bins; NULL for an empty bin."""
    ordered = F.sort_array(F.concat(hashes, _empty_bins()))

    def firsts(o: Column) -> Column:
        def starts_bin(value: Column, i: Column) -> Column:
            return (i == 0) | (F.shiftright(value, _VALUE_BITS) != F.shiftright(F.get(o, i - 1), _VALUE_BITS))

        return F.filter(o, starts_bin)

    highest = F.lit((1 << _VALUE_BITS) - 1)
    return F.transform(_let(ordered, firsts), lambda v: F.when(v.bitwiseAND(highest) != highest, v))


def _fill_empty_bins(bins: Column) -> Column:
    def probe(b: Column, i: Column, attempt: int) -> Column:
        return F.get(b, F.xxhash64(i, F.lit(attempt)).bitwiseAND(F.lit(BINS - 1)).cast("int"))

    def best(filled: Column, i: Column) -> Column:
        """So many misses mean that few bins are filled: take the one that ranks first for this bin.

        Its rank carries the bits that are kept of its value.
        """
        kept = F.lit((1 << KEPT_BITS) - 1)
        return F.array_min(
            F.transform(
                filled,
                lambda v: F.xxhash64(i, F.shiftright(v, _VALUE_BITS)).bitwiseOR(kept).bitwiseXOR(F.bitwise_not(v).bitwiseAND(kept)),
            )
        )

    def fill(b: Column) -> Column:
        return _let(
            F.array_compact(b),
            lambda filled: F.transform(
                b, lambda v, i: F.coalesce(v, *(probe(b, i, attempt) for attempt in range(PROBES)), best(filled, i))
            ),
        )

    return _let(bins, fill)


def _pack(bins: Column) -> Column:
    def word(b: Column, w: Column) -> Column:
        return F.aggregate(
            F.slice(b, w * BINS_A_WORD + 1, BINS_A_WORD),
            F.lit(0).cast("long"),
            lambda packed, v: F.shiftleft(packed, KEPT_BITS).bitwiseOR(v.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))),
        )

    return _let(bins, lambda b: F.transform(F.sequence(F.lit(0), F.lit(BINS // BINS_A_WORD - 1)), lambda w: word(b, w)))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text``: an array of BINS / BINS_A_WORD 64-bit numbers.

    Words are separated by white space, and A-Z count as a-z.  A text with fewer
    words than a shingle is one shingle.  NULL, empty and blank texts have no
    shingle and the fingerprint of zeros.  Equal texts have equal fingerprints.
    """
    def of_hashes(hashes: Column) -> Column:
        nothing = F.array_repeat(F.lit(0).cast("long"), BINS // BINS_A_WORD)
        return F.when(F.size(hashes) == 0, nothing).otherwise(_pack(_fill_empty_bins(_smallest_by_bin(hashes))))

    return _let(_shingle_hashes(F.coalesce(text, F.lit("")), shingle_words), of_hashes)


def as_text(prints: Column) -> Column:
    """A fingerprint in hexadecimal, one digit a bin."""
    return F.lower(F.concat_ws("", F.transform(prints, lambda w: F.lpad(F.hex(w), 16, "0"))))


def likeness(left: Column, right: Column) -> Column:
    """The estimated Jaccard similarity (0 to 1) of the shingles of two fingerprinted texts.

    Two texts without words are alike (1); a text without words is unlike any other (0).
    """
    def unequal(a: Column, b: Column) -> Column:
        differ = a.bitwiseXOR(b)
        any_bit = differ
        for k in range(1, KEPT_BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(differ, k))
        return F.bit_count(any_bit.bitwiseAND(F.lit(_LOWEST_OF_EACH)))

    agree = 1 - F.aggregate(F.zip_with(left, right, unequal), F.lit(0), lambda n, d: n + d) / BINS
    by_chance = 1 / (1 << KEPT_BITS)
    wordless = F.forall(left, lambda w: w == 0) | F.forall(right, lambda w: w == 0)
    return (
        F.when(left == right, 1.0)
        .when(wordless, 0.0)
        .otherwise(F.greatest(F.lit(0.0), (agree - by_chance) / (1 - by_chance)))
    )
