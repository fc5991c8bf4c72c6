r"""Find personal data in whole texts with SQL functions only.

Patterns propose spans, checks confirm them, and nearby words adjust a score:

========== ============================================== ======================
kind       proposed by                                    confirmed by
========== ============================================== ======================
email      local part, ``@``, dotted domain               pattern alone
ip         four dotted numbers                            each part at most 255
card       digits with single spaces or hyphens           12 to 19 digits, Luhn
phone      ``+`` and digits with spaces, dots, ( ) -      9 to 15 digits
iban       two letters, two check digits, 11 to 30 more   mod-97 remainder 1
ssn        ``ddd-dd-dddd``                                a context word nearby
========== ============================================== ======================

Spark's ``regexp_extract_all`` gives matches without positions.  ``split`` with
the same pattern gives the text between them, so a running sum of lengths
yields every position.  The sum runs over one small row per match, grouped by
document; texts themselves are never shuffled.  All patterns use possessive
repeats and start only where a run of their characters starts, so they stay
linear on very long words.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"

#: Per kind, in report order: a cheap test that a text can hold it, the
#: pattern, the base score, and context words that raise the score.
KINDS = {
    "email": ("@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server"),
    "card": (None, r"[0-9](?:[ -]?[0-9])++", 0.7, "card|visa|credit|payment"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax"),
    "iban": (None, r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.9, "iban|account|bank"),
    "ssn": ("-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social|security"),
}

BASE_KINDS = ("email", "ip", "card", "phone")

#: Added to the score when a context word stands within CONTEXT_CHARS before
#: or after the span; spans below MIN_SCORE are not reported.
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, pair: Column) -> Column:
        digit = pair["digit"].cast("int") * F.when(pair["odd"], 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    pairs = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.struct(F.when(d == "", "0").otherwise(d).alias("digit"), (i % 2 == 1).alias("odd")),
    )
    return F.aggregate(pairs, F.lit(0), add) % 10 == 0


def iban_valid(iban: Column) -> Column:
    """Whether an IBAN without spaces leaves remainder 1 when divided by 97."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        letter = char.rlike("[A-Z]")
        value = F.when(letter, F.ascii(char) - 55).when(char == "", 0).otherwise(F.ascii(char) - 48)
        return (rest * F.when(letter, 100).when(char == "", 1).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _confirmed(kind: Column, match: Column) -> Column:
    n = F.char_length(_digits(match))
    return (
        F.when(kind == "ip", match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
        .when(kind == "card", F.when(n.between(12, 19), luhn_valid(_digits(match))).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .when(kind == "iban", iban_valid(F.replace(match, F.lit(" "), F.lit(""))))
        .otherwise(True)
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per document: ``doc_id`` and ``spans``, sorted by start and kind.

    A span is a struct of ``start``, ``rank`` (the kind's place in KINDS),
    ``kind``, ``end`` (exclusive; both count code points), ``match`` and
    ``score``.  Per kind, spans are the leftmost ones that do not overlap;
    matches that fail their check are dropped without a second try.

    * NULL and empty text have no spans, as has a text without matches: an empty list.
    * Rows that repeat both id and text give one row; a NULL id is kept as it is.
    * Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    text = F.col("text")
    found, gaps = {}, {}
    for kind, (needs, pattern, _, _) in KINDS.items():
        possible = text.rlike("[0-9]") if needs is None else F.contains(text, F.lit(needs))
        found[f"found_{kind}"] = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        gaps[f"gaps_{kind}"] = F.when(F.size(f"found_{kind}") > 0, F.split(text, pattern, -1))
    matches = F.concat(
        *(
            F.when(
                F.col(f"gaps_{kind}").isNotNull(),
                F.transform(f"found_{kind}", partial(_match, kind, F.col(f"gaps_{kind}"))),
            ).otherwise(F.array())
            for kind in KINDS
        )
    )
    # One partitioning serves the removal of repeated rows, the running sum and the last grouping.
    rows = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
        .withColumns(found)
        .withColumns(gaps)
        .select("doc_id", "version", F.explode_outer(matches).alias("m"))
        .select("doc_id", "version", "m.*")
        .repartition("doc_id", "version")
        .dropDuplicates(["doc_id", "version", "kind", "place"])
    )
    before = Window.partitionBy("doc_id", "version", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.char_length("match")).over(before)
    kind = F.col("kind")
    place_of = F.create_map(*(F.lit(x) for k in enumerate(KINDS) for x in reversed(k)))
    score = sum(F.when(kind == k, base).otherwise(0.0) for k, (_, _, base, _) in KINDS.items())
    near = reduce(
        lambda found, k: found | ((kind == k) & F.col("context").rlike(rf"(?i)\b(?:{KINDS[k][3]})")), KINDS, F.lit(False)
    )
    span = F.struct(
        (F.col("end") - F.char_length("match")).alias("start"),
        place_of[kind].alias("rank"),
        "kind",
        "end",
        "match",
        "score",
    )
    return (
        rows.withColumn("end", end)
        .withColumn("score", F.least(F.lit(1.0), score + F.when(near, CONTEXT_BONUS).otherwise(0.0)))
        .withColumn("span", F.when((F.col("score") >= MIN_SCORE) & _confirmed(kind, F.col("match")), span))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .drop("version")
    )


def _match(kind: str, gaps: Column, match: Column, i: Column) -> Column:
    """A match with the length of the gap before it and the words on both sides."""
    gap = F.get(gaps, i)
    return F.struct(
        F.lit(kind).alias("kind"),
        i.alias("place"),
        match.alias("match"),
        F.char_length(gap).alias("gap"),
        F.concat_ws(" ", F.right(gap, F.lit(CONTEXT_CHARS)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS))).alias("context"),
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
