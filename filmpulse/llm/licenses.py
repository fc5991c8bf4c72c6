"""Find license texts in documents by patience alignment.

A license in a document is rarely a literal copy: names are filled in, lines are
wrapped anew, words are lost.  Patience alignment lines the document up with a
license template: words that occur exactly once on both sides are anchors, the
longest increasing run of them is kept, and the gaps between anchors are aligned
in the same way.  The share of template words that find a partner is the
coverage.

Licenses are also written by adding to others (BSD-3-Clause holds all of
BSD-2-Clause), so words added within a match count against it, and of matches
that overlap only the best one stays.

Before aligning, a bound sorts out most templates: coverage can't exceed the
share of template words that the document holds at all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmpulse.llm.alignment import align

MIN_COVERAGE = 0.8

#: Short notices differ by a single word (the license's name), so templates with
#: fewer words must match in full, without a word between.
SHORT_TEMPLATE = 20

_SCHEMA = "doc_id long, license string, coverage double, start_word long, end_word long"

_LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words; punctuation separates them."""
    return text.translate(_LETTERS).split()


def templates() -> dict[str, str]:
    """The built-in license texts and notices by name: the files in ``license_templates``."""
    folder = resources.files("filmpulse.llm") / "license_templates"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def _needed(template: list[bytes], min_coverage: float) -> int:
    """How many words of the template must find a partner."""
    return len(template) if len(template) < SHORT_TEMPLATE else math.ceil(min_coverage * len(template))


def _dense(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretch of aligned pairs with the most pairs less words skipped in the document."""
    best, top, first, score = (0, 0), 0, 0, 0
    for i, (_, place) in enumerate(pairs):
        score -= place - pairs[i - 1][1] - 1 if i else 0
        if score <= 0:
            score, first = 0, i
        score += 1
        if score > top:
            top, best = score, (first, i + 1)
    return pairs[slice(*best)]


def find_in(words: list[bytes], template: list[bytes], min_coverage: float) -> Iterator[tuple[int, int, int]]:
    """(matched words, first word, end word) of every place in ``words`` that holds ``template``.

    Places are looked for around each occurrence of the template word that is
    rarest in the document, among those a sufficient match can't all do without.
    """
    places: dict[bytes, list[int]] = {w: [] for w in template}
    for i, word in enumerate(words):
        if word in places:
            places[word].append(i)
    needed = _needed(template, min_coverage)
    missing = len(template) - needed
    if sum(min(n, len(places[w])) for w, n in Counter(template).items()) < needed:
        return
    # One of any ``missing + 1`` template places must match; take the rarest words there.
    rarest = sorted(range(len(template)), key=lambda i: (len(places[template[i]]), i))[: missing + 1]
    short = len(template) < SHORT_TEMPLATE
    slack = 0 if short else missing + 2
    step = max(1, slack // 2)  # beginnings this close together are tried as one
    done, tried = 0, set()
    for at, offset in sorted({(p, i) for i in rarest for p in places[template[i]]}):
        start = (at - offset) // step * step
        if at < done or (short and start < done) or (start, done) in tried:
            continue
        tried.add((start, done))
        first = max(done, start - slack)
        near = words[first : start + step - 1 + len(template) + slack]
        pairs = [(i, i) for i in range(len(template))] if near == template else [] if short else _dense(align(template, near))
        if len(pairs) >= needed and len(pairs) >= min_coverage * (pairs[-1][1] - pairs[0][1] + 1):
            done = first + pairs[-1][1] + 1
            yield len(pairs), first + pairs[0][1], done


def _best(found: list[tuple[str, int, int, int, int]]) -> Iterator[tuple[str, float, int, int]]:
    """(license, coverage, first word, end word) of the matches that no better one overlaps.

    ``found`` holds (license, template words, matched words, first word, end word).
    The best match has the most matched words less those missing and added.
    """
    kept: list[tuple[int, int, int]] = []
    for score, name, size, matched, start, end in sorted(((3 * m - n - (e - s), name, n, m, s, e) for name, n, m, s, e in found), reverse=True):
        if all(score == other or end <= a or start >= b for other, a, b in kept):
            kept.append((score, start, end))
            yield name, matched / size, start, end


def _scan(batches: Iterator[pa.RecordBatch], known: dict[str, list[bytes]], min_coverage: float) -> Iterator[pa.RecordBatch]:
    vocabulary = {w for template in known.values() for w in template}
    counts = {name: Counter(template) for name, template in known.items()}
    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = words_of(text.as_py() or b"")
            held = vocabulary.intersection(words)
            found = []
            for name, template in known.items():
                needed = _needed(template, min_coverage)
                if len(words) >= needed and sum(n for w, n in counts[name].items() if w in held) >= needed:
                    found += [(name, len(template), *match) for match in find_in(words, template, min_coverage)]
            rows += [(doc_id, *match) for match in _best(found)]
        columns = list(zip(*rows)) or [()] * len(names)
        types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def find_licenses(docs: DataFrame, known: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Return one row per license notice found: ``doc_id``, ``license``, ``coverage``, ``start_word``, ``end_word``.

    ``known`` maps names to template texts (default: :func:`templates`).

    * NULL and empty texts hold no license; a template without words is never found.
    * Rows with a NULL id are reported under NULL, repeated rows once each.
    * Several notices in one text are all reported; where they overlap, only the
      best match is.  Equal templates are each found.
    * Other columns are ignored; an empty table gives an empty result.
    """
    parsed = {name: words_of(text.encode()) for name, text in (templates() if known is None else known).items()}
    parsed = {name: words for name, words in parsed.items() if words}
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        partial(_scan, known=parsed, min_coverage=min_coverage), _SCHEMA
    )
