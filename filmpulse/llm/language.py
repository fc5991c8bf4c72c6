"""Identify the language of texts by cross-parsing entropy.

A text is cut greedily into phrases, each the longest piece that occurs
somewhere in a language's sample text.  Text of the same language needs few,
long phrases; foreign text needs many short ones.  The language with the fewest
phrases per letter wins.

Samples are held as suffix automata, which accept every piece of their text.
Their transition tables are NumPy arrays, so many stretches of text walk
through all languages at once, one letter per step.  Long texts are cut into
stretches of STRETCH letters for that; every language pays for a cut alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"

#: Bounds of the learned sample: letters over all languages together, texts per
#: language, letters per text.  They bound the model (about 100 MB of tables).
SAMPLE_LETTERS = 240_000
SAMPLE_TEXTS = 200
SAMPLE_TEXT_LETTERS = 2_000

#: The most frequent letters have a code of their own, all others share one.
#: Code 0 is anything between words.
ALPHABET = 64
OTHER_LETTER = ALPHABET - 1

STRETCH = 256
LETTERS_AT_ONCE = 2_000_000


def suffix_automaton(codes: list[int]) -> np.ndarray:
    """Transition table (state, code) -> state of the automaton of all pieces of ``codes``.

    State 0 is the start; 0 as a target means that there is no such piece.
    """
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for code in codes:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in steps[at]:
            steps[at][code] = new
            at = link[at]
        if at >= 0:
            target = steps[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(code) == target:
                    steps[at][code] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    table = np.zeros((len(steps), ALPHABET), np.int32)
    for state, out in enumerate(steps):
        table[state, list(out)] = list(out.values())
    return table


@dataclass
class LanguageModel:
    """What the samples taught: letter codes, and all automata in one table."""

    languages: list[str]
    letter_codes: np.ndarray
    table: np.ndarray
    starts: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, str]) -> LanguageModel:
        """Build the model from sample text per language."""
        counts = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        letter_codes = np.array([OTHER_LETTER if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint8)
        for code, (letter, _) in enumerate(counts.most_common(ALPHABET - 2), 1):
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    letter_codes[ord(form)] = code
        model = cls(sorted(samples), letter_codes, np.zeros((0, ALPHABET), np.int32), np.zeros(0, np.int64))
        codes = [model.encode(samples[name])[0].tolist() for name in model.languages]
        # An automaton has at most two states a letter, and one more.  Each is put in its
        # place as soon as it is built, and rows that none needs never take memory.
        model.table = np.zeros((sum(2 * len(c) + 1 for c in codes), ALPHABET), np.int32)
        model.starts = np.zeros(len(codes), np.int64)
        end = 0
        for i, letters in enumerate(codes):
            table = suffix_automaton(letters)
            # A missing step stays 0 in the joined table: no state can lead back to a start.
            np.add(table, np.int32(end), out=model.table[end : end + len(table)], where=table > 0)
            model.starts[i] = end
            end += len(table)
        model.table = model.table[:end]
        return model

    def encode(self, text: str) -> tuple[np.ndarray, int]:
        """Letter codes of ``text`` with one 0 between words, and the number of letters."""
        codes = self.letter_codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        letter = codes > 0
        return codes[letter | np.append(False, letter[:-1])], int(letter.sum())

    def phrases(self, stretches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases (stretch, language) that each row of ``stretches`` needs."""
        n = len(self.starts)
        start = np.tile(self.starts, len(stretches))
        state, count = start.copy(), np.zeros(len(start), np.int64)
        flat = self.table.reshape(-1)
        order = np.argsort(-lengths, kind="stable")  # longest first: the rows still going on are a prefix
        left = np.searchsorted(-lengths[order], -np.arange(stretches.shape[1]), side="left")
        for step in range(stretches.shape[1]):
            live = left[step] * n
            if not live:
                break
            code = np.repeat(stretches[order[: left[step]], step], n).astype(np.int64)
            to = flat[state[:live] * ALPHABET + code].astype(np.int64)
            cut = to == 0
            count[:live] += cut | (state[:live] == start[:live])  # an unknown letter is a phrase of its own
            again = flat[start[:live][cut] * ALPHABET + code[cut]]
            to[cut] = np.where(again > 0, again, start[:live][cut])
            state[:live] = to
        out = np.empty((len(stretches), n), np.int64)
        out[order] = count.reshape(-1, n)
        return out

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``language`` and ``score`` of each text."""
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        totals = np.zeros((len(texts), len(self.starts)))
        rows, pieces, letters = [], [], 0

        def flush() -> None:
            lengths = np.array([len(p) for p in pieces])
            grid = np.zeros((len(pieces), STRETCH), np.uint8)
            grid[np.arange(STRETCH) < lengths[:, None]] = np.concatenate(pieces)
            np.add.at(totals, rows, self.phrases(grid, lengths))

        for i, text in enumerate(texts):
            codes, n_letters = self.encode(text or "")
            if not n_letters or not len(self.starts):
                continue
            for part in range(0, len(codes), STRETCH):
                rows.append(i)
                pieces.append(codes[part : part + STRETCH])
                letters += STRETCH
                if letters >= LETTERS_AT_ONCE:
                    flush()
                    rows, pieces, letters = [], [], 0
        if pieces:
            flush()
        for i in np.flatnonzero(totals.any(axis=1)):
            shares = 1 / totals[i]
            best = int(np.argmax(shares))
            languages[i], scores[i] = self.languages[best], shares[best] / shares.sum()
        return pd.DataFrame({"language": languages, "score": scores})


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample of ``labelled``.

    Per language the sample takes up to SAMPLE_TEXTS texts in the order of a
    hash, SAMPLE_TEXT_LETTERS characters of each; rows without text or language
    teach nothing.
    """
    order = Window.partitionBy("lang").orderBy("draw", "text")
    rows = (
        labelled.where("lang is not null and text is not null")
        .select("lang", F.left("text", F.lit(SAMPLE_TEXT_LETTERS)).alias("text"), F.xxhash64("text").alias("draw"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_TEXTS)
        .groupBy("lang")
        .agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text"))
        .collect()
    )
    each = SAMPLE_LETTERS // max(1, len(rows))
    return LanguageModel.learn({row["lang"]: row["text"][:each] for row in rows})


def language_of(model: LanguageModel, text: Column, spark) -> Column:
    """A struct of ``language`` (a learned name, or ``und`` if a text is NULL or has no letter) and
    ``score`` (0 to 1: the winner's share of all languages' inverse phrase counts; 0 for ``und``).

    The model is broadcast once; SAMPLE_LETTERS bounds its size.  A model that
    learned nothing answers ``und``.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.tolist())

    # So marked, it runs once where a plan both filters by the result and returns it.
    return predict.asNondeterministic()(text)
