"""Benchmark passages with and without replaced words."""

import random

import pytest

from filmpulse.llm.decontamination import find_benchmark_passages
from llm_text import prose


@pytest.fixture(scope="module")
def benchmark_rows():
    rng = random.Random(11)
    return [(i, prose(rng, 14 + 3 * i)) for i in range(12)]


def planted(rng, items):
    """(doc_id, text, the item in it or None): copies, copies with replaced words, and clean text."""
    rows = []
    for i, (item, text) in enumerate(items):
        words = text.split()
        changed = [w if k % 9 != 4 else "changed" for k, w in enumerate(words)]
        rows += [
            (10 * i, f"{prose(rng, 30)}\n{text.upper()} {prose(rng, 40)}", item),
            (10 * i + 1, " ".join([*changed, prose(rng, 5)]), item),
            (10 * i + 2, prose(rng, 60), None),
            (10 * i + 3, " ".join([prose(rng, 20), *words[:7], prose(rng, 20)]), None),
        ]
    return rows


@pytest.mark.parametrize("block_seeds", [200_000, 100])
def test_finds_planted_passages_only(spark, rng, benchmark_rows, block_seeds):
    rows = planted(rng, benchmark_rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, item long")
    items = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    found = find_benchmark_passages(docs, items, block_seeds=block_seeds).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d, _, i in rows if i is not None}
    assert len(found) == 24 and all(r["agreement"] >= 0.8 for r in found)


def test_odd_rows(spark, odd_documents, no_documents, texts):
    items = [(1, texts[1]), (1, texts[1]), (None, texts[3]), (4, None), (5, ""), (6, "too short")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(odd_documents, items).collect()}
    assert found == {(1, 1), (None, 1), (20, 1), (3, None), (22, None)}
    assert find_benchmark_passages(no_documents, items).count() == 0
    assert find_benchmark_passages(odd_documents, items.limit(0)).count() == 0


def test_every_overlap_of_13_words_is_found_as_by_brute_force(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate([60, 40, 25, 13, 12, 11, 10, 9, 7, 5, 4, 2])]
    docs = []
    for _, text in items:
        words = text.split()
        for n in (9, 10, 12, 13, 14, 20):
            for first in {0, max(0, len(words) - n), max(0, len(words) - n) // 2}:
                docs.append(" ".join([prose(rng, rng.choice([0, 1, 6])), *words[first : first + n], prose(rng, rng.choice([0, 2, 30]))]).strip())
    rows = list(enumerate(docs))

    def overlaps(doc, item):
        """Whether the texts share 13 words in a row, or the shorter item or document stands in the other."""
        doc, item = doc.split(), item.split()
        n = len(item) if len(item) < 10 else min(13, len(item), len(doc))
        return n >= 5 and any(doc[i : i + n] == item[j : j + n] for i in range(len(doc) - n + 1) for j in range(len(item) - n + 1))

    found = find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), min_agreement=1.0
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d, doc in rows for i, item in items if overlaps(doc, item) and len(doc.split()) >= min(10, len(item.split()))}
    assert {r["item_id"] for r in found} == set(range(10))
