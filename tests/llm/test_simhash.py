"""Near-duplicate groups against comparing all pairs of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from filmpulse.llm.simhash import fingerprint, near_duplicates, near_pairs, gray_rank, smallest_linked


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, max_bits=2):
    """Smallest reachable id per id, by comparing everything with everything."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_documents(documents, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    rows = near_duplicates(documents).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups(prints)
    assert len({r["component_id"] for r in rows}) < len(rows)


@pytest.mark.parametrize("spread", [3, 9, 40])
def test_index_finds_every_close_pair(spread):
    rng = random.Random(spread)
    centres = [rng.getrandbits(64) for _ in range(5)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, spread))) for c in centres for _ in range(120)}
    codes = np.array(sorted(codes), np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    found = {(int(i), int(j)) for a, b in near_pairs(codes, np.array([0]), 2) for i, j in zip(a, b)}
    wanted = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes)) if int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert found == wanted
    owner = np.random.default_rng(1).permutation(len(codes))
    label = smallest_linked(owner, iter([tuple(np.array(sorted(found)).reshape(-1, 2).T)]))
    whole = groups({int(o): int(c) for o, c in zip(owner, codes)})
    assert label.tolist() == [whole[int(o)] for o in owner]


def test_long_chain_of_small_changes(spark):
    """Texts are linked over many steps although the ends differ in many bits."""
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words[i * 6] = f"new{i}"
        rows.append((100 - i, " ".join(words)))
    prints = {i: fingerprint(t.encode(), 3) for i, t in rows}
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == groups(prints)


def test_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert sorted(r["component_id"] for r in rows if r["doc_id"] is None) == [1, 21]
    assert near_duplicates(no_documents).count() == 0
