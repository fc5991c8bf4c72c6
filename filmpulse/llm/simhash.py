"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint of its word shingles; texts that differ
little have fingerprints that differ in few bits.  Documents with fingerprints
at most ``max_bits`` apart are linked, and linked documents form a group.

Finding the links without comparing all pairs:

1. Equal fingerprints are first reduced to one row (``min(doc_id)``), so any
   number of exact copies costs one index entry.
2. The 64 bits are cut into ``max_bits + 4`` blocks.  Two fingerprints within
   ``max_bits`` agree in at least four blocks, so each fingerprint is dealt out
   once per choice of four blocks, keyed by the bits of those blocks.  These
   shared masked patterns are the top level of the index.  With two allowed
   bits, at most 22 bits stay free below a pattern, so no group can exceed four
   million fingerprints (32 MB), whatever the corpus holds.
3. Within a task the fingerprints of each pattern are sorted by Gray rank, in
   which neighbours differ in few bits.  Runs of them share further bit
   patterns, which are factored into upper nodes, level by level.  A search
   walks down from the pattern, adds up the differences to each node's new
   bits, and drops the whole node once they exceed ``max_bits``.
4. A task links what it found into a star per local group instead of returning
   all pairs; :func:`connected_components` joins these stars.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmpulse.llm.components import connected_components
from filmpulse.workspace import pin

SEED = 42
KEPT_BLOCKS = 4

#: Children per index node, searches that run together, and rows that a task
#: gathers before it searches (plus the rest of the last pattern).
FAN_OUT = 16
SEARCHES = 4096
ROWS_AT_ONCE = 500_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space, A-Z counts as a-z.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
        signed = np.array(prints, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed)], ["doc_id", "fingerprint"])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, firsts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The index above ``codes``, leaves first: per level the bits all codes below a node share, as
    (mask, value), and the position of its first child.  ``firsts``: where each pattern's codes start."""
    full = np.full(len(codes), ~np.uint64(0))
    levels = [(full, codes, np.arange(len(codes) + 1))]
    all_set, any_set = codes, codes
    while len(all_set) > len(firsts):
        sizes = np.diff(np.append(firsts, len(all_set)))
        place = np.arange(len(all_set)) - np.repeat(firsts, sizes)
        starts = np.flatnonzero(place % FAN_OUT == 0)
        all_set = np.bitwise_and.reduceat(all_set, starts)
        any_set = np.bitwise_or.reduceat(any_set, starts)
        levels.append((~(all_set ^ any_set), all_set, np.append(starts, len(place))))
        firsts = np.searchsorted(starts, firsts)
    return levels


def near_pairs(codes: np.ndarray, firsts: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of codes at most ``max_bits`` apart that start in the same pattern.

    ``codes`` are sorted by Gray rank within each pattern; pairs come in parts.
    """
    levels = _levels(codes, firsts)
    pattern = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(codes))))
    for start in range(0, len(codes), SEARCHES):
        query = np.arange(start, min(start + SEARCHES, len(codes)))
        node = pattern[query]
        known, apart = np.zeros(len(query), np.uint64), np.zeros(len(query), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            mask, value, first = levels[depth]
            apart = apart + np.bitwise_count((codes[query] ^ value[node]) & mask[node] & ~known)
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
            known = mask[node]
            if depth:
                children = first[node + 1] - first[node]
                ends = np.cumsum(children)
                below = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - children, children)
                node = np.repeat(first[node], children) + below
                query, apart, known = (np.repeat(x, children) for x in (query, apart, known))
        later = node > query
        yield query[later], node[later]


def smallest_linked(owner: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each position, the smallest ``owner`` reachable over the pairs."""
    parent = np.arange(len(owner))

    def root(x: np.ndarray) -> np.ndarray:
        top = parent[x]
        while (up := parent[top]).tobytes() != top.tobytes():
            top = up
        parent[x] = top
        return top

    for i, j in pairs:
        while len(i):
            a, b = root(i), root(j)
            apart = a != b
            i, j, a, b = (x[apart] for x in (i, j, a, b))
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
    top = root(np.arange(len(owner)))
    label = owner.copy()
    np.minimum.at(label, top, owner)
    return label[top]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints under the same pattern; the rows come sorted by pattern."""

    def search(pattern: np.ndarray, codes: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(codes), pattern))
        pattern, codes, owner = pattern[order], codes[order], owner[order]
        new = np.append(True, pattern[1:] != pattern[:-1])
        alone = new & np.append(new[1:], True)
        pattern, codes, owner, new = (x[~alone] for x in (pattern, codes, owner, new))
        label = smallest_linked(owner, near_pairs(codes, np.flatnonzero(new), max_bits)) if len(codes) else owner
        moved = label != owner
        return pa.RecordBatch.from_arrays([pa.array(owner[moved]), pa.array(label[moved])], ["a", "b"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        held.append(
            (
                batch.column("pattern").to_numpy(zero_copy_only=False),
                batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64),
                batch.column("owner").to_numpy(zero_copy_only=False),
            )
        )
        if sum(len(x[0]) for x in held) >= ROWS_AT_ONCE:
            rows = [np.concatenate(x) for x in zip(*held)]
            last = np.searchsorted(rows[0], rows[0][-1])  # the last pattern may go on
            if last:
                yield search(*(x[:last] for x in rows))
            held = [tuple(x[last:] for x in rows)]
    if held:
        yield search(*(np.concatenate(x) for x in zip(*held)))


def block_masks(max_bits: int) -> list[int]:
    """Masks that keep four of ``max_bits + 4`` blocks of the 64 bits."""
    edges = np.linspace(0, 64, max_bits + KEPT_BLOCKS + 1).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(blocks, KEPT_BLOCKS)]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_bits`` apart, the document itself included.

    * NULL, empty and blank texts have fingerprint 0 and are linked like any other.
    * A row with a NULL id never names a group; its ``component_id`` is that of
      equal fingerprints with an id, else NULL.
    * Repeated rows are returned as often as they occur.
    * Other columns are ignored; an empty table gives an empty result.
    """
    prints = pin(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
            partial(_fingerprints, shingle_words=shingle_words), "doc_id long, fingerprint long"
        ),
        "fingerprints",
    )
    owners = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("owner"))
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    # The pattern is a hash of the mask and its bits; should two patterns ever
    # share one, the index only compares a few fingerprints more.
    dealt = owners.select("owner", "fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask")).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("pattern"), "fingerprint", "owner"
    )
    links = (
        dealt.repartition("pattern")
        .sortWithinPartitions("pattern")
        .mapInArrow(partial(_links, max_bits=max_bits), "a long, b long")
    )
    groups = owners.join(connected_components(links), F.col("owner") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "owner").alias("component_id")
    )
    return prints.join(pin(groups, "groups"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
