"""The Merkle manifest against a plain Python tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from filmpulse.llm.manifest import build_manifest, proof_digest, root_from, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fan_out):
    """The root over ``nodes`` and each node's proof."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            first = p - p % fan_out
            proofs[i].append(("".join(nodes[first:p]), "".join(nodes[p + 1 : first + fan_out])))
            at[i] = p // fan_out
        nodes = [sha("".join(nodes[i : i + fan_out])) for i in range(0, len(nodes), fan_out)]
    return nodes[0], proofs


def expected(rows, fan_out):
    groups = {}
    for group, key, digest in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for _, d in groups[g]], fan_out) for g in names}
    root, upper = tree([trees[g][0] for g in names], fan_out)
    return sorted(
        (repr(g), repr(k), d, trees[g][0], root, proof + above)
        for g, above in zip(names, upper)
        for (k, d), proof in zip(groups[g], trees[g][1])
    )


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_matches_a_plain_tree_with_groups_of_all_sizes(spark, rng, fan_out):
    sizes = {"hot": 300, None: 17, "": 16, "one": 1, "é": 33, "z": 2}
    rows = [(g, rng.choice([None, *range(200)]), sha(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += rows[:3]  # repeated rows
    df = spark.createDataFrame(rows, "g string, k int, d string").withColumns({c: F.lit("clash") for c in ("run", "group", "place", "digest", "proof", "root")})
    found = build_manifest(df.repartition(5), "g", ["k"], "d", fan_out).collect()
    got = sorted((repr(r["row"]["g"]), repr(r["row"]["k"]), r["row"]["d"], r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in found)
    assert got == expected(rows, fan_out)


def test_proofs_tell_changed_rows(spark, odd_documents, no_documents):
    leaf = row_digest(*(F.col(c) for c in ("doc_id", "text", "lang", "source", "n_chars")))
    rows = odd_documents.select("doc_id", "source", leaf.alias("leaf"))
    found = build_manifest(rows, "source", ["doc_id"], "leaf")
    checked = found.select(
        (root_from(F.col("row.leaf"), F.col("proof")) == F.col("root")).alias("same"),
        (root_from(F.sha2("row.leaf", 256), F.col("proof")) == F.col("root")).alias("changed"),
        proof_digest(F.col("proof")).alias("digest"),
    ).collect()
    assert len(checked) == odd_documents.count()
    assert all(r["same"] and not r["changed"] and len(r["digest"]) == 64 for r in checked)
    assert build_manifest(rows.limit(0), "source", ["doc_id"], "leaf").count() == 0
    alone = build_manifest(rows.where("doc_id = 5"), "source", ["doc_id"], "leaf").first()
    assert alone["row"]["leaf"] == alone["subroot"] == alone["root"] and alone["proof"] == []


def test_row_digest_writes_lengths_and_nulls(spark):
    row = spark.range(1).select(row_digest(F.lit("é:"), F.lit(None), F.lit(12), F.lit("")).alias("d")).first()
    assert row["d"] == sha("3:é:-2:120:")
