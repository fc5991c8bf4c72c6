"""The mixed stream keeps every source within one block of its weight."""

import math

from filmpulse.llm.mixing import FRAME_SLOTS, mix_sources


def test_less_than_one_block_from_target(spark):
    sizes = {"big": 2000, "mid": 900, "small": 300, "tiny": 60}
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))], "doc_id long, source string")
    weights = {"big": 0.5, "mid": 0.3, "small": 0.15, "tiny": 0.05}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rows = mix_sources(docs, table, block_docs=2).select("doc.doc_id", "doc.source", "position", "block").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(sum(sizes.values())))
    assert len({r["position"] for r in rows}) == len(rows)
    slots = {r["position"] // 2: r["source"] for r in rows}
    done = dict.fromkeys(sizes, 0)
    for slot in range(min(math.ceil(n / 2 / weights[s]) for s, n in sizes.items()) - 1):
        done[slots[slot]] += 1
        assert all(abs(done[s] - weights[s] * (slot + 1)) < 1 for s in sizes)


def test_uneven_weights_never_drift(spark):
    weights = {"a": 0.0104, "b": 0.3333, "c": 0.0987, "d": 0.5576}
    slots = 50_000
    docs = spark.range(slots).selectExpr(
        "id AS doc_id", "CASE WHEN id < 520 THEN 'a' WHEN id < 17185 THEN 'b' WHEN id < 22120 THEN 'c' ELSE 'd' END AS source"
    )
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rows = mix_sources(docs, table, block_docs=1).select("doc.source", "position").orderBy("position").collect()
    assert len(rows) == slots == len({r["position"] for r in rows})
    done = dict.fromkeys(weights, 0)
    for slot, row in enumerate(rows[:49_900]):
        assert row["position"] == slot
        done[row["source"]] += 1
        assert all(abs(done[s] - w * (slot + 1)) < 1 + 1e-6 for s, w in weights.items())


def test_rare_sources_share_a_lane(spark):
    rows = [(i, "main") for i in range(5000)] + [(5000 + i, f"s{i}") for i in range(40)]
    placed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), sharpness=1.0, block_docs=1)
    assert sorted(r[0] for r in placed.select("doc.doc_id").collect()) == list(range(5040))
    assert placed.where("doc.source <> 'main'").selectExpr("max(position)").first()[0] > FRAME_SLOTS


def test_odd_rows(odd_documents, no_documents):
    rows = mix_sources(odd_documents).select("doc.doc_id", "doc.block", "position").collect()
    assert len(rows) == odd_documents.count() == len({r["position"] for r in rows})
    assert mix_sources(no_documents).count() == 0
