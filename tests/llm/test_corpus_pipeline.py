"""Every stage of the corpus pipeline on odd rows, without labels and without documents."""

import pytest
from llm_text import prose
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES

STAGE = dict(STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, documents, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[1]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name", STAGE)
def test_stages_take_odd_rows_and_empty_tables(spark, name, data_dir, odd_documents, no_documents):
    kept = STAGE[name](spark, odd_documents, data_dir)
    assert set(odd_documents.columns) <= set(kept.columns)
    assert 0 < kept.count() <= odd_documents.count()
    assert STAGE[name](spark, no_documents, data_dir).count() == 0


def test_language_stage_keeps_unlabelled_corpora_and_names_missing_languages(spark, rng, data_dir):
    # Two made-up languages that share no letters.
    rows = [(i, prose(rng, 40, ["abcde", "uvwxyz"][i % 2]), None if i < 6 else ["one", "two"][i % 2]) for i in range(40)]
    rows += [(90, "12 34", "one"), (91, None, "two"), (92, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    stage = STAGE["language"]
    assert {r["doc_id"]: r["lang"] for r in stage(spark, docs, data_dir).collect()} == {i: ["one", "two"][i % 2] for i in range(40)}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r["doc_id"], r["lang"]) for r in stage(spark, unlabelled, data_dir).collect()} == {(i, None) for i in range(40)}


def test_run_applies_every_decision(spark, data_dir, texts):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    kept = {r["doc_id"]: r["text"] for r in rows}
    assert len(kept) == len(rows) == len({r["position"] for r in rows})
    # Without text or letters, and the one that holds a benchmark item.
    assert not kept.keys() & {24, 25, 26, 1}
    # A copy of 3 has no line left.
    assert not kept.get(22)
    assert {0, 2, 3, 4, 5, 28} <= kept.keys()
    # The notice stays in its first holder only.
    assert texts[30].endswith("site") and not kept[30].endswith("site")
