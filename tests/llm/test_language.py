"""Language identification by the number of phrases."""

import random

from pyspark.sql import functions as F

from filmpulse.llm.language import STRETCH, LanguageModel, language_of, learn_languages
from llm_text import prose

LETTERS = {"aa": "aeioukl", "bb": "rstnmeo", "cc": "дежзийк"}


def plain_phrases(text, sample):
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_match_plain_search(rng):
    samples = {name: prose(rng, 60, letters) for name, letters in LETTERS.items()}
    model = LanguageModel.learn(samples)
    import numpy as np

    for text in [prose(rng, 12, "aeioukl"), prose(rng, 9, "aertno"), samples["bb"][:90]]:
        codes, _ = model.encode(text)
        counts = model.phrases(codes[None, :STRETCH], np.array([len(codes)]))[0]
        assert counts.tolist() == [plain_phrases(text, samples[name]) for name in model.languages]


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice([6, 40, 900]), LETTERS[lang]), lang) for i, lang in enumerate(list(LETTERS) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "", "bb"), (902, "12 !? 3", None)], "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id % 3 <> 1 or doc_id >= 900").where("doc_id < 120"))
    assert learn_languages(docs.limit(0)).predict(["text"])["language"].tolist() == ["und"]
    model = learn_languages(docs.where("doc_id < 120"))
    got = docs.where("doc_id >= 120").select("lang", "doc_id", language_of(model, F.col("text"), spark).alias("g")).collect()
    assert all(r["g"]["language"] == ("und" if r["doc_id"] >= 900 else r["lang"]) for r in got)
    assert all(r["g"]["score"] == 0 if r["doc_id"] >= 900 else 1 / 3 < r["g"]["score"] <= 1 for r in got)
