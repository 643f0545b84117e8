"""Language identification: odd rows, many languages, and held-out accuracy on the sample tables."""

import os
import random

from ledgerline.llm.jobs import document_languages
from ledgerline.llm.language_id import identify_languages, learn_languages


def judged(frame, model):
    return {r.doc_id: r for r in identify_languages(frame, model).collect()}


def test_many_languages_and_odd_rows(spark):
    """Made-up languages: each draws words from its own syllables."""
    rng = random.Random(4)
    syllables = {f"l{i}": ["".join(rng.choices("abcdefghijklmnoprstuvzéß", k=2)) for _ in range(12)] for i in range(9)}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    train = spark.createDataFrame([(text(lang, 80), lang) for lang in syllables for _ in range(5)]
                                  + [(text("l0", 5), None), (None, "l0")], "text string, lang string")
    cases = {i: (lang, text(lang, 40)) for i, lang in enumerate(syllables)}
    odd = {100: None, 101: "", 102: "12 34 .. !", 103: "7" * 5000 + "a", 104: "한국어", 105: "١٢٣", 106: "¡¿«" * 40}
    frame = spark.createDataFrame([(i, t, "zz") for i, (_, t) in cases.items()] + [(i, t, "") for i, t in odd.items()],
                                  "doc_id long, text string, lang string")
    got = judged(frame, learn_languages(train))
    assert {i: got[i].lang_pred for i in cases} == {i: lang for i, (lang, _) in cases.items()}
    assert {i for i in odd if got[i].lang_pred == "und"} == {100, 101, 102, 105, 106}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in judged(frame, learn_languages(train.limit(0))).values()} == {"und"}
    assert judged(frame.limit(0), None) == {}
    assert judged(frame, learn_languages(train.where("lang = 'l3'")))[0].lang_pred == "l3"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("lang is not null")
    pairs = document_languages(spark, folder).where("held_out").join(documents, "doc_id").select("lang", "lang_pred").collect()
    assert sum(a == b for a, b in pairs) / len(pairs) > 0.97
