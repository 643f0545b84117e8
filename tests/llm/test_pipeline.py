"""Every stage of the corpus pipeline on small made-up tables with odd rows, and the stages in a row."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"
QUESTION = "Which of the seven bridges over the old river was built first by the monks?"
STAGES = dict(P.STAGES)


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("bcdfglmnprst", k=2)) + draw.choice("aeiou") for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of tables: clean texts, toxic ones (by the made-up word zorkfab), copies, a leak and odd rows."""
    folder = tmp_path_factory.mktemp("corpus")
    shared = prose("shared", 60)
    texts = {i: prose(i) for i in range(60)}
    texts |= {100 + i: f"{prose(100 + i)} zorkfab zorkfab {prose(200 + i, 9)} zorkfab" for i in range(20)}
    texts |= {300: texts[5], 301: texts[5] + " end", 302: f"{prose(302)} {shared}", 303: f"{shared} {prose(303)}",
              304: f"{prose(304)} {QUESTION.upper()} {prose(305)}", 310: None, 311: "", 312: " \n", 313: "one"}
    rows = [(i, t, None, "s", None if t is None else len(t), 7) for i, t in texts.items()]
    tables = {"documents": spark.createDataFrame(rows, SCHEMA),
              "labels": spark.createDataFrame([(i, int(100 <= i < 120), 1) for i in texts], "doc_id long, toxic int, quality int"),
              "benchmark": spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string")}
    for name, table in tables.items():
        table.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def after(spark, folder, stage, documents=None):
    """Ids and texts that a stage keeps of the corpus."""
    documents = documents or spark.read.parquet(f"{folder}/documents.parquet")
    result = STAGES[stage](spark, documents, folder)
    assert result.columns == documents.columns
    return {r.doc_id: r.text for r in result.collect()}


def test_filtering_stages_drop_only_what_they_look_for(spark, corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    for stage, dropped in [("toxicity", set(range(100, 120))), ("near duplicates", {300, 301}), ("benchmark leaks", {304})]:
        assert after(spark, corpus, stage) == {i: t for i, t in texts.items() if i not in dropped}, stage


def test_repeated_passages_are_cut_from_later_documents(spark, corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    expected = texts | {300: "", 301: "end", 303: prose(303)}
    assert after(spark, corpus, "repeated passages") == expected


def test_stages_take_empty_tables(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for stage in list(STAGES)[:-1]:
        assert after(spark, corpus, stage, none) == {}
    assert STAGES["packing"](spark, none, corpus).collect() == []


def test_all_stages(spark, corpus):
    pieces = P.run(spark, corpus).collect()
    assert {p.doc_id for p in pieces} == {*range(60), 302, 303, 310, 311, 312, 313}
    assert max(p.offset + p.length for p in pieces) <= P.SEQUENCE_TOKENS
