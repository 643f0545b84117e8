"""Removed passages against a direct comparison of all windows."""

import os
import random
import re

from ledgerline.llm.repeated_passages import remove_repeats


def brute_force(texts, size=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    result = {}
    for i, found in words.items():
        gone = {k + j for k in range(len(found) - size + 1) if first[tuple(found[k:k + size])] < i
                for j in range(size)}
        result[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return result


def result(frame):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(frame).collect()}


def test_matches_comparison_of_all_windows(spark):
    """Made-up texts that share passages of every length around the limit."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]
    passages = [rng.choices(words, k=n) for n in (11, 12, 13, 14, 30, 200)]
    texts = {}
    for i in range(60):
        parts = [w for _ in range(3) for w in [*rng.choices(words, k=rng.randint(0, 30)), *rng.choice(passages)]]
        texts[i] = rng.choice([" ", "\n", "\t "]).join(parts)
    texts |= {100: None, 101: "", 102: " ", 103: texts[7], 104: "a " * 40, 105: "a " * 12, 106: "a " * 13,
              107: "A " * 13, 108: "word " * 40_000, 109: "x\x0by\x1cz"}
    frame = spark.createDataFrame([(i, t, "kept", 5) for i, t in texts.items()],
                                  "doc_id long, text string, place string, n_words int")
    assert result(frame) == brute_force(texts)
    assert {r.place for r in remove_repeats(frame).collect()} == {"kept"}


def test_empty_table_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(map(str, range(15)))
    rows = [(2, text), (2, text), (None, text)]
    got = remove_repeats(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (2, 0), (2, 0)]


def test_sample_documents(spark):
    frame = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    assert result(frame) == brute_force({r.doc_id: r.text for r in frame.collect()})
