"""Lexicon scoring on made-up words, and held-out accuracy on the sample tables."""

import os
import random
import time

from pyspark.sql import functions as F

from ledgerline.llm.jobs import toxicity_scores
from ledgerline.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity, weigh


def test_folding_and_exceptions():
    automaton = Lexicon({" zork": 2.0, " bad ": 1.0}, frozenset({" zorkmid "})).automaton()
    for text, weight in [("You ZORKS!", 2), ("z0rk", 2), ("zоrk", 2), ("a zorkmid, zorks", 2), ("bad-bad", 2),
                         ("badly", 0), ("azork", 0), ("", 0), (None, 0), ("in 2007", 0)]:
        assert weigh(automaton, fold(text)) == weight, text


def test_scores_equal_a_comparison_of_all_hits():
    draw = random.Random(5)
    for _ in range(200):
        weights = {"".join(draw.choices("ab ", k=draw.randint(1, 3))): float(draw.randint(1, 5)) for _ in range(4)}
        exceptions = frozenset("".join(draw.choices("ab ", k=draw.randint(2, 5))) for _ in range(3)) - set(weights)
        text = "".join(draw.choices("ab ", k=60))
        spans = [(i, i + len(e)) for e in exceptions for i in range(60) if text.startswith(e, i)]
        plain = sum(w for t, w in weights.items() for i in range(60) if text.startswith(t, i)
                    and not any(a <= i and i + len(t) <= b for a, b in spans))
        assert weigh(Lexicon(weights, exceptions).automaton(), text) == plain


def test_many_exceptions_take_linear_time():
    automaton = Lexicon({" zork": 2.0}, frozenset({" zorkmid "})).automaton()
    started = time.process_time()
    assert weigh(automaton, fold("zorkmid " * 50_000 + "zorks")) == 2
    assert time.process_time() - started < 1


def test_learned_terms_and_odd_rows(spark):
    rows = [(i, f"plain words number {chr(97 + i % 26)} zorkmid", 0) for i in range(60)]
    rows += [(100 + i, f"plain zork{chr(97 + i % 3)} words", 1) for i in range(20)] + [(200, None, 1), (201, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(frame, learn_lexicon(frame, frame)).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[100 + i] for i in range(20)) >= 0.3 > max(scores[i] for i in range(60))
    assert scores[200] == scores[201] == min(scores.values())
    assert score_toxicity(frame.limit(0), learn_lexicon(frame.limit(0), frame.limit(0))).collect() == []


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic is not null")
    judged = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    counts = dict(judged.groupBy(F.concat_ws(">", "toxic", "predicted")).count().collect())
    assert counts["1>1"] / (counts["1>1"] + counts.get("1>0", 0)) > 0.9
    assert counts.get("0>1", 0) / counts["0>0"] < 0.02
