"""Largest inner products against a comparison of all pairs."""

import math
import os
import random

from pyspark.sql import functions as F

import ledgerline.llm.vector_search as search


def brute_force(rows, every, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = {}
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            result |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return result


def result(frame, every, k):
    found = search.largest_products(frame, F.col("vec_id") % every == 0, k)
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}


def test_matches_all_pairs(spark, monkeypatch):
    """Made-up vectors of very different lengths, with ties, zeros and unusable ones, over many blocks."""
    monkeypatch.setattr(search, "VECTORS_PER_BLOCK", 16)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 8)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) * 10 ** rng.uniform(-2, 1) for _ in range(5)]) for i in range(300)]
    rows += [(400 + i, [1.0, 0.0, 0.0, 0.0, 0.01 * (i % 2)]) for i in range(40)]
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")] * 5), (503, [float("inf")] * 5), (504, [0.0] * 5),
             (505, []), (506, [2.0]), (510, [1e7] * 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert result(frame, 3, 7) == brute_force(rows, 3, 7)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, norm string"
    assert result(spark.createDataFrame([], schema), 1, 5) == {}
    rows = [(1, [1.0], "x"), (2, [2.0], "x"), (2, [2.0], "x")]
    assert result(spark.createDataFrame(rows, schema), 1, 5) == {(1, 1): (2, 8192), (2, 1): (1, 8192)}


def test_sample_vectors(spark):
    frame = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in frame.collect()]
    assert result(frame, 20, 20) == brute_force(rows, 20, 20)
