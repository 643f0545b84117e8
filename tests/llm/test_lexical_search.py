"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import lexical_search
from ledgerline.llm.lexical_search import Postings, best_documents, rank_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = {d: Counter(terms(t)) for d, t in docs.items() if terms(t)}
    n_docs, n_terms = len(counts), sum(map(Counter.total, counts.values()))
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), doc))
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(rows)


@pytest.mark.parametrize("postings", [1 << 19, 500])
def test_matches_scoring_every_document(spark, monkeypatch, postings):
    """Made-up documents: copies that tie, rare and common words, null, empty and very long texts."""
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", 40)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 4))) for _ in range(300)]
    chances = [1 / (i + 1) for i in range(300)]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, chances, k=rng.choice([3, 30, 200]))) for _ in range(150)]
    docs = {i: rng.choice(texts) for i in rng.sample(range(5000), 400)}
    docs |= {6000: None, 6001: "", 6002: "?!", 6003: "Aa " * 100_000, 6004: "É é"}
    items = {i: " ".join(rng.choices(words, k=rng.choice([1, 8, 30]))).upper() for i in range(12)}
    items |= {20: None, 21: "", 22: "nowhere", 23: texts[0]}
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, score int")
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert sorted(map(tuple, rank_documents(frame, asked).collect())) == brute_force(docs, items, 10)


def test_few_documents_are_scored_when_one_list_decides():
    """Copies of the best score are found from the smallest doc_id on, without visiting the others."""
    n = 50_000
    docs, places = np.arange(n) * 3, np.arange(n)
    both = Postings.of(docs, np.r_[np.zeros(n, np.int64), np.ones(n, np.int64)], np.r_[places, places],
                       np.r_[np.full(n, 7), np.where(places % 10 == 4, 9, 1)])
    found, scores = best_documents(both, np.array([0, 1]), np.array([1, 1]), 3)
    assert found.tolist() == [12, 42, 72] and scores.tolist() == [16, 16, 16]


def test_odd_rows(spark):
    """Repeated documents are ranked each, repeated items are one query, and empty tables give no rows."""
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "a"), (5, "b a"), (None, "c")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in rank_documents(docs, items).collect()] == [(5, 1, 1), (5, 2, 1)]
    assert rank_documents(docs.where("false"), items).collect() == []
    assert rank_documents(docs, items.where("false")).collect() == []
