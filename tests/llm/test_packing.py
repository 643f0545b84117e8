"""Packed sequences: every token once, no gaps, few sequences; ids equal the tokenizer's own."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.packing import pack, packing_plan
from ledgerline.llm.tokens import token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_of_ids(spark):
    """Made-up texts with signs, contractions, special token names and a very long word."""
    texts = {1: None, 2: "", 3: " \n", 4: "Don't, I'd say: 'S'. x.'s a1b22 (É) <|endoftext|> <|EndOfText|>",
             5: "word, " * 9000, 6: "x" * 30_000, 7: "Σας ΟΔΟΣ é İ z\x1cy", 8: "a." * 400, 9: "a." * 400}
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, offset int")
    rows = pack(token_pieces(frame, FILE, 512), 512).collect()
    tokenizer = Tokenizer.from_file(FILE)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got[r.doc_id]) and r.length * 4 == len(r.ids)
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    check_layout(rows, 512)


def check_layout(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_every_piece_placed_in_few_sequences(spark):
    rng = random.Random(1)
    lengths = [min(100, int(rng.expovariate(0.03)) + 1) for _ in range(5000)] + [60] * 300
    frame = spark.createDataFrame([(i // 3, i % 3, n, "x") for i, n in enumerate(lengths)],
                                  "doc_id long, piece int, length long, slice string")
    rows = pack(frame, 100).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in rows) == sorted(
        (i // 3, i % 3, n) for i, n in enumerate(lengths))
    assert check_layout(rows, 100) <= math.ceil(sum(lengths) / 100) + 2


def test_plan_fills_exactly_where_it_can():
    counts = np.zeros(11, np.int64)
    counts[[7, 2, 1, 5, 10]] = [3, 2, 4, 2, 5]
    plan = packing_plan(counts)
    assert sum(p.times for p in plan) == 9
    assert sum(p.times * sum(p.lengths) for p in plan) == int((counts * np.arange(11)).sum())


def test_empty_table_and_misfits(spark):
    schema = "doc_id long, piece int, length long"
    assert pack(spark.createDataFrame([], schema), 8).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        pack(spark.createDataFrame([(1, 0, 9)], schema), 8)
