"""Near-duplicate groups against a comparison of all pairs of full shingle sets."""

import os
import random
import re

from ledgerline.llm import near_duplicates as near_duplicates_module
from ledgerline.llm.near_duplicates import links_between_groups, near_duplicates


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()}


def test_matches_all_pairs_comparison(spark):
    """Made-up documents: copies, edited copies, chains, short, empty and null texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    texts = {}
    for base in range(12):
        original = rng.choices(words, k=rng.choice([6, 40, 300]))
        for copy in range(8):
            changed = [w if rng.random() > copy * 0.006 else rng.choice(words) for w in original]
            texts[base * 10 + copy] = rng.choice([" ", "\n", " \t"]).join(changed)
    texts |= {900: None, 901: "", 902: " \n", 903: "One two", 904: "one  TWO", 905: "one two three",
              906: "É e", 907: "é e", 908: "a b b a c", 909: "b a a b c", 910: "word " * 50_000}
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                  "doc_id long, text string, component_id string")
    assert result(frame) == brute_force(texts)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_and_null_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "A b c d e f"), (None, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, False), (3, 3, True), (5, 3, False), (5, 3, False)]


def test_sample_documents(spark):
    frame = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    sample = {r.doc_id: r.text for r in frame.select("doc_id", "text").collect() if r.doc_id % 4 == 0}
    part = frame.where("doc_id % 4 = 0")
    assert result(part) == brute_force(sample)


BAND = "doc_id long, band long, sketch array<long>, keys array<long>"


def between_groups(spark, sketches, groups, texts):
    """Links over made-up documents, numbered from 1, that all share one band."""
    bands = spark.createDataFrame([(i, 7, s, [5 + i, 7, 7]) for i, s in enumerate(sketches, 1)], BAND)
    links = links_between_groups(bands, spark.createDataFrame(groups, "node long, component long"),
                                 spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string"), 0.75)
    return [tuple(sorted(r)) for r in links.collect()]


def test_a_document_left_out_meets_all_around_it(spark, monkeypatch):
    """The fourth is like the last only, whatever block each falls into."""
    texts = [f"{i} {i} {i} {i} {i}" for i in range(9)]
    texts[3] = texts[8]
    for rows in (2048, 2):
        monkeypatch.setattr(near_duplicates_module, "BLOCK_ROWS", rows)
        assert between_groups(spark, [[0] * 8] * 9, [(i, 1) for i in range(1, 10) if i != 4], texts) == [(4, 9)]


def test_groups_behind_an_unlinked_neighbour_meet(spark):
    """Nine documents, each alone: only the first and last are alike."""
    rng = random.Random(1)
    sketches = [[0] * 8, *[[rng.getrandbits(63) for _ in range(8)] for _ in range(7)], [0] * 8]
    assert between_groups(spark, sketches, [], ["a b c d e"] * 9) == [(1, 9)]


def test_one_link_per_document_leaves_a_band_of_copies(spark):
    assert len(between_groups(spark, [[0] * 8] * 200, [], ["a b c d e"] * 200)) == 199


def test_copies_that_resemble_only_their_original(spark):
    """Made-up texts: copies with another passage replaced in each, some by too much to be linked."""
    rng = random.Random(5)
    texts = {}
    for family in range(6):
        original = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        for copy in range(60):
            length = 0 if copy == 30 else 31 if copy % 2 else 43
            at = rng.randrange(300 - length)
            changed = [f"w{rng.randrange(10**6)}" for _ in range(length)]
            texts[family * 100 + copy] = " ".join(original[:at] + changed + original[at + length:])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert result(frame) == brute_force(texts)
