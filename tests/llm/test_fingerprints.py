"""SimHash groups against a comparison of all pairs of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm.fingerprints import close_pairs, fingerprint_groups, fingerprint_links


def brute_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    size = min(3, len(words))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(values):
    """Smallest key that each key reaches over values at most two bits apart."""
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, a in values.items():
            for j, b in values.items():
                if label[j] < label[i] and (a ^ b).bit_count() <= 2:
                    label[i], changed = label[j], True
    return label


def test_matches_all_pairs_comparison(spark):
    """Made-up documents: copies, edited copies, short, empty and null texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghé", k=rng.randint(1, 6))) for _ in range(300)]
    texts = {}
    for base in range(15):
        original = rng.choices(words, k=rng.choice([5, 60, 2500]))
        for copy in range(8):
            changed = [w.upper() if w.isascii() and rng.random() < 0.1 else w for w in original]
            for _ in range(copy // 2):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts[base * 10 + copy] = rng.choice([" ", "\n", " \t"]).join(changed)
    texts |= {900: None, 901: "", 902: " \n", 903: "One two", 904: "one  TWO", 905: "É", 906: "é",
              907: "word " * 20_000}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                 "doc_id long, text string, component_id string")
    values = {i: brute_fingerprint(t) for i, t in texts.items()}
    groups = smallest_reachable(values)
    assert len(set(groups.values())) < len(set(values.values()))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(rows).collect()} == {
        i: (f"{v:016x}", groups[i]) for i, v in values.items()}


@pytest.mark.parametrize("most", [1 << 15, 40])
def test_full_tries_are_joined_in_parts(spark, most):
    """Fingerprints that share most bits fill one trie; cutting it up loses no link."""
    rng = random.Random(11)
    values = list({rng.getrandbits(13) << 40 | 7 for _ in range(400)})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = {(r.a, r.b) for r in fingerprint_links(frame, most=most).collect()}
    assert all((a ^ b).bit_count() <= 12 and a != b for a, b in links)
    wanted = smallest_reachable({v: v for v in values})
    label = {v: v for v in values}
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == wanted


def test_trie_join_finds_every_close_pair():
    values = np.unique(np.random.default_rng(2).integers(0, 1 << 12, 900, dtype=np.uint64) << np.uint64(30))
    n = len(values)
    got = {tuple(sorted(p)) for p in zip(*map(np.ndarray.tolist, close_pairs(values, np.array([[0], [n], [0], [n]]), 2)))}
    assert got == {(i, j) for i in range(n) for j in range(i + 1, n)
                   if (int(values[i]) ^ int(values[j])).bit_count() <= 2}


def test_odd_rows(spark):
    """Repeated ids are grouped by text, null ids never name a group, an empty table stays empty."""
    rows = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (3, "x y z w"), (None, "a b c"), (None, "q r s t u")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in fingerprint_groups(rows).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3), (3, 3)]
    assert fingerprint_groups(rows.where(F.lit(False))).collect() == []
