"""Filter audit against applying the filters one after another, in every order."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from ledgerline.llm.filter_audit import TrieNode, audit_filters, common_length, failure_masks, insert


def failed(doc, docs):
    text = docs[doc][0] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
        "E": any(other < doc and (t or "") == text for other, (t, _) in docs.items())}.items() if fails}


def brute_force(docs, labels):
    fails = {doc: failed(doc, docs) for doc in docs}
    rows, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {lang or "" for _, lang in docs.values()}:
            left = here = {d for d, (_, lang) in docs.items() if (lang or "") == part}
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in fails[d]}
                shapley[part, name] += len(gone)
                rows[part, order, step] = [
                    len(left - gone), len(gone), len({d for d in here - left if name in fails[d]}),
                    len({d for d in here if fails[d] == {name}}),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
                left = left - gone
    return {(p, o, s): (*r, shapley[p, o[s - 1]]) for (p, o, s), r in rows.items()}


def made_up_documents():
    """Made-up texts around every limit, with copies across parts, nulls and a shared opening."""
    rng = random.Random(4)
    opening = "The same long opening that very many documents of this made-up table begin with, to the letter. "
    texts = [None, "", "short", "Short", "a # b", "x " * 199, "x " * 200, "é" * 99 + "ABC", "é" * 96 + "ABC",
             opening + "$", " ".join(map(str, range(200))), " ".join(map(str, range(100))) * 2, "w " * 300_000]
    texts += [opening + " ".join(rng.choices("abcdefgh", k=rng.choice([3, 250]))) for _ in range(20)]
    texts += [" ".join(f"{rng.choice('aAb')}{rng.randrange(400)}" for _ in range(260)) for _ in range(20)]
    docs = {i: (rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in rng.sample(range(1000), 150)}
    return docs, {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in docs if rng.random() < 0.6}


def test_matches_filters_applied_in_turn(spark):
    docs, labels = made_up_documents()
    frame = spark.createDataFrame([(i, t, lang, 5) for i, (t, lang) in docs.items()],
                                  "doc_id long, text string, lang string, mask int").repartition(7)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(frame, marks).collect()}
    assert got == brute_force(docs, labels)


def test_odd_rows(spark):
    """Repeated and null ids: only a smaller doc_id makes a text a copy. An empty table gives no rows."""
    docs = spark.createDataFrame([(4, "t"), (4, "t"), (None, "t"), (9, "t"), (None, "u"), (None, "u")],
                                 "doc_id long, text string").withColumn("lang", F.lit("x"))
    repeated = sorted((r.doc_id or 0, r.mask >= 16) for r in failure_masks(docs.repartition(3), "lang").collect())
    assert repeated == [(0, False), (0, False), (0, True), (4, False), (4, False), (9, True)]
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs.where("false"), marks).collect() == []


def test_trie_keeps_the_smallest_document_of_each_text():
    rng = random.Random(8)
    texts = ["".join(rng.choices("ab", k=rng.randrange(12))).encode() * rng.choice([1, 30]) for _ in range(3000)]
    root = TrieNode(b"", 0, 0)
    docs = rng.sample(range(10_000), len(texts))
    ends = [insert(root, text, doc) for text, doc in zip(texts, docs)]
    least = {}
    for text, doc in zip(texts, docs):
        least[text] = min(doc, least.get(text, doc))
    assert [end.least for end in ends] == [least[text] for text in texts]


def test_common_length():
    rng = random.Random(1)
    for _ in range(500):
        same = rng.randrange(200)
        a = "x" * same + "a" * rng.randrange(60)
        b = "x" * same + "b" * rng.randrange(60)
        most = min(len(a), len(b))
        assert common_length(b"__" + a.encode(), 2, b.encode(), 0, most) == min(same, most)
