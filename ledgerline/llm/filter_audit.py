"""Measure how document filters overlap: what each removes alone, and in every order.

A document's five filter outcomes are bits of a mask. Four follow from its own
text. The fifth, whether an earlier document has the same text, is found by
radix tries: texts are range-partitioned, and each task inserts its share into a
compressed trie whose ends hold the smallest doc_id. All that filter orders can
tell then follows from the number of documents with each mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

#: Few words, many repeated words, many capitals, symbols of markup or code, text of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITAL_PERCENT = 3
REPEATED = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(65, 91))
_SYMBOL = re.compile(rb"[#$%&*|]")

#: Bytes of text that one task holds in its trie.
TRIE_BYTES = 32 << 20
#: Characters that texts are ranged by; texts that share them are ranged by a hash.
PREFIX = 64


def own_failures(text: bytes, characters: int) -> int:
    """Mask of the filters A to D that a UTF-8 text fails. An empty text fails A only."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
              100 * capitals > MOST_CAPITAL_PERCENT * characters, _SYMBOL.search(text) is not None)
    return sum(1 << bit for bit, fails in enumerate(failed) if fails)


class TrieNode:
    """A node of a compressed trie; the edge to it is ``text[start:end]``."""

    __slots__ = ("text", "start", "end", "children", "least")

    def __init__(self, text: bytes, start: int, end: int) -> None:
        self.text, self.start, self.end = text, start, end
        self.children: dict[int, TrieNode] = {}
        self.least: int | None = None


def common_length(a: bytes, a_at: int, b: bytes, b_at: int, most: int) -> int:
    """How many bytes, up to ``most``, two texts share from the given places on."""
    same, step = 0, 16
    while same < most:
        step = min(step, most - same)
        if a[a_at + same:a_at + same + step] == b[b_at + same:b_at + same + step]:
            same, step = same + step, step * 2
        elif step == 1:
            break
        else:
            step //= 2
            most = min(most, same + 2 * step + 1)
    return same


def insert(root: TrieNode, text: bytes, doc: int | None) -> TrieNode:
    """Put a text into the trie and return its end, which keeps the smallest document of that text."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = TrieNode(text, at, len(text))
            node, at = child, len(text)
            continue
        size = child.end - child.start
        same = common_length(child.text, child.start, text, at, min(size, len(text) - at))
        if same < size:
            upper = node.children[text[at]] = TrieNode(child.text, child.start, child.start + same)
            child.start += same
            upper.children[child.text[child.start]] = child
            child = upper
        node, at = child, at + same
    if doc is not None and (node.least is None or doc < node.least):
        node.least = doc
    return node


def _repeats(doc: int | None, least: int | None) -> bool:
    return least is not None and (doc is None or doc > least)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Masks of A to D. Only the first document of each text in a batch keeps its text; the others fail E."""
    for batch in batches:
        docs = batch.column(0).to_pylist()
        texts = batch.column(1).fill_null("")
        characters = pc.utf8_length(texts).to_pylist()
        texts = texts.cast(pa.large_binary()).to_pylist()
        least: dict[bytes, int | None] = {}
        own: dict[bytes, int] = {}
        for doc, text, size in zip(docs, texts, characters):
            if text not in own:
                own[text] = own_failures(text, size)
                least[text] = doc
            elif doc is not None and (least[text] is None or doc < least[text]):
                least[text] = doc
        known = [_repeats(doc, least[text]) for doc, text in zip(docs, texts)]
        masks = [own[text] | REPEATED * repeats for text, repeats in zip(texts, known)]
        kept = [None if repeats else text for text, repeats in zip(texts, known)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(masks, pa.int32()), pa.array(kept, pa.binary())],
            ["doc_id", "part", "mask", "text"])


def _mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert all texts of a task into one trie, then look at each text's end for a smaller document."""
    root, seen = TrieNode(b"", 0, 0), []
    for batch in batches:
        ends = [insert(root, text.as_buffer().to_pybytes(), doc.as_py())
                for doc, text in zip(batch.column(0), batch.column(3))]
        seen.append((batch.select([0, 1, 2]), ends))
    for rows, ends in seen:
        masks = [mask | REPEATED * _repeats(doc, end.least)
                 for doc, mask, end in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), ends)]
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(masks, pa.int32())],
                                         ["doc_id", "part", "mask"])


def failure_masks(documents: DataFrame, part: str, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id``, ``part`` and the mask of failed filters of every document.

    Within a batch only one document per text goes on to the tries, so a text
    that much of the table repeats reaches its trie a few times only. Ranges are
    cut where the texts are: by their first characters, and among texts that
    share those by a hash, so a common opening does not crowd a task.
    """
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    own = staged(read.mapInArrow(_own, "doc_id long, part string, mask int, text binary"), "filter-masks")
    firsts = own.where("text is not null")
    tries = (firsts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // trie_bytes + 1
    ranged = firsts.repartitionByRange(max(tries, own.sparkSession.sparkContext.defaultParallelism),
                                       F.substring("text", 1, PREFIX), F.xxhash64("text"))
    marked = ranged.mapInArrow(_mark_repeats, "doc_id long, part string, mask int")
    return marked.union(own.where("text is null").select("doc_id", "part", "mask"))


def _per_order(counts: list[Column], before: Column, bit: Column) -> dict[str, Column]:
    """Figures of one filter after the filters ``before`` it, from the documents per mask."""
    def total(measure: str, holds) -> Column:
        return sum(F.when(holds(mask), counts[mask][measure]).otherwise(0) for mask in range(1, 32))

    def fails(mask: int, filters: Column) -> Column:
        return F.lit(mask).bitwiseAND(filters) != 0

    removed = {name: total(measure, lambda m: fails(m, bit) & ~fails(m, before))
               for name, measure in (("removed", "n"), ("good_lost", "good"), ("toxic_lost", "toxic"))}
    return {
        "kept": counts[0]["n"] + total("n", lambda m: ~fails(m, before.bitwiseOR(bit))),
        **removed,
        "redundant": total("n", lambda m: fails(m, bit) & fails(m, before)),
        "unique_fails": total("n", lambda m: F.lit(m) == bit),
        # Of all orders, a filter comes first among a mask's k failed ones in one of k.
        "shapley": sum(F.when(fails(m, bit), counts[m]["n"] * (120 // m.bit_count())).otherwise(0)
                       for m in range(1, 32)),
    }


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Effect of every filter at every place of every filter order, per part of the documents.

    The filters fail documents with (A) under 200 words, (B) fewer distinct words
    than half of them, (C) more than 3 % capitals A-Z, (D) any of ``#$%&*|``, and
    (E) the text of a document with a smaller doc_id, in whatever part.

    Returns a row per ``part`` (value of that column, null as empty string),
    ``filter_order`` (all 120) and ``step``, with document counts: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail it too, but were gone),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed though of label quality 1, or with label toxic 1), and ``shapley``,
    the filter's removals summed over all orders.

    Null texts count as empty. A null doc_id counts as larger than all others.
    Rows with the same doc_id are not copies of each other; if ``labels`` repeats
    one, its largest marks count. Without documents there are no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    masks = failure_masks(documents, part).join(marks, "doc_id", "left")
    counts = masks.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("toxic") == 1).alias("toxic"))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("good"),
                    F.lit(0).cast("long").alias("toxic"))
    parts = counts.groupBy("part").agg(*[
        F.coalesce(F.max(F.when(F.col("mask") == m, F.struct("n", "good", "toxic"))), none).alias(f"mask_{m}")
        for m in range(32)])
    steps = [(order, step, sum(1 << FILTERS.index(f) for f in order[:step - 1]), 1 << FILTERS.index(order[step - 1]))
             for order in map("".join, permutations(FILTERS)) for step in range(1, 6)]
    steps = F.from_json(F.lit(str([dict(zip(("filter_order", "step", "before", "bit"), s)) for s in steps])),
                        "array<struct<filter_order:string,step:int,before:int,bit:int>>",
                        {"allowSingleQuotes": "true"})
    figures = _per_order([F.col(f"mask_{m}") for m in range(32)], F.col("before"), F.col("bit"))
    return staged(parts, "filter-counts").select("*", F.inline(steps)).select(
        "part", "filter_order", "step",
        *[figures[name].cast("long").alias(name) for name in (
            "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")])
