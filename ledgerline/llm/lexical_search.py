"""Rank documents for queries by the words they share, without scoring every document.

Documents are dealt into blocks with a posting list per query term. A sparse
table over each list tells the largest impact within any range of it. A query
starts with one interval of all documents of a block; the summed largest
impacts bound what any document of an interval can score. The most promising
intervals are split at a document of largest impact, which is scored exactly,
until no interval can reach the best scores found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

#: Letters, digits and all characters outside ASCII make up terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bits of the filter that keeps terms of no query out of the index: 128 KB, however many queries there are.
FILTER_BITS, _ROW_BITS = 1 << 20, 1 << 15
#: Postings of one block, and query terms searched in it together.
BLOCK_POSTINGS, GROUP_TERMS = 1 << 19, 1 << 16
#: Intervals split together: few at first, until there are good scores to beat.
FIRST_SPLITS, MOST_SPLITS = 16, 1024
_LAST_PLACE = (1 << 32) - 1


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in their order."""
    return text.translate(_TERM_BYTES).split()


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(item, term) for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()))
                for term in set(terms_of(text.as_py() or b""))]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()),
                                          pa.array([t for _, t in rows], pa.binary()).cast(pa.string())],
                                         ["item_id", "term"])


def _term_filter(terms: DataFrame) -> bytes:
    """A byte per filter bit that tells whether a query term has this checksum."""
    place = F.crc32(F.col("term").cast("binary")) % FILTER_BITS
    rows = (terms.select(place.alias("place")).groupBy(F.expr(f"place div {_ROW_BITS}").alias("row"))
            .agg(F.bitmap_construct_agg(F.col("place") % _ROW_BITS).alias("bits")).collect())
    wanted = np.zeros((FILTER_BITS // _ROW_BITS, _ROW_BITS), np.uint8)
    for row in rows:
        wanted[row["row"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    return wanted.tobytes()


def _index(wanted: bytes):
    """Number of terms of each document, and its counts of the terms that queries may hold."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = terms_of(text.as_py() or b"")
                lengths.append(len(words))
                found = [(t, n) for t, n in Counter(words).items() if wanted[crc32(t) % FILTER_BITS]]
                terms += [t for t, _ in found]
                counts += [n for _, n in found]
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary()).cast(pa.string())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                ["doc_id", "n_terms", "terms", "counts"])
    return index


@dataclass
class Postings:
    """Posting lists of a block, one after another, with their sparse tables.

    ``keys`` hold a posting's term and its document's place in the block.
    ``largest[k]`` holds for every posting the largest impact among it and the
    next ``2**k - 1``, with the place of the first document that has it.
    """

    docs: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray) -> "Postings":
        order = np.lexsort((places, terms))
        terms, places, impacts = terms[order], places[order], impacts[order]
        longest = int(np.bincount(terms).max()) if len(terms) else 1
        largest = np.zeros((longest.bit_length(), len(terms)), np.int64)
        if len(terms):
            largest[0] = impacts << 32 | _LAST_PLACE - places
        for k in range(1, len(largest)):
            half = 1 << k - 1
            largest[k, :-half] = np.maximum(largest[k - 1, :-half], largest[k - 1, half:])
        return cls(docs, terms << 32 | places, impacts, largest)

    def peak(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest impact of each range of postings and the place of its first document; 0 for an empty range."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        start = np.minimum(start, len(self.keys) - 1)
        best = np.maximum(self.largest[level, start], self.largest[level, np.maximum(end - (1 << level), start)])
        best = np.where(size > 0, best, 0)
        return best >> 32, _LAST_PLACE - (best & _LAST_PLACE)


def best_documents(postings: Postings, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0, ties to the smaller doc_id, and the scores."""
    docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    start = np.searchsorted(postings.keys, terms << 32)[None, :]
    end = np.searchsorted(postings.keys, terms + 1 << 32)[None, :]
    first = np.zeros(1, np.int64)
    bound, split = _bounds(postings, weights, start, end)
    splits = FIRST_SPLITS
    while True:
        open_ = bound > 0
        if len(docs) == k:
            open_ &= (bound > scores[-1]) | ((bound == scores[-1])
                                             & (postings.docs[np.minimum(first, len(postings.docs) - 1)] < docs[-1]))
        if not open_.any():
            return docs, scores
        start, end, first, bound, split = start[open_], end[open_], first[open_], bound[open_], split[open_]
        order = np.lexsort((first, -bound))
        now, later = order[:splits], order[splits:]
        splits = min(2 * splits, MOST_SPLITS)

        place = split[now]
        at = np.searchsorted(postings.keys, terms << 32 | place[:, None])
        holds = (at < end[now]) & (postings.keys[np.minimum(at, len(postings.keys) - 1)] == terms << 32 | place[:, None])
        score = np.where(holds, postings.impacts[np.minimum(at, len(postings.keys) - 1)], 0) @ weights
        docs, scores = np.r_[docs, postings.docs[place]], np.r_[scores, score]
        best = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[best], scores[best]

        halves = np.concatenate([start[now], at + holds]), np.concatenate([at, end[now]])
        half_bound, half_split = _bounds(postings, weights, *halves)
        start, end = np.concatenate([start[later], halves[0]]), np.concatenate([end[later], halves[1]])
        first = np.r_[first[later], first[now], place + 1]
        bound, split = np.r_[bound[later], half_bound], np.r_[split[later], half_split]


def _bounds(postings: Postings, weights: np.ndarray, start: np.ndarray, end: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """What a document of each interval can score at most, and where the term that adds most to it peaks."""
    impact, place = postings.peak(start, end)
    most = impact * weights
    return most.sum(axis=1), place[np.arange(len(most)), most.argmax(axis=1)]


def _search(n_docs: int, n_terms: int, k: int):
    """Search one block of documents for one group of queries."""
    def search(documents: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
        if documents.num_rows and queries.num_rows:
            documents = documents.sort_by("doc_id").combine_chunks()
            lists = documents["terms"].combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            coded = lists.flatten().dictionary_encode()
            places = np.repeat(np.arange(len(sizes)), sizes)
            counts = documents["counts"].combine_chunks().flatten().to_numpy()
            length = 10 + 90 * documents["n_terms"].to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length[places])
            postings = Postings.of(documents["doc_id"].to_numpy(), coded.indices.to_numpy().astype(np.int64),
                                   places, impacts)
            queries = queries.sort_by("item_id")
            terms = pc.index_in(queries["term"].combine_chunks(), coded.dictionary).fill_null(-1).to_numpy()
            items, weights = queries["item_id"].to_numpy(), queries["weight"].to_numpy()
            known = terms >= 0
            items, weights, terms = items[known], weights[known], terms[known].astype(np.int64)
            cuts = np.flatnonzero(np.r_[True, items[1:] != items[:-1], True]) if len(items) else [0]
            for a, b in zip(cuts, cuts[1:]):
                docs, scores = best_documents(postings, terms[a:b], weights[a:b], k)
                found.append((np.full(len(docs), items[a]), docs, scores))
        return pa.table(dict(zip(("item_id", "doc_id", "score"), map(np.concatenate, zip(*found)))))
    return search


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query.

    ``documents`` needs ``doc_id`` and ``text``, ``queries`` ``item_id`` and
    ``text``; other columns are ignored. Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score`` for all scores above 0, ties to the smaller doc_id.

    A score adds up, for each distinct term of the query, the term's rarity times
    an impact that grows with its occurrences and shrinks with the document's
    length. Rarity counts all documents; everything is in whole numbers.

    Null texts have no terms. A document without terms or doc_id takes no part.
    Rows that repeat a doc_id are ranked each; rows that repeat an item_id are one
    query with the terms of all. Without documents or queries there are no rows.
    """
    terms = staged(queries.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"),
                                                               F.col("text").cast("string").alias("text"))
                   .mapInArrow(_query_terms, "item_id long, term string").distinct(), "query-terms")
    index = staged(documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                                F.col("text").cast("string").alias("text"))
                   .mapInArrow(_index(_term_filter(terms)),
                               "doc_id long, n_terms long, terms array<string>, counts array<long>")
                   .where("n_terms > 0"), "term-counts")
    sizes = index.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms"),
                      F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("postings")).first()
    held_by = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * sizes["docs"] + 2) / (2 * F.col("df") + 1)))
    weighted = staged(terms.join(held_by, "term").select("item_id", "term", weight.alias("weight")), "query-weights")

    blocks = sizes["postings"] // BLOCK_POSTINGS + 1
    groups = weighted.count() // GROUP_TERMS + 1
    tasks = max(blocks * groups, index.sparkSession.sparkContext.defaultParallelism)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = (index.where(F.size("terms") > 0)
             .select("*", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), every(groups).alias("part"))
             .repartition(tasks, "block", "part"))
    asked = (weighted.select("*", F.pmod(F.xxhash64("item_id"), F.lit(groups)).cast("int").alias("part"),
                             every(blocks).alias("block")).repartition(tasks, "block", "part"))
    found = dealt.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        _search(sizes["docs"], sizes["terms"], k), "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
