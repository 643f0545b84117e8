"""Remove passages that an earlier document already has.

A passage counts as repeated from 13 consecutive words on. Comparing all windows
of 13 words would shuffle the corpus many times over, so windows are first
represented by an anchor: the five-word shingle with the smallest hash among the
nine that a window holds. Equal windows have equal anchors and neighbouring
windows mostly share one. Only windows whose anchor occurs in two documents are
compared themselves, by their full hash.

A suffix automaton of the corpus would answer the same question, but it grows
with the corpus, cannot be broadcast, and every shard of it would have to meet
every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import WordSlice, window_hashes, word_slices

WINDOW_WORDS = 13
ANCHOR_WORDS = 5


def _window_anchors(part: WordSlice, size: int) -> np.ndarray:
    """Anchor of every window of ``size`` words, windows across rows included."""
    shingles = window_hashes(part.hashes, ANCHOR_WORDS)
    span, width = size - ANCHOR_WORDS + 1, 1
    least = shingles
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    return np.minimum(least[:len(shingles) - span + 1], least[span - width:]) if len(shingles) >= span \
        else np.empty(0, np.uint64)


def _rows_of_windows(part: WordSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of the windows that lie within one row."""
    rows = np.repeat(np.arange(part.rows), np.diff(part.bounds))
    at = np.flatnonzero(rows[:len(rows) - size + 1] == rows[size - 1:]) if len(rows) >= size \
        else np.empty(0, np.int64)
    return at, rows[at]


def _anchor_rows(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1)):
                at, rows = _rows_of_windows(part, size)
                if not len(at):
                    continue
                anchors = _window_anchors(part, size)[at]
                first = np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]
                anchors, rows = anchors[first], rows[first]
                order = np.argsort(anchors, kind="stable")
                anchors, rows = anchors[order], rows[order]
                first = np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]
                ids = batch.column(0).take(pa.array(part.first_row + rows[first]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(anchors[first].view(np.int64))],
                                                 ["doc_id", "anchor"])
    return find


def _window_rows(size: int):
    """Windows of each document whose anchor is among its shared ones."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2).fill_null([])
            shared = listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            limits = np.r_[0, np.cumsum(listed.value_lengths().to_numpy(zero_copy_only=False))]
            for part in word_slices(batch.column(1)):
                at, rows = _rows_of_windows(part, size)
                anchors = _window_anchors(part, size)
                cuts = np.searchsorted(rows, np.arange(part.rows + 1))
                kept = np.zeros(len(at), dtype=bool)
                for row in range(part.rows):
                    mine = np.sort(shared[limits[part.first_row + row]:limits[part.first_row + row + 1]])
                    own = anchors[at[cuts[row]:cuts[row + 1]]]
                    if len(mine) and len(own):
                        near = np.minimum(np.searchsorted(mine, own), len(mine) - 1)
                        kept[cuts[row]:cuts[row + 1]] = mine[near] == own
                at, rows = at[kept], rows[kept]
                windows = window_hashes(part.hashes, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(part.first_row + rows)),
                     pa.array((at - part.bounds[rows]).astype(np.int32)),
                     pa.array(windows[at].view(np.int64) if len(at) else np.empty(0, np.int64))],
                    ["doc_id", "place", "words"])
    return find


def _cut(size: int, fields: list[str]):
    """Drop the words that the listed windows cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            texts, counts, removed = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                gone = 0
                counts.append(len(words))
                if places.is_valid and len(places):
                    at = places.values.to_numpy(zero_copy_only=False)
                    edges = np.zeros(len(words) + size + 1, np.int64)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                    keep = np.cumsum(edges)[:len(words)] == 0
                    gone = len(words) - int(keep.sum())
                    words = compress(words, keep)
                texts.append(b" ".join(words))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64())], fields)
    return cut


def repeated_windows(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, places)``: first words of the windows that start in a document with a smaller doc_id."""
    anchors = documents.select("doc_id", "text").mapInArrow(_anchor_rows(size), "doc_id long, anchor long")
    by_anchor = Window.partitionBy("anchor").orderBy("doc_id")
    shared = (anchors.withColumn("before", F.lag("doc_id").over(by_anchor))
              .withColumn("after", F.lead("doc_id").over(by_anchor))
              .where("before is not null or after is not null")
              .groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")))
    # Joined like the final step, with all rows and columns, so that one shuffle of the texts serves both.
    windows = documents.join(shared, "doc_id", "left").select("doc_id", "text", "shared", "rest").mapInArrow(
        _window_rows(size), "doc_id long, place int, words long")
    return (windows.withColumn("first_id", F.first("doc_id").over(Window.partitionBy("words").orderBy("doc_id")))
            .where("first_id < doc_id").groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def remove_repeats(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the words of passages that an earlier document has.

    ``documents`` needs ``doc_id`` and ``text``; other columns are kept. A word
    goes if one of the ``size``-word windows that cover it also starts in a
    document with a smaller doc_id; windows are compared in the input, not in
    what is left. ``kept_text`` has the remaining words joined by one space,
    ``n_words`` and ``n_removed`` count them; input columns of these names are
    replaced. ``text`` stays as it was.

    A null text has no words. Rows with a null doc_id or fewer than ``size``
    words lose nothing. Rows that repeat a doc_id are not compared with each
    other. An empty table gives an empty table.
    """
    made = ("kept_text", "n_words", "n_removed")
    others = [c for c in documents.columns if c not in made]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.struct(*(F.col(f"`{c}`") for c in others if c != "text")).alias("rest"))
    marked = rows.join(repeated_windows(rows, size), "doc_id", "left").select(
        F.struct("rest", "text").alias("row"), "text", "places")
    row_type = marked.schema["row"].dataType.simpleString()
    cut = marked.mapInArrow(_cut(size, ["row", *made]),
                            f"row {row_type}, kept_text string, n_words long, n_removed long")
    return cut.select(*(F.col("row.text") if c == "text" else F.col("row.rest")[c].alias(c) for c in others), *made)
