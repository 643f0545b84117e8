"""Identify a text's language with error-correcting output codes.

Every language has a codeword. Each bit of it is predicted by a binary
classifier that weighs letter trigrams: how much likelier they are in the
languages whose codeword has that bit. The language whose codeword fits all bit
margins best is chosen, bits that separate well counting more, so that a few
wrong bits do not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import text_buffers

TRIGRAMS = 1 << 15
SLICE_BYTES = 1 << 18
UNKNOWN = "und"
#: Two languages whose fit differs by less than this are hard to tell apart.
CLOSE = 0.1

_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[[*range(97, 123), *range(128, 256)]] = [*range(1, 27), *range(27, 155)]
_SYMBOL[65:91] = _SYMBOL[97:123]


def trigram_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, trigram numbers and row limits for runs of whole rows.

    Trigrams are taken over UTF-8 bytes with A-Z as a-z and everything that is no
    letter as a gap. Trigrams of gaps only, and those across two rows, are number 0.
    """
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        limits = offsets[row:stop + 1] - offsets[row]
        symbols = np.zeros(limits[-1] + 2, np.uint32)
        symbols[:-2] = _SYMBOL[data[offsets[row]:offsets[stop]]]
        codes = (symbols[:-2] * np.uint32(155) + symbols[1:-1]) * np.uint32(155) + symbols[2:]
        numbers = np.where(codes == 0, 0, 1 + (codes * np.uint32(2654435761) >> np.uint32(7)) % (TRIGRAMS - 1))
        for back in (1, 2):
            numbers[np.maximum(limits[1:] - back, limits[:-1])[limits[1:] > limits[:-1]]] = 0
        yield row, numbers, limits
        row = stop


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; every bit splits the languages into halves drawn at random."""
    draws = np.random.default_rng(languages).random((languages, 12 * int(np.ceil(np.log2(languages)))))
    return np.where(np.argsort(np.argsort(draws, axis=0), axis=0) < languages // 2, 1, -1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and per bit: trigram weights, centre, half-width and importance."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, score from 0 to 1 and ambiguity for rows of bit margins."""
        bits = (margins - self.centre) / self.spread
        importance = self.spread / self.spread.sum()
        loss = np.stack([np.log1p(np.exp(-np.clip(2 * code * bits, -30, 30))) @ importance for code in self.codes], 1)
        fit = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)))
        order = np.sort(loss, axis=1)
        return loss.argmin(axis=1), fit.max(axis=1) / fit.sum(axis=1), order[:, 1] - order[:, 0] < CLOSE


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit the bit classifiers on the trigram counts of all labelled texts.

    ``labelled`` needs ``text`` and ``lang``; rows without a lang are left out. Only one
    number per language and trigram comes to the driver. None if no text has a letter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for first, numbers, limits in trigram_slices(batch.column(0)):
                for i in range(len(limits) - 1):
                    found = np.bincount(numbers[limits[i]:limits[i + 1]], minlength=TRIGRAMS)
                    language = languages[first + i]
                    totals[language] = totals[language] + found if language in totals else found
        for language, found in totals.items():
            used = np.flatnonzero(found[1:]) + 1
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used),
                                              pa.array(found[used])], ["lang", "trigram", "times"])
    found = (labelled.where("lang is not null").select("text", "lang")
             .mapInArrow(count, "lang string, trigram long, times long")
             .groupBy("lang", "trigram").agg(F.sum("times").alias("times")).toPandas())
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    counts = np.full((len(languages), TRIGRAMS), 0.5)
    counts[np.searchsorted(languages, found["lang"]), found["trigram"]] += found["times"]
    counts[:, 0] = 0
    return _bit_classifiers(list(languages), counts / counts.sum(axis=1, keepdims=True))


def _bit_classifiers(languages: list[str], shares: np.ndarray) -> LanguageModel:
    codes = codewords(len(languages))
    weights, centre, spread = [], [], []
    for bit in codes.T:
        ones, zeros = shares[bit > 0].mean(axis=0), shares[bit < 0].mean(axis=0)
        weight = np.log(np.maximum(ones, 1e-12)) - np.log(np.maximum(zeros, 1e-12))
        weight[0] = 0
        high, low = ones @ weight, zeros @ weight
        weights.append(weight)
        centre.append((high + low) / 2)
        spread.append(max((high - low) / 2, 1e-9))
    return LanguageModel(languages, codes, np.array(weights, np.float32).reshape(-1, TRIGRAMS).T.copy(),
                         np.array(centre), np.array(spread))


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts and
    ones without a letter are ``und`` with score 0, as is every text if ``model`` is None.
    ``ambiguous`` marks texts that fit two languages almost equally. Repeated rows are
    judged each. An empty table gives an empty table.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, close = [], [], []
            for first, numbers, limits in trigram_slices(batch.column(1)):
                rows = len(limits) - 1
                lettered = np.array([any(map(str.isalpha, text or ""))
                                     for text in batch.column(1).slice(first, rows).to_pylist()])
                if model is None or len(model.languages) == 1:
                    best, score, near = np.zeros(rows, int), np.ones(rows), np.zeros(rows, bool)
                else:
                    filled = np.flatnonzero(limits[1:] > limits[:-1])
                    margins = np.zeros((rows, model.weights.shape[1]))
                    if len(filled):
                        used = np.add.reduceat(numbers > 0, limits[filled], dtype=np.int64)
                        sums = np.add.reduceat(model.weights[numbers], limits[filled], axis=0, dtype=np.float64)
                        margins[filled] = sums / np.maximum(used, 1)[:, None]
                    best, score, near = model.decode(margins)
                known = lettered & (model is not None)
                names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores.append(np.where(known, score, 0.0))
                close.append(near & known)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate(scores)) if scores else
                 pa.array([], pa.float64()), pa.array(np.concatenate(close)) if close else pa.array([], pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"])
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        judge, "doc_id long, lang_pred string, score double, ambiguous boolean")
