"""Token ids of whole text columns, with every distinct word tokenized once.

The tokenizer cuts texts at white space, and between a letter and most signs,
before it merges. So a text's ids are those of its units one after another, and
a table of units seen so far replaces most of the merging work.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import text_buffers, worker_tables

END_OF_TEXT = 0
SLICE_BYTES = 4 << 20
KNOWN_UNITS = 600_000

_SPACE, _LETTER, _SIGN, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
#: Signs that never join a neighbouring letter in one token; no apostrophe, and none of special tokens' signs.
_KIND[np.frombuffer(b'.,;:!?()[]{}*#%$&@+-=_/"~^`\\', np.uint8)] = _SIGN
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class UnitTokenizer:
    """Ids of many texts at once; remembers up to ``KNOWN_UNITS`` units between calls."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # How the tokenizer spells the letters between U+00AA and U+00FF before it merges.
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
                         for c in map(chr, range(0xAA, 0x100)) if c.isalpha()}
        self._forget()

    def _forget(self):
        self.known: dict[str, int] = {}
        self.limits = np.zeros(1, np.int32)
        self.ids = np.empty(0, np.uint32)

    def _units_ids(self, units: list[str]) -> list[list[int]]:
        """Ids per unit. Plain Western words go straight to the merging model, which is four times as fast."""
        found, others = [], []
        for unit in units:
            word = unit.strip(" \t\n\r\x0b\x0c")
            if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
                found.append([t.id for t in self.model.tokenize(word.lower().translate(self.spelling))])
            else:
                found.append(None)
                others.append(unit)
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [next(rest).ids if ids is None else ids for ids in found]

    def _number(self, units: list[str]) -> np.ndarray:
        if len(self.known) + len(units) > KNOWN_UNITS:
            self._forget()
        new = [u for u in units if u not in self.known]
        if new:
            found = self._units_ids(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            self.limits = np.r_[self.limits, self.limits[-1] + np.cumsum(lengths, dtype=np.int32)]
            self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))]
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts in ``data``, and where each text's ids start."""
        kind = _KIND[data]
        special = data.tobytes().find(b"<|") >= 0
        starts = np.zeros(len(data), dtype=bool)
        starts[1:] = (kind[1:] != _SPACE) & (kind[:-1] == _SPACE)
        if not special:
            pair = kind[1:] * 4 + kind[:-1]
            starts[1:] |= (pair == _LETTER * 4 + _SIGN) | (pair == _SIGN * 4 + _LETTER)
            data = _LOWER[data]
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        at = np.flatnonzero(starts)
        if not len(at):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        units = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.r_[at, len(data)].astype(np.int32)),
                                            pa.py_buffer(data)).dictionary_encode()
        number = self._number(units.dictionary.to_pylist())[units.indices.to_numpy()]
        found = pa.ListArray.from_arrays(self.limits, self.ids).take(pa.array(number))
        return found.flatten().to_numpy(), found.offsets.to_numpy()[np.searchsorted(at, offsets)]


def token_pieces(documents: DataFrame, tokenizer_file: str, piece_tokens: int) -> DataFrame:
    """Token ids of every document, cut into pieces of ``piece_tokens``.

    ``documents`` needs ``doc_id`` and ``text``. Every document ends with id 0; a
    null text is an empty one. Returns ``doc_id, piece`` (from 0)``, start`` (ids of
    the document before the piece)``, length, ids`` (little-endian unsigned 32-bit
    numbers). Only a document's last piece may be shorter than ``piece_tokens``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = "tokenizer", hash(definition)
        if name not in worker_tables:
            worker_tables[name] = UnitTokenizer(definition)
        tokenizer = worker_tables[name]
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            row = 0
            while row < batch.num_rows:
                stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
                stop = min(max(stop, row + 1), batch.num_rows)
                ids, limits = tokenizer.encode(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
                yield _pieces(batch.column(0).slice(row, stop - row), ids, limits, piece_tokens)
                row = stop
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def _pieces(doc_ids: pa.Array, ids: np.ndarray, limits: np.ndarray, size: int) -> pa.RecordBatch:
    rows, numbers, starts, lengths, blocks = [], [], [], [], []
    for row in range(len(limits) - 1):
        own = np.append(ids[limits[row]:limits[row + 1]], np.uint32(END_OF_TEXT)).astype("<u4", copy=False)
        for number, start in enumerate(range(0, len(own), size)):
            part = own[start:start + size]
            rows.append(row)
            numbers.append(number)
            starts.append(start)
            lengths.append(len(part))
            blocks.append(part.tobytes())
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(rows, pa.int32())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
         pa.array(lengths, pa.int64()), pa.array(blocks, pa.binary())],
        ["doc_id", "piece", "start", "length", "ids"])
