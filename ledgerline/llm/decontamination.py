"""Find benchmark questions in documents, also where numbers, names or units were changed.

Words become template words: numbers, names and units turn into placeholders of
their kind, all else stays, without case and outer punctuation. Windows of eight
template words of the benchmark are looked up in every document. Where they
match, the replaced values are compared: one value of the question must always
have the same counterpart in the document.

Names are told by their capitals, which a copy in other case does not keep. So
every text is also read in lower case, where names are words like all others.
Questions too short, or with too few literal words, for such windows are looked up
word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import WordSlice, range_hashes, window_hashes, word_slices

WINDOW_WORDS = 8
LEAST_LITERALS = 4
#: How a text is read; of a pair found in several ways, the highest counts.
PLAIN, LOWER, WRITTEN = 0, 1, 2
BLOCK_WINDOWS = 4_000_000

#: Units of measure and money that count as interchangeable.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters "
         "kilometre kilometres kilometer kilometers mg g kg t oz lb lbs gram grams kilogram kilograms ounce ounces "
         "pound pounds ton tons tonne tonnes ml l litre litres liter liters gallon gallons s sec second seconds min "
         "minute minutes h hour hours day days week weeks month months year years cent cents dollar dollars euro "
         "euros usd eur gbp percent degree degrees km/h mph").split()

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[np.frombuffer(b""".,;:!?()[]{}"'*#%$&@+-=_/~^`\\<>|""", np.uint8)] = True
_DIGIT, _LETTER, _SENTENCE_END = (np.zeros(256, bool) for _ in range(3))
_DIGIT[48:58] = True
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SENTENCE_END[np.frombuffer(b".!?:", np.uint8)] = True
_PLACEHOLDERS = np.array([0, 11, 22, 33], np.uint64)
_unit_bytes = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
_unit_ends = np.cumsum([len(u) + 1 for u in UNITS]) - 1
_UNIT_HASHES = np.sort(range_hashes(_unit_bytes, _unit_ends - [len(u) for u in UNITS], _unit_ends))


def template_words(part: WordSlice, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hash, kind (0 literal, 1 number, 2 name, 3 unit), start and end of every word.

    Only words after a number are units. If ``plain``, all words are literals.
    """
    data, starts, ends = part.data, part.starts.copy(), part.ends.copy()
    for _ in range(3):
        ends -= _PUNCTUATION[data[ends - 1]] & (ends - starts > 1)
        starts += _PUNCTUATION[data[starts]] & (ends - starts > 1)
    if plain:
        return range_hashes(data, starts, ends, lower=True), np.zeros(len(starts), int), starts, ends
    digits, letters = (np.r_[0, np.cumsum(kind[data], dtype=np.int32)] for kind in (_DIGIT, _LETTER))
    hashes = range_hashes(data, starts, ends, lower=True)
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    inside = np.r_[False, ~_SENTENCE_END[data[part.ends[:-1] - 1]]] if len(starts) else np.empty(0, bool)
    number = (digits[ends] > digits[starts]) & (letters[ends] == letters[starts])
    counted = np.r_[False, number[:-1]] if len(starts) else np.empty(0, bool)
    first_words = part.bounds[:-1][part.bounds[:-1] < len(starts)]
    inside[first_words] = counted[first_words] = False
    kinds = np.where(capital & inside, 2, 0)
    kinds[counted & np.isin(hashes, _UNIT_HASHES)] = 3
    kinds[number] = 1
    return np.where(kinds > 0, _PLACEHOLDERS[kinds], hashes), kinds, starts, ends


def _window_finder(known: np.ndarray | None, sizes: dict[int, list[int]]):
    """Windows of each text by reading and size; with ``known`` (sorted hashes), only those among them."""
    likely = None
    if known is not None:
        likely = np.zeros(1 << 22, bool)
        likely[known >> np.uint64(42)] = True

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, texts = batch.slice(at, 1000).columns
                for reading in sizes:
                    yield from read(ids, texts if reading == WRITTEN else pc.utf8_lower(texts), reading)

    def read(ids: pa.Array, texts: pa.Array, reading: int) -> Iterator[pa.RecordBatch]:
        for part in word_slices(texts, hashed=False):
            if not len(part.starts):
                continue
            words, kinds, starts, ends = template_words(part, reading == PLAIN)
            rows = np.repeat(np.arange(part.rows), np.diff(part.bounds))
            literals = np.r_[0, np.cumsum(kinds == 0)]
            for size in sizes[reading]:
                windows = window_hashes(words, size)
                good = rows[:len(windows)] == rows[size - 1:]
                if likely is not None:
                    good &= likely[windows >> np.uint64(42)]
                at = np.flatnonzero(good)
                if known is not None and len(at):
                    near = np.minimum(np.searchsorted(known, windows[at]), len(known) - 1)
                    at = at[known[near] == windows[at]]
                if reading != PLAIN:
                    at = at[literals[at + size] - literals[at] >= LEAST_LITERALS]
                if not len(at):
                    continue
                text = part.data.tobytes()
                slots = [[text[starts[w]:ends[w]].decode("utf-8", "replace").lower()
                          for w in range(a, a + size) if kinds[w]] for a in at]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(part.first_row + rows[at])), pa.array(np.full(len(at), reading, np.int32)),
                     pa.array((at - part.bounds[rows[at]]).astype(np.int32)),
                     pa.array(windows[at].view(np.int64)), pa.array(slots, pa.list_(pa.string()))],
                    ["id", "reading", "place", "words", "slots"])
    return find


WINDOW_ROW = "id long, reading int, place int, words long, slots array<string>"
TEMPLATES = {WRITTEN: [WINDOW_WORDS], LOWER: [WINDOW_WORDS]}


def _windows(texts: DataFrame, key: str, sizes: dict[int, list[int]], known: np.ndarray | None = None) -> DataFrame:
    return texts.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(
        _window_finder(known, sizes), WINDOW_ROW)


def _item_windows(benchmark: DataFrame, least_words: int) -> tuple[DataFrame, dict[int, list[int]]]:
    """Windows of all items, and the sizes to look for by reading.

    Items without a template window have plain ones, of all their words if they have
    fewer than a window takes.
    """
    templates = _windows(benchmark, "item_id", TEMPLATES)
    length = F.size(F.regexp_extract_all(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    rest = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
            .join(templates.select(F.col("id").alias("item_id")).distinct(), "item_id", "left_anti")
            .withColumn("size", F.least(length, F.lit(WINDOW_WORDS))).where(F.col("size") >= least_words))
    plain = sorted(r.size for r in rest.select(F.col("size").alias("size")).distinct().collect())
    for size in plain:
        templates = templates.union(_windows(rest.where(F.col("size") == size), "item_id", {PLAIN: [size]}))
    return templates, {**TEMPLATES, PLAIN: plain} if plain else TEMPLATES


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.5,
               least_words: int = 4) -> DataFrame:
    """Pairs of a document and a benchmark item whose question it holds.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Returns ``doc_id, item_id, share, verbatim``: the share of the item's
    windows found (at least ``least_share``), and whether numbers, names and units are
    the item's own. Rows that repeat an id count as one text. Copies in capitals or
    other case are found too, if they keep the names; a pair found as written and in
    lower case has the figures of the texts as written.

    Windows with fewer than four literal words say too little and are not compared. Items
    without any other window are found word for word, whatever their case and outer
    punctuation. Those of fewer than ``least_words`` words, null or empty ones among them,
    are ordinary phrases and never found. The benchmark's window hashes go to every task
    in blocks of at most four million.
    """
    windows, sizes = _item_windows(benchmark, least_words)
    items = windows.select(
        F.col("id").alias("item_id"), "reading", F.col("place").alias("item_place"), "words",
        F.col("slots").alias("item_slots")).dropDuplicates(["item_id", "reading", "item_place"])
    blocks = -(-items.count() // BLOCK_WINDOWS)
    hits = None
    for block in range(max(blocks, 1)):
        chosen = items.where(F.pmod("words", F.lit(max(blocks, 1))) == block).select("words").distinct()
        known = np.sort(np.array([r.words for r in chosen.toLocalIterator()], np.int64).view(np.uint64))
        found = _windows(documents, "doc_id", sizes, known)
        hits = found if hits is None else hits.union(found)

    totals = items.groupBy("item_id", "reading").agg(F.count("*").alias("windows"))
    pairs = hits.join(items, ["words", "reading"]).select(
        F.col("id").alias("doc_id"), "item_id", "reading", "item_place", (F.col("place") - F.col("item_place")).alias("shift"),
        F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours")).alias("slots"))
    placed = pairs.groupBy("doc_id", "item_id", "reading", "shift").agg(
        F.collect_set("item_place").alias("places"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    theirs = F.transform("slots", lambda s: s["theirs"])
    consistent = placed.where(F.size(F.array_distinct(theirs)) == F.size("slots"))
    shares = (consistent.groupBy("doc_id", "item_id", "reading").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        F.min(F.forall("slots", lambda s: s["theirs"] == s["ours"])).alias("verbatim"))
        .join(totals, ["item_id", "reading"]).withColumn("share", F.col("found") / F.col("windows"))
        .where(F.col("share") >= least_share))
    return (shares.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("share", "verbatim"), "reading").alias("best"))
            .select("doc_id", "item_id", "best.share", "best.verbatim"))
