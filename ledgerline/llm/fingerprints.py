"""Group documents whose 64-bit SimHash fingerprints differ in a few bits.

Similar texts have similar fingerprints. All pairs of fingerprints within the
wanted distance are found by a self-join of binary tries: pairs of nodes are
walked down together, the bits in which their paths differ are added up, and a
pair is left as soon as that sum exceeds the allowed distance.

One trie of all fingerprints would not fit a task. A fingerprint is cut into
two blocks more than the bits that may differ; two fingerprints within the
distance then agree in at least two whole blocks. So there is a trie for every
choice of two blocks and every value of them, which holds the other bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import staged

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints that one task joins at a time; fuller tries are cut into parts that meet in pairs.
TRIE_ROWS = 1 << 15
#: Node pairs that are expanded together.
PAIRS_AT_ONCE = 1 << 16


def fingerprint(text: bytes) -> int:
    """SimHash of a UTF-8 text over the XXH64 values of its three-word shingles.

    A-Z count as a-z. Repeated shingles count each time. A text of one or two
    words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(SHINGLE_WORDS, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        values = np.array([fingerprint(t.as_py() or b"") for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                         ["doc_id", "fingerprint"])


def _blocks(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each block, from the lowest bit up."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _tries(fingerprints: DataFrame, distance: int) -> DataFrame:
    """A row per fingerprint and trie: the trie's name and the fingerprint."""
    def part(block: tuple[int, int]) -> Column:
        return F.shiftrightunsigned("fingerprint", block[0]).bitwiseAND(F.lit((1 << block[1]) - 1))

    names = [F.struct(F.lit(i).alias("choice"), part(a).alias("first"), part(b).alias("second"))
             for i, (a, b) in enumerate(combinations(_blocks(distance), 2))]
    return fingerprints.select(F.explode(F.array(*names)).alias("trie"), "fingerprint")


def _parts(rows: DataFrame, most: int) -> DataFrame:
    """Tries of at least two fingerprints as pairs of lists of at most about ``most`` each.

    A trie that is small enough is one list, to be joined with itself. A larger
    one is cut by hash, and every two of its parts are joined by a task.
    """
    sizes = rows.groupBy("trie").agg(F.count("*").alias("n")).where("n > 1").select(
        "trie", F.ceil(F.col("n") / most).alias("parts"))
    rows = rows.join(sizes, "trie").withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")))
    meets = rows.select("trie", "part", "fingerprint",
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    own = F.when(F.col("part") <= F.col("other"), F.col("fingerprint"))
    met = F.when(F.col("part") > F.col("other"), F.col("fingerprint"))
    return (meets.groupBy("trie", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
            .agg(F.collect_list(own).alias("left"), F.collect_list(met).alias("right"))
            .select("left", "right"))


def close_pairs(values: np.ndarray, roots: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of values that differ in at most ``distance`` bits.

    A trie is a range of sorted ``values``, and so is each of its nodes. Every
    column of ``roots`` names two tries to join, as start and end of the one and
    start and end of the other; a trie is joined with itself by naming it twice.
    """
    stack = [(63, np.vstack([roots, np.zeros_like(roots[:1])]))]
    found = [np.empty((2, 0), np.int64)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            stack.append((bit, pairs[:, PAIRS_AT_ONCE:]))
            pairs = pairs[:, :PAIRS_AT_ONCE]
        a, a_end, b, b_end, _ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[leaves], b[leaves]
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= distance)
        found.append(np.stack([i[near], j[near]]))
        pairs = pairs[:, ~leaves]
        if bit >= 0 and pairs.shape[1]:
            stack.append((bit - 1, _children(values, pairs, bit, distance)))
    return tuple(np.concatenate(found, axis=1))


def _children(values: np.ndarray, pairs: np.ndarray, bit: int, distance: int) -> np.ndarray:
    """Pairs of the nodes' halves by one bit, without empty halves and too distant pairs."""
    a, a_end, b, b_end, differ = pairs
    a_mid, b_mid = _first_with_bit(values, a, a_end, bit), _first_with_bit(values, b, b_end, bit)
    twin = a == b
    children = np.concatenate([
        np.stack([a, a_mid, b, b_mid, differ]), np.stack([a_mid, a_end, b_mid, b_end, differ]),
        np.stack([a, a_mid, b_mid, b_end, differ + 1]),
        np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~twin]], axis=1)
    a, a_end, b, b_end, differ = children
    alone = (a == b) & (a_end - a == 1)
    return children[:, (a < a_end) & (b < b_end) & (differ <= distance) & ~alone]


def _first_with_bit(values: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """First position of each range whose value has the bit; all ranges are halved at once."""
    low, high = start.copy(), end.copy()
    mask = np.uint64(1 << bit)
    while (open_ := low < high).any():
        mid = (low + high) >> 1
        has = (values[np.minimum(mid, len(values) - 1)] & mask) != 0
        high = np.where(open_ & has, mid, high)
        low = np.where(open_ & ~has, mid + 1, low)
    return low


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches over the links."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _join_tries(distance: int):
    """Links between close fingerprints of each trie, at most one per fingerprint."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ends = np.cumsum(np.stack([np.diff(c.offsets.to_numpy()) for c in part.columns], axis=1), axis=None)
                ends = np.r_[0, ends].astype(np.int64)
                lists = [c.to_numpy(zero_copy_only=False) for c in part.columns]
                values = np.concatenate([np.sort(x.view(np.uint64)) for pair in zip(*lists) for x in pair])
                left, right = (ends[0:-1:2], ends[1::2]), (ends[1::2], ends[2::2])
                alone = left[1] == right[1]
                roots = np.stack([*left, np.where(alone, left[0], right[0]), np.where(alone, left[1], right[1])])
                label = _spanning(*close_pairs(values, roots, distance), len(values))
                linked = np.flatnonzero(label != np.arange(len(label)))
                yield pa.RecordBatch.from_arrays([pa.array(values[label[linked]].view(np.int64)),
                                                  pa.array(values[linked].view(np.int64))], ["a", "b"])
    return join


def fingerprint_links(fingerprints: DataFrame, distance: int = 2, most: int = TRIE_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other.

    Within a trie only links that connect its groups are returned, so their
    number grows with the fingerprints and not with their pairs.
    """
    return _parts(_tries(fingerprints, distance), most).mapInArrow(_join_tries(distance), "a long, b long")


def fingerprint_groups(documents: DataFrame, distance: int = 2) -> DataFrame:
    """Fingerprint of every document and the group of documents it belongs to.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest doc_id reachable over links
    between fingerprints that differ in at most ``distance`` bits.

    Null and wordless texts have fingerprint 0 and are linked like any other.
    Rows that repeat a doc_id are grouped each by its own text. A null doc_id
    never names a group: such a row gets the smallest doc_id of its group, or
    null if there is none. An empty table gives an empty table.
    """
    signed = staged(documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                     F.col("text").cast("string").alias("text"))
                    .mapInArrow(_sign, "doc_id long, fingerprint long"), "fingerprints")
    distinct = staged(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), distance), "a", "b")
    grouped = (distinct.join(groups.toDF("fingerprint", "component"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = staged(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return signed.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
