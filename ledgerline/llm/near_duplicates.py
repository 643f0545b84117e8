"""Group documents whose five-word shingle sets are nearly the same.

Every document's shingle set gets 128 min-wise samples. Bands of four samples
bring similar documents together. The samples are also folded into a 512-bit
parity bitmap (an odd sketch): the number of differing bits of two bitmaps
estimates high similarities closely, so most pairs that merely share a band
are dropped before their full sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import rows_with_ids, staged
from ledgerline.llm.words import mix, window_hashes, word_slices, worker_tables

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
NEIGHBOURS = 1
BLOCK_ROWS = 2048
#: Pairs of true similarity 0.75 fall under this estimate about twice in a million.
LEAST_ESTIMATE = 0.55

_draw = np.random.default_rng(7)
_FACTORS = _draw.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32)
_BAND_KEYS = _draw.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; A-Z count as a-z.

    A text of one to four words has one shingle, its whole sequence. A null
    text or one without words has none.
    """
    for part in word_slices(texts, lower=True):
        windows = window_hashes(part.hashes, SHINGLE_WORDS)
        for row in range(part.rows):
            first, last = part.bounds[row], part.bounds[row + 1]
            if last - first >= SHINGLE_WORDS:
                found = np.sort(windows[first:last - SHINGLE_WORDS + 1])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            elif last > first:
                yield window_hashes(part.hashes[first:last], last - first)
            else:
                yield np.empty(0, np.uint64)


def _samples(shingles: np.ndarray) -> np.ndarray:
    """Min-wise samples: the least value of each of 128 hash functions over the set."""
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        values = short[at:at + 512, None] * _FACTORS + _SHIFTS
        values ^= values >> np.uint32(15)
        np.minimum(least, values.min(axis=0), out=least)
    return least


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each sample flips one bit chosen by its number and value."""
    bits = mix(samples.astype(np.uint64) + _BAND_KEYS) % np.uint64(SKETCH_BITS)
    flips = np.arange(len(samples))[:, None] * SKETCH_BITS + bits.astype(np.int64)
    counts = np.bincount(flips.ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def _band_keys(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key per band, and an order within it that puts documents agreeing on later bands together."""
    keys = (samples.astype(np.uint64) * _BAND_KEYS).reshape(-1, BANDS, BAND_ROWS).sum(axis=2)
    keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
    short = keys >> np.uint64(48)
    order = np.zeros_like(keys)
    for ahead in range(1, 5):
        order = (order << np.uint64(16)) | np.roll(short, -ahead, axis=1)
    return keys.view(np.int64), order.view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    return pa.ListArray.from_arrays(np.arange(0, len(values) * width + 1, width, dtype=np.int32),
                                    values.ravel())


SIGNATURE = ("doc_id long, n_shingles long, set_a long, set_b long, "
             "bands array<long>, ranks array<long>, sketch array<long>")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    worker_tables.clear()
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            n, ids, samples = [], [], []
            for shingles in shingle_sets(part.column(1)):
                n.append(len(shingles))
                ids.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
                samples.append(_samples(shingles))
            samples = np.stack(samples)
            ids = np.array(ids, dtype=np.uint64).view(np.int64)
            keys, ranks = _band_keys(samples)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(ids[:, 0]), pa.array(ids[:, 1]),
                 _lists(keys), _lists(ranks), _lists(_odd_sketches(samples))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "ranks", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = [s.tobytes() for s in shingle_sets(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())],
                                             ["id", "shingles"])


def _alike_sets(a: np.ndarray, b: np.ndarray, hundredths: int) -> bool:
    """Whether the intersection of two sorted sets reaches so many hundredths of their union."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < hundredths * len(b):
        return False
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * common >= hundredths * (len(a) + len(b) - common)


def _confirm(threshold: float):
    """Keep pairs whose full sets reach the similarity, in whole numbers of hundredths."""
    hundredths = round(100 * threshold)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [_alike_sets(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64),
                                  hundredths) for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _most_differing(threshold: float) -> int:
    """In how many bits two odd sketches may differ for the wanted similarity."""
    least = LEAST_ESTIMATE + threshold - 0.75
    return math.floor(SKETCH_BITS / 2 * (1 - math.exp((least - 1) * 4 * SAMPLES / SKETCH_BITS)))


def _may_link(left: Column, right: Column, threshold: float) -> Column:
    """Whether two odd sketches allow the wanted similarity."""
    differing = sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64))
    return differing <= _most_differing(threshold)


def shared_bands(signatures: DataFrame) -> DataFrame:
    """A row per document and band that it shares with others, with the number of sharers."""
    return (signatures.select("doc_id", F.explode(F.arrays_zip("bands", "ranks")).alias("b"))
            .select("doc_id", F.col("b.bands").alias("band"), F.col("b.ranks").alias("rank"))
            .withColumn("sharers", F.count("*").over(Window.partitionBy("band")))
            .where("sharers > 1"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return (pairs.where("other <> doc_id")
            .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
            .distinct())


def candidate_pairs(bands: DataFrame) -> DataFrame:
    """A few pairs per document and band, which link most families.

    Documents sharing a band are ordered by their later bands, so that the most
    alike stand next to each other. Each is paired with the band's smallest
    doc_id and with the one before it. That is every pair of a band of two; for
    larger ones see :func:`links_between_groups`.
    """
    order = Window.partitionBy("band").orderBy("rank", "doc_id")
    others = [F.min("doc_id").over(Window.partitionBy("band")),
              *(F.lag("doc_id", k).over(order) for k in range(1, NEIGHBOURS + 1))]
    return _ordered(bands.withColumn("others", F.array_distinct(F.array_compact(F.array(*others))))
                    .select("doc_id", F.explode("others").alias("other")))


CELL = ("band", "block", "outer_block")
MEMBER = ("doc_id", "component", "is_outer", "sketch", "keys")


def _cells(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of every band that more than one group shares, dealt to cells of at most about 2 x 2,048.

    Of two documents in different groups, at least one is outside the band's
    largest group. So only documents outside it, the outer ones, need to meet all of
    the band: every cell brings a block of them together with a block of the band.
    """
    rows = (bands.join(groups.toDF("doc_id", "component"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = (rows.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band")
             .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
             .where(F.col("n") > F.col("largest.n"))
             .select("band", F.col("largest.component").alias("largest"),
                     F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"),
                     F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_ROWS).alias("outer_blocks")))
    rows = staged(rows.join(sizes, "band"), "mixed-bands")

    def deal(part: DataFrame, own: str, across: str, outer: bool) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64("doc_id"), f"{own}s"))
                .withColumn(across, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{across}s") - 1)))
                .withColumn("is_outer", F.lit(outer)).select(*CELL, "largest", *MEMBER))
    return deal(rows, "block", "outer_block", False).union(
        deal(rows.where("component <> largest"), "outer_block", "block", True))


def _pairs_in_cell(cell: dict[str, np.ndarray], band: int, largest: int, most: int) -> np.ndarray:
    """Places of members of different groups whose sketches allow a link, the most alike first.

    A pair that shares several bands is taken in the first of them only.
    """
    ids, component, keys = (cell[c] for c in ("doc_id", "component", "keys"))
    sketch = cell["sketch"].view(np.uint64)
    outer, every = np.flatnonzero(cell["is_outer"]), np.flatnonzero(~cell["is_outer"])
    found = [np.empty((3, 0), np.int64)]
    for at in range(0, len(every), 128):
        some = every[at:at + 128]
        differing = np.zeros((len(some), len(outer)), np.int64)
        for word in range(sketch.shape[1]):
            differing += np.bitwise_count(sketch[some, None, word] ^ sketch[None, outer, word])
        near = (differing <= most) & (component[some, None] != component[outer])
        near &= (component[some, None] == largest) | (ids[some, None] < ids[outer])
        i, j = np.nonzero(near)
        shared = (keys[some[i]] == keys[outer[j]]).argmax(axis=1)
        first = keys[some[i], shared] == band
        found.append(np.stack([some[i], outer[j], differing[i, j]])[:, first])
    pairs = np.concatenate(found, axis=1)
    return pairs[:2, np.argsort(pairs[2], kind="stable")]


def _members(rows: pa.StructArray | pa.Table) -> dict[str, np.ndarray]:
    """Columns of a cell's members; sketches and band keys as one row of numbers each."""
    columns = (dict(zip((f.name for f in rows.type), rows.flatten())) if isinstance(rows, pa.StructArray)
               else {c: rows[c].combine_chunks() for c in MEMBER})
    out = {c: columns[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "component", "is_outer")}
    return out | {c: columns[c].flatten().to_numpy().reshape(len(rows) if isinstance(rows, pa.StructArray)
                                                             else rows.num_rows, -1) for c in ("sketch", "keys")}


def _find_meeting(most: int):
    """Keep the members of each cell that have a partner to be compared with in full."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column("members")[row].values
                band, largest = batch.column("band")[row].as_py(), batch.column("largest")[row].as_py()
                pairs = _pairs_in_cell(_members(members), band, largest, most)
                if pairs.size:
                    kept = members.take(pa.array(np.unique(pairs)))
                    same = [pa.repeat(batch.column(c)[row], len(kept)) for c in (*CELL, "largest")]
                    yield pa.RecordBatch.from_arrays([*same, *kept.flatten()], [*CELL, "largest", *MEMBER])
    return find


def _link_cell(most: int, threshold: float):
    """Links between the groups of a cell, confirmed on full sets; linked groups are not compared again."""
    hundredths = round(100 * threshold)

    def link(rows: pa.Table) -> pa.Table:
        cell = _members(rows)
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"].combine_chunks()]
        group = {c: c for c in cell["component"].tolist()}

        def root(c: int) -> int:
            while group[c] != c:
                group[c] = c = group[group[c]]
            return c

        links = []
        pairs = _pairs_in_cell(cell, rows["band"][0].as_py(), rows["largest"][0].as_py(), most)
        component = cell["component"].tolist()
        for i, j in pairs.T.tolist():
            one, other = root(component[i]), root(component[j])
            if one != other and _alike_sets(sets[i], sets[j], hundredths):
                group[one] = other
                links.append((int(cell["doc_id"][i]), int(cell["doc_id"][j])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return link


def links_between_groups(bands: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links that join different groups with a band in common.

    ``bands`` holds a row per document and band with ``sketch`` and ``keys``, all the
    document's bands; ``groups`` (document, group). Every pair of different groups is
    compared within a task, by sketches and then by full sets, which only documents
    with a possible partner are sent with. What leaves a task is at most one link per
    document, however many pairs it looked at.
    """
    most = _most_differing(threshold)
    cells = _cells(bands, groups).groupBy(*CELL, "largest").agg(F.collect_list(F.struct(*MEMBER)).alias("members"))
    names = "band long, block long, outer_block long, largest long, doc_id long, component long, is_outer boolean"
    meeting = staged(cells.mapInArrow(_find_meeting(most), f"{names}, sketch array<long>, keys array<long>"), "meeting")
    full = _staged_sets(texts, meeting.select("doc_id").distinct())
    return staged(meeting.join(full.withColumnRenamed("id", "doc_id"), "doc_id").groupBy(*CELL)
                  .applyInArrow(_link_cell(most, threshold), "a long, b long"), "links-between-groups")


def _alike(pairs: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose odd sketches allow the wanted similarity."""
    a, b = (signatures.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    return (pairs.join(a, "a").join(b, "b")
            .where(_may_link(F.col("sketch_a"), F.col("sketch_b"), threshold)).select("a", "b"))


def _staged_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    return staged(rows_with_ids(texts, wanted, "doc_id").dropDuplicates(["doc_id"])
                  .mapInArrow(_full_sets, "id long, shingles binary"), "full-sets")


def _links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs confirmed on the full shingle sets of their texts."""
    full = _staged_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return staged(pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
                  .select("a", "b", "set_a", "set_b")
                  .mapInArrow(_confirm(threshold), "a long, b long"), "confirmed")


def near_duplicates(documents: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Component of near-duplicates of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set of
    five-word shingles), ``component_id`` (smallest doc_id reachable over links,
    itself included) and ``kept`` (it is that smallest). Two documents are linked
    when their sets' intersection is at least ``threshold`` of their union.

    Null and wordless texts have no shingles and are linked with nothing. Rows
    that repeat a doc_id share a component. A null doc_id takes no part and is
    not kept. An empty table gives an empty table.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("text").cast("string").alias("text"))
    signed = staged(texts.mapInArrow(_sign, SIGNATURE), "signatures")
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("first_id")))
    sets = staged(sets, "distinct-sets")
    firsts = signed.where("n_shingles > 0").join(
        sets.select(F.col("first_id").alias("doc_id"), "set_a", "set_b"),
        ["doc_id", "set_a", "set_b"], "left_semi").dropDuplicates(["doc_id"])
    firsts = staged(firsts.select("doc_id", "bands", "ranks", "sketch"), "first-copies")

    bands = staged(shared_bands(firsts), "shared-bands")
    judged = staged(_alike(candidate_pairs(bands), firsts, threshold), "pairs")
    groups = connected_components(_links(judged, texts, threshold), "a", "b")
    crowded = (bands.where(F.col("sharers") > NEIGHBOURS + 1).select("doc_id", "band")
               .join(firsts.select("doc_id", "sketch", F.col("bands").alias("keys")), "doc_id"))
    links = links_between_groups(crowded, groups, texts, threshold)
    if not links.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(links), "a", "b")
    groups = groups.toDF("first_id", "component")
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(sets.join(groups, "first_id", "left"), ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                        .when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
