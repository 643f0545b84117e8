"""Pack pieces of known length into as few sequences of a fixed length as possible.

The plan depends only on how many pieces there are of each length, a table of at
most one row per length however large the corpus is. For the longest piece left,
one, two or three other pieces that exactly fill the rest of its sequence are
looked up by their length sum. What no combination completes is packed by best
fit. The plan is then carried out by every task for its own pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

SLICES = 64


@dataclass(frozen=True)
class Pattern:
    """``times`` sequences that each hold pieces of these lengths, in this order."""

    lengths: tuple[int, ...]
    times: int


def exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One to three lengths, available together, that add up to ``gap``; long ones first."""
    if counts[gap]:
        return (gap,)
    return _pair(counts, gap) or _triple(counts, gap)


def _pair(counts: np.ndarray, total: int) -> tuple[int, ...] | None:
    small = np.arange(1, total // 2 + 1)
    fits = np.flatnonzero((counts[small] > 0) & (counts[total - small] > (2 * small == total)))
    return (total - int(small[fits[0]]), int(small[fits[0]])) if len(fits) else None


def _triple(counts: np.ndarray, total: int) -> tuple[int, ...] | None:
    for longest in np.flatnonzero(counts[:total - 1])[::-1]:
        if 3 * longest < total:
            return None
        counts[longest] -= 1
        rest = _pair(counts, total - int(longest))
        counts[longest] += 1
        if rest:
            return (int(longest), *rest)
    return None


def packing_plan(counts: np.ndarray) -> list[Pattern]:
    """Patterns that use up ``counts[n]`` pieces of every length n; a sequence holds ``len(counts) - 1``."""
    counts, capacity = counts.copy(), len(counts) - 1
    plan, left = [], []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            fill = exact_fill(counts, capacity - length) if length < capacity else ()
            counts[length] += 1
            if fill is None:
                left.append((length, int(counts[length])))
                counts[length] = 0
            else:
                plan.append(_take(counts, (length, *fill)))
    for length, count in left:
        counts[length] = count
    return plan + _best_fit(counts, capacity)


def _take(counts: np.ndarray, lengths: tuple[int, ...]) -> Pattern:
    """Use a combination as often as its scarcest length allows."""
    used, needed = np.unique(lengths, return_counts=True)
    times = int((counts[used] // needed).min())
    counts[used] -= times * needed
    return Pattern(lengths, times)


def _best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    plan = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            chosen, room = [length], capacity - length
            counts[length] -= 1
            while room and len(fitting := np.flatnonzero(counts[:room + 1])):
                chosen.append(int(fitting[-1]))
                counts[fitting[-1]] -= 1
                room -= chosen[-1]
            np.add.at(counts, chosen, 1)
            plan.append(_take(counts, tuple(chosen)))
    return plan


def _slots(plan: list[Pattern]) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset``: where the pieces of a length go, by rank."""
    rows, sequence, used = [], 0, {}
    for pattern in plan:
        offset = 0
        for length in pattern.lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + pattern.times
            offset += length
        sequence += pattern.times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``; others
    raise an error). Returns its columns with ``sequence_id`` and ``offset``: the
    pieces of a sequence follow each other without gaps from 0. An empty table gives
    an empty table, and equal rows are separate pieces.

    Only the number of pieces per length and slice of the documents comes to the
    driver, at most ``64 * capacity`` numbers.
    """
    sliced = staged(pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)).cast("int")),
                    "pieces")
    sizes = np.zeros((capacity + 1, SLICES), np.int64)
    for length, part, count in sliced.groupBy("length", "_slice").count().collect():
        if not 1 <= length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {capacity}")
        sizes[length, part] = count
    slots = _slots(packing_plan(sizes.sum(axis=1)))
    before = np.cumsum(sizes, axis=1) - sizes
    most = int(sizes.sum()) + 1

    keys = slots[:, 0] * most + slots[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        rank = before[length, part] + number.to_numpy() - 1
        slot = slots[np.searchsorted(keys, length.to_numpy() * most + rank, side="right") - 1]
        return pd.DataFrame({"sequence_id": slot[:, 2] + rank - slot[:, 1], "offset": slot[:, 3]})

    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = F.struct(*(F.col(f"`{c}`") for c in names))
    numbered = sliced.select(row.alias("row"), "length", "_slice", F.row_number().over(
        Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", F.xxhash64(row))).alias("number"))
    # Only three numbers per piece go to Python; token ids and other columns stay where they are.
    return numbered.select("row", place("length", "_slice", "number").alias("place")).select("row.*", "place.*")
