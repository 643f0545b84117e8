"""Exact search for the largest inner products, over vectors grouped by length.

Vectors are sorted by length and cut into blocks. Every query meets the longest
vectors first, which gives it a score to beat. A later block is read only if its
longest vector could still beat the score of one of the queries. Inside a block
the score to beat becomes a cosine: where that is high, a query's heaviest
coordinate rules out most vectors; where it is low, their lengths do. Products
are then computed in full, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

QUERIES_PER_BLOCK, VECTORS_PER_BLOCK = 512, 4096
#: From this cosine on, one coordinate prunes better than the length.
COORDINATE_FROM = 0.5
_SLACK = 1e-9

BLOCK = "block long, longest double, members array<long>, ids binary, vectors binary, norms binary"


def usable_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector, norm``: components times ``scale``, rounded down to whole numbers.

    Vectors that are null or hold a null, infinite or NaN component are left out,
    as are null ids. Of rows that repeat a vec_id the largest vector counts.
    """
    numbers = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~bad)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(numbers).alias("numbers"))
            .select("vec_id", F.transform("numbers", lambda x: F.floor(x * scale)).alias("vector"))
            .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))


def _blocks(vectors: DataFrame, size: int, width: int, name: str) -> DataFrame:
    """Vectors in order of length, ``size`` to a row, the longest first."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                rows = np.zeros((part.num_rows, width), np.int64)
                for i, vector in enumerate(part.column(1)):
                    values = vector.values.to_numpy(zero_copy_only=False)
                    rows[i, :len(values)] = values
                norms = part.column(2).to_numpy()
                ids = part.column(0).to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "block": int(ids.min()), "longest": float(norms.max()), "members": ids.tolist(),
                    "ids": ids.tobytes(), "vectors": rows.tobytes(), "norms": norms.tobytes()}], schema=pa.schema([
                        ("block", pa.int64()), ("longest", pa.float64()), ("members", pa.list_(pa.int64())),
                        ("ids", pa.binary()), ("vectors", pa.binary()), ("norms", pa.binary())]))
    ordered = vectors.repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id")
    return staged(ordered.mapInArrow(pack, BLOCK), name)


def _search(k: int, width: int):
    """Best candidates of each query in a pair of blocks: ``query_id, vec_id, score``."""
    def products(vectors: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
        return (vectors @ query).astype(np.int64) if exact else vectors.astype(np.int64) @ query.astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_rows, q_norms, to_beat, ids, rows, norms in zip(*batch.columns):
                q_ids, ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (q_ids, ids))
                q_norms, norms = (np.frombuffer(x.as_buffer(), np.float64) for x in (q_norms, norms))
                whole = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, width) for x in (q_rows, rows)]
                exact = q_norms.max() * norms.max() < 2.0 ** 52
                queries, vectors = (x.astype(np.float64) for x in whole) if exact else whole
                unit = vectors / np.maximum(norms, 1e-300)[:, None]
                beat = dict(zip(*(to_beat.as_py()[x] for x in ("ids", "scores")))) if to_beat.is_valid else {}
                found = []
                for query_id, query, norm in zip(q_ids.tolist(), queries, q_norms):
                    limit = beat.get(query_id, -np.inf)
                    near = _survivors(unit, norms, query, norm, limit)
                    near = near[ids[near] != query_id]
                    scores = products(vectors[near], query, exact)
                    good = np.flatnonzero(scores >= limit)
                    best = good[np.lexsort((ids[near[good]], -scores[good]))[:k]]
                    found.append((np.full(len(best), query_id), ids[near[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["query_id", "vec_id", "score"])
    return search


def _survivors(unit: np.ndarray, norms: np.ndarray, query: np.ndarray, norm: float, limit: float) -> np.ndarray:
    """Vectors of a block, longest first, whose product with the query may reach ``limit``."""
    if limit <= 0 or norm == 0:
        return np.arange(len(norms))
    long_enough = int(np.searchsorted(-norms, -limit / norm * (1 - _SLACK), side="right"))
    cosine = limit / (norm * max(norms[0], 1e-300))
    if cosine < COORDINATE_FROM or cosine >= 1:
        return np.arange(long_enough)
    heaviest = int(np.argmax(np.abs(query)))
    share = query[heaviest] / norm
    spread = np.sqrt((1 - cosine ** 2) * max(0.0, 1 - share ** 2)) + _SLACK
    own = unit[:long_enough, heaviest]
    low = share * cosine - spread if share > -cosine else -1.0
    high = share * cosine + spread if share < cosine else 1.0
    return np.flatnonzero((own >= low - _SLACK) & (own <= high + _SLACK))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(embeddings: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    ``embeddings`` needs ``vec_id`` and ``embedding``; ``is_query`` chooses the queries
    by vec_id. Components count as ``floor(scale * x)``. Returns ``query_id, rank, vec_id,
    score``; equal scores are ranked by vec_id, and a query has fewer rows if there are
    fewer other vectors. Shorter vectors are filled up with zeros. Vectors that
    ``usable_vectors`` leaves out take no part. An empty table gives an empty table.
    """
    vectors = staged(usable_vectors(embeddings, scale), "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    candidates = _blocks(vectors, VECTORS_PER_BLOCK, width, "vector-blocks")
    queries = _blocks(vectors.where(is_query), QUERIES_PER_BLOCK, width, "query-blocks").select(
        F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
        F.col("norms").alias("q_norms"), F.col("members").alias("q_members"))
    columns = ("q_ids", "q_vectors", "q_norms", "to_beat", "ids", "vectors", "norms")
    shape = "query_id long, vec_id long, score long"

    # Which blocks meet is decided on their numbers and lengths; vectors are joined to chosen pairs only.
    first = candidates.orderBy(F.desc("longest"), "block").limit(1).select("block")
    open_pairs = queries.select("q_block").join(candidates.select("block", "longest"))
    none = F.lit(None).cast("struct<ids:array<bigint>,scores:array<bigint>>").alias("to_beat")
    seeds = staged(_best(open_pairs.join(first, "block").join(queries, "q_block").join(candidates, "block")
                         .withColumn("to_beat", none).select(*columns).mapInArrow(_search(k, width), shape), k), "seeds")

    full = seeds.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    members = queries.select("q_block", F.explode("q_members").alias("vec_id"))
    reach = (members.join(vectors.select("vec_id", "norm"), "vec_id").join(full, "vec_id", "left")
             .groupBy("q_block").agg(
                 F.min(F.when((F.col("score") > 0) & (F.col("norm") > 0), F.col("score") / F.col("norm"))
                       .otherwise(0.0)).alias("least_norm"),
                 F.struct(F.collect_list(F.when(F.col("score").isNotNull(), F.col("vec_id"))).alias("ids"),
                          F.collect_list("score").alias("scores")).alias("to_beat")))
    rest = (open_pairs.join(first, "block", "left_anti").join(reach, "q_block")
            .where(F.col("longest") >= F.col("least_norm") * (1 - _SLACK))
            .select("q_block", "block", "to_beat").repartition("q_block", "block"))
    found = (rest.join(queries, "q_block").join(candidates, "block").select(*columns)
             .mapInArrow(_search(k, width), shape))
    return _best(found.union(seeds.select(found.columns)), k).select("query_id", "rank", "vec_id", "score")
