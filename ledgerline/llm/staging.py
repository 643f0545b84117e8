"""Stage intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import work_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet under the shared checkpoint folder and read it back.

    Later steps then read columns from storage that every executor reaches, so
    a lost executor costs a re-read and never a recomputation of the source.

    During the write, batches that go to Python hold at most 1,000 rows: whole
    texts are long, and the default of 10,000 takes much memory outside the heap.
    """
    path = work_dir(df.sparkSession, "stages", f"{name}-{uuid.uuid4().hex}")
    settings = df.sparkSession.conf
    before = settings.get(BATCH_ROWS)
    settings.set(BATCH_ROWS, "1000")
    try:
        df.write.parquet(path)
    finally:
        settings.set(BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Size of the id filter: 2**25 bits are at most 4 MB in 1,024 rows, however many ids there are.
FILTER_BITS, _ROW_BITS = 1 << 25, 1 << 15


def rows_with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Semi join of wide rows with a list of ids that may be long.

    A bitmap of the ids' hashes, of bounded size, goes to every task first, so
    that most rows without a match are dropped before the wide rows are
    shuffled. The join that follows is exact; a fuller bitmap only drops less.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = (ids.select(place.alias("place")).groupBy(F.expr(f"place div {_ROW_BITS}").alias("filter_row"))
            .agg(F.bitmap_construct_agg(F.col("place") % _ROW_BITS).alias("filter_bits")))
    at = (place % _ROW_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("filter_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    likely = (rows.withColumn("filter_row", F.floor(place / _ROW_BITS))
              .join(F.broadcast(bits), "filter_row")
              .where(byte.cast("int").bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0)
              .select(*rows.columns))
    # An inner join: the optimizer would move a semi join below the bitmap.
    return likely.join(ids.select(key).distinct(), key)


def rows_without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not listed; rows with a null key stay."""
    return rows.join(staged(ids.select(F.col(key).cast(rows.schema[key].dataType)).distinct(), "dropped"), key,
                     "left_anti").select(rows.columns)
