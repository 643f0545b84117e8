"""Writing the gold table, its CSV and JSON exports, and the star tables.

Every write is a full overwrite of its target, so a job stopped partway
and run again leaves the same final table: the committer only publishes
complete task output, and the rerun replaces whatever the stopped run
left behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import GOLD_KEY, gold_columns, gold_schema
from ledgerline.sources.tables import distinct_gold, work_dir

# CSV dialect of the staging copy: RFC 4180 quoting (a quote inside text
# is doubled), nothing trimmed, null as an empty unquoted field and the
# empty string as two quotes.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# Reading back: an unquoted empty field is null, a quoted one the empty
# string. The parser reports the former as ``nullValue``, so that is set to
# a NUL character no written field consists of.
CSV_READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="", multiLine="true",
                        mode="FAILFAST")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the shared checkpoint folder and read it back.

    Later steps read only the columns they need, and a lost executor costs a
    re-read instead of everything that led to the table.
    """
    path = work_dir(df.sparkSession, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_gold(gold: DataFrame, path: str) -> None:
    """Overwrite the gold table at ``path``, partitioned by track, repeats dropped.

    Rows are range-partitioned on (scenario, entity, date) before the
    write: each task covers a contiguous run of tracks, so a track folder
    gets few files, and a track label holding a large share of rows is
    split over several tasks by its entity and date bounds.
    """
    (distinct_gold(gold, all_text=True).select(*gold_columns())
     .repartitionByRange("scenario", "entity_id", "date")
     .sortWithinPartitions("scenario", "entity_id", "date")
     .write.mode("overwrite").partitionBy("scenario").parquet(path))


def read_written_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read a gold table written by :func:`write_gold` with the declared schema."""
    return spark.read.schema(gold_schema()).parquet(path).select(*gold_columns())


def export_csv(gold: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV files with a header line, every row kept."""
    gold.select(*gold_columns()).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(gold_schema()).options(**CSV_READ_OPTIONS).csv(path)


def _finite(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        bad = F.isnan(col) | (col == float("inf")) | (col == float("-inf"))
        return F.when(bad, F.lit(None).cast(dtype)).otherwise(col).alias(c)
    return col


def gold_json(gold: DataFrame) -> DataFrame:
    """One JSON object per track-month with every column; nulls kept, NaN as null."""
    schema = gold_schema()
    clean = distinct_gold(gold, all_text=True).select(
        *[_finite(f.name, f.dataType) for f in schema.fields])
    body = F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]),
                     {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return clean.select(*GOLD_KEY, body.alias("json"))


def write_tables(frames: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Overwrite one Parquet table per frame under ``out_dir``; return their paths."""
    paths = {}
    for name, df in frames.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def register_views(spark: SparkSession, paths: dict[str, str]) -> None:
    """Register written tables as temporary views for ``spark.sql``."""
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of each written table, counted from the files."""
    out = None
    for name, path in paths.items():
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def write_report(spark: SparkSession, name: str, df: DataFrame) -> str:
    """Overwrite a side report table under the shared work folder; return its path."""
    path = work_dir(spark, "reports", name)
    df.write.mode("overwrite").parquet(path)
    return path
