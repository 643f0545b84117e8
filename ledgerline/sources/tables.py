"""Reading the planning tables from a folder of Parquet files.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``. Reads use the
declared schema; a missing table or a missing required column fails the
job before any rows are produced.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import GOLD_KEY, REQUIRED, SCHEMAS


class MissingTableError(FileNotFoundError):
    """The table folder has no such table."""


class MissingColumnError(ValueError):
    """A stored table lacks a column the job requires."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stored_columns(spark: SparkSession, path: str, name: str) -> set[str]:
    try:
        return set(spark.read.parquet(path).columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"table {name!r} not found at {path}") from exc
        raise


def read_table(spark: SparkSession, tables_dir: str, name: str,
               required: tuple[str, ...] | None = None) -> DataFrame:
    """Read a declared table; fail when it or a required column is missing."""
    path = table_path(tables_dir, name)
    stored = _stored_columns(spark, path, name)
    need = REQUIRED.get(name, ()) if required is None else required
    missing = [c for c in need if c not in stored]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required columns {missing}")
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def distinct_gold(gold: DataFrame, all_text: bool = False) -> DataFrame:
    """Gold rows with exact repeats counted once.

    Repeated rows share ``(entity_id, scenario, date)`` and agree on every
    other column, so dropping on that key is exact. The drop is planned as
    a partial aggregate in every map task before the shuffle, so even a row
    repeated across a large share of the table crosses the network at most
    once per map task. The short label columns join the key: every carried
    column is then fixed-width and the aggregate stays hash-based instead
    of sorting.

    ``all_text`` adds every text column (the event notes too) to the key,
    for callers that carry every column anyway.
    """
    labels = [c for c in ("quarter", "mode") if c in gold.columns]
    if all_text:
        labels = [f.name for f in gold.schema.fields
                  if f.dataType.typeName() == "string" and f.name not in GOLD_KEY]
    return gold.dropDuplicates(list(GOLD_KEY) + labels)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The folder comes from the session's ``spark.checkpoint.dir``. In a
    local-mode session without that setting a fresh folder is made and
    set as the checkpoint folder; on a cluster the setting is required.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    path = base.rstrip("/")
    for p in parts:
        path = f"{path}/{p}"
    return path


def local_path(path: str) -> str | None:
    """Filesystem path for a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[5:]
    if "://" in path:
        return None
    return path


def ensure_parent(path: str) -> None:
    lp = local_path(path)
    if lp:
        os.makedirs(os.path.dirname(lp.rstrip("/")) or ".", exist_ok=True)


def lit_null(dtype: str):
    return F.lit(None).cast(dtype)
