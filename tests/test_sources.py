"""Declared-schema reads: missing tables and columns fail before any rows."""

from __future__ import annotations

import tempfile

import pytest

from ledgerline.plans import analytics
from ledgerline.sources.schemas import gold_columns, gold_schema
from ledgerline.sources.tables import MissingColumnError, MissingTableError, read_table


def test_missing_table_fails(spark):
    empty = tempfile.mkdtemp(prefix="no-tables-")
    with pytest.raises(MissingTableError):
        analytics.read_gold(spark, empty)


def test_missing_required_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="thin-gold-")
    gold = spark.read.parquet(f"{sf0001}/monthly_tracks.parquet").drop("quarter")
    gold.write.parquet(f"{folder}/monthly_tracks.parquet")
    with pytest.raises(MissingColumnError):
        analytics.read_gold(spark, folder)


def test_declared_schema_is_used(spark, odd):
    df = read_table(spark, odd, "monthly_tracks")
    assert df.schema == gold_schema()
    assert tuple(df.columns) == gold_columns() and len(df.columns) == 86
    assert analytics.read_gold(spark, odd).count() == df.count()
