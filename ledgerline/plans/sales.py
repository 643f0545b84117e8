"""Jobs over the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import sales as S
from ledgerline.sources.tables import read_table


def price_volume_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.price_volume_mix(*(read_table(spark, tables_dir, name)
                                for name in ("lineitem", "orders", "customer", "nation", "region")))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.customer_cohorts(read_table(spark, tables_dir, "orders"))
