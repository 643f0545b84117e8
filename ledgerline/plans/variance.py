"""Jobs comparing the actuals with the plan per entity and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import event_impact as E
from ledgerline.operators import variance as V
from ledgerline.sources.tables import read_table


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_tracks")


def revenue_bridge(spark: SparkSession, tables_dir: str, actual_label: str = V.ACTUAL_LABEL,
                   plan_label: str = V.PLAN_LABEL) -> DataFrame:
    return V.revenue_bridge(_gold(spark, tables_dir), actual_label, plan_label)


def revenue_bridge_totals(spark: SparkSession, tables_dir: str,
                          actual_label: str = V.ACTUAL_LABEL,
                          plan_label: str = V.PLAN_LABEL) -> DataFrame:
    return V.revenue_bridge_totals(revenue_bridge(spark, tables_dir, actual_label, plan_label))


def comp_bridge(spark: SparkSession, tables_dir: str, actual_label: str = V.ACTUAL_LABEL,
                plan_label: str = V.PLAN_LABEL) -> DataFrame:
    return V.comp_bridge(_gold(spark, tables_dir), actual_label, plan_label)


def comp_bridge_totals(spark: SparkSession, tables_dir: str,
                       actual_label: str = V.ACTUAL_LABEL,
                       plan_label: str = V.PLAN_LABEL) -> DataFrame:
    return V.comp_bridge_totals(comp_bridge(spark, tables_dir, actual_label, plan_label))


def pl_variance(spark: SparkSession, tables_dir: str, actual_label: str = V.ACTUAL_LABEL,
                plan_label: str = V.PLAN_LABEL, digits: int | None = 2) -> DataFrame:
    return V.pl_variance(_gold(spark, tables_dir), actual_label, plan_label, digits)


def top_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.top_contributors(revenue_bridge(spark, tables_dir))


def period_event_notes(spark: SparkSession, tables_dir: str,
                       actual_label: str = V.ACTUAL_LABEL) -> DataFrame:
    return V.period_event_notes(_gold(spark, tables_dir), actual_label)


def bridge_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.bridge_reconciliation(_gold(spark, tables_dir))


def event_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.event_impact(read_table(spark, tables_dir, "plan_events"), _gold(spark, tables_dir))
