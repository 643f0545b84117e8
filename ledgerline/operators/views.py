"""Slices, stacks and profiles of the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The narrow projection of gold used by views and exports.
SUMMARY_COLUMNS = ("entity_id", "date", "year", "month", "quarter", "mode", "scenario",
                   "revenue", "operating_income", "net_income", "cash", "headcount_total",
                   "balance_check", "mau_na", "hc_research", "event_notes")


def gold_summary_columns(gold: DataFrame) -> DataFrame:
    return gold.select(*SUMMARY_COLUMNS)


def slice_tracks(gold: DataFrame, tracks=("Base Plan", "Reported actuals"),
                 quarters=None) -> DataFrame:
    """Rows of the chosen tracks and, when given, quarters; repeats kept.

    Both predicates reach the Parquet scan, and on a table partitioned by
    scenario the track list prunes partitions.
    """
    cond = F.col("scenario").isin(list(tracks))
    if quarters is not None:
        cond = cond & F.col("quarter").isin(list(quarters))
    return gold.filter(cond).select(*SUMMARY_COLUMNS)


def stack_tracks(gold: DataFrame, knobs: DataFrame) -> DataFrame:
    """Every gold row with the scenario code of its track label.

    Knobs are reduced to one code per label before the join, so a label
    defined twice cannot multiply rows. The join is left to adaptive
    execution, which broadcasts the code list when its measured size is
    small and splits skewed labels otherwise.
    """
    codes = knobs.groupBy("label").agg(F.min("scenario_code").alias("scenario_code"))
    return (gold.select(*SUMMARY_COLUMNS)
            .join(codes, F.col("scenario") == F.col("label"), "left")
            .select(*SUMMARY_COLUMNS, "scenario_code"))


def profile_gold(gold: DataFrame) -> DataFrame:
    """Distinct tracks and months per entity and the sorted track labels."""
    tracks = (gold.select("entity_id", "scenario").dropDuplicates()
              .groupBy("entity_id")
              .agg(F.count("scenario").alias("tracks"),
                   F.array_sort(F.collect_list("scenario")).alias("labels")))
    months = (gold.select("entity_id", "date").dropDuplicates()
              .groupBy("entity_id").agg(F.count("date").alias("months")))
    return tracks.join(months, "entity_id").select("entity_id", "tracks", "months", "labels")


SLICE_TRACKS_SQL = """
SELECT entity_id, date, year, month, quarter, mode, scenario, revenue, operating_income,
       net_income, cash, headcount_total, balance_check, mau_na, hc_research, event_notes
FROM monthly_tracks WHERE scenario IN ('Base Plan', 'Reported actuals')
"""

READ_GOLD_SQL = """
SELECT entity_id, date, year, month, quarter, mode, scenario, revenue, operating_income,
       net_income, cash, headcount_total, balance_check, mau_na, hc_research, event_notes
FROM monthly_tracks
"""

STACK_TRACKS_SQL = """
SELECT g.entity_id, g.date, g.year, g.month, g.quarter, g.mode, g.scenario, g.revenue,
       g.operating_income, g.net_income, g.cash, g.headcount_total, g.balance_check,
       g.mau_na, g.hc_research, g.event_notes, k.scenario_code
FROM monthly_tracks g
LEFT JOIN (SELECT label, min(scenario_code) AS scenario_code FROM scenario_knobs
           GROUP BY label) k ON g.scenario = k.label
"""

PROFILE_GOLD_SQL = """
SELECT entity_id, count(DISTINCT scenario) AS tracks, count(DISTINCT date) AS months,
       list_sort(list(DISTINCT scenario)) AS labels
FROM monthly_tracks GROUP BY entity_id
"""
