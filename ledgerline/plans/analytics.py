"""Jobs over a folder of planning tables: roll-ups, KPIs and views.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import kpis, levers, risk, views
from ledgerline.sources.tables import read_table


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_tracks")


def quarterly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.quarterly_rollup(_gold(spark, tables_dir))


def compute_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.compute_kpis(_gold(spark, tables_dir))


def kpi_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_subset(_gold(spark, tables_dir),
                           ("gross_margin", "operating_margin", "net_margin", "fcf",
                            "fcf_margin"))


def kpi_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_subset(_gold(spark, tables_dir), ("revenue_yoy", "revenue_qoq"))


def kpi_rule_of_40(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_subset(_gold(spark, tables_dir), ("rule_of_40",))


def kpi_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_subset(_gold(spark, tables_dir),
                           ("sbc_pct_revenue", "rnd_pct_revenue", "snm_pct_revenue",
                            "capex_pct_revenue", "revenue_per_head"))


def kpi_nrr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_subset(_gold(spark, tables_dir), ("nrr",))


def kpi_cac(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_subset(_gold(spark, tables_dir), ("new_cloud_customers", "cac"))


def kpi_magic_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_subset(_gold(spark, tables_dir), ("magic_number",))


def kpi_segment_drag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_subset(_gold(spark, tables_dir), ("frontier_drag_bps",))


def audience_view(spark: SparkSession, tables_dir: str, audience: str = "CFO",
                  scenario: str | None = None) -> DataFrame:
    return kpis.audience_view(_gold(spark, tables_dir), audience, scenario)


def annual_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.annual_rollup(_gold(spark, tables_dir))


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.department_headcount(_gold(spark, tables_dir))


def latest_periods(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    return kpis.latest_periods(_gold(spark, tables_dir), n)


def peer_margin_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.peer_margin_quantiles(_gold(spark, tables_dir))


def slice_tracks(spark: SparkSession, tables_dir: str,
                 tracks=("Base Plan", "Reported actuals"), quarters=None) -> DataFrame:
    return views.slice_tracks(_gold(spark, tables_dir), tracks, quarters)


def stack_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.stack_tracks(_gold(spark, tables_dir),
                              read_table(spark, tables_dir, "scenario_knobs"))


def profile_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.profile_gold(_gold(spark, tables_dir))


def read_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.gold_summary_columns(_gold(spark, tables_dir))


def compare_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerline.operators import scenarios
    return scenarios.compare_scenarios(_gold(spark, tables_dir))


def top_scenarios(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    from ledgerline.operators import scenarios
    return scenarios.top_scenarios(_gold(spark, tables_dir), k)


def cost_levers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levers.cost_levers(_gold(spark, tables_dir))


def scenario_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levers.scenario_sensitivity(_gold(spark, tables_dir), read_table(spark, tables_dir, "scenario_knobs"))


def revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.revenue_at_risk(read_table(spark, tables_dir, "entities"), read_table(spark, tables_dir, "geo_drivers"))


def funding_runway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.funding_runway(_gold(spark, tables_dir))
