"""Planning jobs: events, driver paths, knobs and statement mechanics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import planning as P
from ledgerline.operators import scenarios as S
from ledgerline.operators import statements as ST
from ledgerline.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def apply_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.apply_events(_t(spark, tables_dir, "plan_events"), _t(spark, tables_dir, "entities"))


def compound_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.compound_drivers(_t(spark, tables_dir, "entities"),
                              _t(spark, tables_dir, "geo_drivers"),
                              _t(spark, tables_dir, "function_drivers"))


def usage_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.usage_revenue(_t(spark, tables_dir, "entities"), _t(spark, tables_dir, "geo_drivers"))


def marketing_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.marketing_response(_t(spark, tables_dir, "entities"),
                                _t(spark, tables_dir, "scenario_knobs"))


def customer_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.customer_rollforward(_t(spark, tables_dir, "entities"),
                                  _t(spark, tables_dir, "scenario_knobs"))


def subscription_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.subscription_revenue(_t(spark, tables_dir, "entities"),
                                  _t(spark, tables_dir, "scenario_knobs"))


def market_ramp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.market_ramp(_t(spark, tables_dir, "entities"), _t(spark, tables_dir, "scenario_knobs"))


def unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unit_economics(_t(spark, tables_dir, "entities"))


def workforce_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.workforce_cost(_t(spark, tables_dir, "entities"),
                            _t(spark, tables_dir, "function_drivers"),
                            _t(spark, tables_dir, "scenario_knobs"))


def allocate_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.allocate_costs(_t(spark, tables_dir, "entities"),
                            _t(spark, tables_dir, "function_drivers"),
                            _t(spark, tables_dir, "scenario_knobs"))


def apply_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.apply_scenarios(_t(spark, tables_dir, "entities"),
                             _t(spark, tables_dir, "function_drivers"),
                             _t(spark, tables_dir, "scenario_knobs"))


def _gold_and_entities(spark, tables_dir):
    return _t(spark, tables_dir, "monthly_tracks"), _t(spark, tables_dir, "entities")


def variable_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.variable_costs(*_gold_and_entities(spark, tables_dir))


def depreciation_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.depreciation_schedule(*_gold_and_entities(spark, tables_dir))


def segment_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.segment_pnl(*_gold_and_entities(spark, tables_dir))


def working_capital(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.working_capital(*_gold_and_entities(spark, tables_dir))


def cash_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.cash_rollforward(*_gold_and_entities(spark, tables_dir))


def cash_flow_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.cash_flow_statement(*_gold_and_entities(spark, tables_dir))


def balance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.balance_sheet(_t(spark, tables_dir, "monthly_tracks"))


def balance_tie_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.balance_tie_out(_t(spark, tables_dir, "monthly_tracks"))
