"""Warehouse jobs: dimensions, keyed facts, the star schema and gold exports.

Jobs that write take an output folder; when it is omitted they write
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import views
from ledgerline.operators import warehouse as W
from ledgerline.sources import sinks
from ledgerline.sources.schemas import GOLD_KEY
from ledgerline.sources.tables import distinct_gold, read_table, work_dir


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _scenario_keys(spark, tables_dir):
    return W.scenario_keys_by_label(_t(spark, tables_dir, "scenario_knobs"),
                                    _t(spark, tables_dir, "code_lists"))


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.month_spine(_t(spark, tables_dir, "entities"))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.dim_date(_t(spark, tables_dir, "monthly_tracks"))


def build_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.build_dimensions(_t(spark, tables_dir, "code_lists"),
                              _t(spark, tables_dir, "scenario_knobs"))


def attach_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.attach_keys(_t(spark, tables_dir, "monthly_tracks"),
                         _t(spark, tables_dir, "scenario_knobs"),
                         _t(spark, tables_dir, "code_lists"))


def fact_pl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.fact_pl(_t(spark, tables_dir, "monthly_tracks"), _scenario_keys(spark, tables_dir),
                     _t(spark, tables_dir, "code_lists"))


def fact_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.fact_revenue(_t(spark, tables_dir, "monthly_tracks"),
                          _scenario_keys(spark, tables_dir), _t(spark, tables_dir, "code_lists"))


def fact_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.fact_headcount(_t(spark, tables_dir, "monthly_tracks"),
                            _scenario_keys(spark, tables_dir),
                            _t(spark, tables_dir, "code_lists"),
                            _t(spark, tables_dir, "function_drivers"))


def fact_statements(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Write the balance-sheet, cash-flow and driver facts; return them side by side."""
    stmt = W.fact_statements(_t(spark, tables_dir, "monthly_tracks"),
                             _scenario_keys(spark, tables_dir))
    out_dir = out_dir or work_dir(spark, "fact_statements")
    keys = ["entity_id", "date_key", "scenario_key"]
    sinks.write_tables({name: stmt.select(*keys, *cols)
                        for name, cols in W.STATEMENT_FACTS.items()}, out_dir)
    return stmt


def widen_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.widen_members(_t(spark, tables_dir, "geo_drivers"),
                           _t(spark, tables_dir, "function_drivers"))


def validate_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending driver rows; the ``driver_quarantine`` report adds what a build does about them."""
    codes = _t(spark, tables_dir, "code_lists")
    rejects = W.validate_drivers(_t(spark, tables_dir, "entities"),
                                 _t(spark, tables_dir, "geo_drivers"),
                                 _t(spark, tables_dir, "function_drivers"), codes)
    sinks.write_report(spark, "driver_quarantine", W.quarantine(rejects, codes))
    return rejects


def star_frames(gold: DataFrame, code_lists: DataFrame,
                function_drivers: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six dimensions and six facts of the star schema over a gold table.

    Scenario keys number the distinct track labels in sorted order; dates
    are keyed yyyymmdd.
    """
    labels = (gold.select("scenario", "mode").groupBy("scenario")
              .agg(F.max("mode").alias("mode")))
    dim_scenario = W.sequential_keys(labels, [F.col("scenario")], "scenario_key").select(
        "scenario_key", F.col("scenario").alias("scenario_code"),
        F.col("mode").alias("scenario_type"), F.lit(None).cast("string").alias("description"))
    scenario_keys = dim_scenario.select(F.col("scenario_code").alias("_label"), "scenario_key")

    def code_dim(name, cols):
        d = W.code_dimension(code_lists, name)
        return d.select(*[expr.alias(alias) for alias, expr in cols])

    dims = {
        "dim_date": W.dim_date(gold),
        "dim_geo": code_dim("geo", [("geo_key", F.col("key")), ("geo_code", F.col("code")),
                                    ("geo_name", F.col("name")), ("region", F.col("parent"))]),
        "dim_function": code_dim("function", [("function_key", F.col("key")),
                                              ("function_code", F.col("code")),
                                              ("cost_center", F.col("parent"))]),
        "dim_segment": code_dim("segment", [("segment_key", F.col("key")),
                                            ("segment_code", F.col("code")),
                                            ("description", F.col("name"))]),
        "dim_scenario": dim_scenario,
        "dim_account": code_dim("account", [("account_key", F.col("key")),
                                            ("account_code", F.col("code")),
                                            ("statement", F.col("name")),
                                            ("line_group", F.col("parent")),
                                            ("sign", F.lit(1))]),
    }
    if function_drivers is None:
        function_drivers = gold.sparkSession.createDataFrame(
            [], "entity_id long, function_code string, sbc_pct double")
    stmt = W.fact_statements(gold, scenario_keys)
    keys = ["entity_id", "date_key", "scenario_key"]
    facts = {
        "fact_pl": W.fact_pl(gold, scenario_keys, code_lists),
        "fact_revenue": W.fact_revenue(gold, scenario_keys, code_lists),
        "fact_headcount": W.fact_headcount(gold, scenario_keys, code_lists, function_drivers),
    }
    facts.update({name: stmt.select(*keys, *cols) for name, cols in W.STATEMENT_FACTS.items()})
    return {**dims, **facts}


def write_star_schema(spark: SparkSession, gold: DataFrame, code_lists: DataFrame,
                      out_dir: str, function_drivers: DataFrame | None = None) -> DataFrame:
    """Write and register the twelve star tables; return their row counts.

    The distinct gold rows feed seven of the twelve writes, so they are
    persisted for the duration of the load (recomputed from the scan if an
    executor is lost).
    """
    g = distinct_gold(gold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = sinks.write_tables(star_frames(g, code_lists, function_drivers), out_dir)
    finally:
        g.unpersist()
    sinks.register_views(spark, paths)
    return sinks.row_counts(spark, paths)


def load_star_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "star")
    return write_star_schema(spark, _t(spark, tables_dir, "monthly_tracks"),
                             _t(spark, tables_dir, "code_lists"), out_dir,
                             _t(spark, tables_dir, "function_drivers"))


def write_star(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh of the star tables, registered as views; lists table sizes."""
    return load_star_schema(spark, tables_dir, out_dir)


def write_gold(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "gold")
    sinks.write_gold(_t(spark, tables_dir, "monthly_tracks"), out_dir)
    back = sinks.read_written_gold(spark, out_dir)
    return back.select(*GOLD_KEY, *[c for c in views.SUMMARY_COLUMNS if c not in GOLD_KEY])


def export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "gold_csv")
    sinks.export_csv(_t(spark, tables_dir, "monthly_tracks"), out_dir)
    return sinks.read_csv_export(spark, out_dir).select(*views.SUMMARY_COLUMNS)


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.gold_json(_t(spark, tables_dir, "monthly_tracks"))


# Expected star-table sizes and exported rows, stated as SQL.
LOAD_STAR_SCHEMA_SQL = """
WITH n AS (SELECT count(*) AS n FROM (SELECT DISTINCT entity_id, scenario, date
                                      FROM monthly_tracks) g)
SELECT 'dim_date' AS table_name, (SELECT count(DISTINCT date) FROM monthly_tracks) AS row_count
UNION ALL SELECT 'dim_geo', (SELECT count(DISTINCT code) FROM code_lists WHERE list_name = 'geo')
UNION ALL SELECT 'dim_function', (SELECT count(DISTINCT code) FROM code_lists
                                  WHERE list_name = 'function')
UNION ALL SELECT 'dim_segment', (SELECT count(DISTINCT code) FROM code_lists
                                 WHERE list_name = 'segment')
UNION ALL SELECT 'dim_scenario', (SELECT count(DISTINCT scenario) FROM monthly_tracks)
UNION ALL SELECT 'dim_account', (SELECT count(DISTINCT code) FROM code_lists
                                 WHERE list_name = 'account')
UNION ALL SELECT 'fact_pl', 17 * n FROM n
UNION ALL SELECT 'fact_revenue', 5 * n FROM n
UNION ALL SELECT 'fact_headcount', 5 * n FROM n
UNION ALL SELECT 'fact_balance_sheet', n FROM n
UNION ALL SELECT 'fact_cash_flow', n FROM n
UNION ALL SELECT 'fact_drivers', n FROM n
"""

WRITE_GOLD_SQL = """
SELECT DISTINCT entity_id, scenario, date, year, month, quarter, mode, revenue,
       operating_income, net_income, cash, headcount_total, balance_check, mau_na,
       hc_research, event_notes
FROM monthly_tracks
"""

EXPORT_CSV_SQL = views.READ_GOLD_SQL
