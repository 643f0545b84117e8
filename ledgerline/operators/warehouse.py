"""Star-schema modelling of the gold table: dimensions, surrogate keys, facts.

Dimensions get dense keys 1..n in declared order. Facts unpivot the
gold column families into one row per member with ``inline`` over an
array of structs, which stays inside one projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_key, fiscal_period, quarter_label
from ledgerline.sources.schemas import (BALANCE_SHEET, DRIVERS, FUNCTIONS, GEOS, GOLD_KEY,
                                        member_suffix)
from ledgerline.sources.tables import distinct_gold, work_dir

DIM_COLUMNS = ("dimension", "key", "code", "name", "parent")
CODE_DIMENSIONS = ("geo", "function", "segment", "account")
CASH_FLOW_FACT = ("cfo", "cfi", "cff", "net_change_in_cash", "depreciation", "sbc", "capex")
# The 17 ledger accounts of the P&L fact, each a gold column.
LEDGER_ACCOUNTS = ("ads_revenue", "cloud_revenue", "new_geo_revenue", "device_revenue",
                   "revenue", "cogs", "gross_profit", "rnd_expense", "snm_expense",
                   "gna_expense", "operating_income", "sbc", "interest_income", "tax",
                   "net_income", "platform_operating_income", "frontier_operating_income")
# Segment keys of the two segment operating-income accounts.
SEGMENT_ACCOUNTS = {"platform_operating_income": 1, "frontier_operating_income": 2}


def sequential_keys(df: DataFrame, order: list[Column], key: str = "key",
                    partitions: int | None = None) -> DataFrame:
    """Add dense keys 1..n following ``order`` without a single-task sort.

    Rows are range-partitioned on the order, numbered within each
    partition, and offset by the row counts of the partitions before it.
    Only one count per partition travels through the small offsets table.
    The partitioned rows are checkpointed first: range bounds are sampled
    anew in every evaluation, and counts and rows must see the same ones.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    work_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(key, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_pid", "_rn", "_off"))


def month_spine(entities: DataFrame) -> DataFrame:
    """Each entity's months t = 0 .. horizon − 1 with date, year, month and quarter."""
    e = entities.filter(F.col("start_month").isNotNull() & (F.col("horizon_months") > 0))
    s = e.select("entity_id", "start_month",
                 F.explode(F.sequence(F.lit(0), F.col("horizon_months") - 1)).alias("t"))
    d = F.add_months(F.col("start_month"), F.col("t"))
    return s.select("entity_id", F.col("t").cast("int").alias("t"), d.alias("date"),
                    F.year(d).alias("year"), F.month(d).alias("month"),
                    quarter_label(d).alias("quarter"))


def dim_date(gold: DataFrame) -> DataFrame:
    """Date dimension from the distinct gold dates."""
    d = gold.select("date").filter(F.col("date").isNotNull()).dropDuplicates()
    c = F.col("date")
    return d.select(date_key(c).alias("date_key"), c.alias("date"), F.year(c).alias("year"),
                    quarter_label(c).alias("quarter"), F.month(c).alias("month"),
                    fiscal_period(c).alias("fiscal_period"))


def code_dimension(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Members of one declared code list with keys 1..n by (ordinal, code)."""
    rows = (code_lists.filter(F.col("list_name") == list_name)
            .dropDuplicates(["list_name", "code"]))
    w = Window.partitionBy("list_name").orderBy("ordinal", "code")
    return rows.select(F.lit(list_name).alias("dimension"),
                       F.row_number().over(w).cast("int").alias("key"),
                       "code", "name", "parent")


def scenario_dimension(knobs: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Scenario definitions keyed 1..n by declared type order, then code.

    Types missing from the declared list sort last.
    """
    types = (code_lists.filter(F.col("list_name") == "scenario_type")
             .dropDuplicates(["list_name", "code"])
             .select(F.col("code").alias("scenario_type"), F.col("ordinal").alias("_tord")))
    k = (knobs.select("scenario_code", "label", "scenario_type")
         .join(F.broadcast(types), "scenario_type", "left"))
    keyed = sequential_keys(k, [F.col("_tord").asc_nulls_last(), F.col("scenario_code")])
    return keyed.select(F.lit("scenario").alias("dimension"), "key",
                        F.col("scenario_code").alias("code"), F.col("label").alias("name"),
                        F.col("scenario_type").alias("parent"))


def build_dimensions(code_lists: DataFrame, knobs: DataFrame) -> DataFrame:
    """Geo, function, segment, account and scenario dimensions in one long table."""
    out = scenario_dimension(knobs, code_lists)
    for name in CODE_DIMENSIONS:
        out = out.unionByName(code_dimension(code_lists, name))
    return out.select(*DIM_COLUMNS)


def scenario_keys_by_label(knobs: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Track label to scenario key; a label defined twice takes its smallest key."""
    return (scenario_dimension(knobs, code_lists)
            .groupBy(F.col("name").alias("_label"))
            .agg(F.min("key").alias("scenario_key")))


def _require_key(rows: DataFrame, key: str, label: str, what: str) -> DataFrame:
    """The rows, or a job failure naming a label that found no dimension row.

    The check is a filter, so it also runs where the key itself is not read.
    """
    text = F.concat(F.lit(f"unknown {what}: '"), F.coalesce(F.col(label), F.lit("<null>")), F.lit("'"))
    return rows.filter(F.when(F.col(key).isNull(), F.raise_error(text).cast("boolean")).otherwise(F.lit(True)))


def _with_member_key(long: DataFrame, code_lists: DataFrame, list_name: str, key: str) -> DataFrame:
    """Attach a declared code's key; a code missing from its list fails the job."""
    keys = _member_keys(code_lists, list_name, key)
    return _require_key(long.join(F.broadcast(keys), "_code", "left"), key, "_code", list_name)


def with_scenario_key(gold: DataFrame, scenario_keys: DataFrame) -> DataFrame:
    """Attach ``scenario_key`` by exact label; an unknown label fails the job.

    The key table holds one row per scenario definition; adaptive
    execution broadcasts it when its measured size is small and splits
    skewed labels otherwise.
    """
    j = gold.join(scenario_keys, F.col("scenario") == F.col("_label"), "left")
    return _require_key(j, "scenario_key", "scenario", "track label").drop("_label")


def attach_keys(gold: DataFrame, knobs: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Every gold row, repeats kept, as (entity_id, date_key, scenario_key)."""
    j = with_scenario_key(gold.select("entity_id", "date", "scenario"),
                          scenario_keys_by_label(knobs, code_lists))
    return j.select("entity_id", date_key("date").alias("date_key"), "scenario_key")


def _keyed_gold(gold: DataFrame, scenario_keys: DataFrame, cols) -> DataFrame:
    g = distinct_gold(gold).select(*GOLD_KEY, *cols)
    g = with_scenario_key(g, scenario_keys)
    return g.withColumn("date_key", date_key("date"))


def _member_keys(code_lists: DataFrame, list_name: str, key_name: str) -> DataFrame:
    return code_dimension(code_lists, list_name).select(
        F.col("code").alias("_code"), F.col("key").alias(key_name))


def fact_pl(gold: DataFrame, scenario_keys: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Ledger fact: one row per track-month and account of the declared list."""
    account_cols = list(LEDGER_ACCOUNTS)
    g = _keyed_gold(gold, scenario_keys, account_cols)
    members = F.array(*[F.struct(F.lit(c).alias("_code"), F.col(c).alias("amount"))
                        for c in account_cols])
    long = g.select("entity_id", "date_key", "scenario_key", F.inline(members))
    seg = F.lit(None).cast("int")
    for code, key in SEGMENT_ACCOUNTS.items():
        seg = F.when(F.col("_code") == code, F.lit(key)).otherwise(seg)
    return (_with_member_key(long, code_lists, "account", "account_key")
            .select("entity_id", "date_key", "scenario_key", seg.alias("segment_key"),
                    "account_key", "amount"))


def fact_revenue(gold: DataFrame, scenario_keys: DataFrame, code_lists: DataFrame,
                 geos=GEOS) -> DataFrame:
    """One row per geo and track-month: users, price, currency and ads revenue."""
    fams = ("mau", "arpu", "fx", "adsrev")
    cols = [f"{f}_{member_suffix(g)}" for g in geos for f in fams]
    g = _keyed_gold(gold, scenario_keys, cols)
    members = F.array(*[F.struct(
        F.lit(geo).alias("_code"),
        F.col(f"mau_{member_suffix(geo)}").alias("mau_millions"),
        F.col(f"arpu_{member_suffix(geo)}").alias("arpu"),
        F.col(f"fx_{member_suffix(geo)}").alias("fx_rate"),
        F.col(f"adsrev_{member_suffix(geo)}").alias("ads_revenue")) for geo in geos])
    long = g.select("entity_id", "date_key", "scenario_key", F.inline(members))
    return (_with_member_key(long, code_lists, "geo", "geo_key")
            .select("entity_id", "date_key", "scenario_key", "geo_key", "mau_millions",
                    "arpu", "fx_rate", "ads_revenue"))


def fact_headcount(gold: DataFrame, scenario_keys: DataFrame, code_lists: DataFrame,
                   function_drivers: DataFrame, functions=FUNCTIONS) -> DataFrame:
    """One row per function and track-month: heads, cash pay and stock compensation."""
    cols = [f"{p}_{member_suffix(f)}" for f in functions for p in ("hc", "comp")]
    g = _keyed_gold(gold, scenario_keys, cols)
    members = F.array(*[F.struct(F.lit(f).alias("_code"),
                                 F.col(f"hc_{member_suffix(f)}").alias("headcount"),
                                 F.col(f"comp_{member_suffix(f)}").alias("cash_comp"))
                        for f in functions])
    long = g.select("entity_id", "date_key", "scenario_key", F.inline(members))
    rates = (function_drivers.select("entity_id", F.col("function_code").alias("_code"),
                                     "sbc_pct")
             .dropDuplicates(["entity_id", "_code"]))
    keyed = _with_member_key(long, code_lists, "function", "function_key")
    return (keyed.join(rates, ["entity_id", "_code"], "left")
            .select("entity_id", "date_key", "scenario_key", "function_key", "headcount",
                    "cash_comp", (F.col("cash_comp") * F.col("sbc_pct")).alias("sbc")))


STATEMENT_FACTS = {
    "fact_balance_sheet": BALANCE_SHEET,
    "fact_cash_flow": CASH_FLOW_FACT,
    "fact_drivers": DRIVERS,
}


def fact_statements(gold: DataFrame, scenario_keys: DataFrame) -> DataFrame:
    """Balance-sheet, cash-flow and driver measures per track-month, keyed."""
    cols = list(BALANCE_SHEET) + [c for c in CASH_FLOW_FACT] + list(DRIVERS)
    g = _keyed_gold(gold, scenario_keys, cols)
    order = ["cash", "accounts_receivable", "ppe_net", "other_assets", "total_assets",
             "accounts_payable", "deferred_revenue", "total_liabilities", "retained_earnings",
             "paid_in_capital", "total_equity", "balance_check"]
    return g.select("entity_id", "date_key", "scenario_key", *order, *CASH_FLOW_FACT,
                    *DRIVERS)


def widen_members(geo_drivers: DataFrame, function_drivers: DataFrame,
                  geos=GEOS, functions=FUNCTIONS) -> DataFrame:
    """Long per-geo and per-function starting drivers as one wide row per entity.

    Both tables are projected onto the same wide layout and unioned, so a
    single aggregation by entity builds the row.
    """
    geo_cols = {}
    for fam, src in (("mau", "start_mau_m"), ("arpu", "start_arpu"), ("fx", "fx_base")):
        for g in geos:
            geo_cols[f"{fam}_{member_suffix(g)}"] = (g, src)
    fn_cols = {}
    for f in functions:
        fn_cols[f"hc_{member_suffix(f)}"] = (f, F.col("start_heads"))
        fn_cols[f"comp_{member_suffix(f)}"] = (f, F.col("start_heads") * F.col("annual_pay")
                                               / 12)
    null = F.lit(None).cast("double")
    gsel = [F.col("entity_id")]
    gsel += [F.when(F.col("geo_code") == code, F.col(src)).alias(n)
             for n, (code, src) in geo_cols.items()]
    gsel += [null.alias(n) for n in fn_cols]
    fsel = [F.col("entity_id")]
    fsel += [null.alias(n) for n in geo_cols]
    fsel += [F.when(F.col("function_code") == code, expr).alias(n)
             for n, (code, expr) in fn_cols.items()]
    both = (geo_drivers.dropDuplicates(["entity_id", "geo_code"]).select(*gsel)
            .unionByName(function_drivers.dropDuplicates(["entity_id", "function_code"])
                         .select(*fsel)))
    names = list(geo_cols) + list(fn_cols)
    return both.groupBy("entity_id").agg(*[F.max(n).alias(n) for n in names])


def validate_drivers(entities: DataFrame, geo_drivers: DataFrame,
                     function_drivers: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Offending driver rows with their reason: unknown code or entity, list length."""
    known = entities.select("entity_id").dropDuplicates()

    def codes(list_name):
        return (code_lists.filter(F.col("list_name") == list_name)
                .select(F.col("code").alias("_known")).dropDuplicates())

    def report(df, table, code_col, list_name):
        rows = df.select("entity_id", F.col(code_col).alias("code"), *(
            ["alloc_lines", "alloc_shares"] if table == "function_drivers" else []))
        unknown_code = (rows.join(F.broadcast(codes(list_name)),
                                  F.col("code") == F.col("_known"), "left_anti")
                        .select(F.lit(table).alias("table_name"), "entity_id", "code",
                                F.lit("unknown_code").alias("reason")))
        unknown_entity = (rows.join(known, "entity_id", "left_anti")
                          .select(F.lit(table).alias("table_name"), "entity_id", "code",
                                  F.lit("unknown_entity").alias("reason")))
        out = unknown_code.unionByName(unknown_entity)
        if table == "function_drivers":
            out = out.unionByName(rows.filter(unpaired_lists()).select(
                F.lit(table).alias("table_name"), "entity_id", "code",
                F.lit("list_length").alias("reason")))
        return out

    return (report(geo_drivers, "geo_drivers", "geo_code", "geo")
            .unionByName(report(function_drivers, "function_drivers", "function_code",
                                "function"))
            .dropDuplicates())


def code_key(code) -> Column:
    """A code without outer white space and in upper case."""
    return F.upper(F.btrim(F.col(code), F.lit(" \t\r\n\v\f")))


def declared_codes(code_lists: DataFrame, list_names) -> DataFrame:
    """Declared codes keyed by ``code_key``."""
    return (code_lists.filter(F.col("list_name").isin(list(list_names)))
            .select(code_key("code").alias("_key"), F.col("code").alias("_declared"))
            .dropDuplicates(["_key"]))


def unpaired_lists() -> Column:
    """Whether a function's pay lines and their shares do not pair up."""
    return (F.col("alloc_lines").isNull() | F.col("alloc_shares").isNull()
            | (F.size("alloc_lines") != F.size("alloc_shares")))


def quarantine(rejects: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Rejected driver rows with what a build does about them.

    ``corrected_code`` is the declared code that differs from the reported one
    only in case or outer white space. ``action`` is ``corrected`` where there
    is one, ``failed`` for other unknown codes, which stop a build, and
    ``left out`` for rows that a build does without.
    """
    lists = {"geo": "geo_drivers", "function": "function_drivers"}
    known = None
    for name, table in lists.items():
        codes = declared_codes(code_lists, [name]).withColumn("table_name", F.lit(table))
        known = codes if known is None else known.unionByName(codes)
    corrected = F.when(F.col("reason") == "unknown_code", F.col("_declared"))
    return (rejects.withColumn("_key", code_key("code"))
            .join(F.broadcast(known), ["table_name", "_key"], "left")
            .select("table_name", "entity_id", "code", "reason", corrected.alias("corrected_code"),
                    F.when(corrected.isNotNull(), "corrected")
                    .when(F.col("reason") == "unknown_code", "failed")
                    .otherwise("left out").alias("action")))


class UnknownCodeError(ValueError):
    """Driver rows name codes missing from the declared code lists."""


# Semantics as SQL, for checking the operators.
MONTH_SPINE_SQL = """
SELECT entity_id, CAST(t AS INT) AS t, CAST(start_month + to_months(t) AS DATE) AS date,
       year(start_month + to_months(t)) AS year, month(start_month + to_months(t)) AS month,
       year(start_month + to_months(t)) || '-Q' || quarter(start_month + to_months(t))
         AS quarter
FROM entities, range(0, 100000) r(t)
WHERE start_month IS NOT NULL AND horizon_months > 0 AND t < horizon_months
"""

DIM_DATE_SQL = """
SELECT DISTINCT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INT) AS date_key,
       date, year(date) AS year, year(date) || '-Q' || quarter(date) AS quarter,
       month(date) AS month, strftime(date, '%Y-%m') AS fiscal_period
FROM monthly_tracks WHERE date IS NOT NULL
"""

_SCENARIO_DIM_SQL = """
SELECT 'scenario' AS dimension,
       CAST(row_number() OVER (ORDER BY t.ordinal NULLS LAST, k.scenario_code) AS INT) AS key,
       k.scenario_code AS code, k.label AS name, k.scenario_type AS parent
FROM scenario_knobs k
LEFT JOIN (SELECT DISTINCT code, ordinal FROM code_lists WHERE list_name = 'scenario_type') t
  ON t.code = k.scenario_type
"""

BUILD_DIMENSIONS_SQL = _SCENARIO_DIM_SQL + """
UNION ALL
SELECT list_name AS dimension,
       CAST(row_number() OVER (PARTITION BY list_name ORDER BY ordinal, code) AS INT) AS key,
       code, name, parent
FROM (SELECT DISTINCT ON (list_name, code) * FROM code_lists
      WHERE list_name IN ('geo', 'function', 'segment', 'account')) c
"""

_SCENARIO_KEYS_SQL = f"""
scenario_keys AS (SELECT name AS label, min(key) AS scenario_key
                  FROM ({_SCENARIO_DIM_SQL}) d GROUP BY name)"""

ATTACH_KEYS_SQL = f"""
WITH {_SCENARIO_KEYS_SQL}
SELECT g.entity_id,
       CAST(year(g.date) * 10000 + month(g.date) * 100 + day(g.date) AS INT) AS date_key,
       k.scenario_key
FROM monthly_tracks g JOIN scenario_keys k ON k.label = g.scenario
"""


def _fact_pl_sql() -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT entity_id, scenario, date, '{c}' AS code, {c} AS amount FROM g"
        for c in LEDGER_ACCOUNTS)
    return f"""WITH {_SCENARIO_KEYS_SQL},
g AS (SELECT DISTINCT * FROM monthly_tracks),
acc AS (SELECT code, CAST(row_number() OVER (ORDER BY ordinal, code) AS INT) AS account_key
        FROM (SELECT DISTINCT ON (code) * FROM code_lists WHERE list_name = 'account') a),
l AS ({unions})
SELECT l.entity_id,
       CAST(year(l.date) * 10000 + month(l.date) * 100 + day(l.date) AS INT) AS date_key,
       k.scenario_key,
       CASE l.code WHEN 'platform_operating_income' THEN 1
                   WHEN 'frontier_operating_income' THEN 2 END AS segment_key,
       acc.account_key, l.amount
FROM l JOIN acc ON acc.code = l.code JOIN scenario_keys k ON k.label = l.scenario"""


FACT_PL_SQL = _fact_pl_sql()


def _fact_revenue_sql() -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT entity_id, scenario, date, '{g}' AS code, mau_{g.lower()} AS mau_millions, "
        f"arpu_{g.lower()} AS arpu, fx_{g.lower()} AS fx_rate, "
        f"adsrev_{g.lower()} AS ads_revenue FROM g" for g in GEOS)
    return f"""WITH {_SCENARIO_KEYS_SQL},
g AS (SELECT DISTINCT * FROM monthly_tracks),
geo AS (SELECT code, CAST(row_number() OVER (ORDER BY ordinal, code) AS INT) AS geo_key
        FROM (SELECT DISTINCT ON (code) * FROM code_lists WHERE list_name = 'geo') a),
l AS ({unions})
SELECT l.entity_id,
       CAST(year(l.date) * 10000 + month(l.date) * 100 + day(l.date) AS INT) AS date_key,
       k.scenario_key, geo.geo_key, l.mau_millions, l.arpu, l.fx_rate, l.ads_revenue
FROM l JOIN geo ON geo.code = l.code JOIN scenario_keys k ON k.label = l.scenario"""


FACT_REVENUE_SQL = _fact_revenue_sql()


def _fact_headcount_sql() -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT entity_id, scenario, date, '{f}' AS code, hc_{f.lower()} AS headcount, "
        f"comp_{f.lower()} AS cash_comp FROM g" for f in FUNCTIONS)
    return f"""WITH {_SCENARIO_KEYS_SQL},
g AS (SELECT DISTINCT * FROM monthly_tracks),
fn AS (SELECT code, CAST(row_number() OVER (ORDER BY ordinal, code) AS INT) AS function_key
       FROM (SELECT DISTINCT ON (code) * FROM code_lists WHERE list_name = 'function') a),
rates AS (SELECT DISTINCT ON (entity_id, function_code) entity_id, function_code, sbc_pct
          FROM function_drivers),
l AS ({unions})
SELECT l.entity_id,
       CAST(year(l.date) * 10000 + month(l.date) * 100 + day(l.date) AS INT) AS date_key,
       k.scenario_key, fn.function_key, l.headcount, l.cash_comp,
       l.cash_comp * r.sbc_pct AS sbc
FROM l JOIN fn ON fn.code = l.code JOIN scenario_keys k ON k.label = l.scenario
LEFT JOIN rates r ON r.entity_id = l.entity_id AND r.function_code = l.code"""


FACT_HEADCOUNT_SQL = _fact_headcount_sql()

FACT_STATEMENTS_SQL = f"""
WITH {_SCENARIO_KEYS_SQL},
g AS (SELECT DISTINCT * FROM monthly_tracks)
SELECT g.entity_id,
       CAST(year(g.date) * 10000 + month(g.date) * 100 + day(g.date) AS INT) AS date_key,
       k.scenario_key, cash, accounts_receivable, ppe_net, other_assets, total_assets,
       accounts_payable, deferred_revenue, total_liabilities, retained_earnings,
       paid_in_capital, total_equity, balance_check, cfo, cfi, cff, net_change_in_cash,
       depreciation, sbc, capex, total_mau_m, cloud_customers, cloud_arpu_annual, device_units,
       marketing_spend, gross_logo_adds, churn_rate, compute_units, infra_unit_cost
FROM g JOIN scenario_keys k ON k.label = g.scenario
"""


def _widen_sql() -> str:
    geo = [f"max(CASE WHEN geo_code = '{g}' THEN {src} END) AS {fam}_{g.lower()}"
           for fam, src in (("mau", "start_mau_m"), ("arpu", "start_arpu"), ("fx", "fx_base"))
           for g in GEOS]
    fn = []
    for f in FUNCTIONS:
        fn.append(f"max(CASE WHEN function_code = '{f}' THEN start_heads END) AS hc_{f.lower()}")
        fn.append(f"max(CASE WHEN function_code = '{f}' THEN start_heads * annual_pay / 12 END)"
                  f" AS comp_{f.lower()}")
    return f"""WITH ids AS (SELECT entity_id FROM geo_drivers UNION SELECT entity_id
                  FROM function_drivers),
g AS (SELECT entity_id, {', '.join(geo)} FROM geo_drivers GROUP BY entity_id),
f AS (SELECT entity_id, {', '.join(fn)} FROM function_drivers GROUP BY entity_id)
SELECT * FROM ids LEFT JOIN g USING (entity_id) LEFT JOIN f USING (entity_id)"""


WIDEN_MEMBERS_SQL = _widen_sql()

VALIDATE_DRIVERS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'geo_drivers' AS table_name, entity_id, geo_code AS code, 'unknown_code' AS reason
  FROM geo_drivers WHERE geo_code NOT IN (SELECT code FROM code_lists WHERE list_name = 'geo')
     OR geo_code IS NULL
  UNION ALL
  SELECT 'geo_drivers', entity_id, geo_code, 'unknown_entity' FROM geo_drivers
  WHERE entity_id NOT IN (SELECT entity_id FROM entities) OR entity_id IS NULL
  UNION ALL
  SELECT 'function_drivers', entity_id, function_code, 'unknown_code' FROM function_drivers
  WHERE function_code NOT IN (SELECT code FROM code_lists WHERE list_name = 'function')
     OR function_code IS NULL
  UNION ALL
  SELECT 'function_drivers', entity_id, function_code, 'unknown_entity' FROM function_drivers
  WHERE entity_id NOT IN (SELECT entity_id FROM entities) OR entity_id IS NULL
  UNION ALL
  SELECT 'function_drivers', entity_id, function_code, 'list_length' FROM function_drivers
  WHERE alloc_lines IS NULL OR alloc_shares IS NULL OR len(alloc_lines) <> len(alloc_shares))
"""
