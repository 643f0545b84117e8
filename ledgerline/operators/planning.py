"""Driver-based planning: drivers, events and knobs projected month by month.

Each entity's months come from its own start month and horizon. Growth
paths are closed-form powers of the month index; the two recursions
(customer base and cash) are folded with ``aggregate`` over an array that
is bounded by the horizon, one track per row, so no shuffle and no
single task ever holds more than one track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import ratio
from ledgerline.operators.scenarios import effective_knobs, hiring_growth, scenarios_per_entity
from ledgerline.operators.warehouse import month_spine

# Seasonal factors of a newly entered market, January to December.
NEW_MARKET_SEASON = (0.94, 0.93, 0.96, 0.99, 1.00, 1.01, 1.00, 0.99, 1.02, 1.06, 1.14, 1.20)
# A new market ramps to this many monthly users at this monthly price.
NEW_MARKET_USERS = 95e6
NEW_MARKET_ARPU = 2.4
# Product launch: subscription revenue uplift reached after a year.
LAUNCH_UPLIFT = 0.18
DAYS_PER_MONTH = 30.4
# Months of subscription revenue billed in advance.
DEFERRED_MONTHS = 3.0


def annual_growth(start: Column | str, rate: Column | str, t: Column | str = "t") -> Column:
    """start × (1 + g)^((t + 1) / 12): an annual rate compounded monthly."""
    s, g, tt = (F.col(x) if isinstance(x, str) else x for x in (start, rate, t))
    return s * F.pow(1 + g, (tt + 1) / 12.0)


def monthly_growth(start: Column | str, rate: Column | str, t: Column | str = "t",
                   offset: int = 1, sign: int = 1) -> Column:
    """start × (1 ± r)^(t + offset): a monthly rate."""
    s, r, tt = (F.col(x) if isinstance(x, str) else x for x in (start, rate, t))
    return s * F.pow(1 + sign * r, tt + offset)


# ---------------------------------------------------------------- events

def distinct_events(events: DataFrame, entities: DataFrame) -> DataFrame:
    """Events counted once per event_id, of known entities only.

    Copies collapse map-side before the shuffle; the entity list is
    broadcast when its size is proven small.
    """
    known = entities.select("entity_id").dropDuplicates()
    return events.dropDuplicates(["event_id"]).join(known, "entity_id", "left_semi")


EVENT_GROUP = ("entity_id", "track", "kind", "member")


def apply_events(events: DataFrame, entities: DataFrame) -> DataFrame:
    """Monthly multiplicative event factors and notes per event group.

    Persistent events multiply every month from their period on (earlier
    periods count from the first month); the others only their own month.
    Month cells, factor contributions and notes are unioned and grouped
    once by (group, month), which keeps a null member as its own group;
    a running product over each group's months then carries the
    persistent part forward.
    """
    ent = (entities.filter(F.col("start_month").isNotNull() & (F.col("horizon_months") > 0))
           .select("entity_id", F.col("start_month").alias("_start"),
                   F.col("horizon_months").alias("_horizon"))
           .dropDuplicates(["entity_id"]))
    ev = distinct_events(events, entities).join(ent, "entity_id")
    nul_d = F.lit(None).cast("double")
    nul_note = F.lit(None).cast("struct<event_id:bigint,note:string>")
    # Each group's months are generated from the group row itself, so an
    # entity with many event groups causes no skewed join.
    groups = ev.select(*EVENT_GROUP, "_start", "_horizon").dropDuplicates(list(EVENT_GROUP))
    grid = (groups.withColumn("t", F.explode(F.sequence(F.lit(0), F.col("_horizon") - 1)))
            .select(*EVENT_GROUP, F.add_months("_start", F.col("t")).alias("date"),
                    F.col("t").cast("int").alias("t"), nul_d.alias("_pf"), nul_d.alias("_tf"),
                    nul_note.alias("_note")))
    pers = F.col("persistent")
    fac = ev.select(*EVENT_GROUP,
                    F.when(pers, F.greatest("period", "_start")).otherwise(F.col("period"))
                    .alias("date"), F.lit(None).cast("int").alias("t"),
                    F.when(pers, 1 + F.col("magnitude")).alias("_pf"),
                    F.when(~pers, 1 + F.col("magnitude")).alias("_tf"), nul_note.alias("_note"))
    nts = (ev.filter(F.col("note").isNotNull() & (F.col("note") != ""))
           .select(*EVENT_GROUP, F.col("period").alias("date"),
                   F.lit(None).cast("int").alias("t"), nul_d.alias("_pf"), nul_d.alias("_tf"),
                   F.struct("event_id", "note").alias("_note")))
    cells = (grid.unionByName(fac).unionByName(nts)
             .groupBy(*EVENT_GROUP, "date")
             .agg(F.max("t").alias("t"), F.product("_pf").alias("_pf"),
                  F.product("_tf").alias("_tf"),
                  F.sort_array(F.collect_list("_note")).alias("_n"))
             .filter(F.col("t").isNotNull()))
    w = (Window.partitionBy(*EVENT_GROUP).orderBy("t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.product(F.coalesce(F.col("_pf"), F.lit(1.0))).over(w)
    factor = running * F.coalesce(F.col("_tf"), F.lit(1.0))
    notes = F.array_join(F.transform("_n", lambda x: x["note"]), "; ")
    return cells.select(*EVENT_GROUP, "date", factor.alias("factor"), notes.alias("notes"))


# ---------------------------------------------------------------- drivers

def compound_drivers(entities: DataFrame, geo_drivers: DataFrame,
                     function_drivers: DataFrame) -> DataFrame:
    """Base-plan driver paths per entity, month, driver and member."""
    spine = month_spine(entities).select("entity_id", "t", "date")
    ent = entities.join(spine, "entity_id")
    scalar = F.array(
        F.struct(F.lit("contract_value").alias("driver"),
                 monthly_growth("contract_value_annual", "contract_growth").alias("value")),
        F.struct(F.lit("device_units").alias("driver"),
                 monthly_growth("device_units", "device_unit_growth").alias("value")),
        F.struct(F.lit("device_bom").alias("driver"),
                 monthly_growth("device_bom", "bom_decline", sign=-1).alias("value")),
        F.struct(F.lit("infra_unit_cost").alias("driver"),
                 monthly_growth("infra_unit_cost", "infra_decline", sign=-1).alias("value")),
        F.struct(F.lit("marketing_spend").alias("driver"),
                 monthly_growth("marketing_spend", "marketing_growth", offset=0)
                 .alias("value")))
    out = ent.select("entity_id", "t", "date", F.inline(scalar)).select(
        "entity_id", "t", "date", "driver", F.lit(None).cast("string").alias("member"), "value")
    geo = (geo_drivers.dropDuplicates(["entity_id", "geo_code"]).join(spine, "entity_id")
           .select("entity_id", "t", "date", F.inline(F.array(
               F.struct(F.lit("mau").alias("driver"), F.col("geo_code").alias("member"),
                        annual_growth("start_mau_m", "mau_growth_annual").alias("value")),
               F.struct(F.lit("arpu").alias("driver"), F.col("geo_code").alias("member"),
                        annual_growth("start_arpu", "arpu_growth_annual").alias("value"))))))
    fn = (function_drivers.dropDuplicates(["entity_id", "function_code"]).join(spine, "entity_id")
          .select("entity_id", "t", "date", F.lit("heads").alias("driver"),
                  F.col("function_code").alias("member"),
                  annual_growth("start_heads", "hc_growth_annual").alias("value")))
    return out.unionByName(geo).unionByName(fn)


def usage_revenue(entities: DataFrame, geo_drivers: DataFrame) -> DataFrame:
    """Base-plan ads revenue per entity, geo and month."""
    spine = month_spine(entities).select("entity_id", "t", "date", "month")
    g = geo_drivers.dropDuplicates(["entity_id", "geo_code"]).join(spine, "entity_id")
    season = F.try_element_at(F.col("season"), F.col("month"))
    mau = annual_growth("start_mau_m", "mau_growth_annual")
    arpu = annual_growth("start_arpu", "arpu_growth_annual") * season
    return g.select("entity_id", "geo_code", "date", mau.alias("mau_m"), arpu.alias("arpu"),
                    F.col("fx_base").alias("fx"),
                    (mau * 1e6 * arpu * F.col("fx_base") / 12).alias("ads_revenue"))


def entity_scenario_months(entities: DataFrame, knobs: DataFrame) -> DataFrame:
    """Entity drivers fanned out over applicable scenarios and months.

    Months are generated from each (entity, scenario) row itself rather
    than joined from a month table, so an entity with many scenarios
    causes no skewed join.
    """
    e = entities.filter(F.col("start_month").isNotNull() & (F.col("horizon_months") > 0))
    fan = scenarios_per_entity(e, knobs)
    m = fan.withColumn("t", F.explode(F.sequence(F.lit(0), F.col("horizon_months") - 1)))
    m = m.withColumn("t", F.col("t").cast("int"))
    m = m.withColumn("date", F.add_months("start_month", F.col("t")))
    return m.withColumn("month", F.month("date"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by key over all tasks, however small they are.

    For rows that are about to be multiplied, such as tracks into months: by
    their size before that, adaptive execution would leave them to a few tasks.
    """
    spark = rows.sparkSession
    n = max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(n, *keys)


def marketing_spend_path(t: Column) -> Column:
    return monthly_growth("marketing_spend", "marketing_growth", t, offset=0) * F.col(
        "marketing_spend_mult")


def gross_adds(spend: Column) -> Column:
    return (F.col("base_logo_adds")
            * (1 + F.col("marketing_alpha") * F.log1p(ratio(spend, "marketing_ref_spend")))
            * F.col("macro_index"))


def marketing_response(entities: DataFrame, knobs: DataFrame) -> DataFrame:
    """Paid marketing spend and the gross new customers it buys, per scenario."""
    m = entity_scenario_months(entities, knobs)
    spend = marketing_spend_path(F.col("t"))
    return m.select("entity_id", "scenario_code", "t", "date", spend.alias("spend"),
                    gross_adds(spend).alias("gross_adds"))


def customer_path() -> Column:
    """Customers per month, folded from the opening base over the horizon."""
    ts = F.sequence(F.lit(0), F.col("horizon_months") - 1)
    adds = F.transform(ts, lambda t: gross_adds(marketing_spend_path(t)))
    keep = 1 - F.col("churn_rate") - F.col("churn_add")
    start = F.struct(F.col("cloud_customers").cast("double").alias("c"),
                     F.array().cast("array<double>").alias("path"))

    def step(acc, a):
        c = acc["c"] * keep + a
        return F.struct(c.alias("c"), F.concat(acc["path"], F.array(c)).alias("path"))

    return F.aggregate(adds, start, step, lambda acc: acc["path"])


def _track_rows(entities: DataFrame, knobs: DataFrame) -> DataFrame:
    e = entities.filter(F.col("start_month").isNotNull() & (F.col("horizon_months") > 0))
    return scenarios_per_entity(e, knobs)


def customer_rollforward(entities: DataFrame, knobs: DataFrame) -> DataFrame:
    """Subscription customers per month under churn and marketing-driven adds."""
    tr = _track_rows(entities, knobs).withColumn("_path", customer_path())
    x = tr.select("entity_id", "scenario_code", "start_month",
                  F.posexplode("_path").alias("t", "customers"))
    return x.select("entity_id", "scenario_code", F.col("t").cast("int").alias("t"),
                    F.add_months("start_month", F.col("t")).alias("date"), "customers")


def launch_uplift(t: Column) -> Column:
    return F.when(F.col("product_launch"),
                  1 + LAUNCH_UPLIFT * F.least(F.lit(1.0), t / 12.0)).otherwise(F.lit(1.0))


def subscription_revenue(entities: DataFrame, knobs: DataFrame) -> DataFrame:
    """Monthly subscription revenue per entity and scenario."""
    c = customer_rollforward(entities, knobs)
    e = entities.select("entity_id", "contract_value_annual", "contract_growth")
    k = knob_values(knobs)
    j = c.join(e, "entity_id").join(k, "scenario_code")
    cv = monthly_growth("contract_value_annual", "contract_growth")
    rev = F.col("customers") * cv / 12 * F.col("macro_index") * launch_uplift(F.col("t"))
    return j.select("entity_id", "scenario_code", "t", "date", rev.alias("cloud_revenue"))


def knob_values(knobs: DataFrame) -> DataFrame:
    """Effective macro index and launch switch per scenario."""
    return effective_knobs(knobs).select("scenario_code", "macro_index", "product_launch")


def ramp_revenue(t: Column, ramp: Column, month: Column) -> Column:
    season = F.element_at(F.array(*[F.lit(s) for s in NEW_MARKET_SEASON]), month)
    share = F.least(F.lit(1.0), ratio(t.cast("double"), ramp.cast("double")))
    return NEW_MARKET_USERS * share * NEW_MARKET_ARPU * season / 12


def market_ramp(entities: DataFrame, knobs: DataFrame) -> DataFrame:
    """Revenue of a newly entered market for scenarios that switch on expansion."""
    m = entity_scenario_months(entities.select("entity_id", "start_month", "horizon_months"),
                               knobs.filter(F.col("new_geo")))
    rev = ramp_revenue(F.col("t"), F.col("new_geo_ramp_months"), F.col("month"))
    return m.select("entity_id", "scenario_code", "t", "date", rev.alias("new_geo_revenue"))


def unit_economics(entities: DataFrame) -> DataFrame:
    """Monthly device units, revenue and cost per entity on the base plan."""
    spine = month_spine(entities).select("entity_id", "t", "date")
    e = entities.join(spine, "entity_id")
    units = monthly_growth("device_units", "device_unit_growth")
    bom = monthly_growth("device_bom", "bom_decline", sign=-1)
    return e.select("entity_id", "t", "date", units.alias("units"),
                    (units * F.col("device_price")).alias("device_revenue"),
                    (units * bom).alias("device_cost"))


def _function_months(entities: DataFrame, function_drivers: DataFrame,
                     knobs: DataFrame) -> DataFrame:
    m = entity_scenario_months(entities.select("entity_id", "start_month", "horizon_months"),
                               knobs)
    fd = function_drivers.dropDuplicates(["entity_id", "function_code"])
    return m.join(fd, "entity_id")


def workforce_cost(entities: DataFrame, function_drivers: DataFrame,
                   knobs: DataFrame) -> DataFrame:
    """Headcount, cash pay and stock compensation per scenario, function and month."""
    j = _function_months(entities, function_drivers, knobs)
    heads = annual_growth("start_heads", hiring_growth("function_code"))
    pay = heads * F.col("annual_pay") / 12
    return j.select("entity_id", "scenario_code", "function_code", "t", "date",
                    heads.alias("heads"), pay.alias("pay"),
                    (pay * F.col("sbc_pct")).alias("sbc"))


def allocate_costs(entities: DataFrame, function_drivers: DataFrame,
                   knobs: DataFrame) -> DataFrame:
    """Function pay spread over P&L lines by each function's share lists.

    Shares are gathered per track and line before the months are made. Each
    month then sums its own few shares, and the months are never grouped.
    """
    shares = (function_drivers.dropDuplicates(["entity_id", "function_code"])
              .filter(F.col("alloc_lines").isNotNull() & F.col("alloc_shares").isNotNull()
                      & (F.size("alloc_lines") == F.size("alloc_shares")))
              .select("entity_id", "function_code", "start_heads", "hc_growth_annual", "annual_pay",
                      F.inline(F.arrays_zip(F.col("alloc_lines").alias("line"),
                                            F.col("alloc_shares").alias("share")))))
    line = ["entity_id", "scenario_code", "line", "start_month"]
    paid = (_track_rows(entities.select("entity_id", "start_month", "horizon_months"), knobs)
            .join(shares, "entity_id")
            .select(*line, F.struct("horizon_months", "start_heads", hiring_growth("function_code").alias("growth"),
                                    "annual_pay", "share").alias("_paid")))
    months = (spread(paid, "entity_id", "scenario_code").groupBy(*line).agg(F.collect_list("_paid").alias("_paid"))
              .select(*line, "_paid", F.explode(F.sequence(
                  F.lit(0), F.array_max("_paid.horizon_months") - 1)).alias("t")))

    def amount(p: Column) -> Column:
        pay = annual_growth(p["start_heads"], p["growth"]) * p["annual_pay"] / 12
        return F.when(F.col("t") < p["horizon_months"], pay * p["share"])

    total = F.aggregate(F.transform("_paid", amount), F.lit(None).cast("double"),
                        lambda acc, x: F.coalesce(acc + x, acc, x))
    return months.select("entity_id", "scenario_code", "line", F.col("t").cast("int").alias("t"),
                         F.add_months("start_month", F.col("t")).alias("date"), total.alias("amount"))


# Semantics as SQL over the raw tables, for checking the operators.
_SPINE = """spine AS (
  SELECT entity_id, t, CAST(start_month + to_months(t) AS DATE) AS date
  FROM entities, range(0, 100000) r(t)
  WHERE start_month IS NOT NULL AND horizon_months > 0 AND t < horizon_months)"""

_FAN = """k AS (
  SELECT scenario_code, entity_id AS knob_entity,
         coalesce(marketing_spend_mult, 1.0) AS marketing_spend_mult,
         coalesce(arpu_shock, 0.0) AS arpu_shock, coalesce(churn_add, 0.0) AS churn_add,
         coalesce(macro_index, 1.0) AS macro_index, coalesce(capex_mult, 1.0) AS capex_mult,
         coalesce(headcount_freeze, false) AS headcount_freeze,
         coalesce(new_geo, false) AS new_geo,
         coalesce(new_geo_ramp_months, 18) AS new_geo_ramp_months,
         coalesce(product_launch, false) AS product_launch, hc_mult_functions, hc_mult_values
  FROM scenario_knobs),
fan AS (SELECT e.*, k.* FROM entities e JOIN k
        ON k.knob_entity IS NULL OR k.knob_entity = e.entity_id)"""

APPLY_EVENTS_SQL = f"""
WITH {_SPINE},
ev AS (SELECT DISTINCT ON (event_id) p.*, e.start_month FROM plan_events p
       JOIN entities e USING (entity_id)),
grp AS (SELECT DISTINCT entity_id, track, kind, member FROM ev),
cells AS (SELECT grp.*, spine.t, spine.date FROM grp JOIN spine USING (entity_id))
SELECT c.entity_id, c.track, c.kind, c.member, c.date,
  coalesce((SELECT product(1 + magnitude) FROM ev
            WHERE ev.entity_id = c.entity_id AND ev.track = c.track AND ev.kind = c.kind
              AND ev.member IS NOT DISTINCT FROM c.member AND ev.persistent
              AND ev.period <= c.date), 1.0)
  * coalesce((SELECT product(1 + magnitude) FROM ev
              WHERE ev.entity_id = c.entity_id AND ev.track = c.track AND ev.kind = c.kind
                AND ev.member IS NOT DISTINCT FROM c.member AND NOT ev.persistent
                AND ev.period = c.date), 1.0) AS factor,
  coalesce((SELECT string_agg(note, '; ' ORDER BY event_id) FROM ev
            WHERE ev.entity_id = c.entity_id AND ev.track = c.track AND ev.kind = c.kind
              AND ev.member IS NOT DISTINCT FROM c.member AND ev.period = c.date
              AND note IS NOT NULL AND note <> ''), '') AS notes
FROM cells c
"""

COMPOUND_DRIVERS_SQL = f"""
WITH {_SPINE},
e AS (SELECT * FROM entities JOIN spine USING (entity_id))
SELECT entity_id, t, date, 'contract_value' AS driver, NULL::VARCHAR AS member,
       contract_value_annual * pow(1 + contract_growth, t + 1) AS value FROM e
UNION ALL SELECT entity_id, t, date, 'device_units', NULL,
       device_units * pow(1 + device_unit_growth, t + 1) FROM e
UNION ALL SELECT entity_id, t, date, 'device_bom', NULL,
       device_bom * pow(1 - bom_decline, t + 1) FROM e
UNION ALL SELECT entity_id, t, date, 'infra_unit_cost', NULL,
       infra_unit_cost * pow(1 - infra_decline, t + 1) FROM e
UNION ALL SELECT entity_id, t, date, 'marketing_spend', NULL,
       marketing_spend * pow(1 + marketing_growth, t) FROM e
UNION ALL SELECT g.entity_id, t, date, 'mau', geo_code,
       start_mau_m * pow(1 + mau_growth_annual, (t + 1) / 12.0)
  FROM (SELECT DISTINCT ON (entity_id, geo_code) * FROM geo_drivers) g JOIN spine USING (entity_id)
UNION ALL SELECT g.entity_id, t, date, 'arpu', geo_code,
       start_arpu * pow(1 + arpu_growth_annual, (t + 1) / 12.0)
  FROM (SELECT DISTINCT ON (entity_id, geo_code) * FROM geo_drivers) g JOIN spine USING (entity_id)
UNION ALL SELECT f.entity_id, t, date, 'heads', function_code,
       start_heads * pow(1 + hc_growth_annual, (t + 1) / 12.0)
  FROM (SELECT DISTINCT ON (entity_id, function_code) * FROM function_drivers) f
  JOIN spine USING (entity_id)
"""

USAGE_REVENUE_SQL = f"""
WITH {_SPINE}
SELECT g.entity_id, geo_code, date,
       start_mau_m * pow(1 + mau_growth_annual, (t + 1) / 12.0) AS mau_m,
       start_arpu * pow(1 + arpu_growth_annual, (t + 1) / 12.0) * season[month(date)] AS arpu,
       fx_base AS fx,
       start_mau_m * pow(1 + mau_growth_annual, (t + 1) / 12.0) * 1e6
         * (start_arpu * pow(1 + arpu_growth_annual, (t + 1) / 12.0) * season[month(date)])
         * fx_base / 12 AS ads_revenue
FROM (SELECT DISTINCT ON (entity_id, geo_code) * FROM geo_drivers) g JOIN spine USING (entity_id)
"""

MARKETING_RESPONSE_SQL = f"""
WITH {_SPINE}, {_FAN},
m AS (SELECT fan.*, spine.t, spine.date,
             marketing_spend * pow(1 + marketing_growth, spine.t) * marketing_spend_mult AS spend
      FROM fan JOIN spine ON spine.entity_id = fan.entity_id)
SELECT entity_id, scenario_code, t, date, spend,
       base_logo_adds * (1 + marketing_alpha * ln(1 + spend / marketing_ref_spend)) * macro_index
         AS gross_adds
FROM m
"""

_CUSTOMERS_SQL = f"""
WITH RECURSIVE {_SPINE}, {_FAN},
m AS (SELECT fan.entity_id, fan.scenario_code, spine.t, spine.date, fan.cloud_customers,
             1 - fan.churn_rate - fan.churn_add AS keep,
             base_logo_adds * (1 + marketing_alpha * ln(1 + marketing_spend
               * pow(1 + marketing_growth, spine.t) * marketing_spend_mult
               / marketing_ref_spend)) * macro_index AS adds
      FROM fan JOIN spine ON spine.entity_id = fan.entity_id),
r AS (SELECT entity_id, scenario_code, t, date, cloud_customers * keep + adds AS customers
      FROM m WHERE t = 0
      UNION ALL
      SELECT m.entity_id, m.scenario_code, m.t, m.date, r.customers * m.keep + m.adds
      FROM r JOIN m ON m.entity_id = r.entity_id AND m.scenario_code = r.scenario_code
                   AND m.t = r.t + 1)"""

CUSTOMER_ROLLFORWARD_SQL = _CUSTOMERS_SQL + """
SELECT entity_id, scenario_code, CAST(t AS INT) AS t, date, customers FROM r
"""

SUBSCRIPTION_REVENUE_SQL = _CUSTOMERS_SQL + """
SELECT r.entity_id, r.scenario_code, CAST(r.t AS INT) AS t, r.date,
       r.customers * e.contract_value_annual * pow(1 + e.contract_growth, r.t + 1) / 12
         * k.macro_index
         * CASE WHEN k.product_launch THEN 1 + 0.18 * least(1.0, r.t / 12.0) ELSE 1.0 END
         AS cloud_revenue
FROM r JOIN entities e USING (entity_id) JOIN k USING (scenario_code)
"""

MARKET_RAMP_SQL = f"""
WITH {_SPINE}, {_FAN}
SELECT fan.entity_id, scenario_code, CAST(spine.t AS INT) AS t, spine.date,
       95e6 * least(1.0, spine.t / new_geo_ramp_months) * 2.4
         * [0.94, 0.93, 0.96, 0.99, 1.00, 1.01, 1.00, 0.99, 1.02, 1.06, 1.14, 1.20]
           [month(spine.date)] / 12 AS new_geo_revenue
FROM fan JOIN spine ON spine.entity_id = fan.entity_id WHERE new_geo
"""

UNIT_ECONOMICS_SQL = f"""
WITH {_SPINE}
SELECT entity_id, CAST(t AS INT) AS t, date,
       device_units * pow(1 + device_unit_growth, t + 1) AS units,
       device_units * pow(1 + device_unit_growth, t + 1) * device_price AS device_revenue,
       device_units * pow(1 + device_unit_growth, t + 1) * device_bom
         * pow(1 - bom_decline, t + 1) AS device_cost
FROM entities JOIN spine USING (entity_id)
"""

_WORKFORCE_SQL = f"""
WITH {_SPINE}, {_FAN},
fd AS (SELECT DISTINCT ON (entity_id, function_code) * FROM function_drivers),
w AS (
  SELECT fan.entity_id, fan.scenario_code, fd.function_code, CAST(spine.t AS INT) AS t,
         spine.date, fd.alloc_lines, fd.alloc_shares,
         fd.start_heads * pow(1 + CASE WHEN headcount_freeze THEN 0.0 ELSE fd.hc_growth_annual
           * coalesce(CASE WHEN list_position(hc_mult_functions, fd.function_code) > 0
                      THEN hc_mult_values[list_position(hc_mult_functions, fd.function_code)]
                      END, 1.0) END, (spine.t + 1) / 12.0) AS heads,
         fd.annual_pay, fd.sbc_pct
  FROM fan JOIN spine ON spine.entity_id = fan.entity_id
  JOIN fd ON fd.entity_id = fan.entity_id)"""

WORKFORCE_COST_SQL = _WORKFORCE_SQL + """
SELECT entity_id, scenario_code, function_code, t, date, heads,
       heads * annual_pay / 12 AS pay, heads * annual_pay / 12 * sbc_pct AS sbc
FROM w
"""

ALLOCATE_COSTS_SQL = _WORKFORCE_SQL + """
SELECT entity_id, scenario_code, line, t, date, sum(pay * share) AS amount
FROM (SELECT entity_id, scenario_code, t, date, heads * annual_pay / 12 AS pay,
             unnest(alloc_lines) AS line, unnest(alloc_shares) AS share
      FROM w WHERE alloc_lines IS NOT NULL AND alloc_shares IS NOT NULL
        AND len(alloc_lines) = len(alloc_shares)) x
GROUP BY entity_id, scenario_code, line, t, date
"""
