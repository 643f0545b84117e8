"""Actual-versus-plan variance: revenue and pay bridges, P&L variance, notes.

Every operator here compares two tracks per entity and quarter. Both
tracks are filtered at the scan (the predicate reaches the Parquet
reader), copies are dropped with a map-side partial aggregate, and each
aggregate below combines map-side before its shuffle. A group holds at
most the quarter's months of two tracks, however many what-ifs an entity
has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import ratio, round_half_even
from ledgerline.sources.schemas import FUNCTIONS, GEOS, member_suffix

ACTUAL_LABEL = "Reported actuals"
PLAN_LABEL = "Base Plan"
PL_LINES = ("revenue", "cogs", "gross_profit", "rnd_expense", "snm_expense", "gna_expense",
            "operating_income", "net_income")
EQ_KEY = ("entity_id", "quarter")
_EPS = 1e-9


def two_tracks(gold: DataFrame, actual_label: str, plan_label: str) -> DataFrame:
    """Distinct rows of the two compared tracks with a boolean ``_is_actual``."""
    g = gold.filter(F.col("scenario").isin(actual_label, plan_label))
    g = g.dropDuplicates(["entity_id", "quarter", "scenario", "date"])
    return g.withColumn("_is_actual", F.col("scenario") == actual_label)


def side_sum(c: Column, actual: bool) -> Column:
    side = F.col("_is_actual") if actual else ~F.col("_is_actual")
    return F.sum(F.when(side, c))


def _side_avg(c: Column, actual: bool) -> Column:
    side = F.col("_is_actual") if actual else ~F.col("_is_actual")
    return F.avg(F.when(side, c))


def _scaled(raw: Column, variance: Column, raw_sum: Column) -> Column:
    """Rescale a raw effect so the effects add up to the variance."""
    return ratio(raw * variance, raw_sum + _EPS)


def revenue_sums(mau: Column, arpu: Column, fx: Column, revenue: Column) -> list[Column]:
    """One geo's revenue and mean drivers on both tracks, the inputs of ``revenue_effects``."""
    return [side_sum(revenue, False).alias("plan_revenue"),
            side_sum(revenue, True).alias("actual_revenue"), F.count(revenue).alias("_n"),
            *[_side_avg(c, actual).alias(f"{name}_{'a' if actual else 'p'}")
              for name, c in (("m", mau), ("r", arpu), ("x", fx)) for actual in (True, False)]]


def revenue_effects(of: Callable[[str], Column]) -> list[Column]:
    """One geo's bridge columns; ``of`` gives the sums of ``revenue_sums`` by name."""
    ma, mp, ra, rp, xa, xp = (of(c) for c in ("m_a", "m_p", "r_a", "r_p", "x_a", "x_p"))
    vol = (ma - mp) * rp * xp
    price = ma * (ra - rp) * xp
    fx = ma * ra * (xa - xp)
    variance = of("actual_revenue") - of("plan_revenue")
    total = vol + price + fx
    return [of("plan_revenue").alias("plan_revenue"), of("actual_revenue").alias("actual_revenue"),
            variance.alias("variance"),
            _scaled(vol, variance, total).alias("volume_effect"),
            _scaled(price, variance, total).alias("price_effect"),
            _scaled(fx, variance, total).alias("fx_effect")]


def revenue_bridge(gold: DataFrame, actual_label: str = ACTUAL_LABEL,
                   plan_label: str = PLAN_LABEL, geos=GEOS) -> DataFrame:
    """Ads revenue variance per entity, quarter and geo as volume, price and FX effects."""
    g = two_tracks(gold, actual_label, plan_label)
    members = F.array(*[F.struct(F.lit(geo).alias("geo"),
                                 F.col(f"mau_{member_suffix(geo)}").alias("m"),
                                 F.col(f"arpu_{member_suffix(geo)}").alias("r"),
                                 F.col(f"fx_{member_suffix(geo)}").alias("x"),
                                 F.col(f"adsrev_{member_suffix(geo)}").alias("rev"))
                        for geo in geos])
    long = g.select(*EQ_KEY, "_is_actual", F.inline(members))
    agg = (long.groupBy(*EQ_KEY, "geo").agg(*revenue_sums(*(F.col(c) for c in "mrx"), F.col("rev")))
           .filter(F.col("_n") > 0))
    return agg.select(*EQ_KEY, "geo", *revenue_effects(F.col))


BRIDGE_COLUMNS = ("plan_revenue", "actual_revenue", "variance", "volume_effect",
                  "price_effect", "fx_effect")


def revenue_bridge_totals(bridge: DataFrame) -> DataFrame:
    """Sum the per-geo bridge over geos per entity and quarter."""
    return bridge.groupBy(*EQ_KEY).agg(*[F.sum(c).alias(c) for c in BRIDGE_COLUMNS])


def pay_sums(heads: Column, pay: Column) -> list[Column]:
    """One function's pay and mean headcount on both tracks, the inputs of ``pay_effects``."""
    return [side_sum(pay, False).alias("plan_pay"), side_sum(pay, True).alias("actual_pay"),
            F.count(pay).alias("_n"), _side_avg(heads, True).alias("h_a"),
            _side_avg(heads, False).alias("h_p")]


def pay_effects(of: Callable[[str], Column]) -> list[Column]:
    """One function's pay bridge columns; ``of`` gives the sums of ``pay_sums`` by name."""
    ha, hp = of("h_a"), of("h_p")
    rate_a = F.when(ha.isNotNull(), ratio(of("actual_pay"), F.greatest(ha, F.lit(1.0))))
    rate_p = F.when(hp.isNotNull(), ratio(of("plan_pay"), F.greatest(hp, F.lit(1.0))))
    raw_h = (ha - hp) * rate_p
    raw_r = ha * (rate_a - rate_p)
    variance = of("actual_pay") - of("plan_pay")
    total = raw_h + raw_r
    return [of("plan_pay").alias("plan_pay"), of("actual_pay").alias("actual_pay"),
            variance.alias("variance"),
            _scaled(raw_h, variance, total).alias("headcount_effect"),
            _scaled(raw_r, variance, total).alias("rate_effect")]


def comp_bridge(gold: DataFrame, actual_label: str = ACTUAL_LABEL,
                plan_label: str = PLAN_LABEL, functions=FUNCTIONS) -> DataFrame:
    """Cash pay variance per entity, quarter and function as headcount and rate effects."""
    g = two_tracks(gold, actual_label, plan_label)
    members = F.array(*[F.struct(F.lit(f).alias("function"),
                                 F.col(f"hc_{member_suffix(f)}").alias("h"),
                                 F.col(f"comp_{member_suffix(f)}").alias("pay"))
                        for f in functions])
    long = g.select(*EQ_KEY, "_is_actual", F.inline(members))
    agg = (long.groupBy(*EQ_KEY, "function").agg(*pay_sums(F.col("h"), F.col("pay")))
           .filter(F.col("_n") > 0))
    return agg.select(*EQ_KEY, "function", *pay_effects(F.col))


def comp_bridge_totals(bridge: DataFrame) -> DataFrame:
    """Sum the pay bridge over functions; the variance is the sum of the effects."""
    agg = bridge.groupBy(*EQ_KEY).agg(
        *[F.sum(c).alias(c) for c in ("plan_pay", "actual_pay", "headcount_effect",
                                      "rate_effect")])
    return agg.select(*EQ_KEY, "plan_pay", "actual_pay",
                      (F.col("headcount_effect") + F.col("rate_effect")).alias("variance"),
                      "headcount_effect", "rate_effect")


def plan_gap(plan: Column, actual: Column, digits: int | None = None) -> list[Column]:
    """Plan, actual, their difference and its share of the plan, rounded at the end."""
    gap = actual - plan
    share = F.when(plan != 0, ratio(gap, plan))
    return [round_half_even(c, digits).alias(name) for name, c in (
        ("plan", plan), ("actual", actual), ("variance", gap), ("variance_pct", share))]


def pl_variance(gold: DataFrame, actual_label: str = ACTUAL_LABEL,
                plan_label: str = PLAN_LABEL, digits: int | None = 2,
                lines=PL_LINES) -> DataFrame:
    """Eight-line P&L plan versus actual per entity and quarter, rounded at the end."""
    g = two_tracks(gold, actual_label, plan_label)
    agg = g.groupBy(*EQ_KEY).agg(
        *[side_sum(F.col(c), False).alias(f"p_{c}") for c in lines],
        *[side_sum(F.col(c), True).alias(f"a_{c}") for c in lines])
    members = F.array(*[F.struct(F.lit(c).alias("line"), F.col(f"p_{c}").alias("plan"),
                                 F.col(f"a_{c}").alias("actual")) for c in lines])
    long = agg.select(*EQ_KEY, F.inline(members))
    return long.select(*EQ_KEY, "line", *plan_gap(F.col("plan"), F.col("actual"), digits))


def top_contributors(bridge: DataFrame, geos=GEOS) -> DataFrame:
    """Geo with the highest and the lowest revenue variance per entity and quarter.

    Ties go to the geo declared first.
    """
    order = F.array_position(F.array(*[F.lit(g) for g in geos]), F.col("geo"))
    b = (bridge.filter(F.col("variance").isNotNull())
         .withColumn("geo_ordinal", order))
    best = F.struct(F.col("variance"), -F.col("geo_ordinal"))
    worst = F.struct(F.col("variance"), F.col("geo_ordinal"))
    return (b.groupBy(*EQ_KEY)
            .agg(F.max_by("geo", best).alias("best_geo"),
                 F.max_by("variance", best).alias("best_variance"),
                 F.min_by("geo", worst).alias("worst_geo"),
                 F.min_by("variance", worst).alias("worst_variance")))


def period_event_notes(gold: DataFrame, actual_label: str = ACTUAL_LABEL) -> DataFrame:
    """Sorted distinct non-empty event notes of the actuals per entity and quarter."""
    notes = F.col("event_notes")
    return (gold.filter(F.col("scenario") == actual_label)
            .groupBy(*EQ_KEY)
            .agg(F.array_sort(F.collect_set(F.when(notes != "", notes))).alias("notes")))


def _strict_sum(c: Column) -> Column:
    """Sum that is null when any input is null."""
    return F.when(F.count_if(c.isNull()) == 0, F.sum(c))


def bridge_reconciliation(gold: DataFrame, actual_label: str = ACTUAL_LABEL,
                          plan_label: str = PLAN_LABEL) -> DataFrame:
    """Check that bridge effects and members foot to the variance within one unit."""
    rb = revenue_bridge(gold, actual_label, plan_label)
    eff = (rb.groupBy(*EQ_KEY)
           .agg(_strict_sum(F.col("variance") - F.col("volume_effect") - F.col("price_effect")
                            - F.col("fx_effect")).alias("effects_residual"),
                _strict_sum(F.col("variance")).alias("_geo_var")))
    g = two_tracks(gold, actual_label, plan_label)
    ads = g.groupBy(*EQ_KEY).agg(
        (side_sum(F.col("ads_revenue"), True)
         - side_sum(F.col("ads_revenue"), False)).alias("_ads_var"))
    cb = comp_bridge(gold, actual_label, plan_label)
    comp = cb.groupBy(*EQ_KEY).agg(
        (_strict_sum(F.col("headcount_effect") + F.col("rate_effect"))
         - _strict_sum(F.col("variance"))).alias("comp_residual"))
    j = eff.join(ads, list(EQ_KEY), "left").join(comp, list(EQ_KEY), "left")
    members = F.col("_geo_var") - F.col("_ads_var")
    res = [F.col("effects_residual"), members, F.col("comp_residual")]
    passed = F.when(res[0].isNull() | res[1].isNull() | res[2].isNull(),
                    F.lit(None).cast("boolean")).otherwise(
        (F.abs(res[0]) < 1) & (F.abs(res[1]) < 1) & (F.abs(res[2]) < 1))
    return j.select(*EQ_KEY, "effects_residual", members.alias("members_residual"),
                    "comp_residual", passed.alias("passed"))


# Semantics as SQL over the raw table, for checking the operators.
_SIDES = """sides AS (
  SELECT DISTINCT * FROM monthly_tracks
  WHERE scenario IN ('Reported actuals', 'Base Plan'))"""


def _revenue_bridge_sql() -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT entity_id, quarter, scenario = 'Reported actuals' AS a, '{g}' AS geo, "
        f"{i} AS geo_ordinal, mau_{g.lower()} AS m, arpu_{g.lower()} AS r, "
        f"fx_{g.lower()} AS x, adsrev_{g.lower()} AS rev FROM sides"
        for i, g in enumerate(GEOS))
    return f"""WITH {_SIDES},
geo_rows AS ({unions}),
agg AS (
  SELECT entity_id, quarter, geo, geo_ordinal,
         sum(rev) FILTER (WHERE NOT a) AS plan_revenue,
         sum(rev) FILTER (WHERE a) AS actual_revenue,
         avg(m) FILTER (WHERE a) AS m_a, avg(m) FILTER (WHERE NOT a) AS m_p,
         avg(r) FILTER (WHERE a) AS r_a, avg(r) FILTER (WHERE NOT a) AS r_p,
         avg(x) FILTER (WHERE a) AS x_a, avg(x) FILTER (WHERE NOT a) AS x_p
  FROM geo_rows GROUP BY entity_id, quarter, geo, geo_ordinal
  HAVING count(rev) > 0),
raw AS (
  SELECT *, actual_revenue - plan_revenue AS variance,
         (m_a - m_p) * r_p * x_p AS v, m_a * (r_a - r_p) * x_p AS p,
         m_a * r_a * (x_a - x_p) AS fxr FROM agg)
SELECT entity_id, quarter, geo, geo_ordinal, plan_revenue, actual_revenue, variance,
       v * variance / nullif(v + p + fxr + 1e-9, 0) AS volume_effect,
       p * variance / nullif(v + p + fxr + 1e-9, 0) AS price_effect,
       fxr * variance / nullif(v + p + fxr + 1e-9, 0) AS fx_effect
FROM raw"""


_REVENUE_BRIDGE_BY_GEO_SQL = _revenue_bridge_sql()

REVENUE_BRIDGE_SQL = f"""
SELECT entity_id, quarter, geo, plan_revenue, actual_revenue, variance, volume_effect,
       price_effect, fx_effect
FROM ({_REVENUE_BRIDGE_BY_GEO_SQL}) b
"""

REVENUE_BRIDGE_TOTALS_SQL = f"""
SELECT entity_id, quarter, sum(plan_revenue) AS plan_revenue,
       sum(actual_revenue) AS actual_revenue, sum(variance) AS variance,
       sum(volume_effect) AS volume_effect, sum(price_effect) AS price_effect,
       sum(fx_effect) AS fx_effect
FROM ({REVENUE_BRIDGE_SQL}) b GROUP BY entity_id, quarter
"""


def _comp_bridge_sql() -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT entity_id, quarter, scenario = 'Reported actuals' AS a, '{f}' AS function, "
        f"hc_{f.lower()} AS h, comp_{f.lower()} AS pay FROM sides" for f in FUNCTIONS)
    return f"""WITH {_SIDES},
fn_rows AS ({unions}),
agg AS (
  SELECT entity_id, quarter, function,
         sum(pay) FILTER (WHERE NOT a) AS plan_pay, sum(pay) FILTER (WHERE a) AS actual_pay,
         avg(h) FILTER (WHERE a) AS h_a, avg(h) FILTER (WHERE NOT a) AS h_p
  FROM fn_rows GROUP BY entity_id, quarter, function HAVING count(pay) > 0),
rates AS (
  SELECT *, actual_pay - plan_pay AS variance,
         CASE WHEN h_a IS NOT NULL THEN actual_pay / greatest(h_a, 1) END AS rate_a,
         CASE WHEN h_p IS NOT NULL THEN plan_pay / greatest(h_p, 1) END AS rate_p
  FROM agg),
raw AS (SELECT *, (h_a - h_p) * rate_p AS rh, h_a * (rate_a - rate_p) AS rr FROM rates)
SELECT entity_id, quarter, function, plan_pay, actual_pay, variance,
       rh * variance / nullif(rh + rr + 1e-9, 0) AS headcount_effect,
       rr * variance / nullif(rh + rr + 1e-9, 0) AS rate_effect
FROM raw"""


COMP_BRIDGE_SQL = _comp_bridge_sql()

COMP_BRIDGE_TOTALS_SQL = f"""
SELECT entity_id, quarter, sum(plan_pay) AS plan_pay, sum(actual_pay) AS actual_pay,
       sum(headcount_effect) + sum(rate_effect) AS variance,
       sum(headcount_effect) AS headcount_effect, sum(rate_effect) AS rate_effect
FROM ({COMP_BRIDGE_SQL}) b GROUP BY entity_id, quarter
"""


def _pl_variance_sql() -> str:
    unions = "\n  UNION ALL ".join(
        f"SELECT entity_id, quarter, '{c}' AS line, "
        f"sum({c}) FILTER (WHERE scenario = 'Base Plan') AS plan, "
        f"sum({c}) FILTER (WHERE scenario = 'Reported actuals') AS actual "
        f"FROM sides GROUP BY entity_id, quarter" for c in PL_LINES)
    return f"""WITH {_SIDES},
lines AS ({unions})
SELECT entity_id, quarter, line, round_even(plan, 2) AS plan, round_even(actual, 2) AS actual,
       round_even(actual - plan, 2) AS variance,
       round_even(CASE WHEN plan <> 0 THEN (actual - plan) / plan END, 2) AS variance_pct
FROM lines"""


PL_VARIANCE_SQL = _pl_variance_sql()

TOP_CONTRIBUTORS_SQL = f"""
SELECT entity_id, quarter,
       first(geo ORDER BY variance DESC, geo_ordinal) AS best_geo,
       max(variance) AS best_variance,
       first(geo ORDER BY variance, geo_ordinal) AS worst_geo,
       min(variance) AS worst_variance
FROM ({_REVENUE_BRIDGE_BY_GEO_SQL}) b WHERE variance IS NOT NULL GROUP BY entity_id, quarter
"""

PERIOD_EVENT_NOTES_SQL = """
SELECT entity_id, quarter,
       coalesce(list_sort(list(DISTINCT event_notes) FILTER (WHERE event_notes <> '')), [])
         AS notes
FROM monthly_tracks WHERE scenario = 'Reported actuals' GROUP BY entity_id, quarter
"""

BRIDGE_RECONCILIATION_SQL = f"""
WITH rb AS ({REVENUE_BRIDGE_SQL}),
eff AS (
  SELECT entity_id, quarter,
         CASE WHEN count(*) FILTER (WHERE (variance - volume_effect - price_effect - fx_effect)
                                   IS NULL) = 0
              THEN sum(variance - volume_effect - price_effect - fx_effect) END
           AS effects_residual,
         CASE WHEN count(*) FILTER (WHERE variance IS NULL) = 0 THEN sum(variance) END
           AS geo_var
  FROM rb GROUP BY entity_id, quarter),
ads AS (
  SELECT entity_id, quarter,
         sum(ads_revenue) FILTER (WHERE scenario = 'Reported actuals')
         - sum(ads_revenue) FILTER (WHERE scenario = 'Base Plan') AS ads_var
  FROM (SELECT DISTINCT * FROM monthly_tracks
        WHERE scenario IN ('Reported actuals', 'Base Plan')) s
  GROUP BY entity_id, quarter),
cb AS ({COMP_BRIDGE_SQL}),
comp AS (
  SELECT entity_id, quarter,
         CASE WHEN count(*) FILTER (WHERE headcount_effect + rate_effect IS NULL) = 0
              THEN sum(headcount_effect + rate_effect) END
         - CASE WHEN count(*) FILTER (WHERE variance IS NULL) = 0 THEN sum(variance) END
           AS comp_residual
  FROM cb GROUP BY entity_id, quarter),
j AS (
  SELECT eff.entity_id, eff.quarter, effects_residual, geo_var - ads_var AS members_residual,
         comp_residual
  FROM eff LEFT JOIN ads USING (entity_id, quarter) LEFT JOIN comp USING (entity_id, quarter))
SELECT *, CASE WHEN effects_residual IS NULL OR members_residual IS NULL
                    OR comp_residual IS NULL THEN NULL
               ELSE abs(effects_residual) < 1 AND abs(members_residual) < 1
                    AND abs(comp_residual) < 1 END AS passed
FROM j
"""
