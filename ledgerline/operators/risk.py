"""How much room an entity has: the spread of its planned revenue, and how long its cash lasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import last_non_null
from ledgerline.sources.tables import distinct_gold

#: Monthly standard deviations of the random factors on users, price and currency.
USERS_SD, PRICE_SD, CURRENCY_SD = 0.0072, 0.0126, 0.02
MONTHS = 12
Z05 = 1.6448536269514722


def revenue_at_risk(entities: DataFrame, geo_drivers: DataFrame) -> DataFrame:
    """Planned final-year ads revenue and its 5 %, 50 % and 95 % quantiles under random drivers.

    Each month multiplies users and price by their growth and a random factor of
    mean 1, both carried forward, and the currency rate by one of its own. Mean and
    variance of the year's sum follow exactly: the covariance of two months of a geo
    comes from the factors both share. The quantiles are those of the lognormal
    distribution with this mean and variance, so there is nothing to simulate.

    An entity without geos has no row; a missing driver gives nulls.
    """
    e = entities.select("entity_id", "start_month", "horizon_months").dropDuplicates(["entity_id"])
    g = geo_drivers.dropDuplicates().join(e, "entity_id")
    last = F.col("horizon_months") - 1
    months = F.when(last >= 0, F.sequence(last, F.greatest(last - MONTHS + 1, F.lit(0)), F.lit(-1)))

    def planned(t: Column) -> Column:
        years = (t + 1) / 12.0
        return (F.col("start_mau_m") * 1e6 * F.pow(1 + F.col("mau_growth_annual"), years) * F.col("start_arpu")
                * F.pow(1 + F.col("arpu_growth_annual"), years) * F.col("fx_base") / 12
                * F.try_element_at("season", F.month(F.add_months("start_month", t.cast("int")))))

    carried = (1 + USERS_SD ** 2) * (1 + PRICE_SD ** 2)

    # From the last month back: a month shares all its factors with every later one.
    def add(sums: Column, t: Column) -> Column:
        w, shared = planned(t), F.pow(F.lit(carried), t + 1)
        return F.struct((sums["mean"] + w).alias("mean"), (
            sums["square"] + shared * w * (w * (1 + CURRENCY_SD ** 2) + 2 * sums["mean"])).alias("square"))

    # The fold takes its fields' nullability from the start value, so that comes from a nullable column.
    nothing = F.col("start_mau_m") * 0
    zero = F.struct(nothing.alias("mean"), nothing.alias("square"))
    g = g.select("entity_id", F.aggregate(months, zero, add).alias("s")).select(
        "entity_id", F.col("s.mean").alias("mean"), (F.col("s.square") - F.col("s.mean") ** 2).alias("variance"))
    known = F.count("mean") == F.count("*")
    x = g.groupBy("entity_id").agg(F.when(known, F.sum("mean")).alias("plan"),
                                   F.when(known, F.sum("variance")).alias("variance"))
    spread = F.log1p(F.try_divide(F.greatest("variance", F.lit(0.0)), F.col("plan") ** 2))

    def quantile(z: float) -> Column:
        return F.when(F.col("plan") == 0, 0.0).otherwise(
            F.col("plan") * F.exp(F.signum("plan") * z * F.sqrt(spread) - spread / 2))
    return x.select("entity_id", "plan", quantile(-Z05).alias("p05"), quantile(0.0).alias("p50"),
                    quantile(Z05).alias("p95"))


def funding_runway(gold: DataFrame) -> DataFrame:
    """Months of cash left at the burn of the latest year, and the frontier losses that the platform covers.

    ``runway_months`` is null while cash does not shrink and 0 once it is negative.
    """
    track = Window.partitionBy("entity_id", "scenario")
    g = distinct_gold(gold).withColumn("last_month", F.max("date").over(track))
    recent = F.col("date") > F.add_months("last_month", -MONTHS)
    both = recent & F.col("platform_operating_income").isNotNull() & F.col("frontier_operating_income").isNotNull()
    x = g.groupBy("entity_id", "scenario").agg(
        F.max("date").alias("last_month"), last_non_null("cash", "date").alias("cash"),
        (-F.avg(F.when(recent, F.col("net_change_in_cash")))).alias("burn"),
        F.min(F.when(F.col("cash") < 0, F.col("date"))).alias("first_shortfall"),
        F.sum(F.when(both, F.col("platform_operating_income"))).alias("platform"),
        F.sum(F.when(both, F.col("frontier_operating_income"))).alias("frontier"))
    runway = F.when(F.col("burn") > 0, F.greatest(F.col("cash"), F.lit(0.0)) / F.col("burn"))
    return x.select("entity_id", "scenario", "last_month", "cash", "burn",
                    F.when(F.col("cash").isNotNull(), runway).alias("runway_months"), "first_shortfall",
                    F.when(F.col("frontier") < 0, F.col("platform") / -F.col("frontier")).alias("platform_cover"))


FUNDING_RUNWAY_SQL = """
WITH g AS (SELECT *, max(date) OVER (PARTITION BY entity_id, scenario) AS last_month
           FROM (SELECT DISTINCT * FROM monthly_tracks)),
w AS (SELECT *, date > last_month - INTERVAL 12 MONTH AS recent,
             platform_operating_income + frontier_operating_income IS NOT NULL AS split FROM g),
x AS (SELECT entity_id, scenario, max(date) AS last_month, arg_max(cash, date) FILTER (WHERE cash IS NOT NULL) AS cash,
             -avg(net_change_in_cash) FILTER (WHERE recent) AS burn, min(date) FILTER (WHERE cash < 0) AS first_shortfall,
             sum(platform_operating_income) FILTER (WHERE recent AND split) AS platform,
             sum(frontier_operating_income) FILTER (WHERE recent AND split) AS frontier
      FROM w GROUP BY 1, 2)
SELECT entity_id, scenario, last_month, cash, burn,
       CASE WHEN burn > 0 AND cash IS NOT NULL THEN greatest(cash, 0) / burn END AS runway_months, first_shortfall,
       CASE WHEN frontier < 0 THEN platform / -frontier END AS platform_cover
FROM x
"""
