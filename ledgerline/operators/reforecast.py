"""Carry actuals forward: forecast the drivers, then project linked statements from them.

Every driver of an entity (users, price and currency per geo, customers,
contract value, devices, marketing, heads per function, unit cost) is forecast
from its own actual months. The statements of the coming months follow from these
paths and the entity's rates, and start from its latest actual balances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import last_non_null, null_as_zero
from ledgerline.operators import planning as P
from ledgerline.operators import statements as ST
from ledgerline.operators.forecast import ACTUAL_LABEL, checkpointed, month_number, predictions_at
from ledgerline.operators.projection import PL_LINE_CODES, SBC_SHARES, line_share
from ledgerline.sources.schemas import FUNCTIONS, GEOS, member_suffix
from ledgerline.sources.sinks import staged
from ledgerline.sources.tables import distinct_gold

GEO_SUFFIXES = tuple(map(member_suffix, GEOS))
HEADS = tuple(f"hc_{member_suffix(f)}" for f in FUNCTIONS)
DRIVERS = (*(f"{family}_{g}" for family in ("mau", "arpu", "fx") for g in GEO_SUFFIXES), *HEADS,
           "cloud_customers", "cloud_arpu_annual", "device_units", "marketing_spend", "infra_unit_cost")
BALANCES = ("cash", "accounts_receivable", "accounts_payable", "deferred_revenue", "ppe_net", "other_assets")
RATES = ("tax_rate", "interest_rate_annual", "dso_days", "dpo_days", "capex_pct", "asset_life_months",
         "dep_cogs_share", "deferred_share", "compute_per_mau", "compute_per_cloud_dollar", "content_pct",
         "device_price", "device_bom", "bom_decline")
LINES = ("ads_revenue", "cloud_revenue", "new_geo_revenue", "device_revenue", "revenue", "cogs", "opex",
         "operating_income", "interest_income", "tax", "net_income", "sbc", "capex", "cfo", "cash",
         "total_assets", "total_liabilities", "total_equity")
DRIVER_SERIES = ("entity_id", "driver")


def driver_paths(actuals: DataFrame, h: int) -> DataFrame:
    """Forecast of every driver as a column, per entity and step after its last actual month.

    Positive drivers follow the trend and yearly pattern of their logarithm, so a
    constant growth rate continues. With under four months, the mean rate between the
    first and the last does. A driver that was ever zero or below keeps its last value.
    """
    values = actuals.select("entity_id", month_number("date").alias("mi"), F.inline(F.array(*[
        F.struct(F.lit(d).alias("driver"), F.col(d).alias("y")) for d in DRIVERS]))).where("y is not null")
    values = staged(values, "driver-months")
    known = values.groupBy(*DRIVER_SERIES).agg(
        F.min("y").alias("least"), F.min(F.struct("mi", "y")).alias("first"), F.max(F.struct("mi", "y")).alias("last"))
    growing = values.join(known.where("least > 0").select(*DRIVER_SERIES), list(DRIVER_SERIES), "left_semi").select(
        *DRIVER_SERIES, "mi", F.log("y").alias("y"))
    cuts = actuals.groupBy("entity_id").agg(F.max(month_number("date")).alias("cut"))
    fits = predictions_at(growing, known.select(*DRIVER_SERIES).join(cuts, "entity_id"), h, ("trend_seasonal",),
                          backtest=False, keys=DRIVER_SERIES).where("step is not null").select(
        *DRIVER_SERIES, "step", F.exp("yhat").alias("fitted"))
    steps = (known.join(cuts, "entity_id")
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(h))))
             .join(fits, [*DRIVER_SERIES, "step"], "left"))
    span = F.col("last.mi") - F.col("first.mi")
    ahead = F.col("cut") + F.col("step") - F.col("last.mi")
    steady = F.when((F.col("least") > 0) & (span > 0), F.col("last.y") * F.pow(
        F.try_divide("last.y", "first.y"), F.try_divide(ahead, span))).otherwise(F.col("last.y"))
    return (steps.withColumn("value", F.coalesce("fitted", steady)).groupBy("entity_id", "step")
            .pivot("driver", list(DRIVERS)).agg(F.first("value")))


def _opening(actuals: DataFrame) -> DataFrame:
    """Latest non-null balances, the last month and the new market's last revenue of each entity."""
    return actuals.groupBy("entity_id").agg(
        F.max("date").alias("last_month"), last_non_null("new_geo_revenue", "date").alias("new_geo_revenue"),
        *[last_non_null(b, "date").alias(f"open_{b}") for b in BALANCES])


def _pay_rates(function_drivers: DataFrame) -> DataFrame:
    """Per entity, annual pay, stock share and P&L shares of each function, keyed by its headcount column."""
    rate = F.struct("annual_pay", "sbc_pct", *[line_share(c).alias(c) for c in PL_LINE_CODES])
    by_function = function_drivers.groupBy(
        "entity_id", F.concat(F.lit("hc_"), F.lower(F.trim("function_code"))).alias("heads")).agg(F.max(rate).alias("rate"))
    return by_function.groupBy("entity_id").agg(
        F.map_from_entries(F.collect_list(F.struct("heads", "rate"))).alias("pay_rates"))


def _pay(of) -> Column:
    """Monthly total over functions; null where a function with heads has no rates."""
    def one(heads: str) -> Column:
        rate = F.try_element_at("pay_rates", F.lit(heads))
        return F.when(F.coalesce(F.col(heads), F.lit(0.0)) == 0, 0.0).otherwise(
            F.col(heads) * rate["annual_pay"] / 12 * of(rate))
    return sum(one(h) for h in HEADS)


def _or_nothing(quantity: str, value: Column) -> Column:
    """The value, or 0 where there is nothing of the quantity, whatever its price."""
    return F.when(null_as_zero(quantity) == 0, 0.0).otherwise(value)


def _operations(x: DataFrame) -> DataFrame:
    """Revenue, capital spending and all costs that do not depend on it."""
    ads = sum(null_as_zero(F.col(f"mau_{g}") * 1e6 * F.col(f"arpu_{g}") * F.col(f"fx_{g}") / 12) for g in GEO_SUFFIXES)
    cloud = null_as_zero(F.col("cloud_customers") * F.col("cloud_arpu_annual") / 12)
    age = F.months_between("date", "start_month").cast("int")
    bom = F.col("device_bom") * F.pow(1 - F.col("bom_decline"), age + 1)
    x = x.withColumns({
        "ads_revenue": ads, "cloud_revenue": cloud, "new_geo_revenue": null_as_zero("new_geo_revenue"),
        "device_revenue": _or_nothing("device_units", F.col("device_units") * F.col("device_price")),
        "device_cost": _or_nothing("device_units", F.col("device_units") * bom),
        "marketing_spend": null_as_zero("marketing_spend"),
        "sbc": _pay(lambda r: r["sbc_pct"]), **{f"pay_{c}": _pay(lambda r, c=c: r[c]) for c in PL_LINE_CODES}})
    revenue = F.col("ads_revenue") + F.col("cloud_revenue") + F.col("new_geo_revenue") + F.col("device_revenue")
    users = sum(null_as_zero(f"mau_{g}") for g in GEO_SUFFIXES)
    compute = users * F.col("compute_per_mau") + F.col("cloud_revenue") * F.col("compute_per_cloud_dollar")
    return x.withColumns({
        "revenue": revenue, "capex": revenue * F.col("capex_pct"),
        "running_cost": compute * null_as_zero("infra_unit_cost") + F.col("device_cost") + F.col("pay_COGS")
        + F.col("content_pct") * (F.col("ads_revenue") + F.col("cloud_revenue"))})


def _results(x: DataFrame) -> DataFrame:
    """Costs with depreciation, operating income and what it ties up in working capital."""
    to_cogs = F.col("depreciation") * F.col("dep_cogs_share")
    x = x.withColumns({
        "cogs": F.col("running_cost") + to_cogs,
        "opex": sum(F.col(f"pay_{c}") for c in SBC_SHARES) + F.col("marketing_spend") + F.col("sbc")
        + F.col("depreciation") - to_cogs})
    x = x.withColumns({
        "operating_income": F.col("revenue") - F.col("cogs") - F.col("opex"),
        "accounts_receivable": F.col("revenue") * F.col("dso_days") / P.DAYS_PER_MONTH,
        "accounts_payable": (F.col("cogs") + F.col("opex") - F.col("depreciation") - F.col("sbc"))
        * F.col("dpo_days") / P.DAYS_PER_MONTH,
        "deferred_revenue": F.col("cloud_revenue") * F.col("deferred_share") * P.DEFERRED_MONTHS})
    w = Window.partitionBy("entity_id").orderBy("step")

    def change(balance: str) -> Column:
        return F.col(balance) - F.when(F.col("step") == 1, F.col(f"open_{balance}")).otherwise(F.lag(balance).over(w))

    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return x.withColumns({
        "noncash": F.col("depreciation") + F.col("sbc") - change("accounts_receivable")
        + change("accounts_payable") + change("deferred_revenue"),
        "ppe_net": F.col("open_ppe_net") + F.sum(F.col("capex") - F.col("depreciation")).over(so_far)})


def reforecast(gold: DataFrame, entities: DataFrame, function_drivers: DataFrame, h: int = 6,
               label: str = ACTUAL_LABEL) -> tuple[DataFrame, DataFrame]:
    """Statements of the ``h`` months after each entity's actuals, and the entities left out.

    The second table names each entity without statements with the reason: no
    actuals, no entity row, or the rates and opening balances that are missing.
    """
    actuals = staged(distinct_gold(gold.where(F.col("scenario") == label)), "actuals")
    rates = entities.select("entity_id", "start_month", *RATES).dropDuplicates(["entity_id"])
    x = (driver_paths(actuals, h).join(_opening(actuals), "entity_id").join(rates, "entity_id")
         .join(_pay_rates(function_drivers), "entity_id", "left")
         .withColumn("date", F.add_months("last_month", F.col("step"))))
    x = staged(_operations(x), "operations")

    spending = actuals.join(rates.select("entity_id", "asset_life_months"), "entity_id").select(
        "entity_id", month_number("date").alias("mi"), "capex", "asset_life_months").unionByName(
        x.select("entity_id", month_number("date").alias("mi"), "capex", "asset_life_months"))
    worn = ST.straight_line(spending, ["entity_id"], "mi", "capex", "asset_life_months").select(
        "entity_id", "mi", "depreciation")
    x = _results(x.withColumn("mi", month_number("date")).join(worn, ["entity_id", "mi"]))

    months = F.sort_array(F.collect_list(F.struct(
        "date", F.col("operating_income").alias("oi"), (F.col("noncash") - F.col("capex")).alias("other"))))
    cash = x.groupBy("entity_id").agg(months.alias("m"), *[F.first(c).alias(c) for c in (
        "open_cash", "interest_rate_annual", "tax_rate")]).select("entity_id", F.inline(ST.cash_fold(
            F.col("m"), F.col("open_cash"), F.col("interest_rate_annual"), F.col("tax_rate"))))
    assets = F.col("cash") + F.col("accounts_receivable") + F.col("ppe_net") + F.col("other_assets")
    x = x.withColumnRenamed("open_other_assets", "other_assets").join(cash, ["entity_id", "date"]).withColumns({
        "cfo": F.col("net_income") + F.col("noncash"), "total_assets": assets,
        "total_liabilities": F.col("accounts_payable") + F.col("deferred_revenue")})
    opening = (F.col("open_cash") + F.col("open_accounts_receivable") + F.col("open_ppe_net") + F.col("other_assets")
               - F.col("open_accounts_payable") - F.col("open_deferred_revenue"))
    earned = F.sum(F.col("net_income") + F.col("sbc")).over(
        Window.partitionBy("entity_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = checkpointed(x.withColumn("total_equity", opening + earned)
                     .select("entity_id", "step", "date", *LINES))
    gaps = x.where(" or ".join(f"{c} is null" for c in LINES)).select("entity_id").distinct()
    done = x.join(gaps, "entity_id", "left_anti")
    return done, _left_out(done, actuals, entities)


def _left_out(done: DataFrame, actuals: DataFrame, entities: DataFrame) -> DataFrame:
    known = entities.dropDuplicates(["entity_id"])
    missing = F.array_compact(F.array(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in RATES],
        *[F.when(F.col(f"open_{c}").isNull(), F.lit(f"opening {c}")) for c in BALANCES]))
    reason = (F.when(F.col("last_month").isNull(), "no actuals").when(F.col("listed").isNull(), "no entity row")
              .when(F.size(missing) > 0, F.concat(F.lit("missing "), F.array_join(missing, ", ")))
              .otherwise("a function with heads has no pay rates"))
    return (known.select("entity_id", F.lit(True).alias("listed"), *RATES)
            .join(_opening(actuals), "entity_id", "full").join(done, "entity_id", "left_anti")
            .select("entity_id", reason.alias("reason")))
