"""Revenue seen from the order lines: yearly bridges by region, and customer cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import ratio


def _yearly_sales(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame,
                  regions: DataFrame) -> DataFrame:
    """Quantity ``q`` and revenue ``r`` per region, product and year.

    Lines are summed per customer before customers are looked up, so one customer with a
    large share of all lines is a few rows per task by then.
    """
    dated = orders.where("o_orderdate is not null").select(
        F.col("o_orderkey").alias("l_orderkey"), "o_custkey", F.year("o_orderdate").alias("year"))
    usable = (lines.dropDuplicates()
              .dropna(subset=["l_partkey", "l_quantity", "l_extendedprice", "l_discount"])
              .select("l_orderkey", "l_partkey", "l_quantity",
                      (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")))
    bought = (usable.join(dated, "l_orderkey").groupBy("o_custkey", "l_partkey", "year")
              .agg(F.sum("l_quantity").alias("q"), F.sum("revenue").alias("r")))
    places = (nations.select("n_nationkey", "n_regionkey").distinct()
              .join(regions.select(F.col("r_regionkey").alias("n_regionkey"),
                                   F.col("r_name").alias("region")).distinct(), "n_regionkey")
              .select(F.col("n_nationkey").alias("c_nationkey"), "region"))
    living = (customers.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
              .join(places, "c_nationkey").select("o_custkey", "region"))
    return (bought.join(living, "o_custkey", "left").groupBy("region", "l_partkey", "year")
            .agg(F.sum("q").alias("q"), F.sum("r").alias("r")))


def price_volume_mix(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame,
                     regions: DataFrame) -> DataFrame:
    """Why each region's revenue changed from one year to the next.

    Products sold in both years split their change into volume (more or fewer pieces at last
    year's mean price), mix (dearer or cheaper products than last year) and price; the rest
    is new and lost products. The five add up to ``variance``. A region is null where the
    customer, nation or region is not found. Repeated lines count once; lines without
    product, quantity, price, discount or a dated order are left out, as are years whose
    year before has no lines.
    """
    sales = _yearly_sales(lines, orders, customers, nations, regions)
    none = F.lit(None).cast("double")
    both = (sales.withColumns({"q0": none, "r0": none})
            .unionByName(sales.select("region", "l_partkey", (F.col("year") + 1).alias("year"),
                                      F.col("q").alias("q0"), F.col("r").alias("r0"), none.alias("q"), none.alias("r")))
            .groupBy("region", "l_partkey", "year").agg(*[F.sum(c).alias(c) for c in ("q", "r", "q0", "r0")]))
    kept = F.coalesce((F.col("q") > 0) & (F.col("q0") > 0), F.lit(False))

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0.0))

    repriced = F.col("q") * F.col("r0") / F.col("q0")
    sums = both.groupBy("region", "year").agg(
        F.sum("r0").alias("prior_revenue"), F.sum("r").alias("revenue"),
        total(F.col("q"), kept).alias("q"), total(F.col("q0"), kept).alias("q0"),
        total(F.col("r0"), kept).alias("r0"), total(F.col("r"), kept).alias("r"),
        total(repriced, kept).alias("repriced"),
        total(F.col("r"), ~kept).alias("new_products"), (-total(F.col("r0"), ~kept)).alias("lost_products"))
    price = F.coalesce(ratio(F.col("r0"), F.col("q0")), F.lit(0.0))
    return sums.where("prior_revenue is not null and revenue is not null").select(
        "region", "year", "prior_revenue", "revenue", (F.col("revenue") - F.col("prior_revenue")).alias("variance"),
        ((F.col("q") - F.col("q0")) * price).alias("volume_effect"),
        (F.col("repriced") - F.col("q") * price).alias("mix_effect"),
        (F.col("r") - F.col("repriced")).alias("price_effect"), "new_products", "lost_products")


def _quarter_name(number: Column) -> Column:
    return F.concat(F.floor(number / 4).cast("string"), F.lit("-Q"), (number % 4 + 1).cast("string"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Retention and revenue of customers by the quarter of their first order and quarters since.

    Every cohort has a row for each quarter up to the latest order of any customer, also
    where nobody ordered. ``lifetime_revenue`` is what a customer of the cohort has brought
    in so far, on average. Orders without customer or date are left out; one without a
    total counts as 0. Orders are summed per customer and quarter before anything else, so
    no task holds one customer's orders.
    """
    number = F.year("o_orderdate") * 4 + F.quarter("o_orderdate") - 1
    quarters = (orders.where("o_custkey is not null and o_orderdate is not null")
                .groupBy("o_custkey", number.alias("quarter"))
                .agg(F.sum(F.coalesce("o_totalprice", F.lit(0.0))).alias("revenue")))
    first = F.min("quarter").over(Window.partitionBy("o_custkey"))
    cells = (quarters.withColumn("first", first).groupBy("first", "quarter")
             .agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue")))
    latest = orders.where("o_custkey is not null").agg(F.max(number)).scalar()
    grid = (cells.where("first = quarter").select("first", F.col("active").alias("customers"))
            .withColumn("quarter", F.explode(F.sequence("first", latest))))
    so_far = Window.partitionBy("first").orderBy("quarter")
    return (grid.join(cells, ["first", "quarter"], "left").na.fill(0, ["active", "revenue"])
            .select(_quarter_name(F.col("first")).alias("cohort"), (F.col("quarter") - F.col("first")).alias("age"),
                    "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "revenue",
                    (F.sum("revenue").over(so_far) / F.col("customers")).alias("lifetime_revenue")))


PRICE_VOLUME_MIX_SQL = """
WITH sold AS (
  SELECT r_name AS region, year(o_orderdate) AS year, l_partkey AS part, sum(l_quantity) AS q,
         sum(l_extendedprice * (1 - l_discount)) AS r
  FROM (SELECT DISTINCT * FROM lineitem) JOIN orders ON l_orderkey = o_orderkey
  LEFT JOIN customer ON o_custkey = c_custkey
  LEFT JOIN (SELECT DISTINCT * FROM nation) ON c_nationkey = n_nationkey
  LEFT JOIN (SELECT DISTINCT * FROM region) ON n_regionkey = r_regionkey
  WHERE o_orderdate IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL
    AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.region, b.region) AS region, coalesce(a.year, b.year + 1) AS year,
         a.q, a.r, b.q AS q0, b.r AS r0, coalesce(a.q > 0 AND b.q > 0, false) AS kept
  FROM sold a FULL JOIN sold b
    ON a.region IS NOT DISTINCT FROM b.region AND a.part = b.part AND a.year = b.year + 1),
sums AS (
  SELECT region, year, sum(r0) AS prior_revenue, sum(r) AS revenue,
         coalesce(sum(q) FILTER (kept), 0) AS sq, coalesce(sum(r) FILTER (kept), 0) AS sr,
         coalesce(sum(q * r0 / q0) FILTER (kept), 0) AS repriced,
         coalesce(sum(q0) FILTER (kept), 0) AS sq0,
         coalesce(sum(r0) FILTER (kept) / sum(q0) FILTER (kept), 0) AS p0,
         coalesce(sum(r) FILTER (NOT kept), 0) AS new_products,
         -coalesce(sum(r0) FILTER (NOT kept), 0) AS lost_products
  FROM pairs GROUP BY region, year)
SELECT region, year, prior_revenue, revenue, revenue - prior_revenue AS variance,
       (sq - sq0) * p0 AS volume_effect, repriced - sq * p0 AS mix_effect,
       sr - repriced AS price_effect, new_products, lost_products
FROM sums WHERE prior_revenue IS NOT NULL AND revenue IS NOT NULL
"""

CUSTOMER_COHORTS_SQL = """
WITH kept AS (
  SELECT o_custkey AS c, year(o_orderdate) * 4 + quarter(o_orderdate) - 1 AS q,
         coalesce(o_totalprice, 0) AS price
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
firsts AS (SELECT c, min(q) AS f FROM kept GROUP BY c),
grid AS (
  SELECT f, count(*) AS customers, unnest(range(f, (SELECT max(q) + 1 FROM kept))) AS q
  FROM firsts GROUP BY f)
SELECT (f // 4) || '-Q' || (f % 4 + 1) AS cohort, g.q - f AS age, customers,
       count(DISTINCT c) FILTER (k.q = g.q) AS active,
       count(DISTINCT c) FILTER (k.q = g.q) / customers AS retention,
       coalesce(sum(price) FILTER (k.q = g.q), 0) AS revenue,
       sum(price) / customers AS lifetime_revenue
FROM grid g JOIN (SELECT * FROM kept JOIN firsts USING (c)) k USING (f)
WHERE k.q <= g.q GROUP BY f, g.q, customers
"""
