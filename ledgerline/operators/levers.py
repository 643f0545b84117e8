"""Where an entity can act: cost lines above its peers' level, and what each scenario knob is worth."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import ratio
from ledgerline.operators.forecast import ACTUAL_LABEL
from ledgerline.operators.scenarios import BASE_LABEL, NEUTRAL_KNOBS, hiring_multiplier
from ledgerline.sources.tables import distinct_gold

# The fit runs in Python workers, which receive it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COST_LINES = ("rnd_expense", "snm_expense", "capex", "sbc")


def exact_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Median of each group, the mean of the middle two for an even number.

    A mergeable sketch first gives two values that enclose the middle ranks. Values
    outside are then moved to these ends, which leaves the median as it is, so the
    exact count per value holds a thousandth of the group at most besides ties.
    """
    ends = rows.groupBy(*keys).agg(F.percentile_approx(value, [0.4995, 0.5005], 10_000).alias("_ends"))
    near = F.greatest(F.col("_ends")[0], F.least(F.col(value), F.col("_ends")[1]))
    return rows.join(ends, keys).groupBy(*keys).agg(F.percentile(near, 0.5).alias("median"))


def cost_levers(gold: DataFrame, label: str = ACTUAL_LABEL) -> DataFrame:
    """Each entity's cost lines by what it would save per quarter at its peers' median share of revenue.

    A line at or below the median saves nothing. Quarters without positive revenue
    and lines without any value in the quarter have no row.
    """
    sums = (distinct_gold(gold.where(F.col("scenario") == label)).groupBy("entity_id", "quarter")
            .agg(F.sum("revenue").alias("revenue"), *[F.sum(c).alias(c) for c in COST_LINES])
            .where("revenue > 0"))
    lines = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("line"), F.col(c).alias("cost"))
                      for i, c in enumerate(COST_LINES)])
    rows = (sums.select("entity_id", "quarter", "revenue", F.inline(lines)).where("cost is not null")
            .withColumn("ratio", F.col("cost") / F.col("revenue")))
    rows = rows.join(exact_median(rows, ["quarter", "line"], "ratio"), ["quarter", "line"])
    saving = F.greatest(F.col("ratio") - F.col("median"), F.lit(0.0)) * F.col("revenue")
    order = Window.partitionBy("entity_id", "quarter").orderBy(F.desc("saving"), "place")
    return rows.withColumn("saving", saving).select(
        "entity_id", "quarter", "line", "ratio", F.col("median").alias("peer_median"), "saving",
        F.row_number().over(order).alias("lever"))


COST_LEVERS_SQL = """
WITH g AS (SELECT DISTINCT * FROM monthly_tracks WHERE scenario = 'Reported actuals'),
q AS (SELECT entity_id, quarter, sum(revenue) AS revenue, sum(rnd_expense) AS rnd_expense,
             sum(snm_expense) AS snm_expense, sum(capex) AS capex, sum(sbc) AS sbc
      FROM g GROUP BY 1, 2 HAVING sum(revenue) > 0),
r AS (SELECT entity_id, quarter, revenue, 0 AS place, 'rnd_expense' AS line, rnd_expense / revenue AS ratio FROM q
      UNION ALL SELECT entity_id, quarter, revenue, 1, 'snm_expense', snm_expense / revenue FROM q
      UNION ALL SELECT entity_id, quarter, revenue, 2, 'capex', capex / revenue FROM q
      UNION ALL SELECT entity_id, quarter, revenue, 3, 'sbc', sbc / revenue FROM q),
m AS (SELECT *, median(ratio) OVER (PARTITION BY quarter, line) AS peer_median FROM r WHERE ratio IS NOT NULL),
s AS (SELECT *, greatest(ratio - peer_median, 0) * revenue AS saving FROM m)
SELECT entity_id, quarter, line, ratio, peer_median, saving,
       CAST(row_number() OVER (PARTITION BY entity_id, quarter ORDER BY saving DESC, place) AS INT) AS lever
FROM s
"""


def _sweep_changes(gold: DataFrame, knobs: DataFrame, base_label: str) -> DataFrame:
    """Each sweep's knob row with its change in operating income over the final base-plan year."""
    months = distinct_gold(gold).select("entity_id", "scenario", "year", "date", "operating_income")
    base = months.where(F.col("scenario") == base_label)
    final = base.groupBy("entity_id").agg(F.max("year").alias("year"))
    base = base.join(final, ["entity_id", "year"]).select("entity_id", "date", F.col("operating_income").alias("base"))
    own = knobs.where("entity_id is not null").dropDuplicates(["scenario_code"])
    change = (months.join(own.select("entity_id", F.col("label").alias("scenario")), ["entity_id", "scenario"], "left_semi")
              .join(base, ["entity_id", "date"]).groupBy("entity_id", F.col("scenario").alias("label"))
              .agg(F.sum(F.col("operating_income") - F.col("base")).alias("change")))
    return own.join(change.where("change is not null"), ["entity_id", "label"])


#: Names of the constant and of the outcome among the regression's terms.
CONSTANT, OUTCOME = " constant", " outcome"


def _effects(rows: pd.DataFrame) -> pd.DataFrame:
    """Least squares of one entity from its sums of products, on the knobs that vary.

    Sums are taken about the means and scaled to correlations, so that a rank below
    full shows whatever the knobs' units are. Then no knob has an effect of its own.
    """
    names = sorted(set(rows["left"]) | set(rows["right"]))
    at = {name: i for i, name in enumerate(names)}
    sums = np.zeros((len(names), len(names)))
    left, right = rows["left"].map(at), rows["right"].map(at)
    sums[left, right] = sums[right, left] = rows["total"]
    n = sums[at[CONSTANT], at[CONSTANT]]
    means = sums[at[CONSTANT]] / n
    about = sums - n * np.outer(means, means)
    varies = np.array([i for name, i in at.items() if name not in (CONSTANT, OUTCOME)
                       and about[i, i] > 1e-12 * max(sums[i, i], 1e-300)], dtype=int)
    effects = np.full(len(names), np.nan)
    scale = np.sqrt(about[varies, varies])
    alike = about[np.ix_(varies, varies)] / np.outer(scale, scale)
    if len(varies) and n > len(varies) and np.linalg.eigvalsh(alike)[0] > 1e-9:
        effects[varies] = np.linalg.solve(alike, about[varies, at[OUTCOME]] / scale) / scale
    knobs = [i for name, i in at.items() if name not in (CONSTANT, OUTCOME)]
    return pd.DataFrame({"entity_id": rows["entity_id"].iloc[0], "knob": [names[i] for i in knobs],
                         "sweeps": int(n), "effect": [None if np.isnan(effects[i]) else effects[i] for i in knobs]})


def scenario_sensitivity(gold: DataFrame, knobs: DataFrame, base_label: str = BASE_LABEL) -> DataFrame:
    """Change in final-year operating income per unit of each knob, over an entity's own what-if tracks.

    All knobs that vary are fitted together with a constant. A knob that never
    varies, or a fit without a unique solution, gives null. Every sweep is reduced to
    products of its terms, whose sums combine before they are shuffled; a fit then
    works on one small table per entity, however many sweeps there are.
    """
    sweeps = _sweep_changes(gold, knobs, base_label)

    def term(name, value):
        return F.struct(name.alias("name"), F.coalesce(value.cast("double"), F.lit(0.0)).alias("value"))

    # Distances from neutral: a shift changes the constant only, and an unset knob is 0.
    fixed = [term(F.lit(k), F.col(k).cast("double") - float(v)) for k, v in NEUTRAL_KNOBS.items()]
    functions = F.array_distinct(F.array_compact(F.coalesce("hc_mult_functions", F.array().cast("array<string>"))))
    terms = F.concat(F.array(term(F.lit(CONSTANT), F.lit(1.0)), term(F.lit(OUTCOME), F.col("change")), *fixed),
                     F.transform(functions, lambda f: term(F.concat(F.lit("hc_mult_"), f), hiring_multiplier(f) - 1)))
    pairs = F.flatten(F.transform(F.col("terms"), lambda a: F.transform(
        F.filter("terms", lambda b: b["name"] >= a["name"]),
        lambda b: F.struct(a["name"].alias("left"), b["name"].alias("right"), (a["value"] * b["value"]).alias("product")))))
    sums = (sweeps.select("entity_id", terms.alias("terms")).select("entity_id", F.inline(pairs))
            .groupBy("entity_id", "left", "right").agg(F.sum("product").alias("total")))
    return sums.groupBy("entity_id").applyInPandas(
        _effects, "entity_id long, knob string, sweeps long, effect double")
