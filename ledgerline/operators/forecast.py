"""Forecasting every entity's actual monthly revenue.

Predictions of any model share one long layout, one row per
``(entity_id, model, phase, step)``: phase ``holdout`` predicts the last
``h`` months from the months before them, phase ``refit`` predicts the
``h`` months after the series from all of it. Scoring, inverse-error
weights, the blend and the bands are DataFrame aggregates over that
layout, so simple stand-in models (built from window functions) and the
fitted model families go through the same code. A series is one column of
one track: at most its horizon of months, so it travels as one row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import series_models
from ledgerline.sources.tables import distinct_gold

ACTUAL_LABEL = "Reported actuals"
DRIVER_COLUMNS = ("marketing_spend", "total_mau_m", "cloud_customers")
STANDIN_MODELS = ("naive", "seasonal")
MODEL_FAMILIES = ("arima", "trend_seasonal", "boosted")
EPS = 1e-6
Z80, Z95 = 1.28, 1.96
SERIES = ("entity_id",)

# The model code runs inside Python workers, which receive it by value
# and so need no installed copy of this package.
cloudpickle.register_pickle_by_value(series_models)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREDICTION_SCHEMA = ("entity_id long, model string, phase string, step int, date date, "
                     "yhat double")


def month_number(date: Column | str) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 12 + F.month(d) - 1


def actual_series(gold: DataFrame, label: str = ACTUAL_LABEL,
                  with_drivers: bool = False) -> DataFrame:
    """Per entity, the actual track's revenue by month; null months dropped."""
    g = distinct_gold(gold.filter(F.col("scenario") == label)).filter(
        F.col("revenue").isNotNull())
    cols = ["entity_id", "date", F.col("revenue").alias("y"), month_number("date").alias("mi")]
    if with_drivers:
        cols += list(DRIVER_COLUMNS)
    return g.select(*cols)


def _series_window():
    return Window.partitionBy("entity_id").orderBy("mi")


def _months_back(y: str, k: int) -> Column:
    """Value of ``y`` in the calendar month ``k`` months earlier; null if absent."""
    return F.first(F.col(y)).over(_series_window().rangeBetween(-k, -k))


def lag_features(gold: DataFrame, lags=(1, 2, 3, 12)) -> DataFrame:
    """Training rows: revenue, its calendar lags, month and drivers; complete rows only."""
    s = actual_series(gold, with_drivers=True)
    s = s.select("entity_id", "date", "y", *[_months_back("y", k).alias(f"lag_{k}")
                                             for k in lags],
                 F.month("date").alias("month"), *DRIVER_COLUMNS)
    return s.dropna()


def _positions(s: DataFrame) -> DataFrame:
    """Series with its length and each month's position from the end (1 = last)."""
    w_all = Window.partitionBy("entity_id")
    return s.withColumns({"n": F.count(F.lit(1)).over(w_all),
                          "back": F.row_number().over(
                              Window.partitionBy("entity_id").orderBy(F.col("mi").desc()))})


def holdout_split(gold: DataFrame, h: int = 6) -> DataFrame:
    """Mark the last ``h`` months of each series as test, the rest as train."""
    s = _positions(actual_series(gold))
    split = F.when(F.col("back") <= h, "test").otherwise("train")
    return s.select("entity_id", "date", "y", split.alias("split"))


def standin_predictions(series: DataFrame, h: int = 6) -> DataFrame:
    """Naive (last value) and seasonal (same month a year earlier) predictions.

    Holdout rows exist for series longer than ``h``; seasonal predictions
    are null where the month a year before the target is absent.
    """
    s = _positions(series).withColumn("_y12", _months_back("y", 12))
    w_all = Window.partitionBy("entity_id")
    s = s.withColumns({
        "_last_train": F.max(F.when(F.col("back") == h + 1, F.col("y"))).over(w_all),
        "_last": F.max(F.when(F.col("back") == 1, F.col("y"))).over(w_all),
        "_last_mi": F.max("mi").over(w_all),
    })
    hold = s.filter((F.col("back") <= h) & (F.col("n") >= h + 1)).select(
        "entity_id", (h + 1 - F.col("back")).cast("int").alias("step"), "date",
        F.col("_last_train").alias("naive"), F.col("_y12").alias("seasonal"))
    hold = hold.select("entity_id", F.lit("holdout").alias("phase"), "step", "date",
                       F.inline(F.array(
                           F.struct(F.lit("naive").alias("model"), F.col("naive").alias("yhat")),
                           F.struct(F.lit("seasonal").alias("model"),
                                    F.col("seasonal").alias("yhat")))))
    # Refits: future month m = last + step; its seasonal value is month m − 12.
    last = s.filter(F.col("back") == 1).select("entity_id", "date", "_last", "mi")
    fut = last.select("entity_id", "_last", "date", "mi",
                      F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    fut = fut.select("entity_id", F.col("step").cast("int").alias("step"),
                     F.add_months("date", F.col("step")).alias("date"), "_last",
                     (F.col("mi") + F.col("step") - 12).alias("_src"))
    past = series.select("entity_id", F.col("mi").alias("_src"), F.col("y").alias("_y12"))
    fut = fut.join(past, ["entity_id", "_src"], "left")
    refit = fut.select("entity_id", F.lit("refit").alias("phase"), "step", "date",
                       F.inline(F.array(
                           F.struct(F.lit("naive").alias("model"), F.col("_last").alias("yhat")),
                           F.struct(F.lit("seasonal").alias("model"),
                                    F.col("_y12").alias("yhat")))))
    cols = ["entity_id", "model", "phase", "step", "date", "yhat"]
    return hold.select(*cols).unionByName(refit.select(*cols))


def score(series: DataFrame, predictions: DataFrame, h: int = 6, keys=SERIES) -> DataFrame:
    """WAPE of each model on the holdout; only models with all ``h`` steps are scored.

    ``keys`` name a forecast. Those that ``series`` lacks, as a cut-off, tell apart
    forecasts of the same series.
    """
    own = [k for k in keys if k in series.columns]
    hold = predictions.filter(F.col("phase") == "holdout").join(
        series.select(*own, "date", "y"), [*own, "date"])
    agg = hold.groupBy(*keys, "model").agg(
        F.count("yhat").alias("_k"),
        F.sum(F.abs(F.col("y") - F.col("yhat"))).alias("_err"),
        F.sum(F.abs("y")).alias("_tot"))
    return agg.filter(F.col("_k") == h).select(
        *keys, "model", F.try_divide("_err", F.when(F.col("_tot") != 0, F.col("_tot")))
        .alias("wape"))


def weights(scores: DataFrame, keys=SERIES) -> DataFrame:
    """Inverse-error weights over each forecast's scored models, summing to one."""
    s = scores.filter(F.col("wape").isNotNull())
    inv = 1.0 / (F.col("wape") + EPS)
    return s.select(*keys, "model", "wape",
                    (inv / F.sum(inv).over(Window.partitionBy(*keys))).alias("weight"))


def without_forecast(series: DataFrame, forecasts: DataFrame, keys=SERIES) -> DataFrame:
    """Series that have no row among the forecasts, whatever the reason."""
    return series.select(*keys).dropDuplicates().join(forecasts.select(*keys), list(keys), "left_anti")


def blend(predictions: DataFrame, w: DataFrame, keys=SERIES) -> DataFrame:
    """Weighted mean of the refit predictions per series and step, renormalised
    over the models with a value at that step."""
    r = (predictions.filter((F.col("phase") == "refit") & F.col("yhat").isNotNull())
         .join(w.select(*keys, "model", "weight"), [*keys, "model"]))
    return r.groupBy(*keys, "step").agg(
        F.first("date").alias("date"),
        (F.sum(F.col("weight") * F.col("yhat")) / F.sum("weight")).alias("yhat"),
        F.count("yhat").cast("int").alias("models"),
        F.stddev_pop("yhat").alias("_d"))


def bands(series: DataFrame, predictions: DataFrame, w: DataFrame, model_order,
          keys=SERIES) -> DataFrame:
    """80% and 95% bands around the blend from residual spread and model spread.

    σ is the population spread of the best-scored model's holdout
    residuals (ties go to the model listed first); d is the population
    spread of the models' refit values at the step.
    """
    rank = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    own = [k for k in keys if k in series.columns]
    best = (w.withColumn("_rank", rank).groupBy(*keys)
            .agg(F.min_by("model", F.struct("wape", "_rank")).alias("model")))
    resid = (predictions.filter(F.col("phase") == "holdout")
             .join(best, [*keys, "model"])
             .join(series.select(*own, "date", "y"), [*own, "date"])
             .groupBy(*keys)
             .agg(F.stddev_pop(F.col("y") - F.col("yhat")).alias("sigma")))
    b = blend(predictions, w, keys).join(resid, list(keys), "left")
    d = F.coalesce(F.col("_d"), F.lit(0.0))
    sig = F.coalesce(F.col("sigma"), F.lit(0.0))
    core = sig * F.sqrt(F.col("step").cast("double")) + d
    return b.select(*keys, "step", "date", "yhat", "models",
                    (F.col("yhat") - Z80 * core).alias("lo80"),
                    (F.col("yhat") + Z80 * core).alias("hi80"),
                    (F.col("yhat") - Z95 * core).alias("lo95"),
                    (F.col("yhat") + Z95 * core).alias("hi95"))


def period_label(date: Column | str) -> Column:
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")


# ------------------------------------------------------------ fitted models

#: Series whose trees are grown together in a task.
STACK = 64


def _forecasts(model: str, series: list[tuple], steps: list[int]) -> list[np.ndarray | None]:
    """Forecasts of one model family for many series; a failed fit gives None."""
    if model == "boosted":
        return series_models.boosted_forecasts(series, steps)

    def one(mi: np.ndarray, y: np.ndarray, h: int) -> np.ndarray | None:
        try:
            if model == "arima":
                return series_models.arima_212(y, h)
            return series_models.trend_seasonal(mi.astype(float), mi % 12 + 1.0, y, h)
        except (np.linalg.LinAlgError, ValueError, FloatingPointError):
            return None
    return [one(mi, y, h) for (mi, y, _), h in zip(series, steps)]


def _predict(series: list[tuple], cuts: list[list[int]], models: tuple[str, ...], h: int, backtest: bool
             ) -> Iterator[tuple]:
    """(series number, cut, model, phase, step, month number, yhat) of every forecast.

    A cut is the last month a forecast may know. It predicts the ``h`` months after
    the cut from all known ones, and the last ``h`` known ones from those before
    them. Fits that learn from the same months, as the holdout of one cut and the
    forecast of an earlier one often do, are made once.
    """
    wanted: dict[tuple[int, int], int] = {}
    uses = []
    for i, (mi, _, _) in enumerate(series):
        for cut in cuts[i]:
            known = int(np.searchsorted(mi, cut, side="right"))
            targets = [("refit", known, cut + 1 + np.arange(h))]
            if backtest and known > h:
                targets.append(("holdout", known - h, mi[known - h:known]))
            for phase, n, months in targets if known else ():
                ahead = months - mi[n - 1]
                wanted[i, n] = max(wanted.get((i, n), 0), int(ahead[-1]))
                uses.append((i, cut, phase, n, months, ahead))
    parts = [tuple(column[:n] for column in series[i]) for i, n in wanted]
    for model in models:
        fits = dict(zip(wanted, _forecasts(model, parts, list(wanted.values()))))
        for i, cut, phase, n, months, ahead in uses:
            if fits[i, n] is None:
                yield i, cut, model, phase, None, None, None
            else:
                for step, (month, yhat) in enumerate(zip(months, fits[i, n][ahead - 1]), 1):
                    yield i, cut, model, phase, step, int(month), float(yhat)


def _fit_rows(keys: tuple[str, ...], drivers: tuple[str, ...], models: tuple[str, ...], h: int, backtest: bool):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), STACK):
                rows = batch.iloc[at:at + STACK].reset_index(drop=True)
                series = [(np.asarray(r.mi, dtype=np.int64), np.asarray(r.y, dtype=float),
                           np.array([getattr(r, f"driver_{k}") for k in range(len(drivers))], dtype=float)
                           .reshape(len(drivers), len(r.mi)).T) for r in rows.itertuples()]
                found = pd.DataFrame(_predict(series, rows["cuts"].tolist(), models, h, backtest),
                                     columns=["series", "cut", "model", "phase", "step", "mi", "yhat"])
                found[list(keys)] = rows.loc[found["series"], list(keys)].to_numpy()
                whole = found[["step", "mi"]].astype("Int32")
                yield found.assign(step=whole["step"], mi=whole["mi"])[
                    [*keys, "cut", "model", "phase", "step", "mi", "yhat"]].astype(rows.dtypes[list(keys)].to_dict())
    return fit


def predictions_at(series: DataFrame, cuts: DataFrame | None = None, h: int = 6, models=MODEL_FAMILIES,
                   backtest: bool = True, keys=SERIES) -> DataFrame:
    """Predictions of the fitted model families for every series, at one or more cut-offs.

    ``series`` holds ``keys``, ``mi``, ``y`` and driver columns. ``cuts`` lists
    (keys, cut) with the month numbers after which nothing is known; without it,
    each series is cut after its last month. Returns the keys, ``cut``, ``model``,
    ``phase``, ``step``, ``date`` and ``yhat``; a fit that fails or is not finite
    leaves one row with a null step.

    A series travels as one row. Series are small but costly to fit, so their
    partitions are pinned: adaptive coalescing would pack them into one task.
    """
    drivers = tuple(c for c in series.columns if c not in (*keys, "date", "mi", "y"))
    rows = series.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("mi", "y", *drivers))).alias("m"))
    if cuts is None:
        rows = rows.withColumn("cuts", F.array(F.element_at("m", -1)["mi"]))
    else:
        rows = rows.join(cuts.groupBy(*keys).agg(F.sort_array(F.collect_set("cut")).alias("cuts")), list(keys))
    spark = series.sparkSession
    n = max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.repartition(n, *keys).select(
        *keys, "cuts", F.col("m.mi").alias("mi"), F.col("m.y").alias("y"),
        *[F.col("m")[c].alias(f"driver_{k}") for k, c in enumerate(drivers)])
    names = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    found = rows.mapInPandas(_fit_rows(tuple(keys), drivers, tuple(models), h, backtest),
                             f"{names}, cut int, model string, phase string, step int, mi int, yhat double")
    month = F.make_date(F.floor(F.col("mi") / 12).cast("int"), F.col("mi") % 12 + 1, F.lit(1))
    return found.select(*keys, "cut", "model", "phase", "step", month.alias("date"), "yhat")


def model_predictions(series: DataFrame, h: int = 6, models=MODEL_FAMILIES,
                      backtest: bool = True) -> DataFrame:
    """Holdout and refit predictions of the fitted model families after each entity's last month."""
    return predictions_at(series, None, h, models, backtest).drop("cut")


def checkpointed(df: DataFrame) -> DataFrame:
    """Keep a frame in the shared checkpoint folder.

    Scoring, blending and the bands all read the predictions; this keeps the fits
    from running once per reader, and a lost executor does not refit every series.
    """
    from ledgerline.sources.tables import work_dir
    work_dir(df.sparkSession)
    return df.checkpoint()


def materialized_predictions(series: DataFrame, h: int = 6, models=MODEL_FAMILIES
                             ) -> DataFrame:
    """Model predictions computed once."""
    return checkpointed(model_predictions(series, h, models))


def single_model_forecast(series: DataFrame, model: str, h: int = 6) -> DataFrame:
    """Refit forecasts of one model family with 'YYYY-MM' periods, failures dropped."""
    p = model_predictions(series, h, (model,), backtest=False)
    return (p.filter(F.col("step").isNotNull())
            .select("entity_id", "step", period_label("date").alias("period"), "yhat"))


def failed_fits(series: DataFrame, predictions: DataFrame) -> DataFrame:
    """Entities and models whose fit failed, by phase."""
    return (predictions.filter(F.col("step").isNull())
            .select("entity_id", "model", "phase").dropDuplicates())


def ensemble(series: DataFrame, predictions: DataFrame, h: int, model_order
             ) -> tuple[DataFrame, DataFrame]:
    """Blended forecast with bands, and the per-model WAPE and weight side table."""
    ok = predictions.filter(F.col("step").isNotNull())
    w = weights(score(series, ok, h))
    fc = bands(series, ok, w, model_order)
    return (fc.select("entity_id", "step", period_label("date").alias("period"), "yhat",
                      "lo80", "hi80", "lo95", "hi95", "models"), w)


# ------------------------------------------------------------ any column, any track, any time

METRIC = ("entity_id", "scenario", "target")


def _family(model: str) -> Column:
    """Short name of a model family in reports."""
    return F.when(F.col(model) == "trend_seasonal", "seasonal").otherwise(F.col(model)).alias("model")


def metric_series(gold: DataFrame, targets, tracks, drivers=DRIVER_COLUMNS) -> DataFrame:
    """Non-null months of each target column of the chosen tracks, one series per entity, track and target.

    A column that is missing or not numeric fails.
    """
    numeric = {f.name for f in gold.schema.fields if f.dataType.typeName() == "double"}
    unknown = [c for c in (*targets, *drivers) if c not in numeric]
    if unknown:
        raise ValueError(f"no numeric columns {unknown}")
    rows = distinct_gold(gold.where(F.col("scenario").isin(list(tracks))))
    values = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in dict.fromkeys(targets)])
    return (rows.select("entity_id", "scenario", "date", month_number("date").alias("mi"), F.inline(values),
                        *[F.col(d).alias(f"driver_{d}") for d in drivers])
            .where(F.col("y").isNotNull() & ~F.isnan("y")))


def forecast_metrics(series: DataFrame, h: int = 6) -> DataFrame:
    """Each model's forecast of every series beside the weighted blend of them.

    Models that fail on the holdout or on the whole series are left out; the weights
    of the others sum to one. Rows of the blend carry no weight.
    """
    p = checkpointed(predictions_at(series, None, h, keys=METRIC).drop("cut")).where("step is not null")
    refit = p.where("phase = 'refit'")
    whole = refit.select(*METRIC, "model").dropDuplicates()
    w = weights(score(series, p, h, METRIC).join(whole, [*METRIC, "model"], "left_semi"), METRIC)
    own = refit.join(w, [*METRIC, "model"]).select(*METRIC, "model", "step", "date", "yhat", "weight")
    mixed = blend(p, w, METRIC).select(*METRIC, F.lit("blend").alias("model"), "step", "date", "yhat",
                                       F.lit(None).cast("double").alias("weight"))
    return own.unionByName(mixed).select(*METRIC, _family("model"), "step",
                                         period_label("date").alias("period"), "yhat", "weight")


def holdout_bias(series: DataFrame, h: int = 6) -> DataFrame:
    """How far each model family runs high or low over the last ``h`` months of each series."""
    p = predictions_at(series, None, h).where("phase = 'holdout' and step is not null")
    miss = F.col("yhat") - F.col("y")
    sums = p.join(series.select("entity_id", "date", "y"), ["entity_id", "date"]).groupBy(
        "entity_id", _family("model")).agg(
        F.sum("y").alias("actual"), F.sum("yhat").alias("predicted"), F.sum(miss).alias("miss"),
        F.sum(F.abs(miss)).alias("off"), F.sum(F.abs("y")).alias("size"))
    return sums.select("entity_id", "model", "actual", "predicted",
                       *[F.try_divide(c, F.when(F.col("size") != 0, F.col("size"))).alias(n)
                         for c, n in (("miss", "bias"), ("off", "wape"))])


def outlooks_as_of(gold: DataFrame, h: int = 6, label: str = ACTUAL_LABEL) -> DataFrame:
    """Every entity's outlook as it stood at the end of each quarter, beside what followed.

    A forecast knows the actuals dated up to the quarter's last month. Neighbouring
    quarters share their fits: see :func:`predictions_at`.
    """
    series = checkpointed(actual_series(gold, label, with_drivers=True))
    quarters = gold.where(F.col("scenario") == label).select(
        "entity_id", (F.year("date") * 12 + F.quarter("date") * 3 - 1).alias("cut")).distinct()
    keys = ("entity_id", "cut")
    p = checkpointed(predictions_at(series, quarters, h)).where("step is not null")
    b = bands(series, p, weights(score(series, p, h, keys), keys), MODEL_FAMILIES, keys)
    quarter = F.concat(F.floor(F.col("cut") / 12).cast("string"), F.lit("-Q"),
                       F.floor(F.col("cut") % 12 / 3 + 1).cast("string"))
    return b.join(series.select("entity_id", "date", F.col("y").alias("actual")), ["entity_id", "date"],
                  "left").select("entity_id", quarter.alias("quarter"), "step", period_label("date").alias("period"),
                                 "yhat", "lo80", "hi80", "actual", (F.col("yhat") - F.col("actual")).alias("error"))


# Semantics of the stand-in pipeline as SQL, for checking the operators.
_SERIES_SQL = """
s AS (SELECT entity_id, date, revenue AS y, year(date) * 12 + month(date) - 1 AS mi,
             count(*) OVER (PARTITION BY entity_id) AS n,
             row_number() OVER (PARTITION BY entity_id ORDER BY date DESC) AS back
      FROM (SELECT DISTINCT * FROM monthly_tracks) g
      WHERE scenario = 'Reported actuals' AND revenue IS NOT NULL)"""

LAG_FEATURES_SQL = f"""
WITH s AS (SELECT entity_id, date, revenue AS y, year(date) * 12 + month(date) - 1 AS mi,
                  marketing_spend, total_mau_m, cloud_customers
           FROM (SELECT DISTINCT * FROM monthly_tracks) g
           WHERE scenario = 'Reported actuals' AND revenue IS NOT NULL)
SELECT * FROM (
  SELECT a.entity_id, a.date, a.y, l1.y AS lag_1, l2.y AS lag_2, l3.y AS lag_3, l12.y AS lag_12,
         CAST(month(a.date) AS INT) AS month, a.marketing_spend, a.total_mau_m,
         a.cloud_customers
  FROM s a
  LEFT JOIN s l1 ON l1.entity_id = a.entity_id AND l1.mi = a.mi - 1
  LEFT JOIN s l2 ON l2.entity_id = a.entity_id AND l2.mi = a.mi - 2
  LEFT JOIN s l3 ON l3.entity_id = a.entity_id AND l3.mi = a.mi - 3
  LEFT JOIN s l12 ON l12.entity_id = a.entity_id AND l12.mi = a.mi - 12) t
WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_12 IS NOT NULL
  AND marketing_spend IS NOT NULL AND total_mau_m IS NOT NULL AND cloud_customers IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_SERIES_SQL}
SELECT entity_id, date, y, CASE WHEN back <= 6 THEN 'test' ELSE 'train' END AS split FROM s
"""

_STANDIN_SQL = f"""{_SERIES_SQL},
hold AS (
  SELECT a.entity_id, a.date, a.y, 7 - a.back AS step,
         (SELECT y FROM s b WHERE b.entity_id = a.entity_id AND b.back = 7) AS naive,
         (SELECT y FROM s b WHERE b.entity_id = a.entity_id AND b.mi = a.mi - 12) AS seasonal
  FROM s a WHERE a.back <= 6 AND a.n >= 7),
sc AS (
  SELECT entity_id, 'naive' AS model, sum(abs(y - naive)) / nullif(sum(abs(y)), 0) AS wape,
         count(naive) AS k FROM hold GROUP BY entity_id
  UNION ALL
  SELECT entity_id, 'seasonal', sum(abs(y - seasonal)) / nullif(sum(abs(y)), 0),
         count(seasonal) FROM hold GROUP BY entity_id),
scored AS (SELECT entity_id, model, wape FROM sc WHERE k = 6),
w AS (SELECT entity_id, model, wape,
             (1 / (wape + 1e-6)) / sum(1 / (wape + 1e-6)) OVER (PARTITION BY entity_id)
               AS weight
      FROM scored WHERE wape IS NOT NULL),
last AS (SELECT entity_id, date, y, mi FROM s WHERE back = 1),
fut AS (
  SELECT l.entity_id, st.step, CAST(l.date + to_months(st.step) AS DATE) AS date,
         l.y AS naive,
         (SELECT y FROM s b WHERE b.entity_id = l.entity_id AND b.mi = l.mi + st.step - 12)
           AS seasonal
  FROM last l, range(1, 7) st(step)),
refit AS (
  SELECT entity_id, step, date, 'naive' AS model, naive AS yhat FROM fut
  UNION ALL SELECT entity_id, step, date, 'seasonal', seasonal FROM fut),
bl AS (
  SELECT r.entity_id, CAST(r.step AS INT) AS step, r.date,
         sum(w.weight * r.yhat) / sum(w.weight) AS yhat, CAST(count(*) AS INT) AS models,
         stddev_pop(r.yhat) AS d
  FROM refit r JOIN w USING (entity_id, model) WHERE r.yhat IS NOT NULL
  GROUP BY r.entity_id, r.step, r.date)"""

BACKTEST_WAPE_SQL = f"WITH {_STANDIN_SQL}\nSELECT entity_id, model, wape FROM scored"

ENSEMBLE_WEIGHTS_SQL = f"WITH {_STANDIN_SQL}\nSELECT entity_id, model, wape, weight FROM w"

BLEND_FORECASTS_SQL = f"""WITH {_STANDIN_SQL}
SELECT entity_id, step, strftime(date, '%Y-%m') AS period, yhat, models FROM bl
"""

FORECAST_BANDS_SQL = f"""WITH {_STANDIN_SQL},
best AS (SELECT entity_id,
                first(model ORDER BY wape, CASE model WHEN 'naive' THEN 0 ELSE 1 END) AS model
         FROM w GROUP BY entity_id),
resid AS (
  SELECT h.entity_id,
         stddev_pop(h.y - CASE b.model WHEN 'naive' THEN h.naive ELSE h.seasonal END) AS sigma
  FROM hold h JOIN best b USING (entity_id) GROUP BY h.entity_id)
SELECT bl.entity_id, bl.step, bl.yhat,
       bl.yhat - 1.28 * (coalesce(r.sigma, 0) * sqrt(bl.step) + coalesce(bl.d, 0)) AS lo80,
       bl.yhat + 1.28 * (coalesce(r.sigma, 0) * sqrt(bl.step) + coalesce(bl.d, 0)) AS hi80,
       bl.yhat - 1.96 * (coalesce(r.sigma, 0) * sqrt(bl.step) + coalesce(bl.d, 0)) AS lo95,
       bl.yhat + 1.96 * (coalesce(r.sigma, 0) * sqrt(bl.step) + coalesce(bl.d, 0)) AS hi95
FROM bl LEFT JOIN resid r USING (entity_id)
"""
