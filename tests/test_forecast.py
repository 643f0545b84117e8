"""Forecast arithmetic against SQL, hand-worked cases and fitted-model quality."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions import series_models as M
from ledgerline.operators import forecast as FC


def _preds(spark, rows):
    return spark.createDataFrame(rows, FC.PREDICTION_SCHEMA)


def test_wape_weights_blend_and_bands_hand_case(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    series = spark.createDataFrame([(1, d1, 100.0), (1, d2, 100.0)],
                                   "entity_id long, date date, y double")
    f1, f2 = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    p = _preds(spark, [
        (1, "a", "holdout", 1, d1, 90.0), (1, "a", "holdout", 2, d2, 110.0),
        (1, "b", "holdout", 1, d1, 130.0), (1, "b", "holdout", 2, d2, 130.0),
        (1, "a", "refit", 1, f1, 100.0), (1, "a", "refit", 2, f2, 120.0),
        (1, "b", "refit", 1, f1, 140.0), (1, "b", "refit", 2, f2, 120.0)])
    sc = {r["model"]: r["wape"] for r in FC.score(series, p, 2).collect()}
    assert sc == pytest.approx({"a": 0.1, "b": 0.3})
    w = {r["model"]: r["weight"] for r in FC.weights(FC.score(series, p, 2)).collect()}
    assert w["a"] == pytest.approx(0.749999, abs=1e-6)
    assert w["b"] == pytest.approx(0.250001, abs=1e-6)
    out = {r["step"]: r for r in FC.bands(series, p, FC.weights(FC.score(series, p, 2)),
                                          ("a", "b")).collect()}
    assert out[1]["yhat"] == pytest.approx(110.00005, abs=1e-4)
    assert out[2]["yhat"] == pytest.approx(120.0)
    assert out[1]["hi80"] - out[1]["yhat"] == pytest.approx(38.4, abs=1e-6)
    assert out[2]["hi80"] - out[2]["yhat"] == pytest.approx(18.1019, abs=1e-4)
    assert out[1]["hi95"] - out[1]["yhat"] == pytest.approx(58.8, abs=1e-6)
    assert out[2]["hi95"] - out[2]["yhat"] == pytest.approx(27.7186, abs=1e-4)


def test_trend_seasonal_recovers_exact_pattern():
    t = np.arange(30.0)
    month = (t + 4) % 12 + 1
    pattern = np.array([3, -1, 4, 1, -5, 9, 2, -6, 5, 3, -5, 8], dtype=float)
    y = 500 + 7 * t + pattern[(month - 1).astype(int)]
    f = M.trend_seasonal(t, month, y, 6)
    ft = np.arange(30, 36.0)
    fm = (ft + 4) % 12 + 1
    exp = 500 + 7 * ft + pattern[(fm - 1).astype(int)]
    assert np.max(np.abs(f - exp) / np.abs(exp)) < 1e-6


def test_arima_follows_a_drift():
    rng = np.random.default_rng(7)
    y = 1000 + 10 * np.arange(48) + rng.normal(0, 2, 48)
    f = M.arima_212(y, 6)
    assert f is not None and np.all(np.isfinite(f))
    assert np.allclose(f, 1000 + 10 * np.arange(48, 54), rtol=0.02)


def test_boosted_needs_history_and_does_not_depend_on_its_company():
    """Made-up series: one too short, the others of unlike lengths."""
    def series(n, level):
        t = np.arange(n)
        return t + 24000, level + 5 * np.sin(t) + t, np.column_stack([t * 1.0] * 3)

    short, first, second = series(20, 100), series(36, 100), series(31, 9000)
    together = M.boosted_forecasts([short, first, second], [6, 6, 3])
    assert together[0] is None and len(together[2]) == 3
    alone = M.boosted_forecasts([first], [9])[0]
    assert np.array_equal(together[1], alone[:6])
    assert np.all(np.abs(alone - first[1][-12:].mean()) < 30)


def test_seasonal_job_recovers_constructed_series(spark):
    """Two made-up entities whose actual revenue is exactly linear plus a 12-month pattern."""
    pattern = [3.0, -1.0, 4.0, 1.0, -5.0, 9.0, 2.0, -6.0, 5.0, 3.0, -5.0, 8.0]
    rows = []
    for eid, base, slope in ((1, 500.0, 7.0), (2, 2000.0, -3.0)):
        for t in range(30):
            d = dt.date(2023 + (t // 12), t % 12 + 1, 1)
            rows.append((eid, d, base + slope * t + pattern[t % 12]))
    gold = spark.createDataFrame(rows, "entity_id long, date date, revenue double")
    gold = gold.select("*", F.lit("Reported actuals").alias("scenario"),
                       F.lit("actual").alias("mode"),
                       F.concat(F.year("date"), F.lit("-Q"), F.quarter("date")).alias("quarter"))
    out = FC.single_model_forecast(FC.actual_series(gold), "trend_seasonal").collect()
    assert len(out) == 12
    for r in out:
        t = 29 + r["step"]
        base, slope = (500.0, 7.0) if r["entity_id"] == 1 else (2000.0, -3.0)
        expected = base + slope * t + pattern[t % 12]
        assert abs(r["yhat"] - expected) <= 1e-6 * abs(expected)


def _gold(spark, rows):
    """Made-up actuals of (entity, month number from 2023-01, revenue)."""
    rows = [(e, dt.date(2023 + t // 12, t % 12 + 1, 1), y) for e, t, y in rows]
    return spark.createDataFrame(rows, "entity_id long, date date, revenue double").select(
        "*", F.lit("Reported actuals").alias("scenario"), F.lit("actual").alias("mode"),
        F.concat(F.year("date"), F.lit("-Q"), F.quarter("date")).alias("quarter"),
        *[F.lit(1.0).alias(c) for c in FC.DRIVER_COLUMNS])


PATTERN = [3.0, -1.0, 4.0, 1.0, -5.0, 9.0, 2.0, -6.0, 5.0, 3.0, -5.0, 8.0]


def test_bias_of_an_exact_pattern_is_zero_across_a_missing_month(spark):
    gold = _gold(spark, [(1, t, 900.0 + 7 * t + PATTERN[t % 12]) for t in range(36) if t != 32])
    out = {r["model"]: r for r in FC.holdout_bias(FC.actual_series(gold, with_drivers=True)).collect()}
    assert abs(out["seasonal"]["bias"]) < 1e-6 and out["seasonal"]["wape"] < 1e-6
    assert all(abs(r["bias"]) <= r["wape"] + 1e-12 for r in out.values())
    months = [t for t in range(36) if t != 32][-6:]
    assert out["seasonal"]["actual"] == pytest.approx(sum(900.0 + 7 * t + PATTERN[t % 12] for t in months))


def test_later_rows_never_change_an_earlier_outlook(spark):
    """Made-up revenue with a gap; the second table lacks the last five months."""
    rng = np.random.default_rng(3)
    rows = [(e, t, float(1000 * e + 10 * t + rng.normal(0, 5))) for e in (1, 2) for t in range(33) if t != 20]
    def outlooks(kept):
        return {(r["entity_id"], r["quarter"], r["step"]): r for r in FC.outlooks_as_of(_gold(spark, kept)).collect()}
    full, early = outlooks(rows), outlooks([r for r in rows if r[1] < 28])
    shared = [k for k in early if k[1] <= "2025-Q1"]
    assert shared and all(full[k][c] == early[k][c] for k in shared for c in ("period", "yhat", "lo80", "hi80"))
    assert full[1, "2024-Q1", 6]["period"] == "2024-09" and full[1, "2024-Q1", 6]["actual"] is None
    assert full[1, "2024-Q2", 1]["error"] == full[1, "2024-Q2", 1]["yhat"] - full[1, "2024-Q2", 1]["actual"]
    series = FC.actual_series(_gold(spark, rows), with_drivers=True)
    last, _ = FC.ensemble(series, FC.materialized_predictions(series), 6, FC.MODEL_FAMILIES)
    for r in last.collect():
        assert r["yhat"] == pytest.approx(full[r["entity_id"], "2025-Q3", r["step"]]["yhat"], rel=1e-12)
