"""Cost levers, knob effects, revenue at risk and cash runway: SQL, hand-worked cases and brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from ledgerline.operators import levers, risk
from ledgerline.plans import analytics
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [(analytics.cost_levers, levers.COST_LEVERS_SQL),
                                     (analytics.funding_runway, risk.FUNDING_RUNWAY_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), rel=1e-9, abs_=1e-4)


def test_exact_median_of_many_values(spark):
    rng = np.random.default_rng(1)
    groups = {"odd": rng.normal(size=30_001), "even": rng.normal(size=30_000), "ties": rng.integers(0, 3, 5000) * 1.0,
              "two": np.array([1.0, 4.0]), "one": np.array([7.0])}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in groups.items() for v in vs], "k string, v double")
    got = dict(map(tuple, levers.exact_median(rows.repartition(9), ["k"], "v").collect()))
    assert got == {k: pytest.approx(float(np.median(v)), abs=1e-15) for k, v in groups.items()}


def test_revenue_quantiles_against_simulated_paths(spark):
    """Made-up drivers: two geos over three years and a short horizon; paths drawn month by month."""
    season = [1.0, 0.9, 1.1, 1.0, 1.2, 0.8, 1.0, 1.0, 0.9, 1.1, 1.3, 1.4]
    geos = [(1, "A", 5.0, 2.0, 0.1, 0.05, 1.0, season), (1, "B", 9.0, 1.0, -0.2, 0.3, 0.1, season),
            (2, "A", 3.0, 2.0, 0.0, 0.0, 1.0, season), (3, "A", None, 2.0, 0.0, 0.0, 1.0, season)]
    entities = spark.createDataFrame([(1, dt.date(2023, 4, 1), 36), (2, dt.date(2023, 1, 1), 5), (3, dt.date(2023, 1, 1), 5),
                                      (4, dt.date(2023, 1, 1), 5)], "entity_id long, start_month date, horizon_months int")
    drivers = spark.createDataFrame(geos + geos[:1], "entity_id long, geo_code string, start_mau_m double, start_arpu double,"
                                    "mau_growth_annual double, arpu_growth_annual double, fx_base double, season array<double>")
    got = {r["entity_id"]: r for r in risk.revenue_at_risk(entities, drivers).collect()}
    rng = np.random.default_rng(5)
    for entity, start, horizon in ((1, 3, 36), (2, 0, 5)):
        total, plan = np.zeros(40_000), 0.0
        for _, _, users, price, gu, gp, fx, _ in (g for g in geos if g[0] == entity):
            u, p = np.full(len(total), users), np.full(len(total), price)
            for t in range(horizon):
                u = u * (1 + gu) ** (1 / 12) * (1 + rng.normal(0, 0.0072, len(u)))
                p = p * (1 + gp) ** (1 / 12) * (1 + rng.normal(0, 0.0126, len(u)))
                if t >= horizon - 12:
                    total += u * 1e6 * p * season[(start + t) % 12] * fx * (1 + rng.normal(0, 0.02, len(u))) / 12
                    plan += (users * (1 + gu) ** ((t + 1) / 12) * 1e6 * price * (1 + gp) ** ((t + 1) / 12)
                             * season[(start + t) % 12] * fx / 12)
        assert got[entity]["plan"] == pytest.approx(plan, rel=1e-9)
        for name, share in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert abs((total < got[entity][name]).mean() - share) < 0.012
    assert tuple(got[3])[1:] == (None,) * 4 and 4 not in got
