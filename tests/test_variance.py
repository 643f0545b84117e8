"""Variance bridges against SQL, and the hand-worked bridge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import variance as V
from ledgerline.plans import variance as jobs
from ledgerline.sources.schemas import gold_schema
from tests.oracle import assert_same, duck

CASES = [
    (jobs.revenue_bridge, V.REVENUE_BRIDGE_SQL),
    (jobs.revenue_bridge_totals, V.REVENUE_BRIDGE_TOTALS_SQL),
    (jobs.comp_bridge, V.COMP_BRIDGE_SQL),
    (jobs.comp_bridge_totals, V.COMP_BRIDGE_TOTALS_SQL),
    (jobs.pl_variance, V.PL_VARIANCE_SQL),
    (jobs.top_contributors, V.TOP_CONTRIBUTORS_SQL),
    (jobs.period_event_notes, V.PERIOD_EVENT_NOTES_SQL),
    (jobs.bridge_reconciliation, V.BRIDGE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), rel=1e-7, abs_=1e-4)


def _gold_rows(spark, rows):
    """Gold rows built for the test from dicts; unset columns are null."""
    schema = gold_schema()
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_revenue_bridge_hand_case(spark):
    d = dt.date(2025, 7, 1)
    rows = [dict(entity_id=1, date=d, quarter="2025-Q3", scenario="Base Plan", mode="plan",
                 mau_na=100.0, arpu_na=2.0, fx_na=1.0, adsrev_na=200.0),
            dict(entity_id=1, date=d, quarter="2025-Q3", scenario="Reported actuals",
                 mode="actual", mau_na=110.0, arpu_na=2.5, fx_na=0.8, adsrev_na=220.0)]
    out = V.revenue_bridge(_gold_rows(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["geo"] == "NA" and r["variance"] == pytest.approx(20.0)
    assert r["volume_effect"] == pytest.approx(20.0)
    assert r["price_effect"] == pytest.approx(55.0)
    assert r["fx_effect"] == pytest.approx(-55.0)


def test_comp_bridge_hand_case(spark):
    d = dt.date(2025, 7, 1)
    rows = [dict(entity_id=1, date=d, quarter="2025-Q3", scenario="Base Plan", mode="plan",
                 hc_research=10.0, comp_research=1000.0),
            dict(entity_id=1, date=d, quarter="2025-Q3", scenario="Reported actuals",
                 mode="actual", hc_research=12.0, comp_research=1320.0)]
    r = V.comp_bridge(_gold_rows(spark, rows)).collect()[0]
    assert r["variance"] == pytest.approx(320.0)
    assert r["headcount_effect"] == pytest.approx(200.0)
    assert r["rate_effect"] == pytest.approx(120.0)


def test_pl_variance_rounds_percentage(spark):
    d = dt.date(2025, 7, 1)
    rows = [dict(entity_id=1, date=d, quarter="2025-Q3", scenario="Base Plan", revenue=1000.0),
            dict(entity_id=1, date=d, quarter="2025-Q3", scenario="Reported actuals",
                 revenue=1014.0)]
    out = {r["line"]: r for r in V.pl_variance(_gold_rows(spark, rows)).collect()}
    assert out["revenue"]["variance"] == 14.0 and out["revenue"]["variance_pct"] == 0.01
    raw = {r["line"]: r for r in V.pl_variance(_gold_rows(spark, rows), digits=None).collect()}
    assert raw["revenue"]["variance_pct"] == pytest.approx(0.014)
    assert out["cogs"]["plan"] is None and out["cogs"]["variance_pct"] is None


def test_reconciliation_flags_residual(spark):
    d = dt.date(2025, 7, 1)
    base = dict(entity_id=1, date=d, quarter="2025-Q3", mau_na=100.0, arpu_na=2.0, fx_na=1.0,
                hc_research=10.0, comp_research=1000.0)
    rows = [dict(base, scenario="Base Plan", adsrev_na=200.0, ads_revenue=200.0),
            dict(base, scenario="Reported actuals", adsrev_na=210.0, ads_revenue=210.0)]
    r = V.bridge_reconciliation(_gold_rows(spark, rows)).collect()[0]
    assert r["effects_residual"] == pytest.approx(10.0)
    assert r["passed"] is False
