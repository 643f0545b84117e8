"""Roll-ups, KPIs, views and scenario comparison against SQL over the same tables."""

from __future__ import annotations

import pytest

from ledgerline.operators import  views
from ledgerline.plans import analytics
from tests.oracle import duck


def test_audience_view_is_case_insensitive_and_rejects_unknown(spark, sf0001):
    cols = analytics.audience_view(spark, sf0001, "cEo").columns
    assert cols == analytics.audience_view(spark, sf0001, " CEO").columns
    assert cols[:3] == ["entity_id", "scenario", "quarter"] and {"revenue_yoy", "nrr"} < set(cols)
    with pytest.raises(ValueError):
        analytics.audience_view(spark, sf0001, "intern")


def test_peer_margin_quantiles_rank_bounds(spark, sf001):
    out = analytics.peer_margin_quantiles(spark, sf001).toPandas()
    margins = duck(sf001, """
        SELECT quarter, sum(operating_income) / nullif(sum(revenue), 0) AS m
        FROM (SELECT DISTINCT * FROM monthly_tracks) g WHERE scenario = 'Reported actuals'
        GROUP BY entity_id, quarter HAVING m IS NOT NULL""")
    assert set(out["quarter"]) == set(margins["quarter"])
    for _, r in out.iterrows():
        ms = sorted(margins[margins["quarter"] == r["quarter"]]["m"])
        n = len(ms)
        assert r["entities"] == n
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            match = [m for m in ms if abs(m - v) <= 1e-9 * max(1.0, abs(v))]
            assert match, f"{v} is not one of the margins"
            v = match[0]
            lo = sum(1 for m in ms if m < v) + 1
            hi = sum(1 for m in ms if m <= v)
            assert lo - 1 <= q * n + 0.01 * n + 1 and hi + 1 >= q * n - 0.01 * n
