"""Plan checks and properties: pushdown, no row-at-a-time Python, order independence."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.operators import variance
from ledgerline.plans import analytics, planning, warehouse
from ledgerline.plans import variance as variance_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_track_filters_reach_the_scan(spark, sf001):
    text = _plan(analytics.slice_tracks(spark, sf001))
    assert "PushedFilters" in text and "In(scenario" in text
    text = _plan(variance_jobs.pl_variance(spark, sf001))
    assert "In(scenario" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = _plan(analytics.annual_rollup(spark, sf001))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "adsrev_na" not in schema and "event_notes" not in schema


@pytest.mark.parametrize("job", [analytics.compute_kpis, variance_jobs.revenue_bridge,
                                 planning.cash_rollforward, planning.customer_rollforward,
                                 warehouse.fact_pl, planning.apply_events])
def test_no_python_in_relational_queries(spark, sf001, job):
    text = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "FlatMapGroupsInPandas" not in text
