"""Order-line bridges, customer cohorts and event impacts against SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import sales as S
from ledgerline.operators.event_impact import EVENT_IMPACT_SQL, event_impact
from ledgerline.plans import sales, variance
from ledgerline.sources.schemas import gold_schema
from tests.oracle import assert_same, duck

CASES = [(sales.price_volume_mix, S.PRICE_VOLUME_MIX_SQL), (sales.customer_cohorts, S.CUSTOMER_COHORTS_SQL),
         (variance.event_impact, EVENT_IMPACT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    found = job(spark, tables)
    assert found.count() > 0
    assert_same(found, duck(tables, sql), rel=1e-7, abs_=1e-3)


def _orders(spark, rows):
    return spark.createDataFrame([(i, c, d and dt.datetime(*d), p) for i, (c, d, p) in enumerate(rows)],
                                 "o_orderkey long, o_custkey long, o_orderdate timestamp, o_totalprice double")


def test_price_volume_mix_by_hand(spark):
    orders = _orders(spark, [(1, (1997, 5, 1), 0.0), (1, (1998, 5, 1), 0.0), (9, (1998, 5, 1), 0.0)])
    lines = spark.createDataFrame(
        [(0, 1, 1, 10.0, 10.0, 0.0), (0, 2, 2, 10.0, 30.0, 0.0), (1, 1, 1, 10.0, 20.0, 0.0), (1, 2, 2, 30.0, 90.0, 0.0),
         (1, 2, 2, 30.0, 90.0, 0.0), (0, 3, 3, 1.0, 5.0, 0.0), (1, 4, 3, 1.0, 8.0, 0.5), (1, None, 4, 1.0, 8.0, 0.5),
         (2, 1, 1, 1.0, 1.0, 0.0)],
        "l_orderkey long, l_partkey long, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double")
    customers = spark.createDataFrame([(1, 7)], "c_custkey long, c_nationkey int")
    nations = spark.createDataFrame([(7, 3)], "n_nationkey int, n_regionkey int")
    regions = spark.createDataFrame([(3, "R")], "r_regionkey int, r_name string")
    [row] = S.price_volume_mix(lines, orders, customers, nations, regions).collect()
    assert tuple(row) == pytest.approx(("R", 1998, 45.0, 114.0, 69.0, 40.0, 20.0, 10.0, 4.0, -5.0))
    assert S.price_volume_mix(lines.limit(0), orders, customers, nations, regions).collect() == []


def test_customer_cohorts_by_hand(spark):
    orders = _orders(spark, [(1, (1998, 7, 1), 10.0), (2, (1998, 9, 30), 30.0), (2, (1998, 12, 1), 20.0),
                             (2, (1998, 12, 2), None), (None, (1999, 9, 1), 5.0), (3, None, 5.0)])
    got = [tuple(r) for r in S.customer_cohorts(orders).orderBy("age").collect()]
    assert got == [("1998-Q3", 0, 2, 2, 1.0, 40.0, 20.0), ("1998-Q3", 1, 2, 1, 0.5, 20.0, 30.0)]
    assert S.customer_cohorts(orders.limit(0)).collect() == []


def test_event_impact_by_hand(spark):
    def month(number, scenario, **figures):
        row = dict(entity_id=1, date=dt.date(2025, number, 1), quarter="2025-Q3", mode="x", scenario=scenario, **figures)
        return tuple(row.get(f.name) for f in gold_schema().fields)
    gold = spark.createDataFrame(
        [month(7, "Reported actuals", adsrev_na=100.0), month(8, "Reported actuals", adsrev_na=90.0, adsrev_eu=10.0),
         month(9, "Reported actuals", adsrev_na=45.0), month(7, "Base Plan", adsrev_na=200.0)], gold_schema())
    events = spark.createDataFrame(
        [(i, 1, track, dt.date(2025, 8, 1), kind, member, size, lasting) for i, track, kind, member, size, lasting in [
            (1, "Reported actuals", "demand_miss", " na ", -0.1, False), (2, "Reported actuals", "fx_shock", "NA", -0.1, True),
            (3, "Reported actuals", "demand_miss", None, -1.0, False), (4, "Base Plan", "demand_miss", "NA", -0.1, True),
            (5, "Reported actuals", "hiring_overrun", "NA", 0.1, True), (6, "Reported actuals", "demand_miss", "ROW", 0.1, True)]],
        "event_id long, entity_id long, track string, period date, kind string, member string, magnitude double, "
        "persistent boolean")
    got = {r.event_id: (r.impact, r.variance) for r in event_impact(events.union(events), gold).collect()}
    assert got == {1: (pytest.approx(-10), 35.0), 2: (pytest.approx(-15), 35.0), 3: (None, 45.0)}
