"""Statements carried forward from actuals: identities, growth paths and left-out entities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.reforecast import driver_paths, reforecast
from ledgerline.sources.tables import distinct_gold, read_table


def test_steady_growth_continues_and_zero_stays(spark, sf0001):
    """Made-up actuals: users grow 2 % a month, devices are zero, one driver has two months only."""
    gold = distinct_gold(read_table(spark, sf0001, "monthly_tracks").where("scenario = 'Reported actuals'"))
    t = F.months_between("date", F.lit("2023-01-01").cast("date"))
    gold = gold.withColumns({"mau_eu": 5 * F.pow(F.lit(1.02), t), "device_units": F.lit(0.0),
                             "arpu_eu": F.when(t <= 1, 3 * F.pow(F.lit(0.9), t))})
    last = {r[0]: r[1] for r in gold.groupBy("entity_id").agg(F.max(t)).collect()}
    rows = driver_paths(gold, 6).collect()
    assert rows
    for r in rows:
        ahead = last[r["entity_id"]] + r["step"]
        assert r["mau_eu"] == pytest.approx(5 * 1.02 ** ahead, rel=1e-3) and r["device_units"] == 0
        if r["arpu_eu"] is not None:
            assert r["arpu_eu"] == pytest.approx(3 * 0.9 ** ahead, rel=1e-9)


def test_left_out_entities_name_what_is_missing(spark, sf0001):
    gold, entities, functions = (read_table(spark, sf0001, n) for n in ("monthly_tracks", "entities", "function_drivers"))
    a, b, c = [r[0] for r in gold.where("scenario = 'Reported actuals'").select("entity_id").distinct()
               .orderBy("entity_id").limit(3).collect()]
    entities = entities.where(F.col("entity_id") != a).withColumn(
        "tax_rate", F.when(F.col("entity_id") != b, F.col("tax_rate")))
    gold = gold.where(F.col("entity_id") != c)
    done, left_out = reforecast(gold, entities, functions)
    reasons = {r["entity_id"]: r["reason"] for r in left_out.collect()}
    assert reasons[a] == "no entity row" and "tax_rate" in reasons[b] and reasons[c] == "no actuals"
    assert not {a, b, c} & {r[0] for r in done.select("entity_id").distinct().collect()}
