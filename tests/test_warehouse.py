"""Dimensions, facts, the star schema and gold exports."""

from __future__ import annotations

import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import warehouse as W
from ledgerline.plans import warehouse as jobs
from ledgerline.sources.schemas import gold_columns
from tests.oracle import assert_same, duck

CASES = [
    (jobs.month_spine, W.MONTH_SPINE_SQL),
    (jobs.dim_date, W.DIM_DATE_SQL),
    (jobs.build_dimensions, W.BUILD_DIMENSIONS_SQL),
    (jobs.attach_keys, W.ATTACH_KEYS_SQL),
    (jobs.fact_pl, W.FACT_PL_SQL),
    (jobs.fact_revenue, W.FACT_REVENUE_SQL),
    (jobs.fact_headcount, W.FACT_HEADCOUNT_SQL),
    (jobs.fact_statements, W.FACT_STATEMENTS_SQL),
    (jobs.widen_members, W.WIDEN_MEMBERS_SQL),
    (jobs.validate_drivers, W.VALIDATE_DRIVERS_SQL),
    (jobs.load_star_schema, jobs.LOAD_STAR_SCHEMA_SQL),
    (jobs.write_gold, jobs.WRITE_GOLD_SQL),
    (jobs.export_csv, jobs.EXPORT_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), rel=1e-9, abs_=1e-4)


def test_sequential_keys_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000)
    out = W.sequential_keys(df.repartition(7), [F.col("v")], partitions=5).toPandas()
    out = out.sort_values("key")
    assert list(out["key"]) == list(range(1, 1001))
    assert list(out["v"]) == sorted(out["v"])


def test_scenario_keys_stay_dense_for_many_definitions(spark):
    """Enough made-up definitions that range bounds are sampled, not read in full."""
    knobs = spark.range(0, 200_000, 1, 16).select(
        F.format_string("S%07d", (F.col("id") * 7919) % 200_000).alias("scenario_code"),
        F.concat(F.lit("Sweep "), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("label"),
        F.lit("scenario").alias("scenario_type"))
    codes = spark.createDataFrame([("scenario_type", 1, "scenario", "s", None)],
                                  "list_name string, ordinal int, code string, name string, parent string")
    wrong = W.scenario_dimension(knobs, codes).where(
        F.format_string("S%07d", F.col("key") - 1) != F.col("code"))
    assert wrong.count() == 0


@pytest.mark.parametrize("list_name,code,fact", [
    ("account", "tax", lambda g, k, c, f: W.fact_pl(g, k, c)),
    ("geo", "EU", lambda g, k, c, f: W.fact_revenue(g, k, c)),
    ("function", "Research", lambda g, k, c, f: W.fact_headcount(g, k, c, f))])
def test_facts_fail_on_codes_without_dimension_row(spark, sf0001, list_name, code, fact):
    gold, knobs, codes, functions = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in (
        "monthly_tracks", "scenario_knobs", "code_lists", "function_drivers"))
    codes = codes.where(~((F.col("list_name") == list_name) & (F.col("code") == code)))
    with pytest.raises(Exception, match=f"unknown {list_name}"):
        fact(gold, W.scenario_keys_by_label(knobs, codes), codes, functions).count()


def test_attach_keys_fails_on_unknown_label(spark, sf0001):
    gold = spark.read.parquet(f"{sf0001}/monthly_tracks.parquet")
    bad = gold.limit(3).withColumn("scenario", F.lit("No such track"))
    knobs = spark.read.parquet(f"{sf0001}/scenario_knobs.parquet")
    codes = spark.read.parquet(f"{sf0001}/code_lists.parquet")
    with pytest.raises(Exception, match="unknown track label"):
        W.attach_keys(bad, knobs, codes).count()


def test_write_gold_rerun_replaces_contents(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gold-")
    first = jobs.write_gold(spark, sf0001, out).count()
    again = jobs.write_gold(spark, sf0001, out).count()
    assert first == again
    parts = spark.read.parquet(out).select("scenario").distinct().count()
    assert parts == spark.read.parquet(f"{sf0001}/monthly_tracks.parquet").select(
        "scenario").distinct().count()


def test_export_json_round_trips(spark, odd):
    out = jobs.export_json(spark, odd).toPandas()
    src = duck(odd, "SELECT DISTINCT * FROM monthly_tracks")
    assert len(out) == len(src)
    cols = list(gold_columns())
    by_key = {(r.entity_id, r.scenario, str(r.date)[:10]): r for r in src.itertuples(index=False)}
    for rec in out.itertuples(index=False):
        obj = json.loads(rec.json)
        assert list(obj) == cols
        row = by_key[(rec.entity_id, rec.scenario, str(rec.date)[:10])]
        for c in cols:
            v = getattr(row, c)
            if c == "date":
                assert obj[c] == str(v)[:10]
            elif isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
                assert obj[c] is None
            elif v is None or (not isinstance(v, str) and v != v):
                assert obj[c] is None
            else:
                assert obj[c] == v


def test_csv_keeps_spaces_quotes_and_empty_strings(spark):
    """Text values made up for the test: padding, quotes, commas, a line break."""
    out = tempfile.mkdtemp(prefix="csv-")
    rows = [(" padded ", ""), ('say "hi", ok', None), ("two\nlines", "x")]
    df = spark.createDataFrame(rows, "scenario string, event_notes string")
    for c in gold_columns():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double") if c not in (
                "date", "quarter", "mode", "entity_id", "year", "month") else F.lit(None))
    from ledgerline.sources import sinks
    from ledgerline.sources.schemas import gold_schema
    df = spark.createDataFrame(df.select(*gold_columns()).rdd, gold_schema())
    sinks.export_csv(df, out)
    back = sorted((r["scenario"], r["event_notes"])
                  for r in sinks.read_csv_export(spark, out).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_quarantine_says_what_a_build_does_with_each_row(spark):
    """Codes made up for the test."""
    codes = spark.createDataFrame([("geo", "EU"), ("function", "Research")], "list_name string, code string")
    rejects = spark.createDataFrame(
        [("geo_drivers", 1, "\teu ", "unknown_code"), ("geo_drivers", 1, "XX", "unknown_code"),
         ("geo_drivers", 2, None, "unknown_code"), ("geo_drivers", 9, "EU", "unknown_entity"),
         ("function_drivers", 1, "Research", "list_length")],
        "table_name string, entity_id long, code string, reason string")
    got = {(r["code"], r["reason"]): (r["corrected_code"], r["action"])
           for r in W.quarantine(rejects, codes).collect()}
    assert got == {("\teu ", "unknown_code"): ("EU", "corrected"), ("XX", "unknown_code"): (None, "failed"),
                   (None, "unknown_code"): (None, "failed"), ("EU", "unknown_entity"): (None, "left out"),
                   ("Research", "list_length"): (None, "left out")}
