"""Intent routing, money formatting, evidence and report text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import narrative as N
from ledgerline.operators import variance as V
from ledgerline.plans import narrative as jobs
from ledgerline.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classify_intent_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.classify_intent(spark, tables), duck(tables, N.CLASSIFY_INTENT_SQL))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_format_money_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.format_money(spark, tables), duck(tables, N.FORMAT_MONEY_SQL))


def test_intent_rules_and_laws(spark):
    """Questions made up for the test."""
    cases = [("Cost outlook?", "forecast_change"), ("Executive summary", "cost_optimization"),
             ("Why is revenue below budget?", "revenue_change"),
             ("Revenue vs plan", "budget_performance"), ("Explain the gap", "variance_explanation"),
             (None, "variance_explanation"), ("  REVENUE VS PLAN\t", "budget_performance"),
             ("next  quarter", "variance_explanation")]
    df = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(cases)],
                               "question_id long, question string")
    got = {r["question_id"]: r["intent"] for r in N.classify_intent(df).collect()}
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]


def test_money_styles(spark):
    df = spark.createDataFrame([(1.55e9,), (-1.549e9,), (874.4e6,), (12345.5,), (None,),
                                (2.5e6,)], "revenue double")
    out = df.select(N.money_report("revenue").alias("r"),
                    N.money_dashboard("revenue").alias("d")).collect()
    assert [r["r"] for r in out] == ["$1.55B", "$-1.55B", "$874M", "$0M", None, "$2M"]
    assert [r["d"] for r in out] == ["$1.55B", "$-1.55B", "$874M", "$12,346", "—", "$2M"]


def test_answers_quote_evidence_figures(spark, sf001):
    ans = jobs.answer_questions(spark, sf001).toPandas()
    qs = duck(sf001, "SELECT question_id, entity_id, quarter FROM questions")
    assert set(ans["question_id"]) == set(qs["question_id"])
    ev = jobs.evidence_pack(spark, sf001).toPandas().set_index("question_id")
    for r in ans.itertuples():
        e = ev.loc[r.question_id]
        if not e["has_rows"]:
            assert r.answer is None
            continue
        assert r.answer.startswith("### ") and r.answer.splitlines()[0].endswith(r.quarter)
        rb, eff = e["revenue_bridge"], e["efficiency"]
        if rb is not None and rb["actual_revenue"] is not None:
            assert f"actual revenue {_money(rb['actual_revenue'])}" in r.answer
        if eff is not None and eff["revenue_per_head"] is not None:
            assert f"revenue per head {_money(eff['revenue_per_head'])}" in r.answer
        if e["forecast"] is not None:
            assert all(f"period {f['period']}, expected {_money(f['expected'])}" in r.answer
                       for f in e["forecast"])


def _money(x: float) -> str:
    """Money as printed: billions to two places, whole millions, or whole units."""
    if abs(x) >= 1e9:
        return f"${x / 1e9:.2f}B"
    return f"${x / 1e6:.0f}M" if abs(x) >= 1e6 else f"${x:,.0f}"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_evidence_matches_the_bridges_stated_in_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    ev = N.quarter_evidence(read_table(spark, tables, "monthly_tracks"))
    keys = ["entity_id", "quarter"]
    assert_same(ev.select(*keys, F.inline("geo_bridge")), duck(tables, V.REVENUE_BRIDGE_SQL))
    assert_same(ev.select(*keys, F.inline("pl_variance")).select(
        *keys, "line", *[F.bround(c, 2).alias(c) for c in ("plan", "actual", "variance", "variance_pct")]),
        duck(tables, V.PL_VARIANCE_SQL))
    for section, sql in (("revenue_bridge", V.REVENUE_BRIDGE_TOTALS_SQL),
                         ("comp_bridge", V.COMP_BRIDGE_TOTALS_SQL),
                         ("top_geos", V.TOP_CONTRIBUTORS_SQL)):
        # Effects near zero are the rounding left by sums of billions.
        assert_same(ev.where(F.col(section).isNotNull()).select(*keys, f"{section}.*"),
                    duck(tables, sql), rel=1e-7, abs_=1e-4)


def test_a_missing_figure_leaves_the_rest_of_the_answer(spark, sf0001):
    ev = N.evidence(read_table(spark, sf0001, "questions"), read_table(spark, sf0001, "monthly_tracks"))
    ev = ev.where("comp_bridge is not null and has_rows").withColumn(
        "comp_bridge", F.col("comp_bridge").withField("actual_pay", F.lit(None).cast("double")))
    texts = [r["answer"] for r in N.answers(ev).collect()]
    assert texts and all("actual pay n/a, variance $" in t for t in texts)


def test_reports_render(spark, sf0001):
    qbr = jobs.quarterly_review(spark, sf0001).toPandas()
    assert len(qbr) > 0 and qbr["markdown"].str.contains("### Efficiency").all()
    es = jobs.earnings_summary(spark, sf0001).toPandas()
    assert len(es) == len(qbr)
    br = jobs.board_report(spark, sf0001).toPandas()
    assert br["markdown"].str.contains("### Capital allocation").all()
    assert br["markdown"].str.contains("### Revenue outlook").any()
