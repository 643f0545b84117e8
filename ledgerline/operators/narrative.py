"""Questions and reports as tables: intent routing, evidence, answers, reviews.

Evidence is computed once per (entity, quarter) that a question asks
about and joined to the questions, so a thousand questions about one
quarter share one set of aggregates. Answers list the evidence by its
field names, so a figure added to a section shows without further code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from ledgerline.functions.columns import last_non_null, ratio
from ledgerline.functions.text import money_dashboard, money_report, percent, title_case_intent
from ledgerline.operators import forecast as FC
from ledgerline.operators import kpis as K
from ledgerline.operators import variance as V
from ledgerline.sources.schemas import FUNCTIONS, GEOS, member_suffix

# Intent rules in priority order: the first rule whose keywords match wins.
FORECAST_WORDS = ("forecast", "outlook", "next quarter", "next two", "projection")
COST_WORDS = ("cost", "optimi", "efficien", "save", "cut")
REVENUE_WORD = "revenue"
CHANGE_WORDS = ("why", "change", "move", "driver", "down", "up")
BUDGET_WORDS = ("budget", "against plan", "vs plan", "versus plan")

REVENUE_INTENTS = ("revenue_change", "variance_explanation")
COMP_INTENTS = ("variance_explanation", "budget_performance", "cost_optimization")


def _any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def intent(question) -> Column:
    """Intent of a question by ordered keyword rules on its lower-cased text."""
    q = F.lower(F.col(question) if isinstance(question, str) else question)
    return (F.when(q.isNull(), F.lit("variance_explanation"))
            .when(_any(q, FORECAST_WORDS), F.lit("forecast_change"))
            .when(_any(q, COST_WORDS), F.lit("cost_optimization"))
            .when(q.contains(REVENUE_WORD) & _any(q, CHANGE_WORDS), F.lit("revenue_change"))
            .when(_any(q, BUDGET_WORDS), F.lit("budget_performance"))
            .otherwise(F.lit("variance_explanation")))


def classify_intent(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", intent("question").alias("intent"))


def format_money(gold: DataFrame) -> DataFrame:
    """Revenue of every track-month in report and dashboard money styles."""
    from ledgerline.sources.tables import distinct_gold
    g = distinct_gold(gold)
    return g.select("entity_id", "scenario", "date", "revenue",
                    money_report("revenue").alias("report"),
                    money_dashboard("revenue").alias("dashboard"))


# ---------------------------------------------------------------- evidence

EQ = ["entity_id", "quarter"]


SHARES = ("variance_pct", "weight", "wape", "operating_margin", "rnd_pct_revenue",
          "snm_pct_revenue", "capex_pct_revenue", "sbc_pct_revenue")
# The sections that each intent's questions need, in the order of the answer.
SECTIONS = {
    "revenue_bridge": REVENUE_INTENTS,
    "geo_bridge": REVENUE_INTENTS,
    "top_geos": REVENUE_INTENTS,
    "pl_variance": tuple(dict.fromkeys(REVENUE_INTENTS + COMP_INTENTS)),
    "event_notes": REVENUE_INTENTS,
    "comp_bridge": COMP_INTENTS,
    "efficiency": ("cost_optimization",),
    "forecast": ("forecast_change",),
    "model_weights": ("forecast_change",),
}


def _total(members: Column, field: str) -> Column:
    """Sum of a field over an array of structs; null where no member has a value."""
    known = F.filter(F.transform(members, lambda m: m[field]), lambda v: v.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, b: a + b))


def _extreme(pick, sign: int) -> Column:
    """The geo and variance that ``pick`` chooses; ties go to the geo declared first."""
    ranked = F.transform("geo_bridge", lambda g, i: F.struct(
        g["variance"].alias("variance"), (i * sign).alias("order"), g["geo"].alias("geo")))
    return pick(F.filter(ranked, lambda g: g["variance"].isNotNull()))


def quarter_evidence(gold: DataFrame, asked: DataFrame | None = None,
                     actual_label: str = V.ACTUAL_LABEL, plan_label: str = V.PLAN_LABEL
                     ) -> DataFrame:
    """One row per (entity, quarter) of the gold table with every section of figures.

    A single aggregate over the two compared tracks yields the revenue bridge
    (per geo, in total, and the best and worst geo), the pay bridge, the P&L
    against plan, event notes and efficiency ratios. ``asked`` limits the rows
    to its (entity_id, quarter) pairs. Quarters that only other tracks cover
    have a row without figures.
    """
    rows = gold if asked is None else gold.join(asked, EQ, "left_semi")
    actual = F.col("_is_actual")

    def booked(c: str) -> Column:
        return V.side_sum(F.col(c), True)

    def geo_sums(geo: str) -> Column:
        g = member_suffix(geo)
        return F.struct(F.lit(geo).alias("geo"), *V.revenue_sums(
            *(F.col(f"{c}_{g}") for c in ("mau", "arpu", "fx", "adsrev"))))

    def function_sums(function: str) -> Column:
        f = member_suffix(function)
        return F.struct(*V.pay_sums(F.col(f"hc_{f}"), F.col(f"comp_{f}")))

    revenue, notes = booked("revenue"), F.col("event_notes")
    sums = V.two_tracks(rows, actual_label, plan_label).groupBy(*EQ).agg(
        F.array(*map(geo_sums, GEOS)).alias("_geos"),
        F.array(*map(function_sums, FUNCTIONS)).alias("_functions"),
        F.array(*[F.struct(F.lit(c).alias("line"), V.side_sum(F.col(c), False).alias("plan"),
                           booked(c).alias("actual")) for c in V.PL_LINES]).alias("_lines"),
        F.array_sort(F.collect_set(F.when(actual & (notes != ""), notes))).alias("event_notes"),
        F.count_if(actual).alias("_booked"),
        F.struct(ratio(booked("operating_income"), revenue).alias("operating_margin"),
                 ratio(booked("rnd_expense"), revenue).alias("rnd_pct_revenue"),
                 ratio(booked("snm_expense"), revenue).alias("snm_pct_revenue"),
                 ratio(booked("capex"), revenue).alias("capex_pct_revenue"),
                 ratio(booked("sbc"), revenue).alias("sbc_pct_revenue"),
                 ratio(4 * revenue, last_non_null(F.when(actual, F.col("headcount_total")), "date"))
                 .alias("revenue_per_head")).alias("_ratios"))
    has_value = lambda m: m["_n"] > 0
    bridges = sums.select(
        *EQ, "event_notes", F.when(F.col("_booked") > 0, F.col("_ratios")).alias("efficiency"),
        F.transform("_lines", lambda r: F.struct(r["line"].alias("line"), *V.plan_gap(
            r["plan"], r["actual"]))).alias("pl_variance"),
        F.transform(F.filter("_geos", has_value), lambda g: F.struct(
            g["geo"].alias("geo"), *V.revenue_effects(lambda c: g[c]))).alias("geo_bridge"),
        F.transform(F.filter("_functions", has_value), lambda f: F.struct(
            *V.pay_effects(lambda c: f[c]))).alias("_pay"))
    best, worst = _extreme(F.array_max, -1), _extreme(F.array_min, 1)
    effects = [_total(F.col("_pay"), c) for c in ("headcount_effect", "rate_effect")]
    figures = bridges.select(
        *EQ, "event_notes", "efficiency", "pl_variance", "geo_bridge",
        F.when(F.size("geo_bridge") > 0, F.struct(*[
            _total(F.col("geo_bridge"), c).alias(c) for c in V.BRIDGE_COLUMNS]))
        .alias("revenue_bridge"),
        F.when(best.isNotNull(), F.struct(
            best["geo"].alias("best_geo"), best["variance"].alias("best_variance"),
            worst["geo"].alias("worst_geo"), worst["variance"].alias("worst_variance")))
        .alias("top_geos"),
        F.when(F.size("_pay") > 0, F.struct(
            _total(F.col("_pay"), "plan_pay").alias("plan_pay"),
            _total(F.col("_pay"), "actual_pay").alias("actual_pay"),
            (effects[0] + effects[1]).alias("variance"), effects[0].alias("headcount_effect"),
            effects[1].alias("rate_effect"))).alias("comp_bridge"))
    return rows.select(*EQ).dropDuplicates().join(figures, EQ, "left")


def entity_outlook(gold: DataFrame, asked: DataFrame | None = None, h: int = 6,
                   actual_label: str = V.ACTUAL_LABEL) -> DataFrame:
    """One row per entity: its blended revenue forecast by month and the models' weights.

    ``asked`` limits the fits to its ``entity_id`` values.
    """
    series = FC.actual_series(gold, actual_label, with_drivers=True)
    if asked is not None:
        series = series.join(asked, "entity_id", "left_semi")
    fc, w = FC.ensemble(series, FC.materialized_predictions(series, h), h, FC.MODEL_FAMILIES)
    months = fc.groupBy("entity_id").agg(F.sort_array(F.collect_list(F.struct(
        "period", F.col("yhat").alias("expected"), F.col("lo80").alias("low_80"),
        F.col("hi80").alias("high_80"), F.col("lo95").alias("low_95"),
        F.col("hi95").alias("high_95")))).alias("forecast"))
    weights = w.groupBy("entity_id").agg(F.sort_array(F.collect_list(F.struct(
        "model", "weight", "wape"))).alias("model_weights"))
    return months.join(weights, "entity_id")


def evidence_for(questions: DataFrame, quarters: DataFrame, outlooks: DataFrame) -> DataFrame:
    """Per question, the sections that its intent needs; the others are null.

    ``quarters`` and ``outlooks`` are tables of :func:`quarter_evidence` and
    :func:`entity_outlook`. Both are brought to one row per asked (entity,
    quarter) first, so the questions themselves are joined once.
    """
    q = questions.select("question_id", *EQ, intent("question").alias("intent"))
    facts = (q.select(*EQ).dropDuplicates()
             .join(quarters.withColumn("has_rows", F.lit(True)), EQ, "left")
             .join(outlooks, "entity_id", "left"))
    return q.join(facts, EQ, "left").select(
        "question_id", *EQ, "intent", F.coalesce("has_rows", F.lit(False)).alias("has_rows"),
        *[F.when(F.col("intent").isin(*intents), F.col(section)).alias(section)
          for section, intents in SECTIONS.items()])


def evidence(questions: DataFrame, gold: DataFrame, h: int = 6) -> DataFrame:
    """Evidence per question from the gold table, computed only for what is asked.

    Forecasts are fitted only for entities with a question about the forecast.
    """
    ahead = questions.where(intent("question") == "forecast_change").select("entity_id")
    return evidence_for(questions, quarter_evidence(gold, questions.select(*EQ).dropDuplicates()),
                        entity_outlook(gold, ahead.dropDuplicates(), h))


def evidence_pack(questions: DataFrame, gold: DataFrame, h: int = 6) -> DataFrame:
    """Evidence per question with every section also serialised as JSON."""
    return evidence(questions, gold, h).withColumn("evidence", F.to_json(F.struct(*SECTIONS)))


def _label(name: str) -> str:
    return name.replace("_", " ")


def _shown(kind: DataType, value: Column, name: str) -> Column:
    """Text of an evidence value: fields as 'label value' pairs, missing ones as n/a."""
    if isinstance(kind, StructType):
        return F.concat_ws(", ", *[
            F.concat(F.lit(f"{_label(f.name)} "), _shown(f.dataType, value[f.name], f.name))
            for f in kind.fields])
    if isinstance(kind, ArrayType):
        return F.array_join(F.transform(value, lambda v: _shown(kind.elementType, v, name)), "; ")
    if isinstance(kind, DoubleType):
        text = percent(value) if name in SHARES else money_dashboard(value)
        return F.when(value.isNull(), F.lit("n/a")).otherwise(text)
    return F.coalesce(value.cast("string"), F.lit("n/a"))


def answer_text(ev: DataFrame) -> Column:
    """A title and a paragraph for each section of evidence; null without data."""
    title = F.concat_ws(" · ", title_case_intent("intent"), F.col("entity_id").cast("string"), "quarter")
    paragraphs = []
    for section in SECTIONS:
        kind, value = ev.schema[section].dataType, F.col(section)
        filled = F.size(value) > 0 if isinstance(kind, ArrayType) else value.isNotNull()
        paragraphs.append(F.when(filled, F.concat(
            F.lit(f"**{_label(section).capitalize()}:** "), _shown(kind, value, section))))
    return F.when(F.col("has_rows"), F.concat_ws("\n\n", F.concat(F.lit("### "), title), *paragraphs))


def answers(ev: DataFrame) -> DataFrame:
    """Intent and answer of every question of an evidence table."""
    return ev.select("question_id", *EQ, "intent", answer_text(ev).alias("answer"))


def answer_questions(questions: DataFrame, gold: DataFrame, h: int = 6) -> DataFrame:
    """Intent and answer for every question; the answer is null without data."""
    return answers(evidence(questions, gold, h))


# ---------------------------------------------------------------- reports

PL_TABLE = ("line", "plan", "actual", "variance", "variance_pct")


def _review_inputs(gold: DataFrame, actual_label: str, plan_label: str) -> DataFrame:
    kq = K.compute_kpis(gold.filter(F.col("scenario") == actual_label)).drop("scenario")
    rbt = V.revenue_bridge_totals(V.revenue_bridge(gold, actual_label, plan_label))
    rbt = rbt.select(*EQ, *[F.col(c).alias(f"rb_{c}") for c in V.BRIDGE_COLUMNS])
    plv = V.pl_variance(gold, actual_label, plan_label, digits=None)
    order = F.array_position(F.array(*[F.lit(x) for x in V.PL_LINES]), F.col("line"))
    cells = [F.col(c) if c == "line" else percent(c, signed=True) if c in SHARES else money_report(c)
             for c in PL_TABLE]
    row = F.concat(F.lit("| "), F.concat_ws(" | ", *map(_na, cells)), F.lit(" |"))
    table = (plv.groupBy(*EQ).agg(F.sort_array(F.collect_list(F.struct(
        order.alias("o"), row.alias("r")))).alias("_rows"))
        .select(*EQ, F.array_join(F.transform("_rows", lambda s: s["r"]), "\n")
                .alias("pl_table")))
    return kq.join(rbt, EQ, "left").join(table, EQ, "left")


def _sentence(*parts) -> Column:
    """Text and values in a row; a missing value reads n/a."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else _na(p) for p in parts])


def _na(c: Column) -> Column:
    return F.coalesce(c, F.lit("n/a"))


def _table(title: str, header: str, align: str, rows: list[Column]) -> Column:
    """A markdown section with a two-or-more column table; null rows are skipped."""
    return F.concat_ws("\n", F.lit(f"### {title}"), F.lit(header), F.lit(align), *rows)


def _row(label: str, *cells: Column) -> Column:
    parts = [F.lit(f"| {label} | ")]
    for i, c in enumerate(cells):
        parts += [c, F.lit(" |" if i == len(cells) - 1 else " | ")]
    return F.concat(*parts)


def quarterly_review(gold: DataFrame, actual_label: str = V.ACTUAL_LABEL,
                     plan_label: str = V.PLAN_LABEL) -> DataFrame:
    """Markdown quarterly business review per entity and quarter of the actuals.

    Four tables: key figures with the Rule-of-40 verdict (taken on the
    unrounded score), the ads revenue bridge against plan, the eight-line
    P&L against plan, and efficiency ratios.
    """
    r = _review_inputs(gold, actual_label, plan_label)
    r40 = F.col("rule_of_40")
    verdict = F.when(r40 >= 40, F.lit("meets 40")).otherwise(F.lit("short of 40"))
    key = _table("Key figures", "| Measure | Value |", "|---|--:|", [
        _row("Revenue", _na(money_report("revenue"))),
        _row("Growth, year over year", _na(percent("revenue_yoy"))),
        _row("Operating margin", _na(percent("operating_margin"))),
        _row("Free-cash-flow margin", _na(percent("fcf_margin"))),
        F.when(r40.isNotNull(), _row("Rule of 40", F.concat(
            F.format_string("%.0f", F.bround(r40, 0)), F.lit(" ("), verdict, F.lit(")")))),
        _row("Devices operating income", F.concat(
            _na(money_report("frontier_operating_income")), F.lit(" ("),
            _na(F.format_string("%.0f", F.bround("frontier_drag_bps", 0))),
            F.lit(" bps drag)"))),
    ])
    has_bridge = F.col("rb_variance").isNotNull() | F.col("rb_plan_revenue").isNotNull()
    bridge = F.when(has_bridge, _table(
        "Ads revenue against plan", "| Component | Amount |", "|---|--:|", [
            _row("Plan", _na(money_report("rb_plan_revenue"))),
            _row("Actual", _na(money_report("rb_actual_revenue"))),
            _row("Volume effect", _na(money_report("rb_volume_effect"))),
            _row("Price effect", _na(money_report("rb_price_effect"))),
            _row("Currency effect", _na(money_report("rb_fx_effect"))),
            _row("Variance", _na(money_report("rb_variance"))),
        ]))
    pl = F.when(F.col("pl_table").isNotNull(), F.concat_ws(
        "\n", F.lit("### P&L against plan"), F.lit(f"| {' | '.join(map(_label, PL_TABLE))} |"),
        F.lit("|---" + "|--:" * (len(PL_TABLE) - 1) + "|"), F.col("pl_table")))
    eff = _table("Efficiency", "| Ratio | Value |", "|---|--:|", [
        _row("R&D / revenue", _na(percent("rnd_pct_revenue"))),
        _row("S&M / revenue", _na(percent("snm_pct_revenue"))),
        _row("Capital spending / revenue", _na(percent("capex_pct_revenue"))),
        _row("Stock compensation / revenue", _na(percent("sbc_pct_revenue"))),
        _row("Revenue per head, annualised", money_dashboard("revenue_per_head")),
        _row("Net revenue retention", _na(percent("nrr", 0))),
    ])
    title = _sentence("## Entity ", F.col("entity_id").cast("string"), " — ", F.col("quarter"),
                      " business review")
    md = F.concat_ws("\n\n", title, key, bridge, pl, eff)
    return r.select("entity_id", "quarter", "capex_pct_revenue", "frontier_operating_income",
                    "frontier_drag_bps", md.alias("markdown"))


def board_report(gold: DataFrame, h: int = 6, actual_label: str = V.ACTUAL_LABEL,
                 plan_label: str = V.PLAN_LABEL) -> DataFrame:
    """Quarterly review plus a six-month outlook, model weights and a capital note.

    The outlook forecasts from each entity's last actual month, whatever
    the quarter reviewed; it is fitted once per entity. The capital note
    states the quarter's capital intensity and the devices segment's result.
    """
    qbr = quarterly_review(gold, actual_label, plan_label)
    months = F.transform("forecast", lambda m: F.concat(
        F.lit("| "), m["period"], F.lit(" | "), money_report(m["expected"]), F.lit(" | "),
        money_report(m["low_80"]), F.lit(" – "), money_report(m["high_80"]), F.lit(" |")))
    weights = F.transform("model_weights", lambda m: F.concat(
        m["model"], F.lit(" "), percent(m["weight"], 0)))
    j = qbr.join(entity_outlook(gold, h=h, actual_label=actual_label), "entity_id", "left")
    fwd = F.when(F.size("forecast") > 0, F.concat(
        F.lit("### Revenue outlook\n| Month | Forecast | 80% band |\n|---|--:|--:|\n"),
        F.array_join(months, "\n"), F.lit("\n\nBlend weights by inverse holdout error: "),
        F.array_join(weights, ", "), F.lit(".")))
    capital = _sentence(
        "### Capital allocation\nCapital spending took ", _na(percent("capex_pct_revenue")),
        " of revenue this quarter; the devices segment's operating result was ",
        _na(money_report("frontier_operating_income")), " (",
        _na(F.format_string("%.0f", F.bround("frontier_drag_bps", 0))),
        " bps of revenue as drag).")
    md = F.concat_ws("\n\n", F.col("markdown"), fwd, capital)
    return j.select("entity_id", "quarter", md.alias("markdown"))


def earnings_summary(gold: DataFrame, actual_label: str = V.ACTUAL_LABEL) -> DataFrame:
    """One-paragraph earnings summary per entity and quarter of the actuals."""
    k = K.compute_kpis(gold.filter(F.col("scenario") == actual_label))
    yoy = F.col("revenue_yoy")
    growth = F.when(yoy.isNull(), F.lit(" (no year-earlier quarter to compare)")).otherwise(
        F.concat(F.lit(", "), percent(F.abs(yoy), 0),
                 F.when(yoy >= 0, F.lit(" above")).otherwise(F.lit(" below")),
                 F.lit(" the same quarter a year earlier")))
    foi = F.col("frontier_operating_income")
    seg = F.when(foi < 0, F.lit("lost ")).otherwise(F.lit("earned "))
    text = F.concat(
        F.lit("In "), F.col("quarter"), F.lit(", entity "), F.col("entity_id").cast("string"),
        F.lit(" booked revenue of "), money_report("revenue"), growth,
        F.lit(". It kept "), _na(percent("operating_margin", 0)),
        F.lit(" of revenue as operating income and "), _na(percent("fcf_margin", 0)),
        F.lit(" as free cash flow. The devices segment "), seg, money_report(F.abs(foi)),
        F.lit(", and capital spending absorbed "), _na(percent("capex_pct_revenue", 0)),
        F.lit(" of revenue."))
    return k.select("entity_id", "quarter", F.when(F.col("revenue").isNotNull(), text)
                    .alias("summary"))


CLASSIFY_INTENT_SQL = """
SELECT question_id,
  CASE WHEN question IS NULL THEN 'variance_explanation'
       WHEN lower(question) LIKE '%forecast%' OR lower(question) LIKE '%outlook%'
         OR lower(question) LIKE '%next quarter%' OR lower(question) LIKE '%next two%'
         OR lower(question) LIKE '%projection%' THEN 'forecast_change'
       WHEN lower(question) LIKE '%cost%' OR lower(question) LIKE '%optimi%'
         OR lower(question) LIKE '%efficien%' OR lower(question) LIKE '%save%'
         OR lower(question) LIKE '%cut%' THEN 'cost_optimization'
       WHEN lower(question) LIKE '%revenue%' AND (lower(question) LIKE '%why%'
         OR lower(question) LIKE '%change%' OR lower(question) LIKE '%move%'
         OR lower(question) LIKE '%driver%' OR lower(question) LIKE '%down%'
         OR lower(question) LIKE '%up%') THEN 'revenue_change'
       WHEN lower(question) LIKE '%budget%' OR lower(question) LIKE '%against plan%'
         OR lower(question) LIKE '%vs plan%' OR lower(question) LIKE '%versus plan%'
         THEN 'budget_performance'
       ELSE 'variance_explanation' END AS intent
FROM questions
"""

FORMAT_MONEY_SQL = """
SELECT entity_id, scenario, date, revenue,
  CASE WHEN revenue IS NULL THEN NULL
       WHEN abs(revenue) >= 1e9 THEN '$' || printf('%.2f', round_even(revenue / 1e9, 2)) || 'B'
       ELSE '$' || format('{:,.0f}', round_even(revenue / 1e6, 0)) || 'M' END AS report,
  CASE WHEN revenue IS NULL THEN '—'
       WHEN abs(revenue) >= 1e9 THEN '$' || printf('%.2f', round_even(revenue / 1e9, 2)) || 'B'
       WHEN abs(revenue) >= 1e6 THEN '$' || printf('%.0f', round_even(revenue / 1e6, 0)) || 'M'
       ELSE '$' || format('{:,.0f}', round_even(revenue, 0)) END AS dashboard
FROM (SELECT DISTINCT * FROM monthly_tracks) g
"""
