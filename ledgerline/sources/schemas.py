"""Declared schemas of the planning tables.

Every table is read with its declared schema, never with types inferred
from the data. The gold table's geo and function column families are
built from the member lists below, so the layout widens by rule.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Geo members of the gold column families, in declared order.
GEOS = ("NA", "EU", "APAC", "LATAM", "ROW")
# Workforce functions of the gold column families, in declared order.
FUNCTIONS = ("Engineering", "Research", "Sales_Marketing", "G_and_A", "Operations")

# Gold column groups (the monthly projected statements).
IDENTITY = ("entity_id", "date", "year", "month", "quarter", "mode", "scenario")
REVENUE = ("ads_revenue", "cloud_revenue", "new_geo_revenue", "device_revenue", "revenue",
           "platform_revenue", "frontier_revenue")
DRIVERS = ("total_mau_m", "cloud_customers", "cloud_arpu_annual", "device_units",
           "marketing_spend", "gross_logo_adds", "churn_rate", "compute_units",
           "infra_unit_cost")
PL = ("cogs", "gross_profit", "rnd_expense", "snm_expense", "gna_expense", "opex",
      "operating_income", "sbc", "interest_income", "tax", "net_income",
      "platform_operating_income", "frontier_operating_income", "depreciation", "capex")
BALANCE_SHEET = ("cash", "accounts_receivable", "accounts_payable", "deferred_revenue",
                 "ppe_net", "other_assets", "total_assets", "total_liabilities",
                 "retained_earnings", "paid_in_capital", "total_equity", "balance_check")
CASH_FLOW = ("cfo", "cfi", "cff", "net_change_in_cash")
GEO_FAMILIES = ("mau", "arpu", "fx", "adsrev")


def member_suffix(code: str) -> str:
    """Column suffix of a geo or function member: its lower-cased code."""
    return code.lower()


def workforce_columns() -> tuple[str, ...]:
    cols = ["headcount_total"]
    cols += [f"hc_{member_suffix(f)}" for f in FUNCTIONS]
    cols += [f"comp_{member_suffix(f)}" for f in FUNCTIONS]
    return tuple(cols)


def geo_columns() -> tuple[str, ...]:
    return tuple(f"{fam}_{member_suffix(g)}" for fam in GEO_FAMILIES for g in GEOS)


def gold_columns() -> tuple[str, ...]:
    """All 86 gold columns in table order."""
    return (IDENTITY + REVENUE + DRIVERS + PL + workforce_columns() + BALANCE_SHEET
            + CASH_FLOW + ("event_notes",) + geo_columns())


_GOLD_TYPES = {
    "entity_id": T.LongType(), "date": T.DateType(), "year": T.IntegerType(),
    "month": T.IntegerType(), "quarter": T.StringType(), "mode": T.StringType(),
    "scenario": T.StringType(), "event_notes": T.StringType(),
}


def gold_schema() -> T.StructType:
    return T.StructType([T.StructField(c, _GOLD_TYPES.get(c, T.DoubleType()), True)
                         for c in gold_columns()])


GOLD_KEY = ("entity_id", "scenario", "date")
TRACK_KEY = ("entity_id", "scenario")
GOLD_REQUIRED = ("entity_id", "date", "quarter", "mode", "scenario")

# The quarterly roll-up: flows sum over the quarter, stocks take the
# quarter's last non-null month.
FLOWS = REVENUE + ("cogs", "gross_profit", "rnd_expense", "snm_expense", "gna_expense",
                   "opex", "operating_income", "sbc", "net_income",
                   "platform_operating_income", "frontier_operating_income",
                   "depreciation", "capex", "marketing_spend", "cfo", "cfi",
                   "net_change_in_cash")
STOCKS = ("headcount_total", "cloud_customers", "cloud_arpu_annual", "total_mau_m", "cash",
          "total_assets", "total_equity", "deferred_revenue", "ppe_net")

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_ENTITY_DRIVERS = ("opening_cash", "other_assets", "tax_rate", "interest_rate_annual",
                   "dso_days", "dpo_days", "capex_pct")
_ENTITY_DRIVERS_2 = ("dep_cogs_share", "cloud_customers", "contract_value_annual",
                     "contract_growth", "base_logo_adds", "churn_rate", "deferred_share",
                     "marketing_spend", "marketing_growth", "marketing_alpha",
                     "marketing_ref_spend", "device_units", "device_unit_growth",
                     "device_price", "device_bom", "bom_decline", "infra_unit_cost",
                     "infra_decline", "compute_per_mau", "compute_per_cloud_dollar",
                     "content_pct")

SCHEMAS: dict[str, T.StructType] = {
    "entities": _struct(
        [("entity_id", _L), ("entity_code", _S), ("entity_name", _S), ("currency", _S),
         ("start_month", T.DateType()), ("horizon_months", _I)]
        + [(c, _D) for c in _ENTITY_DRIVERS] + [("asset_life_months", _I)]
        + [(c, _D) for c in _ENTITY_DRIVERS_2] + [("updated_at", T.TimestampType())]),
    "geo_drivers": _struct(
        [("entity_id", _L), ("geo_code", _S), ("start_mau_m", _D), ("start_arpu", _D),
         ("mau_growth_annual", _D), ("arpu_growth_annual", _D), ("fx_base", _D),
         ("season", T.ArrayType(_D))]),
    "function_drivers": _struct(
        [("entity_id", _L), ("function_code", _S), ("start_heads", _D),
         ("hc_growth_annual", _D), ("annual_pay", _D), ("sbc_pct", _D),
         ("alloc_lines", T.ArrayType(_S)), ("alloc_shares", T.ArrayType(_D))]),
    "scenario_knobs": _struct(
        [("scenario_code", _S), ("label", _S), ("scenario_type", _S), ("entity_id", _L),
         ("marketing_spend_mult", _D), ("arpu_shock", _D), ("churn_add", _D),
         ("macro_index", _D), ("capex_mult", _D), ("headcount_freeze", _B),
         ("new_geo", _B), ("new_geo_ramp_months", _I), ("product_launch", _B),
         ("hc_mult_functions", T.ArrayType(_S)), ("hc_mult_values", T.ArrayType(_D)),
         ("description", _S), ("created_at", T.TimestampType())]),
    "plan_events": _struct(
        [("event_id", _L), ("entity_id", _L), ("track", _S), ("period", T.DateType()),
         ("kind", _S), ("member", _S), ("magnitude", _D), ("persistent", _B),
         ("note", _S), ("recorded_at", T.TimestampType())]),
    "monthly_tracks": gold_schema(),
    "questions": _struct(
        [("question_id", _L), ("entity_id", _L), ("quarter", _S), ("question", _S),
         ("asked_at", T.TimestampType())]),
    "code_lists": _struct(
        [("list_name", _S), ("ordinal", _I), ("code", _S), ("name", _S), ("parent", _S)]),
}

# Columns a driver table must carry to be read at all.
REQUIRED: dict[str, tuple[str, ...]] = {
    "entities": ("entity_id", "start_month", "horizon_months"),
    "geo_drivers": ("entity_id", "geo_code"),
    "function_drivers": ("entity_id", "function_code"),
    "scenario_knobs": ("scenario_code", "label", "scenario_type"),
    "plan_events": ("event_id", "entity_id", "track", "period", "kind", "magnitude",
                    "persistent"),
    "monthly_tracks": GOLD_REQUIRED,
    "questions": ("question_id", "entity_id", "quarter"),
    "code_lists": ("list_name", "ordinal", "code"),
}
