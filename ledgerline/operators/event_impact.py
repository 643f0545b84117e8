"""What recorded business events did to the figures they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.variance import ACTUAL_LABEL, PLAN_LABEL, two_tracks
from ledgerline.sources.schemas import FUNCTIONS, GEOS, member_suffix

#: Kinds of events with the column family they act on and its members.
FAMILIES = {"demand_miss": ("adsrev", GEOS), "fx_shock": ("adsrev", GEOS), "hiring_overrun": ("comp", FUNCTIONS)}
#: The one kind that acts on a single column.
CLOUD_KIND, CLOUD_COLUMN = "cloud_upside", "cloud_revenue"


def _figure_columns() -> dict[str, list[str]]:
    """Columns behind each figure; a family without a member is the sum of all its members."""
    figures = {CLOUD_COLUMN: [CLOUD_COLUMN]}
    for family, members in FAMILIES.values():
        columns = [f"{family}_{member_suffix(m)}" for m in members]
        figures |= {c: [c] for c in columns} | {family: columns}
    return figures


def event_impact(events: DataFrame, gold: DataFrame, actual_label: str = ACTUAL_LABEL,
                 plan_label: str = PLAN_LABEL) -> DataFrame:
    """What each event added to or took from its figure per quarter, beside the gap to plan.

    ``impact`` is the change due to the event alone, over the months of the quarter that it
    hits: its own month, and all later ones if it persists. It is null for a magnitude of -1,
    which leaves nothing to infer the original figure from. ``variance`` is the figure's gap
    to plan over the whole quarter, null if either track has no figure. Events of other
    tracks, kinds or members are left out; repeated events and gold rows count once.

    A quarter's months travel as one row per entity, so the join makes a row for every event
    and quarter and nothing more.
    """
    figures = _figure_columns()
    member = F.lower(F.trim("member"))
    figure = F.when((F.col("kind") == CLOUD_KIND) & member.isNull(), CLOUD_COLUMN)
    for kind, (family, members) in FAMILIES.items():
        known = member.isin([m.lower() for m in members])
        figure = (figure.when((F.col("kind") == kind) & member.isNull(), family)
                  .when((F.col("kind") == kind) & known, F.concat(F.lit(f"{family}_"), member)))
    hits = (events.where(F.col("track") == actual_label).dropDuplicates(["event_id"])
            .select("event_id", "entity_id", "period", "persistent", "kind", "magnitude", figure.alias("figure"))
            .where("figure is not null"))

    def total(columns: list[str]):
        some = F.coalesce(*columns).isNotNull()
        return F.when(some, sum((F.coalesce(c, F.lit(0.0)) for c in columns), F.lit(0.0)))

    values = F.create_map(*[x for name, columns in figures.items() for x in (F.lit(name), total(columns))])
    months = (two_tracks(gold, actual_label, plan_label)
              .select("entity_id", "quarter", F.struct("date", "_is_actual", values.alias("values")).alias("month"))
              .groupBy("entity_id", "quarter").agg(F.collect_list("month").alias("months")))

    def added(found):
        return F.when(F.size(found) > 0, F.aggregate(found, F.lit(0.0), lambda a, x: a + x))

    def of_track(actual: bool, hit=None):
        chosen = F.filter("months", lambda m: (m["_is_actual"] == actual) & m["values"][F.col("figure")].isNotNull()
                          & (F.lit(True) if hit is None else hit(m["date"])))
        return added(F.transform(chosen, lambda m: m["values"][F.col("figure")]))

    def in_reach(date):
        return (date == F.col("period")) | (F.col("persistent") & (date > F.col("period")))

    change = F.when(F.col("magnitude") != -1, F.col("magnitude") / (1 + F.col("magnitude")))
    return (hits.join(months, "entity_id").withColumn("hit", of_track(True, in_reach)).where("hit is not null")
            .select("event_id", "entity_id", "quarter", "kind", (F.col("hit") * change).alias("impact"),
                    (of_track(True) - of_track(False)).alias("variance")))


EVENT_IMPACT_SQL = f"""
WITH tracks AS (
  SELECT DISTINCT entity_id, date, quarter, scenario, cloud_revenue,
         {", ".join(c for c in _figure_columns() if "_" in c and c != CLOUD_COLUMN)}
  FROM monthly_tracks WHERE scenario IN ('{ACTUAL_LABEL}', '{PLAN_LABEL}')),
figures AS (
  UNPIVOT tracks ON COLUMNS('adsrev_.*|comp_.*|cloud_revenue') INTO NAME figure VALUE amount),
touched AS (
  SELECT DISTINCT e.event_id, e.entity_id, e.kind, e.period, e.persistent, e.magnitude, f.figure
  FROM plan_events e JOIN (SELECT DISTINCT figure FROM figures) f
    ON (e.kind IN ('demand_miss', 'fx_shock') AND f.figure LIKE 'adsrev_%'
        OR e.kind = 'hiring_overrun' AND f.figure LIKE 'comp_%')
       AND f.figure LIKE '%\\_' || coalesce(replace(lower(trim(e.member)), '_', '\\_'), '%') ESCAPE '\\'
    OR e.kind = 'cloud_upside' AND e.member IS NULL AND f.figure = 'cloud_revenue'
  WHERE e.track = '{ACTUAL_LABEL}')
SELECT t.event_id, t.entity_id, f.quarter, t.kind,
       CASE WHEN t.magnitude <> -1 THEN t.magnitude / (1 + t.magnitude) END * sum(f.amount) FILTER (
         f.scenario = '{ACTUAL_LABEL}' AND (f.date = t.period OR t.persistent AND f.date > t.period)) AS impact,
       sum(f.amount) FILTER (f.scenario = '{ACTUAL_LABEL}')
         - sum(f.amount) FILTER (f.scenario = '{PLAN_LABEL}') AS variance
FROM touched t JOIN figures f ON t.entity_id = f.entity_id AND t.figure = f.figure
GROUP BY t.event_id, t.entity_id, f.quarter, t.kind, t.magnitude
HAVING count(*) FILTER (f.scenario = '{ACTUAL_LABEL}'
                        AND (f.date = t.period OR t.persistent AND f.date > t.period)) > 0
"""
