"""Continuous maintenance of event factors and question answers.

Both jobs are Structured Streaming queries whose micro-batches write with
``foreachBatch`` into Parquet tables keyed by the batch id, so a batch
that is replayed after a stop overwrites its own output instead of
adding to it. The query's checkpoint folder records which batches were
committed, with their state; together they give exactly-once results across
restarts.

Event factors: the query's keyed state holds the events of every group of entity,
track, kind and member. A batch brings its new events to the groups they belong
to, and writes those groups' months anew. Late events change the months they are
dated in, resent ones count once, and groups without news cost nothing.

Answers: ids already answered are kept in the query's keyed state, so a
batch holds new questions only. Their evidence is looked up in tables
computed once when the stream starts.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.operators import narrative
from ledgerline.operators.planning import EVENT_GROUP

# State functions run in Python workers, which receive them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTORS = "entity_id long, track string, kind string, member string, date date, factor double, notes string"
HELD = ("event_id", "period", "magnitude", "persistent", "note")
STATE = ("event_id array<long>, period array<date>, magnitude array<double>, persistent array<boolean>, "
         "note array<string>")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def _group_months(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a group's new events to its state and return all its months."""
    new = pd.concat(list(batches), ignore_index=True)
    events = new[list(HELD)]
    if state.exists:
        events = pd.concat([pd.DataFrame(dict(zip(HELD, state.get))), events], ignore_index=True)
    events = events.drop_duplicates("event_id").sort_values("event_id")
    state.update(tuple(events[c].tolist() for c in HELD))

    start, horizon = new["start_month"].iloc[0], int(new["horizon_months"].iloc[0])
    months = [(pd.Timestamp(start) + pd.DateOffset(months=t)).date() for t in range(horizon)]
    rows = list(events.itertuples(index=False))
    factors = [math.prod(1 + e.magnitude for e in rows if e.period == m or (e.persistent and e.period < m))
               for m in months]
    notes = ["; ".join(e.note for e in rows if e.period == m and e.note) for m in months]
    yield pd.DataFrame({"entity_id": key[0], "track": key[1], "kind": key[2],
                        "member": None if pd.isna(key[3]) else key[3],
                        "date": months, "factor": factors, "notes": notes})


def event_stream(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """Plan events arriving as Parquet files in ``inbox``, read with the declared schema."""
    from ledgerline.sources.schemas import SCHEMAS
    return (spark.readStream.schema(SCHEMAS["plan_events"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(inbox))


def question_stream(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """Analyst questions arriving as Parquet files in ``inbox``."""
    from ledgerline.sources.schemas import SCHEMAS
    return (spark.readStream.schema(SCHEMAS["questions"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(inbox))


def start_event_factors(events: DataFrame, entities: DataFrame, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``<out_dir>/factors`` equal to the batch result.

    Each batch adds the months of the groups it changed; the latest ones count.
    """
    spans = (entities.where("start_month is not null and horizon_months > 0")
             .select("entity_id", "start_month", "horizon_months").dropDuplicates(["entity_id"]))
    months = (events.join(spans, "entity_id").groupBy(*EVENT_GROUP)
              .applyInPandasWithState(_group_months, FACTORS, STATE, "update", GroupStateTimeout.NoTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), f"{out_dir}/factors", "batch_id")

    writer = months.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_event_factors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current months of every event group: those of the last batch that changed it."""
    path = f"{out_dir}/factors"
    if not _exists(spark, path):
        return spark.createDataFrame([], FACTORS)
    latest = F.max("batch_id").over(Window.partitionBy(*EVENT_GROUP))
    return (spark.read.parquet(path).withColumn("latest", latest).where("batch_id = latest")
            .select(*EVENT_GROUP, "date", "factor", "notes"))


def answers_batch(evidence_path: str, answers_path: str):
    """foreachBatch handler that answers a batch of new questions from stored evidence."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = narrative.evidence_for(batch, spark.read.parquet(f"{evidence_path}/quarters"),
                                       spark.read.parquet(f"{evidence_path}/outlooks"))
        _overwrite_partitions(narrative.answers(found).withColumn("batch_id", F.lit(batch_id)),
                              answers_path, "batch_id")

    return handle


def start_answers(questions: DataFrame, gold: DataFrame, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the stream that answers questions as they arrive.

    Evidence and forecasts of the gold table are computed here, once; batches
    only look them up. Restart the stream to take up a new gold table.
    """
    evidence_path = f"{out_dir}/evidence"
    narrative.quarter_evidence(gold).write.mode("overwrite").parquet(f"{evidence_path}/quarters")
    narrative.entity_outlook(gold).write.mode("overwrite").parquet(f"{evidence_path}/outlooks")
    writer = (questions.dropDuplicates(["question_id"]).writeStream
              .foreachBatch(answers_batch(evidence_path, f"{out_dir}/answers"))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/answers"
    if not _exists(spark, path):
        return spark.createDataFrame([], "question_id long, entity_id long, quarter string, "
                                         "intent string, answer string")
    return spark.read.parquet(path).select("question_id", "entity_id", "quarter", "intent",
                                           "answer")
