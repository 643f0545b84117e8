"""Streaming jobs reach the batch result, across restarts and resent rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.narrative import answer_questions
from ledgerline.operators.planning import apply_events
from ledgerline.sources.tables import read_table
from ledgerline.streaming import incremental as inc
from tests.oracle import assert_same


def _stage(df, order_col, inbox, first, last, waves):
    ranked = df.withColumn("_w", F.ntile(waves).over(Window.orderBy(order_col)))
    for w in range(first, last + 1):
        ranked.filter(F.col("_w") == w).drop("_w").coalesce(1).write.mode("append").parquet(inbox)


def test_event_factors_survive_restart_and_resends(spark, odd):
    run = tempfile.mkdtemp(prefix="events-stream-")
    events = read_table(spark, odd, "plan_events")
    entities = read_table(spark, odd, "entities")
    # The first three waves arrive, the stream stops, then the rest arrive
    # together with a resend of the first wave.
    _stage(events, "recorded_at", f"{run}/inbox", 1, 3, 5)
    inc.start_event_factors(inc.event_stream(spark, f"{run}/inbox"), entities, f"{run}/out",
                            f"{run}/ckpt").awaitTermination()
    _stage(events, "recorded_at", f"{run}/inbox", 4, 5, 5)
    _stage(events, "recorded_at", f"{run}/inbox", 1, 1, 5)
    inc.start_event_factors(inc.event_stream(spark, f"{run}/inbox"), entities, f"{run}/out",
                            f"{run}/ckpt").awaitTermination()
    got = inc.read_event_factors(spark, f"{run}/out")
    assert_same(got, apply_events(events, entities).toPandas())


def test_answers_each_question_once(spark, sf0001):
    run = tempfile.mkdtemp(prefix="answers-stream-")
    qs = read_table(spark, sf0001, "questions")
    gold = read_table(spark, sf0001, "monthly_tracks")
    _stage(qs, "asked_at", f"{run}/inbox", 1, 2, 3)
    inc.start_answers(inc.question_stream(spark, f"{run}/inbox"), gold, f"{run}/out",
                      f"{run}/ckpt").awaitTermination()
    _stage(qs, "asked_at", f"{run}/inbox", 2, 3, 3)
    inc.start_answers(inc.question_stream(spark, f"{run}/inbox"), gold, f"{run}/out",
                      f"{run}/ckpt").awaitTermination()
    got = inc.read_answers(spark, f"{run}/out")
    assert got.count() == qs.count()
    assert_same(got, answer_questions(qs, gold).toPandas())


def test_a_batch_rewrites_its_own_groups_only_and_a_stop_within_it_changes_nothing(spark, odd, monkeypatch):
    run = tempfile.mkdtemp(prefix="events-stream-")
    events = read_table(spark, odd, "plan_events").dropDuplicates(["event_id"])
    entities = read_table(spark, odd, "entities")
    late = events.join(entities, "entity_id", "left_semi").orderBy("event_id").limit(1).cache()

    def drain():
        inc.start_event_factors(inc.event_stream(spark, f"{run}/inbox", 99), entities, f"{run}/out",
                                f"{run}/ckpt").awaitTermination()

    events.join(late, "event_id", "left_anti").coalesce(1).write.parquet(f"{run}/inbox")
    drain()
    late.coalesce(1).write.mode("append").parquet(f"{run}/inbox")
    write = inc._overwrite_partitions

    def write_and_stop(*args):
        write(*args)
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(inc, "_overwrite_partitions", write_and_stop)
        with pytest.raises(Exception, match="stopped"):
            drain()
    drain()
    written = spark.read.parquet(f"{run}/out/factors")
    last = written.where(F.col("batch_id") == written.agg(F.max("batch_id")).first()[0])
    assert last.select("entity_id", "track", "kind", "member").distinct().count() == 1
    assert_same(inc.read_event_factors(spark, f"{run}/out"), apply_events(events, entities).toPandas())
