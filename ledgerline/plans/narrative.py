"""Jobs that route analyst questions and write answers and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import narrative as N
from ledgerline.sources.tables import read_table


def _gold(spark, tables_dir):
    return read_table(spark, tables_dir, "monthly_tracks")


def _questions(spark, tables_dir):
    return read_table(spark, tables_dir, "questions")


def classify_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.classify_intent(_questions(spark, tables_dir))


def format_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.format_money(_gold(spark, tables_dir))


def evidence_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.evidence_pack(_questions(spark, tables_dir), _gold(spark, tables_dir))


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.answer_questions(_questions(spark, tables_dir), _gold(spark, tables_dir))


def quarterly_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.quarterly_review(_gold(spark, tables_dir)).select("entity_id", "quarter",
                                                                "markdown")


def board_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.board_report(_gold(spark, tables_dir))


def earnings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.earnings_summary(_gold(spark, tables_dir))
