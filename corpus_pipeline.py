"""Clean a document corpus for training and pack it into sequences.

``run(spark, tables_dir)`` applies ``STAGES`` to the documents table, each to all
that the stage before kept. Every stage's result is written as Parquet and read
again, so a lost executor never sends the job back to its start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import find_leaks
from ledgerline.llm.jobs import SEQUENCE_TOKENS, TOKENIZER, TOXIC_FROM, learned_lexicon
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.staging import rows_without_ids, staged
from ledgerline.llm.tokens import token_pieces
from ledgerline.llm.toxicity import score_toxicity
from ledgerline.sources.tables import read_table


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon rejects."""
    scored = score_toxicity(documents, learned_lexicon(spark, tables_dir))
    return rows_without_ids(documents, scored.where(F.col("score") >= TOXIC_FROM), "doc_id")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = near_duplicates(documents)
    return rows_without_ids(documents, groups.where("doc_id is not null and not kept"), "doc_id")


def cut_repeats(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; texts without one stay as they are."""
    cut = remove_repeats(documents)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    length = {"n_chars": F.length("text").cast("long")} if "n_chars" in documents.columns else {}
    return cut.withColumn("text", text).withColumns(length).select(documents.columns)


def drop_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return rows_without_ids(documents, find_leaks(documents, read_table(spark, tables_dir, "benchmark")), "doc_id")


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed into training sequences."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(token_pieces(documents, file, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed token pieces."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
