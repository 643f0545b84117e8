"""Corpus jobs of ``(spark, tables_dir)``: each reads its tables and runs one operator on all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import find_leaks
from ledgerline.llm.filter_audit import audit_filters
from ledgerline.llm.fingerprints import fingerprint_groups
from ledgerline.llm.language_id import identify_languages, learn_languages
from ledgerline.llm.lexical_search import rank_documents
from ledgerline.llm.main_text import extract_main_text, learn_content
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.tokens import token_pieces
from ledgerline.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from ledgerline.llm.url_filters import judge_urls, parse_rules
from ledgerline.llm.vector_search import largest_products
from ledgerline.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents; one of each group is kept."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


#: Sections of the crawl that are not wanted, and the one site of them that is.
CRAWL_RULES = ("allow com/", "block example.com/en/", "allow www.example.com/en/",
               "block net/es/", "block net/fr/")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by the crawl's address rules and its aliases."""
    return judge_urls(read_table(spark, tables_dir, "pages"), parse_rules(list(CRAWL_RULES)))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's passages, and a digest of the rest."""
    return remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of all documents, packed into training sequences of 2,048 tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), file, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests, SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the item and how much of it they hold."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


TOXIC_FROM = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learned_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    """Toxic terms learned from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return learn_lexicon(read_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from the labelled ones."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), learned_lexicon(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return largest_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model learned from those that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    return identify_languages(documents, learn_languages(documents.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page, by a model trained on pages that mark theirs."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_main_text(pages, learn_content(pages))


def fingerprint_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of documents with close ones."""
    return fingerprint_groups(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove, alone and in every order, per language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark question."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
