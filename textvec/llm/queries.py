"""The operators applied to a folder of tables, with production settings.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textvec.llm import (
    exact_copies, lexical_search, license_scan, main_text, near_duplicates, packing, repeated_paragraphs, repetition, subwords, toxicity, url_filter, warc,
)
from textvec.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document mentions, and where their set phrases stand."""
    found = license_scan.scan_licenses(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph and word for word stretch that repeats in a passage of 25 words or more, with its group."""
    return repeated_paragraphs.repeated_paragraphs(table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one of equal text that stays."""
    return exact_copies.exact_copies(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which site rule."""
    return url_filter.filter_urls(table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), size=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in windows of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(table(spark, data_dir, "documents"), ranks)


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.decode_texts(subwords.encode_texts(table(spark, data_dir, "documents"), model), model)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report the captures read back."""
    path = run_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    fields = F.col("metadata")
    return warc.captures(warc.read_records(spark, path)).select(
        fields["page-id"].cast("long").alias("page_id"),
        F.when(F.col("type") == "response", F.col("payload_bytes")).otherwise(fields["payload-bytes"].cast("long")).alias("payload_bytes"),
        "payload_digest", F.col("type").alias("record_type"), fields["refers-to-page"].cast("long").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and whether a document passes the length and repetition rules."""
    found = repetition.repetition_rules(table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("repetitive")).drop("repetitive")


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain's probabilities for each document and whether it is toxic."""
    return toxicity.toxic_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def lexical_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item by the words they share."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, without menus, adverts and the like."""
    return main_text.extract_main_text(table(spark, data_dir, "pages"))
