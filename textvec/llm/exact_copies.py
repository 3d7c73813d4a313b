"""Exact deduplication by content-defined chunk recipes.

Every text is cut where its own content says so: after the first sentence end
or line end that follows at least ``MIN_CHUNK`` characters. Equal passages
therefore give equal chunks wherever they stand. Each distinct chunk gets one
verified identifier, the smallest place (row, position) at which exactly that
text stands, so equal identifiers mean equal text. Documents are then compared
by their ordered identifier lists; a long text is written once in chunks and
only distinct chunks are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textvec.llm.text import ascii_lower
from textvec.session import materialize

MIN_CHUNK = 1500
MAX_CHUNK = 30000
CHUNK = r"(?s)(?:.{%d,%d}?(?:[.!?]\s|\n)|.{1,%d})" % (MIN_CHUNK, MAX_CHUNK - 2, MAX_CHUNK)


def chunked_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (row, id, place, chunk, digest, text_sha256) of every text; the hash of
    the whole text stands at its first chunk only. An empty text is one empty chunk."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
    )
    chunks = F.when(F.length("text") <= MIN_CHUNK, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(CHUNK), 0))
    return (
        texts.select("row", "id", F.sha2("text", 256).alias("whole"), F.posexplode(chunks).alias("place", "chunk"))
        .select(
            "row", "id", "place", "chunk", F.unhex(F.sha2("chunk", 256)).alias("digest"),
            F.when(F.col("place") == 0, F.col("whole")).alias("text_sha256"),
        )
    )


def chunk_identifiers(chunks: DataFrame) -> DataFrame:
    """One verified identifier per digest: the first place of its text. Two
    texts under one digest would end the job instead of merging."""
    by_text = chunks.groupBy("digest", "chunk").agg(F.min(F.struct("row", "place")).alias("first"))
    by_digest = by_text.groupBy("digest").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("texts"))
    sure = F.when(F.col("texts") == 1, F.col("first")).otherwise(F.raise_error(F.lit("two chunks share one SHA-256 digest")))
    return by_digest.select("digest", sure.alias("chunk_id"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``keep_id`` is the largest id among rows of equal
    text, ``group_size`` their number, ``kept`` marks the one row that stays.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty. Null ids come before all others, so such a row stays only
    if its text has no row with an id. Of rows that repeat the id that stays,
    one stays. Columns besides id and text are not read.
    """
    chunks = materialize(chunked_texts(docs, id_col, text_col), "chunks")
    recipes = (
        chunks.select("row", "id", "place", "digest", "text_sha256")
        .join(chunk_identifiers(chunks), "digest")
        .groupBy("row")
        .agg(
            F.first("id").alias("id"), F.max("text_sha256").alias("text_sha256"),
            F.array_sort(F.collect_list(F.struct("place", "chunk_id"))).alias("recipe"),
        )
        .withColumn("recipe", F.col("recipe.chunk_id"))
    )
    recipes = materialize(recipes, "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    groups = materialize(groups, "copy_groups")  # so that a large group's rows can be split in the join
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )
