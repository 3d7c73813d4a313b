"""A store of vectors by model and text, so that no text is encoded twice.

The store is a folder of Parquet files, ``model=<hash>/``, with the SHA-256 of each
text and its vector. Runs only add to it. Another model, or other weights under the
same name, has vectors of its own.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textvec.operators.inference import ENCODER_ERROR, NULL_TEXT, embed_text
from textvec.operators.models import model_key
from textvec.session import materialize, path_exists

VECTORS = "text_hash string, vector array<double>"


def stored_vectors(spark: SparkSession, store: str, encoder) -> DataFrame:
    """The encoder's stored vectors (text_hash, vector)."""
    path = _path(store, encoder)
    if not path_exists(spark, path):
        return spark.createDataFrame([], VECTORS)
    return spark.read.schema(VECTORS).parquet(path)


def _path(store: str, encoder) -> str:
    return f"{store}/model={sha256(model_key(encoder).encode()).hexdigest()}"


def embed_new_text(df: DataFrame, encoder, text: str, store: str, out: str = "embedding", error: str = "embed_error",
                   origin: str = "origin") -> DataFrame:
    """``embed_text`` that runs the encoder only on texts the store lacks, each once, and
    adds their vectors to it. ``origin`` is ``stored`` or ``new``, NULL for rows in error.

    Texts are equal if they are so byte for byte. What cannot be encoded is not stored and
    is tried again next time. A run stopped before its end has stored nothing or all.
    """
    spark = df.sparkSession
    hashed = df.withColumn("text_hash", F.sha2(F.col(text), 256))
    # Two runs at the same time may both have stored a text; one vector is enough.
    known = stored_vectors(spark, store, encoder)
    texts = hashed.where(F.col("text_hash").isNotNull()).groupBy("text_hash").agg(F.first(text).alias("_text"))
    unseen = texts.join(known.select("text_hash"), "text_hash", "left_anti")
    encoded = materialize(embed_text(unseen, encoder, "_text", out="vector", error="_error").drop("_text"), "new_vectors")
    held = hashed.select("text_hash").distinct().join(known, "text_hash").groupBy("text_hash").agg(F.first("vector").alias("vector"))
    held = materialize(held, "held_vectors")  # read before the store grows
    fresh = encoded.where(F.col("_error").isNull()).select("text_hash", "vector")
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(_path(store, encoder))
    vectors = held.withColumn("_origin", F.lit("stored")).unionByName(fresh.withColumn("_origin", F.lit("new")))
    missing = F.when(F.col(text).isNull(), F.lit(NULL_TEXT)).otherwise(F.lit(ENCODER_ERROR))
    return hashed.join(vectors, "text_hash", "left").select(
        *[F.col(c) for c in df.columns if c not in (out, error, origin)], F.col("vector").alias(out),
        F.when(F.col("_origin").isNull(), missing).alias(error), F.col("_origin").alias(origin),
    )
