"""Marketing copy as part files land in a folder: scored, then embedded if confident.

The checkpoint records which files were read. Each micro-batch writes only outputs
named by its files or its number, so one that is repeated after a stop writes the same
again, and rows are neither lost nor repeated, in whatever order files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from textvec.operators.inference import classify_text
from textvec.operators.rows import filter_confident
from textvec.plans.copy import embed_copy
from textvec.session import materialize
from textvec.sources.parts import stream_parquet_parts, write_parquet_parts
from textvec.sources.tables import COPY_MODEL_COLUMNS, COPY_POSTS

FILE = "source_file"
#: Columns of a part file; its name takes the place of the listing's ``part_file``.
PART_COLUMNS = T.StructType([f for f in COPY_POSTS if f.name != "part_file"])
#: How much a micro-batch reads at most, but for a larger file.
BATCH_BYTES = 256 * 1024 * 1024


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows in a folder of its own, which a repeated run replaces."""
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def process_copy_files(files: DataFrame, batch_id: int, target: str, classifier, encoder) -> None:
    """Score the rows of whole part files (``scored/``, one output per file), embed the
    confident ones (``embedded/``) and set aside those that cannot be (``refused/``)."""
    write_parquet_parts(classify_text(files, classifier), f"{target}/scored", FILE)
    names = materialize(files.select(FILE).distinct(), "files_of_batch")
    scored = files.sparkSession.read.schema(files.schema).parquet(f"{target}/scored").join(F.broadcast(names), FILE, "left_semi")
    candidates = filter_confident(scored).select(*COPY_MODEL_COLUMNS, FILE)
    results = materialize(embed_copy(candidates, encoder, keep=(FILE,)), "embedded_copy")
    _write_batch(results.where(F.col("reason").isNotNull()).drop("embedding"), batch_id, f"{target}/refused")
    _write_batch(results.where(F.col("reason").isNull()).drop("reason"), batch_id, f"{target}/embedded")


def copy_files_stream(spark: SparkSession, folder: str, target: str, checkpoint: str, classifier, encoder,
                      max_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Score and embed the copy of every part file that is or will be in ``folder``."""
    files = stream_parquet_parts(spark, folder, PART_COLUMNS, max_bytes=max_bytes)
    writer = files.writeStream.foreachBatch(
        lambda df, batch_id: process_copy_files(df, batch_id, target, classifier, encoder)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def embedded_copy_files(spark: SparkSession, target: str) -> DataFrame:
    """The embedded copy so far, with the file of each row."""
    schema = T.StructType([COPY_POSTS[c] for c in COPY_MODEL_COLUMNS])
    schema = schema.add(FILE, T.StringType()).add("embedding", T.ArrayType(T.DoubleType()))
    return spark.read.schema(schema).parquet(f"{target}/embedded").select(*schema.names)
