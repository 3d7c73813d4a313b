"""Streaming versions of tag cleaning, article embedding, collection loading
and request answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from textvec.operators.collection import VectorCollection, conform_collection
from textvec.operators.inference import embed_text
from textvec.operators.knn import knn_join
from textvec.operators.models import HashingEncoder
from textvec.operators.rows import dedupe_exact
from textvec.plans.articles import with_titled_text
from textvec.plans.publish import stored_spec
from textvec.plans.search import request_problem
from textvec.plans.tags import clean_tags
from textvec.session import materialize, path_exists, run_dir
from textvec.sources.tables import ARTICLE_COLUMNS, TAGGED_POSTS, read_stream, read_table

# Columns of the log of embedded articles, which streams only add to.
ARTICLE_LOG = T.StructType([T.StructField(c, T.StringType()) for c in ARTICLE_COLUMNS + ["content_key"]])
ARTICLE_LOG = ARTICLE_LOG.add("row_hash", T.LongType()).add("embedding", T.ArrayType(T.DoubleType())).add("batch_id", T.LongType())
# How much a micro-batch reads at most.
BATCH_BYTES = 256 * 1024 * 1024


def _run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- tag cleaning -----------------------------------------------------------------


def clean_tags_stream(source: DataFrame, target_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append cleaned tag rows to a Parquet table as snapshot rows arrive."""
    writer = (
        clean_tags(source)
        .writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's snapshot through tag cleaning until caught up."""
    base = run_dir(spark, "stream_clean_tags")
    query = clean_tags_stream(read_stream(spark, data_dir, "tagged_posts", max_bytes=BATCH_BYTES), f"{base}/table",
                              f"{base}/checkpoint")
    _run_until_caught_up(query)
    schema = clean_tags(spark.createDataFrame([], TAGGED_POSTS)).schema
    return spark.read.schema(schema).parquet(f"{base}/table")


# -- article embedding ------------------------------------------------------------


def append_article_batch(batch: DataFrame, batch_id: int, log: str, encoder) -> None:
    """Add one micro-batch's articles to the log of embedded articles.

    Per distinct content only the row with the smallest id can count, so others, and
    those that the log already has a smaller id for, are left out before the encoder
    runs. Nothing stored is rewritten; a repeated batch replaces its own rows.
    """
    spark = batch.sparkSession
    row_hash = F.xxhash64(*ARTICLE_COLUMNS)
    key = F.coalesce(F.sha2("content_clean", 256), F.lit("-"))
    fresh = dedupe_exact(batch.select(*ARTICLE_COLUMNS)).withColumns({"content_key": key, "row_hash": row_hash})
    if path_exists(spark, log):
        stored = spark.read.schema(ARTICLE_LOG).parquet(log).where(F.col("batch_id") < batch_id)
        stored = stored.select("content_key", F.col("id").alias("_id"), F.col("row_hash").alias("_hash"))
        smaller = (F.col("_id") < F.col("id")) | (F.col("_id").isNull() & F.col("id").isNotNull())
        same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("row_hash"))
        fresh = fresh.join(stored, (fresh.content_key == stored.content_key) & (smaller | same), "left_anti")
    embedded = embed_text(with_titled_text(fresh), encoder, "model_text", error="_err").drop("model_text", "_err")
    embedded.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(log)


def embedded_articles(spark: SparkSession, log: str) -> DataFrame:
    """The log's articles, one for each distinct content: the one with the smallest id.
    What the encoder failed on is left out."""
    rows = spark.read.schema(ARTICLE_LOG).parquet(log).select(*ARTICLE_COLUMNS, "embedding")
    return dedupe_exact(rows).where(F.col("embedding").isNotNull())


def embed_articles_stream(source: DataFrame, log: str, checkpoint: str, encoder,
                          available_now: bool = True) -> StreamingQuery:
    """Embed articles as they arrive, each distinct content once; ``embedded_articles``
    reads the result."""
    writer = (
        source.writeStream.foreachBatch(lambda df, batch_id: append_article_batch(df, batch_id, log, encoder))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_embed_articles(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Stream a data folder's articles into an embedded table until caught up."""
    base = run_dir(spark, "stream_embed_articles")
    source = read_stream(spark, data_dir, "articles", max_bytes=BATCH_BYTES)
    query = embed_articles_stream(source, f"{base}/log", f"{base}/checkpoint", encoder or HashingEncoder())
    _run_until_caught_up(query)
    return embedded_articles(spark, f"{base}/log")


# -- collection loading -----------------------------------------------------------


def load_collection_batch(batch: DataFrame, batch_id: int, collection: VectorCollection, rejects: str) -> None:
    """Validate one micro-batch, report refused rows (per batch, so a replay
    rewrites the same report) and append the first valid row of each new id
    in table order."""
    spec = collection.spec()
    staged = conform_collection(batch, spec, check_duplicates=False, keep=["_file", "_row"])
    staged.where(F.col("reason").isNotNull()).drop("_file", "_row").withColumn(
        "batch_id", F.lit(batch_id)
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(rejects)
    valid = staged.where(F.col("reason").isNull())
    first = valid.groupBy("id").agg(F.min(F.struct("_file", "_row", *spec.fields)).alias("_r"))
    collection.append(first.select(*[F.col(f"_r.{c}").alias(c) for c in spec.fields]))


def load_collection_stream(source: DataFrame, collection: VectorCollection, rejects: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Load embedded rows into a collection as they arrive."""
    ordered = source.select("*", F.col("_metadata.file_name").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    writer = ordered.writeStream.foreachBatch(
        lambda df, batch_id: load_collection_batch(df, batch_id, collection, rejects)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_load_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's embedded batch into its stored collection."""
    base = run_dir(spark, "stream_load_collection")
    coll = VectorCollection.create(spark, f"{base}/collection", stored_spec(), read_table(spark, data_dir,
                                                                                          "vector_store"))
    source = read_stream(spark, data_dir, "article_vectors", max_bytes=BATCH_BYTES)
    query = load_collection_stream(source, coll, f"{base}/rejects", f"{base}/checkpoint")
    _run_until_caught_up(query)
    return coll.rows().select("id", "title", "content", "embedding")


# -- answering requests -----------------------------------------------------------


def answer_request_batch(batch: DataFrame, batch_id: int, collection: DataFrame, answers: str, rejects: str,
                         encoder_name: str, k: int = 10) -> None:
    """Answer one micro-batch of (already deduplicated) requests; answers and
    refusals are written per batch, so a replayed batch rewrites its own."""
    staged = batch.withColumn("reason", request_problem(encoder_name))
    staged.where(F.col("reason").isNotNull()).select("request_id", "reason").withColumn(
        "batch_id", F.lit(batch_id)
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(rejects)
    hits = knn_join(collection, staged.where(F.col("reason").isNull()), k)
    hits.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(answers)


def search_requests_stream(source: DataFrame, collection: DataFrame, answers: str, rejects: str, checkpoint: str,
                           encoder_name: str, k: int = 10, available_now: bool = True) -> StreamingQuery:
    """Answer logged requests as they arrive, however late, each request id once. The
    state keeps every id; give a long-running stream the RocksDB state store."""
    once = source.dropDuplicates(["request_id"])
    writer = once.writeStream.foreachBatch(
        lambda df, batch_id: answer_request_batch(df, batch_id, collection, answers, rejects, encoder_name, k)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's search log against its stored vectors."""
    base = run_dir(spark, "stream_search_requests")
    store = read_table(spark, data_dir, "vector_store").select("id", "embedding")
    source = read_stream(spark, data_dir, "search_log", max_bytes=BATCH_BYTES)
    query = search_requests_stream(source, store, f"{base}/answers", f"{base}/rejects", f"{base}/checkpoint",
                                   stored_spec().encoder)
    _run_until_caught_up(query)
    return spark.read.parquet(f"{base}/answers").select("request_id", "rank", "id", "distance")



# -- request volume per window ------------------------------------------------------

WINDOW = "10 minutes"


def update_search_volume(batch: DataFrame, batch_id: int, state: str) -> None:
    """Fold one micro-batch of (already deduplicated) requests into the
    volume state: request counts per window are written per batch (a replay
    rewrites its own), distinct (window, query) pairs are appended only when
    new. Both steps are idempotent."""
    spark = batch.sparkSession
    rows = batch.select(F.window("received_at", WINDOW).start.alias("window_start"), "request_id", "query")
    rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id)).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{state}/requests")
    pairs = rows.where(F.col("query").isNotNull()).select("window_start", "query").distinct()
    pairs = pairs.withColumn("day", F.to_date("window_start"))
    if path_exists(spark, f"{state}/queries"):
        seen = spark.read.schema(pairs.schema).parquet(f"{state}/queries")
        days = pairs.select("day").distinct()
        seen = seen.join(F.broadcast(days), "day", "left_semi")
        pairs = pairs.join(seen, ["day", "window_start", "query"], "left_anti")
    materialize(pairs, "volume_pairs").write.mode("append").partitionBy("day").parquet(f"{state}/queries")


def search_volume_stream(source: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count requests and distinct query texts per ten-minute window as the
    log arrives, however late. The state keeps every request id, so that repeated
    deliveries count once."""
    once = source.dropDuplicates(["request_id"])
    writer = once.writeStream.foreachBatch(lambda df, batch_id: update_search_volume(df, batch_id, state)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def search_volume_state(spark: SparkSession, state: str) -> DataFrame:
    """The per-window report from the volume state."""
    requests = spark.read.parquet(f"{state}/requests").groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_requests")
    )
    queries = spark.createDataFrame([], "window_start timestamp, n_queries bigint")
    if path_exists(spark, f"{state}/queries"):
        stored = spark.read.schema("window_start timestamp, query string, day date").parquet(f"{state}/queries")
        queries = stored.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_queries"))
    return requests.join(queries, "window_start", "left").select(
        "window_start", "n_requests", F.coalesce("n_queries", F.lit(0)).cast("bigint").alias("n_queries")
    )


def stream_search_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's search log into the per-window volume report."""
    base = run_dir(spark, "stream_search_volume")
    query = search_volume_stream(read_stream(spark, data_dir, "search_log", max_bytes=BATCH_BYTES), f"{base}/state",
                                 f"{base}/checkpoint")
    _run_until_caught_up(query)
    return search_volume_state(spark, f"{base}/state")
