"""Publishing embedded articles into a vector collection.

Rows are cut to the collection's field limits (off by one, as the loader
that filled the collection does), validated against its declared schema,
and appended when their id is new. Refused rows go to a report with their
reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textvec.functions.text import CONTENT_LIMIT, TITLE_LIMIT, truncate_text
from textvec.functions.vectors import l2_distance
from textvec.operators.collection import CollectionSpec, VectorCollection, conform_collection, pack_dynamic_fields
from textvec.operators.rows import split_rejects
from textvec.plans import _sql
from textvec.session import materialize, run_dir
from textvec.sources.tables import read_table

# Encoder whose vectors the stored collection holds.
STORED_ENCODER = "roformer_sim_base"
COLLECTION_FIELDS = ["id", "title", "content", "embedding"]


def stored_spec(encoder: str = STORED_ENCODER) -> CollectionSpec:
    """Schema of the article collection: id and title up to 200, content up
    to 500 code points, 768 floats under L2."""
    return CollectionSpec(name=f"articles_{encoder}", encoder=encoder)


def truncated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and cleaned contents of the embedded batch cut to the limits."""
    av = read_table(spark, data_dir, "article_vectors")
    return av.select(
        "id",
        truncate_text("title", TITLE_LIMIT).alias("title_cut"),
        truncate_text("content_clean", CONTENT_LIMIT).alias("content_cut"),
    )


def conformed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedded row fitted to the collection schema, with the reason
    the collection would refuse it (NULL when accepted)."""
    return conform_collection(read_table(spark, data_dir, "article_vectors"), stored_spec())


def dynamic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's undeclared columns (brand list and raw content) kept as
    one variant object per row."""
    av = read_table(spark, data_dir, "article_vectors")
    return pack_dynamic_fields(av, ["id", "title", "content_clean", "embedding"]).select("id", "dynamic")


def _stored_collection(spark: SparkSession, data_dir: str, job: str, indexed: bool = False) -> VectorCollection:
    """A collection whose rows start as the data folder's stored vectors,
    under a fresh run folder (its reports go next to it)."""
    root = f"{run_dir(spark, job)}/collection"
    store = read_table(spark, data_dir, "vector_store")
    coll = VectorCollection.create(spark, root, stored_spec(), store)
    if indexed:
        centroids = read_table(spark, data_dir, "ivf_centroids")
        coll.attach_index(centroids)
    return coll


def publish_collection_job(
    spark: SparkSession,
    batch: DataFrame,
    collection: VectorCollection,
    rejects_path: str,
    build_index: bool = True,
) -> DataFrame:
    """Cut, validate and append to the collection; index it if it has no index.

    Refused rows are written with their reason to ``rejects_path``; accepted
    rows whose id is already stored are skipped, so a rerun changes nothing. New
    rows join the lists of the stored centroids; train anew with
    ``VectorCollection.build_index`` when the data have drifted.
    Returns the collection's rows after the job.
    """
    staged = conform_collection(batch, collection.spec())
    accepted, refused = split_rejects(staged)
    refused.write.mode("overwrite").parquet(rejects_path)
    collection.append(accepted)
    if build_index and collection.centroids() is None:
        collection.build_index()
    return collection.rows().select(*COLLECTION_FIELDS)


def published_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a data folder's embedded batch into its stored collection."""
    coll = _stored_collection(spark, data_dir, "publish_collection")
    batch = read_table(spark, data_dir, "article_vectors")
    return publish_collection_job(spark, batch, coll, coll.root.rsplit("/", 1)[0] + "/rejects")


def loaded_collection(spark: SparkSession, data_dir: str, times: int = 1) -> DataFrame:
    """Append the accepted embedded rows to the stored collection (``times``
    loads of the same batch) and return the whole collection."""
    coll = _stored_collection(spark, data_dir, "load_collection")
    batch = read_table(spark, data_dir, "article_vectors")
    for _ in range(times):
        accepted, _ = split_rejects(conform_collection(batch, coll.spec()))
        coll.append(accepted)
    return coll.rows().select(*COLLECTION_FIELDS)


def reloaded_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same batch twice; the second load must add nothing."""
    return loaded_collection(spark, data_dir, times=2)


def overwritten_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored collection's rows with the accepted batch rows; the
    refused ones are written with their reason next to the collection."""
    coll = _stored_collection(spark, data_dir, "overwrite_collection")
    batch = read_table(spark, data_dir, "article_vectors")
    accepted, refused = split_rejects(conform_collection(batch, coll.spec()))
    refused.write.parquet(coll.root.rsplit("/", 1)[0] + "/rejects")
    coll.overwrite(accepted)
    return coll.rows().select(*COLLECTION_FIELDS)


def indexed_collection_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted rows to the stored collection indexed with the stored
    centroids; each row sits in the list of its nearest centroid."""
    coll = _stored_collection(spark, data_dir, "append_indexed", indexed=True)
    batch = read_table(spark, data_dir, "article_vectors")
    accepted, _ = split_rejects(conform_collection(batch, coll.spec()))
    coll.append(accepted)
    return coll.rows().select(*COLLECTION_FIELDS, F.col("list_id").cast("int").alias("list_id"))


def update_collection_job(batch: DataFrame, collection: VectorCollection, rejects_path: str, merge_after: int = 50
                          ) -> DataFrame:
    """Bring re-embedded rows into a collection: replace the stored rows of their ids,
    add the others and leave all else as it is.

    Refused rows are written with their reason to ``rejects_path``; what is stored under
    their ids stays. Searches leave replaced rows out at once; after ``merge_after``
    loads the collection is written anew without them. Returns the collection's rows with
    ``outcome``: ``replaced``, ``added`` or ``kept``.
    """
    staged = materialize(conform_collection(batch, collection.spec()), "conformed_batch")
    accepted, refused = split_rejects(staged)
    refused.write.mode("overwrite").parquet(rejects_path)
    stored = collection.rows().select("id", F.lit("replaced").alias("_known"))
    outcomes = accepted.select("id").join(stored, "id", "left").select("id", F.coalesce("_known", F.lit("added")).alias("outcome"))
    outcomes = materialize(outcomes, "update_outcomes")
    collection.update(accepted)
    if len(collection.manifest()["loads"]) > merge_after:
        collection.merge()
    return collection.rows().join(outcomes, "id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("kept")))


def updated_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a data folder's stored collection, indexed with the stored centroids, with
    its embedded batch."""
    coll = _stored_collection(spark, data_dir, "update_collection", indexed=True)
    batch = read_table(spark, data_dir, "article_vectors")
    rows = update_collection_job(batch, coll, coll.root.rsplit("/", 1)[0] + "/rejects")
    return rows.select(*COLLECTION_FIELDS, "list_id", "outcome")


def split_collection_lists(spark: SparkSession, data_dir: str, times_average: float = 2.0) -> DataFrame:
    """Append a data folder's embedded batch to its stored, indexed collection, then split
    the lists that hold more than ``times_average`` as many rows as lists do on average.
    Every row with the list it was in and, if that was split, its part."""
    coll = _stored_collection(spark, data_dir, "split_lists", indexed=True)
    accepted, _ = split_rejects(conform_collection(read_table(spark, data_dir, "article_vectors"), coll.spec()))
    coll.append(accepted)
    before = coll.rows().select("id", "list_id")
    split = coll.split_full_lists(times_average * before.count() / coll.manifest()["nlist"])
    return before.join(split.select("id", "part"), "id", "left").select("id", "list_id", F.coalesce("part", F.lit("")).alias("part"))


def load_outcomes(batch: DataFrame, stored_ids: DataFrame, spec: CollectionSpec) -> DataFrame:
    """What a load does with each batch row: its refusal reason, or
    ``already_present`` for an accepted id the collection holds, or
    ``loaded``; counted per outcome."""
    staged = conform_collection(batch, spec)
    present = stored_ids.select("id").distinct().withColumn("_present", F.lit(True))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("_present"), F.lit("already_present"))
        .otherwise(F.lit("loaded"))
    )
    return (
        staged.join(present, "id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def publish_rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load_outcomes`` of a data folder's batch against its stored vectors."""
    return load_outcomes(
        read_table(spark, data_dir, "article_vectors"), read_table(spark, data_dir, "vector_store"), stored_spec()
    )


def distance_to_stored(batch: DataFrame, stored: DataFrame, dim: int = 768) -> DataFrame:
    """For batch rows whose id is stored: squared and plain L2 distance of the
    batch vector to the stored one (NULL for a NULL or wrong-size vector)."""
    s = stored.select("id", F.col("embedding").alias("_stored"))
    joined = batch.select("id", "embedding").join(s, "id")
    ok = F.col("embedding").isNotNull() & (F.size("embedding") == dim)
    d2 = F.when(ok, l2_distance("embedding", "_stored"))
    return joined.select("id", d2.alias("distance_sq"), F.sqrt(d2).alias("distance"))


def l2_distance_to_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distance_to_stored`` of a data folder's batch and stored vectors."""
    return distance_to_stored(read_table(spark, data_dir, "article_vectors"), read_table(spark, data_dir, "vector_store"))


__all__ = [
    "conformed_batch",
    "distance_to_stored",
    "dynamic_fields",
    "indexed_collection_after_append",
    "l2_distance_to_stored",
    "load_outcomes",
    "loaded_collection",
    "overwritten_collection",
    "publish_collection_job",
    "publish_rejects_summary",
    "published_collection",
    "reloaded_collection",
    "split_collection_lists",
    "stored_spec",
    "truncated_fields",
    "update_collection_job",
    "updated_collection",
]


# DuckDB SQL stating what the publishing queries return, over the tables as views.

def conformed_sql(source: str = "article_vectors", check_duplicates: bool = True) -> str:
    """SQL of ``conform_collection`` over a relation with the batch columns."""
    dup = "WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'duplicate_id'" if check_duplicates else ""
    return f"""
SELECT id, {_sql.cut_sql('title', 200)} AS title, {_sql.cut_sql('content_clean', 500)} AS content,
  embedding::FLOAT[] AS embedding,
  CASE WHEN id IS NULL THEN 'null_id'
       WHEN length(id) > 200 THEN 'id_too_long'
       {dup}
       WHEN title IS NULL THEN 'null_title'
       WHEN content_clean IS NULL THEN 'null_content'
       WHEN embedding IS NULL THEN 'null_embedding'
       WHEN len(embedding) <> 768 THEN 'wrong_dimension'
       WHEN NOT list_bool_and(list_transform(embedding::FLOAT[], lambda x: x IS NOT NULL AND isfinite(x)))
         THEN 'non_finite'
  END AS reason
FROM ({source})"""


_CONFORMED = conformed_sql("SELECT * FROM article_vectors")
TRUNCATED_FIELDS_SQL = (
    f"SELECT id, {_sql.cut_sql('title', 200)} AS title_cut, {_sql.cut_sql('content_clean', 500)} AS content_cut "
    "FROM article_vectors"
)
CONFORMED_BATCH_SQL = _CONFORMED
_LOADED = f"""
SELECT id, title, content, embedding FROM vector_store
UNION ALL
SELECT id, title, content, embedding FROM ({_CONFORMED}) c
WHERE reason IS NULL AND id NOT IN (SELECT id FROM vector_store)"""
LOADED_COLLECTION_SQL = _LOADED
OVERWRITTEN_COLLECTION_SQL = f"SELECT id, title, content, embedding FROM ({_CONFORMED}) WHERE reason IS NULL"
INDEXED_AFTER_APPEND_SQL = f"""
WITH l AS ({_LOADED}),
d AS (SELECT l.id, c.list_id, {_sql.sq_dist_sql('l.embedding', 'c.centroid')} AS dist FROM l, ivf_centroids c)
SELECT l.id, l.title, l.content, l.embedding, a.list_id::INT AS list_id FROM l JOIN
  (SELECT id, arg_min(list_id, (dist, list_id)) AS list_id FROM d GROUP BY id) a USING (id)"""
UPDATED_COLLECTION_SQL = f"""
WITH b AS (SELECT id, title, content, embedding FROM ({_CONFORMED}) WHERE reason IS NULL),
l AS (SELECT *, CASE WHEN id IN (SELECT id FROM vector_store) THEN 'replaced' ELSE 'added' END AS outcome FROM b
      UNION ALL SELECT id, title, content, embedding, 'kept' FROM vector_store WHERE id NOT IN (SELECT id FROM b)),
d AS (SELECT l.id, c.list_id, {_sql.sq_dist_sql('l.embedding', 'c.centroid')} AS dist FROM l, ivf_centroids c)
SELECT l.id, l.title, l.content, l.embedding, a.list_id::INT AS list_id, l.outcome FROM l JOIN
  (SELECT id, arg_min(list_id, (dist, list_id)) AS list_id FROM d GROUP BY id) a USING (id)"""
LOAD_OUTCOMES_SQL = f"""
SELECT CASE WHEN reason IS NOT NULL THEN reason
            WHEN id IN (SELECT id FROM vector_store) THEN 'already_present' ELSE 'loaded' END AS outcome,
       count(*)::BIGINT AS n_rows
FROM ({_CONFORMED}) GROUP BY outcome"""
DISTANCE_TO_STORED_SQL = f"""
SELECT a.id,
  CASE WHEN a.embedding IS NOT NULL AND len(a.embedding) = 768 THEN {_sql.sq_dist_sql('a.embedding', 's.embedding')}
  END AS distance_sq,
  sqrt(CASE WHEN a.embedding IS NOT NULL AND len(a.embedding) = 768
       THEN {_sql.sq_dist_sql('a.embedding', 's.embedding')} END) AS distance
FROM article_vectors a JOIN vector_store s USING (id)"""
STREAM_LOADED_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS _ord FROM ({conformed_sql(
    "SELECT * FROM article_vectors", check_duplicates=False)})),
firsts AS (SELECT id, arg_min(struct_pack(title := title, content := content, embedding := embedding), _ord) AS r
           FROM c WHERE reason IS NULL AND id NOT IN (SELECT id FROM vector_store) GROUP BY id)
SELECT id, title, content, embedding FROM vector_store
UNION ALL
SELECT id, r.title, r.content, r.embedding FROM firsts"""
