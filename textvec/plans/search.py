"""Searching the vector collection with whole tables of logged requests.

A request is searchable when it was made with the collection's encoder and
carries a valid vector (768 finite numbers). Searches are k-nearest joins
(``operators.knn``); payload fields are attached after ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textvec.functions.vectors import EMBEDDING_DIM, all_finite, is_valid_vector
from textvec.operators.collection import CollectionSpec, VectorCollection, conform_collection, load_collection
from textvec.operators.inference import embed_text
from textvec.operators.ivf import ivf_search
from textvec.operators.knn import knn_join, nearest_top_k, pairs_within
from textvec.operators.models import HashingEncoder
from textvec.operators.rows import split_rejects
from textvec.plans import _sql
from textvec.plans.articles import embed_articles, search_texts
from textvec.plans.publish import CONFORMED_BATCH_SQL, STORED_ENCODER, conformed_sql
from textvec.session import materialize, run_dir
from textvec.sources.tables import read_table

#: Names of fields, or a type for each name.
OutputFields = Sequence[str] | Mapping[str, str]
HIT_TYPE = "array<struct<id:string,distance:double,title:string,content:string>>"


def request_problem(encoder: str | None = STORED_ENCODER, dim: int = EMBEDDING_DIM) -> Column:
    """Why a logged request cannot be searched, or NULL: ``encoder_mismatch``
    (encoder NULL or not ``encoder``), ``null_vector``, ``wrong_dimension``,
    ``non_finite``. Query text plays no part in vector search."""
    v = F.col("query_vector")
    expr = F.when(v.isNull(), F.lit("null_vector")).when(F.size(v) != dim, F.lit("wrong_dimension")).when(
        ~all_finite(v), F.lit("non_finite")
    )
    if encoder is not None:
        expr = F.when(~F.coalesce(F.col("encoder") == encoder, F.lit(False)), F.lit("encoder_mismatch")).otherwise(
            expr
        )
    return expr


def requests_once(search_log: DataFrame) -> DataFrame:
    """One row per request id (repeated deliveries are identical copies)."""
    return search_log.dropDuplicates(["request_id"])


def searchable_requests(search_log: DataFrame, encoder: str | None = STORED_ENCODER) -> DataFrame:
    """Distinct requests that can be searched (``request_problem`` is NULL)."""
    return requests_once(search_log).where(request_problem(encoder).isNull())


def query_rejects(search_log: DataFrame, encoder: str | None = STORED_ENCODER) -> DataFrame:
    """Distinct requests that cannot be searched, with the first reason."""
    staged = requests_once(search_log).select("request_id", request_problem(encoder).alias("reason"))
    return staged.where(F.col("reason").isNotNull())


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_store")


def query_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_rejects`` of a data folder's search log."""
    return query_rejects(_log(spark, data_dir))


def first_valid_query_vector(search_log: DataFrame) -> list[float] | None:
    """The vector of the valid request with the smallest request id."""
    row = (
        search_log.where(is_valid_vector("query_vector"))
        .orderBy("request_id")
        .select("query_vector")
        .first()
    )
    return None if row is None else list(row[0])


def nearest_to_first_request(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stored rows nearest the first valid logged query vector."""
    vector = first_valid_query_vector(_log(spark, data_dir))
    if vector is None:
        return spark.createDataFrame([], "rank int, id string, distance double")
    return nearest_top_k(_store(spark, data_dir), vector, k)


def knn_all_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Exact ``k`` nearest stored rows for every request with a valid vector
    (any encoder)."""
    queries = searchable_requests(_log(spark, data_dir), encoder=None)
    return knn_join(_store(spark, data_dir), queries, k)


def searchable_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Exact hits of the requests made with the collection's encoder."""
    return knn_join(_store(spark, data_dir), searchable_requests(_log(spark, data_dir)), k)


def search_response(requests: DataFrame, hits: DataFrame, payload: DataFrame) -> DataFrame:
    """One record per request: its query text and its hits in rank order
    (``id, distance, title, content``), an empty list when it has none. Hits
    per request are bounded by k, so collecting them per request is safe."""
    ranked = hits.join(payload.select("id", "title", "content"), "id")
    grouped = ranked.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "distance", "title", "content"))).alias("_h")
    )
    hit_list = F.transform(
        F.col("_h"),
        lambda h: F.struct(
            h["id"].alias("id"), h["distance"].alias("distance"), h["title"].alias("title"),
            h["content"].alias("content")
        ),
    )
    once = requests.select("request_id", "query")
    return once.join(grouped, "request_id", "left").select(
        "request_id", "query", F.coalesce(hit_list, F.array().cast(HIT_TYPE)).alias("hits")
    )


def response_json(responses: DataFrame) -> DataFrame:
    """The JSON body of each response: ``{query, results: [[id, distance,
    title, content], ...]}``. Missing values are written as null."""

    def text(value):  # JSON of one value, null included
        return F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", 1)

    rows = F.transform("hits", lambda h: F.concat(
        F.lit("["), F.concat_ws(",", text(h["id"]), text(h["distance"]), text(h["title"]), text(h["content"])), F.lit("]")))
    body = F.concat(F.lit('{"query":'), text(F.col("query")), F.lit(',"results":['), F.array_join(rows, ","), F.lit("]}"))
    return responses.select("request_id", body.alias("json"))


def search_responses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Responses to every logged request against the stored vectors; the JSON
    bodies are written next to the run as a side output."""
    log = _log(spark, data_dir)
    store = _store(spark, data_dir)
    hits = knn_join(store, searchable_requests(log), k)
    # Staged once, so the JSON side output and the returned records come
    # from a single search.
    responses = materialize(search_response(requests_once(log), hits, store), "search_response")
    response_json(responses).write.mode("overwrite").parquet(f"{run_dir(spark, 'search_response')}/json")
    return responses


def search_volume_by_window(search_log: DataFrame, minutes: int = 10) -> DataFrame:
    """Requests and distinct non-NULL query texts per aligned window of
    receipt time (UTC); a request delivered twice counts once."""
    once = requests_once(search_log.select("request_id", "received_at", "query"))
    return (
        once.groupBy(F.window("received_at", f"{minutes} minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("query").alias("n_queries"))
        .select(F.col("w.start").alias("window_start"), "n_requests", "n_queries")
    )


def search_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``search_volume_by_window`` of a data folder's search log."""
    return search_volume_by_window(_log(spark, data_dir))


def hit_popularity(hits: DataFrame) -> DataFrame:
    """Per returned row: how many requests' hit lists hold it and its best rank."""
    return hits.groupBy("id").agg(F.count_distinct("request_id").alias("n_requests"), F.min("rank").alias("best_rank"))


def search_hit_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hit_popularity`` of the exact hits of all searchable requests."""
    return hit_popularity(searchable_hits(spark, data_dir))


def related_rows(collection: DataFrame, k: int = 10) -> DataFrame:
    """For every collection row, its ``k`` nearest other rows."""
    q = collection.select(F.col("id").alias("_qid"), F.col("embedding").alias("_qvec"))
    hits = knn_join(collection, q, k, query_key="_qid", query_vec="_qvec", exclude_self=True, share_vectors=False)
    return hits.select(F.col("_qid").alias("id"), "rank", F.col("id").alias("neighbor_id"), "distance")


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten related stored rows for every stored row."""
    return related_rows(_store(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str, max_sq_dist: float = 0.01) -> DataFrame:
    """Pairs of stored rows whose vectors are equal or nearly so."""
    return pairs_within(_store(spark, data_dir), max_sq_dist)


def staged_query_embeddings(search_log: DataFrame, encoder) -> tuple[DataFrame, DataFrame]:
    """Embed each distinct request's raw text (no template, not trimmed): the embedded
    requests, and the rejected ones with their reason (blank and NULL texts, and those
    the encoder fails on). The model runs once; its output is staged as Parquet."""
    texts, blank = search_texts(search_log)
    embedded = materialize(embed_text(texts, encoder, "query", error="_err"), "query_embeddings")
    kept = embedded.where(F.col("_err").isNull()).select("request_id", "embedding")
    failed = embedded.where(F.col("_err").isNotNull()).select("request_id", F.col("_err").alias("reason"))
    return kept, blank.select("request_id", "reason").unionByName(failed)


def query_embeddings(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Embeddings of a data folder's logged query texts; rejected requests
    are written with their reason next to the run."""
    kept, rejected = staged_query_embeddings(_log(spark, data_dir), encoder or HashingEncoder())
    rejected.write.parquet(f"{run_dir(spark, 'embed_queries')}/rejects")
    return kept


class EncoderMismatch(ValueError):
    """A search was made with another encoder than the collection's."""


def search_vectors(collection: VectorCollection, queries: DataFrame, k: int = 10, nprobe: int | None = 8,
                   output_fields: OutputFields = ("title", "content")) -> DataFrame:
    """The ``k`` rows of a collection nearest each query (request_id, query_vector), with
    the asked fields (``VectorCollection.payload``), attached after ranking. Scans the
    ``nprobe`` nearest lists if the collection has an index; exact without one, or if
    ``nprobe`` is None."""
    rows, centroids = collection.rows(), collection.centroids()
    if centroids is None or nprobe is None:
        hits = knn_join(rows.select("id", "embedding"), queries, k)
    else:
        hits = ivf_search(rows, centroids, queries, k, nprobe)
    names = [name for name in output_fields if name != "id"]
    return hits.join(collection.payload(output_fields), "id").select("request_id", "rank", "id", "distance", *[F.col(f"`{n}`") for n in names])


def search_logged_requests(collection: VectorCollection, search_log: DataFrame, rejects_path: str, k: int = 10,
                           nprobe: int | None = 8, output_fields: OutputFields = ("title", "content")) -> DataFrame:
    """``search_vectors`` for each logged request once. Requests that cannot be searched are
    written with their reason to ``rejects_path``."""
    encoder = collection.manifest()["encoder"]
    query_rejects(search_log, encoder).write.mode("overwrite").parquet(rejects_path)
    queries = searchable_requests(search_log, encoder).select("request_id", "query_vector")
    return search_vectors(collection, queries, k, nprobe, output_fields)


def open_collection_search(spark: SparkSession, data_dir: str, output_fields: OutputFields = ("title", "brand_bame_list")
                           ) -> DataFrame:
    """Load a data folder's embedded batch into a new open collection, which keeps the
    columns it does not declare, and answer the logged requests with any of them."""
    base = run_dir(spark, "open_collection")
    spec = CollectionSpec(name=f"open_articles_{STORED_ENCODER}", encoder=STORED_ENCODER, dynamic_fields=True)
    coll, refused = load_collection(read_table(spark, data_dir, "article_vectors"), f"{base}/collection", spec)
    refused.drop("dynamic").write.parquet(f"{base}/refused_rows")
    return search_logged_requests(coll, _log(spark, data_dir), f"{base}/refused_requests", output_fields=output_fields)


def semantic_search(collection: VectorCollection, requests: DataFrame, encoder, k: int = 10,
                    nprobe: int | None = 8, rejects_path: str | None = None,
                    output_fields: OutputFields = ("title", "content")) -> DataFrame:
    """Text in, ranked ``(request_id, rank, id, distance)`` and the asked fields
    out: embed the request texts with ``encoder`` (refused as a whole when it
    is not the collection's), search exactly, or over the index when there is
    one, and attach the stored payload after ranking. Requests that cannot
    be embedded (blank text) are written with their reason to
    ``rejects_path``."""
    recorded = collection.manifest()["encoder"]
    if getattr(encoder, "name", None) != recorded:
        raise EncoderMismatch(f"collection holds {recorded} vectors, search uses {getattr(encoder, 'name', None)}")
    queries, rejected = staged_query_embeddings(requests, encoder)
    if rejects_path is not None:
        rejected.write.mode("overwrite").parquet(rejects_path)
    queries = queries.select("request_id", F.col("embedding").alias("query_vector"))
    return search_vectors(collection, queries, k, nprobe, output_fields)


def semantic_search_job(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Build a collection from a data folder's articles with ``encoder`` and
    answer its logged search texts against it."""
    encoder = encoder or HashingEncoder()
    spec = CollectionSpec(name=f"articles_{encoder.name}", encoder=encoder.name)
    base = run_dir(spark, "semantic_search")
    root = f"{base}/collection"
    coll = VectorCollection.create(spark, root, spec)
    embedded = materialize(embed_articles(read_table(spark, data_dir, "articles"), encoder), "embedded_articles")
    embedded = embedded.where(F.col("reason").isNull())
    accepted, _ = split_rejects(conform_collection(embedded, spec))
    coll.append(accepted)
    return semantic_search(coll, _log(spark, data_dir), encoder, rejects_path=f"{base}/rejects")



# DuckDB SQL stating what the search queries return, over the tables as views.

_VALID_REQUESTS = (
    f"SELECT DISTINCT request_id, query_vector FROM search_log WHERE {_sql.valid_vector_sql('query_vector')}"
)
_SEARCHABLE = (
    "SELECT DISTINCT request_id, query_vector FROM search_log WHERE encoder = 'roformer_sim_base' AND "
    + _sql.valid_vector_sql("query_vector")
)


def _knn_sql(queries: str, k: int = 10) -> str:
    return f"""
WITH q AS ({queries}),
d AS (SELECT q.request_id, v.id, {_sql.sq_dist_sql('v.embedding', 'q.query_vector')} AS distance
      FROM q, vector_store v),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank FROM d)
SELECT request_id, rank::INT AS rank, id, distance FROM r WHERE rank <= {k}"""


KNN_ALL_REQUESTS_SQL = _knn_sql(_VALID_REQUESTS)
SEARCHABLE_HITS_SQL = _knn_sql(_SEARCHABLE)
NEAREST_TO_FIRST_REQUEST_SQL = f"""
WITH q AS (SELECT query_vector FROM search_log WHERE {_sql.valid_vector_sql('query_vector')}
           ORDER BY request_id LIMIT 1),
d AS (SELECT v.id, {_sql.sq_dist_sql('v.embedding', 'q.query_vector')} AS distance FROM q, vector_store v)
SELECT row_number() OVER (ORDER BY distance, id)::INT AS rank, id, distance FROM d
ORDER BY distance, id LIMIT 10"""
QUERY_REJECTS_SQL = f"""
SELECT request_id, CASE WHEN encoder IS NULL OR encoder <> 'roformer_sim_base' THEN 'encoder_mismatch'
  WHEN query_vector IS NULL THEN 'null_vector' WHEN len(query_vector) <> 768 THEN 'wrong_dimension'
  ELSE 'non_finite' END AS reason
FROM (SELECT DISTINCT request_id, encoder, query_vector FROM search_log)
WHERE NOT coalesce(encoder = 'roformer_sim_base' AND {_sql.valid_vector_sql('query_vector')}, false)"""
SEARCH_VOLUME_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTES, received_at::TIMESTAMP) AS window_start,
  count(*)::BIGINT AS n_requests, count(DISTINCT query)::BIGINT AS n_queries
FROM (SELECT DISTINCT request_id, received_at, query FROM search_log) GROUP BY window_start"""
HIT_POPULARITY_SQL = (
    f"SELECT id, count(DISTINCT request_id)::BIGINT AS n_requests, min(rank)::INT AS best_rank "
    f"FROM ({SEARCHABLE_HITS_SQL}) GROUP BY id"
)
RELATED_ROWS_SQL = f"""
WITH d AS (SELECT a.id, b.id AS neighbor_id, {_sql.sq_dist_sql('b.embedding', 'a.embedding')} AS distance
           FROM vector_store a, vector_store b WHERE a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id) AS rank FROM d)
SELECT id, rank::INT AS rank, neighbor_id, distance FROM r WHERE rank <= 10"""
NEAR_DUPLICATES_SQL = f"""
SELECT * FROM (SELECT a.id AS id_a, b.id AS id_b, {_sql.sq_dist_sql('a.embedding', 'b.embedding')} AS distance_sq
FROM vector_store a, vector_store b WHERE a.id < b.id) WHERE distance_sq <= 0.01"""
_QUERY_EMB = _sql.hash_embed_ctes(
    "SELECT DISTINCT request_id, query FROM search_log WHERE NOT " + _sql.blank_sql("query"), "query"
)
QUERY_EMBEDDINGS_SQL = "WITH " + _QUERY_EMB + "SELECT request_id, embedding FROM _emb"
SEARCH_RESPONSES_SQL = f"""
WITH h AS ({SEARCHABLE_HITS_SQL}),
p AS (SELECT h.request_id, h.rank, h.id, h.distance, v.title, v.content FROM h JOIN vector_store v USING (id)),
r AS (SELECT DISTINCT request_id, query FROM search_log)
SELECT r.request_id, r.query,
  coalesce(list(struct_pack(id := p.id, distance := p.distance, title := p.title, content := p.content)
                ORDER BY p.rank) FILTER (WHERE p.id IS NOT NULL),
           []::STRUCT(id VARCHAR, distance DOUBLE, title VARCHAR, content VARCHAR)[]) AS hits
FROM r LEFT JOIN p USING (request_id) GROUP BY r.request_id, r.query"""


OPEN_COLLECTION_SEARCH_SQL = f"""
WITH q AS ({_SEARCHABLE}), c AS (SELECT * FROM ({CONFORMED_BATCH_SQL}) WHERE reason IS NULL),
d AS (SELECT q.request_id, c.id, c.title, {_sql.sq_dist_sql('c.embedding', 'q.query_vector')} AS distance FROM q, c),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank FROM d)
SELECT request_id, rank::INT AS rank, r.id, distance, r.title, a.brand_bame_list
FROM r JOIN article_vectors a ON a.id = r.id WHERE rank <= 10"""


def _semantic_search_sql() -> str:
    from textvec.plans.articles import _DEDUPED

    docs = _sql.hash_embed_ctes(_DEDUPED, _sql.titled_text_sql())
    queries = (
        _QUERY_EMB.replace("_src", "_qsrc").replace("_tok", "_qtok").replace("_hv", "_qhv").replace("_sl", "_qsl")
        .replace("_nm", "_qnm").replace("_emb", "_qemb")
    )
    return f"""
WITH {docs}, {queries},
coll AS (SELECT * FROM ({conformed_sql("SELECT * FROM _emb")}) WHERE reason IS NULL),
d AS (SELECT q.request_id, c.id, c.title, c.content, {_sql.sq_dist_sql('c.embedding', 'q.embedding')} AS distance
      FROM _qemb q, coll c),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank FROM d)
SELECT request_id, rank::INT AS rank, id, distance, title, content FROM r WHERE rank <= 10"""


SEMANTIC_SEARCH_SQL = _semantic_search_sql()
