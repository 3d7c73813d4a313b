"""Inverted-file (IVF) index under L2 (Jégou et al., 2011), as Spark jobs.

Collection rows are clustered into lists around centroids; an approximate
search ranks the centroids for each query and scans only the rows of the
``nprobe`` nearest lists. The centroid table is small and of checked size
(at most ``MAX_CENTROIDS`` rows): it is broadcast to the tasks that assign
rows to lists and rank lists for queries. The rows themselves are never
broadcast; searching is an equi-join of queries and rows on the list id
(``knn.block_search``).
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.functions.vectors import l2_distance
from textvec.operators.knn import BLOCK_QUERIES, approx_sq_dist, block_search, nearest_in_block, scan_blocks, stack
from textvec.session import materialize

MAX_CENTROIDS = 4096
DEFAULT_NPROBE = 8


def default_nlist(n_rows: int, max_lists: int = 1024) -> int:
    """List count for ``n_rows`` rows: ``min(max_lists, max(1, floor(sqrt(n))))``."""
    return min(max_lists, max(1, math.isqrt(max(0, n_rows))))


def load_centroids(centroids: DataFrame, list_col: str = "list_id", vec_col: str = "centroid"):
    """Collect a centroid table (after checking its size) as ``(ids, matrix)``."""
    rows = centroids.select(list_col, vec_col).limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"centroid table has more than {MAX_CENTROIDS} rows")
    rows.sort(key=lambda r: r[0])
    ids = np.array([r[0] for r in rows], dtype=np.int64)
    mat = stack(r[1] for r in rows)
    return ids, mat


def _nearest_lists_udf(spark, ids: np.ndarray, mat: np.ndarray, n: int, as_array: bool):
    bc = spark.sparkContext.broadcast((ids, mat))
    out_type = T.ArrayType(T.IntegerType()) if as_array else T.IntegerType()

    @F.pandas_udf(out_type)
    def _nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cids, cmat = bc.value
        for vecs in batches:
            res: list = [None] * len(vecs)
            present = [i for i in range(len(vecs)) if vecs.iloc[i] is not None] if len(cids) else []
            for start in range(0, len(present), BLOCK_QUERIES):
                valid = present[start : start + BLOCK_QUERIES]
                query, near, _ = nearest_in_block(stack(vecs.iloc[valid]), cmat, cids, n)
                begins = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else query
                for i, picked in zip(query[begins], np.split(cids[near], begins[1:])):
                    res[valid[i]] = picked.tolist() if as_array else int(picked[0])
            yield pd.Series(res, dtype=object)

    return _nearest


def assign_lists(df: DataFrame, centroids: DataFrame, vec_col: str = "embedding", out: str = "list_id",
                 list_col: str = "list_id", centroid_col: str = "centroid") -> DataFrame:
    """Append ``out``: the list of the nearest centroid (sum of squared
    differences in double, ties to the smaller list id). No retraining."""
    ids, mat = load_centroids(centroids, list_col, centroid_col)
    udf = _nearest_lists_udf(df.sparkSession, ids, mat, 1, as_array=False)
    return df.withColumn(out, udf(F.col(vec_col).cast("array<double>")))


def nearest_lists(queries: DataFrame, centroids: DataFrame, nprobe: int, vec_col: str = "query_vector",
                  list_col: str = "list_id", centroid_col: str = "centroid") -> Column:
    """The ``nprobe`` lists whose centroids are nearest a query, nearest first, as an array."""
    ids, mat = load_centroids(centroids, list_col, centroid_col)
    udf = _nearest_lists_udf(queries.sparkSession, ids, mat, max(1, nprobe), as_array=True)
    return udf(F.col(vec_col).cast("array<double>"))


def probe_lists(queries: DataFrame, centroids: DataFrame, nprobe: int = DEFAULT_NPROBE,
                vec_col: str = "query_vector", out: str = "list_id", list_col: str = "list_id",
                centroid_col: str = "centroid", rank_col: str | None = None) -> DataFrame:
    """One row per (query, probed list): the ``nprobe`` lists whose centroids
    are nearest the query, ties to the smaller list id; ``rank_col`` numbers
    them from 1, nearest first."""
    lists = nearest_lists(queries, centroids, nprobe, vec_col, list_col, centroid_col)
    if rank_col is None:
        return queries.withColumn(out, F.explode(lists))
    return queries.select("*", F.posexplode(lists).alias("_pos", out)).withColumn(
        rank_col, (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def recall_by_nprobe(
    indexed_rows: DataFrame,
    centroids: DataFrame,
    queries: DataFrame,
    exact_hits: DataFrame,
    nprobes: list[int],
    k: int = 10,
    query_key: str = "request_id",
    query_vec: str = "query_vector",
) -> DataFrame:
    """Mean recall@k of the inverted-file search against exact hits, for
    each ``nprobe``, in one search pass: each query's best ``k`` are kept per
    probed list (up to the largest ``nprobe``) and merged per ``nprobe``."""
    rows = indexed_rows.select(
        F.col("list_id").alias("_list"), F.col("id").alias("_id"), F.col("id").alias("_sort"), F.col("embedding").alias("_v")
    )
    q = queries.select(F.col(query_key).alias("_q"), F.col(query_vec).cast("array<double>").alias("_qv"))
    q = materialize(q.withColumn("_lists", nearest_lists(q, centroids, max(nprobes), vec_col="_qv")), "probed_lists")
    per_list = scan_blocks(rows, q, k, per_list=True)
    ranks = q.select("_q", F.posexplode("_lists").alias("_pos", "_list")).select("_q", "_list", (F.col("_pos") + 1).alias("_crank"))
    levels = F.array(*[F.lit(int(n)) for n in sorted(set(nprobes))])
    # A list probed at centroid rank c counts for every nprobe >= c.
    cand = per_list.join(ranks, ["_q", "_list"]).withColumn(
        "nprobe", F.explode(F.filter(levels, lambda n: n >= F.col("_crank")))
    )
    w = Window.partitionBy("_q", "nprobe").orderBy(F.col("distance").asc(), F.col("_sort").asc())
    approx = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("_q", "nprobe", "_id")
    exact = exact_hits.select(F.col(query_key).alias("_q"), F.col("id").alias("_id"))
    n_exact = exact.groupBy("_q").agg(F.count(F.lit(1)).alias("_n"))
    found = approx.join(exact, ["_q", "_id"]).groupBy("_q", "nprobe").agg(F.count(F.lit(1)).alias("_found"))
    per_query = (
        n_exact.withColumn("nprobe", F.explode(levels))
        .join(found, ["_q", "nprobe"], "left")
        .select("nprobe", (F.coalesce(F.col("_found"), F.lit(0)) / F.col("_n")).alias("recall"))
    )
    return per_query.groupBy("nprobe").agg(F.avg("recall").alias("mean_recall"))


def ivf_search(
    indexed_rows: DataFrame,
    centroids: DataFrame,
    queries: DataFrame,
    k: int = 10,
    nprobe: int = DEFAULT_NPROBE,
    id_col: str = "id",
    vec_col: str = "embedding",
    list_col: str = "list_id",
    query_key: str = "request_id",
    query_vec: str = "query_vector",
) -> DataFrame:
    """Approximate k nearest rows per query scanning only the ``nprobe``
    nearest lists: ``(query_key, rank, id, distance)``. Distances are exact;
    recall depends on ``nprobe``, and probing every list equals exact search."""
    rows = indexed_rows.select(
        F.col(list_col).alias("_list"), F.col(id_col).alias("_id"), F.col(vec_col).cast("array<double>").alias("_v")
    )
    q = queries.select(F.col(query_key).alias("_q"), F.col(query_vec).cast("array<double>").alias("_qv"))
    probes = probe_lists(q, centroids, nprobe, vec_col="_qv", out="_list", list_col=list_col)
    hits = block_search(rows, probes.select("_q", "_qv", "_list"), k)
    return hits.select(F.col("_q").alias(query_key), "rank", F.col("_id").alias(id_col), "distance")


def _centroid_frame(spark, ids, centers) -> DataFrame:
    schema = T.StructType(
        [T.StructField("list_id", T.IntegerType(), False), T.StructField("centroid", T.ArrayType(T.DoubleType()))]
    )
    return spark.createDataFrame([(int(i), [float(x) for x in c]) for i, c in zip(ids, centers)], schema)


def build_ivf_index(
    df: DataFrame,
    nlist: int | None = None,
    seed: int = 42,
    id_col: str = "id",
    vec_col: str = "embedding",
    max_iter: int = 50,
    max_lists: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors into inverted lists with k-means under squared L2.

    Returns ``(centroids, assigned)``: ``centroids(list_id, centroid)`` and
    the input with ``list_id``. ``nlist`` defaults to ``default_nlist(rows)``;
    with one list every row is in list 0 and no clustering runs. After
    k-means, the centroids are set to the mean of the rows assigned to them by
    the exact nearest-centroid rule, and rows are assigned again, so each row
    sits in the list of its nearest stored centroid. Without rows there are no
    centroids.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    spark = df.sparkSession
    if df.isEmpty():
        return _centroid_frame(spark, [], []), df.withColumn("list_id", F.lit(0))
    if nlist is None:
        nlist = default_nlist(df.count(), max_lists)
    if not 1 <= nlist <= MAX_CENTROIDS:
        raise ValueError(f"an index has 1 to {MAX_CENTROIDS} lists, not {nlist}")
    vecs = df.select(F.col(vec_col).cast("array<double>").alias("v"))
    if nlist == 1:
        mean = vecs.select(Summarizer.mean(array_to_vector("v")).alias("m")).first()["m"]
        centroids = _centroid_frame(spark, [0], [mean.toArray()])
        return centroids, df.withColumn("list_id", F.lit(0))

    # k-means passes over the vectors once per iteration; it keeps them in
    # memory itself and reads lost parts again from the written table.
    feats = materialize(vecs.select(array_to_vector("v").alias("features")), "training_vectors")
    model = KMeans(k=nlist, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(feats)
    centers = [np.asarray(c, dtype=np.float64) for c in model.clusterCenters()]
    ids = list(range(len(centers)))
    first = _centroid_frame(spark, ids, centers)
    assigned = assign_lists(vecs, first, vec_col="v")
    means = (
        assigned.groupBy("list_id")
        .agg(Summarizer.mean(array_to_vector("v")).alias("m"))
        .limit(MAX_CENTROIDS + 1)
        .collect()
    )
    for r in means:
        centers[r["list_id"]] = r["m"].toArray()
    centroids = _centroid_frame(spark, ids, centers)
    return centroids, assign_lists(df, centroids, vec_col=vec_col)


def list_bounds(indexed_rows: DataFrame, centroids: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Per list: its centroid, row count and radius (largest distance of a
    row to the centroid), from one aggregation over the rows."""
    cents = centroids.select(F.col("list_id").cast("int").alias("list_id"),
                             F.col("centroid").cast("array<double>").alias("centroid"))
    # The centroid table is size-checked by load_centroids before any use.
    load_centroids(cents)
    joined = indexed_rows.select(F.col("list_id").cast("int").alias("list_id"), vec_col).join(
        F.broadcast(cents), "list_id"
    )
    stats = joined.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(l2_distance(vec_col, "centroid", squared=False)).alias("radius"),
    )
    return cents.join(stats, "list_id")


def _bounded_probes_udf(spark, ids, mat, radius, sizes, k: int):
    """Lists a query must scan for an exact top ``k``: with ``d`` the distance
    to a centroid and ``r`` the list radius, any ``k`` rows of the lists with
    the smallest ``d + r`` lie within ``U``; a list with ``d - r > U`` holds no
    row nearer than ``U`` and is skipped."""
    bc = spark.sparkContext.broadcast((ids, mat, radius, sizes))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _probes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cids, cmat, rad, cnt = bc.value
        for vecs in batches:
            res: list = [None] * len(vecs)
            valid = [i for i in range(len(vecs)) if vecs.iloc[i] is not None]
            if valid and len(cids):
                q = stack(vecs.iloc[valid])
                d2, margin = approx_sq_dist(q, cmat)
                d = np.sqrt(np.maximum(d2, 0.0))
                for row, i in enumerate(valid):
                    upper = d[row] + rad
                    order = np.argsort(upper, kind="stable")
                    reach = np.searchsorted(np.cumsum(cnt[order]), k)
                    bound = upper[order[min(reach, len(order) - 1)]]
                    slack = 1e-6 * (1.0 + bound) + np.sqrt(margin[row])
                    res[i] = cids[d[row] - rad <= bound + slack].tolist()
            yield pd.Series(res, dtype=object)

    return _probes


def pruned_knn(
    indexed_rows: DataFrame,
    centroids: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "id",
    vec_col: str = "embedding",
    query_key: str = "request_id",
    query_vec: str = "query_vector",
    exclude_self: bool = False,
    sort_col: str | None = None,
) -> DataFrame:
    """Exact k nearest rows per query over rows grouped in lists, scanning
    only the lists that distance bounds cannot rule out. The result equals a
    full scan; how much is skipped depends on how tight the lists are."""
    bounds = list_bounds(indexed_rows, centroids, vec_col).orderBy("list_id").collect()
    ids = np.array([r["list_id"] for r in bounds], dtype=np.int64)
    mat = stack(r["centroid"] for r in bounds)
    radius = np.array([r["radius"] for r in bounds], dtype=np.float64)
    sizes = np.array([r["n_rows"] for r in bounds], dtype=np.int64)
    need = k + 1 if exclude_self else k
    udf = _bounded_probes_udf(queries.sparkSession, ids, mat, radius, sizes, need)
    rows = indexed_rows.select(
        F.col("list_id").alias("_list"),
        F.col(id_col).alias("_id"),
        F.col(sort_col or id_col).alias("_sort"),
        F.col(vec_col).alias("_v"),
    )
    q = queries.select(F.col(query_key).alias("_q"), F.col(query_vec).cast("array<double>").alias("_qv"))
    hits = scan_blocks(rows, q.withColumn("_lists", udf(F.col("_qv"))), k, exclude_self=exclude_self)
    return hits.select(F.col("_q").alias(query_key), "rank", F.col("_id").alias(id_col), "distance")


def sample_centroids(df: DataFrame, nlist: int, vec_col: str = "embedding", id_col: str = "id") -> DataFrame:
    """A quick coarse quantizer: ``nlist`` rows chosen by hash order (a
    distributed top-n, bounded by ``nlist``) serve as centroids."""
    picked = (
        df.select(F.xxhash64(F.col(id_col)).alias("_h"), F.col(vec_col).cast("array<double>").alias("centroid"))
        .orderBy("_h")
        .limit(nlist)
    )
    return picked.select(
        (F.row_number().over(Window.orderBy("_h")) - 1).cast("int").alias("list_id"), "centroid"
    )
