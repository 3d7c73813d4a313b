"""k-nearest search, range pairs and the inverted-file index against brute force."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from textvec.functions.vectors import l2_distance
from textvec.operators.ivf import assign_lists, build_ivf_index, ivf_search, recall_by_nprobe
from textvec.operators import knn
from textvec.operators.knn import exact_sq_dist, knn_join, nearest_in_block, nearest_top_k, pairs_within


def make_rows(n, dim, seed, dup_every=7):
    rng = np.random.default_rng(seed)
    vecs = rng.standard_normal((n, dim)).astype(np.float32)
    for i in range(0, n, dup_every):  # repeated vectors give tied distances
        if i + 1 < n:
            vecs[i + 1] = vecs[i]
    ids = [str(rng.integers(0, 10**6)) + f"-{i}" for i in range(n)]
    return ids, vecs


def brute(ids, vecs, queries, k, exclude_self=False, qids=None):
    out = {}
    for qi, q in enumerate(queries):
        d = exact_sq_dist(np.asarray(q, dtype=np.float64), vecs.astype(np.float64))
        order = sorted(range(len(ids)), key=lambda j: (d[j], ids[j]))
        if exclude_self:
            order = [j for j in order if ids[j] != qids[qi]]
        out[qi] = [(ids[j], float(d[j])) for j in order[:k]]
    return out


@pytest.fixture(scope="module")
def collection(spark):
    ids, vecs = make_rows(300, 16, 1)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vecs)], "id string, embedding array<float>")
    return ids, vecs, df


def test_knn_join_matches_brute_force_with_small_cells(spark, collection):
    ids, vecs, df = collection
    rng = np.random.default_rng(2)
    queries = rng.standard_normal((40, 16))
    queries[5] = queries[4]  # a repeated query vector is searched once
    qdf = spark.createDataFrame([(int(i), q.tolist()) for i, q in enumerate(queries)],
                                "request_id long, query_vector array<double>")
    got = knn_join(df, qdf, 10, block_rows=37, block_queries=6).collect()
    want = brute(ids, vecs, queries, 10)
    by_q = {}
    for r in got:
        by_q.setdefault(r["request_id"], []).append((r["rank"], r["id"], r["distance"]))
    assert set(by_q) == set(want)
    for q, hits in by_q.items():
        assert [(i, d) for _, i, d in sorted(hits)] == want[q]


def test_exact_search_shuffles_hits_but_no_vectors(spark, collection):
    _, _, df = collection
    q = df.select(F.col("id").alias("qid"), F.col("embedding").alias("qv"))
    hits = knn_join(df, q, 3, query_key="qid", query_vec="qv", exclude_self=True, share_vectors=False)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan or "CartesianProduct" in plan
    assert "CoGroup" not in plan  # which shuffles each vector to every block of the other side


def test_many_neighbours_of_many_queries_need_bounded_memory():
    rng = np.random.default_rng(4)
    queries, rows = rng.standard_normal((600, 256)), rng.standard_normal((128, 256))
    tracemalloc.start()
    query, row, distance = nearest_in_block(queries, rows, np.arange(128), 128)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(query) == 600 * 128 and sorted(row[:128]) == list(range(128)) and (np.diff(distance[:128]) >= 0).all()
    assert peak < 60_000_000  # all differences at once are 157 MB


def test_distances_equal_the_native_expression(spark, collection):
    ids, vecs, df = collection
    q = np.random.default_rng(3).standard_normal(16)
    qdf = spark.createDataFrame([(0, q.tolist())], "request_id long, query_vector array<double>")
    hits = knn_join(df, qdf, 5)
    native = hits.join(df, "id").join(qdf, "request_id").select(
        "distance", l2_distance("embedding", "query_vector").alias("d2")
    )
    assert all(r["distance"] == r["d2"] for r in native.collect())


def test_fewer_rows_than_k(spark):
    df = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [1.0, 0.0]), ("c", [1.0, 0.0])],
                               "id string, embedding array<float>")
    top = nearest_top_k(df, [1.0, 0.0], k=10).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, "b"), (2, "c"), (3, "a")]


def test_related_rows_exclude_self(spark, collection):
    ids, vecs, df = collection
    q = df.select(F.col("id").alias("qid"), F.col("embedding").alias("qv"))
    got = knn_join(df, q, 3, query_key="qid", query_vec="qv", exclude_self=True, share_vectors=False,
                   block_rows=50, block_queries=40).collect()
    want = brute(ids, vecs, vecs, 3, exclude_self=True, qids=ids)
    pos = {i: n for n, i in enumerate(ids)}
    for r in got:
        assert want[pos[r["qid"]]][r["rank"] - 1] == (r["id"], r["distance"])
    assert len(got) == 3 * len(ids)


def test_pairs_within_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 8)).astype(np.float32) * 0.2
    vecs = np.concatenate([base, base[:10] + 0.01, base[:3]])  # near and exact copies
    ids = [f"r{i:03d}" for i in range(len(vecs))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vecs)], "id string, embedding array<float>")
    want = {}
    v64 = vecs.astype(np.float64)
    for a in range(len(ids)):
        for b in range(a + 1, len(ids)):
            d = float(exact_sq_dist(v64[a], v64[b:b + 1])[0])
            if d <= 0.01:
                want[(ids[a], ids[b])] = d
    assert len(want) >= 13
    for dims in (1, 2, 3):
        got = {(r["id_a"], r["id_b"]): r["distance_sq"]
               for r in pairs_within(df, 0.01, dims=dims, block_rows=9, block_queries=5).collect()}
        assert got == want


def test_ivf_laws(spark, collection):
    ids, vecs, df = collection
    centroids, assigned = build_ivf_index(df, nlist=6, seed=42)
    cents = {r["list_id"]: np.array(r["centroid"]) for r in centroids.collect()}
    rows = assigned.collect()
    for r in rows:
        d = {lid: float(exact_sq_dist(np.array(r["embedding"], dtype=np.float64), c[None, :])[0])
             for lid, c in cents.items()}
        best = min(d.items(), key=lambda kv: (kv[1], kv[0]))[0]
        assert r["list_id"] == best
    assert len({r["list_id"] for r in rows}) <= 6
    rng = np.random.default_rng(9)
    queries = rng.standard_normal((20, 16))
    qdf = spark.createDataFrame([(int(i), q.tolist()) for i, q in enumerate(queries)],
                                "request_id long, query_vector array<double>")
    exact = knn_join(df, qdf, 10)
    full = ivf_search(assigned, centroids, qdf, 10, nprobe=6)
    assert sorted(full.collect()) == sorted(exact.collect())
    recall = {r["nprobe"]: r["mean_recall"] for r in recall_by_nprobe(assigned, centroids, qdf, exact,
                                                                       [1, 2, 4, 6]).collect()}
    assert recall[6] == 1.0
    assert recall[1] <= recall[2] <= recall[4] <= recall[6]


def test_assign_ties_go_to_smaller_list(spark):
    cents = spark.createDataFrame([(3, [1.0, 0.0]), (1, [-1.0, 0.0])], "list_id int, centroid array<double>")
    rows = spark.createDataFrame([("m", [0.0, 5.0])], "id string, embedding array<float>")
    assert assign_lists(rows, cents).first()["list_id"] == 1


def test_pruned_exact_search_equals_brute_force(spark):
    # Clustered rows, so that list bounds can skip lists.
    rng = np.random.default_rng(11)
    centers = rng.standard_normal((6, 16)) * 5
    vecs = (centers[rng.integers(0, 6, 400)] + rng.standard_normal((400, 16)) * 0.3).astype(np.float32)
    vecs[7] = vecs[3]
    ids = [f"v{i:04d}" for i in range(400)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vecs)], "id string, embedding array<float>")
    queries = centers[rng.integers(0, 6, 25)] + rng.standard_normal((25, 16)) * 0.3
    qdf = spark.createDataFrame([(int(i), q.tolist()) for i, q in enumerate(queries)],
                                "request_id long, query_vector array<double>")
    got = knn_join(df, qdf, 10, prune_above_rows=50, block_rows=40).collect()
    want = brute(ids, vecs, queries, 10)
    by_q = {}
    for r in got:
        by_q.setdefault(r["request_id"], []).append((r["rank"], r["id"], r["distance"]))
    assert {q: [(i, d) for _, i, d in sorted(h)] for q, h in by_q.items()} == want
    q = df.select(F.col("id").alias("qid"), F.col("embedding").alias("qv"))
    rel = knn_join(df, q, 3, query_key="qid", query_vec="qv", exclude_self=True, share_vectors=False,
                   prune_above_rows=50).collect()
    want_rel = brute(ids, vecs, vecs, 3, exclude_self=True, qids=ids)
    pos = {i: n for n, i in enumerate(ids)}
    assert len(rel) == 1200
    for r in rel:
        assert want_rel[pos[r["qid"]]][r["rank"] - 1] == (r["id"], r["distance"])


def test_hits_do_not_grow_with_the_number_of_row_blocks(spark, monkeypatch):
    """Vectors made up for the test. Each task that shares a query hands on its best rows once."""
    rng = np.random.default_rng(5)
    vectors = lambda n: [(f"v{i}", [float(x) for x in rng.integers(0, 4, 6)]) for i in range(n)]
    rows, queries = spark.createDataFrame(vectors(400), "id string, embedding array<double>").coalesce(1), vectors(30)
    asked = spark.createDataFrame(queries, "request_id string, query_vector array<double>").coalesce(1)
    left, ranked = [], knn.best_ranked
    monkeypatch.setattr(knn, "best_ranked", lambda hits, k, per_list: left.append(hits.count()) or ranked(hits, k, per_list))
    search = lambda size: [tuple(r) for r in knn.knn_join(rows, asked, 5, block_rows=size).orderBy("request_id", "rank").collect()]
    assert search(400) == search(10)
    assert left[0] == left[1] == 5 * len({str(v) for _, v in queries})
