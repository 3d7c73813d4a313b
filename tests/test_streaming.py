"""Streaming jobs resume from their checkpoint without losing or repeating rows."""

import shutil

import numpy as np

from pyspark.sql import functions as F
from textvec.plans.tags import clean_tags
from textvec.sources.tables import TAGGED_POSTS, read_stream
from textvec.streaming import clean_tags_stream


def _tag_rows(start, n):
    # Made-up snapshot rows for the test.
    return [(f"{i:019d}", 1013, "t", "c", None, None, None, None, "[a,b]", "[]", "", None, '["x"]', None, "[p[q]]",
             "[a,,b,]") for i in range(start, start + n)]


def test_clean_tags_stream_restart(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame(_tag_rows(0, 5), TAGGED_POSTS).coalesce(1).write.parquet(f"{scratch}/a")
    spark.createDataFrame(_tag_rows(5, 3) + _tag_rows(5, 1), TAGGED_POSTS).coalesce(1).write.parquet(f"{scratch}/b")
    import glob
    import os

    os.makedirs(src)
    shutil.copy(glob.glob(f"{scratch}/a/part-*.parquet")[0], f"{src}/tagged_posts-1.parquet")
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"
    clean_tags_stream(read_stream(spark, src, "tagged_posts"), target, ckpt).awaitTermination()
    # A restart with nothing new adds nothing; a new file is appended once.
    clean_tags_stream(read_stream(spark, src, "tagged_posts"), target, ckpt).awaitTermination()
    shutil.copy(glob.glob(f"{scratch}/b/part-*.parquet")[0], f"{src}/tagged_posts-2.parquet")
    clean_tags_stream(read_stream(spark, src, "tagged_posts"), target, ckpt).awaitTermination()
    got = spark.read.parquet(target)
    assert got.count() == 9
    want = clean_tags(spark.read.schema(TAGGED_POSTS).parquet(src))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))


def test_search_requests_stream_answers_each_request_once(spark, scratch):
    import datetime as dt
    import glob
    import os

    from textvec.operators.knn import knn_join
    from textvec.sources.tables import SEARCH_LOG
    from textvec.streaming import search_requests_stream

    rng = np.random.default_rng(4)
    store = spark.createDataFrame([(f"s{i}", rng.standard_normal(768).astype(np.float32).tolist()) for i in range(30)],
                                  "id string, embedding array<float>")
    t0 = dt.datetime(2026, 3, 1, 12, 0)

    def req(i, minutes, enc="roformer_sim_base", vec=True):
        # Made-up requests for the test.
        v = rng.standard_normal(768).tolist() if vec else None
        return (i, t0 + dt.timedelta(minutes=minutes), f"q{i}", enc, v)

    first = [req(1, 0), req(2, 5), req(3, 6, enc="simbert_base")]
    second = [first[0], req(4, 3000), req(5, -2000), req(6, 7, vec=False)]  # a repeat, a late row, a bad one
    src = f"{scratch}/log"
    os.makedirs(src)
    for n, rows in ((1, first), (2, second)):
        spark.createDataFrame(rows, SEARCH_LOG).coalesce(1).write.parquet(f"{scratch}/l{n}")
    shutil.copy(glob.glob(f"{scratch}/l1/part-*.parquet")[0], f"{src}/search_log-1.parquet")
    answers, rejects, ckpt = f"{scratch}/ans", f"{scratch}/rej", f"{scratch}/ck"
    search_requests_stream(read_stream(spark, src, "search_log"), store, answers, rejects, ckpt,
                           "roformer_sim_base").awaitTermination()
    shutil.copy(glob.glob(f"{scratch}/l2/part-*.parquet")[0], f"{src}/search_log-2.parquet")
    search_requests_stream(read_stream(spark, src, "search_log"), store, answers, rejects, ckpt,
                           "roformer_sim_base").awaitTermination()
    got = spark.read.parquet(answers).select("request_id", "rank", "id", "distance")
    log = spark.read.schema(SEARCH_LOG).parquet(src).dropDuplicates(["request_id"])
    want = knn_join(store, log.where(F.col("encoder") == "roformer_sim_base").where(F.col("query_vector").isNotNull()), 10)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r["request_id"] for r in got.collect()} == {1, 2, 4, 5}
    reasons = {r["request_id"]: r["reason"] for r in spark.read.parquet(rejects).collect()}
    assert reasons == {3: "encoder_mismatch", 6: "null_vector"}


def test_search_volume_stream_matches_batch_across_files(spark, scratch):
    import datetime as dt
    import glob
    import os

    from textvec.plans.search import search_volume_by_window
    from textvec.sources.tables import SEARCH_LOG
    from textvec.streaming import search_volume_state, search_volume_stream

    t0 = dt.datetime(2026, 3, 3, 12, 0)

    def req(i, minutes, q):
        # Made-up requests for the test.
        return (i, t0 + dt.timedelta(minutes=minutes), q, "roformer_sim_base", None)

    first = [req(1, 0, "a"), req(2, 4, "a"), req(3, 12, None), req(4, 13, "b")]
    second = [req(2, 4, "a"), req(5, 1, "a"), req(6, -2800, "c"), req(7, 15, "b"), req(8, 3000, "a")]
    src = f"{scratch}/vlog"
    os.makedirs(src)
    for n, rows in ((1, first), (2, second)):
        spark.createDataFrame(rows, SEARCH_LOG).coalesce(1).write.parquet(f"{scratch}/v{n}")
    state, ckpt = f"{scratch}/state", f"{scratch}/vck"
    shutil.copy(glob.glob(f"{scratch}/v1/part-*.parquet")[0], f"{src}/search_log-1.parquet")
    search_volume_stream(read_stream(spark, src, "search_log"), state, ckpt).awaitTermination()
    shutil.copy(glob.glob(f"{scratch}/v2/part-*.parquet")[0], f"{src}/search_log-2.parquet")
    search_volume_stream(read_stream(spark, src, "search_log"), state, ckpt).awaitTermination()
    got = sorted(map(tuple, search_volume_state(spark, state).collect()))
    want = sorted(map(tuple, search_volume_by_window(spark.read.schema(SEARCH_LOG).parquet(src)).collect()))
    assert got == want
    assert (t0, 3, 1) in got


def test_collection_stream_keeps_first_valid_row_per_id(spark, scratch):
    import glob
    import os

    from textvec.operators.collection import CollectionSpec, VectorCollection
    from textvec.sources.tables import ARTICLE_VECTORS
    from textvec.streaming import load_collection_stream

    spec = CollectionSpec(name="c", encoder="e", dim=2)
    stored = spark.createDataFrame([("s1", "t", "c", [0.0, 1.0])], "id string, title string, content string, embedding array<float>")
    coll = VectorCollection.create(spark, f"{scratch}/coll", spec, stored)

    def row(i, title, vec):
        # Made-up embedded articles for the test.
        return (i, title, "<p>c</p>", "c", "B", vec)

    first = [row("a", "first", [1.0, 2.0]), row("b", None, [1.0, 1.0]), row("s1", "dup of stored", [5.0, 5.0])]
    second = [row("a", "later", [3.0, 3.0]), row("b", "now valid", [2.0, 2.0]), row("c", "bad", [1.0])]
    src = f"{scratch}/av"
    os.makedirs(src)
    for n, rows in ((1, first), (2, second)):
        spark.createDataFrame(rows, ARTICLE_VECTORS).coalesce(1).write.parquet(f"{scratch}/av{n}")
    rejects, ckpt = f"{scratch}/rej", f"{scratch}/ck"
    shutil.copy(glob.glob(f"{scratch}/av1/part-*.parquet")[0], f"{src}/article_vectors-1.parquet")
    load_collection_stream(read_stream(spark, src, "article_vectors"), coll, rejects, ckpt).awaitTermination()
    shutil.copy(glob.glob(f"{scratch}/av2/part-*.parquet")[0], f"{src}/article_vectors-2.parquet")
    load_collection_stream(read_stream(spark, src, "article_vectors"), coll, rejects, ckpt).awaitTermination()
    load_collection_stream(read_stream(spark, src, "article_vectors"), coll, rejects, ckpt).awaitTermination()
    got = {r["id"]: (r["title"], list(r["embedding"])) for r in coll.rows().collect()}
    assert got == {"s1": ("t", [0.0, 1.0]), "a": ("first", [1.0, 2.0]), "b": ("now valid", [2.0, 2.0])}
    reasons = sorted((r["id"], r["reason"]) for r in spark.read.parquet(rejects).collect())
    assert reasons == [("b", "null_title"), ("c", "wrong_dimension")]


def test_late_requests_are_counted_and_table_folders_are_read(spark, sf001, scratch):
    """The log in four parts, newest first, as the folder that a table of many files is."""
    from pyspark.sql import functions as F

    from textvec import streaming
    from textvec.plans import search

    log = spark.read.parquet(f"{sf001}/search_log.parquet").repartitionByRange(4, F.col("received_at").desc())
    log.write.parquet(f"{scratch}/search_log.parquet")
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(streaming.stream_search_volume(spark, scratch)) == rows(search.search_volume_report(spark, scratch))
