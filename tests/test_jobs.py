"""End-to-end jobs on the sf0.01 tables: reruns, reject limits and counts."""

import pytest
from pyspark.sql import functions as F

from textvec.operators.models import HashingEncoder
from textvec.plans import copy, tags
from textvec.sources.tables import COPY_MODEL_COLUMNS, read_table


def test_clean_tags_rerun_leaves_same_table(spark, sf001, scratch):
    snapshot = read_table(spark, sf001, "tagged_posts")
    first = sorted(map(repr, tags.clean_tags_job(spark, snapshot, "tags_rerun", f"{scratch}/t").collect()))
    second = sorted(map(repr, tags.clean_tags_job(spark, snapshot, "tags_rerun", f"{scratch}/t").collect()))
    assert first == second and len(first) == snapshot.count()


def test_embed_copy_refuses_overwrite_above_reject_limit(spark, sf001, scratch):
    candidates = copy.confident_copy(spark, sf001)
    counts = copy.embed_copy_job(spark, candidates, "copy_emb_limit", HashingEncoder(), f"{scratch}/r1",
                                 f"{scratch}/t1")
    assert counts["n_embedded"] + counts["n_rejected"] == counts["n_candidates"] == candidates.count()
    assert sum(counts["per_partition"].values()) == counts["n_embedded"]
    before = spark.table("copy_emb_limit").count()
    unknown = candidates.withColumn("source", F.lit(9999))
    with pytest.raises(ValueError, match="rejected"):
        copy.embed_copy_job(spark, unknown.select(*COPY_MODEL_COLUMNS), "copy_emb_limit", HashingEncoder(),
                            f"{scratch}/r2", f"{scratch}/t1", max_reject_ratio=0.5)
    assert spark.table("copy_emb_limit").count() == before


def test_publish_rerun_changes_nothing(spark, sf001, scratch):
    from textvec.operators.collection import VectorCollection
    from textvec.plans.publish import publish_collection_job, stored_spec

    store = read_table(spark, sf001, "vector_store")
    batch = read_table(spark, sf001, "article_vectors")
    coll = VectorCollection.create(spark, f"{scratch}/coll", stored_spec(), store)
    first = sorted(map(repr, publish_collection_job(spark, batch, coll, f"{scratch}/rej").collect()))
    before = coll.manifest(refresh=True), sorted(coll.rows().inputFiles())
    second = sorted(map(repr, publish_collection_job(spark, batch, coll, f"{scratch}/rej").collect()))
    assert (coll.manifest(refresh=True), sorted(coll.rows().inputFiles())) == before
    assert first == second
    assert len(first) == len({r["id"] for r in coll.rows().collect()})
    assert coll.manifest()["nlist"] is not None


def test_publishing_only_refused_rows_into_an_empty_collection(spark, scratch):
    from textvec.operators.collection import VectorCollection
    from textvec.plans.publish import publish_collection_job, stored_spec

    coll = VectorCollection.create(spark, f"{scratch}/empty_collection", stored_spec())
    batch = spark.createDataFrame(
        [(None, "t", "c", [0.5])], "id string, title string, content_clean string, embedding array<double>"
    )
    assert publish_collection_job(spark, batch, coll, f"{scratch}/all_refused").count() == 0
    assert spark.read.parquet(f"{scratch}/all_refused").first()["reason"] == "null_id"
