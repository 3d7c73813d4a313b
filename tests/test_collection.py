"""Vector collections: validation, append without repeats, overwrite, index."""

import pytest
from pyspark.sql import functions as F

from textvec.operators.collection import CollectionSpec, VectorCollection, conform_collection, pack_dynamic_fields
from textvec.operators.models import HashingEncoder
from textvec.operators.rows import split_rejects
from textvec.plans.search import EncoderMismatch, semantic_search

SCHEMA = "id string, title string, content_clean string, content string, brand_bame_list string, embedding array<double>"


def batch(spark, dim=4):
    ok = [0.5] * dim
    rows = [
        ("a", "t", "c", "<div>c</div>", "B", ok),
        (None, "t", "c", None, None, ok),
        ("x" * 201, "t", "c", None, None, ok),
        ("d", "t", "c", None, None, ok),
        ("d", "t2", "c2", None, None, ok),  # every copy of a repeated id is refused
        ("e", None, "c", None, None, ok),
        ("f", "t", None, None, None, ok),
        ("g", "t", "c", None, None, None),
        ("h", "t", "c", None, None, [0.5] * (dim - 1)),
        ("i", "t", "c", None, None, [0.5] * (dim - 1) + [float("nan")]),
        ("j", "T" * 250, "C" * 600, None, None, ok),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_conform_reasons(spark):
    spec = CollectionSpec(name="c", encoder="e", dim=4)
    got = {(r["id"], r["reason"]) for r in conform_collection(batch(spark), spec).collect()}
    assert got == {
        ("a", None), (None, "null_id"), ("x" * 201, "id_too_long"), ("d", "duplicate_id"), ("e", "null_title"),
        ("f", "null_content"), ("g", "null_embedding"), ("h", "wrong_dimension"), ("i", "non_finite"), ("j", None),
    }
    j = [r for r in conform_collection(batch(spark), spec).collect() if r["id"] == "j"][0]
    assert len(j["title"]) == 199 and len(j["content"]) == 499


def test_append_twice_adds_nothing_and_overwrite(spark, scratch):
    spec = CollectionSpec(name="c", encoder="e", dim=4)
    coll = VectorCollection.create(spark, f"{scratch}/coll", spec)
    accepted, _ = split_rejects(conform_collection(batch(spark), spec))
    coll.append(accepted)
    coll.append(accepted)
    assert sorted(r["id"] for r in coll.rows().collect()) == ["a", "j"]
    assert coll.manifest()["encoder"] == "e" and coll.manifest()["dim"] == 4
    coll.overwrite(accepted.where(F.col("id") == "a"))
    assert [r["id"] for r in coll.rows().collect()] == ["a"]


def test_dynamic_fields_round_trip(spark):
    packed = pack_dynamic_fields(batch(spark), ["id", "title", "content_clean", "embedding"])
    row = packed.where(F.col("id") == "a").select(
        F.expr("try_variant_get(dynamic, '$.content', 'string')").alias("c"),
        F.expr("try_variant_get(dynamic, '$.brand_bame_list', 'string')").alias("b"),
    ).first()
    assert (row["c"], row["b"]) == ("<div>c</div>", "B")
    nulls = packed.where(F.col("id") == "d").select(F.expr("variant_get(dynamic, '$.content', 'string')")).first()
    assert nulls[0] is None


def test_search_refuses_another_encoder(spark, scratch):
    enc = HashingEncoder(dim=16)
    coll = VectorCollection.create(spark, f"{scratch}/c2", CollectionSpec(name="c", encoder="other", dim=16))
    log = spark.createDataFrame([(1, "hello")], "request_id long, query string")
    with pytest.raises(EncoderMismatch):
        semantic_search(coll, log, enc)


def test_indexed_append_puts_rows_in_nearest_list(spark, scratch):
    spec = CollectionSpec(name="c", encoder="e", dim=2)
    rows = spark.createDataFrame([("p", "t", "c", [1.0, 0.0]), ("q", "t", "c", [-1.0, 0.1])],
                                 "id string, title string, content string, embedding array<float>")
    coll = VectorCollection.create(spark, f"{scratch}/c3", spec, rows)
    coll.attach_index(spark.createDataFrame([(0, [2.0, 0.0]), (1, [-2.0, 0.0])], "list_id int, centroid array<float>"))
    new = spark.createDataFrame([("r", "t", "c", [-3.0, 0.0])], "id string, title string, content string, embedding array<float>")
    coll.append(new)
    assert {r["id"]: r["list_id"] for r in coll.rows().collect()} == {"p": 0, "q": 1, "r": 1}


def test_search_response_records_and_json(spark):
    import json

    from textvec.plans.search import response_json, search_response

    # Made-up requests and hits for the test.
    requests = spark.createDataFrame([(1, "q1"), (2, None), (3, "q3")], "request_id long, query string")
    hits = spark.createDataFrame([(1, 2, "b", 0.5), (1, 1, "a", 0.25)], "request_id long, rank int, id string, distance double")
    payload = spark.createDataFrame([("a", "ta", "ca"), ("b", "tb", "cb")], "id string, title string, content string")
    out = {r["request_id"]: r for r in search_response(requests, hits, payload).collect()}
    assert [h["id"] for h in out[1]["hits"]] == ["a", "b"]
    assert out[2]["hits"] == [] and out[2]["query"] is None and out[3]["hits"] == []
    bodies = {r["request_id"]: json.loads(r["json"]) for r in response_json(search_response(requests, hits, payload)).collect()}
    assert bodies[1] == {"query": "q1", "results": [
        ["a", 0.25, "ta", "ca"],
        ["b", 0.5, "tb", "cb"],
    ]}
    assert bodies[2] == {"query": None, "results": []}
    assert bodies[3] == {"query": "q3", "results": []}


def test_overwrite_drops_the_index(spark, scratch):
    spec = CollectionSpec(name="c", encoder="e", dim=2)
    schema = "id string, title string, content string, embedding array<float>"
    rows = spark.createDataFrame([(f"r{i}", "t", "c", [float(i), 0.0]) for i in range(9)], schema)
    coll = VectorCollection.create(spark, f"{scratch}/c4", spec, rows)
    coll.build_index(nlist=3)
    assert coll.manifest()["nlist"] == 3 and coll.centroids() is not None
    coll.overwrite(spark.createDataFrame([("n1", "t", "c", [1.0, 1.0])], schema))
    assert coll.manifest()["nlist"] is None and coll.centroids() is None
    assert [r["id"] for r in coll.rows().collect()] == ["n1"]
    reopened = VectorCollection(spark, f"{scratch}/c4")
    assert reopened.manifest()["nlist"] is None and reopened.rows().count() == 1


def test_a_failed_read_of_the_manifest_keeps_the_stored_rows(spark, scratch):
    """An unreadable manifest, made up by writing text over it, ends the load."""
    import os

    import pytest

    from textvec.operators.collection import CollectionSpec, load_collection

    root = f"{scratch}/c"
    os.makedirs(f"{root}/manifest")
    with open(f"{root}/manifest/part-0.parquet", "w") as f:
        f.write("not a manifest")
    rows = spark.createDataFrame([("1", "t", "c", [0.0] * 768)], "id string, title string, content_clean string, embedding array<double>")
    with pytest.raises(Exception):
        load_collection(rows, root, CollectionSpec(name="c", encoder="e"))
    assert os.listdir(root) == ["manifest"]
