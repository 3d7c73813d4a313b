"""Collections that keep undeclared fields, and collections whose rows are replaced."""

import pytest
from pyspark.sql import functions as F

from textvec.operators.collection import CollectionSpec, VectorCollection, load_collection
from textvec.plans.publish import update_collection_job
from textvec.plans.search import search_vectors

#: Made up for the tests.
BATCH = "id string, title string, content_clean string, content string, views int, tags array<string>, embedding array<double>"
ROWS = [
    ("a", "one", "c", "<p>c</p>", 7, ["x", "y"], [0.0, 0.0]), ("b", "two", "d", None, None, None, [1.0, 0.0]), ("c", None, "d", "e", 1, [], [1.0, 1.0]),
]
STORED = "id string, title string, content string, embedding array<float>"


def test_undeclared_fields_can_be_asked_for(spark, scratch):
    spec = CollectionSpec(name="c", encoder="e", dim=2, dynamic_fields=True)
    coll, refused = load_collection(spark.createDataFrame(ROWS, BATCH), f"{scratch}/open", spec)
    assert [(r.id, r.reason) for r in refused.collect()] == [("c", "null_title")]
    queries = spark.createDataFrame([(1, [0.1, 0.0])], "request_id long, query_vector array<double>")
    fields = {"title": "string", "views": "int", "tags": "array<string>", "dynamic.content": "string", "unheard": "string"}
    rows = sorted(map(tuple, search_vectors(coll, queries, output_fields=fields).drop("distance").collect()))
    assert rows == [(1, 1, "a", "one", 7, ["x", "y"], "<p>c</p>", None), (1, 2, "b", "two", None, None, None, None)]
    plain = search_vectors(coll, queries, output_fields=["id"])
    hits = ["request_id", "rank", "id", "distance"]
    assert plain.columns == hits
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, search_vectors(coll, queries, output_fields=fields).select(hits).collect()))


def test_unknown_field_of_a_closed_collection(spark, scratch):
    coll = VectorCollection.create(spark, f"{scratch}/closed", CollectionSpec(name="c", encoder="e", dim=2))
    with pytest.raises(ValueError, match="no field"):
        coll.payload(["views"])


@pytest.fixture()
def indexed(spark, scratch):
    rows = [("p", "t", "c", [1.0, 0.0]), ("q", "t", "c", [-1.0, 0.0]), ("r", "t", "c", [-1.5, 0.0])]
    coll = VectorCollection.create(spark, f"{scratch}/coll", CollectionSpec(name="c", encoder="e", dim=2), spark.createDataFrame(rows, STORED))
    coll.attach_index(spark.createDataFrame([(0, [2.0, 0.0]), (1, [-2.0, 0.0])], "list_id int, centroid array<float>"))
    return coll


def state(rows):
    return sorted((r.id, r.title, r.list_id) for r in rows.collect())


def test_updates_replace_and_add(spark, scratch, indexed):
    batch = lambda *rows: spark.createDataFrame(rows, "id string, title string, content_clean string, embedding array<double>")
    first = batch(("q", "new", "c", [3.0, 0.0]), ("s", "t", "c", [-3.0, 0.0]), ("r", None, "c", [9.0, 9.0]), ("p", "t", "c", [1.0, 0.0]))
    rows = update_collection_job(first, indexed, f"{scratch}/refused")
    assert sorted((r.id, r.outcome) for r in rows.collect()) == [("p", "replaced"), ("q", "replaced"), ("r", "kept"), ("s", "added")]
    want = [("p", "t", 0), ("q", "new", 0), ("r", "t", 1), ("s", "t", 1)]
    assert state(indexed.rows()) == want
    assert [r.reason for r in spark.read.parquet(f"{scratch}/refused").collect()] == ["null_title"]

    files = sorted(indexed.rows().inputFiles())
    update_collection_job(first, indexed, f"{scratch}/refused")  # the same again
    assert state(indexed.rows()) == want and sorted(indexed.rows().inputFiles()) == files

    update_collection_job(batch(("q", "newer", "c", [-2.0, 0.0])), indexed, f"{scratch}/refused")
    want[1] = ("q", "newer", 1)
    queries = spark.createDataFrame([(1, [3.0, 0.0])], "request_id long, query_vector array<double>")
    hits = search_vectors(indexed, queries, nprobe=2)
    assert state(indexed.rows()) == want and [(r.id, r.distance) for r in hits.orderBy("rank").collect()][0] == ("p", 4.0)

    indexed.merge()
    again = VectorCollection(spark, indexed.root)
    assert state(again.rows()) == want and len(again.manifest()["loads"]) == 1
    again.append(spark.createDataFrame([("q", "no", "c", [0.0, 0.0]), ("z", "t", "c", [5.0, 0.0])], STORED))
    assert state(again.rows()) == [*want, ("z", "t", 0)]


def test_a_stopped_update_is_not_seen(spark, indexed, monkeypatch):
    before = state(indexed.rows())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(VectorCollection, "_write_manifest", stop)
    changed = spark.createDataFrame([("q", "new", "c", [3.0, 0.0]), ("n", "t", "c", [3.0, 0.0])], STORED)
    with pytest.raises(RuntimeError, match="stopped"):
        indexed.update(changed)
    monkeypatch.undo()
    assert state(VectorCollection(spark, indexed.root).rows()) == before
    indexed.update(changed)
    assert state(indexed.rows()) == sorted([("n", "t", 0), ("p", "t", 0), ("q", "new", 0), ("r", "t", 1)])
