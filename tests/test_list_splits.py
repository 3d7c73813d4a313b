"""Splitting overfull lists: what the halves must be, and what stays as it was."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from textvec.operators.collection import CollectionSpec, VectorCollection
from textvec.operators.ivf import assign_lists
from textvec.plans.publish import split_collection_lists
from textvec.plans.search import search_vectors
from textvec.sources.tables import read_table

STORED = "id string, title string, content string, embedding array<float>"


def check_halves(vectors, parts, limit):
    """``vectors`` and ``parts`` by id, of one list."""
    groups = defaultdict(list)
    for i, part in parts.items():
        for depth in range(len(part) + 1):
            groups[part[:depth]].append(vectors[i])
    for part, held in groups.items():
        held = np.array(held, float)
        if part + "0" in groups or part + "1" in groups:
            halves = [np.array(groups[part + side], float) for side in "01"]
            assert len(held) > limit and all(map(len, halves))
            means = [h.mean(axis=0) for h in halves]
            wrong = sum(
                (((h - means[i]) ** 2).sum(axis=1) > ((h - means[1 - i]) ** 2).sum(axis=1) * (1 + 1e-6)).sum() for i, h in enumerate(halves)
            )
            assert wrong <= len(held) // 100
        else:
            assert len(held) <= limit or (held == held[0]).all()


def test_only_full_lists_are_split(spark, scratch):
    random = np.random.default_rng(4)
    rows = [(f"a{i}", "t", "c", [*random.normal(5, 1, 2).tolist(), 0.0]) for i in range(90)]
    rows += [(f"b{i}", "t", "c", [-5.0, 0.0, 0.0]) for i in range(50)] + [(f"c{i}", "t", "c", [0.0, 0.0, 9.0 + i]) for i in range(5)]
    coll = VectorCollection.create(spark, f"{scratch}/coll", CollectionSpec(name="c", encoder="e", dim=3), spark.createDataFrame(rows, STORED))
    coll.attach_index(spark.createDataFrame([(0, [5.0, 5.0, 0.0]), (1, [-5.0, 0.0, 0.0]), (2, [0.0, 0.0, 9.0])], "list_id int, centroid array<float>"))
    files = {f for f in coll.rows().inputFiles() if "list_id=0" not in f}
    split = {r.id: (r.list_id, r.part) for r in coll.split_full_lists(20).collect()}
    assert set(split) == {f"a{i}" for i in range(90)} and {n for n, _ in split.values()} == {0}
    check_halves({r[0]: np.float32(r[3]) for r in rows}, {i: part for i, (_, part) in split.items()}, 20)

    again = VectorCollection(spark, coll.root)
    assert files <= set(again.rows().inputFiles()) and again.rows().count() == len(rows)
    assert again.manifest()["nlist"] == again.centroids().count() == 2 + len({part for _, part in split.values()})
    assert not again.rows().where("list_id = 0").count()
    queries = spark.createDataFrame([(1, [5.0, 5.0, 0.0])], "request_id long, query_vector array<double>")
    hits = lambda nprobe: [(r.id, r.distance) for r in search_vectors(again, queries, 5, nprobe).orderBy("rank").collect()]
    assert hits(100) == hits(None) and len(hits(1)) == 5
    again.append(spark.createDataFrame([("new", "t", "c", [5.0, 5.0, 0.0])], STORED))
    placed = assign_lists(again.rows().where("id = 'new'").drop("list_id"), again.centroids()).first().list_id
    assert again.rows().where("id = 'new'").first().list_id == placed > 2
    assert again.split_full_lists(1000).count() == 0
    again.merge()
    assert again.rows().count() == len(rows) + 1 and hits(100) == hits(None)


def test_tables(spark, sf001):
    vectors = {r.id: r.embedding for t in ("article_vectors", "vector_store") for r in read_table(spark, sf001, t).select("id", F.col("embedding").cast("array<float>")).collect()}
    lists = defaultdict(dict)
    for row in split_collection_lists(spark, sf001).collect():
        lists[row.list_id][row.id] = row.part
    limit = 2 * sum(map(len, lists.values())) / 128
    assert any(part for parts in lists.values() for part in parts.values())
    for parts in lists.values():
        check_halves(vectors, parts, limit)
