"""The daily refresh: a stopped run leaves the old targets, a rerun gives the same rows."""

import pytest
from pyspark.sql import functions as F

from textvec.operators.collection import VectorCollection
from textvec.operators.models import HashingEncoder
from textvec.plans import refresh
from textvec.sources.tables import SCHEMAS, table_path


class BrokenEncoder(HashingEncoder):
    def load(self):
        raise RuntimeError("no model")


@pytest.fixture()
def names(spark, sf001, scratch):
    tag = scratch.rsplit("-", 1)[-1].lower()
    found = refresh.Refresh(f"{scratch}/collection", {s: f"{s}_{tag}" for s in refresh.SOURCES}, {t: f"{t}_{tag}" for t in refresh.TARGETS})
    for name, table in found.sources.items():
        spark.catalog.createTable(table, path=table_path(sf001, name), source="parquet", schema=SCHEMAS[name])
    return found


def contents(spark, names):
    tables = [sorted(map(repr, spark.table(t).collect())) for t in names.targets.values()]
    return [*tables, sorted(map(repr, VectorCollection(spark, names.collection).rows().collect()))]


def test_rerun_and_stopped_run(spark, names):
    report = refresh.refresh_catalog_job(spark, names, HashingEncoder())
    first = sorted(map(tuple, report.collect()))
    assert all(read == written + refused + left for _, read, written, refused, left in first)
    before = contents(spark, names)
    assert [len(rows) for rows in before] == [dict((t, w) for t, _, w, *_ in first)[t] for t in (*refresh.TARGETS, "collection")]

    spark.catalog.createTable(names.sources["tagged_posts"] + "_less", path=names.collection + "_less", source="parquet", schema=SCHEMAS["tagged_posts"])
    fewer = refresh.Refresh(names.collection, names.sources | {"tagged_posts": names.sources["tagged_posts"] + "_less"}, names.targets)
    with pytest.raises(Exception):
        refresh.refresh_catalog_job(spark, fewer, BrokenEncoder())
    assert contents(spark, names) == before  # the emptied tags were built but not switched in

    assert sorted(map(tuple, refresh.refresh_catalog_job(spark, names, HashingEncoder()).collect())) == first
    assert contents(spark, names) == before
    refresh.refresh_catalog_job(spark, fewer, HashingEncoder())
    assert spark.table(names.targets["tagged_clean"]).count() == 0 and contents(spark, names)[1:] == before[1:]


def test_tables_keep_their_columns(spark, scratch):
    from textvec.sources.catalog import point_table_at

    name = "pointed_" + scratch.rsplit("-", 1)[-1].lower()
    rows = spark.createDataFrame([(1, "x")], "a int, b string")
    rows.write.parquet(f"{scratch}/one")
    rows.select("b", (F.col("a") + 1).alias("a")).write.parquet(f"{scratch}/two")
    rows.select("b").write.parquet(f"{scratch}/three")
    for path, want in (("one", (1, "x")), ("two", (2, "x"))):
        point_table_at(spark, name, f"{scratch}/{path}", spark.read.parquet(f"{scratch}/{path}").schema)
        assert [tuple(r) for r in spark.table(name).collect()] == [want]
    with pytest.raises(ValueError, match="missing"):
        point_table_at(spark, name, f"{scratch}/three", spark.read.parquet(f"{scratch}/three").schema)
