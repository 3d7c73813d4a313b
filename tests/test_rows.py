"""Filters, quarantine and exact deduplication."""

from pyspark.sql import functions as F

from textvec.operators.rows import dedupe_dropped, dedupe_exact, filter_confident, quarantine_rows

ARTICLE_SCHEMA = "id string, title string, content string, content_clean string, brand_bame_list string"


def test_filter_confident_bounds(spark):
    rows = [("0", 0.951), ("0", float("nan")), ("0", 0.95), ("1", 0.99), ("0", None), (None, 0.99)]
    df = spark.createDataFrame(rows, "label string, score double")
    kept = filter_confident(df).collect()
    assert len(kept) == 2 and kept[0]["score"] == 0.951


def test_projection_and_catalog(spark, scratch):
    from textvec.operators.rows import project_columns
    from textvec.sources.catalog import overwrite_table, register_view, scan_table

    people = register_view(spark, [(1, "Alice"), (2, None)], "people_of_the_test", "id int, name string")
    assert spark.sql("SELECT count(*) FROM people_of_the_test").first()[0] == people.count() == 2
    renamed = project_columns(people, {"name": "title", "id": "key"})
    assert renamed.columns == ["title", "key"] and project_columns(people, ["name"]).columns == ["name"]
    name = "projected_" + scratch.rsplit("-", 1)[-1].lower()
    overwrite_table(renamed, name, f"{scratch}/t")
    overwrite_table(renamed.select("key", "title").where("key = 1"), name)
    assert [tuple(r) for r in scan_table(spark, name).collect()] == [("Alice", 1)]


def test_quarantine_law(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    kept, rejected = quarantine_rows(df, [(F.col("x").isNull(), "null_x"), (F.col("x") > 2, "big")])
    assert kept.count() + rejected.count() == 3
    assert sorted(r["reason"] for r in rejected.collect()) == ["big", "null_x"]


def test_dedupe_rules(spark):
    rows = [
        ("9", "t1", "c", "same", "A"),
        ("10", "t2", "c", "same", "B"),  # '10' sorts before '9' as text
        ("1", "t", "c", "a", "A"),
        ("2", "t", "c", "A", "A"),  # case matters
        ("3", "t", "c", "a ", "A"),  # trailing space matters
        ("5", "x", "c", None, "A"),
        ("4", "y", "c", None, "A"),  # NULL contents are one group
        ("7", "dup", "c", "copy", "A"),
        ("7", "dup", "c", "copy", "A"),  # an exact repeat of the survivor
    ]
    df = spark.createDataFrame(rows, ARTICLE_SCHEMA)
    kept = {(r["content_clean"], r["id"]) for r in dedupe_exact(df).collect()}
    assert kept == {("same", "10"), ("a", "1"), ("A", "2"), ("a ", "3"), (None, "4"), ("copy", "7")}
    dropped = dedupe_dropped(df).collect()
    assert len(dropped) + len(kept) == len(rows)
    assert {(r["id"], r["survivor_id"]) for r in dropped} == {("9", "10"), ("5", "4"), ("7", "7")}
    assert [r["fingerprint"] for r in dropped if r["id"] == "5"] == [None]


def test_repeats_of_one_row_stay_ordinary_rows(spark):
    df = spark.createDataFrame([("7", "dup", "c", "copy", "A")] * 50, ARTICLE_SCHEMA)
    dropped = dedupe_dropped(df)
    assert [tuple(r)[:2] for r in dropped.collect()] == [("7", "7")] * 49
    assert "array_repeat" not in dropped._jdf.queryExecution().toString()


def test_dedupe_survives_a_hot_content(spark):
    # One content shared by most rows must still give exactly one survivor.
    rows = [(str(i), "t", "c", "hot" if i % 4 else f"c{i}", "A") for i in range(1, 400)]
    df = spark.createDataFrame(rows, ARTICLE_SCHEMA).repartition(4)
    out = dedupe_exact(df).collect()
    assert len(out) == 1 + len([i for i in range(1, 400) if i % 4 == 0])
    hot = [r for r in out if r["content_clean"] == "hot"][0]
    assert hot["id"] == "1"
    plan = dedupe_exact(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
