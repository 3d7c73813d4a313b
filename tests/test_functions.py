"""Column expressions, checked on small rows the tests build (odd rows included)."""

import math

from pyspark.sql import functions as F

from textvec.functions import (
    clean_tag_items,
    content_fingerprint,
    decode_source,
    filter_list_items,
    first_prediction,
    is_blank,
    l2_distance,
    parse_bracket_list,
    parse_json_list,
    prediction_pair,
    render_platform_text,
    render_titled_text,
    truncate_text,
    vector_problem,
)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_bracket_list_keeps_everything(spark):
    texts = ["[a,b]", "[]", "", "[a,,b,]", "['a', 'b']", "[p[q]]", None, "[Saquxi，Orlo]", "a,b", "[a, b]"]
    got = one(spark, [(t,) for t in texts], "t string", parse_bracket_list("t"))
    assert got == [
        ["a", "b"], [""], [""], ["a", "", "b", ""], ["'a'", " 'b'"], ["pq"], None, ["Saquxi，Orlo"], ["a", "b"],
        ["a", " b"],
    ]
    # Law: joining the items gives the text with its brackets deleted.
    for t, items in zip(texts, got):
        if t is not None:
            assert ",".join(items) == t.replace("[", "").replace("]", "")


def test_filter_list_items_drops_only_empty(spark):
    rows = [("[]",), ("",), ("[a,,b,]",), ("[ ,a]",), (None,)]
    got = one(spark, rows, "t string", filter_list_items("t", drop_empty=True))
    assert got == [[], [], ["a", "b"], [" ", "a"], None]
    kept = one(spark, rows, "t string", filter_list_items("t"))
    assert kept == [[""], [""], ["a", "", "b", ""], [" ", "a"], None]


def test_json_list(spark):
    texts = ['[1,"k",null]', "[]", "[k]", '{"z":2}', "", None, '["种草", "测评"]', '[1,"合集",null,{"k":2}]', " [true]"]
    got = one(spark, [(t,) for t in texts], "t string", parse_json_list("t"))
    assert got == [["1", "k", None], [], None, None, None, None, ["种草", "测评"], ["1", "合集", None, '{"k":2}'],
                   ["true"]]


def test_clean_tag_items(spark):
    got = one(spark, [("['Abc', 'abc']",), ("[ x ,,y]",), ("[]",)], "t string", clean_tag_items("t"))
    assert got == [["Abc", "abc"], ["x", "y"], []]


def test_fingerprint_is_byte_exact(spark):
    got = one(spark, [("a",), ("A",), ("a ",), (None,)], "t string", content_fingerprint("t"))
    assert got[0] == "0cc175b9c0f1b6a831c399e269772661"
    assert len(set(got[:3])) == 3 and got[3] is None


def test_decode_source(spark):
    got = one(spark, [(1013,), (9999,), (None,), (1027,)], "s int", decode_source("s"))
    assert got == ["微博", None, None, "小红书"]


def test_templates_write_none_for_null(spark):
    df = spark.createDataFrame([("B", None, "C")], "b string, t string, c string")
    assert df.select(render_titled_text("b", "t", "c")).first()[0] == "B品牌营销文案，标题：None。内容：C"
    df2 = spark.createDataFrame([("微博", None, " X", "c")], "p string, i string, b string, c string")
    assert df2.select(render_platform_text("p", "i", "b", "c")).first()[0] == "微博平台的文案，来自None行业的 X品牌营销内容：c"


def test_truncate_is_off_by_one(spark):
    rows = [("x" * 499,), ("x" * 500,), ("x" * 501,), ("中" * 200,), (None,)]
    got = one(spark, rows, "t string", truncate_text("t", 500))
    assert [None if g is None else len(g) for g in got] == [499, 500, 499, 200, None]
    got200 = one(spark, [("中" * 200,), ("中" * 201,)], "t string", truncate_text("t", 200))
    assert [len(g) for g in got200] == [200, 199]


def test_l2_distance(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    assert df.select(l2_distance("a", "b"), l2_distance("a", "b", squared=False)).first() == (25.0, 5.0)


def test_vector_problem(spark):
    rows = [([1.0, 2.0],), (None,), ([1.0],), ([1.0, float("nan")],), ([float("inf"), 1.0],), ([1.0, None],)]
    got = one(spark, rows, "v array<double>", vector_problem("v", 2))
    assert got == [None, "null_vector", "wrong_dimension", "non_finite", "non_finite", "non_finite"]


def test_first_prediction(spark):
    df = spark.createDataFrame([("1", 0.2), (None, 0.9), ("0", float("nan"))], "label string, score double")
    got = df.select(first_prediction(prediction_pair("label", "score")).alias("p")).select("p.label", "p.score").collect()
    assert got[0] == ("1", 0.2)
    assert got[1] == (None, None)
    assert got[2][0] == "0" and math.isnan(got[2][1])
    arr = spark.createDataFrame([([("1", 0.2), ("0", 0.8)],), ([],)], "p array<struct<label:string,score:double>>")
    got2 = arr.select(first_prediction("p").alias("f")).select("f.label", "f.score").collect()
    assert got2 == [("1", 0.2), (None, None)]


def test_is_blank(spark):
    texts = [None, "", " ", "\n\t", "　", " x", "a"]
    got = one(spark, [(t,) for t in texts], "t string", is_blank("t"))
    assert got == [True, True, True, True, True, False, False]


def test_expressions_stay_native(spark):
    df = spark.createDataFrame([("[a]", 1013, "t")], "l string, s int, t string")
    plan = df.select(
        parse_bracket_list("l"), parse_json_list("l"), decode_source("s"), truncate_text("t", 5),
        content_fingerprint("t"),
    )._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None


def test_json_lists_must_be_valid_as_a_whole(spark):
    from textvec.functions.lists import parse_json_list

    texts = ["['a','b']", "[1] x", '["a"]]', "[NaN]", '["a"],["b"]', '["a", null, 2, {"k": 1}]', "[]", "", "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_json_list("t").alias("x")).collect()
    assert [r.x for r in rows] == [None, None, None, None, None, ["a", None, "2", '{"k":1}'], [], None, None]


def test_json_numbers_keep_their_text(spark):
    texts = ['[1e5, 1.10, -0.50, "2.0"]', '[[1.10], {"k":2e3}]', '["a"]]} rubbish', '["a"]} rubbish', "[01]", "[1.]", '["a\\"5",6]']
    got = one(spark, [(t,) for t in texts], "t string", parse_json_list("t"))
    assert got == [["1e5", "1.10", "-0.50", "2.0"], ["[1.10]", '{"k":2e3}'], None, None, None, None, ['a"5', "6"]]
