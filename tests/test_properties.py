"""Property checks of the list and text rules against plain Python models."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from textvec.functions import filter_list_items, parse_bracket_list, parse_json_list, truncate_text

ALPHABET = st.sampled_from(list("ab[],， '\"中") + [" ", "\n"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=25)


def model_bracket(t):
    return None if t is None else t.replace("[", "").replace("]", "").split(",")


def model_json(t):
    if t is None:
        return None
    try:
        v = json.loads(t)
    except ValueError:
        return None
    if not isinstance(v, list):
        return None
    return [x if isinstance(x, str) or x is None else json.dumps(x, separators=(",", ":")) for x in v]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_bracket_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_bracket_list("t").alias("p"), filter_list_items("t", drop_empty=True).alias("f")).collect()
    for r in rows:
        want = model_bracket(r["t"])
        assert r["p"] == want
        assert r["f"] == (None if want is None else [x for x in want if x != ""])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text("ab中", max_size=3), st.integers(0, 9)),
                                               max_size=4).map(lambda v: json.dumps(v, ensure_ascii=False)),
                          st.text(ALPHABET, max_size=8)), min_size=1, max_size=20))
def test_json_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_json_list("t").alias("p")).collect():
        assert r["p"] == model_json(r["t"]), r["t"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("x中 ", max_size=30)), min_size=1, max_size=20))
def test_truncation_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", truncate_text("t", 10).alias("c")).collect():
        t = r["t"]
        assert r["c"] == (None if t is None else (t[:9] if len(t) > 10 else t))
