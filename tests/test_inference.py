"""Batched model inference: stand-in models, failure handling, one model pass."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from textvec.operators.inference import classify_text, embed_text, encoded_parts, map_batches
from textvec.operators.models import HashingEncoder, LexiconClassifier


class FlakyEncoder:
    """Fails on any text containing 'boom' (made up for the test)."""

    name = "flaky"
    dim = 4

    def encode(self, texts):
        if any("boom" in t for t in texts):
            raise ValueError("cannot encode")
        return np.ones((len(texts), 4))


class BrokenEncoder:
    name = "broken"
    dim = 4

    def load(self):
        raise RuntimeError("weights missing")

    def encode(self, texts):
        return np.ones((len(texts), 4))


def test_hashing_encoder_unit_length_and_zero():
    enc = HashingEncoder()
    v = enc.encode_one("Hello the world 中文 hello")
    assert v.shape == (768,) and abs(np.linalg.norm(v) - 1) < 1e-12
    assert not enc.encode_one("!!! ，。").any()


def test_lexicon_classifier():
    clf = LexiconClassifier()
    label, score = clf.predict_one("")[0]
    assert label == "1" and abs(score - 1 / (1 + np.exp(-4.1))) < 1e-15
    label, score = clf.predict_one("the cat and the hat of")[0]
    assert label == "0" and score > 0.99


def test_failing_row_is_rejected_alone(spark):
    df = spark.createDataFrame([("a",), ("boom",), ("c",), (None,)], "t string").coalesce(1)
    out = {r["t"]: r for r in embed_text(df, FlakyEncoder(), "t", partitions=1).collect()}
    assert out["a"]["embed_error"] is None and out["a"]["embedding"] == [1.0] * 4
    assert out["boom"]["embed_error"] == "encoder_error" and out["boom"]["embedding"] is None
    assert out[None]["embed_error"] == "null_text"


def test_load_failure_fails_the_job(spark):
    df = spark.createDataFrame([("a",)], "t string")
    with pytest.raises(Exception, match="weights missing"):
        embed_text(df, BrokenEncoder(), "t").collect()


def test_model_runs_once_when_filtered_and_selected(spark):
    df = spark.createDataFrame([("the and of",), ("中文",)], "content_clean string")
    scored = classify_text(df, LexiconClassifier()).where(F.col("label") == "0")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert [r["label"] for r in scored.collect()] == ["0"]


def test_map_batches_runs_setup_per_partition(spark):
    df = spark.range(100).repartition(4)

    def setup():
        return 10

    def fn(batch, state):
        return batch.assign(y=batch["id"] * state)

    out = map_batches(df, fn, "id long, y long", setup=setup, partitions=4).collect()
    assert sorted(r["y"] for r in out) == [i * 10 for i in range(100)]


def test_models_load_once_per_process():
    from textvec.operators.models import loaded

    class Counting:
        name = "counting-test-model"
        dim = 1
        loads = 0

        def load(self):
            Counting.loads += 1
            return self

    loaded(Counting())
    loaded(Counting())
    assert Counting.loads == 1


def test_model_cache_tells_configurations_apart():
    from textvec.operators.models import loaded

    a = loaded(LexiconClassifier(words=("the",)))
    b = loaded(LexiconClassifier(words=("and",)))
    assert a.words == frozenset({"the"}) and b.words == frozenset({"and"})


def test_models_that_hold_different_weights_are_told_apart():
    from textvec.operators.models import loaded

    class Encoder:
        name = "same"

        def __init__(self, weights):
            self.weights = weights

    first, second = Encoder([1.0]), Encoder([2.0])
    assert loaded(first).weights == [1.0] and loaded(second).weights == [2.0]


def test_vectors_leave_a_batch_in_parts():
    texts = pd.Series(["one", None, "two", "three", None])
    parts = list(encoded_parts(HashingEncoder(dim=8), texts, batch_size=2))
    assert [len(p) for p in parts] == [2, 2, 1]
    assert [e for p in parts for e in p["error"]] == [None, "null_text", None, None, "null_text"]
