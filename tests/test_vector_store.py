"""Stored vectors: known texts are not encoded again, other models share nothing."""

from pyspark.sql import functions as F

from textvec.operators.inference import embed_text
from textvec.operators.models import HashingEncoder
from textvec.operators.vector_store import embed_new_text, stored_vectors


class Refusing(HashingEncoder):
    """Fails on every text, so that any call of the model shows."""

    def encode(self, texts):
        raise ValueError("called")


def test_a_model_has_one_name_in_every_process():
    import os
    import subprocess
    import sys

    code = "from textvec.operators.models import *; print(model_key(LexiconClassifier()), model_key(HashingEncoder()))"
    names = {
        subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONHASHSEED": seed, "PYTHONPATH": os.getcwd()}, capture_output=True, check=True).stdout
        for seed in ("1", "2")
    }
    assert len(names) == 1


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_new_texts_are_encoded(spark, scratch):
    # Made up for the test: repeated, null and empty texts.
    first = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, None), (4, "")], "n int, text string")
    second = spark.createDataFrame([(5, "a b"), (6, "A b"), (7, "c")], "n int, text string")
    encoder, store = HashingEncoder(dim=8), f"{scratch}/vectors"
    got = embed_new_text(first, encoder, "text", store).orderBy("n").collect()
    assert [(r.origin, r.embed_error) for r in got] == [("new", None), ("new", None), (None, "null_text"), ("new", None)]
    assert stored_vectors(spark, store, encoder).count() == 2
    for expected in (["stored", "new", "new"], ["stored"] * 3):
        found = embed_new_text(second, encoder, "text", store)
        assert [r.origin for r in found.orderBy("n").collect()] == expected
        assert rows(found.select("n", "embedding")) == rows(embed_text(second, encoder, "text").select("n", "embedding"))
    assert {r.origin for r in embed_new_text(second, HashingEncoder(dim=4), "text", store).collect()} == {"new"}


def test_no_call_for_stored_texts_and_failures_are_not_stored(spark, scratch):
    encoder, store = Refusing(dim=8), f"{scratch}/vectors"
    df = spark.createDataFrame([("x",), ("y",)], "text string")
    assert {r.embed_error for r in embed_new_text(df, encoder, "text", store).collect()} == {"encoder_error"}
    assert stored_vectors(spark, store, encoder).count() == 0
    from textvec.operators.vector_store import _path

    known = df.select(F.sha2("text", 256).alias("text_hash"), F.array_repeat(F.lit(0.5), 8).alias("vector"))
    known.union(known).write.parquet(_path(store, encoder))  # stored twice, as by two runs at once
    assert [(r.origin, r.embed_error) for r in embed_new_text(df, encoder, "text", store).collect()] == [("stored", None)] * 2
