"""ONNX model adapters, with a stand-in session and a tiny in-memory tokenizer."""

from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from textvec.operators.inference import classify_text, embed_text
from textvec.operators.models import ship_with_tasks
from textvec.operators.pretrained import OnnxClassifier, OnnxEncoder

VOCAB = {"[PAD]": 0, "[UNK]": 1, "good": 2, "bad": 3, "copy": 4}


def tokenizer():
    tok = Tokenizer(WordLevel(VOCAB, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    return tok


class StatesSession:
    """Stands in for an exported encoder: token states are the token ids."""

    def get_inputs(self):
        return [SimpleNamespace(name="input_ids"), SimpleNamespace(name="attention_mask")]

    def run(self, _, feeds):
        ids = feeds["input_ids"].astype(np.float64)
        return [np.stack([ids, ids * 2, np.ones_like(ids)], axis=2)]


class LogitsSession:
    """Stands in for an exported classifier: 'good' votes for class 0."""

    def get_inputs(self):
        return [SimpleNamespace(name="input_ids"), SimpleNamespace(name="attention_mask")]

    def run(self, _, feeds):
        good = (feeds["input_ids"] == 2).sum(axis=1).astype(np.float64)
        return [np.stack([good, np.zeros_like(good) + 0.5], axis=1)]


def test_encoder_pooling():
    enc = OnnxEncoder("m.onnx", "t.json", dim=3, session=StatesSession(), tokenizer=tokenizer(), batch_size=2)
    enc.load()
    cls = enc.encode(["good copy", "bad", "copy copy copy"])
    assert cls.tolist() == [[2, 4, 1], [3, 6, 1], [4, 8, 1]]
    enc.pooling = "mean"
    mean = enc.encode(["good copy", "bad"])
    assert np.allclose(mean, [[3, 6, 1], [3, 6, 1]])


def test_classifier_orders_classes():
    clf = OnnxClassifier("m.onnx", "t.json", session=LogitsSession(), tokenizer=tokenizer())
    clf.load()
    first, second = clf.predict(["good good", "bad"])
    assert first[0][0] == "0" and first[0][1] > 0.5
    assert second[0][0] == "1"


def test_adapters_plug_into_the_jobs(spark):
    df = spark.createDataFrame([("good copy",), ("bad",)], "content_clean string")
    ship_with_tasks(StatesSession())  # the stand-in sessions live in this module
    enc = OnnxEncoder("m.onnx", "t.json", dim=3, session=StatesSession(), tokenizer=tokenizer())
    clf = OnnxClassifier("m.onnx", "t.json", session=LogitsSession(), tokenizer=tokenizer())
    emb = {r["content_clean"]: r["embedding"] for r in embed_text(df, enc, "content_clean").collect()}
    assert emb["bad"] == [3.0, 6.0, 1.0]
    labels = {r["content_clean"]: r["label"] for r in classify_text(df, clf).collect()}
    assert labels == {"good copy": "0", "bad": "1"}
