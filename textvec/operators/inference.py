"""Batched model inference: classification, embedding and per-partition
user code, all through Arrow-batched pandas UDFs.

The model is loaded once per Python worker (see ``models.loaded``) and runs on
whole Arrow batches. The UDFs are marked nondeterministic so that Spark never
evaluates a model twice for one row (a deterministic UDF that is both selected
and filtered on is planned twice).
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textvec.functions._col import as_col
from textvec.functions.predictions import PREDICTIONS_TYPE, first_prediction
from textvec.operators.models import loaded, model_key, ship_with_tasks

EMBED_RESULT = T.StructType(
    [
        T.StructField("embedding", T.ArrayType(T.DoubleType()), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Reasons a row is not embedded.
NULL_TEXT = "null_text"
ENCODER_ERROR = "encoder_error"


# Bytes of input per inference task when the partition count is derived.
INFERENCE_PARTITION_BYTES = 64 * 1024 * 1024


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over tasks before costly model work.

    Model cost follows rows, not bytes. A small input (less than one
    ``INFERENCE_PARTITION_BYTES`` partition per task slot, by the optimizer's
    size estimate; no job runs to find it) may arrive in one file split, or
    be coalesced by adaptive execution into one task, so its rows are dealt
    round-robin over one partition per slot. A large input already arrives
    in many partitions of about that size and is left alone, so no shuffle
    of the whole input is added. An explicit ``partitions`` always
    repartitions.
    """
    if partitions is not None:
        return df.repartition(int(partitions))
    slots = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= 2**60:
        return df.repartition(slots)
    if size >= slots * INFERENCE_PARTITION_BYTES:
        return df
    return df.repartition(slots)


def _encode_batch(model, texts: list[str]) -> list[tuple[np.ndarray | None, str | None]]:
    dim = getattr(model, "dim", None)

    def ok(v) -> bool:
        return v is not None and (dim is None or len(v) == dim) and bool(np.all(np.isfinite(v)))

    try:
        mat = np.asarray(model.encode(texts), dtype=np.float64)
        if mat.shape[0] == len(texts) and all(ok(v) for v in mat):
            return [(v, None) for v in mat]
    except Exception:
        pass
    # The batch failed or returned bad rows: retry one row at a time so that
    # only the rows the model cannot encode are rejected.
    out = []
    for t in texts:
        try:
            v = np.asarray(model.encode([t]), dtype=np.float64)[0]
            out.append((v, None) if ok(v) else (None, ENCODER_ERROR))
        except Exception:
            out.append((None, ENCODER_ERROR))
    return out


def encoded_parts(model, texts: pd.Series, batch_size: int) -> Iterator[pd.DataFrame]:
    """The vectors and errors of a batch of texts, ``batch_size`` rows at a time: vectors
    can be far larger than their texts, so a whole batch of them is never held."""
    for start in range(0, len(texts), batch_size):
        part = texts.iloc[start : start + batch_size].tolist()
        present = [i for i, t in enumerate(part) if t is not None]
        embs: list = [None] * len(part)
        errs: list = [NULL_TEXT] * len(part)
        results = _encode_batch(model, [part[i] for i in present]) if present else []
        for i, (v, e) in zip(present, results):
            embs[i], errs[i] = v, e
        yield pd.DataFrame({"embedding": embs, "error": errs})


def encode_column(encoder, text: Column | str, batch_size: int = 256) -> Column:
    """``struct<embedding array<double>, error string>`` of the encoder on a
    text column; NULL text and rows the encoder fails on get an error and a
    NULL embedding. Vectors are kept as the encoder returns them."""
    ship_with_tasks(encoder)
    key = model_key(encoder)

    @F.pandas_udf(EMBED_RESULT)
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = loaded(encoder, key)
        for texts in batches:
            yield from encoded_parts(model, texts, batch_size)

    return _encode.asNondeterministic()(as_col(text))


def embed_text(
    df: DataFrame,
    encoder,
    text: Column | str,
    out: str = "embedding",
    error: str = "embed_error",
    partitions: int | None = None,
) -> DataFrame:
    """Append ``out`` (the encoder's vector of ``text``) and ``error`` (why a
    row could not be embedded, NULL when it was). Use ``quarantine_rows`` or
    ``split_rejects`` to separate the rejected rows."""
    tmp = "__embed"
    return (
        spread(df, partitions)
        .withColumn(tmp, encode_column(encoder, text))
        .withColumn(out, F.col(f"{tmp}.embedding"))
        .withColumn(error, F.col(f"{tmp}.error"))
        .drop(tmp)
    )


def predict_column(classifier, text: Column | str, batch_size: int = 256) -> Column:
    """``array<struct<label, score>>`` of the classifier on a text column,
    best class first; NULL text gives an empty list."""
    ship_with_tasks(classifier)
    key = model_key(classifier)

    @F.pandas_udf(PREDICTIONS_TYPE)
    def _predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = loaded(classifier, key)
        for texts in batches:
            out: list = [[] for _ in range(len(texts))]
            present = [i for i in range(len(texts)) if texts.iloc[i] is not None]
            for start in range(0, len(present), batch_size):
                idx = present[start : start + batch_size]
                preds = model.predict([texts.iloc[i] for i in idx])
                for i, p in zip(idx, preds):
                    out[i] = [{"label": lab, "score": float(sc)} for lab, sc in p]
            yield pd.Series(out)

    return _predict.asNondeterministic()(as_col(text))


def classify_text(
    df: DataFrame,
    classifier,
    text: Column | str = "content_clean",
    partitions: int | None = None,
) -> DataFrame:
    """Replace ``label`` and ``score`` with the classifier's first prediction on
    ``text``, keeping every other column in place; NULL text gives NULLs."""
    tmp = "__pred"
    staged = spread(df, partitions).withColumn(tmp, first_prediction(predict_column(classifier, text)))
    cols = []
    for c in df.columns:
        if c == "label":
            cols.append(F.col(f"{tmp}.label").alias("label"))
        elif c == "score":
            cols.append(F.col(f"{tmp}.score").alias("score"))
        else:
            cols.append(F.col(c))
    if "label" not in df.columns:
        cols.append(F.col(f"{tmp}.label").alias("label"))
    if "score" not in df.columns:
        cols.append(F.col(f"{tmp}.score").alias("score"))
    return staged.select(*cols)


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: T.StructType | str,
    setup: Callable[[], object] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``fn(batch, state)`` over Arrow batches of each partition.

    ``setup()`` runs once per partition before the first batch (to load a
    model, open a client, ...) and its result is passed as ``state``. Rows are
    spread over ``partitions`` tasks first when the input has fewer.
    """

    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup is not None else None
        for batch in batches:
            yield fn(batch, state)

    return spread(df, partitions).mapInPandas(_run, schema)
