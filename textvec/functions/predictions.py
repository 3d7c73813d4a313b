"""Classifier output helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textvec.functions._col import as_col

PREDICTIONS_TYPE = "array<struct<label:string,score:double>>"


def first_prediction(col: Column | str) -> Column:
    """The first element of a prediction list, as a ``struct<label, score>``.

    No scores are compared: classifiers return their best class first. An empty
    or NULL list gives NULL label and score.
    """
    return F.get(as_col(col), 0)


def prediction_pair(label: Column | str, score: Column | str) -> Column:
    """A two-class prediction list ``[(label, score), (other, 1 - score)]``;
    an empty list when the label is NULL."""
    lab, sc = as_col(label), as_col(score)
    other = F.when(lab == "0", F.lit("1")).otherwise(F.lit("0"))
    pair = F.array(
        F.struct(lab.alias("label"), sc.alias("score")),
        F.struct(other.alias("label"), (F.lit(1.0) - sc).alias("score")),
    )
    return F.when(lab.isNull(), F.array().cast(PREDICTIONS_TYPE)).otherwise(pair)
