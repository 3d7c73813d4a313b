"""Vector expressions: L2 distance and validity checks, as native expressions.

Arrays of different lengths would be padded with NULL by ``zip_with`` and a
NULL distance sorts first, so vectors are validated before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textvec.functions._col import as_col

EMBEDDING_DIM = 768


def l2_distance(a: Column | str, b: Column | str, squared: bool = True) -> Column:
    """Sum of squared element differences, computed in double (floats widened).

    Summation runs element by element from the first, so the value is
    reproducible. ``squared=False`` gives the Euclidean distance.
    """
    diffs = F.zip_with(
        as_col(a), as_col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))
    )
    d2 = F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return d2 if squared else F.sqrt(d2)


def all_finite(col: Column | str) -> Column:
    """True when no element is NULL, NaN or infinite."""
    return F.forall(
        as_col(col),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf")),
    )


def vector_problem(col: Column | str, dim: int = EMBEDDING_DIM, null_reason: str = "null_vector") -> Column:
    """Why a vector cannot be searched or stored, or NULL when it can.

    Reasons, first that applies: ``null_vector``, ``wrong_dimension`` (not
    exactly ``dim`` elements), ``non_finite`` (a NULL, NaN or infinite element).
    ``null_reason`` names the first reason after the caller's column.
    """
    c = as_col(col)
    return (
        F.when(c.isNull(), F.lit(null_reason))
        .when(F.size(c) != dim, F.lit("wrong_dimension"))
        .when(~all_finite(c), F.lit("non_finite"))
    )


def is_valid_vector(col: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """True for a non-NULL vector of ``dim`` finite elements."""
    return vector_problem(col, dim).isNull()
