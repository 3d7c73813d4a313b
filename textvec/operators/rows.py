"""Row operators: projection, the confidence filter, quarantine of bad rows
and exact deduplication by content."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textvec.functions._col import as_col
from textvec.session import materialize


def project_columns(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Keep named columns in order; a mapping renames ``{source: target}``."""
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def confident(label: Column | str = "label", score: Column | str = "score", wanted: str = "0",
              min_score: float = 0.95) -> Column:
    """Predicate of ``filter_confident``: label exactly ``wanted`` and score
    strictly above ``min_score``. NULLs fail; NaN passes, as Spark orders NaN
    above every number."""
    return F.coalesce((as_col(label) == wanted) & (as_col(score) > min_score), F.lit(False))


def filter_confident(df: DataFrame, label: str = "label", score: str = "score", wanted: str = "0",
                     min_score: float = 0.95) -> DataFrame:
    """Keep rows a classifier put in class ``wanted`` with score above ``min_score``.

    The label test is pushed into the Parquet scan. The score test keeps an
    explicit NaN branch, which is what Spark's ordering gives anyway but which
    stops the comparison from being pushed down, so row-group statistics can
    never skip NaN scores.
    """
    s = F.col(score)
    return df.where((F.col(label) == wanted) & ((s > min_score) | F.isnan(s)))


def with_reason(df: DataFrame, rules: Sequence[tuple[Column, str]], reason: str = "reason",
                existing: str | None = None) -> DataFrame:
    """Add ``reason``: the first rule ``(is_bad, why)`` that holds, else the
    value of column ``existing`` (for example a model's error), else NULL."""
    expr = F.lit(None).cast("string") if existing is None else F.col(existing)
    for bad, why in reversed(list(rules)):
        expr = F.when(F.coalesce(bad, F.lit(False)), F.lit(why)).otherwise(expr)
    return df.withColumn(reason, expr)


def split_rejects(df: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split on ``reason``: rows without one are kept, the others rejected.
    Kept plus rejected rows always equal the input."""
    return df.where(F.col(reason).isNull()).drop(reason), df.where(F.col(reason).isNotNull())


def quarantine_rows(df: DataFrame, rules: Sequence[tuple[Column, str]], reason: str = "reason",
                    existing: str | None = None) -> tuple[DataFrame, DataFrame]:
    """A bad row is not dropped silently: it goes to the rejected side with the
    first reason that applies, and the job goes on with the rest."""
    return split_rejects(with_reason(df, rules, reason, existing), reason)


def reject_share_check(n_rejected: int, n_total: int, max_reject_ratio: float | None) -> None:
    """Refuse to go on (before any overwrite) when too many rows were rejected."""
    if max_reject_ratio is None or n_total == 0:
        return
    share = n_rejected / n_total
    if share > max_reject_ratio:
        raise ValueError(
            f"{n_rejected} of {n_total} rows rejected ({share:.1%}), above the limit of {max_reject_ratio:.1%}"
        )


def _ordered_row(df: DataFrame, order_by: str) -> Column:
    # A struct led by the ordering column: min() of it picks the row with the
    # smallest key and breaks ties by the remaining columns, deterministically.
    others = [c for c in df.columns if c != order_by]
    return F.struct(F.col(order_by), *[F.col(c) for c in others])


def dedupe_exact(df: DataFrame, text: str = "content_clean", order_by: str = "id") -> DataFrame:
    """One whole row per distinct ``text`` (byte-exact; all NULLs are one
    group): the row with the smallest ``order_by`` in the column's own order.

    Written as a grouped ``min`` over the row rather than a window so that the
    partial aggregate runs before the shuffle: a content repeated across a
    third of the table costs one row per map task, not one giant sort. Rows are
    dealt by the text's SHA-256, so each text is shuffled once.
    """
    best = "__best"
    return (
        df.groupBy(F.sha2(F.col(text), 256).alias("__key"))
        .agg(F.min(_ordered_row(df, order_by)).alias(best))
        .select(*[F.col(f"{best}.{c}").alias(c) for c in df.columns])
    )


def dedupe_dropped(df: DataFrame, text: str = "content_clean", order_by: str = "id") -> DataFrame:
    """Rows ``dedupe_exact`` drops, each with ``survivor_id`` and the group's
    ``fingerprint`` (MD5 of ``text``, NULL for the NULL group). Repeats of the
    surviving row itself are reported too, so that reported rows plus
    survivors always equal the input. Ids and hashes are written once with a
    number for each row, which tells such repeats from the survivor."""
    rows = df.select(F.col(order_by), F.sha2(F.col(text), 256).alias("_key"), F.md5(F.col(text)).alias("fingerprint"))
    rows = materialize(rows.withColumn("_number", F.monotonically_increasing_id()), "numbered_rows")
    best = rows.groupBy(F.col("_key").alias("_group")).agg(F.min(F.struct(F.col(order_by).alias("id"), "_number")).alias("_best"))
    joined = rows.join(best, F.col("_key").eqNullSafe(F.col("_group"))).where(F.col("_number") != F.col("_best._number"))
    return joined.select(order_by, F.col("_best.id").alias("survivor_id"), "fingerprint")
