"""Native text expressions shared by the operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words when only ASCII digits and letters and all non-ASCII characters count.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    plain = F.octet_length(text) == F.length(text)
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain, F.lower(text)).otherwise(mapped)


def lower_words(text: Column) -> Column:
    """The words of a text in order, lower-cased; null gives an empty array."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_GAP), "")


def string_array(items) -> Column:
    return F.array(*[F.lit(x) for x in items]).cast("array<string>")


def table_of(spark, rows: list[dict], schema: str):
    """A few driver-held rows as a DataFrame that runs no Python code."""
    if not rows:
        return spark.sql("SELECT 1").limit(0).select(
            *[F.lit(None).cast(f.split(" ", 1)[1]).alias(f.split(" ", 1)[0]) for f in schema.split(", ")]
        )
    cells = []
    for row in rows:
        fields = []
        for field in schema.split(", "):
            name, kind = field.split(" ", 1)
            value = string_array(row[name]) if kind == "array<string>" else F.lit(row[name]).cast(kind)
            fields.append(value.alias(name))
        cells.append(F.struct(*fields))
    return spark.range(1).select(F.inline(F.array(*cells)))
