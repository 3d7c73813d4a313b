"""Queries without SQL, against brute force or an exact round trip (sf0.01)."""

import duckdb
import numpy as np
from pyspark.sql import functions as F
from textvec.plans import publish


def test_dynamic_fields_round_trip(spark, sf001):
    packed = publish.dynamic_fields(spark, sf001).select(
        "id",
        F.expr("try_variant_get(dynamic, '$.content', 'string')").alias("content"),
        F.expr("try_variant_get(dynamic, '$.brand_bame_list', 'string')").alias("brands"),
        F.expr("size(map_keys(try_variant_get(dynamic, '$', 'map<string,string>')))").alias("n_fields"),
    )
    got = sorted(map(tuple, packed.collect()), key=repr)
    rows = duckdb.sql(f"SELECT id, content, brand_bame_list, 2 FROM '{sf001}/article_vectors.parquet'").fetchall()
    assert got == sorted(rows, key=repr)
