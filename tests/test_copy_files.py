"""Copy files as a stream: any order of arrival and any restart give the same rows."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from textvec.operators.models import HashingEncoder, LexiconClassifier
from textvec.streaming import copy_files_stream, embedded_copy_files, process_copy_files
from textvec.streaming.copy_files import PART_COLUMNS

SURE = "the light of the day and the glow of the night and the "  # made-up copy that the classifier is sure of


def land(spark, scratch, folder, name, rows):
    rows = [(i, source, text, text, "B", "C", None, None, None) for i, source, text in rows]
    spark.createDataFrame(rows, PART_COLUMNS).coalesce(1).write.parquet(f"{scratch}/{folder}-{name}")
    os.makedirs(f"{scratch}/{folder}", exist_ok=True)
    shutil.copy(glob.glob(f"{scratch}/{folder}-{name}/part-*.parquet")[0], f"{scratch}/{folder}/{name}")


FILES = {
    "part-1.parquet": [("1", 1013, SURE), ("1", 1013, SURE), ("2", 9999, SURE), ("3", 1013, "few words")],
    "part-2.parquet": [("1", 1013, SURE), ("4", 1008, SURE), ("5", None, SURE), ("6", 1008, None)],
    "other.parquet": [("7", 1008, SURE)],
}


def run(spark, scratch, folder):
    copy_files_stream(
        spark, f"{scratch}/{folder}", f"{scratch}/{folder}-out", f"{scratch}/{folder}-checkpoint", LexiconClassifier(), HashingEncoder(dim=8),
    ).awaitTermination()
    return sorted((r.dwd_content_id, r.source_file) for r in embedded_copy_files(spark, f"{scratch}/{folder}-out").collect())


def test_order_and_restarts(spark, scratch):
    want = [("1", "part-1.parquet"), ("1", "part-1.parquet"), ("1", "part-2.parquet"), ("4", "part-2.parquet")]
    for name in FILES:
        land(spark, scratch, "all", name, FILES[name])
    assert run(spark, scratch, "all") == want
    for name in reversed(FILES):
        land(spark, scratch, "late", name, FILES[name])
        if name != "other.parquet":
            run(spark, scratch, "late")
    assert run(spark, scratch, "late") == want
    scored = spark.read.parquet(f"{scratch}/late-out/scored")
    assert {r.source_file: r["count"] for r in scored.groupBy("source_file").count().collect()} == {"part-1.parquet": 4, "part-2.parquet": 4}
    refused = spark.read.parquet(f"{scratch}/late-out/refused")
    assert sorted((r.dwd_content_id, r.reason) for r in refused.collect()) == [("2", "unknown_source"), ("5", "unknown_source")]


def test_a_repeated_batch_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([("1", 1013, SURE, SURE, "B", "C", None, None, None, "part-1")], PART_COLUMNS.simpleString()[7:-1].replace(":", " ") + ", source_file string")
    for _ in range(2):
        process_copy_files(rows, 0, f"{scratch}/twice", LexiconClassifier(), HashingEncoder(dim=8))
    assert embedded_copy_files(spark, f"{scratch}/twice").count() == 1
    assert spark.read.parquet(f"{scratch}/twice/scored").where(F.col("label") == "0").count() == 1
