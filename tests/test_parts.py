"""Part files: listing by prefix, reading with the source file, per-file outputs."""

from pyspark.sql import functions as F

from textvec.sources.parts import list_part_files, read_parquet_parts, scan_parquet_parts, write_parquet_parts


def test_listing_and_reading(spark, scratch):
    src = f"{scratch}/in"
    df = spark.range(202).withColumn("f", (F.col("id") % 101).cast("int"))
    for i in range(101):
        df.where(F.col("f") == i).coalesce(1).write.parquet(f"{scratch}/tmp{i}")
    import glob
    import shutil
    import os

    os.makedirs(src)
    for i in range(101):
        part = glob.glob(f"{scratch}/tmp{i}/part-*.parquet")[0]
        shutil.copy(part, f"{src}/part-{i:05d}.parquet")
    shutil.copy(part, f"{src}/other.parquet")
    assert list_part_files(spark, src).count() == 101
    rows = scan_parquet_parts(spark, src)
    assert rows.count() == 202
    assert rows.select("source_file").distinct().count() == 101


def test_rerun_replaces_only_its_files(spark, scratch):
    out = f"{scratch}/out"
    schema = "v int, part_file string"
    first = spark.createDataFrame([(1, "part-a"), (2, "part-b"), (3, "part-c")], schema)
    write_parquet_parts(first, out)
    write_parquet_parts(spark.createDataFrame([(9, "part-b")], schema), out)
    got = sorted(tuple(r) for r in read_parquet_parts(spark, out, first.schema).collect())
    assert got == [(1, "part-a"), (3, "part-c"), (9, "part-b")]
