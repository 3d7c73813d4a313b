"""Part files under an object-store prefix: listing, reading with the source
file of every row, and writing one output per input file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_part_files(spark: SparkSession, path: str, prefix: str = "part") -> DataFrame:
    """Files directly under ``path`` whose names begin with ``prefix``:
    ``(path, length)`` in name order."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"{prefix}*").load(path)
    return files.select("path", "length").orderBy("path")


def scan_parquet_parts(spark: SparkSession, path: str, prefix: str = "part", schema=None) -> DataFrame:
    """Read every row of every Parquet file named ``prefix*`` under ``path``,
    with ``source_file`` naming the file each row came from."""
    reader = spark.read.option("pathGlobFilter", f"{prefix}*")
    if schema is not None:
        reader = reader.schema(schema)
    return with_source_file(reader.parquet(path))


def stream_parquet_parts(spark: SparkSession, path: str, schema, prefix: str = "part",
                         max_bytes: int | None = None) -> DataFrame:
    """``scan_parquet_parts`` as a stream of the files that land under ``path``. A file is
    read whole in one micro-batch of about ``max_bytes``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{prefix}*")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return with_source_file(reader.parquet(path))


def with_source_file(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_name").alias("source_file"))


def part_file_rows(df: DataFrame, file_col: str = "part_file", prefix: str = "part") -> DataFrame:
    """Rows of a listing held as a column: those whose file name begins with
    ``prefix`` (case-sensitive)."""
    return df.where(F.col(file_col).startswith(prefix))


def part_file_counts(df: DataFrame, file_col: str = "part_file", prefix: str = "part") -> DataFrame:
    """One row per part file with the number of rows it holds."""
    return part_file_rows(df, file_col, prefix).groupBy(file_col).agg(F.count(F.lit(1)).alias("n_rows"))


def write_parquet_parts(df: DataFrame, path: str, file_col: str = "part_file") -> None:
    """Write one output per input file, under ``<path>/<file_col>=<name>/``.

    Only the outputs of files present in ``df`` are replaced (dynamic
    partition overwrite), so rerunning some files leaves the others as they
    were. Rows are first rebalanced by file (adaptive execution packs small
    files into one task and splits a file holding a large share of rows), so
    each output gets few, well-sized Parquet files.
    """
    (
        df.hint("rebalance", file_col)
        .sortWithinPartitions(file_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(file_col)
        .parquet(path)
    )


def read_parquet_parts(spark: SparkSession, path: str, schema, file_col: str = "part_file") -> DataFrame:
    """Read back outputs written by ``write_parquet_parts`` with a fixed schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
