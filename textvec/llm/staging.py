"""Intermediate tables that are deleted once the next one is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textvec.session import run_dir, short_lived_shuffles


class Staging:
    """Writes tables into a fresh folder of one run and deletes those that it wrote itself."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.written: dict[str, str] = {}

    def write(self, df: DataFrame, name: str, done: tuple[str, ...] | list[str] = ()) -> DataFrame:
        """``df`` written and read back. The tables ``done`` are not read after it any more."""
        path = run_dir(self.spark, name)
        with short_lived_shuffles(self.spark):
            df.write.parquet(path)
        self.written[name] = path
        self.drop(*done)
        return self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables written by this object."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
