"""Catalog tables and views."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(name)


def register_view(spark: SparkSession, data, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Give rows an explicit schema (unless they already are a DataFrame) and
    expose them to SQL as a temporary view."""
    df = data if isinstance(data, DataFrame) else spark.createDataFrame(data, schema)
    df.createOrReplaceTempView(name)
    return df


def point_table_at(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Make Parquet files written before the whole contents of a table, created if
    missing. Only the catalog changes, at once; the old files stay. Columns are bound by
    name: an existing table keeps its own, which the files must hold with their types."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        return
    held = {f.name: f.dataType for f in schema}
    wrong = [f.name for f in spark.table(name).schema if held.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"columns {wrong} of {name} are missing or of another type in {path}")
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    spark.catalog.refreshTable(name)


def overwrite_table(df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Replace a table's whole contents, binding columns by name.

    An existing table keeps its column order (``insertInto`` binds by
    position, so the frame is reordered first); a new one is created, at
    ``path`` when given.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        target_cols = spark.table(name).columns
        missing = set(target_cols) - set(df.columns)
        if missing:
            raise ValueError(f"columns {sorted(missing)} of {name} are missing")
        df.select(*target_cols).write.insertInto(name, overwrite=True)
        return
    writer = df.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
