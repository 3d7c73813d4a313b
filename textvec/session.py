"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs write their outputs (tables, per-file outputs, collections, streaming
checkpoints) under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private folder, so tests and notebooks work out of the box; a cluster session
without it is refused instead of silently writing to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Whether Spark deletes a query's shuffle files at its end, and not only when the driver's garbage is next collected.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state, read from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="textvec-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/textvec/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; a store that cannot be read raises instead of looking empty."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Queries run within it leave no shuffle files behind. For results that are written
    and read back, whose shuffles nothing reads again."""
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def materialize(df, job: str = "stage"):
    """Write a costly intermediate result (model output, for example) once
    as Parquet in the shared folder and read it back, cutting its lineage so
    that later jobs reuse it instead of recomputing it. It is computed in one
    pass and survives executor loss."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    with short_lived_shuffles(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
