"""What written intermediate results leave behind."""

from pyspark.sql import functions as F

from textvec.llm.staging import Staging
from textvec.session import DROP_SHUFFLES, materialize


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_results_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(DROP_SHUFFLES)
    for write in (materialize, Staging(spark).write):
        rows = spark.range(1000).groupBy((F.col("id") % 10).alias("g")).agg(F.count("id").alias("n"))
        assert {tuple(r) for r in write(rows, "counts").collect()} == {(g, 100) for g in range(10)}
        assert shuffle_files(spark) <= before
    assert spark.conf.get(DROP_SHUFFLES) == setting
