"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Lets Spark delete a query's shuffle files as soon as it has ended, and not when the driver collects its plan.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: The folders that this process wrote, by the table read from each.
WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def keep(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a result that several jobs read, under the cluster's shared checkpoint folder.

    Unlike a cached result it survives lost executors without being made again,
    so the shuffle files behind it can go.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    kept = spark.read.schema(frame.schema).parquet(path)
    WRITTEN[kept] = path
    return kept


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``keep`` returned, once everything made from them is written too."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(WRITTEN.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
