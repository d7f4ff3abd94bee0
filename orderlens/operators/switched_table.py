"""Parquet tables whose partitions are replaced all at once or not at all.

Each write puts the new partitions into a folder of its own (``rows/run=...``)
and then adds one small file to ``versions`` that lists, for every partition,
the folder which holds it.  That file is the switch: readers follow the newest
list, so a run that dies before it leaves the table as it was, and running it
again completes the change.  Folders that the newest list no longer names are
left for the storage's own clean-up, because readers may still use them.  A
table takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

VERSIONS = "version bigint, folders map<string, string>"


def newest_version(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the newest version and the folder of each of its partitions."""
    try:
        versions = spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    except AnalysisException:  # nothing was written yet
        return 0, {}
    newest = versions.orderBy(F.desc("version")).first()
    return (newest.version, newest.folders) if newest else (0, {})


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, part: str,
                    only: list[str] | None = None) -> DataFrame:
    """The table's rows with the text column ``part``, of all partitions or ``only`` some."""
    _, folders = newest_version(spark, path)
    stored = T.StructType([f for f in schema if f.name != part]).add(part, "string")
    paths = [f"{path}/rows/run={run}/{part}={value}" for value, run in folders.items()
             if only is None or value in only]
    if not paths:
        return spark.createDataFrame([], stored)
    return (spark.read.schema(T.StructType(stored.fields + [T.StructField("run", T.StringType())]))
            .option("basePath", f"{path}/rows").parquet(*paths).drop("run"))


def replace_partitions(rows: DataFrame, path: str, part: str, values: list[str],
                       dropped: list[str] | None = None) -> None:
    """Replace the partitions ``values`` by ``rows``, which must have rows for each of them.

    The partitions ``dropped`` leave the table in the same step.
    """
    run = uuid.uuid4().hex
    if values:
        rows.write.partitionBy(part).parquet(f"{path}/rows/run={run}")
    switch(rows.sparkSession, path, dict.fromkeys(values, run), dropped or [])


def switch(spark: SparkSession, path: str, changed: dict[str, str], dropped: list[str]) -> None:
    """Publish a version without the dropped partitions, in which the changed ones lie in new folders."""
    version, folders = newest_version(spark, path)
    kept = {value: run for value, run in folders.items() if value not in dropped}
    (spark.createDataFrame([(version + 1, {**kept, **changed})], VERSIONS)
     .coalesce(1).write.mode("append").parquet(f"{path}/versions"))
