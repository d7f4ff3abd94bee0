"""Full-refresh load of the landed tables into typed warehouse tables.

Loads dimensions first, then facts, into tables of a catalog namespace.  Each
target is replaced as a whole with one overwrite, so a rerun leaves exactly
the state of one run and a run stopped midway is repaired by rerunning.
Values are kept as landed, except that NaN in a floating column becomes null.
Row counts are read from the written Parquet footers, so they cost no second
pass over the data.  Afterwards the seven reporting views are published
over the new tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlens.functions.measures import nan_to_null
from orderlens.sources.csv_files import csv_scan, scan_with_booleans
from orderlens.sources.lasting_views import publish_views
from orderlens.sources.tables import SCHEMAS, table_path

# Source table -> warehouse table, in load order: dimensions before facts.
LOAD_ORDER = [
    ("supplier_roster", "suppliers"),
    ("product_catalog", "products"),
    ("customer_accounts", "customers"),
    ("order_records", "orders"),
    ("shipment_records", "shipments"),
]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every NaN in a floating column becomes null."""
    floats = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in floats}) if floats else df


def create_namespace(spark: SparkSession, database: str, location: str) -> None:
    """Create the namespace and the five typed (empty) tables if they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for source, target in LOAD_ORDER:
        if not spark.catalog.tableExists(f"{database}.{target}"):
            spark.catalog.createTable(f"{database}.{target}", path=f"{location}/{target}",
                                      source="parquet", schema=SCHEMAS[source])


def table_full_refresh(spark: SparkSession, df: DataFrame, database: str, target: str,
                       location: str) -> int:
    """Replace a table's rows with ``df`` in one overwrite; returns the rows written.

    The count reads the new table, which Parquet answers from file footers.
    """
    (df.write.mode("overwrite").format("parquet")
     .option("path", f"{location}/{target}")
     .saveAsTable(f"{database}.{target}"))
    spark.catalog.refreshTable(f"{database}.{target}")
    return spark.table(f"{database}.{target}").count()


def read_source(spark: SparkSession, folder: str, source: str, source_format: str) -> DataFrame:
    """A landed table as Parquet (``<name>.parquet``) or headed CSV (``<name>.csv``)."""
    if source_format == "csv":
        return csv_scan(spark, f"{folder.rstrip('/')}/{source}.csv", SCHEMAS[source])
    return spark.read.schema(SCHEMAS[source]).parquet(table_path(folder, source))


def dataset_full_load(spark: SparkSession, source_folder: str, database: str,
                      location: str, source_format: str = "parquet") -> DataFrame:
    """Load the five landed tables into ``database`` and publish the views.

    Returns one row per target table: its name, the rows loaded and whether
    the source was 'loaded' or 'missing'.  A missing source does not stop the
    other tables.
    """
    create_namespace(spark, database, location)
    manifest = []
    for source, target in LOAD_ORDER:
        try:
            df = read_source(spark, source_folder, source, source_format)
        except AnalysisException:
            manifest.append((target, 0, "missing"))
            continue
        rows = table_full_refresh(spark, nan_as_null(df), database, target, location)
        manifest.append((target, rows, "loaded"))
    publish_views(spark, database)
    # The manifest has one row per table.
    return spark.createDataFrame(manifest, "table_name string, rows_loaded bigint, status string")


def csv_dataset_load(spark: SparkSession, source_folder: str, database: str, location: str) -> DataFrame:
    """Load the five tables from headed CSV (``<name>.csv``, a file or a folder of files).

    Text columns that hold only 'True' and 'False' become boolean.  Returns one
    row per target table: rows loaded, values that are not null, the columns
    found to be boolean, and 'loaded', or 'missing' where there is no file.
    """
    create_namespace(spark, database, location)
    manifest = []
    for source, target in LOAD_ORDER:
        try:
            df, boolean = scan_with_booleans(spark, f"{source_folder.rstrip('/')}/{source}.csv", SCHEMAS[source])
        except AnalysisException:
            manifest.append((target, 0, 0, [], "missing"))
            continue
        rows = table_full_refresh(spark, nan_as_null(df), database, target, location)
        table = spark.table(f"{database}.{target}")
        values = sum(table.agg(*[F.count(c) for c in table.columns]).first())
        manifest.append((target, rows, values, boolean, "loaded"))
    return spark.createDataFrame(manifest, "table_name string, rows_loaded bigint, values_loaded bigint, "
                                           "boolean_columns array<string>, status string")
