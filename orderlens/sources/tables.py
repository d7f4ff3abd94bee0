"""The six landed tables: their schemas and how to read them.

Dimension tables (suppliers, products, customers) stay small whatever the
order volume; the two facts (order rows and shipment rows) and the raw carrier
CSV lines grow with it.  Reading with an explicit schema keeps types stable
across files and lets Spark prune columns and push filters into the Parquet
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUPPLIER_ROSTER = T.StructType([
    T.StructField("supplier_id", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lead_time_days", T.IntegerType()),
    T.StructField("reliability_score", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("unit_cost", T.DecimalType(12, 2)),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("supplier_id", T.StringType()),
])

CUSTOMER_ACCOUNTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
])

ORDER_RECORDS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("supplier_country", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_cost", T.DecimalType(12, 2)),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DecimalType(5, 4)),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("cogs", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SHIPMENT_RECORDS = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("estimated_delivery", T.DateType()),
    T.StructField("actual_delivery", T.DateType()),
    T.StructField("on_time", T.BooleanType()),
    T.StructField("delay_days", T.DoubleType()),
    T.StructField("shipment_cost", T.DecimalType(18, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

INBOUND_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TRANSIT_RECORDS = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("variance_days", T.IntegerType()),
    T.StructField("delay_days", T.IntegerType()),
    T.StructField("shipment_cost", T.DecimalType(18, 2)),
])

SCHEMAS = {
    "supplier_roster": SUPPLIER_ROSTER,
    "product_catalog": PRODUCT_CATALOG,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "order_records": ORDER_RECORDS,
    "shipment_records": SHIPMENT_RECORDS,
    "inbound_csv_lines": INBOUND_CSV_LINES,
    "transit_records": TRANSIT_RECORDS,
}

# Tables that do not grow with order volume; at full size they hold at most
# tens of thousands of rows, which is what makes them safe to broadcast.
DIMENSIONS = ("supplier_roster", "product_catalog", "customer_accounts")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Tables:
    """The landed tables of one data folder, as lazy DataFrames."""

    suppliers: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    shipments: DataFrame
    csv_lines: DataFrame | None = None
    transit: DataFrame | None = None


def read_tables(spark: SparkSession, folder: str, with_csv: bool = False,
                with_transit: bool = False) -> Tables:
    """Read the five domain tables (and optionally the raw CSV lines and the transit inputs)."""
    return Tables(
        suppliers=read_table(spark, folder, "supplier_roster"),
        products=read_table(spark, folder, "product_catalog"),
        customers=read_table(spark, folder, "customer_accounts"),
        orders=read_table(spark, folder, "order_records"),
        shipments=read_table(spark, folder, "shipment_records"),
        csv_lines=read_table(spark, folder, "inbound_csv_lines") if with_csv else None,
        transit=read_table(spark, folder, "transit_records") if with_transit else None,
    )
