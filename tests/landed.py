"""Where the test tables lie, and a DuckDB connection with them as views."""

from __future__ import annotations

import os

import duckdb

TABLES = ("supplier_roster", "product_catalog", "customer_accounts", "order_records",
          "shipment_records", "inbound_csv_lines", "transit_records")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
