"""CSV scan round trips, boolean inference and loading from CSV sources."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from landed import data_root
from orderlens.session import scratch_path
from orderlens.sources import warehouse
from orderlens.sources.csv_files import csv_scan, infer_boolean_columns, sql_query
from orderlens.sources.extract_sink import CSV_OPTIONS
from orderlens.sources.tables import SHIPMENT_RECORDS, read_tables


def _rows(df):
    import math
    return Counter(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.collect())


def test_round_trip_with_reordered_columns(spark):
    t = read_tables(spark, os.path.join(data_root(), "odd"))
    path = scratch_path(spark, "csv-roundtrip")
    cols = list(reversed(SHIPMENT_RECORDS.names))
    t.shipments.select(*cols).write.options(**CSV_OPTIONS).csv(path)
    back = csv_scan(spark, path, SHIPMENT_RECORDS)
    assert back.columns == SHIPMENT_RECORDS.names
    assert _rows(back) == _rows(t.shipments)


def test_lenient_casts(spark, tmp_path):
    # Made-up file: an integer written as 3.0, NaN, a bad date, a missing column.
    path = tmp_path / "s.csv"
    path.write_text("SHIPMENT_ID,delay_days,lead,ship_date\nA,3.0,2.5,2024-13-45\nB,NaN,7,2024-01-02\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("shipment_id", T.StringType()),
                           T.StructField("lead", T.IntegerType()),
                           T.StructField("delay_days", T.DoubleType()),
                           T.StructField("ship_date", T.DateType()),
                           T.StructField("carrier", T.StringType())])
    rows = {r.shipment_id: r for r in csv_scan(spark, str(path), schema).collect()}
    assert rows["A"].lead is None and rows["A"].delay_days == 3.0 and rows["A"].ship_date is None
    assert rows["B"].lead == 7 and rows["B"].carrier is None
    assert str(rows["B"].ship_date) == "2024-01-02"


def test_boolean_inference(spark):
    df = spark.createDataFrame([("True", "yes", None, "True"), ("False", "True", None, None)],
                               "a string, b string, c string, d string")
    out = infer_boolean_columns(df)
    assert dict(out.dtypes) == {"a": "boolean", "b": "string", "c": "string", "d": "boolean"}
    assert [tuple(r) for r in out.select("a", "d").collect()] == [(True, True), (False, None)]


def test_load_from_csv_sources(spark):
    t = read_tables(spark, os.path.join(data_root(), "sf0.001"))
    folder = scratch_path(spark, "csv-sources")
    for name, df in [("supplier_roster", t.suppliers), ("product_catalog", t.products),
                     ("customer_accounts", t.customers), ("order_records", t.orders),
                     ("shipment_records", t.shipments)]:
        df.write.options(**CSV_OPTIONS).csv(f"{folder}/{name}.csv")
    got = {r[0]: r[1] for r in warehouse.dataset_full_load(
        spark, folder, "orderlens_csv_load", scratch_path(spark, "csv-wh"), "csv").collect()}
    assert got["orders"] == t.orders.count()
    loaded = spark.table("orderlens_csv_load.orders")
    assert _rows(loaded) == _rows(t.orders)
    upper = sql_query(spark, "SELECT count(*) AS N FROM orderlens_csv_load.orders")
    assert upper.columns == ["n"] and upper.first()[0] == t.orders.count()
    assert loaded.filter(F.col("loaded_at").isNull()).count() == 0


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up files with different column orders and a line break in a quoted name.
    from pyspark.sql import types as T
    (tmp_path / "a.csv").write_text('supplier_id,supplier_name\nS1,"Alder\nand Sons"\n')
    (tmp_path / "b.csv").write_text("supplier_name,supplier_id\nBirch,S2\n")
    schema = T.StructType([T.StructField("supplier_id", T.StringType()), T.StructField("supplier_name", T.StringType())])
    found = {tuple(r) for r in csv_scan(spark, str(tmp_path), schema).collect()}
    assert found == {("S1", "Alder\nand Sons"), ("S2", "Birch")}


def test_extract_has_one_header_and_counts_rows_with_line_breaks(spark, tmp_path):
    from orderlens.sources.extract_sink import read_csv_extract, write_csv_extract
    rows = spark.createDataFrame([("one\ntwo", 1), ("three", 2)], "name string, n int").repartition(4)
    path = str(tmp_path / "extract")
    assert write_csv_extract(rows, path) == 2
    assert _rows(read_csv_extract(spark, path, rows)) == _rows(rows)
    assert len(list((tmp_path / "extract").glob("*.csv"))) == 1
