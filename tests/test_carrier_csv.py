"""Carrier CSV parsing against a straightforward line-by-line parser built on
Python's csv module, on the given tables and on made-up dirty lines."""

from __future__ import annotations

import csv
import datetime
import os
import re

import duckdb
import pytest

from landed import data_root
from orderlens.sources import carrier_csv as C
from orderlens.sources.tables import INBOUND_CSV_LINES, Tables

NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def brute_force(rows):
    """Accepted rows and rejected keys, one file at a time."""
    files: dict[str, dict[int, str]] = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    accepted, rejected = {}, set()
    for f, lines in files.items():
        header = [h.strip().lower() for h in next(csv.reader([lines[1]]))]
        for n, line in lines.items():
            if n == 1:
                continue
            if line == "" or line.startswith("#"):
                rejected.add((f, n))
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                rejected.add((f, n))
                continue
            val = {c: fields[header.index(c)] if c in header else None for c in C.SHIPMENT_CSV_COLUMNS}
            ok = bool(val["shipment_id"]) and bool(val["order_id"])
            for d in C.DATE_COLUMNS:
                x = val[d]
                if ok and x:
                    try:
                        ok = bool(re.match(r"^\d{4}-\d{2}-\d{2}$", x)) and bool(datetime.date.fromisoformat(x))
                    except ValueError:
                        ok = False
            for c in ("shipment_cost", "delay_days"):
                x = val[c]
                if ok and x and not NUMBER.match(x) and x.lower() != "nan":
                    ok = False
            d = val["delay_days"]
            if ok and d and NUMBER.match(d) and float(d) != int(float(d)):
                ok = False
            o = val["on_time"]
            if ok and o and o.lower() not in ("true", "false", "yes", "no"):
                ok = False
            if not ok:
                rejected.add((f, n))
                continue

            def blank(x):
                return None if x is None or x == "" or x.lower() == "nan" else x
            accepted[(f, n)] = (
                val["shipment_id"], val["order_id"], val["carrier"] or None,
                *[datetime.date.fromisoformat(val[d]) if val[d] else None for d in C.DATE_COLUMNS],
                None if not o else o.lower() in ("true", "yes"),
                None if blank(d) is None else int(float(d)),
                None if blank(val["shipment_cost"]) is None else round(float(val["shipment_cost"]), 2))
    return accepted, rejected


def _lines_table(spark, rows) -> Tables:
    df = spark.createDataFrame(rows, INBOUND_CSV_LINES)
    return Tables(None, None, None, None, None, csv_lines=df)


def _run(t: Tables):
    got = {}
    for r in C.csv_shipment_ingest(t).collect():
        v = tuple(r[2:])
        got[(r[0], r[1])] = v[:-1] + (None if v[-1] is None else float(v[-1]),)
    rejected = {(r[0], r[1]): r for r in C.csv_rejected_lines(t).collect()}
    return got, rejected


@pytest.mark.parametrize("size", ["sf0.001", "odd", "sf0.01"])
def test_matches_line_by_line_parser(spark, size):
    folder = os.path.join(data_root(), size)
    rows = duckdb.sql(f"SELECT file_name, line_number, line FROM "
                      f"'{folder}/inbound_csv_lines.parquet'").fetchall()
    want_ok, want_bad = brute_force(rows)
    from orderlens.sources.tables import read_tables
    got_ok, got_bad = _run(read_tables(spark, folder, with_csv=True))
    assert set(got_ok) == set(want_ok)
    assert set(got_bad) == want_bad
    assert got_ok == want_ok
    data_lines = {(f, n) for f, n, _ in rows if n > 1}
    assert set(got_ok) | set(got_bad) == data_lines and not set(got_ok) & set(got_bad)


def test_dirty_lines(spark):
    # Made-up carrier drop for the test: reordered upper-case header without a
    # cost column, and one line for each rejection rule.
    f = "landing/test/2024-01-01/drop.csv"
    rows = [
        (f, 1, " ORDER_ID ,Shipment_ID,carrier,ship_date,estimated_delivery,actual_delivery,on_time,delay_days"),
        (f, 2, 'O1,S1,"Keel & Crate, Ltd",2024-01-02,2024-01-05,2024-01-05,yes,0.0'),
        (f, 3, "O2,S2,Harbor Line,2024-01-02,2024-01-05,,,"),
        (f, 4, ""),
        (f, 5, "# comment"),
        (f, 6, "O3,S3,Harbor Line,2024-01-02,2024-01-05,2024-01-05,True,0,EXTRA"),
        (f, 7, ",S4,Harbor Line,2024-01-02,2024-01-05,2024-01-05,True,0"),
        (f, 8, "O5,S5,Harbor Line,2023-13-45,2024-01-05,2024-01-05,True,0"),
        (f, 9, "O6,S6,Harbor Line,2024-01-02,2024-01-05,2024-01-08,False,n/a"),
        (f, 10, "O7,S7,Harbor Line,2024-01-02,2024-01-05,2024-01-08,False,2.5"),
        (f, 11, "O8,S8,Harbor Line,2024-01-02,2024-01-05,2024-01-08,maybe,3"),
        (f, 12, "O9,S9,Ørsted Fragt,2024-01-02,2024-01-05,2024-01-08,FALSE,NaN"),
        (f, 13, 'O1,S1,"Keel & Crate, Ltd",2024-01-02,2024-01-05,2024-01-05,yes,0.0'),
    ]
    got, bad = _run(_lines_table(spark, rows))
    assert got[(f, 2)] == ("S1", "O1", "Keel & Crate, Ltd", datetime.date(2024, 1, 2),
                           datetime.date(2024, 1, 5), datetime.date(2024, 1, 5), True, 0, None)
    assert got[(f, 3)][5:8] == (None, None, None)
    assert got[(f, 12)][2] == "Ørsted Fragt" and got[(f, 12)][6:8] == (False, None)
    assert (f, 13) in got
    assert set(bad) == {(f, n) for n in (4, 5, 6, 7, 8, 9, 10, 11)}
    reasons = {n: bad[(f, n)]["reason"] for n in (4, 5, 6, 7, 8, 9, 10, 11)}
    assert reasons == {4: "empty line", 5: "comment line", 6: "field count differs from header",
                       7: "empty order_id", 8: "invalid date", 9: "invalid number",
                       10: "fractional delay_days", 11: "invalid on_time"}
    assert bad[(f, 8)]["line"] == rows[7][2]


def test_numbers_out_of_range_are_rejected(spark):
    # Made-up lines with a delay and a cost that are too large for their columns.
    header = ",".join(C.SHIPMENT_CSV_COLUMNS)
    good = {c: "" for c in C.SHIPMENT_CSV_COLUMNS} | {"shipment_id": "SHX1", "order_id": "ORD1"}
    lines = [good | {"delay_days": "99999999999"}, good | {"shipment_cost": "9" * 20}, good | {"delay_days": "3"}]
    rows = [("f.csv", 1, header)] + [("f.csv", n, ",".join(x.values())) for n, x in enumerate(lines, 2)]
    got, rejected = _run(_lines_table(spark, rows))
    assert set(got) == {("f.csv", 4)}
    assert {r.reason for r in rejected.values()} == {"number out of range"}


def test_lines_with_very_many_quotes_and_commas(spark):
    """A line of 100,000 quoted fields is rejected, and one long quoted carrier name is read."""
    header = "shipment_id,order_id,carrier"
    name = "a,b" * 100_000
    lines = [(1, header), (2, ",".join(['"x"'] * 100_000)), (3, f'S1,O1,"{name}"'), (4, '"' * 99_999), (5, "," * 100_000)]
    parsed = C.parse_shipment_lines(spark.createDataFrame(
        [("f", n, line) for n, line in lines], "file_name string, line_number int, line string"))
    found = {r.line_number: (r.reason, r.carrier) for r in parsed.select("line_number", "reason", "carrier").collect()}
    assert found[3] == (None, name)
    assert all(found[n][0] == "field count differs from header" for n in (2, 4, 5))
