"""Carriers' shipment CSV drops, parsed from their raw lines.

Each drop file arrives as numbered raw lines; line 1 is its header.  Columns
are bound by header name (case and surrounding spaces ignored, any order, a
missing column reads as null), fields honour CSV double quoting, and a data
line is accepted only if every field parses cleanly.  Rejected lines keep
their file, line number, raw text and the first rule they failed, so they can
be quarantined and fixed at the source.

Everything runs as column expressions: the header of each file is parsed
once, joined to its data lines, and the checks are a ``when`` chain, so the
work is spread over the lines, not the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import Tables

SHIPMENT_CSV_COLUMNS = ["shipment_id", "order_id", "carrier", "ship_date", "estimated_delivery",
                        "actual_delivery", "on_time", "delay_days", "shipment_cost"]
DATE_COLUMNS = ["ship_date", "estimated_delivery", "actual_delivery"]

# A field of a line read from its end, with the comma before it.  A comma separates
# fields if an even number of quote characters follows it in the line.  Nothing is
# tried twice, so the time and the stack don't grow with the number of quotes.
_FIELD_BACKWARDS = ',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_BOOLEAN_TEXT = ["true", "false", "yes", "no"]


def csv_fields(line: F.Column) -> F.Column:
    """The fields of a CSV line, with surrounding quotes removed and doubled quotes undone."""
    backwards = F.regexp_extract_all(F.concat(F.lit(","), F.reverse(line)), F.lit(_FIELD_BACKWARDS), 1)
    raw = F.transform(F.reverse(backwards), F.reverse)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def _blank_to_null(c: F.Column) -> F.Column:
    return F.when(c != F.lit(""), c)


def parse_shipment_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and, when rejected, the reason."""
    headers = lines.filter(F.col("line_number") == 1).select(
        "file_name",
        F.transform(csv_fields(F.col("line")), lambda h: F.lower(F.trim(h))).alias("header"))
    data = lines.filter(F.col("line_number") > 1).join(headers, "file_name", "left")
    # The split runs once per line: as the single element of a generator, the
    # fields become a column of their own, so a later filter on the reason is
    # not rewritten into many copies of the split expression.
    data = data.withColumn("_fields", F.explode(F.array(csv_fields(F.col("line")))))

    def field(name: str) -> F.Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))

    values = {name: field(name) for name in SHIPMENT_CSV_COLUMNS}
    data = data.withColumns({f"_v_{k}": v for k, v in values.items()})

    def v(name: str) -> F.Column:
        return F.col(f"_v_{name}")

    def bad_date(name: str) -> F.Column:
        x = v(name)
        return (x.isNotNull() & (x != "")
                & (~x.rlike(_ISO_DATE) | F.try_to_date(x, "yyyy-MM-dd").isNull()))

    def not_number(name: str) -> F.Column:
        x = v(name)
        return x.isNotNull() & (x != "") & ~x.rlike(_NUMBER) & (F.lower(x) != "nan")

    delay_num = F.when(v("delay_days").rlike(_NUMBER), v("delay_days").try_cast("double"))
    fractional_delay = delay_num.isNotNull() & (delay_num != F.floor(delay_num))
    cost = v("shipment_cost")
    too_large = (delay_num.isNotNull() & delay_num.try_cast("int").isNull()) | (
        cost.rlike(_NUMBER) & cost.try_cast("decimal(18,2)").isNull())
    on_time_text = F.lower(v("on_time"))
    bad_on_time = v("on_time").isNotNull() & (v("on_time") != "") & ~on_time_text.isin(_BOOLEAN_TEXT)

    reason = (
        F.when(F.col("line") == "", F.lit("empty line"))
        .when(F.col("line").startswith("#"), F.lit("comment line"))
        .when(F.col("header").isNull(), F.lit("file has no header"))
        .when(F.size("_fields") != F.size("header"), F.lit("field count differs from header"))
        .when(F.coalesce(v("shipment_id"), F.lit("")) == "", F.lit("empty shipment_id"))
        .when(F.coalesce(v("order_id"), F.lit("")) == "", F.lit("empty order_id"))
        .when(bad_date("ship_date") | bad_date("estimated_delivery") | bad_date("actual_delivery"),
              F.lit("invalid date"))
        .when(not_number("shipment_cost") | not_number("delay_days"), F.lit("invalid number"))
        .when(fractional_delay, F.lit("fractional delay_days"))
        .when(too_large, F.lit("number out of range"))
        .when(bad_on_time, F.lit("invalid on_time"))
    )

    def nullable(name: str) -> F.Column:
        x = _blank_to_null(v(name))
        return F.when(F.lower(x) != "nan", x)

    typed = {
        "shipment_id": v("shipment_id"),
        "order_id": v("order_id"),
        "carrier": _blank_to_null(v("carrier")),
        **{d: F.try_to_date(_blank_to_null(v(d)), "yyyy-MM-dd") for d in DATE_COLUMNS},
        "on_time": F.when(on_time_text.isin("true", "yes"), F.lit(True))
                    .when(on_time_text.isin("false", "no"), F.lit(False)),
        "delay_days": nullable("delay_days").try_cast("double").try_cast("int"),
        "shipment_cost": nullable("shipment_cost").try_cast("decimal(18,2)"),
    }
    return data.select("file_name", "line_number", "line", reason.alias("reason"),
                       *[typed[c].alias(c) for c in SHIPMENT_CSV_COLUMNS])


def csv_shipment_ingest(t: Tables) -> DataFrame:
    """Accepted lines as typed shipment rows, one per accepted line."""
    parsed = parse_shipment_lines(t.csv_lines)
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_number",
                                                          *SHIPMENT_CSV_COLUMNS)


def csv_rejected_lines(t: Tables) -> DataFrame:
    """Rejected data lines with the first rule they failed."""
    parsed = parse_shipment_lines(t.csv_lines)
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_number", "line",
                                                             "reason")


def ingest_carrier_drops(t: Tables, shipments_path: str, quarantine_path: str) -> dict[str, int]:
    """Parse once, write accepted rows and the quarantine, and return both counts."""
    parsed = parse_shipment_lines(t.csv_lines).persist()
    try:
        accepted = parsed.filter(F.col("reason").isNull()).select("file_name", "line_number",
                                                                  *SHIPMENT_CSV_COLUMNS)
        rejected = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_number",
                                                                     "line", "reason")
        accepted.write.mode("overwrite").parquet(shipments_path)
        rejected.write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    spark = t.csv_lines.sparkSession
    return {"accepted": spark.read.parquet(shipments_path).count(),
            "rejected": spark.read.parquet(quarantine_path).count()}
