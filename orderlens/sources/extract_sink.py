"""Writing the BI extracts as headed CSV folders.

Each extract goes to its own folder under the output root, replacing earlier
output.  Text holding a comma, quote or line break is double-quoted with
quotes doubled, dates are written yyyy-MM-dd, and nulls are empty fields, so
reading a folder back by header and schema gives the extract's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.extracts import EXTRACTS
from orderlens.sources.tables import Tables

# Spark trims leading and trailing spaces on write unless told not to; text is
# kept exactly as it is in the extract.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
               "nullValue": "", "emptyValue": '""', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_extract(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Write ``df`` as headed CSV at ``path`` (replacing it); returns the rows written."""
    out = df
    if single_file:
        # Extracts are aggregates, so one file with one header is a small write.
        out = out.repartition(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    # Extracts are aggregates: counting the written rows reads a small file.
    return read_csv_extract(df.sparkSession, path, df).count()


def read_csv_extract(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an extract folder back with the extract's own schema."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(like.schema).csv(path)


def bi_extract_refresh(t: Tables, out_root: str, single_file: bool = True) -> DataFrame:
    """Write the five extracts under ``out_root``; one row per extract with its row count."""
    spark = t.orders.sparkSession
    written = []
    for name, build in EXTRACTS.items():
        rows = write_csv_extract(build(t), f"{out_root.rstrip('/')}/{name}", single_file)
        written.append((name, rows))
    # One row per extract.
    return spark.createDataFrame(written, "extract_name string, rows_written bigint")
