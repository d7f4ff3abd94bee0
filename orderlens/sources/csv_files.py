"""Headed CSV files: reading with binding by name, and cleaning text columns.

Landed CSV files may order their columns differently or hold numbers as
text (``3.0`` in an integer column when the writer had missing values).  The
scan reads every field as text, binds columns by header name, and casts to
the declared schema leniently: a value that does not parse becomes null, and
an integral column accepts a whole number written with a decimal point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TRUE_FALSE = ["True", "False"]


def _cast_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        number = c.try_cast("double")
        return F.when(number == F.floor(number), number).try_cast(dtype.simpleString())
    if isinstance(dtype, T.DateType):
        return F.try_to_date(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BooleanType):
        low = F.lower(c)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return c.try_cast(dtype.simpleString())


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV at ``path``.

    With a schema, columns are bound by header name (case-insensitive) and
    cast to the declared types; a declared column missing from the header
    reads as null.  Files of one folder may order their columns differently;
    each is read by its own header.  Without a schema, Spark infers the types.
    """
    if schema is None:
        return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)
    scans = [_bind(spark.read.options(**READ_OPTIONS).csv(files), schema)
             for files in _files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], schema)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, in groups that have the same first line."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    headers = (lines.where("file_block_start = 0").withColumn("number", F.monotonically_increasing_id())
               .groupBy("file_path").agg(F.min_by("value", "number").alias("header")))
    return [row.files for row in headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()]


def _bind(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the schema's columns by name."""
    present = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = F.col(f"`{source}`") if source is not None else F.lit(None).cast("string")
        value = F.when(value != F.lit(""), value)
        cols.append(_cast_text(value, field.dataType).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def boolean_columns(df: DataFrame) -> list[str]:
    """The text columns, in order of name, that have values and hold only 'True' and 'False'.

    One aggregation decides for all of them at once.
    """
    text = sorted(f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType))
    if not text:
        return []
    flags = df.agg(*[F.coalesce(F.bool_and(F.col(c).isin(TRUE_FALSE)), F.lit(False)).alias(c)
                     for c in text]).first()
    return [c for c in text if flags[c]]


def infer_boolean_columns(df: DataFrame) -> DataFrame:
    """Turn the :func:`boolean_columns` into booleans."""
    return df.withColumns({c: F.col(c) == "True" for c in boolean_columns(df)})


def scan_with_booleans(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Headed CSV with the schema's types, but boolean where the values say so; and those columns' names."""
    text = csv_scan(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
    boolean = boolean_columns(text)
    return text.select(*[
        (F.col(f.name) == "True").alias(f.name) if f.name in boolean
        else _cast_text(F.col(f.name), f.dataType).cast(f.dataType).alias(f.name) for f in schema]), boolean


def sql_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run SQL over the registered tables and views; column names come back lower-cased."""
    result = spark.sql(statement)
    return result.toDF(*[c.lower() for c in result.columns])
