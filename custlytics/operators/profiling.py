"""Profiling of a table: overview, missing values, duplicates, column kinds, domains.

Each profile is a single aggregate over the input, so one scan answers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def overview(extract: DataFrame) -> DataFrame:
    """Rows, columns, distinct customers and orders, first and last order date."""
    return extract.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(extract.columns)).cast("int").alias("column_count"),
        F.countDistinct("customer_id").alias("distinct_customers"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def missing_values(df: DataFrame) -> DataFrame:
    """Null count and percentage per column (NaN counts as missing)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(f.name))
    counts = df.agg(*aggs)
    long = counts.unpivot(["__rows"], [f.name for f in df.schema.fields], "column_name", "null_count")
    return long.select(
        "column_name", "null_count",
        (F.lit(100.0) * F.col("null_count") / F.col("__rows")).alias("null_pct"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Surplus copies of full rows; nulls compare equal."""
    return surplus_copies(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")))


def surplus_copies(distinct_rows: DataFrame) -> DataFrame:
    """``duplicate_rows`` of a table given as distinct rows with the number of their ``copies``."""
    return distinct_rows.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.sum("copies").alias("rows")).select(
        "duplicate_rows", (F.lit(100.0) * F.col("duplicate_rows") / F.col("rows")).alias("duplicate_pct"))


def column_kinds(df: DataFrame) -> DataFrame:
    """Each column as numeric, text or other; read from the schema alone."""
    rows = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _NUMERIC):
            kind = "numeric"
        elif isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType)):
            kind = "text"
        else:
            kind = "other"
        rows.append((f.name, kind))
    return df.sparkSession.createDataFrame(rows, "column_name string, kind string")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Domain of a column with row counts; null is its own value."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
