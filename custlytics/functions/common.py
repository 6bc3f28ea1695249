"""Small column and DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000


def nan_to_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null comparison gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Into how many tasks to deal ``rows`` so that the memory of each stays the same, however many there are."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole elapsed days between two timestamps (floor of hours / 24)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def describe(df: DataFrame, col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of ``col``.

    Grouped quartiles use ``percentile``, exact and linearly interpolated; it
    keeps one counter per distinct value of the group, suited to the day counts
    and monthly series it is used for.
    """
    c = F.col(col).cast("double")
    aggs = [
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.percentile(c, 0.25).alias("q25"),
        F.percentile(c, 0.5).alias("median"),
        F.percentile(c, 0.75).alias("q75"),
        F.max(c).alias("max"),
    ]
    filtered = df.where(F.col(col).isNotNull())
    if group_cols:
        return filtered.groupBy(*group_cols).agg(*aggs)
    return filtered.agg(*aggs)
