"""The previous row's value within a key, without putting a whole key in one task.

``Window.partitionBy(key)`` sends every row of a key to one task. Here rows
are range-partitioned on (key, order), so a large key spans several
partitions; the lag is taken inside each (partition, key) slice, and the
first row of a slice takes the last value of the same key's slice in the
nearest earlier partition. That boundary table has one row per (partition,
key) slice, and its own window holds at most one row per partition for a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                      partitions: int | None = None) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same ``key`` in ``order`` (null for the first)."""
    order = list(order)
    spread = df.repartitionByRange(partitions, key, *order) if partitions else df.repartitionByRange(key, *order)
    ranged = spread.withColumn("__pid", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    local = Window.partitionBy("__pid", key).orderBy(*order)
    with_local = ranged.withColumn("__prev", F.lag(value).over(local)).withColumn(
        "__first", F.row_number().over(local) == 1)
    last_of_slice = ranged.groupBy("__pid", key).agg(
        F.max_by(F.col(value), F.struct(*order)).alias("__last"))
    carried = last_of_slice.withColumn(
        "__carry", F.lag("__last").over(Window.partitionBy(key).orderBy("__pid"))).drop("__last")
    joined = with_local.join(carried, ["__pid", key], "left")
    result = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    return joined.withColumn(out, result).drop("__pid", "__prev", "__first", "__carry")
