"""Exact order statistics that stay distributed.

Rows are counted per value and the counts range-partitioned by value. The number
of rows in each partition, one figure per partition, tells which partition holds
a wanted rank, and only that partition is read to find the value. No task and no
step on the Spark driver grows with the number of rows or of distinct values.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(values: DataFrame, ranks: Callable[[int], Iterable[int]]) -> dict[object, tuple[int, dict[int, float]]]:
    """Per group in ``values`` (name, v): how many non-null ``v`` it has, and those at wanted 0-based ranks.

    ``ranks`` names the wanted ranks of a group of a given size. Groups are few: columns or classes.
    """
    counted = values.where("v IS NOT NULL").groupBy("name", "v").agg(F.count("*").alias("n"))
    ranged = (counted.repartitionByRange("name", "v").withColumn("part", F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        parts = defaultdict(list)
        for row in ranged.groupBy("name", "part").agg(F.sum("n").alias("n")).collect():
            parts[row["name"]].append((row["part"], row["n"]))
        wanted = []  # name, rank, the partition that holds it, and its rank there
        for name, sizes in parts.items():
            before = 0
            todo = set(ranks(sum(n for _, n in sizes)))
            for part, n in sorted(sizes):
                wanted += [(name, r, part, r - before) for r in todo if before <= r < before + n]
                before += n
        found = {name: (sum(n for _, n in sizes), {}) for name, sizes in parts.items()}
        if wanted:
            last = F.sum("n").over(Window.partitionBy("part", "name").orderBy("v"))
            holds = [F.when(F.col("name").eqNullSafe(F.lit(name)) & (F.col("part") == part)
                            & (F.col("last") > at) & (F.col("last") - F.col("n") <= at), F.lit(i))
                     for i, (name, _, part, at) in enumerate(wanted)]
            hits = (ranged.where(F.col("part").isin({part for _, _, part, _ in wanted})).withColumn("last", last)
                    .select("v", F.explode(F.array_compact(F.array(*holds))).alias("i")))
            for row in hits.collect():
                name, rank, _, _ = wanted[row["i"]]
                found[name][1][rank] = row["v"]
        return found
    finally:
        ranged.unpersist()


def _percentiles(values: DataFrame, ps: Sequence[float]) -> dict[object, list[float]]:
    """Per group, linearly interpolated percentiles (position ``p * (n - 1)``)."""
    def ends(p: float, n: int) -> tuple[int, int]:
        return math.floor(p * (n - 1)), math.ceil(p * (n - 1))

    def value(p: float, n: int, at: dict[int, float]) -> float:
        low, high = (at[rank] for rank in ends(p, n))
        return low if low == high else low + (high - low) * (p * (n - 1) - ends(p, n)[0])

    found = values_at_ranks(values, lambda n: [rank for p in ps for rank in ends(p, n)])
    return {name: [value(p, n, at) for p in ps] for name, (n, at) in found.items()}


def exact_percentiles(df: DataFrame, col: str | Column, ps: Sequence[float]) -> list[float | None]:
    """Linearly interpolated percentiles of a numeric column, computed exactly.

    Nulls are skipped; an empty input gives ``None`` for each ``p``.
    """
    value = F.col(col) if isinstance(col, str) else col
    values = df.select(F.lit(0).alias("name"), value.cast("double").alias("v"))
    return _percentiles(values, ps).get(0, [None] * len(ps))


def exact_percentile(df: DataFrame, col: str | Column, p: float) -> float | None:
    return exact_percentiles(df, col, [p])[0]


def value_at_rank(df: DataFrame, col: str, rank: int) -> float | None:
    """Exact value at 0-based ``rank`` among the non-null values of ``col``; null if there are fewer."""
    values = df.select(F.lit(0).alias("name"), F.col(col).cast("double").alias("v"))
    return values_at_ranks(values, lambda n: [rank]).get(0, (0, {}))[1].get(rank)


def exact_percentile_columns(df: DataFrame, cols: Sequence[str], p: float) -> dict[str, float | None]:
    """The exact interpolated ``p`` quantile of each column, in one pass over the rows for all columns."""
    if not cols:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols]))
    found = _percentiles(df.select(pairs.alias("pair")).select("pair.*"), [p])
    return {c: found.get(c, [None])[0] for c in cols}
