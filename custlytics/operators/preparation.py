"""Model inputs: encoding, imputation, splits, standardisation and training tables.

Fitted state (codes, medians, means and deviations) is computed as one-row
aggregates or small per-category tables; rows are never gathered to the
Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlytics.functions.quantiles import exact_percentile_columns, values_at_ranks

MISSING_TEXT = "nan"


def fit_label_encoder(df: DataFrame, cols: Sequence[str]) -> StringIndexerModel:
    """Codes per column in sorted text order (code point order); null is the text 'nan'."""
    filled = df.select(*[F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias(c) for c in cols])
    indexer = StringIndexer(inputCols=list(cols), outputCols=[f"{c}_code" for c in cols],
                            stringOrderType="alphabetAsc", handleInvalid="error")
    return indexer.fit(filled)


def apply_label_encoder(df: DataFrame, model: StringIndexerModel, cols: Sequence[str]) -> DataFrame:
    """Replace each column with its integer code; unseen texts raise."""
    filled = df
    for c in cols:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(MISSING_TEXT)))
    coded = model.transform(filled)
    for c in cols:
        coded = coded.withColumn(f"{c}_code", F.col(f"{c}_code").cast("int"))
    return coded


def label_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return apply_label_encoder(df, fit_label_encoder(df, cols), cols)


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column over its non-null values."""
    return exact_percentile_columns(df, cols, 0.5)


def impute_with(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    out = df
    for c, m in medians.items():
        if m is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(m).cast(df.schema[c].dataType)))
    return out


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's median over its non-null values (recomputed on this batch)."""
    return impute_with(df, column_medians(df, cols))


def epoch_days(col: str) -> F.Column:
    """Whole days since 1970-01-01 (UTC) of a timestamp column."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int")


def hash_fraction(key: str, seed: int) -> F.Column:
    """A uniform value in [0, 1) from a seeded hash of ``key``; stable under any partitioning."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def holdout_split(df: DataFrame, key: str = "customer_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: 'test' for a seeded-hash share ``test`` of keys, else 'train'."""
    return df.withColumn("split", F.when(hash_fraction(key, seed) < test, "test").otherwise("train"))


def stratified_split(df: DataFrame, label: str, key: str = "customer_id", test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """80/20 holdout with exactly round(test x class size) test rows per class.

    Rows are ranked by a seeded hash within their class. The cut-off hashes of
    all classes are exact order statistics, found together without sorting a
    class in one task.
    """
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)).cast("double"))
    last = lambda n: [k - 1] if (k := math.floor(test * n + 0.5)) else []
    cuts = values_at_ranks(hashed.select(F.col(label).alias("name"), F.col("__h").alias("v")), last)
    in_test = F.lit(False)
    for cls, (_, at) in cuts.items():
        for cut in at.values():
            in_test = in_test | (F.col(label).eqNullSafe(F.lit(cls)) & (F.col("__h") <= cut))
    return hashed.withColumn("split", F.when(in_test, "test").otherwise("train")).drop("__h")


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation per column (deviation 0 or undefined becomes 1)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        s = row[f"{c}__s"]
        out[c] = (row[f"{c}__m"], 1.0 if (s is None or s == 0) else s)
    return out


def apply_standardizer(df: DataFrame, stats: dict[str, tuple[float | None, float]], prefix: str = "z_",
                       fill_null: float | None = None) -> DataFrame:
    out = df
    for c, (m, s) in stats.items():
        z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        if fill_null is not None:
            z = F.coalesce(z, F.lit(fill_null))
        out = out.withColumn(f"{prefix}{c}", z)
    return out
