"""Purchase journey: per-purchase sequence features and per-customer aggregates.

Purchases are ordered within a customer by purchase time, then purchase id
(a unique tie-breaker, since several purchases can share a timestamp). NaN
amounts and scores are read as missing, and exact repeated rows count once.

Sequence features come from ``sequence.sequence_features``: rows are
range-partitioned on (customer, time, id) and walked in order, with state
carried across partition boundaries, so a customer holding a large share of
purchases is spread over many tasks. The ``*_windowed`` functions state the
same features as customer-partitioned window frames; they are the
definition the sequence pass is tested against.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlytics.functions.common import elapsed_days, nan_to_null
from custlytics.operators import sequence

ORDER = ["purchase_date", "purchase_id"]


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """NaN amounts and scores become null; exact repeated rows are kept once."""
    return (purchases
            .withColumn("purchase_amount", nan_to_null("purchase_amount"))
            .withColumn("sustainability_score", nan_to_null("sustainability_score"))
            .dropDuplicates())


def _w():
    return Window.partitionBy("customer_id").orderBy(*ORDER)


JOURNEY_OUTPUT = ["purchase_id", "customer_id", "purchase_date", "purchase_amount", "days_since_last_purchase",
                  "purchase_frequency", "eco_product_ratio", "sustainability_engagement", "month", "quarter",
                  "is_holiday_season", "is_eco_product", "sustainability_score", "customer_name"]


def purchase_sequence(purchases: DataFrame, windows: bool = True) -> DataFrame:
    """All sequence features of the cleaned purchases, with calendar columns; those over the last rows only with ``windows``."""
    return sequence.with_calendar(sequence.sequence_features(clean_purchases(purchases), windows=windows))


def purchase_journey(purchases: DataFrame) -> DataFrame:
    """Gap to the previous purchase, 1-based position, expanding eco means and season."""
    return purchase_sequence(purchases, windows=False).select(*JOURNEY_OUTPUT)


def rolling_spend(purchases: DataFrame, rows: int = 30) -> DataFrame:
    """Mean non-null amount over each purchase and the ``rows - 1`` before it (rows, not days)."""
    if rows != sequence.ROLL:
        return rolling_spend_windowed(purchases, rows)
    return sequence.sequence_features(clean_purchases(purchases)).select(
        "purchase_id", "customer_id", F.col("avg_purchase_amount_30d").alias(f"avg_purchase_amount_{rows}d"))


def spend_trend(purchases: DataFrame, rows: int = 5) -> DataFrame:
    """Least-squares slope of amount on position over each purchase and the ``rows - 1`` before it."""
    if rows != sequence.SLOPE:
        return spend_trend_windowed(purchases, rows)
    return sequence.sequence_features(clean_purchases(purchases)).select(
        "purchase_id", "customer_id", "purchase_trend")


def purchase_journey_windowed(purchases: DataFrame) -> DataFrame:
    """Gap to the previous purchase, 1-based position, expanding eco means and season."""
    p = clean_purchases(purchases)
    w = _w()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return p.select(
        "purchase_id", "customer_id", "purchase_date", "purchase_amount",
        elapsed_days(F.col("purchase_date"), F.lag("purchase_date").over(w)).alias("days_since_last_purchase"),
        F.row_number().over(w).cast("int").alias("purchase_frequency"),
        F.avg(F.col("is_eco_product").cast("double")).over(running).alias("eco_product_ratio"),
        F.avg("sustainability_score").over(running).alias("sustainability_engagement"),
        F.month("purchase_date").cast("int").alias("month"),
        F.quarter("purchase_date").cast("int").alias("quarter"),
        F.when(F.month("purchase_date").isin(11, 12), 1).otherwise(0).cast("int").alias("is_holiday_season"),
        "is_eco_product", "sustainability_score", "customer_name")


def rolling_spend_windowed(purchases: DataFrame, rows: int = 30) -> DataFrame:
    """Mean non-null amount over each purchase and the ``rows - 1`` before it (rows, not days)."""
    p = clean_purchases(purchases)
    frame = _w().rowsBetween(-(rows - 1), Window.currentRow)
    return p.select("purchase_id", "customer_id",
                    F.avg("purchase_amount").over(frame).alias(f"avg_purchase_amount_{rows}d"))


def spend_trend_windowed(purchases: DataFrame, rows: int = 5) -> DataFrame:
    """Least-squares slope of amount on position over each purchase and the ``rows - 1`` before it."""
    p = clean_purchases(purchases)
    w = _w()
    positioned = p.withColumn("__pos", F.row_number().over(w).cast("double"))
    frame = _w().rowsBetween(-(rows - 1), Window.currentRow)
    return positioned.select("purchase_id", "customer_id",
                             F.regr_slope("purchase_amount", "__pos").over(frame).alias("purchase_trend"))


def _midnight(d: date):
    return F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc)).cast("timestamp")


AGGREGATE_COLUMNS = [
    "customer_id", "purchase_amount_sum", "purchase_amount_mean", "purchase_amount_std", "purchase_amount_count",
    "days_since_last_purchase_mean", "days_since_last_purchase_std", "is_eco_product_mean", "is_eco_product_sum",
    "sustainability_score_mean", "sustainability_score_max", "purchase_frequency_max", "purchase_date_min",
    "purchase_date_max", "customer_lifetime_days", "recency_days"]


def customer_aggregates(journey: DataFrame, as_of: date | Column = date(2024, 7, 31), *per: str) -> DataFrame:
    """One row per customer of journey aggregates named ``<column>_<aggregate>``.

    Sums of no values are 0; other aggregates of no values are null. With further columns
    ``per``, customers are aggregated for each of their values, which ``as_of`` may use.
    """
    instant = as_of if isinstance(as_of, Column) else _midnight(as_of)
    amt = F.col("purchase_amount")
    gap = F.col("days_since_last_purchase").cast("double")
    eco = F.col("is_eco_product")
    score = F.col("sustainability_score")
    exact = score.try_cast("decimal(24,12)")
    agg = journey.groupBy(*per, "customer_id").agg(
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("purchase_amount_sum"),
        F.avg(amt).alias("purchase_amount_mean"),
        F.stddev_samp(amt).alias("purchase_amount_std"),
        F.count(amt).alias("purchase_amount_count"),
        F.avg(gap).alias("days_since_last_purchase_mean"),
        F.stddev_samp(gap).alias("days_since_last_purchase_std"),
        F.avg(eco.cast("double")).alias("is_eco_product_mean"),
        F.coalesce(F.sum(eco.cast("long")), F.lit(0).cast("long")).alias("is_eco_product_sum"),
        # Averaged in decimal, so a mean that is exactly a segment boundary (0.4, 0.6, 0.7)
        # is not pushed across it by floating-point summation. Scores that no decimal holds
        # are averaged as they are.
        F.when(F.count(score) == F.count(exact), F.avg(exact).cast("double")).otherwise(F.avg(score))
        .alias("sustainability_score_mean"),
        F.max("sustainability_score").alias("sustainability_score_max"),
        F.max("purchase_frequency").cast("int").alias("purchase_frequency_max"),
        F.min("purchase_date").alias("purchase_date_min"),
        F.max("purchase_date").alias("purchase_date_max"))
    return agg.select(
        *per, *AGGREGATE_COLUMNS[:-2],
        elapsed_days(F.col("purchase_date_max"), F.col("purchase_date_min")).alias("customer_lifetime_days"),
        elapsed_days(instant, F.col("purchase_date_max")).alias("recency_days"))


def churn_labels(aggregates: DataFrame, days: int = 90) -> DataFrame:
    """churned = 1 when recency is strictly more than ``days``."""
    return aggregates.select("customer_id", "recency_days",
                             F.when(F.col("recency_days") > days, 1).otherwise(0).cast("int").alias("churned"))


def features_at_cutoffs(purchases: DataFrame, cutoffs: Sequence[date], horizon_days: int = 90) -> DataFrame:
    """Per ``cutoff`` and customer: aggregates of the purchases before it, and what the customer did in the days after it.

    ``future_amount`` and ``churned`` (1 without a purchase within ``horizon_days``)
    are the only columns that see purchases from the cut-off on, so models trained
    on the others learn nothing from the future. The journey of each customer is walked
    once for all cut-offs: what it says of a purchase does not depend on later ones.
    """
    when = F.col("purchase_date")
    horizon = F.make_dt_interval(F.lit(horizon_days))
    all_cutoffs = F.array(*[_midnight(c) for c in cutoffs])
    earlier = F.explode(F.filter(all_cutoffs, lambda c: when < c)).alias("cutoff")
    past = customer_aggregates(
        purchase_journey(purchases.where(when < _midnight(max(cutoffs)))).select("*", earlier), F.col("cutoff"), "cutoff")
    later = F.explode(F.filter(all_cutoffs, lambda c: (when >= c) & (when < c + horizon))).alias("cutoff")
    future = clean_purchases(purchases.where(when >= _midnight(min(cutoffs)))).select("*", later).groupBy(
        "cutoff", "customer_id").agg(F.coalesce(F.sum("purchase_amount"), F.lit(0.0)).alias("future_amount"), F.lit(0).alias("churned"))
    return past.join(future, ["cutoff", "customer_id"], "left").fillna({"future_amount": 0.0, "churned": 1}).withColumn(
        "cutoff", F.to_date("cutoff"))


def features_at_cutoff(purchases: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """``features_at_cutoffs`` for a single cut-off."""
    return features_at_cutoffs(purchases, [cutoff], horizon_days).drop("cutoff")


def latest_names(purchases: DataFrame) -> DataFrame:
    """Each customer's name as written on their latest purchase (by time, then id)."""
    p = purchases.dropDuplicates()
    return p.groupBy("customer_id").agg(
        F.max_by("customer_name", F.struct(*ORDER)).alias("customer_name"))
