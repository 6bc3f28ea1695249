"""Forecasts per customer: next quarter's spend, and who will probably stop buying.

Each snapshot date has its own model, fitted on the quarter before it: features from before
that quarter, and what customers did during it. Nothing dated at the snapshot or later takes
part. The first snapshot is long enough ago to compare the forecasts with what happened.
Models and the errors measured are stored under the output folder.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.operators import campaigns, channels, evaluation, journey, models
from custlytics.plans.clv_jobs import CHURN_FEATURES, model_features
from custlytics.session import shared_dir, stored_table
from custlytics.sources.tables import Warehouse

HORIZON_DAYS = 90
CHECKED = date(2024, 5, 1)
SNAPSHOTS = [CHECKED, date(2024, 8, 1)]
WATCHED_SEGMENTS = ["high_value", "mid_value"]


def _quarter_before(snapshot: date) -> date:
    return snapshot - timedelta(HORIZON_DAYS)


CUTOFFS = sorted({c for s in SNAPSHOTS for c in (s, _quarter_before(s))})


def _steady(rows: DataFrame, features: list[str]) -> DataFrame:
    """Training rows in an order and precision that do not depend on how tasks happened to sum and deal them."""
    n = rows.count()
    parts = max(1, -(-n // models.ROWS_PER_TRAINING_PARTITION))
    return (rows.withColumns({c: F.round(c, 6) for c in features})
            .repartition(parts, "customer_id").sortWithinPartitions("customer_id"))


def _known_on(snapshot: date, of_checked: str) -> F.Column:
    """What happened after the snapshot, for the one that is long enough ago."""
    return F.when(F.lit(snapshot == CHECKED), F.col(of_checked))


def future_spend(purchases: DataFrame, folder: str) -> DataFrame:
    """Per snapshot and customer with an earlier purchase: predicted and actual spend of the next 90 days."""
    rows = stored_table(journey.features_at_cutoffs(purchases, CUTOFFS, HORIZON_DAYS), "spend_snapshots")

    def forecast(snapshot: date) -> DataFrame:
        past = rows.where(F.col("cutoff") == F.lit(_quarter_before(snapshot)))
        training, medians = model_features(past)
        now = model_features(rows.where(F.col("cutoff") == F.lit(snapshot)), medians)[0]
        if past.isEmpty():
            scored = now.withColumn("predicted_amount", F.lit(None).cast("double"))
        else:
            steady = _steady(training.withColumn("target", F.round("future_amount", 2)), CHURN_FEATURES).persist()
            fitted = models.fit_clv_forest(steady, CHURN_FEATURES)
            steady.unpersist()
            models.FittedModel(CHURN_FEATURES, medians, fitted).save(f"{folder}/models/{snapshot}")
            scored = models.predict_value(fitted, now.withColumns({c: F.round(c, 6) for c in CHURN_FEATURES}), "predicted_amount")
        return scored.select(F.lit(snapshot).alias("snapshot_date"), "customer_id", "predicted_amount",
                             _known_on(snapshot, "future_amount").alias("actual_amount"))

    forecasts = stored_table(reduce(DataFrame.unionByName, map(forecast, SNAPSHOTS)), "future_spend")
    pair = ("actual_amount", "predicted_amount")
    errors = evaluation.rmse(forecasts, *pair).crossJoin(evaluation.clv_error(forecasts, *pair).select("mape", "within_margin"))
    errors.coalesce(1).write.mode("overwrite").parquet(f"{folder}/errors")
    return forecasts


def future_spend_forecast(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """What each customer will spend in the next 90 days, next to the actual spend where it is known."""
    return future_spend(Warehouse(spark, root).purchases, output or shared_dir(spark, "future_spend"))


def watchlist(activity: DataFrame, folder: str) -> DataFrame:
    """Churn probability and risk per snapshot and watched customer, from ``channels.activity_at_cutoffs`` at ``CUTOFFS``."""
    rows = stored_table(activity.where(F.col("customer_segment").isin(WATCHED_SEGMENTS)), "channel_activity")

    def score(snapshot: date) -> DataFrame:
        past = rows.where(F.col("cutoff") == F.lit(_quarter_before(snapshot))).withColumn("label", F.col("churned").cast("double"))
        now = rows.where(F.col("cutoff") == F.lit(snapshot))
        if past.select("label").distinct().count() < 2:
            scored = now.withColumn("churn_probability", F.lit(None).cast("double"))
        else:
            steady = _steady(past, channels.FEATURES).persist()
            fitted = models.fit_logistic_l2(steady, channels.FEATURES, "label", c=0.1)
            steady.unpersist()
            models.FittedModel(channels.FEATURES, {}, fitted).save(f"{folder}/models/{snapshot}")
            scored = models.predict_probability(fitted, now)
        return scored.select(F.lit(snapshot).alias("snapshot_date"), "customer_id", "customer_segment", "churn_probability",
                             F.when(F.col("churn_probability").isNotNull(), campaigns.risk_level(F.col("churn_probability")))
                             .alias("risk_level"), _known_on(snapshot, "churned").alias("churned"))

    scored = stored_table(reduce(DataFrame.unionByName, map(score, SNAPSHOTS)), "churn_watchlist")
    checked = scored.where("churned IS NOT NULL")
    recall = checked.where("customer_segment = 'high_value' AND churned = 1").agg(
        F.avg(F.when(F.col("risk_level") != "Low", 1.0).otherwise(0.0)).alias("high_value_recall"))
    evaluation.roc_auc(checked, "churned", "churn_probability").crossJoin(recall).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/errors")
    return scored


def churn_watchlist(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The mid- and high-value customers who still buy, with the probability that they stop in the next 90 days."""
    w = Warehouse(spark, root)
    activity = channels.activity_at_cutoffs(w.customers, w.customer_orders, w.product_views, w.website_sessions,
                                            w.email_campaigns, w.customer_support, CUTOFFS, HORIZON_DAYS)
    return watchlist(activity, output or shared_dir(spark, "churn_watchlist"))
