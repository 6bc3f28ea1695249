"""Jobs over the purchase feed: journey features, lifetime-value and churn models, campaigns.

Training reads purchases, builds one customer-grain feature table (persisted,
since the three models iterate over it), fits the models and stores the
scoring state in the shared folder. Scoring loads that state and applies the
same features, stored medians and models, then segments and targets.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.operators import campaigns, evaluation, journey, models, preparation
from custlytics.session import shared_dir, stored_table
from custlytics.sources.tables import Warehouse

AS_OF = date(2024, 7, 31)
# Where training leaves its models and scoring looks for them, under the shared folder.
SCORING_STATE = "clv_churn_state"
JOURNEY_COLUMNS = ["purchase_id", "customer_id", "purchase_date", "purchase_amount", "days_since_last_purchase",
                   "purchase_frequency", "eco_product_ratio", "sustainability_engagement", "month", "quarter",
                   "is_holiday_season"]
DATE_FEATURES = ["purchase_date_min", "purchase_date_max"]
CLV_FEATURES = [c for c in journey.AGGREGATE_COLUMNS if c not in ("customer_id", "purchase_amount_sum")]
CHURN_FEATURES = ["purchase_amount_sum"] + CLV_FEATURES


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).purchases


def aggregates_from(purchases: DataFrame, as_of: date = AS_OF) -> DataFrame:
    return journey.customer_aggregates(journey.purchase_journey(purchases), as_of)


def model_features(aggs: DataFrame, medians: dict[str, float | None] | None = None):
    """Aggregates as numbers without gaps, dates as epoch days; medians fitted on these rows or applied.

    A column without any value has no median and becomes 0.
    """
    t = aggs.withColumns({c: preparation.epoch_days(c) for c in DATE_FEATURES})
    if medians is None:
        medians = preparation.column_medians(t, CHURN_FEATURES)
    t = preparation.impute_with(t, medians).fillna(0, subset=CHURN_FEATURES)
    return t.withColumns({c: F.col(c).cast("double") for c in CHURN_FEATURES}), medians


def model_table(aggs: DataFrame, medians: dict[str, float | None] | None = None):
    """``model_features`` with the lifetime-value target and the churn label."""
    labelled = aggs.withColumns({"target": F.col("purchase_amount_sum"),
                                 "churned": F.when(F.col("recency_days") > 90, 1).otherwise(0).cast("int")})
    return model_features(labelled, medians)


# Journey and aggregates.

def purchase_journey(spark: SparkSession, root: str) -> DataFrame:
    return journey.purchase_journey(_purchases(spark, root)).select(*JOURNEY_COLUMNS)


def rolling_spend(spark: SparkSession, root: str) -> DataFrame:
    return journey.rolling_spend(_purchases(spark, root))


def spend_trend(spark: SparkSession, root: str) -> DataFrame:
    return journey.spend_trend(_purchases(spark, root))


def customer_aggregates(spark: SparkSession, root: str, as_of: date = AS_OF) -> DataFrame:
    return aggregates_from(_purchases(spark, root), as_of)


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    return journey.churn_labels(customer_aggregates(spark, root))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    cols = ["acquisition_channel", "account_status"]
    coded = preparation.label_encode(Warehouse(spark, root).customers, cols)
    return coded.select("customer_id", "acquisition_channel_code", "account_status_code")


def journey_features_at_cutoff(spark: SparkSession, root: str, cutoff: date = date(2024, 2, 1)) -> DataFrame:
    """Leak-free training rows: journey aggregates before the cut-off, churn label and spend after it."""
    return journey.features_at_cutoff(_purchases(spark, root), cutoff)


NUMERIC_AGGREGATES = [c for c in journey.AGGREGATE_COLUMNS if c != "customer_id" and c not in DATE_FEATURES]


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """All customer aggregates, with each missing number replaced by its column's median."""
    aggs = stored_table(customer_aggregates(spark, root), "customer_aggregates")
    return preparation.impute_median(aggs, NUMERIC_AGGREGATES)


def clv_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime-value target and every other aggregate as a feature, one row per customer."""
    filled = impute_median(spark, root)
    days = {c: preparation.epoch_days(c) for c in DATE_FEATURES}
    return filled.select("customer_id", F.col("purchase_amount_sum").alias("target"),
                         *[days[c].alias(c) if c in days else c for c in CLV_FEATURES])


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    ids = _purchases(spark, root).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return preparation.holdout_split(ids)


# Models.

def _training(spark: SparkSession, root: str):
    aggs = customer_aggregates(spark, root)
    t, medians = model_table(aggs)
    t, _ = models.sized_for_training(preparation.holdout_split(t))
    return t, medians


def _holdout_predictions(t: DataFrame, model, name: str) -> DataFrame:
    test = t.where(F.col("split") == "test")
    return models.predict_value(model, test, name).select(
        "customer_id", F.col("target").alias("actual"), F.col(name).alias("predicted"))


def clv_boosted_fit(spark: SparkSession, root: str) -> DataFrame:
    t, _ = _training(spark, root)
    m = models.fit_clv_boosted(t.where(F.col("split") == "train"), CLV_FEATURES)
    return _holdout_predictions(t, m, "clv_boosted")


def clv_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    t, _ = _training(spark, root)
    m = models.fit_clv_forest(t.where(F.col("split") == "train"), CLV_FEATURES)
    return _holdout_predictions(t, m, "clv_forest")


def churn_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    t, _ = _training(spark, root)
    m = models.fit_churn_forest(t.where(F.col("split") == "train"), CHURN_FEATURES)
    scored = models.predict_probability(m, t.where(F.col("split") == "test"))
    return scored.select("customer_id", "churned", "churn_probability",
                         F.when(F.col("churn_probability") > 0.5, 1).otherwise(0).cast("int").alias("predicted"))


def predict_clv(state: models.ScoringState, table: DataFrame, model_type: str = "ensemble") -> DataFrame:
    """clv_boosted, clv_forest and clv_predicted ('xgb', 'rf' or their mean)."""
    state.require_trained()
    b = models.predict_value(state.boosted, table, "clv_boosted")
    both = models.predict_value(state.forest, b, "clv_forest")
    pred = {"xgb": F.col("clv_boosted"), "rf": F.col("clv_forest")}.get(
        model_type, (F.col("clv_boosted") + F.col("clv_forest")) / 2)
    return both.withColumn("clv_predicted", pred)


def train_state(spark: SparkSession, root: str):
    """Fit the three models on the training split; return (state, table with split, metrics)."""
    t, medians = _training(spark, root)
    train = t.where(F.col("split") == "train").persist()
    n_train = train.count()
    state = models.ScoringState(
        features=CLV_FEATURES, medians=medians,
        boosted=models.fit_clv_boosted(train, CLV_FEATURES),
        forest=models.fit_clv_forest(train, CLV_FEATURES),
        churn=models.fit_churn_forest(train, CHURN_FEATURES),
        training_rows=n_train, templates=list(campaigns.DEFAULT_TEMPLATES))
    return state, t


def clv_predict(spark: SparkSession, root: str, model_type: str = "ensemble") -> DataFrame:
    state, t = train_state(spark, root)
    return predict_clv(state, t, model_type).select("customer_id", "clv_boosted", "clv_forest", "clv_predicted")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    state, _ = train_state(spark, root)
    return (models.feature_importance(state.boosted, CLV_FEATURES, "boosted", spark)
            .unionByName(models.feature_importance(state.forest, CLV_FEATURES, "forest", spark))
            .unionByName(models.feature_importance(state.churn, CHURN_FEATURES, "churn_forest", spark)))


def clv_churn_training(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Train, save the scoring state, and report holdout metrics."""
    state, t = train_state(spark, root)
    state.save(output or shared_dir(spark, SCORING_STATE, run_scoped=False))
    test = t.where(F.col("split") == "test")
    scored = predict_clv(state, test)
    rm_b = evaluation.rmse(scored.select(F.col("target").alias("actual"), F.col("clv_boosted").alias("predicted")))
    rm_f = evaluation.rmse(scored.select(F.col("target").alias("actual"), F.col("clv_forest").alias("predicted")))
    churn = models.predict_probability(state.churn, test)
    auc = evaluation.roc_auc(churn.select(F.col("churned").alias("label"), F.col("churn_probability").alias("score")))
    acc = churn.agg(F.avg(F.when((F.col("churn_probability") > 0.5).cast("int") == F.col("churned"), 1.0)
                          .otherwise(0.0)).alias("value"))
    rows = (rm_b.select(F.lit("boosted").alias("model"), F.lit("rmse").alias("metric"), F.col("rmse").alias("value"))
            .unionByName(rm_f.select(F.lit("forest").alias("model"), F.lit("rmse").alias("metric"),
                                     F.col("rmse").alias("value")))
            .unionByName(auc.select(F.lit("churn_forest").alias("model"), F.lit("auc").alias("metric"),
                                    F.col("auc").alias("value")))
            .unionByName(acc.select(F.lit("churn_forest").alias("model"), F.lit("accuracy").alias("metric"),
                                    F.col("value")))
            .unionByName(spark.createDataFrame([("all", "training_rows", float(state.training_rows))],
                                               "model string, metric string, value double")))
    return rows


def score_customers(spark: SparkSession, state: models.ScoringState, purchases: DataFrame,
                    as_of: date = AS_OF) -> DataFrame:
    """Scores for every customer with a purchase, using the stored medians and models."""
    state.require_trained()
    # Segments look at the score as it is: a customer without one is not given the median.
    aggs = aggregates_from(purchases, as_of).withColumn("eco", F.col("sustainability_score_mean"))
    t, _ = model_table(aggs, state.medians)
    clv = predict_clv(state, t)
    scored = models.predict_probability(state.churn, clv)
    return scored.select("customer_id", "clv_predicted", "churn_probability", "eco")


def run_campaign(spark: SparkSession, state: models.ScoringState, purchases: DataFrame,
                 history_path: str, output_path: str) -> DataFrame:
    """Segment, target and message scored customers; append the run summary; write the scores."""
    scores = score_customers(spark, state, purchases).persist()
    seg = campaigns.assign_segments(scores, clv="clv_predicted", eco="eco")
    seg = seg.withColumn("risk_level", campaigns.risk_level(F.col("churn_probability")))
    seg = seg.withColumn("targeted", campaigns.is_targeted(F.col("segment"), F.col("churn_probability")))
    names = journey.latest_names(purchases)
    templates = campaigns.templates_table(spark, state.templates)
    msgs = campaigns.personalize(seg.join(names, "customer_id", "left"), templates).select(
        "customer_id", F.col("subject").alias("__subject"))
    out = (seg.join(msgs, "customer_id", "left")
           .select("customer_id", "clv_predicted", "churn_probability", "risk_level", "segment", "targeted",
                   F.when(F.col("targeted"), F.col("__subject")).alias("subject")))
    out.write.mode("overwrite").parquet(output_path)
    stored = spark.read.parquet(output_path)
    audience = stored.where(F.col("targeted")).withColumnRenamed("clv_predicted", "clv")
    uplift = campaigns.expected_uplift(audience)
    summary = campaigns.campaign_summary(stored, audience, uplift)
    run_time = datetime.now(timezone.utc)
    summary.withColumn("run_time", F.lit(run_time).cast("timestamp")).write.mode("append").parquet(history_path)
    return stored


def clv_campaign_scoring(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Score with the models that ``clv_churn_training`` stored last, or those at ``state_path``; refuse if there are none."""
    state = models.ScoringState.load(spark, state_path or shared_dir(spark, SCORING_STATE, run_scoped=False))
    run = shared_dir(spark, "campaign_runs")
    return run_campaign(spark, state, _purchases(spark, root), shared_dir(spark, "campaign_history", False),
                        run + "/scored")


# Watching the churn model age.

MONITORED_SNAPSHOTS = [date(2023, 10, 1), date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1),
                       date(2024, 3, 1), date(2024, 4, 1), date(2024, 5, 1)]


def store_churn_model(purchases: DataFrame, folder: str, cutoff: date = date(2023, 7, 1)) -> None:
    """Fit a churn forest on what was known at ``cutoff`` and store it with its medians."""
    rows = stored_table(journey.features_at_cutoff(purchases, cutoff), "churn_training")
    t, medians = model_features(rows)
    both_classes = rows.select("churned").distinct().count() == 2
    fitted = models.fit_churn_forest(models.sized_for_training(t)[0], CHURN_FEATURES) if both_classes else None
    models.FittedModel(CHURN_FEATURES, medians, fitted).save(folder)


def churn_drift(purchases: DataFrame, folder: str, snapshots: list[date] = MONITORED_SNAPSHOTS) -> DataFrame:
    """How well the stored churn model ranks the customers of each later snapshot; it is never fitted again.

    All snapshots are built in one pass over the purchases. Without a stored model this refuses to run.
    """
    spark = purchases.sparkSession
    state = models.FittedModel.load(spark, folder)
    rows = model_features(journey.features_at_cutoffs(purchases, snapshots), state.medians)[0]
    scored = (models.predict_probability(state.model, rows) if state.model else
              rows.withColumn("churn_probability", F.lit(None).cast("double")))
    scored = stored_table(scored.select("cutoff", "churned", "churn_probability"), "churn_snapshots")
    rates = scored.groupBy("cutoff").agg(F.count(F.lit(1)).alias("customers"), F.avg("churned").alias("churn_rate"))
    aucs = [evaluation.roc_auc(scored.where(F.col("cutoff") == F.lit(day)), "churned", "churn_probability")
            .select(F.lit(day).alias("snapshot_date"), "auc") for day in snapshots]
    return (reduce(DataFrame.unionByName, aucs).join(rates.withColumnRenamed("cutoff", "snapshot_date"), "snapshot_date", "left")
            .select("snapshot_date", F.coalesce("customers", F.lit(0)).alias("customers"), "churn_rate", "auc"))


def churn_drift_monitor(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Store a churn model as of July 2023, then score eight later months with the stored one."""
    folder = state_path or shared_dir(spark, "churn_model")
    store_churn_model(_purchases(spark, root), folder)
    return churn_drift(_purchases(spark, root), folder)


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores before saving and after reloading the state in a new session."""
    state, _ = train_state(spark, root)
    purchases = _purchases(spark, root)
    before = score_customers(spark, state, purchases).select(
        "customer_id", F.col("clv_predicted").alias("clv_before"), F.col("churn_probability").alias("churn_before"))
    path = shared_dir(spark, SCORING_STATE)
    state.save(path)
    fresh = spark.newSession()
    loaded = models.ScoringState.load(fresh, path)
    after = score_customers(fresh, loaded, _purchases(fresh, root)).select(
        "customer_id", F.col("clv_predicted").alias("clv_after"), F.col("churn_probability").alias("churn_after"))
    after_path = path + "/scores_after_reload"
    after.write.mode("overwrite").parquet(after_path)
    return (before.join(spark.read.parquet(after_path), "customer_id", "inner")
            .select("customer_id", "clv_before", "clv_after", "churn_before", "churn_after"))


# Stand-in scores from the aggregates, for segment and metric jobs.

def _standin(spark: SparkSession, root: str, purchases: DataFrame | None = None, as_of: date = AS_OF) -> DataFrame:
    p = purchases if purchases is not None else _purchases(spark, root)
    aggs = aggregates_from(p, as_of)
    return aggs.select("customer_id", F.col("purchase_amount_sum").alias("clv"),
                       F.col("sustainability_score_mean").alias("eco"), "recency_days",
                       "purchase_amount_mean", "purchase_frequency_max").persist()


def assign_segments(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.assign_segments(_standin(spark, root)).select("customer_id", "clv", "eco", "segment")


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.segment_profiles(_standin(spark, root))


def churn_risk_levels(spark: SparkSession, root: str) -> DataFrame:
    s = _standin(spark, root).select("customer_id", F.col("eco").alias("churn_probability"))
    return campaigns.churn_risk_levels(s)


def _labels_and_scores(spark: SparkSession, root: str) -> DataFrame:
    return _standin(spark, root).withColumn(
        "churned", F.when(F.col("recency_days") > 90, 1).otherwise(0).cast("int"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    s = _labels_and_scores(spark, root).select(F.col("churned").alias("label"), F.col("eco").alias("score"))
    return evaluation.roc_auc(s)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    s = _labels_and_scores(spark, root).select(
        F.col("churned").alias("label"),
        F.when(F.col("eco") > 0.5, 1).otherwise(0).alias("prediction"))
    return evaluation.classification_report(s)


def rmse(spark: SparkSession, root: str) -> DataFrame:
    s = _standin(spark, root).select(F.col("clv").alias("actual"),
                                     (F.lit(100.0) * F.col("purchase_frequency_max")).alias("predicted"))
    return evaluation.rmse(s)


def clv_error(spark: SparkSession, root: str) -> DataFrame:
    s = _standin(spark, root).select(
        F.col("clv").alias("actual"), (F.col("purchase_amount_mean") * F.col("purchase_frequency_max")).alias("predicted"))
    return evaluation.clv_error(s)


def _with_standin_probability(df: DataFrame) -> DataFrame:
    return df.withColumn("churn_probability", F.least(F.lit(1.0), F.col("recency_days") / F.lit(365.0)))


def target_audience(spark: SparkSession, root: str) -> DataFrame:
    seg = campaigns.assign_segments(_with_standin_probability(_standin(spark, root)))
    return campaigns.target_audience(seg).select("customer_id", "segment", "clv", "churn_probability")


def expected_uplift(spark: SparkSession, root: str) -> DataFrame:
    seg = campaigns.assign_segments(_with_standin_probability(_standin(spark, root)))
    return campaigns.expected_uplift(campaigns.target_audience(seg))


def campaign_summary(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    seg = campaigns.assign_segments(_with_standin_probability(_standin(spark, root))).persist()
    audience = campaigns.target_audience(seg)
    summary = campaigns.campaign_summary(seg, audience, campaigns.expected_uplift(audience))
    path = history_path or shared_dir(spark, "campaign_history", run_scoped=False)
    summary.withColumn("run_time", F.lit(datetime.now(timezone.utc)).cast("timestamp")) \
        .write.mode("append").parquet(path)
    return summary


def personalize_messages(spark: SparkSession, root: str) -> DataFrame:
    purchases = _purchases(spark, root)
    seg = campaigns.assign_segments(_standin(spark, root, purchases))
    named = seg.join(journey.latest_names(purchases), "customer_id", "left")
    return campaigns.personalize(named, campaigns.templates_table(spark))


def targeting_metrics(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    s = _labels_and_scores(spark, root)
    _, p80 = campaigns.segment_cutoffs(s)
    scored = s.withColumn("score", F.lit(1.0) - F.col("eco"))
    return evaluation.targeting_metrics(scored, k=k, value_cut=p80)


def campaign_roi(spark: SparkSession, root: str) -> DataFrame:
    seg = campaigns.assign_segments(_standin(spark, root))
    return campaigns.campaign_roi(seg, campaigns.scenarios_table(spark))


def segment_stability(spark: SparkSession, root: str, split_date: date = date(2024, 1, 1)) -> DataFrame:
    purchases = _purchases(spark, root)
    cut = F.lit(datetime(split_date.year, split_date.month, split_date.day, tzinfo=timezone.utc)).cast("timestamp")
    before = campaigns.assign_segments(_standin(spark, root, purchases.where(F.col("purchase_date") < cut),
                                                as_of=split_date))
    after = campaigns.assign_segments(_standin(spark, root, purchases))
    return campaigns.segment_stability(before, after)


# Reference SQL (DuckDB dialect) over views named after the warehouse tables.

_PURCHASES_SQL = """
SELECT DISTINCT purchase_id, customer_id, purchase_date,
       CASE WHEN isnan(purchase_amount) THEN NULL ELSE purchase_amount END AS purchase_amount,
       is_eco_product,
       CASE WHEN isnan(sustainability_score) THEN NULL ELSE sustainability_score END AS sustainability_score,
       customer_name
FROM purchases
"""

_JOURNEY_ALL_SQL = f"""
SELECT purchase_id, customer_id, purchase_date, purchase_amount,
       CAST(floor((epoch_us(purchase_date) - epoch_us(LAG(purchase_date) OVER w)) / 86400000000.0) AS INTEGER)
         AS days_since_last_purchase,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS purchase_frequency,
       AVG(is_eco_product::DOUBLE) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eco_product_ratio,
       AVG(sustainability_score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS sustainability_engagement,
       CAST(month(purchase_date) AS INTEGER) AS month, CAST(quarter(purchase_date) AS INTEGER) AS quarter,
       CAST(CASE WHEN month(purchase_date) IN (11, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday_season,
       is_eco_product, sustainability_score, customer_name
FROM ({_PURCHASES_SQL}) p
WINDOW w AS (PARTITION BY customer_id ORDER BY purchase_date, purchase_id)
"""

PURCHASE_JOURNEY_SQL = f"""
SELECT purchase_id, customer_id, purchase_date, purchase_amount, days_since_last_purchase, purchase_frequency,
       eco_product_ratio, sustainability_engagement, month, quarter, is_holiday_season
FROM ({_JOURNEY_ALL_SQL}) j
"""

ROLLING_SPEND_SQL = f"""
SELECT purchase_id, customer_id,
       AVG(purchase_amount) OVER (PARTITION BY customer_id ORDER BY purchase_date, purchase_id
                                  ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS avg_purchase_amount_30d
FROM ({_PURCHASES_SQL}) p
"""

SPEND_TREND_SQL = f"""
WITH q AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY purchase_date, purchase_id)::DOUBLE AS pos
           FROM ({_PURCHASES_SQL}) p)
SELECT purchase_id, customer_id,
       REGR_SLOPE(purchase_amount, pos) OVER (PARTITION BY customer_id ORDER BY purchase_date, purchase_id
                                             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS purchase_trend
FROM q
"""

CUSTOMER_AGGREGATES_SQL = f"""
WITH a AS (
  SELECT customer_id, COALESCE(SUM(purchase_amount), 0.0) AS purchase_amount_sum,
         AVG(purchase_amount) AS purchase_amount_mean, STDDEV_SAMP(purchase_amount) AS purchase_amount_std,
         COUNT(purchase_amount)::BIGINT AS purchase_amount_count,
         AVG(days_since_last_purchase::DOUBLE) AS days_since_last_purchase_mean,
         STDDEV_SAMP(days_since_last_purchase::DOUBLE) AS days_since_last_purchase_std,
         AVG(is_eco_product::DOUBLE) AS is_eco_product_mean,
         COALESCE(SUM(is_eco_product), 0)::BIGINT AS is_eco_product_sum,
         AVG(sustainability_score::DECIMAL(24,12))::DOUBLE AS sustainability_score_mean,
         MAX(sustainability_score) AS sustainability_score_max,
         MAX(purchase_frequency)::INTEGER AS purchase_frequency_max,
         MIN(purchase_date) AS purchase_date_min, MAX(purchase_date) AS purchase_date_max
  FROM ({_JOURNEY_ALL_SQL}) j GROUP BY customer_id)
SELECT *, CAST(floor((epoch_us(purchase_date_max) - epoch_us(purchase_date_min)) / 86400000000.0) AS INTEGER)
            AS customer_lifetime_days,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-31 00:00:00+00') - epoch_us(purchase_date_max)) / 86400000000.0)
            AS INTEGER) AS recency_days
FROM a
"""

CHURN_LABELS_SQL = f"""
SELECT customer_id, recency_days, CAST(CASE WHEN recency_days > 90 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM ({CUSTOMER_AGGREGATES_SQL}) a
"""

_STANDIN_SQL = f"""
SELECT customer_id, purchase_amount_sum AS clv, sustainability_score_mean AS eco, recency_days,
       purchase_amount_mean, purchase_frequency_max
FROM ({CUSTOMER_AGGREGATES_SQL}) a
"""

_SEGMENTED_SQL = f"""
WITH s AS ({_STANDIN_SQL}),
c AS (SELECT QUANTILE_CONT(clv, 0.4) AS p40, QUANTILE_CONT(clv, 0.8) AS p80 FROM s)
SELECT s.*, CASE WHEN clv > p80 THEN (CASE WHEN eco > 0.6 THEN 'eco_champions' ELSE 'traditional_premium' END)
                 WHEN clv > p40 THEN (CASE WHEN eco > 0.4 THEN 'eco_adopters' ELSE 'traditional_medium' END)
                 ELSE 'low_value' END AS segment,
       LEAST(1.0, recency_days / 365.0) AS churn_probability
FROM s, c
"""

ASSIGN_SEGMENTS_SQL = f"SELECT customer_id, clv, eco, segment FROM ({_SEGMENTED_SQL}) x"

SEGMENT_PROFILES_SQL = f"""
WITH s AS ({_STANDIN_SQL}),
c AS (SELECT QUANTILE_CONT(clv, 0.4) AS p40, QUANTILE_CONT(clv, 0.8) AS p80 FROM s),
m AS (SELECT CASE WHEN clv > p80 AND eco > 0.6 THEN 'eco_champions'
                  WHEN clv >= p40 AND clv <= p80 AND eco > 0.4 THEN 'eco_adopters'
                  WHEN clv > p80 AND eco <= 0.4 THEN 'traditional_premium' END AS segment, clv, eco FROM s, c),
base AS (SELECT * FROM (VALUES ('eco_champions', 'Low'), ('eco_adopters', 'Medium'),
                               ('traditional_premium', 'Low')) v(segment, risk_level))
SELECT b.segment, COUNT(m.clv)::BIGINT AS customers, MIN(m.clv) AS clv_min, MAX(m.clv) AS clv_max,
       AVG(m.eco) AS avg_eco, b.risk_level
FROM base b LEFT JOIN m ON b.segment = m.segment GROUP BY b.segment, b.risk_level
"""

CHURN_RISK_LEVELS_SQL = f"""
SELECT customer_id, eco AS churn_probability,
       CASE WHEN eco > 0.7 THEN 'High' WHEN eco > 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM ({_STANDIN_SQL}) s
"""

ROC_AUC_SQL = f"""
WITH s AS (SELECT CASE WHEN recency_days > 90 THEN 1 ELSE 0 END AS label, eco AS score
           FROM ({_STANDIN_SQL}) x WHERE eco IS NOT NULL),
pos AS (SELECT score FROM s WHERE label = 1), neg AS (SELECT score FROM s WHERE label = 0),
pairs AS (SELECT SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS credit
          FROM pos p CROSS JOIN neg n)
SELECT (SELECT COUNT(*) FROM pos)::BIGINT AS positives, (SELECT COUNT(*) FROM neg)::BIGINT AS negatives,
       CASE WHEN (SELECT COUNT(*) FROM pos) > 0 AND (SELECT COUNT(*) FROM neg) > 0
            THEN credit / ((SELECT COUNT(*) FROM pos) * (SELECT COUNT(*) FROM neg)) END AS auc
FROM pairs
"""

RMSE_SQL = f"""
SELECT COUNT(*)::BIGINT AS customers, SQRT(AVG(POW(100.0 * purchase_frequency_max - clv, 2))) AS rmse
FROM ({_STANDIN_SQL}) s WHERE clv IS NOT NULL AND purchase_frequency_max IS NOT NULL
"""

CLV_ERROR_SQL = f"""
WITH s AS (SELECT clv AS actual, purchase_amount_mean * purchase_frequency_max AS predicted
           FROM ({_STANDIN_SQL}) x),
r AS (SELECT ABS(predicted - actual) / ABS(actual) AS ratio FROM s
      WHERE actual IS NOT NULL AND predicted IS NOT NULL AND actual <> 0)
SELECT COUNT(*)::BIGINT AS customers, AVG(ratio) AS mape,
       AVG(CASE WHEN ratio <= 0.15 THEN 1.0 ELSE 0.0 END) AS within_margin
FROM r
"""

TARGET_AUDIENCE_SQL = f"""
SELECT customer_id, segment, clv, churn_probability FROM ({_SEGMENTED_SQL}) x
WHERE segment = 'eco_champions' OR (segment = 'eco_adopters' AND churn_probability > 0.4)
"""

EXPECTED_UPLIFT_SQL = f"""
WITH a AS ({TARGET_AUDIENCE_SQL}),
r AS (SELECT * FROM (VALUES ('eco_champions', 0.22), ('eco_adopters', 0.15)) v(segment, rate)),
per AS (SELECT r.segment, COUNT(a.clv)::BIGINT AS customers, COALESCE(SUM(a.clv) * r.rate, 0.0) AS uplift
        FROM r LEFT JOIN a ON a.segment = r.segment GROUP BY r.segment, r.rate)
SELECT * FROM per UNION ALL SELECT 'total', SUM(customers)::BIGINT, SUM(uplift) FROM per
"""

CAMPAIGN_ROI_SQL = f"""
WITH s AS ({_SEGMENTED_SQL}),
sc AS (SELECT * FROM (VALUES ('base', 'eco_champions', 0.22, 5.0), ('base', 'eco_adopters', 0.15, 3.0),
                             ('low', 'eco_champions', 0.10, 5.0), ('low', 'eco_adopters', 0.05, 3.0))
       v(scenario, segment, uplift_rate, cost_per_customer)),
per AS (SELECT segment, COUNT(*) AS customers, SUM(clv) AS control FROM s GROUP BY segment),
j AS (SELECT sc.scenario, sc.segment, COALESCE(per.customers, 0)::BIGINT AS customers,
             COALESCE(per.control, 0.0) AS control_clv, sc.uplift_rate, sc.cost_per_customer
      FROM sc LEFT JOIN per ON sc.segment = per.segment)
SELECT scenario, segment, customers, control_clv, control_clv * (1 + uplift_rate) AS treated_clv,
       control_clv * (1 + uplift_rate) - control_clv AS uplift, (customers * cost_per_customer)::DOUBLE AS cost,
       CASE WHEN customers * cost_per_customer <> 0
            THEN (control_clv * (1 + uplift_rate) - control_clv) / (customers * cost_per_customer) END AS roi
FROM j
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS (SELECT CASE WHEN recency_days > 90 THEN 1 ELSE 0 END AS y, CASE WHEN eco > 0.5 THEN 1 ELSE 0 END AS p
           FROM ({_STANDIN_SQL}) x),
c AS (SELECT COUNT(CASE WHEN y = 1 AND p = 1 THEN 1 END)::DOUBLE AS tp,
             COUNT(CASE WHEN y = 0 AND p = 1 THEN 1 END)::DOUBLE AS fp,
             COUNT(CASE WHEN y = 1 AND p = 0 THEN 1 END)::DOUBLE AS fn,
             COUNT(CASE WHEN y = 0 AND p = 0 THEN 1 END)::DOUBLE AS tn FROM s),
m AS (SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             tp + fn AS s1, tn + fp AS s0, tp, tn FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
             CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0, s1 + s0 AS n FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', (tp + tn) / n, (tp + tn) / n, (tp + tn) / n, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n,
                 n::BIGINT FROM f
"""

LABEL_ENCODE_SQL = """
WITH c AS (SELECT customer_id, COALESCE(acquisition_channel, 'nan') AS ch, COALESCE(account_status, 'nan') AS st
           FROM customers),
a AS (SELECT ch, (DENSE_RANK() OVER (ORDER BY ch COLLATE C) - 1)::INTEGER AS code FROM (SELECT DISTINCT ch FROM c)),
b AS (SELECT st, (DENSE_RANK() OVER (ORDER BY st COLLATE C) - 1)::INTEGER AS code FROM (SELECT DISTINCT st FROM c))
SELECT c.customer_id, a.code AS acquisition_channel_code, b.code AS account_status_code
FROM c JOIN a ON c.ch = a.ch JOIN b ON c.st = b.st
"""

_NUMERIC_AGGREGATES = ["purchase_amount_sum", "purchase_amount_mean", "purchase_amount_std", "purchase_amount_count",
                       "days_since_last_purchase_mean", "days_since_last_purchase_std", "is_eco_product_mean",
                       "is_eco_product_sum", "sustainability_score_mean", "sustainability_score_max",
                       "purchase_frequency_max", "customer_lifetime_days", "recency_days"]

IMPUTE_MEDIAN_SQL = f"""
WITH a AS ({CUSTOMER_AGGREGATES_SQL}),
m AS (SELECT {", ".join(f"QUANTILE_CONT({c}, 0.5) AS m_{c}" for c in NUMERIC_AGGREGATES)} FROM a)
SELECT {", ".join(f"COALESCE({c}, m_{c}) AS {c}" if c in NUMERIC_AGGREGATES else c for c in journey.AGGREGATE_COLUMNS)}
FROM a, m
"""

CLV_TRAINING_SET_SQL = f"""
SELECT customer_id, purchase_amount_sum AS target, {", ".join(
    f"CAST(floor(epoch_us({c}) / 86400000000.0) AS INTEGER) AS {c}" if c in DATE_FEATURES else c for c in CLV_FEATURES)}
FROM ({IMPUTE_MEDIAN_SQL}) a
"""

SEGMENT_STABILITY_SQL = f"""
WITH before AS ({ASSIGN_SEGMENTS_SQL.replace("FROM purchases", "FROM purchases WHERE purchase_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'")}),
after AS ({ASSIGN_SEGMENTS_SQL}),
j AS (SELECT COALESCE(b.segment, 'none') AS segment_before, COALESCE(a.segment, 'none') AS segment_after
      FROM before b FULL OUTER JOIN after a ON b.customer_id = a.customer_id)
SELECT segment_before, segment_after, COUNT(*)::BIGINT AS customers, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM j GROUP BY segment_before, segment_after
"""

TARGETING_METRICS_SQL = f"""
WITH s AS (SELECT customer_id, CASE WHEN recency_days > 90 THEN 1 ELSE 0 END AS churned, clv,
                  1 - eco AS score FROM ({_STANDIN_SQL}) x),
c AS (SELECT QUANTILE_CONT(clv, 0.8) AS p80 FROM s),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY score DESC NULLS LAST, customer_id ASC) AS rk FROM s),
t AS (SELECT r.*, rk <= 100 AS top, churned = 1 AND clv > p80 AS hv FROM r, c)
SELECT COUNT(CASE WHEN top THEN 1 END)::INTEGER AS k,
       AVG(CASE WHEN top THEN churned END)::DOUBLE AS precision_at_k, AVG(churned::DOUBLE) AS base_rate,
       CASE WHEN AVG(churned::DOUBLE) > 0 THEN AVG(CASE WHEN top THEN churned END) / AVG(churned::DOUBLE) END AS lift,
       COUNT(CASE WHEN hv THEN 1 END)::BIGINT AS high_value_churners,
       CASE WHEN COUNT(CASE WHEN hv THEN 1 END) > 0
            THEN COUNT(CASE WHEN hv AND top THEN 1 END) / COUNT(CASE WHEN hv THEN 1 END) END AS recall_high_value
FROM t
"""
