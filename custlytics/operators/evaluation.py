"""Model evaluation: ROC AUC, classification report, regression errors, targeting quality.

AUC is computed over scores grouped by distinct value, with the cumulative
negative count coming from a range-partitioned prefix sum, so ranking never
puts a whole class or table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlytics.functions.common import count_if


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """positives, negatives and AUC = P(score+ > score-) with ties counted one half.

    Scores are grouped per distinct value first. Each group's count of
    negatives scoring strictly lower comes from a prefix sum: groups are
    range-partitioned by score, each partition sums locally, and a small
    table of partition totals (one row per partition) supplies the offsets.
    """
    s = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    grouped = s.groupBy(F.col(score).cast("double").alias("s")).agg(
        count_if(F.col(label) == 1).alias("pos"), count_if(F.col(label) != 1).alias("neg"))
    ranged = grouped.repartitionByRange("s").withColumn("pid", F.spark_partition_id())
    ranged = ranged.persist()
    totals = ranged.groupBy("pid").agg(F.sum("neg").alias("pneg"), F.min("s").alias("pmin"))
    offsets = totals.select(
        "pid", F.coalesce(F.sum("pneg").over(Window.orderBy("pmin").rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("offset"))
    w_local = Window.partitionBy("pid").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("below_local", F.coalesce(F.sum("neg").over(w_local), F.lit(0)))
    with_off = local.join(F.broadcast(offsets), "pid")
    credit = F.col("pos") * (F.col("offset") + F.col("below_local") + 0.5 * F.col("neg"))
    agg = with_off.agg(F.sum("pos").cast("long").alias("positives"), F.sum("neg").cast("long").alias("negatives"),
                       F.sum(credit.cast("double")).alias("__credit"))
    return agg.select(
        F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("long")).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__credit") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    c = scored.agg(
        count_if((y == 1) & (p == 1)).alias("tp"), count_if((y == 0) & (p == 1)).alias("fp"),
        count_if((y == 1) & (p == 0)).alias("fn"), count_if((y == 0) & (p == 0)).alias("tn"))

    def safe(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when((pr + rc) > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ["tp", "fp", "fn", "tn"])
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s1 + s0
    m = c.select(p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                 p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                 safe(tp + tn, total).alias("acc"), total.alias("n"))
    rows = [
        m.select(F.lit("0").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f0").alias("f1"), F.col("s0").alias("support")),
        m.select(F.lit("1"), "p1", "r1", "f1", "s1"),
        m.select(F.lit("accuracy"), "acc", "acc", "acc", "n"),
        m.select(F.lit("macro avg"), (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
                 (F.col("f0") + F.col("f1")) / 2, "n"),
        m.select(F.lit("weighted avg"),
                 safe(F.col("p0") * F.col("s0") + F.col("p1") * F.col("s1"), F.col("n")),
                 safe(F.col("r0") * F.col("s0") + F.col("r1") * F.col("s1"), F.col("n")),
                 safe(F.col("f0") * F.col("s0") + F.col("f1") * F.col("s1"), F.col("n")), "n"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.union(r)
    return out.select("label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))


def rmse(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    s = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    return s.agg(F.count(F.lit(1)).alias("customers"),
                 F.sqrt(F.avg(F.pow(F.col(predicted) - F.col(actual), 2))).alias("rmse"))


def clv_error(scored: DataFrame, actual: str = "actual", predicted: str = "predicted",
              margin: float = 0.15) -> DataFrame:
    """MAPE over non-zero actuals and the share within ``margin``."""
    s = scored.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull() & (F.col(actual) != 0))
    ratio = F.abs(F.col(predicted) - F.col(actual)) / F.abs(F.col(actual))
    return s.agg(F.count(F.lit(1)).alias("customers"), F.avg(ratio).alias("mape"),
                 F.avg(F.when(ratio <= margin, 1.0).otherwise(0.0)).alias("within_margin"))


def targeting_metrics(scored: DataFrame, k: int = 100, label: str = "churned", score: str = "score",
                      value: str = "clv", value_cut: float | None = None, key: str = "customer_id") -> DataFrame:
    """precision@k, lift over the base rate and recall among high-value churners.

    The top k is a bounded top-k (``orderBy().limit(k)``), which Spark runs as
    a per-partition top-k followed by a merge of k rows per partition.
    """
    top = (scored.orderBy(F.col(score).desc_nulls_last(), F.col(key).asc()).limit(k)
           .select(key, F.lit(1).alias("__top")))
    j = scored.join(F.broadcast(top), key, "left")
    hv = (F.col(label) == 1) & (F.col(value) > F.lit(value_cut)) if value_cut is not None else F.lit(False)
    intop = F.col("__top").isNotNull()
    agg = j.agg(F.sum(F.when(intop, 1).otherwise(0)).alias("k"),
                F.avg(F.when(intop, F.col(label))).alias("precision_at_k"),
                F.avg(F.col(label).cast("double")).alias("base_rate"),
                count_if(hv).alias("high_value_churners"),
                count_if(hv & intop).alias("__hv_top"))
    return agg.select(
        F.col("k").cast("int").alias("k"), "precision_at_k", "base_rate",
        F.when(F.col("base_rate") > 0, F.col("precision_at_k") / F.col("base_rate")).alias("lift"),
        "high_value_churners",
        F.when(F.col("high_value_churners") > 0, F.col("__hv_top") / F.col("high_value_churners"))
        .alias("recall_high_value"))
