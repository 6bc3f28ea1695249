"""Purchase cadence: gaps between a customer's purchases and their distribution.

Gaps are computed without a window over all of a customer's rows, which
would put a hot customer in one task. With rows ordered by date then a tie
key, a row's gap is 0 unless it is the first row of its date, and the first
row's gap is the distance to the customer's previous distinct date. So:

* a window over each customer's **distinct dates** gives the previous date
  (bounded by the number of calendar days, whatever the row count);
* the first row of each date is the one with the smallest tie key, chosen by
  a window over rows equal in (customer, date, tie key): one order's fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlytics.functions.common import count_if, describe
from custlytics.functions.quantiles import exact_percentile

ACTIVE_ORDER_STATUSES = ["shipped", "delivered", "processing"]
GAP_BUCKETS = [("0-7", 0, 7), ("8-30", 7, 30), ("31-60", 30, 60), ("61-90", 60, 90),
               ("91-180", 90, 180), ("181-365", 180, 365), ("365+", 365, None)]


def active_orders(extract: DataFrame) -> DataFrame:
    """Rows of accounts exactly 'active' with an order shipped, delivered or processing."""
    return extract.where((F.col("account_status") == "active") & F.col("order_status").isin(ACTIVE_ORDER_STATUSES))


def date_gaps(df: DataFrame, key: str = "customer_id", date: str = "order_date", tie: str = "order_id",
              out: str = "days_between_orders") -> DataFrame:
    """Days from the previous row of the same ``key`` in (``date``, ``tie``) order.

    Null for a key's first row, 0 on the same date as the previous row; rows
    with a null date get null.
    """
    dated = df.where(F.col(date).isNotNull())
    firsts = dated.groupBy(key, date).agg(F.min(tie).alias("__first_tie"))
    info = firsts.withColumn("__prev", F.lag(date).over(Window.partitionBy(key).orderBy(date)))
    rows = dated.join(info, [key, date], "inner")
    w_ties = Window.partitionBy(key, date, tie).orderBy(F.lit(1))
    is_first = (F.col(tie).eqNullSafe(F.col("__first_tie"))) & (F.row_number().over(w_ties) == 1)
    gap = F.when(is_first, F.datediff(F.col(date), F.col("__prev"))).otherwise(F.lit(0)).cast("int")
    cols = df.columns + [out]
    result = rows.withColumn(out, gap).select(*cols)
    undated = df.where(F.col(date).isNull()).withColumn(out, F.lit(None).cast("int"))
    return result.unionByName(undated.select(*cols))


def purchase_gaps(active: DataFrame) -> DataFrame:
    """Extract-grain gaps: each active row against the customer's previous row.

    The rows of one order are equal here, so they travel as one row with their number. All but
    the first of them follow a row of the same date.
    """
    columns = ["customer_id", "order_id", "order_date", "order_value"]
    gaps = date_gaps(active.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("copies")))
    gap = F.when(F.col("copy") == 1, F.col("days_between_orders")).when(F.col("order_date").isNotNull(), 0)
    return gaps.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *columns, gap.alias("days_between_orders"))


def order_gaps(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct orders of active customers."""
    active_ids = customers.where(F.col("account_status") == "active").select("customer_id").distinct()
    o = (orders.where(F.col("order_status").isin(ACTIVE_ORDER_STATUSES) & F.col("order_date").isNotNull())
         .select("customer_id", "order_id", "order_date", "order_value").distinct()
         .join(active_ids, "customer_id", "left_semi"))
    return date_gaps(o)


def typical_gap(gaps: DataFrame) -> DataFrame:
    per = (gaps.where(F.col("days_between_orders").isNotNull()).groupBy("customer_id")
           .agg(F.avg("days_between_orders").alias("m")))
    return per.agg(F.count(F.lit(1)).alias("customers"), F.avg("m").alias("typical_gap_days"))


def gap_describe(gaps: DataFrame) -> DataFrame:
    return describe(gaps, "days_between_orders")


def gap_buckets(gaps: DataFrame) -> DataFrame:
    """Share of non-null gaps per day range; all seven ranges always present."""
    g = F.col("days_between_orders")
    label = F.lit(None).cast("string")
    for name, lo, hi in reversed(GAP_BUCKETS):
        cond = (g > lo) if hi is None else ((g >= lo) & (g <= hi) if lo == 0 else (g > lo) & (g <= hi))
        label = F.when(cond, F.lit(name)).otherwise(label)
    counted = (gaps.where(g.isNotNull()).groupBy(label.alias("bucket"))
               .agg(F.count(F.lit(1)).alias("gap_count")))
    spark = gaps.sparkSession
    order = spark.createDataFrame([(i, n) for i, (n, _, _) in enumerate(GAP_BUCKETS)], "ord int, bucket string")
    total = counted.agg(F.coalesce(F.sum("gap_count"), F.lit(0)).alias("__total"))
    return (order.join(counted, "bucket", "left").crossJoin(total)
            .select("ord", "bucket", F.coalesce("gap_count", F.lit(0)).cast("long").alias("gap_count"), "__total")
            .select("bucket", "gap_count",
                    F.when(F.col("__total") > 0, F.col("gap_count") / F.col("__total")).otherwise(F.lit(0.0))
                    .alias("share"), "ord")
            .orderBy("ord").drop("ord"))


def gap_histogram(gaps: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins from the smallest to the largest gap; the last bin includes the maximum."""
    g = F.col("days_between_orders").cast("double")
    vals = gaps.where(g.isNotNull()).select(g.alias("g"))
    rng = vals.agg(F.min("g").alias("lo0"), F.max("g").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    # Rounding can place a gap that lies on an edge one bin off, so the edges themselves decide.
    near = F.floor((F.col("g") - F.col("lo")) / width).cast("int") + 1
    edge = lambda i: F.col("lo") + (i - 1) * width
    placed = F.when(F.col("g") >= edge(near + 1), near + 1).when(F.col("g") < edge(near), near - 1).otherwise(near)
    binned = (vals.crossJoin(F.broadcast(rng))
              .select(F.least(placed, F.lit(bins)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("gap_count")))
    spark = gaps.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (all_bins.join(binned, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_end"),
                    F.coalesce("gap_count", F.lit(0)).cast("long").alias("gap_count"))
            .orderBy("bin"))


def _short(g):
    return (g >= 0) & (g <= 7)


def short_gap_counts(gaps: DataFrame) -> DataFrame:
    g = F.col("days_between_orders")
    return gaps.agg(
        F.countDistinct(F.when(_short(g), F.col("customer_id"))).alias("customers_with_short_gap"),
        count_if(_short(g)).alias("short_gap_rows"),
        F.count(g).alias("gap_rows"))


def gap_patterns(gaps: DataFrame) -> DataFrame:
    g = F.col("days_between_orders")
    per = gaps.groupBy("customer_id").agg(
        F.count(g).alias("total_intervals"),
        count_if(_short(g)).alias("intervals_0_7"),
        count_if((g >= 8) & (g <= 30)).alias("intervals_8_30"),
        count_if(g >= 31).alias("intervals_31_plus"))
    return (per.where(F.col("intervals_0_7") > 0)
            .withColumn("pct_short_intervals", F.lit(100.0) * F.col("intervals_0_7") / F.col("total_intervals")))


PATTERN_BANDS = ["100", "75-100", "50-75", "below_50"]


def pattern_bands(patterns: DataFrame) -> DataFrame:
    p = F.col("pct_short_intervals")
    band = (F.when(p == 100, F.lit("100")).when(p >= 75, F.lit("75-100")).when(p >= 50, F.lit("50-75"))
            .otherwise(F.lit("below_50")))
    counts = patterns.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("customer_count"))
    # The median spans every customer's percentage, so it uses the distributed exact quantile.
    median = exact_percentile(patterns, "pct_short_intervals", 0.5)
    overall = patterns.agg(F.count(F.lit(1)).alias("__n"), F.avg(p).alias("mean_pct"),
                           F.lit(median).cast("double").alias("median_pct"))
    spark = patterns.sparkSession
    order = spark.createDataFrame([(i, b) for i, b in enumerate(PATTERN_BANDS)], "ord int, band string")
    return (order.join(counts, "band", "left").crossJoin(overall)
            .select("ord", "band", F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
                    F.when(F.col("__n") > 0, F.coalesce("customer_count", F.lit(0)) / F.col("__n")).alias("share"),
                    "mean_pct", "median_pct")
            .orderBy("ord").drop("ord"))


def cadence_groups(gaps: DataFrame) -> DataFrame:
    """Per customer with a gap: always_frequent, mixed or never_frequent."""
    g = F.col("days_between_orders")
    per = gaps.groupBy("customer_id").agg(F.count(g).alias("n"), count_if(_short(g)).alias("s"))
    return per.where(F.col("n") > 0).select(
        "customer_id",
        F.when(F.col("s") == F.col("n"), F.lit("always_frequent")).when(F.col("s") > 0, F.lit("mixed"))
        .otherwise(F.lit("never_frequent")).alias("cadence_group"))


def cadence_breakdown(gaps: DataFrame) -> DataFrame:
    groups = cadence_groups(gaps)
    c = F.col("cadence_group")
    row = groups.agg(
        F.count(F.lit(1)).alias("__n"),
        count_if(c == "always_frequent").alias("always_frequent"),
        count_if(c == "mixed").alias("mixed"),
        count_if(c == "never_frequent").alias("never_frequent"))
    row = row.withColumn("frequent", F.col("always_frequent") + F.col("mixed")) \
        .withColumn("overlap", F.col("mixed") + F.col("never_frequent"))
    names = ["always_frequent", "mixed", "never_frequent", "frequent", "overlap"]
    long = row.unpivot(["__n"], names, "cadence_group", "customer_count")
    return long.select("cadence_group", F.col("customer_count").cast("long").alias("customer_count"),
                       F.when(F.col("__n") > 0, F.col("customer_count") / F.col("__n")).alias("share"))


def monthly_trends(gaps: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Per cadence group (always, mixed) and month: buyers, mean and median gap, mean order value.

    The median uses ``percentile``, whose buffer holds one counter per distinct
    gap value (whole days), so it stays small however many rows a month has.
    """
    groups = groups if groups is not None else cadence_groups(gaps)
    keep = groups.where(F.col("cadence_group").isin("always_frequent", "mixed"))
    rows = gaps.join(keep, "customer_id", "inner").withColumn("month", F.date_format("order_date", "yyyy-MM"))
    g = F.col("days_between_orders").cast("double")
    return rows.groupBy("cadence_group", "month").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.bround(F.avg(g), 2).alias("mean_gap"),
        F.bround(F.percentile(g, 0.5), 2).alias("median_gap"),
        F.bround(F.avg(F.col("order_value").cast("double")), 2).alias("mean_order_value"))


def trend_summary(trends: DataFrame) -> DataFrame:
    long = trends.select("cadence_group", F.col("customers").cast("double").alias("customers"), "mean_gap",
                         "mean_order_value").unpivot(
        ["cadence_group"], ["customers", "mean_gap", "mean_order_value"], "metric", "value")
    return describe(long, "value", ["cadence_group", "metric"])


def spend_per_transaction(active: DataFrame) -> DataFrame:
    orders = active.select("order_id", "order_value").where(F.col("order_id").isNotNull()).distinct()
    return orders.agg(F.countDistinct("order_id").alias("orders"),
                      F.avg(F.col("order_value").cast("double")).alias("mean_order_value"))
