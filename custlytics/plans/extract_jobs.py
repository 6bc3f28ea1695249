"""Jobs over the master extract: build, profile, clean and derive churn features.

Each job takes a session and the folder holding the warehouse tables and
returns a DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.operators import cadence, cleaning, extract, features, profiling
from custlytics.session import shared_dir
from custlytics.sources.tables import Warehouse


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_from(Warehouse(spark, root))


def _distinct_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_from(Warehouse(spark, root), extract.distinct_extract)


def master_extract(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the 23-column extract, store it as Parquet and return the stored table."""
    path = output or shared_dir(spark, "master_extract")
    _extract(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def master_extract_as_of(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_from(Warehouse(spark, root), extract.master_extract_as_of)


def active_customers_summary(spark: SparkSession, root: str, as_of: date = date(2024, 7, 31)) -> DataFrame:
    w = Warehouse(spark, root)
    return extract.active_customers_summary(w.customers, w.customer_orders, as_of)


def extract_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.overview(_extract(spark, root))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_values(_extract(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiling.surplus_copies(_distinct_extract(spark, root))


def column_kinds(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_kinds(_extract(spark, root))


def distinct_values(spark: SparkSession, root: str, column: str = "order_status") -> DataFrame:
    return profiling.distinct_values(Warehouse(spark, root).customer_orders, column)


def _cleaned(spark: SparkSession, root: str) -> cleaning.CleaningResult:
    return cleaning.clean_distinct(_distinct_extract(spark, root))


def clean_extract(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root).cleaned


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(spark, root).report


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return features.customer_features(_cleaned(spark, root).cleaned)


def churn_target(spark: SparkSession, root: str) -> DataFrame:
    return features.churn_target(_cleaned(spark, root).cleaned)


def order_grain_features(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return features.order_grain_features(w.customers, w.customer_orders)


def cutoff_churn_dataset(spark: SparkSession, root: str, cutoff: date = date(2024, 1, 31),
                         horizon_days: int = 90) -> DataFrame:
    w = Warehouse(spark, root)
    return features.cutoff_churn_dataset(w.customers, w.customer_orders, cutoff, horizon_days)


def approx_extreme_order_filter(spark: SparkSession, root: str) -> DataFrame:
    orders = Warehouse(spark, root).customer_orders.select("order_id", "customer_id", "order_value")
    return cleaning.drop_extreme_orders(orders)


# Purchase cadence over active extract rows.

def _gaps(spark: SparkSession, root: str) -> DataFrame:
    return cadence.purchase_gaps(cadence.active_orders(_extract(spark, root)))


def active_orders(spark: SparkSession, root: str) -> DataFrame:
    return cadence.active_orders(_extract(spark, root))


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _gaps(spark, root)


def order_gaps(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return cadence.order_gaps(w.customers, w.customer_orders)


def typical_gap(spark: SparkSession, root: str) -> DataFrame:
    return cadence.typical_gap(_gaps(spark, root))


def gap_describe(spark: SparkSession, root: str) -> DataFrame:
    return cadence.gap_describe(_gaps(spark, root))


def gap_buckets(spark: SparkSession, root: str) -> DataFrame:
    return cadence.gap_buckets(_gaps(spark, root))


def gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    return cadence.gap_histogram(_gaps(spark, root))


def short_gap_counts(spark: SparkSession, root: str) -> DataFrame:
    return cadence.short_gap_counts(_gaps(spark, root))


def gap_patterns(spark: SparkSession, root: str) -> DataFrame:
    return cadence.gap_patterns(_gaps(spark, root))


def pattern_bands(spark: SparkSession, root: str) -> DataFrame:
    return cadence.pattern_bands(cadence.gap_patterns(_gaps(spark, root)))


def cadence_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return cadence.cadence_breakdown(_gaps(spark, root))


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return cadence.monthly_trends(_gaps(spark, root))


def trend_summary(spark: SparkSession, root: str) -> DataFrame:
    return cadence.trend_summary(cadence.monthly_trends(_gaps(spark, root)))


def spend_per_transaction(spark: SparkSession, root: str) -> DataFrame:
    return cadence.spend_per_transaction(cadence.active_orders(_extract(spark, root)))


def purchase_cadence_report(spark: SparkSession, root: str) -> DataFrame:
    """The cadence study in one long table: (section, item, value).

    Gaps are computed once and persisted; every section reads them.
    """
    gaps = _gaps(spark, root).persist()
    parts = []

    def add(section: str, df: DataFrame, item: F.Column, values: list[str]):
        for v in values:
            parts.append(df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                                   F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")))

    add("gap_distribution", cadence.gap_describe(gaps), F.lit("all"),
        ["count", "mean", "std", "min", "q25", "median", "q75", "max"])
    add("gap_buckets", cadence.gap_buckets(gaps), F.col("bucket"), ["gap_count", "share"])
    add("short_gaps", cadence.short_gap_counts(gaps), F.lit("all"),
        ["customers_with_short_gap", "short_gap_rows", "gap_rows"])
    add("pattern_bands", cadence.pattern_bands(cadence.gap_patterns(gaps)), F.col("band"),
        ["customer_count", "share", "mean_pct", "median_pct"])
    add("cadence_groups", cadence.cadence_breakdown(gaps), F.col("cadence_group"), ["customer_count", "share"])
    trends = cadence.monthly_trends(gaps)
    add("monthly_trends", trends, F.concat_ws(":", "cadence_group", "month"),
        ["customers", "mean_gap", "median_gap", "mean_order_value"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) stating what the extract jobs return, over
# views named after the warehouse tables. Tests compare the jobs with it.

MASTER_EXTRACT_SQL = """
SELECT c.customer_id, o.order_id, c.registration_date, c.customer_segment, c.acquisition_channel,
       c.account_status, o.order_date, o.order_value, o.order_status, i.quantity, i.unit_price,
       p.category, p.price_tier, p.base_price, pc.effective_date, pc.price, pc.pricing_strategy,
       pc.end_date AS price_end_date, pro.promotion_name, pro.promotion_type, pro.discount_percentage,
       pro.start_date, pro.end_date AS promotion_end_date
FROM customers c
LEFT JOIN customer_orders o ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN product_pricing pc ON pc.product_id = p.product_id
LEFT JOIN promotions pro ON pro.promotion_id = o.promotion_id
"""

ACTIVE_CUSTOMERS_SUMMARY_SQL = """
SELECT c.customer_id, c.customer_segment, c.registration_date, c.account_status,
       COUNT(DISTINCT o.order_id)::BIGINT AS total_orders,
       SUM(o.order_value)::DECIMAL(20,2) AS total_spent,
       MAX(o.order_date) AS last_order_date,
       (DATE '2024-07-31' - MAX(o.order_date))::INTEGER AS days_since_last_order
FROM customers c LEFT JOIN customer_orders o ON c.customer_id = o.customer_id
WHERE c.account_status = 'active'
GROUP BY c.customer_id, c.customer_segment, c.registration_date, c.account_status
"""

EXTRACT_OVERVIEW_SQL = f"""
WITH x AS ({MASTER_EXTRACT_SQL})
SELECT COUNT(*)::BIGINT AS row_count, 23 AS column_count,
       COUNT(DISTINCT customer_id)::BIGINT AS distinct_customers,
       COUNT(DISTINCT order_id)::BIGINT AS distinct_orders,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM x
"""

DUPLICATE_ROWS_SQL = f"""
WITH x AS ({MASTER_EXTRACT_SQL}),
g AS (SELECT COUNT(*) AS n FROM x GROUP BY ALL_COLUMNS)
SELECT SUM(n - 1)::BIGINT AS duplicate_rows, 100.0 * SUM(n - 1) / SUM(n) AS duplicate_pct FROM g
""".replace("GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join([
    "customer_id", "order_id", "registration_date", "customer_segment", "acquisition_channel",
    "account_status", "order_date", "order_value", "order_status", "quantity", "unit_price",
    "category", "price_tier", "base_price", "effective_date", "price", "pricing_strategy",
    "price_end_date", "promotion_name", "promotion_type", "discount_percentage", "start_date",
    "promotion_end_date"]))

DISTINCT_ORDER_STATUS_SQL = """
SELECT order_status AS value, COUNT(*)::BIGINT AS row_count FROM customer_orders GROUP BY order_status
"""

ACTIVE_ORDERS_SQL = f"""
SELECT * FROM ({MASTER_EXTRACT_SQL}) x
WHERE account_status = 'active' AND order_status IN ('shipped', 'delivered', 'processing')
"""

PURCHASE_GAPS_SQL = f"""
SELECT customer_id, order_id, order_date, order_value,
       (order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id))::INTEGER
         AS days_between_orders
FROM ({ACTIVE_ORDERS_SQL}) a
"""

ORDER_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT o.customer_id, o.order_id, o.order_date, o.order_value
  FROM customer_orders o
  WHERE o.order_status IN ('shipped', 'delivered', 'processing') AND o.order_date IS NOT NULL
    AND o.customer_id IN (SELECT customer_id FROM customers WHERE account_status = 'active'))
SELECT customer_id, order_id, order_date, order_value,
       (order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id))::INTEGER
         AS days_between_orders
FROM o
"""

TYPICAL_GAP_SQL = f"""
WITH g AS ({PURCHASE_GAPS_SQL}),
m AS (SELECT customer_id, AVG(days_between_orders) AS m FROM g
      WHERE days_between_orders IS NOT NULL GROUP BY customer_id)
SELECT COUNT(*)::BIGINT AS customers, AVG(m) AS typical_gap_days FROM m
"""

GAP_DESCRIBE_SQL = f"""
WITH g AS (SELECT days_between_orders::DOUBLE AS d FROM ({PURCHASE_GAPS_SQL}) x WHERE days_between_orders IS NOT NULL)
SELECT COUNT(d)::BIGINT AS count, AVG(d) AS mean, STDDEV_SAMP(d) AS std, MIN(d) AS min,
       QUANTILE_CONT(d, 0.25) AS q25, QUANTILE_CONT(d, 0.5) AS median, QUANTILE_CONT(d, 0.75) AS q75,
       MAX(d) AS max
FROM g
"""

SHORT_GAP_COUNTS_SQL = f"""
WITH g AS ({PURCHASE_GAPS_SQL})
SELECT COUNT(DISTINCT CASE WHEN days_between_orders BETWEEN 0 AND 7 THEN customer_id END)::BIGINT
         AS customers_with_short_gap,
       COUNT(CASE WHEN days_between_orders BETWEEN 0 AND 7 THEN 1 END)::BIGINT AS short_gap_rows,
       COUNT(days_between_orders)::BIGINT AS gap_rows
FROM g
"""

GAP_PATTERNS_SQL = f"""
WITH g AS ({PURCHASE_GAPS_SQL}),
p AS (SELECT customer_id, COUNT(days_between_orders)::BIGINT AS total_intervals,
             COUNT(CASE WHEN days_between_orders BETWEEN 0 AND 7 THEN 1 END)::BIGINT AS intervals_0_7,
             COUNT(CASE WHEN days_between_orders BETWEEN 8 AND 30 THEN 1 END)::BIGINT AS intervals_8_30,
             COUNT(CASE WHEN days_between_orders >= 31 THEN 1 END)::BIGINT AS intervals_31_plus
      FROM g GROUP BY customer_id)
SELECT *, 100.0 * intervals_0_7 / total_intervals AS pct_short_intervals FROM p WHERE intervals_0_7 > 0
"""

CADENCE_BREAKDOWN_SQL = f"""
WITH g AS ({PURCHASE_GAPS_SQL}),
c AS (SELECT customer_id, COUNT(days_between_orders) AS n,
             COUNT(CASE WHEN days_between_orders BETWEEN 0 AND 7 THEN 1 END) AS s
      FROM g GROUP BY customer_id HAVING COUNT(days_between_orders) > 0),
k AS (SELECT COUNT(*) AS total,
             COUNT(CASE WHEN s = n THEN 1 END) AS a,
             COUNT(CASE WHEN s > 0 AND s < n THEN 1 END) AS m,
             COUNT(CASE WHEN s = 0 THEN 1 END) AS nv FROM c)
SELECT * FROM (
  SELECT 'always_frequent' AS cadence_group, a::BIGINT AS customer_count, a / total AS share FROM k
  UNION ALL SELECT 'mixed', m::BIGINT, m / total FROM k
  UNION ALL SELECT 'never_frequent', nv::BIGINT, nv / total FROM k
  UNION ALL SELECT 'frequent', (a + m)::BIGINT, (a + m) / total FROM k
  UNION ALL SELECT 'overlap', (m + nv)::BIGINT, (m + nv) / total FROM k)
"""

SPEND_PER_TRANSACTION_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_value FROM ({ACTIVE_ORDERS_SQL}) a WHERE order_id IS NOT NULL)
SELECT COUNT(DISTINCT order_id)::BIGINT AS orders, AVG(order_value::DOUBLE) AS mean_order_value FROM o
"""

CUTOFF_CHURN_DATASET_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_date IS NOT NULL),
b AS (SELECT customer_id, COUNT(DISTINCT order_id)::BIGINT AS orders_before, MAX(order_date) AS last_before
      FROM o WHERE order_date <= DATE '2024-01-31' GROUP BY customer_id),
r AS (SELECT customer_id, SUM(order_value)::DECIMAL(20,2) AS revenue_before
      FROM (SELECT DISTINCT customer_id, order_id, order_value FROM o WHERE order_date <= DATE '2024-01-31')
      GROUP BY customer_id),
a AS (SELECT DISTINCT customer_id FROM o
      WHERE order_date > DATE '2024-01-31' AND order_date <= DATE '2024-01-31' + INTERVAL 90 DAY)
SELECT c.customer_id, b.orders_before, r.revenue_before,
       (DATE '2024-01-31' - b.last_before)::INTEGER AS days_since_last_order,
       (DATE '2024-01-31' - c.registration_date)::INTEGER AS tenure_days,
       CASE WHEN a.customer_id IS NULL THEN 1 ELSE 0 END::INTEGER AS churned
FROM customers c JOIN b ON c.customer_id = b.customer_id
LEFT JOIN r ON c.customer_id = r.customer_id
LEFT JOIN a ON c.customer_id = a.customer_id
"""

ORDER_GRAIN_FEATURES_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, order_value FROM customer_orders
           WHERE order_date IS NOT NULL AND order_value >= 0
             AND customer_id IN (SELECT customer_id FROM customers)),
ref AS (SELECT MAX(order_date) AS ref FROM o),
p AS (SELECT customer_id, COUNT(DISTINCT order_id)::BIGINT AS order_count,
             SUM(order_value)::DECIMAL(20,2) AS total_revenue, COUNT(*) AS n,
             MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
      FROM o GROUP BY customer_id)
SELECT customer_id, order_count, total_revenue, total_revenue::DOUBLE / n AS avg_order_value,
       first_order_date, last_order_date, (ref - last_order_date)::INTEGER AS days_since_last_order,
       order_count / GREATEST(1.0, (last_order_date - first_order_date) / 30.0) AS orders_per_month
FROM p, ref
"""

_CLEAN_STEPS_SQL = f"""
x AS ({MASTER_EXTRACT_SQL}),
d AS (SELECT DISTINCT * FROM x),
s2 AS (SELECT * FROM d WHERE order_value IS NOT NULL AND order_value >= 0),
s3 AS (SELECT * FROM s2 WHERE NOT EXISTS (SELECT 1 FROM s2 WHERE quantity <= 0) OR quantity > 0),
s4 AS (SELECT * FROM s3 WHERE NOT EXISTS (SELECT 1 FROM s3 WHERE unit_price < 0) OR unit_price >= 0),
q AS (SELECT QUANTILE_CONT(order_value::DOUBLE, 0.99) AS p99 FROM s4),
s5 AS (SELECT s4.* FROM s4, q WHERE s4.order_value::DOUBLE <= 10 * q.p99)
"""

CLEAN_EXTRACT_SQL = f"WITH {_CLEAN_STEPS_SQL} SELECT * FROM s5"

CLEANING_REPORT_SQL = f"""
WITH {_CLEAN_STEPS_SQL},
n AS (SELECT (SELECT COUNT(*) FROM x) AS n0, (SELECT COUNT(*) FROM d) AS n1, (SELECT COUNT(*) FROM s2) AS n2,
             (SELECT COUNT(*) FROM s3) AS n3, (SELECT COUNT(*) FROM s4) AS n4, (SELECT COUNT(*) FROM s5) AS n5)
SELECT step::INTEGER AS step, step_name, removed::BIGINT AS rows_removed, 100.0 * removed / n0 AS pct_of_input,
       remaining::BIGINT AS rows_left
FROM (SELECT 1 AS step, 'duplicates' AS step_name, n0 - n1 AS removed, n1 AS remaining, n0 FROM n
      UNION ALL SELECT 2, 'order_value', n1 - n2, n2, n0 FROM n
      UNION ALL SELECT 3, 'quantity', n2 - n3, n3, n0 FROM n
      UNION ALL SELECT 4, 'unit_price', n3 - n4, n4, n0 FROM n
      UNION ALL SELECT 5, 'extreme_order_value', n4 - n5, n5, n0 FROM n)
"""

CUSTOMER_FEATURES_SQL = f"""
WITH {_CLEAN_STEPS_SQL},
ref AS (SELECT MAX(order_date) AS ref FROM s5),
a AS (SELECT customer_id, MIN(registration_date) AS reg, MIN(acquisition_channel) AS ch, MIN(account_status) AS st,
             MAX(order_date) AS last, COUNT(order_date) AS freq, SUM(order_value)::DOUBLE AS rev,
             AVG(order_value::DOUBLE) AS aov, COUNT(DISTINCT category) AS div,
             AVG(discount_percentage::DOUBLE) AS disc, COUNT(discount_percentage) AS dcnt
      FROM s5 GROUP BY customer_id),
p AS (SELECT QUANTILE_CONT(rev, 0.8) AS p80 FROM a)
SELECT customer_id, ch AS acquisition_channel, st AS account_status,
       (ref - last)::INTEGER AS days_since_last_order, (ref - reg)::INTEGER AS customer_tenure_days,
       rev AS total_revenue, aov AS avg_order_value, freq::BIGINT AS order_frequency,
       div::BIGINT AS product_diversity,
       (CASE WHEN rev > p80 THEN 1 ELSE 0 END)::INTEGER AS high_value_customer,
       (CASE WHEN (ref - reg) <= 90 THEN 1 ELSE 0 END)::INTEGER AS recent_customer,
       (CASE WHEN (ref - last) > 60 THEN 1 ELSE 0 END)::INTEGER AS at_risk_recency,
       (CASE WHEN freq < 1 THEN 1 ELSE 0 END)::INTEGER AS low_frequency,
       (CASE WHEN dcnt > 0 THEN 1 ELSE 0 END)::INTEGER AS uses_promotions,
       COALESCE(disc, 0.0) AS avg_discount
FROM a, ref, p
"""

CHURN_TARGET_SQL = f"""
WITH {_CLEAN_STEPS_SQL},
ref AS (SELECT MAX(order_date) AS ref FROM s5),
c AS (SELECT customer_id, MAX(order_date) AS last_order_date FROM s5 GROUP BY customer_id),
l AS (SELECT customer_id, last_order_date, (ref - last_order_date)::INTEGER AS days_since_last_order,
             (CASE WHEN ref - last_order_date >= 90 THEN 1 ELSE 0 END)::INTEGER AS churned FROM c, ref)
SELECT l.*, (SELECT AVG(churned) FROM l) AS churn_rate FROM l
"""

GAP_BUCKETS_SQL = f"""
WITH g AS (SELECT days_between_orders AS d FROM ({PURCHASE_GAPS_SQL}) x WHERE days_between_orders IS NOT NULL),
b AS (SELECT * FROM (VALUES (0, '0-7'), (1, '8-30'), (2, '31-60'), (3, '61-90'), (4, '91-180'), (5, '181-365'),
                            (6, '365+')) v(ord, bucket)),
l AS (SELECT CASE WHEN d BETWEEN 0 AND 7 THEN '0-7' WHEN d > 7 AND d <= 30 THEN '8-30'
                  WHEN d > 30 AND d <= 60 THEN '31-60' WHEN d > 60 AND d <= 90 THEN '61-90'
                  WHEN d > 90 AND d <= 180 THEN '91-180' WHEN d > 180 AND d <= 365 THEN '181-365'
                  WHEN d > 365 THEN '365+' END AS bucket FROM g),
c AS (SELECT bucket, COUNT(*) AS n FROM l GROUP BY bucket),
t AS (SELECT COUNT(*) AS total FROM g)
SELECT b.bucket, COALESCE(c.n, 0)::BIGINT AS gap_count,
       CASE WHEN total > 0 THEN COALESCE(c.n, 0) / total ELSE 0.0 END AS share
FROM b LEFT JOIN c ON b.bucket = c.bucket, t
"""

GAP_HISTOGRAM_SQL = f"""
WITH g AS (SELECT days_between_orders::DOUBLE AS d FROM ({PURCHASE_GAPS_SQL}) x WHERE days_between_orders IS NOT NULL),
r0 AS (SELECT MIN(d) AS lo0, MAX(d) AS hi0 FROM g),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
b AS (SELECT LEAST(CAST(floor((d - lo) / ((hi - lo) / 30.0)) AS INTEGER) + 1, 30) AS bin FROM g, r),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin),
bins AS (SELECT range::INTEGER AS bin FROM range(1, 31))
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 30.0) AS bin_start, lo + bins.bin * ((hi - lo) / 30.0) AS bin_end,
       COALESCE(c.n, 0)::BIGINT AS gap_count
FROM bins LEFT JOIN c ON bins.bin = c.bin, r
"""

PATTERN_BANDS_SQL = f"""
WITH p AS ({GAP_PATTERNS_SQL}),
b AS (SELECT * FROM (VALUES (0, '100'), (1, '75-100'), (2, '50-75'), (3, 'below_50')) v(ord, band)),
l AS (SELECT CASE WHEN pct_short_intervals = 100 THEN '100' WHEN pct_short_intervals >= 75 THEN '75-100'
                  WHEN pct_short_intervals >= 50 THEN '50-75' ELSE 'below_50' END AS band FROM p),
c AS (SELECT band, COUNT(*) AS n FROM l GROUP BY band),
o AS (SELECT COUNT(*) AS total, AVG(pct_short_intervals) AS mean_pct,
             QUANTILE_CONT(pct_short_intervals, 0.5) AS median_pct FROM p)
SELECT b.band, COALESCE(c.n, 0)::BIGINT AS customer_count,
       CASE WHEN total > 0 THEN COALESCE(c.n, 0) / total END AS share, mean_pct, median_pct
FROM b LEFT JOIN c ON b.band = c.band, o
"""

MONTHLY_TRENDS_SQL = f"""
WITH g AS ({PURCHASE_GAPS_SQL}),
k AS (SELECT customer_id, COUNT(days_between_orders) AS n,
             COUNT(CASE WHEN days_between_orders BETWEEN 0 AND 7 THEN 1 END) AS s
      FROM g GROUP BY customer_id HAVING COUNT(days_between_orders) > 0),
grp AS (SELECT customer_id, CASE WHEN s = n THEN 'always_frequent' ELSE 'mixed' END AS cadence_group
        FROM k WHERE s > 0)
SELECT grp.cadence_group, strftime(g.order_date, '%Y-%m') AS month,
       COUNT(DISTINCT g.customer_id)::BIGINT AS customers,
       ROUND_EVEN(AVG(g.days_between_orders::DOUBLE), 2) AS mean_gap,
       ROUND_EVEN(QUANTILE_CONT(g.days_between_orders::DOUBLE, 0.5), 2) AS median_gap,
       ROUND_EVEN(AVG(g.order_value::DOUBLE), 2) AS mean_order_value
FROM g JOIN grp ON g.customer_id = grp.customer_id
GROUP BY grp.cadence_group, strftime(g.order_date, '%Y-%m')
"""

MASTER_EXTRACT_AS_OF_SQL = """
WITH pv AS (SELECT *, LEAD(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date, pricing_id)
                        AS valid_to FROM product_pricing)
SELECT c.customer_id, o.order_id, c.registration_date, c.customer_segment, c.acquisition_channel,
       c.account_status, o.order_date, o.order_value, o.order_status, i.quantity, i.unit_price,
       p.category, p.price_tier, p.base_price, pv.effective_date, pv.price, pv.pricing_strategy,
       pv.end_date AS price_end_date, pro.promotion_name, pro.promotion_type, pro.discount_percentage,
       pro.start_date, pro.end_date AS promotion_end_date, i.product_id
FROM customers c
LEFT JOIN customer_orders o ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN pv ON pv.product_id = p.product_id AND pv.effective_date <= o.order_date
            AND (pv.valid_to IS NULL OR o.order_date < pv.valid_to)
LEFT JOIN promotions pro ON pro.promotion_id = o.promotion_id
"""

_EXTRACT_COLUMN_NAMES = [
    "customer_id", "order_id", "registration_date", "customer_segment", "acquisition_channel",
    "account_status", "order_date", "order_value", "order_status", "quantity", "unit_price",
    "category", "price_tier", "base_price", "effective_date", "price", "pricing_strategy",
    "price_end_date", "promotion_name", "promotion_type", "discount_percentage", "start_date",
    "promotion_end_date"]

MISSING_VALUES_SQL = f"WITH x AS ({MASTER_EXTRACT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (COUNT(*) - COUNT({c}))::BIGINT AS null_count, "
    f"100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) AS null_pct FROM x" for c in _EXTRACT_COLUMN_NAMES)

TREND_SUMMARY_SQL = f"""
WITH t AS ({MONTHLY_TRENDS_SQL}),
l AS (SELECT cadence_group, 'customers' AS metric, customers::DOUBLE AS v FROM t
      UNION ALL SELECT cadence_group, 'mean_gap', mean_gap FROM t
      UNION ALL SELECT cadence_group, 'mean_order_value', mean_order_value FROM t)
SELECT cadence_group, metric, COUNT(v)::BIGINT AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       QUANTILE_CONT(v, 0.25) AS q25, QUANTILE_CONT(v, 0.5) AS median, QUANTILE_CONT(v, 0.75) AS q75,
       MAX(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY cadence_group, metric
"""
