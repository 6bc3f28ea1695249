"""Data-quality jobs over the warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from custlytics.operators import quality
from custlytics.session import shared_dir
from custlytics.sources import quarantine
from custlytics.sources.tables import TABLES, Warehouse, read_table


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.record_counts(Warehouse(spark, root))


def null_checks(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.null_checks(w.customers, w.customer_orders, w.products)


def business_rules(spark: SparkSession, root: str, as_of: date = date(2024, 7, 31)) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.business_rules(w.customer_orders, w.products, w.order_items, w.customers, as_of)


def temporal_checks(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.temporal_checks(w.customer_orders, w.website_sessions, w.customers, w.promotions)


def referential_checks(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.referential_checks(w.customer_orders, w.customers, w.order_items, w.product_views, w.products)


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.segment_distribution(Warehouse(spark, root).customers)


def order_value_stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_value_stats(Warehouse(spark, root).customer_orders)


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.category_distribution(Warehouse(spark, root).products)


def high_value_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.high_value_anomalies(Warehouse(spark, root).customer_orders)


def heavy_customers(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    return quality.heavy_customers(Warehouse(spark, root).customer_orders, limit)


def never_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.never_viewed_products(w.products, w.product_views)


def quality_score(spark: SparkSession, root: str, as_of: date = date(2024, 7, 31)) -> DataFrame:
    w = Warehouse(spark, root)
    return quality.quality_score(quality.counting_checks(w, as_of), quality.record_counts(w))


def available_tables(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """Every warehouse table under ``root``, or None where it cannot be read."""
    out: dict[str, DataFrame | None] = {}
    for name in TABLES:
        try:
            out[name] = read_table(spark, root, name)
        except AnalysisException:
            out[name] = None
    return out


def warehouse_audit(spark: SparkSession, root: str, as_of: date = date(2024, 7, 31),
                    output: str | None = None) -> DataFrame:
    """Run the whole suite, store the report as a table and return it."""
    report = quality.warehouse_audit(spark, available_tables(spark, root), as_of)
    path = output or shared_dir(spark, "warehouse_audit")
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over views named after the warehouse tables.

RECORD_COUNTS_SQL = """
WITH c AS (
  SELECT 'customers' AS table_name, COUNT(*)::BIGINT AS row_count FROM customers
  UNION ALL SELECT 'products', COUNT(*) FROM products
  UNION ALL SELECT 'promotions', COUNT(*) FROM promotions
  UNION ALL SELECT 'customer_orders', COUNT(*) FROM customer_orders
  UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
  UNION ALL SELECT 'website_sessions', COUNT(*) FROM website_sessions
  UNION ALL SELECT 'product_views', COUNT(*) FROM product_views)
SELECT * FROM c UNION ALL SELECT 'total', SUM(row_count)::BIGINT FROM c
"""

_STATUS = "CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END"

NULL_CHECKS_SQL = f"""
SELECT 'null_checks' AS category, check_name, v::BIGINT AS violations, {_STATUS} AS status FROM (
  SELECT 'customers_null_ids' AS check_name,
         COUNT(CASE WHEN customer_id IS NULL OR registration_date IS NULL THEN 1 END) AS v FROM customers
  UNION ALL SELECT 'orders_null_values', COUNT(CASE WHEN customer_id IS NULL OR order_date IS NULL
         OR order_value IS NULL THEN 1 END) FROM customer_orders
  UNION ALL SELECT 'products_null_essentials', COUNT(CASE WHEN product_id IS NULL OR category IS NULL
         OR base_price IS NULL THEN 1 END) FROM products)
"""

BUSINESS_RULES_SQL = f"""
SELECT 'business_rules' AS category, check_name, v::BIGINT AS violations, {_STATUS} AS status FROM (
  SELECT 'negative_order_values' AS check_name, COUNT(CASE WHEN order_value <= 0 THEN 1 END) AS v
  FROM customer_orders
  UNION ALL SELECT 'negative_prices', COUNT(CASE WHEN base_price <= 0 THEN 1 END) FROM products
  UNION ALL SELECT 'invalid_discount_rates', COUNT(CASE WHEN discount_rate < 0 OR discount_rate > 1 THEN 1 END)
  FROM order_items
  UNION ALL SELECT 'future_registration_dates', COUNT(CASE WHEN registration_date > DATE '2024-07-31' THEN 1 END)
  FROM customers)
"""

TEMPORAL_CHECKS_SQL = f"""
SELECT 'temporal_consistency' AS category, check_name, v::BIGINT AS violations, {_STATUS} AS status FROM (
  SELECT 'orders_before_registration' AS check_name, COUNT(CASE WHEN o.order_date < c.registration_date THEN 1 END) AS v
  FROM customer_orders o JOIN customers c ON o.customer_id = c.customer_id
  UNION ALL SELECT 'sessions_before_registration',
         COUNT(CASE WHEN CAST(s.session_start AS DATE) < c.registration_date THEN 1 END)
  FROM website_sessions s JOIN customers c ON s.customer_id = c.customer_id
  UNION ALL SELECT 'invalid_promotion_dates', COUNT(CASE WHEN start_date > end_date THEN 1 END) FROM promotions)
"""

REFERENTIAL_CHECKS_SQL = f"""
SELECT 'referential_integrity' AS category, check_name, v::BIGINT AS violations, {_STATUS} AS status FROM (
  SELECT 'orphaned_orders' AS check_name, COUNT(*) AS v FROM customer_orders o
  WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'orphaned_order_items', COUNT(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = i.order_id)
  UNION ALL SELECT 'orphaned_product_views', COUNT(*) FROM product_views v
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = v.product_id))
"""

SEGMENT_DISTRIBUTION_SQL = """
SELECT customer_segment, COUNT(*)::BIGINT AS customer_count,
       ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2)::DOUBLE AS percentage
FROM customers GROUP BY customer_segment
"""

CATEGORY_DISTRIBUTION_SQL = """
SELECT category, COUNT(*)::BIGINT AS product_count,
       ROUND((SUM(base_price)::DOUBLE / COUNT(base_price))::DECIMAL(38,6), 2)::DOUBLE AS avg_base_price
FROM products GROUP BY category
"""

ORDER_VALUE_STATS_SQL = """
SELECT ROUND((SUM(order_value)::DOUBLE / COUNT(order_value))::DECIMAL(38,6), 2)::DOUBLE AS avg_order_value, MIN(order_value)::DOUBLE AS min_order_value,
       MAX(order_value)::DOUBLE AS max_order_value,
       ROUND(STDDEV_SAMP(order_value::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE AS std_order_value
FROM customer_orders WHERE order_value IS NOT NULL
"""

HIGH_VALUE_ANOMALIES_SQL = """
SELECT order_id, customer_id, order_value FROM customer_orders
WHERE order_value::DOUBLE > (SELECT AVG(order_value::DOUBLE) + 3 * STDDEV_SAMP(order_value::DOUBLE)
                            FROM customer_orders)
"""

HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*)::BIGINT AS order_count FROM customer_orders GROUP BY customer_id HAVING COUNT(*) > 100
"""

NEVER_VIEWED_PRODUCTS_SQL = """
SELECT product_id, category FROM products p
WHERE NOT EXISTS (SELECT 1 FROM product_views v WHERE v.product_id = p.product_id)
"""

QUALITY_SCORE_SQL = f"""
WITH checks AS ({NULL_CHECKS_SQL} UNION ALL {BUSINESS_RULES_SQL} UNION ALL {TEMPORAL_CHECKS_SQL}
                UNION ALL {REFERENTIAL_CHECKS_SQL}),
counts AS ({RECORD_COUNTS_SQL}),
i AS (SELECT SUM(violations)::BIGINT AS total_issues, COUNT(CASE WHEN violations > 0 THEN 1 END)::INTEGER
             AS checks_failed FROM checks),
r AS (SELECT row_count AS total_records FROM counts WHERE table_name = 'total')
SELECT total_issues, total_records, checks_failed,
       GREATEST(0.0, 100.0 - 100.0 * total_issues / GREATEST(total_records, 1)) AS score,
       CASE WHEN total_issues = 0 THEN 'excellent' WHEN total_issues < 100 THEN 'good'
            ELSE 'needs_attention' END AS grade
FROM i, r
"""


def warehouse_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store the rows whose keys, references and dates hold apart from the offending ones; count both per table."""
    return quarantine.quarantine(Warehouse(spark, root), output or shared_dir(spark, "quarantine"))


def _judged_sql(table: str, orphaned: str, too_early: str = "FALSE") -> str:
    return f"""SELECT t.*, CASE WHEN {orphaned} THEN 'orphaned' WHEN {too_early} THEN 'out_of_order' ELSE 'kept' END AS outcome
               FROM (SELECT DISTINCT * FROM {table}) t"""


_NO_CUSTOMER = "NOT EXISTS (FROM customers c WHERE c.customer_id = t.customer_id)"
_NO_PRODUCT = "NOT EXISTS (FROM products p WHERE p.product_id = t.product_id)"
_NO_PROMOTION = "t.promotion_id IS NOT NULL AND NOT EXISTS (FROM promotions p WHERE p.promotion_id = t.promotion_id)"
_NO_ORDER = "NOT EXISTS (FROM j_customer_orders o WHERE o.order_id = t.order_id AND o.outcome = 'kept')"
_NO_SESSION = "NOT EXISTS (FROM j_website_sessions s WHERE s.session_id = t.session_id AND s.outcome = 'kept')"
_JUDGED = {
    "account_status_history": (_NO_CUSTOMER,),
    "customer_orders": (f"{_NO_CUSTOMER} OR {_NO_PROMOTION}",
                        "EXISTS (FROM customers c WHERE c.customer_id = t.customer_id AND t.order_date < c.registration_date)"),
    "order_items": (f"{_NO_ORDER} OR {_NO_PRODUCT}",),
    "product_pricing": (_NO_PRODUCT, "t.end_date < t.effective_date"),
    "order_returns": (_NO_ORDER, "EXISTS (FROM customer_orders o WHERE o.order_id = t.order_id AND t.return_date < o.order_date)"),
    "website_sessions": (_NO_CUSTOMER, "EXISTS (FROM customers c WHERE c.customer_id = t.customer_id "
                                       "AND CAST(t.session_start AT TIME ZONE 'UTC' AS DATE) < c.registration_date)"),
    "product_views": (f"{_NO_CUSTOMER} OR {_NO_PRODUCT} OR {_NO_SESSION}",
                      "EXISTS (FROM website_sessions s WHERE s.session_id = t.session_id AND t.view_timestamp < s.session_start)"),
    "email_campaigns": (f"{_NO_CUSTOMER} OR {_NO_PROMOTION}",),
    "customer_support": (_NO_CUSTOMER,),
    "payment_methods": (_NO_CUSTOMER,),
}
WAREHOUSE_QUARANTINE_SQL = "WITH " + ",\n".join(
    f"j_{table} AS ({_judged_sql(table, *rules)})" for table, rules in _JUDGED.items()) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, COUNT(*) FILTER (outcome = 'kept') AS kept, (SELECT COUNT(*) FROM {table}) - COUNT(*) AS repeated,
        COUNT(*) FILTER (outcome = 'orphaned') AS orphaned, COUNT(*) FILTER (outcome = 'out_of_order') AS out_of_order
        FROM j_{table}""" for table in _JUDGED)
