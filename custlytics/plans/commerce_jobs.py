"""Jobs over orders, promotions, prices, accounts and engagement events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from custlytics.operators import commerce
from custlytics.sources.tables import Warehouse


def churn_hazard(spark: SparkSession, root: str, as_of: date = date(2024, 7, 31)) -> DataFrame:
    return commerce.churn_hazard(Warehouse(spark, root).customers, as_of)


def price_intervals(spark: SparkSession, root: str) -> DataFrame:
    return commerce.price_intervals(Warehouse(spark, root).product_pricing)


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Returns and refunded value per category, price tier and order status."""
    w = Warehouse(spark, root)
    return commerce.return_rates(w.customer_orders, w.order_items, w.products, w.order_returns)


RETURN_RATES_SQL = """
WITH pairs AS (
  SELECT DISTINCT i.order_id, p.category, p.price_tier
  FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id),
returned AS (SELECT order_id, COUNT(*) AS n, SUM(refund_amount) AS refund FROM order_returns GROUP BY order_id)
SELECT x.category, x.price_tier, o.order_status, COUNT(*) AS orders, COALESCE(SUM(r.n), 0)::BIGINT AS returns,
       COALESCE(SUM(r.n), 0)::DOUBLE / COUNT(*) AS return_rate,
       COALESCE(SUM(r.refund), 0)::DECIMAL(20,2) AS refunded_value
FROM (SELECT DISTINCT * FROM customer_orders) o
LEFT JOIN pairs x ON o.order_id = x.order_id LEFT JOIN returned r ON o.order_id = r.order_id
GROUP BY ALL
"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each monthly registration cohort still buy 1, 3, 6 and 12 months later."""
    w = Warehouse(spark, root)
    return commerce.cohort_retention(w.customers, w.customer_orders)


COHORT_RETENTION_SQL = """
WITH members AS (
  SELECT customer_id, date_trunc('month', registration_date) AS cohort, COALESCE(customer_segment, 'unknown') AS segment
  FROM customers WHERE registration_date IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM customer_orders),
counted AS (
  SELECT cohort, segment, k, COUNT(*) AS customers, COUNT(b.month) AS buyers
  FROM members m CROSS JOIN (VALUES (1), (3), (6), (12)) later(k)
  LEFT JOIN bought b ON b.customer_id = m.customer_id AND b.month = m.cohort + to_months(k)
  GROUP BY cohort, segment, k)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, segment, k::INT AS months_later, customers,
       CASE WHEN known THEN buyers END AS retained, CASE WHEN known THEN buyers / customers END AS retention_rate
FROM (SELECT *, cohort + to_months(k) <= (SELECT MAX(month) FROM bought) AS known FROM counted)
"""


def support_service_levels(spark: SparkSession, root: str) -> DataFrame:
    """Resolution hours of support tickets against the segment's norm, and satisfaction by how long they took."""
    w = Warehouse(spark, root)
    return commerce.support_service_levels(w.customer_support.dropDuplicates(), w.customers)


def active_promotions(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.active_promotions(w.email_campaigns, w.promotions)


def order_discounts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.order_discounts(w.customer_orders, w.promotions)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return commerce.order_totals(Warehouse(spark, root).order_items)


def lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.lifecycle_summary(w.customers, w.customer_orders, w.account_status_history)


def status_history_rebuild(spark: SparkSession, root: str, as_of: date = date(2024, 7, 31)) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.status_history_rebuild(w.customers, w.customer_orders, as_of)


def business_kpis(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.business_kpis(w.customers, w.customer_orders, w.account_status_history, w.order_returns)


def email_engagement(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.email_engagement(w.email_campaigns, w.customers)


def tier_affinity(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.tier_affinity(w.product_views, w.customers, w.products)


def retention_rates(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.retention_rates(w.customers, w.customer_orders)


def engagement_features(spark: SparkSession, root: str, as_of: date = date(2024, 6, 30)) -> DataFrame:
    w = Warehouse(spark, root)
    return commerce.engagement_features(w.customers, w.product_views, w.website_sessions, w.email_campaigns, as_of)


def model_constraints(spark: SparkSession, root: str) -> DataFrame:
    return commerce.model_constraints(Warehouse(spark, root))


# Reference SQL (DuckDB dialect) over views named after the warehouse tables.

CHURN_HAZARD_SQL = """
WITH t AS (SELECT customer_id, customer_segment, account_status,
                  (DATE '2024-07-31' - registration_date) AS tenure FROM customers),
h AS (SELECT customer_id, CASE WHEN tenure IS NOT NULL
                                 AND customer_segment IN ('high_value', 'mid_value', 'low_value') THEN
        LEAST((CASE customer_segment WHEN 'high_value' THEN 0.05 WHEN 'mid_value' THEN 0.15
                                     WHEN 'low_value' THEN 0.40 END)
          * (CASE WHEN tenure < 60 THEN 2.0 WHEN tenure < 180 THEN 0.5 WHEN tenure > 1000 THEN 1.3 ELSE 1.0 END)
          * (CASE account_status WHEN 'active' THEN 1 WHEN 'inactive' THEN 3 WHEN 'suspended' THEN 5
                                 WHEN 'closed' THEN 10 ELSE 1 END), 0.95) END::DOUBLE AS hazard
      FROM t)
SELECT customer_id, hazard, hazard / 12 AS monthly_hazard FROM h
"""

PRICE_INTERVALS_SQL = """
SELECT pricing_id, product_id, effective_date,
       CAST(LEAD(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date, pricing_id)
            - INTERVAL 1 DAY AS DATE) AS derived_end_date,
       end_date AS stored_end_date,
       CAST(LEAD(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date, pricing_id)
            - INTERVAL 1 DAY AS DATE) IS DISTINCT FROM end_date AS mismatch
FROM product_pricing
"""

ACTIVE_PROMOTIONS_SQL = """
SELECT e.campaign_record_id, p.promotion_id, e.campaign_type,
       COALESCE(e.promotion_id = p.promotion_id, FALSE) AS linked
FROM email_campaigns e JOIN promotions p ON p.start_date <= e.sent_date AND e.sent_date <= p.end_date
"""

ORDER_DISCOUNTS_SQL = """
SELECT o.order_id, o.order_value, o.promotion_id,
       CASE WHEN o.order_value IS NULL THEN NULL WHEN p.promotion_id IS NULL THEN 0
            ELSE ROUND(o.order_value * p.discount_percentage, 2) END::DECIMAL(12,2) AS discount
FROM (SELECT DISTINCT * FROM customer_orders) o LEFT JOIN promotions p ON o.promotion_id = p.promotion_id
"""

ORDER_TOTALS_SQL = """
SELECT order_id, COUNT(*)::BIGINT AS lines,
       COALESCE(ROUND(SUM(quantity::DECIMAL(20,0) * unit_price * (1 - COALESCE(discount_rate, 0))), 2), 0)
         ::DECIMAL(20,2) AS total
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
"""

LIFECYCLE_SUMMARY_SQL = """
WITH ch AS (SELECT customer_id, MIN(status_date) AS churn_date FROM account_status_history
            WHERE status = 'inactive' AND reason = 'inactivity' GROUP BY customer_id),
o AS (SELECT customer_id, COUNT(DISTINCT order_id)::BIGINT AS order_count, SUM(order_value) AS total_spent,
             MAX(order_date) AS last_order_date
      FROM (SELECT DISTINCT customer_id, order_id, order_date, order_value FROM customer_orders)
      GROUP BY customer_id)
SELECT c.customer_id, CASE WHEN ch.churn_date IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS churned, ch.churn_date,
       COALESCE(o.order_count, 0)::BIGINT AS order_count, COALESCE(o.total_spent, 0)::DECIMAL(20,2) AS total_spent,
       o.last_order_date
FROM customers c LEFT JOIN ch ON c.customer_id = ch.customer_id LEFT JOIN o ON c.customer_id = o.customer_id
"""

STATUS_HISTORY_REBUILD_SQL = """
WITH ch AS (SELECT o.customer_id, CAST(MAX(o.order_date) + INTERVAL 90 DAY AS DATE) AS churn_date
            FROM customer_orders o WHERE o.customer_id IN (SELECT customer_id FROM customers)
            GROUP BY o.customer_id HAVING MAX(o.order_date) + INTERVAL 90 DAY <= DATE '2024-07-31'),
r AS (SELECT customer_id, 'active' AS status, 'account_creation' AS reason, registration_date AS status_date
      FROM customers WHERE registration_date IS NOT NULL
      UNION ALL SELECT customer_id, 'inactive', 'inactivity', churn_date FROM ch)
SELECT r.*, CASE WHEN r.customer_id IN (SELECT customer_id FROM ch) THEN r.reason = 'inactivity' ELSE TRUE END
  AS is_current
FROM r
"""

BUSINESS_KPIS_SQL = f"""
WITH life AS ({LIFECYCLE_SUMMARY_SQL}),
o AS (SELECT DISTINCT * FROM customer_orders),
d AS (SELECT DISTINCT order_id FROM o WHERE order_status = 'delivered'),
r AS (SELECT COUNT(DISTINCT return_id)::BIGINT AS returns FROM order_returns WHERE order_id IN (SELECT order_id FROM d))
SELECT (SELECT AVG(churned) FROM life) AS churn_rate, (SELECT AVG(order_value::DOUBLE) FROM o) AS avg_order_value,
       (SELECT COUNT(*) FROM d)::BIGINT AS delivered_orders, r.returns,
       CASE WHEN (SELECT COUNT(*) FROM d) > 0 THEN r.returns / (SELECT COUNT(*) FROM d) ELSE 0.0 END
         AS returns_per_delivered_order
FROM r
"""

EMAIL_ENGAGEMENT_SQL = """
SELECT strftime(e.sent_date, '%Y-%m') AS month, e.campaign_type, COUNT(*)::BIGINT AS emails,
       AVG(CASE WHEN opened_date IS NOT NULL THEN 1 ELSE 0 END) AS open_rate,
       AVG(CASE WHEN clicked_date IS NOT NULL THEN 1 ELSE 0 END) AS click_rate,
       AVG((CASE c.customer_segment WHEN 'high_value' THEN 0.35 WHEN 'mid_value' THEN 0.20
                                    WHEN 'low_value' THEN 0.10 END)
           * (CASE e.campaign_type WHEN 'promotional' THEN 1.2 WHEN 'retention' THEN 0.8 WHEN 'newsletter' THEN 0.6
                                   WHEN 'abandoned_cart' THEN 1.5 WHEN 'cross_sell' THEN 0.9 ELSE 1.0 END))::DOUBLE
         AS expected_open_rate,
       0.3 * AVG((CASE c.customer_segment WHEN 'high_value' THEN 0.35 WHEN 'mid_value' THEN 0.20
                                    WHEN 'low_value' THEN 0.10 END)
           * (CASE e.campaign_type WHEN 'promotional' THEN 1.2 WHEN 'retention' THEN 0.8 WHEN 'newsletter' THEN 0.6
                                   WHEN 'abandoned_cart' THEN 1.5 WHEN 'cross_sell' THEN 0.9 ELSE 1.0 END))::DOUBLE
         AS expected_click_rate
FROM email_campaigns e LEFT JOIN customers c ON e.customer_id = c.customer_id
GROUP BY 1, 2
"""

TIER_AFFINITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM product_views),
j AS (SELECT c.customer_segment, p.price_tier FROM v JOIN customers c ON v.customer_id = c.customer_id
      JOIN products p ON v.product_id = p.product_id
      WHERE c.customer_segment IS NOT NULL AND p.price_tier IS NOT NULL)
SELECT customer_segment, COUNT(*)::BIGINT AS views,
       COUNT(CASE WHEN (customer_segment = 'high_value' AND price_tier IN ('premium', 'luxury'))
                    OR (customer_segment = 'mid_value' AND price_tier IN ('mid_range', 'premium'))
                    OR (customer_segment = 'low_value' AND price_tier IN ('budget', 'mid_range')) THEN 1 END)::BIGINT
         AS preferred_views,
       COUNT(CASE WHEN (customer_segment = 'high_value' AND price_tier IN ('premium', 'luxury'))
                    OR (customer_segment = 'mid_value' AND price_tier IN ('mid_range', 'premium'))
                    OR (customer_segment = 'low_value' AND price_tier IN ('budget', 'mid_range')) THEN 1 END)
         / COUNT(*) AS preferred_share
FROM j GROUP BY customer_segment
"""

RETENTION_RATES_SQL = """
WITH o AS (SELECT DISTINCT o.customer_id, o.order_id, o.order_date, COALESCE(c.customer_segment, 'unknown') AS segment
           FROM customer_orders o JOIN customers c ON o.customer_id = c.customer_id WHERE o.order_date IS NOT NULL),
cm AS (SELECT segment, customer_id, date_trunc('month', order_date) AS m, COUNT(DISTINCT order_id) AS n
       FROM o GROUP BY ALL),
latest AS (SELECT MAX(m) AS lm FROM cm)
SELECT a.segment, strftime(a.m, '%Y-%m') AS month, COUNT(*)::BIGINT AS buyers,
       COUNT(b.customer_id)::BIGINT AS retained,
       CASE WHEN a.m < (SELECT lm FROM latest) THEN COUNT(b.customer_id) / COUNT(*) END AS retention_rate,
       COUNT(CASE WHEN a.n >= 2 THEN 1 END)::BIGINT AS repeat_buyers,
       COUNT(CASE WHEN a.n >= 2 THEN 1 END) / COUNT(*) AS repeat_purchase_rate
FROM cm a LEFT JOIN cm b ON a.segment = b.segment AND a.customer_id = b.customer_id AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY a.segment, a.m
"""

ENGAGEMENT_FEATURES_SQL = """
WITH v AS (SELECT customer_id, COUNT(DISTINCT view_id) AS views, MAX(view_timestamp) AS last_view_time
           FROM product_views WHERE view_timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY customer_id),
s AS (SELECT customer_id, COUNT(DISTINCT session_id) AS sessions FROM website_sessions
      WHERE session_start < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY customer_id),
e AS (SELECT customer_id, COUNT(CASE WHEN sent_date <= DATE '2024-06-30' THEN 1 END) AS emails_sent,
             COUNT(CASE WHEN sent_date <= DATE '2024-06-30'
                         AND opened_date < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1 END) AS emails_opened,
             COUNT(CASE WHEN sent_date <= DATE '2024-06-30'
                         AND clicked_date < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1 END) AS emails_clicked
      FROM (SELECT DISTINCT * FROM email_campaigns) GROUP BY customer_id)
SELECT c.customer_id, COALESCE(views, 0)::BIGINT AS views, COALESCE(sessions, 0)::BIGINT AS sessions,
       COALESCE(emails_sent, 0)::BIGINT AS emails_sent, COALESCE(emails_opened, 0)::BIGINT AS emails_opened,
       COALESCE(emails_clicked, 0)::BIGINT AS emails_clicked, last_view_time
FROM customers c LEFT JOIN v ON c.customer_id = v.customer_id LEFT JOIN s ON c.customer_id = s.customer_id
LEFT JOIN e ON c.customer_id = e.customer_id
"""

_KEY_COLUMNS = [("customers", "customer_id"), ("account_status_history", "status_id"),
                ("customer_orders", "order_id"), ("order_items", "order_item_id"), ("products", "product_id"),
                ("product_pricing", "pricing_id"), ("promotions", "promotion_id"), ("order_returns", "return_id"),
                ("website_sessions", "session_id"), ("product_views", "view_id"),
                ("email_campaigns", "campaign_record_id"), ("purchases", "purchase_id"),
                ("customer_support", "ticket_id"), ("payment_methods", "payment_method_id")]

_REFERENCES = [("account_status_history", "customer_id", "customers", "customer_id"),
               ("customer_orders", "customer_id", "customers", "customer_id"),
               ("product_views", "customer_id", "customers", "customer_id"),
               ("email_campaigns", "customer_id", "customers", "customer_id"),
               ("website_sessions", "customer_id", "customers", "customer_id"),
               ("order_items", "order_id", "customer_orders", "order_id"),
               ("order_returns", "order_id", "customer_orders", "order_id"),
               ("customer_orders", "promotion_id", "promotions", "promotion_id"),
               ("order_items", "product_id", "products", "product_id"),
               ("product_views", "product_id", "products", "product_id"),
               ("product_pricing", "product_id", "products", "product_id"),
               ("email_campaigns", "promotion_id", "promotions", "promotion_id"),
               ("customer_support", "customer_id", "customers", "customer_id"),
               ("payment_methods", "customer_id", "customers", "customer_id")]

MODEL_CONSTRAINTS_SQL = "\nUNION ALL\n".join([
    """SELECT 'orders_without_items' AS constraint_name, COUNT(DISTINCT o.order_id)::BIGINT AS violations
       FROM customer_orders o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)""",
    """SELECT 'views_without_session', COUNT(*)::BIGINT FROM product_views v
       WHERE v.session_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM website_sessions s WHERE s.session_id = v.session_id)""",
    """SELECT 'views_before_session', COUNT(*)::BIGINT FROM product_views v
       JOIN (SELECT session_id, MIN(session_start) AS first_start FROM website_sessions GROUP BY session_id) s
         ON v.session_id = s.session_id WHERE v.view_timestamp < s.first_start""",
    """SELECT 'emailed_promotion_not_running', COUNT(*)::BIGINT FROM email_campaigns e
       LEFT JOIN promotions p ON e.promotion_id = p.promotion_id
       WHERE e.promotion_id IS NOT NULL
         AND (p.promotion_id IS NULL OR NOT COALESCE(p.start_date <= e.sent_date AND e.sent_date <= p.end_date, FALSE))""",
    """SELECT 'status_history_out_of_order', COUNT(*)::BIGINT FROM (
         SELECT status_date, LAG(status_date) OVER (PARTITION BY customer_id ORDER BY status_id) AS prev
         FROM account_status_history) h WHERE status_date < prev""",
    """SELECT 'returns_before_order', COUNT(*)::BIGINT FROM order_returns r
       JOIN (SELECT order_id, MAX(order_date) AS latest FROM customer_orders GROUP BY order_id) o
         ON r.order_id = o.order_id WHERE r.return_date < o.latest""",
    """SELECT 'promotion_start_not_before_end', COUNT(*)::BIGINT FROM promotions WHERE start_date >= end_date""",
    """SELECT 'price_end_before_start', COUNT(*)::BIGINT FROM product_pricing WHERE end_date < effective_date""",
] + [f"""SELECT 'duplicate_key_{t}', COALESCE(SUM(n - 1), 0)::BIGINT
       FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {k})""" for t, k in _KEY_COLUMNS]
  + [f"""SELECT 'unresolved_{c}_{col}', COUNT(*)::BIGINT FROM {c} x
       WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pcol} = x.{col})"""
     for c, col, p, pcol in _REFERENCES])
