"""Jobs on what wins and loses customers, each with SQL that states the same result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlytics.operators import cross_sell, retention, visits
from custlytics.sources.tables import Warehouse


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue that each e-mail campaign earned by the last click before the order."""
    w = Warehouse(spark, root)
    return retention.campaign_attribution(w.email_campaigns, w.customer_orders)


CAMPAIGN_ATTRIBUTION_SQL = """
WITH clicks AS (SELECT *, CAST(clicked_date AT TIME ZONE 'UTC' AS DATE) AS day FROM email_campaigns WHERE clicked_date IS NOT NULL),
matched AS (
  SELECT o.rid, o.order_value, c.campaign_id, c.campaign_type,
         ROW_NUMBER() OVER (PARTITION BY o.rid ORDER BY c.clicked_date DESC, c.campaign_record_id DESC) AS rn
  FROM (SELECT *, ROW_NUMBER() OVER () AS rid FROM (SELECT DISTINCT * FROM customer_orders)) o
  JOIN clicks c ON c.customer_id = o.customer_id AND c.day BETWEEN o.order_date - 7 AND o.order_date),
earned AS (SELECT campaign_id, campaign_type, COUNT(*) AS n, SUM(order_value) AS v FROM matched WHERE rn = 1 GROUP BY ALL),
sent AS (SELECT campaign_id, campaign_type, COUNT(*) AS emails, COUNT(clicked_date) AS clicked FROM email_campaigns GROUP BY ALL)
SELECT s.campaign_id, s.campaign_type, s.emails, s.clicked, COALESCE(e.n, 0)::BIGINT, COALESCE(e.v, 0)::DECIMAL(20,2)
FROM sent s LEFT JOIN earned e
  ON s.campaign_id IS NOT DISTINCT FROM e.campaign_id AND s.campaign_type IS NOT DISTINCT FROM e.campaign_type
"""


def lost_customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Customers who stopped buying, per segment and month, and the yearly spend that went with them."""
    w = Warehouse(spark, root)
    return retention.lost_customer_value(w.customers, w.customer_orders)


LOST_CUSTOMER_VALUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE order_date <= DATE '2024-07-31'),
dates AS (SELECT DISTINCT customer_id, order_date FROM o),
lapses AS (
  SELECT d.customer_id, d.order_date, d.order_date + 90 AS lapse_date,
         (SELECT MIN(n.order_date) FROM dates n WHERE n.customer_id = d.customer_id AND n.order_date > d.order_date) AS next
  FROM dates d)
SELECT COALESCE(c.customer_segment, 'unknown') AS segment, strftime(lapse_date, '%Y-%m') AS month, COUNT(*) AS lapsed_customers,
       COALESCE(SUM((SELECT SUM(order_value) FROM o WHERE o.customer_id = l.customer_id
                     AND o.order_date BETWEEN l.order_date - 364 AND l.order_date)), 0)::DECIMAL(20,2) AS lost_value,
       COUNT(next) AS won_back
FROM lapses l JOIN customers c ON l.customer_id = c.customer_id
WHERE (next IS NULL OR next >= lapse_date) AND lapse_date <= DATE '2024-07-31'
GROUP BY ALL
"""


def promotion_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Order value and repeat rate of promoted orders per promotion type, against orders without one."""
    w = Warehouse(spark, root)
    return retention.promotion_effectiveness(w.customer_orders, w.promotions)


PROMOTION_EFFECTIVENESS_SQL = """
WITH o AS (
  SELECT o.*, EXISTS (SELECT 1 FROM customer_orders n WHERE n.customer_id = o.customer_id
                      AND n.order_date BETWEEN o.order_date + 1 AND o.order_date + 90) AS follows,
         o.order_date <= (SELECT MAX(order_date) FROM customer_orders) - 90 AS judged
  FROM (SELECT DISTINCT * FROM customer_orders) o),
plain AS (SELECT COUNT(*) AS n, AVG(order_value::DOUBLE) AS v, AVG(CASE WHEN judged THEN follows::INT END) AS r
          FROM o WHERE promotion_id IS NULL)
SELECT p.promotion_type, COUNT(*) AS orders, AVG(order_value::DOUBLE) AS avg_order_value,
       AVG(CASE WHEN judged THEN follows::INT END) AS repeat_rate, ANY_VALUE(plain.n), ANY_VALUE(plain.v), ANY_VALUE(plain.r)
FROM o JOIN promotions p ON o.promotion_id = p.promotion_id AND o.order_date BETWEEN p.start_date AND p.end_date, plain
GROUP BY p.promotion_type
"""


def churn_signals(spark: SparkSession, root: str) -> DataFrame:
    """Which warning signs tell that a customer is about to stop buying, per segment."""
    w = Warehouse(spark, root)
    return retention.churn_signals(w.customers, w.customer_orders, w.product_views, w.website_sessions, w.email_campaigns,
                                   w.customer_support)


_PERIOD_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{signal}' AS signal, customer_id, COUNT(DISTINCT CASE WHEN day < DATE '2024-02-01' - 90 THEN id END) AS earlier,
        COUNT(DISTINCT CASE WHEN day >= DATE '2024-02-01' - 90 THEN id END) AS recent
        FROM (SELECT customer_id, {key} AS id, {day} AS day FROM {table})
        WHERE day >= DATE '2024-02-01' - 180 AND day < DATE '2024-02-01' GROUP BY customer_id"""
    for signal, table, key, day in [
        ("orders_fell", "customer_orders", "order_id", "order_date"),
        ("views_fell", "product_views", "view_id", "CAST(view_timestamp AT TIME ZONE 'UTC' AS DATE)"),
        ("sessions_fell", "website_sessions", "session_id", "CAST(session_start AT TIME ZONE 'UTC' AS DATE)"),
        ("email_opens_fell", "email_campaigns", "campaign_record_id", "CAST(opened_date AT TIME ZONE 'UTC' AS DATE)"),
        ("support_ticket", "customer_support", "ticket_id", "created_date")])

CHURN_SIGNALS_SQL = f"""
WITH counts AS ({_PERIOD_COUNTS}),
active AS (
  SELECT c.customer_id, COALESCE(c.customer_segment, 'unknown') AS segment,
         (NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.customer_id = c.customer_id
                      AND o.order_date >= DATE '2024-02-01' AND o.order_date < DATE '2024-02-01' + 90))::INT AS churned
  FROM customers c WHERE EXISTS (SELECT 1 FROM counts n WHERE n.customer_id = c.customer_id AND signal = 'orders_fell' AND recent > 0)),
shown AS (
  SELECT s.signal, a.segment, a.churned,
         COALESCE(CASE WHEN s.signal = 'support_ticket' THEN n.recent > 0 ELSE n.recent < n.earlier END, FALSE) AS w
  FROM active a CROSS JOIN (SELECT DISTINCT signal FROM counts) s
  LEFT JOIN counts n ON n.customer_id = a.customer_id AND n.signal = s.signal)
SELECT signal, segment, COUNT(*) FILTER (w), COUNT(*) FILTER (NOT w), AVG(churned) FILTER (w), AVG(churned) FILTER (NOT w)
FROM shown GROUP BY signal, segment
"""


def retention_email_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Whether retention e-mails bring idle customers back, per segment."""
    w = Warehouse(spark, root)
    return retention.retention_email_uplift(w.customers, w.customer_orders, w.email_campaigns)


RETENTION_EMAIL_UPLIFT_SQL = """
WITH mailed AS (SELECT DISTINCT customer_id, sent_date AS day FROM email_campaigns
                WHERE campaign_type = 'retention' AND sent_date <= DATE '2024-05-02'),
known AS (SELECT customer_id, COALESCE(customer_segment, 'unknown') AS segment FROM customers),
idle AS (
  SELECT d.day, k.segment, k.customer_id, m.customer_id IS NOT NULL AS mailed,
         BOOL_OR(o.order_date BETWEEN d.day + 1 AND d.day + 90)::INT AS returned
  FROM (SELECT DISTINCT day FROM mailed) d CROSS JOIN known k JOIN customer_orders o ON o.customer_id = k.customer_id
  LEFT JOIN mailed m ON m.customer_id = k.customer_id AND m.day = d.day
  GROUP BY ALL HAVING d.day - MAX(CASE WHEN o.order_date <= d.day THEN o.order_date END) > 60),
peers AS (SELECT day, segment, AVG(returned) AS rate FROM idle WHERE NOT mailed GROUP BY ALL)
SELECT i.segment, COUNT(*) AS emails, AVG(i.returned) AS return_rate, AVG(p.rate) AS peer_return_rate
FROM idle i JOIN peers p ON i.day = p.day AND i.segment = p.segment WHERE i.mailed GROUP BY i.segment
"""


def traffic_source_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far visits get, from session to product view to order, per traffic source and device."""
    w = Warehouse(spark, root)
    return visits.traffic_source_funnel(w.website_sessions, w.product_views, w.customer_orders, w.order_items)


TRAFFIC_SOURCE_FUNNEL_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions),
orders_of AS (
  SELECT DISTINCT s.session_id, o.order_id FROM s JOIN customer_orders o ON o.customer_id = s.customer_id
  AND o.order_date BETWEEN CAST(s.session_start AT TIME ZONE 'UTC' AS DATE) AND CAST(s.session_start AT TIME ZONE 'UTC' AS DATE) + 7),
both_of AS (
  SELECT DISTINCT o.session_id FROM orders_of o JOIN order_items i ON i.order_id = o.order_id
  JOIN product_views v ON v.session_id = o.session_id AND v.product_id = i.product_id)
SELECT referrer_source, device_type, COUNT(*) AS sessions,
       COUNT(*) FILTER (session_id IN (SELECT session_id FROM product_views WHERE session_id IS NOT NULL)) AS viewing_sessions,
       COUNT(*) FILTER (session_id IN (SELECT session_id FROM orders_of)) AS ordering_sessions,
       COUNT(*) FILTER (session_id IN (SELECT session_id FROM both_of)) AS viewed_and_bought,
       AVG((session_id IN (SELECT session_id FROM orders_of))::INT) AS order_rate
FROM s GROUP BY referrer_source, device_type
"""


def cross_sell_offers(spark: SparkSession, root: str) -> DataFrame:
    """Up to three products that an e-mail should offer each customer, from what others buy with their last order."""
    w = Warehouse(spark, root)
    return cross_sell.cross_sell_offers(w.customers, w.customer_orders, w.order_items, w.products, w.email_campaigns)


CROSS_SELL_OFFERS_SQL = """
WITH held AS (
  SELECT DISTINCT o.customer_id, o.order_id, o.order_date, i.product_id
  FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id WHERE i.product_id IN (SELECT product_id FROM products)),
together AS (
  SELECT a.product_id, b.product_id AS partner, COUNT(*) AS n
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
last AS (
  SELECT customer_id, order_id FROM (SELECT DISTINCT customer_id, order_id, order_date FROM held)
  WHERE customer_id IN (SELECT customer_id FROM customers)
    AND customer_id NOT IN (SELECT customer_id FROM email_campaigns WHERE unsubscribed_date IS NOT NULL)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1),
scores AS (
  SELECT l.customer_id, t.partner, SUM(t.n) AS score
  FROM last l JOIN held h ON h.order_id = l.order_id JOIN together t ON t.product_id = h.product_id
  WHERE NOT EXISTS (SELECT 1 FROM held x WHERE x.customer_id = l.customer_id AND x.product_id = t.partner) GROUP BY ALL)
SELECT customer_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, partner) AS rank, partner AS product_id, score
FROM scores QUALIFY rank <= 3
"""
