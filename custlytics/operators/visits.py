"""How far website visits get: from a session to product views and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlytics.functions.common import count_if


def traffic_source_funnel(sessions: DataFrame, views: DataFrame, orders: DataFrame, items: DataFrame,
                          days: int = 7) -> DataFrame:
    """Sessions with a view, with an order, and with an order of a viewed product, per traffic source and device.

    An order belongs to all its customer's sessions on its day or up to ``days`` days before.
    Instead of pairing sessions with orders, each order stands for the days on which a session
    can claim it. Joined on (customer, day) or (customer, product, day), a session meets one row
    at most, also for a customer with very many sessions and orders. Repeated rows count once.
    """
    claimable = F.explode(F.sequence(F.date_sub("order_date", days), "order_date")).alias("day")
    order_days = orders.select("customer_id", "order_date").distinct().select("customer_id", claimable).distinct()
    lines = items.select("order_id", "product_id").distinct()
    bought = (orders.select("customer_id", "order_id", "order_date").distinct().join(lines, "order_id")
              .select("customer_id", "product_id", "order_date").distinct()
              .select("customer_id", "product_id", claimable).distinct())

    visits = sessions.select("session_id", "customer_id", F.to_date("session_start").alias("day"), "referrer_source",
                             "device_type").distinct()
    viewed = views.where(F.col("session_id").isNotNull()).select("session_id", "product_id").distinct()
    browsed = (viewed.join(visits.select("session_id", "customer_id", "day"), "session_id")
               .join(bought.withColumn("bought", F.lit(True)), ["customer_id", "product_id", "day"], "left")
               .groupBy("session_id").agg(F.coalesce(F.max("bought"), F.lit(False)).alias("bought")))
    reached = (visits.join(browsed, "session_id", "left")
               .join(order_days.withColumn("ordered", F.lit(True)), ["customer_id", "day"], "left"))
    return reached.groupBy("referrer_source", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"), count_if(F.col("bought").isNotNull()).alias("viewing_sessions"),
        count_if(F.col("ordered")).alias("ordering_sessions"), count_if(F.col("bought")).alias("viewed_and_bought"),
        F.avg(F.when(F.col("ordered"), 1.0).otherwise(0.0)).alias("order_rate"))
