"""What a customer did in every channel before a date, as features for models, and whether they bought after it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlytics.functions.common import count_if, tasks_for

SPANS = (30, 90, 365)
CHANNELS = ("order", "view", "session", "open", "ticket")
FEATURES = [f"{kind}_{span}" for kind in CHANNELS for span in SPANS] + ["recency", "tenure", "order_rate"]


def activity_at_cutoffs(customers: DataFrame, orders: DataFrame, views: DataFrame, sessions: DataFrame, emails: DataFrame,
                        tickets: DataFrame, cutoffs: Sequence[date], days: int = 90) -> DataFrame:
    """Per ``cutoff`` and customer with an order in the ``days`` before it: ``FEATURES`` and ``churned``.

    Features are logarithms, so that a reseller's thousands of orders do not drown the others:
    events per channel in the last ``SPANS`` days, days since the last order, days as a customer
    and orders per day. Only ``churned`` (1 without an order in the ``days`` from the cut-off on)
    sees anything dated at the cut-off or later. Repeated rows count once. Events are counted
    per customer and day first; only these counts are repeated for each cut-off.
    """
    def events(kind: str, rows: DataFrame, key: str, time: str) -> DataFrame:
        return rows.where(F.col(time).isNotNull()).select(
            "customer_id", F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"), F.to_date(time).alias("day"))

    seen = reduce(DataFrame.union, [
        events("order", orders, "order_id", "order_date"), events("view", views, "view_id", "view_timestamp"),
        events("session", sessions, "session_id", "session_start"), events("open", emails, "campaign_record_id", "opened_date"),
        events("ticket", tickets, "ticket_id", "created_date")])
    # Nearly all events differ, so they are dealt out before repeated ones are looked for.
    tasks = tasks_for(customers.sparkSession, sum(t.count() for t in (orders, views, sessions, emails, tickets)))
    seen = seen.repartition(tasks, *seen.columns).distinct()
    daily = seen.groupBy("customer_id", "kind", "day").agg(F.count(F.lit(1)).alias("events"))
    at = daily.select("*", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
    age = F.datediff("cutoff", "day")  # 1 on the day before the cut-off
    of = lambda kind, first, last: (F.col("kind") == kind) & age.between(first, last)
    ordered_before = (F.col("kind") == "order") & (age > 0)
    counts = at.groupBy("cutoff", "customer_id").agg(
        *[F.log1p(F.sum(F.when(of(kind, 1, span), F.col("events")).otherwise(0))).alias(f"{kind}_{span}")
          for kind in CHANNELS for span in SPANS],
        F.min(F.when(ordered_before, age)).alias("last"), F.max(F.when(ordered_before, age)).alias("first"),
        F.sum(F.when(ordered_before, F.col("events"))).alias("orders"), count_if(of("order", 1 - days, 0)).alias("later"))
    registered = F.when(F.col("registration_date") < F.col("cutoff"), F.datediff("cutoff", "registration_date"))
    tenure = F.greatest(registered, "first")
    return counts.where(F.col("last") <= days).join(
        customers.select("customer_id", "customer_segment", "registration_date"), "customer_id").select(
        "cutoff", "customer_id", "customer_segment", *FEATURES[:-3], F.log1p("last").alias("recency"),
        F.log1p(tenure).alias("tenure"), F.log(F.col("orders") / tenure).alias("order_rate"),
        F.when(F.col("later") == 0, 1).otherwise(0).alias("churned"))
