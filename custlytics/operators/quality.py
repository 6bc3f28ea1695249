"""Data-quality suite over the warehouse tables.

Counting checks return rows ``(category, check_name, violations, status)``,
status ``PASS`` at zero violations and ``FAIL`` otherwise. Checks on one table
fuse into one aggregate, so each table is scanned once for all of them.
Anti joins against a catalog broadcast it when its size is proven small;
anti and inner joins on customer keys let adaptive execution split a hot key.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.functions.common import count_if

LOG = logging.getLogger(__name__)

CHECK_SCHEMA = "category string, check_name string, violations bigint, status string"
RECORD_TABLES = ["customers", "products", "promotions", "customer_orders", "order_items",
                 "website_sessions", "product_views"]


def _status(violations):
    return F.when(violations == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _checks(one_row: DataFrame, category: str, names: list[str]) -> DataFrame:
    long = one_row.unpivot([], names, "check_name", "violations")
    return long.select(F.lit(category).alias("category"), "check_name",
                       F.coalesce(F.col("violations").cast("long"), F.lit(0).cast("long")).alias("violations")) \
        .withColumn("status", _status(F.col("violations")))


def record_counts(tables: Mapping[str, DataFrame], names: list[str] = RECORD_TABLES) -> DataFrame:
    """Row count of each table (repeats included), then a 'total' row."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = out.agg(F.sum("row_count").cast("long").alias("row_count")).select(F.lit("total").alias("table_name"),
                                                                                 "row_count")
    return out.unionByName(total)


def null_checks(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    t = {"customers": customers, "customer_orders": orders, "products": products}
    return run_checks(t, categories=("null_checks",))


def business_rules(orders: DataFrame, products: DataFrame, items: DataFrame, customers: DataFrame,
                   as_of: date = date(2024, 7, 31)) -> DataFrame:
    t = {"customer_orders": orders, "products": products, "order_items": items, "customers": customers}
    return run_checks(t, as_of, categories=("business_rules",))


def temporal_checks(orders: DataFrame, sessions: DataFrame, customers: DataFrame, promotions: DataFrame) -> DataFrame:
    t = {"customer_orders": orders, "website_sessions": sessions, "customers": customers, "promotions": promotions}
    return run_checks(t, categories=("temporal_consistency",))


def referential_checks(orders: DataFrame, customers: DataFrame, items: DataFrame, views: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Child rows whose parent key matches nothing; null keys count as orphans."""
    t = {"customer_orders": orders, "customers": customers, "order_items": items, "product_views": views,
         "products": products}
    return run_checks(t, categories=("referential_integrity",))


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Customers and share per segment (2 dp), largest first."""
    per = customers.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    total = customers.agg(F.count(F.lit(1)).alias("__total"))
    return (per.crossJoin(F.broadcast(total))
            .select("customer_segment", "customer_count",
                    F.round(F.lit(100.0) * F.col("customer_count") / F.col("__total"), 2).alias("percentage"))
            .orderBy(F.desc("customer_count"), F.asc_nulls_last("customer_segment")))


def order_value_stats(orders: DataFrame) -> DataFrame:
    v = F.col("order_value")
    return orders.where(v.isNotNull()).agg(
        F.round(F.avg(v), 2).cast("double").alias("avg_order_value"),
        F.round(F.min(v), 2).cast("double").alias("min_order_value"),
        F.round(F.max(v), 2).cast("double").alias("max_order_value"),
        F.round(F.stddev_samp(v.cast("double")).cast("decimal(38,10)"), 2).cast("double").alias("std_order_value"))


def category_distribution(products: DataFrame) -> DataFrame:
    return (products.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.round(F.avg("base_price"), 2).cast("double").alias("avg_base_price"))
        .orderBy(F.desc("product_count"), F.asc_nulls_last("category")))


def high_value_anomalies(orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Order rows strictly above mean + k sample deviations of order value."""
    stats = orders.agg((F.avg(F.col("order_value").cast("double"))
                        + F.lit(k) * F.stddev_samp(F.col("order_value").cast("double"))).alias("__limit"))
    return (orders.select("order_id", "customer_id", "order_value")
            .crossJoin(F.broadcast(stats))
            .where(F.col("order_value").cast("double") > F.col("__limit"))
            .drop("__limit"))


def heavy_customers(orders: DataFrame, limit: int = 100) -> DataFrame:
    return (orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
            .where(F.col("order_count") > limit))


def never_viewed_products(products: DataFrame, views: DataFrame) -> DataFrame:
    viewed = views.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.select("product_id", "category").join(viewed, "product_id", "left_anti")


def score_from(total_issues, total_records):
    return F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * total_issues / F.greatest(total_records, F.lit(1)))


def grade_from(total_issues):
    return (F.when(total_issues == 0, F.lit("excellent")).when(total_issues < 100, F.lit("good"))
            .otherwise(F.lit("needs_attention")))


def counting_checks(tables: Mapping[str, DataFrame], as_of: date = date(2024, 7, 31)) -> DataFrame:
    """The 13 counting checks whose violations are issues."""
    return run_checks(tables, as_of)


def quality_score(checks: DataFrame, counts: DataFrame) -> DataFrame:
    """Total issues, records, failed checks, score out of 100 and grade."""
    issues = checks.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("total_issues"),
                        count_if(F.col("violations") > 0).cast("int").alias("checks_failed"))
    records = counts.where(F.col("table_name") == "total").select(F.col("row_count").alias("total_records"))
    both = issues.crossJoin(records)
    return both.select("total_issues", "total_records", "checks_failed",
                       score_from(F.col("total_issues"), F.col("total_records")).alias("score"),
                       grade_from(F.col("total_issues")).alias("grade"))


def _orphans(child: DataFrame, key: str, parent_keys: DataFrame, name: str) -> DataFrame:
    return child.select(key).join(parent_keys, key, "left_anti").agg(F.count(F.lit(1)).alias(name))


def _registrations(t) -> DataFrame:
    return t["customers"].select("customer_id", "registration_date").where(F.col("registration_date").isNotNull())


# Single-table checks: category, name, table, and the condition a violating row meets.
ROW_CHECKS = [
    ("null_checks", "customers_null_ids", "customers",
     lambda a: F.col("customer_id").isNull() | F.col("registration_date").isNull()),
    ("null_checks", "orders_null_values", "customer_orders",
     lambda a: F.col("customer_id").isNull() | F.col("order_date").isNull() | F.col("order_value").isNull()),
    ("null_checks", "products_null_essentials", "products",
     lambda a: F.col("product_id").isNull() | F.col("category").isNull() | F.col("base_price").isNull()),
    ("business_rules", "negative_order_values", "customer_orders", lambda a: F.col("order_value") <= 0),
    ("business_rules", "negative_prices", "products", lambda a: F.col("base_price") <= 0),
    ("business_rules", "invalid_discount_rates", "order_items",
     lambda a: (F.col("discount_rate") < 0) | (F.col("discount_rate") > 1)),
    ("business_rules", "future_registration_dates", "customers", lambda a: F.col("registration_date") > F.lit(a)),
    ("temporal_consistency", "invalid_promotion_dates", "promotions",
     lambda a: F.col("start_date") > F.col("end_date")),
]

# Checks joining two tables: category, name, tables read, and a builder of the one-row count.
JOIN_CHECKS: list[tuple[str, str, list[str], Callable]] = [
    ("temporal_consistency", "orders_before_registration", ["customer_orders", "customers"],
     lambda t: t["customer_orders"].select("customer_id", "order_date").join(_registrations(t), "customer_id")
     .agg(count_if(F.col("order_date") < F.col("registration_date")).alias("orders_before_registration"))),
    ("temporal_consistency", "sessions_before_registration", ["website_sessions", "customers"],
     lambda t: t["website_sessions"].select("customer_id", "session_start").join(_registrations(t), "customer_id")
     .agg(count_if(F.to_date("session_start") < F.col("registration_date")).alias("sessions_before_registration"))),
    ("referential_integrity", "orphaned_orders", ["customer_orders", "customers"],
     lambda t: _orphans(t["customer_orders"], "customer_id",
                        t["customers"].select("customer_id").where(F.col("customer_id").isNotNull()).distinct(),
                        "orphaned_orders")),
    ("referential_integrity", "orphaned_order_items", ["order_items", "customer_orders"],
     lambda t: _orphans(t["order_items"], "order_id",
                        t["customer_orders"].select("order_id").where(F.col("order_id").isNotNull()).distinct(),
                        "orphaned_order_items")),
    ("referential_integrity", "orphaned_product_views", ["product_views", "products"],
     lambda t: _orphans(t["product_views"], "product_id",
                        t["products"].select("product_id").where(F.col("product_id").isNotNull()).distinct(),
                        "orphaned_product_views")),
]

CHECK_ORDER = ["customers_null_ids", "orders_null_values", "products_null_essentials", "negative_order_values",
               "negative_prices", "invalid_discount_rates", "future_registration_dates",
               "orders_before_registration", "sessions_before_registration", "invalid_promotion_dates",
               "orphaned_orders", "orphaned_order_items", "orphaned_product_views"]


def run_checks(tables: Mapping[str, DataFrame], as_of: date = date(2024, 7, 31),
               categories: tuple[str, ...] | None = None) -> DataFrame:
    """Check rows of all or some categories.

    Single-table checks on the same table are fused into one aggregate, so
    each table is scanned once for all of them.
    """
    def wanted(category: str) -> bool:
        return categories is None or category in categories

    by_table: dict[str, list] = {}
    for category, name, table, condition in ROW_CHECKS:
        if wanted(category):
            by_table.setdefault(table, []).append((category, name, condition))
    parts = []
    for table, checks in by_table.items():
        row = tables[table].agg(*[count_if(condition(as_of)).alias(name) for _, name, condition in checks])
        parts += [_checks(row.select(name), category, [name]) for category, name, _ in checks]
    parts += [_checks(build(tables), category, [name]) for category, name, _, build in JOIN_CHECKS if wanted(category)]
    return reduce(DataFrame.unionByName, parts)


def _counts(tables: Mapping[str, DataFrame | None], needs: list[str], build: Callable) -> dict[str, int] | None:
    """The one row of counts that ``build`` gives, or None where a table is missing or cannot be read."""
    if any(tables.get(n) is None for n in needs):
        return None
    try:
        row = build(tables).first().asDict()
    except (PySparkException, Py4JJavaError) as problem:
        LOG.warning("check over %s failed: %s", ", ".join(needs), str(problem).partition("\n")[0])
        return None
    return {name: count or 0 for name, count in row.items()}


def warehouse_audit(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                    as_of: date = date(2024, 7, 31)) -> DataFrame:
    """The full suite: record counts, 13 checks, anomalies and the quality score.

    ``tables`` maps names to DataFrames, or to ``None`` for a missing table. Every group of
    checks is a job of its own: where its tables are missing or a file is damaged, its
    checks get status ERROR and null violations and are left out of the score, and all
    others still run. The row checks of a table are counted together with its rows.
    """
    by_table: dict[str, list] = {name: [] for name in RECORD_TABLES}
    for category, check, table, condition in ROW_CHECKS:
        by_table[table].append((category, check, condition))

    def over_table(table: str, checks: list) -> Callable:
        return lambda t: t[table].agg(F.count(F.lit(1)).alias(table), *[count_if(c(as_of)).alias(n) for _, n, c in checks])

    def number_of(name: str, find: Callable) -> Callable:
        return lambda t: find(t).agg(F.count(F.lit(1)).alias(name))

    # Each group: category and name of its checks, tables read, and a builder of one row of counts.
    groups = [([("record_counts", table), *[(c, n) for c, n, _ in checks]], [table], over_table(table, checks))
              for table, checks in by_table.items()]
    groups += [([(category, check)], needs, build) for category, check, needs, build in JOIN_CHECKS]
    groups += [([("anomalies", name)], needs, number_of(name, find)) for name, needs, find in [
        ("high_value_orders", ["customer_orders"], lambda t: high_value_anomalies(t["customer_orders"])),
        ("heavy_customers", ["customer_orders"], lambda t: heavy_customers(t["customer_orders"])),
        ("never_viewed_products", ["products", "product_views"],
         lambda t: never_viewed_products(t["products"], t["product_views"]))]]
    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(lambda g: _counts(tables, g[1], g[2]), groups))

    rows, issues, records = [], 0, 0
    for (checks, _, _), counts in zip(groups, found):
        for category, name in checks:
            if counts is None:
                rows.append((category, name, None, "ERROR", None, None))
            elif category in ("record_counts", "anomalies"):
                rows.append((category, name, counts[name], "INFO", None, None))
                records += counts[name] if category == "record_counts" else 0
            else:
                rows.append((category, name, counts[name], "FAIL" if counts[name] else "PASS", None, None))
                issues += counts[name]
    if any(counts is not None for counts in found):
        grade = "excellent" if issues == 0 else "good" if issues < 100 else "needs_attention"
        rows += [("record_counts", "total", records, "INFO", None, None),
                 ("summary", "quality_score", issues, "INFO", max(0.0, 100 - 100 * issues / max(records, 1)), grade)]
    return spark.createDataFrame(rows, CHECK_SCHEMA + ", score double, grade string")
