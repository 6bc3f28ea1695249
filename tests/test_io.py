"""Loading, appending, merging, CSV hand-off and streams, including stops and restarts.

Text values with commas, quotes and spaces are made up for the tests.
"""

import os
import re
import shutil
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custlytics.functions import common
from custlytics.operators import extract
from custlytics.operators.extract import distinct_extract, extract_from
from custlytics.sources.tables import Warehouse, schema
from custlytics.streaming import orders as streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _scratch():
    return tempfile.mkdtemp(prefix="custlytics-io-")


def _split_by_month(spark, df, folder, name, date_col):
    """Write a table as several files, one per month, to feed a file stream."""
    months = sorted(r[0] for r in df.select(F.date_format(date_col, "yyyy-MM").alias("m")).distinct().collect()
                    if r[0] is not None)
    groups = [months[i::4] for i in range(4)]
    for i, g in enumerate(groups):
        part = df.where(F.date_format(date_col, "yyyy-MM").isin(g) | (F.col(date_col).isNull() & F.lit(i == 0)))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")][0]
        shutil.copyfile(os.path.join(folder, f"tmp{i}", src), os.path.join(folder, f"{name}_{i}.parquet"))


def test_order_ingest_restarts_without_loss_or_repeats(spark, odd):
    orders = Warehouse(spark, odd).customer_orders
    src = _scratch()
    _split_by_month(spark, orders, src, "customer_orders", "order_date")
    out = _scratch()
    files = sorted(f for f in os.listdir(src) if f.startswith("customer_orders_"))
    stage = _scratch()
    # First run sees half the files, the restart sees all of them.
    for f in files[:2]:
        shutil.copyfile(os.path.join(src, f), os.path.join(stage, f))
    good, bad, ck = os.path.join(out, "good"), os.path.join(out, "bad"), os.path.join(out, "ck")
    streams.ingest_orders(streams.file_stream(spark, stage, "customer_orders", 1, "customer_orders_*.parquet"), good, bad, ck)
    for f in files[2:]:
        shutil.copyfile(os.path.join(src, f), os.path.join(stage, f))
    streams.ingest_orders(streams.file_stream(spark, stage, "customer_orders", 1, "customer_orders_*.parquet"), good, bad, ck)
    got = spark.read.schema(schema("customer_orders")).parquet(good)
    valid = orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                         & F.col("order_date").isNotNull() & (F.col("order_value") >= 0))
    assert got.count() == got.select("order_id").distinct().count() == valid.select("order_id").distinct().count()
    quarantined = spark.read.parquet(bad)
    assert quarantined.count() == orders.count() - valid.count()


def test_customer_activity_stream_equals_batch(spark, odd):
    orders = Warehouse(spark, odd).customer_orders
    src = _scratch()
    _split_by_month(spark, orders, src, "customer_orders", "order_date")
    out = _scratch()
    streams.track_customer_activity(streams.file_stream(spark, src, "customer_orders", 1, "customer_orders_*.parquet"),
                                    os.path.join(out, "changes"), os.path.join(out, "ck"))
    got = {r["customer_id"]: tuple(r)[1:] for r in streams.current_activity(spark, os.path.join(out, "changes")).collect()}
    o = orders.dropDuplicates(["order_id"])
    want = o.groupBy("customer_id").agg(F.count("order_id"), F.coalesce(F.sum("order_value"), F.lit(0)).cast("decimal(20,2)"),
                                        F.min("order_date"), F.max("order_date"))
    assert got == {r[0]: tuple(r)[1:] for r in want.collect()}


def test_view_counts_stream_equals_batch(spark, small):
    views = Warehouse(spark, small).product_views
    src = _scratch()
    _split_by_month(spark, views, src, "product_views", "view_timestamp")
    out = _scratch()
    streams.count_views_hourly(streams.file_stream(spark, src, "product_views", 1, "product_views_*.parquet"),
                               os.path.join(out, "changes"), os.path.join(out, "ck"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in streams.hourly_view_counts(spark, os.path.join(out, "changes")).collect()}
    v = views.dropDuplicates(["view_id"])
    want = v.groupBy(F.date_trunc("hour", "view_timestamp"), "product_id").agg(
        F.countDistinct("view_id"), F.countDistinct("customer_id"))
    assert got == {(r[0], r[1]): (r[2], r[3]) for r in want.collect()}


def test_approx_extreme_filter_between_exact_bounds(spark, odd):
    from custlytics.plans import extract_jobs

    o = Warehouse(spark, odd).customer_orders
    vals = sorted(float(r[0]) for r in o.where(F.col("order_value") >= 0).select("order_value").collect())

    def cut(p):
        return 10 * vals[min(len(vals) - 1, int(p * len(vals)))]

    kept = extract_jobs.approx_extreme_order_filter(spark, odd).count()
    low = sum(1 for v in vals if v <= cut(0.989))
    high = sum(1 for v in vals if v <= cut(0.991))
    assert low <= kept <= high


@pytest.mark.parametrize("as_folder", [False, True])
def test_stream_reads_a_table_as_file_or_folder(spark, small, as_folder):
    orders = Warehouse(spark, small).customer_orders
    root = _scratch()
    if as_folder:
        orders.repartition(3).write.parquet(os.path.join(root, "customer_orders.parquet"))
    else:
        shutil.copyfile(os.path.join(small, "customer_orders.parquet"), os.path.join(root, "customer_orders.parquet"))
    shutil.copyfile(os.path.join(small, "customer_orders.parquet"), os.path.join(root, "customer_orders_old.parquet"))
    out = _scratch()
    streams.track_customer_activity(streams.file_stream(spark, root, "customer_orders", 1),
                                    os.path.join(out, "changes"), os.path.join(out, "ck"))
    got = streams.current_activity(spark, os.path.join(out, "changes")).agg(F.sum("order_count")).first()[0]
    assert got == orders.select("order_id").distinct().count()


def test_distinct_extract_is_dealt_by_its_rows(spark, small, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100, raising=False)
    rows = extract_from(Warehouse(spark, small), distinct_extract).where("order_id IS NOT NULL")
    assert rows.select(F.spark_partition_id().alias("task")).distinct().count() > 20


@pytest.mark.parametrize("build", [extract.master_extract, distinct_extract])
def test_large_catalog_is_hashed_and_not_sorted(spark, small, monkeypatch, capsys, build):
    tables = Warehouse(spark, small)
    with_small_catalog = extract_from(tables, build)
    monkeypatch.setattr(extract, "LARGE_CATALOG_ROWS", 0, raising=False)
    rows = extract_from(tables, build)
    rows.explain()
    assert capsys.readouterr().out.count("ShuffledHashJoin") == 2
    assert rows.exceptAll(with_small_catalog).isEmpty() and with_small_catalog.exceptAll(rows).isEmpty()


def test_lines_of_a_popular_product_are_dealt_over_tasks(spark, monkeypatch):
    """One product has nearly all lines; another is unknown to the catalog, and some lines name none."""
    day = "DATE '2024-01-01'"
    tables = {
        "customers": spark.range(1).selectExpr("id AS customer_id", f"{day} AS registration_date", "'new' AS customer_segment",
                                               "'web' AS acquisition_channel", "'active' AS account_status"),
        "customer_orders": spark.range(3000).selectExpr("0L AS customer_id", "string(id) AS order_id", f"{day} AS order_date",
                                                        "id AS order_value", "'shipped' AS order_status", "id AS promotion_id"),
        "order_items": spark.range(2950).selectExpr("string(id) AS order_id", "id % 2 AS quantity", "id AS unit_price",
                                                    "CASE WHEN id < 50 THEN NULL WHEN id < 100 THEN 9 ELSE 1 END AS product_id"),
        "products": spark.range(3).selectExpr("id AS product_id", "string(id) AS category", "'low' AS price_tier", "id AS base_price"),
        "product_pricing": spark.range(6).selectExpr("id % 3 AS product_id", f"{day} AS effective_date", "id AS price",
                                                     "'fixed' AS pricing_strategy", f"{day} AS end_date"),
        "promotions": spark.range(1).selectExpr("id AS promotion_id", "'sale' AS promotion_name", "'all' AS promotion_type",
                                                "id AS discount_percentage", f"{day} AS start_date", f"{day} AS end_date"),
    }
    with_small_catalog = [extract_from(tables, build) for build in (extract.master_extract, distinct_extract)]
    monkeypatch.setattr(extract, "LARGE_CATALOG_ROWS", 0)
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    rows, distinct = extract_from(tables, extract.master_extract), extract_from(tables, distinct_extract)
    for found, expected in zip((rows, distinct), with_small_catalog):
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    per_task = rows.groupBy(F.spark_partition_id()).count()
    assert rows.count() == 2850 * 2 + 150 and per_task.agg(F.max("count")).first()[0] < 1000
