"""The range-partitioned sequence pass against customer-partitioned windows.

A made-up hot customer takes a third of the purchases, and tiny Arrow batches
and many partitions force state to carry across batch and partition edges.
"""

import math

import pytest
from pyspark.sql import functions as F

from custlytics.operators import journey, sequence
from custlytics.sources.tables import Warehouse

COLUMNS = ["days_since_last_purchase", "purchase_frequency", "eco_product_ratio", "sustainability_engagement",
           "avg_purchase_amount_30d", "purchase_trend"]


@pytest.mark.parametrize("dataset,partitions", [("small", 5), ("odd", 64)])
def test_sequence_equals_windows(spark, request, dataset, partitions):
    raw = Warehouse(spark, request.getfixturevalue(dataset)).purchases
    hot = raw.withColumn("customer_id", F.when(F.col("purchase_id") % 3 == 0, F.lit(1)).otherwise(F.col("customer_id")))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r["purchase_id"]: r for r in
               sequence.sequence_features(journey.clean_purchases(hot), partitions).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = (journey.purchase_journey_windowed(hot)
            .join(journey.rolling_spend_windowed(hot).drop("customer_id"), "purchase_id")
            .join(journey.spend_trend_windowed(hot).drop("customer_id"), "purchase_id"))
    want = {r["purchase_id"]: r for r in want.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for c in COLUMNS:
            a, b = got[k][c], w[c]
            assert (a is None) == (b is None), (k, c, a, b)
            if a is not None:
                assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7), (k, c, a, b)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_previous_in_order_equals_lag(spark, odd, partitions):
    from pyspark.sql import Window

    from custlytics.functions.ordered import previous_in_order

    hist = Warehouse(spark, odd).account_status_history
    # A made-up hot customer takes a third of the history rows.
    hot = hist.withColumn("customer_id", F.when(F.col("status_id") % 3 == 0, F.lit(1)).otherwise(F.col("customer_id")))
    got = previous_in_order(hot, "customer_id", ["status_id"], "status_date", "prev", partitions)
    want = hot.withColumn("prev", F.lag("status_date").over(Window.partitionBy("customer_id").orderBy("status_id")))

    def rows(df):
        return sorted(tuple(str(x) for x in r) for r in df.select("status_id", "customer_id", "prev").collect())

    assert rows(got) == rows(want)


def test_sequence_survives_coalesce_union_and_infinite_amounts(spark, small):
    raw = journey.clean_purchases(Warehouse(spark, small).purchases)
    last = raw.agg(F.max("customer_id")).first()[0]
    # Made-up purchase: the first customer in order spends an infinite amount.
    first = raw.agg(F.min("customer_id")).first()[0]
    spoilt = raw.withColumn("purchase_amount", F.when(F.col("customer_id") == first, F.lit(float("inf")))
                            .otherwise(F.col("purchase_amount").cast("double")))
    plain = sequence.sequence_features(raw.withColumn("purchase_amount", F.col("purchase_amount").cast("double")), 5)
    want = {r["purchase_id"]: [r[c] for c in COLUMNS] for r in plain.collect()}
    features = sequence.sequence_features(spoilt, 5)
    assert last != first
    for moved in (features.coalesce(1), features.limit(0).union(features)):
        got = {r["purchase_id"]: [r[c] for c in COLUMNS] for r in moved.where(F.col("customer_id") != first).collect()}
        assert got and all(got[k] == want[k] for k in got)


def test_journey_computes_no_windows_it_does_not_return(spark, small):
    purchases = journey.clean_purchases(Warehouse(spark, small).purchases)
    plain, full = (sequence.sequence_features(purchases, 5, windows=windows) for windows in (False, True))
    assert set(full.columns) - set(plain.columns) == {"avg_purchase_amount_30d", "purchase_trend"}
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, full.select(*plain.columns).collect()), key=str)
