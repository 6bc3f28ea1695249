"""Hand-built inputs covering thresholds, null paths and boundary semantics.

All rows here are made up for the tests.
"""

from datetime import date, datetime, timedelta, timezone

import pytest

from custlytics.operators import (cadence, commerce, extract, journey,
                                  preparation, quality)
from custlytics.functions.quantiles import exact_percentile, exact_percentiles
from custlytics.sources.tables import schema


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schema(table))


def customer(cid, reg=date(2022, 1, 1), seg="mid_value", status="active"):
    return (cid, reg, seg, "direct", "north", status, "email")


def order(oid, cid, d=date(2023, 1, 1), value="100.00", status="delivered", promo=None):
    from decimal import Decimal
    return (oid, cid, d, None if value is None else Decimal(value), status, "card", "standard", None, promo)


def item(iid, oid, pid, qty=1, price="10.00", rate=None):
    from decimal import Decimal
    return (iid, oid, pid, qty, None if price is None else Decimal(price), None if rate is None else Decimal(rate))


def product(pid, category="Books", base="10.00", tier="budget"):
    from decimal import Decimal
    return (pid, category, "sub", "brand", tier, False, None if base is None else Decimal(base), date(2021, 1, 1))


def price(prid, pid, eff, value="10.00", end=None):
    from decimal import Decimal
    return (prid, pid, eff, Decimal(value), "regular", end)


def promotion(pid, start=date(2023, 1, 1), end=date(2023, 1, 31)):
    from decimal import Decimal
    return (pid, f"promo {pid}", Decimal("0.1000"), start, end, "seasonal_sale")


def test_customer_without_orders(spark):
    c = frame(spark, "customers", [customer(1)])
    o = frame(spark, "customer_orders", [])
    row = extract.active_customers_summary(c, o).first()
    assert row["total_orders"] == 0
    assert row["total_spent"] is None and row["last_order_date"] is None and row["days_since_last_order"] is None


def test_gap_buckets_boundaries(spark):
    gaps = spark.createDataFrame([(1, g) for g in [0, 7, 8, 30, 31, 365, 366]],
                                 "customer_id long, days_between_orders int")
    got = {r["bucket"]: r["gap_count"] for r in cadence.gap_buckets(gaps).collect()}
    assert got == {"0-7": 2, "8-30": 2, "31-60": 1, "61-90": 0, "91-180": 0, "181-365": 1, "365+": 1}


def test_gap_histogram_single_value(spark):
    gaps = spark.createDataFrame([(1, 5), (2, 5)], "customer_id long, days_between_orders int")
    rows = cadence.gap_histogram(gaps).collect()
    assert len(rows) == 30
    assert {r["bin"]: r["gap_count"] for r in rows}[16] == 2


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    assert exact_percentile(df, "v", 0.8) == pytest.approx(6.4)
    assert exact_percentile(df, "v", 0.5) == pytest.approx(3.0)
    assert exact_percentiles(df.limit(0), "v", [0.5]) == [None]


def test_slope_over_last_five(spark):
    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(k, 1, t0 + timedelta(days=k), a, 0, 0.5, "x") for k, a in enumerate([1.0, 2.0, 4.0, 10.0])]
    p = spark.createDataFrame(rows, schema("purchases"))
    got = [r["purchase_trend"] for r in journey.spend_trend(p).orderBy("purchase_id").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([1.0, 1.5, 2.9])


def test_label_encoding_code_point_order(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "Z"), (4, "a")], "id int, c string")
    got = {r["id"]: r["c_code"] for r in preparation.label_encode(df, ["c"]).collect()}
    assert got == {1: 2, 2: 3, 3: 0, 4: 1}


def test_hazard_cap(spark):
    c = frame(spark, "customers", [customer(1, reg=date(2024, 7, 1), seg="low_value", status="inactive"),
                                   customer(2, reg=None), customer(3, seg=None)])
    got = {r["customer_id"]: r["hazard"] for r in commerce.churn_hazard(c).collect()}
    assert got[1] == pytest.approx(0.95)
    assert got[2] is None and got[3] is None


def test_dirty_warehouse_scores_each_check_once(spark):
    reg = date(2022, 1, 1)
    cust = [customer(k, reg=reg) for k in range(2, 100)]
    cust.append(customer(1, reg=None))
    cust.append(customer(100, reg=date(2030, 1, 1)))
    orders = [order(f"O{k}", 2 + k % 98) for k in range(296)]
    orders += [order("ON", 2, value=None), order("ONEG", 3, value="-5.00"),
               order("OEARLY", 4, d=date(2021, 1, 1)), order("OORPH", 999)]
    items = [item(f"I{k}", f"O{k}", 10) for k in range(294)]
    items += [item(f"I{oid}", oid, 10) for oid in ["ON", "ONEG", "OEARLY", "OORPH"]]
    items += [item("IX", "NOPE", 10), item("IR", "O1", 10, rate="1.5000")]
    prods = [product(k) for k in range(10, 58)] + [product(900, category=None), product(901, base="0.00")]
    promos = [promotion(k) for k in range(9)] + [promotion(9, start=date(2023, 2, 1), end=date(2023, 1, 1))]
    sess = [(f"S{k}", 2 + k % 98, datetime(2023, 1, 1, tzinfo=timezone.utc), 5, 3, "mobile", None)
            for k in range(139)]
    sess.append(("SEARLY", 2, datetime(2021, 6, 1, tzinfo=timezone.utc), 5, 3, "mobile", None))
    views = [(f"V{k}", 2, 10, datetime(2023, 1, 1, tzinfo=timezone.utc), "S0") for k in range(99)]
    views.append(("VX", 2, 999, datetime(2023, 1, 1, tzinfo=timezone.utc), "S0"))
    t = {"customers": frame(spark, "customers", cust), "customer_orders": frame(spark, "customer_orders", orders),
         "order_items": frame(spark, "order_items", items), "products": frame(spark, "products", prods),
         "promotions": frame(spark, "promotions", promos),
         "website_sessions": frame(spark, "website_sessions", sess),
         "product_views": frame(spark, "product_views", views)}
    checks = quality.counting_checks(t, as_of=date(2024, 7, 31))
    got = {r["check_name"]: r["violations"] for r in checks.collect()}
    assert len(got) == 13 and set(got.values()) == {1}, got
    score = quality.quality_score(checks, quality.record_counts(t)).first()
    assert (score["total_issues"], score["total_records"], score["checks_failed"]) == (13, 1000, 13)
    assert score["score"] == pytest.approx(98.7)
    assert score["grade"] == "good"
    report = quality.warehouse_audit(spark, {**t, "products": None})
    statuses = {r["check_name"]: r["status"] for r in report.collect()}
    assert statuses["products_null_essentials"] == "ERROR"
    assert statuses["orphaned_orders"] == "FAIL"


def test_gaps_do_not_depend_on_partitioning(spark, small):
    from custlytics.plans import extract_jobs

    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        rows = extract_jobs.purchase_gaps(spark, small).collect()
        return sorted(tuple(str(x) for x in r) for r in rows)

    try:
        assert run(3) == run(17)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_support_service_levels(spark):
    c = frame(spark, "customers", [customer(1, seg="high_value"), customer(2, seg="low_value")])
    tickets = spark.createDataFrame([(1, 10, 5), (1, 30, 3), (2, 50, 2)],
                                    "customer_id long, resolution_time_hours long, satisfaction_score long")
    got = {(r["customer_segment"], r["resolution_band"]): r for r in commerce.support_service_levels(tickets, c).collect()}
    assert got[("high_value", "under_12h")]["within_norm_share"] == 1.0
    assert got[("high_value", "12_to_48h")]["within_norm_share"] == 0.0
    assert got[("low_value", "48h_plus")]["mean_satisfaction"] == 2.0


def test_date_gaps_same_day_and_first(spark):
    rows = [(1, "A", date(2024, 1, 1)), (1, "B", date(2024, 1, 1)), (1, "C", date(2024, 1, 5)),
            (1, "C", date(2024, 1, 5)), (2, "D", date(2024, 1, 2))]
    df = spark.createDataFrame(rows, "customer_id long, order_id string, order_date date")
    got = sorted((r["order_id"], r["days_between_orders"]) for r in cadence.date_gaps(df).collect())
    assert got == [("A", None), ("B", 0), ("C", 0), ("C", 4), ("D", None)]


def test_cadence_report_sections_equal_their_queries(spark, small):
    from custlytics.plans import extract_jobs

    report = extract_jobs.purchase_cadence_report(spark, small)
    got = {(r["item"], r["measure"]): r["value"] for r in report.where("section = 'gap_buckets'").collect()}
    for r in extract_jobs.gap_buckets(spark, small).collect():
        assert got[(r["bucket"], "gap_count")] == r["gap_count"]
        assert got[(r["bucket"], "share")] == pytest.approx(r["share"])
    groups = {r["item"]: r["value"] for r in report.where("section = 'cadence_groups' AND measure = 'customer_count'")
              .collect()}
    assert groups == {r["cadence_group"]: r["customer_count"]
                      for r in extract_jobs.cadence_breakdown(spark, small).collect()}


def test_gap_on_a_bin_edge_belongs_to_the_bin_it_starts(spark):
    gaps = spark.createDataFrame([(0,), (23,), (46,)], "days_between_orders int")
    rows = cadence.gap_histogram(gaps).collect()
    placed = [r for r in rows if r["gap_count"]]
    assert [r["bin"] for r in placed] == [1, 16, 30]
    assert all(r["bin_start"] <= g for r, g in zip(placed, (0, 23, 46)))


def test_scoring_refuses_without_trained_models(spark, small, tmp_path):
    from custlytics.plans import clv_jobs

    with pytest.raises(RuntimeError, match="no trained models"):
        clv_jobs.clv_campaign_scoring(spark, small, str(tmp_path / "nothing"))


def test_features_at_cutoff_see_no_later_purchase(spark):
    """Made-up purchases around a cut-off: only the label and the future amount may look past it."""
    from datetime import date, datetime, timezone

    from custlytics.operators import journey

    at = lambda month, day: datetime(2024, month, day, tzinfo=timezone.utc)
    rows = [(1, 1, at(1, 1), 10.0), (2, 1, at(1, 31), 30.0), (3, 1, at(2, 1), 500.0), (3, 1, at(2, 1), 500.0),
            (4, 2, at(1, 5), 7.0), (5, 2, at(5, 1), 900.0),  # 90 days after the cut-off: too late
            (6, 3, at(1, 6), 8.0), (7, 3, at(3, 1), None), (8, 4, at(2, 2), 5.0)]
    purchases = spark.createDataFrame(
        [(*r, 1, 0.5, "made up") for r in rows],
        "purchase_id long, customer_id long, purchase_date timestamp, purchase_amount double, is_eco_product int, "
        "sustainability_score double, customer_name string")
    got = {r.customer_id: (r.purchase_amount_sum, r.recency_days, r.future_amount, r.churned)
           for r in journey.features_at_cutoff(purchases, date(2024, 2, 1)).collect()}
    assert got == {1: (40.0, 1, 500.0, 0), 2: (7.0, 27, 0.0, 1), 3: (8.0, 26, 0.0, 0)}
