"""Campaign credit, lapses, the stored churn model, the customer view and the audit on rows made up for the tests."""

import os
import random
from datetime import date, datetime, timedelta, timezone

import pytest

from custlytics.operators import quality
from custlytics.plans import clv_jobs
from custlytics.sources import tables as tbl

DAY = date(2024, 3, 10)


def email(record, campaign, customer, clicked):
    return record, campaign, customer, clicked, "promotional"


def purchases(spark, until=date(2024, 7, 1)):
    """Customers who buy every few days and stop at different times."""
    rows, number = [], 0
    for customer in range(60):
        day = date(2023, 1, 1) + timedelta(customer)
        while day < min(until, date(2023, 5, 1) + timedelta(9 * customer)):
            number += 1
            rows.append((number, customer, datetime(day.year, day.month, day.day, 8, tzinfo=timezone.utc), 10.0 + customer, 1, 0.5, "n"))
            day += timedelta(5 + customer % 9)
    return spark.createDataFrame(rows, "purchase_id long, customer_id long, purchase_date timestamp, purchase_amount double, "
                                       "is_eco_product int, sustainability_score double, customer_name string")


def test_drift_monitor_scores_with_the_stored_model_only(spark, tmp_path):
    everything = purchases(spark)
    with pytest.raises(RuntimeError, match="no trained models"):
        clv_jobs.churn_drift(everything, str(tmp_path / "none"))
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    clv_jobs.store_churn_model(everything.where("purchase_date < '2023-09-29'"), old)
    clv_jobs.store_churn_model(everything, new)
    got = [sorted(map(tuple, clv_jobs.churn_drift(everything, folder).collect())) for folder in (old, new)]
    assert got[0] == got[1]
    assert [r[0] for r in got[0]] == clv_jobs.MONITORED_SNAPSHOTS
    assert all(r[1] == 60 and 0 <= r[2] <= 1 and (r[3] is None or 0 <= r[3] <= 1) for r in got[0])
    assert clv_jobs.churn_drift(everything.limit(0), old).where("customers = 0 AND churn_rate IS NULL AND auc IS NULL").count() == 8


def test_a_damaged_table_fails_only_its_checks(spark, small, tmp_path):
    damaged = tmp_path / "damaged.parquet"
    damaged.write_bytes(b"PAR1 this is no table PAR1")
    t = {n: tbl.read_table(spark, small, n) for n in tbl.TABLES}
    t["website_sessions"] = spark.read.schema(tbl.schema("website_sessions")).parquet(str(damaged))
    t["promotions"] = None
    report = {(r.category, r.check_name): r.status for r in quality.warehouse_audit(spark, t).collect()}
    assert {check for (_, check), status in report.items() if status == "ERROR"} == {
        "website_sessions", "sessions_before_registration", "promotions", "invalid_promotion_dates"}
    assert len(report) == 8 + 13 + 3 + 1 and os.path.exists(damaged)
