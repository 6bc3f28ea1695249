"""Forecasts that may not see the future, set-aside rows and distinct extract rows, on small data and rows made up for the tests."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from test_retention import purchases

from custlytics.operators import channels, extract
from custlytics.plans import forecast_jobs
from custlytics.sources import quarantine
from custlytics.sources.tables import Warehouse


def test_distinct_extract_counts_the_copies_of_the_extract(spark, odd):
    tables = Warehouse(spark, odd)
    rows = extract.extract_from(tables)
    want = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    got = extract.extract_from(tables, extract.distinct_extract)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_kept_rows_stay_kept(spark, odd, tmp_path):
    tables = {name: Warehouse(spark, odd)[name] for name in [*quarantine.RULES, "customers", "products", "promotions"]}
    first = {r.table_name: r for r in quarantine.quarantine(tables, str(tmp_path / "first")).collect()}
    kept = {name: quarantine.kept_rows(t, str(tmp_path / "first"), name) if name in quarantine.RULES else t for name, t in tables.items()}
    assert all(sum(first[name][1:]) == tables[name].count() for name in quarantine.RULES)
    for r in quarantine.quarantine(kept, str(tmp_path / "second")).collect():
        assert tuple(r[1:]) == (first[r.table_name].kept, 0, 0, 0)
    views = tables["product_views"]
    aside = quarantine.rows_set_aside(views, str(tmp_path / "first"), "product_views")
    assert aside.agg(F.sum("copies")).first()[0] == sum(first["product_views"][2:])
    assert aside.select(*views.columns).subtract(views).isEmpty()


def test_spend_forecasts_do_not_see_later_purchases(spark, tmp_path):
    everything = purchases(spark)
    forecast = lambda rows, name: {r.customer_id: r for r in forecast_jobs.future_spend(rows, str(tmp_path / name))
                                   .where("snapshot_date = '2024-05-01'").collect()}
    whole, past = forecast(everything, "whole"), forecast(everything.where("purchase_date < '2024-05-01'"), "past")
    assert len(whole) == 60 and {c: r.predicted_amount for c, r in whole.items()} == {c: r.predicted_amount for c, r in past.items()}
    assert sum(r.actual_amount for r in whole.values()) > sum(r.actual_amount for r in past.values()) == 0
    assert spark.read.parquet(str(tmp_path / "whole" / "errors")).first().customers == 60
    newcomers = forecast_jobs.future_spend(everything.where("purchase_date >= '2024-05-03'"), str(tmp_path / "new"))
    assert newcomers.where("predicted_amount IS NOT NULL").isEmpty() and not newcomers.isEmpty()


def test_watchlist_ignores_what_happens_later(spark, odd, tmp_path):
    w = Warehouse(spark, odd)
    tables = [("customer_orders", "order_date"), ("product_views", "view_timestamp"), ("website_sessions", "session_start"),
              ("email_campaigns", "opened_date"), ("customer_support", "created_date")]

    def listed(name, until):
        rows = [w[t].where(F.col(time) < F.lit(until)) for t, time in tables]
        activity = channels.activity_at_cutoffs(w.customers, *rows, forecast_jobs.CUTOFFS)
        got = forecast_jobs.watchlist(activity, str(tmp_path / name)).where("snapshot_date = '2024-05-01'").collect()
        return {r.customer_id: round(r.churn_probability, 6) for r in got}, {r.churned for r in got}

    whole, past = listed("whole", date(2025, 1, 1)), listed("past", date(2024, 5, 1))
    assert whole[0] == past[0] and whole[0] and (whole[1], past[1]) == ({0, 1}, {1})
