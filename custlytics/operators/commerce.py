"""Rules and summaries over orders, promotions, prices, accounts and engagement.

* Range matches (a date inside a promotion's run) explode each promotion into
  its days and equi-join on the date, instead of a nested-loop join whose
  cost is events x promotions.
* Child tables are aggregated per key before joining a parent, so a hot
  customer is reduced map-side and joins stay one-to-one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlytics.functions.common import count_if, flag
from custlytics.functions.ordered import previous_in_order

# Churn hazard rule: base rate by segment, factors by tenure and by account status.
SEGMENT_BASE_HAZARD = {"high_value": 0.05, "mid_value": 0.15, "low_value": 0.40}
STATUS_HAZARD_FACTOR = {"active": 1.0, "inactive": 3.0, "suspended": 5.0, "closed": 10.0}

# Email response rule: open rate by segment times a factor by campaign type;
# expected clicks are a fixed share of opens.
SEGMENT_OPEN_RATE = {"high_value": 0.35, "mid_value": 0.20, "low_value": 0.10}
CAMPAIGN_TYPE_FACTOR = {"promotional": 1.2, "retention": 0.8, "newsletter": 0.6, "abandoned_cart": 1.5,
                        "cross_sell": 0.9}
CLICK_SHARE_OF_OPENS = 0.3

# Price tiers each segment prefers.
PREFERRED_TIERS = {"high_value": ["premium", "luxury"], "mid_value": ["mid_range", "premium"],
                   "low_value": ["budget", "mid_range"]}

# Resolution-time norm in hours per segment, and satisfaction bands by hours.
SEGMENT_RESOLUTION_NORM_HOURS = {"high_value": 12, "mid_value": 24, "low_value": 36}


def _map(d: dict) -> F.Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def churn_hazard(customers: DataFrame, as_of: date = date(2024, 7, 31)) -> DataFrame:
    """min(base x tenure factor x status factor, 0.95) and its monthly twelfth."""
    tenure = F.datediff(F.lit(as_of), F.col("registration_date"))
    tenure_factor = (F.when(tenure < 60, 2.0).when(tenure < 180, 0.5).when(tenure > 1000, 1.3).otherwise(1.0))
    base = _map(SEGMENT_BASE_HAZARD)[F.col("customer_segment")]
    status = F.coalesce(_map(STATUS_HAZARD_FACTOR)[F.col("account_status")], F.lit(1.0))
    hazard = F.when(base.isNotNull() & tenure.isNotNull(), F.least(base * tenure_factor * status, F.lit(0.95)))
    return customers.select("customer_id", hazard.alias("hazard"), (hazard / 12.0).alias("monthly_hazard"))


def price_intervals(pricing: DataFrame) -> DataFrame:
    """Each version ends the day before the product's next version; compare with the stored end."""
    w = Window.partitionBy("product_id").orderBy("effective_date", "pricing_id")
    derived = F.date_sub(F.lead("effective_date").over(w), 1)
    return pricing.select(
        "pricing_id", "product_id", "effective_date", derived.alias("derived_end_date"),
        F.col("end_date").alias("stored_end_date")).withColumn(
        "mismatch", ~F.col("derived_end_date").eqNullSafe(F.col("stored_end_date")))


def promotion_days(promotions: DataFrame) -> DataFrame:
    """One row per promotion and day of its run (ends included; inverted runs have none)."""
    p = promotions.where(F.col("start_date") <= F.col("end_date"))
    return p.select("*", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def active_promotions(emails: DataFrame, promotions: DataFrame) -> DataFrame:
    """Every promotion running on each email's send date, flagged if it is the linked one."""
    days = promotion_days(promotions).select(F.col("promotion_id").alias("running_id"), "day")
    e = emails.select("campaign_record_id", "campaign_type", "sent_date", F.col("promotion_id").alias("linked_id"))
    pairs = e.join(days, e["sent_date"] == days["day"], "inner")
    return pairs.select("campaign_record_id", F.col("running_id").alias("promotion_id"), "campaign_type",
                        F.coalesce(F.col("linked_id") == F.col("running_id"), F.lit(False)).alias("linked"))


def order_discounts(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Order value times the linked promotion's rate, half up to cents; 0 without one."""
    o = orders.dropDuplicates().select("order_id", "order_value", "promotion_id")
    rates = promotions.select(F.col("promotion_id").alias("pid"), "discount_percentage")
    # Most orders have no promotion; they skip the join (a null key matches nothing
    # and would otherwise crowd one shuffle partition when promotions are large).
    linked = o.where(F.col("promotion_id").isNotNull())
    j = linked.join(rates, linked["promotion_id"] == rates["pid"], "left").drop("pid").unionByName(
        o.where(F.col("promotion_id").isNull()).withColumn("discount_percentage",
                                                            F.lit(None).cast("decimal(5,4)")))
    disc = F.when(F.col("order_value").isNull(), F.lit(None)).when(
        F.col("discount_percentage").isNull(), F.lit(0)).otherwise(
        F.round(F.col("order_value") * F.col("discount_percentage"), 2))
    return j.select("order_id", "order_value", "promotion_id", disc.cast("decimal(12,2)").alias("discount"))


def order_totals(items: DataFrame) -> DataFrame:
    """Σ quantity x unit price x (1 - discount rate) over distinct lines, exact, half up to cents."""
    lines = items.dropDuplicates()
    amount = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
              * (F.lit(1) - F.coalesce(F.col("discount_rate"), F.lit(0).cast("decimal(5,4)"))))
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.round(F.sum(amount), 2), F.lit(0)).cast("decimal(20,2)").alias("total"))


def churn_events(history: DataFrame) -> DataFrame:
    """Per customer: the earliest inactivity churn in the status history."""
    churned = history.where((F.col("status") == "inactive") & (F.col("reason") == "inactivity"))
    return churned.groupBy("customer_id").agg(F.min("status_date").alias("churn_date"))


def lifecycle_summary(customers: DataFrame, orders: DataFrame, history: DataFrame) -> DataFrame:
    """Per customer: churned flag and date, distinct orders, spend over distinct rows, last order."""
    o = orders.select("customer_id", "order_id", "order_date", "order_value").dropDuplicates()
    per = o.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("order_value").alias("total_spent"),
        F.max("order_date").alias("last_order_date"))
    ch = churn_events(history)
    return (customers.select("customer_id").join(ch, "customer_id", "left").join(per, "customer_id", "left")
            .select("customer_id", flag(F.col("churn_date").isNotNull()).alias("churned"), "churn_date",
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce("total_spent", F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
                    "last_order_date"))


def status_history_rebuild(customers: DataFrame, orders: DataFrame, as_of: date = date(2024, 7, 31),
                           idle_days: int = 90) -> DataFrame:
    """Creation rows at registration plus inactivity rows at inferred churn; the latest is current."""
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    churn = (last.select("customer_id", F.date_add("last_order_date", idle_days).alias("churn_date"))
             .where(F.col("churn_date") <= F.lit(as_of)))
    created = customers.where(F.col("registration_date").isNotNull()).select(
        "customer_id", F.lit("active").alias("status"), F.lit("account_creation").alias("reason"),
        F.col("registration_date").alias("status_date"))
    churned = churn.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id", F.lit("inactive").alias("status"), F.lit("inactivity").alias("reason"),
        F.col("churn_date").alias("status_date"))
    rows = created.unionByName(churned)
    has_churn = churned.select("customer_id", F.lit(True).alias("__churn"))
    return (rows.join(has_churn, "customer_id", "left")
            .withColumn("is_current", F.when(F.col("__churn"), F.col("reason") == "inactivity")
                        .otherwise(F.lit(True)))
            .drop("__churn"))


def current_status(history: DataFrame) -> DataFrame:
    """Latest history row per customer (latest date, then largest status id)."""
    h = history.dropDuplicates()
    return h.groupBy("customer_id").agg(
        F.max_by(F.struct("status", "status_date"), F.struct("status_date", "status_id")).alias("cur")).select(
        "customer_id", F.col("cur.status").alias("status"), F.col("cur.status_date").alias("status_date"))


def business_kpis(customers: DataFrame, orders: DataFrame, history: DataFrame, returns: DataFrame) -> DataFrame:
    life = lifecycle_summary(customers, orders, history).agg(F.avg("churned").alias("churn_rate"))
    o = orders.dropDuplicates()
    aov = o.agg(F.avg(F.col("order_value").cast("double")).alias("avg_order_value"))
    delivered = o.where(F.col("order_status") == "delivered").select("order_id").distinct()
    n_delivered = delivered.agg(F.count(F.lit(1)).alias("delivered_orders"))
    n_returns = (returns.join(delivered, "order_id", "left_semi")
                 .agg(F.countDistinct("return_id").alias("returns")))
    return (life.crossJoin(aov).crossJoin(n_delivered).crossJoin(n_returns)
            .select("churn_rate", "avg_order_value", "delivered_orders", "returns",
                    F.when(F.col("delivered_orders") > 0, F.col("returns") / F.col("delivered_orders"))
                    .otherwise(F.lit(0.0)).alias("returns_per_delivered_order")))


def email_engagement(emails: DataFrame, customers: DataFrame) -> DataFrame:
    """Observed open and click rates beside the segment-and-type expectation, per month and type."""
    seg = customers.select("customer_id", "customer_segment")
    e = emails.join(seg, "customer_id", "left")
    type_factor = F.coalesce(_map(CAMPAIGN_TYPE_FACTOR)[F.col("campaign_type")], F.lit(1.0))
    expected = _map(SEGMENT_OPEN_RATE)[F.col("customer_segment")] * type_factor
    return (e.groupBy(F.date_format("sent_date", "yyyy-MM").alias("month"), "campaign_type").agg(
        F.count(F.lit(1)).alias("emails"),
        F.avg(flag(F.col("opened_date").isNotNull())).alias("open_rate"),
        F.avg(flag(F.col("clicked_date").isNotNull())).alias("click_rate"),
        F.avg(expected).alias("expected_open_rate"))
        .withColumn("expected_click_rate", F.lit(CLICK_SHARE_OF_OPENS) * F.col("expected_open_rate")))


def support_service_levels(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Ticket resolution against the segment norm, and satisfaction by resolution band.

    ``tickets`` needs customer_id, resolution_time_hours and satisfaction_score.
    """
    seg = customers.select("customer_id", "customer_segment")
    t = tickets.join(seg, "customer_id", "left")
    norm = _map(SEGMENT_RESOLUTION_NORM_HOURS)[F.col("customer_segment")]
    hours = F.col("resolution_time_hours")
    band = F.when(hours < 12, F.lit("under_12h")).when(hours < 48, F.lit("12_to_48h")).when(
        hours.isNotNull(), F.lit("48h_plus"))
    return t.groupBy("customer_segment", band.alias("resolution_band")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg(hours.cast("double")).alias("mean_resolution_hours"),
        F.first(norm, ignorenulls=True).cast("double").alias("norm_hours"),
        F.avg(flag(hours <= norm)).alias("within_norm_share"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("mean_satisfaction"))


def tier_affinity(views: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each segment's views that fall in its preferred price tiers."""
    v = views.dropDuplicates().select("customer_id", "product_id")
    seg = customers.select("customer_id", "customer_segment").where(F.col("customer_segment").isNotNull())
    tiers = products.select("product_id", "price_tier").where(F.col("price_tier").isNotNull())
    j = v.join(tiers, "product_id", "inner").join(seg, "customer_id", "inner")
    pref = F.coalesce(F.array_contains(_map(PREFERRED_TIERS)[F.col("customer_segment")], F.col("price_tier")),
                      F.lit(False))
    return (j.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("views"),
                                              count_if(pref).alias("preferred_views"))
            .withColumn("preferred_share", F.col("preferred_views") / F.col("views")))


def retention_rates(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per segment and month: buyers retained into the next month, and repeat buyers within it."""
    seg = customers.select("customer_id", F.coalesce("customer_segment", F.lit("unknown")).alias("segment"))
    o = (orders.where(F.col("order_date").isNotNull()).select("customer_id", "order_id", "order_date").distinct()
         .join(seg, "customer_id", "inner")
         .withColumn("month_start", F.trunc("order_date", "month")))
    cm = o.groupBy("segment", "customer_id", "month_start").agg(F.countDistinct("order_id").alias("n_orders"))
    nxt = cm.select("segment", "customer_id", F.add_months("month_start", -1).alias("month_start"),
                    F.lit(1).alias("__next"))
    latest = o.agg(F.max("month_start").alias("__latest"))
    j = cm.join(nxt, ["segment", "customer_id", "month_start"], "left")
    per = j.groupBy("segment", "month_start").agg(
        F.count(F.lit(1)).alias("buyers"),
        count_if(F.col("__next").isNotNull()).alias("retained"),
        count_if(F.col("n_orders") >= 2).alias("repeat_buyers"))
    return (per.crossJoin(F.broadcast(latest))
            .select("segment", F.date_format("month_start", "yyyy-MM").alias("month"), "buyers", "retained",
                    F.when(F.col("month_start") < F.col("__latest"), F.col("retained") / F.col("buyers"))
                    .alias("retention_rate"),
                    "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_purchase_rate")))


def cohort_retention(customers: DataFrame, orders: DataFrame, months: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """Share of each registration month and segment that orders again so many calendar months later.

    Months after the latest order cannot be judged yet and stay null.
    """
    number = lambda day: 12 * F.year(day) + F.month(day)
    members = customers.where("registration_date IS NOT NULL").select(
        "customer_id", F.trunc("registration_date", "month").alias("cohort"),
        F.coalesce("customer_segment", F.lit("unknown")).alias("segment"))
    # One row per customer and month before the join, so a hot customer's orders do not move.
    bought = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    retained = (members.join(bought, "customer_id")
                .withColumn("months_later", number("month") - number("cohort"))
                .where(F.col("months_later").isin(*months))
                .groupBy("cohort", "segment", "months_later").agg(F.count("*").alias("buyers")))
    cohorts = members.groupBy("cohort", "segment").agg(F.count("*").alias("customers")).withColumn(
        "months_later", F.explode(F.array(*map(F.lit, months))))
    latest = orders.agg(F.max("order_date").alias("latest"))
    known = number("cohort") + F.col("months_later") <= number("latest")
    return (cohorts.join(retained, ["cohort", "segment", "months_later"], "left").crossJoin(F.broadcast(latest))
            .select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "segment", "months_later", "customers",
                    F.when(known, F.coalesce("buyers", F.lit(0))).cast("long").alias("retained"))
            .withColumn("retention_rate", F.col("retained") / F.col("customers")))


def engagement_features(customers: DataFrame, views: DataFrame, sessions: DataFrame, emails: DataFrame,
                        as_of: date = date(2024, 6, 30)) -> DataFrame:
    """Per customer: views, sessions, emails sent, opened and clicked up to the end of ``as_of`` (UTC)."""
    end = F.to_timestamp(F.lit(f"{as_of.isoformat()} 00:00:00")) + F.expr("INTERVAL 1 DAY")
    v = (views.where(F.col("view_timestamp") < end).groupBy("customer_id")
         .agg(F.countDistinct("view_id").alias("views"), F.max("view_timestamp").alias("last_view_time")))
    s = (sessions.where(F.col("session_start") < end).groupBy("customer_id")
         .agg(F.countDistinct("session_id").alias("sessions")))
    e = emails.dropDuplicates()
    em = e.groupBy("customer_id").agg(
        count_if(F.col("sent_date") <= F.lit(as_of)).alias("emails_sent"),
        count_if((F.col("sent_date") <= F.lit(as_of)) & (F.col("opened_date") < end)).alias("emails_opened"),
        count_if((F.col("sent_date") <= F.lit(as_of)) & (F.col("clicked_date") < end)).alias("emails_clicked"))
    c = customers.select("customer_id")
    out = c.join(v, "customer_id", "left").join(s, "customer_id", "left").join(em, "customer_id", "left")
    return out.select("customer_id",
                      *[F.coalesce(n, F.lit(0)).cast("long").alias(n)
                        for n in ["views", "sessions", "emails_sent", "emails_opened", "emails_clicked"]],
                      "last_view_time")


# Tables that refer to each table by its key.
_REFERRING = {
    ("customers", "customer_id"): ["account_status_history", "customer_orders", "product_views", "email_campaigns",
                                   "website_sessions", "customer_support", "payment_methods"],
    ("customer_orders", "order_id"): ["order_items", "order_returns"],
    ("products", "product_id"): ["order_items", "product_views", "product_pricing"],
    ("promotions", "promotion_id"): ["customer_orders", "email_campaigns"],
}

# Tables that no other refers to by the keys above.
_OTHER_KEYED = ["account_status_history", "order_items", "product_pricing", "order_returns", "website_sessions",
                "product_views", "email_campaigns", "purchases", "customer_support", "payment_methods"]


def _key_checks(t, parent: str, key: str, children: list[str]) -> DataFrame:
    """Repeated keys of ``parent`` and keys of ``children`` that it lacks, from one count per key over all of them."""
    rows = t[parent].select(key, F.lit(parent).alias("table"))
    for child in children:
        rows = rows.union(t[child].where(F.col(key).isNotNull()).select(key, F.lit(child)))
    per_key = rows.groupBy(key).agg(*[count_if(F.col("table") == name).alias(name) for name in [parent, *children]])
    checks = {f"duplicate_key_{parent}": F.sum(F.greatest(F.col(parent) - 1, F.lit(0)))}
    checks |= {f"unresolved_{child}_{key}": F.sum(F.when(F.col(parent) == 0, F.col(child))) for child in children}
    if parent == "customer_orders":
        checks["orders_without_items"] = count_if((F.col(parent) > 0) & F.col(key).isNotNull() & (F.col("order_items") == 0))
    return _rows_of(per_key.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in checks.items()]))


def _rows_of(counts: DataFrame) -> DataFrame:
    """A one-row table of counts as ``(constraint_name, violations)``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("constraint_name"), F.col(c).alias("violations")) for c in counts.columns])
    return counts.select(F.explode(pairs).alias("p")).select("p.*")


def _one(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("constraint_name"), F.col("v").cast("long").alias("violations"))


def model_constraints(t) -> DataFrame:
    """Violation counts of the data model's documented constraints, one row per constraint."""
    parts = []
    o, views, sess = t["customer_orders"], t["product_views"], t["website_sessions"]
    emails, promos, hist = t["email_campaigns"], t["promotions"], t["account_status_history"]
    returns, pricing = t["order_returns"], t["product_pricing"]

    first_start = sess.groupBy("session_id").agg(F.min("session_start").alias("first_start"))
    # Views without a session id cannot match; they skip the join so that null
    # keys never pile into one shuffle partition, and count as unmatched.
    v = views.select("session_id", "view_timestamp")
    vj = v.where(F.col("session_id").isNotNull()).join(first_start, "session_id", "left")
    no_id = v.where(F.col("session_id").isNull()).agg(F.count(F.lit(1)).alias("n"))
    vs = vj.agg(count_if(F.col("first_start").isNull()).alias("a"),
                count_if(F.col("view_timestamp") < F.col("first_start")).alias("views_before_session")).crossJoin(no_id) \
        .select((F.col("a") + F.col("n")).alias("views_without_session"), "views_before_session")
    parts.append(_rows_of(vs))
    pr = promos.select(F.col("promotion_id").alias("pid"), "start_date", "end_date")
    ej = emails.where(F.col("promotion_id").isNotNull()).join(pr, F.col("promotion_id") == F.col("pid"), "left")
    running = (F.col("start_date") <= F.col("sent_date")) & (F.col("sent_date") <= F.col("end_date"))
    parts.append(_one("emailed_promotion_not_running",
                      ej.agg(count_if(F.col("pid").isNull() | ~F.coalesce(running, F.lit(False))).alias("v"))))
    ordered = previous_in_order(hist.select("customer_id", "status_id", "status_date"), "customer_id",
                                ["status_id"], "status_date", "prev")
    parts.append(_one("status_history_out_of_order",
                      ordered.agg(count_if(F.col("status_date") < F.col("prev")).alias("v"))))
    latest = o.groupBy("order_id").agg(F.max("order_date").alias("latest_order_date"))
    parts.append(_one("returns_before_order", returns.join(latest, "order_id", "inner")
                      .agg(count_if(F.col("return_date") < F.col("latest_order_date")).alias("v"))))
    parts.append(_one("promotion_start_not_before_end",
                      promos.agg(count_if(F.col("start_date") >= F.col("end_date")).alias("v"))))
    parts.append(_one("price_end_before_start",
                      pricing.agg(count_if(F.col("end_date") < F.col("effective_date")).alias("v"))))
    for name in _OTHER_KEYED:
        df = t[name]
        parts.append(_one(f"duplicate_key_{name}", df.groupBy(df.columns[0]).agg(F.count(F.lit(1)).alias("n"))
                          .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))))
    parts += [_key_checks(t, parent, key, children) for (parent, key), children in _REFERRING.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def return_rates(orders: DataFrame, items: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns and refunds per product category, price tier and order status.

    An order counts once in each (category, price tier) among its lines; lines of
    unknown products and orders without lines count under null. A return counts
    in full in each of them.
    """
    kinds = products.select("product_id", "category", "price_tier").where(F.col("product_id").isNotNull()).distinct()
    pairs = (items.select("order_id", "product_id").distinct().join(kinds, "product_id", "left")
             .select("order_id", "category", "price_tier").distinct())
    returned = returns.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("refund_amount").alias("refund"))
    counted = orders.distinct().select("order_id", "order_status").join(pairs, "order_id", "left").join(
        returned, "order_id", "left")
    return counted.groupBy("category", "price_tier", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("n"), F.lit(0)).alias("returns"),
        (F.coalesce(F.sum("n"), F.lit(0)) / F.count(F.lit(1))).alias("return_rate"),
        F.coalesce(F.sum("refund"), F.lit(0)).cast("decimal(20,2)").alias("refunded_value"))
