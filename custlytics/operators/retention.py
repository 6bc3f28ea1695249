"""What wins and loses customers: e-mail credit, promotions, lapses and early warning signs.

Orders and events are first reduced to one row per customer and day. A customer has at
most one such row per day of the period, however many events they cause, so the windows
over a customer's days stay small even for a reseller with a large share of all orders.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlytics.functions.common import count_if

MONEY = "decimal(20,2)"


def last_event_per_day(events: DataFrame, key: str, time: str, tie: str, days: int) -> DataFrame:
    """``(key, day, event)``: the last event of ``key`` on each day or up to ``days`` days before it.

    An as-of join with a tolerance: joined on (key, day), every row meets at most one event.
    Each event stands for the days on which it can still be the last; the latest per day is
    kept by an aggregate that starts before the shuffle. ``event`` holds all columns of the
    event; of equal times the greatest ``tie`` wins.
    """
    start = F.to_date(time)
    day = F.explode(F.sequence(start, F.date_add(start, days))).alias("day")
    return events.where(F.col(time).isNotNull()).select(key, day, F.struct("*").alias("event")).groupBy(key, "day").agg(
        F.max_by("event", F.struct(f"event.{time}", f"event.{tie}")).alias("event"))


def campaign_attribution(emails: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders and revenue per campaign, each order credited to the e-mail that its customer clicked last.

    The click must be on the order's day or up to ``days`` days before it. Fully repeated
    order rows count once; an order without such a click is credited to nobody.
    """
    clicks = emails.select("customer_id", "clicked_date", "campaign_record_id", "campaign_id", "campaign_type")
    last = last_event_per_day(clicks, "customer_id", "clicked_date", "campaign_record_id", days)
    nothing = F.lit(0).cast("long")
    credited = (orders.distinct().select("customer_id", F.col("order_date").alias("day"), "order_value")
                .join(last, ["customer_id", "day"])
                .select("event.campaign_id", "event.campaign_type", nothing.alias("sent"), nothing.alias("clicked"),
                        F.lit(1).cast("long").alias("credited"), "order_value"))
    sent = emails.select("campaign_id", "campaign_type", F.lit(1).cast("long").alias("sent"),
                         F.col("clicked_date").isNotNull().cast("long").alias("clicked"), nothing.alias("credited"),
                         F.lit(None).cast(orders.schema["order_value"].dataType).alias("order_value"))
    return sent.unionByName(credited).groupBy("campaign_id", "campaign_type").agg(
        F.sum("sent").alias("emails"), F.sum("clicked").alias("clicked_emails"), F.sum("credited").alias("credited_orders"),
        F.coalesce(F.sum("order_value"), F.lit(0)).cast(MONEY).alias("credited_value"))


def _segments(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.coalesce("customer_segment", F.lit("unknown")).alias("segment"))


def _by_day(date_column: str = "order_date"):
    """A customer's rows by day, for frames that span days."""
    return Window.partitionBy("customer_id").orderBy(F.unix_date(date_column))


def lost_customer_value(customers: DataFrame, orders: DataFrame, until: date = date(2024, 7, 31),
                        idle_days: int = 90, value_days: int = 365) -> DataFrame:
    """Customers who lapsed, per segment and month, with the spend of their last year and how many came back.

    A customer lapses ``idle_days`` days after an order date if no newer order came by
    then; who comes back can lapse again. Only orders and lapses up to ``until`` count.
    Fully repeated order rows count once.
    """
    days = (orders.distinct().where(F.col("order_date") <= F.lit(until))
            .groupBy("customer_id", "order_date").agg(F.sum("order_value").alias("spent")))
    last_year = _by_day().rangeBetween(-(value_days - 1), 0)
    lapse_date = F.date_add("order_date", idle_days)
    lapses = (days.withColumns({"next": F.lead("order_date").over(_by_day()), "value": F.sum("spent").over(last_year)})
              .where((F.col("next").isNull() | (F.col("next") >= lapse_date)) & (lapse_date <= F.lit(until))))
    return lapses.join(_segments(customers), "customer_id").groupBy(
        "segment", F.date_format(lapse_date, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lapsed_customers"), F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("lost_value"),
        count_if(F.col("next").isNotNull()).alias("won_back"))


def promotion_effectiveness(orders: DataFrame, promotions: DataFrame, days: int = 90) -> DataFrame:
    """Order value and repeat rate per promotion type, next to those of orders without a promotion.

    An order is promoted while the promotion that it names runs. It is repeated if its
    customer orders again 1 to ``days`` days later, which can be judged only for orders
    at least ``days`` days before the latest one. Fully repeated order rows count once.
    """
    runs = promotions.select("promotion_id", "promotion_type", "start_date", "end_date")
    running = F.col("order_date").between(F.col("start_date"), F.col("end_date"))
    kinds = orders.distinct().join(runs, "promotion_id", "left").select(
        "customer_id", "order_date", "order_value", F.when(running, F.col("promotion_type")).alias("promotion_type"),
        F.col("promotion_id").isNull().alias("plain"))
    days_of_kind = kinds.groupBy("customer_id", "order_date", "promotion_type", "plain").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("value"), F.count("order_value").alias("valued"))
    # Orders of all kinds can follow an order, so kinds are told apart only afterwards.
    follows = F.count(F.lit(1)).over(_by_day().rangeBetween(1, days)) > 0
    latest = orders.agg(F.date_sub(F.max("order_date"), days).alias("judged_until"))
    judged = days_of_kind.withColumn("follows", follows).crossJoin(F.broadcast(latest)).withColumn(
        "judged", F.when(F.col("order_date") <= F.col("judged_until"), F.col("orders")).otherwise(0))

    def figures(rows: DataFrame, prefix: str, *keys: str) -> DataFrame:
        judged_orders = F.sum("judged")
        valued = F.sum("valued")
        return rows.groupBy(*keys).agg(
            F.coalesce(F.sum("orders"), F.lit(0)).alias(f"{prefix}orders"),
            F.when(valued > 0, F.sum("value").cast("double") / valued).alias(f"{prefix}avg_order_value"),
            F.when(judged_orders > 0, F.sum(F.when(F.col("follows"), F.col("judged")).otherwise(0)) / judged_orders)
            .alias(f"{prefix}repeat_rate"))

    totals = figures(judged.where("plain OR promotion_type IS NOT NULL"), "", "plain", "promotion_type")
    plain = figures(judged.where("plain"), "plain_")
    return totals.where("NOT plain").drop("plain").crossJoin(F.broadcast(plain))


SIGNALS = {"orders_fell": "order", "views_fell": "view", "sessions_fell": "session", "email_opens_fell": "email"}


def churn_signals(customers: DataFrame, orders: DataFrame, views: DataFrame, sessions: DataFrame, emails: DataFrame,
                  tickets: DataFrame, cutoff: date = date(2024, 2, 1), days: int = 90) -> DataFrame:
    """How many customers with and without each warning sign stop buying, per segment.

    Customers who ordered in the ``days`` days before ``cutoff`` churn if they order nothing
    in as many days from it on. The signs compare the same period with the one before it:
    fewer orders, product views, sessions or opened e-mails; and any support ticket.
    Repeated rows count once.
    """
    period = lambda day: F.floor(F.datediff(day, F.lit(cutoff)) / days).cast("int")  # -2 earlier, -1 recent, 0 later

    def events(kind: str, rows: DataFrame, key: str, time: str, last: int = -1) -> DataFrame:
        # Bounds on the column itself, so that files outside the period are skipped.
        bounds = F.lit(cutoff - timedelta(2 * days)), F.lit(cutoff + timedelta((last + 1) * days))
        known = rows.where((F.col(time) >= bounds[0]) & (F.col(time) < bounds[1]))
        return known.select("customer_id", F.lit(kind).alias("kind"), F.col(key).cast("string").alias("id"),
                            period(F.to_date(time)).alias("period"))

    seen = (events("order", orders, "order_id", "order_date", last=0)
            .union(events("view", views, "view_id", "view_timestamp"))
            .union(events("session", sessions, "session_id", "session_start"))
            .union(events("email", emails, "campaign_record_id", "opened_date"))
            .union(events("ticket", tickets, "ticket_id", "created_date")).distinct())
    count: dict[str, Column] = {f"{kind}_{p}": count_if((F.col("kind") == kind) & (F.col("period") == n))
                                for kind in [*SIGNALS.values(), "ticket"] for p, n in (("earlier", -2), ("recent", -1), ("later", 0))}
    active = seen.groupBy("customer_id").agg(*[c.alias(n) for n, c in count.items()]).where("order_recent > 0")
    signs = [F.struct(F.lit(name).alias("signal"), (F.col(f"{kind}_recent") < F.col(f"{kind}_earlier")).alias("shown"))
             for name, kind in SIGNALS.items()]
    signs.append(F.struct(F.lit("support_ticket").alias("signal"), (F.col("ticket_recent") > 0).alias("shown")))
    rows = active.join(_segments(customers), "customer_id").select(
        "segment", F.when(F.col("order_later") == 0, 1.0).otherwise(0.0).alias("churned"), F.explode(F.array(*signs)).alias("s"))
    return rows.groupBy("s.signal", "segment").agg(
        count_if(F.col("s.shown")).alias("customers_with"), count_if(~F.col("s.shown")).alias("customers_without"),
        F.avg(F.when(F.col("s.shown"), F.col("churned"))).alias("churn_rate_with"),
        F.avg(F.when(~F.col("s.shown"), F.col("churned"))).alias("churn_rate_without"))


def retention_email_uplift(customers: DataFrame, orders: DataFrame, emails: DataFrame, until: date = date(2024, 5, 2),
                           idle_days: int = 60, return_days: int = 90) -> DataFrame:
    """How many idle customers return after a retention e-mail, next to equally idle ones without one, per segment.

    A customer is idle on a day if their last order is more than ``idle_days`` days old, and
    returns by ordering within ``return_days`` days after it. The peers of an e-mail up to
    ``until`` are the idle customers of the segment who got none that day; e-mails without
    peers are left out. Customers are never paired: each idle spell adds one customer on its
    first day and removes them after its last, so running sums give the idle and the
    returning customers of every day.
    """
    kind = lambda name: (F.lit(name == "order").alias("ordered"), F.lit(name == "email").alias("mailed"))
    sent = emails.where((F.col("campaign_type") == "retention") & (F.col("sent_date") <= F.lit(until)))
    days = (orders.select("customer_id", F.col("order_date").alias("day"), *kind("order"))
            .union(sent.select("customer_id", "sent_date", *kind("email")))
            .groupBy("customer_id", "day").agg(F.max("ordered").alias("ordered"), F.max("mailed").alias("mailed")))
    of_customer = Window.partitionBy("customer_id")
    nearest_order = F.last(F.when(F.col("ordered"), F.col("day")), ignorenulls=True)
    days = days.withColumns({
        "last": nearest_order.over(of_customer.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)),
        "next": nearest_order.over(of_customer.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1))})

    def change(day: Column, **amounts: Column | int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(amounts.get(c, 0)).cast("long").alias(c)
                                            for c in ("idle", "returning", "emails", "returned")])

    idle_from = F.date_add("day", idle_days + 1)
    # A spell that an order ends before it begins starts and ends on one day, which cancels out.
    idle_until = F.when(F.col("next").isNotNull(), F.greatest(idle_from, "next"))
    returning_from = F.when(F.col("next").isNotNull(), F.greatest(idle_from, F.date_sub("next", return_days)))
    spell = F.array(change(idle_from, idle=1), change(idle_until, idle=-1),
                    change(returning_from, returning=1), change(idle_until, returning=-1))
    returned = F.coalesce(F.datediff("next", "day") <= return_days, F.lit(False)).cast("long")
    email = F.array(change(F.col("day"), emails=1, returned=returned))
    is_idle = F.col("mailed") & (F.datediff("day", "last") > idle_days)
    changes = F.concat(F.when(F.col("ordered"), spell).otherwise(F.array()), F.when(is_idle, email).otherwise(F.array()))
    per_day = (days.join(_segments(customers), "customer_id").select("segment", F.inline(changes)).where(F.col("day") <= F.lit(until))
               .groupBy("segment", "day").agg(*[F.sum(c).alias(c) for c in ("idle", "returning", "emails", "returned")]))
    so_far = Window.partitionBy("segment").orderBy("day")
    peers = F.sum("idle").over(so_far) - F.col("emails")
    returned_peers = F.sum("returning").over(so_far) - F.col("returned")
    judged = per_day.withColumns({"peers": peers, "returned_peers": returned_peers}).where("emails > 0 AND peers > 0")
    return judged.groupBy("segment").agg(
        F.sum("emails").alias("emails"), (F.sum("returned") / F.sum("emails")).alias("return_rate"),
        (F.sum(F.col("emails") * F.col("returned_peers") / F.col("peers")) / F.sum("emails")).alias("peer_return_rate"))
