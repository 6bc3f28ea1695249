"""Raw tables split into rows that can be relied on and rows set aside with a reason.

A row is set aside for the first reason that applies:

* ``repeated``: a further copy of a row (rows that share a key are copies of one row);
* ``orphaned``: it names a customer, order, product, promotion or session that has no kept row;
* ``out_of_order``: it is dated before what must come first, such as a return before its order.

Tables are taken in the order of ``RULES``, parents first, so the lines of an order that
was set aside are orphaned. Customers, products and promotions are kept whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rules:
    """What a table's rows refer to, and which of them come too early.

    ``parents`` maps a column to the table it refers to. ``too_early`` is a condition in SQL;
    in it, ``<column>_row`` is the row that the column refers to.
    """

    parents: Mapping[str, str]
    too_early: str = "false"
    may_be_null: frozenset[str] = field(default_factory=frozenset)


RULES = {
    "account_status_history": Rules({"customer_id": "customers"}),
    "customer_orders": Rules({"customer_id": "customers", "promotion_id": "promotions"},
                             "order_date < customer_id_row.registration_date", frozenset({"promotion_id"})),
    "order_items": Rules({"order_id": "customer_orders", "product_id": "products"}),
    "product_pricing": Rules({"product_id": "products"}, "end_date < effective_date"),
    "order_returns": Rules({"order_id": "customer_orders"}, "return_date < order_id_row.order_date"),
    "website_sessions": Rules({"customer_id": "customers"}, "to_date(session_start) < customer_id_row.registration_date"),
    "product_views": Rules({"customer_id": "customers", "product_id": "products", "session_id": "website_sessions"},
                           "view_timestamp < session_id_row.session_start"),
    "email_campaigns": Rules({"customer_id": "customers", "promotion_id": "promotions"}, may_be_null=frozenset({"promotion_id"})),
    "customer_support": Rules({"customer_id": "customers"}),
    "payment_methods": Rules({"customer_id": "customers"}),
}
# The column of a parent's row that its children's dates are compared with.
PARENT_TIME = {"customers": "registration_date", "customer_orders": "order_date", "website_sessions": "session_start"}
OUTCOMES = ["kept", "repeated", "orphaned", "out_of_order"]


def judged(table: DataFrame, rules: Rules, parents: Mapping[str, DataFrame]) -> DataFrame:
    """The table's distinct rows with their ``outcome`` and the number of ``copies`` that share it.

    Copies are counted before they move, so a row repeated very often burdens no task.
    ``parents`` hold each key once; adaptive execution can then split the rows of a busy
    customer, since nothing stands between a join and its shuffles.
    """
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
    orphaned = F.lit(False)
    for column, name in rules.parents.items():
        time = [PARENT_TIME[name]] if name in PARENT_TIME else []
        parent = parents[name].select(column, F.struct(F.lit(True).alias("found"), *time).alias(f"{column}_row"))
        rows = rows.join(parent, column, "left")
        missing = F.col(f"{column}_row").isNull()
        orphaned |= missing & F.col(column).isNotNull() if column in rules.may_be_null else missing
    first = F.when(orphaned, "orphaned").when(F.expr(rules.too_early), "out_of_order").otherwise("kept")
    outcome = lambda name, copies: F.struct(name.alias("outcome"), copies.cast("long").alias("copies"))
    outcomes = F.array(outcome(first, F.lit(1)), outcome(F.lit("repeated"), F.col("copies") - 1))
    return rows.select(*table.columns, F.inline(F.filter(outcomes, lambda o: o.copies > 0)))


def quarantine(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Judge all tables, store their rows under ``folder`` and count the outcomes per table.

    ``folder/<table>`` is written in one pass, partitioned by ``outcome``; ``kept_rows`` and
    ``rows_set_aside`` read it. Equal rows with one outcome are stored once, with their number
    in ``copies``.
    """
    parents = {name: tables[name] for name in ("customers", "products", "promotions")}
    counts = []
    for name, rules in RULES.items():
        judged(tables[name], rules, parents).write.partitionBy("outcome").parquet(f"{folder}/{name}")
        stored = _stored(tables[name], folder, name)
        parents[name] = kept_rows(tables[name], folder, name)
        counts.append(stored.agg(*[
            F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("copies"))), F.lit(0)).alias(o) for o in OUTCOMES])
            .select(F.lit(name).alias("table_name"), *OUTCOMES))
    return reduce(DataFrame.unionByName, counts)


def _stored(like: DataFrame, folder: str, name: str) -> DataFrame:
    schema = T.StructType([*like.schema.fields, T.StructField("copies", T.LongType()), T.StructField("outcome", T.StringType())])
    return like.sparkSession.read.schema(schema).parquet(f"{folder}/{name}")


def kept_rows(like: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows of a table that can be relied on, with the columns of ``like``."""
    return _stored(like, folder, name).where("outcome = 'kept'").select(*like.columns)


def rows_set_aside(like: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows of a table that were set aside, with their ``table_name``, reason (``outcome``) and ``copies``."""
    return _stored(like, folder, name).where("outcome != 'kept'").withColumn("table_name", F.lit(name))
