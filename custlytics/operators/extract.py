"""The master extract and customer summaries built from joins.

The master extract is one row per customer x order x order line x price
version, with promotion details; customers without orders appear once.

Join strategy, for large order tables with a hot customer key:

* orders meet customers with an **inner** join. Adaptive execution can split a
  skewed key on the streamed side of an inner join, while a left join from
  customers could not split the order side. Customers without orders are
  added back with an anti join against the distinct customer ids of orders,
  whose partial aggregation collapses a hot key before the shuffle.
* customers are joined at order grain, before lines and prices multiply rows.
* Spark broadcasts the catalog (products, price versions, promotions) when its
  size statistics are below ``spark.sql.autoBroadcastJoinThreshold``, so the
  price fan-out happens map-side. A larger catalog is shuffled and hashed, and
  the lines of a popular product are dealt out in slices, each with its own copy
  of the product's catalog rows, so that no task gets all lines of one product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlytics.functions import common
from custlytics.functions.common import tasks_for

EXTRACT_COLUMNS = [
    "customer_id", "order_id", "registration_date", "customer_segment", "acquisition_channel",
    "account_status", "order_date", "order_value", "order_status", "quantity", "unit_price",
    "category", "price_tier", "base_price", "effective_date", "price", "pricing_strategy",
    "price_end_date", "promotion_name", "promotion_type", "discount_percentage", "start_date",
    "promotion_end_date",
]

# Catalogs with more price versions or products than this are shuffled.
LARGE_CATALOG_ROWS = 200_000

_CUSTOMER_COLS = ["customer_id", "registration_date", "customer_segment", "acquisition_channel", "account_status"]


def _orders_with_customers(customers: DataFrame, orders: DataFrame, promotions: DataFrame) -> DataFrame:
    promos = promotions.select(
        "promotion_id", "promotion_name", "promotion_type", "discount_percentage", "start_date",
        F.col("end_date").alias("promotion_end_date"))
    o = orders.select("customer_id", "order_id", "order_date", "order_value", "order_status", "promotion_id")
    o = o.join(promos, "promotion_id", "left").drop("promotion_id")
    c = customers.select(*_CUSTOMER_COLS)
    return o.join(c, "customer_id", "inner")


def _with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with catalog columns; price versions later join on the catalog's id."""
    prod = products.select(
        F.col("product_id").alias("catalog_product_id"), "category", "price_tier", "base_price")
    return lines.join(prod, F.col("product_id") == F.col("catalog_product_id"), "left")


def _customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.select(*_CUSTOMER_COLS).join(buyers, "customer_id", "left_anti")


def _with_every_price(lines: DataFrame, products: DataFrame, pricing: DataFrame) -> DataFrame:
    prices = pricing.select(
        F.col("product_id").alias("catalog_product_id"), "effective_date", "price", "pricing_strategy",
        F.col("end_date").alias("price_end_date"))
    return _with_products(lines, products).join(prices, "catalog_product_id", "left")


def _versions(products: DataFrame, pricing: DataFrame) -> int:
    """Price versions per product, on average and rounded up."""
    return max(1, -(-pricing.count() // max(1, products.count())))


def _is_large(products: DataFrame, pricing: DataFrame) -> bool:
    return max(products.count(), pricing.count()) > LARGE_CATALOG_ROWS


def _with_every_price_in_slices(lines: DataFrame, items: DataFrame, products: DataFrame, pricing: DataFrame,
                                tasks: int, versions: int) -> DataFrame:
    """``_with_every_price`` for a large catalog, over ``tasks`` tasks with about equally many rows.

    ``items`` tell how many lines each product has. There is one popular product per
    slice at most, so their table is small however many lines there are.
    """
    in_slice = max(1, common.ROWS_PER_TASK // versions)
    popular = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold")).where(F.col("sold") > in_slice)
               .select(F.col("product_id").alias("popular_id"), F.ceil(F.col("sold") / in_slice).alias("slices")))
    prices = pricing.select(F.col("product_id").alias("priced_id"), "effective_date", "price", "pricing_strategy",
                            F.col("end_date").alias("price_end_date"))
    catalog = (products.select(F.col("product_id").alias("catalog_product_id"), "category", "price_tier", "base_price")
               .join(prices.hint("shuffle_hash"), F.col("catalog_product_id") == F.col("priced_id"), "left").drop("priced_id")
               .join(F.broadcast(popular), F.col("catalog_product_id") == F.col("popular_id"), "left")
               .withColumn("catalog_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("slices", F.lit(1)) - 1)))
               .drop("popular_id", "slices").repartition(tasks, "catalog_product_id", "catalog_slice"))
    # Lines without a product match nothing, so any slice will do for them.
    slices = F.when(F.col("product_id").isNull(), F.lit(tasks)).otherwise(F.coalesce("slices", F.lit(1)))
    dealt = (lines.join(F.broadcast(popular), F.col("product_id") == F.col("popular_id"), "left")
             .withColumn("slice", F.pmod(F.xxhash64("order_id", "quantity", "unit_price"), slices))
             .drop("popular_id", "slices").repartition(tasks, "product_id", "slice"))
    same = (F.col("product_id") == F.col("catalog_product_id")) & (F.col("slice") == F.col("catalog_slice"))
    return dealt.join(catalog.hint("shuffle_hash"), same, "left").drop("slice", "catalog_slice")


def _append_lonely(with_orders: DataFrame, lonely: DataFrame) -> DataFrame:
    """Customers without orders below the others, null in every column they lack."""
    return with_orders.unionByName(lonely, allowMissingColumns=True)


def master_extract(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                   pricing: DataFrame, promotions: DataFrame) -> DataFrame:
    """customers ⟕ orders ⟕ lines ⟕ products ⟕ every price version ⟕ promotions.

    Price versions join on product only, so each line repeats once per version
    of its product. Repeated input rows multiply output rows.
    """
    co = _orders_with_customers(customers, orders, promotions)
    lines = items.select("order_id", "product_id", "quantity", "unit_price")
    col_ = co.join(lines, "order_id", "left")
    if _is_large(products, pricing):
        versions = _versions(products, pricing)
        tasks = tasks_for(orders.sparkSession, max(orders.count(), items.count() * versions))
        priced = _with_every_price_in_slices(col_, items, products, pricing, tasks, versions)
    else:
        priced = _with_every_price(col_, products, pricing)
    with_orders = priced.select(*EXTRACT_COLUMNS)
    return _append_lonely(with_orders, _customers_without_orders(customers, orders))


def distinct_extract(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                     pricing: DataFrame, promotions: DataFrame) -> DataFrame:
    """The distinct rows of ``master_extract``, each with its number of ``copies``.

    Equal rows belong to one order id, so orders and lines are dealt by it before prices
    multiply the lines. Each side then drops its own repeats where it lies, and the two
    meet without another shuffle: no 23-column row ever moves. Prices multiply the lines
    after they are dealt, so the number of tasks follows from the rows that come out.
    A large catalog gathers lines by product, so they are dealt by order after that.
    """
    copies = F.count(F.lit(1))
    versions = _versions(products, pricing)
    tasks = tasks_for(orders.sparkSession, max(orders.count(), items.count() * versions))
    heads = _orders_with_customers(customers, orders, promotions).repartition(tasks, "order_id")
    heads = heads.groupBy(*heads.columns).agg(copies.alias("order_copies"))
    lines = items.where(F.col("order_id").isNotNull()).select("order_id", "product_id", "quantity", "unit_price")
    if _is_large(products, pricing):
        priced = _with_every_price_in_slices(lines, lines, products, pricing, tasks, versions).repartition(tasks, "order_id")
    else:
        priced = _with_every_price(lines.repartition(tasks, "order_id"), products, pricing)
    priced = priced.drop("product_id", "catalog_product_id")
    priced = priced.groupBy(*priced.columns).agg(copies.alias("line_copies"))
    with_orders = heads.join(priced, "order_id", "left").select(
        *EXTRACT_COLUMNS, (F.col("order_copies") * F.coalesce("line_copies", F.lit(1))).alias("copies"))
    lonely = _customers_without_orders(customers, orders).groupBy(*_CUSTOMER_COLS).agg(copies.alias("copies"))
    return _append_lonely(with_orders, lonely)


def price_validity(pricing: DataFrame) -> DataFrame:
    """Validity interval [valid_from, valid_to) of each price version.

    Within a product, versions are ordered by effective date then pricing id;
    a version is in force from its effective date until the next version's,
    so of several versions on one date only the last is ever in force. Stored
    end dates are ignored. The window runs per product over the catalog.
    """
    w = Window.partitionBy("product_id").orderBy("effective_date", "pricing_id")
    return pricing.withColumn("valid_to", F.lead("effective_date").over(w)).withColumnRenamed(
        "effective_date", "valid_from")


def master_extract_as_of(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                         pricing: DataFrame, promotions: DataFrame) -> DataFrame:
    """The master extract with each line priced by the version in force on the order date.

    A line gets the version with the latest effective date on or before the
    order date (ties to the largest pricing id), or null pricing columns. The
    join is an equi-join on product with a range condition on the validity
    interval, so each line matches at most one version and rows do not fan out.
    """
    co = _orders_with_customers(customers, orders, promotions)
    lines = items.select("order_id", "product_id", "quantity", "unit_price")
    col_ = co.join(lines, "order_id", "left")
    versions = price_validity(pricing).select(
        F.col("product_id").alias("pv_product_id"), "valid_from", "valid_to",
        F.col("valid_from").alias("effective_date"), "price", "pricing_strategy",
        F.col("end_date").alias("price_end_date"))
    cond = ((F.col("catalog_product_id") == F.col("pv_product_id"))
            & (F.col("valid_from") <= F.col("order_date"))
            & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))))
    cols = EXTRACT_COLUMNS + ["product_id"]
    with_orders = _with_products(col_, products).join(versions, cond, "left").select(*cols)
    return _append_lonely(with_orders, _customers_without_orders(customers, orders))


def active_customers_summary(customers: DataFrame, orders: DataFrame, as_of: date = date(2024, 7, 31)) -> DataFrame:
    """Per customer with status exactly 'active': distinct orders, spend, last order and recency.

    Orders are aggregated per customer before the join, so a hot customer is
    reduced map-side and the join is one-to-one.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("order_value").alias("total_spent"),
        F.max("order_date").alias("last_order_date"))
    active = customers.where(F.col("account_status") == "active").select(
        "customer_id", "customer_segment", "registration_date", "account_status")
    return (active.join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_segment", "registration_date", "account_status",
                    F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
                    F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
                    "last_order_date",
                    F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("days_since_last_order")))


def extract_from(tables, build=master_extract) -> DataFrame:
    """The master extract, or another ``build`` of it, from a warehouse mapping (``tables[name]``)."""
    return build(tables["customers"], tables["customer_orders"], tables["order_items"], tables["products"],
                 tables["product_pricing"], tables["promotions"])
