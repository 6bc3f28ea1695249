"""Products to offer each customer, from what others buy together with the customer's last order.

Scoring every partner of every product in every last order would grow with customers times
catalog. Two facts keep the work near the offers themselves, without losing one:

* the best partners that a customer has not bought stand within the first ``offers`` plus
  "products bought" places of a product's ranked partners, which gives a score to beat;
* a sum over k products that reaches this score has a part of at least a k-th of it.

Ranks and counts are joined by their number of binary digits, so that a customer meets only
the part of a partner list that can matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlytics.session import stored_table


def _digits(n: Column) -> Column:
    """Binary digits of a positive whole number; never falls as the number grows."""
    return F.length(F.bin(n))


def order_contents(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct catalog products of each order, with its customer and date."""
    return (items.select("order_id", "product_id").distinct()
            .join(products.select("product_id").distinct(), "product_id")
            .join(orders.select("customer_id", "order_id", "order_date").distinct(), "order_id"))


def bought_together(contents: DataFrame) -> DataFrame:
    """``product_id``, ``partner``, the number ``n`` of orders that hold both, and the partner's ``place`` by ``n``.

    Pairs are formed within an order's distinct products and counted before they are shuffled.
    """
    one = contents.select("order_id", "product_id").distinct()
    pairs = (one.join(one.withColumnRenamed("product_id", "partner"), "order_id").where(F.col("product_id") < F.col("partner"))
             .groupBy("product_id", "partner").agg(F.count(F.lit(1)).alias("n")))
    both = pairs.unionByName(pairs.select(F.col("partner").alias("product_id"), F.col("product_id").alias("partner"), "n"))
    by_count = Window.partitionBy("product_id").orderBy(F.desc("n"), "partner")
    return both.withColumn("place", F.row_number().over(by_count))


def cross_sell_offers(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, emails: DataFrame,
                      offers: int = 3) -> DataFrame:
    """Up to ``offers`` products per customer who still accepts e-mail, ranked by score.

    The score of a product sums, over the products of the customer's last order, the orders
    that hold both. Products that the customer ever bought are not offered; equal scores go to
    the smaller product id. Repeated rows, quantities and prices do not matter.
    """
    contents = stored_table(order_contents(orders, items, products), "order_contents")
    partners = stored_table(bought_together(contents), "bought_together")
    most = partners.agg(F.max("n")).first()[0] or 1

    unsubscribed = emails.where(F.col("unsubscribed_date").isNotNull()).select("customer_id").distinct()
    reachable = customers.select("customer_id").distinct().join(unsubscribed, "customer_id", "left_anti")
    owned = contents.select("customer_id", F.col("product_id").alias("partner")).distinct()
    last = contents.groupBy("customer_id").agg(
        F.max(F.struct("order_date", "order_id")).alias("last"), F.count_distinct("product_id").alias("n_owned"))
    baskets = stored_table(
        last.join(reachable, "customer_id").select("customer_id", "n_owned", "last.order_id")
        .join(contents.select("order_id", "product_id"), "order_id")
        .groupBy("customer_id", "n_owned").agg(F.collect_set("product_id").alias("basket")), "last_baskets")
    wanted = baskets.withColumn("product_id", F.explode("basket"))

    first_places = F.explode(F.sequence(F.lit(1), _digits(F.col("n_owned") + offers)))
    leaders = (wanted.select("customer_id", "product_id", first_places.alias("digits"))
               .join(partners.withColumn("digits", _digits(F.col("place"))), ["product_id", "digits"])
               .groupBy("customer_id", "partner").agg(F.max("n").alias("n"))
               .join(owned, ["customer_id", "partner"], "left_anti"))
    by_part = Window.partitionBy("customer_id").orderBy(F.desc("n"))
    to_beat = (leaders.withColumn("place", F.row_number().over(by_part)).where(F.col("place") == offers)
               .select("customer_id", F.col("n").alias("to_beat")))

    least_part = F.ceil(F.coalesce("to_beat", F.lit(1)) / F.size("basket"))
    candidates = (wanted.join(to_beat, "customer_id", "left")
                  .select("customer_id", "basket", "product_id",
                          F.explode(F.sequence(_digits(least_part), F.lit(most.bit_length()))).alias("digits"))
                  .join(partners.withColumn("digits", _digits(F.col("n"))), ["product_id", "digits"])
                  .select("customer_id", "basket", "partner").distinct()
                  .join(owned, ["customer_id", "partner"], "left_anti"))
    scores = (candidates.select("customer_id", "partner", F.explode("basket").alias("product_id"))
              .join(partners, ["product_id", "partner"]).groupBy("customer_id", "partner").agg(F.sum("n").alias("score")))
    by_score = Window.partitionBy("customer_id").orderBy(F.desc("score"), "partner")
    return (scores.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= offers)
            .select("customer_id", "rank", F.col("partner").alias("product_id"), "score"))
