"""Products that sell together, and suggestions from what other buyers own.

Orders are first reduced to baskets, the sorted set of their products, in one shuffle that
combines map-side.  Pairs are then formed inside each basket and counted, again combined
map-side: a product that stands in a third of all orders adds one partial row per task and
partner, and its orders never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpointed

#: Partners of a product whose counts are looked at to bound the scores that matter.  Changes the work, never the result.
LISTED = 100


def baskets(items: DataFrame) -> DataFrame:
    """One row per order: ``basket``, the sorted set of its distinct products.

    Lines without an order id or a product id belong to no basket.
    """
    return (items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket")))


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Every pair of products that shares a basket, with its lift.

    ``orders`` has one ``basket`` per row (see :func:`baskets`).  ``lift`` says how much more often
    the two sell together than they would if each sold independently: 1 is chance.  ``product_a``
    is the smaller id, so each pair appears once; no pair is left out for being rare.
    """
    per_product = (orders.select(F.explode("basket").alias("product"))
                   .groupBy("product").agg(F.count(F.lit(1)).alias("n")))
    total = orders.agg(F.count(F.lit(1)).alias("_baskets"))
    pairs = (orders.where(F.size("basket") > 1)
             .select("basket", F.posexplode("basket").alias("_at", "product_a"))
             .select("product_a", F.explode(F.slice("basket", F.col("_at") + 2, F.size("basket"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(per_product.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(per_product.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("_baskets") / chance).alias("lift")))


def owned_products(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row per buyer: ``customer_unique_id`` and ``owned``, the sorted set of products on all their orders.

    A customer id that belongs to several persons counts for the smallest; lines without a known buyer are left out.
    """
    person = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    return (items.select("order_id", "product_id").where(F.col("product_id").isNotNull())
            .join(orders.select("order_id", "customer_id"), "order_id").join(person, "customer_id")
            .where(F.col("customer_unique_id").isNotNull())
            .groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("product_id")).alias("owned")))


def numbered_products(buyers: DataFrame) -> DataFrame:
    """Each owned ``product_id`` with its ``n_buyers`` and a number, ``product``.

    The numbers grow with the buyers and then with the id: of two products with equal scores the smaller number comes first.
    """
    return (buyers.select(F.explode("owned").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_buyers"))
            .orderBy("n_buyers", "product_id").withColumn("product", F.monotonically_increasing_id()))


def product_partners(sets: DataFrame) -> DataFrame:
    """For every product ``has`` each other ``product`` in a set with it, and the number of buyers who own both, ``shared``."""
    pairs = (sets.where(F.size("owned") > 1).select("owned", "n", F.posexplode("owned").alias("_at", "a"))
             .select("a", "n", F.explode(F.slice("owned", F.col("_at") + 2, F.size("owned"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("shared")))
    return pairs.select("shared", F.inline(F.array(F.struct(F.col("a").alias("has"), F.col("b").alias("product")),
                                                   F.struct(F.col("b").alias("has"), F.col("a").alias("product")))))


def suggestion_candidates(sets: DataFrame, partners: DataFrame, most: int) -> DataFrame:
    """Products that may be among the ``most`` best for a set: ``owned`` and ``product``, none of the best missing.

    A candidate is a partner of one of the set's less popular products, or of the most popular one alone.  The latter
    must be among its ``most + size - 1`` best, of which ``most`` aren't in the set, so the longest list of partners is
    never gone through.

    Where the other lists are long too, scores help: the last place's is at least the count that the last of those best
    partners shares, the bound, and a product that reaches it shares ``bound / size`` buyers or more with one of the set.
    If the lists of best partners reach down to that, they hold all candidates.  Otherwise the counts are too even to tell
    partners apart, and the other lists are gone through in full.
    """
    place = F.row_number().over(Window.partitionBy("has").orderBy(F.desc("shared"), "product"))
    listed = checkpointed(partners.select("has", "product", "shared").withColumn("place", place)
                          .where(F.col("place") <= most + LISTED))
    best = listed.groupBy("has").agg(F.sort_array(F.collect_list("shared"), asc=False).alias("best"))
    size = F.size("owned")
    per_set = Window.partitionBy("owned")
    longest = (F.col("has") == F.element_at("owned", -1)) & (size <= LISTED + 1)
    bound = F.max(F.coalesce(F.get("best", size + most - 2), F.lit(1))).over(per_set)
    unlisted = F.max(F.coalesce(F.get("best", F.lit(most + LISTED - 1)), F.lit(0))).over(per_set)
    others = F.sum(F.when(longest, 0).otherwise(F.size("best"))).over(per_set)
    wanted = (sets.select("owned", F.explode("owned").alias("has")).join(best, "has")
              .select("owned", "has", F.ceil(bound / size).alias("least"), unlisted.alias("unlisted"), others.alias("others")))
    short = (F.col("others") < F.least(most * size, F.lit(most + LISTED))) & (size <= LISTED + 1)
    bounded = ~short & (F.col("least") > F.col("unlisted"))
    from_lists = (wanted.where(short | bounded | longest).join(listed, "has")
                  .where(F.when(bounded, F.col("shared") >= F.col("least")).when(longest, F.col("place") < most + size)
                         .otherwise(True)))
    from_all = wanted.where(~short & ~bounded & ~longest).join(partners, "has")
    return (from_lists.select("owned", "product").union(from_all.select("owned", "product"))
            .where(~F.array_contains("owned", F.col("product"))).distinct())


def product_suggestions(buyers: DataFrame, most: int = 10) -> DataFrame:
    """For every buyer the ``most`` products that buyers of the same things own most often.

    ``buyers`` is from :func:`owned_products`.  A product's ``score`` is the number of buyers who own both it and
    one of this buyer's products, summed over those; ties go to the product with fewer buyers, then the smaller id.

    Buyers who own the same set get the same suggestions, so all work is done once per distinct set.  A popular
    product has partners without end, but few can matter: only these (see :func:`suggestion_candidates`) are scored,
    in full.  Products go by number until then, as the rows to exchange are many and ids long.
    """
    buyers = checkpointed(buyers)
    products = checkpointed(numbered_products(buyers))
    buyers = checkpointed(buyers.select("customer_unique_id", F.explode("owned").alias("product_id")).join(products, "product_id")
                          .groupBy("customer_unique_id").agg(F.sort_array(F.collect_list("product")).alias("owned")))
    sets = checkpointed(buyers.groupBy("owned").agg(F.count(F.lit(1)).alias("n")))
    partners = checkpointed(product_partners(sets).join(products, "product"))

    scores = (suggestion_candidates(sets, partners, most).select("owned", "product", F.explode("owned").alias("has"))
              .join(partners, ["has", "product"])
              .groupBy("owned", "product", "product_id", "n_buyers").agg(F.sum("shared").alias("score")))
    order = Window.partitionBy("owned").orderBy(F.desc("score"), "product")
    ranked = (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
              .groupBy("owned").agg(F.collect_list(F.struct("rank", "product_id", "score", "n_buyers")).alias("suggested")))
    return buyers.join(ranked, "owned").select("customer_unique_id", F.inline("suggested"))
