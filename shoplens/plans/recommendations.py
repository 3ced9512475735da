"""Products to recommend to each buyer, from what others bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.rows import spread_join
from shoplens.plans.quality import FILTER_VALID_REFERENCES_SQL, filter_valid_references
from shoplens.plans.sales import product_pairs

#: Products on each product's list, and the orders two products must share to be listed.
LISTED = 20
SHARED_ORDERS = 5


def related_products(lines: DataFrame, listed: int = LISTED, shared_orders: int = SHARED_ORDERS) -> DataFrame:
    """(product_id, related, affinity): the products most often bought together with each product.

    Affinity is the number of orders with both products over those with at least one. Ties go
    to the smaller id. Spark cuts each list to its length in every task before the lists of a
    popular product meet.
    """
    orders = lines.select("order_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = product_pairs(lines).where(F.col("orders_together") >= shared_orders)
    both = (
        pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .withColumn("affinity", F.col("orders_together") / (F.col("n_a") + F.col("n_b") - F.col("orders_together")))
    )
    each_way = F.explode(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("related")),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("related"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("affinity"), "related")
    return (
        both.select(each_way.alias("pair"), "affinity").select("pair.*", "affinity")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= listed).drop("place")
    )


def product_recommendations(customers: DataFrame, products: DataFrame, lines: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` products per buyer that go with bought ones and were not bought yet.

    ``because_of`` is the bought product with the highest affinity to the recommended one, ties
    to the smaller id. Lines of unknown customers or products are left out; buyers without any
    candidate are absent. A popular product's buyers spread over tasks when they meet its list.
    Whole lists move to the customer, where they unfold into candidates: those are never shuffled.
    """
    valid = filter_valid_references(customers, products, lines)
    bought = valid.select("customer_id", "product_id").distinct()
    lists = related_products(valid).groupBy("product_id").agg(
        F.collect_list(F.struct("related", "affinity")).alias("list"))
    baskets = spread_join(bought, lists, "product_id", row_id="customer_id", how="left").repartition("customer_id")
    # A bought product outranks every candidate of the same id and is dropped with it.
    own = F.array(F.struct(F.col("product_id").alias("related"), F.lit(None).cast("double").alias("affinity")))
    offers = baskets.select(
        "customer_id", F.col("product_id").alias("because_of"),
        F.explode(F.concat(own, F.coalesce("list", F.array()))).alias("found"))
    reason = F.struct(
        F.col("found.affinity").isNull().alias("owned"), F.col("found.affinity").alias("affinity"),
        (-F.col("because_of")).alias("reason"))
    first = Window.partitionBy("customer_id").orderBy(F.desc("affinity"), "product_id")
    return (
        offers.groupBy("customer_id", F.col("found.related").alias("product_id"))
        .agg(F.max(reason).alias("best")).where("not best.owned")
        .select("customer_id", "product_id", (-F.col("best.reason")).alias("because_of"), "best.affinity")
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n)
        .select("customer_id", "rank", "product_id", "because_of", "affinity")
    )


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH l AS (SELECT DISTINCT order_id, customer_id, product_id FROM ({FILTER_VALID_REFERENCES_SQL})),
     o AS (SELECT DISTINCT order_id, product_id FROM l),
     n AS (SELECT product_id, count(*) AS n FROM o GROUP BY 1),
     p AS (SELECT a.product_id, b.product_id AS related, count(*) AS both_n
           FROM o a JOIN o b ON a.order_id = b.order_id AND a.product_id <> b.product_id
           GROUP BY 1, 2 HAVING count(*) >= {SHARED_ORDERS}),
     f AS (SELECT p.product_id, related, both_n / (x.n + y.n - both_n) AS affinity
           FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = p.related
           QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY affinity DESC, related) <= {LISTED}),
     b AS (SELECT DISTINCT customer_id, product_id FROM l),
     c AS (SELECT b.customer_id, f.related AS product_id, b.product_id AS because_of, f.affinity
           FROM b JOIN f USING (product_id)
           WHERE NOT EXISTS (SELECT 1 FROM b x WHERE x.customer_id = b.customer_id AND x.product_id = f.related)
           QUALIFY row_number() OVER (PARTITION BY b.customer_id, f.related
                                      ORDER BY f.affinity DESC, b.product_id) = 1)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, product_id) AS INTEGER)
         AS rank, product_id, because_of, affinity
FROM c QUALIFY rank <= 5
"""
