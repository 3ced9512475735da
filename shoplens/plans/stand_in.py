"""Stand-in data and sampling over the shop tables.

Simulated attributes (basket sizes, signup dates, popularity weights) are
drawn per row from a keyed hash of (seed, stream, key), so a row's value
never depends on partitioning and a rerun reproduces it. Sampling and
numbering over a global order use range partitioning plus a small table of
per-partition offsets instead of a single-task window.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import price_snapshot, snap_price
from shoplens.functions.random import pareto, uniform, uniform_date, weighted_choice
from shoplens.operators.ids import assign_ids, running_total
from shoplens.operators.rows import distinct_by_key, distinct_lines

# Basket sizes of the shop's orders (lines per order) and their weights in percent.
BASKET_SIZES = (1, 2, 3, 4)
BASKET_WEIGHTS = (55, 28, 12, 5)
# Pareto shapes of customer and product popularity.
CUSTOMER_SHAPE = 1.5
PRODUCT_SHAPE = 1.2


def assign_basket_sizes(lines: DataFrame, seed: int) -> DataFrame:
    """One simulated basket size (1-4 lines at weights 55/28/12/5) per distinct order."""
    orders = lines.select("order_id").distinct()
    u = uniform(seed, "basket_size", F.col("order_id"))
    return orders.select("order_id", weighted_choice(u, BASKET_SIZES, BASKET_WEIGHTS).cast("int").alias("basket_size"))


def assign_signup_dates(customers: DataFrame, as_of: dt.date, seed: int,
                        earliest: int = 540, latest: int = 30) -> DataFrame:
    """A simulated signup date per customer, uniform from ``earliest`` to ``latest`` days before ``as_of``."""
    people = customers.select("customer_id").distinct()
    u = uniform(seed, "signup_date", F.col("customer_id"))
    low = as_of - dt.timedelta(days=earliest)
    return people.select("customer_id", uniform_date(u, low, earliest - latest).alias("signup_date"))


def assign_pareto_weights(customers: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Heavy-tailed popularity weights: shape 1.5 per customer, 1.2 per product, minimum 1."""
    people = customers.select(F.lit("customer").alias("entity"), F.col("customer_id").alias("id")).distinct()
    items = products.select(F.lit("product").alias("entity"), F.col("product_id").alias("id")).distinct()
    def weigh(df: DataFrame, shape: float) -> DataFrame:
        u = uniform(seed, "pareto_weight", F.col("entity"), F.col("id"))
        return df.select("entity", "id", pareto(u, shape).alias("weight"))
    return weigh(people, CUSTOMER_SHAPE).unionByName(weigh(items, PRODUCT_SHAPE))


def expand_rows(lines: DataFrame) -> DataFrame:
    """Numbered line skeletons: one row per line number 1..line_count of each order."""
    headers = distinct_lines(lines).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return headers.where(F.col("line_count") >= 1).select(
        "order_id", F.explode(F.sequence(F.lit(1), F.col("line_count").cast("int"))).alias("line_no")
    )


EXPAND_ROWS_SQL = """
WITH h AS (SELECT order_id, count(DISTINCT order_item_id) AS n FROM order_lines GROUP BY order_id)
SELECT order_id, CAST(g.line_no AS INTEGER) AS line_no
FROM h, LATERAL (SELECT unnest(range(1, n + 1)) AS line_no) g
"""


def renumber_order_lines(lines: DataFrame, start: int = 1) -> DataFrame:
    """Consecutive surrogate keys from ``start`` in (order_date, order_id, order_item_id) order."""
    ids = distinct_lines(lines).select("order_item_id", "order_id", "order_date")
    numbered = assign_ids(ids, ["order_date", "order_id", "order_item_id"], start, "new_item_id")
    return numbered.select("order_item_id", "new_item_id")


RENUMBER_ORDER_LINES_SQL = """
SELECT order_item_id,
       CAST(row_number() OVER (ORDER BY order_date, order_id, order_item_id) AS BIGINT) AS new_item_id
FROM (SELECT DISTINCT order_item_id, order_id, order_date FROM order_lines)
"""


def weighted_sample(
    weights: DataFrame, key: str, weight: str, n: int, seed: int, draw: str = "draw_no"
) -> DataFrame:
    """``n`` independent draws with replacement, each row chosen with probability weight / total.

    Integer weights become consecutive intervals [start, end) of their running
    total in key order. Draw i lands at a uniform integer point below the total
    weight. Points and intervals meet through an equi-join on fixed-width
    buckets: an interval is listed once per bucket it touches, so a row with a
    third of all weight spans many buckets and no bucket holds more than a few
    intervals; no interval condition is planned as a nested loop.
    """
    positive = weights.where(F.col(weight) > 0).select(key, F.col(weight).cast("long").alias("__w"))
    spans = running_total(positive, [key], F.col("__w"), "__lo", "__hi")
    stats = positive.agg(F.sum("__w").alias("total"), F.count(F.lit(1)).alias("rows")).first()
    if not stats or not stats["total"]:
        spark = weights.sparkSession
        return spark.createDataFrame([], f"{draw} bigint, {key} bigint")
    total, rows = int(stats["total"]), int(stats["rows"])
    width = max(1, -(-total // max(rows, 1)))  # about one interval per bucket
    buckets = spans.select(
        key, "__lo", "__hi",
        F.explode(F.sequence(F.floor(F.col("__lo") / width), F.floor((F.col("__hi") - 1) / width)))
        .alias("__b"),
    )
    points = weights.sparkSession.range(1, n + 1).select(
        F.col("id").alias(draw),
        F.floor(uniform(seed, "weighted_sample", F.col("id")) * F.lit(float(total))).cast("long")
        .alias("__t"),
    ).withColumn("__b", F.floor(F.col("__t") / width))
    hits = points.join(buckets, "__b").where(
        (F.col("__t") >= F.col("__lo")) & (F.col("__t") < F.col("__hi"))
    )
    return hits.select(F.col(draw).cast("bigint"), F.col(key).cast("bigint"))


def weighted_sample_customers(lines: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``n`` customers with replacement in proportion to their distinct orders."""
    weights = lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    return weighted_sample(weights, "customer_id", "orders", n, seed)


def snap_prices(products: DataFrame) -> DataFrame:
    """Each catalog price with its retail ending: whole part plus 0.99."""
    return distinct_by_key(products, "product_id").select(
        "product_id", "unit_price", snap_price("unit_price").alias("snapped_price")
    )


SNAP_PRICES_SQL = """
SELECT DISTINCT product_id, unit_price,
       CASE WHEN unit_price >= 0 THEN CAST(floor(unit_price) + 0.99 AS DECIMAL(10,2)) END
         AS snapped_price
FROM products
"""


def price_snapshots(products: DataFrame, factor: Decimal = Decimal("0.97")) -> DataFrame:
    """Order-time price snapshots: catalog price times ``factor``, half up to the cent."""
    return distinct_by_key(products, "product_id").select(
        "product_id", price_snapshot("unit_price", factor).alias("snapshot_price")
    )


PRICE_SNAPSHOT_SQL = """
SELECT DISTINCT product_id, CAST(round(unit_price * 0.97, 2) AS DECIMAL(10,2)) AS snapshot_price
FROM products
"""
