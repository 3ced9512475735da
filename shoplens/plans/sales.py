"""Sales analyses: monthly trend, product and category rankings, shop overview.

Every function takes the tables as stored (copies and orphans included) and
does its own deduplication. Aggregates run before joins to the dimensions:
the fact table is reduced to one row per product or customer first, so the
join moves a few rows per key instead of every line. Revenue is always the
exact decimal sum of quantity x price; a null price adds nothing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import div_half_up, format_money, line_revenue, month_label
from shoplens.operators.rows import distinct_by_key, distinct_lines, spread_join, with_missing_flag
from shoplens.plans.retention import rfm_segments

MONEY_SUM = "decimal(31,2)"


def _revenue_sum() -> Column:
    return F.sum(line_revenue()).cast(MONEY_SUM)


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Distinct orders and revenue per calendar month of order date, oldest first.

    An order whose lines fall in two months counts in each; months without
    lines are absent.
    """
    return (
        distinct_lines(lines)
        .groupBy(month_label("order_date").alias("order_month"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            _revenue_sum().alias("total_revenue"),
        )
        .orderBy("order_month")
    )


MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity * unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM order_lines)
GROUP BY 1 ORDER BY 1
"""


def product_totals(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and revenue per sold product known to the catalog, with its name and category."""
    per_product = distinct_lines(lines).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        _revenue_sum().alias("total_revenue"),
    )
    catalog = distinct_by_key(products, "product_id").select("product_id", "product_name", "category")
    return per_product.join(catalog, "product_id").select(
        "product_id", "product_name", "category", "units_sold", "total_revenue"
    )


def top_products(products: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue; ties by product id, null revenue last."""
    return product_totals(products, lines).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()
    ).limit(n)


TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     p AS (SELECT DISTINCT * FROM products),
     t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
                  CAST(sum(quantity * unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
           FROM l GROUP BY product_id)
SELECT t.product_id, p.product_name, p.category, t.units_sold, t.total_revenue
FROM t JOIN p USING (product_id)
ORDER BY total_revenue DESC NULLS LAST, product_id
LIMIT 10
"""


def top_products_per_category(products: DataFrame, lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-earning products of each category (exact category text, null one group).

    Ranking runs over per-product totals, a table the size of the catalog, and
    Spark keeps only the top ``n`` of each category before the window.
    """
    ranked = product_totals(products, lines).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category").orderBy(
                F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()
            )
        ),
    )
    return ranked.where(F.col("rank") <= n).select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
        "units_sold", "total_revenue",
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     p AS (SELECT DISTINCT * FROM products),
     t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold,
                  CAST(sum(quantity * unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
           FROM l GROUP BY product_id),
     r AS (SELECT p.category, t.product_id, p.product_name, t.units_sold, t.total_revenue,
                  CAST(row_number() OVER (PARTITION BY p.category
                       ORDER BY t.total_revenue DESC NULLS LAST, t.product_id) AS INTEGER) AS rank
           FROM t JOIN p USING (product_id))
SELECT category, rank, product_id, product_name, units_sold, total_revenue
FROM r WHERE rank <= 3
"""


def category_revenue(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and revenue per category as stored; sorted by revenue, then category."""
    return (
        product_totals(products, lines)
        .groupBy("category")
        .agg(
            F.sum("units_sold").cast("bigint").alias("units_sold"),
            F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


CATEGORY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     p AS (SELECT DISTINCT product_id, category FROM products)
SELECT p.category, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
FROM l JOIN p USING (product_id)
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
"""


def _catalog(products: DataFrame, *columns: str) -> DataFrame:
    """One row per product with ``columns``."""
    return distinct_by_key(products, "product_id").select("product_id", *columns)


def _lines_with_category(products: DataFrame, lines: DataFrame) -> DataFrame:
    return spread_join(distinct_lines(lines), _catalog(products, "category"), "product_id")


def monthly_category_revenue(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per calendar month and category; lines of unknown products dropped."""
    return (
        _lines_with_category(products, lines)
        .groupBy(month_label("order_date").alias("order_month"), "category")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            _revenue_sum().alias("total_revenue"),
        )
        .orderBy("order_month", F.col("category").asc_nulls_first())
    )


MONTHLY_CATEGORY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     p AS (SELECT DISTINCT product_id, category FROM products)
SELECT strftime(l.order_date, '%Y-%m') AS order_month, p.category,
       count(DISTINCT l.order_id) AS total_orders,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
FROM l JOIN p USING (product_id)
GROUP BY 1, 2
"""


def country_revenue(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per customer country as stored; unknown customers dropped.

    Lines are first reduced to one row per (customer, order), then joined to
    the customers' countries; a customer with very many orders spreads over tasks.
    """
    per_order = distinct_lines(lines).groupBy("customer_id", "order_id").agg(
        F.sum(line_revenue()).alias("rev")
    )
    people = distinct_by_key(customers, "customer_id").select("customer_id", "country")
    return (
        spread_join(per_order, people, "customer_id", row_id="order_id")
        .groupBy("country")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("rev").cast(MONEY_SUM).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_first())
    )


COUNTRY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     c AS (SELECT DISTINCT customer_id, country FROM customers)
SELECT c.country, count(DISTINCT l.customer_id) AS buyers,
       count(DISTINCT l.order_id) AS total_orders,
       CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
FROM l JOIN c USING (customer_id)
GROUP BY c.country
"""


def monthly_average_order_value(lines: DataFrame) -> DataFrame:
    """Monthly orders and revenue with revenue per order, rounded half up to the cent."""
    monthly = monthly_revenue(lines)
    return monthly.withColumn(
        "avg_order_value",
        div_half_up(F.col("total_revenue"), F.col("total_orders"), 2, MONEY_SUM),
    )


MONTHLY_AVERAGE_ORDER_VALUE_SQL = """
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month,
         count(DISTINCT order_id) AS total_orders,
         CAST(sum(quantity * unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT order_month, total_orders, total_revenue,
       CAST(CASE WHEN total_revenue IS NULL THEN NULL
            WHEN total_revenue >= 0
              THEN (2 * CAST(total_revenue * 100 AS HUGEINT) + total_orders) // (2 * total_orders)
            ELSE -((2 * CAST(-total_revenue * 100 AS HUGEINT) + total_orders) // (2 * total_orders))
            END / 100.0 AS DECIMAL(31,2)) AS avg_order_value
FROM m ORDER BY order_month
"""


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders per line count and their share of all orders."""
    sizes = distinct_lines(lines).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    counts = sizes.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"))
    total = sizes.select(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col("line_count").cast("bigint").alias("line_count"),
        "orders",
        (F.col("orders") / total).cast("double").alias("share"),
    ).orderBy("line_count")


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT order_id, count(*) AS line_count
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT CAST(line_count AS BIGINT) AS line_count, count(*) AS orders,
       count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY line_count ORDER BY line_count
"""


def order_price_vs_catalog(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product, paid price over current catalog price: min, max, mean and out-of-band counts."""
    catalog = _catalog(products.where(F.col("unit_price") != 0), "unit_price")
    priced = distinct_lines(lines).where(F.col("unit_price_at_order").isNotNull())
    ratio = (F.col("unit_price_at_order") / F.col("unit_price")).cast("double")
    return (
        spread_join(priced, catalog, "product_id")
        .withColumn("ratio", ratio)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("priced_lines"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
            F.avg("ratio").alias("avg_ratio"),
            F.count_if(
                F.col("unit_price_at_order") < F.col("unit_price") * F.lit(Decimal("0.95"))
            ).alias("below_95"),
            F.count_if(F.col("unit_price_at_order") > F.col("unit_price")).alias("above_100"),
        )
    )


ORDER_PRICE_VS_CATALOG_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE unit_price_at_order IS NOT NULL),
     p AS (SELECT DISTINCT product_id, unit_price FROM products WHERE unit_price <> 0)
SELECT product_id, count(*) AS priced_lines,
       min(CAST(unit_price_at_order AS DOUBLE) / CAST(unit_price AS DOUBLE)) AS min_ratio,
       max(CAST(unit_price_at_order AS DOUBLE) / CAST(unit_price AS DOUBLE)) AS max_ratio,
       avg(CAST(unit_price_at_order AS DOUBLE) / CAST(unit_price AS DOUBLE)) AS avg_ratio,
       count(*) FILTER (WHERE unit_price_at_order < unit_price * 0.95) AS below_95,
       count(*) FILTER (WHERE unit_price_at_order > unit_price) AS above_100
FROM l JOIN p USING (product_id)
GROUP BY product_id
"""


def enrich_lines_with_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line of a known product with name, category, catalog price and line revenue."""
    catalog = _catalog(products, "product_name", "category", "unit_price")
    return spread_join(distinct_lines(lines), catalog, "product_id").select(
        "order_item_id", "order_id", "customer_id", "product_id", "quantity",
        "unit_price_at_order", "order_date", "product_name", "category", "unit_price",
        line_revenue().alias("line_revenue"),
    )


ENRICH_LINES_WITH_PRODUCTS_SQL = """
SELECT l.order_item_id, l.order_id, l.customer_id, l.product_id, l.quantity,
       l.unit_price_at_order, l.order_date, p.product_name, p.category, p.unit_price,
       CAST(l.quantity * l.unit_price_at_order AS DECIMAL(21,2)) AS line_revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM products) p USING (product_id)
"""


def trailing_window(lines: DataFrame, as_of: dt.date, days: int = 365,
                    date_col: str = "order_date") -> DataFrame:
    """Rows dated from ``as_of - days`` to ``as_of``, both included (pushed to the Parquet scan)."""
    low = as_of - dt.timedelta(days=days)
    return lines.where(F.col(date_col).between(F.lit(low), F.lit(as_of)))


def trailing_year_lines(lines: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Distinct order lines of the ``days`` days up to ``as_of``, both ends included."""
    return distinct_lines(trailing_window(lines, as_of, days))


TRAILING_YEAR_LINES_SQL = """
SELECT DISTINCT * FROM order_lines
WHERE order_date BETWEEN DATE '2025-07-01' - INTERVAL 365 DAY AND DATE '2025-07-01'
"""


def dataset_summary(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: counts of customers, products, lines and orders, date range and revenue.

    Lines are not checked against the dimensions. The line aggregate is the
    main query; the two dimension counts are scalar subqueries.
    """
    n_customers = customers.select(F.count_distinct("customer_id")).scalar()
    n_products = products.select(F.count_distinct("product_id")).scalar()
    per_order = distinct_lines(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("order_date").alias("lo"),
        F.max("order_date").alias("hi"),
        F.sum(line_revenue()).alias("rev"),
    )
    return per_order.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("order_lines"),
        F.count(F.lit(1)).alias("orders"),
        F.min("lo").alias("first_order_date"),
        F.max("hi").alias("last_order_date"),
        F.sum("rev").cast(MONEY_SUM).alias("total_revenue"),
    ).select(
        n_customers.alias("customers"),
        n_products.alias("products"),
        "order_lines", "orders", "first_order_date", "last_order_date", "total_revenue",
    )


DATASET_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS customers,
       (SELECT count(DISTINCT product_id) FROM products) AS products,
       count(DISTINCT order_item_id) AS order_lines,
       count(DISTINCT order_id) AS orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(quantity * unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
FROM l
"""


def product_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of different products bought in one order and the number of orders holding both.

    Each order is reduced to its set of distinct products. Every product of the set then
    meets those after it, one row at a time, so no row ever holds all pairs of a large order.
    """
    baskets = (
        distinct_lines(lines)
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
        .where(F.size("items") >= 2)
    )
    return (
        baskets.select("items", F.posexplode("items").alias("place", "product_a"))
        .select("product_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )


PRODUCT_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""


def format_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue as report text: grouped with a currency sign, and plain."""
    return monthly_revenue(lines).select(
        "order_month",
        format_money(F.col("total_revenue"), grouped=True).alias("money_text"),
        format_money(F.col("total_revenue"), grouped=False).alias("plain_text"),
    )


def new_vs_returning_monthly(lines: DataFrame) -> DataFrame:
    """Per month, buyers in their first buying month versus buyers who bought before.

    One row per (customer, month) first; the first month per customer is a
    window over that customer's months (a few dozen rows even for the hottest
    buyer), not over its lines.
    """
    active = lines.select("customer_id", month_label("order_date").alias("order_month")).distinct()
    first = active.withColumn(
        "first_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    return (
        first.groupBy("order_month")
        .agg(
            F.count_if(F.col("order_month") == F.col("first_month")).alias("new_customers"),
            F.count_if(F.col("order_month") > F.col("first_month")).alias("returning_customers"),
        )
        .orderBy("order_month")
    )


NEW_VS_RETURNING_MONTHLY_SQL = """
WITH a AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS order_month
           FROM order_lines),
     f AS (SELECT customer_id, min(order_month) AS first_month FROM a GROUP BY customer_id)
SELECT a.order_month,
       count(*) FILTER (WHERE a.order_month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE a.order_month > f.first_month) AS returning_customers
FROM a JOIN f USING (customer_id)
GROUP BY a.order_month ORDER BY 1
"""


def revenue_reconciliation(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """One row reconciling revenue across the monthly, customer, category and overall views.

    Each view is computed by its own query and summed; the gaps are explained
    by the revenue of lines whose customer or product is unknown. Sums over no
    priced lines are 0 here.
    """
    def total(df: DataFrame, col: str) -> Column:
        return df.select(F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)).scalar()

    flagged = with_missing_flag(distinct_lines(lines), customers, "customer_id", "customer_id", "no_c")
    flagged = with_missing_flag(flagged, products, "product_id", "product_id", "no_p").select(
        line_revenue().alias("rev"), "no_c", "no_p"
    )
    gaps = flagged.agg(
        F.coalesce(F.sum(F.when(F.col("no_c"), F.col("rev"))), F.lit(0)).cast(MONEY_SUM).alias("uc"),
        F.coalesce(F.sum(F.when(F.col("no_p"), F.col("rev"))), F.lit(0)).cast(MONEY_SUM).alias("up"),
    )
    by_month = total(monthly_revenue(lines), "total_revenue")
    by_customer = total(rfm_segments(customers, lines), "total_monetary_value")
    by_category = total(category_revenue(products, lines), "total_revenue")
    overall = total(dataset_summary(customers, products, lines), "total_revenue")
    out = gaps.select(
        by_month.alias("by_month"), by_customer.alias("by_customer"),
        by_category.alias("by_category"), overall.alias("total"),
        F.col("uc").alias("unknown_customer_revenue"), F.col("up").alias("unknown_product_revenue"),
    )
    return out.withColumn(
        "balanced",
        (F.col("by_month") == F.col("total"))
        & (F.col("by_customer") == F.col("total") - F.col("unknown_customer_revenue"))
        & (F.col("by_category") == F.col("total") - F.col("unknown_product_revenue")),
    )


REVENUE_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     f AS (SELECT quantity * unit_price_at_order AS rev,
                  customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS no_c,
                  product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS no_p
           FROM l),
     s AS (SELECT CAST(coalesce(sum(rev), 0) AS DECIMAL(31,2)) AS total,
                  CAST(coalesce(sum(rev) FILTER (WHERE no_c), 0) AS DECIMAL(31,2)) AS uc,
                  CAST(coalesce(sum(rev) FILTER (WHERE no_p), 0) AS DECIMAL(31,2)) AS up
           FROM f)
SELECT total AS by_month, CAST(total - uc AS DECIMAL(31,2)) AS by_customer,
       CAST(total - up AS DECIMAL(31,2)) AS by_category, total,
       uc AS unknown_customer_revenue, up AS unknown_product_revenue, true AS balanced
FROM s
"""


FORMAT_REVENUE_SQL = """
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS order_month,
                  CAST(sum(quantity * unit_price_at_order) AS DECIMAL(31,2)) AS r
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT order_month,
       CASE WHEN r < 0 THEN '-$' || format('{:,.2f}', -r) ELSE '$' || format('{:,.2f}', r) END
         AS money_text,
       CAST(r AS VARCHAR) AS plain_text
FROM m
"""
