"""What changed and when: versions of customer records, and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import line_revenue, month_label
from shoplens.operators.rows import distinct_by_key
from shoplens.plans.imports import (
    CUSTOMER_COLUMNS,
    IMPORT_CUSTOMER_FILES_SQL,
    UPSERT_ORDER_LINES_SQL,
    import_customer_files,
    upsert_order_lines,
)

REVENUE = "decimal(31,2)"


def customer_history(customers: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every version of each customer with its period, quarantined landed rows).

    Versions are the stored record, valid since ever, then the valid landed rows in order of
    arrival; of rows that arrived together the last file and row counts. A row that repeats the
    record before it starts no version. The current version has no ``valid_to``, and all
    current versions together are the customer table after the landings.
    """
    valid, quarantine = import_customer_files(landed)
    values = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    record = F.struct(*values).alias("record")
    arrived = valid.groupBy("customer_id", F.col("received_at").alias("valid_from")).agg(
        F.max_by(record, F.struct("file_name", "row_no")).alias("record"))
    stored = distinct_by_key(customers, "customer_id").select(
        "customer_id", F.lit(None).cast("timestamp").alias("valid_from"), record)
    in_order = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    first = F.row_number().over(in_order) == 1
    changed = stored.unionByName(arrived).withColumn(
        "starts", first | ~F.lag("record").over(in_order).eqNullSafe(F.col("record"))).where("starts")
    return changed.select(
        "customer_id", F.row_number().over(in_order).alias("version"), "record.*", "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to")), quarantine


CUSTOMER_HISTORY_SQL = f"""
WITH r AS (
  SELECT customer_id, NULL::TIMESTAMP AS valid_from, first_name, last_name, email, country, signup_date
  FROM (SELECT DISTINCT ON (customer_id) * FROM customers)
  UNION ALL
  SELECT customer_id, received_at, first_name, last_name, email, country, signup_date
  FROM ({IMPORT_CUSTOMER_FILES_SQL})
  QUALIFY row_number() OVER (PARTITION BY customer_id, received_at ORDER BY file_name DESC, row_no DESC) = 1),
v AS (
  SELECT *, row(first_name, last_name, email, country, signup_date) AS record FROM r
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
  QUALIFY lag(customer_id) OVER w IS NULL OR lag(record) OVER w IS DISTINCT FROM record)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, email, country,
       signup_date, valid_from, lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""


def revenue_restatement(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Monthly orders and revenue before and after the landed lines are merged, and why they differ.

    ``from_new_lines`` is the revenue of lines not stored before, ``from_corrections`` the change
    of stored ones; a line corrected into another month leaves the old one and joins the new.
    Both together explain the whole difference of every month. Missing prices add nothing.
    """
    nothing = F.lit(0).cast(REVENUE)
    worth = F.coalesce(line_revenue().cast(REVENUE), nothing)
    line = ["order_item_id", month_label("order_date").alias("order_month"), "order_id", worth.alias("revenue")]
    before = distinct_by_key(lines, "order_item_id").select(*line)
    after = upsert_order_lines(lines, landed)[0].select(*line).join(
        before.select("order_item_id", F.lit(True).alias("stored")), "order_item_id", "left")
    entries = before.select(
        "order_month", F.col("order_id").alias("order_before"), F.lit(None).cast("long").alias("order_after"),
        F.col("revenue").alias("before"), nothing.alias("after"), nothing.alias("new"),
    ).unionByName(after.select(
        "order_month", F.lit(None).cast("long").alias("order_before"), F.col("order_id").alias("order_after"),
        nothing.alias("before"), F.col("revenue").alias("after"),
        F.when(F.col("stored").isNull(), F.col("revenue")).otherwise(nothing).alias("new")))
    # Orders collapse to one row a month first, so the counts of distinct ones shuffle little.
    orders = entries.groupBy("order_month", "order_before", "order_after").agg(
        *[F.sum(c).alias(c) for c in ("before", "after", "new")])
    months = orders.groupBy("order_month").agg(
        F.count("order_before").alias("orders_before"), F.count("order_after").alias("orders_after"),
        *[F.sum(c).cast(REVENUE).alias(c) for c in ("before", "after", "new")])
    return months.select(
        "order_month", "orders_before", "orders_after", F.col("before").alias("revenue_before"),
        F.col("after").alias("revenue_after"), F.col("new").alias("from_new_lines"),
        (F.col("after") - F.col("before") - F.col("new")).cast(REVENUE).alias("from_corrections"))


REVENUE_RESTATEMENT_SQL = f"""
WITH b AS (SELECT strftime(order_date, '%Y-%m') AS order_month, order_item_id, order_id,
                  coalesce(quantity * unit_price_at_order, 0) AS revenue FROM (SELECT DISTINCT * FROM order_lines)),
     a AS (SELECT strftime(order_date, '%Y-%m') AS order_month, order_item_id, order_id,
                  coalesce(quantity * unit_price_at_order, 0) AS revenue FROM ({UPSERT_ORDER_LINES_SQL})),
     u AS (SELECT order_month, order_id AS ob, NULL AS oa, revenue AS rb, 0 AS ra, 0 AS fresh, -revenue AS corrected
           FROM b
           UNION ALL
           SELECT order_month, NULL, order_id, 0, revenue,
                  CASE WHEN order_item_id NOT IN (SELECT order_item_id FROM b) THEN revenue ELSE 0 END,
                  CASE WHEN order_item_id IN (SELECT order_item_id FROM b) THEN revenue ELSE 0 END
           FROM a)
SELECT order_month, count(DISTINCT ob) AS orders_before, count(DISTINCT oa) AS orders_after,
       CAST(sum(rb) AS DECIMAL(31,2)) AS revenue_before, CAST(sum(ra) AS DECIMAL(31,2)) AS revenue_after,
       CAST(sum(fresh) AS DECIMAL(31,2)) AS from_new_lines,
       CAST(sum(corrected) AS DECIMAL(31,2)) AS from_corrections
FROM u GROUP BY 1
"""
