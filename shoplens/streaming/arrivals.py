"""What landed order lines mean the moment they arrive: held lines and new VIPs.

Both build on the committed rows of a landing stream (``shoplens.streaming.landing``). The rows
carry the time of their arrival, so the outcome does not depend on how they fell into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import line_revenue
from shoplens.functions.segments import STANDARD, Thresholds
from shoplens.operators.rows import distinct_by_key, distinct_lines, spread_join
from shoplens.sources.versions import new_attempt, read_committed, write_attempt


def held_lines(customers: DataFrame, lines: DataFrame, landed_customers: DataFrame) -> DataFrame:
    """Every valid landed line row with ``released_at``, the time from which its customer is known.

    Stored customers are known from the start, others from the first valid row that landed for
    them. ``released_at`` is null while the customer is unknown: such a line stays held, for as
    long as it takes.
    """
    stored = customers.select("customer_id", F.lit("0001-01-01").cast("timestamp").alias("known_at"))
    known = stored.unionByName(landed_customers.select("customer_id", F.col("received_at").alias("known_at")))
    known = known.groupBy("customer_id").agg(F.min("known_at").alias("known_at"))
    rows = distinct_by_key(lines, ["file_name", "row_no"])
    released = F.when(F.col("known_at").isNotNull(), F.greatest("received_at", "known_at"))
    return spread_join(rows, known, "customer_id", how="left").withColumn("released_at", released)


def _changes(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """(customer_id, order_id, at, lines, revenue): what each arrival adds to or takes from an order.

    A version of a line counts from its arrival until the next one replaces it. ``at`` is null
    for stored lines, which stand before any arrival.
    """
    columns = ["order_item_id", "customer_id", "order_id", "revenue"]
    first = distinct_lines(stored).withColumn("revenue", line_revenue()).select(
        *columns, F.lit(None).cast("timestamp").alias("at"))
    version = F.max_by(F.struct("customer_id", "order_id", "revenue"), F.struct("file_name", "row_no"))
    later = landed.withColumn("revenue", line_revenue()).groupBy(
        "order_item_id", F.col("received_at").alias("at")).agg(version.alias("v")).select(
        "order_item_id", "v.*", "at")
    until = F.lead("at").over(Window.partitionBy("order_item_id").orderBy(F.col("at").asc_nulls_first()))
    versions = first.unionByName(later).withColumn("until", until)
    added = versions.select("customer_id", "order_id", "at", F.lit(1).alias("lines"), "revenue")
    taken = versions.where("until is not null").select(
        "customer_id", "order_id", F.col("until").alias("at"), F.lit(-1).alias("lines"), (-F.col("revenue")).alias("revenue"))
    return added.unionByName(taken).groupBy("customer_id", "order_id", "at").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def new_vips(stored: DataFrame, landed: DataFrame, limits: Thresholds = STANDARD) -> DataFrame:
    """Customers whom landed lines first made a VIP, with the time and their figures at that time.

    Changes shrink to one row per order and arrival, then per customer and arrival, before
    anything is put in order: a customer has at most one row per arrival, however many lines.
    """
    in_time = F.col("at").asc_nulls_first()
    so_far = F.sum("lines").over(Window.partitionBy("customer_id", "order_id").orderBy(in_time))
    open_orders = (so_far > 0).cast("int") - (so_far - F.col("lines") > 0).cast("int")
    steps = _changes(stored, landed).withColumn("orders", open_orders).groupBy("customer_id", "at").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    running = Window.partitionBy("customer_id").orderBy(in_time)
    standing = steps.select(
        "customer_id", "at", F.sum("orders").over(running).alias("order_frequency"),
        F.sum("revenue").over(running).cast("decimal(31,2)").alias("total_monetary_value"))
    reached = (F.col("order_frequency") >= limits.vip_orders) & (
        F.col("total_monetary_value") >= F.lit(limits.vip_spend))
    first = F.min(F.struct(F.col("at").alias("vip_since"), "order_frequency", "total_monetary_value"))
    # Nulls come first, so a customer who was a VIP before any arrival has no time.
    return standing.where(reached).groupBy("customer_id").agg(first.alias("first")).select(
        "customer_id", "first.*").where("vip_since is not null")


def report_once(spark: SparkSession, found: DataFrame, folder: str) -> DataFrame:
    """Add the customers of ``found`` that ``folder`` does not list yet; everything listed so far."""
    before = read_committed(spark, folder, "report")
    fresh = found if before is None else found.join(before, "customer_id", "left_anti")
    write_attempt(fresh, folder, "report", new_attempt())
    return read_committed(spark, folder, "report").select(*found.columns)
