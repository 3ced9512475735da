"""Who orders again and how much will be sold, learned from how earlier periods went on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.rows import distinct_lines

#: Days of recent history in which a buyer's order days are counted.
RECENT_DAYS = 360
#: A group's share counts as much as this many customers of the wider group around it.
PRIOR_CUSTOMERS = 20.0


def _habits(days: DataFrame, until: dt.date) -> tuple[Column, Column]:
    """(how often, how long ago) a customer ordered up to ``until``, both on a doubling scale."""
    date = F.col("order_date")
    known = date <= F.lit(until)
    recent = F.count_if(known & (date > F.lit(until - dt.timedelta(RECENT_DAYS))))
    last = F.max(F.when(known, date))
    return F.floor(F.log2(recent + 1) * 2), F.floor(F.log2(F.datediff(F.lit(until), last) + 1))


def repurchase_forecast(customers: DataFrame, lines: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """(customer_id, p_order): the chance that a buyer orders in the ``days`` days after ``as_of``.

    Covers the known customers with an order up to ``as_of``; later lines are never looked at.
    The last ``days`` days before ``as_of`` serve as the lesson: of customers who had ordered as
    often and as recently when they began, this share ordered during them. Small groups lean on
    all customers who ordered as often, those on everybody. Without any earlier buyer all
    chances are one half.

    Lines first shrink to one row per customer and day, so a hot buyer is combined before the
    shuffle. The groups are a small table whatever the number of customers.
    """
    began = as_of - dt.timedelta(days)
    ordered = lines.where(F.col("order_date") <= F.lit(as_of)).select("customer_id", "order_date").distinct()
    often, ago = _habits(ordered, as_of)
    often_then, ago_then = _habits(ordered, began)
    buyers = ordered.groupBy("customer_id").agg(
        often.alias("often"), ago.alias("ago"), often_then.alias("often_then"), ago_then.alias("ago_then"),
        F.max((F.col("order_date") > F.lit(began)).cast("double")).alias("again"),
    ).join(customers.select("customer_id").distinct(), "customer_id")

    lesson = buyers.where("ago_then is not null").groupBy(
        F.col("often_then").alias("often"), F.col("ago_then").alias("ago")).agg(
        F.sum("again").alias("again"), F.count("*").alias("n"))
    everybody = lesson.agg(((F.coalesce(F.sum("again"), F.lit(0.0)) + 1) / (
        F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("overall"))

    def share(wider: str) -> Column:
        return (F.col("again") + PRIOR_CUSTOMERS * F.col(wider)) / (F.col("n") + PRIOR_CUSTOMERS)

    by_often = lesson.groupBy("often").agg(F.sum("again").alias("again"), F.sum("n").alias("n")).join(
        F.broadcast(everybody)).select("often", share("overall").alias("as_often"))
    groups = lesson.join(by_often, "often").select("often", "ago", share("as_often").alias("as_recent"))
    return (
        buyers.select("customer_id", "often", "ago")
        .join(F.broadcast(groups), ["often", "ago"], "left").join(F.broadcast(by_often), "often", "left")
        .join(F.broadcast(everybody))
        .select("customer_id", F.coalesce("as_recent", "as_often", "overall").alias("p_order"))
    )


#: Periods of history behind a demand forecast; with four-week periods one year, so seasons even out.
DEMAND_PERIODS = 13
#: Chance that the advised stock covers the demand.
STOCK_SERVICE = 0.9


def product_demand_forecast(products: DataFrame, lines: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """(product_id, expected_units, stock_level) for the ``days`` days after ``as_of``.

    ``expected_units`` is a product's mean over the last ``DEMAND_PERIODS`` periods of that length,
    or over as many as the shop has sold in; returns subtract, and it is never negative. How far
    demand strays from such a mean is learned by forecasting the latest period from those before
    it: ``stock_level`` adds the margin, in proportion to the root of the expected units, that
    would have covered nine of ten products then. Lines after ``as_of`` are never looked at.
    Without earlier periods there is no margin.
    """
    period = F.floor(F.datediff(F.lit(as_of), "order_date") / days).cast("int")
    known = distinct_lines(lines.where(F.col("order_date") <= F.lit(as_of))).select(
        "product_id", "quantity", period.alias("period")).where(F.col("period") < DEMAND_PERIODS)
    periods = F.broadcast(known.agg((F.coalesce(F.max("period"), F.lit(0)) + 1).alias("periods")))
    latest = F.col("period") == 0
    sold = known.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.when(latest, F.col("quantity"))).alias("latest"))
    history = products.select("product_id").distinct().join(sold, "product_id", "left").fillna(0).join(periods)

    def mean(units: Column, count: Column) -> Column:
        return F.greatest(units / F.greatest(count, F.lit(1)), F.lit(0.0))

    expected = mean(F.col("units"), F.col("periods"))
    before = mean(F.col("units") - F.col("latest"), F.col("periods") - 1)
    strayed = F.when(F.col("periods") > 1, (F.col("latest") - before) / F.sqrt(before + 1))
    margin = history.agg(
        F.greatest(F.coalesce(F.percentile_approx(strayed, STOCK_SERVICE, 10_000), F.lit(0.0)), F.lit(0.0)).alias("margin"))
    return history.join(F.broadcast(margin)).select(
        "product_id", expected.alias("expected_units"),
        (expected + F.col("margin") * F.sqrt(expected + 1)).alias("stock_level"))
