"""Forecasts, recommendations, histories and campaign results on rows small enough to check by hand.

All customers, orders and landed files here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import shop
from shoplens.plans import campaigns, forecasts, history, recommendations
from shoplens.plans.imports import upsert_customers
from shoplens.schema import SCHEMAS
from shoplens.sources.tables import read_shop

AS_OF = dt.date(2025, 4, 1)


def test_forecast_beats_the_constant_one_and_ignores_later_lines(spark, data_root):
    tables = read_shop(spark, str(data_root / "sf0.1"))
    found = forecasts.repurchase_forecast(tables.customers, tables.order_lines, AS_OF)
    later = tables.order_lines.where((F.col("order_date") > F.lit(AS_OF)) & (
        F.col("order_date") <= F.lit(AS_OF + dt.timedelta(90)))).select("customer_id").distinct()
    judged = found.join(later.withColumn("y", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["y"])
    n, share, error = judged.agg(
        F.count("*"), F.avg("y"), F.avg((F.col("p_order") - F.col("y")) ** 2)).first()
    assert n >= 1000 and error <= 0.97 * share * (1 - share)
    earlier = tables.order_lines.where(F.col("order_date") <= F.lit(AS_OF))
    again = forecasts.repurchase_forecast(tables.customers, earlier, AS_OF)
    assert found.exceptAll(again).isEmpty() and again.exceptAll(found).isEmpty()


def test_forecast_without_a_lesson_is_one_half(spark):
    customers, _, lines = shop.frames(spark)
    found = forecasts.repurchase_forecast(customers, lines, dt.date(2023, 12, 1)).collect()
    assert [tuple(r) for r in found] == [(1, 0.5)]
    assert forecasts.repurchase_forecast(customers, lines, dt.date(2023, 1, 1)).collect() == []


def line(number, order, customer, product, date="2024-01-01", quantity=1, price="1.00"):
    return (number, order, customer, product, quantity, price and D(price), shop.d(date))


def test_candidates_are_not_shuffled(spark):
    customers, products, lines = shop.frames(spark)
    found = recommendations.product_recommendations(customers, products, lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")  # the last steps come first in a plan


def test_recommendations_by_hand(spark):
    # Five orders hold 1 with 2 and five 1 with 3; product 4 shares only four orders with 1.
    baskets = [(1, 2)] * 5 + [(1, 3)] * 5 + [(1, 4)] * 4
    rows = [line(2 * i + j, i, 2, p) for i, pair in enumerate(baskets) for j, p in enumerate(pair)]
    rows += [line(90, 90, 1, 1), line(91, 91, 3, 2), line(92, 92, 3, 3), line(93, 93, 4, 4), line(94, 94, 99, 1)]
    found = recommendations.product_recommendations(*shop.frames(spark, lines=rows)).collect()
    # Product 1 is in 15 orders, 2 and 3 in six each: affinity 5 / 16 both ways. Ties go to the smaller id.
    assert sorted(map(tuple, found)) == [
        (1, 1, 2, 1, 5 / 16), (1, 2, 3, 1, 5 / 16), (3, 1, 1, 2, 5 / 16)]


def test_history_ends_in_the_merged_table(spark, data_root):
    customers = spark.read.parquet(str(data_root / "odd/customers.parquet"))
    landed = spark.read.parquet(str(data_root / "odd/customer_imports.parquet"))
    current = history.customer_history(customers, landed)[0].where("valid_to is null")
    merged = upsert_customers(customers, landed)[0]
    assert sorted(map(str, current.select(*merged.columns).collect())) == sorted(map(str, merged.collect()))


def test_repeated_values_start_no_version(spark):
    landed = [
        (f"{day}.csv", row, dt.datetime(2025, 7, day), "1", "Ada", name, "ada@example.com", "Chile", "2023-01-10")
        for day, row, name in [(1, 1, "Moss"), (2, 1, "Lee"), (2, 2, "Ray"), (3, 1, "Ray"), (4, 1, "Moss")]]
    versions, rejected = history.customer_history(
        shop.frames(spark)[0].where("customer_id = 1"), spark.createDataFrame(landed, SCHEMAS["customer_imports"]))
    found = [(r.version, r.last_name, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day)
             for r in versions.orderBy("version").collect()]
    assert found == [(1, "Moss", None, 2), (2, "Ray", 2, 4), (3, "Moss", 4, None)]
    assert rejected.isEmpty()


def test_restated_revenue_is_explained_in_both_months(spark):
    landed = [("a.csv", i, dt.datetime(2025, 7, 1), *map(str, row)) for i, row in enumerate([
        (8, 1007, 2, 3, 3, "4.75", "2024-03-05"),   # moved from February to March
        (12, 1011, 5, 3, 4, "4.99", "2024-06-30"),  # two more pieces
        (50, 2000, 1, 1, 1, "60.00", "2024-06-01")])]
    found = {r.order_month: tuple(r)[1:] for r in history.revenue_restatement(
        shop.frames(spark)[2], spark.createDataFrame(landed, SCHEMAS["line_imports"])).collect()}
    zero = D("0.00")
    assert found["2024-02"] == (1, 0, D("14.25"), zero, zero, D("-14.25"))
    assert found["2024-03"] == (2, 3, D("40.00"), D("54.25"), zero, D("14.25"))
    assert found["2024-06"] == (1, 2, D("9.98"), D("79.96"), D("60.00"), D("9.98"))
    assert all(before + new + corrected == after for _, _, before, after, new, corrected in found.values())


def test_campaign_periods_include_their_last_days(spark):
    rows = [line(1, 1, 1, 1, "2024-01-01", price="100.00"), line(2, 2, 1, 1, "2024-01-02", price="7.00"),
            line(3, 3, 1, 1, "2024-01-31", price=None), line(4, 4, 1, 1, "2024-02-01", price="5.00"),
            line(5, 5, 1, 1, "2024-03-01", quantity=-1, price="2.00"), line(6, 6, 1, 1, "2024-03-02", price="9.00"),
            line(7, 7, 2, 1, "2024-01-31", price="1.00"), line(8, 8, 2, 1, "2024-03-02", price="1.00")]
    everyone = ["VIP", "Loyal", "Churned", "At Risk", "New / Low Engagement"]
    requests = spark.createDataFrame(
        [(1, "all", "mail", shop.d("2024-01-31"), everyone, None),
         (2, "none", "mail", shop.d("2024-01-31"), ["Dormant"], None)], SCHEMAS["campaigns"])
    customers, _, lines = shop.frames(spark, lines=rows)
    found = {r.campaign_id: tuple(r)[1:] for r in campaigns.campaign_results(requests, customers, lines).collect()}
    # Before: 2 to 31 January; after: 1 February to 1 March.
    assert found == {1: (2, 1, pytest.approx(0.5), D("8.00"), D("3.00")), 2: (0, 0, None, D("0.00"), D("0.00"))}
