"""Loading sound rows, masked copies, merged customers and demand forecasts.

All names, emails and orders that a test adds are made up for it.
"""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

import shop
from shoplens import jobs
from shoplens.plans import forecasts, identity, imports, masking, quality, storage
from shoplens.schema import SCHEMAS, SHOP_TABLES
from shoplens.sources.catalog import create_namespace
from shoplens.sources.tables import read_shop, read_table


def test_only_sound_rows_are_loaded(spark, tmp_path):
    customers = shop.CUSTOMER_ROWS + [
        (7, "Al", "Ray", "ÁDA@example.com", "Peru", shop.d("2023-01-01")),  # the email of customer 1
        (0, "A" * 51, "Ray", "bo@example.com", "Peru", shop.d("2023-01-01")),  # too long, so 2 keeps the email
        (8, "Jo", "Ray", "jo@example.com", None, shop.d("2023-01-01"))]
    products = shop.PRODUCT_ROWS + [(5, "Cup", None, D("1.00"))]
    lines = shop.LINE_ROWS + [
        (20 + i, 1, customer, product, 1, price, shop.d("2024-01-01"))
        for i, (customer, product, price) in enumerate(
            [(7, 1, D("1.00")), (1, 5, D("1.00")), (7, 5, None), (99, 5, D("1.00"))])]
    tables = dict(zip(SHOP_TABLES, shop.frames(spark, customers, products, lines + lines[:1])))
    create_namespace(spark, "sound_rows", str(tmp_path))
    for _ in range(2):
        rejected = storage.load_valid_shop_rows(spark, "sound_rows", tables)
        assert {tuple(r) for r in rejected.collect()} == {
            ("customers", 7, "email"), ("customers", 0, "length"), ("customers", 8, "null"), ("products", 5, "null"),
            ("order_lines", 20, "customer"), ("order_lines", 21, "product"), ("order_lines", 22, "null"),
            ("order_lines", 23, "customer")}
        loaded = {t: spark.table(f"sound_rows.{t}") for t in SHOP_TABLES}
        for t, rows in (("customers", customers), ("products", products), ("order_lines", lines)):
            both = loaded[t].unionByName(spark.table(f"sound_rows.{t}_rejected").drop("reason"))
            assert sorted(map(str, both.collect())) == sorted(
                map(str, spark.createDataFrame(rows, SCHEMAS[t]).collect()))
        assert quality.check_foreign_keys(*loaded.values()).isEmpty()


def test_masked_customers_keep_what_repeats(spark):
    rows = shop.CUSTOMER_ROWS + [(7, "di", "Vale ", "DI@example.com", "Peru", shop.d("2023-01-01"))]
    customers = shop.frames(spark, rows)[0]
    masked = {r.customer_id: r for r in masking.masked_customers(customers.union(customers), "a").collect()}
    other = {r.customer_id: r for r in masking.masked_customers(customers, "b").collect()}
    assert len(masked) == len(rows)
    for column, longest in (("first_name", 50), ("last_name", 50), ("email", 100)):
        at = customers.columns.index(column)
        pairs = {(row[at], masked[row[0]][column]) for row in rows}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all(0 < len(new) <= longest and new != old for old, new in pairs)
        assert not {b for _, b in pairs} & {r[column] for r in other.values()}
    assert all(r.email.endswith("@example.com") for r in masked.values())
    assert all((masked[r[0]].country, masked[r[0]].signup_date) == r[4:] for r in rows)


def test_merged_customers_keep_all_revenue(spark, data_root):
    folder = str(data_root / "odd")
    people = jobs.merge_duplicate_customers_job(spark, folder)
    tables = read_shop(spark, folder)
    customers, _ = imports.upsert_customers(tables.customers, read_table(spark, folder, "customer_imports"))
    lines, _ = imports.upsert_order_lines(tables.order_lines, read_table(spark, folder, "line_imports"))
    assert people.agg(F.sum("records")).first()[0] == customers.count()
    known = lines.join(customers, "customer_id", "left_semi")
    assert people.agg(F.sum("total_revenue")).first()[0] == known.agg(
        F.sum(F.col("quantity") * F.col("unit_price_at_order"))).first()[0]


def test_people_are_linked_by_email_but_not_by_blank_ones(spark):
    rows = [(i, "Di", "Vale", email, "Peru", shop.d("2023-01-01")) for i, email in enumerate(
        ["x@example.com", " ", "", "X@example.com ", "y@example.com"], start=1)]
    landed = [("a.csv", 1, dt.datetime(2025, 7, 1), "5", "Di", "Vale", "x@example.com", "Peru", "2023-01-01")]
    lines = [(1, 1, 4, 1, 2, D("3.00"), shop.d("2024-01-01")), (2, 1, 1, 2, 1, None, shop.d("2024-01-01")),
             (3, 2, 99, 2, 1, D("1.00"), shop.d("2024-01-01"))]
    customers, _, lines = shop.frames(spark, rows, lines=lines)
    people = identity.merged_people(customers, spark.createDataFrame(landed, SCHEMAS["customer_imports"]))
    moved = identity.move_lines(lines, people)
    assert sorted((r.order_item_id, r.customer_id) for r in moved.collect()) == [(1, 1), (2, 1), (3, 99)]
    found = identity.people_with_orders(customers, people, moved).collect()
    assert sorted((r.customer_id, r.records, r.total_orders, r.total_revenue) for r in found) == [
        (1, 3, 1, D("6.00")), (2, 1, 0, D("0.00")), (3, 1, 0, D("0.00"))]


def test_merged_people_are_not_broadcast(spark):
    customers, _, lines = shop.frames(spark)
    people = customers.selectExpr("customer_id", "customer_id as kept_id")
    found = identity.people_with_orders(customers, people, lines)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_suspect_orders_are_counted_by_kind(spark):
    _, _, lines = shop.frames(spark)
    plan = quality.check_order_consistency(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.index("LeftSemi")  # the last steps come first in a plan


def test_demand_forecast_beats_repeating_the_last_period(spark, data_root):
    tables, as_of = read_shop(spark, str(data_root / "sf0.1")), dt.date(2025, 4, 1)
    found = forecasts.product_demand_forecast(tables.products, tables.order_lines, as_of).cache()

    def units(first, last):
        dated = F.col("order_date").between(F.lit(as_of + dt.timedelta(first)), F.lit(as_of + dt.timedelta(last)))
        return tables.order_lines.distinct().where(dated).groupBy("product_id").agg(F.sum("quantity").alias("n"))

    judged = found.join(units(1, 28).withColumnRenamed("n", "demand"), "product_id", "left").join(
        units(-27, 0).withColumnRenamed("n", "last"), "product_id", "left").fillna(0)
    error, plain, covered = judged.agg(
        F.sum(F.abs(F.col("expected_units") - F.col("demand"))), F.sum(F.abs(F.col("last") - F.col("demand"))),
        F.avg((F.col("stock_level") >= F.col("demand")).cast("double"))).first()
    assert error <= 0.9 * plain and 0.8 <= covered <= 0.97
    assert found.where("expected_units < 0 or stock_level < expected_units").isEmpty()
    earlier = tables.order_lines.where(F.col("order_date") <= F.lit(as_of))
    again = forecasts.product_demand_forecast(tables.products, earlier, as_of)
    assert found.exceptAll(again).isEmpty() and found.count() == again.count()


def test_demand_forecast_without_history(spark):
    _, products, lines = shop.frames(spark)
    found = forecasts.product_demand_forecast(products, lines, dt.date(2020, 1, 1)).collect()
    assert sorted(map(tuple, found)) == [(i, 0.0, 0.0) for i in range(1, 5)]
