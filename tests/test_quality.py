"""Each check finds its planted fault in the twelve-line shop, and nothing on the clean shop."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shop import CUSTOMER_ROWS, LINE_ROWS, PRODUCT_ROWS, frames
from shoplens.plans import imports, quality, storage
from shoplens.schema import CUSTOMER_IMPORTS, LINE_IMPORTS


def tables(spark, **kw):
    c, p, l = frames(spark, **kw)
    return {"customers": c, "products": p, "order_lines": l}


def test_clean_shop_passes(spark):
    t = tables(spark)
    assert all(r.null_count == 0 for r in quality.check_not_null(t).collect())
    assert quality.check_not_null(t).count() == 17
    assert quality.check_primary_key(t).count() == 0
    assert quality.check_unique_email(t["customers"]).count() == 0
    assert quality.check_foreign_keys(t["customers"], t["products"], t["order_lines"]).count() == 0
    assert quality.check_lengths(t["customers"], t["products"]).count() == 0
    assert quality.check_order_consistency(t["order_lines"]).count() == 0
    assert quality.check_signup_before_order(t["customers"], t["order_lines"]).count() == 0
    report = quality.data_quality_report(t["customers"], t["products"], t["order_lines"]).collect()
    assert len(report) == 18 and all(r.violations == 0 for r in report)


def test_null_country(spark):
    rows = [r if r[0] != 6 else r[:4] + (None,) + r[5:] for r in CUSTOMER_ROWS]
    got = {(r.table_name, r.column_name): r.null_count for r in quality.check_not_null(tables(spark, customers=rows)).collect()}
    assert got[("customers", "country")] == 1 and sum(got.values()) == 1


def test_repeated_product(spark):
    rows = PRODUCT_ROWS + [PRODUCT_ROWS[2]]
    got = quality.check_primary_key(tables(spark, products=rows)).collect()
    assert [(r.table_name, r.key_value, r.row_count, r.distinct_rows) for r in got] == [("products", 3, 2, 1)]


def test_conflicting_and_null_keys(spark):
    rows = PRODUCT_ROWS + [(3, "Note Pad", "Paper", D("5.99")), (None, "X", "Y", D("1.00"))]
    got = {(r.key_value, r.row_count, r.distinct_rows) for r in quality.check_primary_key(tables(spark, products=rows)).collect()}
    assert got == {(3, 2, 2), (None, 1, 1)}


def test_email_in_other_case(spark):
    rows = CUSTOMER_ROWS + [(7, "Ada", "Moss", "ADA@example.com", "Chile", dt.date(2023, 7, 1))]
    (row,) = quality.check_unique_email(tables(spark, customers=rows)["customers"]).collect()
    assert row.email == "ADA@example.com" and row.customer_count == 2 and row.customer_ids == [1, 7]


def test_email_with_accent_and_padding(spark):
    rows = CUSTOMER_ROWS + [
        (7, "Ada", "Moss", "adá@example.com", "Chile", dt.date(2023, 7, 1)),
        (8, "Ada", "Moss", " ada@example.com", "Chile", dt.date(2023, 7, 1)),
    ]
    got = quality.check_unique_email(tables(spark, customers=rows)["customers"]).collect()
    assert [(r.customer_count, r.customer_ids) for r in got] == [(2, [1, 7])]


def test_orphan_lines(spark):
    rows = LINE_ROWS + [(13, 1012, 99, 1, 1, D("1.00"), dt.date(2024, 1, 2)),
                        (14, 1013, 1, 99, 1, D("1.00"), dt.date(2024, 1, 2)),
                        (15, 1014, 98, 98, 1, D("1.00"), dt.date(2024, 1, 2))]
    t = tables(spark, lines=rows)
    got = sorted((r.order_item_id, r.missing) for r in quality.check_foreign_keys(t["customers"], t["products"], t["order_lines"]).collect())
    assert got == [(13, "customer"), (14, "product"), (15, "both")]
    kept = quality.filter_valid_references(t["customers"], t["products"], t["order_lines"])
    assert kept.count() == 12


def test_over_length_text(spark):
    rows = [r if r[0] != 2 else (2, "B" * 51) + r[2:] for r in CUSTOMER_ROWS]
    products = PRODUCT_ROWS + [(5, "Lamp – " + "x" * 100, "Home", D("1.00"))]
    t = tables(spark, customers=rows, products=products)
    got = sorted(tuple(r) for r in quality.check_lengths(t["customers"], t["products"]).collect())
    assert got == [("customers", 2, "first_name", 51, 50), ("products", 5, "product_name", 107, 100)]
    clipped = quality.clip_text_to_schema(t["customers"]).where("customer_id = 2").first()
    assert clipped.first_name == "B" * 50


def test_bad_landed_fields(spark):
    # made-up landed rows with a too-large price and an impossible date
    rows = [
        ("site01/a.csv", 1, dt.datetime(2025, 7, 1, 1), "1", "1", "1", "1", "2", "123456789.12", "2024-01-01"),
        ("site01/a.csv", 2, dt.datetime(2025, 7, 1, 1), "2", "1", "1", "1", "2", "1.00", "2024-02-30"),
        ("site01/a.csv", 3, dt.datetime(2025, 7, 1, 1), " 3 ", "1", "1", "1", "-2", "19.9", " 2024-02-29 "),
    ]
    valid, quarantine = imports.import_line_files(spark.createDataFrame(rows, LINE_IMPORTS))
    assert [r.row_no for r in valid.collect()] == [3]
    bad = {r.row_no: r.failed_columns for r in quarantine.collect()}
    assert bad == {1: ["unit_price_at_order"], 2: ["order_date"]}


def test_long_landed_name(spark):
    # made-up landed customer rows: an over-long first name and a NULL marker
    rows = [
        ("site01/c.csv", 1, dt.datetime(2025, 7, 1), "7", "A" * 51, "Moss", "a@x.test", "Chile", "2024-01-01"),
        ("site01/c.csv", 2, dt.datetime(2025, 7, 1), "8", " Bo ", "null", "b@x.test", "Peru", "2024-01-01"),
        ("site01/c.csv", 3, dt.datetime(2025, 7, 1), "9", " Cy ", "Park", " c@x.test ", "Peru", "2024-01-01"),
    ]
    valid, quarantine = imports.import_customer_files(spark.createDataFrame(rows, CUSTOMER_IMPORTS))
    assert [(r.customer_id, r.first_name, r.email) for r in valid.collect()] == [(9, "Cy", "c@x.test")]
    assert {r.row_no: r.failed_columns for r in quarantine.collect()} == {1: ["first_name"], 2: ["last_name"]}


def test_inconsistent_orders(spark):
    for extra in [(13, 1006, 3, 2, 1, D("1.00"), dt.date(2024, 1, 15)),
                  (13, 1006, 2, 2, 1, D("1.00"), dt.date(2024, 1, 16)),
                  (13, 1006, 2, 3, 1, D("1.00"), dt.date(2024, 1, 15))]:
        got = quality.check_order_consistency(tables(spark, lines=LINE_ROWS + [extra])["order_lines"]).collect()
        assert [r.order_id for r in got] == [1006]


def test_basket_keeps_first_line(spark):
    extra = (13, 1006, 2, 3, 5, D("1.00"), dt.date(2024, 1, 15))
    kept = quality.dedupe_basket_lines(tables(spark, lines=LINE_ROWS + [extra])["order_lines"])
    assert sorted(r.order_item_id for r in kept.collect()) == list(range(1, 13))


def test_dedupe_products_keeps_smallest_id(spark):
    products = PRODUCT_ROWS + [(9, "Steel Flask", "Kitchen", D("1.00")), (8, "Steel Flask", None, D("1.00")),
                               (7, "Steel Flask", None, D("2.00"))]
    got = sorted(r.product_id for r in quality.dedupe_products(tables(spark, products=products)["products"]).collect())
    assert got == [1, 2, 3, 4, 7]


def test_signup_after_first_order(spark):
    rows = [r if r[0] != 1 else r[:5] + (dt.date(2023, 12, 1),) for r in CUSTOMER_ROWS]
    got = quality.check_signup_before_order(*[tables(spark, customers=rows)[k] for k in ("customers", "order_lines")]).collect()
    assert [(r.customer_id, r.days_early) for r in got] == [(1, 26)]


def test_reload_refuses_dirty_and_writes_clean(spark, tmp_path):
    ns = "shop_reload_test"
    storage.create_shop_schema(spark, ns, str(tmp_path / "ns"))
    dirty = tables(spark, lines=LINE_ROWS + [(13, 1012, 99, 1, 1, D("1.00"), dt.date(2024, 1, 2))])
    got = {r.table_name: r for r in storage.reload_shop_tables(spark, ns, dirty).collect()}
    assert got["order_lines"].violations == 1 and not got["order_lines"].written
    assert spark.table(f"{ns}.order_lines").count() == 0
    clean = tables(spark)
    for _ in range(2):
        got = {r.table_name: r for r in storage.reload_shop_tables(spark, ns, clean).collect()}
        assert all(r.written and r.violations == 0 for r in got.values())
        assert spark.table(f"{ns}.order_lines").count() == 12
        assert spark.table(f"{ns}.customers").count() == 6


def test_create_schema_is_repeatable(spark, tmp_path):
    a = storage.create_shop_schema(spark, "shop_schema_test", str(tmp_path / "ns")).collect()
    b = storage.create_shop_schema(spark, "shop_schema_test", str(tmp_path / "ns")).collect()
    assert a == b and len(a) == 17
    assert ("order_lines", "unit_price_at_order", "decimal(10,2)", 6) in [tuple(r) for r in a]
    assert spark.table("shop_schema_test.order_lines").count() == 0


def test_emails_ignore_case_and_accents_only(spark):
    # addresses made up for the test
    emails = ["José@x.org", "JOSE\u0301@X.ORG", "jose@x.org", "søren@x.org", "soren@x.org", "æ@x.org", "ae@x.org", None]
    rows = spark.createDataFrame(list(enumerate(emails)), "id int, email string")
    keys = [r[0] for r in rows.orderBy("id").select(quality.email_match_key("email")).collect()]
    assert keys[0] == keys[1] == keys[2]
    assert len(set(keys[2:])) == 6


def test_report_shuffles_the_lines_once(spark):
    report = quality.data_quality_report(*frames(spark))
    assert report.count() == 18
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(order_id" in line]
    assert len([line for line in shuffles if "ReusedExchange" not in line]) == 1
