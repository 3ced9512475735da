"""Physical plans: no Python evaluation, raw lines combined before one shuffle, pruned scans."""

import datetime as dt
import re

import pytest

from shoplens.operators.rows import with_missing_flag
from shoplens.plans import quality, retention, sales, sketches, stand_in
from shoplens.sources.tables import read_shop

AS_OF = dt.date(2025, 7, 1)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return read_shop(spark, str(data_root / "sf0.01"))


def builders(shop):
    c, p, l = shop.customers, shop.products, shop.order_lines
    return {
        "monthly_revenue": sales.monthly_revenue(l),
        "rfm_segments": retention.rfm_segments(c, l, AS_OF),
        "category_revenue": sales.category_revenue(p, l),
        "monthly_category_revenue": sales.monthly_category_revenue(p, l),
        "country_revenue": sales.country_revenue(c, l),
        "product_pairs": sales.product_pairs(l),
        "monthly_segment_snapshots": retention.monthly_segment_snapshots(c, l),
        "check_foreign_keys": quality.check_foreign_keys(c, p, l),
        "check_unique_email": quality.check_unique_email(c),
        "approx_monthly_buyers": sketches.approx_monthly_buyers(l),
        "assign_basket_sizes": stand_in.assign_basket_sizes(l, 1),
    }


def test_no_python_in_plans(shop):
    # Spark has no expression that drops accents but keeps letters such as ø
    queries = {name: df for name, df in builders(shop).items() if name != "check_unique_email"}
    for name, df in queries.items():
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_lines_combine_before_their_one_shuffle(shop):
    # copies collapse map-side before the one exchange of line rows, and any
    # exchange keyed by order_id alone moves partial aggregates, so a hot order
    # never lands in one task
    child = r"[^\n]*\n[\s:|]*\+- (?:Object)?HashAggregate\(keys=\[{keys}\], functions=\[partial_"
    dedupe = r"Exchange hashpartitioning\(order_id#\d+L?, order_item_id#\d+L?, \d+\)" + child.format(
        keys=r"order_id#\d+L?, order_item_id#\d+L?")
    by_order = r"Exchange hashpartitioning\(order_id#\d+L?, \d+\)"
    for name in ("monthly_revenue", "rfm_segments", "product_pairs"):
        text = plan_text(builders(shop)[name])
        assert "REPARTITION_BY_COL" not in text, name
        assert len(re.findall(dedupe, text)) == 1, name
        combined = re.findall(by_order + child.format(keys=r"order_id#\d+L?"), text)
        assert len(re.findall(by_order, text)) == len(combined), name


def test_scans_are_pruned_and_filtered(spark, shop):
    text = plan_text(sales.trailing_year_lines(shop.order_lines, AS_OF))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text
    text = plan_text(sales.monthly_revenue(shop.order_lines))
    assert "customer_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_hot_products_spread_when_lines_are_shuffled(spark, shop):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (sales.enrich_lines_with_products(shop.products, shop.order_lines),
                   sales.order_price_vs_catalog(shop.products, shop.order_lines)):
            text = plan_text(df)
            assert "BroadcastHashJoin" not in text
            assert re.search(r"Exchange hashpartitioning\(product_id#\d+L?, __part#\d+", text)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_missing_flag_counts_null_keys_as_absent(spark):
    rows = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "order_item_id int, product_id int")
    known = spark.createDataFrame([(10,), (10,), (None,)], "product_id int")
    flagged = with_missing_flag(rows, known, "product_id", "product_id", "missing")
    assert sorted((r.order_item_id, r.missing) for r in flagged.collect()) == [
        (1, False), (2, True), (3, True)]
