"""Hand-computed results on the twelve-line shop."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shop import AS_OF, LINE_ROWS, frames
from shoplens.functions.segments import Thresholds, segment_label
from shoplens.plans import retention, sales
from shoplens.schema import ORDER_LINES


@pytest.fixture(scope="module")
def shop(spark):
    return frames(spark)


def test_monthly_revenue(shop):
    _, _, lines = shop
    got = [tuple(r) for r in sales.monthly_revenue(lines).collect()]
    assert got == [
        ("2023-11", 1, D("60.00")),
        ("2023-12", 2, D("120.00")),
        ("2024-01", 3, D("162.99")),
        ("2024-02", 1, D("14.25")),
        ("2024-03", 2, D("40.00")),
        ("2024-05", 1, D("20.00")),
        ("2024-06", 1, D("9.98")),
    ]


def test_rfm_segments(shop):
    customers, _, lines = shop
    got = [tuple(r) for r in retention.rfm_segments(customers, lines, AS_OF).collect()]
    assert got == [
        (1, "Ada Moss", 167, 5, D("300.00"), "VIP"),
        (2, "Bo O'Neil", 60, 3, D("77.24"), "Loyal"),
        (3, "Cy Park", 121, 1, D("20.00"), "Churned"),
        (4, "Di Vale", 120, 1, D("20.00"), "At Risk"),
        (5, "Di Vale", 0, 1, D("9.98"), "New / Low Engagement"),
    ]


def test_top_products(shop):
    _, products, lines = shop
    got = [tuple(r) for r in sales.top_products(products, lines, 10).collect()]
    assert got == [
        (1, "Steel Flask", "Kitchen", 5, D("300.00")),
        (2, "Steel Flask", "Outdoors", 5, D("98.00")),
        (3, "Note Pad", "Paper", 6, D("29.22")),
    ]
    assert [r.product_id for r in sales.top_products(products, lines, 2).collect()] == [1, 2]


def test_segment_summary(shop):
    customers, _, lines = shop
    segments = retention.rfm_segments(customers, lines, AS_OF)
    rows = {r.customer_segment: r for r in retention.segment_summary(segments, customers).collect()}
    assert set(rows) == {"VIP", "Loyal", "Churned", "At Risk", "New / Low Engagement"}
    for r in rows.values():
        assert r.customers == 1
        assert r.pct_of_customers == D("16.67")
        assert r.pct_of_buyers == D("20.00")
    assert rows["Loyal"].avg_monetary_value == D("77.24")


def test_dataset_summary(shop):
    customers, products, lines = shop
    (row,) = sales.dataset_summary(customers, products, lines).collect()
    assert (row.customers, row.products, row.order_lines, row.orders) == (6, 4, 12, 11)
    assert row.total_revenue == D("427.22")
    assert str(row.first_order_date) == "2023-11-05" and str(row.last_order_date) == "2024-06-30"


def test_revenue_views_reconcile(shop):
    customers, products, lines = shop
    (row,) = sales.revenue_reconciliation(customers, products, lines).collect()
    assert row.balanced and row.total == D("427.22")


def test_empty_lines_keep_schemas(spark, shop):
    customers, products, _ = shop
    empty = spark.createDataFrame([], ORDER_LINES)
    for df in (
        sales.monthly_revenue(empty),
        retention.rfm_segments(customers, empty, AS_OF),
        sales.top_products(products, empty),
        sales.category_revenue(products, empty),
        retention.segment_members(retention.rfm_segments(customers, empty, AS_OF), ["Churned"]),
    ):
        assert df.count() == 0
    (row,) = sales.dataset_summary(customers, products, empty).collect()
    assert row.order_lines == 0 and row.orders == 0 and row.total_revenue is None


def test_copies_and_partitioning_change_nothing(shop):
    customers, _, lines = shop
    doubled = lines.unionByName(lines).repartition(5)
    a = retention.rfm_segments(customers, lines, AS_OF).collect()
    b = retention.rfm_segments(customers.unionByName(customers), doubled, AS_OF).collect()
    assert a == b


BOUNDARIES = [
    (400, 5, D("300.00"), "VIP"),
    (10, 5, D("299.99"), "Loyal"),
    (61, 5, D("299.99"), "At Risk"),
    (121, 5, D("299.99"), "Churned"),
    (10, 4, D("9000.00"), "Loyal"),
    (60, 3, D("1.00"), "Loyal"),
    (61, 3, D("1.00"), "At Risk"),
    (60, 2, D("9000.00"), "New / Low Engagement"),
    (120, 1, D("1.00"), "At Risk"),
    (121, 4, D("9000.00"), "Churned"),
    (-5, 1, D("1.00"), "New / Low Engagement"),
    (-5, 3, D("1.00"), "Loyal"),
    (10, 9, None, "Loyal"),
]


def test_segment_boundaries(spark):
    df = spark.createDataFrame(
        [r[:3] for r in BOUNDARIES], "r int, f bigint, m decimal(31,2)"
    )
    got = df.select(segment_label(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()
    assert [x.s for x in got] == [r[3] for r in BOUNDARIES]


def test_custom_thresholds(spark):
    df = spark.createDataFrame([(30, 20, D("5000.00")), (30, 19, D("9999.00"))], "r int, f bigint, m decimal(31,2)")
    t = Thresholds(20, D("5000.00"), 8, 60, 180)
    got = [x.s for x in df.select(segment_label(F.col("r"), F.col("f"), F.col("m"), t).alias("s")).collect()]
    assert got == ["VIP", "Loyal"]


def test_order_in_two_months_counts_in_each(spark):
    customers, products, _ = frames(spark)
    lines = LINE_ROWS + [(13, 1001, 1, 3, 1, D("4.99"), LINE_ROWS[1][6])]
    _, _, df = frames(spark, lines=lines)
    months = {r.order_month: r.total_orders for r in sales.monthly_revenue(df).collect()}
    assert months["2023-11"] == 1 and months["2023-12"] == 3


def test_campaign_snapshot_matches_filtered_report(spark):
    customers, _, lines = frames(spark)
    campaigns = spark.createDataFrame(
        [(1, "c1", "email", AS_OF, ["VIP", "Loyal", "Loyal", "Dormant"], None),
         (2, "c2", "sms", AS_OF.replace(month=1, day=15), ["VIP", "New / Low Engagement"],
          (2, None, None, None, None))],
        "campaign_id bigint, campaign_name string, channel string, as_of date, "
        "target_segments array<string>, thresholds struct<vip_orders int, vip_spend decimal(10,2), "
        "loyal_orders int, active_days int, churn_days int>",
    )
    got = sorted(tuple(r) for r in retention.campaign_members(campaigns, customers, lines).collect())
    assert (1, 1, "VIP", 167, 5, D("300.00")) in got and (1, 2, "Loyal", 60, 3, D("77.24")) in got
    c2 = [r for r in got if r[0] == 2]
    # at 2024-01-15 customer 1 has 5 orders worth 300 (VIP); customer 2 has one order (new)
    assert (2, 1, "VIP", 0, 5, D("300.00")) in c2
    assert (2, 2, "New / Low Engagement", 0, 1, D("42.99")) in c2
