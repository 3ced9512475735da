"""Contact plans, customer clusters, repaired rows, held lines and new VIPs against plain Python.

All names, prices and landed rows that a test adds are made up for it.
"""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal as D

import pytest

import shop
from shoplens import jobs
from shoplens.operators import rows
from shoplens.plans import campaigns, clusters, imports, retention
from shoplens.schema import SCHEMAS
from shoplens.sources.tables import read_shop, read_table
from shoplens.streaming import arrivals


def test_contacts_keep_their_distance(spark):
    everyone = ["VIP", "Loyal", "Churned", "At Risk", "New / Low Engagement"]
    days = {5: "2024-07-01", 2: "2024-07-01", 3: "2024-07-30", 4: "2024-07-31", 1: "2024-08-29", 6: "2024-08-30"}
    requests = spark.createDataFrame(
        [(i, "mail", "mail", shop.d(day), everyone, None) for i, day in days.items()], SCHEMAS["campaigns"])
    customers, _, lines = shop.frames(spark)
    plan = campaigns.campaign_contact_plan(requests, customers, lines)
    found = {r.campaign_id: (r.contacted, r.blocked_by) for r in plan.where("customer_id = 1").collect()}
    assert found == {2: (True, None), 5: (False, 2), 3: (False, 2), 4: (True, None), 1: (False, 4), 6: (True, None)}
    assert plan.count() == 5 * len(days)
    mailed = campaigns.mailing_lists(plan, customers).where("customer_id = 1 and campaign_id = 4").collect()
    assert [r.email for r in mailed] == ["ada@example.com"]
    assert campaigns.campaign_contact_plan(requests.limit(0), customers, lines).isEmpty()


@pytest.mark.parametrize("gap", [0, 1, 30, 400])
def test_more_campaigns_mean_more_tasks(spark, monkeypatch, gap):
    monkeypatch.setattr(rows, "TASK_ROWS", 4)
    monkeypatch.setattr(campaigns, "TASK_TURNS", 4)
    everyone = ["VIP", "Loyal", "Churned", "At Risk", "New / Low Engagement"]
    days = {i: shop.d("2024-07-01") + dt.timedelta(i * 37 % 100) for i in range(120)}
    requests = spark.createDataFrame(
        [(i, "mail", "mail", day, everyone, None) for i, day in days.items()], SCHEMAS["campaigns"])
    customers, _, lines = shop.frames(spark)
    wanted, last = {}, None
    for i, day in sorted(days.items(), key=lambda turn: turn[::-1]):
        held = last is not None and (day - days[last]).days < gap
        wanted[i] = last if held else None
        last = last if held else i
    plan = campaigns.campaign_contact_plan(requests, customers, lines, gap)
    assert plan.rdd.getNumPartitions() >= customers.count() * len(days) / 4
    plan = plan.localCheckpoint()
    assert plan.count() == 5 * len(days)
    assert {r.campaign_id: r.blocked_by for r in plan.where("customer_id = 1").collect()} == wanted
    assert plan.where("contacted != (blocked_by is null)").isEmpty()
    mailed = campaigns.mailing_lists(plan, customers)
    found = [(r.campaign_id, r.customer_id) for r in mailed.collect()]
    assert found == sorted((i, person) for i in wanted if wanted[i] is None for person in range(1, 6))
    assert mailed.rdd.getNumPartitions() >= min(len(found) / 4, 2 * spark.sparkContext.defaultParallelism)


def test_more_rows_mean_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rows, "TASK_ROWS", 4)
    customers, _, lines = shop.frames(spark, lines=shop.LINE_ROWS * 20)
    dates = spark.createDataFrame([(shop.AS_OF,)], "as_of date")
    state = retention.rfm_at_snapshots(customers, lines, dates)
    assert state.rdd.getNumPartitions() == max(60, spark.sparkContext.defaultParallelism)
    assert {r.customer_id: r.order_frequency for r in state.collect()} == {1: 5, 2: 3, 3: 1, 4: 1, 5: 1}


def test_merges_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(rows, "TASK_ROWS", 4)
    lines = shop.frames(spark, lines=shop.LINE_ROWS * 20)[2]
    landed = spark.createDataFrame([], SCHEMAS["line_imports"])
    merged, _ = imports.upsert_order_lines(lines, landed)
    assert merged.rdd.getNumPartitions() == max(60, spark.sparkContext.defaultParallelism)
    assert merged.count() == len(shop.LINE_ROWS)


def test_totals_around_a_snapshot(spark):
    customers, _, lines = shop.frames(spark)
    days = [shop.d("2023-12-01") + dt.timedelta(n) for n in range(0, 240, 7)] + [shop.d("2024-01-15")]
    found = retention.rfm_at_snapshots(
        customers, lines, spark.createDataFrame([(day,) for day in days], "as_of date"), around=30)
    wanted = {}
    for day in days:
        for customer in {r[2] for r in shop.LINE_ROWS if r[6] <= day}:
            own = [((r[6] - day).days, r[1], r[4] * r[5]) for r in shop.LINE_ROWS if r[2] == customer]
            wanted[day, customer] = (
                sum(x for n, _, x in own if -30 < n <= 0), sum(x for n, _, x in own if 0 < n <= 30),
                len({order for n, order, _ in own if 0 < n <= 30}))
    assert {(r.as_of, r.customer_id): (r.revenue_before or 0, r.revenue_after or 0, r.orders_after or 0)
            for r in found.collect()} == wanted


def spread(rows, groups):
    """Sum of squared distances between the points and the mean of their group."""
    members = defaultdict(list)
    for row, group in zip(rows, groups):
        members[group].append(row)
    return sum((x - sum(axis) / len(axis)) ** 2 for points in members.values() for axis in zip(*points) for x in axis)


def test_clusters_are_close_to_the_best_ones(spark, data_root):
    tables = read_shop(spark, str(data_root / "sf0.01"))
    found = clusters.customer_clusters(tables.customers, tables.order_lines, dt.date(2025, 7, 1)).collect()
    assert len(found) == retention.rfm_metrics(tables.customers, tables.order_lines, dt.date(2025, 7, 1)).count()
    points = [(r.recency_days, math.log(r.order_frequency), math.log1p(max(float(r.total_monetary_value or 0), 0)))
              for r in found]
    scale = [(sum(a) / len(a), (sum((x - sum(a) / len(a)) ** 2 for x in a) / len(a)) ** 0.5) for a in zip(*points)]
    points = [tuple((x - mean) / width for x, (mean, width) in zip(p, scale)) for p in points]
    groups = [r.cluster for r in found]
    assert set(groups) == {1, 2, 3, 4, 5}
    spend = [[p[2] for p, g in zip(points, groups) if g == i] for i in range(1, 6)]
    means = [sum(s) / len(s) for s in spend]
    assert means == sorted(means, reverse=True)
    # No single buyer can be moved with much gain, and other searches end no better.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.linalg import Vectors
    table = spark.createDataFrame([(Vectors.dense(p),) for p in points], ["features"])
    others = min(KMeans(k=5, seed=100 + i, maxIter=50).fit(table).summary.trainingCost for i in range(5))
    assert spread(points, groups) <= 1.02 * others


def test_few_and_no_buyers_have_clusters(spark):
    customers, _, lines = shop.frames(spark)
    found = clusters.customer_clusters(customers, lines, shop.AS_OF).collect()
    assert sorted(r.cluster for r in found) == [1, 2, 3, 4, 5]
    same = clusters.customer_clusters(customers, lines.where("customer_id = 3"), shop.AS_OF).collect()
    assert [r.cluster for r in same] == [1]
    assert clusters.customer_clusters(customers, lines.limit(0), shop.AS_OF).isEmpty()


@pytest.mark.parametrize("column, text, value", [
    ("quantity", "2.0", 2), ("quantity", " -3.000 ", -3), ("quantity", "2.5", None), ("quantity", "two", None),
    ("unit_price_at_order", "$19.99", D("19.99")), ("unit_price_at_order", "$1,299.00", D("1299.00")),
    ("unit_price_at_order", "12,345,678", D("12345678.00")), ("unit_price_at_order", "1,29.00", None),
    ("unit_price_at_order", "$1.234", None), ("unit_price_at_order", "NULL", None),
    ("order_date", "14/07/2025", shop.d("2025-07-14")), ("order_date", "2025/07/14", shop.d("2025-07-14")),
    ("order_date", "2025-07-14T23:59:59", shop.d("2025-07-14")), ("order_date", "31/02/2025", None),
    ("order_date", "2025-07-14T25:00:00", None), ("order_id", "A1", None), ("quantity", "1", None)])
def test_other_spellings_are_understood(spark, column, text, value):
    row = {"file_name": "a.csv", "row_no": 1, "received_at": dt.datetime(2025, 8, 1), "order_item_id": "3",
           "order_id": "1", "customer_id": "1", "product_id": "1", "quantity": "1", "unit_price_at_order": "1.00",
           "order_date": "2025-07-01"} | {column: text}
    landed = spark.createDataFrame([tuple(row[f.name] for f in SCHEMAS["line_imports"])], SCHEMAS["line_imports"])
    repaired, merged, quarantine = imports.repair_quarantined_lines(shop.frames(spark)[2], landed)
    assert [r[column] for r in repaired.collect()] == ([] if value is None else [value])
    assert quarantine.count() == (value is None and text != "1")
    assert merged.count() == len(shop.LINE_ROWS)


def test_held_lines_wait_for_their_customer(spark, data_root):
    folder = str(data_root / "odd")
    found = jobs.stream_held_lines_job(spark, folder).collect()
    lines = imports.import_line_files(read_table(spark, folder, "line_imports"))[0].collect()
    known = {r.customer_id: dt.datetime.min for r in read_table(spark, folder, "customers").collect()}
    for r in imports.import_customer_files(read_table(spark, folder, "customer_imports"))[0].collect():
        known[r.customer_id] = min(known.get(r.customer_id, r.received_at), r.received_at)
    wanted = {(r.file_name, r.row_no): max(r.received_at, known[r.customer_id]) if r.customer_id in known else None
              for r in lines}
    assert len(found) == len(wanted)
    assert {(r.file_name, r.row_no): r.released_at for r in found} == wanted


def standings(stored, landed, until):
    """Orders and revenue per customer once everything that landed up to ``until`` is merged."""
    lines = {r.order_item_id: r for r in stored}
    for r in sorted(landed, key=lambda r: (r.received_at, r.file_name, r.row_no)):
        if r.received_at <= until:
            lines[r.order_item_id] = r
    orders, revenue = defaultdict(set), defaultdict(D)
    for r in lines.values():
        orders[r.customer_id].add(r.order_id)
        revenue[r.customer_id] += r.quantity * (r.unit_price_at_order or 0)
    return {c: (len(orders[c]), revenue[c]) for c in orders if len(orders[c]) >= 5 and revenue[c] >= 300}


def test_new_vips_equal_a_merge_at_every_arrival(spark, data_root):
    folder = str(data_root / "odd")
    landed = imports.import_line_files(read_table(spark, folder, "line_imports"))[0].collect()
    # Few stored lines, so that many customers rise and fall with the landed ones.
    stored = read_table(spark, folder, "order_lines").where("order_id % 3 = 0")
    rows = stored.collect()
    before, wanted = standings(rows, landed, dt.datetime.min), {}
    for at in sorted({r.received_at for r in landed}):
        for customer, figures in standings(rows, landed, at).items():
            if customer not in before:
                wanted.setdefault(customer, (at, *figures))
    valid = imports.import_line_files(read_table(spark, folder, "line_imports"))[0]
    found = arrivals.new_vips(stored, valid).collect()
    assert wanted and {r.customer_id: tuple(r)[1:] for r in found} == wanted


def test_vips_are_reported_once(spark, data_root):
    folder = str(data_root / "odd")
    first, again = (sorted(map(tuple, jobs.stream_new_vips_job(spark, folder).collect())) for _ in range(2))
    assert first == again and len({r[0] for r in first}) == len(first)
