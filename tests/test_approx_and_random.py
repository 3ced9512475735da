"""Approximate and random queries stay within their stated error, repeatably."""

import datetime as dt
import math
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.functions.random import pareto, uniform, uniform_date
from shoplens.operators.ids import assign_ids
from shoplens.plans import identity, imports, retention, sketches, stand_in
from shoplens.sources.tables import read_shop, read_table

AS_OF = dt.date(2025, 7, 1)


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def _within(est, exact, rel=0.05):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= rel * exact


def test_monthly_buyers_sketch(spark, tables):
    lines = read_table(spark, tables, "order_lines")
    got = {r.order_month: r for r in sketches.approx_monthly_buyers(lines.unionByName(lines)).collect()}
    exact = lines.groupBy(F.date_format("order_date", "yyyy-MM").alias("m")).agg(
        F.count_distinct("customer_id").alias("b"), F.count_distinct("order_id").alias("o")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert _within(got[r.m].approx_buyers, r.b) and _within(got[r.m].approx_orders, r.o)


def test_product_reach_sketch(spark, tables):
    lines = read_table(spark, tables, "order_lines")
    got = {r.product_id: r.approx_buyers for r in sketches.approx_product_reach(lines).collect()}
    exact = lines.groupBy("product_id").agg(F.count_distinct("customer_id").alias("b")).collect()
    assert all(_within(got[r.product_id], r.b) for r in exact)


def test_heavy_products(spark, tables, data_root):
    lines = read_table(spark, tables, "order_lines")
    got = {r.product_id: r.units_estimate for r in sketches.heavy_products(lines).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT product_id, sum(quantity) FROM (SELECT DISTINCT * FROM '{tables}/order_lines.parquet') GROUP BY 1"
    ).fetchall())
    total = sum(exact.values())
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert abs(got[pid] - units) <= 0.001 * total
        if units < 0.009 * total:
            assert pid not in got


def test_spend_percentiles_rank_error(spark, tables):
    shop = read_shop(spark, tables)
    segments = retention.rfm_segments(shop.customers, shop.order_lines, AS_OF)
    got = {r.customer_segment: r for r in sketches.spend_percentiles_by_segment(segments).collect()}
    spends = {}
    for r in segments.collect():
        spends.setdefault(r.customer_segment, []).append(r.total_monetary_value)
    for seg, values in spends.items():
        assert got[seg].members == len(values)
        xs = sorted(float(v) for v in values if v is not None)
        for q, est in ((0.5, got[seg].p50), (0.9, got[seg].p90), (0.99, got[seg].p99)):
            lo = xs[max(0, math.ceil((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, math.ceil((q + 0.01) * len(xs)) - 1)]
            assert lo <= est <= hi


def test_basket_sizes_follow_weights(spark, tables):
    lines = read_table(spark, tables, "order_lines")
    sizes = stand_in.assign_basket_sizes(lines, 7)
    n = sizes.count()
    assert n >= 10_000 and n == lines.select("order_id").distinct().count()
    shares = {r.basket_size: r["count"] / n for r in sizes.groupBy("basket_size").count().collect()}
    for size, p in zip((1, 2, 3, 4), (0.55, 0.28, 0.12, 0.05)):
        assert abs(shares[size] - p) <= 0.01
    again = stand_in.assign_basket_sizes(lines.repartition(3), 7)
    assert sorted(sizes.collect()) == sorted(again.collect())


def test_uniform_days_fill_buckets(spark):
    keys = spark.range(200_000)
    days = keys.select(uniform_date(uniform(3, "signup_date", F.col("id")), dt.date(2024, 1, 18), 510).alias("d"))
    offsets = days.select(F.datediff("d", F.lit(dt.date(2024, 1, 18))).alias("o"))
    lo, hi = offsets.agg(F.min("o"), F.max("o")).first()
    assert (lo, hi) == (0, 510)
    buckets = offsets.groupBy(F.floor(F.col("o") / 30).alias("b")).count().collect()
    for r in buckets:
        width = 30 if r.b < 17 else 511 - 30 * 17
        expected = 200_000 * width / 511
        if width == 30:
            assert abs(r["count"] - expected) <= 0.05 * expected
        else:  # the one leftover day: a binomial count, within four standard deviations
            assert abs(r["count"] - expected) <= 4 * math.sqrt(expected)


def test_signup_dates_job_range(spark, tables):
    got = stand_in.assign_signup_dates(read_table(spark, tables, "customers"), AS_OF, 42)
    lo, hi = got.agg(F.min("signup_date"), F.max("signup_date")).first()
    assert lo >= AS_OF - dt.timedelta(days=540) and hi <= AS_OF - dt.timedelta(days=30)


def test_pareto_tail_shares(spark):
    for shape in (1.5, 1.2):
        w = spark.range(50_000).select(pareto(uniform(1, "pareto_weight", F.col("id")), shape).alias("w"))
        n = 50_000
        assert w.agg(F.min("w")).first()[0] >= 1.0
        for x in (2, 4, 8):
            share = w.where(F.col("w") > x).count() / n
            assert abs(share - x ** -shape) <= 0.02


def test_weighted_sample_fits_weights(spark, tables):
    lines = read_table(spark, tables, "order_lines")
    draws = stand_in.weighted_sample_customers(lines, 10_000, 11)
    rows = draws.collect()
    assert sorted(r.draw_no for r in rows) == list(range(1, 10_001))
    weights = {r.customer_id: r.w for r in lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("w")).collect()}
    total = sum(weights.values())
    counts = {}
    for r in rows:
        counts[r.customer_id] = counts.get(r.customer_id, 0) + 1
    assert set(counts) <= set(weights)
    # chi-square with expected counts below 5 pooled
    pooled_obs = pooled_exp = 0.0
    chi = 0.0
    cells = 0
    for cid, w in weights.items():
        e = 10_000 * w / total
        o = counts.get(cid, 0)
        if e < 5:
            pooled_obs += o
            pooled_exp += e
        else:
            chi += (o - e) ** 2 / e
            cells += 1
    if pooled_exp > 0:
        chi += (pooled_obs - pooled_exp) ** 2 / pooled_exp
        cells += 1
    dof = cells - 1
    # Wilson-Hilferty upper 0.001 point of chi-square
    z = 3.0902
    limit = dof * (1 - 2 / (9 * dof) + z * math.sqrt(2 / (9 * dof))) ** 3
    assert chi < limit
    again = stand_in.weighted_sample_customers(lines.repartition(5), 10_000, 11).collect()
    assert sorted(rows) == sorted(again)
    other = stand_in.weighted_sample_customers(lines, 10_000, 12).collect()
    assert sorted(rows) != sorted(other)


def test_ids_are_consecutive_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 3, 8):
        got = assign_ids(df.repartition(parts), ["k"], 1001).orderBy("k").collect()
        assert [r.new_id for r in got] == list(range(1001, 6001))
        assert [r.k for r in got] == list(range(5000))


def _fold(email):
    text = unicodedata.normalize("NFD", email.strip().casefold())
    return "".join(ch for ch in text if not unicodedata.combining(ch))


def test_identity_groups_match_union_find(spark, tables):
    customers = read_table(spark, tables, "customers")
    landed = read_table(spark, tables, "customer_imports")
    got = {r.customer_id: (r.group_id, r.group_size) for r in identity.customer_identity_groups(customers, landed).collect()}
    valid, _ = imports.import_customer_files(landed)
    pairs = [(r.customer_id, r.email) for r in customers.select("customer_id", "email").collect()]
    pairs += [(r.customer_id, r.email) for r in valid.select("customer_id", "email").collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, email in pairs:
        find(("c", cid))
        if email is not None:
            key = _fold(email)
            if key in by_email:
                a, b = find(("c", cid)), find(("c", by_email[key]))
                if a != b:
                    parent[a] = b
            else:
                by_email[key] = cid
    groups = {}
    for node in list(parent):
        if node[0] == "c":
            groups.setdefault(find(node), []).append(node[1])
    want = {}
    for members in groups.values():
        for m in members:
            want[m] = (min(members), len(members))
    assert got == want


def test_identity_groups_chain(spark):
    links = spark.createDataFrame([(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, "c"), (1, "c"), (7, "z"), (8, None)],
                                  "customer_id long, key string")
    got = {r.customer_id: (r.group_id, r.group_size) for r in identity.connected_groups(links).collect()}
    assert got == {5: (1, 4), 3: (1, 4), 9: (1, 4), 1: (1, 4), 7: (7, 1), 8: (8, 1)}


def test_identity_groups_long_chain(spark):
    # a path of 500 records, each sharing one key with the next; the smallest id
    # sits at the far end, so its label must travel the whole chain
    n = 500
    ids = list(range(n, 0, -1))
    rows = [(ids[i], f"k{i}") for i in range(n - 1)] + [(ids[i + 1], f"k{i}") for i in range(n - 1)]
    links = spark.createDataFrame(rows, "customer_id long, key string")
    got = {(r.group_id, r.group_size) for r in identity.connected_groups(links).collect()}
    assert got == {(1, n)}


def test_identity_groups_are_not_broadcast(spark):
    # both sides of every join grow with the customers, however small their files look
    links = spark.range(100).selectExpr("id as customer_id", "string(id div 2) as key")
    plan = identity.connected_groups(links)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_repeat_purchase_gap_rank_error(spark, tables):
    shop = read_shop(spark, tables)
    got = {r.customer_segment: r for r in retention.repeat_purchase_gap(shop.customers, shop.order_lines, AS_OF).collect()}
    segments = {r.customer_id: r.customer_segment for r in retention.rfm_segments(shop.customers, shop.order_lines, AS_OF).collect()}
    days = {}
    for r in shop.order_lines.select("customer_id", "order_date").distinct().collect():
        days.setdefault(r.customer_id, []).append(r.order_date)
    pooled = {}
    buyers = {}
    for cid, ds in days.items():
        if cid not in segments or len(ds) < 2:
            continue
        ds.sort()
        seg = segments[cid]
        pooled.setdefault(seg, []).extend((b - a).days for a, b in zip(ds, ds[1:]))
        buyers[seg] = buyers.get(seg, 0) + 1
    assert set(got) == set(pooled)
    for seg, xs in pooled.items():
        xs.sort()
        assert got[seg].gaps == len(xs) and got[seg].repeat_buyers == buyers[seg]
        for q, est in ((0.5, got[seg].median_gap_days), (0.9, got[seg].p90_gap_days)):
            lo = xs[max(0, math.ceil((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, math.ceil((q + 0.01) * len(xs)) - 1)]
            assert lo <= est <= hi


def test_sketch_is_exact_for_small_counts(spark):
    ids = spark.range(1, 301).select(
        F.col("id").alias("n"), F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("v")
    )
    got = ids.groupBy("n").agg(sketches.approx_distinct("v").alias("e")).collect()
    assert len(got) == 300
    for r in got:
        if r.n < 100:
            assert r.e == r.n
        assert abs(r.e - r.n) <= 0.05 * r.n


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(99 * 3000).selectExpr("id div 99 as g", "id as v")
    rows = rows.union(spark.range(99).selectExpr("cast(null as bigint)", "id"))
    counts = sketches.distinct_counts(rows, "g", {"n": "v"})
    assert [tuple(r) for r in counts.groupBy("n").count().collect()] == [(99.0, 3001)]
