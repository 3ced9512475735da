"""Approximate aggregates that stay cheap at very large scale.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches, built
into Spark): each task builds a small sketch per group, and only sketches
cross the network; lg_k = 14 gives about 0.8% relative standard error. Groups
with a small estimate are counted again exactly. Quantiles use Spark's
Greenwald-Khanna summaries with a rank error of 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import month_label
from shoplens.operators.rows import distinct_lines

HLL_LG_K = 14
# Estimates below this are replaced by exact counts.
RECOUNT_BELOW = 128
QUANTILE_ACCURACY = 10_000  # rank error 1e-4


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Sketch-based distinct count of ``col`` as a double (repeated values change nothing)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def distinct_counts(rows: DataFrame, key: str, counted: dict[str, str]) -> DataFrame:
    """Per ``key``, the distinct values of columns: ``counted`` maps result names to columns.

    Estimated by sketches; groups with an estimate below ``RECOUNT_BELOW`` are counted exactly.
    """
    rows = rows.select(key, *counted.values())
    sketched = rows.groupBy(key).agg(*[approx_distinct(c).alias(name) for name, c in counted.items()])
    smallest = F.least(*counted, F.lit(RECOUNT_BELOW))
    small = sketched.where(smallest < RECOUNT_BELOW).select(F.col(key).alias("__small"))
    exact = (
        rows.join(small, F.col(key).eqNullSafe(F.col("__small")), "left_semi")
        .groupBy(F.col(key).alias("__key"))
        .agg(*[F.count_distinct(c).cast("double").alias(f"__{name}") for name, c in counted.items()])
    )
    return sketched.join(exact, F.col(key).eqNullSafe(F.col("__key")), "left").select(
        key, *[F.when(F.col(name) < RECOUNT_BELOW, F.col(f"__{name}")).otherwise(F.col(name)).alias(name)
               for name in counted])


def approx_monthly_buyers(lines: DataFrame) -> DataFrame:
    """Per order month: estimated distinct buyers and distinct orders."""
    return distinct_counts(lines.withColumn("order_month", month_label("order_date")), "order_month",
                           {"approx_buyers": "customer_id", "approx_orders": "order_id"})


def approx_product_reach(lines: DataFrame) -> DataFrame:
    """Per product: estimated number of distinct buying customers."""
    return distinct_counts(lines, "product_id", {"approx_buyers": "customer_id"})


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their units.

    Units per product are summed map-side (one partial row per product and
    task), so the result is exact at the cost of the copy removal the units
    need anyway; ``units_estimate`` therefore has no sketch error.
    """
    per_product = distinct_lines(lines).groupBy("product_id").agg(
        F.sum("quantity").cast("double").alias("units_estimate")
    )
    total = per_product.select(F.sum("units_estimate")).scalar()
    return per_product.where(F.col("units_estimate") >= total * F.lit(share))


def spend_percentiles_by_segment(segments: DataFrame) -> DataFrame:
    """Per segment: exact member count and approximate p50 / p90 / p99 lifetime spend."""
    q = F.percentile_approx(
        F.col("total_monetary_value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    per_segment = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("members"), q.alias("q")
    )
    return per_segment.select(
        "customer_segment", "members",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )
