"""Groups of customers found in the shop's own data rather than by fixed thresholds."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.retention import rfm_metrics

#: Width of the cells, in standard deviations, into which buyers are gathered for the search.
CELL = 0.02
#: The search starts this many times from other centres; the best result counts.
STARTS = 8


def customer_clusters(customers: DataFrame, lines: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """Every buyer's recency, frequency and spend with ``cluster``, 1 to ``k``, best spenders first.

    Buyers are compared by recency, the logarithm of their orders and the logarithm of one plus
    their spend (null or negative: 0), each scaled to mean 0 and deviation 1. K-means runs on
    cells of nearly equal buyers, weighted by their number, so its cost hardly grows with the
    shop; then every buyer joins the nearest centre. Without buyers the result is empty.
    """
    spend = F.greatest(F.coalesce("total_monetary_value", F.lit(0)), F.lit(0)).cast("double")
    measures = {
        "recency": F.col("recency_days").cast("double"), "orders": F.log(F.col("order_frequency").cast("double")),
        "spend": F.log1p(spend)}
    figures = ["customer_id", "recency_days", "order_frequency", "total_monetary_value"]
    buyers = rfm_metrics(customers, lines, as_of).select(*figures).withColumns(measures).checkpoint()
    scale = buyers.agg(*[f(m).alias(f"{m}_{f.__name__}") for m in measures for f in (F.avg, F.stddev_pop)]).first()
    if scale["recency_avg"] is None:
        return buyers.select(*figures, F.lit(1).alias("cluster"))
    # Equal values may leave a deviation of a rounding error.
    scaled = {m: (F.col(m) - scale[f"{m}_avg"]) / scale[f"{m}_stddev_pop"]
              if scale[f"{m}_stddev_pop"] > 1e-9 else F.lit(0.0) for m in measures}
    buyers = buyers.withColumns(scaled)
    cells = buyers.groupBy(*[F.round(F.col(m) / CELL).alias(f"{m}_cell") for m in measures]).agg(
        *[F.avg(m).alias(m) for m in measures], F.count("*").cast("double").alias("weight"))
    # Sorted, so that equal tables give equal groups.
    cells = cells.orderBy(*measures).select(
        array_to_vector(F.array(*measures)).alias("features"), "weight").checkpoint()
    few = cells.limit(k + 1).collect()
    if len(few) <= k:
        centres = [cell.features for cell in few]
    else:
        search = KMeans(k=k, maxIter=60, tol=1e-5, weightCol="weight")
        found = [search.setSeed(seed).fit(cells) for seed in range(STARTS)]
        centres = min(found, key=lambda model: model.summary.trainingCost).clusterCenters()
    centres = sorted(([float(x) for x in centre] for centre in centres), key=lambda x: -x[2])
    distances = [F.struct(sum((F.col(m) - x) ** 2 for m, x in zip(measures, centre)).alias("distance"),
                          F.lit(number).alias("cluster")) for number, centre in enumerate(centres, start=1)]
    nearest = F.least(*distances) if len(distances) > 1 else distances[0]
    return buyers.select(*figures, nearest["cluster"].alias("cluster"))
