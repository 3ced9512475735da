"""Cluster vectors around centroids with whole numbers, so that every run gives the same result.

Components become integers first. A distance is then an exact sum, whichever task computes it
and in whatever order, and centroids are exact quotients. Each round sends the centroids into
the query as literal arrays: Spark expressions find the nearest one and add up its vectors by
column, so a round shuffles one row of sums per cluster and task, never a vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Workspace

#: Components stay within this size, so that a squared distance always fits a long.
LARGEST = 1 << 26
_LONGEST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, components: int = 64, scale: int = 64) -> DataFrame:
    """(vec_id, whole): ``floor(scale * x)`` of each component x of ``embedding``.

    Vectors of another length and those with a null, infinite or NaN component are left out.
    Values beyond ``LARGEST`` count as ``LARGEST``.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(
        F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return vectors.where((F.size("embedding") == components) & sound).select("vec_id", whole.alias("whole"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(whole: Column, norm: Column, centroids: Sequence[Sequence[int]]) -> Column:
    """The nearest centroid as a struct of ``distance`` (squared) and ``cluster``; ties go to the smaller number.

    ``norm`` is the dot product of ``whole`` with itself.
    """
    literals = F.expr("array({})".format(",".join(
        f"struct({sum(x * x for x in centroid)}L AS norm, array({','.join(f'{x}L' for x in centroid)}) AS at)"
        for centroid in centroids)))
    return F.array_min(F.transform(literals, lambda centroid, number: F.struct(
        (norm + centroid["norm"] - 2 * _dot(whole, centroid["at"])).alias("distance"), number.alias("cluster"))))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.get("whole", F.lit(i)).cast("decimal(20,0)")).alias(f"s{i}") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for cluster, n, *totals in (
        vectors.select("whole", nearest(F.col("whole"), F.col("norm"), centroids)["cluster"].alias("cluster"))
        .groupBy("cluster").agg(F.count("*"), *sums).collect()
    ):
        moved[cluster] = [int(total) // n for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Every usable vector with its cluster, after ``rounds`` rounds of assigning and moving centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. The first centroids
    are the vectors with the smallest SHA-256 of ``seed:vec_id``; with fewer vectors than
    ``clusters`` there are fewer. Returns ``vec_id``, ``cluster``, ``distance`` (squared, between
    the whole vectors), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all, at most the largest long) and ``centroid_sha256``, the digest of the centroid's
    components joined by commas.

    Which vectors are usable is stated at ``whole_vectors``. Repeated rows count and return as
    often as they occur. Rows without ``vec_id`` take part but start a centroid only when too
    few others do. No usable vector gives an empty result.
    """
    workspace = Workspace(vectors.sparkSession, "clusters")
    whole = whole_vectors(vectors, components, scale)
    whole = workspace.save(whole.withColumn("norm", _dot(F.col("whole"), F.col("whole"))), "whole")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [list(row.whole) for row in whole.orderBy(order.asc_nulls_last(), "whole").limit(clusters).collect()]
    if not centroids:
        return whole.selectExpr(
            "vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    for _ in range(rounds):
        centroids = _moved(whole, centroids)

    near = whole.select("vec_id", nearest(F.col("whole"), F.col("norm"), centroids).alias("near"))
    near = workspace.save(near.select("vec_id", "near.cluster", "near.distance"), "assigned")
    inertia = dict(near.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]

    def of_cluster(values: Sequence) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    sums = [min(int(inertia.get(number, 0)), _LONGEST) for number in range(len(centroids))]
    return near.select(
        "vec_id", "cluster", "distance",
        of_cluster(sums).cast("long").alias("cluster_inertia"),
        F.lit(min(int(sum(inertia.values())), _LONGEST)).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"))
