"""Consecutive positions over a global order, without a single-task window.

A window with an ORDER BY but no PARTITION BY moves the whole table into one
task. Instead the table is range-partitioned by the sort key, each row takes
its index inside its (ordered) partition, and the small table of per-partition
sizes gives every partition its starting offset. The sorted rows are
checkpointed so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_POS = "__pos"


def _positioned(df: DataFrame, order_by: Sequence[Column | str], weight: Column | None):
    """Sorted rows with their partition, in-partition index and optional running weight."""
    ordered = df.orderBy(*order_by).withColumn(_PART, F.spark_partition_id())
    # monotonically_increasing_id = partition index << 33 | row index in partition
    ordered = ordered.withColumn(
        _POS,
        F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
    )
    if weight is not None:
        ordered = ordered.withColumn("__w", weight)
    return ordered.checkpoint(eager=True)


def _partition_offsets(ordered: DataFrame, measure: Column) -> DataFrame:
    """Per partition: the sum of ``measure`` over all earlier partitions (one row per partition)."""
    sizes = ordered.groupBy(_PART).agg(measure.alias("__size"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_PART, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], start: int = 1, name: str = "new_id"
) -> DataFrame:
    """Add ``name``: start, start + 1, ... in the order of ``order_by``, no gaps or repeats.

    ``order_by`` must be unique per row for the numbering to be repeatable.
    """
    ordered = _positioned(df, order_by, None)
    offsets = _partition_offsets(ordered, F.count(F.lit(1)))
    # one row per partition: a size bounded by the partition count, not the data
    joined = ordered.join(F.broadcast(offsets), _PART)
    return joined.withColumn(
        name, (F.lit(start) + F.col("__offset") + F.col(_POS)).cast("long")
    ).drop(_PART, _POS, "__offset")


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    start_name: str = "cum_start",
    end_name: str = "cum_end",
) -> DataFrame:
    """Add the half-open interval [start, end) of ``weight``'s running total in ``order_by`` order."""
    ordered = _positioned(df, order_by, weight)
    offsets = _partition_offsets(ordered, F.sum("__w"))
    in_part = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    joined = ordered.join(F.broadcast(offsets), _PART)
    end = F.col("__offset") + F.sum("__w").over(in_part)
    return (
        joined.withColumn(end_name, end)
        .withColumn(start_name, F.col(end_name) - F.col("__w"))
        .drop(_PART, _POS, "__offset", "__w")
    )
