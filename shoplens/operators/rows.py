"""Row-level table operators: copies, keep-first, reference filters.

Repeated rows of a key are exact copies in the shop tables, so one row per key
is kept. Copies are dropped with a map-side combined aggregate keyed by the
line id, so a hot order, customer or a line sent many times is spread over
many tasks and its copies collapse before the shuffle; later aggregates keyed
by ``order_id`` or ``customer_id`` combine map-side too and shuffle only
partial rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per key value, for tables whose rows sharing a key are copies."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with one row per (``order_id``, ``order_item_id``).

    Copies of a line share all their values, so this is one row per line.
    Both ids are the shuffle key: all lines of one order never meet in one task.
    """
    return lines.dropDuplicates(["order_id", "order_item_id"])


#: Rows that one task holds when a table is dealt out by its size.
TASK_ROWS = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Over how many tasks to deal the rows of ``tables``, so that no task's share grows with them.

    Small tables still use every core. Tables are counted at once, so pass them as stored:
    Parquet keeps the count in its footers.
    """
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(sum(table.count() for table in tables) / TASK_ROWS))


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row of each key group by ``order_by``; later rows are dropped, not merged.

    Written as a min over a struct led by the ordering columns, so Spark
    combines map-side and a hot key group never lands whole in one task
    (a ranking window would). ``order_by`` should make rows of a group
    distinct; exact copies give one row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(c) for c in rest])
    first = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(
        F.min(packed).alias("__first")
    )
    return first.select(*[F.col(f"__first.{c}").alias(c) for c in df.columns])


#: Tasks over which the rows of one hot key spread when a join has to shuffle them.
SALTS = 32


def spread_join(
    rows: DataFrame, keyed: DataFrame, on: str, row_id: str = "order_item_id", how: str = "inner"
) -> DataFrame:
    """Join many ``rows`` to ``keyed``, which holds one row per ``on``.

    Each row goes to one of ``SALTS`` parts of its key, chosen by ``row_id``, and
    ``keyed`` is repeated once per part. A key with a large share of all rows is
    thus shared out over tasks at every size. Spark still broadcasts a small ``keyed``.
    """
    parts = keyed.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    part = F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int")
    return rows.withColumn("__part", part).join(parts, [on, "__part"], how).drop("__part")


def missing_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Distinct ``child_key`` values absent from ``parent_key`` (null keys count as absent).

    Both sides shrink to their distinct keys (combined map-side) before the
    anti join, so a hot key in ``child`` moves one row, not all of its rows.
    """
    used = child.select(F.col(child_key).alias("__k")).distinct()
    known = parent.select(F.col(parent_key).alias("__k")).distinct()
    return used.join(known, "__k", "left_anti")


def with_missing_flag(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag``: is ``child_key`` absent from ``parent``'s ``parent_key`` values.

    The child rows meet only the set of missing keys, which is small in sound
    data, and spread over tasks where it is not. A null key is absent.
    """
    missing = missing_keys(child, parent, child_key, parent_key).select(
        F.col("__k").alias(child_key), F.lit(True).alias("__hit"))
    joined = spread_join(child, missing, child_key, how="left")
    absent = F.col("__hit").isNotNull() | F.col(child_key).isNull()
    return joined.withColumn(flag, absent).select(*child.columns, flag)
