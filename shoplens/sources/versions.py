"""Append-only, committed writes: replace contents without deleting anything.

Restartable jobs must be able to redo a step (a replayed micro-batch, a
re-applied day, a table written again) without overwriting folders they did
not create in the same run. Each write therefore goes to a new
``<root>/<key>=<value>/attempt=<id>`` folder (never an existing one), and a
one-row commit record under ``<root>/_commits`` is written after it. Readers
see, per key value, only the latest committed attempt; an attempt cut off by
a failure has no commit record and stays invisible. Attempts of one key
value hold the same rows when the step is deterministic, so which committed
attempt is read does not matter. Old attempts are left for the operator's
retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATTEMPT = "attempt"
COMMITS = "_commits"


def new_attempt() -> str:
    """A fresh attempt id that sorts by creation time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_attempt(
    df: DataFrame,
    root: str,
    key: str,
    value,
    partition_by: list[str] | None = None,
    commit: bool = True,
    attempt: str | None = None,
) -> str:
    """Write ``df`` as a new attempt of ``key=value`` under ``root``; returns the attempt id.

    With ``commit`` false the caller commits later, so that several outputs
    of one step written under the same ``attempt`` id become visible together
    through :func:`commit_attempt`.
    """
    attempt = attempt or new_attempt()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{key}={value}/{ATTEMPT}={attempt}")
    if commit:
        commit_attempt(df.sparkSession, root, key, value, attempt)
    return attempt


def commit_attempt(spark: SparkSession, root: str, key: str, value, attempt: str) -> None:
    """Make ``attempt`` of ``key=value`` visible to readers of ``root``."""
    record = spark.range(1).select(F.lit(attempt).alias("committed"))
    record.write.mode("errorifexists").parquet(f"{root}/{COMMITS}/{key}={value}/{ATTEMPT}={attempt}")


def committed_keys(spark: SparkSession, root: str, key: str) -> set:
    """The ``key`` values (one per step or batch) that have a commit record."""
    try:
        commits = spark.read.parquet(f"{root}/{COMMITS}")
    except AnalysisException:
        return set()
    return {row[0] for row in commits.select(key).distinct().collect()}


def read_committed(spark: SparkSession, root: str, key: str, commits_root: str | None = None) -> DataFrame | None:
    """All rows of the latest committed attempt of every ``key`` value (``key`` kept, ``attempt`` dropped).

    ``commits_root`` names a different commit log, for outputs committed
    together with others. None when nothing has been committed yet.
    """
    try:
        commits = spark.read.parquet(f"{commits_root or root}/{COMMITS}")
        data = spark.read.parquet(root)
    except AnalysisException:
        return None
    latest = commits.groupBy(key).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return data.join(latest, [key, ATTEMPT], "left_semi").drop(ATTEMPT)
