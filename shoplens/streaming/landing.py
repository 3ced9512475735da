"""Structured Streaming ingest of landed order-line files.

The landing folder is read as a file stream in arrival order. Each
micro-batch is handled in ``foreachBatch``; its outputs go to a new attempt
folder, ``<out>/<part>/batch=<id>/attempt=<a>``, and become visible together
when the batch's commit record is written (``shoplens.sources.versions``).
If the job stops and restarts from its checkpoint, Spark replays the
unfinished batch with the same rows; readers take one committed attempt per
batch, so no row is lost or applied twice and nothing is overwritten.
Nothing is kept in a streaming state store; the current tables are
aggregates over the batch outputs:

* the typed line table keeps, per ``order_item_id``, the latest valid
  version (received_at, then file_name, then row_no);
* line versions are counted from the parsed rows of all batches. A landing row
  (file name, row number) counts once, also when it arrives in several batches.

Reports (monthly revenue, customer recency) are ordinary aggregates over the
current line table, so they are current after every batch.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import line_revenue
from shoplens.plans import imports as _imports
from shoplens.plans.imports import LINE_COLUMNS, import_customer_files, parse_line_rows
from shoplens.plans.sales import monthly_revenue
from shoplens.schema import ORDER_LINES, SCHEMAS
from shoplens.sources.versions import commit_attempt, new_attempt, read_committed, write_attempt


@dataclass(frozen=True)
class LandingStream:
    """Where a landing stream reads, checkpoints and writes."""

    source: str
    output: str
    file_filter: str | None = None
    file_format: str = "parquet"
    max_files_per_trigger: int | None = None
    table: str = "line_imports"

    @property
    def checkpoint(self) -> str:
        return f"{self.output}/_checkpoint"


def _read_landing(spark: SparkSession, stream: LandingStream) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[stream.table]).format(stream.file_format)
    if stream.file_format == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("multiLine", "true")
    if stream.file_filter:
        reader = reader.option("pathGlobFilter", stream.file_filter)
    if stream.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(stream.max_files_per_trigger))
    return reader.load(stream.source)


def _latest_in_batch(valid: DataFrame) -> DataFrame:
    packed = F.struct("received_at", "file_name", "row_no",
                      *[F.col(c) for c in LINE_COLUMNS if c != "order_item_id"])
    return valid.groupBy("order_item_id").agg(F.max(packed).alias("v")).select(
        "order_item_id", "v.*"
    )


def _handle_batch(stream: LandingStream):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = new_attempt()

        def put(df: DataFrame, part: str) -> None:
            write_attempt(df, f"{stream.output}/{part}", "batch", batch_id, commit=False, attempt=attempt)

        lines = stream.table == "line_imports"
        valid, quarantine = parse_line_rows(batch) if lines else import_customer_files(batch)
        put(quarantine, "quarantine")
        put(valid, "parsed")
        if not lines:
            commit_attempt(spark, stream.output, "batch", batch_id, attempt)
            return
        # parse once: the line output reads the stored parse of this attempt
        parsed = spark.read.parquet(f"{stream.output}/parsed/batch={batch_id}/attempt={attempt}")
        put(_latest_in_batch(parsed), "lines")
        commit_attempt(spark, stream.output, "batch", batch_id, attempt)

    return handle


def run_landing_stream(spark: SparkSession, stream: LandingStream, stop_after_batches: int | None = None) -> None:
    """Process every landed file available now, batch by batch, then stop.

    ``stop_after_batches`` stops the query early (for a planned pause); a
    later call resumes from the checkpoint.
    """
    query = (
        _read_landing(spark, stream)
        .writeStream.foreachBatch(_handle_batch(stream))
        .option("checkpointLocation", stream.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
            break
        time.sleep(0.1)
    query.stop()


def _read_part(spark: SparkSession, stream: LandingStream, part: str) -> DataFrame | None:
    """The committed output ``part`` of every processed micro-batch."""
    return read_committed(spark, f"{stream.output}/{part}", "batch", commits_root=stream.output)


def parsed_rows(spark: SparkSession, stream: LandingStream) -> DataFrame:
    """Every valid landed row so far with its position, each once."""
    parsed = _read_part(spark, stream, "parsed")
    if parsed is None:
        landed = spark.createDataFrame([], SCHEMAS[stream.table])
        return (parse_line_rows if stream.table == "line_imports" else import_customer_files)(landed)[0]
    return parsed.drop("batch").dropDuplicates(["file_name", "row_no"])


def current_lines(spark: SparkSession, stream: LandingStream) -> DataFrame:
    """The typed line table: latest valid version per order_item_id, with its received_at."""
    columns = [f.name for f in ORDER_LINES.fields]
    changes = _read_part(spark, stream, "lines")
    if changes is None:
        return spark.createDataFrame(
            [], T.StructType(ORDER_LINES.fields + [T.StructField("received_at", T.TimestampType())])
        )
    packed = F.struct("received_at", "file_name", "row_no", *[F.col(c) for c in columns if c != "order_item_id"])
    latest = changes.groupBy("order_item_id").agg(F.max(packed).alias("v"))
    return latest.select("order_item_id", *[F.col(f"v.{c}").alias(c) for c in columns[1:]],
                         F.col("v.received_at").alias("received_at"))


def line_versions(spark: SparkSession, stream: LandingStream) -> DataFrame:
    """Each distinct parsed line version once, with its first arrival and number of landing rows."""
    parsed = _read_part(spark, stream, "parsed")
    if parsed is None:
        return spark.createDataFrame([], T.StructType(
            ORDER_LINES.fields + [T.StructField("first_received_at", T.TimestampType()),
                                  T.StructField("copies", T.LongType())]))
    return parsed.dropDuplicates(["file_name", "row_no"]).groupBy(*LINE_COLUMNS).agg(
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def quarantined(spark: SparkSession, stream: LandingStream) -> DataFrame | None:
    return _read_part(spark, stream, "quarantine")


def stream_monthly_revenue(spark: SparkSession, stream: LandingStream) -> DataFrame:
    """Monthly orders and revenue over the current streamed line table."""
    return monthly_revenue(current_lines(spark, stream).drop("received_at"))


def stream_customer_recency(spark: SparkSession, stream: LandingStream) -> DataFrame:
    """Per customer of the streamed lines: last order date, distinct orders, distinct lines."""
    return current_lines(spark, stream).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("order_frequency"),
        F.count(F.lit(1)).alias("lines"),
    )


# A landed line is late when its order date lies this many days or more
# before the calendar day it first arrived.
LATE_AFTER_DAYS = 30


def stream_late_lines(spark: SparkSession, stream: LandingStream, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per arrival day: distinct line versions that first landed, how many were late, their revenue.

    Repeated landing rows of one version count once, on the day the version
    first arrived; a restated line is a new version and counts on its own
    arrival day. It reads the parsed rows the stream already keeps, so the
    report needs no state of its own. Arrival days are few, so the final
    aggregate is a map-side combined group by a small key.
    """
    versions = line_versions(spark, stream)
    arrival = F.to_date("first_received_at")
    days_late = F.datediff(arrival, F.col("order_date"))
    late = days_late >= late_after_days
    return versions.groupBy(arrival.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.count(F.when(late, True)).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, line_revenue())), F.lit(0)).cast("decimal(31,2)").alias("late_revenue"),
        F.max(days_late).alias("max_days_late"),
    )


STREAM_LINE_INGEST_SQL = _imports.LATEST_LANDED_LINES_SQL

STREAM_MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity * unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
FROM ({_imports.LATEST_LANDED_LINES_SQL}) GROUP BY 1 ORDER BY 1
"""

STREAM_CUSTOMER_RECENCY_SQL = f"""
SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS order_frequency,
       count(*) AS lines
FROM ({_imports.LATEST_LANDED_LINES_SQL}) GROUP BY 1
"""

STREAM_DEDUPE_LINE_IMPORTS_SQL = f"""
SELECT order_item_id, order_id, customer_id, product_id, quantity, unit_price_at_order, order_date,
       min(received_at) AS first_received_at, count(*) AS copies
FROM ({_imports.IMPORT_LINE_FILES_SQL})
GROUP BY order_item_id, order_id, customer_id, product_id, quantity, unit_price_at_order, order_date
"""

STREAM_LATE_LINES_SQL = f"""
SELECT CAST(first_received_at AS DATE) AS arrival_date, count(*) AS landed_lines,
       count(*) FILTER (WHERE datediff('day', order_date, CAST(first_received_at AS DATE)) >= {LATE_AFTER_DAYS})
         AS late_lines,
       CAST(coalesce(sum(quantity * unit_price_at_order) FILTER (
         WHERE datediff('day', order_date, CAST(first_received_at AS DATE)) >= {LATE_AFTER_DAYS}), 0)
         AS DECIMAL(31,2)) AS late_revenue,
       max(datediff('day', order_date, CAST(first_received_at AS DATE))) AS max_days_late
FROM ({STREAM_DEDUPE_LINE_IMPORTS_SQL})
GROUP BY 1
"""
