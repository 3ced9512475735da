"""Customer retention: order summaries, RFM metrics and segments, snapshots.

The per-customer aggregate runs on the order lines before they meet the
customers table, so the join moves one row per buyer. The distinct-order count
per customer is combined map-side on (customer, order) and the hot customer on
its own key (one partial row per task) before either key is shuffled.

Segments at several reporting dates (campaign snapshots, month ends,
transitions) are computed in one pass: each line is assigned to the first
snapshot on or after its date, activity is summed per customer and snapshot,
and a running total over the customer's own snapshots gives the state at each
date. No line is copied once per snapshot.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    as_of_date,
    days_between,
    div_half_up,
    full_name,
    line_revenue,
    month_label,
)
from shoplens.functions.segments import (
    STANDARD,
    Thresholds,
    segment_label,
    thresholds_from_struct,
)
from shoplens.operators.rows import distinct_by_key, distinct_lines, spread_join, tasks_for
from shoplens.plans.imports import UPSERT_CUSTOMERS_SQL, UPSERT_ORDER_LINES_SQL

MONEY_SUM = "decimal(31,2)"


def _names(customers: DataFrame) -> DataFrame:
    return distinct_by_key(customers, "customer_id").select(
        "customer_id", full_name().alias("customer_name")
    )


def customer_order_summary(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per buyer known to ``customers``: name, last order date, distinct orders, lifetime spend.

    Grouped by id, never by name; all history counts.
    """
    per_customer = distinct_lines(lines).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("order_frequency"),
        F.sum(line_revenue()).cast(MONEY_SUM).alias("total_monetary_value"),
    )
    return per_customer.join(_names(customers), "customer_id").select(
        "customer_id", "customer_name", "last_order_date", "order_frequency",
        "total_monetary_value",
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     c AS (SELECT DISTINCT customer_id, first_name, last_name FROM customers)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       max(l.order_date) AS last_order_date, count(DISTINCT l.order_id) AS order_frequency,
       CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2)) AS total_monetary_value
FROM l JOIN c USING (customer_id)
GROUP BY c.customer_id, c.first_name, c.last_name
"""


def rfm_metrics(
    customers: DataFrame, lines: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """The order summary plus ``recency_days``: as_of minus the last order date (today by default)."""
    summary = customer_order_summary(customers, lines)
    return summary.select(
        "customer_id", "customer_name", "last_order_date",
        days_between(as_of_date(as_of), "last_order_date").cast("int").alias("recency_days"),
        "order_frequency", "total_monetary_value",
    )


def _rfm_metrics_sql(as_of: str) -> str:
    return f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
     c AS (SELECT DISTINCT customer_id, first_name, last_name FROM customers),
     s AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
                  max(l.order_date) AS last_order_date,
                  count(DISTINCT l.order_id) AS order_frequency,
                  CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2))
                    AS total_monetary_value
           FROM l JOIN c USING (customer_id)
           GROUP BY c.customer_id, c.first_name, c.last_name)
SELECT customer_id, customer_name, last_order_date,
       CAST(date_diff('day', last_order_date, DATE '{as_of}') AS INTEGER) AS recency_days,
       order_frequency, total_monetary_value
FROM s
"""


RFM_METRICS_SQL = _rfm_metrics_sql("2025-07-01")


def segment_order() -> list[Column]:
    """Report order: spend descending with null spend last, ties by customer id."""
    return [F.col("total_monetary_value").desc_nulls_last(), F.col("customer_id").asc()]


def label_segments(metrics: DataFrame, thresholds: Thresholds = STANDARD) -> DataFrame:
    """Add ``customer_segment`` by the first matching rule and keep the report columns."""
    return metrics.select(
        "customer_id", "customer_name", "recency_days", "order_frequency", "total_monetary_value",
        segment_label(
            F.col("recency_days"), F.col("order_frequency"), F.col("total_monetary_value"),
            thresholds,
        ).alias("customer_segment"),
    )


def rfm_segments(
    customers: DataFrame,
    lines: DataFrame,
    as_of: dt.date | None = None,
    thresholds: Thresholds = STANDARD,
) -> DataFrame:
    """Every buyer labelled VIP, Loyal, Churned, At Risk or New / Low Engagement.

    Sorted by spend descending (null last), ties by customer id.
    """
    return label_segments(rfm_metrics(customers, lines, as_of), thresholds).orderBy(*segment_order())


def _segment_case_sql(t: Thresholds, rec: str = "recency_days", freq: str = "order_frequency",
                      mon: str = "total_monetary_value") -> str:
    return f"""CASE WHEN {freq} >= {t.vip_orders} AND {mon} >= {t.vip_spend} THEN 'VIP'
            WHEN {freq} >= {t.loyal_orders} AND {rec} <= {t.active_days} THEN 'Loyal'
            WHEN {rec} > {t.churn_days} THEN 'Churned'
            WHEN {rec} > {t.active_days} THEN 'At Risk'
            ELSE 'New / Low Engagement' END"""


def rfm_segments_sql(as_of: str, t: Thresholds = STANDARD, line_filter: str = "TRUE") -> str:
    """DuckDB statement of the segment report, for lines passing ``line_filter``."""
    return f"""
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE {line_filter}),
     c AS (SELECT DISTINCT customer_id, first_name, last_name FROM customers),
     s AS (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
                  CAST(date_diff('day', max(l.order_date), DATE '{as_of}') AS INTEGER)
                    AS recency_days,
                  count(DISTINCT l.order_id) AS order_frequency,
                  CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2))
                    AS total_monetary_value
           FROM l JOIN c USING (customer_id)
           GROUP BY c.customer_id, c.first_name, c.last_name)
SELECT customer_id, customer_name, recency_days, order_frequency, total_monetary_value,
       {_segment_case_sql(t)} AS customer_segment
FROM s
ORDER BY total_monetary_value DESC NULLS LAST, customer_id
"""


RFM_SEGMENTS_SQL = rfm_segments_sql("2025-07-01")
CUSTOM_THRESHOLDS = Thresholds(20, Decimal("5000.00"), 8, 60, 180)
RFM_SEGMENTS_CUSTOM_SQL = rfm_segments_sql("2025-07-01", CUSTOM_THRESHOLDS)
TRAILING_YEAR_RFM_SQL = rfm_segments_sql(
    "2025-01-01",
    line_filter="order_date BETWEEN DATE '2025-01-01' - INTERVAL 365 DAY AND DATE '2025-01-01'",
)


def trailing_year_rfm(
    customers: DataFrame,
    lines: DataFrame,
    as_of: dt.date,
    days: int = 365,
    thresholds: Thresholds = STANDARD,
) -> DataFrame:
    """Segments from the ``days`` days of lines up to ``as_of`` only (a historical snapshot)."""
    low = as_of - dt.timedelta(days=days)
    window = lines.where(F.col("order_date").between(F.lit(low), F.lit(as_of)))
    return rfm_segments(customers, window, as_of, thresholds)


def segment_summary(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Members, shares of all customers and of buyers, and mean spend per segment.

    Shares and means are rounded half up to two places in exact integer
    arithmetic. The two denominators are scalar subqueries.
    """
    all_customers = customers.select(F.count_distinct("customer_id")).scalar()
    buyers = segments.select(F.count(F.lit(1))).scalar()
    per_segment = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_monetary_value").alias("spend"),
    )
    return per_segment.select(
        "customer_segment",
        "customers",
        div_half_up(F.col("customers") * 100, all_customers, 2, "decimal(5,2)").alias("pct_of_customers"),
        div_half_up(F.col("customers") * 100, buyers, 2, "decimal(5,2)").alias("pct_of_buyers"),
        div_half_up(F.col("spend"), F.col("customers"), 2, MONEY_SUM).alias("avg_monetary_value"),
    ).orderBy(F.col("customers").desc(), "customer_segment")


def _half_up_sql(num: str, den: str) -> str:
    """DuckDB: num / den rounded half up to cents, for non-negative integer hundredths."""
    return (f"CAST(((2 * CAST(round({num} * 100) AS HUGEINT) + {den}) // (2 * {den})) / 100.0 "
            f"AS DECIMAL(31,2))")


SEGMENT_SUMMARY_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL}),
     g AS (SELECT customer_segment, count(*) AS customers,
                  sum(total_monetary_value) AS spend FROM seg GROUP BY customer_segment),
     t AS (SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS all_c,
                  (SELECT count(*) FROM seg) AS buyers)
SELECT customer_segment, customers,
       CAST({_half_up_sql('100 * customers', 'all_c')} AS DECIMAL(5,2)) AS pct_of_customers,
       CAST({_half_up_sql('100 * customers', 'buyers')} AS DECIMAL(5,2)) AS pct_of_buyers,
       CASE WHEN spend IS NULL THEN NULL
            WHEN spend >= 0 THEN {_half_up_sql('spend', 'customers')}
            ELSE -{_half_up_sql('-spend', 'customers')} END AS avg_monetary_value
FROM g, t
"""


def segment_members(segments: DataFrame, labels: list[str]) -> DataFrame:
    """The segmented customers whose label is exactly one of ``labels``, in report order."""
    wanted = sorted(set(labels))
    return segments.where(F.col("customer_segment").isin(wanted)).orderBy(*segment_order())


SEGMENT_MEMBERS_SQL = f"""
SELECT * FROM ({RFM_SEGMENTS_SQL}) WHERE customer_segment IN ('Churned')
ORDER BY total_monetary_value DESC NULLS LAST, customer_id
"""


def inactive_customers(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers with no order line at all, for onboarding outreach."""
    people = distinct_by_key(customers, "customer_id")
    buyers = lines.select("customer_id").distinct()
    return people.join(buyers, "customer_id", "left_anti").select(
        "customer_id", full_name().alias("customer_name"), "email", "signup_date"
    )


INACTIVE_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, first_name || ' ' || last_name AS customer_name, email, signup_date
FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM order_lines WHERE customer_id IS NOT NULL)
"""


def signup_cohort_retention(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of each signup-month cohort buying in each month relative to signup.

    Lines shrink to distinct (customer, order month) pairs before the join,
    so the hot buyer contributes one row per month.
    """
    people = distinct_by_key(customers, "customer_id").select(
        "customer_id", F.trunc("signup_date", "month").alias("signup_month")
    )
    cohorts = people.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = lines.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    offsets = active.join(people, "customer_id").select(
        "customer_id",
        "signup_month",
        F.months_between("order_month", "signup_month").cast("int").alias("month_offset"),
    )
    per_offset = offsets.groupBy("signup_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return per_offset.join(cohorts, "signup_month").select(
        month_label("signup_month").alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT customer_id, date_trunc('month', signup_date) AS signup_month
           FROM customers),
     z AS (SELECT signup_month, count(*) AS cohort_size FROM c GROUP BY 1),
     a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS order_month
           FROM order_lines),
     o AS (SELECT c.signup_month,
                  CAST((year(a.order_month) - year(c.signup_month)) * 12
                       + month(a.order_month) - month(c.signup_month) AS INTEGER) AS month_offset,
                  count(*) AS active_customers
           FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT strftime(o.signup_month, '%Y-%m') AS cohort_month, o.month_offset, z.cohort_size,
       o.active_customers, o.active_customers / z.cohort_size AS retention
FROM o JOIN z USING (signup_month)
"""


# ---------------------------------------------------------------------------
# Segments at many reporting dates in one pass


def _snapshot_index(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot dates numbered 0, 1, ... in date order (a table of reporting dates)."""
    return snapshots.select("as_of").distinct().withColumn(
        "snap", (F.row_number().over(Window.orderBy("as_of")) - 1).cast("int")
    )


def _date_to_snapshot(dates: DataFrame, index: DataFrame) -> DataFrame:
    """Map each distinct order date to the first snapshot on or after it.

    The window runs over distinct calendar days plus snapshot dates, a table
    bounded by the calendar span, not by the number of lines.
    """
    marks = dates.select(F.col("order_date").alias("d"), F.lit(None).cast("int").alias("snap"),
                         F.lit(0).alias("kind")).unionByName(
        index.select(F.col("as_of").alias("d"), "snap", F.lit(1).alias("kind"))
    )
    ahead = Window.orderBy("d", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    mapped = marks.withColumn("first_snap", F.min("snap").over(ahead))
    return mapped.where((F.col("kind") == 0) & F.col("first_snap").isNotNull()).select(
        F.col("d").alias("order_date"), F.col("first_snap").alias("snap")
    )


def rfm_at_snapshots(
    customers: DataFrame, lines: DataFrame, snapshots: DataFrame, around: int | None = None, tasks: int = 1
) -> DataFrame:
    """RFM metrics of every known buyer at every snapshot date (column ``as_of``).

    At a snapshot D only lines dated on or before D count. One row per
    (customer, snapshot) from the customer's first line on: ``as_of``,
    ``snap``, ``customer_id``, ``recency_days``, ``order_frequency``,
    ``total_monetary_value``.

    With ``around`` there are also ``revenue_before`` of the ``around`` days up to D,
    ``revenue_after`` of as many days after it, and ``orders_after``, the orders of those
    days. A line enters and leaves these periods on fixed dates, so they are running totals too.

    Lines are dealt by order, then by customer, over tasks that grow in number with the
    table, not in size. Customers go to at least ``tasks`` tasks, for callers that hold many
    rows of each.
    """
    index = _snapshot_index(snapshots)
    n_snaps = index.select(F.count(F.lit(1))).scalar()
    line_tasks = tasks_for(lines)
    tasks = max(tasks, line_tasks)
    valid = distinct_lines(lines.repartition(line_tasks, "order_id"))
    # an order counts from the date of its first line; spend and recency per line date
    per_order_day = valid.groupBy("customer_id", "order_id", "order_date").agg(
        F.sum(line_revenue()).alias("rev")
    )
    first_day = F.min("order_date").over(Window.partitionBy("customer_id", "order_id"))
    changes = per_order_day.select(
        "customer_id", "order_date", "rev", (F.col("order_date") == first_day).cast("int").alias("new_orders"))
    dates = lines.select("order_date").distinct()
    totals = {"new_orders": "order_frequency", "rev": "total_monetary_value"}
    if around is None:
        changes = changes.withColumn("last_day", F.col("order_date"))
    else:
        changes = changes.select("customer_id", F.inline(_changes_around(around)))
        dates = dates.select(F.explode(F.array(
            *[F.date_add("order_date", n) for n in (-around, 0, around)])).alias("order_date")).distinct()
        totals |= {"before": "revenue_before", "after": "revenue_after", "later": "orders_after"}
    # one row per calendar day, so every task can have them all
    tagged = changes.join(F.broadcast(_date_to_snapshot(dates, index)), "order_date")
    found = tagged.repartition(line_tasks, "customer_id", "snap").groupBy("customer_id", "snap").agg(
        F.max("last_day").alias("last_day"), *[F.sum(c).alias(c) for c in totals]
    )
    # an inner join stays behind the dealing; Spark would move a semi join before it, into few large tasks
    known = distinct_by_key(customers.select("customer_id").repartition(tasks, "customer_id"), "customer_id")
    activity = found.repartition(tasks, "customer_id").join(known, "customer_id")
    own = Window.partitionBy("customer_id").orderBy("snap")
    upto = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = activity.select(
        "customer_id",
        "snap",
        *[F.sum(c).over(upto).alias(name) for c, name in totals.items()],
        F.max("last_day").over(upto).alias("last_order_date"),
        F.coalesce(F.lead("snap").over(own), n_snaps).alias("next_snap"),
    ).where(F.col("last_order_date").isNotNull())
    # the state after an active snapshot holds until the customer's next active one
    held = running.withColumn("snap", F.explode(F.sequence("snap", F.col("next_snap") - 1)))
    return held.join(F.broadcast(index), "snap").select(
        "as_of",
        "snap",
        "customer_id",
        days_between("as_of", "last_order_date").cast("int").alias("recency_days"),
        F.col("order_frequency").cast("bigint").alias("order_frequency"),
        F.col("total_monetary_value").cast(MONEY_SUM).alias("total_monetary_value"),
        *[F.col(name) for name in list(totals.values())[2:]],
    )


def _changes_around(days: int) -> Column:
    """What the lines of an order day change, and from which date on, in the totals around a snapshot."""

    def change(date: Column, **values: Column) -> Column:
        kinds = {"new_orders": "int", "rev": MONEY_SUM, "last_day": "date", "before": MONEY_SUM,
                 "after": MONEY_SUM, "later": "int"}
        return F.struct(date.alias("order_date"), *[
            values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])

    day, rev = F.col("order_date"), F.col("rev")
    return F.array(
        change(F.date_add(day, -days), after=rev, later=F.lit(1)),
        change(day, new_orders=F.col("new_orders"), rev=rev, last_day=day, before=rev, after=-rev, later=F.lit(-1)),
        change(F.date_add(day, days), before=-rev))


def monthly_segment_snapshots(
    customers: DataFrame, lines: DataFrame, thresholds: Thresholds = STANDARD
) -> DataFrame:
    """Segment sizes and spend at the last day of every month of the order history."""
    span = lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    month_ends = span.select(
        F.explode(
            F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("m")
    ).select(F.last_day("m").alias("as_of"))
    state = rfm_at_snapshots(customers, lines, month_ends)
    labelled = state.withColumn(
        "customer_segment",
        segment_label(F.col("recency_days"), F.col("order_frequency"),
                      F.col("total_monetary_value"), thresholds),
    )
    return labelled.groupBy("as_of", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_monetary_value").cast(MONEY_SUM).alias("total_monetary_value"),
    ).select(
        month_label("as_of").alias("snapshot_month"), "customer_segment", "customers", "total_monetary_value",
    ).orderBy("snapshot_month", "customer_segment")


def segment_transitions(
    customers: DataFrame,
    lines: DataFrame,
    from_date: dt.date,
    to_date: dt.date,
    thresholds: Thresholds = STANDARD,
) -> DataFrame:
    """Customers per (segment at ``from_date``, segment at ``to_date``); null when not yet a buyer."""
    spark = lines.sparkSession
    dates = spark.createDataFrame([(from_date,), (to_date,)], "as_of date")
    state = rfm_at_snapshots(customers, lines, dates)
    labelled = state.withColumn(
        "seg",
        segment_label(F.col("recency_days"), F.col("order_frequency"),
                      F.col("total_monetary_value"), thresholds),
    )
    per_customer = labelled.groupBy("customer_id").agg(
        F.max(F.when(F.col("as_of") == F.lit(from_date), F.col("seg"))).alias("from_segment"),
        F.max(F.when(F.col("as_of") == F.lit(to_date), F.col("seg"))).alias("to_segment"),
    )
    return (
        per_customer.where(F.col("to_segment").isNotNull())
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("from_segment").asc_nulls_first(), "to_segment")
    )


def _segment_at_sql(as_of: str, t: Thresholds = STANDARD) -> str:
    return rfm_segments_sql(as_of, t, f"order_date <= DATE '{as_of}'").replace(
        "ORDER BY total_monetary_value DESC NULLS LAST, customer_id", ""
    )


SEGMENT_TRANSITIONS_SQL = f"""
WITH f AS ({_segment_at_sql('2025-01-01')}),
     t AS ({_segment_at_sql('2025-07-01')})
SELECT f.customer_segment AS from_segment, t.customer_segment AS to_segment,
       count(*) AS customers
FROM t LEFT JOIN f USING (customer_id)
GROUP BY 1, 2
"""


def members_at_campaigns(
    campaigns: DataFrame, customers: DataFrame, lines: DataFrame,
    default: Thresholds = STANDARD, around: int | None = None, tasks: int = 1,
) -> DataFrame:
    """Every campaign's ``as_of`` and members with all columns of ``rfm_at_snapshots``.

    All campaign dates are evaluated in one pass over the lines; each
    campaign's thresholds come from its own struct (null fields take the
    standard values).
    """
    requests = distinct_by_key(campaigns, "campaign_id").select(
        "campaign_id", "as_of", "thresholds",
        F.array_distinct("target_segments").alias("targets"),
    )
    state = rfm_at_snapshots(customers, lines, requests.select("as_of"), around, tasks)
    t = thresholds_from_struct(F.col("thresholds"), default)
    joined = state.join(F.broadcast(requests), "as_of").withColumn(
        "customer_segment",
        segment_label(F.col("recency_days"), F.col("order_frequency"),
                      F.col("total_monetary_value"), t),
    )
    return joined.where(F.array_contains("targets", F.col("customer_segment"))).drop("thresholds", "targets", "snap")


def campaign_members(
    campaigns: DataFrame, customers: DataFrame, lines: DataFrame,
    default: Thresholds = STANDARD, tasks: int = 1,
) -> DataFrame:
    """For each campaign: the customers in its target segments at its date and thresholds.

    Customers are dealt over at least ``tasks`` tasks.
    """
    return members_at_campaigns(campaigns, customers, lines, default, tasks=tasks).select(
        "campaign_id", "customer_id", "customer_segment", "recency_days", "order_frequency",
        "total_monetary_value",
    )


def _thresholds_sql(default: Thresholds = STANDARD) -> dict[str, str]:
    return {
        "vip_orders": f"coalesce(th.vip_orders, {default.vip_orders})",
        "vip_spend": f"coalesce(th.vip_spend, {default.vip_spend})",
        "loyal_orders": f"coalesce(th.loyal_orders, {default.loyal_orders})",
        "active_days": f"coalesce(th.active_days, {default.active_days})",
        "churn_days": f"coalesce(th.churn_days, {default.churn_days})",
    }


_T = _thresholds_sql()

CAMPAIGN_MEMBERS_SQL = f"""
WITH camp AS (SELECT DISTINCT ON (campaign_id) campaign_id, as_of,
                     list_distinct(target_segments) AS targets, thresholds AS th FROM campaigns),
     l AS (SELECT DISTINCT * FROM order_lines),
     c AS (SELECT DISTINCT customer_id FROM customers),
     m AS (SELECT camp.campaign_id, camp.targets, camp.th, l.customer_id,
                  CAST(date_diff('day', max(l.order_date), camp.as_of) AS INTEGER) AS recency_days,
                  count(DISTINCT l.order_id) AS order_frequency,
                  CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2)) AS total_monetary_value
           FROM camp JOIN l ON l.order_date <= camp.as_of JOIN c ON c.customer_id = l.customer_id
           GROUP BY camp.campaign_id, camp.as_of, camp.targets, camp.th, l.customer_id),
     s AS (SELECT *, CASE
             WHEN order_frequency >= {_T['vip_orders']} AND total_monetary_value >= {_T['vip_spend']} THEN 'VIP'
             WHEN order_frequency >= {_T['loyal_orders']} AND recency_days <= {_T['active_days']} THEN 'Loyal'
             WHEN recency_days > {_T['churn_days']} THEN 'Churned'
             WHEN recency_days > {_T['active_days']} THEN 'At Risk'
             ELSE 'New / Low Engagement' END AS customer_segment
           FROM m)
SELECT campaign_id, customer_id, customer_segment, recency_days, order_frequency, total_monetary_value
FROM s WHERE list_contains(targets, customer_segment)
"""

MONTHLY_SEGMENT_SNAPSHOTS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
     c AS (SELECT DISTINCT customer_id FROM customers),
     d AS (SELECT last_day(m) AS as_of FROM (
             SELECT unnest(generate_series(date_trunc('month', min(order_date)),
                                           date_trunc('month', max(order_date)),
                                           INTERVAL 1 MONTH)) AS m FROM l)),
     m AS (SELECT d.as_of, l.customer_id,
                  CAST(date_diff('day', max(l.order_date), d.as_of) AS INTEGER) AS recency_days,
                  count(DISTINCT l.order_id) AS order_frequency,
                  CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2)) AS total_monetary_value
           FROM d JOIN l ON l.order_date <= d.as_of JOIN c ON c.customer_id = l.customer_id
           GROUP BY d.as_of, l.customer_id)
SELECT strftime(as_of, '%Y-%m') AS snapshot_month, {_segment_case_sql(STANDARD)} AS customer_segment,
       count(*) AS customers, CAST(sum(total_monetary_value) AS DECIMAL(31,2)) AS total_monetary_value
FROM m GROUP BY 1, 2
"""


def _refreshed_segments_sql() -> str:
    body = rfm_segments_sql("2025-09-03").replace("FROM order_lines", "FROM merged_lines").replace(
        "FROM customers", "FROM merged_customers"
    )
    return (f"WITH merged_lines AS ({UPSERT_ORDER_LINES_SQL}), "
            f"merged_customers AS ({UPSERT_CUSTOMERS_SQL}) SELECT * FROM ({body})")


REFRESHED_RFM_SEGMENTS_SQL = _refreshed_segments_sql()


def category_segment_mix(
    customers: DataFrame, products: DataFrame, lines: DataFrame, as_of: dt.date | None = None,
    thresholds: Thresholds = STANDARD,
) -> DataFrame:
    """Buyers, units and revenue per (segment, category), and the category's share of the segment.

    Lines reduce to one row per (customer, category) before meeting the
    segments, so the hot buyer adds a row per category, not per line; lines
    of unknown customers or products drop out.
    """
    segments = rfm_segments(customers, lines, as_of, thresholds).select("customer_id", "customer_segment")
    catalog = distinct_by_key(products, "product_id").select("product_id", "category")
    per_customer = spread_join(distinct_lines(lines), catalog, "product_id").groupBy("customer_id", "category").agg(
        F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("rev"),
    )
    mix = per_customer.join(segments, "customer_id").groupBy("customer_segment", "category").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("rev").cast(MONEY_SUM).alias("total_revenue"),
    )
    segment_total = F.sum("total_revenue").over(Window.partitionBy("customer_segment"))
    return mix.withColumn(
        "revenue_share", F.col("total_revenue").cast("double") / segment_total.cast("double")
    ).orderBy("customer_segment", F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())


CATEGORY_SEGMENT_MIX_SQL = f"""
WITH seg AS (SELECT customer_id, customer_segment FROM ({RFM_SEGMENTS_SQL})),
     l AS (SELECT DISTINCT * FROM order_lines),
     p AS (SELECT DISTINCT product_id, category FROM products),
     m AS (SELECT seg.customer_segment, p.category, count(DISTINCT l.customer_id) AS buyers,
                  CAST(sum(l.quantity) AS BIGINT) AS units_sold,
                  CAST(sum(l.quantity * l.unit_price_at_order) AS DECIMAL(31,2)) AS total_revenue
           FROM l JOIN p USING (product_id) JOIN seg USING (customer_id)
           GROUP BY 1, 2)
SELECT *, CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER (PARTITION BY customer_segment) AS DOUBLE)
          AS revenue_share
FROM m
"""


def repeat_purchase_gap(
    customers: DataFrame, lines: DataFrame, as_of: dt.date | None = None,
    thresholds: Thresholds = STANDARD,
) -> DataFrame:
    """Per segment: repeat buyers, gaps, and approximate median / p90 days between consecutive order days.

    A gap is the days between two consecutive distinct order dates of one
    customer. Lines shrink to distinct (customer, day) pairs first; the gap
    window then runs over one customer's days, a calendar-bounded set.
    """
    days = lines.select("customer_id", "order_date").distinct()
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", previous)).where(F.col("gap").isNotNull())
    segments = rfm_segments(customers, lines, as_of, thresholds).select("customer_id", "customer_segment")
    labelled = gaps.join(segments, "customer_id")
    # quantile digests per segment only; a distinct count in the same aggregate
    # would make Spark build one digest per customer first
    q = F.percentile_approx(F.col("gap").cast("double"), [0.5, 0.9], 10_000)
    spread = labelled.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
    repeaters = labelled.select("customer_segment", "customer_id").distinct().groupBy(
        "customer_segment"
    ).agg(F.count(F.lit(1)).alias("repeat_buyers"))
    return spread.join(repeaters, "customer_segment").select(
        "customer_segment", "repeat_buyers", "gaps",
        F.col("q")[0].alias("median_gap_days"), F.col("q")[1].alias("p90_gap_days"),
    )
