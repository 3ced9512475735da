"""Customer identity groups: records linked transitively through shared emails.

Records and their emails form a bipartite graph; groups are its connected
components, each named by its smallest customer id. The components come from
iterated min-label propagation with pointer jumping, all as DataFrame
aggregates and joins: each round every email takes the smallest label of its
records, every record the smallest label of its emails, and then the label of
its label. Each round's labels are checkpointed (lineage stays one round
long), and the loop stops when no label changes: labels only ever decrease
to another node id, so it always ends, and no round limit can cut a long chain
of shared emails short. A popular email is a hot key only for a ``min``
aggregate, which Spark combines map-side. Emails of a single record link nothing
and take no part in the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.rows import distinct_lines, spread_join
from shoplens.plans.imports import import_customer_files, strip_space
from shoplens.plans.quality import email_match_key


def email_links(customers: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct (customer_id, email key) pairs from stored emails and valid landed rows."""
    valid, _ = import_customer_files(landed)
    emails = customers.select("customer_id", "email").unionByName(valid.select("customer_id", "email"))
    return (
        emails.where(F.col("customer_id").isNotNull())
        .select("customer_id", email_match_key(strip_space(F.col("email"))).alias("key"))
        .distinct()
    )


def connected_groups(links: DataFrame, node: str = "customer_id", key: str = "key") -> DataFrame:
    """Per node: ``group_id``, the smallest node of its component, and ``group_size``."""
    links = links.where(F.col(node).isNotNull()).select(node, key).distinct().checkpoint()
    # A key held by one node links nothing; any other is named by its smallest node from here on.
    hubs = links.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(node).alias("hub"), F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    edges = _large_join(links, hubs, key).select(node, "hub").distinct().checkpoint()
    labels = edges.groupBy(node).agg(F.min("hub").alias("label")).checkpoint()
    while True:
        hub_min = _large_join(edges, labels, node).groupBy("hub").agg(F.min("label").alias("low"))
        near = _large_join(edges, hub_min, "hub").groupBy(node).agg(F.min("low").alias("near"))
        step = _large_join(labels, near, node).select(
            node, F.col("label").alias("old"), F.least("label", "near").alias("label"))
        # pointer jumping: adopt the label of the current label
        parent = step.select(F.col(node).alias("label"), F.col("label").alias("grand"))
        jumped = _large_join(step, parent, "label").select(
            node, "old", F.least("label", "grand").alias("label")).checkpoint()
        labels = jumped.select(node, "label")
        if jumped.where("old <> label").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    grouped = _large_join(labels, sizes, "label")
    return _large_join(links.select(node).distinct(), grouped, node, "left").select(
        F.col(node).cast("bigint").alias(node), F.coalesce("label", node).cast("bigint").alias("group_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
    )


def _large_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the customers.

    Their few narrow columns look small by file size, so Spark would send millions of rows
    through the driver to broadcast them; a merge join keeps them on the executors.
    """
    return left.join(right.hint("merge"), on, how)


def customer_identity_groups(customers: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per customer record (stored or validly landed) with its identity group."""
    return connected_groups(email_links(customers, landed))


def merged_people(customers: DataFrame, landed: DataFrame) -> DataFrame:
    """(customer_id, kept_id): the record that each customer record is merged into.

    Records are one person when they share an email, directly or through others; blank emails
    link nobody. The smallest id of a person is kept.
    """
    links = email_links(customers, landed).withColumn("key", F.nullif("key", F.lit("")))
    return connected_groups(links).select("customer_id", F.col("group_id").alias("kept_id"))


def move_lines(lines: DataFrame, people: DataFrame) -> DataFrame:
    """``lines`` under the kept customer ids; all else stays, lines of unknown customers too."""
    moved = people.where("customer_id <> kept_id")
    return spread_join(distinct_lines(lines), moved, "customer_id", how="left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id")).select(*lines.columns)


def people_with_orders(customers: DataFrame, people: DataFrame, moved_lines: DataFrame) -> DataFrame:
    """The kept record of every person, the number of records merged into it, its orders and revenue.

    Lines are first added up per order, so a customer with very many lines is spread over tasks.
    """
    records = people.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count("*").alias("records"))
    revenue = F.sum(F.col("quantity") * F.col("unit_price_at_order"))
    totals = moved_lines.groupBy("customer_id", "order_id").agg(revenue.alias("revenue")).groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"), F.sum("revenue").alias("total_revenue"))
    people_records = _large_join(customers, records, "customer_id")
    return _large_join(people_records, totals, "customer_id", "left").select(
        *customers.columns, "records", F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(31,2)").alias("total_revenue"))
