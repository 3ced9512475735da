"""Whom campaigns contact, and how they went: who ordered again, and what they spent."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.rows import distinct_by_key, tasks_for
from shoplens.plans.retention import CAMPAIGN_MEMBERS_SQL, campaign_members, members_at_campaigns

REVENUE = "decimal(31,2)"

#: Turns that one task holds while it decides whom to contact. A turn is a date and an id, far smaller than a line.
TASK_TURNS = 4_000_000


def campaign_results(campaigns: DataFrame, customers: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Members, responders and revenue of every campaign in the ``days`` days before and after its date.

    A responder has a line after the campaign's date, up to ``days`` days later. The date itself
    belongs to the period before. Both periods are running totals of the customer, like the spend
    that makes them a member, so members never meet the lines again. Campaigns without members
    have no response rate and no revenue.
    """
    totals = members_at_campaigns(campaigns, customers, lines, around=days).groupBy("campaign_id").agg(
        F.count("*").alias("members"), F.count_if(F.col("orders_after") > 0).alias("responders"),
        F.sum("revenue_before").alias("before"), F.sum("revenue_after").alias("after"))
    requests = distinct_by_key(campaigns, "campaign_id").select("campaign_id")
    zero = F.lit(0)
    return requests.join(totals, "campaign_id", "left").select(
        "campaign_id", F.coalesce("members", zero).cast("long").alias("members"),
        F.coalesce("responders", zero).cast("long").alias("responders"),
        (F.col("responders") / F.col("members")).alias("response_rate"),
        F.coalesce("before", zero).cast(REVENUE).alias("revenue_before"),
        F.coalesce("after", zero).cast(REVENUE).alias("revenue_after"))


def campaign_contact_plan(
    campaigns: DataFrame, customers: DataFrame, lines: DataFrame, gap_days: int = 30
) -> DataFrame:
    """(campaign_id, customer_id, contacted, blocked_by) for every member of every campaign.

    Campaigns take turns by date, then id. A member is contacted unless an earlier turn contacted
    the same customer less than ``gap_days`` before; ``blocked_by`` names that campaign. Who was
    held back holds back nobody. A customer's turns form one short array, at most one entry per
    campaign. One pass over it finds the contacts; each of them holds back the turns up to the next.
    More customers or campaigns mean more tasks, not more turns in each.
    """
    tasks = math.ceil(customers.count() * campaigns.count() / TASK_TURNS)
    requests = distinct_by_key(campaigns, "campaign_id").select("campaign_id", "as_of")
    turns = campaign_members(campaigns, customers, lines, tasks=tasks).select("campaign_id", "customer_id").join(
        F.broadcast(requests), "campaign_id").groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("as_of", "campaign_id"))).alias("turns"))
    start = F.struct(
        F.lit(None).cast("date").alias("day"), F.lit(1).alias("place"),
        F.array().cast("array<struct<campaign_id:bigint,place:int>>").alias("contacts"))

    def decide(last: Column, turn: Column) -> Column:
        held = F.coalesce(F.datediff(turn["as_of"], last["day"]) < gap_days, F.lit(False))
        contact = F.struct(turn["campaign_id"].alias("campaign_id"), last["place"].alias("place"))
        return F.struct(
            F.when(held, last["day"]).otherwise(turn["as_of"]).alias("day"),
            (last["place"] + 1).alias("place"),
            F.when(held, last["contacts"]).otherwise(F.concat(last["contacts"], F.array(contact))).alias("contacts"))

    def led_by(contact: Column, following: Column) -> Column:
        own = F.slice("turns", contact["place"], following - contact["place"])
        return F.transform(own, lambda turn: F.struct(
            turn["campaign_id"].alias("campaign_id"),
            F.when(turn["campaign_id"] != contact["campaign_id"], contact["campaign_id"]).alias("blocked_by")))

    plan = F.aggregate("turns", start, decide, lambda last: F.flatten(F.transform(
        last["contacts"], lambda contact, i: led_by(
            contact, F.coalesce(F.get(last["contacts"], i + 1)["place"], last["place"])))))
    return turns.select("customer_id", F.inline(plan)).select(
        "campaign_id", "customer_id", F.col("blocked_by").isNull().alias("contacted"), "blocked_by")


def mailing_lists(plan: DataFrame, customers: DataFrame) -> DataFrame:
    """Name and email of everybody whom ``plan`` contacts, sorted by campaign and customer.

    Contacts are dealt over tasks by their number: as two ids they pack so well that Spark,
    which goes by bytes, would put many millions into one task.
    """
    contacts = plan.where("contacted").select("campaign_id", "customer_id")
    tasks = tasks_for(contacts, customers)
    people = distinct_by_key(customers.repartition(tasks, "customer_id"), "customer_id")
    named = contacts.repartition(tasks, "customer_id").join(people, "customer_id").select(
        "campaign_id", "customer_id", "first_name", "last_name", "email")
    order = ["campaign_id", "customer_id"]
    return named.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


CAMPAIGN_RESULTS_SQL = f"""
WITH m AS (SELECT campaign_id, customer_id, as_of FROM ({CAMPAIGN_MEMBERS_SQL}) JOIN campaigns USING (campaign_id)),
     l AS (SELECT DISTINCT * FROM order_lines),
     x AS (SELECT m.campaign_id, m.customer_id, l.quantity * l.unit_price_at_order AS revenue,
                  l.order_date > as_of AND l.order_date <= as_of + 30 AS later,
                  l.order_date <= as_of AND l.order_date > as_of - 30 AS earlier
           FROM m LEFT JOIN l USING (customer_id))
SELECT c.campaign_id, count(DISTINCT customer_id) AS members,
       count(DISTINCT customer_id) FILTER (later) AS responders,
       CASE WHEN count(customer_id) > 0 THEN count(DISTINCT customer_id) FILTER (later) / count(DISTINCT customer_id)
       END AS response_rate,
       CAST(coalesce(sum(revenue) FILTER (earlier), 0) AS DECIMAL(31,2)) AS revenue_before,
       CAST(coalesce(sum(revenue) FILTER (later), 0) AS DECIMAL(31,2)) AS revenue_after
FROM campaigns c LEFT JOIN x USING (campaign_id) GROUP BY 1
"""
