"""The recency / frequency / monetary (RFM) segment rule.

Five fixed thresholds, tested in order; the first rule that holds names the
segment:

1. frequency >= vip_orders and spend >= vip_spend   -> VIP (recency ignored)
2. frequency >= loyal_orders and recency <= active_days -> Loyal
3. recency > churn_days                              -> Churned
4. recency > active_days                             -> At Risk
5. otherwise                                         -> New / Low Engagement
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels, spelled exactly as reports and campaign lists use them.
VIP = "VIP"
LOYAL = "Loyal"
CHURNED = "Churned"
AT_RISK = "At Risk"
NEW = "New / Low Engagement"
SEGMENT_LABELS = (VIP, LOYAL, CHURNED, AT_RISK, NEW)


@dataclass(frozen=True)
class Thresholds:
    """Segment thresholds; the defaults are the shop's standard values."""

    vip_orders: int = 5
    vip_spend: Decimal = Decimal("300.00")
    loyal_orders: int = 3
    active_days: int = 60
    churn_days: int = 120

    def columns(self) -> dict[str, Column]:
        return {
            "vip_orders": F.lit(self.vip_orders),
            "vip_spend": F.lit(Decimal(str(self.vip_spend))).cast("decimal(10,2)"),
            "loyal_orders": F.lit(self.loyal_orders),
            "active_days": F.lit(self.active_days),
            "churn_days": F.lit(self.churn_days),
        }


STANDARD = Thresholds()


def segment_label(
    recency: Column,
    frequency: Column,
    monetary: Column,
    thresholds: Thresholds | dict[str, Column] = STANDARD,
) -> Column:
    """Searched CASE over the five rules; thresholds may be literals or columns.

    A null spend fails the VIP test (a comparison with null is not true).
    """
    t = thresholds.columns() if isinstance(thresholds, Thresholds) else thresholds
    vip = (frequency >= t["vip_orders"]) & (monetary >= t["vip_spend"])
    loyal = (frequency >= t["loyal_orders"]) & (recency <= t["active_days"])
    return (
        F.when(F.coalesce(vip, F.lit(False)), F.lit(VIP))
        .when(F.coalesce(loyal, F.lit(False)), F.lit(LOYAL))
        .when(recency > t["churn_days"], F.lit(CHURNED))
        .when(recency > t["active_days"], F.lit(AT_RISK))
        .otherwise(F.lit(NEW))
    )


def thresholds_from_struct(struct: Column, default: Thresholds = STANDARD) -> dict[str, Column]:
    """Per-row thresholds from a nullable struct column; a null struct or field takes the default."""
    base = default.columns()
    return {name: F.coalesce(struct.getField(name), value) for name, value in base.items()}
