"""Declared schemas of the shop tables and of the raw CSV landings.

Every table has one fixed ``StructType``; nothing is inferred. Identifiers are
``bigint`` because line ids outgrow 32 bits, money is exact ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", MONEY),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price_at_order", MONEY),
        T.StructField("order_date", T.DateType()),
    ]
)

# The landings hold every CSV field as received, as text, plus its position.
_LANDING_POSITION = [
    T.StructField("file_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
]

LINE_IMPORTS = T.StructType(
    _LANDING_POSITION + [T.StructField(f.name, T.StringType()) for f in ORDER_LINES.fields]
)

CUSTOMER_IMPORTS = T.StructType(
    _LANDING_POSITION + [T.StructField(f.name, T.StringType()) for f in CUSTOMERS.fields]
)

THRESHOLDS = T.StructType(
    [
        T.StructField("vip_orders", T.IntegerType()),
        T.StructField("vip_spend", MONEY),
        T.StructField("loyal_orders", T.IntegerType()),
        T.StructField("active_days", T.IntegerType()),
        T.StructField("churn_days", T.IntegerType()),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("target_segments", T.ArrayType(T.StringType())),
        T.StructField("thresholds", THRESHOLDS),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_lines": ORDER_LINES,
    "line_imports": LINE_IMPORTS,
    "customer_imports": CUSTOMER_IMPORTS,
    "campaigns": CAMPAIGNS,
}

# Primary key of each shop table.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "products": "product_id",
    "order_lines": "order_item_id",
}

# The three shop tables in load order: dimensions before the fact table.
SHOP_TABLES: tuple[str, ...] = ("customers", "products", "order_lines")

# Declared character limits (VARCHAR lengths) of the text columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {"first_name": 50, "last_name": 50, "email": 100, "country": 50},
    "products": {"product_name": 100, "category": 50},
}
