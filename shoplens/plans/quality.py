"""Constraint and data-quality checks over the shop tables.

Spark's catalog enforces neither primary keys, NOT NULL nor foreign keys, so
each declared constraint becomes a check that returns its violations. Checks
are aggregates and joins on executors; only the (small) violation lists or
counts are results. Advisory checks (order consistency, signup order) report
without removing anything.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import clip_text
from shoplens.operators.rows import distinct_by_key, distinct_lines, keep_first, tasks_for, with_missing_flag
from shoplens.schema import MAX_LENGTHS, PRIMARY_KEYS, SCHEMAS, SHOP_TABLES

ShopTables = dict[str, DataFrame]


def check_not_null(tables: ShopTables) -> DataFrame:
    """Null count of every declared column of the three shop tables (17 rows, zeros included).

    One aggregate pass per table; every stored row counts.
    """
    parts = []
    for name in SHOP_TABLES:
        cols = [f.name for f in SCHEMAS[name].fields]
        counts = tables[name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.select(
                F.explode(
                    F.array(*[
                        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                 F.col(c).cast("bigint").alias("null_count"))
                        for c in cols
                    ])
                ).alias("r")
            ).select("r.*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t in SHOP_TABLES
    for c in [f.name for f in SCHEMAS[t].fields]
)


def _row_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def check_primary_key(tables: ShopTables) -> DataFrame:
    """Key values held by two or more stored rows, plus a row for null keys.

    ``distinct_rows`` tells copies (1) from conflicting rows (more).
    """
    parts = []
    for name in SHOP_TABLES:
        df = tables[name]
        key = PRIMARY_KEYS[name]
        grouped = df.groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(_row_struct(df)).alias("distinct_rows"),
        )
        parts.append(
            grouped.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"), "key_value", "row_count", "distinct_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count,
       count(DISTINCT ({', '.join(f.name for f in SCHEMAS[t].fields)})) AS distinct_rows
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"""
    for t, k in PRIMARY_KEYS.items()
)


@F.pandas_udf(T.StringType())
def email_match_key(emails: pd.Series) -> pd.Series:
    """Emails as compared: case folded, without accents; white space stays significant.

    Accents are combining marks after decomposition, so é equals e, while letters of
    their own such as ø and æ stay apart. Spark's collations do not make that difference.
    """

    def key(email: str | None) -> str | None:
        if email is None or email.isascii():
            return email and email.lower()
        letters = unicodedata.normalize("NFD", email.casefold())
        return "".join(c for c in letters if not unicodedata.combining(c))

    return emails.map(key)


def check_unique_email(customers: DataFrame) -> DataFrame:
    """Groups of equal emails (case and accents ignored) held by two or more customers."""
    people = distinct_by_key(customers, "customer_id").where(F.col("email").isNotNull())
    groups = people.groupBy(email_match_key(F.col("email")).alias("__match")).agg(
        F.min(F.collate(F.col("email"), "UTF8_BINARY")).alias("email"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return groups.where(F.col("customer_count") >= 2).select(
        F.collate(F.col("email"), "UTF8_BINARY").alias("email"), "customer_count", "customer_ids"
    )


def check_foreign_keys(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct lines whose customer or product is missing: 'customer', 'product' or 'both'."""
    flagged = with_missing_flag(distinct_lines(lines), customers, "customer_id", "customer_id", "__c")
    flagged = with_missing_flag(flagged, products, "product_id", "product_id", "__p")
    missing = (
        F.when(F.col("__c") & F.col("__p"), F.lit("both"))
        .when(F.col("__c"), F.lit("customer"))
        .when(F.col("__p"), F.lit("product"))
    )
    return flagged.select("order_item_id", "customer_id", "product_id", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


CHECK_FOREIGN_KEYS_SQL = """
WITH l AS (SELECT DISTINCT order_item_id, customer_id, product_id FROM order_lines),
     f AS (SELECT l.*,
                  customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS hc,
                  product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS hp
           FROM l)
SELECT order_item_id, customer_id, product_id,
       CASE WHEN NOT coalesce(hc, false) AND NOT coalesce(hp, false) THEN 'both'
            WHEN NOT coalesce(hc, false) THEN 'customer' ELSE 'product' END AS missing
FROM f WHERE NOT coalesce(hc, false) OR NOT coalesce(hp, false)
"""


def over_length(df: DataFrame, table_name: str) -> DataFrame:
    """Cells of one table longer than their declared length, in code points, as stored."""
    key = PRIMARY_KEYS[table_name]
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("char_length"),
                 F.lit(n).alias("max_length"))
        for c, n in MAX_LENGTHS[table_name].items()
    ])
    rows = distinct_by_key(df, key).select(F.col(key).alias("row_id"), F.explode(cells).alias("v"))
    return rows.where(F.col("v.char_length") > F.col("v.max_length")).select(
        F.lit(table_name).alias("table_name"), "row_id", "v.column_name", "v.char_length",
        "v.max_length",
    )


def check_lengths(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Text values longer than their declared length, for customers and products."""
    return over_length(customers, "customers").unionByName(over_length(products, "products"))


CHECK_LENGTHS_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{t}' AS table_name, {PRIMARY_KEYS[t]} AS row_id, '{c}' AS column_name,
       CAST(length({c}) AS INTEGER) AS char_length, {n} AS max_length
FROM {t} WHERE length({c}) > {n}"""
    for t, limits in MAX_LENGTHS.items()
    for c, n in limits.items()
)


def _inconsistent_orders(lines: DataFrame) -> DataFrame:
    """The orders of ``check_order_consistency``, found without counting distinct values; no line may repeat."""
    baskets = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("c0"), F.max("customer_id").alias("c1"),
        F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    return baskets.groupBy("order_id").agg(
        F.sum("n").alias("n"), F.count("product_id").alias("products"), F.min("c0").alias("c0"),
        F.max("c1").alias("c1"), F.min("d0").alias("d0"), F.max("d1").alias("d1"),
    ).where("products < n or c0 < c1 or d0 < d1").select("order_id")


def check_order_consistency(lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on customer or date, or repeat a product (advisory).

    Distinct values are counted for suspect orders only: counting several kinds of them at
    once copies every line once per kind.
    """
    lines = distinct_lines(lines)
    suspects = _inconsistent_orders(lines).select(F.col("order_id").alias("suspect"))
    per_order = lines.join(suspects, F.col("order_id").eqNullSafe(F.col("suspect")), "left_semi").groupBy("order_id").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("order_date").alias("date_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_id").alias("product_count"),
    )
    return per_order.where(
        (F.col("customer_count") > 1)
        | (F.col("date_count") > 1)
        | (F.col("product_count") < F.col("line_count"))
    )


CHECK_ORDER_CONSISTENCY_SQL = """
SELECT order_id, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_date) AS date_count, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT order_date) > 1
    OR count(DISTINCT product_id) < count(*)
"""


def check_signup_before_order(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Known customers whose first order is strictly before their signup date (advisory)."""
    first = lines.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    people = distinct_by_key(customers, "customer_id").select("customer_id", "signup_date")
    joined = first.join(people, "customer_id")
    return joined.where(F.col("first_order_date") < F.col("signup_date")).select(
        "customer_id", "signup_date", "first_order_date",
        F.datediff("signup_date", "first_order_date").cast("int").alias("days_early"),
    )


CHECK_SIGNUP_BEFORE_ORDER_SQL = """
WITH f AS (SELECT customer_id, min(order_date) AS first_order_date FROM order_lines GROUP BY 1),
     c AS (SELECT DISTINCT customer_id, signup_date FROM customers)
SELECT c.customer_id, c.signup_date, f.first_order_date,
       CAST(date_diff('day', f.first_order_date, c.signup_date) AS INTEGER) AS days_early
FROM f JOIN c USING (customer_id) WHERE f.first_order_date < c.signup_date
"""


def filter_valid_references(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct lines whose customer and product both exist; no line repeats.

    Lines meet only the small sets of missing keys (anti joins), not the
    dimension tables, so the skewed reference keys are never shuffled.
    """
    flagged = with_missing_flag(distinct_lines(lines), customers, "customer_id", "customer_id", "__c")
    flagged = with_missing_flag(flagged, products, "product_id", "product_id", "__p")
    return flagged.where(~F.col("__c") & ~F.col("__p")).select(
        *[f.name for f in SCHEMAS["order_lines"].fields]
    )


FILTER_VALID_REFERENCES_SQL = """
SELECT DISTINCT * FROM order_lines
WHERE customer_id IN (SELECT customer_id FROM customers)
  AND product_id IN (SELECT product_id FROM products)
"""


def dedupe_products(products: DataFrame) -> DataFrame:
    """One catalog row per exact (category, product_name): the one with the smallest id."""
    return keep_first(products, ["category", "product_name"], ["product_id"])


DEDUPE_PRODUCTS_SQL = """
SELECT DISTINCT product_id, product_name, category, unit_price FROM (
  SELECT *, row_number() OVER (PARTITION BY category, product_name ORDER BY product_id) AS rn
  FROM (SELECT DISTINCT * FROM products)) WHERE rn = 1
"""


def dedupe_basket_lines(lines: DataFrame) -> DataFrame:
    """One line per (order, product): the one with the smallest line id; quantities not merged."""
    return keep_first(distinct_lines(lines), ["order_id", "product_id"], ["order_item_id"]).select(
        *[f.name for f in SCHEMAS["order_lines"].fields]
    )


DEDUPE_BASKET_LINES_SQL = """
SELECT order_item_id, order_id, customer_id, product_id, quantity, unit_price_at_order, order_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY order_item_id) AS rn
      FROM (SELECT DISTINCT * FROM order_lines)) WHERE rn = 1
"""


def _count(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "violations"
    )


def _any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def _row_profile(df: DataFrame) -> DataFrame:
    """Each distinct row once with its number of stored copies (combined map-side)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))


def _absent(lines: DataFrame, parent: DataFrame, key: str, check: str) -> DataFrame:
    """How many ``lines`` have a null ``key`` or one that ``parent`` lacks; lines are counted per key first."""
    used = lines.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    absent = used.join(parent.select(key).distinct(), key, "left_anti")
    return absent.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit("order_lines").alias("table_name"), F.lit(check).alias("check_name"), "violations")


def data_quality_report(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Violation counts per shop table and check, zeros included, as one load report.

    Each table is grouped once into its distinct rows with copy counts; null
    rows, repeated rows, conflicting keys (and repeated product names) are all
    read off that profile. Order lines are dealt by order once, whole, so that
    Spark reuses this shuffle for every check on them.
    """
    tasks = tasks_for(lines)
    tables = {"customers": customers, "products": products, "order_lines": lines.repartition(tasks, "order_id")}
    parts = []
    for name in SHOP_TABLES:
        df = tables[name]
        key = PRIMARY_KEYS[name]
        profile = _row_profile(df)
        stats = profile.agg(
            F.coalesce(F.sum(F.when(_any_null(df.columns), F.col("__copies"))), F.lit(0))
            .cast("bigint").alias("null_rows"),
            (F.coalesce(F.sum("__copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        ).select(F.lit(name).alias("table_name"), "null_rows", "repeated_rows")
        parts.append(stats.unpivot("table_name", ["null_rows", "repeated_rows"], "check_name", "violations"))
        keys = [key] if isinstance(key, str) else list(key)
        ids = profile.select(*keys)
        if name == "order_lines":
            ids = ids.repartition(tasks, *keys)
        conflicts = ids.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        parts.append(_count(conflicts, name, "conflicting_keys"))
        if name == "products":
            # dedupe_products keeps one distinct row per exact (category, product_name)
            names = profile.groupBy("category", "product_name").agg(F.count(F.lit(1)).alias("n"))
            parts.append(names.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
                F.lit("products").alias("table_name"), F.lit("repeated_names").alias("check_name"), "violations"
            ))
    emails = check_unique_email(customers).agg(
        F.coalesce(F.sum("customer_count"), F.lit(0)).cast("bigint").alias("violations")
    ).select(F.lit("customers").alias("table_name"), F.lit("repeated_emails").alias("check_name"),
             "violations")
    parts.append(emails)
    lengths = check_lengths(customers, products)
    for name in ("customers", "products"):
        parts.append(_count(lengths.where(F.col("table_name") == name).select("row_id").distinct(),
                            name, "over_length"))
    parts.append(_count(check_signup_before_order(customers, lines), "customers",
                        "signup_after_first_order"))
    # The counts keep Spark from reading fewer columns for one check, and so shuffling anew for it.
    once = distinct_lines(_row_profile(tables["order_lines"]).where("__copies > 0"))
    parts.append(_absent(once, customers, "customer_id", "missing_customer"))
    parts.append(_absent(once, products, "product_id", "missing_product"))
    parts.append(_count(_inconsistent_orders(once), "order_lines", "inconsistent_orders"))
    parts.append(_count(once.where(F.col("quantity") < 0), "order_lines", "negative_quantity"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("violations").cast("bigint"))


def clip_text_to_schema(customers: DataFrame) -> DataFrame:
    """Customers with text cut to the declared lengths (code points); nothing trimmed."""
    limits = MAX_LENGTHS["customers"]
    return distinct_by_key(customers, "customer_id").select(
        *[clip_text(f.name, limits[f.name]).alias(f.name) if f.name in limits else F.col(f.name)
          for f in SCHEMAS["customers"].fields]
    )


CLIP_TEXT_TO_SCHEMA_SQL = """
SELECT DISTINCT customer_id, substring(first_name, 1, 50) AS first_name,
       substring(last_name, 1, 50) AS last_name, substring(email, 1, 100) AS email,
       substring(country, 1, 50) AS country, signup_date
FROM customers
"""


CHECK_UNIQUE_EMAIL_SQL = """
WITH c AS (SELECT DISTINCT customer_id, email FROM customers WHERE email IS NOT NULL)
SELECT min(email) AS email, count(DISTINCT customer_id) AS customer_count,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM c GROUP BY strip_accents(lower(email))
HAVING count(DISTINCT customer_id) >= 2
"""


def any_null_sql(table: str) -> str:
    """DuckDB condition: a row of ``table`` has a null in some declared column."""
    return " OR ".join(f"{f.name} IS NULL" for f in SCHEMAS[table].fields)


def _report_sql() -> str:
    parts = []
    for t, k in PRIMARY_KEYS.items():
        parts.append(f"SELECT '{t}', 'null_rows', count(*) FROM {t} WHERE {any_null_sql(t)}")
        parts.append(f"SELECT '{t}', 'repeated_rows', (SELECT count(*) FROM {t}) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))")
        parts.append(f"SELECT '{t}', 'conflicting_keys', count(*) FROM (SELECT {k} FROM "
                     f"(SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1)")
    parts.append(f"SELECT 'customers', 'repeated_emails', coalesce(sum(customer_count), 0) "
                 f"FROM ({CHECK_UNIQUE_EMAIL_SQL})")
    for t, limits in MAX_LENGTHS.items():
        cond = " OR ".join(f"length({c}) > {n}" for c, n in limits.items())
        parts.append(f"SELECT '{t}', 'over_length', count(DISTINCT {PRIMARY_KEYS[t]}) FROM {t} WHERE {cond}")
    parts.append(f"SELECT 'customers', 'signup_after_first_order', count(*) FROM ({CHECK_SIGNUP_BEFORE_ORDER_SQL})")
    parts.append(f"SELECT 'products', 'repeated_names', (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) - "
                 f"(SELECT count(*) FROM ({DEDUPE_PRODUCTS_SQL}))")
    parts.append(f"SELECT 'order_lines', 'missing_customer', count(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) "
                 f"WHERE missing IN ('customer', 'both')")
    parts.append(f"SELECT 'order_lines', 'missing_product', count(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) "
                 f"WHERE missing IN ('product', 'both')")
    parts.append(f"SELECT 'order_lines', 'inconsistent_orders', count(*) FROM ({CHECK_ORDER_CONSISTENCY_SQL})")
    parts.append("SELECT 'order_lines', 'negative_quantity', count(*) FROM "
                 "(SELECT DISTINCT * FROM order_lines) WHERE quantity < 0")
    body = " UNION ALL ".join(f"({p})" for p in parts)
    return f"SELECT col0 AS table_name, col1 AS check_name, CAST(col2 AS BIGINT) AS violations FROM ({body}) AS r(col0, col1, col2)"


DATA_QUALITY_REPORT_SQL = _report_sql()
