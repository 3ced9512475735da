"""Catalog setup, guarded reloads, CSV export and month-partitioned storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import month_label
from shoplens.operators.rows import distinct_lines, with_missing_flag
from shoplens.plans.quality import any_null_sql, email_match_key, over_length
from shoplens.schema import MAX_LENGTHS, PRIMARY_KEYS, SCHEMAS, SHOP_TABLES
from shoplens.sources.catalog import (
    create_namespace,
    describe_tables,
    recreate_tables,
    replace_table_contents,
)
from shoplens.sources.csv import read_csv, write_csv
from shoplens.sources.versions import read_committed, write_attempt


def create_shop_schema(spark: SparkSession, namespace: str, location: str | None = None) -> DataFrame:
    """Create the namespace if missing, drop and recreate the three empty typed tables.

    Returns the columns as the catalog reports them afterwards.
    """
    create_namespace(spark, namespace, location)
    recreate_tables(spark, namespace)
    return describe_tables(spark, namespace)


def _violating_rows(name: str, distinct: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of table ``name`` with at least one violation."""
    key = PRIMARY_KEYS[name]
    any_null = F.lit(False)
    for c in distinct.columns:
        any_null = any_null | F.col(c).isNull()
    conflicted = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(key)
    bad = [distinct.where(any_null), distinct.join(conflicted, key, "left_semi")]
    if name == "order_lines":
        flagged = with_missing_flag(distinct, tables["customers"], "customer_id", "customer_id", "__c")
        flagged = with_missing_flag(flagged, tables["products"], "product_id", "product_id", "__p")
        bad.append(flagged.where(F.col("__c") | F.col("__p")).drop("__c", "__p"))
    else:
        long_ids = over_length(distinct, name).select(F.col("row_id").alias(key))
        bad.append(distinct.join(long_ids, key, "left_semi"))
    out = bad[0]
    for b in bad[1:]:
        out = out.unionByName(b)
    return out.distinct()


def reload_shop_tables(spark: SparkSession, namespace: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Replace the three tables of ``namespace`` with the inputs, only if every check passes.

    All three inputs are validated before the first write; dimensions are
    written before the order lines. The same inputs always leave the same
    contents, so a repeated run is safe.
    """
    distinct = {name: tables[name].distinct() for name in SHOP_TABLES}
    counts = []
    for name in SHOP_TABLES:
        stats = distinct[name].agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
        violations = _violating_rows(name, distinct[name], distinct).count()
        counts.append((name, int(stats), int(violations)))
    clean = all(v == 0 for _, _, v in counts)
    if clean:
        for name in SHOP_TABLES:  # dimensions first, then the order lines
            replace_table_contents(spark, namespace, name, distinct[name])
    return spark.createDataFrame(
        [(n, r, v, clean) for n, r, v in counts],
        "table_name string, rows bigint, violations bigint, written boolean",
    )


def _checked(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``reason``: 'null', else 'length' where a text is too long, else null."""
    reason = F.when(F.exists(F.array(*[F.col(c).isNull() for c in rows.columns]), lambda x: x), "null")
    for column, longest in MAX_LENGTHS.get(name, {}).items():
        reason = reason.when(F.char_length(column) > longest, "length")
    return rows.withColumn("reason", reason)


def _checked_customers(customers: DataFrame) -> DataFrame:
    """Also 'email' where a sound customer with a smaller id has the same email.

    Customers meet only the ids of first holders, so a popular email is never gathered in one task.
    """
    checked = _checked(customers, "customers")
    holders = checked.where("reason is null").groupBy(email_match_key(F.col("email"))).agg(
        F.min("customer_id").alias("customer_id")).select("customer_id", F.lit(True).alias("__first"))
    taken = F.when(F.col("reason").isNull() & F.col("__first").isNull(), "email").otherwise(F.col("reason"))
    return checked.join(holders, "customer_id", "left").withColumn("reason", taken).select(*checked.columns)


def _checked_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Also 'customer' or 'product' where a line's key names no row of the loaded tables."""
    checked = with_missing_flag(_checked(lines, "order_lines"), customers, "customer_id", "customer_id", "__c")
    checked = with_missing_flag(checked, products, "product_id", "product_id", "__p")
    reason = F.coalesce("reason", F.when(F.col("__c"), "customer").when(F.col("__p"), "product"))
    return checked.withColumn("reason", reason).drop("__c", "__p")


def load_valid_shop_rows(spark: SparkSession, namespace: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Load the rows that meet all constraints; (table_name, row_id, reason) of the others.

    The first reason that holds counts: 'null', 'length', 'email' (taken by a smaller customer
    id), then for order lines 'customer' and 'product', which must themselves have been loaded.
    Rejected rows go to ``<table>_rejected`` with their reason. Both replace earlier contents, so
    a repeated run leaves the same tables.
    """
    rejected = []
    for name in SHOP_TABLES:  # order lines last: they are checked against the loaded dimensions
        rows = tables[name].distinct()
        if name == "customers":
            checked = _checked_customers(rows)
        elif name == "products":
            checked = _checked(rows, name)
        else:
            checked = _checked_lines(rows, *(spark.table(f"`{namespace}`.`{t}`") for t in SHOP_TABLES[:2]))
        checked = checked.checkpoint()
        replace_table_contents(spark, namespace, name, checked.where("reason is null"))
        replace_table_contents(spark, namespace, f"{name}_rejected", checked.where("reason is not null"))
        rejected.append(spark.table(f"`{namespace}`.`{name}_rejected`").select(
            F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_id"), "reason"))
    return reduce(DataFrame.unionByName, rejected)


def export_tables_csv(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table's distinct rows as a headed CSV folder; count the rows read back."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in SHOP_TABLES:
        path = f"{folder}/{name}"
        write_csv(tables[name].distinct(), path)
        counts.append((name, read_csv(spark, path, SCHEMAS[name]).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


LINES_BY_MONTH = "table"


def write_lines_by_month(lines: DataFrame, path: str) -> DataFrame:
    """Store the distinct lines partitioned by order month as the new contents of ``path``.

    Each write is a new committed version (see ``shoplens.sources.versions``);
    :func:`read_lines_by_month` sees only the latest, so earlier contents are
    replaced without deleting files. Returns the rows per month partition,
    read back from the stored version.
    """
    stored = distinct_lines(lines).withColumn("order_month", month_label("order_date"))
    # range partitioning keeps each task to a few months and splits a busy month
    write_attempt(
        stored.repartitionByRange("order_month", "order_item_id"), path, LINES_BY_MONTH,
        "order_lines", partition_by=["order_month"],
    )
    back = read_lines_by_month(lines.sparkSession, path)
    return back.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows"))


def read_lines_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored version of the month-partitioned lines (``order_month`` included).

    A filter on ``order_month`` prunes partitions.
    """
    return read_committed(spark, path, LINES_BY_MONTH).drop(LINES_BY_MONTH)


CREATE_SHOP_SCHEMA_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', '{f.name}', '{f.dataType.simpleString()}', {i})"
    for t in SHOP_TABLES
    for i, f in enumerate(SCHEMAS[t].fields, start=1)
) + ") AS c(table_name, column_name, data_type, position)"

EXPORT_TABLES_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM (SELECT DISTINCT * FROM {t})"
    for t in SHOP_TABLES
)

WRITE_LINES_BY_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS rows
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1
"""


def _reload_sql() -> str:
    def bad(t: str) -> str:
        k = PRIMARY_KEYS[t]
        conds = [any_null_sql(t),
                 f"{k} IN (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} HAVING count(*) > 1)"]
        if t == "order_lines":
            conds.append("customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)")
            conds.append("product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)")
        else:
            conds += [f"coalesce(length({c}) > {n}, false)" for c, n in MAX_LENGTHS[t].items()]
        return " OR ".join(f"coalesce({c}, true)" if "IN (" in c else f"({c})" for c in conds)

    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {i} AS o, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE {bad(t)}) AS violations"
        for i, t in enumerate(SHOP_TABLES)
    )
    return (f"WITH c AS ({counts}) SELECT table_name, CAST(rows AS BIGINT) AS rows, "
            f"CAST(violations AS BIGINT) AS violations, "
            f"(SELECT sum(violations) FROM c) = 0 AS written FROM c")


RELOAD_SHOP_TABLES_SQL = _reload_sql()


def _too_long_sql(table: str) -> str:
    return " OR ".join(f"length({c}) > {n}" for c, n in MAX_LENGTHS[table].items())


LOAD_VALID_SHOP_ROWS_SQL = f"""
WITH c AS (SELECT *, CASE WHEN {any_null_sql('customers')} THEN 'null'
                          WHEN {_too_long_sql('customers')} THEN 'length' END AS fault
           FROM (SELECT DISTINCT * FROM customers)),
     c2 AS (SELECT customer_id, coalesce(fault, CASE WHEN customer_id > min(customer_id) FILTER (WHERE fault IS NULL)
                     OVER (PARTITION BY strip_accents(lower(email))) THEN 'email' END) AS reason FROM c),
     p AS (SELECT product_id, CASE WHEN {any_null_sql('products')} THEN 'null'
                                   WHEN {_too_long_sql('products')} THEN 'length' END AS reason
           FROM (SELECT DISTINCT * FROM products)),
     l AS (SELECT order_item_id, CASE WHEN {any_null_sql('order_lines')} THEN 'null'
             WHEN customer_id NOT IN (SELECT customer_id FROM c2 WHERE reason IS NULL) THEN 'customer'
             WHEN product_id NOT IN (SELECT product_id FROM p WHERE reason IS NULL) THEN 'product' END AS reason
           FROM (SELECT DISTINCT * FROM order_lines))
SELECT 'customers' AS table_name, customer_id AS row_id, reason FROM c2 WHERE reason IS NOT NULL
UNION ALL SELECT 'products', product_id, reason FROM p WHERE reason IS NOT NULL
UNION ALL SELECT 'order_lines', order_item_id, reason FROM l WHERE reason IS NOT NULL
"""
