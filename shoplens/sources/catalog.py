"""Catalog setup and table reloads.

The shop's database DDL becomes a namespace and three typed Parquet tables.
Spark's built-in catalog has no primary keys or NOT NULL enforcement, so the
constraints are checks (see ``shoplens.plans.quality``) run before a reload.

Tables are external: each (re)creation points the table at a new folder
under the namespace location. Dropping an external table removes only its
catalog entry, so replacing a table never deletes files, and a reader of the
old folder is never cut off mid-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.schema import SCHEMAS, SHOP_TABLES
from shoplens.sources.versions import new_attempt


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database ``name`` if it is missing and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    spark.catalog.setCurrentDatabase(name)


def namespace_location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def _point_table(
    spark: SparkSession, db: str, table: str, folder: str, schema: T.StructType | None = None
) -> None:
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{table}`")
    spark.sql(
        f"CREATE TABLE `{db}`.`{table}` ({_ddl_columns(schema or SCHEMAS[table])}) USING parquet "
        f"LOCATION '{folder}'"
    )


def recreate_tables(spark: SparkSession, db: str) -> None:
    """Drop the three shop tables if present and create them empty and typed, at new folders."""
    root = namespace_location(spark, db)
    for table in SHOP_TABLES:
        _point_table(spark, db, table, f"{root}/{table}/{new_attempt()}")


def create_missing_tables(spark: SparkSession, db: str) -> None:
    """Create those shop tables that do not exist yet; existing ones keep their rows."""
    root = namespace_location(spark, db)
    for table in SHOP_TABLES:
        if not spark.catalog.tableExists(f"`{db}`.`{table}`"):
            _point_table(spark, db, table, f"{root}/{table}/{new_attempt()}")


def describe_tables(spark: SparkSession, db: str) -> DataFrame:
    """One row per column of the shop tables as the catalog reports it."""
    rows = []
    for table in SHOP_TABLES:
        for position, col in enumerate(spark.catalog.listColumns(f"`{db}`.`{table}`"), start=1):
            rows.append((table, col.name, col.dataType, position))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, position int"
    )


def replace_table_contents(spark: SparkSession, db: str, table: str, df: DataFrame) -> None:
    """Make ``db.table`` hold exactly ``df``: write it to a new folder, then repoint the table.

    Shop tables keep their declared columns, other tables get those of ``df``.
    """
    folder = f"{namespace_location(spark, db)}/{table}/{new_attempt()}"
    schema = SCHEMAS.get(table, df.schema)
    df.select(*schema.fieldNames()).write.mode("errorifexists").parquet(folder)
    _point_table(spark, db, table, folder, schema)
