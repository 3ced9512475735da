"""Loading the shop tables into an external SQL database over JDBC.

Each executor writes its own partitions in batches of ``batch_size`` rows,
which replaces a generated single-file INSERT script: the load is parallel and
never passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schema import SHOP_TABLES


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 500,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Replace the contents of ``table`` with ``df``, inserting ``batch_size`` rows per batch.

    ``truncate`` keeps an existing table and its column types; a missing table
    is created from the DataFrame schema. ``num_partitions`` caps the number of
    concurrent connections.
    """
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .mode("overwrite")
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def load_sql_database(
    tables: dict[str, DataFrame],
    url: str,
    batch_size: int = 500,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load the distinct rows of each shop table, customers and products before order lines.

    Returns one row per table with the number of distinct rows loaded.
    """
    counts = []
    for name in SHOP_TABLES:
        distinct = tables[name].distinct()
        write_jdbc(distinct, url, name, batch_size=batch_size, properties=properties)
        counts.append((name, distinct.count()))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")
