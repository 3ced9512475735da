"""Reading the shop tables and choosing where jobs write.

Tables are read under their declared schema (never inferred) from a folder
holding ``<name>.parquet`` datasets, or from the catalog by name.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schema import SCHEMAS


def scan_table(
    spark: SparkSession, name_or_path: str, schema: T.StructType | None = None
) -> DataFrame:
    """A whole table: a catalog name (``db.table``) or a Parquet path read under ``schema``."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(name_or_path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``, under its declared schema."""
    return scan_table(spark, f"{root.rstrip('/')}/{name}.parquet", SCHEMAS[name])


@dataclass(frozen=True)
class Shop:
    """The three shop tables as stored (repeated rows and orphans included)."""

    customers: DataFrame
    products: DataFrame
    order_lines: DataFrame


def read_shop(spark: SparkSession, root: str) -> Shop:
    return Shop(
        customers=read_table(spark, root, "customers"),
        products=read_table(spark, root, "products"),
        order_lines=read_table(spark, root, "order_lines"),
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own, which then also becomes its checkpoint
    folder; a cluster session without the setting is an error, since a
    machine-local folder is not visible to every executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(root)
        spark.sparkContext.getConf().set("spark.checkpoint.dir", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lasting_folder(
    spark: SparkSession, purpose: str, tables_dir: str,
    growing: Sequence[str] = (), fixed: Sequence[str] = (),
) -> str:
    """The folder where a job keeps its state for the tables in ``tables_dir``.

    The same for every run, so that a restarted job finds its checkpoint and earlier output,
    until a file that the state was built from is replaced or removed: then the job starts with
    a new folder. Tables named in ``growing`` may gain files in between, those in ``fixed`` not.
    """
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    folder = f"{shared_root(spark)}/{purpose}-{tables}"
    if not growing and not fixed:
        return folder
    present = reduce(DataFrame.unionByName, [
        _files(spark, f"{tables_dir.rstrip('/')}/{name}.parquet").withColumn("fixed", F.lit(name in fixed))
        for name in (*growing, *fixed)])
    generation, added = 0, present
    try:
        known = spark.read.parquet(f"{folder}/inputs")
    except AnalysisException:
        known = None
    if known is not None:
        generation = known.agg(F.max("generation")).first()[0]
        known = known.where(F.col("generation") == generation).select(*present.columns)
        added = present.join(known, present.columns, "left_anti")
        if not known.join(present, present.columns, "left_anti").isEmpty() or not added.where("fixed").isEmpty():
            generation, added = generation + 1, present
    if not added.isEmpty():
        added.write.parquet(f"{folder}/inputs/generation={generation}/run={uuid.uuid4().hex}")
    return f"{folder}/state-{generation}"


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Name, time and size of every file of a stored table; none is opened."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        "path", "modificationTime", "length")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
