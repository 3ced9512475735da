"""Intermediate tables of corpus jobs, kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.sources.tables import run_folder


class Workspace:
    """A folder of one run under ``spark.checkpoint.dir``.

    ``save`` writes a table there and reads it back, which cuts its lineage: work
    after it restarts from the files when an executor is lost.
    """

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = run_folder(spark, purpose)
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{self._count}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
