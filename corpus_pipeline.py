"""From raw documents to shards ready for training.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept and the folder of the tables; its result is written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (
    decontamination,
    hilbert_sharding,
    mixing,
    near_duplicates,
    quality_ranking,
)
from shoplens.llm.queries import LANGUAGE_SHARES, by_language, held_out, read
from shoplens.llm.storage import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    labels = read(spark, tables_dir, "labels").where(~held_out())
    return quality_ranking.keep_good_documents(docs, quality_ranking.fit_quality_ranker(docs, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents until languages have their wanted shares; every document stays at least once."""
    return mixing.mix_documents(docs, by_language(docs), LANGUAGE_SHARES)


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return hilbert_sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], shards=40)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_test_items),
    ("mixing", mix_languages),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    workspace = Workspace(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
