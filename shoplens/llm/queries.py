"""Corpus jobs: each takes a session and the folder of the tables and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    centroid_clusters,
    decontamination,
    hilbert_sharding,
    language_profiles,
    mixing,
    near_duplicates,
    personal_data,
    quality_ranking,
    repeated_passages,
    secret_scan,
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, never learned from, on which models are measured."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, by runs of two words."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score, learned from two thirds of the labels."""
    docs = read(spark, tables_dir, "documents")
    ranker = quality_ranking.fit_quality_ranker(
        docs, read(spark, tables_dir, "labels").where(~held_out()))
    return docs.select(
        "doc_id", held_out().alias("held_out"),
        quality_ranking.quality_score(docs["text"], ranker).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share found."""
    return decontamination.find_contamination(
        read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


#: Wanted shares of the languages among all training tokens.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def by_language(docs: DataFrame) -> DataFrame:
    """Documents as rows labelled with their domain, here the language."""
    return docs.select("doc_id", "text", F.col("lang").alias("domain"))


def language_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to read each document so that languages have their wanted shares."""
    docs = read(spark, tables_dir, "documents")
    return mixing.document_rates(docs, by_language(docs), LANGUAGE_SHARES)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts along source, language and length."""
    docs = read(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id", "source", "lang", "n_chars",
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return hilbert_sharding.hilbert_shards(narrow, ["source", "lang", "n_chars"], shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def _listed(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _span_report(found: DataFrame, plain: Column, kinds: Sequence[str]) -> DataFrame:
    """Counts and a digest of the ``plain`` ones among the spans ``found``, and all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("plain", plain).select(
        "doc_id", *map(count, kinds),
        F.sha2(_listed("plain"), 256).alias("base_sha256"), _listed("found").alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the plain finds, all spans."""
    found = read(spark, tables_dir, "documents").select(
        "doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    return _span_report(found, F.filter("found", lambda x: ~x["disguised"]), personal_data.KINDS)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: counts and a digest of the plain finds, all spans."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs).select("doc_id", F.col("secrets").alias("found"))
    return _span_report(found, F.filter("found", lambda x: x["kind"] != secret_scan.RANDOM), secret_scan.KINDS)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sound vector of 64 components with its cluster of 16, after three rounds."""
    return centroid_clusters.cluster_vectors(read(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read(spark, tables_dir, "documents")
    profiles = language_profiles.fit_language_profiles(docs.where(~held_out()))
    return docs.select(
        "doc_id", held_out().alias("held_out"),
        language_profiles.language_of(docs["text"], profiles).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 or more words that an earlier one has."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.drop_repeated_passages(docs)
