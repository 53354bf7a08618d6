"""Reports of the training-data jobs over landed tables, one function each.

Every function takes (spark, feed_dir), where feed_dir holds the documents or
embeddings table, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (bpe, decontamination, language, licences, line_dedup, near_duplicates, packing, personal_data,
                          quality, resampling, secret_scan, vector_search)


def documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spark.read.parquet(f"{feed_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Group documents that share 80% of their word pairs."""
    return near_duplicates.near_duplicates(documents(spark, feed_dir), words_each=2, percent=80)


def licence_notices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Name the licences that documents state."""
    return licences.licence_scan(documents(spark, feed_dir))


def shared_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the lines that each document loses to others, with a digest of what stays."""
    docs = documents(spark, feed_dir)
    return line_dedup.deduplicated_lines(docs).select(
        "source.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def secrets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the secrets in each document."""
    return secret_scan.secret_report(documents(spark, feed_dir))


def token_round_trip(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of both results."""
    return bpe.token_digests(documents(spark, feed_dir), bpe.vocabulary_path())


def personal_identifiers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the personal data in each document."""
    return personal_data.personal_report(documents(spark, feed_dir))


def packed_sequences(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(documents(spark, feed_dir), bpe.vocabulary_path())


def document_languages(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predict each document's language."""
    return language.languages(documents(spark, feed_dir))


def quality_verdicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Measure each document and apply the current quality policy."""
    return quality.apply_policy(quality.ledger(documents(spark, feed_dir)))


def nearest_vectors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{feed_dir}/embeddings.parquet")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def target_draw(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark's texts and draw the most important ones."""
    return resampling.importance(documents(spark, feed_dir), spark.read.parquet(f"{feed_dir}/benchmark.parquet"))


def benchmark_passages(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the words of each document that repeat passages of the benchmark, with a digest of the items repeated."""
    found = decontamination.contamination(documents(spark, feed_dir), spark.read.parquet(f"{feed_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_match")
