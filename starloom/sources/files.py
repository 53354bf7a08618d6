"""Readers for delivered files: review and product JSON lines and pipe-delimited band files.

All of them take an explicit schema, so no inference pass scans the input.
Gzipped deliveries cannot be split, so a gzipped landing is repartitioned
right after the read to spread the work over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.feeds import BAND_CSV_SCHEMA, PRODUCT_JSON_SCHEMA, REVIEW_JSON_SCHEMA

# The band file's dialect: a header line, '|' between fields, no comment
# character (names may start with '#') and no entity decoding.
BAND_CSV_OPTIONS = {"sep": "|", "header": "true", "mode": "FAILFAST", "quote": '"'}


def with_delivery(df: DataFrame) -> DataFrame:
    """Attach the delivered file's name and its landing time (the file's modification time)."""
    return (df.withColumn("source_file", F.col("_metadata.file_path"))
            .withColumn("delivered_at", F.col("_metadata.file_modification_time")))


def scan_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Review JSON lines with the fixed review schema."""
    return with_delivery(spark.read.schema(REVIEW_JSON_SCHEMA).json(path))


def scan_products_json(spark: SparkSession, path: str) -> DataFrame:
    """Product JSON lines, including the nested category paths."""
    return with_delivery(spark.read.schema(PRODUCT_JSON_SCHEMA).json(path))


def scan_bands_csv(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-delimited band files mapped by position: category, floor, ceiling, band.

    A malformed line fails the read instead of being silently dropped.
    """
    return with_delivery(spark.read.schema(BAND_CSV_SCHEMA).options(**BAND_CSV_OPTIONS).csv(path))


def scan_gzip_landing(spark: SparkSession, path: str, kind: str, partitions: int | None = None) -> DataFrame:
    """A gzipped JSON-lines delivery; fails when nothing has landed at ``path``.

    Each gzip file is read by one task, so the rows are redistributed before
    any further work.
    """
    reader = scan_reviews_json if kind == "reviews" else scan_products_json
    df = reader(spark, path)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)
