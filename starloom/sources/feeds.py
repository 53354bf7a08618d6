"""Readers for the three raw deliveries, always with a fixed schema.

The feeds arrive as review and product JSON-lines files and pipe-delimited
price-band files; the landed copies used here are Parquet tables carrying the
same fields plus the delivered file name and its landing time. Declaring the
schema up front avoids an inference scan over the whole input and makes a
changed feed fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_FIELDS = [
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.LongType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
]
PRODUCT_FIELDS = [
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
]
BAND_FIELDS = [
    T.StructField("category", T.StringType()),
    T.StructField("start_am", T.DecimalType(9, 2)),
    T.StructField("end_am", T.DecimalType(9, 2)),
    T.StructField("band", T.StringType()),
]
DELIVERY_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
]

REVIEW_FEED_SCHEMA = T.StructType(REVIEW_FIELDS + DELIVERY_FIELDS)
PRODUCT_FEED_SCHEMA = T.StructType(PRODUCT_FIELDS + DELIVERY_FIELDS)
BAND_FEED_SCHEMA = T.StructType(BAND_FIELDS + DELIVERY_FIELDS)

# Raw JSON-lines records, before the landing metadata is attached.
REVIEW_JSON_SCHEMA = T.StructType(REVIEW_FIELDS)
PRODUCT_JSON_SCHEMA = T.StructType(PRODUCT_FIELDS)
# The band file's own columns, mapped by position: Category|Start_Am|End_Am|Band.
BAND_CSV_SCHEMA = T.StructType(BAND_FIELDS)


def read_review_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed review records (Parquet) with their delivery metadata."""
    return spark.read.schema(REVIEW_FEED_SCHEMA).parquet(path)


def read_product_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed product records (Parquet) with their delivery metadata."""
    return spark.read.schema(PRODUCT_FEED_SCHEMA).parquet(path)


def read_band_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed price-band lines (Parquet) with their delivery metadata."""
    return spark.read.schema(BAND_FEED_SCHEMA).parquet(path)


class Feeds:
    """The three landed feeds of one warehouse, found under one folder."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.feed_dir}/{name}.parquet"

    @property
    def reviews(self) -> DataFrame:
        return read_review_feed(self.spark, self.path("review_feed"))

    @property
    def products(self) -> DataFrame:
        return read_product_feed(self.spark, self.path("product_feed"))

    @property
    def bands(self) -> DataFrame:
        return read_band_feed(self.spark, self.path("band_feed"))
