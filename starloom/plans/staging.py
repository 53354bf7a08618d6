"""Staging: clean raw deliveries into the staged-reviews and staged-products tables.

A staged row keeps the delivery's landing time as ``odsaddtd``; its UTC date
(``load_date``) is the unit of every later incremental run. Rows that break a
length or range rule of the warehouse are not staged but kept apart, with the
rule they broke, so that staged + rejected always equals what was received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import (conform_price, conform_rating, epoch_to_date,
                                         rating_fits, top_category, truncate_text, utc_date)
from starloom.sources.feeds import Feeds

STAGED_REVIEW_COLUMNS = ["reviewerid", "asin", "reviewername", "reviewrating", "reviewdate", "odsaddtd"]
STAGED_PRODUCT_COLUMNS = ["asin", "brand", "price", "title", "categories", "odsaddtd"]

# Length limits of the staged columns, in characters.
REVIEWER_ID_MAX, ASIN_MAX, REVIEWER_NAME_MAX = 30, 15, 70
BRAND_KEEP, TITLE_KEEP, CATEGORY_MAX = 20, 70, 50


def first_broken(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else NULL."""
    expr = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        expr = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def review_rules() -> list[tuple[str, Column]]:
    """What keeps a review record out of staging, in order."""
    return [
        ("reviewer_id_too_long", F.length("reviewerID") > REVIEWER_ID_MAX),
        ("asin_too_long", F.length("asin") > ASIN_MAX),
        ("name_too_long", F.length("reviewerName") > REVIEWER_NAME_MAX),
        ("rating_out_of_range", ~rating_fits("overall")),
    ]


def product_rules() -> list[tuple[str, Column]]:
    """What keeps a product record with an asin out of staging, in order."""
    return [
        ("asin_too_long", F.length("asin") > ASIN_MAX),
        ("category_too_long", F.length(top_category("categories")) > CATEGORY_MAX),
        ("price_overflow", F.col("price").isNotNull() & conform_price("price").isNull()),
    ]


def classify_reviews(feed: DataFrame) -> DataFrame:
    """Every feed row with its staged values and ``reject_rule`` (NULL = accepted)."""
    rule = first_broken(review_rules())
    return feed.select(
        F.col("reviewerID").alias("reviewerid"),
        F.col("asin"),
        F.col("reviewerName").alias("reviewername"),
        F.when(rule.isNull(), conform_rating("overall")).alias("reviewrating"),
        epoch_to_date("unixReviewTime").alias("reviewdate"),
        F.col("delivered_at").alias("odsaddtd"),
        F.col("overall"),
        F.col("unixReviewTime"),
        F.col("source_file"),
        rule.alias("reject_rule"),
    )


def staged_reviews(feed: DataFrame) -> DataFrame:
    """Accepted review rows in the staged layout; repeats stay repeated."""
    return classify_reviews(feed).where(F.col("reject_rule").isNull()).select(*STAGED_REVIEW_COLUMNS)


def rejected_reviews(feed: DataFrame) -> DataFrame:
    """Rows kept out of staging, with their raw values and the rule they broke."""
    return (classify_reviews(feed).where(F.col("reject_rule").isNotNull())
            .select("reviewerid", "asin", "reviewername", "overall", "unixReviewTime",
                    "source_file", "odsaddtd", "reject_rule"))


def classify_products(feed: DataFrame) -> DataFrame:
    """Non-NULL-asin feed rows with staged values and ``reject_rule``."""
    return feed.where(F.col("asin").isNotNull()).select(
        F.col("asin"),
        truncate_text("brand", BRAND_KEEP).alias("brand"),
        conform_price("price").alias("price"),
        truncate_text("title", TITLE_KEEP).alias("title"),
        top_category("categories").alias("categories"),
        F.col("delivered_at").alias("odsaddtd"),
        F.col("brand").alias("raw_brand"),
        F.col("source_file"),
        first_broken(product_rules()).alias("reject_rule"),
    )


def staged_products(feed: DataFrame) -> DataFrame:
    """Accepted product rows in the staged layout; NULL-asin rows are dropped."""
    return classify_products(feed).where(F.col("reject_rule").isNull()).select(*STAGED_PRODUCT_COLUMNS)


def rejected_products(feed: DataFrame) -> DataFrame:
    """Product rows kept out of staging, with their raw values and the rule they broke."""
    return (classify_products(feed).where(F.col("reject_rule").isNotNull())
            .select("asin", "raw_brand", "price", "title", "categories", "source_file",
                    "odsaddtd", "reject_rule"))


def with_load_date(staged: DataFrame) -> DataFrame:
    """Add the UTC date of ``odsaddtd``: the daily run a staged row belongs to."""
    return staged.withColumn("load_date", utc_date("odsaddtd"))


# -- queries over the landed feeds -------------------------------------------------

def ingest_reviews(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged reviews: one row per accepted review record."""
    return staged_reviews(Feeds(spark, feed_dir).reviews)


def ingest_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged products: one row per accepted product record with an asin."""
    return staged_products(Feeds(spark, feed_dir).products)


def stage_review_frame(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged reviews with their load date."""
    return with_load_date(ingest_reviews(spark, feed_dir))


def stage_product_frame(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged products with their load date."""
    return with_load_date(ingest_products(spark, feed_dir))


# Reference SQL (DuckDB, over the landed feeds) for the staged tables; the other
# reference queries build on these two.
STAGED_REVIEWS_SQL = """
SELECT reviewerID AS reviewerid, asin, reviewerName AS reviewername,
       CAST(round_even(overall, 0) AS SMALLINT) AS reviewrating,
       COALESCE(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400.0) AS INTEGER),
                DATE '1990-01-01') AS reviewdate,
       timezone('UTC', delivered_at) AS odsaddtd
FROM review_feed
WHERE NOT (COALESCE(length(reviewerID) > 30, false)
        OR COALESCE(length(asin) > 15, false)
        OR COALESCE(length(reviewerName) > 70, false)
        OR COALESCE(NOT (round_even(overall, 0) BETWEEN -32768 AND 32767), false))
"""

STAGED_PRODUCTS_SQL = """
SELECT asin, substring(brand, 1, 20) AS brand, CAST(price AS DECIMAL(9,2)) AS price,
       substring(title, 1, 70) AS title, categories[1][1] AS categories,
       timezone('UTC', delivered_at) AS odsaddtd
FROM product_feed
WHERE asin IS NOT NULL
  AND NOT (COALESCE(length(asin) > 15, false)
        OR COALESCE(length(categories[1][1]) > 50, false)
        OR COALESCE(abs(price) >= 9999999.995, false))
"""
