"""Reports and analytics over the loaded warehouse.

Aggregations run before joins wherever the grain allows: the flagship report
first counts facts per (date, rating), a few thousand rows, and only then
joins the calendar, so the calendar join never sees the fact's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.dimensions import (ASIN_DIM_SQL, CATEGORY_DIM_SQL, REVIEWER_DIM_SQL,
                                       build_date_dim, load_category_dim_batch,
                                       load_product_dim_batch, load_reviewer_dim_batch)
from starloom.plans.facts import REVIEW_FACT_SQL, load_review_fact_batch
from starloom.plans.staging import stage_product_frame, stage_review_frame


class Warehouse:
    """The core tables computed from the landed feeds, shared by the reports."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.reviews = stage_review_frame(spark, feed_dir)
        self.products = stage_product_frame(spark, feed_dir)
        self.category_dim = load_category_dim_batch(self.products)
        self.asin_dim = load_product_dim_batch(self.products, self.category_dim)
        self.fact = load_review_fact_batch(self.reviews, self.products, self.category_dim)

    @property
    def reviewer_dim(self) -> DataFrame:
        return load_reviewer_dim_batch(self.reviews)


def reviews_ratings(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reviews per review day and rating, with calendar year, month and ISO week."""
    counts = fact.groupBy("review_dt", "review_vl").agg(F.count(F.lit(1)).alias("number_of_reviews"))
    # The calendar is bounded by its fixed date span (about 20,000 rows).
    cal = F.broadcast(calendar.select("cal_date", "cal_year", "cal_month", "cal_week_of_year"))
    return (counts.join(cal, counts.review_dt == cal.cal_date)
            .select(F.col("cal_year").alias("review_year"), F.col("cal_month").alias("review_month"),
                    F.col("cal_week_of_year").alias("review_week"), F.col("review_dt").alias("review_date"),
                    F.col("review_vl").alias("review_rating"), "number_of_reviews"))


def report_reviews_ratings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flagship report over the fact loaded from every delivery."""
    return reviews_ratings(Warehouse(spark, feed_dir).fact, build_date_dim(spark))


def ratings_by_category_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Review counts and mean rating per category and review month."""
    wh = Warehouse(spark, feed_dir)
    monthly = (wh.fact.where(F.col("category_id").isNotNull())
               .groupBy("category_id", F.year("review_dt").alias("review_year"),
                        F.month("review_dt").alias("review_month"))
               .agg(F.count(F.lit(1)).alias("number_of_reviews"),
                    F.count(F.when(F.col("review_vl") > 0, 1)).alias("rated_reviews"),
                    F.avg(F.when(F.col("review_vl") > 0, F.col("review_vl"))).alias("avg_rating")))
    return (monthly.join(wh.category_dim.select("category_id", "category_nm"), "category_id")
            .select("category_nm", "review_year", "review_month", "number_of_reviews",
                    "rated_reviews", "avg_rating"))


def top_products_per_category(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed dimension products of each category.

    Facts are counted per product first (map-side combined), so the ranking
    window only sees one row per product.
    """
    wh = Warehouse(spark, feed_dir)
    counts = wh.fact.groupBy("asin_id").agg(F.count(F.lit(1)).alias("number_of_reviews"))
    ranked = (wh.asin_dim.select("asin_id", "asin_nm", "category_id").join(counts, "asin_id")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("category_id").orderBy(F.desc("number_of_reviews"), F.asc("asin_id"))))
              .where(F.col("rank") <= k))
    return (ranked.join(wh.category_dim.select("category_id", "category_nm"), "category_id")
            .select("category_nm", F.col("rank").cast("int").alias("rank"), "asin_id", "asin_nm",
                    "number_of_reviews"))


def product_rating_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per reviewed product: counts, mean rating and first/last review dates, with its name."""
    wh = Warehouse(spark, feed_dir)
    per = (wh.fact.groupBy("asin_id")
           .agg(F.count(F.lit(1)).alias("number_of_reviews"),
                F.count(F.when(F.col("review_vl") > 0, 1)).alias("rated_reviews"),
                F.avg(F.when(F.col("review_vl") > 0, F.col("review_vl"))).alias("avg_rating"),
                F.min("review_dt").alias("first_review_dt"), F.max("review_dt").alias("last_review_dt")))
    return (per.join(wh.asin_dim.select("asin_id", "asin_nm", "brand_nm"), "asin_id", "left")
            .select("asin_id", "asin_nm", "brand_nm", "number_of_reviews", "rated_reviews",
                    "avg_rating", "first_review_dt", "last_review_dt"))


def reviewer_activity_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per reviewer in the fact: reviews, distinct products, mean rating, first/last dates."""
    wh = Warehouse(spark, feed_dir)
    # A fact key includes the product, so distinct products per reviewer is an
    # exact count over (reviewer, product) pairs, pre-aggregated map-side.
    pairs = wh.fact.groupBy("reviewer_id", "asin_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("review_vl") > 0, 1)).alias("rated"),
        F.sum(F.when(F.col("review_vl") > 0, F.col("review_vl"))).alias("rated_sum"),
        F.min("review_dt").alias("first_dt"), F.max("review_dt").alias("last_dt"))
    per = pairs.groupBy("reviewer_id").agg(
        F.sum("n").alias("number_of_reviews"), F.count(F.lit(1)).alias("distinct_products"),
        (F.sum("rated_sum") / F.sum("rated")).alias("avg_rating"),
        F.min("first_dt").alias("first_review_dt"), F.max("last_dt").alias("last_review_dt"))
    return (per.join(wh.reviewer_dim.select("reviewer_id", "reviewer_nm"), "reviewer_id", "left")
            .select("reviewer_id", "reviewer_nm", "number_of_reviews", "distinct_products",
                    F.col("avg_rating").cast("double").alias("avg_rating"), "first_review_dt",
                    "last_review_dt"))


def rating_distribution_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of each rating within its review year."""
    fact = Warehouse(spark, feed_dir).fact
    counts = fact.groupBy(F.year("review_dt").alias("review_year"), "review_vl").agg(
        F.count(F.lit(1)).alias("number_of_reviews"))
    year_total = F.sum("number_of_reviews").over(Window.partitionBy("review_year"))
    return counts.select("review_year", F.col("review_vl").alias("review_rating"), "number_of_reviews",
                         (F.col("number_of_reviews") / year_total).alias("share"))


def unmatched_review_rate_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per review month, the share of facts whose product was unknown at load."""
    fact = Warehouse(spark, feed_dir).fact
    out = fact.groupBy(F.year("review_dt").alias("review_year"), F.month("review_dt").alias("review_month")).agg(
        F.count(F.lit(1)).alias("number_of_reviews"),
        F.count(F.when(F.col("unmatched_in") == "Y", 1)).alias("unmatched_reviews"))
    return out.withColumn("unmatched_share", F.col("unmatched_reviews") / F.col("number_of_reviews"))


def category_product_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dimension products per category, zero for categories without any."""
    wh = Warehouse(spark, feed_dir)
    counts = wh.asin_dim.groupBy("category_id").agg(F.count(F.lit(1)).alias("number_of_products"))
    return (wh.category_dim.select("category_id", "category_nm").join(counts, "category_id", "left")
            .select("category_id", "category_nm",
                    F.coalesce("number_of_products", F.lit(0)).cast("long").alias("number_of_products")))



# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

REVIEWS_RATINGS_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL})
SELECT CAST(year(review_dt) AS INTEGER) AS review_year, CAST(month(review_dt) AS INTEGER) AS review_month,
       CAST(weekofyear(review_dt) AS INTEGER) AS review_week, review_dt AS review_date,
       review_vl AS review_rating, count(*) AS number_of_reviews
FROM fact WHERE review_dt BETWEEN DATE '1990-01-01' AND DATE '2045-12-31'
GROUP BY ALL
"""

RATINGS_BY_CATEGORY_MONTH_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL}), cat AS ({CATEGORY_DIM_SQL})
SELECT cat.category_nm, CAST(year(review_dt) AS INTEGER) AS review_year,
       CAST(month(review_dt) AS INTEGER) AS review_month, count(*) AS number_of_reviews,
       count(*) FILTER (WHERE review_vl > 0) AS rated_reviews,
       avg(review_vl) FILTER (WHERE review_vl > 0) AS avg_rating
FROM fact JOIN cat ON cat.category_id = fact.category_id
GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL}), cat AS ({CATEGORY_DIM_SQL}), dim AS ({ASIN_DIM_SQL}),
n AS (SELECT asin_id, count(*) AS number_of_reviews FROM fact GROUP BY 1),
r AS (SELECT dim.category_id, dim.asin_id, dim.asin_nm, n.number_of_reviews,
             row_number() OVER (PARTITION BY dim.category_id ORDER BY n.number_of_reviews DESC, dim.asin_id) AS rank
      FROM dim JOIN n ON n.asin_id = dim.asin_id)
SELECT cat.category_nm, CAST(r.rank AS INTEGER) AS rank, r.asin_id, r.asin_nm, r.number_of_reviews
FROM r JOIN cat ON cat.category_id = r.category_id WHERE r.rank <= 10
"""

PRODUCT_RATING_SUMMARY_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL}), dim AS ({ASIN_DIM_SQL})
SELECT fact.asin_id, any_value(dim.asin_nm) AS asin_nm, any_value(dim.brand_nm) AS brand_nm,
       count(*) AS number_of_reviews, count(*) FILTER (WHERE review_vl > 0) AS rated_reviews,
       avg(review_vl) FILTER (WHERE review_vl > 0) AS avg_rating,
       min(review_dt) AS first_review_dt, max(review_dt) AS last_review_dt
FROM fact LEFT JOIN dim ON dim.asin_id = fact.asin_id
GROUP BY fact.asin_id
"""

REVIEWER_ACTIVITY_SUMMARY_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL}), dim AS ({REVIEWER_DIM_SQL})
SELECT fact.reviewer_id, any_value(dim.reviewer_nm) AS reviewer_nm, count(*) AS number_of_reviews,
       count(DISTINCT fact.asin_id) AS distinct_products,
       avg(review_vl) FILTER (WHERE review_vl > 0) AS avg_rating,
       min(review_dt) AS first_review_dt, max(review_dt) AS last_review_dt
FROM fact LEFT JOIN dim ON dim.reviewer_id = fact.reviewer_id
GROUP BY fact.reviewer_id
"""

RATING_DISTRIBUTION_BY_YEAR_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL}),
c AS (SELECT CAST(year(review_dt) AS INTEGER) AS review_year, review_vl AS review_rating,
             count(*) AS number_of_reviews FROM fact GROUP BY ALL)
SELECT *, number_of_reviews / sum(number_of_reviews) OVER (PARTITION BY review_year) AS share FROM c
"""

UNMATCHED_REVIEW_RATE_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL})
SELECT CAST(year(review_dt) AS INTEGER) AS review_year, CAST(month(review_dt) AS INTEGER) AS review_month,
       count(*) AS number_of_reviews, count(*) FILTER (WHERE unmatched_in = 'Y') AS unmatched_reviews,
       count(*) FILTER (WHERE unmatched_in = 'Y') / count(*) AS unmatched_share
FROM fact GROUP BY ALL
"""

CATEGORY_PRODUCT_COUNTS_SQL = f"""
WITH cat AS ({CATEGORY_DIM_SQL}), dim AS ({ASIN_DIM_SQL})
SELECT cat.category_id, cat.category_nm, count(dim.asin_id) AS number_of_products
FROM cat LEFT JOIN dim ON dim.category_id = cat.category_id
GROUP BY ALL
"""
