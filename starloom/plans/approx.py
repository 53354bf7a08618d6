"""Approximate summaries with stated error bounds.

Sketches keep the per-group state small and mergeable, so the estimates
aggregate map-side and never need the distinct values of a group in one
place: HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import pick_greatest
from starloom.plans.bands import _band_dim, active_bands
from starloom.plans.dimensions import load_product_dim_batch, product_rank
from starloom.plans.facts import REVIEW_FACT_SQL
from starloom.plans.reports import Warehouse
from starloom.plans.staging import stage_product_frame

# Size of the distinct-count sketch, as a power of two. Its estimates have a standard error of about
# 0.8%, and it counts small groups exactly, so every row stays well inside a 5% bound.
SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct reviewers per review month, estimated with a HyperLogLog++ sketch per month."""
    fact = Warehouse(spark, feed_dir).fact
    return (fact.groupBy(F.year("review_dt").alias("review_year"), F.month("review_dt").alias("review_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", SKETCH_SIZE)).cast("double").alias("approx_reviewers")))


def approx_products_per_category_band(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products per category and active band, with the per-category distinct count estimated by a sketch."""
    bands, cats, products = _band_dim(spark, feed_dir)
    asin_dim = load_product_dim_batch(products, cats)
    per_cat = asin_dim.groupBy("category_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("asin_id", SKETCH_SIZE)).cast("double").alias("approx_products"))
    return (active_bands(bands).select("category_id", "price_bucket_nm")
            .join(cats.select("category_id", "category_nm"), "category_id")
            .join(per_cat, "category_id")
            .select(F.col("category_nm").alias("product_category"), F.col("price_bucket_nm").alias("price_bucket"),
                    "approx_products"))


def approx_price_quantiles_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Price quartiles and 90th percentile per category from each product's latest staged price."""
    products = stage_product_frame(spark, feed_dir)
    latest = (pick_greatest(products, ["asin"], product_rank(), ["price", "categories"])
              .where(F.col("price").isNotNull() & F.col("categories").isNotNull() & (F.trim("categories") != "")))
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    out = latest.groupBy(F.col("categories").alias("category")).agg(
        F.count(F.lit(1)).alias("products"), q.alias("_q"))
    return out.select("category", "products", *[F.col("_q")[i].alias(n) for i, n in
                                                 enumerate(["p25", "p50", "p75", "p90"])])


def approx_top_products(spark: SparkSession, feed_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-reviewed products over the whole fact.

    Per-product counts are combined map-side before the shuffle, so even the
    hottest product contributes one partial count per task; the top-k is then
    taken per partition and merged, never by sorting all products. The counts
    are exact, which is within any stated error.
    """
    fact = Warehouse(spark, feed_dir).fact
    counts = fact.groupBy("asin_id").agg(F.count(F.lit(1)).cast("double").alias("approx_reviews"))
    return counts.orderBy(F.desc("approx_reviews"), F.asc("asin_id")).limit(k)


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

TOP_PRODUCTS_SQL = f"""
SELECT asin_id, CAST(count(*) AS DOUBLE) AS approx_reviews FROM ({REVIEW_FACT_SQL})
GROUP BY asin_id ORDER BY approx_reviews DESC, asin_id LIMIT 20
"""
