"""The insert-only review fact and the lookups that enrich it.

A fact is keyed by (reviewer, product, review date). The first load date that
delivers a key writes its fact; later copies never change it. Price and
category come from the product as staged by the end of that run, so the
product lookup is an as-of join on (asin, run date).

The as-of lookup is done on the distinct (asin, run date) pairs rather than on
the reviews themselves: a hot product (about a tenth of all reviews) then
contributes at most one lookup row per load date, and the final join back to
the facts is keyed by (asin, run date), which spreads that product over the
calendar instead of into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import default_zero, unmatched_flag, utc_date, utc_timestamp
from starloom.operators.asof import in_force
from starloom.operators.constraints import constraint_violations
from starloom.operators.keys import earliest, pick_greatest
from starloom.operators.skew import join_splitting_hot_keys
from starloom.plans.dimensions import CATEGORY_DIM_SQL, load_category_dim_batch, product_rank
from starloom.plans.runs import DAILY, Runs
from starloom.plans.staging import (STAGED_PRODUCTS_SQL, STAGED_REVIEWS_SQL, stage_product_frame,
                                    stage_review_frame)

FACT_KEY = ["reviewerid", "asin", "reviewdate"]
FACT_COLUMNS = ["reviewer_id", "asin_id", "review_dt", "category_id", "review_vl", "price_am",
                "add_td", "modified_td", "unmatched_in"]


def first_delivery_per_key(staged_reviews: DataFrame) -> DataFrame:
    """Per fact key, the row of its earliest delivery (ties: greatest name, then rating)."""
    rows = staged_reviews.where(F.col("reviewerid").isNotNull() & F.col("asin").isNotNull())
    return pick_greatest(rows, FACT_KEY,
                         [earliest("odsaddtd"), F.col("reviewername"), F.col("reviewrating")],
                         ["odsaddtd", "load_date", "reviewername", "reviewrating"])


def product_versions(staged_products: DataFrame) -> DataFrame:
    """The winning staged row of each (asin, load date)."""
    return pick_greatest(staged_products, ["asin", "load_date"], product_rank(),
                         ["odsaddtd", "brand", "title", "price", "categories"])


def latest_product(staged_products: DataFrame) -> DataFrame:
    """The latest staged row of each asin overall (ties: brand, price, title)."""
    return pick_greatest(staged_products, ["asin"], product_rank(), ["price", "categories"])


def product_as_of(pairs: DataFrame, staged_products: DataFrame, prune: bool = False) -> DataFrame:
    """For each (asin, run_date) pair, the latest product row staged by that date.

    With ``prune`` (a daily batch), the product history is first cut to the
    batch's asins with a semi-join, a broadcast when its size allows, so only
    the products the batch reviews are aggregated and shuffled.
    """
    if prune:
        asins = pairs.select("asin").distinct()
        staged_products = staged_products.join(asins, "asin", "left_semi")
    versions = product_versions(staged_products).withColumnRenamed("load_date", "run_date")
    return in_force(pairs, versions, "asin", "run_date", ["price", "categories"])


def category_ids(category_dim: DataFrame) -> DataFrame:
    """Category name to id, named to join on a staged product's category."""
    return category_dim.select(F.col("category_nm").alias("categories"), "category_id")


def build_facts(candidates: DataFrame, staged_products: DataFrame, category_dim: DataFrame,
                prune: bool = False, runs: Runs = DAILY) -> DataFrame:
    """Fact rows for candidate keys, enriched as of each key's run."""
    cands = candidates.withColumn("run_date", F.col("load_date"))
    pairs = cands.select("asin", "run_date").distinct()
    lookup = (product_as_of(pairs, staged_products, prune)
              .join(category_ids(category_dim), "categories", "left")
              .select("asin", "run_date", "price", "category_id", F.lit(True).alias("_found")))
    stamp = runs.stamp("run_date")
    return (cands.join(lookup, ["asin", "run_date"], "left")
            .select(F.col("reviewerid").alias("reviewer_id"), F.col("asin").alias("asin_id"),
                    F.col("reviewdate").alias("review_dt"), "category_id",
                    default_zero("reviewrating", "smallint").alias("review_vl"),
                    default_zero("price", "decimal(9,2)").alias("price_am"),
                    stamp.alias("add_td"), stamp.alias("modified_td"),
                    unmatched_flag("_found").alias("unmatched_in")))


def load_review_fact_batch(staged_reviews: DataFrame, staged_products: DataFrame,
                           category_dim: DataFrame, existing_keys: DataFrame | None = None,
                           work_dir: str | None = None, runs: Runs = DAILY) -> DataFrame:
    """New fact rows for a batch of staged reviews (one or many load dates).

    ``existing_keys`` holds (reviewer_id, asin_id, review_dt) already loaded;
    those keys are skipped. Only key columns are read from the fact, and the
    fact is semi-joined against the batch's keys: with a daily batch those are
    broadcast when their size allows, so the growing fact is scanned once and
    never shuffled; only the few keys it already holds meet the batch again.
    With ``work_dir`` (a folder on shared storage) the batch's candidate rows
    are written once and read back, so all steps of the load reuse
    them instead of recomputing them, and a retry starts from them.
    """
    cands = first_delivery_per_key(staged_reviews)
    if work_dir is not None:
        cands.write.mode("overwrite").parquet(work_dir)
        cands = staged_reviews.sparkSession.read.parquet(work_dir)
    if existing_keys is not None:
        loaded = existing_keys.select(F.col("reviewer_id").alias("reviewerid"),
                                      F.col("asin_id").alias("asin"), F.col("review_dt").alias("reviewdate"))
        batch_keys = cands.select(*FACT_KEY)
        already = loaded.join(batch_keys, FACT_KEY, "left_semi")
        cands = cands.join(already, FACT_KEY, "left_anti")
    return build_facts(cands, staged_products, category_dim, prune=existing_keys is not None, runs=runs)


def load_review_fact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The review fact after every daily run over all staged reviews and products."""
    reviews = stage_review_frame(spark, feed_dir)
    products = stage_product_frame(spark, feed_dir)
    return load_review_fact_batch(reviews, products, load_category_dim_batch(products))


def initial_fact_backfill(spark: SparkSession, feed_dir: str,
                          run_ts: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """The whole staged history as one run into an empty fact.

    Products are looked up as their latest staged row overall, and every fact
    is stamped with the single ``run_ts``.
    """
    reviews = stage_review_frame(spark, feed_dir)
    products = stage_product_frame(spark, feed_dir)
    cats = load_category_dim_batch(products)
    cands = first_delivery_per_key(reviews)
    lookup = (latest_product(products).join(category_ids(cats), "categories", "left")
              .select("asin", "price", "category_id", F.lit(True).alias("_found")))
    stamp = utc_timestamp(run_ts)
    return (join_splitting_hot_keys(cands, lookup, "asin")
            .select(F.col("reviewerid").alias("reviewer_id"), F.col("asin").alias("asin_id"),
                    F.col("reviewdate").alias("review_dt"), "category_id",
                    default_zero("reviewrating", "smallint").alias("review_vl"),
                    default_zero("price", "decimal(9,2)").alias("price_am"),
                    stamp.alias("add_td"), stamp.alias("modified_td"),
                    unmatched_flag("_found").alias("unmatched_in")))


def enrich_reviews_with_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every staged review with its product's latest price, category and category id.

    Reviews of hot products are joined by broadcast, the rest by a shuffle
    join, so the hottest product never lands in one task.
    """
    reviews = stage_review_frame(spark, feed_dir)
    products = stage_product_frame(spark, feed_dir)
    lookup = (latest_product(products).join(category_ids(load_category_dim_batch(products)),
                                            "categories", "left")
              .select("asin", "price", "categories", "category_id"))
    return (join_splitting_hot_keys(reviews, lookup, "asin")
            .select("reviewerid", "asin", "reviewdate", "reviewrating", "price", "categories", "category_id"))


def build_fact_direct(spark: SparkSession, feed_dir: str,
                      run_ts: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """One-pass facts from staged reviews since 2011 with the latest product price.

    No key check, defaults, category or flag: repeats and NULL ids stay.
    """
    reviews = stage_review_frame(spark, feed_dir).where(F.col("reviewdate") >= F.lit(dt.date(2011, 1, 1)))
    products = stage_product_frame(spark, feed_dir)
    stamp = utc_timestamp(run_ts)
    return (join_splitting_hot_keys(reviews, latest_product(products).select("asin", "price"), "asin")
            .select(F.col("reviewerid").alias("reviewer_id"), F.col("asin").alias("asin_id"),
                    F.col("reviewdate").alias("review_dt"), F.col("reviewrating").alias("review_vl"),
                    F.col("price").alias("price_am"), stamp.alias("add_td"), stamp.alias("modified_td")))


def fact_constraints(fact: DataFrame) -> DataFrame:
    """The fact's primary-key, not-null and value rules, counted per rule."""
    return constraint_violations(
        fact,
        [("null_reviewer_id", F.col("reviewer_id").isNull()),
         ("null_asin_id", F.col("asin_id").isNull()),
         ("null_review_dt", F.col("review_dt").isNull()),
         ("reviewer_id_too_long", F.length("reviewer_id") > 30),
         ("asin_id_too_long", F.length("asin_id") > 15),
         ("negative_price", F.col("price_am") < 0),
         ("bad_unmatched_flag", ~F.col("unmatched_in").isin("Y", "N"))],
        key=[F.col("reviewer_id"), F.col("asin_id"), F.col("review_dt")])


def fact_constraint_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Data-quality gate on the loaded fact: every rule should report 0."""
    return fact_constraints(load_review_fact(spark, feed_dir))


def preview_review_fact(spark: SparkSession, feed_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` facts in key order (a distributed top-n, not a full sort)."""
    return load_review_fact(spark, feed_dir).orderBy("reviewer_id", "asin_id", "review_dt").limit(n)


def fact_load_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per fact run: offered, quarantined, skipped, repeats, inserted and unmatched counts.

    A key's facts are written by the first run that offers it, so a row is
    skipped when its run is later than its key's first run, and a repeat when
    it is an extra row of the key inside that first run.
    """
    reviews = stage_review_frame(spark, feed_dir)
    ok = F.col("reviewerid").isNotNull() & F.col("asin").isNotNull()
    per_key_day = (reviews.where(ok).groupBy(*FACT_KEY, "load_date").agg(F.count(F.lit(1)).alias("n")))
    firsts = per_key_day.groupBy(*FACT_KEY).agg(F.min("load_date").alias("first_date"))
    classified = (per_key_day.join(firsts, FACT_KEY)
                  .select(F.col("load_date").alias("run_date"),
                          F.when(F.col("load_date") > F.col("first_date"), F.col("n")).otherwise(0).alias("skipped"),
                          F.when(F.col("load_date") == F.col("first_date"), F.col("n") - 1).otherwise(0).alias("repeats"),
                          F.when(F.col("load_date") == F.col("first_date"), 1).otherwise(0).alias("inserted"))
                  .groupBy("run_date").agg(F.sum("skipped").alias("skipped"), F.sum("repeats").alias("repeats"),
                                           F.sum("inserted").alias("inserted")))
    offered = (reviews.groupBy(F.col("load_date").alias("run_date"))
               .agg(F.count(F.lit(1)).alias("offered"),
                    F.count(F.when(~ok, 1)).alias("quarantined")))
    facts = load_review_fact(spark, feed_dir)
    unmatched = (facts.groupBy(utc_date("add_td").alias("run_date"))
                 .agg(F.count(F.when(F.col("unmatched_in") == "Y", 1)).alias("unmatched")))
    out = offered.join(classified, "run_date", "left").join(unmatched, "run_date", "left")
    return out.select("run_date", "offered", "quarantined",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["skipped", "repeats", "inserted", "unmatched"]])


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

_FIRST_DELIVERY_SQL = """
r AS (SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM sr
      WHERE reviewerid IS NOT NULL AND asin IS NOT NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reviewerid, asin, reviewdate
                         ORDER BY odsaddtd, reviewername DESC NULLS LAST, reviewrating DESC NULLS LAST) AS rn
                     FROM r) WHERE rn = 1)"""

_PRODUCT_ORDER_SQL = ("p.odsaddtd DESC, p.brand DESC NULLS LAST, p.price DESC NULLS LAST, "
                      "p.title DESC NULLS LAST, p.categories DESC NULLS LAST")


def review_fact_sql(staged_reviews: str) -> str:
    """The review fact over any selection of staged reviews."""
    return f"""
WITH sr AS ({staged_reviews}), sp AS ({STAGED_PRODUCTS_SQL}), cat AS ({CATEGORY_DIM_SQL}),
{_FIRST_DELIVERY_SQL},
look AS (SELECT k.reviewerid, k.asin, k.reviewdate, p.price, p.categories,
                row_number() OVER (PARTITION BY k.reviewerid, k.asin, k.reviewdate
                                   ORDER BY {_PRODUCT_ORDER_SQL}) AS rn
         FROM k JOIN sp p ON p.asin = k.asin AND CAST(p.odsaddtd AS DATE) <= k.load_date)
SELECT k.reviewerid AS reviewer_id, k.asin AS asin_id, k.reviewdate AS review_dt, c.category_id,
       CAST(COALESCE(k.reviewrating, 0) AS SMALLINT) AS review_vl,
       CAST(COALESCE(l.price, 0) AS DECIMAL(9,2)) AS price_am,
       k.load_date + INTERVAL 23 HOUR AS add_td, k.load_date + INTERVAL 23 HOUR AS modified_td,
       CASE WHEN l.reviewerid IS NULL THEN 'Y' ELSE 'N' END AS unmatched_in
FROM k LEFT JOIN (SELECT * FROM look WHERE rn = 1) l
  ON l.reviewerid = k.reviewerid AND l.asin = k.asin AND l.reviewdate = k.reviewdate
LEFT JOIN cat c ON c.category_nm = l.categories
"""


REVIEW_FACT_SQL = review_fact_sql(STAGED_REVIEWS_SQL)

_LATEST_PRODUCT_SQL = f"""
lp AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY p.asin ORDER BY {_PRODUCT_ORDER_SQL}) AS rn
                      FROM sp p) WHERE rn = 1)"""

INITIAL_FACT_BACKFILL_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}), sp AS ({STAGED_PRODUCTS_SQL}), cat AS ({CATEGORY_DIM_SQL}),
{_FIRST_DELIVERY_SQL}, {_LATEST_PRODUCT_SQL}
SELECT k.reviewerid AS reviewer_id, k.asin AS asin_id, k.reviewdate AS review_dt, c.category_id,
       CAST(COALESCE(k.reviewrating, 0) AS SMALLINT) AS review_vl,
       CAST(COALESCE(lp.price, 0) AS DECIMAL(9,2)) AS price_am,
       TIMESTAMP '2020-01-01 00:00:00' AS add_td, TIMESTAMP '2020-01-01 00:00:00' AS modified_td,
       CASE WHEN lp.asin IS NULL THEN 'Y' ELSE 'N' END AS unmatched_in
FROM k LEFT JOIN lp ON lp.asin = k.asin LEFT JOIN cat c ON c.category_nm = lp.categories
"""

ENRICHED_REVIEWS_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}), sp AS ({STAGED_PRODUCTS_SQL}), cat AS ({CATEGORY_DIM_SQL}),
{_LATEST_PRODUCT_SQL}
SELECT sr.reviewerid, sr.asin, sr.reviewdate, sr.reviewrating, lp.price, lp.categories, c.category_id
FROM sr LEFT JOIN lp ON lp.asin = sr.asin LEFT JOIN cat c ON c.category_nm = lp.categories
"""

DIRECT_FACT_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}), sp AS ({STAGED_PRODUCTS_SQL}), {_LATEST_PRODUCT_SQL}
SELECT sr.reviewerid AS reviewer_id, sr.asin AS asin_id, sr.reviewdate AS review_dt,
       sr.reviewrating AS review_vl, lp.price AS price_am,
       TIMESTAMP '2020-01-01 00:00:00' AS add_td, TIMESTAMP '2020-01-01 00:00:00' AS modified_td
FROM sr LEFT JOIN lp ON lp.asin = sr.asin
WHERE sr.reviewdate >= DATE '2011-01-01'
"""

FACT_PREVIEW_SQL = f"""
SELECT * FROM ({REVIEW_FACT_SQL}) ORDER BY reviewer_id, asin_id, review_dt LIMIT 20
"""

FACT_LOAD_AUDIT_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}),
r AS (SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM sr),
kd AS (SELECT reviewerid, asin, reviewdate, load_date, count(*) AS n FROM r
       WHERE reviewerid IS NOT NULL AND asin IS NOT NULL GROUP BY ALL),
kf AS (SELECT *, min(load_date) OVER (PARTITION BY reviewerid, asin, reviewdate) AS fd FROM kd),
cls AS (SELECT load_date AS run_date,
               sum(CASE WHEN load_date > fd THEN n ELSE 0 END) AS skipped,
               sum(CASE WHEN load_date = fd THEN n - 1 ELSE 0 END) AS repeats,
               sum(CASE WHEN load_date = fd THEN 1 ELSE 0 END) AS inserted
        FROM kf GROUP BY 1),
fact AS ({REVIEW_FACT_SQL}),
um AS (SELECT CAST(add_td AS DATE) AS run_date, count(*) FILTER (WHERE unmatched_in = 'Y') AS unmatched
       FROM fact GROUP BY 1),
off AS (SELECT load_date AS run_date, count(*) AS offered,
               count(*) FILTER (WHERE reviewerid IS NULL OR asin IS NULL) AS quarantined
        FROM r GROUP BY 1)
SELECT off.run_date, off.offered, off.quarantined,
       CAST(COALESCE(cls.skipped, 0) AS BIGINT) AS skipped, CAST(COALESCE(cls.repeats, 0) AS BIGINT) AS repeats,
       CAST(COALESCE(cls.inserted, 0) AS BIGINT) AS inserted, CAST(COALESCE(um.unmatched, 0) AS BIGINT) AS unmatched
FROM off LEFT JOIN cls USING (run_date) LEFT JOIN um USING (run_date)
"""

FACT_CONSTRAINTS_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL})
SELECT 'null_reviewer_id' AS rule, count(*) FILTER (WHERE reviewer_id IS NULL) AS violations FROM fact
UNION ALL SELECT 'null_asin_id', count(*) FILTER (WHERE asin_id IS NULL) FROM fact
UNION ALL SELECT 'null_review_dt', count(*) FILTER (WHERE review_dt IS NULL) FROM fact
UNION ALL SELECT 'reviewer_id_too_long', count(*) FILTER (WHERE length(reviewer_id) > 30) FROM fact
UNION ALL SELECT 'asin_id_too_long', count(*) FILTER (WHERE length(asin_id) > 15) FROM fact
UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE price_am < 0) FROM fact
UNION ALL SELECT 'bad_unmatched_flag', count(*) FILTER (WHERE unmatched_in NOT IN ('Y', 'N')) FROM fact
UNION ALL SELECT 'duplicate_key', CAST(count(*) - count(DISTINCT (reviewer_id, asin_id, review_dt)) AS BIGINT) FROM fact
"""
