"""Feed and staging profiles: validation counts, delivery statistics, repeats,
lateness, name variants, price histories and load audits.

All of them are single-pass aggregations (or two-level ones where a distinct
count is needed), so they scale with the feed and combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import epoch_day, epoch_to_date, utc_date, utc_timestamp
from starloom.operators.constraints import constraint_violations
from starloom.plans.dimensions import CATEGORY_DIM_SQL, load_category_dim_batch, match_categories
from starloom.plans.staging import (STAGED_PRODUCTS_SQL, STAGED_REVIEWS_SQL, ingest_reviews, rejected_reviews,
                                    stage_product_frame, stage_review_frame, staged_reviews)
from starloom.session import scratch_dir
from starloom.sources.feeds import Feeds


def reviews_since(staged: DataFrame, start: dt.date = dt.date(2011, 1, 1)) -> DataFrame:
    """Staged reviews dated on or after ``start``."""
    return staged.where(F.col("reviewdate") >= F.lit(start))


def reviews_since_2011(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged reviews dated 2011-01-01 or later (drops the 1990 stand-in date)."""
    return reviews_since(ingest_reviews(spark, feed_dir))


def rows_after_mark(staged: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Staged rows loaded strictly after ``mark``; no mark selects everything."""
    if mark is None:
        return staged
    return staged.where(F.col("odsaddtd") > utc_timestamp(mark))


def review_delta_after_mark(spark: SparkSession, feed_dir: str,
                            mark: dt.datetime | None = dt.datetime(2016, 1, 1, 2, 0, 0)) -> DataFrame:
    """Staged reviews loaded strictly after ``mark`` (every row when the mark is None)."""
    return rows_after_mark(ingest_reviews(spark, feed_dir), mark)


def distinct_reviewer_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct (reviewer id, name) pair; NULL counts as a value."""
    return (ingest_reviews(spark, feed_dir)
            .select(F.col("reviewerid").alias("reviewer_id"), F.col("reviewername").alias("reviewer_nm"))
            .distinct())


def sample_reviewer_pairs(spark: SparkSession, feed_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` distinct pairs in byte order, NULLs first (a top-n, not a full sort)."""
    return (distinct_reviewer_names(spark, feed_dir)
            .orderBy(F.asc_nulls_first("reviewer_id"), F.asc_nulls_first("reviewer_nm")).limit(n))


def delivery_batch_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per load date of staged reviews: latest load time and row count."""
    return (stage_review_frame(spark, feed_dir).groupBy("load_date")
            .agg(F.max("odsaddtd").alias("max_odsaddtd"), F.count(F.lit(1)).alias("row_count")))


def validate_reviews(feed: DataFrame) -> DataFrame:
    """Violation counts of the warehouse's key, not-null and length rules, one row per rule."""
    return constraint_violations(
        feed,
        [("null_reviewer_id", F.col("reviewerID").isNull()),
         ("null_asin", F.col("asin").isNull()),
         ("reviewer_id_too_long", F.length("reviewerID") > 30),
         ("asin_too_long", F.length("asin") > 15),
         ("name_too_long", F.length("reviewerName") > 70)],
        key=[F.col("reviewerID"), F.col("asin"), epoch_to_date("unixReviewTime")])


def validate_review_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Key, not-null and length rule violations of the review feed, one row per rule."""
    return validate_reviews(Feeds(spark, feed_dir).reviews)


def late_review_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many days after its review date each record arrived, bucketed per delivery year."""
    feed = Feeds(spark, feed_dir).reviews
    lag = F.datediff(utc_date("delivered_at"), epoch_day("unixReviewTime"))
    bucket = (F.when(F.col("unixReviewTime").isNull(), "unknown").when(lag < 0, "future")
              .when(lag <= 3, "0-3").when(lag <= 30, "4-30").when(lag <= 365, "31-365").otherwise("over_365"))
    return (feed.select(F.year(utc_date("delivered_at")).alias("delivery_year"), bucket.alias("lag_bucket"),
                        lag.alias("lag_days"))
            .groupBy("delivery_year", "lag_bucket")
            .agg(F.count(F.lit(1)).alias("number_of_rows"), F.max("lag_days").cast("int").alias("max_lag_days")))


def reconcile_deliveries(received: DataFrame, staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per delivery: how many rows each of the three tables holds. Received should equal staged plus rejected."""
    tables = {"received": received.select("delivered_at"), "staged": staged.select("odsaddtd"),
              "rejected": rejected.select("odsaddtd")}
    rows = None
    for name, table in tables.items():
        one = table.toDF("delivered_at").withColumn("held_in", F.lit(name))
        rows = one if rows is None else rows.unionByName(one)
    return rows.groupBy("delivered_at").agg(
        *[F.count(F.when(F.col("held_in") == name, 1)).alias(name) for name in tables])


def stage_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage the review feed, then compare what was delivered with the two tables written."""
    feed, root = Feeds(spark, feed_dir).reviews, scratch_dir(spark, "reconciliation")
    staged_reviews(feed).write.parquet(f"{root}/staged")
    rejected_reviews(feed).write.parquet(f"{root}/rejected")
    return reconcile_deliveries(feed, spark.read.parquet(f"{root}/staged"), spark.read.parquet(f"{root}/rejected"))


def repeated_review_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Review keys staged more than once, with copies, load dates and differing versions."""
    rows = stage_review_frame(spark, feed_dir).where(F.col("reviewerid").isNotNull() & F.col("asin").isNotNull())
    per = rows.groupBy(F.col("reviewerid").alias("reviewer_id"), F.col("asin").alias("asin_id"),
                       F.col("reviewdate").alias("review_dt")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("load_date").alias("load_dates"),
        F.count_distinct(F.struct("reviewername", "reviewrating")).alias("versions"))
    return per.where(F.col("copies") > 1)


# Leading/trailing white space in the Unicode sense (not only ASCII spaces).
_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"


def reviewer_name_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reviewers seen under several names, and how many remain after folding case and outer spaces."""
    feed = Feeds(spark, feed_dir).reviews.where(F.col("reviewerID").isNotNull() & F.col("reviewerName").isNotNull())
    folded = F.lower(F.regexp_replace("reviewerName", _OUTER_WHITE_SPACE, ""))
    names = feed.select("reviewerID", "reviewerName", folded.alias("folded")).distinct()
    per = names.groupBy(F.col("reviewerID").alias("reviewer_id")).agg(
        F.count(F.lit(1)).alias("distinct_names"), F.count_distinct("folded").alias("distinct_folded"))
    return per.where(F.col("distinct_names") >= 2)


def product_price_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per product: staged rows, distinct prices, first and latest price and the number of changes."""
    staged = stage_product_frame(spark, feed_dir)
    # Rows sharing a load time count once, with their greatest price.
    per_time = staged.groupBy("asin", "odsaddtd").agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("asin").orderBy("odsaddtd")
    changed = (per_time.withColumn("_prev", F.lag("price").over(w))
               .withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull())
               .withColumn("_chg", F.when(F.col("_has_prev") & ~F.col("price").eqNullSafe(F.col("_prev")), 1)
                           .otherwise(0)))
    stats = changed.groupBy("asin").agg(
        F.sum("n").alias("staged_rows"),
        F.min_by("price", "odsaddtd").alias("first_price"),
        F.max_by("price", "odsaddtd").alias("latest_price"),
        F.sum("_chg").cast("long").alias("changes"))
    distinct_prices = staged.groupBy("asin").agg(F.count_distinct("price").alias("distinct_prices"))
    return (stats.join(distinct_prices, "asin")
            .select("asin", F.col("staged_rows").cast("long"), "distinct_prices", "first_price", "latest_price",
                    "changes"))


def product_load_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per product-dimension run: offered, unmatched, repeats, updated and inserted counts."""
    staged = stage_product_frame(spark, feed_dir)
    matched = match_categories(staged, load_category_dim_batch(staged))
    per_day = matched.groupBy("asin", "load_date").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("load_date").over(Window.partitionBy("asin"))
    cls = (per_day.withColumn("_first", first)
           .groupBy(F.col("load_date").alias("run_date")).agg(
               F.sum("n").alias("_matched"), F.sum(F.col("n") - 1).alias("repeats"),
               F.count(F.when(F.col("load_date") > F.col("_first"), 1)).alias("updated"),
               F.count(F.when(F.col("load_date") == F.col("_first"), 1)).alias("inserted")))
    offered = staged.groupBy(F.col("load_date").alias("run_date")).agg(F.count(F.lit(1)).alias("offered"))
    out = offered.join(cls, "run_date", "left")
    return out.select("run_date", "offered",
                      (F.col("offered") - F.coalesce("_matched", F.lit(0))).cast("long").alias("unmatched"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["repeats", "updated", "inserted"]])


def load_marks(staged_reviews: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Per core target, the latest staged load time it has consumed (NULL before any rows)."""
    p = staged_products.agg(F.max("odsaddtd").alias("m"))
    r = staged_reviews.agg(F.max("odsaddtd").alias("m"))
    rows = [(p, "CATEGORY_DIM"), (p, "ASIN_DIM"), (r, "REVIEWER_DIM"), (r, "PRODUCT_REVIEWS")]
    out = None
    for frame, table in rows:
        one = frame.select(F.lit("CORE_DB").alias("schema_nm"), F.lit(table).alias("table_nm"),
                           F.col("m").alias("last_load_td"))
        out = one if out is None else out.unionByName(one)
    return out


def advance_load_marks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The load mark of each core target after every run: the latest staged load time it consumed."""
    return load_marks(ingest_reviews(spark, feed_dir), stage_product_frame(spark, feed_dir))


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

REVIEWS_SINCE_2011_SQL = f"SELECT * FROM ({STAGED_REVIEWS_SQL}) WHERE reviewdate >= DATE '2011-01-01'"

REVIEW_DELTA_AFTER_MARK_SQL = f"""
SELECT * FROM ({STAGED_REVIEWS_SQL}) WHERE odsaddtd > TIMESTAMP '2016-01-01 02:00:00'
"""

DISTINCT_REVIEWER_NAMES_SQL = f"""
SELECT DISTINCT reviewerid AS reviewer_id, reviewername AS reviewer_nm FROM ({STAGED_REVIEWS_SQL})
"""

SAMPLE_REVIEWER_PAIRS_SQL = f"""
SELECT * FROM ({DISTINCT_REVIEWER_NAMES_SQL})
ORDER BY reviewer_id ASC NULLS FIRST, reviewer_nm ASC NULLS FIRST LIMIT 1000
"""

DELIVERY_BATCH_STATS_SQL = f"""
SELECT CAST(odsaddtd AS DATE) AS load_date, max(odsaddtd) AS max_odsaddtd, count(*) AS row_count
FROM ({STAGED_REVIEWS_SQL}) GROUP BY 1
"""

VALIDATE_REVIEW_FEED_SQL = """
WITH s AS (SELECT count(*) FILTER (WHERE reviewerID IS NULL) AS a, count(*) FILTER (WHERE asin IS NULL) AS b,
                  count(*) FILTER (WHERE length(reviewerID) > 30) AS c, count(*) FILTER (WHERE length(asin) > 15) AS d,
                  count(*) FILTER (WHERE length(reviewerName) > 70) AS e
           FROM review_feed),
k AS (SELECT count(*) AS n FROM review_feed WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
      GROUP BY reviewerID, asin,
               COALESCE(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400.0) AS INTEGER), DATE '1990-01-01'))
SELECT 'null_reviewer_id' AS rule, a AS violations FROM s UNION ALL SELECT 'null_asin', b FROM s
UNION ALL SELECT 'reviewer_id_too_long', c FROM s UNION ALL SELECT 'asin_too_long', d FROM s
UNION ALL SELECT 'name_too_long', e FROM s
UNION ALL SELECT 'duplicate_key', CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM k
"""

LATE_REVIEW_PROFILE_SQL = """
WITH r AS (SELECT CAST(year(CAST(timezone('UTC', delivered_at) AS DATE)) AS INTEGER) AS delivery_year,
                  unixReviewTime IS NULL AS unknown,
                  CAST(CAST(timezone('UTC', delivered_at) AS DATE)
                       - (DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400.0) AS INTEGER)) AS INTEGER) AS lag_days
           FROM review_feed)
SELECT delivery_year,
       CASE WHEN unknown THEN 'unknown' WHEN lag_days < 0 THEN 'future' WHEN lag_days <= 3 THEN '0-3'
            WHEN lag_days <= 30 THEN '4-30' WHEN lag_days <= 365 THEN '31-365' ELSE 'over_365' END AS lag_bucket,
       count(*) AS number_of_rows, max(lag_days) AS max_lag_days
FROM r GROUP BY ALL
"""

STAGE_RECONCILIATION_SQL = f"""
WITH rec AS (SELECT timezone('UTC', delivered_at) AS delivered_at, count(*) AS received FROM review_feed GROUP BY 1),
st AS (SELECT odsaddtd AS delivered_at, count(*) AS staged FROM ({STAGED_REVIEWS_SQL}) GROUP BY 1)
SELECT rec.delivered_at, rec.received, COALESCE(st.staged, 0) AS staged,
       rec.received - COALESCE(st.staged, 0) AS rejected
FROM rec LEFT JOIN st USING (delivered_at)
"""

REPEATED_REVIEW_KEYS_SQL = f"""
SELECT reviewerid AS reviewer_id, asin AS asin_id, reviewdate AS review_dt, count(*) AS copies,
       count(DISTINCT CAST(odsaddtd AS DATE)) AS load_dates,
       count(DISTINCT (reviewername, reviewrating)) AS versions
FROM ({STAGED_REVIEWS_SQL}) WHERE reviewerid IS NOT NULL AND asin IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

REVIEWER_NAME_VARIANTS_SQL = r"""
SELECT reviewerID AS reviewer_id, count(DISTINCT reviewerName) AS distinct_names,
       count(DISTINCT lower(regexp_replace(reviewerName, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')))
         AS distinct_folded
FROM review_feed WHERE reviewerID IS NOT NULL AND reviewerName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT reviewerName) >= 2
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH sp AS ({STAGED_PRODUCTS_SQL}),
t AS (SELECT asin, odsaddtd, max(price) AS price, count(*) AS n FROM sp GROUP BY 1, 2),
c AS (SELECT *, row_number() OVER w AS pos, lag(price) OVER w AS prev,
             count(*) OVER (PARTITION BY asin) AS times FROM t
      WINDOW w AS (PARTITION BY asin ORDER BY odsaddtd))
SELECT c.asin, CAST(sum(n) AS BIGINT) AS staged_rows,
       (SELECT count(DISTINCT price) FROM sp WHERE sp.asin = c.asin) AS distinct_prices,
       max(price) FILTER (WHERE pos = 1) AS first_price, max(price) FILTER (WHERE pos = times) AS latest_price,
       CAST(count(*) FILTER (WHERE pos > 1 AND price IS DISTINCT FROM prev) AS BIGINT) AS changes
FROM c GROUP BY c.asin
"""

PRODUCT_LOAD_AUDIT_SQL = f"""
WITH sp AS ({STAGED_PRODUCTS_SQL}), cat AS ({CATEGORY_DIM_SQL}),
r AS (SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM sp),
m AS (SELECT r.asin, r.load_date, count(*) AS n FROM r JOIN cat ON cat.category_nm = r.categories
        AND CAST(cat.add_td AS DATE) <= r.load_date GROUP BY 1, 2),
f AS (SELECT *, min(load_date) OVER (PARTITION BY asin) AS fd FROM m),
cls AS (SELECT load_date AS run_date, sum(n) AS matched, sum(n - 1) AS repeats,
               count(*) FILTER (WHERE load_date > fd) AS updated, count(*) FILTER (WHERE load_date = fd) AS inserted
        FROM f GROUP BY 1),
off AS (SELECT load_date AS run_date, count(*) AS offered FROM r GROUP BY 1)
SELECT off.run_date, off.offered, CAST(off.offered - COALESCE(cls.matched, 0) AS BIGINT) AS unmatched,
       CAST(COALESCE(cls.repeats, 0) AS BIGINT) AS repeats, CAST(COALESCE(cls.updated, 0) AS BIGINT) AS updated,
       CAST(COALESCE(cls.inserted, 0) AS BIGINT) AS inserted
FROM off LEFT JOIN cls USING (run_date)
"""

LOAD_MARKS_SQL = f"""
WITH p AS (SELECT max(odsaddtd) AS m FROM ({STAGED_PRODUCTS_SQL})),
r AS (SELECT max(odsaddtd) AS m FROM ({STAGED_REVIEWS_SQL}))
SELECT 'CORE_DB' AS schema_nm, 'CATEGORY_DIM' AS table_nm, m AS last_load_td FROM p
UNION ALL SELECT 'CORE_DB', 'ASIN_DIM', m FROM p
UNION ALL SELECT 'CORE_DB', 'REVIEWER_DIM', m FROM r
UNION ALL SELECT 'CORE_DB', 'PRODUCT_REVIEWS', m FROM r
"""
