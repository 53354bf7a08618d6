"""Dimension loads: category, product (asin), reviewer and calendar.

Each load runs once per UTC load date of the staged rows, in date order. A
batch may hold many load dates at once (a first load holds all of them): the
per-date rules are written as aggregates over ``load_date`` so the whole
batch is one plan whose result equals applying the dates one by one. The
incremental runner passes the previous snapshot as ``existing``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import (MISSING_REVIEW_DATE, OPEN_END_DATE, label_blank,
                                         name_rank_key, utc_timestamp)
from starloom.operators.keys import dense_sequence, pick_greatest
from starloom.plans.runs import DAILY, Runs
from starloom.plans.staging import (STAGED_PRODUCTS_SQL, STAGED_REVIEWS_SQL, stage_product_frame,
                                    stage_review_frame)

CATEGORY_DIM_COLUMNS = ["category_id", "category_nm", "add_td", "modified_td"]
ASIN_DIM_COLUMNS = ["asin_id", "asin_nm", "brand_nm", "category_id", "add_td", "modified_td"]
REVIEWER_DIM_COLUMNS = ["reviewer_id", "reviewer_nm", "add_td", "modified_td"]


def _max_id(existing: DataFrame | None, col: str) -> int:
    """Largest surrogate id of a dimension snapshot, 0 when empty (a scalar)."""
    if existing is None:
        return 0
    value = existing.agg(F.max(col)).first()[0]
    return int(value or 0)


# -- category_dim ------------------------------------------------------------------

def category_values(staged_products: DataFrame) -> DataFrame:
    """Category names a batch offers, with the first load date offering each."""
    return (staged_products.where(F.col("categories").isNotNull())
            .select(label_blank("categories").alias("category_nm"), "load_date")
            .groupBy("category_nm").agg(F.min("load_date").alias("first_date")))


def load_category_dim_batch(staged_products: DataFrame, existing: DataFrame | None = None, runs: Runs = DAILY) -> DataFrame:
    """Insert-only category dimension after a batch of staged products.

    New names are numbered after the current largest id, ordered by the date
    of their first run and then by name in byte order.
    """
    offered = category_values(staged_products)
    if existing is not None:
        offered = offered.join(existing.select("category_nm"), "category_nm", "left_anti")
    new = dense_sequence(offered, "first_date", [F.col("category_nm")], "category_id",
                         _max_id(existing, "category_id"))
    new = new.select("category_id", "category_nm",
                     runs.stamp("first_date").alias("add_td"),
                     runs.stamp("first_date").alias("modified_td"))
    return new if existing is None else existing.select(*CATEGORY_DIM_COLUMNS).unionByName(new)


def load_category_dim(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Category dimension after every daily run over all staged products."""
    return load_category_dim_batch(stage_product_frame(spark, feed_dir))


def new_category_names(spark: SparkSession, feed_dir: str,
                       day: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Names a day's products would add to the dimension, with their future ids."""
    staged = stage_product_frame(spark, feed_dir)
    known = load_category_dim_batch(staged.where(F.col("load_date") < F.lit(day)))
    today = staged.where(F.col("load_date") == F.lit(day))
    offered = category_values(today).join(known.select("category_nm"), "category_nm", "left_anti")
    # Every candidate shares the one day, so the sequence is a single group.
    numbered = dense_sequence(offered, "first_date", [F.col("category_nm")], "category_id",
                              _max_id(known, "category_id"))
    return numbered.select("category_nm", "category_id")


# -- asin_dim ----------------------------------------------------------------------

def match_categories(staged_products: DataFrame, category_dim: DataFrame, runs: Runs = DAILY) -> DataFrame:
    """Staged product rows whose category equals a dimension name exactly.

    A name only matches runs on or after the run that added it. The dimension
    is small; AQE turns this into a broadcast join from its runtime size.
    """
    dim = category_dim.select("category_id", F.col("category_nm").alias("categories"),
                              runs.of("add_td").alias("_cat_date"))
    return (staged_products.join(dim, "categories")
            .where(F.col("_cat_date") <= F.col("load_date")).drop("_cat_date"))


def without_category(staged_products: DataFrame, category_dim: DataFrame, runs: Runs = DAILY) -> DataFrame:
    """The staged product rows that match_categories drops."""
    known = (F.col("category_nm") == F.col("categories")) & (runs.of("add_td") <= F.col("load_date"))
    return staged_products.join(category_dim.select("category_nm", "add_td"), known, "left_anti")


def product_rank() -> list:
    """Order of staged product rows: latest load, then greatest brand, price, title (NULLs last)."""
    return [F.col("odsaddtd"), F.col("brand"), F.col("price"), F.col("title")]


def load_product_dim_batch(staged_products: DataFrame, category_dim: DataFrame,
                           existing: DataFrame | None = None, runs: Runs = DAILY) -> DataFrame:
    """SCD1 product dimension after a batch: the last matching row of each asin wins."""
    matched = match_categories(staged_products, category_dim, runs)
    latest = pick_greatest(matched, ["asin"], product_rank(), ["title", "brand", "category_id"],
                           [F.min("load_date").alias("first_date"), F.max("load_date").alias("last_date")])
    delta = latest.select(
        F.col("asin").alias("asin_id"), F.col("title").alias("asin_nm"), F.col("brand").alias("brand_nm"),
        "category_id", runs.stamp("first_date").alias("add_td"),
        runs.stamp("last_date").alias("modified_td"))
    if existing is None:
        return delta
    return _scd1_merge(existing.select(*ASIN_DIM_COLUMNS), delta, "asin_id",
                       ["asin_nm", "brand_nm", "category_id"])


def _scd1_merge(existing: DataFrame, delta: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Overwrite matched rows (NULL overwrites too), keep their add_td, insert the rest.

    Split as untouched rows (existing minus delta keys) plus the delta with the
    matched rows' ``add_td``. With a small delta, both joins against the
    snapshot are broadcast joins on the delta's keys when run-time sizes allow; a
    large delta (a backfill) falls back to shuffle joins.
    """
    keys = delta.select(key)
    untouched = existing.join(keys, key, "left_anti")
    first_seen = existing.join(keys, key, "left_semi").select(key, F.col("add_td").alias("_old_add_td"))
    updated = delta.join(first_seen, key, "left").select(
        key, *values, F.coalesce("_old_add_td", "add_td").alias("add_td"), "modified_td")
    return untouched.select(key, *values, "add_td", "modified_td").unionByName(updated)


def load_product_dim(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product dimension after every daily run over all staged products."""
    staged = stage_product_frame(spark, feed_dir)
    return load_product_dim_batch(staged, load_category_dim_batch(staged))


# -- reviewer_dim ------------------------------------------------------------------

def load_reviewer_dim_batch(staged_reviews: DataFrame, existing: DataFrame | None = None, runs: Runs = DAILY) -> DataFrame:
    """SCD1 reviewer dimension after a batch.

    Each run picks the name of the reviewer's latest-dated review in that run
    (NULL ranks above every name on a tie); the last run containing the id wins.
    """
    rows = staged_reviews.where(F.col("reviewerid").isNotNull())
    picked = pick_greatest(
        rows, ["reviewerid"],
        [F.col("load_date"), F.col("reviewdate"), name_rank_key("reviewername")],
        ["reviewername"],
        [F.min("load_date").alias("first_date"), F.max("load_date").alias("last_date")])
    delta = picked.select(
        F.col("reviewerid").alias("reviewer_id"), F.col("reviewername").alias("reviewer_nm"),
        runs.stamp("first_date").alias("add_td"), runs.stamp("last_date").alias("modified_td"))
    if existing is None:
        return delta
    return _scd1_merge(existing.select(*REVIEWER_DIM_COLUMNS), delta, "reviewer_id", ["reviewer_nm"])


def load_reviewer_dim(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reviewer dimension after every daily run over all staged reviews."""
    return load_reviewer_dim_batch(stage_review_frame(spark, feed_dir))


def latest_reviewer_name(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each reviewer's name from their latest review, all staged reviews as one batch."""
    rows = stage_review_frame(spark, feed_dir).where(F.col("reviewerid").isNotNull())
    picked = pick_greatest(rows, ["reviewerid"],
                           [F.col("reviewdate"), name_rank_key("reviewername")],
                           ["reviewername", "reviewdate"])
    return picked.select(F.col("reviewerid").alias("reviewer_id"),
                         F.col("reviewername").alias("reviewer_nm"),
                         F.col("reviewdate").alias("latest_review_dt"))


def reviewer_change_set(spark: SparkSession, feed_dir: str,
                        day: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Reviewer rows new or renamed since the dimension as loaded before ``day``.

    Renamed reviewers keep their first-seen ``add_td``; an old NULL name never
    counts as renamed. The dimension itself is not rewritten.
    """
    staged = stage_review_frame(spark, feed_dir)
    old = load_reviewer_dim_batch(staged.where(F.col("load_date") < F.lit(day)))
    run_ts = utc_timestamp(dt.datetime(day.year, day.month, day.day))
    pairs = (staged.where((F.col("load_date") >= F.lit(day)) & F.col("reviewerid").isNotNull())
             .select(F.col("reviewerid").alias("reviewer_id"), F.col("reviewername").alias("reviewer_nm"))
             .distinct())
    oldc = old.select("reviewer_id", F.col("reviewer_nm").alias("_old_nm"), F.col("add_td").alias("_old_add"))
    joined = pairs.join(oldc, "reviewer_id", "left")
    known = F.col("_old_add").isNotNull()
    renamed = known & F.col("reviewer_nm").isNotNull() & (F.col("reviewer_nm") != F.col("_old_nm"))
    return (joined.where(~known | F.coalesce(renamed, F.lit(False)))
            .select("reviewer_id", "reviewer_nm",
                    F.when(known, F.col("_old_add")).otherwise(run_ts).alias("add_td"),
                    run_ts.alias("modified_td"),
                    F.when(known, F.lit("update")).otherwise(F.lit("insert")).alias("change")))


# -- date_dim ----------------------------------------------------------------------

CALENDAR_START, CALENDAR_END = MISSING_REVIEW_DATE, OPEN_END_DATE


def build_date_dim(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day: calendar year, ISO week, Monday = 1, full month name."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("cal_date"))
    c = F.col("cal_date")
    return base.select(
        c,
        F.year(c).alias("cal_year"),
        F.month(c).alias("cal_month"),
        F.dayofmonth(c).alias("cal_day"),
        F.date_format(c, "MMMM").alias("cal_month_nm"),
        F.quarter(c).alias("cal_quarter"),
        (F.weekday(c) + 1).alias("cal_day_of_week"),
        (F.datediff(c, F.trunc(c, "quarter")) + 1).alias("cal_day_of_quarter"),
        F.dayofyear(c).alias("cal_day_of_year"),
        (F.floor((F.dayofmonth(c) - 1) / 7) + 1).cast("int").alias("cal_week_of_month"),
        F.weekofyear(c).alias("cal_week_of_year"),
    )


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

CATEGORY_DIM_SQL = f"""
WITH sp AS ({STAGED_PRODUCTS_SQL}),
v AS (SELECT CASE WHEN trim(categories) = '' THEN 'UNCATEGORIZED' ELSE categories END AS category_nm,
             CAST(odsaddtd AS DATE) AS load_date
      FROM sp WHERE categories IS NOT NULL),
f AS (SELECT category_nm, min(load_date) AS first_date FROM v GROUP BY category_nm)
SELECT CAST(row_number() OVER (ORDER BY first_date, category_nm) AS INTEGER) AS category_id,
       category_nm, first_date + INTERVAL 23 HOUR AS add_td, first_date + INTERVAL 23 HOUR AS modified_td
FROM f
"""

ASIN_DIM_SQL = f"""
WITH sp AS ({STAGED_PRODUCTS_SQL}), cat AS ({CATEGORY_DIM_SQL}),
m AS (SELECT sp.*, CAST(sp.odsaddtd AS DATE) AS load_date, c.category_id
      FROM sp JOIN cat c ON sp.categories = c.category_nm
       AND CAST(c.add_td AS DATE) <= CAST(sp.odsaddtd AS DATE)),
r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY odsaddtd DESC, brand DESC NULLS LAST,
                     price DESC NULLS LAST, title DESC NULLS LAST, category_id DESC) AS rn,
             min(load_date) OVER (PARTITION BY asin) AS fd, max(load_date) OVER (PARTITION BY asin) AS ld
      FROM m)
SELECT asin AS asin_id, title AS asin_nm, brand AS brand_nm, category_id,
       fd + INTERVAL 23 HOUR AS add_td, ld + INTERVAL 23 HOUR AS modified_td
FROM r WHERE rn = 1
"""

REVIEWER_DIM_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}),
r AS (SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM sr WHERE reviewerid IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY reviewerid ORDER BY load_date DESC, reviewdate DESC,
                     reviewername DESC NULLS FIRST) AS rn,
             min(load_date) OVER (PARTITION BY reviewerid) AS fd,
             max(load_date) OVER (PARTITION BY reviewerid) AS ld
      FROM r)
SELECT reviewerid AS reviewer_id, reviewername AS reviewer_nm,
       fd + INTERVAL 23 HOUR AS add_td, ld + INTERVAL 23 HOUR AS modified_td
FROM p WHERE rn = 1
"""

LATEST_REVIEWER_NAME_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}),
p AS (SELECT *, row_number() OVER (PARTITION BY reviewerid ORDER BY reviewdate DESC,
                     reviewername DESC NULLS FIRST) AS rn
      FROM sr WHERE reviewerid IS NOT NULL)
SELECT reviewerid AS reviewer_id, reviewername AS reviewer_nm, reviewdate AS latest_review_dt
FROM p WHERE rn = 1
"""

REVIEWER_CHANGE_SET_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}),
r AS (SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM sr WHERE reviewerid IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY reviewerid ORDER BY load_date DESC, reviewdate DESC,
                     reviewername DESC NULLS FIRST) AS rn,
             min(load_date) OVER (PARTITION BY reviewerid) AS fd
      FROM r WHERE load_date < DATE '2015-01-01'),
old AS (SELECT reviewerid, reviewername AS old_nm, fd + INTERVAL 23 HOUR AS old_add FROM p WHERE rn = 1),
pairs AS (SELECT DISTINCT reviewerid, reviewername FROM r WHERE load_date >= DATE '2015-01-01')
SELECT pairs.reviewerid AS reviewer_id, pairs.reviewername AS reviewer_nm,
       CASE WHEN old.reviewerid IS NULL THEN TIMESTAMP '2015-01-01 00:00:00' ELSE old.old_add END AS add_td,
       TIMESTAMP '2015-01-01 00:00:00' AS modified_td,
       CASE WHEN old.reviewerid IS NULL THEN 'insert' ELSE 'update' END AS change
FROM pairs LEFT JOIN old ON pairs.reviewerid = old.reviewerid
WHERE old.reviewerid IS NULL
   OR (pairs.reviewername IS NOT NULL AND pairs.reviewername IS DISTINCT FROM old.old_nm AND old.old_nm IS NOT NULL)
"""

NEW_CATEGORY_NAMES_SQL = f"""
WITH sp AS ({STAGED_PRODUCTS_SQL}),
v AS (SELECT CASE WHEN trim(categories) = '' THEN 'UNCATEGORIZED' ELSE categories END AS category_nm,
             CAST(odsaddtd AS DATE) AS load_date
      FROM sp WHERE categories IS NOT NULL),
known AS (SELECT DISTINCT category_nm FROM v WHERE load_date < DATE '2010-01-01'),
cand AS (SELECT DISTINCT category_nm FROM v WHERE load_date = DATE '2010-01-01'
         AND category_nm NOT IN (SELECT category_nm FROM known))
SELECT category_nm,
       CAST((SELECT count(*) FROM known) + row_number() OVER (ORDER BY category_nm) AS INTEGER) AS category_id
FROM cand
"""
