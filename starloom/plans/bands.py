"""Price bands: file validation, the versioned (SCD2) band dimension and band reports.

A band file is loaded whole or not at all: a file that names the same
(category, band) twice changes nothing. Each accepted line opens a version
of its (band, category id) key; the version is closed the day before the
key's next accepted file. Because the next file of a key is known in the
whole-history view, the versions are one window over each key's files (a
``lead``) instead of a replay file by file, and the result equals loading the
files one at a time in landing order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import OPEN_END_DATE, trim_spaces, utc_date
from starloom.operators.keys import dense_sequence, pick_greatest
from starloom.plans.dimensions import (ASIN_DIM_SQL, CATEGORY_DIM_SQL, load_category_dim_batch,
                                       load_product_dim_batch, product_rank)
from starloom.plans.facts import REVIEW_FACT_SQL, load_review_fact_batch
from starloom.plans.runs import Runs
from starloom.plans.staging import STAGED_PRODUCTS_SQL, stage_product_frame, stage_review_frame
from starloom.sources.feeds import Feeds


def band_file_checks(bands: DataFrame) -> DataFrame:
    """Per band file: line counts by condition and whether it may be loaded."""
    key = F.struct(trim_spaces("category").alias("c"), trim_spaces("band").alias("b"))
    out = bands.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("start_am") > F.col("end_am"), 1)).alias("inverted"),
        F.count(F.when(F.col("start_am") == F.col("end_am"), 1)).alias("equal_bounds"),
        F.count(F.when(F.col("start_am").isNull() | F.col("end_am").isNull(), 1)).alias("null_bound"),
        F.count_distinct(key).alias("_keys"))
    return out.select("source_file", "lines", "inverted", "equal_bounds", "null_bound",
                      (F.col("lines") - F.col("_keys")).alias("repeated_key"),
                      F.when(F.col("lines") == F.col("_keys"), F.lit("Y")).otherwise(F.lit("N")).alias("accepted"))


def validate_band_file(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Validation report of every delivered band file."""
    return band_file_checks(Feeds(spark, feed_dir).bands)


def drop_inverted(bands: DataFrame) -> DataFrame:
    """Remove lines whose floor lies above their ceiling; equal or NULL bounds stay."""
    return bands.where(~F.coalesce(F.col("start_am") > F.col("end_am"), F.lit(False)))


def valid_band_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Band lines whose floor is not above their ceiling; repeats and NULL bounds stay."""
    return drop_inverted(Feeds(spark, feed_dir).bands)


def band_versions(bands: DataFrame, category_dim: DataFrame) -> DataFrame:
    """The band dimension after loading every accepted file in landing order."""
    accepted = band_file_checks(bands).where(F.col("accepted") == "Y").select("source_file")
    lines = (drop_inverted(bands).join(accepted, "source_file", "left_semi")
             .withColumn("run_date", utc_date("delivered_at")))
    # Category names are matched trimmed and case-sensitive, against the
    # categories staged before the file's date.
    cats = category_dim.select("category_id", trim_spaces("category_nm").alias("_cat"),
                               utc_date("add_td").alias("_cat_date"))
    mapped = (lines.join(cats, trim_spaces(lines.category) == cats._cat)
              .where(F.col("_cat_date") < F.col("run_date"))
              .select(trim_spaces("band").alias("price_bucket_nm"), "category_id",
                      F.col("start_am").alias("bucket_floor_am"), F.col("end_am").alias("bucket_ceiling_am"),
                      "run_date", F.col("delivered_at").alias("run_ts")))
    key = ["price_bucket_nm", "category_id"]
    by_file = Window.partitionBy(*key).orderBy("run_ts")
    versions = (mapped
                .withColumn("_next_date", F.lead("run_date").over(by_file))
                .withColumn("_next_ts", F.lead("run_ts").over(by_file))
                .withColumn("_first_ts", F.min("run_ts").over(Window.partitionBy(*key))))
    first_seen = versions.where(F.col("run_ts") == F.col("_first_ts")).select(*key, "_first_ts")
    ids = dense_sequence(first_seen, "_first_ts", [F.col("price_bucket_nm"), F.col("category_id")],
                         "price_bucket_id").select(*key, "price_bucket_id")
    closed = F.col("_next_date").isNotNull()
    return (versions.join(ids, key)
            .select("price_bucket_id", "price_bucket_nm", "category_id", "bucket_floor_am",
                    "bucket_ceiling_am", F.col("run_date").alias("effective_start_dt"),
                    F.when(closed, F.date_sub("_next_date", 1)).otherwise(F.lit(OPEN_END_DATE))
                    .alias("effective_end_dt"),
                    F.when(closed, F.lit("N")).otherwise(F.lit("Y")).alias("active_in"),
                    F.col("run_ts").alias("add_td"),
                    F.coalesce("_next_ts", "run_ts").alias("modified_td")))


BAND_SCHEMA = ("price_bucket_id int, price_bucket_nm string, category_id int, bucket_floor_am decimal(9,2), "
               "bucket_ceiling_am decimal(9,2), effective_start_dt date, effective_end_dt date, active_in string, "
               "add_td timestamp, modified_td timestamp")


def merged_bands(dim: DataFrame, lines: DataFrame, categories: DataFrame, runs: Runs) -> DataFrame:
    """The stored band versions after more accepted files, as if these were merged one by one as they landed.

    A file closes the active version of each of its bands the day before and
    opens one with the new bounds under the same id. New bands are numbered
    after the largest id, those of earlier files first. A file meets the
    categories loaded before it. All other versions stay as they are.
    """
    key = ["price_bucket_nm", "category_id"]
    names = categories.select("category_id", trim_spaces("category_nm").alias("_name"), runs.of("add_td").alias("_known"))
    opened = (lines.join(names, (trim_spaces("category") == F.col("_name")) & (F.col("_known") < runs.of("delivered_at")))
              .select(F.lit(None).cast("int").alias("price_bucket_id"), trim_spaces("band").alias("price_bucket_nm"), "category_id",
                      F.col("start_am").alias("bucket_floor_am"), F.col("end_am").alias("bucket_ceiling_am"),
                      utc_date("delivered_at").alias("effective_start_dt"), F.col("delivered_at").alias("add_td"),
                      F.col("delivered_at").alias("modified_td"), "source_file"))
    # Closed versions never change again, so only active ones meet the new files.
    active = dim.where("active_in = 'Y'").drop("effective_end_dt", "active_in").withColumn("source_file", F.lit(None).cast("string"))
    versions = (active.unionByName(opened)
                .withColumn("_next", F.lead("add_td").over(Window.partitionBy(*key).orderBy("add_td", "source_file")))
                .withColumn("price_bucket_id", F.max("price_bucket_id").over(Window.partitionBy(*key))))
    largest = dim.agg(F.coalesce(F.max("price_bucket_id"), F.lit(0))).first()[0]
    fresh = versions.where("price_bucket_id is null").groupBy(*key).agg(F.min("add_td").alias("_first"))
    ids = dense_sequence(fresh, "_first", [F.col(c) for c in key], "_id", largest).drop("_first")
    closed = F.col("_next").isNotNull()
    after = versions.join(ids, key, "left").select(
        F.coalesce("price_bucket_id", "_id").alias("price_bucket_id"), *key, "bucket_floor_am",
        "bucket_ceiling_am", "effective_start_dt",
        F.when(closed, F.date_sub(utc_date("_next"), 1)).otherwise(F.lit(OPEN_END_DATE)).alias("effective_end_dt"),
        F.when(closed, "N").otherwise("Y").alias("active_in"), "add_td", F.coalesce("_next", "modified_td").alias("modified_td"))
    return dim.where("active_in = 'N'").unionByName(after)


def _band_dim(spark: SparkSession, feed_dir: str):
    products = stage_product_frame(spark, feed_dir)
    cats = load_category_dim_batch(products)
    return band_versions(Feeds(spark, feed_dir).bands, cats), cats, products


def load_price_band_dim(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The versioned band dimension after every accepted band file, in landing order."""
    return _band_dim(spark, feed_dir)[0]


def active_bands(band_dim: DataFrame) -> DataFrame:
    """The current version of every band key."""
    return band_dim.where(F.col("active_in") == "Y")


def active_price_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The current version of every band ever loaded (keys missing from later files stay active)."""
    return active_bands(load_price_band_dim(spark, feed_dir))


def price_band_as_of(spark: SparkSession, feed_dir: str, as_of: dt.date = dt.date(2015, 6, 30)) -> DataFrame:
    """Band bounds valid on ``as_of`` (both ends inclusive)."""
    d = F.lit(as_of)
    return (load_price_band_dim(spark, feed_dir)
            .where((F.col("effective_start_dt") <= d) & (d <= F.col("effective_end_dt")))
            .select("price_bucket_id", "price_bucket_nm", "category_id", "bucket_floor_am", "bucket_ceiling_am"))


def price_band_key_counter(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The largest band id after all accepted files, 0 when none: the next key offset."""
    return (load_price_band_dim(spark, feed_dir)
            .agg(F.coalesce(F.max("price_bucket_id"), F.lit(0)).cast("int").alias("max_price_bucket_id")))


def price_band_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Adjacent active bands of a category that leave a gap or overlap."""
    bands = (active_price_bands(spark, feed_dir)
             .where(F.col("bucket_floor_am").isNotNull() & F.col("bucket_ceiling_am").isNotNull()
                    & (F.col("bucket_floor_am") <= F.col("bucket_ceiling_am"))))
    w = Window.partitionBy("category_id").orderBy("bucket_floor_am", "price_bucket_nm")
    paired = bands.select("category_id", F.lag("price_bucket_nm").over(w).alias("prev_bucket_nm"),
                          F.col("price_bucket_nm").alias("next_bucket_nm"),
                          F.lag("bucket_ceiling_am").over(w).alias("prev_ceiling_am"),
                          F.col("bucket_floor_am").alias("next_floor_am"))
    diff = F.col("next_floor_am") - F.col("prev_ceiling_am")
    step = F.lit(0.01).cast("decimal(9,2)")
    return (paired.where(F.col("prev_bucket_nm").isNotNull() & (diff != step))
            .withColumn("kind", F.when(diff > step, F.lit("gap")).otherwise(F.lit("overlap"))))


def category_bands(category_dim: DataFrame, band_dim: DataFrame, asin_dim: DataFrame) -> DataFrame:
    """Products per category and active band, without looking at prices."""
    per_cat = asin_dim.groupBy("category_id").agg(F.count_distinct("asin_id").alias("number_of_products"))
    return (active_bands(band_dim).select("category_id", "price_bucket_nm")
            .join(category_dim.select("category_id", "category_nm"), "category_id")
            .join(per_cat, "category_id")
            .select(F.col("category_nm").alias("product_category"),
                    F.col("price_bucket_nm").alias("price_bucket"), "number_of_products"))


def report_category_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products per category and active band, as the warehouse defines it (prices play no part)."""
    bands, cats, products = _band_dim(spark, feed_dir)
    return category_bands(cats, bands, load_product_dim_batch(products, cats))


def report_category_bands_by_price(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products per category and active band, counted only in the band holding their latest price."""
    bands, cats, products = _band_dim(spark, feed_dir)
    asin_dim = load_product_dim_batch(products, cats)
    price = pick_greatest(products, ["asin"], product_rank(), ["price"]).select(
        F.col("asin").alias("asin_id"), "price")
    priced = asin_dim.select("asin_id", "category_id").join(price, "asin_id").where(F.col("price").isNotNull())
    act = active_bands(bands)
    hits = (priced.join(act, "category_id")
            .where((F.col("price") >= F.col("bucket_floor_am")) & (F.col("price") <= F.col("bucket_ceiling_am"))))
    counts = hits.groupBy("category_id", "price_bucket_nm").agg(F.count_distinct("asin_id").alias("number_of_products"))
    return (counts.join(cats.select("category_id", "category_nm"), "category_id")
            .select(F.col("category_nm").alias("product_category"), F.col("price_bucket_nm").alias("price_bucket"),
                    "number_of_products"))


def reviews_by_price_band(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Facts per category and band version valid on the review date and holding its price."""
    bands, cats, products = _band_dim(spark, feed_dir)
    fact = load_review_fact_batch(stage_review_frame(spark, feed_dir), products, cats)
    facts = fact.where(F.col("category_id").isNotNull() & (F.col("price_am") > 0))
    # Band versions are few, bounded by the band files.
    versions = bands
    hits = (facts.join(versions, "category_id")
            .where((F.col("effective_start_dt") <= F.col("review_dt")) & (F.col("review_dt") <= F.col("effective_end_dt"))
                   & (F.col("bucket_floor_am") <= F.col("price_am")) & (F.col("price_am") <= F.col("bucket_ceiling_am"))))
    rated = F.col("review_vl") > 0
    return hits.groupBy("category_id", "price_bucket_nm").agg(
        F.count(F.lit(1)).alias("number_of_reviews"),
        F.avg(F.when(rated, F.col("review_vl"))).alias("avg_rating"))


def derive_bands(latest_products: DataFrame, n: int = 5) -> DataFrame:
    """``n`` equal-width bands per category between its lowest and highest price.

    Band i ends at lo + i*w rounded down to whole dollars (the last at hi
    rounded up); the first starts at 0 and each later one a dollar after the
    previous end. Arithmetic stays in decimals, so no float rounding creeps in.
    """
    spread = (latest_products.groupBy(F.col("categories").alias("category"))
              .agg(F.min("price").alias("lo"), F.max("price").alias("hi")))
    names = F.array(*[F.lit(chr(ord("A") + i)) for i in range(n)])
    per_band = spread.select("category", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("i"))
    exact_end = (F.col("lo") * n + F.col("i") * (F.col("hi") - F.col("lo"))) / n
    end = F.when(F.col("i") == n, F.ceil("hi")).otherwise(F.floor(exact_end)).cast("decimal(9,2)")
    w = Window.partitionBy("category").orderBy("i")
    return (per_band.withColumn("end_am", end)
            .withColumn("start_am", F.coalesce(F.lag("end_am").over(w) + 1, F.lit(0)).cast("decimal(9,2)"))
            .select("category", F.element_at(names, F.col("i")).alias("band"), "start_am", "end_am"))


def derive_price_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Five equal-width bands per category from the spread of the latest staged prices."""
    products = stage_product_frame(spark, feed_dir)
    latest = (pick_greatest(products, ["asin"], product_rank(), ["price", "categories"])
              .where(F.col("price").isNotNull() & F.col("categories").isNotNull()
                     & (F.trim("categories") != "")))
    return derive_bands(latest)


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

BAND_FILE_CHECKS_SQL = """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE start_am > end_am) AS inverted,
       count(*) FILTER (WHERE start_am = end_am) AS equal_bounds,
       count(*) FILTER (WHERE start_am IS NULL OR end_am IS NULL) AS null_bound,
       count(*) - count(DISTINCT (trim(category), trim(band))) AS repeated_key,
       CASE WHEN count(*) = count(DISTINCT (trim(category), trim(band))) THEN 'Y' ELSE 'N' END AS accepted
FROM band_feed GROUP BY source_file
"""

VALID_BAND_ROWS_SQL = """
SELECT category, start_am, end_am, band, source_file, timezone('UTC', delivered_at) AS delivered_at
FROM band_feed WHERE NOT COALESCE(start_am > end_am, false)
"""

BAND_DIM_SQL = f"""
WITH cat AS ({CATEGORY_DIM_SQL}),
chk AS ({BAND_FILE_CHECKS_SQL}),
l AS (SELECT b.*, timezone('UTC', b.delivered_at) AS run_ts, CAST(timezone('UTC', b.delivered_at) AS DATE) AS run_date
      FROM band_feed b JOIN chk USING (source_file)
      WHERE chk.accepted = 'Y' AND NOT COALESCE(b.start_am > b.end_am, false)),
m AS (SELECT trim(l.band) AS price_bucket_nm, c.category_id, l.start_am AS bucket_floor_am,
             l.end_am AS bucket_ceiling_am, l.run_date, l.run_ts
      FROM l JOIN cat c ON trim(c.category_nm) = trim(l.category) AND CAST(c.add_td AS DATE) < l.run_date),
v AS (SELECT *, lead(run_date) OVER w AS next_date, lead(run_ts) OVER w AS next_ts,
             min(run_ts) OVER (PARTITION BY price_bucket_nm, category_id) AS first_ts
      FROM m WINDOW w AS (PARTITION BY price_bucket_nm, category_id ORDER BY run_ts)),
ids AS (SELECT price_bucket_nm, category_id,
               CAST(row_number() OVER (ORDER BY first_ts, price_bucket_nm, category_id) AS INTEGER) AS price_bucket_id
        FROM v WHERE run_ts = first_ts)
SELECT ids.price_bucket_id, v.price_bucket_nm, v.category_id, v.bucket_floor_am, v.bucket_ceiling_am,
       v.run_date AS effective_start_dt,
       CASE WHEN next_date IS NULL THEN DATE '2045-12-31' ELSE CAST(next_date - INTERVAL 1 DAY AS DATE) END
         AS effective_end_dt,
       CASE WHEN next_date IS NULL THEN 'Y' ELSE 'N' END AS active_in,
       v.run_ts AS add_td, COALESCE(v.next_ts, v.run_ts) AS modified_td
FROM v JOIN ids USING (price_bucket_nm, category_id)
"""

ACTIVE_BANDS_SQL = f"SELECT * FROM ({BAND_DIM_SQL}) WHERE active_in = 'Y'"

BAND_AS_OF_SQL = f"""
SELECT price_bucket_id, price_bucket_nm, category_id, bucket_floor_am, bucket_ceiling_am
FROM ({BAND_DIM_SQL})
WHERE effective_start_dt <= DATE '2015-06-30' AND DATE '2015-06-30' <= effective_end_dt
"""

BAND_KEY_COUNTER_SQL = f"""
SELECT CAST(COALESCE(max(price_bucket_id), 0) AS INTEGER) AS max_price_bucket_id FROM ({BAND_DIM_SQL})
"""

BAND_GAPS_SQL = f"""
WITH a AS (SELECT * FROM ({ACTIVE_BANDS_SQL})
           WHERE bucket_floor_am IS NOT NULL AND bucket_ceiling_am IS NOT NULL
             AND bucket_floor_am <= bucket_ceiling_am),
p AS (SELECT category_id,
             lag(price_bucket_nm) OVER w AS prev_bucket_nm, price_bucket_nm AS next_bucket_nm,
             lag(bucket_ceiling_am) OVER w AS prev_ceiling_am, bucket_floor_am AS next_floor_am
      FROM a WINDOW w AS (PARTITION BY category_id ORDER BY bucket_floor_am, price_bucket_nm))
SELECT *, CASE WHEN next_floor_am - prev_ceiling_am > 0.01 THEN 'gap' ELSE 'overlap' END AS kind
FROM p WHERE prev_bucket_nm IS NOT NULL AND next_floor_am - prev_ceiling_am <> 0.01
"""

CATEGORY_BANDS_SQL = f"""
WITH cat AS ({CATEGORY_DIM_SQL}), dim AS ({ASIN_DIM_SQL}), a AS ({ACTIVE_BANDS_SQL}),
n AS (SELECT category_id, count(DISTINCT asin_id) AS number_of_products FROM dim GROUP BY 1)
SELECT cat.category_nm AS product_category, a.price_bucket_nm AS price_bucket, n.number_of_products
FROM a JOIN cat USING (category_id) JOIN n USING (category_id)
"""

CATEGORY_BANDS_BY_PRICE_SQL = f"""
WITH sp AS ({STAGED_PRODUCTS_SQL}), cat AS ({CATEGORY_DIM_SQL}), dim AS ({ASIN_DIM_SQL}), a AS ({ACTIVE_BANDS_SQL}),
lp AS (SELECT * FROM (SELECT sp.*, row_number() OVER (PARTITION BY asin ORDER BY odsaddtd DESC,
                            brand DESC NULLS LAST, price DESC NULLS LAST, title DESC NULLS LAST) AS rn FROM sp)
       WHERE rn = 1),
h AS (SELECT a.category_id, a.price_bucket_nm, dim.asin_id
      FROM dim JOIN lp ON lp.asin = dim.asin_id JOIN a ON a.category_id = dim.category_id
      WHERE lp.price BETWEEN a.bucket_floor_am AND a.bucket_ceiling_am)
SELECT cat.category_nm AS product_category, h.price_bucket_nm AS price_bucket,
       count(DISTINCT h.asin_id) AS number_of_products
FROM h JOIN cat USING (category_id) GROUP BY ALL
"""

REVIEWS_BY_PRICE_BAND_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL}), b AS ({BAND_DIM_SQL})
SELECT b.category_id, b.price_bucket_nm, count(*) AS number_of_reviews,
       avg(fact.review_vl) FILTER (WHERE fact.review_vl > 0) AS avg_rating
FROM fact JOIN b ON b.category_id = fact.category_id
 AND fact.review_dt BETWEEN b.effective_start_dt AND b.effective_end_dt
 AND fact.price_am BETWEEN b.bucket_floor_am AND b.bucket_ceiling_am
WHERE fact.price_am > 0
GROUP BY ALL
"""

DERIVED_BANDS_SQL = f"""
WITH sp AS ({STAGED_PRODUCTS_SQL}),
lp AS (SELECT * FROM (SELECT sp.*, row_number() OVER (PARTITION BY asin ORDER BY odsaddtd DESC,
                            brand DESC NULLS LAST, price DESC NULLS LAST, title DESC NULLS LAST,
                            categories DESC NULLS LAST) AS rn FROM sp)
       WHERE rn = 1 AND price IS NOT NULL AND categories IS NOT NULL AND trim(categories) <> ''),
s AS (SELECT categories AS category, min(price) AS lo, max(price) AS hi FROM lp GROUP BY 1),
e AS (SELECT category, i, CASE WHEN i = 5 THEN ceil(hi) ELSE floor((lo * 5 + i * (hi - lo)) / 5) END AS end_am
      FROM s, range(1, 6) t(i))
SELECT category, chr(64 + CAST(i AS INTEGER)) AS band,
       CAST(COALESCE(lag(end_am) OVER (PARTITION BY category ORDER BY i) + 1, 0) AS DECIMAL(9,2)) AS start_am,
       CAST(end_am AS DECIMAL(9,2)) AS end_am
FROM e
"""
