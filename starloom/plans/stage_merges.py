"""Keyed staging variants: daily upserts into keyed staging tables, and the
work-table promotion that appends each day's de-duplicated reviews.

Daily application in date order is expressed per key with aggregates over the
key's rows: the last date containing a key supplies its values and the first
supplies its insert time, so many dates are merged in one shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import run_timestamp
from starloom.operators.keys import earliest, pick_greatest
from starloom.plans.staging import (STAGED_PRODUCTS_SQL, STAGED_REVIEWS_SQL, stage_product_frame,
                                    stage_review_frame)
from starloom.plans.warehouse import Layout, StopHook, _no_stop, commit, committed_runs, current_snapshot, pending
from starloom.session import apply_runtime_conf, scratch_dir

REVIEW_KEY = ["reviewerid", "asin", "reviewdate"]


def _first_last_stamps(first: str = "_first", last: str = "_last"):
    first_ts, last_ts = run_timestamp(first), run_timestamp(last)
    return (first_ts.alias("odsaddtd"),
            F.when(F.col(last) != F.col(first), last_ts).alias("odsupdatetd"))


def upsert_reviews(staged_reviews: DataFrame) -> DataFrame:
    """Keyed staged reviews after merging every load date in order."""
    rows = staged_reviews.where(F.col("reviewerid").isNotNull() & F.col("asin").isNotNull())
    merged = pick_greatest(rows, REVIEW_KEY,
                           [F.col("odsaddtd"), F.col("reviewername"), F.col("reviewrating")],
                           ["reviewername", "reviewrating"],
                           [F.min("load_date").alias("_first"), F.max("load_date").alias("_last")])
    return merged.select("reviewerid", "asin", "reviewername", "reviewrating", "reviewdate",
                         *_first_last_stamps())


def upsert_stage_reviews(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keyed staged reviews after merging every delivery date in order."""
    return upsert_reviews(stage_review_frame(spark, feed_dir))


def upsert_products(staged_products: DataFrame) -> DataFrame:
    """Keyed staged products after merging every load date in order."""
    merged = pick_greatest(staged_products, ["asin"],
                           [F.col("odsaddtd"), F.col("brand"), F.col("price"), F.col("title"),
                            F.col("categories")],
                           ["brand", "price", "title", "categories"],
                           [F.min("load_date").alias("_first"), F.max("load_date").alias("_last")])
    return merged.select("asin", "brand", "price", "title", "categories", *_first_last_stamps())


def upsert_stage_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keyed staged products after merging every delivery date in order."""
    return upsert_products(stage_product_frame(spark, feed_dir))


def promote_work_rows(staged_reviews: DataFrame) -> DataFrame:
    """Each load date's work table, de-duplicated per key and stamped with the run time.

    Rows without both ids are discarded; a key repeated within a date keeps
    its earliest delivery (ties: greatest name, then rating). A key delivered
    on two dates is promoted twice.
    """
    rows = staged_reviews.where(F.col("reviewerid").isNotNull() & F.col("asin").isNotNull())
    kept = pick_greatest(rows, REVIEW_KEY + ["load_date"],
                         [earliest("odsaddtd"), F.col("reviewername"), F.col("reviewrating")],
                         ["reviewername", "reviewrating"])
    return kept.select("reviewerid", "asin", "reviewername", "reviewrating", "reviewdate",
                       run_timestamp("load_date").alias("odsaddtd"))


def promote_work_reviews(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every row promoted from the daily work tables into staging."""
    return promote_work_rows(stage_review_frame(spark, feed_dir))


# -- work tables ---------------------------------------------------------------------------

def work_table(layout: Layout, table: str) -> str:
    """The folder that holds a delivery while it is worked into a table."""
    return f"{layout.root}/work/{table.lower()}"


def through_work_table(spark: SparkSession, layout: Layout, table: str, rows: DataFrame,
                       promote: Callable[[DataFrame], DataFrame], until: dt.date | None = None,
                       stop: StopHook = _no_stop) -> None:
    """Fill a work table with the rows after the load mark, promote them into the table and empty the work table.

    The mark is committed between the last two steps. A load that stopped
    before it fills the work table anew and replaces its own output; one that
    stopped after it only has the work table left to empty.
    """
    todo, work = pending(spark, layout, table, rows, until), work_table(layout, table)
    if todo is not None:
        delivery, run_id, mark = todo
        delivery.write.mode("overwrite").parquet(work)
        stop("filled", table)
        promote(spark.read.parquet(work)).write.mode("overwrite").parquet(f"{layout.core(table.lower())}/run_id={run_id}")
        stop("promoted", table)
        commit(spark, layout, table, run_id, mark)
        stop("committed", table)
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(work)


def merged_into(existing: DataFrame | None, delivery: DataFrame, key: list[str]) -> DataFrame:
    """A keyed staging table after an upserted delivery: known keys take its values and keep their insert time."""
    if existing is None:
        return delivery
    known = existing.join(delivery.select(*key), key, "left_semi").select(*key, F.col("odsaddtd").alias("_first"))
    last = F.coalesce("odsupdatetd", "odsaddtd")
    updated = (delivery.join(known, key, "left")
               .withColumns({"odsupdatetd": F.when(F.col("_first").isNotNull(), last).otherwise(F.col("odsupdatetd")),
                             "odsaddtd": F.coalesce("_first", "odsaddtd")}).select(*delivery.columns))
    return existing.join(delivery.select(*key), key, "left_anti").select(*delivery.columns).unionByName(updated)


def store_upserted_reviews(spark: SparkSession, feed_dir: str, root: str | None = None, until: dt.date | None = None,
                           stop: StopHook = _no_stop) -> DataFrame:
    """Merge each delivery into the keyed staged reviews, through a work table, and return what is stored."""
    apply_runtime_conf(spark)
    layout, table = Layout(root or scratch_dir(spark, "keyed_reviews")), "KEYED_REVIEWS"
    old = current_snapshot(spark, layout, table)
    rows = stage_review_frame(spark, feed_dir)
    through_work_table(spark, layout, table, rows, lambda work: merged_into(old, upsert_reviews(work), REVIEW_KEY), until, stop)
    stored = current_snapshot(spark, layout, table)
    return upsert_reviews(rows) if stored is None else stored


def store_upserted_products(spark: SparkSession, feed_dir: str, root: str | None = None, until: dt.date | None = None,
                            stop: StopHook = _no_stop) -> DataFrame:
    """As store_upserted_reviews, for products."""
    apply_runtime_conf(spark)
    layout, table = Layout(root or scratch_dir(spark, "keyed_products")), "KEYED_PRODUCTS"
    old = current_snapshot(spark, layout, table)
    rows = stage_product_frame(spark, feed_dir)
    through_work_table(spark, layout, table, rows, lambda work: merged_into(old, upsert_products(work), ["asin"]), until, stop)
    stored = current_snapshot(spark, layout, table)
    return upsert_products(rows) if stored is None else stored


def store_promoted_reviews(spark: SparkSession, feed_dir: str, root: str | None = None, until: dt.date | None = None,
                           stop: StopHook = _no_stop) -> DataFrame:
    """Append each delivery's sound reviews to the promoted ones, through a work table, and return all of them."""
    apply_runtime_conf(spark)
    layout, table = Layout(root or scratch_dir(spark, "promoted_reviews")), "PROMOTED_REVIEWS"
    rows = stage_review_frame(spark, feed_dir)
    through_work_table(spark, layout, table, rows, promote_work_rows, until, stop)
    runs, path = committed_runs(spark, layout, table), layout.core("promoted_reviews")
    if not runs:
        return promote_work_rows(rows)
    return spark.read.option("basePath", path).parquet(path).where(F.col("run_id").isin(runs)).drop("run_id")


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

UPSERTED_REVIEWS_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}),
r AS (SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM sr WHERE reviewerid IS NOT NULL AND asin IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY reviewerid, asin, reviewdate ORDER BY odsaddtd DESC,
                     reviewername DESC NULLS LAST, reviewrating DESC NULLS LAST) AS rn,
             min(load_date) OVER (PARTITION BY reviewerid, asin, reviewdate) AS fd,
             max(load_date) OVER (PARTITION BY reviewerid, asin, reviewdate) AS ld
      FROM r)
SELECT reviewerid, asin, reviewername, reviewrating, reviewdate, fd + INTERVAL 23 HOUR AS odsaddtd,
       CASE WHEN ld <> fd THEN ld + INTERVAL 23 HOUR END AS odsupdatetd
FROM p WHERE rn = 1
"""

UPSERTED_PRODUCTS_SQL = f"""
WITH sp AS ({STAGED_PRODUCTS_SQL}),
r AS (SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM sp),
p AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY odsaddtd DESC, brand DESC NULLS LAST,
                     price DESC NULLS LAST, title DESC NULLS LAST, categories DESC NULLS LAST) AS rn,
             min(load_date) OVER (PARTITION BY asin) AS fd, max(load_date) OVER (PARTITION BY asin) AS ld
      FROM r)
SELECT asin, brand, price, title, categories, fd + INTERVAL 23 HOUR AS odsaddtd,
       CASE WHEN ld <> fd THEN ld + INTERVAL 23 HOUR END AS odsupdatetd
FROM p WHERE rn = 1
"""

PROMOTED_REVIEWS_SQL = f"""
WITH sr AS ({STAGED_REVIEWS_SQL}),
r AS (SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM sr WHERE reviewerid IS NOT NULL AND asin IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY reviewerid, asin, reviewdate, load_date ORDER BY odsaddtd,
                     reviewername DESC NULLS LAST, reviewrating DESC NULLS LAST) AS rn
      FROM r)
SELECT reviewerid, asin, reviewername, reviewrating, reviewdate, load_date + INTERVAL 23 HOUR AS odsaddtd
FROM p WHERE rn = 1
"""
