"""Corrections of loaded data: deliveries taken back, facts completed, categories merged.

Stored facts are never rewritten for a correction. The facts it touches are
written as changes beside them, which readers put in the place of the old ones.
"""

from __future__ import annotations

import datetime as dt
import time
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.cleaning import default_zero, run_timestamp, utc_date
from starloom.operators.keys import pick_greatest
from starloom.plans.dimensions import ASIN_DIM_COLUMNS, ASIN_DIM_SQL, CATEGORY_DIM_SQL, REVIEWER_DIM_COLUMNS, load_reviewer_dim_batch
from starloom.plans.facts import (FACT_COLUMNS, FACT_KEY, REVIEW_FACT_SQL, build_facts, category_ids, first_delivery_per_key,
                                  load_review_fact, product_versions, review_fact_sql)
from starloom.plans.staging import STAGED_PRODUCTS_SQL, STAGED_REVIEWS_SQL
from starloom.plans.warehouse import (Layout, build_calendar, commit_together, committed_fact, committed_runs,
                                      current_snapshot, ingest, list_files, pending, refresh_ratings_report, run_core, stage_rows,
                                      staged, write_fact_changes)
from starloom.plans.reports import reviews_ratings
from starloom.session import apply_runtime_conf, scratch_dir

RATING_KEYS = ["review_year", "review_month", "review_week", "review_date", "review_rating"]
FACT_KEY_COLUMNS = FACT_COLUMNS[:3]


def write_snapshot(spark: SparkSession, layout: Layout, table: str, rows: DataFrame) -> tuple:
    """Write a corrected snapshot that follows the current one, not yet committed; the next load's comes after it."""
    run_id = f"{committed_runs(spark, layout, table)[-1]}-{time.time_ns():020d}"
    rows.write.parquet(f"{layout.core(table.lower())}/run_id={run_id}")
    return table, run_id, None


def adjusted_report(spark: SparkSession, layout: Layout, old: DataFrame, new: DataFrame) -> tuple:
    """Write the report of reviews per day and rating with new facts counted in place of old ones, not yet committed."""
    calendar = spark.read.parquet(layout.core("date_dim"))
    less = reviews_ratings(old, calendar).withColumn("number_of_reviews", -F.col("number_of_reviews"))
    counts = (current_snapshot(spark, layout, "REVIEWS_RATINGS").unionByName(less).unionByName(reviews_ratings(new, calendar))
              .groupBy(*RATING_KEYS).agg(F.sum("number_of_reviews").cast("long").alias("number_of_reviews"))
              .where("number_of_reviews > 0"))
    return write_snapshot(spark, layout, "REVIEWS_RATINGS", counts)


# -- deliveries taken back -----------------------------------------------------------------

def withdraw(spark: SparkSession, layout: Layout, start: dt.date, end: dt.date) -> None:
    """Take back all reviews delivered from start to end, both included, as if they had never arrived.

    A fact names the run that brought it, so only facts of the withdrawn days are
    undone. Their keys come back from the first remaining delivery, if there is
    one. Reviewers named in withdrawn rows are worked out again from their
    remaining reviews, and the report's counts change by the difference. All of
    it is committed at once; the rows leave staging last, so a stopped withdrawal
    can be repeated.
    """
    taken = lambda day: (day >= F.lit(start)) & (day <= F.lit(end))
    refresh_ratings_report(spark, layout)
    reviews = staged(spark, layout, "reviews")
    withdrawn, remaining = reviews.where(taken(F.col("load_date"))), reviews.where(~taken(F.col("load_date")))
    if withdrawn.isEmpty():
        return
    undone = committed_fact(spark, layout).where(taken(utc_date("add_td")))
    keys = undone.select(*[F.col(old).alias(new) for old, new in zip(FACT_KEY_COLUMNS, FACT_KEY, strict=True)])
    again = build_facts(first_delivery_per_key(remaining.join(keys, FACT_KEY, "left_semi")), staged(spark, layout, "products"),
                        current_snapshot(spark, layout, "CATEGORY_DIM"), prune=True)
    changes = (undone.select(*FACT_COLUMNS).join(again, FACT_KEY_COLUMNS, "left_anti").withColumn("gone", F.lit(True))
               .unionByName(again.withColumn("gone", F.lit(False))))
    change, changed = write_fact_changes(spark, layout, changes)

    touched = withdrawn.where("reviewerid is not null").select("reviewerid").distinct()
    renamed = load_reviewer_dim_batch(remaining.join(touched, "reviewerid", "left_semi"))
    others = current_snapshot(spark, layout, "REVIEWER_DIM").join(touched.toDF("reviewer_id"), "reviewer_id", "left_anti")
    reviewers = write_snapshot(spark, layout, "REVIEWER_DIM", others.select(*REVIEWER_DIM_COLUMNS).unionByName(renamed))

    report = adjusted_report(spark, layout, undone, changed.where("not gone"))
    commit_together(spark, layout, [("PRODUCT_REVIEWS_CHANGES", change, None), reviewers, report])

    gone = stage_rows(spark, layout, "reviews").unionByName(stage_rows(spark, layout, "reviews", "rejected"))
    list_files(gone.where(taken(F.col("load_date"))), layout, "reviews", f"load{time.time_ns():020d}")
    layout.staged_frames.clear()


def withdraw_deliveries(spark: SparkSession, feed_dir: str, from_date: dt.date = dt.date(2014, 1, 1),
                        to_date: dt.date = dt.date(2014, 12, 31), root: str | None = None) -> DataFrame:
    """Load everything, take back the reviews delivered in a range of days, and return the review fact."""
    layout = loaded(spark, feed_dir, root, "withdraw")
    withdraw(spark, layout, from_date, to_date)
    return committed_fact(spark, layout)


def loaded(spark: SparkSession, feed_dir: str, root: str | None, name: str) -> Layout:
    """A warehouse with all core tables and the calendar, up to date with the feeds."""
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, name))
    if root is None or not committed_runs(spark, layout, "PRODUCT_REVIEWS"):
        ingest(spark, feed_dir, layout)
    run_core(spark, layout)
    build_calendar(spark, layout)
    return layout


# -- ratings that a later delivery corrects ---------------------------------------------------

def rating_steps(reviews: DataFrame, facts: DataFrame) -> DataFrame:
    """Each run's rating of a key beside the one that held before it, NULL in the run that brought the key.

    A run's rating is that of its latest delivery. ``facts`` holds the ratings
    from before these reviews; of a key's own first run only later ones count.
    """
    given = pick_greatest(reviews.where("reviewerid is not null and asin is not null"), [*FACT_KEY, "load_date"],
                          [F.col("odsaddtd"), F.col("reviewrating")], ["reviewrating"])
    given = given.toDF(*FACT_KEY_COLUMNS, "load_date", "rating").withColumn("rating", default_zero("rating", "smallint"))
    held = F.when(utc_date("add_td") < F.col("load_date"), F.col("review_vl"))
    before = F.lag("rating").over(Window.partitionBy(*FACT_KEY_COLUMNS).orderBy("load_date"))
    return (given.join(facts.select(*FACT_KEY_COLUMNS, "add_td", "review_vl"), FACT_KEY_COLUMNS)
            .select(*FACT_KEY_COLUMNS, "load_date", "rating", F.coalesce(before, held).alias("replaced")))


def correct_ratings(spark: SparkSession, layout: Layout) -> None:
    """Give loaded facts the rating that was delivered last, and record every rating that a run replaced.

    Reads the reviews after its own mark. The changed facts, the record, the
    report's new counts and the mark are committed together.
    """
    todo = pending(spark, layout, "RATING_REVISIONS", staged(spark, layout, "reviews"), None)
    if todo is None:
        return
    rows, run_id, mark = todo
    refresh_ratings_report(spark, layout)
    facts = committed_fact(spark, layout)
    path = f"{layout.core('rating_steps')}/run_id={run_id}"
    rating_steps(rows, facts).write.mode("overwrite").parquet(path)
    steps = spark.read.parquet(path)
    (steps.where("replaced <> rating")
     .select(*FACT_KEY_COLUMNS, "replaced", "rating", run_timestamp("load_date").alias("replaced_td"))
     .write.mode("overwrite").parquet(f"{layout.core('rating_revisions')}/run_id={run_id}"))
    last = steps.groupBy(*FACT_KEY_COLUMNS).agg(
        F.max_by("rating", "load_date").alias("_rating"),
        run_timestamp(F.max(F.when(F.col("replaced") != F.col("rating"), F.col("load_date")))).alias("_replaced_td"))
    old = facts.join(last, FACT_KEY_COLUMNS).where("review_vl <> _rating or _replaced_td is not null")
    change, changed = write_fact_changes(spark, layout, old.withColumns({
        "review_vl": F.col("_rating"), "modified_td": F.coalesce("_replaced_td", "modified_td"), "gone": F.lit(False)}))
    report = adjusted_report(spark, layout, old, changed)
    commit_together(spark, layout, [("PRODUCT_REVIEWS_CHANGES", change, None), ("RATING_REVISIONS", run_id, mark), report])


def apply_review_corrections(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Load everything, apply corrected ratings, and return the review fact with how often each rating was replaced."""
    layout = loaded(spark, feed_dir, root, "ratings")
    correct_ratings(spark, layout)
    runs = committed_runs(spark, layout, "RATING_REVISIONS")
    if not runs:
        return load_review_fact(spark, feed_dir).withColumn("revisions", F.lit(0).cast("long"))
    record = spark.read.parquet(*[f"{layout.core('rating_revisions')}/run_id={run}" for run in runs])
    counts = record.groupBy(*FACT_KEY_COLUMNS).agg(F.count("*").alias("revisions"))
    return (committed_fact(spark, layout).join(counts, FACT_KEY_COLUMNS, "left")
            .select(*FACT_COLUMNS, F.coalesce("revisions", F.lit(0)).alias("revisions")))


# -- facts completed once their product arrives ----------------------------------------------

def complete_facts(spark: SparkSession, layout: Layout) -> None:
    """Give facts without a product the price and category of their product's first day, once it has arrived.

    The product was unknown when the fact was loaded, so the first run that
    stages it is the one that completes the fact. Completed facts are never
    changed again.
    """
    versions = product_versions(staged(spark, layout, "products"))
    arrived = pick_greatest(versions, ["asin"], [-F.unix_date("load_date")], ["load_date", "price", "categories"])
    product = (arrived.join(category_ids(current_snapshot(spark, layout, "CATEGORY_DIM")), "categories", "left")
               .select(F.col("asin").alias("asin_id"), "category_id", default_zero("price", "decimal(9,2)").alias("price_am"),
                       run_timestamp("load_date").alias("modified_td")))
    open_facts = committed_fact(spark, layout).where("unmatched_in = 'Y'").drop("category_id", "price_am", "modified_td")
    completed = (open_facts.join(product, "asin_id")
                 .withColumns({"unmatched_in": F.lit("N"), "gone": F.lit(False)}))
    change, rows = write_fact_changes(spark, layout, completed)
    if not rows.isEmpty():
        commit_together(spark, layout, [("PRODUCT_REVIEWS_CHANGES", change, None)])


def rematch_late_products(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Load everything, complete the facts whose product arrived after them, and return the review fact."""
    layout = loaded(spark, feed_dir, root, "rematch")
    complete_facts(spark, layout)
    return committed_fact(spark, layout)


# -- categories that are only spelled differently ----------------------------------------------

@F.pandas_udf(T.StringType())
def caseless(names: pd.Series) -> pd.Series:
    """Names in a form that is the same for canonically equivalent text in any case."""
    form = lambda name: unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return names.map(form, na_action="ignore")


def same_category(name: str) -> Column:
    """What names of one category have in common, however they are spelled. Spark has no Unicode normalisation of its own."""
    spaced = F.regexp_replace(F.replace(F.col(name), F.lit("&amp;"), F.lit("&")), r"[ \t\r\n]+", " ")
    return caseless(F.trim(spaced))


def merge_categories(spark: SparkSession, layout: Layout) -> DataFrame:
    """Merge categories whose names are spelled differently into the one with the smallest id.

    Writes which old id belongs to which remaining one, and moves products and
    facts there. Returns that table: category_id, remaining_id and category_nm.
    """
    categories = current_snapshot(spark, layout, "CATEGORY_DIM").withColumn("_same", same_category("category_nm"))
    first = categories.groupBy("_same").agg(F.min("category_id").alias("remaining_id"))
    path = layout.core("category_merges")
    categories.join(first, "_same").select("category_id", "remaining_id", "category_nm").write.mode("overwrite").parquet(path)
    merges = spark.read.parquet(path)
    moved = merges.where("category_id <> remaining_id").select("category_id", "remaining_id")
    products = (current_snapshot(spark, layout, "ASIN_DIM").join(moved, "category_id", "left")
                .withColumn("category_id", F.coalesce("remaining_id", "category_id")).select(*ASIN_DIM_COLUMNS))
    facts = (committed_fact(spark, layout).join(moved, "category_id")
             .withColumns({"category_id": F.col("remaining_id"), "gone": F.lit(False)}))
    change, _ = write_fact_changes(spark, layout, facts)
    commit_together(spark, layout, [("PRODUCT_REVIEWS_CHANGES", change, None), write_snapshot(spark, layout, "ASIN_DIM", products)])
    return merges


def merge_category_variants(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Load everything, merge categories that are only spelled differently, and count what each remaining one holds."""
    layout = loaded(spark, feed_dir, root, "categories")
    merges = merge_categories(spark, layout)
    count = lambda rows, name: rows.groupBy("category_id").agg(F.count("*").alias(name))
    remaining = (merges.groupBy(F.col("remaining_id").alias("category_id"))
                 .agg(F.min_by("category_nm", "category_id").alias("category_nm"), F.count("*").alias("spellings")))
    return (remaining.join(count(current_snapshot(spark, layout, "ASIN_DIM"), "products"), "category_id", "left")
            .join(count(committed_fact(spark, layout), "reviews"), "category_id", "left")
            .select("category_id", "category_nm", "spellings", F.coalesce("products", F.lit(0)).alias("number_of_products"),
                    F.coalesce("reviews", F.lit(0)).alias("number_of_reviews")))


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

WITHDRAWN_FACT_SQL = review_fact_sql(
    f"SELECT * FROM ({STAGED_REVIEWS_SQL}) WHERE CAST(odsaddtd AS DATE) NOT BETWEEN DATE '2014-01-01' AND DATE '2014-12-31'")

CORRECTED_FACT_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL}),
run AS (SELECT reviewerid, asin, reviewdate, CAST(odsaddtd AS DATE) AS day, COALESCE(reviewrating, 0) AS rating
        FROM ({STAGED_REVIEWS_SQL}) WHERE reviewerid IS NOT NULL AND asin IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY reviewerid, asin, reviewdate, CAST(odsaddtd AS DATE)
                                   ORDER BY odsaddtd DESC, reviewrating DESC NULLS LAST) = 1),
step AS (SELECT *, rating <> lag(rating) OVER (PARTITION BY reviewerid, asin, reviewdate ORDER BY day) AS replaced FROM run),
k AS (SELECT reviewerid, asin, reviewdate, max_by(rating, day) AS rating, max(day) FILTER (WHERE replaced) AS day,
             count(*) FILTER (WHERE replaced) AS revisions FROM step GROUP BY ALL)
SELECT reviewer_id, asin_id, review_dt, category_id, CAST(k.rating AS SMALLINT) AS review_vl, price_am, add_td,
       COALESCE(k.day + INTERVAL 23 HOUR, modified_td) AS modified_td, unmatched_in, revisions
FROM fact JOIN k ON k.reviewerid = reviewer_id AND k.asin = asin_id AND k.reviewdate = review_dt
"""

REMATCHED_FACT_SQL = f"""
WITH fact AS ({REVIEW_FACT_SQL}), sp AS ({STAGED_PRODUCTS_SQL}), cat AS ({CATEGORY_DIM_SQL}),
p AS (SELECT *, CAST(odsaddtd AS DATE) AS day FROM sp
      QUALIFY row_number() OVER (PARTITION BY asin ORDER BY CAST(odsaddtd AS DATE), odsaddtd DESC, brand DESC NULLS LAST,
                                 price DESC NULLS LAST, title DESC NULLS LAST, categories DESC NULLS LAST) = 1)
SELECT reviewer_id, asin_id, review_dt, CASE WHEN done THEN c.category_id ELSE f.category_id END AS category_id, review_vl,
       CASE WHEN done THEN CAST(COALESCE(p.price, 0) AS DECIMAL(9,2)) ELSE price_am END AS price_am, f.add_td,
       CASE WHEN done THEN p.day + INTERVAL 23 HOUR ELSE f.modified_td END AS modified_td,
       CASE WHEN done THEN 'N' ELSE unmatched_in END AS unmatched_in
FROM (SELECT fact.*, unmatched_in = 'Y' AND asin_id IN (SELECT asin FROM sp) AS done FROM fact) f
LEFT JOIN p ON p.asin = f.asin_id LEFT JOIN cat c ON c.category_nm = p.categories
"""

MERGED_CATEGORIES_SQL = f"""
WITH cat AS ({CATEGORY_DIM_SQL}), dim AS ({ASIN_DIM_SQL}), fact AS ({REVIEW_FACT_SQL}),
g AS (SELECT category_id, category_nm, min(category_id) OVER (PARTITION BY lower(nfc_normalize(trim(regexp_replace(
             replace(category_nm, '&amp;', '&'), '[ \\t\\r\\n]+', ' ', 'g'))))) AS keep FROM cat),
p AS (SELECT keep, count(*) AS n FROM dim JOIN g USING (category_id) GROUP BY 1),
f AS (SELECT keep, count(*) AS n FROM fact JOIN g USING (category_id) GROUP BY 1)
SELECT g.keep AS category_id, min(category_nm) FILTER (WHERE category_id = g.keep) AS category_nm, count(*) AS spellings,
       COALESCE(any_value(p.n), 0) AS number_of_products, COALESCE(any_value(f.n), 0) AS number_of_reviews
FROM g LEFT JOIN p ON p.keep = g.keep LEFT JOIN f ON f.keep = g.keep GROUP BY g.keep
"""
