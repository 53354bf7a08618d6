"""Every version of a product with its period of validity, and how ratings moved with its price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import OPEN_END_DATE
from starloom.plans.facts import REVIEW_FACT_SQL, load_review_fact, product_versions
from starloom.plans.staging import STAGED_PRODUCTS_SQL, stage_product_frame
from starloom.plans.warehouse import Layout, commit, current_snapshot, pending, staged, with_core

VALUES = ["asin_nm", "brand_nm", "price_am", "category_nm"]
PERIOD = ["effective_start_dt", "effective_end_dt", "active_in"]


def differs(columns: list[str], earlier: Window) -> Column:
    """True if any column isn't what it was in the row before; NULL equals NULL."""
    changed = F.lit(False)
    for name in columns:
        changed = changed | ~F.col(name).eqNullSafe(F.lag(name).over(earlier))
    return changed


def extended_history(staged_products: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The history after further load dates: a product's row opens a version if it differs from the active one.

    Only the active versions of delivered products take part; all others stay as they are.
    """
    offered = product_versions(staged_products).select(
        F.col("asin").alias("asin_id"), F.col("title").alias("asin_nm"), F.col("brand").alias("brand_nm"),
        F.col("price").alias("price_am"), F.col("categories").alias("category_nm"),
        F.col("load_date").alias("effective_start_dt"))
    rows = offered
    if history is not None:
        active = history.where("active_in = 'Y'")
        touched = active.join(offered.select("asin_id"), "asin_id", "left_semi")
        rows = offered.unionByName(touched.select(*offered.columns))
    by_time = Window.partitionBy("asin_id").orderBy("effective_start_dt")
    next_start = F.lead("effective_start_dt").over(by_time)
    versions = (rows.withColumn("_opens", (F.row_number().over(by_time) == 1) | differs(VALUES, by_time)).where("_opens")
                .withColumn("effective_end_dt", F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END_DATE)))
                .withColumn("active_in", F.when(next_start.isNull(), "Y").otherwise("N"))
                .select("asin_id", *VALUES, *PERIOD))
    if history is None:
        return versions
    untouched = active.join(offered.select("asin_id"), "asin_id", "left_anti")
    return history.where("active_in = 'N'").unionByName(untouched).unionByName(versions)


def run_product_history(spark: SparkSession, layout: Layout, until: dt.date | None = None) -> None:
    """Add the load dates after the table's mark to the stored history and commit both together."""
    todo = pending(spark, layout, "PRODUCT_HISTORY", staged(spark, layout, "products"), until)
    if todo is None:
        return
    rows, run_id, mark = todo
    history = extended_history(rows, current_snapshot(spark, layout, "PRODUCT_HISTORY"))
    history.write.mode("overwrite").parquet(f"{layout.core('product_history')}/run_id={run_id}")
    commit(spark, layout, "PRODUCT_HISTORY", run_id, mark)


def load_product_history(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored product history up to date with the product feed and return it."""
    layout = with_core(spark, feed_dir, root, "product_history")
    run_product_history(spark, layout)
    stored = current_snapshot(spark, layout, "PRODUCT_HISTORY")
    return extended_history(staged(spark, layout, "products")) if stored is None else stored


def price_changes(history: DataFrame) -> DataFrame:
    """Versions whose price differs from that of the version before, where both have one."""
    before = F.lag("price_am").over(Window.partitionBy("asin_id").orderBy("effective_start_dt"))
    return (history.select("asin_id", F.col("effective_start_dt").alias("change_dt"), before.alias("old_price_am"),
                           F.col("price_am").alias("new_price_am"))
            .where("old_price_am <> new_price_am"))


def ratings_around(changes: DataFrame, facts: DataFrame, days: int) -> DataFrame:
    """Reviews and ratings in the days before and after each price change.

    Facts are counted per product and day first. The calendar is cut into spans
    of the given length, and a change meets only the three spans it reaches
    into, so a popular product's whole past never meets each of its changes.
    """
    span = lambda day: F.floor(F.unix_date(day) / F.lit(days))
    daily = (facts.groupBy("asin_id", "review_dt")
             .agg(F.count("*").alias("reviews"), F.count(F.when(F.col("review_vl") > 0, 1)).alias("rated"),
                  F.sum(F.when(F.col("review_vl") > 0, F.col("review_vl")).otherwise(0)).alias("stars"))
             .withColumn("_span", span("review_dt")))
    near = changes.withColumn("_span", F.explode(F.sequence(span(F.date_sub("change_dt", days)),
                                                            span(F.date_add("change_dt", days - 1)))))
    distance = F.datediff("review_dt", "change_dt")
    before, after = distance.between(-days, -1), distance.between(0, days - 1)
    total = lambda when, name: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).cast("long")
    mean = lambda when: (F.sum(F.when(when, F.col("stars"))).cast("double")
                         / F.nullif(F.sum(F.when(when, F.col("rated"))), F.lit(0)))
    return (near.join(daily, ["asin_id", "_span"], "left").groupBy(*changes.columns)
            .agg(total(before, "reviews").alias("reviews_before"), total(after, "reviews").alias("reviews_after"),
                 mean(before).alias("avg_rating_before"), mean(after).alias("avg_rating_after")))


def ratings_around_price_changes(spark: SparkSession, feed_dir: str, days: int = 90) -> DataFrame:
    """For every change of a product's price, its reviews and mean rating in the days before and after."""
    history = extended_history(stage_product_frame(spark, feed_dir))
    return ratings_around(price_changes(history), load_review_fact(spark, feed_dir), days)


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

PRODUCT_HISTORY_SQL = f"""
WITH day AS (SELECT *, CAST(odsaddtd AS DATE) AS start_dt FROM ({STAGED_PRODUCTS_SQL})
             QUALIFY row_number() OVER (PARTITION BY asin, CAST(odsaddtd AS DATE) ORDER BY odsaddtd DESC,
                         brand DESC NULLS LAST, price DESC NULLS LAST, title DESC NULLS LAST, categories DESC NULLS LAST) = 1),
opened AS (SELECT * FROM day WINDOW w AS (PARTITION BY asin ORDER BY start_dt)
           QUALIFY lag(start_dt) OVER w IS NULL OR title IS DISTINCT FROM lag(title) OVER w
                OR brand IS DISTINCT FROM lag(brand) OVER w OR price IS DISTINCT FROM lag(price) OVER w
                OR categories IS DISTINCT FROM lag(categories) OVER w)
SELECT asin AS asin_id, title AS asin_nm, brand AS brand_nm, price AS price_am, categories AS category_nm,
       start_dt AS effective_start_dt, COALESCE(lead(start_dt) OVER w - 1, DATE '2045-12-31') AS effective_end_dt,
       CASE WHEN lead(start_dt) OVER w IS NULL THEN 'Y' ELSE 'N' END AS active_in
FROM opened WINDOW w AS (PARTITION BY asin ORDER BY start_dt)
"""

RATINGS_AROUND_PRICE_CHANGES_SQL = f"""
WITH c AS (SELECT asin_id, effective_start_dt AS change_dt, price_am AS new_price_am,
                  lag(price_am) OVER (PARTITION BY asin_id ORDER BY effective_start_dt) AS old_price_am
           FROM ({PRODUCT_HISTORY_SQL}) QUALIFY old_price_am <> new_price_am),
fact AS ({REVIEW_FACT_SQL})
SELECT c.asin_id, change_dt, old_price_am, new_price_am,
       count(*) FILTER (WHERE review_dt < change_dt) AS reviews_before,
       count(*) FILTER (WHERE review_dt >= change_dt) AS reviews_after,
       avg(review_vl) FILTER (WHERE review_dt < change_dt AND review_vl > 0) AS avg_rating_before,
       avg(review_vl) FILTER (WHERE review_dt >= change_dt AND review_vl > 0) AS avg_rating_after
FROM c LEFT JOIN fact f ON f.asin_id = c.asin_id AND review_dt BETWEEN change_dt - 90 AND change_dt + 89
GROUP BY ALL
"""
