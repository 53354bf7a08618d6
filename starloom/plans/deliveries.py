"""Core loads from delivered text files, with one run for every delivery, however many land on a day.

The lines are staged first, each file replacing only its own rows. The loads then
take whatever landed after their marks. A run is the moment of a delivery; the
rules of all runs that are due are worked out in one plan, as for daily runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import landed, warehouse
from starloom.plans.runs import PER_DELIVERY
from starloom.session import apply_runtime_conf, scratch_dir


def stage_lines(spark: SparkSession, lines: DataFrame, layout: warehouse.Layout) -> None:
    """Load delivered lines and let the warehouse read its staged rows from them."""
    folder = f"{layout.root}/landed"
    landed.load_files(lines, folder)
    for name, columns in warehouse.STAGED_COLUMNS.items():
        rows = landed.loaded_lines(spark, folder, name).where("outcome = 'staged'").withColumn("odsaddtd", F.col("delivered_at"))
        layout.staged_frames[name] = rows.select(*columns, F.col("odsaddtd").alias("load_date"))


def load_core_per_delivery(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Run every core load for each delivery of text files and return the review fact.

    Dimensions, facts, set-apart reviews and load marks are written as in daily
    loads. Loading the same files again changes nothing.
    """
    apply_runtime_conf(spark)
    layout = warehouse.Layout(root or scratch_dir(spark, "deliveries"))
    stage_lines(spark, spark.read.parquet(f"{feed_dir}/landed_lines.parquet"), layout)
    warehouse.run_core(spark, layout, runs=PER_DELIVERY)
    return warehouse.committed_fact(spark, layout)


def load_landed_bands(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Merge delivered price-band files into the band dimension and return it.

    A file with a damaged line or a repeated band is refused whole and reported
    with the reason. Bands belong to the categories of products that landed before.
    """
    apply_runtime_conf(spark)
    layout = warehouse.Layout(root or scratch_dir(spark, "landed_bands"))
    stage_lines(spark, spark.read.parquet(f"{feed_dir}/landed_lines.parquet"), layout)
    warehouse.run_core_target(spark, layout, "CATEGORY_DIM", runs=PER_DELIVERY)
    lines = landed.loaded_lines(spark, f"{layout.root}/landed", "price_bands")
    reason = lambda rule: F.when(F.count_if(F.col("rule") == rule) > 0, rule)
    report = (lines.groupBy("source_file", "delivered_at")
              .agg(F.count("*").alias("lines"), F.coalesce(reason("malformed"), reason("repeated_key")).alias("refused_for")))
    warehouse.merge_band_files(spark, layout, lines.where("outcome = 'staged'"), report, PER_DELIVERY)
    return warehouse.current_snapshot(spark, layout, "PRICE_BUCKET_DIM")


# -- reference SQL (DuckDB, over the delivered lines) ------------------------------------

_STAGED_LINES_SQL = f"""
{landed.JUDGED_SQL},
sound AS (SELECT * FROM r WHERE NOT bad AND NOT long AND NOT wide),
sr AS (SELECT reviewer AS reviewerid, asin, name AS reviewername, CAST(round_even(overall, 0) AS SMALLINT) AS reviewrating,
              COALESCE(DATE '1970-01-01' + CAST(floor(TRY_CAST(doc->>'$.unixReviewTime' AS DOUBLE) / 86400.0) AS INTEGER),
                       DATE '1990-01-01') AS reviewdate, landed
       FROM sound WHERE kind = 'reviews'),
sp AS (SELECT asin, substring(doc->>'$.brand', 1, 20) AS brand, CAST(price AS DECIMAL(9,2)) AS price,
              substring(doc->>'$.title', 1, 70) AS title, category AS categories, landed
       FROM sound WHERE kind = 'products' AND asin IS NOT NULL),
cat AS (SELECT CAST(row_number() OVER (ORDER BY first_landed, category_nm) AS INTEGER) AS category_id, *
        FROM (SELECT CASE WHEN trim(categories) = '' THEN 'UNCATEGORIZED' ELSE categories END AS category_nm,
                     min(landed) AS first_landed FROM sp WHERE categories IS NOT NULL GROUP BY 1))"""

CORE_PER_DELIVERY_SQL = f"""
WITH {_STAGED_LINES_SQL},
k AS (SELECT * FROM sr WHERE reviewerid IS NOT NULL AND asin IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY reviewerid, asin, reviewdate
                                 ORDER BY landed, reviewername DESC NULLS LAST, reviewrating DESC NULLS LAST) = 1),
look AS (SELECT k.reviewerid, k.asin, k.reviewdate, p.price, p.categories FROM k JOIN sp p ON p.asin = k.asin AND p.landed <= k.landed
         QUALIFY row_number() OVER (PARTITION BY k.reviewerid, k.asin, k.reviewdate
                                    ORDER BY p.landed DESC, p.brand DESC NULLS LAST, p.price DESC NULLS LAST,
                                             p.title DESC NULLS LAST, p.categories DESC NULLS LAST) = 1)
SELECT k.reviewerid AS reviewer_id, k.asin AS asin_id, k.reviewdate AS review_dt, c.category_id,
       CAST(COALESCE(k.reviewrating, 0) AS SMALLINT) AS review_vl, CAST(COALESCE(l.price, 0) AS DECIMAL(9,2)) AS price_am,
       k.landed AS add_td, k.landed AS modified_td, CASE WHEN l.asin IS NULL THEN 'Y' ELSE 'N' END AS unmatched_in
FROM k LEFT JOIN look l ON l.reviewerid = k.reviewerid AND l.asin = k.asin AND l.reviewdate = k.reviewdate
LEFT JOIN cat c ON c.category_nm = l.categories
"""

LANDED_BANDS_SQL = f"""
WITH {_STAGED_LINES_SQL},
m AS (SELECT trim(b.s[4]) AS price_bucket_nm, cat.category_id, TRY_CAST(b.s[2] AS DECIMAL(9,2)) AS bucket_floor_am,
             TRY_CAST(b.s[3] AS DECIMAL(9,2)) AS bucket_ceiling_am, b.landed
      FROM (SELECT *, bool_or(bad OR again) OVER (PARTITION BY source_file) AS spoilt FROM b2) b
      JOIN cat ON trim(cat.category_nm) = trim(b.s[1]) AND cat.first_landed < b.landed
      WHERE NOT b.spoilt AND NOT b.inverted AND NOT b.wide),
v AS (SELECT *, lead(landed) OVER w AS next, min(landed) OVER (PARTITION BY price_bucket_nm, category_id) AS first
      FROM m WINDOW w AS (PARTITION BY price_bucket_nm, category_id ORDER BY landed))
SELECT CAST(dense_rank() OVER (ORDER BY first, price_bucket_nm, category_id) AS INTEGER) AS price_bucket_id,
       price_bucket_nm, category_id, bucket_floor_am, bucket_ceiling_am, CAST(landed AS DATE) AS effective_start_dt,
       CASE WHEN next IS NULL THEN DATE '2045-12-31' ELSE CAST(next AS DATE) - 1 END AS effective_end_dt,
       CASE WHEN next IS NULL THEN 'Y' ELSE 'N' END AS active_in, landed AS add_td, COALESCE(next, landed) AS modified_td
FROM v
"""
