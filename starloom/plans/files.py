"""File outputs: the staging backup, the comma-separated product export and the
load-date-partitioned compaction of staged reviews.

Each writer takes its target folder as an argument; the ``(spark, feed_dir)``
forms write into a fresh folder under the session's shared root and return
the rows read back from what was written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.cleaning import conform_price, top_category, truncate_text, utc_timestamp
from starloom.plans.staging import (STAGED_PRODUCTS_SQL, STAGED_REVIEWS_SQL, TITLE_KEEP, ingest_products,
                                    ingest_reviews, stage_review_frame)
from starloom.session import apply_runtime_conf, scratch_dir
from starloom.sources.feeds import Feeds

ARCHIVE_CUTOFF = dt.datetime(2015, 1, 1)

# CSV dialect of the export: comma separated, no header, quotes doubled inside
# quoted fields, NULL as an empty field and an empty string as "", spaces kept.
CSV_OPTIONS = {
    "sep": ",",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
# Reading the files back must tell an empty field (NULL) from "" (an empty
# string). The CSV parser hands an unquoted empty field over as ``nullValue``
# and a quoted one as ``emptyValue``, so on read the NULL marker is a
# character that cannot occur in the written text.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}
EXPORT_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DecimalType(9, 2)),
    T.StructField("title", T.StringType()),
    T.StructField("categories", T.StringType()),
])


def archive_staged(staged: DataFrame, target: str, cutoff: dt.datetime = ARCHIVE_CUTOFF) -> None:
    """Copy staged rows loaded at or before ``cutoff`` into the backup folder.

    The backup is replaced, not appended, so running twice with one cutoff
    leaves the same backup.
    """
    staged.where(F.col("odsaddtd") <= utc_timestamp(cutoff)).write.mode("overwrite").parquet(target)


def archive_stage_rows(spark: SparkSession, feed_dir: str, cutoff: dt.datetime = ARCHIVE_CUTOFF,
                       target: str | None = None) -> DataFrame:
    """Back up staged reviews loaded up to ``cutoff`` and return the backup's rows."""
    target = target or f"{scratch_dir(spark, 'backup')}/reviews_bkp"
    archive_staged(ingest_reviews(spark, feed_dir), target, cutoff)
    return spark.read.parquet(target)


def archive_stage_products(spark: SparkSession, feed_dir: str, cutoff: dt.datetime = ARCHIVE_CUTOFF,
                           target: str | None = None) -> DataFrame:
    """Back up staged products loaded up to ``cutoff`` and return the backup's rows.

    Staged rows are never updated, so the backup's ``odsupdatetd`` is NULL.
    """
    target = target or f"{scratch_dir(spark, 'backup')}/products_bkp"
    staged = ingest_products(spark, feed_dir).withColumn("odsupdatetd", F.lit(None).cast("timestamp"))
    archive_staged(staged, target, cutoff)
    return spark.read.parquet(target)


def export_rows(product_feed: DataFrame) -> DataFrame:
    """Products with an asin, brand in full, title cut to 70 characters, top category."""
    return product_feed.where(F.col("asin").isNotNull()).select(
        "asin", "brand", conform_price("price").alias("price"),
        truncate_text("title", TITLE_KEEP).alias("title"), top_category("categories").alias("categories"))


def write_csv_export(rows: DataFrame, target: str) -> None:
    """Write comma-separated files without a header; fails if ``target`` exists."""
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)


def read_csv_export(spark: SparkSession, target: str) -> DataFrame:
    """Read an export back with its schema, telling NULL apart from the empty string."""
    return spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(target)


def export_products_csv(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Export products as headerless CSV into a new folder and return the rows written."""
    target = target or f"{scratch_dir(spark, 'export')}/products_csv"
    write_csv_export(export_rows(Feeds(spark, feed_dir).products), target)
    return read_csv_export(spark, target)


def compact_reviews(staged_with_date: DataFrame, target: str) -> None:
    """Store staged reviews partitioned by load date, ordered by product within each date.

    Range-partitioning on (load_date, asin, reviewerid) spreads a large day
    over several tasks, each writing one sorted, non-overlapping slice of the
    day's asins (a hot product's rows split by reviewer), instead of sending a
    whole day to one writer. The explicit partition count keeps adaptive
    coalescing from folding the writers into one.
    """
    n = int(staged_with_date.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (staged_with_date.repartitionByRange(n, "load_date", "asin", "reviewerid")
     .sortWithinPartitions("load_date", "asin", "reviewerid")
     .write.mode("overwrite").partitionBy("load_date").parquet(target))


def analyze_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a partitioned Parquet folder as a table and gather table and column statistics."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(name)


def compact_stage_by_load_date(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite staged reviews partitioned by load date and ordered by product, with statistics."""
    apply_runtime_conf(spark)
    target = target or f"{scratch_dir(spark, 'compact')}/stage_reviews"
    compact_reviews(stage_review_frame(spark, feed_dir), target)
    table = analyze_table(spark, f"stage_reviews_{uuid.uuid4().hex[:8]}", target)
    return table.select("reviewerid", "asin", "reviewername", "reviewrating", "reviewdate", "odsaddtd",
                        "load_date")


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

ARCHIVED_REVIEWS_SQL = f"""
SELECT * FROM ({STAGED_REVIEWS_SQL}) WHERE odsaddtd <= TIMESTAMP '2015-01-01 00:00:00'
"""

ARCHIVED_PRODUCTS_SQL = f"""
SELECT *, CAST(NULL AS TIMESTAMP) AS odsupdatetd FROM ({STAGED_PRODUCTS_SQL})
WHERE odsaddtd <= TIMESTAMP '2015-01-01 00:00:00'
"""

EXPORTED_PRODUCTS_SQL = """
SELECT asin, brand, CAST(price AS DECIMAL(9,2)) AS price, substring(title, 1, 70) AS title,
       categories[1][1] AS categories
FROM product_feed WHERE asin IS NOT NULL
"""

COMPACTED_REVIEWS_SQL = f"""
SELECT *, CAST(odsaddtd AS DATE) AS load_date FROM ({STAGED_REVIEWS_SQL})
"""
