"""JDBC reads and writes for publishing staged tables to a relational database.

Reads are split into parallel range partitions on a numeric or date column
with explicit bounds and a fetch size, so a large table is not pulled
through one connection; writes append by column name (the database fills
omitted columns) or replace the table, optionally by truncating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000


def sink_jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows by column name; columns the frame lacks take the table's defaults."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", DEFAULT_BATCH_SIZE).options(**(properties or {})).mode("append").save())


def sink_jdbc_overwrite(df: DataFrame, url: str, table: str, truncate: bool = True,
                        properties: dict | None = None) -> None:
    """Replace a table's rows; ``truncate`` keeps the table definition instead of recreating it."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("truncate", str(truncate).lower()).option("batchsize", DEFAULT_BATCH_SIZE)
     .options(**(properties or {})).mode("overwrite").save())


def scan_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower, upper,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel range scans over ``partition_column``."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", partitions)
            .option("fetchsize", DEFAULT_FETCH_SIZE).options(**(properties or {})).load())


def scan_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Read the result of a query the database runs (e.g. a remote DISTINCT)."""
    return (spark.read.format("jdbc").option("url", url).option("query", sql)
            .option("fetchsize", DEFAULT_FETCH_SIZE).options(**(properties or {})).load())


def publish_stage(staged_reviews: DataFrame, staged_products: DataFrame, url: str,
                  review_table: str = "stage.reviews", product_table: str = "stage.prodmeta",
                  overwrite: bool = False, properties: dict | None = None) -> None:
    """Publish staged reviews and products; append by default, or replace both tables."""
    for df, table in ((staged_reviews, review_table), (staged_products, product_table)):
        if overwrite:
            sink_jdbc_overwrite(df, url, table, properties=properties)
        else:
            sink_jdbc_append(df, url, table, properties=properties)


def read_reviewer_pairs(spark: SparkSession, url: str, table: str = "stage.reviews",
                        properties: dict | None = None) -> DataFrame:
    """Distinct reviewer id and name pairs, de-duplicated by the database."""
    sql = f"SELECT DISTINCT reviewerid AS reviewer_id, reviewername AS reviewer_nm FROM {table}"
    return scan_jdbc_query(spark, url, sql, properties)
