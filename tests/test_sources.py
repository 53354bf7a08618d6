"""Round trips through the file readers with their fixed schemas."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from starloom.sources import files
from starloom.sources.feeds import (BAND_FIELDS, PRODUCT_FIELDS, REVIEW_FIELDS, Feeds)
from tests.compare import rows_of


def _tmp(spark) -> str:
    return tempfile.mkdtemp(prefix="starloom-src-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_review_json_round_trip(spark, sf0001):
    feed = Feeds(spark, sf0001).reviews.select(*[f.name for f in REVIEW_FIELDS])
    path = os.path.join(_tmp(spark), "reviews")
    feed.write.json(path)
    back = files.scan_reviews_json(spark, path)
    assert set(back.columns) >= {"source_file", "delivered_at"}
    assert rows_of(back.select(*feed.columns).collect()) == rows_of(feed.collect())


def test_product_json_round_trip_keeps_nested_categories(spark, odd_dir):
    feed = Feeds(spark, odd_dir).products.select(*[f.name for f in PRODUCT_FIELDS])
    path = os.path.join(_tmp(spark), "products")
    feed.write.json(path)
    back = files.scan_products_json(spark, path).select(*feed.columns)
    def key(r):
        return tuple(str(v) for v in r)
    assert sorted(map(key, back.collect())) == sorted(map(key, feed.collect()))


def test_band_file_round_trip_keeps_hash_and_spaces(spark, sf0001):
    bands = Feeds(spark, sf0001).bands.select(*[f.name for f in BAND_FIELDS])
    # Made-up extra lines with a leading '#', a comma and outer spaces in names.
    extra = spark.createDataFrame([("#508510", 0, 30, "A"), ("Phone Cases, Covers", 1, 2, "B"),
                                   ("  Tea  ", 5, 4, "C")], "category string, start_am int, end_am int, band string")
    rows = bands.unionByName(extra.select("category", F.col("start_am").cast("decimal(9,2)"),
                                          F.col("end_am").cast("decimal(9,2)"), "band"))
    path = os.path.join(_tmp(spark), "bands")
    rows.coalesce(1).write.options(sep="|", header="true", ignoreLeadingWhiteSpace="false",
                                   ignoreTrailingWhiteSpace="false").csv(path)
    back = files.scan_bands_csv(spark, path).select(*rows.columns)
    assert rows_of(back.collect()) == rows_of(rows.collect())


def test_gzip_landing_is_spread_after_read(spark, sf0001):
    feed = Feeds(spark, sf0001).reviews.select(*[f.name for f in REVIEW_FIELDS])
    path = os.path.join(_tmp(spark), "gz")
    feed.coalesce(1).write.option("compression", "gzip").json(path)
    back = files.scan_gzip_landing(spark, path, "reviews", partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == feed.count()
