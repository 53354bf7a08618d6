"""Loads and reports that write their tables: what they store equals the rules, and a second run changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import bands, facts, profiles, reports, staging, warehouse
from starloom.sources.feeds import Feeds
from tests.compare import assert_same, rows_of

STORED = {
    "staged_reviews": (warehouse.store_staged_reviews, staging.STAGED_REVIEWS_SQL),
    "staged_products": (warehouse.store_staged_products, staging.STAGED_PRODUCTS_SQL),
    "review_fact": (warehouse.store_review_fact, facts.REVIEW_FACT_SQL),
    "fact_backfill": (warehouse.store_fact_backfill, facts.INITIAL_FACT_BACKFILL_SQL),
    "load_marks": (warehouse.store_load_marks, profiles.LOAD_MARKS_SQL),
    "price_band_dim": (warehouse.store_price_band_dim, bands.BAND_DIM_SQL),
    "band_key_counter": (warehouse.store_band_key_counter, bands.BAND_KEY_COUNTER_SQL),
    "ratings_report": (warehouse.store_ratings_report, reports.REVIEWS_RATINGS_SQL),
    "category_bands": (warehouse.store_category_bands, bands.CATEGORY_BANDS_SQL),
}


@pytest.fixture()
def root(spark, tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.mark.parametrize("name", sorted(STORED))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_stored_table_follows_its_rules(spark, request, root, tables, name):
    store, sql = STORED[name]
    feed_dir = request.getfixturevalue(tables)
    assert_same(store(spark, feed_dir, root), feed_dir, sql)
    assert os.listdir(root)
    assert_same(store(spark, feed_dir, root), feed_dir, sql)


def test_reviews_without_an_id_are_kept_apart(spark, sf0001, root):
    warehouse.store_review_fact(spark, sf0001, root)
    left_out = warehouse.quarantined(spark, warehouse.Layout(root), "PRODUCT_REVIEWS").select(*staging.STAGED_REVIEW_COLUMNS)
    assert_same(left_out, sf0001, f"SELECT * FROM ({staging.STAGED_REVIEWS_SQL}) WHERE reviewerid IS NULL OR asin IS NULL")
    assert left_out.count() > 0


def test_a_file_sent_again_later_replaces_its_rows(spark, sf0001, root, tmp_path):
    layout = warehouse.Layout(root)
    warehouse.ingest(spark, sf0001, layout)
    before = rows_of(warehouse.staged(spark, layout, "reviews").drop("odsaddtd", "load_date").collect())
    for name in ("review_feed", "product_feed"):
        (spark.read.parquet(f"{sf0001}/{name}.parquet").selectExpr("* except (delivered_at)", "delivered_at + interval 40 days as delivered_at")
         .write.parquet(f"{tmp_path}/later/{name}.parquet"))
    warehouse.ingest(spark, f"{tmp_path}/later", layout)
    assert rows_of(warehouse.staged(spark, layout, "reviews").drop("odsaddtd", "load_date").collect()) == before


def test_band_files_may_be_merged_singly_or_together(spark, sf0001, tmp_path):
    together = warehouse.store_price_band_dim(spark, sf0001, str(tmp_path / "together"))
    layout = warehouse.with_core(spark, sf0001, str(tmp_path / "singly"), "bands", "CATEGORY_DIM")
    feed = Feeds(spark, sf0001).bands
    checks = bands.band_file_checks(feed)
    accepted = bands.drop_inverted(feed).join(checks.where("accepted = 'Y'"), "source_file", "left_semi")
    landed = sorted(r[0] for r in feed.select("delivered_at").distinct().collect())
    assert len(landed) > 1
    for moment in landed:
        warehouse.merge_band_files(spark, layout, accepted.where(F.col("delivered_at") <= F.lit(moment)), checks)
    singly = warehouse.current_snapshot(spark, layout, "PRICE_BUCKET_DIM")
    assert rows_of(singly.collect()) == rows_of(together.collect())
    # The counter holds the largest id after each file, and it never falls.
    ids = [r[0] for r in spark.read.parquet(layout.counter).orderBy("add_td").select("max_price_bucket_id").collect()]
    assert ids == sorted(ids) and ids[-1] == singly.agg(F.max("price_bucket_id")).first()[0]
