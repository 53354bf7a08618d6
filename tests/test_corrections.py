"""Loads per delivery and corrections of loaded data, against the rules and against doing them twice."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import corrections, deliveries, dimensions, facts, reports, staging, warehouse
from tests.compare import assert_same, rows_of

CASES = {
    "core_per_delivery": (deliveries.load_core_per_delivery, deliveries.CORE_PER_DELIVERY_SQL),
    "landed_bands": (deliveries.load_landed_bands, deliveries.LANDED_BANDS_SQL),
    "withdraw": (corrections.withdraw_deliveries, corrections.WITHDRAWN_FACT_SQL),
    "ratings": (corrections.apply_review_corrections, corrections.CORRECTED_FACT_SQL),
    "rematch": (corrections.rematch_late_products, corrections.REMATCHED_FACT_SQL),
    "merge_categories": (corrections.merge_category_variants, corrections.MERGED_CATEGORIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_result_follows_its_rules_and_repeating_changes_nothing(spark, request, tmp_path, tables, name):
    job, sql = CASES[name]
    feed_dir = request.getfixturevalue(tables)
    assert_same(job(spark, feed_dir, root=str(tmp_path / "w")), feed_dir, sql)
    if name != "merge_categories" and tables == "sf001":
        assert_same(job(spark, feed_dir, root=str(tmp_path / "w")), feed_dir, sql)


def test_withdrawal_brings_reviewers_and_report_in_line(spark, sf0001, tmp_path):
    root = str(tmp_path / "w")
    corrections.withdraw_deliveries(spark, sf0001, root=root)
    layout = warehouse.Layout(root)
    left = f"SELECT * FROM ({staging.STAGED_REVIEWS_SQL}) WHERE year(odsaddtd) <> 2014"
    assert_same(warehouse.staged(spark, layout, "reviews").drop("load_date"), sf0001, left)
    assert_same(warehouse.current_snapshot(spark, layout, "REVIEWER_DIM"), sf0001,
                dimensions.REVIEWER_DIM_SQL.replace(staging.STAGED_REVIEWS_SQL, left))
    assert_same(warehouse.current_snapshot(spark, layout, "REVIEWS_RATINGS"), sf0001,
                reports.REVIEWS_RATINGS_SQL.replace(facts.REVIEW_FACT_SQL, corrections.WITHDRAWN_FACT_SQL))


def test_corrected_ratings_are_recorded_and_counted_in_the_report(spark, sf0001, tmp_path):
    root = str(tmp_path / "w")
    fact = corrections.apply_review_corrections(spark, sf0001, root=root)
    layout = warehouse.Layout(root)
    record = spark.read.parquet(layout.core("rating_revisions"))
    assert record.count() == fact.agg({"revisions": "sum"}).first()[0] > 0
    expected = fact.groupBy("review_dt", "review_vl").count()
    report = warehouse.current_snapshot(spark, layout, "REVIEWS_RATINGS").select("review_date", "review_rating", "number_of_reviews")
    assert rows_of(report.collect()) == rows_of(expected.collect())


def test_withdrawn_reviews_can_be_delivered_again(spark, sf0001, tmp_path):
    """A key that was taken back is loaded anew when a later file brings it."""
    layout = corrections.loaded(spark, sf0001, str(tmp_path / "w"), "again")
    before = rows_of(warehouse.committed_fact(spark, layout).select("reviewer_id", "asin_id", "review_dt").collect())
    corrections.withdraw(spark, layout, dt.date(2014, 1, 1), dt.date(2014, 12, 31))
    assert warehouse.committed_fact(spark, layout).count() < before.total()
    feed = spark.read.parquet(f"{sf0001}/review_feed.parquet").where("year(delivered_at) = 2014")
    (feed.selectExpr("* except (delivered_at, source_file)", "concat('again/', source_file) as source_file",
                     "timestamp'2021-01-01 05:00:00' as delivered_at").write.parquet(f"{tmp_path}/again/review_feed.parquet"))
    spark.read.parquet(f"{sf0001}/product_feed.parquet").limit(0).write.parquet(f"{tmp_path}/again/product_feed.parquet")
    warehouse.ingest(spark, f"{tmp_path}/again", layout, ("reviews",))
    warehouse.run_core(spark, layout)
    assert rows_of(warehouse.committed_fact(spark, layout).select("reviewer_id", "asin_id", "review_dt").collect()) == before
