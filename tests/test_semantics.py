"""Hand-worked cases for the warehouse rules, on small rows built here.

Every id, name, price and time below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import cleaning as C
from starloom.plans import bands, dimensions, facts
from starloom.plans.staging import with_load_date

D = dt.date
T = dt.datetime

REVIEW_SCHEMA = ("reviewerid string, asin string, reviewername string, reviewrating smallint, "
                 "reviewdate date, odsaddtd timestamp")
PRODUCT_SCHEMA = "asin string, brand string, price decimal(9,2), title string, categories string, odsaddtd timestamp"


def staged_reviews(spark, rows):
    return with_load_date(spark.createDataFrame(rows, REVIEW_SCHEMA))


def staged_products(spark, rows):
    return with_load_date(spark.createDataFrame(rows, PRODUCT_SCHEMA))


def test_top_category_handles_missing_levels(spark):
    df = spark.createDataFrame([([["Tea", "Green"], ["Gifts"]],), ([],), ([[]],), (None,)],
                               "c array<array<string>>")
    assert [r[0] for r in df.select(C.top_category("c")).collect()] == ["Tea", None, None, None]


def test_epoch_dates_and_missing_time(spark):
    df = spark.createDataFrame([(1293839999,), (1293840000,), (None,)], "s bigint")
    assert [r[0] for r in df.select(C.epoch_to_date("s")).collect()] == [D(2010, 12, 31), D(2011, 1, 1),
                                                                          D(1990, 1, 1)]


def test_ratings_round_half_to_even(spark):
    df = spark.createDataFrame([(4.7,), (4.5,), (3.5,), (None,)], "r double")
    assert [r[0] for r in df.select(C.conform_rating("r")).collect()] == [5, 4, 4, None]


def test_null_name_wins_a_date_tie(spark):
    rows = [("R1", "P1", "Zed", 5, D(2014, 1, 1), T(2014, 1, 3)),
            ("R1", "P2", "Amy", 4, D(2014, 1, 2), T(2014, 1, 3)),
            ("R1", "P3", None, 3, D(2014, 1, 2), T(2014, 1, 3))]
    dim = dimensions.load_reviewer_dim_batch(staged_reviews(spark, rows)).collect()
    assert [(r.reviewer_id, r.reviewer_nm) for r in dim] == [("R1", None)]


def test_old_review_in_a_later_run_renames_the_reviewer(spark):
    first = staged_reviews(spark, [("R1", "P1", "New", 5, D(2014, 5, 1), T(2015, 1, 1, 2))])
    second = staged_reviews(spark, [("R1", "P2", "Old", 4, D(2009, 5, 1), T(2015, 2, 1, 2))])
    dim = dimensions.load_reviewer_dim_batch(first)
    dim = dimensions.load_reviewer_dim_batch(second, dim).collect()
    assert [(r.reviewer_nm, r.add_td, r.modified_td) for r in dim] == [
        ("Old", T(2015, 1, 1, 23), T(2015, 2, 1, 23))]


def test_new_categories_are_numbered_after_the_largest_id(spark):
    existing = spark.createDataFrame([(1, "Tea", T(2015, 1, 1, 23), T(2015, 1, 1, 23))],
                                     "category_id int, category_nm string, add_td timestamp, modified_td timestamp")
    delta = staged_products(spark, [(f"P{i}", None, None, None, c, T(2015, 2, 1, 2))
                                    for i, c in enumerate(["Tea", "Art", "Art", " ", None])])
    dim = dimensions.load_category_dim_batch(delta, existing)
    assert sorted((r.category_id, r.category_nm) for r in dim.collect()) == [
        (1, "Tea"), (2, "Art"), (3, "UNCATEGORIZED")]


def test_blank_category_product_is_left_out_and_its_fact_has_no_category(spark):
    products = staged_products(spark, [("P1", "b", Decimal("5.00"), "t", " ", T(2015, 1, 1, 2))])
    cats = dimensions.load_category_dim_batch(products)
    assert dimensions.load_product_dim_batch(products, cats).count() == 0
    reviews = staged_reviews(spark, [("R1", "P1", "n", 4, D(2015, 1, 1), T(2015, 1, 2, 2))])
    fact = facts.load_review_fact_batch(reviews, products, cats).collect()
    assert [(r.category_id, r.unmatched_in, r.price_am) for r in fact] == [(None, "N", Decimal("5.00"))]


def test_fact_takes_latest_price_staged_by_its_run_and_is_never_revised(spark):
    products = staged_products(spark, [("P1", "b", Decimal("10.00"), "t", "Tea", T(2015, 1, 1, 2)),
                                       ("P1", "b", Decimal("12.00"), "t", "Tea", T(2015, 1, 2, 2)),
                                       ("P2", "b", Decimal("7.00"), "t", "Tea", T(2015, 3, 1, 2))])
    reviews = staged_reviews(spark, [("R1", "P1", "n", 4, D(2014, 12, 1), T(2015, 1, 3, 2)),
                                     ("R1", "P1", "n", 5, D(2014, 12, 1), T(2015, 1, 4, 2)),
                                     ("R2", "P2", "m", None, D(2015, 1, 5), T(2015, 1, 6, 2))])
    cats = dimensions.load_category_dim_batch(products)
    fact = sorted(facts.load_review_fact_batch(reviews, products, cats).collect())
    assert [(r.reviewer_id, r.price_am, r.review_vl, r.unmatched_in, r.category_id) for r in fact] == [
        ("R1", Decimal("12.00"), 4, "N", 1),
        ("R2", Decimal("0.00"), 0, "Y", None)]


def test_band_key_loaded_three_times_keeps_one_id_and_three_versions(spark):
    cats = spark.createDataFrame([(1, "Tea", T(2020, 1, 1, 23), T(2020, 1, 1, 23))],
                                 "category_id int, category_nm string, add_td timestamp, modified_td timestamp")
    rows = [("Tea", Decimal(0), Decimal(10), "A", "f1", T(2024, 1, 1)),
            ("Tea ", Decimal(0), Decimal(20), "A", "f2", T(2024, 2, 1)),
            ("Tea", Decimal(0), Decimal(20), " A", "f3", T(2024, 3, 1))]
    feed = spark.createDataFrame(rows, "category string, start_am decimal(9,2), end_am decimal(9,2), band string, "
                                       "source_file string, delivered_at timestamp")
    versions = sorted(bands.band_versions(feed, cats).collect(), key=lambda r: r.effective_start_dt)
    assert [(r.price_bucket_id, r.bucket_ceiling_am, r.effective_end_dt, r.active_in) for r in versions] == [
        (1, Decimal("10.00"), D(2024, 1, 31), "N"),
        (1, Decimal("20.00"), D(2024, 2, 29), "N"),
        (1, Decimal("20.00"), D(2045, 12, 31), "Y")]


def test_file_repeating_a_key_changes_nothing(spark):
    cats = spark.createDataFrame([(1, "Tea", T(2020, 1, 1, 23), T(2020, 1, 1, 23))],
                                 "category_id int, category_nm string, add_td timestamp, modified_td timestamp")
    rows = [("Tea", Decimal(0), Decimal(10), "A", "f1", T(2024, 1, 1)),
            ("Tea", Decimal(0), Decimal(30), "A", "f2", T(2024, 2, 1)),
            (" Tea", Decimal(0), Decimal(40), "A", "f2", T(2024, 2, 1))]
    feed = spark.createDataFrame(rows, "category string, start_am decimal(9,2), end_am decimal(9,2), band string, "
                                       "source_file string, delivered_at timestamp")
    checks = {r.source_file: (r.repeated_key, r.accepted) for r in bands.band_file_checks(feed).collect()}
    assert checks == {"f1": (0, "Y"), "f2": (1, "N")}
    assert [(r.bucket_ceiling_am, r.active_in) for r in bands.band_versions(feed, cats).collect()] == [
        (Decimal("10.00"), "Y")]


def test_calendar_row_for_new_years_day_2000(spark):
    cal = dimensions.build_date_dim(spark, D(2000, 1, 1), D(2000, 1, 1)).collect()[0]
    assert (cal.cal_year, cal.cal_week_of_year, cal.cal_day_of_week, cal.cal_week_of_month, cal.cal_month_nm) == (
        2000, 52, 6, 1, "January")


@pytest.mark.parametrize("split", [D(2012, 6, 30), D(2016, 1, 1)])
def test_two_incremental_batches_equal_one_batch(spark, sf0001, split):
    from starloom.plans.staging import stage_product_frame, stage_review_frame
    reviews = stage_review_frame(spark, sf0001)
    products = stage_product_frame(spark, sf0001)
    early, late = (F.col("load_date") <= F.lit(split)), (F.col("load_date") > F.lit(split))
    cats = dimensions.load_category_dim_batch(products.where(early))
    cats = dimensions.load_category_dim_batch(products.where(late), cats)
    assert sorted(cats.collect()) == sorted(dimensions.load_category_dim_batch(products).collect())
    asins = dimensions.load_product_dim_batch(products.where(early), cats)
    asins = dimensions.load_product_dim_batch(products.where(late), cats, asins)
    assert sorted(asins.collect()) == sorted(dimensions.load_product_dim_batch(products, cats).collect())
    names = dimensions.load_reviewer_dim_batch(reviews.where(early))
    names = dimensions.load_reviewer_dim_batch(reviews.where(late), names)
    assert sorted(names.collect(), key=str) == sorted(dimensions.load_reviewer_dim_batch(reviews).collect(), key=str)
    first = facts.load_review_fact_batch(reviews.where(early), products, cats)
    keys = first.select("reviewer_id", "asin_id", "review_dt")
    second = facts.load_review_fact_batch(reviews.where(late), products, cats, keys)
    both = sorted(first.unionByName(second).collect(), key=str)
    assert both == sorted(facts.load_review_fact_batch(reviews, products, cats).collect(), key=str)
