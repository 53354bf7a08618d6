"""Physical-plan properties: filters and column pruning reach the scans, small
sides are broadcast, and no query runs Python code per row."""

from __future__ import annotations

import pytest

from starloom.plans import bands, facts, profiles, reports, staging


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_filter_is_pushed_into_the_scan(spark, sf0001):
    plan = plan_of(profiles.review_delta_after_mark(spark, sf0001))
    assert "PushedFilters: [IsNotNull(delivered_at), GreaterThan(delivered_at," in plan


def test_ingest_reads_only_the_columns_it_keeps(spark, sf0001):
    plan = plan_of(staging.ingest_reviews(spark, sf0001))
    assert "reviewText" not in plan and "summary" not in plan and "helpful" not in plan


def test_flagship_report_broadcasts_the_calendar_after_aggregating(spark, sf0001):
    plan = plan_of(reports.report_reviews_ratings(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    # The fact is counted per (date, rating) before it meets the calendar.
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate(keys=[review_dt")


def test_band_versions_are_broadcast_after_a_size_check(spark, sf0001):
    plan = plan_of(bands.reviews_by_price_band(spark, sf0001))
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize("query", [staging.ingest_reviews, facts.load_review_fact, reports.report_reviews_ratings,
                                   bands.load_price_band_dim, profiles.reviewer_name_variants])
def test_no_python_udf_in_plans(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_per_category_is_limited_before_the_shuffle(spark, sf0001):
    plan = plan_of(reports.top_products_per_category(spark, sf0001))
    # A partial per-task limit runs before the exchange, a final one after it.
    assert plan.count("WindowGroupLimit") == 2
