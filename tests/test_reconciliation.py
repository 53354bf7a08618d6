"""The reconciliation reads the stored tables, so a row lost after staging shows."""

from __future__ import annotations

from starloom.plans.profiles import reconcile_deliveries, validate_reviews
from starloom.plans.staging import rejected_reviews, staged_reviews
from starloom.sources.feeds import Feeds


def test_a_lost_row_shows(spark, sf0001, tmp_path):
    feed, path = Feeds(spark, sf0001).reviews, str(tmp_path / "staged")
    staged_reviews(feed).write.parquet(path)
    staged, off = spark.read.parquet(path), "received <> staged + rejected"
    assert reconcile_deliveries(feed, staged, rejected_reviews(feed)).where(off).count() == 0
    lost = staged.first()
    kept = staged.where((staged.odsaddtd != lost.odsaddtd) | ~staged.reviewerid.eqNullSafe(lost.reviewerid))
    assert reconcile_deliveries(feed, kept, rejected_reviews(feed)).where(off).count() == 1


def test_rules_are_counted_in_two_scans(spark, sf0001):
    plan = validate_reviews(Feeds(spark, sf0001).reviews)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
