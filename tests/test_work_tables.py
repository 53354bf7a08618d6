"""Work tables: a stop between any two writes loses and doubles nothing, and the work table ends empty."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import stage_merges, warehouse
from tests.compare import assert_same

JOBS = {
    "KEYED_REVIEWS": (stage_merges.store_upserted_reviews, stage_merges.UPSERTED_REVIEWS_SQL),
    "KEYED_PRODUCTS": (stage_merges.store_upserted_products, stage_merges.UPSERTED_PRODUCTS_SQL),
    "PROMOTED_REVIEWS": (stage_merges.store_promoted_reviews, stage_merges.PROMOTED_REVIEWS_SQL),
}


@pytest.mark.parametrize("table", sorted(JOBS))
def test_stops_lose_and_double_nothing(spark, sf001, tmp_path, table):
    job, sql = JOBS[table]
    stops = ["filled", "promoted", "committed"]

    def stop(step: str, _: str) -> None:
        if stops and stops[0] == step:
            stops.pop(0)
            raise warehouse.Stop(step)

    for until in (dt.date(2013, 6, 30), dt.date(2016, 6, 30), None):
        while True:
            try:
                result = job(spark, sf001, str(tmp_path), until, stop)
                break
            except warehouse.Stop:
                continue
    assert not stops
    assert_same(result, sf001, sql)
    assert spark.read.parquet(stage_merges.work_table(warehouse.Layout(str(tmp_path)), table)).isEmpty()
