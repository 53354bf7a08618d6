"""Delivered text files: every line is accounted for, and a repeated load replaces its own rows only."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import files, landed
from tests.compare import assert_same

CASES = {
    "load_landed_files": (landed.load_landed_files, landed.LANDED_FILES_SQL),
    "quarantine_landed_lines": (landed.quarantine_landed_lines, landed.QUARANTINED_LINES_SQL),
    "archive_stage_products": (files.archive_stage_products, files.ARCHIVED_PRODUCTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, tables, name):
    query, sql = CASES[name]
    feed_dir = request.getfixturevalue(tables)
    assert_same(query(spark, feed_dir), feed_dir, sql)


def lines_of(spark, name, lines):
    rows = [(name, i, line, dt.datetime(2020, 1, 1)) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string, delivered_at timestamp")


def test_lines_that_are_not_one_object(spark):
    # Damaged lines made up for this test; only the first and the last are sound.
    lines = ['{"reviewerID": "A", "asin": "B", "overall": 5}', '{"asin": "B"}{"asin": "C"}', '{"asin": "B"}, {"asin": "C"}',
             '{"asin": "B"}] {"asin": "C"}', '{"asin": "B"}}', '{"asin": "B"', '[{"asin": "B"}]', "7", "null",
             '{"overall": "5"}', '{"reviewerID": "A", "asin": "B", "overall": null, "unixReviewTime": 1577836800.0}']
    rows = landed.judged_reviews(lines_of(spark, "reviews/a", lines)).orderBy("line_no").collect()
    assert [r.rule for r in rows] == [None, *["malformed"] * 9, None]
    assert rows[-1].reviewdate == dt.date(2020, 1, 1)


def test_loading_a_file_again_replaces_its_own_rows_only(spark, tmp_path):
    root = str(tmp_path / "landed")
    first, second = ["h", "Toys|1|2|A", "Toys|3|4|B"], ["h", "Toys|1|2|A", "Toys|1|2|A"]
    landed.load_files(lines_of(spark, "price_bands/a", first).union(lines_of(spark, "price_bands/b", first)), root)
    landed.load_files(lines_of(spark, "price_bands/a", second), root)
    staged = landed.loaded_lines(spark, root, "price_bands").where("outcome = 'staged'")
    assert {(r.source_file, r.band) for r in staged.collect()} == {("price_bands/b", "A"), ("price_bands/b", "B")}
    counts = {r.source_file: (r.lines, r.refused, r.staged) for r in landed.loaded_files(spark, root).collect()}
    assert counts == {"price_bands/a": (2, 2, 0), "price_bands/b": (2, 0, 2)}
