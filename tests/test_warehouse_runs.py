"""Jobs that write: backup, CSV export, compaction and the incremental warehouse runner."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from starloom.plans import dimensions, facts, files, reports, warehouse
from starloom.session import apply_runtime_conf
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir


@pytest.fixture()
def workdir(spark) -> str:
    return tempfile.mkdtemp(prefix="starloom-run-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_archive_is_idempotent(spark, sf001, workdir):
    target = os.path.join(workdir, "bkp")
    first = rows_of(files.archive_stage_rows(spark, sf001, target=target).collect())
    again = files.archive_stage_rows(spark, sf001, target=target)
    assert rows_of(again.collect()) == first
    assert_same(again, sf001, files.ARCHIVED_REVIEWS_SQL)


def test_export_round_trips_and_refuses_existing_target(spark, sf001, workdir):
    target = os.path.join(workdir, "csv")
    out = files.export_products_csv(spark, sf001, target=target)
    assert_same(out, sf001, files.EXPORTED_PRODUCTS_SQL)
    with pytest.raises(Exception):
        files.export_products_csv(spark, sf001, target=target)


def test_export_quotes_commas_quotes_and_line_breaks(spark, workdir):
    # Made-up product rows with awkward text for the CSV dialect.
    rows = [("B000000001", 'Acme, "Pro"', None, "line one\nline two", " padded "),
            ("B000000002", None, None, "", None)]
    df = spark.createDataFrame(rows, "asin string, brand string, price decimal(9,2), title string, categories string")
    target = os.path.join(workdir, "tricky")
    files.write_csv_export(df, target)
    back = files.read_csv_export(spark, target)
    assert rows_of(back.collect()) == rows_of(df.collect())


def test_compaction_keeps_rows_and_prunes_by_date(spark, sf001, workdir):
    out = files.compact_stage_by_load_date(spark, sf001, target=os.path.join(workdir, "compact"))
    assert_same(out, sf001, files.COMPACTED_REVIEWS_SQL)
    day = out.select("load_date").first()[0]
    pruned = out.where(out.load_date == day)
    assert "PartitionFilters: [isnotnull(load_date" in pruned._jdf.queryExecution().executedPlan().toString()
    assert pruned.count() == out.where(f"load_date = date'{day}'").count()


def test_replay_counts_and_second_run_changes_nothing(spark, sf001, workdir):
    counts = warehouse.warehouse_replay_counts(spark, sf001, root=workdir)
    assert_same(counts, sf001, warehouse.TABLE_COUNTS_SQL)
    again = warehouse.warehouse_replay_counts(spark, sf001, root=workdir)
    assert rows_of(again.collect()) == rows_of(counts.collect())


def test_fact_survives_stops_at_every_point(spark, sf001, workdir):
    fact = warehouse.restart_fact_load_after_stop(spark, sf001, root=workdir)
    assert_same(fact, sf001, facts.REVIEW_FACT_SQL)


def test_incremental_report_equals_full_report(spark, sf001, workdir):
    report = warehouse.refresh_reviews_ratings_incremental(spark, sf001, root=workdir)
    assert_same(report, sf001, reports.REVIEWS_RATINGS_SQL)


def test_reapplying_a_refresh_changes_nothing(spark, sf0001, workdir):
    report = warehouse.refresh_reviews_ratings_incremental(spark, sf0001, root=workdir)
    before = rows_of(report.collect())
    layout = warehouse.Layout(workdir)
    warehouse.refresh_ratings_report(spark, layout)
    after = warehouse.current_snapshot(spark, layout, "REVIEWS_RATINGS").select(*report.columns)
    assert rows_of(after.collect()) == before
    assert_same(report, sf0001, reports.REVIEWS_RATINGS_SQL)


def test_replay_on_odd_rows_where_every_band_file_is_rejected(spark, odd_dir, workdir):
    counts = warehouse.warehouse_replay_counts(spark, odd_dir, root=workdir)
    assert_same(counts, odd_dir, warehouse.TABLE_COUNTS_SQL)


def test_two_files_of_one_day_with_a_run_after_each(spark, workdir):
    """Nothing is lost or doubled when a day's files are delivered, staged and loaded one by one."""
    # Made-up feed rows: one review and one product in each file.
    def land(folder, hour, asin):
        at, file = dt.datetime(2015, 5, 4, hour), f"reviews/2015-05-04/shard-{hour:04d}.json.gz"
        review = (f"A{hour:013d}", asin, "Name", [0, 0], "text", 5.0, "s", 1430697600, "05 4, 2015", file, at)
        product = (asin, "Title", 9.5, "Brand", [["Books"]], file.replace("reviews", "products"), at)
        for name, row in (("review_feed", review), ("product_feed", product)):
            schema = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
            spark.createDataFrame([row], schema).write.parquet(f"{folder}/{name}.parquet")

    apply_runtime_conf(spark)
    layout = warehouse.Layout(f"{workdir}/warehouse")
    warehouse.build_date_dim(spark).write.parquet(layout.core("date_dim"))
    for hour, asin in ((2, "B000000002"), (14, "B000000014")):
        land(f"{workdir}/{hour}", hour, asin)
        warehouse.ingest(spark, f"{workdir}/{hour}", layout)
        warehouse.ingest(spark, f"{workdir}/{hour}", layout)  # a repeated delivery replaces only itself
        warehouse.run_core(spark, layout)
    warehouse.refresh_ratings_report(spark, layout)  # catches up both runs
    assert warehouse.staged(spark, layout, "reviews").count() == 2
    assert sorted(r.asin_id for r in warehouse.committed_fact(spark, layout).collect()) == ["B000000002", "B000000014"]
    assert warehouse.current_snapshot(spark, layout, "ASIN_DIM").count() == 2
    assert warehouse.current_snapshot(spark, layout, "REVIEWER_DIM").count() == 2
    assert warehouse.current_snapshot(spark, layout, "CATEGORY_DIM").count() == 1
    assert [r.number_of_reviews for r in warehouse.current_snapshot(spark, layout, "REVIEWS_RATINGS").collect()] == [2]
    assert set(warehouse.run_core(spark, layout).values()) == {None}


@pytest.mark.parametrize(("store", "table", "sql"), [
    (warehouse.store_category_dim, "CATEGORY_DIM", dimensions.CATEGORY_DIM_SQL),
    (warehouse.store_product_dim, "ASIN_DIM", dimensions.ASIN_DIM_SQL),
    (warehouse.store_reviewer_dim, "REVIEWER_DIM", dimensions.REVIEWER_DIM_SQL)])
def test_dimension_is_stored_with_its_mark(spark, sf001, workdir, store, table, sql):
    assert_same(store(spark, sf001, workdir), sf001, sql)
    layout = warehouse.Layout(workdir)
    mark = warehouse.mark_of(spark, layout, table)
    assert mark is not None
    store(spark, sf001, workdir)
    assert len(warehouse.committed_runs(spark, layout, table)) == 1
    assert warehouse.mark_of(spark, layout, table) == mark
