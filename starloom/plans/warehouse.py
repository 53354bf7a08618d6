"""The incremental warehouse runner: staging, core loads, bands, calendar and reports.

Layout under one root folder (on the cluster's shared file system)::

    stage/reviews, stage/products            staged and rejected rows, one folder for each ingest
    stage/reviews_files, ...                 the ingest that holds each delivered file's current rows
    core/<table>/run_id=<id>                 one folder per committed run
    core/<table>_quarantine                  rows that a run left out for want of an id or category
    core/product_reviews_changes             facts changed or taken back after their run
    meta/control_tbl                         one row per committed run and target

A core run reads the staged rows strictly after its target's mark, computes
the target's next state (a new snapshot for dimensions, the new rows for the
insert-only fact), writes it into the run's own folder and only then appends
its control row. The control row is the commit: readers only see runs that
have one, a run that stopped before committing leaves an invisible folder,
and its retry rebuilds the same run id (derived from the data) and overwrites
that folder. Every step reads the previous step's output back from storage,
so lineage never grows across runs and lost executors only redo one step.

A run may cover any number of load dates; the per-date rules are evaluated in
one plan (see ``starloom.plans.dimensions``), so a backfill and a daily run
share the same code and give the same result as loading date by date.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.cleaning import run_timestamp, utc_date
from starloom.plans.bands import (BAND_DIM_SQL, BAND_SCHEMA, CATEGORY_BANDS_SQL, band_file_checks, category_bands,
                                  drop_inverted, merged_bands)
from starloom.plans.dimensions import (ASIN_DIM_SQL, CATEGORY_DIM_SQL, REVIEWER_DIM_SQL, build_date_dim,
                                       load_category_dim, load_category_dim_batch, load_product_dim,
                                       load_product_dim_batch, load_reviewer_dim, load_reviewer_dim_batch, without_category)
from starloom.plans.facts import (FACT_COLUMNS, REVIEW_FACT_SQL, initial_fact_backfill, load_review_fact,
                                  load_review_fact_batch)
from starloom.plans.reports import REVIEWS_RATINGS_SQL, report_reviews_ratings, reviews_ratings
from starloom.plans.runs import DAILY, Runs
from starloom.plans.staging import (STAGED_PRODUCT_COLUMNS, STAGED_PRODUCTS_SQL, STAGED_REVIEW_COLUMNS,
                                    STAGED_REVIEWS_SQL, classify_products, classify_reviews, stage_product_frame,
                                    stage_review_frame)
from starloom.session import apply_runtime_conf, scratch_dir
from starloom.sources.feeds import Feeds

CONTROL_SCHEMA = T.StructType([
    T.StructField("schema_nm", T.StringType()),
    T.StructField("table_nm", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("last_load_td", T.TimestampType()),
])

# A hook called at each checkpoint of a run; raising from it simulates a stop.
StopHook = Callable[[str, str], None]


def _no_stop(step: str, target: str) -> None:
    return None


class Layout:
    """Folder names of one warehouse."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        # One file index per staged table and ingest: listing thousands of
        # load-date folders once, not once per read.
        self.staged_frames: dict[str, DataFrame] = {}

    def stage(self, name: str) -> str:
        return f"{self.root}/stage/{name}"

    def core(self, name: str) -> str:
        return f"{self.root}/core/{name}"

    @property
    def control(self) -> str:
        return f"{self.root}/meta/control_tbl"

    @property
    def counter(self) -> str:
        return f"{self.root}/meta/clock_price_bucket"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# -- staging -----------------------------------------------------------------------

STAGED_COLUMNS = {"reviews": STAGED_REVIEW_COLUMNS, "products": STAGED_PRODUCT_COLUMNS}


def ingest(spark: SparkSession, feed_dir: str, layout: Layout, names: tuple[str, ...] = ("reviews", "products")) -> None:
    """Stage the feeds. Each delivered file replaces only its own rows, whenever it is sent again.

    The rows are written first, sound and rejected ones apart, then the list of
    the files they came from. That list is the commit: readers take each file's
    rows from its latest ingest. Deliveries keep their order, so a load mark
    skips older rows by their Parquet statistics.
    """
    layout.staged_frames.clear()
    feeds, load_id = Feeds(spark, feed_dir), f"load{time.time_ns():020d}"
    for name in names:
        feed, classify = (feeds.reviews, classify_reviews) if name == "reviews" else (feeds.products, classify_products)
        rows = (classify(feed).withColumn("load_date", utc_date("odsaddtd"))
                .withColumn("outcome", F.when(F.col("reject_rule").isNull(), "staged").otherwise("rejected")))
        if name == "products":
            unnamed = feed.where("asin is null").select("source_file", F.col("delivered_at").alias("odsaddtd"),
                                                        utc_date("delivered_at").alias("load_date"), F.lit("no_id").alias("outcome"))
            rows = rows.unionByName(unnamed, allowMissingColumns=True)
        rows.write.partitionBy("outcome").parquet(f"{layout.stage(name)}/load_id={load_id}")
        list_files(feed, layout, name, load_id)


def list_files(rows: DataFrame, layout: Layout, name: str, load_id: str) -> None:
    """Make an ingest the current one of all files that rows name; files without rows in it are thereby taken back."""
    (rows.select("source_file").distinct().withColumn("load_id", F.lit(load_id))
     .write.mode("append").parquet(layout.stage(f"{name}_files")))


def stage_rows(spark: SparkSession, layout: Layout, name: str, outcome: str = "staged") -> DataFrame:
    """The current rows of one outcome, with all their columns."""
    current = (spark.read.parquet(layout.stage(f"{name}_files")).groupBy("source_file").agg(F.max("load_id").alias("load_id")))
    return (spark.read.parquet(layout.stage(name)).where(F.col("outcome") == outcome)
            .join(current, ["source_file", "load_id"], "left_semi"))


def staged(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """A staged table, listed once per ingest."""
    if name not in layout.staged_frames:
        layout.staged_frames[name] = stage_rows(spark, layout, name).select(*STAGED_COLUMNS[name], "load_date")
    return layout.staged_frames[name]


def store_staged_reviews(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Append the review feed to the staged table, rejected rows apart, and return what is staged."""
    return _store_staged(spark, feed_dir, root, "reviews")


def store_staged_products(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """As store_staged_reviews, for products."""
    return _store_staged(spark, feed_dir, root, "products")


def _store_staged(spark: SparkSession, feed_dir: str, root: str | None, name: str) -> DataFrame:
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, name))
    ingest(spark, feed_dir, layout, (name,))
    return staged(spark, layout, name).drop("load_date")


# -- control table -----------------------------------------------------------------

def control_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every committed run of every target (empty before the first)."""
    if not _exists(spark, layout.control):
        return spark.createDataFrame([], CONTROL_SCHEMA)
    return spark.read.schema(CONTROL_SCHEMA).parquet(layout.control)


def mark_of(spark: SparkSession, layout: Layout, table: str):
    """The target's load mark (a scalar), or None before its first committed run."""
    return control_rows(spark, layout).where(F.col("table_nm") == table).agg(F.max("last_load_td")).first()[0]


def committed_runs(spark: SparkSession, layout: Layout, table: str) -> list[str]:
    """Run ids committed for a target, oldest first."""
    rows = control_rows(spark, layout).where(F.col("table_nm") == table).select("run_id").distinct().collect()
    return sorted(r.run_id for r in rows)


def commit(spark: SparkSession, layout: Layout, table: str, run_ids: str | list[str], mark) -> None:
    """Append a target's control rows: its runs become visible together and their mark takes effect."""
    run_ids = [run_ids] if isinstance(run_ids, str) else run_ids
    commit_together(spark, layout, [(table, run_id, mark) for run_id in run_ids])


def commit_together(spark: SparkSession, layout: Layout, runs: list[tuple]) -> None:
    """Make runs (table, run id, mark) of any tables visible at once."""
    rows = spark.createDataFrame([("CORE_DB", *run) for run in runs], CONTROL_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(layout.control)


def current_snapshot(spark: SparkSession, layout: Layout, table: str) -> DataFrame | None:
    """The latest committed snapshot of a dimension or report, or None."""
    runs = committed_runs(spark, layout, table)
    return spark.read.parquet(f"{layout.core(table.lower())}/run_id={runs[-1]}") if runs else None


def committed_fact(spark: SparkSession, layout: Layout) -> DataFrame | None:
    """Every committed fact run, or None before the first."""
    runs = committed_runs(spark, layout, "PRODUCT_REVIEWS")
    if not runs:
        return None
    path = layout.core("product_reviews")
    # Partition pruning keeps uncommitted run folders out of every read.
    facts = spark.read.option("basePath", path).parquet(path).where(F.col("run_id").isin(runs))
    changes = committed_runs(spark, layout, "PRODUCT_REVIEWS_CHANGES")
    if not changes:
        return facts.drop("run_id")
    path = layout.core("product_reviews_changes")
    rows = spark.read.option("basePath", path).parquet(path).where(F.col("run_id").isin(changes))
    last = (rows.groupBy(*[F.col(c).alias(f"_{c}") for c in FACT_COLUMNS[:3]])
            .agg(F.max_by(F.struct(*FACT_COLUMNS, "gone", "upto"), "run_id").alias("fact")))
    # A change replaces the key's facts of the runs before it. Changes are few, so runtime sizes decide on a broadcast.
    replaced = ((F.col("run_id") <= F.col("fact.upto"))
                & (F.col("reviewer_id") == F.col("_reviewer_id")) & (F.col("asin_id") == F.col("_asin_id"))
                & (F.col("review_dt") == F.col("_review_dt")))
    return (facts.join(last, replaced, "left_anti").select(*FACT_COLUMNS)
            .unionByName(last.select("fact.*").where("not gone").select(*FACT_COLUMNS)))


def write_fact_changes(spark: SparkSession, layout: Layout, changes: DataFrame) -> tuple[str, DataFrame]:
    """Write changed facts (with ``gone`` for those taken back), not yet committed: the change's id and its rows."""
    run_id = f"c{time.time_ns():020d}"
    path = f"{layout.core('product_reviews_changes')}/run_id={run_id}"
    upto = committed_runs(spark, layout, "PRODUCT_REVIEWS")[-1]
    changes.select(*FACT_COLUMNS, "gone").withColumn("upto", F.lit(upto)).write.parquet(path)
    return run_id, spark.read.parquet(path)


def quarantined(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    """The staged rows that a target's runs left out because an id or category is missing."""
    path = layout.core(f"{table.lower()}_quarantine")
    runs = committed_runs(spark, layout, table)
    if not runs:
        return staged(spark, layout, "products" if table == "ASIN_DIM" else "reviews").limit(0)
    return spark.read.option("basePath", path).parquet(path).where(F.col("run_id").isin(runs))


def unloaded_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every row that is missing from a table for want of an id or category, as recorded by the run that left it out."""
    row = lambda target, reason, reviewer, asin: [
        F.lit(target).alias("target"), reason.alias("reason"), reviewer.alias("reviewerid"), asin.alias("asin"),
        "odsaddtd", run_timestamp(utc_date("odsaddtd")).alias("run_ts")]
    nobody = F.lit(None).cast("string")
    missing = F.when(F.col("reviewerid").isNull(), "null_reviewer_id").otherwise("null_asin")
    return (quarantined(spark, layout, "PRODUCT_REVIEWS").select(*row("product_reviews", missing, F.col("reviewerid"), F.col("asin")))
            .unionByName(quarantined(spark, layout, "ASIN_DIM").select(*row("asin_dim", F.lit("no_category"), nobody, F.col("asin"))))
            .unionByName(stage_rows(spark, layout, "products", "no_id").select(*row("prodmeta", F.lit("null_asin"), nobody, nobody))))


def record_unloaded_rows(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Load everything and return every row that the loads left out because an id or category is missing."""
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, "unloaded"))
    ingest(spark, feed_dir, layout)
    run_core(spark, layout)
    return unloaded_rows(spark, layout)


# -- core runs ---------------------------------------------------------------------

def pending(spark: SparkSession, layout: Layout, table: str, rows: DataFrame,
            until: dt.date | None) -> tuple[DataFrame, str, object] | None:
    """Staged rows after the target's mark (up to ``until``), the run id and the new mark.

    A run is named for the mark it starts after. Its retry has the same name and
    replaces its leftovers; no committed run can have it, however many run in a day.
    """
    mark = mark_of(spark, layout, table)
    if mark is not None:
        # The date bound prunes load-date partitions; the timestamp bound is exact.
        rows = rows.where((F.col("load_date") >= utc_date(F.lit(mark))) & (F.col("odsaddtd") > F.lit(mark)))
    if until is not None:
        rows = rows.where(F.col("load_date") <= F.lit(until))
    newest = rows.agg(F.max("odsaddtd")).first()[0]
    if newest is None:
        return None
    start = 0 if mark is None else round(mark.timestamp() * 1_000_000)
    return rows, f"r{start:018d}", newest


def run_core_target(spark: SparkSession, layout: Layout, table: str, until: dt.date | None = None,
                    stop: StopHook = _no_stop, rows: DataFrame | None = None, runs: Runs = DAILY) -> str | None:
    """One committed run of a core target; returns its run id, or None when nothing is pending.

    A dimension may be loaded from cleaned rows that are not stored in staging.
    """
    if rows is None:
        rows = staged(spark, layout, "products" if table in ("CATEGORY_DIM", "ASIN_DIM") else "reviews")
    todo = pending(spark, layout, table, rows, until)
    if todo is None:
        return None
    delta, run_id, new_mark = todo
    existing = current_snapshot(spark, layout, table) if table != "PRODUCT_REVIEWS" else None
    if table == "CATEGORY_DIM":
        out = load_category_dim_batch(delta, existing, runs)
    elif table == "ASIN_DIM":
        out = load_product_dim_batch(delta, current_snapshot(spark, layout, "CATEGORY_DIM"), existing, runs)
    elif table == "REVIEWER_DIM":
        out = load_reviewer_dim_batch(delta, existing, runs)
    else:
        fact = committed_fact(spark, layout)
        keys = None if fact is None else fact.select("reviewer_id", "asin_id", "review_dt")
        out = load_review_fact_batch(delta, staged(spark, layout, "products"),
                                     current_snapshot(spark, layout, "CATEGORY_DIM"), keys,
                                     work_dir=f"{layout.core('product_reviews_candidates')}/run_id={run_id}", runs=runs)
    stop("before_write", table)
    if table in ("PRODUCT_REVIEWS", "ASIN_DIM"):
        left_out = (delta.where("reviewerid is null or asin is null") if table == "PRODUCT_REVIEWS"
                    else without_category(delta, current_snapshot(spark, layout, "CATEGORY_DIM"), runs))
        left_out.write.mode("overwrite").parquet(f"{layout.core(f'{table.lower()}_quarantine')}/run_id={run_id}")
    out.write.mode("overwrite").parquet(f"{layout.core(table.lower())}/run_id={run_id}")
    stop("before_commit", table)
    commit(spark, layout, table, run_id, new_mark)
    stop("after_commit", table)
    return run_id


CORE_ORDER = ("CATEGORY_DIM", "ASIN_DIM", "REVIEWER_DIM", "PRODUCT_REVIEWS")


def run_core(spark: SparkSession, layout: Layout, until: dt.date | None = None,
             stop: StopHook = _no_stop, runs: Runs = DAILY) -> dict[str, str | None]:
    """Run every core target once, in dependency order; a failure stops the later targets."""
    return {t: run_core_target(spark, layout, t, until, stop, runs=runs) for t in CORE_ORDER}


def store_category_dim(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Load the category dimension into its table, commit the load mark, and return what is stored."""
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, "category_dim"))
    run_core_target(spark, layout, "CATEGORY_DIM", rows=stage_product_frame(spark, feed_dir))
    stored = current_snapshot(spark, layout, "CATEGORY_DIM")
    return load_category_dim(spark, feed_dir) if stored is None else stored


def store_product_dim(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """As store_category_dim, for products; their categories are loaded first."""
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, "asin_dim"))
    rows = stage_product_frame(spark, feed_dir)
    for table in ("CATEGORY_DIM", "ASIN_DIM"):
        run_core_target(spark, layout, table, rows=rows)
    stored = current_snapshot(spark, layout, "ASIN_DIM")
    return load_product_dim(spark, feed_dir) if stored is None else stored


def store_reviewer_dim(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """As store_category_dim, for reviewers."""
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, "reviewer_dim"))
    run_core_target(spark, layout, "REVIEWER_DIM", rows=stage_review_frame(spark, feed_dir))
    stored = current_snapshot(spark, layout, "REVIEWER_DIM")
    return load_reviewer_dim(spark, feed_dir) if stored is None else stored


def with_core(spark: SparkSession, feed_dir: str, root: str | None, name: str, *tables: str) -> Layout:
    """A warehouse with some core tables loaded from the cleaned feeds, each committed with its load mark."""
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, name))
    layout.staged_frames = {"reviews": stage_review_frame(spark, feed_dir), "products": stage_product_frame(spark, feed_dir)}
    for table in tables:
        run_core_target(spark, layout, table)
    return layout


def store_review_fact(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Load the review fact, reviews without an id set apart, commit its load mark and return what is stored."""
    layout = with_core(spark, feed_dir, root, "product_reviews", "CATEGORY_DIM", "PRODUCT_REVIEWS")
    stored = committed_fact(spark, layout)
    return load_review_fact(spark, feed_dir) if stored is None else stored


def store_fact_backfill(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Write the whole staged history as one fact run and set the load mark to the latest staged load time."""
    layout = with_core(spark, feed_dir, root, "backfill")
    facts = initial_fact_backfill(spark, feed_dir)
    todo = pending(spark, layout, "PRODUCT_REVIEWS", staged(spark, layout, "reviews"), None)
    if todo is not None:
        _, run_id, mark = todo
        facts.write.mode("overwrite").parquet(f"{layout.core('product_reviews')}/run_id={run_id}")
        commit(spark, layout, "PRODUCT_REVIEWS", run_id, mark)
    stored = committed_fact(spark, layout)
    return facts if stored is None else stored


def store_load_marks(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Run every core load and return the load marks that the control table holds, NULL for a target never run."""
    layout = with_core(spark, feed_dir, root, "marks", *CORE_ORDER)
    targets = spark.createDataFrame([("CORE_DB", table) for table in CORE_ORDER], "schema_nm string, table_nm string")
    marks = control_rows(spark, layout).groupBy("schema_nm", "table_nm").agg(F.max("last_load_td").alias("last_load_td"))
    return targets.join(marks, ["schema_nm", "table_nm"], "left")


def store_ratings_report(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Load the fact, replace the stored report of reviews per day and rating, and return it."""
    layout = with_core(spark, feed_dir, root, "ratings", "CATEGORY_DIM", "PRODUCT_REVIEWS")
    build_calendar(spark, layout)
    refresh_ratings_report(spark, layout)
    stored = current_snapshot(spark, layout, "REVIEWS_RATINGS")
    return report_reviews_ratings(spark, feed_dir) if stored is None else stored


def store_key_counter(bands: DataFrame, layout: Layout) -> None:
    """Store the largest band id after each file that opened bands; new bands are numbered after the last."""
    opened = bands.groupBy("add_td").agg(F.max("price_bucket_id").alias("largest"))
    (opened.select("add_td", F.max("largest").over(Window.orderBy("add_td")).alias("max_price_bucket_id"))
     .coalesce(1).write.mode("overwrite").parquet(layout.counter))


def merge_band_files(spark: SparkSession, layout: Layout, lines: DataFrame, report: DataFrame, runs: Runs = DAILY) -> None:
    """Merge the price-band files that landed after the load mark into the stored versions.

    lines holds the sound lines of accepted files, report a row for every file
    with what was found in it. A refused file has no lines, so it changes
    nothing and uses up no id. One plan merges all files that are due, however
    many a backfill has.
    """
    report.write.mode("overwrite").parquet(layout.core("price_band_files"))
    bands, mark = current_snapshot(spark, layout, "PRICE_BUCKET_DIM"), mark_of(spark, layout, "PRICE_BUCKET_DIM")
    categories = current_snapshot(spark, layout, "CATEGORY_DIM")
    if mark is not None:
        lines = lines.where(F.col("delivered_at") > F.lit(mark))
    newest = lines.agg(F.max("delivered_at")).first()[0] if categories is not None else None
    if newest is None and bands is not None:
        return
    if bands is None:
        bands = spark.createDataFrame([], BAND_SCHEMA)
    merged = bands if newest is None else merged_bands(bands, lines, categories, runs)
    run_id = "b" if newest is None else f"b{round(newest.timestamp() * 1_000_000):018d}"
    path = f"{layout.core('price_bucket_dim')}/run_id={run_id}"
    merged.write.mode("overwrite").parquet(path)
    store_key_counter(spark.read.parquet(path), layout)
    commit(spark, layout, "PRICE_BUCKET_DIM", run_id, newest)


def load_bands(spark: SparkSession, feed_dir: str, layout: Layout) -> None:
    """Merge the band feed's new files into the stored bands and report which files were accepted."""
    feed = Feeds(spark, feed_dir).bands
    checks = band_file_checks(feed)
    accepted = checks.where("accepted = 'Y'").select("source_file")
    merge_band_files(spark, layout, drop_inverted(feed).join(accepted, "source_file", "left_semi"), checks)


def store_price_band_dim(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Merge every band file into the stored price-band dimension and return it."""
    layout = with_core(spark, feed_dir, root, "bands", "CATEGORY_DIM")
    load_bands(spark, feed_dir, layout)
    return current_snapshot(spark, layout, "PRICE_BUCKET_DIM")


def store_band_key_counter(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Merge every band file and return the stored largest band id."""
    layout = with_core(spark, feed_dir, root, "counter", "CATEGORY_DIM")
    load_bands(spark, feed_dir, layout)
    return spark.read.parquet(layout.counter).agg(F.coalesce(F.max("max_price_bucket_id"), F.lit(0)).alias("max_price_bucket_id"))


def store_category_bands(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Replace the stored report of products per category and price band, and return it."""
    layout = with_core(spark, feed_dir, root, "category_bands", "CATEGORY_DIM", "ASIN_DIM")
    load_bands(spark, feed_dir, layout)
    return build_category_bands(spark, feed_dir, layout)


def build_category_bands(spark: SparkSession, feed_dir: str, layout: Layout) -> DataFrame:
    categories, products = (current_snapshot(spark, layout, table) for table in ("CATEGORY_DIM", "ASIN_DIM"))
    if categories is None:
        categories, products = load_category_dim(spark, feed_dir), load_product_dim(spark, feed_dir)
    path = layout.core("category_price_bucket")
    category_bands(categories, current_snapshot(spark, layout, "PRICE_BUCKET_DIM"), products).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_calendar(spark: SparkSession, layout: Layout) -> None:
    """Write the calendar, once."""
    if not _exists(spark, layout.core("date_dim")):
        build_date_dim(spark).write.mode("overwrite").parquet(layout.core("date_dim"))


def run_warehouse(spark: SparkSession, feed_dir: str, root: str, until: dt.date | None = None) -> Layout:
    """Everything in dependency order: ingest, core loads, bands, calendar, reports."""
    apply_runtime_conf(spark)
    layout = Layout(root)
    ingest(spark, feed_dir, layout)
    run_core(spark, layout, until)
    load_bands(spark, feed_dir, layout)
    build_calendar(spark, layout)
    refresh_ratings_report(spark, layout)
    build_category_bands(spark, feed_dir, layout)
    return layout


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count of every written table, as one small distributed union."""
    tables = {
        "stage_reviews": staged(spark, layout, "reviews"),
        "stage_products": staged(spark, layout, "products"),
        "category_dim": current_snapshot(spark, layout, "CATEGORY_DIM"),
        "asin_dim": current_snapshot(spark, layout, "ASIN_DIM"),
        "reviewer_dim": current_snapshot(spark, layout, "REVIEWER_DIM"),
        "product_reviews": committed_fact(spark, layout),
        "price_bucket_dim": current_snapshot(spark, layout, "PRICE_BUCKET_DIM"),
        "date_dim": spark.read.parquet(layout.core("date_dim")),
        "reviews_ratings": current_snapshot(spark, layout, "REVIEWS_RATINGS"),
        "category_price_bucket": spark.read.parquet(layout.core("category_price_bucket")),
    }
    out = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_nm"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def warehouse_replay_counts(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Replay every delivery through every load and report each written table's row count."""
    layout = run_warehouse(spark, feed_dir, root or scratch_dir(spark, "warehouse"))
    return table_counts(spark, layout)


class Stop(Exception):
    """Raised by a stop hook to interrupt a run."""


def restart_fact_load_after_stop(spark: SparkSession, feed_dir: str, root: str | None = None,
                                 cutoffs: tuple[dt.date, ...] = (dt.date(2014, 12, 31),),
                                 stops: tuple[str, ...] = ("before_commit", "before_write", "after_commit"),
                                 ) -> DataFrame:
    """Load the fact in several runs, stopping each run once at a different point, then resuming.

    The stops hit a run before it writes, after it wrote but before its
    mark, and after its mark. Resuming reruns whatever was not committed; the
    final fact equals a load without stops, row for row.
    """
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, "restart"))
    ingest(spark, feed_dir, layout)
    stops_left = list(stops)

    def stop(step: str, target: str) -> None:
        if target == "PRODUCT_REVIEWS" and stops_left and stops_left[0] == step:
            stops_left.pop(0)
            raise Stop(step)

    for until in (*cutoffs, None):
        while True:
            try:
                run_core(spark, layout, until, stop)
                break
            except Stop:
                continue
    return committed_fact(spark, layout)


# -- incremental report refresh ------------------------------------------------------

def refresh_ratings_report(spark: SparkSession, layout: Layout) -> None:
    """Add the counts of every committed fact run that the stored flagship report doesn't hold yet.

    A refresh that was missed or stopped is made up for by the next one.
    """
    applied = set(committed_runs(spark, layout, "REVIEWS_RATINGS"))
    missing = [run for run in committed_runs(spark, layout, "PRODUCT_REVIEWS") if run not in applied]
    if not missing:
        return
    path = layout.core("product_reviews")
    new_facts = spark.read.option("basePath", path).parquet(*[f"{path}/run_id={run}" for run in missing])
    merged = reviews_ratings(new_facts, spark.read.parquet(layout.core("date_dim")))
    old = current_snapshot(spark, layout, "REVIEWS_RATINGS")
    if old is not None:
        keys = ["review_year", "review_month", "review_week", "review_date", "review_rating"]
        merged = (old.unionByName(merged).groupBy(*keys)
                  .agg(F.sum("number_of_reviews").cast("long").alias("number_of_reviews")))
    merged.write.mode("overwrite").parquet(f"{layout.core('reviews_ratings')}/run_id={missing[-1]}")
    commit(spark, layout, "REVIEWS_RATINGS", missing, None)


def refresh_reviews_ratings_incremental(spark: SparkSession, feed_dir: str, root: str | None = None,
                                        cutoffs: tuple[dt.date, ...] = (dt.date(2013, 12, 31),
                                                                        dt.date(2016, 12, 31))) -> DataFrame:
    """Keep the flagship report current by folding in each fact run's new facts only."""
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, "refresh"))
    ingest(spark, feed_dir, layout)
    build_calendar(spark, layout)
    for until in (*cutoffs, None):
        run_core(spark, layout, until)
        refresh_ratings_report(spark, layout)
    return current_snapshot(spark, layout, "REVIEWS_RATINGS").select(
        "review_year", "review_month", "review_week", "review_date", "review_rating", "number_of_reviews")


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

UNLOADED_ROWS_SQL = f"""
WITH cat AS ({CATEGORY_DIM_SQL}),
u AS (SELECT 'product_reviews' AS target, CASE WHEN reviewerid IS NULL THEN 'null_reviewer_id' ELSE 'null_asin' END AS reason,
             reviewerid, asin, odsaddtd FROM ({STAGED_REVIEWS_SQL}) WHERE reviewerid IS NULL OR asin IS NULL
      UNION ALL SELECT 'asin_dim', 'no_category', NULL, asin, odsaddtd FROM ({STAGED_PRODUCTS_SQL}) p
      WHERE NOT EXISTS (SELECT 1 FROM cat WHERE category_nm = p.categories AND CAST(add_td AS DATE) <= CAST(p.odsaddtd AS DATE))
      UNION ALL SELECT 'prodmeta', 'null_asin', NULL, NULL, timezone('UTC', delivered_at) FROM product_feed WHERE asin IS NULL)
SELECT *, CAST(odsaddtd AS DATE) + INTERVAL 23 HOUR AS run_ts FROM u
"""

TABLE_COUNTS_SQL = f"""
SELECT 'stage_reviews' AS table_nm, count(*) AS row_count FROM ({STAGED_REVIEWS_SQL})
UNION ALL SELECT 'stage_products', count(*) FROM ({STAGED_PRODUCTS_SQL})
UNION ALL SELECT 'category_dim', count(*) FROM ({CATEGORY_DIM_SQL})
UNION ALL SELECT 'asin_dim', count(*) FROM ({ASIN_DIM_SQL})
UNION ALL SELECT 'reviewer_dim', count(*) FROM ({REVIEWER_DIM_SQL})
UNION ALL SELECT 'product_reviews', count(*) FROM ({REVIEW_FACT_SQL})
UNION ALL SELECT 'price_bucket_dim', count(*) FROM ({BAND_DIM_SQL})
UNION ALL SELECT 'date_dim', CAST(DATE '2045-12-31' - DATE '1990-01-01' + 1 AS BIGINT)
UNION ALL SELECT 'reviews_ratings', count(*) FROM ({REVIEWS_RATINGS_SQL})
UNION ALL SELECT 'category_price_bucket', count(*) FROM ({CATEGORY_BANDS_SQL})
"""
