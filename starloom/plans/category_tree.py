"""The whole category tree that products are delivered with, and each product's place in it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.cleaning import utc_date
from starloom.operators.keys import dense_sequence
from starloom.plans.warehouse import Layout, commit_together, current_snapshot, pending
from starloom.session import apply_runtime_conf, scratch_dir
from starloom.sources.feeds import Feeds

NODE_COLUMNS = ["node_id", "parent_id", "category_nm", "level", "number_of_products"]


def node_paths(paths: str) -> Column:
    """Every beginning of every path, each once. A path ends before its first name that is NULL or blank."""
    blank = "transform(path, name -> coalesce(trim(name) = '', true))"
    named = f"if(exists({blank}, b -> b), slice(path, 1, int(array_position({blank}, true)) - 1), path)"
    begun = f"filter(transform(filter({paths}, path -> path is not null), path -> {named}), path -> size(path) > 0)"
    nodes = f"flatten(transform({begun}, path -> transform(sequence(1, size(path)), n -> slice(path, 1, n))))"
    return F.coalesce(F.array_distinct(F.expr(nodes)), F.expr("cast(array() as array<array<string>>)"))


def run_category_tree(spark: SparkSession, layout: Layout, products: DataFrame, until: dt.date | None = None) -> None:
    """Add the products delivered after the mark to the stored tree.

    New nodes are numbered after the largest id, by first delivery day, level
    and names, so ids never change. A delivered product's places replace its
    old ones. Both tables and the mark are committed together.
    """
    rows = products.where("asin is not null").select(
        "asin", node_paths("categories").alias("paths"), F.col("delivered_at").alias("odsaddtd"),
        utc_date("delivered_at").alias("load_date"))
    todo = pending(spark, layout, "CATEGORY_TREE", rows, until)
    if todo is None:
        return
    rows, run_id, mark = todo
    offered = (rows.select("load_date", F.explode("paths").alias("path")).groupBy("path")
               .agg(F.min("load_date").alias("first_date")))
    tree, places = (current_snapshot(spark, layout, table) for table in ("CATEGORY_TREE", "PRODUCT_NODES"))
    largest = 0
    if tree is not None:
        offered = offered.join(tree.select("path"), "path", "left_anti")
        largest = tree.agg(F.coalesce(F.max("node_id"), F.lit(0))).first()[0]
    nodes = dense_sequence(offered, "first_date", [F.size("path"), F.col("path")], "node_id", largest).select("node_id", "path")
    if tree is not None:
        nodes = tree.select("node_id", "path").unionByName(nodes)

    # Rows of one product and moment are its repeats within a delivery, so they are few.
    now = (rows.groupBy("asin", "odsaddtd").agg(F.array_distinct(F.flatten(F.collect_set("paths"))).alias("paths"))
           .groupBy("asin").agg(F.max_by("paths", "odsaddtd").alias("paths")))
    placed = now.select(F.col("asin").alias("asin_id"), F.explode("paths").alias("path")).join(nodes, "path").select("asin_id", "node_id")
    if places is not None:
        delivered = rows.select(F.col("asin").alias("asin_id"))
        placed = places.join(delivered, "asin_id", "left_anti").unionByName(placed)
    path = f"{layout.core('product_nodes')}/run_id={run_id}"
    placed.write.mode("overwrite").parquet(path)

    counts = spark.read.parquet(path).groupBy("node_id").agg(F.count("*").alias("number_of_products"))
    parents = nodes.select(F.col("node_id").alias("parent_id"), F.col("path").alias("_above"))
    above = F.slice("path", 1, F.size("path") - 1)
    (nodes.join(parents, above == F.col("_above"), "left").join(counts, "node_id", "left")
     .select("node_id", "parent_id", F.element_at("path", -1).alias("category_nm"), F.size("path").alias("level"),
             F.coalesce("number_of_products", F.lit(0)).alias("number_of_products"), "path")
     .write.mode("overwrite").parquet(f"{layout.core('category_tree')}/run_id={run_id}"))
    commit_together(spark, layout, [("CATEGORY_TREE", run_id, mark), ("PRODUCT_NODES", run_id, mark)])


def load_category_tree(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored category tree up to date with the product feed and return its nodes."""
    apply_runtime_conf(spark)
    layout = Layout(root or scratch_dir(spark, "category_tree"))
    run_category_tree(spark, layout, Feeds(spark, feed_dir).products)
    tree = current_snapshot(spark, layout, "CATEGORY_TREE")
    if tree is None:
        return spark.createDataFrame([], "node_id int, parent_id int, category_nm string, level int, number_of_products long")
    return tree.select(*NODE_COLUMNS)


# -- reference SQL (DuckDB, over the landed feeds) -------------------------------------

CATEGORY_TREE_SQL = """
WITH f AS (SELECT asin, timezone('UTC', delivered_at) AS t, unnest(categories) AS path FROM product_feed WHERE asin IS NOT NULL),
latest AS (SELECT asin, max(timezone('UTC', delivered_at)) AS t FROM product_feed WHERE asin IS NOT NULL GROUP BY 1),
n AS (SELECT asin, t, path[1:i] AS path, i AS level
      FROM (SELECT asin, t, path, unnest(range(1, len(path) + 1)) AS i FROM f)
      WHERE len(list_filter(path[1:i], lambda x: x IS NOT NULL AND trim(x) <> '')) = i),
ids AS (SELECT path, level, CAST(row_number() OVER (ORDER BY min(CAST(t AS DATE)), level, path) AS INTEGER) AS node_id
        FROM n GROUP BY path, level),
c AS (SELECT path, count(DISTINCT asin) AS products FROM n JOIN latest USING (asin, t) GROUP BY 1)
SELECT ids.node_id, p.node_id AS parent_id, ids.path[-1] AS category_nm, CAST(ids.level AS INTEGER) AS level,
       COALESCE(c.products, 0) AS number_of_products
FROM ids LEFT JOIN ids p ON p.path = ids.path[1:ids.level - 1] AND ids.level > 1 LEFT JOIN c ON c.path = ids.path
"""
