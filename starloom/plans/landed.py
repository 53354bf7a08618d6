"""Delivered text files: stage the sound lines, set the others apart and account for every line.

The first folder of a file's name tells what it holds: reviews, products or
price_bands. A load writes its rows into folders of its own and then appends one
row per file to the list of loaded files. That row is the commit: readers take
each file's rows from its latest load, so loading a file again replaces its own
rows only, and a load that stopped halfway is never seen.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import (conform_price, conform_rating, epoch_to_date, top_category, trim_spaces,
                                         truncate_text)
from starloom.plans.staging import BRAND_KEEP, TITLE_KEEP, first_broken, product_rules, review_rules
from starloom.session import apply_runtime_conf, scratch_dir
from starloom.sources.feeds import PRODUCT_JSON_SCHEMA

# Times are read as doubles, since a file may write whole seconds as 1577836800.0.
REVIEW_LINE = "struct<reviewerID: string, asin: string, reviewerName: string, overall: double, unixReviewTime: double>"
LINE_COLUMNS = ["source_file", "line_no", "line", "delivered_at", "rule", "outcome"]


def lines_of(lines: DataFrame, kind: str) -> DataFrame:
    """The lines of one kind of file, without those that are empty or only spaces."""
    return lines.where(F.col("source_file").startswith(f"{kind}/") & (F.trim("line") != ""))


def parsed(lines: DataFrame, record: str, numbers: list[str]) -> DataFrame:
    """Add each JSON line's fields and whether it is malformed.

    A JSON reader stops after the first value, so the line is read inside an
    array, which shows a second value, and inside an object, which shows
    brackets that would close the array early.
    """
    kind = lambda path: F.expr(f"schema_of_variant(variant_get(tree, '{path}', 'variant'))")
    sound = (F.col("record").isNotNull() & kind("$[0]").startswith("OBJECT") & kind("$[1]").isNull())
    for name in numbers:
        sound = sound & F.coalesce(kind(f"$[0].{name}"), F.lit("VOID")).rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)")
    return (lines.withColumn("tree", F.expr("try_parse_json(concat('[', line, ']'))"))
            .withColumn("record", F.from_json(F.concat(F.lit('{"record":'), "line", F.lit("}")), f"record {record}")["record"])
            .withColumn("malformed", ~F.coalesce(sound, F.lit(False)))
            .select("source_file", "line_no", "line", "delivered_at", "malformed", "record.*"))


def verdict(no_id: Column, rules: list[tuple[str, Column]], id_needed: bool) -> list[Column]:
    """The rule a record breaks, if any, and what becomes of it. Staging takes reviews without an id."""
    broken = first_broken(rules)
    rule = (F.when(F.col("malformed"), "malformed").when(no_id, "null_id")
            .when(broken.endswith("_too_long"), "too_long").when(broken.isNotNull(), "out_of_range"))
    refused = broken.isNotNull() | no_id if id_needed else broken.isNotNull()
    return [rule.alias("rule"),
            F.when(F.col("malformed"), "malformed").when(refused, "refused").otherwise("staged").alias("outcome")]


def judged_reviews(lines: DataFrame) -> DataFrame:
    """Every review line with its rule, its outcome and, if staged, its staged values."""
    rows = parsed(lines_of(lines, "reviews"), REVIEW_LINE, ["overall", "unixReviewTime"])
    no_id = F.col("reviewerID").isNull() | F.col("asin").isNull()
    return rows.select("*", *verdict(no_id, review_rules(), id_needed=False)).select(
        *LINE_COLUMNS, F.col("reviewerID").alias("reviewerid"), "asin", F.col("reviewerName").alias("reviewername"),
        F.when(F.col("outcome") == "staged", conform_rating("overall")).alias("reviewrating"),
        F.when(F.col("outcome") == "staged", epoch_to_date("unixReviewTime")).alias("reviewdate"))


def judged_products(lines: DataFrame) -> DataFrame:
    """Every product line with its rule, its outcome and its staged values."""
    rows = parsed(lines_of(lines, "products"), PRODUCT_JSON_SCHEMA.simpleString(), ["price"])
    return rows.select("*", *verdict(F.col("asin").isNull(), product_rules(), id_needed=True)).select(
        *LINE_COLUMNS, "asin", truncate_text("brand", BRAND_KEEP).alias("brand"), conform_price("price").alias("price"),
        truncate_text("title", TITLE_KEEP).alias("title"), top_category("categories").alias("categories"))


def judged_bands(lines: DataFrame) -> DataFrame:
    """Every price-band line with its rule and outcome; one bad line or repeated key refuses its whole file.

    The windows hold one price-band file each, a list of categories and bands.
    """
    fields = F.split("line", r"\|", -1)
    text = lambda i: F.nullif(F.get(fields, F.lit(i)), F.lit(""))
    amount = lambda i: text(i).try_cast("decimal(9,2)")
    bad = lambda i: text(i).isNotNull() & text(i).try_cast("double").isNull()
    # A number too large for the warehouse is no damage to its line, but can't be stored.
    wide = lambda i: text(i).isNotNull() & amount(i).isNull()
    rows = lines_of(lines, "price_bands").where("line_no <> 1").select(
        "source_file", "line_no", "line", "delivered_at", ((F.size(fields) != 4) | bad(1) | bad(2)).alias("malformed"),
        (wide(1) | wide(2)).alias("wide"), (text(1).try_cast("double") > text(2).try_cast("double")).alias("inverted"),
        text(0).alias("category"), amount(1).alias("start_am"), amount(2).alias("end_am"), text(3).alias("band"))
    same_key = Window.partitionBy("source_file", trim_spaces("category"), trim_spaces("band"))
    rule = (F.when(F.col("malformed"), "malformed")
            .when(F.count(F.when(~F.col("malformed"), 1)).over(same_key) > 1, "repeated_key")
            .when(F.col("inverted"), "inverted").when(F.col("wide"), "out_of_range"))
    spoilt = F.max(F.coalesce(F.col("rule").isin("malformed", "repeated_key"), F.lit(False))).over(
        Window.partitionBy("source_file"))
    return (rows.withColumn("rule", rule).withColumn("spoilt", spoilt)
            .withColumn("outcome", F.when(F.col("malformed"), "malformed")
                        .when(F.col("spoilt") | F.col("rule").isNotNull(), "refused").otherwise("staged"))
            .select(*LINE_COLUMNS, "category", "start_am", "end_am", "band"))


JUDGES = {"reviews": judged_reviews, "products": judged_products, "price_bands": judged_bands}


def load_files(lines: DataFrame, root: str) -> None:
    """Write all lines below ``root``, apart by outcome, and then list their files as loaded."""
    spark, load_id = lines.sparkSession, f"load{time.time_ns():020d}"
    outcomes = None
    for kind, judge in JUDGES.items():
        rows = judge(lines)
        path = f"{root}/{kind}/load_id={load_id}"
        rows.write.partitionBy("outcome").parquet(path)
        written = spark.read.schema(rows.schema).parquet(path).select("source_file", "outcome")
        outcomes = written if outcomes is None else outcomes.unionByName(written)
    count = lambda outcome: F.count(F.when(F.col("outcome") == outcome, 1)).alias(outcome)
    # Files without a line to load are listed too.
    (outcomes.unionByName(lines.select("source_file", F.lit(None).cast("string").alias("outcome")).distinct())
     .groupBy("source_file").agg(F.count("outcome").alias("lines"), *map(count, ("malformed", "refused", "staged")))
     .withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(f"{root}/files"))


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The latest load of every file, with its line counts."""
    counts = ["lines", "malformed", "refused", "staged"]
    return (spark.read.parquet(f"{root}/files").groupBy("source_file")
            .agg(F.max(F.struct("load_id", *counts)).alias("last"))
            .select("source_file", *[f"last.{c}" for c in counts], "last.load_id"))


def loaded_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The lines of one kind as each file's latest load wrote them; filter on ``outcome`` for the staged ones."""
    return spark.read.parquet(f"{root}/{kind}").join(
        loaded_files(spark, root).select("source_file", "load_id"), ["source_file", "load_id"], "left_semi")


def load_landed_files(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Load delivered text files and return, per file, how many lines were malformed, refused and staged."""
    apply_runtime_conf(spark)
    root = root or scratch_dir(spark, "landed")
    load_files(spark.read.parquet(f"{feed_dir}/landed_lines.parquet"), root)
    return loaded_files(spark, root).drop("load_id")


def quarantine_landed_lines(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Write every line that breaks a rule, with the rule, so that it can be mended and sent again."""
    apply_runtime_conf(spark)
    target = target or f"{scratch_dir(spark, 'quarantine')}/lines"
    lines = spark.read.parquet(f"{feed_dir}/landed_lines.parquet")
    kinds = [judge(lines).where(F.col("rule").isNotNull()).select("source_file", "line_no", "line", "rule")
             for judge in JUDGES.values()]
    reduce(DataFrame.unionByName, kinds).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# -- reference SQL (DuckDB, over the landed lines) ---------------------------------------

JUDGED_SQL = """
l AS (SELECT source_file, line_no, line, timezone('UTC', delivered_at) AS landed, split_part(source_file, '/', 1) AS kind FROM landed_lines
      WHERE trim(line) <> '' AND NOT (source_file LIKE 'price_bands/%' AND line_no = 1)),
j AS (SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
      FROM l WHERE kind <> 'price_bands'),
f AS (SELECT *, doc IS NULL OR list_has_any(['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'],
                [json_type(doc, '$.overall'), json_type(doc, '$.unixReviewTime'), json_type(doc, '$.price')]) AS bad,
             doc->>'$.asin' AS asin, doc->>'$.reviewerID' AS reviewer, doc->>'$.reviewerName' AS name,
             doc->>'$.categories[0][0]' AS category, TRY_CAST(doc->>'$.overall' AS DOUBLE) AS overall,
             TRY_CAST(doc->>'$.price' AS DOUBLE) AS price FROM j),
r AS (SELECT *, asin IS NULL OR (kind = 'reviews' AND reviewer IS NULL) AS no_id,
             COALESCE(length(asin) > 15, false) OR (kind = 'reviews' AND (COALESCE(length(reviewer) > 30, false)
               OR COALESCE(length(name) > 70, false))) OR (kind = 'products' AND COALESCE(length(category) > 50, false))
               AS long,
             CASE kind WHEN 'reviews' THEN COALESCE(round_even(overall, 0) NOT BETWEEN -32768 AND 32767, false)
                       ELSE COALESCE(abs(price) >= 9999999.995, false) END AS wide FROM f),
b0 AS (SELECT *, string_split(line, '|') AS s FROM l WHERE kind = 'price_bands'),
b1 AS (SELECT *, len(s) <> 4 OR (s[2] <> '' AND TRY_CAST(s[2] AS DOUBLE) IS NULL)
               OR (s[3] <> '' AND TRY_CAST(s[3] AS DOUBLE) IS NULL) AS bad,
             (s[2] <> '' AND TRY_CAST(s[2] AS DECIMAL(9,2)) IS NULL)
               OR (s[3] <> '' AND TRY_CAST(s[3] AS DECIMAL(9,2)) IS NULL) AS wide FROM b0),
b2 AS (SELECT *, NOT bad AND count(*) FILTER (WHERE NOT bad)
               OVER (PARTITION BY source_file, trim(s[1]), trim(s[4])) > 1 AS again,
             COALESCE(TRY_CAST(s[2] AS DOUBLE) > TRY_CAST(s[3] AS DOUBLE), false) AS inverted FROM b1),
judged AS (
  SELECT source_file, line_no, line, CASE WHEN bad THEN 'malformed' WHEN no_id THEN 'null_id' WHEN long THEN 'too_long'
           WHEN wide THEN 'out_of_range' END AS rule,
         CASE WHEN bad THEN 'malformed' WHEN long OR wide OR (kind = 'products' AND no_id) THEN 'refused'
              ELSE 'staged' END AS outcome FROM r
  UNION ALL
  SELECT source_file, line_no, line, CASE WHEN bad THEN 'malformed' WHEN again THEN 'repeated_key'
           WHEN inverted THEN 'inverted' WHEN wide THEN 'out_of_range' END,
         CASE WHEN bad THEN 'malformed' WHEN inverted OR wide OR bool_or(bad OR again) OVER (PARTITION BY source_file)
              THEN 'refused' ELSE 'staged' END FROM b2)"""

LANDED_FILES_SQL = f"""
WITH {JUDGED_SQL}
SELECT source_file, count(outcome) AS lines, count(*) FILTER (WHERE outcome = 'malformed') AS malformed,
       count(*) FILTER (WHERE outcome = 'refused') AS refused, count(*) FILTER (WHERE outcome = 'staged') AS staged
FROM (SELECT DISTINCT source_file FROM landed_lines) LEFT JOIN judged USING (source_file) GROUP BY source_file
"""

QUARANTINED_LINES_SQL = f"""
WITH {JUDGED_SQL} SELECT source_file, line_no, line, rule FROM judged WHERE rule IS NOT NULL
"""
