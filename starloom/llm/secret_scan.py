"""Secrets in texts, with weak candidates reported only beside their complementary parts.

Assignments, access identifiers and long hexadecimal strings count on their own.
A bare 40-character key or an endpoint address means little alone; it is reported
when the parts that would make it a usable credential lie within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order of reports: name, pattern, least length of the match (of its value for assignments).
STRONG = [("assign", ASSIGN, 6), ("access", r"AKIA[A-Z0-9]+", 20), ("hex", r"[0-9a-f]+", 24)]
WEAK = [("key", r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 40),
        # A host name is tried from its first letter only, which keeps long words linear.
        ("endpoint", r"https?://[A-Za-z0-9.:-]+|(?<![a-z0-9.-])[a-z0-9.-]+\.(?:amazonaws|googleapis)\.com", 8)]
# How far apart, in characters, the parts of one credential may lie.
SCOPE = 300


def candidates(text: Column, kind: int, name: str, pattern: str, least: int) -> Column:
    """All matches of a pattern with the length of the text before each, since the match before it."""
    # A run shorter than the least length can't match, and leaving it out changes no other match.
    pattern = pattern.replace("[0-9a-f]+", f"[0-9a-f]{{{least},}}")
    value = (lambda m: F.length(F.regexp_extract(m, pattern, 2))) if name == "assign" else F.length

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        return F.when(F.size(found) > 0, F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("turn"), F.length(x["gap"]).cast("long").alias("gap"),
            F.length(x["match"]).cast("long").alias("size"), (value(x["match"]) >= least).alias("valid"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(F.transform(F.array(found), placed)[0], F.array().cast(
        "array<struct<kind:int,turn:int,gap:bigint,size:bigint,valid:boolean>>"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per row of docs: an array of its spans (start, kind, end), sorted.

    Positions count characters, the end is exclusive. A null text has none.
    Rows that repeat a document are scanned on their own.
    """
    kinds = [*STRONG, *WEAK]
    found = F.concat(*[candidates(F.col("text"), k, *kind) for k, kind in enumerate(kinds)])
    each = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("row", "doc_id", F.explode_outer(found).alias("s"))
            .select("row", "doc_id", "s.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    placed = (each.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
              .withColumn("kind", F.when(F.col("valid"), F.col("kind"))))

    # The nearest part of each role before and after a span decides whether its scope holds one.
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "end").rowsBetween(1, Window.unboundedFollowing)
    number = {name: k for k, (name, _, _) in enumerate(kinds)}

    def gap(*names: str) -> Column:
        role = F.col("kind").isin([number[n] for n in names])
        return F.least(F.col("start") - F.max(F.when(role, F.col("end"))).over(before),
                       F.min(F.when(role, F.col("start"))).over(after) - F.col("end"))

    near = lambda *names: F.coalesce(gap(*names) <= SCOPE, F.lit(False))
    apart = F.coalesce(gap(*[name for name, _, _ in STRONG]) >= 0, F.lit(True))
    linked = (F.when(F.col("kind") == number["key"], near("access") & apart)
              .when(F.col("kind") == number["endpoint"], near("access") & near("assign", "hex", "key") & apart)
              .otherwise(F.col("kind").isNotNull()))
    return (placed.withColumn("linked", linked).groupBy("row", "doc_id")
            .agg(F.sort_array(F.collect_list(F.when(F.col("linked"), F.struct("start", "kind", "end")))).alias("spans"))
            .drop("row"))


def span_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(name) for name, _, _ in [*STRONG, *WEAK]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of docs: spans counted by kind, a digest of those that stand alone, and all as text.

    A null or empty text has no span; rows that repeat a document are reported each.
    """
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    return secret_spans(docs).select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, (name, _, _) in enumerate(STRONG)],
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
