"""Table constraints as data: count the rows breaking each rule.

A relational target would reject such rows on insert (primary keys, NOT
NULL, column lengths). Here the rules are counted in one pass plus one
grouped pass for the key, so a load can refuse a batch, or report it,
before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def constraint_violations(df: DataFrame, row_rules: Sequence[tuple[str, Column]],
                          key: Sequence[Column] = (), key_rule: str = "duplicate_key") -> DataFrame:
    """One row per rule: (rule, violations), rules with no violations included.

    ``row_rules`` are (name, condition) pairs counted per row (a NULL
    condition counts as kept). ``key`` columns, when given, add ``key_rule``:
    rows minus distinct keys among rows whose key columns are all non-NULL.
    """
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"_v{i}") for i, (_, cond) in enumerate(row_rules)])
    # One row of counts turned into one row per rule, so the input is scanned once for all of them.
    out = counts.select(F.inline(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_v{i}").alias("violations"))
                                           for i, (name, _) in enumerate(row_rules)])))
    if key:
        complete = F.lit(True)
        for k in key:
            complete = complete & k.isNotNull()
        dup = (df.where(complete).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations"))
               .select(F.lit(key_rule).alias("rule"), "violations"))
        out = out.unionByName(dup)
    return out
