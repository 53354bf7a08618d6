"""Relational building blocks shared by the loads.

* ``pick_greatest`` - one winning row per key, as an aggregate. Aggregates
  combine map-side before the shuffle, so a hot key (one product holds about a
  tenth of all reviews) never funnels its raw rows into a single task the way
  a ``row_number`` window over that key would.
* ``dense_sequence`` - gap-free surrogate ids in a global order without a
  single-partition window over the rows: only the per-group counts (one row
  per load date or file) are ordered globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_greatest(df: DataFrame, keys: Sequence[str], rank: Sequence[Column],
                  carry: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the row whose ``rank`` tuple is greatest.

    ``rank`` is compared left to right; NULL compares below every value, so a
    plain column gives "greatest first, NULLs last". Negate a number for
    "smallest first". ``carry`` columns are copied from the winning row; they
    also break any remaining tie, so the pick is deterministic.
    ``extra_aggs`` are further aggregates over all rows of the key.
    """
    rank_fields = [r.alias(f"_r{i}") for i, r in enumerate(rank)]
    winner = F.max(F.struct(*rank_fields, *[F.col(c).alias(c) for c in carry])).alias("_win")
    out = df.groupBy(*keys).agg(winner, *extra_aggs)
    return out.select(*keys, *[F.col(f"_win.{c}").alias(c) for c in carry],
                      *[c for c in out.columns if c not in set(keys) | {"_win"}])


def earliest(ts_col: str) -> Column:
    """Rank expression that makes the earliest timestamp the greatest."""
    return -F.unix_micros(F.col(ts_col))


def dense_sequence(df: DataFrame, group_col: str, order: Sequence[Column],
                   id_col: str, offset: Column | int = 0) -> DataFrame:
    """Number rows 1, 2, 3, ... ordered by ``group_col`` and then ``order``.

    ids = offset + rows in earlier groups + row number within the group. The
    row-number window is partitioned by group, and the only global ordering is
    over the per-group counts (one row per group), so no task ever has to hold
    all rows. Groups are load dates or delivered files, a bounded calendar.
    """
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        group_col,
        F.coalesce(F.sum("_n").over(Window.orderBy(group_col)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    numbered = df.withColumn("_rn", F.row_number().over(Window.partitionBy(group_col).orderBy(*order)))
    return (numbered.join(before, group_col)
            .withColumn(id_col, (base + F.col("_before") + F.col("_rn")).cast("int"))
            .drop("_before", "_rn"))
