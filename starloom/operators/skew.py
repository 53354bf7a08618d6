"""Joins that split hot keys off before the shuffle.

One product can carry a large share of all reviews. Joining every review
with its product's row by a plain shuffle join would send all of that
product's reviews to one task. Here the keys holding at least ``hot_share``
of the large side's rows are found first (per-key counts are combined
map-side, and at most ``1 / hot_share`` keys can qualify, so the list the
driver receives is bounded). Rows with a hot key are joined against a
broadcast of the small side's rows for those keys only; all other rows take
the ordinary shuffle join. Nothing is dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01


def hot_keys(big: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> list:
    """Keys holding at least ``hot_share`` of ``big``'s rows (at most 1 / hot_share of them)."""
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = big.count()
    if total == 0:
        return []
    top = counts.orderBy(F.desc("_n")).limit(int(1 / hot_share)).collect()
    return [r[key] for r in top if r["_n"] >= hot_share * total]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                            hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined by broadcast.

    ``small`` must hold at most one row per key (a lookup), which bounds the
    broadcast side to the number of hot keys.
    """
    hot = hot_keys(big, key, hot_share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    rest = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(rest)
