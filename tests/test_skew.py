"""The hot-key split join equals a plain join, on rows built here with one very hot key."""

from __future__ import annotations

from starloom.operators.skew import hot_keys, join_splitting_hot_keys
from tests.compare import rows_of


def test_split_join_equals_plain_join(spark):
    # Made-up rows: key 'H' holds most of the big side, some keys are NULL or unknown.
    big = spark.createDataFrame([("H", i) for i in range(300)] + [(f"K{i % 7}", i) for i in range(50)]
                                + [(None, 1), ("UNKNOWN", 2)], "k string, v int")
    small = spark.createDataFrame([("H", "hot"), ("K1", "one"), ("K3", "three"), (None, "nothing")],
                                  "k string, name string")
    assert hot_keys(big, "k", 0.05) == ["H"]
    for how in ("left", "inner"):
        expected = rows_of(big.join(small, "k", how).collect())
        got = rows_of(join_splitting_hot_keys(big, small, "k", how, hot_share=0.05).select("k", "v", "name").collect())
        assert got == expected


def test_no_hot_key_falls_back_to_one_join(spark):
    big = spark.createDataFrame([(f"K{i}", i) for i in range(100)], "k string, v int")
    small = spark.createDataFrame([("K1", "a")], "k string, name string")
    assert hot_keys(big, "k", 0.05) == []
    assert join_splitting_hot_keys(big, small, "k", hot_share=0.05).count() == 100
