"""Properties of the versioned band dimension over random sequences of band files.

All category names, bands and bounds are generated for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.plans import bands

CATEGORY_SCHEMA = "category_id int, category_nm string, add_td timestamp, modified_td timestamp"
FEED_SCHEMA = ("category string, start_am decimal(9,2), end_am decimal(9,2), band string, "
               "source_file string, delivered_at timestamp")

line = st.tuples(st.sampled_from(["Tea", " Tea", "Art", "Toys ", "Unknown"]),
                 st.integers(0, 50), st.integers(0, 50), st.sampled_from(["A", "B", " C"]))
files = st.lists(st.lists(line, min_size=1, max_size=6), min_size=1, max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files)
def test_versions_are_consistent(spark, file_lines):
    cats = spark.createDataFrame([(1, "Tea", dt.datetime(2019, 1, 1, 23), dt.datetime(2019, 1, 1, 23)),
                                  (2, "Art", dt.datetime(2019, 1, 1, 23), dt.datetime(2019, 1, 1, 23)),
                                  (3, "Toys", dt.datetime(2019, 1, 1, 23), dt.datetime(2019, 1, 1, 23))],
                                 CATEGORY_SCHEMA)
    rows = []
    for i, lines in enumerate(file_lines):
        landed = dt.datetime(2020, 1 + i, 1, 3)
        rows += [(c, Decimal(lo), Decimal(hi), b, f"f{i}", landed) for c, lo, hi, b in lines]
    dim = bands.band_versions(spark.createDataFrame(rows, FEED_SCHEMA), cats).collect()
    by_key: dict = {}
    for r in dim:
        by_key.setdefault((r.price_bucket_nm, r.category_id), []).append(r)
    ids = {k: {r.price_bucket_id for r in v} for k, v in by_key.items()}
    # One id per key, ids dense from 1.
    assert all(len(v) == 1 for v in ids.values())
    assert sorted(next(iter(v)) for v in ids.values()) == list(range(1, len(ids) + 1))
    for versions in by_key.values():
        versions.sort(key=lambda r: r.effective_start_dt)
        # Exactly one active version, and it is the latest.
        assert [r.active_in for r in versions].count("Y") == 1 and versions[-1].active_in == "Y"
        # Validity intervals follow each other without overlap.
        for a, b in zip(versions, versions[1:]):
            assert a.effective_end_dt == b.effective_start_dt - dt.timedelta(days=1)
        # No accepted version was inverted.
        assert all(r.bucket_floor_am <= r.bucket_ceiling_am for r in versions)
