"""Product history, category tree and related products: loads in steps, and busy reviewers."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from starloom.plans import category_tree, product_history, warehouse
from starloom.plans.staging import stage_product_frame
from starloom.sources.feeds import Feeds
from tests.compare import assert_same

CUTOFFS = (dt.date(2013, 5, 1), dt.date(2013, 5, 1), dt.date(2016, 1, 1), None, None)


def test_history_loaded_in_steps_equals_one_load(spark, sf0001, tmp_path):
    layout = warehouse.Layout(str(tmp_path / "w"))
    layout.staged_frames["products"] = stage_product_frame(spark, sf0001)
    for until in CUTOFFS:
        product_history.run_product_history(spark, layout, until)
    assert len(warehouse.committed_runs(spark, layout, "PRODUCT_HISTORY")) == 3
    assert_same(warehouse.current_snapshot(spark, layout, "PRODUCT_HISTORY"), sf0001, product_history.PRODUCT_HISTORY_SQL)


def test_tree_loaded_in_steps_equals_one_load(spark, sf0001, tmp_path):
    layout = warehouse.Layout(str(tmp_path / "w"))
    for until in CUTOFFS:
        category_tree.run_category_tree(spark, layout, Feeds(spark, sf0001).products, until)
    tree = warehouse.current_snapshot(spark, layout, "CATEGORY_TREE").select(*category_tree.NODE_COLUMNS)
    assert_same(tree, sf0001, category_tree.CATEGORY_TREE_SQL)
