"""Repeated test passages against a search for every window. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import decontamination


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text: str | None, tests: list[tuple], window: int) -> tuple:
    words = words_of(text)
    hit, items, longest = set(), set(), 0
    for item, passage in tests:
        parts = words_of(passage)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if parts else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == parts[i:i + size]:
                    more = size
                    while i + more < len(parts) and j + more < len(words) and parts[i + more] == words[j + more]:
                        more += 1
                    hit.update(range(j, j + size))
                    longest = max(longest, more)
                    items.add(str(item))
    return len(words), len(hit), sorted(items), longest


ODD = [None, "", "!", "one", "ab ba ab", "b " * 60, "a" * 5000]


@pytest.mark.parametrize("in_passes", [False, True])
def test_contamination_equals_search_for_every_window(spark, monkeypatch, in_passes):
    if in_passes:
        monkeypatch.setattr(decontamination, "PASS_CHARS", 300)
        monkeypatch.setattr(decontamination, "PLACES", 7)
        monkeypatch.setattr(decontamination, "SHARD_WORDS", 100)
    rng = random.Random(3)
    text = lambda most: " ".join(rng.choice(["a", "b", "B,", "é", "new\n"]) for _ in range(rng.randint(0, most)))
    tests = [(i, text(14)) for i in range(40)] + [(100, "ab ba ab ba"), (100, "b b b b b b b b"), (101, "b b b b b b b b"), (102, None), (103, "one")]
    rows = [(i, t) for i, t in enumerate(ODD + [text(80) for _ in range(60)])] + [(3, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("items0", F.lit(1)).withColumn("item_id", F.lit(2))
    table = spark.createDataFrame(tests, "item_id long, text string").withColumn("doc_id", F.lit(1))
    found = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination(docs, table, window=6).collect()}
    assert found == {i: brute_force(t, tests, 6) for i, t in rows}
    clean = decontamination.decontaminated(docs, table, window=6)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in rows if not brute_force(t, tests, 6)[1]}


def test_one_passage_in_long_text(spark):
    passage = " ".join(f"word{i}" for i in range(25))
    docs = spark.createDataFrame([(1, "filler " * 200_000 + passage + " filler" * 9), (2, passage[:40])], "doc_id long, text string")
    tests = spark.createDataFrame([("x", passage)], "item_id string, text string")
    found = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination(docs, tests).collect()}
    assert found == {1: (200_034, 25, ["x"], 25), 2: (len(passage[:40].split()), 0, [], 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert decontamination.contamination(docs.where("false"), tests).count() == 0
    assert [tuple(r) for r in decontamination.contamination(docs, tests.where("false")).collect()] == [(1, 2, 0, [], 0)]
