"""Importance resampling against a plain version that hashes every run of words. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm import resampling


def features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force(rows: list[tuple], target: list[str]) -> set[tuple]:
    found = [(i, features(t), t) for i, t in rows]
    here, there = Counter(b for _, f, _ in found for b in f), Counter(b for t in target for b in features(t))
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * (here.total() + 10_000) / ((here[b] + 1) * (there.total() + 10_000))))
    out = []
    for i, f, _ in found:
        weight, score = sum(map(gain, f)), None
        if i is not None:
            share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
            score = weight + math.floor(-1000 * math.log(-math.log(share)))
        out.append((i, len(f), weight, score))
    # Three features less than three times the number of words, from three words on.
    able = sorted((-s, i) for i, n, _, s in out if s is not None and (n + 3) / 3 >= 20)
    rank = {i: k + 1 for k, (_, i) in enumerate(able[:20 * len(able) // 100])}
    return {(i, n, w, s, rank.get(i)) for i, n, w, s in out}


def test_draw_equals_plain_rules(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "déjà", "日本", "UPPER", "a-b", "x" * 300, "nbsp inside"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    rows += [(1000, None), (1001, ""), (1002, "one"), (1003, "one, two"), (1004, "!?"), (None, "a row without an id " * 9),
             (1005, "long text " * 40_000), (1006, " ".join(["y" * 70_000] * 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("part", F.lit(1))
    target = spark.createDataFrame([(t,) for t in ("w1 w2 w3 w4", None, "w1 w2 déjà")], "text string")
    found = resampling.importance(docs, target, percent=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, ["w1 w2 w3 w4", "w1 w2 déjà"])
    drawn = resampling.resampled(docs, target, percent=20)
    assert drawn.columns == docs.columns and drawn.count() == found.where("rank is not null").count() > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert resampling.importance(docs.where("false"), docs).count() == 0
    assert resampling.importance(docs, docs.where("false")).first()["rank"] is None


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(7, "the same words again " * 6)] * 40, "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.importance(docs, docs, percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 21))
