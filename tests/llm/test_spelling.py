"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_variants_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abiq") for _ in range(rng.randint(1, 6))): rng.choice([3, 4, 6, 8, 16, 40]) for _ in range(500)}
    # Letters that share a symbol, repeated letters, one very long word, and characters beyond Latin.
    counts |= {"x" * 3000: 9, "x" * 2999: 3, "x" * 1500 + "y" + "x" * 1500: 4, "Ærøé": 5, "ærøé": 20, "ærøéé": 3, "日本語": 4, "日本": 9}
    words = spark.createDataFrame([*counts.items(), (None, 7), ("", 9)], "word string, n long")
    found = spelling.spelling_variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == brute_force(counts)
    assert spelling.spelling_variants(words.where("false")).count() == 0


def test_vocabulary_reads_whole_texts(spark):
    texts = ["Word wörd word-WORD words", None, "", "filler " * 40_000 + "words words", "short of five: four four four", "x1Words"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("word", F.lit(1))
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {tuple(r) for r in spelling.vocabulary(docs).collect()} == {(w, n) for w, n in runs.items() if len(w) >= 5 and n >= 3}
    assert spelling.vocabulary(docs.where("false")).count() == 0
