"""All stages of the corpus pipeline, one after the other. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import bpe, packing


def test_stages_keep_clean_documents(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    rng = random.Random(9)
    words = [w for r in table.where("lang = 'en'").limit(20).collect() for w in (r.text or "").split()]
    text = " ".join(rng.choice(words) for _ in range(150))
    odd = [(-1, text + " mail jo@example.com", "en"), (-2, text, "en"), (-3, None, "en"), (-4, "", None), (-5, text, None),
           (None, " ".join(rng.choice(words) for _ in range(80)), None), (-6, " ".join(rng.choice(words) for _ in range(60_000)), "en")]
    docs = (table.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
            .withColumn("n_chars", F.length("text").cast("long")).withColumn("my-col", F.lit(1))
            .withColumn("a.b", F.struct(F.lit(2).alias("in-side"))).withColumn("score", F.lit("kept")).withColumn("row", F.lit(None).cast("string")))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
        assert docs.columns == columns
    left = {r.doc_id: r for r in docs.collect()}
    assert {-3, -4}.isdisjoint(left) and {None, -6} <= set(left)
    # Of three near copies one stays, with its address hidden.
    assert [left[i].text.endswith("mail <EMAIL>") or i != -1 for i in (-1, -2, -5) if i in left] == [True]
    assert all(r.n_chars == len(r.text) and r.score == "kept" and r["my-col"] == 1 for r in left.values())
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("of"))
    assert all(r.n == r.of for r in pieces.collect()) and pieces.count() == len(left)
    assert corpus_pipeline.STAGES[0][1](spark, docs.where("false"), "").count() == 0
    assert packing.pack(docs.where("false"), bpe.vocabulary_path()).count() == 0
