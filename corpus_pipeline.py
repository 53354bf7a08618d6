"""From raw documents to packed training sequences.

The stages run one after the other. Each gets what its predecessor kept, and its
result is written to the cluster's shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, language, line_dedup, near_duplicates, packing, personal_data
from starloom.llm.tables import fields_of, quoted, stored

# A document without a language that explains this share of its words is noise.
LEAST_SCORE = 0.3
# The score only weighs the known languages against each other. Random letters have less than this share of known
# affixes, letter groups and words (at most 0.3), and documents in a known language have more (at least 0.65).
LEAST_KNOWN = 0.5


def measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Bring n_chars in line with the changed text, and the columns in their order."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*map(quoted, columns))


def keep_languages(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Drop documents that are in no known language; if none is known, those without a letter."""
    model = language.fit_on(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns travel as one, whatever their names are.
    rows = docs.select(F.struct(*fields_of(docs, "text")).alias("row"), "text")
    return (language.identified(rows, model, keep=True)
            .where(F.col("lang_pred") != language.UNKNOWN).where(F.col("score") >= LEAST_SCORE)
            .where(F.col("known") >= LEAST_KNOWN).select("row.*", "text").select(*fields_of(docs)))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Leave each line that many documents share to one of them."""
    return measured(line_dedup.deduplicated_lines(docs).select("source.*", "text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*fields_of(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return measured(personal_data.redacted(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, feed_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences."""
    return packing.pack(docs, bpe.vocabulary_path())


STAGES = [
    ("language", keep_languages),
    ("lines", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{feed_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, feed_dir), name)
    return STAGES[-1][1](spark, docs, feed_dir)
