"""Documents that resemble a target collection, drawn by importance resampling.

Every run of one to three words falls into one of a fixed number of buckets, by
the CRC of its bytes. A document's weight compares how often its buckets occur in
the target and in the corpus; the draw adds Gumbel noise to it, so that likely
documents come first without shutting out the others.

A document is scanned once, as its words joined by single spaces, and the running
CRC before and after every word is noted. Since the CRC is linear over GF(2), the
CRC of any run of words follows from two of these values: the earlier one, shifted
past the run's bytes, is cancelled out of the later one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import map_texts, plain_words, stored, utf8

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
SEED = 42
# Words whose features are held at a time.
HELD_WORDS = 500_000


def shift_tables(count: int = 40) -> np.ndarray:
    """For 1, 2, 4, ... bytes: what passing so many zero bytes makes of each byte of a CRC."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    crc = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    tables = [step[crc & 255] ^ (crc >> 8)]
    while len(tables) < count:
        tables.append(passed(tables[-1], tables[-1]))
    return np.array(tables)


def passed(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """CRCs after the zero bytes that a table stands for."""
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


SHIFTS = shift_tables()


def shifted(crc: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRCs after as many zero bytes as sizes says."""
    crc = crc.copy()
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        here = np.flatnonzero(sizes >> bit & 1)
        crc[here] = passed(SHIFTS[bit], crc[here])
    return crc


class RunningCrcs:
    """The CRC and length of each document's text before and after every word."""

    def __init__(self):
        self.before: list[int] = []
        self.after: list[int] = []
        self.sizes: list[int] = []
        self.owner: list[int] = []

    def add(self, owner: int, words: list[bytes]) -> None:
        crc, crc32, before, after = 0, zlib.crc32, self.before, self.after
        for word in words:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
        self.sizes += map(len, words)
        self.owner += [owner] * len(words)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The document and the bucket of every run of words, by length of run."""
        before, after = np.array(self.before, np.uint32), np.array(self.after, np.uint32)
        sizes, owner = np.array(self.sizes, np.int64), np.array(self.owner, np.int64)
        end = np.cumsum(sizes + 1) - 1
        for more in range(min(LONGEST_RUN, len(owner))):
            count = len(owner) - more
            first = np.flatnonzero(owner[:count] == owner[more:])
            last = first + more
            crc = after[last] ^ shifted(before[first], end[last] - end[first] + sizes[first])
            yield owner[first], (crc % np.uint32(BUCKETS)).astype(np.int64)


def grouped(texts: list) -> Iterator[tuple[RunningCrcs, list[int]]]:
    """Running CRCs of texts, a bounded number of words (or one text) at a time, with each text's word count."""
    crcs, counts = RunningCrcs(), []
    for text in texts:
        words = plain_words(text)
        crcs.add(len(counts), words)
        counts.append(len(words))
        if len(crcs.owner) > HELD_WORDS:
            yield crcs, counts
            crcs, counts = RunningCrcs(), []
    yield crcs, counts


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for crcs, _ in grouped(batch.column(0).to_pylist()):
                for _, bucket in crcs.features():
                    total += np.bincount(bucket, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = docs.select(utf8()).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    # One row for each bucket at most, whatever the size of the corpus.
    for row in found.collect():
        counts[row.bucket] = row.n
    return counts


def gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """What one feature of each bucket adds to a document's weight, in thousandths."""
    here, there = bucket_counts(docs), bucket_counts(target)
    ratio = (there + 1) * (here.sum() + BUCKETS) / ((here + 1) * (there.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """Per row of docs: doc_id, n_words, n_features and weight, the sum of its features' gains."""
    def make():
        def work(texts: list) -> list:
            rows = []
            for crcs, words in grouped(texts):
                count, weight = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
                for owner, bucket in crcs.features():
                    # Sums of whole numbers, which stay exact.
                    np.add.at(weight, owner, gain[bucket])
                    count += np.bincount(owner, minlength=len(words))
                rows += zip(words, count.tolist(), weight.tolist(), strict=True)
            return list(map(list, zip(*rows, strict=True)))
        return work

    return map_texts(docs.select("doc_id", utf8()), make, "n_words long, n_features long, weight long")


def importance(docs: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """Weigh documents by their likeness to the target's texts and draw percent of them.

    Both tables have a column text. Returns per row of docs: doc_id, n_features,
    weight, score (the weight with the draw's noise, the same in every run) and
    rank, counted from 1, null for documents that aren't drawn. Only documents
    with a doc_id and LEAST_WORDS words take part; ties go to the smaller doc_id.
    A null or empty text has no feature and weight 0. Rows that repeat a doc_id
    are weighed and drawn one by one.
    """
    share = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
             .cast("long") + 0.5) / 2**32
    noise = F.floor(-1000 * F.log(-F.log(share)))
    # Stored first, since sorting by ranges reads its input twice.
    scored = (stored(weighed(docs, gains(docs, target)), "weights").withColumn("score", F.col("weight") + noise)
              .withColumn("able", F.coalesce((F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull(), F.lit(False))))
    order = [F.desc("able"), F.desc("score"), F.asc("doc_id")]
    # Sorted ranges are numbered each on its own; only their sizes are added up in one place.
    ranges = stored(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "scores")
    sizes = ranges.groupBy("part").agg(F.count("*").alias("n"), F.count_if("able").alias("able_here"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sizes.select("part", before.alias("before"),
                          F.floor(F.sum("able_here").over(whole) * percent / 100).alias("drawn"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (ranges.join(F.broadcast(starts), "part").withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score",
                    F.when(F.col("able") & (F.col("place") <= F.col("drawn")), F.col("place")).alias("rank")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """The documents that are drawn, all columns kept."""
    return docs.join(importance(docs, target, percent).where("rank is not null").select("doc_id"), "doc_id", "left_semi")
