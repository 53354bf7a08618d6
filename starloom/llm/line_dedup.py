"""Removal of lines that many documents share, with an index that can grow and shrink.

The index keeps exact references (which document holds which line) and, for each
shard of lines, a cuckoo filter. A new batch asks the filters first: lines they
don't know are new for certain, so only the others look up exact counts.
Documents can be taken back: a line leaves its filter with its last reference.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import fields_of, map_texts, stored, utf8

MIN_CHARS = 20
MIN_DOCS = 3
# An index has at least SHARDS shards, and more as it grows: one for every LINES_PER_SHARD lines that it was given.
SHARDS = 64
LINES_PER_SHARD = 1_000_000
# A whole table goes into the index in this many parts, so that the filters of the first spare the others exact counts.
PARTS = 2
SLOTS = 4


class CuckooFilter:
    """A set of 64-bit line keys as 16-bit marks, which allows deletion; it never misses a member."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, SLOTS)

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with room for twice the given distinct keys."""
        buckets = 1 << max(4, int(len(keys) * 2 // SLOTS).bit_length())
        while True:
            new = cls(np.zeros(buckets * SLOTS, np.uint16))
            if new.add(keys):
                return new
            buckets *= 2

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return mark, (keys & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995) & (len(self.cells) - 1))

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys; False if the filter is too full, and must be built anew."""
        mark, bucket = self.places(keys)
        for turn in range(500):
            if not len(mark):
                return True
            if turn % 2:  # the second choice of those that found no room
                bucket = self.other(mark, bucket)
            _, first = np.unique(bucket, return_index=True)  # one newcomer a bucket at a time
            free = self.cells[bucket[first]] == 0
            fits = free.any(axis=1)
            done = first[fits]
            self.cells[bucket[done], free[fits].argmax(axis=1)] = mark[done]
            if turn > 8:  # full buckets give up a resident for the newcomer
                full = first[~fits]
                slot = (turn + full) % SLOTS
                out = self.cells[bucket[full], slot].copy()
                self.cells[bucket[full], slot] = mark[full]
                mark[full] = out
            left = np.ones(len(mark), bool)
            left[done] = False
            mark, bucket = mark[left], bucket[left]
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, bucket = self.places(keys)
        return ((self.cells[bucket] == mark[:, None]) | (self.cells[self.other(mark, bucket)] == mark[:, None])).any(axis=1)

    def remove(self, keys: np.ndarray) -> None:
        """Delete keys that were inserted before."""
        for mark, bucket in zip(*self.places(keys), strict=True):
            for place in (bucket, self.other(np.array([mark]), np.array([bucket]))[0]):
                slot = np.flatnonzero(self.cells[place] == mark)
                if len(slot):
                    self.cells[place, slot[0]] = 0
                    break


def line_key(line: bytes) -> bytes | None:
    """Digest of a line without outer white space and with A-Z in lower case; None if it is short."""
    line = line.strip()
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def shard_of(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def shards_for(lines: int) -> int:
    return max(SHARDS, -(-lines // LINES_PER_SHARD))


def references(docs: DataFrame) -> DataFrame:
    """One row per document and distinct line of it that is long enough."""
    def make():
        return lambda texts: [[b"".join({k for line in (t or b"").split(b"\n") if (k := line_key(line))}) for t in texts]]

    # A document's keys travel as one value and are cut apart in the plan.
    cut = "transform(sequence(0, length(found) div 16 - 1), i -> substring(found, int(i) * 16 + 1, 16))"
    return (map_texts(docs.where("doc_id is not null").select("doc_id", utf8()), make, "found binary")
            .where("length(found) > 0").select("doc_id", F.explode(F.expr(cut)).alias("key")))


@dataclass
class LineIndex:
    """references (key, doc_id), counts (key, n_docs, keeper), one filter for each shard, and the number of shards."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark) -> LineIndex:
        return cls(spark.createDataFrame([], "doc_id long, key binary"),
                   spark.createDataFrame([], "key binary, n_docs long, keeper long"),
                   spark.createDataFrame([], "shard int, cells binary"), SHARDS)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents. Each row of docs counts as a document."""
        return self.with_references(stored(references(docs), "references"))

    def with_references(self, new: DataFrame) -> LineIndex:
        """The index with the lines of more documents, as references() lists them."""
        shards = shards_for(self.references.count() + new.count())
        if self.is_empty():
            self = replace(self, shards=shards)
        elif shards > 2 * self.shards:
            self = self.resharded(shards)
        batch = new.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))

        def ask(lines: pa.Table, known: pa.Table) -> pa.Table:
            keys = np.frombuffer(b"".join(lines["key"].to_pylist()), np.uint64)[::2]
            if known.num_rows:
                held = CuckooFilter(np.frombuffer(known["cells"][0].as_py(), np.uint16).copy())
                seen = held.contains(keys)
                if not held.add(np.unique(keys[~seen])):
                    held = None
            else:
                seen, held = np.zeros(len(keys), bool), CuckooFilter.holding(np.unique(keys))
            out = lines.select(["key", "n_docs", "keeper"]).append_column("seen", pa.array(seen))
            shard = pa.array([(lines if lines.num_rows else known)["shard"][0].as_py()], pa.int32())
            row = {"key": pa.array([None], pa.binary()), "n_docs": pa.array([None], pa.int64()), "keeper": pa.array(
                [None], pa.int64()), "seen": pa.array([held is None])}
            cells = pa.array([None] * out.num_rows, pa.binary())
            out = out.append_column("shard", pa.array([None] * out.num_rows, pa.int32())).append_column("cells", cells)
            return pa.concat_tables([out, pa.table(row | {"shard": shard, "cells": pa.array(
                [held.cells.tobytes() if held else None], pa.binary())})])

        asked = stored(batch.withColumn("shard", shard_of(self.shards)).groupBy("shard").cogroup(self.filters.groupBy("shard"))
                       .applyInArrow(ask, "key binary, n_docs long, keeper long, seen boolean, shard int, cells binary"),
                       "asked")
        lines = asked.where("key is not null")
        merged = (lines.where("seen").select("key", "n_docs", "keeper").unionByName(self.counts)
                  .groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")))
        if self.is_empty():
            merged = lines.select("key", "n_docs", "keeper")
        else:
            merged = merged.unionByName(lines.where("not seen").select("key", "n_docs", "keeper"))
        filters = asked.where("shard is not null").select("shard", "cells")
        if self.is_empty():
            return replace(self, references=self.references.unionByName(new), counts=merged, filters=filters)

        def admit(missed: pa.Table, known: pa.Table) -> pa.Table:
            cells = known["cells"][0].as_py()
            if cells and missed.num_rows:
                held = CuckooFilter(np.frombuffer(cells, np.uint16).copy())
                keys = np.unique(np.frombuffer(b"".join(missed["key"].to_pylist()), np.uint64)[::2])
                cells = held.cells.tobytes() if held.add(keys) else None
            return pa.table({"shard": known["shard"][:1], "cells": pa.array([cells], pa.binary())})

        # A new line that shares the mark of another looks known. It needs a mark of its own, to outlast the other.
        missed = lines.where("seen").join(self.counts, "key", "left_anti").select("key", shard_of(self.shards).alias("shard"))
        filters = stored(missed.groupBy("shard").cogroup(filters.groupBy("shard"))
                         .applyInArrow(admit, "shard int, cells binary"), "filters")
        index = LineIndex(self.references.unionByName(new), merged, filters.where("cells is not null"), self.shards)
        return index.refilled(filters.where("cells is null").select("shard"))

    def is_empty(self) -> bool:
        return self.filters.isEmpty()

    def resharded(self, shards: int) -> LineIndex:
        """The same index dealt over another number of shards."""
        bare = replace(self, filters=self.filters.limit(0), shards=shards)
        return bare.refilled(self.counts.select(shard_of(shards).alias("shard")).distinct())

    def refilled(self, shards: DataFrame) -> LineIndex:
        """Build the filters of some shards anew, and larger, from the exact counts."""
        def build(lines: pa.Table) -> pa.Table:
            keys = np.unique(np.frombuffer(b"".join(lines["key"].to_pylist()), np.uint64)[::2])
            return pa.table({"shard": lines["shard"][:1], "cells": pa.array(
                [CuckooFilter.holding(keys).cells.tobytes()], pa.binary())})

        counts = stored(self.counts, "counts")
        built = (counts.select("key", shard_of(self.shards).alias("shard")).join(shards, "shard", "left_semi")
                 .groupBy("shard").applyInArrow(build, "shard int, cells binary"))
        return replace(self, counts=counts, filters=stored(self.filters.unionByName(built), "filters"))

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index as if the documents in doc_ids had never been inserted."""
        gone = self.references.join(doc_ids, "doc_id", "left_semi").select("key").distinct()
        left = stored(self.references.join(doc_ids, "doc_id", "left_anti"), "references")
        touched = (left.join(gone, "key", "left_semi").groupBy("key")
                   .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")))
        counts = stored(self.counts.join(gone, "key", "left_anti").unionByName(touched), "counts")
        dead = gone.join(touched, "key", "left_anti").withColumn("shard", shard_of(self.shards))

        def drop(lines: pa.Table, known: pa.Table) -> pa.Table:
            held = CuckooFilter(np.frombuffer(known["cells"][0].as_py(), np.uint16).copy())
            if lines.num_rows:
                held.remove(np.unique(np.frombuffer(b"".join(lines["key"].to_pylist()), np.uint64)[::2]))
            return pa.table({"shard": known["shard"][:1], "cells": pa.array([held.cells.tobytes()], pa.binary())})

        filters = dead.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(drop, "shard int, cells binary")
        return LineIndex(left, counts, stored(filters, "filters"), self.shards)

    def repeats(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """Per document, the keys of the lines that it loses, joined: all but the keeper lose a shared line."""
        shared = self.counts.where(F.col("n_docs") >= min_docs).select("key", "keeper")
        return (self.references.join(shared, "key").where("doc_id < keeper")
                .groupBy("doc_id").agg(F.collect_list("key").alias("lost")))


def without_repeats(docs: DataFrame, index: LineIndex) -> DataFrame:
    """docs without the lines that other documents keep: (source, text, n_lines, n_dropped).

    source holds the row's other columns. Lines that stay are unchanged. A null
    or empty text is one empty line. Rows that repeat a doc_id get the same
    decisions; a row without a doc_id keeps all its lines.
    """
    def make():
        def work(rows: list) -> list:
            texts, counts, dropped = [], [], []
            for row in rows:
                size = int.from_bytes(row[:4], "big")
                lost, text = row[4:4 + size], row[4 + size:]
                lines = text.split(b"\n")
                if size:
                    keys = {lost[i:i + 16] for i in range(0, size, 16)}
                    kept = [line for line in lines if line_key(line) not in keys]
                else:
                    kept = lines
                texts.append(b"\n".join(kept))
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            return [texts, counts, dropped]
        return work

    lost = F.coalesce(F.expr("aggregate(lost, cast('' as binary), (all, key) -> concat(all, key))"), F.lit(b""))
    size = F.unhex(F.lpad(F.hex(F.length("lost")), 8, "0"))
    source = F.struct(*fields_of(docs, "text")).alias("source")
    rows = (docs.select("doc_id", source, utf8()).join(index.repeats(), "doc_id", "left").withColumn("lost", lost)
            .select("source", F.concat(size, F.col("lost"), F.coalesce("text", F.lit(b""))).alias("row")))
    return (map_texts(rows, make, "kept binary, n_lines long, n_dropped long")
            .select("source", F.col("kept").cast("string").alias("text"), "n_lines", "n_dropped"))


def deduplicated_lines(docs: DataFrame) -> DataFrame:
    """Drop lines that at least MIN_DOCS of these documents share from all but the largest doc_id."""
    lines = stored(references(docs), "references")
    index = LineIndex.empty(docs.sparkSession)
    for part in range(PARTS):
        index = index.with_references(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == part))
    return without_repeats(docs, replace(index, references=lines))

