"""Nearest vectors by inner product, through a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random
direction. A query walks all trees at once through one shared priority queue, so
the most promising leaves of any tree come first, and the vectors in the leaves
it reaches are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored

TREES = 4
LEAF_ROWS = 512
# The trees' medians are fitted on at most this many vectors; every vector is indexed.
SAMPLE_ROWS = 50_000
# Leaves that a query opens, as a multiple of the leaves of one tree. Raise it for recall, lower it for speed.
OPENED = 1.5
# Vectors and queries that meet in one task.
BLOCK_ROWS = 16_000
BLOCK_QUERIES = 2_000
# Queries whose inner products with a block of vectors are computed at once, and held at a time.
PRODUCT_QUERIES = 32


def matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


@dataclass
class Forest:
    """planes[t][k] and cuts[t][k]: direction and median of node k, counted level by level."""

    planes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, depth: int) -> Forest:
        rng = np.random.default_rng(11)
        planes = rng.normal(size=(TREES, 2**depth - 1, rows.shape[1])).astype(np.float32)
        cuts = np.zeros((TREES, 2**depth - 1), np.float32)
        for t in range(TREES):
            todo = [(0, np.arange(len(rows)))]
            while todo:
                k, here = todo.pop()
                if k >= 2**depth - 1 or not len(here):
                    continue
                side = rows[here] @ planes[t, k]
                cuts[t, k] = np.median(side)
                todo += [(2 * k + 1, here[side <= cuts[t, k]]), (2 * k + 2, here[side > cuts[t, k]])]
        return cls(planes, cuts)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row in each tree, numbered through all trees."""
        inner = self.cuts.shape[1]
        out = np.zeros((len(rows), TREES), np.int32)
        for t in range(TREES):
            k = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                k = 2 * k + 1 + (np.einsum("ij,ij->i", rows, self.planes[t, k]) > self.cuts[t, k])
            out[:, t] = k - inner + t * (inner + 1)
        return out

    def search(self, query: np.ndarray, opened: int) -> list[int]:
        """The leaves closest to a query over all trees, by how far it lies beyond the cuts on the way."""
        inner = self.cuts.shape[1]
        sides = np.einsum("tkd,d->tk", self.planes, query) - self.cuts
        queue, found = [(0.0, t, 0) for t in range(TREES)], []
        while queue and len(found) < opened:
            far, t, k = heapq.heappop(queue)
            while k < inner:
                side = float(sides[t, k])
                heapq.heappush(queue, (far + side * side, t, 2 * k + 1 + (side <= 0)))
                k = 2 * k + 1 + (side > 0)
            found.append(k - inner + t * (inner + 1))
        return found


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared: finite, not zero, of the usual length."""
    plain = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and vector is not null and size(vector) > 0 and exists(vector, x -> x <> 0) "
        "and forall(vector, x -> x is not null and abs(x) < double('Infinity'))")
    usual = plain.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return plain.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """For every query, the count vectors with the largest inner product among those found.

    Both tables have vec_id and embedding; a vector isn't its own neighbour.
    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id.
    Rows without a usable vector take no part; without any, the result is empty.
    """
    kind = "query_id long, vec_id long, score double"
    rows = stored(usable(vectors), "vectors")
    total = rows.count()
    ordered = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, SAMPLE_ROWS / total)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toArrow()
    sample = sample if sample.num_rows else rows.select("vector").limit(1).toArrow()
    depth = max(0, min(int(np.ceil(np.log2(total / LEAF_ROWS))), int(np.log2(sample.num_rows))))
    forest = Forest.fit(matrix(sample["vector"].combine_chunks(), np.float32), depth)
    opened = int(np.ceil(OPENED * 2**depth))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column("vector"), np.float32))
            yield batch.append_column("leaves", pa.array(list(leaves), pa.list_(pa.int32())))

    def sought(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [forest.search(q, opened) for q in matrix(batch.column("vector"), np.float32)]
            yield batch.append_column("leaves", pa.array(found, pa.list_(pa.int32())))

    def rank_block(mine: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if mine.num_rows and asked.num_rows:
            held, ids = matrix(mine["vector"].combine_chunks()), mine["vec_id"].to_numpy()
            leaves = np.ascontiguousarray(matrix(mine["leaves"].combine_chunks(), np.int64).T)
            queries, query_vectors = asked["vec_id"].to_pylist(), matrix(asked["vector"].combine_chunks())
            query_leaves = matrix(asked["leaves"].combine_chunks(), np.int64)
            chosen = np.zeros(TREES * 2**depth, bool)
            for i, query in enumerate(queries):
                if i % PRODUCT_QUERIES == 0:
                    products = query_vectors[i:i + PRODUCT_QUERIES] @ held.T
                chosen[:] = False
                chosen[query_leaves[i]] = True
                found = np.flatnonzero(chosen[leaves].any(axis=0) & (ids != query))
                if not len(found):
                    continue
                if len(found) > count:
                    rough = products[i % PRODUCT_QUERIES, found]
                    found = found[rough >= np.partition(rough, -count)[-count] - 1e-9 * (1 + np.abs(rough).max())]
                # Summed row by row, equal vectors get equal scores wherever they stand.
                score = (held[found] * query_vectors[i]).sum(axis=1)
                best = np.lexsort((ids[found], -score))[:count]
                out += zip([query] * len(best), ids[found][best].tolist(), score[best].tolist(), strict=True)
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    asked = stored(usable(queries).mapInArrow(sought, "vec_id long, vector array<double>, leaves array<int>"), "queries")
    row_blocks, query_blocks = total // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    mine = (rows.mapInArrow(placed, "vec_id long, vector array<double>, leaves array<int>")
            .select("*", part(row_blocks).alias("r"), each(query_blocks).alias("q")))
    asked = asked.select("*", each(row_blocks).alias("r"), part(query_blocks).alias("q"))
    found = mine.groupBy("r", "q").cogroup(asked.groupBy("r", "q")).applyInArrow(rank_block, kind)
    return (found.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
