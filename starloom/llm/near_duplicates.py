"""Near-duplicate documents, found with an LSH forest and confirmed on full shingle sets.

Every distinct text gets a MinHash signature. The forest holds the signatures in
several sorted orders, each starting at another place of the signature. Texts
next to each other in an order share its longest prefixes, however dense the
region, so a large group of copies gives few candidates instead of all pairs.
Confirmed neighbours form groups; then only those texts that share a prefix but
are still in different groups are compared, so no link between them is lost.
Where a prefix is crowded with such texts, as with pages made from one template,
they are compared only if they also share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.graph import components
from starloom.llm.tables import likely_wanted, map_texts, stored, utf8, worker_shared

HASHES = 128
# Hashes in the prefix that candidates share; each tree starts at another one. Two texts with 80%
# of their shingles in common share no prefix of any tree in one of about twenty million cases.
DEPTH = 4
TREES = HASHES // DEPTH
HASH_BYTES = 2
ORDER_BYTES = 12 * HASH_BYTES
PREFIX_BYTES = DEPTH * HASH_BYTES
# Pairs whose signatures agree less than this (five standard deviations below 80%) aren't compared in full.
LEAST_AGREEMENT = 0.62
# Texts of one prefix that are compared in one task.
BLOCK = 2000
# Places in which the shingles of crowded regions are counted: some 4 MB, however many texts there are.
PLACES = 2**18
# Stands for the tree where texts meet by a rare shingle instead of a prefix.
BY_SHINGLE = -1
BLOCK_KEY = ["tree", "prefix", "row_block", "ask_block"]
# Similar texts of one asker that are listed as pairs; beyond it their whole block is compared in place.
FEW = 20
CACHED_WORDS = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes | None, words_each: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles, with A-Z in lower case.

    Fewer words than a shingle has count as one shingle; no words give none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(worker_shared("word hashes", WordHashes).__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    size = min(words_each, len(hashes))
    count = len(hashes) - size + 1
    mixed = hashes[:count] * MIX
    for i in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ hashes[i:i + count]) * MIX
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(hashes: np.ndarray) -> bytes:
    """The low bits of the smallest value under each of HASHES orders of the shingles."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 2048):
        np.minimum(least, np.multiply.outer(FACTORS, hashes[start:start + 2048]).min(axis=1), out=least)
    return least.astype(">u2").tobytes()


def sketches(docs: DataFrame, words_each: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and its signature. No words: no digest."""
    def make():
        def work(texts: list) -> list:
            sets = [shingles(t, words_each) for t in texts]
            return [[len(s) for s in sets],
                    [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    [signature(s) if len(s) else None for s in sets]]
        return work

    return map_texts(docs.select("doc_id", utf8()), make, "n_shingles long, digest binary, signature binary")


def planted(nodes: DataFrame) -> DataFrame:
    """Every tree's order key of every text: its signature, read from the tree's own start."""
    turned = f"substring(concat(signature, signature), tree * {PREFIX_BYTES} + 1, {ORDER_BYTES})"
    return (nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
            .select("tree", F.expr(turned).alias("place"), "node"))


def adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours in sorted order that share a prefix; also the first and last row, as pairs without b.

    alone says that no third text next to a pair has its prefix, as far as this part shows.
    """
    names, last, first = ["a", "b", "tree", "place", "alone"], None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        tree, place, node = (c.to_pylist() for c in batch.columns)
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([node[0]], pa.int64()), pa.array([None], pa.int64()),
                                              pa.array([tree[0]], pa.int32()), pa.array([place[0]], pa.binary()),
                                              pa.array([None], pa.bool_())], names)
            first = False
        else:
            tree, place, node = [last[0], *tree], [last[1], *place], [last[2], *node]
        last = tree[-1], place[-1], node[-1]
        share = [t == u and p[:PREFIX_BYTES] == q[:PREFIX_BYTES]
                 for t, u, p, q in zip(tree, tree[1:], place, place[1:], strict=False)]
        pairs = [(node[i], node[i + 1], not any(share[max(0, i - 1):i] + share[i + 1:i + 2]))
                 for i, shared in enumerate(share) if shared]
        if pairs:
            a, b, alone = zip(*pairs, strict=True)
            none = [None] * len(a)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(none, pa.int32()),
                                              pa.array(none, pa.binary()), pa.array(alone, pa.bool_())], names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([last[2]], pa.int64()), pa.array([None], pa.int64()),
                                          pa.array([last[0]], pa.int32()), pa.array([last[1]], pa.binary()),
                                          pa.array([None], pa.bool_())], names)


def neighbours(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts that are next to each other in some tree and share its prefix."""
    kind = "a long, b long, tree int, place binary, alone boolean"
    # The range partitioning itself splits a dense region by its deeper hashes.
    found = stored(planted(nodes).repartitionByRange("tree", "place", "node")
                   .sortWithinPartitions("tree", "place", "node").mapInArrow(adjacent, kind), "neighbours")
    # Two rows of each partition remain to be matched across the partitions' ends.
    ends = (found.where("b is null").select("tree", "place", F.col("a").alias("node")).coalesce(1)
            .sortWithinPartitions("tree", "place", "node").mapInArrow(adjacent, kind))
    return (found.unionByName(ends).where("b is not null and a <> b")
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("alone").alias("alone")))


def similar(near: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those neighbours whose whole signatures agree enough, with the share that agrees."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), ">u2").reshape(-1, HASHES) for i in (3, 4))
            share = (x == y).mean(axis=1)
            mask = pa.array(share >= LEAST_AGREEMENT)
            yield pa.RecordBatch.from_arrays(
                [c.filter(mask) for c in (*batch.columns[:3], pa.array(share))], ["a", "b", "alone", "share"])

    return (near.join(nodes.toDF("a", "x"), "a").join(nodes.toDF("b", "y"), "b")
            .select("a", "b", "alone", "x", "y").mapInArrow(agree, "a long, b long, alone boolean, share double"))


def chosen(alike: DataFrame) -> DataFrame:
    """For each text, the neighbour most like it and two more, which together connect a dense group."""
    alike = alike.drop("alone")
    both = alike.unionByName(alike.select(F.col("b").alias("a"), F.col("a").alias("b"), "share"))
    mixed = F.xxhash64(F.least("a", "b"), F.greatest("a", "b"))
    return (both.groupBy("a").agg(F.max_by("b", "share").alias("like"), F.min_by("b", mixed).alias("low"),
                                  F.max_by("b", mixed).alias("high"))
            .select("a", F.explode(F.array("like", "low", "high")).alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs whose full shingle sets overlap enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, x, y = batch.columns
            keep = [overlap(np.frombuffer(p.as_buffer(), np.uint64), np.frombuffer(q.as_buffer(), np.uint64), percent)
                    for p, q in zip(x, y, strict=True)]
            mask = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(mask), b.filter(mask)], ["a", "b"])

    return (pairs.select("a", "b")
            .join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share at least percent of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def compare_block(table: pa.Table, percent: int | None = None) -> pa.Table:
    """Compare askers with the other texts of one block, all of which share a prefix or a rare shingle.

    Without percent, gives the pairs of similar signatures that lie in different
    groups, or, where an asker has many, the asker alone. With percent, the
    shingle sets are there too, and one confirmed link to each other group is given.
    """
    node, group = (table[c].to_numpy() for c in ("node", "component"))
    asks = table["asks"].to_numpy(zero_copy_only=False)
    tree, main = table["tree"][0].as_py(), table["main"][0].as_py()
    signs = np.frombuffer(b"".join(table["signature"].to_pylist()), ">u2").reshape(len(node), HASHES)
    sets = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()] if percent else None
    targets = np.flatnonzero(~asks)
    others, names, theirs = signs[targets], node[targets], group[targets]
    pairs: list[tuple[int, int | None]] = []
    for i in np.flatnonzero(asks):
        same = others == signs[i]
        share = same.mean(axis=1)
        # A pair that shares prefixes in several trees belongs to the first, and to one of two askers.
        hit = np.flatnonzero((theirs != group[i]) & (share >= LEAST_AGREEMENT) & ((theirs == main) | (names < node[i])))
        if tree != BY_SHINGLE:
            hit = hit[same[hit].reshape(len(hit), TREES, DEPTH).all(axis=2).argmax(axis=1) == tree]
        if percent:
            linked: set[int] = set()
            for j in hit[np.argsort(-share[hit])]:
                if theirs[j] not in linked and overlap(sets[i], sets[targets[j]], percent):
                    linked.add(theirs[j])
                    pairs.append((node[i], names[j]))
        elif len(hit) > FEW:
            pairs.append((node[i], None))
        else:
            pairs += [(node[i], names[j]) for j in hit]
    count = len(pairs)
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())}
                    | {c: pa.array([table[c][0].as_py()] * count, table[c].type) for c in BLOCK_KEY})


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each text: two texts that overlap by percent have one of them in common.

    Such texts share at least percent of either's shingles. So in any order of
    all shingles, the first one they share is among the rest of each text's, plus
    one. Counts by place only make that order a good one. A shingle that is alone
    in its place is in no other text. Returns (node, tree, prefix), as for trees.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            total += np.bincount((hashes % np.uint64(PLACES)).astype(np.int64), minlength=PLACES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    counted = (sets.select("hashes").mapInArrow(count, "place long, n long")
               .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(PLACES, np.int64)
    counts[counted["place"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for packed in batch.column(1):
                hashes = np.frombuffer(packed.as_buffer(), np.uint64)
                n = counts[(hashes % np.uint64(PLACES)).astype(np.int64)]
                first = np.lexsort((hashes, n))[:len(hashes) + percent * -len(hashes) // 100 + 1]
                found.append(hashes[first[n[first] > 1]])
            nodes = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(found).view(np.int64))], ["node", "shingle"])

    return (sets.select("node", "hashes").mapInArrow(rarest, "node long, shingle long")
            .select("node", F.lit(BY_SHINGLE).alias("tree"), F.col("shingle").cast("string").cast("binary").alias("prefix")))


def regions(member: DataFrame) -> DataFrame:
    """The members (node, tree, prefix, component) of prefixes that hold several groups, with their region's blocks.

    Two texts alone under a tree's prefix are neighbours there, and so known already.
    """
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    mixed = (member.groupBy("tree", "prefix", "component").agg(F.count("*").alias("n"))
             .groupBy("tree", "prefix").agg(F.count("*").alias("groups"), F.sum("n").alias("n"),
                                            F.max("n").alias("most"), F.max_by("component", "n").alias("main"))
             .where((F.col("groups") > 1) & ((F.col("n") > 2) | (F.col("tree") == BY_SHINGLE)))
             .select("tree", "prefix", "main", blocks(F.col("n")).alias("rows"), blocks(F.col("n") - F.col("most")).alias("askers")))
    return stored(member.join(mixed, ["tree", "prefix"]), "mixed")


def separated_links(alike: DataFrame, nodes: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) between texts that share a prefix but lie in different groups."""
    member = (planted(nodes.join(groups, "node"))
              .select("node", "tree", F.substring("place", 1, PREFIX_BYTES).alias("prefix")).join(groups, "node"))
    held = regions(member)
    # Comparing each with each is left to regions with few texts outside their largest group.
    crowded = held.where("askers > 1").select("node").distinct()
    if not crowded.isEmpty():
        rare = stored(rare_shingles(sets.join(crowded, "node", "left_semi"), percent), "rare")
        held = held.where("askers = 1").unionByName(regions(rare.join(groups, "node")))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = held.select("*", F.lit(False).alias("asks"), part("rows").alias("row_block"), each("askers").alias("ask_block"))
    asking = held.where("component <> main").select(
        "*", F.lit(True).alias("asks"), each("rows").alias("row_block"), part("askers").alias("ask_block"))
    blocked = own.unionByName(asking)
    kind = "a long, b long, tree int, prefix binary, row_block int, ask_block int"
    found = stored(blocked.join(nodes, "node").groupBy(*BLOCK_KEY).applyInArrow(lambda table: compare_block(table), kind), "separated")
    # Askers with many similar texts meet the shingle sets of their whole block at once.
    many = found.where("b is null")
    dense = (blocked.join(many.select(*BLOCK_KEY).distinct(), BLOCK_KEY, "left_semi").where("not asks")
             .unionByName(blocked.where("asks").join(many.withColumnRenamed("a", "node"), ["node", *BLOCK_KEY], "left_semi")
                          .select(*blocked.columns)))
    exact = dense.join(nodes, "node").join(sets, "node").groupBy(*BLOCK_KEY).applyInArrow(
        lambda table: compare_block(table, percent), kind)
    apart = (alike.where("alone").select("a", "b").join(groups.toDF("a", "a_group"), "a").join(groups.toDF("b", "b_group"), "b")
             .where("a_group <> b_group").select("a", "b"))
    pairs = apart.unionByName(found.where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return confirmed(pairs.distinct(), sets, percent).unionByName(exact.select("a", "b"))


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least percent of their union.

    Returns per document: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, itself included) and kept (it is that document). A text
    without words, or null, is linked with nothing. Equal texts count once in
    all comparisons. Rows that repeat a doc_id stand or fall together; a row
    without a doc_id is kept only if no other document is like it.
    """
    sketched = stored(sketches(docs, words_each), "sketches")
    texts = stored(sketched.where("digest is not null and doc_id is not null").groupBy("digest")
                   .agg(F.min("doc_id").alias("node"), F.min("signature").alias("signature"),
                        F.count("*").alias("copies")), "texts")
    nodes = texts.select("node", "signature")
    near = stored(neighbours(nodes), "near")
    active = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    def make():
        return lambda found: [[shingles(t, words_each).tobytes() for t in found]]

    # Few texts have neighbours; the others should not be moved to find that out.
    texts_near = likely_wanted(docs.select("doc_id", utf8()), "doc_id", active).withColumnRenamed("doc_id", "node")
    sets = stored(map_texts(texts_near.join(active, "node", "left_semi").groupBy("node").agg(F.max("text").alias("text")),
                            make, "hashes binary"), "sets")
    alike = stored(similar(near, nodes), "alike")
    first = components(confirmed(chosen(alike), sets, percent))
    alone = active.join(first, "node", "left_anti").select("node", F.col("node").alias("component"))
    groups = stored(first.unionByName(alone), "groups")

    links = separated_links(alike, nodes, groups, sets, percent)
    label = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    merged = components(links.join(label("a"), "a").join(label("b"), "b")
                        .select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
    final = (groups.join(merged.select(F.col("node").alias("component"), F.col("component").alias("lowest")),
                         "component", "left")
             .select("node", F.coalesce("lowest", "component").alias("component")))
    # Only documents that have a copy or a link need their group looked up.
    grouped = (texts.join(final, "node", "left").where("copies > 1 or component <> node")
               .select("digest", F.coalesce("component", "node").alias("component")))
    result = F.coalesce("component", "doc_id")
    return (sketched.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
            .select("doc_id", "n_shingles", result.alias("component_id"),
                    F.coalesce(F.col("doc_id") == result, result.isNull()).alias("kept")))
