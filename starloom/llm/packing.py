"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut at every full sequence length; what remains is a piece of one
of a few hundred length classes. How many pieces each class has is a small
histogram, whatever the corpus size. On it, column generation solves the
cutting-stock problem: a linear program over patterns (sets of classes that fit
one sequence), where a knapsack prices new patterns. The rounded patterns are
then dealt to the pieces by their rank within their class, as joins.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from starloom.llm.tables import map_texts, stored, utf8, worker_shared

SEQUENCE_TOKENS = 4096
CLASS_TOKENS = 16
END_ID = 2
CACHED_WORDS = 800_000
# Texts up to this size are split into words together.
GROUP_BYTES = 4_000_000
WORD_END = "</w>"
# Latin letters, then at most one run of punctuation: one or two word-end tokens, whatever their case.
PLAIN_WORD = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-/:-@\[-`{-~]*)")
# Pieces of one class that are numbered together in one task.
RANKED_TOGETHER = 5_000
# The linear program ends once its solution is proven to be within this share of the best.
GAP = 0.002
# Weight of the best prices so far when new patterns are priced. Without it, prices jump about and hardly improve.
CALM = 0.8


class WordIds:
    """Packed ids of words between white space, as the tokenizers library encodes them.

    No token of the vocabulary spans white space, so a text's ids are its
    words' ids one after the other. The new words of many texts are learned at
    once; those of plain letters are encoded in one call and told apart by
    their word-end tokens. Words that haven't been used for a while are forgotten.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Plain letters and runs of punctuation need none of the vocabulary's other rules.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.normalizer = Lowercase()
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {b"": b""}
        self.earlier: dict[bytes, bytes] = {}

    def unknown(self, words: set[bytes]) -> set[bytes]:
        """The words that must be learned. Those used earlier are taken over."""
        words = words.difference(self.known)
        new = words.difference(self.earlier)
        again = words - new
        self.known.update(zip(again, map(self.earlier.__getitem__, again), strict=True))
        return new

    def learn(self, words: set[bytes]) -> None:
        """Encode words that aren't known yet."""
        plain, cores, tails, others = [], [], [], []
        for word in words:
            if match := PLAIN_WORD.fullmatch(word):
                core, tail = match.groups()
                plain.append(word)
                cores.append(core.lower())
                tails.append(tail)
            else:
                others.append(word)
        if parts := list(self.unknown({*cores, *tails})):
            text = b" ".join(parts).decode()
            ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            packed, stops = ids.tobytes(), (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            self.known.update((p, packed[i:j]) for p, i, j in zip(parts, [0, *stops], stops, strict=False))
        ids_of = self.known.__getitem__
        self.known.update((w, ids_of(c) + ids_of(t)) for w, c, t in zip(plain, cores, tails, strict=True))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found, strict=True))

    def encode_together(self, texts: list[bytes]) -> list[bytes]:
        words = [t.split() for t in texts]
        distinct = set().union(*words)
        if len(self.known) + len(distinct) > CACHED_WORDS // 2:
            self.earlier, self.known = self.known, {b"": b""}
        self.learn(self.unknown(distinct))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of each text. Only some megabytes of text are held as words at a time."""
        group = [size // GROUP_BYTES for size in accumulate(map(len, texts))]
        return [ids for _, some in groupby(zip(group, texts, strict=True), itemgetter(0))
                for ids in self.encode_together([t for _, t in some])]


def word_ids(path: str) -> WordIds:
    return worker_shared(f"word ids {path}", lambda: WordIds(path))


def price(values: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The most valuable set of classes that fits the capacity; values[k] belongs to size k."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        sums = values[1:room + 1] + best[room - 1::-1][:room]
        size = int(np.argmax(sums)) + 1
        best[room], last[room] = sums[size - 1], size
    pattern, room = Counter(), capacity
    while room and last[room] and best[room] > 0:
        if values[last[room]] > 0:
            pattern[int(last[room])] += 1
        room -= int(last[room])
    return float(best[capacity]), pattern


def patterns(demand: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Patterns and how often to use each, so that every piece of every class has a place.

    Prices divided by the worth of the best pattern under them give a lower bound
    for the number of sequences. The search ends only when the solution meets it.
    """
    sizes = sorted(demand)
    if not sizes:
        return []
    row = {s: i for i, s in enumerate(sizes)}
    need = np.array([demand[s] for s in sizes], float)
    # Slightly uneven amounts never tie, so that every step makes progress.
    need *= 1 + 1e-7 * np.random.default_rng(3).random(len(sizes))
    basis = [Counter({s: capacity // s}) for s in sizes]
    inverse = np.diag([1 / (capacity // s) for s in sizes])
    amounts = inverse @ need
    bound, calm = 0.0, None
    while (duals := inverse.sum(axis=0)) @ need > bound * (1 + GAP):
        for prices in (duals if calm is None else CALM * calm + (1 - CALM) * duals, duals):
            values = np.full(capacity + 1, -1.0)
            values[sizes] = np.maximum(prices, 0)
            values[0], values[1] = 0, max(values[1], 0)  # room may stay empty
            worth, pattern = price(values, capacity)
            pattern = Counter({s: n for s, n in pattern.items() if s in row})
            if (found := np.maximum(prices, 0) @ need / worth) > bound:
                bound, calm = found, prices / worth
            if sum(duals[row[s]] * n for s, n in pattern.items()) > 1 + 1e-9:
                break
        else:
            break
        column = np.zeros(len(sizes))
        for s, n in pattern.items():
            column[row[s]] = n
        change = inverse @ column
        steps = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        out = int(np.argmin(steps))
        if not np.isfinite(steps[out]):
            break
        amounts = np.maximum(amounts - steps[out] * change, 0)
        amounts[out] = steps[out]
        basis[out] = pattern
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    left, chosen = Counter(demand), []
    for pattern, amount in zip(basis, np.floor(amounts + 1e-6).astype(int), strict=True):
        times = min([int(amount), *(left[s] // n for s, n in pattern.items())])
        if times > 0:
            chosen.append((pattern, times))
            left.subtract({s: n * times for s, n in pattern.items()})
    # What rounding leaves is little: fill sequences with the largest piece that fits.
    rest = sorted((s for s in sizes if left[s] > 0), reverse=True)
    while rest:
        pattern, room = Counter(), capacity
        for s in rest:
            if n := min(left[s], room // s):
                pattern[s], room = n, room - n * s
        times = min(left[s] // n for s, n in pattern.items())
        chosen.append((pattern, times))
        left.subtract({s: n * times for s, n in pattern.items()})
        rest = [s for s in rest if left[s] > 0]
    return chosen


def token_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Cut every document's ids, ended by END_ID, at each full sequence length."""
    def make():
        words = word_ids(vocabulary)
        end, step = np.array([END_ID], "<u4").tobytes(), 4 * SEQUENCE_TOKENS

        def work(texts: list) -> list:
            coded = [ids + end for ids in words.encode([t or b"" for t in texts])]
            return [[len(c) // 4 for c in coded],
                    [[zlib.crc32(c[i:i + step]) for i in range(0, len(c), step)] for c in coded]]
        return work

    coded = map_texts(docs.select("doc_id", utf8()), make, "doc_tokens long, checks array<long>")
    start = F.col("piece").cast("long") * SEQUENCE_TOKENS
    return (coded.select("doc_id", "doc_tokens", F.posexplode("checks").alias("piece", "ids_crc32"))
            .select("doc_id", start.alias("start"),
                    F.least(F.lit(SEQUENCE_TOKENS), F.col("doc_tokens") - start).alias("length"),
                    "ids_crc32", "doc_tokens"))


def pack(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Place every document's tokens in sequences of at most SEQUENCE_TOKENS.

    Returns one row per piece: its document, start and length in it, a checksum
    of its ids, the sequence it lies in and its offset there. A null or empty
    text is its end token alone. Repeated rows are packed as often as they
    occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, vocabulary), "pieces").withColumn(
        "size", F.ceil(F.col("length") / CLASS_TOKENS).cast("int"))
    demand = {r["size"]: r["n"] for r in pieces.groupBy("size").agg(F.count("*").alias("n")).collect()}
    slots, sequence, used = [], 0, Counter()
    for pattern, times in patterns(demand, SEQUENCE_TOKENS // CLASS_TOKENS):
        place = 0
        for size, n in sorted(pattern.items(), reverse=True):
            slots.append((size, used[size], used[size] + n * times, sequence, times, place))
            used[size] += n * times
            place += n
        sequence += times
    layout = spark.createDataFrame(
        slots, "size int, low long, high long, first_sequence long, times long, first_place long")

    # A class may hold a third of all pieces: number it in groups, then add up the groups before.
    groups = max(demand.values(), default=0) // RANKED_TOGETHER + 1
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = (grouped.groupBy("size", "part").agg(F.count("*").alias("n"))
              .select("size", "part", (F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n"))
                      .alias("before")))
    ranked = (grouped.withColumn("rank", F.row_number().over(
                  Window.partitionBy("size", "part").orderBy("doc_id", "start", "length", "ids_crc32")) - 1)
              .join(before, ["size", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    turn = F.col("rank") - F.col("low")
    placed = (ranked.join(F.broadcast(layout), "size")
              .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
              .withColumn("sequence_id", F.col("first_sequence") + turn % F.col("times"))
              .withColumn("place", F.col("first_place") + F.floor(turn / F.col("times"))))
    ahead = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(ahead), F.lit(0)).cast("long").alias("offset"))
