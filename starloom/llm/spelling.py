"""Spelling variants: words that differ by one letter, grouped under the most usual form.

All letters are hashed to a few symbols. On the words reduced that way, the full
neighbourhood of one edit is small enough to be written out, and words that are one
edit apart in letters are one edit apart, or equal, in symbols. So a join of the
neighbourhoods with the reduced vocabulary finds every pair, besides others that
are weeded out on the original words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import likely_wanted, stored

SYMBOLS = 8
LEAST_LETTERS = 5
LEAST_COUNT = 3
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BASE = np.uint64(0x9E3779B97F4A7C15)
# Neighbours that are written at a time.
HELD = 500_000


def vocabulary(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The corpus's words (runs of Latin letters, A-Z in lower case) with their number of occurrences n."""
    # A run shorter than the least length is no match, and leaving it out changes no other match.
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def powers(count: int) -> np.ndarray:
    """BASE to the power 0, 1, 2, ..., in 64 bits."""
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count, BASE))])


def letters_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of equal length, and their code points as a table."""
    texts = words.to_pylist()
    sizes = np.array([len(w) for w in texts])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, HELD // (int(size) * 2 * SYMBOLS))
        for start in range(0, len(rows), step):
            some = rows[start:start + step]
            yield some, np.frombuffer("".join(texts[i] for i in some).encode("utf-32-le"), np.uint32).reshape(len(some), size)


def reduced(letters: np.ndarray) -> np.ndarray:
    """Each letter's symbol, from 1 on."""
    return (letters % SYMBOLS + 1).astype(np.uint64)


def with_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash of each reduced word, and a bit for each letter that it holds an odd number of times."""
    for batch in batches:
        key, odd = np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, np.uint64)
        for rows, letters in letters_by_length(batch.column(0)):
            key[rows] = (reduced(letters) * powers(letters.shape[1] - 1)[::-1]).sum(axis=1)
            odd[rows] = np.bitwise_xor.reduce(np.uint64(1) << (letters % 64).astype(np.uint64), axis=1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key.view(np.int64)), pa.array(odd.view(np.int64))],
                                         [*batch.schema.names, "key", "odd"])


def neighbourhood(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and hashes of everything within one edit of reduced words of equal length, each once."""
    count, size = symbols.shape
    power = powers(size + 1)
    head = np.zeros((count, size + 1), np.uint64)
    for i in range(size):
        head[:, i + 1] = head[:, i] * BASE + symbols[:, i]
    whole = head[:, -1:]
    tail = whole - head * power[size::-1][:size + 1]
    yield np.arange(count), whole[:, 0]
    # An edit next to an equal symbol gives the same word as the edit before it.
    turn = np.ones((count, size), bool)
    turn[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    row, at = np.nonzero(turn)
    yield row, head[row, at] * power[size - 1 - at] + tail[row, at + 1]
    for symbol in range(1, SYMBOLS + 1):
        symbol = np.uint64(symbol)
        row, at = np.nonzero(symbols != symbol)
        yield row, whole[row, 0] + (symbol - symbols[row, at]) * power[size - 1 - at]
        new = np.ones((count, size + 1), bool)
        new[:, 1:] = symbols != symbol
        row, at = np.nonzero(new)
        yield row, (head[row, at] * BASE + symbol) * power[size - at] + tail[row, at]


def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word its id and odd letters with the hash of each neighbour of its reduced form."""
    for batch in batches:
        other, odd = (batch.column(i).to_numpy() for i in (1, 2))
        for rows, letters in letters_by_length(batch.column(0)):
            for row, key in neighbourhood(reduced(letters)):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(other[rows[row]]), pa.array(odd[rows[row]])],
                                                 ["near_key", "other", "other_odd"])


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words (a, b, by id) that differ by exactly one inserted, deleted or replaced letter, each pair once."""
    around = words.select("word", "id", "odd").mapInArrow(spread, "near_key long, other long, other_odd long")
    # One edit changes whether a letter's count is odd for two letters at most.
    alike = ((F.col("near_key") == F.col("key")) & (F.col("id") < F.col("other"))
             & (F.bit_count(F.col("odd").bitwiseXOR(F.col("other_odd"))) <= 2))
    found = (likely_wanted(around, "near_key", words.select("key")).join(words.select("key", "id", "odd"), alike)
             .select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = lambda side: words.select(F.col("id").alias(side), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n"))
    return found.join(named("a"), "a").join(named("b"), "b").where(F.levenshtein("a_word", "b_word", 1) == 1)


def side(one: str, other: str) -> Column:
    """A pair as seen from one of its words. The best other word has the largest n, then comes first in order."""
    return F.struct(F.col(one).alias("id"), F.struct((-F.col(f"{other}_n")).alias("less"), F.col(f"{other}_word").alias("word"),
                                                     F.col(other).alias("id")).alias("near"))


def ends_of(steps: DataFrame) -> DataFrame:
    """Follow steps (id, to, to_word) to their last word. Every pass doubles the distance covered.

    A step leads to a word at least twice as frequent, so no path is longer than 62 steps.
    """
    while True:
        ahead = steps.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("to_word").alias("next_word"))
        steps = stored(steps.join(ahead, "to", "left").select(
            "id", F.coalesce("next", "to").alias("to"), F.coalesce("next_word", "to_word").alias("to_word"),
            F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group words under the spelling that they are most likely variants of.

    words has a column word, without repeats, and n, its number of occurrences,
    as ``vocabulary`` gives them. Two words are near if they differ by exactly one
    letter inserted, deleted or replaced. A word's form is its near word of largest
    n (ties: the first in code-point order), if that n is at least twice its own.
    Returns per word: word, form, root (the last word when forms are followed; the
    word itself without a form), n, n_near (how many words are near) and form_n.
    Null and empty texts add no word; without words the result is empty.
    """
    named = words.where("word <> ''").select("word", "n", F.monotonically_increasing_id().alias("id"))
    marked = stored(named.mapInArrow(with_marks, "word string, n long, id long, key long, odd long"), "words")
    sides = near_pairs(marked).select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("s")).select("s.*")
    best = sides.groupBy("id").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    known = stored(marked.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("near.less") >= 2 * F.col("n"), F.col("near")).alias("near")), "forms")
    steps = known.where("near is not null").select("id", F.col("near.id").alias("to"), F.col("near.word").alias("to_word"))
    return (known.join(ends_of(steps).select("id", "to_word"), "id", "left")
            .select("word", F.col("near.word").alias("form"), F.coalesce("to_word", "word").alias("root"),
                    "n", "n_near", (-F.col("near.less")).alias("form_n")))
