"""Documents that repeat passages of test sets, found with suffix arrays over the documents.

The documents are dealt into shards, and every shard gets a suffix array over its
words. Each suffix of the test texts is looked up in it by binary search, which
gives all places that repeat its first words; from there, matches are followed to
their full length. Words that no test text holds end every match, so they share
one mark that sorts before all others.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import map_texts, plain_words, utf8

WINDOW = 10
# Characters of test texts that are looked up together; larger test sets go through the documents in several passes.
PASS_CHARS = 4_000_000
# Documents of one shard, and words after which it is closed early.
SHARD_DOCS = 10_000
SHARD_WORDS = 1_500_000
# Places that are followed at a time.
PLACES = 1_000_000
# A stretch of words is stored as one number: its start, shifted by 31 bits, and its end.
STRETCH = 2**31


@dataclass
class TestTexts:
    """Different test texts as one row of word numbers, with a 0 before and after each, and their suffixes."""

    vocabulary: dict[bytes, int]
    items: list[list[str]]
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_of: np.ndarray


def numbered(rows: list[tuple[str, bytes]], window: int) -> TestTexts:
    """Number the words of test texts; a suffix counts if it has a whole window, or is a text shorter than that."""
    items: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in rows:
        if words := tuple(plain_words(text)):
            items.setdefault(words, set()).add(item)
    vocabulary: dict[bytes, int] = {}
    numbers, starts, lengths, text_of = [0], [], [], []
    for k, words in enumerate(items):
        size = min(window, len(words))
        begins = range(len(numbers), len(numbers) + len(words) - size + 1)
        starts += begins
        lengths += repeat(size, len(begins))
        text_of += repeat(k, len(begins))
        numbers += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
        numbers.append(0)
    return TestTexts(vocabulary, [sorted(i for i in found if i is not None) for found in items.values()],
                     *(np.array(x, np.int64) for x in (numbers, starts, lengths, text_of)))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all known words, sorted by the depth words (or more) from there on, up to the first unknown one."""
    places = np.flatnonzero(words)
    rank, known, order = words.copy(), 1, np.argsort(words[places], kind="stable")
    while known < depth:
        further = np.zeros(len(words), np.int64)
        further[:-known] = rank[known:]
        key = rank[places] * (int(rank.max(initial=0)) + 1) + further[places]
        order = np.argsort(key, kind="stable")
        rank[places[order]] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        known *= 2
    return places[order]


def first_not_before(array: np.ndarray, words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """For each pattern, how many suffixes sort before it."""
    low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(array))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        held = words[array[middle][:, None] + np.arange(patterns.shape[1])]
        wanted = patterns[open_]
        place = (held != wanted).argmax(axis=1)[:, None]
        before = (np.take_along_axis(held, place, 1) < np.take_along_axis(wanted, place, 1))[:, 0]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


class Shard:
    """Documents that are searched together."""

    def __init__(self, tests: TestTexts, window: int):
        self.tests, self.window = tests, window
        self.numbers: list[np.ndarray] = []
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        known = np.zeros(len(words) + 1, np.int64)
        known[:-1] = np.fromiter(map(self.tests.vocabulary.get, words, repeat(0)), np.int64, len(words))
        self.numbers.append(known)
        self.size += len(known)

    def matches(self) -> list[tuple[list[int], list[str], int]]:
        """Per document: its stretches of repeated words, the test items they come from, and the longest match."""
        tests, window = self.tests, self.window
        if not tests.items:
            return [([], [], 0)] * len(self.numbers)
        sizes = np.array([len(n) for n in self.numbers], np.int64)
        first = np.cumsum(sizes) - sizes
        # Room to read past the end, and a 0 to look back to from the first word.
        words = np.concatenate([*self.numbers, np.zeros(window + 2, np.int64)])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        array = suffix_array(words, window + 1)
        patterns = tests.words[(tests.starts[:, None] + np.arange(window + 1)).clip(max=len(tests.words) - 1)]
        past = np.arange(window + 1) >= tests.lengths[:, None]
        # One word more than a pattern has: below all words for where its places begin, above all for where they end.
        begin = first_not_before(array, words, np.where(past, -1, patterns))
        counts = first_not_before(array, words, np.where(past, len(tests.vocabulary) + 1, patterns)) - begin

        hit = np.zeros(len(words) + 1, np.int64)
        longest = np.zeros(len(sizes), np.int64)
        pairs: set[int] = set()
        upto = np.cumsum(counts)
        cut = 0
        while cut < len(counts):
            # As many suffixes as have PLACES places together, one at least.
            stop = max(cut + 1, int(np.searchsorted(upto, upto[cut] - counts[cut] + PLACES, "right")))
            n = counts[cut:stop]
            suffix = np.repeat(np.arange(cut, stop), n)
            place = array[np.repeat(begin[cut:stop] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            cut = stop
            length = tests.lengths[suffix]
            np.add.at(hit, place, 1)
            np.add.at(hit, place + length, -1)
            pairs.update(np.unique(owner[place] * len(tests.items) + tests.text_of[suffix]).tolist())
            # Only matches that can't begin a word earlier are followed to their end.
            at = tests.starts[suffix]
            fresh = (words[place - 1] != tests.words[at - 1]) | (words[place - 1] == 0)
            place, at, length = place[fresh], at[fresh], length[fresh]
            while len(place):
                np.maximum.at(longest, owner[place], length)
                following = words[place + length]
                on = (following == tests.words[at + length]) & (following > 0)
                place, at, length = place[on], at[on], length[on] + 1

        covered = np.diff((np.cumsum(hit[:-1]) > 0).astype(np.int8), prepend=0, append=0)
        opens, closes = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
        stretches: list[list[int]] = [[] for _ in sizes]
        for doc, a, b in zip(owner[opens].tolist(), (opens - first[owner[opens]]).tolist(),
                             (closes - first[owner[opens]]).tolist(), strict=True):
            stretches[doc].append(a * STRETCH + b)
        found: list[set[str]] = [set() for _ in sizes]
        for pair in pairs:
            found[pair // len(tests.items)].update(tests.items[pair % len(tests.items)])
        return list(zip(stretches, map(sorted, found), longest.tolist(), strict=True))


def searched(docs: DataFrame, rows: list[tuple[str, bytes]], window: int, number: int, last: bool) -> DataFrame:
    """docs, its text last, with what one pass finds in columns that carry the pass's number. The last pass drops the text."""
    shipped = docs.sparkSession.sparkContext.broadcast(numbered(rows, window))

    def make():
        def work(texts: list) -> list:
            out, counts, shard = [], [], Shard(shipped.value, window)
            for text in texts:
                words = plain_words(text)
                counts.append(len(words))
                shard.add(words)
                if shard.size > SHARD_WORDS:
                    out += shard.matches()
                    shard = Shard(shipped.value, window)
            if shard.numbers:
                out += shard.matches()
            return [counts, *map(list, zip(*out, strict=True))]
        return work

    return map_texts(docs, make, f"words{number} long, hits{number} array<long>, items{number} array<string>, "
                                 f"longest{number} long", keep=not last, rows=SHARD_DOCS)


def contamination(docs: DataFrame, tests: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the passages of test texts that documents repeat word for word.

    docs has doc_id and text, tests has item_id and text. A passage is a window of
    consecutive words of one test text, or the whole text if it is shorter.
    Returns per row of docs: doc_id, n_words, n_hit (words inside repeated
    passages), items (ids of the test texts they come from, as sorted strings) and
    longest_match (words of the longest passage repeated, at least a window). A
    null or empty text on either side matches nothing; a test text that stands
    there twice counts once for each of its ids.
    """
    tests = tests.where("text is not null").select(F.col("item_id").cast("string").alias("item"), utf8().alias("text"))
    passes = int(tests.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // PASS_CHARS + 1
    found = docs.select("doc_id", "text")
    for number in range(passes):
        # Equal texts meet in one pass. Each pass holds about PASS_CHARS characters, however large the test set.
        rows = tests.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        found = searched(found.select(*[c for c in found.columns if c != "text"], "text"),
                         [(r.item, bytes(r.text)) for r in rows], window, number, number == passes - 1)
    every = lambda name: [f"{name}{number}" for number in range(passes)]
    union = F.array_sort(F.concat(*every("hits")))
    # Stretches of different passes may overlap: each adds what lies beyond those before it.
    covered = F.aggregate(
        union, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(F.greatest(done["end"], s % STRETCH).alias("end"),
                                 (done["n"] + F.greatest(F.lit(0), s % STRETCH - F.greatest(done["end"], F.shiftright(s, 31))))
                                 .alias("n")), lambda done: done["n"])
    longest = F.greatest(*every("longest")) if passes > 1 else F.col("longest0")
    return found.select("doc_id", F.col("words0").alias("n_words"), covered.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.concat(*every("items")))).alias("items"),
                        longest.alias("longest_match"))


def decontaminated(docs: DataFrame, tests: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that repeat no passage of a test text, all columns kept."""
    dirty = contamination(docs, tests, window).where("n_hit > 0 and doc_id is not null").select("doc_id")
    return docs.join(dirty, "doc_id", "left_anti").select(*docs.columns)
