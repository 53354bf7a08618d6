"""Language identification word by word, with a linear-chain conditional random field.

Each word is scored by its affixes, letter groups and, as a lexicon, itself.
Learned transitions tie neighbouring words together, so that a text which
switches languages is labelled piece by piece. The forward-backward algorithm
gives every word's probability of each language; a document's language is the
one that most of its words belong to.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import map_texts, utf8

# Bounds of the sample that the model is fitted on: documents of each language, and words of each.
FIT_DOCS = 400
FIT_WORDS = 90
# A document's words are taken in pieces of so many, from all over its text.
PIECE = 30
FEATURES = 1 << 16
STEPS = 40
CACHED_WORDS = 400_000
# Words that are labelled in one run of steps; messages between such blocks keep the result exact.
BLOCK = 64
UNKNOWN = "und"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"


def features(word: bytes) -> list[int]:
    """Hashed affixes, letter groups and identity of a word in lower case."""
    held = b"<" + word + b">"
    parts = [word, held[:2], held[:3], held[:4], held[-2:], held[-3:], held[-4:]]
    parts += [held[i:i + 3] for i in range(1, len(held) - 3)]
    return [zlib.crc32(part, i if i < 7 else 7) for i, part in enumerate(parts)]


def messages(transitions: np.ndarray, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each word's probability of each language, for texts one after the other in scores.

    Texts are cut into blocks. Every block's effect on a message is a small
    matrix, so messages pass from block to block first, and then all blocks are
    walked through at once.
    """
    langs = len(transitions)
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    block, place = np.repeat(first, lengths) + offset // BLOCK, offset % BLOCK
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    held = np.zeros((BLOCK, blocks.sum(), langs))
    held[place, block] = emit
    live = held.any(axis=2)
    effect = np.broadcast_to(np.eye(langs), (blocks.sum(), langs, langs)).copy()
    for t in range(BLOCK):
        on = live[t]
        step = (effect[on] @ transitions) * held[t, on][:, None, :]
        effect[on] = step / step.sum(axis=(1, 2), keepdims=True)
    forward = np.full((blocks.sum(), langs), 1 / langs)
    backward = np.full((blocks.sum(), langs), 1 / langs)
    for k in range(1, blocks.max(initial=0)):
        here = (first + k)[blocks > k]
        passed = np.einsum("bi,bij->bj", forward[here - 1], effect[here - 1])
        forward[here] = passed / passed.sum(axis=1, keepdims=True)
        here = (first + blocks - 1 - k)[blocks > k]
        passed = np.einsum("bij,bj->bi", effect[here + 1], backward[here + 1])
        backward[here] = passed / passed.sum(axis=1, keepdims=True)
    chance = np.zeros_like(held)
    for t in range(BLOCK):
        on = live[t]
        step = (forward[on] @ transitions) * held[t, on]
        forward[on] = chance[t, on] = step / step.sum(axis=1, keepdims=True)
    for t in range(BLOCK - 1, -1, -1):
        on = live[t]
        chance[t, on] *= backward[on]
        step = (held[t, on] * backward[on]) @ transitions.T
        backward[on] = step / step.sum(axis=1, keepdims=True)
    out = chance[place, block]
    return out / out.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    # Sorted hashes of the features that the model has learned from.
    seen: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    cache: dict = field(default_factory=dict)
    table: np.ndarray | None = None
    used: int = 0

    def __getstate__(self):
        return {**self.__dict__, "cache": {}, "table": None}

    def learn(self, words: list[bytes]) -> None:
        """Score words that aren't cached yet: by language, and last the share of known features.

        Words without a letter get a row of zeros.
        """
        if self.table is None or len(self.cache) + len(words) > CACHED_WORDS:
            self.cache.clear()
            self.used = 0
            self.table = np.zeros((CACHED_WORDS + len(words) + 1, len(self.languages) + 1), np.float32)
        flat, starts, rows = [], [], []
        for word in words:
            core = word.strip(PUNCTUATION).lower()
            row = self.cache.get(core)
            if row is None:
                plain = core if core.isascii() else core.decode().lower().encode()
                row = 0
                if plain.isalpha() or any(map(str.isalpha, plain.decode())):
                    self.used += 1
                    row = self.used
                    starts.append(len(flat))
                    rows.append(row)
                    flat += features(plain)
                self.cache[core] = row
            self.cache[word] = row
        if flat:
            flat = np.array(flat)
            known = self.seen[np.searchsorted(self.seen, flat).clip(max=len(self.seen) - 1)] == flat
            self.table[rows, :-1] = np.add.reduceat(self.weights[flat % FEATURES], starts, axis=0)
            self.table[rows, -1] = np.add.reduceat(known.astype(float), starts) / np.diff([*starts, len(flat)])

    def predict(self, texts: list[bytes | None]) -> tuple[list[str], list[float], list[float]]:
        """The language of each text, the share of its words, by probability, that belong to it, and how known they are.

        The last is the mean share of a word's features that the model has learned from.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        split = [(t or b"").split() for t in texts]
        distinct = {w for words in split for w in words}
        if new := [w for w in distinct if w not in self.cache]:
            if self.table is not None and len(self.cache) + len(new) > CACHED_WORDS:
                new = list(distinct)
            self.learn(new)
        rows = [np.fromiter(map(self.cache.__getitem__, words), np.int64, len(words)) for words in split]
        rows = [r[r > 0] for r in rows]
        lengths = np.array([len(r) for r in rows])
        names, shares, known = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        if lengths.sum():
            words = self.table[np.concatenate(rows)].astype(float)
            chance = np.column_stack([messages(self.transitions, words[:, :-1], lengths), words[:, -1]])
            some = np.flatnonzero(lengths)
            sums = np.add.reduceat(chance, (np.cumsum(lengths) - lengths)[some], axis=0) / lengths[some, None]
            for i, (*share, part) in zip(some, sums.tolist(), strict=True):
                names[i], shares[i], known[i] = self.languages[share.index(max(share))], min(1.0, max(share)), part
        return names, shares, known


def fit(samples: list[tuple[str, list[bytes]]]) -> LanguageModel:
    """Learn feature weights and transitions from words with their document's language.

    Pieces of different documents are strung together, so that the transitions
    also see texts that switch languages.
    """
    languages = sorted({lang for lang, _ in samples})
    rng, count = np.random.default_rng(5), len(languages)
    model = LanguageModel(languages, np.zeros((FEATURES, max(1, count)), np.float32), np.eye(max(1, count)))
    pieces = []
    for lang, words in samples:
        cores = [c for w in words if (c := w.strip(PUNCTUATION).decode().lower()) and any(map(str.isalpha, c))]
        pieces += [(languages.index(lang), cores[i:i + 30]) for i in range(0, len(cores), 30)]
    if not pieces:
        return LanguageModel([], model.weights, model.transitions)
    order = rng.permutation(len(pieces))
    lengths = np.array([sum(len(pieces[i][1]) for i in order[k:k + 4]) for k in range(0, len(order), 4)])
    gold = np.concatenate([np.full(len(pieces[i][1]), pieces[i][0]) for i in order])
    found = [features(w.encode()) for i in order for w in pieces[i][1]]
    flat, sizes = np.concatenate(found), np.array([len(f) for f in found])
    model.seen = np.unique(flat)
    flat %= FEATURES
    word, starts = np.repeat(np.arange(len(found)), sizes), np.cumsum(sizes) - sizes
    target = np.eye(count)[gold]
    inside = np.ones(len(gold), bool)
    inside[np.cumsum(lengths) - lengths] = False
    turns = np.full((count, count), 0.5)
    np.add.at(turns, (gold[:-1][inside[1:]], gold[1:][inside[1:]]), 1)
    model.transitions = turns / turns.sum(axis=1, keepdims=True)
    seen = np.full((FEATURES, count), 1e-6)
    for _ in range(STEPS):
        scores = np.add.reduceat(model.weights[flat], starts, axis=0).astype(float)
        wrong = target - messages(model.transitions, scores, lengths)
        slope = np.stack([np.bincount(flat, wrong[word, k], FEATURES) for k in range(count)], axis=1)
        slope -= 0.1 * model.weights
        seen += slope**2
        model.weights += (0.2 * slope / np.sqrt(seen)).astype(np.float32)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def fit_on(docs: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of the labelled documents that aren't held out."""
    labelled = docs.where("lang is not null and text is not null").where(~held_out())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, FIT_DOCS / n))])[F.col("lang")]
    count = FIT_WORDS // PIECE
    spot = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1000)) / 1000).alias("spot")
    piece = lambda k: F.slice("words", (F.floor((F.size("words") - PIECE) * (F.col("spot") + k) / count) + 1).cast("int"), PIECE)
    words = (F.when(F.size("words") <= FIT_WORDS, F.col("words")).otherwise(F.concat(*[piece(k) for k in range(count)]))
             .alias("words"))
    rows = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
            .select("lang", F.split("text", r"\s+").alias("words"), spot).select("lang", words).collect())
    return fit([(lang, [w.encode() for w in found]) for lang, found in sorted(map(tuple, rows)) if lang])


def identified(docs: DataFrame, model: LanguageModel, keep: bool = False) -> DataFrame:
    """docs, its text last, with lang_pred, score and known in place of that column, or after it if it is to be kept."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        # A worker keeps a broadcast value, and with it the model's cache, as long as tasks use it.
        return lambda texts: list(shipped.value.predict(texts))

    return map_texts(docs, make, "lang_pred string, score double, known double", keep)


def languages(docs: DataFrame) -> DataFrame:
    """Predict each document's language from its text alone, with a model fitted on docs.

    Returns doc_id, held_out, lang_pred and score, from 0 to 1. A text that is
    null or has no letter is "und" with score 0, as are all texts when no
    document has a language to learn from.
    """
    return identified(docs.select("doc_id", held_out().alias("held_out"), utf8()), fit_on(docs)).drop("known")
