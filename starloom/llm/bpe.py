"""Byte-pair encoding as a streaming transducer, and the decoder that reverses it.

A merge list fixes how much text beyond a token can still change that token:
its lookahead. An unbroken run of any length is therefore encoded in windows.
Tokens that start at least one lookahead before a window's end are stable and
leave at once; the rest is carried into the next window, so memory doesn't grow
with the text. Ordinary words are shorter than a window and are remembered in a
cache of bounded size.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.tables import map_texts, utf8, worker_shared

WORD_END = "</w>"
CACHED_WORDS = 400_000
NEVER = 1 << 60
ASCII_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(spare)}


def sufficient_lookahead(merges: list[tuple[str, str]], length) -> int:
    """How many symbols from a token's start can decide that token.

    Later text reaches a token only through a chain of ever later merges: a
    merge (u, v) depends on what follows v only if an earlier merge could have
    used v, or a part that v begins with, as its own left half. The longest such
    chain, in symbols, is the bound.
    """
    left_half: dict[str, str] = {}
    reach: dict[str, int] = {}
    longest = 1
    for u, v in merges:
        far, part = length(v), v
        while part is not None:
            far = max(far, reach.get(part, 0))
            part = left_half.get(part)
        far += length(u)
        left_half[u + v] = u
        reach[u] = max(reach.get(u, 0), far)
        longest = max(longest, far)
    return longest + 1


class MergeTable:
    """A vocabulary file's merges, as ranks of id pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.suffix = model.get("end_of_word_suffix") or ""
        ids = self.vocabulary
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.symbol_ids = {s: ids[s] for s in byte_symbols()}
        self.last_ids = {s: ids[s + self.suffix] for s in byte_symbols()}
        self.lookahead = sufficient_lookahead(
            merges, lambda token: len(token.removesuffix(self.suffix)) if self.suffix else len(token))
        self.window = max(256, 4 * self.lookahead)
        self.strings = [""] * (max([*ids.values(), *self.specials.values()]) + 1)
        for token, i in [*ids.items(), *self.specials.items()]:
            self.strings[i] = token

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to one run of symbols, earliest rule first, leftmost place first."""
        rank_of = self.ranks.get
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            ids[i:i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), NEVER)
        return ids

    def symbols_in(self, token_id: int) -> int:
        token = self.strings[token_id]
        return len(token.removesuffix(self.suffix)) if self.suffix else len(token)

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a run that fits in one window, or of a longer one through its windows."""
        if len(word) > self.window:
            return list(self.encode_run(word))
        ids = [*map(self.symbol_ids.__getitem__, word)]
        ids[-1] = self.last_ids[word[-1]]
        return self.merge(ids)

    def encode_run(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one unbroken run of byte symbols, emitted as soon as they are stable."""
        held: list[str] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) > self.window:
                done = 0
                for token in self.merge([self.symbol_ids[s] for s in held]):
                    if done + self.lookahead > len(held):
                        break
                    yield token
                    done += self.symbols_in(token)
                del held[:done]
        if held:
            yield from self.merge([self.symbol_ids[s] for s in held[:-1]] + [self.last_ids[held[-1]]])


class Encoder(dict):
    """Encodes texts word by word; maps a word between white space to its packed ids."""

    def __init__(self, path: str):
        super().__init__()
        self.table = MergeTable(path)
        rules = Tokenizer.from_file(path)
        self.normalise, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = re.compile("(" + "|".join(map(re.escape, self.table.specials)) + ")")
        self.pieces: dict = {}

    def piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            ids = self.table.encode_word(piece)
            found = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) <= 64:
                if len(self.pieces) >= CACHED_WORDS:
                    self.pieces.clear()
                self.pieces[piece] = found
        return found

    def __missing__(self, word: bytes) -> bytes:
        if word.isascii() and b"<|" not in word and min(word) > 32 and max(word) < 127:
            found = b"".join([self.piece(p.decode()) for p in ASCII_PIECES.findall(word.lower())])
        else:
            found = b""
            for k, part in enumerate(self.special.split(word.decode())):
                if k % 2:
                    found += np.array([self.table.specials[part]], "<u4").tobytes()
                elif part:
                    found += b"".join([self.piece(p) for p, _ in self.split(self.normalise(part))])
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


class Decoder:
    """Turns ids back into text as they arrive.

    With readable=False the result is what the vocabulary's own library gives
    for a file without a decoder: token strings with a space between them. With
    readable=True bytes are restored and word ends become spaces; a character
    whose bytes are split over tokens appears once its last byte is there.
    """

    def __init__(self, table: MergeTable, readable: bool = False):
        self.table, self.readable, self.started = table, readable, False
        self.bytes_of = byte_symbols()
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        strings = self.table.strings
        if not self.readable:
            text = " ".join(map(strings.__getitem__, ids))
            text, self.started = (" " if self.started and text else "") + text, self.started or bool(text)
            return text
        out = []
        for token in map(strings.__getitem__, ids):
            if token in self.table.specials:
                out.append(self.utf8.decode(b"", True) + token)
                self.utf8.reset()
                continue
            ends = bool(self.table.suffix) and token.endswith(self.table.suffix)
            out.append(self.utf8.decode(bytes(self.bytes_of[c] for c in token.removesuffix(self.table.suffix or "\0"))))
            if ends:
                out.append(" ")
        return "".join(out)

    def finish(self) -> str:
        return self.utf8.decode(b"", True)


def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary file and Python worker, so that tasks share its cache."""
    return worker_shared(f"encoder {path}", lambda: Encoder(path))


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the decoded text.

    A null text counts as empty: no tokens, and the digest of an empty string.
    Columns of docs other than doc_id and text are ignored; repeated rows give
    repeated results.
    """
    def make():
        words = encoder(vocabulary)
        decimal = [str(i) for i in range(len(words.table.strings))]

        def work(texts: list) -> list:
            counts, id_digests, text_digests = [], [], []
            for text in texts:
                ids = words.encode(text or b"").tolist()
                decoder = Decoder(words.table)
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256((decoder.feed(ids) + decoder.finish()).encode()).hexdigest())
            return [counts, id_digests, text_digests]
        return work

    return map_texts(docs.select("doc_id", utf8()), make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
