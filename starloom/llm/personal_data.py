"""Personal data in texts, also where it is disguised, with exact source positions.

A transducer rewrites look-alike letters, spelled-out digits and "at"/"dot"
disguises, and records where each rewritten part came from. The detectors run on
the text as it is and, where anything was rewritten, on the rewritten text too;
what they find there is mapped back to the source characters.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame

from starloom.llm.tables import fields_of, map_texts, utf8

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, which keeps long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGIT_WORDS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
DIGIT_OF = {word: str(n) for n, word in enumerate(DIGIT_WORDS)} | {"oh": "0", "plus": "+"}
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁոАВЕКМНОРСТХοαν", "aeopcyxijsdnABEKMHOPCTXoav", strict=True))
WORD = "|".join([*DIGIT_WORDS, "oh"])
# Letters beyond ASCII that match an ASCII one when case is ignored.
SAME_LETTER = str.maketrans("\u017f\u0131\u0130", "sii")
# Number words count as digits beside figures or each other; whether they make up a number is for the detectors to say.
DISGUISE = re.compile(
    r"(?P<at>[\[({<]\s*(?:at|@)\s*[\])}>]\s*|(?<=[a-z0-9]) at (?=[a-z0-9-]+(?: dot |\s*[\[({<]\s*dot)))"
    r"|(?P<dot>[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
    rf"|(?P<digits>\b(?:plus[ -]+)?(?:{WORD})(?:[ ,-]+(?:{WORD}))+\b|\bplus[ -]+(?=[0-9])"
    rf"|(?<=[0-9)][ -])(?:{WORD})\b|\b(?:plus[ -]+)?(?:{WORD})(?=[ -]\(?[0-9]))"
    rf"|(?P<letter>[{''.join(LOOKALIKES)}！-～])", re.IGNORECASE)
# Cheap signs that a text may hold a disguise at all.
HINT = re.compile(rf"[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]| dot |\b(?:{WORD}|plus)[ ,-]+\(?(?:[0-9]|(?:{WORD})\b)"
                  rf"|[0-9)][ -](?:{WORD})\b", re.IGNORECASE)
FOREIGN = re.compile(f"[{''.join(LOOKALIKES)}！-～]")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        size = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def detect(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind, start, end) of the identifiers in a text, by kind and start."""
    spans = [(0, *span) for span in emails(text)]
    small = lambda part: len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255
    spans += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def reveal(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its parts as (start and length here, start and end in the source)."""
    out, parts, here, last = [], [], 0, 0

    def put(piece: str, start: int, end: int) -> None:
        nonlocal here
        if piece:
            parts.append((here, len(piece), start, end))
            out.append(piece)
            here += len(piece)

    for m in DISGUISE.finditer(text):
        found, start = m[0], m.start()
        if found[0] in "[({<":
            # White space before a bracketed disguise belongs to it.
            start = last + len(text[last:start].rstrip())
        put(text[last:start], last, start)
        if m.lastgroup == "digits":
            for word in re.finditer("[a-z]+", found, re.IGNORECASE):
                put(DIGIT_OF[word[0].translate(SAME_LETTER).lower()], start + word.start(), start + word.end())
        else:
            letter = LOOKALIKES.get(found) or chr((ord(found[0]) - 0xFEE0) % 0x110000)
            put({"at": "@", "dot": "."}.get(m.lastgroup, letter), start, m.end())
        last = m.end()
    put(text[last:], last, len(text))
    return "".join(out), parts


def source_span(parts: list[tuple[int, int, int, int]], start: int, end: int) -> tuple[int, int]:
    """The source characters behind a span of the revealed text; rewritten parts count whole."""
    part = lambda at: parts[bisect_right(parts, at, key=lambda p: p[0]) - 1]
    here, size, first, stop = part(start)
    begin = first + start - here if size == stop - first else first
    here, size, first, stop = part(end - 1)
    return begin, first + end - here if size == stop - first else stop


def personal_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans found in the text as it is, and further ones found behind disguises."""
    plain = detect(text)
    if not (HINT.search(text) or not text.isascii() and FOREIGN.search(text)):
        return plain, []
    shown, parts = reveal(text)
    # How far plain spans reach that begin at or before each start.
    starts, ends = zip(*sorted(s[1:] for s in plain), strict=True) if plain else ((), ())
    reach = [0, *accumulate(ends, max)]
    hidden = []
    for kind, start, end in detect(shown):
        span = source_span(parts, start, end)
        # A plain span often is only the undisguised end of an identifier, so it hides nothing wider than itself.
        if reach[bisect_right(starts, span[0])] < span[1]:
            hidden.append((kind, *span))
    return plain, hidden


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def personal_report(docs: DataFrame) -> DataFrame:
    """Per row of docs: spans counted by kind, a digest of the undisguised ones, and all as text.

    Positions count characters, the end is exclusive. A null or empty text has none.
    Rows that repeat a document are reported each.
    """
    def make():
        def work(texts: list) -> list:
            found = [personal_spans((t or b"").decode()) for t in texts]
            counts = [[sum(s[0] == k for s in plain) for plain, _ in found] for k in range(len(KINDS))]
            return [*counts, [hashlib.sha256(written(plain).encode()).hexdigest() for plain, _ in found],
                    [written(plain + hidden) for plain, hidden in found]]
        return work

    return map_texts(docs.select("doc_id", utf8()), make,
                     "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets."""
    plain, hidden = personal_spans(text)
    out, last = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in plain + hidden):
        if start >= last:
            out += [text[last:start], f"<{KINDS[kind].upper()}>"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def redacted(docs: DataFrame) -> DataFrame:
    """docs with personal data replaced in text; null texts and all other columns stay."""
    def make():
        return lambda texts: [[None if t is None else redact(t.decode()) for t in texts]]

    return map_texts(docs.select(*fields_of(docs, "text"), utf8()), make, "text string").select(*fields_of(docs))
