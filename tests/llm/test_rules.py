"""Scans against their plain patterns on random texts, and on very long ones. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from starloom.llm import packing, personal_data, secret_scan

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_personal(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (pattern, right) in enumerate(kinds) for m in re.finditer(pattern, text) if right(m)]


def test_personal_data_equals_plain_patterns():
    rng = random.Random(11)
    pieces = [*"0123456789.-+ @()a", "4111 1111 1111 1111", "10.0.0.", "+1 555", "\n", "ſix ", "six ", "о", " (at) ", " dot "]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(25))
        assert personal_data.personal_spans(text)[0] == plain_personal(text), text


def test_old_letters_in_number_words():
    for text in ("ſix ſeven", "page 6 ſix men", "fıve one", "SİX one 5"):
        assert personal_data.redact(text) == text
    assert personal_data.redact("+1 555 zero ſix zero 9999") == "<PHONE>"


def test_scans_of_very_long_texts_end_soon(spark):
    million = 1_000_000
    texts = [" " * million + "(at)" + " " * million + "x", "z" * million, "( " * (million // 2), "a." * (million // 2), "1" * million,
             "+1 " * (million // 3), "a@" * (million // 2), "six " * (million // 4)]
    began = time.monotonic()
    for text in texts:
        personal_data.redact(text)
    assert time.monotonic() - began < 60
    began = time.monotonic()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.spans for r in secret_scan.secret_report(docs).collect()} == {"", f"hex:0:{million}"}
    assert time.monotonic() - began < 60


def test_secrets_equal_plain_patterns(spark):
    rng = random.Random(12)
    pieces = ["secret", "API_KEY", "apikey", "Password", ": ", "=", '"', "'", " ", "abc123", "é", "\n", "AKIA", "ABCD0123", "0a1b2c3d", "x", "deadbeef" * 3]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(30))) for i in range(1500)] + [(-1, ""), (-2, None)]
    found = {r.doc_id: r for r in secret_scan.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), k, m.end()) for k, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24))
                  for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
        written = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest(), text
    assert secret_scan.secret_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_evenly_spread_lengths_leave_little_padding():
    rng = random.Random(0)
    for least in (1, 60):
        demand: dict[int, int] = {}
        for _ in range(200_000):
            size = rng.randint(least, 256)
            demand[size] = demand.get(size, 0) + 1
        chosen = packing.patterns(demand, 256)
        assert all(sum(s * n for s, n in pattern.items()) <= 256 for pattern, _ in chosen)
        placed = {s: sum(p[s] * times for p, times in chosen) for s in demand}
        assert placed == demand
        if least == 1:
            assert sum(times for _, times in chosen) * 256 < 1.01 * sum(s * n for s, n in demand.items())
