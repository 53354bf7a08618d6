"""Each job on a small table of odd rows, against plain Python versions of its rules.

All texts, names, keys and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import (bpe, language, licences, line_dedup, near_duplicates, packing, personal_data, quality,
                          secret_scan)
from starloom.llm.tables import likely_wanted

SHARED = "this line stands in several documents"
WORDS = [f"word{i}" for i in range(400)]
BASE = " ".join(WORDS[:200])
ROWS = [
    (1, None, "en"), (2, "", None), (3, "   \n\n", "en"), (4, "one", "en"),
    (5, BASE, "en"), (6, BASE, "en"), (7, BASE.replace("word7 ", "other "), "en"), (7, BASE.replace("word7 ", "other "), "en"),
    (8, BASE.upper(), None), (9, f"{SHARED}\nonly here and nowhere else", "en"), (10, f" {SHARED.upper()} \nsecond", "en"),
    (11, f"first\n{SHARED}\n{SHARED}", "en"), (12, "x" * 5000 + " é日本 " + "ab" * 3000, "en"),
    (13, "a b c a b c a b c\nsame\nsame " + "# " * 60, "en"),
    (14, "api_key = 'abcdef123' mail jo@example.com from 10.0.0.1, call +1 (555) 010-9999", "en"),
    (15, "Released under the MIT Licence!", "en"), (None, "a row without an id", "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns of the jobs' own names must not disturb them.
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string").withColumn("key", F.lit(1)).withColumn(
        "score", F.lit(None).cast("double"))


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_near_duplicates_match_brute_force(docs, none):
    def sets(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    texts = {i: sets(t) for i, t, _ in ROWS if i is not None}
    lowest = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if texts[a] and texts[b] and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = near_duplicates.near_duplicates(docs, 2).collect()
    assert len(found) == len(ROWS)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(texts[r.doc_id]), lowest[r.doc_id], lowest[r.doc_id] == r.doc_id)
        else:
            assert r.kept
    assert near_duplicates.near_duplicates(none).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 5])
def test_dense_group_loses_no_link(spark, monkeypatch, block):
    # With small blocks the region counts as crowded, and texts meet by their rare shingles.
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(4)
    base = [rng.choice(WORDS) for _ in range(120)]
    texts = [[rng.choice(WORDS) if rng.random() < 0.04 else w for w in base] for _ in range(150)]
    sets = [set(zip(t, t[1:], strict=False)) for t in texts]
    lowest = list(range(150))
    for _ in range(6):
        for a in range(150):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table, 2).collect()}
    assert found == dict(enumerate(lowest))


def kept_lines(rows):
    holders = defaultdict(list)
    key = lambda line: line.strip(" \t\n\r\v\f").lower()
    for i, t, _ in rows:
        for k in {key(line) for line in (t or "").split("\n")}:
            if i is not None and len(k) >= 20:
                holders[k].append(i)
    return Counter((i, "\n".join(line for line in (t or "").split("\n") if i is None or len(holders[key(line)]) < 3
                                 or max(holders[key(line)]) == i)) for i, t, _ in rows)


def test_shared_lines_stay_once_and_documents_can_be_taken_back(spark, docs, none):
    result = line_dedup.deduplicated_lines(docs).select("source.doc_id", "text").collect()
    assert Counter(map(tuple, result)) == kept_lines(ROWS)
    halves = [docs.where("doc_id < 10"), docs.where("doc_id >= 10 or doc_id is null")]
    index = line_dedup.LineIndex.empty(spark).insert(halves[0]).insert(halves[1])
    both = line_dedup.without_repeats(docs, index).select("source.doc_id", "text").collect()
    assert Counter(map(tuple, both)) == kept_lines(ROWS)
    less = index.remove(spark.createDataFrame([(11,)], "doc_id long"))
    rest = docs.where("doc_id is null or doc_id <> 11")
    after = line_dedup.without_repeats(rest, less).select("source.doc_id", "text").collect()
    assert Counter(map(tuple, after)) == kept_lines([r for r in ROWS if r[0] != 11])
    assert line_dedup.deduplicated_lines(none).count() == 0


def test_index_gets_more_shards_as_it_grows(spark, docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARDS", 1)
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 3)
    index = line_dedup.LineIndex.empty(spark).insert(docs.where("doc_id = 1"))
    grown = index.insert(docs.where("doc_id <> 1 or doc_id is null"))
    assert grown.shards > 2 * index.shards
    result = line_dedup.without_repeats(docs, grown).select("source.doc_id", "text").collect()
    assert Counter(map(tuple, result)) == kept_lines(ROWS)


def test_lines_that_share_a_mark_can_be_taken_back_alone(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARDS", 1)
    held = {}
    for i in range(100_000):
        line = f"one of many different lines {i}"
        key = int.from_bytes(line_dedup.line_key(line.encode())[:8], "little")
        other = held.setdefault((key >> 48, key % 16), line)
        if other != line:
            break
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    index = line_dedup.LineIndex.empty(spark).insert(docs((1, other))).insert(docs((2, line)))
    index = index.remove(spark.createDataFrame([(1,)], "doc_id long")).insert(docs((3, line), (4, line)))
    assert [(r.n_docs, r.keeper) for r in index.counts.collect()] == [(3, 4)]


def test_tokens_and_packing_equal_the_tokenizer_library(docs, none):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, _ in ROWS}
    for r in bpe.token_digests(docs, path).collect():
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        text = library.decode(ids[r.doc_id], skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    pieces = packing.pack(docs, path).collect()
    assert sum(p.length for p in pieces) == sum(len(ids[i]) + 1 for i, _, _ in ROWS)
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= packing.SEQUENCE_TOKENS
    assert packing.pack(none, path).count() == 0


def test_new_words_of_many_texts_are_learned_at_once(monkeypatch):
    path = bpe.vocabulary_path()
    rng = random.Random(8)
    # Made-up words, some with symbols, other scripts, loose accents or special tokens.
    ends = ["", "", ",", "...", "###", "'s", "'", "&&&.", "7", "-8", "<|endoftext|>", "<|ENDOFTEXT|>", "\u030c", "\u00a0x", "\u00d7", "\u0416"]
    texts = ["", " ", *(" ".join("".join(rng.choices("aeiourstlnJÉßà", k=rng.randint(1, 9))) + rng.choice(ends)
                               for _ in range(80)) for _ in range(60))]
    words, calls = packing.WordIds(path), []
    learn = words.learn
    monkeypatch.setattr(words, "learn", lambda new: (calls.append(len(new)), learn(new)))
    library = Tokenizer.from_file(path)
    right = [library.encode(t, add_special_tokens=False).ids for t in texts]
    ids = lambda: [[*memoryview(c).cast("I")] for c in words.encode([t.encode() for t in texts])]
    assert ids() == right and len(calls) == 1
    # Little room: words are forgotten and learned again, text by text.
    monkeypatch.setattr(packing, "CACHED_WORDS", 300)
    monkeypatch.setattr(packing, "GROUP_BYTES", 500)
    assert ids() == right and len(calls) > 20


def test_unbroken_runs_are_encoded_in_windows():
    table, library = bpe.MergeTable(bpe.vocabulary_path()), Tokenizer.from_file(bpe.vocabulary_path())
    rng = random.Random(2)
    for letters in ("a", "ab", "the", "abcdefghijklmnopqrstuvwxyz"):
        run = "".join(rng.choice(letters) for _ in range(3 * table.window))
        assert list(table.encode_run(run)) == library.encode(run, add_special_tokens=False).ids


def test_readable_decoding_restores_words():
    words = bpe.encoder(bpe.vocabulary_path())
    decoder = bpe.Decoder(words.table, readable=True)
    text = "".join(decoder.feed([i]) for i in words.encode("déjà vu 日本".encode()).tolist()) + decoder.finish()
    assert text == "déjà vu 日本 "


def test_quality_measures(docs, none):
    found = {r.doc_id: r for r in quality.apply_policy(quality.ledger(docs)).collect()}
    assert (found[13].n_repeat_words, found[13].n_symbols, found[13].n_dup_lines) == (69, 60, 0)
    assert found[1].n_words == 0 and found[1].base_failed and not found[1].kept
    assert found[5].kept and found[5].n_words == 200
    assert {r.rule: r.failed for r in quality.ablation(quality.ledger(docs)).collect()}["mostly_symbols"] == 0
    assert quality.ledger(none).count() == 0


def test_secrets_need_their_complement(spark, docs):
    key, access = "Ab1" * 13 + "x", "AKIA" + "B" * 16
    rows = [(1, f"é {access} then {key}"), (2, f"{key} alone"), (3, "secret: token: abcdefgh"), (4, None)]
    found = {r.doc_id: r for r in secret_scan.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].spans == "access:2:22,key:28:68"
    assert found[2].spans == found[3].spans == found[4].spans == ""
    assert secret_scan.secret_report(docs).count() == len(ROWS)


def test_secrets_in_environment_files(spark):
    # Made-up credentials.
    key, access = "Ab1" * 13 + "x", "AKIA" + "B" * 16
    pair = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n"
    rows = [(1, pair), (2, f"{pair}URL=https://files.example.com"), (3, f"{access} secret={key}"), (4, f"KEY={key}")]
    found = {r.doc_id: r.spans for r in secret_scan.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == "access:18:38,key:61:101"
    assert found[2] == "access:18:38,key:61:101,endpoint:106:131"
    assert found[3] == "access:0:20,assign:21:68" and found[4] == ""


def test_personal_data_keeps_source_positions(docs):
    text = "ünlike jo (at) mail (dot) example (dot) org or +1 555 010 9999"
    plain, hidden = personal_data.personal_spans(text)
    assert [text[a:b] for _, a, b in plain] == ["+1 555 010 9999"]
    assert [text[a:b] for _, a, b in hidden] == ["jo (at) mail (dot) example (dot) org"]
    changed = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert changed[14] == "api_key = 'abcdef123' mail <EMAIL> from <IP>, call <PHONE>"
    assert changed[1] is None and changed[5] == BASE


def test_partly_disguised_addresses_are_hidden_whole():
    # Made-up addresses; the first and third hold a Cyrillic о.
    for address in ("jane.d\u043ee@example.com", "jane dot doe@example.com", "jane@example.c\u043em"):
        text = f"ask {address}, please"
        plain, hidden = personal_data.personal_spans(text)
        assert len(plain) == 1 and [text[a:b] for _, a, b in hidden] == [address]
        assert personal_data.redact(text) == "ask <EMAIL>, please"
    assert personal_data.personal_spans("jo@example.com, n\u043et disguised")[1] == []


def test_numbers_that_mix_figures_and_words_are_hidden():
    # Made-up numbers; the card is a well-known test number.
    for number in ("+1 555 zero one zero 9999", "+1 (555) zero 10 9999", "plus 1 555 010 nine nine nine nine",
                   "plus one 555 010 9999", "+1 555 010 999 nine"):
        assert personal_data.redact(f"call {number}. One of us answers") == "call <PHONE>. One of us answers"
    assert personal_data.redact("card four 111 1111 one one 11 1111, two left") == "card <CARD>, two left"
    for harmless in ("one or two of 300 people", "chapter 3 one two three", "plus 20 more"):
        assert personal_data.redact(harmless) == harmless


def test_emails_equal_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("ab@@..- ") for _ in range(30))
        assert list(personal_data.emails(text)) == [m.span() for m in pattern.finditer(text)]


def test_licences(docs):
    found = {r.doc_id: r for r in licences.licence_scan(docs).collect()}
    assert found[15].license == "MIT" and found[5].licenses == []


def test_full_licence_texts(spark):
    holder = "Copyright (c) 2020 Somebody Made Up\nAll rights reserved.\n\n"
    texts = [(name, text) for name, text in licences.known_wordings() if len(text) > 5000]
    assert {name for name, _ in texts} == {*licences.LONG}
    texts += [("MIT", holder + licences.MIT), ("BSD-2-Clause", holder + licences.BSD_2),
              ("BSD-3-Clause", holder + licences.BSD_3.replace("the copyright holder nor", "Somebody nor"))]
    comment = lambda text: "# tool.py: a made-up file\n#\n" + "\n".join(f"# {line}" for line in text.split("\n")) + "\nimport os\n"
    rows = [(i, text) for i, (_, text) in enumerate(texts)] + [(-1 - i, comment(text)) for i, (_, text) in enumerate(texts)]
    found = {r.doc_id: r for r in licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (name, _) in enumerate(texts):
        assert (found[i].license, found[i].licenses) == (name, [name])
        assert (found[-1 - i].license, found[-1 - i].licenses) == (None, [name])


def test_licence_headers_and_own_wordings(spark):
    header = """/* Frob is free software: you can redistribute it and/or modify
 * it under the terms of the GNU Lesser General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""
    docs = spark.createDataFrame([(1, header), (2, licences.APACHE_HEADER), (3, "Do as you like!")], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.licenses) for r in licences.licence_scan(docs).collect()}
    assert found == {1: (None, ["LGPL-3.0"]), 2: ("Apache-2.0", ["Apache-2.0"]), 3: (None, [])}
    own = {r.doc_id: r.license for r in licences.licence_scan(docs, [("Own", "do as you like")]).collect()}
    assert own == {1: None, 2: None, 3: "Own"}


def test_languages_of_held_out_documents(spark, sf001, docs, none):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    right = (language.languages(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0])
    assert right > 0.95
    odd = {r.doc_id: r for r in language.languages(docs).collect()}
    assert odd[1].lang_pred == odd[3].lang_pred == "und" and odd[5].lang_pred == "en"
    assert language.languages(none).count() == 0


def test_without_labels_no_language_is_known(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r.lang_pred, r.score) for r in language.languages(unlabelled).collect()} == {("und", 0.0)}
    kept = corpus_pipeline.keep_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i, t, _ in ROWS if any(map(str.isalpha, t or "")))


def test_noise_is_no_language(spark, sf001):
    rng = random.Random(7)
    noise = [" ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 10))) for _ in range(60))
             for _ in range(50)]
    clean = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    table = clean.unionByName(spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(noise)], clean.schema))
    kept = corpus_pipeline.keep_languages(spark, table, "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == clean.where(F.col("text").rlike(r"\p{L}")).count()


def test_unbroken_text_is_read_to_its_end():
    # Made-up languages whose words differ in the middle alone, far from both ends.
    rng = random.Random(6)
    run = lambda letters: ("same" * 5 + "".join(rng.choice(letters) for _ in range(30)) + "same" * 2).encode()
    letters = {"aa": "bcdfg", "bb": "hjklp"}
    model = language.fit([(lang, [run(some) for _ in range(30)]) for lang, some in letters.items() for _ in range(5)])
    assert all(model.predict([run(some)])[0] == [lang] for lang, some in letters.items() for _ in range(20))


def test_prefilter_keeps_every_wanted_row(spark):
    rows = spark.range(-500, 20_000).withColumnRenamed("id", "key")
    wanted = spark.range(-500, 20_000, 37)
    left = {r.key for r in likely_wanted(rows, "key", wanted).collect()}
    assert set(range(-500, 20_000, 37)) <= left
    assert len(left) < 1_000
    assert likely_wanted(rows, "key", wanted.where("id is null")).count() == 0
