from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from helpers import SCHEMA, documents, prose, with_odd_rows
from hypothesis import given, settings
from hypothesis import strategies as st

from logsignal.llm import license_scan, packing, secret_scan, unigram_pieces
from logsignal.llm.license_texts import LICENSES

# All keys and passwords below are made up for the tests.
PLAIN_RULES = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
FRAGMENTS = ["password", "Secret", "token", "api_key", "APIKEY", "=", ":", " ", '"', "AKIA", "abcdef0123456789", "AB12CD34EF56GH78", "é", "x", "-", ".", "\n"]


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, (rule, group, least) in enumerate(PLAIN_RULES.values()) for m in rule.finditer(text) if len(m[group]) >= least]
    return [(list(PLAIN_RULES)[k], a, b) for a, k, b in sorted(found)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_automaton_finds_what_each_rule_finds(text):
    assert secret_scan.scanner(secret_scan.BASE_RULES).spans(text) == plain_spans(text)


def test_secrets_of_odd_rows(spark):
    docs = with_odd_rows(spark, ["é token = abcdefghijkl", "nothing"])
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {1: [("assign", 2, 22)], 2: [], 3: [], 4: [], 5: [], 6: [], None: []}
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect() if r["doc_id"] in (1, 2, 3)} == {1: "é [assign]", 2: "nothing", 3: None}
    assert secret_scan.find_secrets(docs.limit(0)).collect() == []


def test_further_kinds():
    text = "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1B2" * 9
    assert [s[0] for s in secret_scan.scanner().spans(text)] == ["key_block", "host_token"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.text(st.one_of(st.sampled_from("abcXYZéÉİßΣ²½'sdll.,!#-<|>  \n\t\r\x1c12"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_chunks_encode_like_whole_texts(text):
    encoder = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert next(encoder.encode([text])) == encoder._ids(text).tobytes()


def test_packing_of_odd_rows(spark, vocabulary):
    docs = with_odd_rows(spark, [prose(k, 30 + 7 * k) for k in range(40)] + ["a <|endoftext|> b"])
    rows = packing.pack_documents(docs, vocabulary, capacity=256).collect()
    encode = packing.encoder(vocabulary)._ids
    want = []
    for d in docs.collect():
        ids = [*encode(d["text"] or ""), 1]
        want += [(d["doc_id"], k, a, len(ids[a : a + 256]), zlib.crc32(np.array(ids[a : a + 256], "<u4").tobytes())) for k, a in enumerate(range(0, len(ids), 256))]
    assert sorted((tuple(r)[:5] for r in rows), key=repr) == sorted(want, key=repr)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= best_fit([r["length"] for r in rows], 256)
    assert packing.pack_documents(docs.limit(0), vocabulary).collect() == []


def best_fit(lengths, capacity):
    """Sequences that plain best-fit decreasing needs, piece by piece."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fit = min((r for r in rooms if r >= n), default=None)
        if fit is not None:
            rooms.remove(fit)
        rooms.append((capacity if fit is None else fit) - n)
    return len(rooms)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=80))
def test_plan_places_every_piece_once(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    table, places = packing.plan(counts, 60), {}
    for k, (length, rank, each, sequence, offset) in enumerate(table):
        after = table[k + 1][1] if k + 1 < len(table) and table[k + 1][0] == length else counts[length]
        for n in range(after - rank):
            places.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
    assert sorted(n for p in places.values() for _, n in p) == sorted(lengths)
    for p in places.values():
        ends = [0, *(o + n for o, n in sorted(p))]
        assert [o for o, _ in sorted(p)] == ends[:-1] and ends[-1] <= 60
        assert sum(3 * n > 60 for _, n in p) <= 2
    assert len(places) <= best_fit(lengths, 60) + 2


def test_licenses(spark):
    mit = LICENSES["MIT"]
    texts = [
        f"Copyright (c) 2020 Some Body\n\n{mit}",
        mit.lower().replace(",", "").replace(" ", "\n  ", 50).replace("sublicense", "sublicence"),
        f"prose first\n{mit}",
        "prose\n  released under the MIT licence!\nlicensed under CC BY-NC 4.0\nReleased under the MIT License.",
    ]
    got = {r["doc_id"]: (r["license"], r["notices"], r["n_notices"]) for r in license_scan.scan_licenses(with_odd_rows(spark, texts), license_scan.known_licenses(spark)).collect()}
    none = (None, [], 0)
    assert got == {1: ("MIT", [], 0), 2: ("MIT", [], 0), 3: none, 4: (None, ["CC-BY-NC-4.0", "MIT"], 3), 5: none, 6: none, 7: none, 8: none, None: ("MIT", [], 0)}
    assert license_scan.scan_licenses(spark.createDataFrame([], SCHEMA), license_scan.known_licenses(spark)).collect() == []


def test_any_number_of_title_lines(spark):
    texts = ["License\n" * 100_000, "The MIT License\n" * 100_000 + LICENSES["MIT"], "the mit " * 100_000, "(c) 2020 x\n" * 100_000]
    got = license_scan.scan_licenses(documents(spark, texts), license_scan.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r["license"] for r in got] == [None, "MIT", None, None]


def test_license_files_and_headers_as_usually_written(spark):
    apache, gpl = LICENSES["Apache-2.0"], LICENSES["GPL-2.0-only"]
    texts = {
        f"MIT License\n\nCopyright (c) 2020 Some Body\n\n{LICENSES['MIT']}": ("MIT", []),
        f"# The MIT License (MIT)\n\n{LICENSES['MIT']}": ("MIT", []),
        f"BSD 3-Clause License\n\nCopyright (c) 2020, Some Body\n{LICENSES['BSD-3-Clause']}": ("BSD-3-Clause", []),
        apache.replace("[yyyy] [name of copyright owner]", "2020 Some Body"): ("Apache-2.0", []),
        apache.partition("END OF TERMS")[0]: ("Apache-2.0", []),
        gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"): ("GPL-2.0-only", []),
        LICENSES["LGPL-2.1-only"]: ("LGPL-2.1-only", []),
        LICENSES["MPL-2.0"]: ("MPL-2.0", []),
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file': (None, ["Apache-2.0"]),
        " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 3 of the License, or\n * (at your option) any later version.": (None, ["GPL-3.0-or-later"]),
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": (None, ["MPL-2.0"]),
        "// SPDX-License-Identifier: MIT\nimport os": (None, ["MIT"]),
        "MIT License": (None, []),
    }
    docs = spark.createDataFrame([(k, text, None, None, None) for k, text in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert got == dict(enumerate(texts.values()))


@pytest.fixture(scope="module")
def pieces_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_round_trip(spark, pieces_file):
    texts = ["The quick brown fox", "  two  spaces ", "né\n\nx\t😀 ☃", "\x00 ́", "a▁b", *[prose(k, 20) for k in range(5)]]
    docs = with_odd_rows(spark, texts)
    encoded = unigram_pieces.encode_documents(docs, pieces_file)
    back = {r["doc_id"]: (r["text"], r["lossless"]) for r in unigram_pieces.decode_documents(encoded, pieces_file).collect()}
    for d in docs.collect():
        text = (d["text"] or "").replace("▁", " ")
        assert back[d["doc_id"]] == (text, "▁" not in (d["text"] or ""))
    assert unigram_pieces.encode_documents(docs.limit(0), pieces_file).collect() == []


def test_search_finds_the_best_score(pieces_file):
    vocabulary = unigram_pieces.read_pieces(pieces_file)
    scores = {vocabulary.texts[k]: vocabulary.scores[k] for k in vocabulary.usable}
    byte_ids, r = set(vocabulary.byte_ids.tolist()), random.Random(2)
    words = ["▁" + "".join(r.choices("etaoinshrdluéß中😀\n1", k=r.randint(0, 14))) for _ in range(300)]
    for word, ids in zip(words, vocabulary.search(words)):
        best = [0.0] + [-np.inf] * len(word)
        for i in range(len(word)):
            for j in range(i + 1, min(len(word), i + 20) + 1):
                alone = unigram_pieces.BYTE_SCORE * len(word[i].encode()) if j == i + 1 else -np.inf
                best[j] = max(best[j], best[i] + scores.get(word[i:j], alone))
        total = sum(unigram_pieces.BYTE_SCORE if k in byte_ids else vocabulary.scores[k] for k in ids)
        assert abs(total - best[-1]) < 1e-6
