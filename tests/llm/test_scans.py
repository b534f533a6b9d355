"""Licence and secret scans. All credentials here are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import random
import re
import time
from urllib.parse import quote

import pytest

from tapsettle.llm import secret_scan
from tapsettle.llm.licenses import PHRASES, RULES, detections, rules_for, scan, scan_licenses
from tapsettle.llm.secret_scan import find_secrets, scan_secrets
from tapsettle.llm.token_counts import masking_edits
from tests.llm.rows import no_docs, odd_docs

KEY = "AKIA" + "ABCDEFGHIJKLMNOP"


def test_phrases_are_found_by_their_words():
    text = "Über all: Under  the MIT-License; apache LICENSE, version 2.0 (cc by/nc) under the mit licenses"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    places = sorted(
        i for p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
    )
    n, base, first, last, base_labels, labels, score = scan(text)
    assert (n, base, first, last) == (len(words), len(places), places[0], places[-1])
    assert base_labels == "apache-2,cc-by-nc,mit"
    assert set(base_labels.split(",")) <= set(labels.split(",")) and score == 1.0


def test_a_longer_name_suppresses_the_one_inside_it():
    assert len(RULES) > 200
    found = [d[2] for d in detections(b"licensed under the gnu lesser general public license")]
    assert found == ["lgpl"]
    assert [d[2] for d in detections(b"spdx-license-identifier: mpl-2.0")] == ["mpl-2"]
    assert [d[2] for d in detections(b"licensed under cc by-nc-sa 4.0")] == ["cc-by-nc-sa"]
    assert detections(b"a text about nothing") == []


def examples(parsed) -> list[str]:
    """Texts for a parsed pattern that take each of its alternatives once."""
    texts = [""]
    for kind, value in parsed:
        name, choices = str(kind), [""]
        if name == "LITERAL":
            choices = [chr(value)]
        elif name == "IN":
            # The first member of a set; a class such as white space stands for a blank.
            first, what = value[0]
            choices = [" " if str(first) == "CATEGORY" else chr(what[0] if str(first) == "RANGE" else what) if str(first) != "NEGATE" else " "]
        elif name == "BRANCH":
            choices = [t for branch in value[1] for t in examples(branch)]
        elif name == "SUBPATTERN":
            choices = examples(value[3])
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            choices = [t * max(1, value[0]) for t in examples(value[2])] if value[0] else ["", *examples(value[2])]
        texts = [t + choices[0] for t in texts] + [texts[0] + c for c in choices[1:]]
    return texts


def test_keywords_let_every_alternative_of_a_rule_through():
    for rule in RULES:
        texts = [t.encode("latin-1") for t in examples(re._parser.parse(rule.pattern.pattern.decode("latin-1")))]
        matching = [t for t in texts if rule.pattern.search(t)]
        assert matching, rule
        assert all(rule in rules_for(t) for t in matching), rule


def test_standard_names_and_notices_are_found():
    for text, label in (
        ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2", "gpl-2"),
        ("the GNU General Public License", "gpl"), ("the GNU Library General Public License", "lgpl"),
        ("Creative Commons\nAttribution", "cc-by"), ("MIT No Attribution", "mit-0"), ("the Expat license", "mit"),
    ):
        assert scan(text)[5] == label


def test_licence_texts_without_a_name_are_found():
    bsd = """ * Redistribution and use in source and binary forms, with or without
     * modification, are permitted provided that the following conditions are met:
     * 1. Redistributions of source code must retain the above copyright notice.
     * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
     * following disclaimer in the documentation and/or other materials provided with the distribution.\n"""
    name = """ * 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
     * products derived from this software without specific prior written permission.\n"""
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
    gpl = """# it under the terms of the GNU General Public License as published by
    # the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
    for text, label in (
        (bsd + end, "bsd-2"), (bsd + name + end, "bsd-3"), (mit, "mit"), (isc, "isc"),
        ("you can redistribute it and/or modify\n" + gpl, "gpl-2"), (bsd[:80], ""),
    ):
        assert scan(text)[5] == label


def test_secrets_in_plain_text():
    text = f'Token = "abcdefgh1234" api_key: short PASSWD=x {KEY} 0123456789abcdef0'
    base, spans = find_secrets(text)
    assert [(k, text[s:e]) for k, s, e in base] == [
        ("assign", 'Token = "abcdefgh1234'), ("access", KEY), ("hex", "0123456789abcdef0"),
    ]
    assert spans == base


def test_secrets_behind_nested_encodings_map_to_their_place():
    inner = quote(f'password = "{"q" * 14}"')
    for _ in range(2):
        inner = base64.b64encode(gzip.compress(inner.encode(), mtime=0)).decode()
    text = f"see {inner} end \\u0041{KEY[1:]} and token%3D%22abcdefghijkl%22"
    base, spans = find_secrets(text)
    assert base == []
    assert ("assign", 4, 4 + len(inner)) in spans
    assert ("access", text.index("\\u"), text.index(" and")) in spans
    assert any(k == "assign" and text[s:].startswith("token%3D") for k, s, _ in spans)


def test_secrets_in_wrapped_base64():
    # Made-up text and password; the filler puts the password over the first line break.
    plain = f"{'x ' * 22}password = abcdefghijklmnop {'and more words ' * 9}"
    packed = gzip.compress(b" ".join(b"%d" % (i * i) for i in range(99)) + b" password = abcdefghijklmnop", mtime=0)
    for data, width in ((plain.encode(), 76), (packed, 76), (packed, 64)):
        code = base64.b64encode(data).decode().rstrip("=")
        lines = [code[i : i + width] for i in range(0, len(code), width)]
        for gap in ("\n", "\r\n", "\n    ", "\\n"):
            for before, after in (("see: ", "."), ("Attachment\n", "\nEnd of it")):
                text = before + gap.join(lines) + after
                end = len(before) + (2 * width + len(gap) if data is not packed else len(gap.join(lines)))
                assert ("assign", len(before), end) in find_secrets(text)[1], text


def test_secrets_in_base64_after_a_path():
    code = base64.urlsafe_b64encode(b"token = abcdefghijklmno?>").decode().rstrip("=")
    for before, after in (("/reset/", ""), ("/reset-it/v1_", "/confirm/now"), ("/a/", "?x=1")):
        text = f"https://example.org{before}{code}{after}"
        start = text.index(code)
        assert ("assign", start, start + len(code)) in find_secrets(text)[1], text


def test_secrets_in_data_that_unpacks_to_more_than_one_window(monkeypatch):
    monkeypatch.setattr(secret_scan, "WINDOW", 1 << 16)
    monkeypatch.setattr(secret_scan, "PIECE", 1 << 12)
    filler = "é und ein paar Worte. " * 9000
    for pack in (gzip.compress, bz2.compress, lzma.compress, lambda d: gzip.compress(bz2.compress(d))):
        for at in (0, 65530, 100_001, len(filler)):
            code = base64.b64encode(pack((filler[:at] + " password = abcdefghijklmnop " + filler[at:]).encode())).decode()
            assert find_secrets(code)[1] == [("assign", 0, len(code))]
        code = base64.b64encode(pack(filler.encode())).decode()
        assert find_secrets(code)[1] == []
    code = base64.b64encode(b"x^2 is text, token = abcdefghijklmnop").decode()
    assert find_secrets(code)[1] == [("assign", 0, len(code))]


def test_scans_of_odd_rows(spark):
    for scan_all in (scan_licenses, scan_secrets):
        assert scan_all(odd_docs(spark)).count() == 9
        assert scan_all(no_docs(spark)).count() == 0
    blank = scan_licenses(odd_docs(spark)).where("doc_id = 3").first()
    assert blank["n_words"] == 0 and blank["first_word"] is None and blank["labels"] == ""


def wrapped(pick: random.Random, secret: str) -> str:
    """The made-up credential as it is, or behind one or two encodings."""
    plain = f"password={secret}"
    coded = base64.b64encode(plain.encode()).decode()
    return pick.choice([plain, coded, quote(coded, safe=""), base64.b64encode(coded.encode()).decode(), quote(quote(plain, safe=""), safe="")])


def test_every_place_of_an_encoded_secret_is_found():
    pick = random.Random(2)
    for _ in range(60):
        secrets = ["zebra" + "".join(pick.choices("ghijk", k=10)) for _ in range(2)]
        text, places = "", []
        for _ in range(pick.randrange(1, 7)):
            text += pick.choice(["some words, ", "line\n", "x; "])
            piece = wrapped(pick, pick.choice(secrets))
            places.append(("assign", len(text), len(text) + len(piece)))
            text += piece + " "
        found = find_secrets(text)[1]
        assert [s for s in found if s[0] == "assign"] == places


def test_content_that_holds_itself_ends(monkeypatch):
    monkeypatch.setattr(secret_scan, "_inner_layers", lambda layer: iter([secret_scan._spread(layer.text, 0, len(layer.text))]))
    assert find_secrets("password=zebrazebrazebra")[1] == [("assign", 0, 24)]


@pytest.mark.parametrize("text", [
    "%" + "25" * 50_000 + "41",
    "&#38;" + "#38;" * 20_000 + "#65;",
    "/".join(base64.b64encode(b"some words %05d here" % i).decode().strip("=") for i in range(4000)),
    "a" * 1_000_000,
])
def test_long_encoded_texts_take_little_time(text):
    began = time.monotonic()
    find_secrets(text)
    assert time.monotonic() - began < 5


def test_many_licence_mentions_take_little_time():
    text = b"under the mit license or the apache license 2.0, " * 20_000
    began = time.monotonic()
    found = detections(text)
    assert time.monotonic() - began < 20
    few = detections(text[:490])
    assert found[: len(few)] == few


def test_detections_inside_others_are_suppressed_as_by_comparing_all():
    text = b"licensed under the apache license, version 2.0 (the license); mit license. license: mit\ngnu general public license version 3" * 5
    found = [(r.priority, m.start() - m.end(), m.start(), m.end(), r) for r in rules_for(text) for m in r.pattern.finditer(text)]
    kept = []
    for _, _, start, end, rule in sorted(found, key=lambda f: f[:4]):
        if not any(s <= start and end <= e for s, e, _, _ in kept):
            kept.append((start, end, rule.label, rule.confidence))
    assert detections(text) == sorted(kept)


def test_a_long_word_beside_an_address_is_read_once():
    text = "a" * 1_000_000 + " ann@example.org"
    began = time.monotonic()
    assert masking_edits(text) == [(1_000_001, 1_000_016, "<EMAIL>")]
    assert time.monotonic() - began < 5
