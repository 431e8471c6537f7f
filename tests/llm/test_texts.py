import random
import re

from cabmetrics.llm import personal_data, toxicity
from cabmetrics.llm.license_scan import NOTICES, scan_licenses
from cabmetrics.llm.spot_signatures import edited_text, fingerprint_with_neighbours


def test_fingerprints_tell_edits_from_strangers(odd_docs, no_docs):
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    ids = sorted(texts, reverse=True)
    after = dict(zip(ids, ids[1:] + ids[:1]))
    rows = {row.doc_id: row for row in fingerprint_with_neighbours(odd_docs, ranges=4).collect()}
    assert sorted(rows, reverse=True) == ids
    for i, row in rows.items():
        assert row.n_chars == len(texts[i]) and row.edited_text == edited_text(texts[i], texts[after[i]])
        assert 0 <= row.near_next <= 1
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1
    assert rows[9].near_edited > 0.3 > rows[9].near_next
    assert fingerprint_with_neighbours(no_docs).collect() == []


def test_severity_on_held_out_texts(spark, no_docs):
    """Made-up texts: toxic ones hold made-up insults with varying endings."""
    draw = random.Random(3)

    def text(toxic):
        words = [f"{draw.choice('bcdfgh')}o{draw.choice('lmnrst')}a{draw.randrange(40)}x" for _ in range(80)]
        words = [re.sub(r"[0-9]", "q", w) + "abcdefghij"[draw.randrange(10)] for w in words]
        for _ in range(toxic * draw.randint(2, 6)):
            words[draw.randrange(80)] = draw.choice(["grumbolt", "snarfle"]) + draw.choice(["", "s", "ish"])
        return " ".join(words)

    labels = [int(i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, text(t), t) for i, t in enumerate(labels)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 400").drop("toxic"), docs.where("doc_id < 400"))
    held_out = toxicity.with_severity(docs.where("doc_id >= 400"), model).collect()
    right = sum((row.severity >= toxicity.TOXIC) == bool(row.toxic) for row in held_out)
    assert right >= 0.97 * len(held_out)
    assert toxicity.with_severity(no_docs, toxicity.train(no_docs, docs.limit(0))).collect() == []


def test_every_notice_is_found_in_long_texts(spark, odd_docs):
    filler = " ".join(f"filler{i}" for i in range(40000))
    rows = [(i, f"{filler[: i * 9001]} {text.upper()}. {filler}") for i, text in enumerate(NOTICES.values())]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found if r.contained == 1} >= set(enumerate(NOTICES))
    assert scan_licenses(odd_docs).collect() == []


def test_short_notices_and_file_headers_are_found(spark):
    """Made-up documents with the usual wordings; each tells of one licence only."""
    gnu = "# {0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1}"
    gnu += " Public License as published by\n# the Free Software Foundation, either version {2} of the License, or"
    texts = {
        "Released under the MIT License.": "MIT",
        "This project is licensed under the MIT license": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0",
        gnu.format("This program", "General", 3): "GPL-3.0",
        gnu.format("Example", "General", 2): "GPL-2.0",
        gnu.format("This library", "Lesser General", 3): "LGPL-3.0",
        gnu.format("This library", "Lesser General", 2.1): "LGPL-2.1",
        gnu.format("This program", "Affero General", 3): "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    rows = [(i, f"Some words before. {text}\nand some after it") for i, text in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts.values()))


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(d) for d in re.sub(r"\D", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_exact_spans_equal_the_plain_patterns():
    draw = random.Random(5)
    parts = ["1", "25", "4", "0", ".", " ", "-", "+", "(", ")", "@", "a", "b.c", "%", "é", "4111111111111111"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 40)))
        want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])]
        assert personal_data.exact_spans(text) == want


def test_model_adds_credentials_and_redacts(spark, odd_docs, no_docs):
    """Made-up credentials, addresses and version numbers."""
    draw = random.Random(6)
    texts = []
    for i in range(400):
        key = "".join(draw.choice("0123456789abcdef") for _ in range(40))
        texts.append(f'mail a{i}@example.com now token = "{key}" for release-{i}.txt in room{i:05d}')
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.train(docs)
    cleaned = [row.text for row in personal_data.redacted(docs, model).collect()]
    assert all('mail <email> now token = "<other>" for' in text for text in cleaned)
    assert sum("release-" in text for text in cleaned) == 400
    spans = {row.doc_id: row.spans for row in personal_data.with_spans(odd_docs, model).collect()}
    assert spans[2] == spans[3] == []
    assert personal_data.redacted(no_docs, personal_data.train(no_docs)).collect() == []


def test_credentials_without_spaces_and_long_ones_are_redacted(spark):
    """Made-up credentials in assignments, in JSON without spaces and longer than 200 characters."""
    draw = random.Random(9)
    key = lambda n: "".join(draw.choice("0123456789abcdefghijkXYZ") for _ in range(n))
    forms = ['set token = "{}" now', "set password={} now", 'see {{"id":7,"token":"{}","page":"room-{:05d}"}} now']
    texts = [forms[i % 3].format(key(draw.choice([24, 40, 700])), i) for i in range(600)]
    texts += [f"release-{i}.txt in room{i:05d}" for i in range(600)]
    pages = ",".join(f'"page{i}":"release-{i:05d}"' for i in range(400))
    texts.append(f'{{{pages},"token":"{key(40)}"}}')
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = [r.text for r in personal_data.redacted(docs, personal_data.train(docs)).orderBy("doc_id").collect()]
    assert cleaned[:600] == [forms[i % 3].format("<other>", i) for i in range(600)]
    assert cleaned[600:1200] == texts[600:1200]
    assert cleaned[1200] == f'{{{pages},"token":"<other>"}}'


def test_bsd_licences_are_told_apart(spark):
    opening, third = NOTICES["BSD-2-Clause"], NOTICES["BSD-3-Clause"]
    texts = [f"All rights reserved. {opening}: one, two.", f"{opening}: one, two. Names {third}.", "(c) A. All rights reserved."]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "BSD-2-Clause"), (1, "BSD-3-Clause"), (2, "Proprietary")]


def test_numbers_of_any_length_are_read():
    assert personal_data.exact_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]
    assert personal_data.exact_spans("9" * 5000 + ".1.1.1") == []


def test_held_out_personal_data_is_found(spark):
    """Made-up personal data of several kinds, also with mistyped card numbers, among plain numbers."""
    draw = random.Random(3)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    kinds = [
        lambda: f"a{digits(2)}@mail{digits(1)}.example.com",
        lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
        lambda: digits(16),
        lambda: 'token = "' + "".join(draw.choice("0123456789abcdef") for _ in range(40)) + '"',
    ]
    plain = lambda: draw.choice([f"in {digits(4)}", f"version {digits(1)}.{digits(1)}.{digits(3)}", f"room{digits(5)}", f"{digits(6)} of them"])
    rows = []
    for i in range(1600):
        private = i % 2
        rows.append((i, f"some words {plain()} and {kinds[i // 2 % 4]() if private else plain()} then others"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.train(docs.where("doc_id < 800"), rows=500)
    found = personal_data.with_spans(docs.where("doc_id >= 800"), model).collect()
    caught = sum(bool(r.spans) for r in found if r.doc_id % 2)
    assert caught >= 0.95 * 400
    assert sum(bool(r.spans) for r in found if r.doc_id % 2 == 0) <= 0.02 * 400
