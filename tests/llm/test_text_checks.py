"""Benchmark windows, personal data, licences, classifiers, tokens and web
archives. All texts, numbers and addresses are made up for the tests."""

import base64
import hashlib
import io
import os
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlake.llm import decontaminate, licences, personal_data, pieces, quality, toxicity, warc
from tierlake.sources.workspace import landed


def test_contamination(spark):
    item = [f"b{i}" for i in range(20)]
    docs = [
        (1, "Start " + " ".join(item).upper() + " end", 0),
        (2, " ".join(item[:12]) + " x " + " ".join(item[12:]), 0),
        (3, "only Three Words here", 0),
        (4, "x " * 200 + "three, words", 0),
        (5, None, 0), (6, "", 0), (None, " ".join(item[4:17]), 0), (1, " ".join(item[4:17]), 0),
    ]
    items = [(7, " ".join(item)), (8, "three words"), (8, "three words"), (10, " ".join(item[2:19])), (11, None), (None, "..."), (12, "  ")]
    df, bench = spark.createDataFrame(docs, "doc_id long, text string, n_words int"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.n_words): (r.n_hit, r.item_ids, r.contaminated) for r in decontaminate.contamination(df, bench).collect()}
    assert got == {
        (1, 22): (20, ["10", "7"], True), (2, 21): (0, [], False), (3, 4): (2, ["8"], True), (4, 202): (2, ["8"], False),
        (5, 0): (0, [], False), (6, 0): (0, [], False), (None, 13): (13, ["10", "7"], True), (1, 13): (13, ["10", "7"], True),
    }
    assert [r.doc_id for r in decontaminate.drop_contaminated(df, bench).orderBy("doc_id").collect()] == [2, 4, 5, 6]
    assert not decontaminate.contamination(df, bench.limit(0)).where("n_hit > 0").count()


def test_personal_data(spark):
    texts = {
        "write é to ann.b@mail.example.org, or x@y": "write é to <email>, or x@y",
        "host 10.0.0.255 not 10.0.0.256": "host <ip> not 10.0.0.256",
        "pay 4111 1111 1111 1111 or 4111 1111 1111 1112": "pay <card> or 4111 1111 1111 1112",
        "+44 20 7946 0958 and +1 2": "<phone> and +1 2",
        "bank GB82 WEST 1234 5698 7654 32 but GB82 WEST 1234 5698 7654 33": "bank <iban> but GB82 WEST 1234 5698 7654 33",
        "call 555-010-9999": "call <local_phone>", "part 555-010-9999": "part 555-010-9999",
        "": "", "a" * 300_000: "a" * 300_000, "1" * 300_000: "1" * 300_000,
    }
    df = spark.createDataFrame([(t, 1) for t in [*texts, None]], "text string, spans int")
    got = personal_data.mask_personal_data(df).collect()
    assert {r.text for r in got} == {*texts.values(), None}


def test_licences(spark):
    bsd = [licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = {
        "Words.\nReleased under the MIT License.\nMore words": ["MIT"],
        "# " + bsd[0] + "\n 1. " + bsd[1].replace("copyright notice,", "copyright\n    notice,") + "\n 2. " + bsd[2]: ["BSD-2-Clause"],
        " ".join(bsd): ["BSD-3-Clause"],
        bsd[0]: [], "The MIT License is short.": [], "": [],
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "CC-BY-NC-4.0"],
    }
    df = spark.createDataFrame([(t, t) for t in [*texts, None]], "doc_id string, text string")
    assert {r.doc_id: r.licences for r in licences.scan_licences(df).collect()} == {**texts, None: []}


def test_common_licences(spark):
    bsd = " ".join(licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    later = " as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        bsd + " Neither the name of Google Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.": ["BSD-3-Clause"],
        free + "General Public License" + later.format(2): ["GPL-2.0-or-later"],
        free + "Lesser General Public License" + later.format("2.1"): ["LGPL-2.1-or-later"],
        free + "Affero General Public License" + later.format(3): ["AGPL-3.0-or-later"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n\nWords.\n" + free + "Lesser General Public License" + later.format("2.1"): ["LGPL-2.1-only"],
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n": ["GPL-3.0-only"],
        "Apache License\n  Version 2.0, January 2004\n": ["Apache-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        licences.SENTENCES["unlicense-grant"]: ["Unlicense"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR mit */": ["GPL-2.0-or-later", "MIT"],
        "Grains is dual-licensed under MIT or Apache-2.0.": ["Apache-2.0", "MIT"],
        "Released under GPLv3+.": ["GPL-3.0-or-later"], "This is not licensed under the MIT License.": [],
    }
    df = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    assert {r.doc_id: r.licences for r in licences.scan_licences(df).collect()} == texts


def test_wrapped_licences(spark):
    grant, notice = licences.SENTENCES["mit-grant"], "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    wrapped = grant.replace("in the Software", "in the\nSoftware").replace('(the "', '(the\n"') + "\n\n" + notice.replace("of the ", "of the\n")
    texts = {"Copyright 2020 A. Person\n" + wrapped: ["MIT"]}
    texts |= {sign + wrapped.replace("\n", "\n" + sign): ["MIT"] for sign in ("-- ", ";; ", "% ", "> ", "REM ", "dnl ", " * ")}
    texts["A heading\nReleased under the MIT License\nMore words"] = ["MIT"]
    df = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    assert {r.doc_id: r.licences for r in licences.scan_licences(df).collect()} == texts


def test_classifiers_on_held_out_texts(spark):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdeotns"), 5)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choice(words, 40).tolist()
        toxic, good = i % 3 == 0, i % 2 == 0
        if toxic:
            text[5:5] = ["grumblewort", "snollygoster"]
        rows.append((i, " ".join(text) + "." if good else " | ".join(text).upper(), int(toxic), int(good)))
    rows += [(None, None, 1, 0), (900, None, 0, 1), (901, "", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    labels = df.where("doc_id % 5 != 0").drop("text")
    for module, label in ((toxicity, "toxic"), (quality, "quality")):
        scored = df.withColumn("p", module.fit(df, labels).score(F.col("text"))).collect()
        assert all(0 <= r.p <= 1 for r in scored)
        held = [r for r in scored if r.doc_id is not None and r.doc_id % 5 == 0 and r.text]
        assert np.mean([(r.p >= 0.5) == r[label] for r in held]) > 0.9, (label, [round(r.p, 2) for r in held if r[label]][:9])
        untaught = df.select(module.fit(df, labels.limit(0)).score(F.col("text")).alias("p"))
        assert untaught.where("p > 0.5").count() == 0


def toxic_found(spark, texts, toxic, held):
    """Whether each held-out text is scored toxic by a model trained on the texts."""
    model = toxicity.train(texts, np.array(toxic))
    df = spark.createDataFrame(list(enumerate(held)), "id int, text string")
    return [r.p >= 0.5 for r in df.select("id", model.score(F.col("text")).alias("p")).orderBy("id").collect()]


def test_rare_toxic_words_are_learned(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeotns"), 6)) for _ in range(500)]
    rude = ["".join(rng.choice(list("fghijklmpqruvwxyz"), 8)) for _ in range(20)]
    texts = [" ".join([*rng.choice(words, 30), *([rude[i % 20]] if i < 380 else [])]) for i in range(2000)]
    held = [" ".join([*rng.choice(words, 30), *([rude[i]] if i < 20 else [])]) for i in range(100)]
    found = toxic_found(spark, texts, [int(i < 380) for i in range(2000)], held)
    assert np.mean(found[:20]) > 0.9 and np.mean(found[20:]) < 0.1


def test_toxic_terms_are_found_in_text_without_spaces(spark):
    rng = np.random.default_rng(4)
    signs, term = [chr(0x4E00 + i) for i in range(300)], "\u9f98\u9f99\u9f9a"

    def text(toxic):
        return "".join([*rng.choice(signs, 60), *([term] if toxic else []), *rng.choice(signs, 30)])

    found = toxic_found(spark, [text(i % 3 == 0) for i in range(600)], [int(i % 3 == 0) for i in range(600)], [text(i < 30) for i in range(100)])
    assert np.mean(found[:30]) > 0.9 and np.mean(found[30:]) < 0.1
    assert b"".join(toxicity.text_words("x" * 32 + " y")) == b"x" * 32 + b"y"
    assert toxicity.text_words("0123456789" * 4) == [b"01234567890123456789012345678901", b"678901234567890123456789"]


def test_long_texts_teach(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdeotns"), 6)) for _ in range(500)]

    def text(i):
        return " ".join(w for _ in range(40) for w in (*rng.choice(words, 10), *(["snollygoster"] if i % 3 == 0 else [])))

    df = spark.createDataFrame([(i, text(i), int(i % 3 == 0)) for i in range(400)], "doc_id int, text string, toxic int")
    model = toxicity.fit(df.where("doc_id < 300"), df, max_chars=1000)
    held = df.where("doc_id >= 300").withColumn("p", model.score(F.col("text"))).collect()
    assert min(len(r.text) for r in held) > 1000
    assert np.mean([(r.p >= 0.5) == r.toxic for r in held]) > 0.95


def test_mild_toxicity_throughout_a_long_text_adds_up(spark):
    df = spark.createDataFrame([(n, "word " * 8 * n) for n in (1, 8, 800)], "runs int, text string")

    def scores(odds):
        model = toxicity.ToxicityModel(np.ones(1, np.float32), odds - 1.0, 8)
        return [r.p for r in df.select("runs", model.score(F.col("text")).alias("p")).orderBy("runs").collect()]

    one, short, long = scores(-3)
    assert one < short < 0.5 < long
    assert max(scores(-6)) < 0.1


@pytest.fixture(scope="module")
def table():
    return pieces.read_pieces()


def test_tokens_equal_the_tokenizer_library(spark, table, sf001):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [r.text for r in spark.read.parquet(sf001 + "/documents.parquet").limit(200).collect()]
    texts += ["", " ", "  a  b ", "\t\n x", "aaaa" * 500, "日本語 🙂🙂", "<s> <0x0A>", "0123456789" * 9, None]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, token_ids int")
    got = pieces.tokenize(df, table, restored_col="restored")
    rows = got.collect()
    assert {r.text: r.token_ids for r in rows} == {t: None if t is None else library.encode(t) for t in texts}
    assert all(r.restored for r in rows)
    back = pieces.detokenize(got.withColumn("kept", F.col("text")), table)
    assert back.where(~F.col("text").eqNullSafe(F.col("kept"))).count() == 0


def test_web_archive_round_trip(spark, tmp_area):
    pages = [(3, "http://a.example/1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u\r\nv", None), (4, "w", ""), (1, None, "<p>é</p>"), (None, "n", "<p>é</p>"), (9, "z", "x" * 2_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    packages = landed(warc.write_packages(df, tmp_area + "/archive"), "packages")
    rows = warc.read_records(spark, packages, span=2).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert sorted((repr(r.page_id), r.payload_bytes, r.payload_digest) for r in rows) == sorted(
        (repr(i), len((t or "").encode()), digest(t)) for i, _, t in pages
    )
    assert sorted((repr(r.page_id), r.refers_to) for r in rows if r.record_type == "revisit") == [("1", 1), ("3", 1), ("4", 2), ("None", 1)]
    assert all(r.record_type == "response" for r in warc.read_records(spark, landed(warc.write_packages(df, tmp_area + "/b", 10**7), "packages")).collect())
    with zipfile.ZipFile(packages.where("records > 0").first().path.removeprefix("file:")) as z:
        assert z.testzip() is None and set(z.namelist()) == {warc.ARCHIVE, warc.INDEX}


def test_members_of_an_ordinary_zip_file():
    import pyarrow as pa

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("a.txt", "stored text")
        z.writestr("b.txt", "packed", compress_type=zipfile.ZIP_DEFLATED)
    file = pa.BufferReader(out.getvalue())
    found = warc.members(file)
    assert set(found) == {"a.txt"} and warc.read_range(file, *found["a.txt"]) == b"stored text"
