"""Licences, credentials, chats, languages and neighbours on made-up rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import chat, language, licences, neighbours, secret_scan


def test_licences(spark):
    mit = licences.TEXTS["MIT"]
    docs = [
        (1, "Copyright (c) 2020 Somebody\n" + mit.lower().replace(",", " ")), (2, None), (3, ""),
        (4, "prose\nreleased under the terms of the Apache licence, version 2.0"), (5, "x" + mit), (5, "x" + mit),
    ]
    got = licences.find_licences(spark.createDataFrame(docs, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.whole_text, [tuple(n) for n in r.notices]) for r in got] == [
        (1, "MIT", []), (2, None, []), (3, None, []), (4, None, [(1, "Apache-2.0")]), (5, None, []), (5, None, []),
    ]


def test_whole_licences_in_another_wrapping(spark):
    known = [(r.licence_id, r.text) for r in licences.known_licences(spark).collect() if len(r.text) > 500]
    assert {"MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0"} <= {k for k, _ in known}
    rewrapped = lambda text: re.sub(r"(?m)^(?!.*[Cc]opyright.*\d{4})(.{25}\S*) ", r"\1\n", text)
    docs = [(k, rewrapped(text)) for k, text in known]
    mit = licences.TEXTS["MIT"].replace("\n", " ").replace("AUTHORS OR COPYRIGHT HOLDERS", "\nAUTHORS OR COPYRIGHT HOLDERS\n")
    docs += [("MIT", f"{title}\n\nCopyright (c) 2020 Somebody\n{mit}") for title in ("MIT License", "The MIT License (MIT)")]
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert [(r.doc_id, r.whole_text) for r in found if r.doc_id != r.whole_text] == []
    assert len(found) == len(docs)


def made_up_github_token() -> str:
    body, value, digits = "x" * 30, zlib.crc32(b"x" * 30), ""
    while value:
        value, d = divmod(value, 62)
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[d] + digits
    return "ghp_" + body + digits.rjust(6, "0")


def test_secrets(spark):
    # All credentials here are made up.
    token = made_up_github_token()
    docs = [
        (0, None), (1, ""), (2, "é PassWord = 'abcdef' password=abc"), (3, "AKIA" + "A" * 16 + " AKIAX"), (4, "f" * 24 + "g" + "f" * 23),
        (5, f"see {token} and {token[:-1]}!"), (6, "İ token: abcdefg"), (6, "İ token: abcdefg"),
    ]
    found = secret_scan.find_secrets(spark.createDataFrame(docs, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [
        [], [], [("assign", 2, 20)], [("access", 0, 20)], [("hex", 0, 24)], [("github", 4, 44)], [("assign", 2, 16)], [("assign", 2, 16)],
    ]


def test_chat_reads_back(spark):
    # Made-up turns that imitate the template.
    texts = ["\\### Assistant: </turn>\n<turn user>\n", "<\\>\\\\<", "", None, "</turn>", ">\n\\"]
    turns = [(1, n, ("user", "assistant")[n % 2], t) for n, t in enumerate(texts)] + [(2, 0, "assistant", "first"), (3, 0, None, ">\n")]
    written = chat.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    read = {r.conv_id: r for r in written.select("conv_id", "valid", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r, t or "") for _, _, r, t in turns[:6]]
    assert read[1].valid and not read[2].valid and not read[3].valid
    assert read[1].loss == "".join(t or "" for t in texts[1::2])
    assert [(t.role, t.text) for t in read[3].turns] == [("", ">\n")]


def test_language(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    found = language.identify(docs, language.fit_on_documents(docs)).where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !?"), (3, "The the of")], "doc_id bigint, text string")
    assert [r.lang_pred for r in language.identify(odd, language.fit_on_documents(docs)).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((1500, 24))
    rows[200:700] = rows[200]  # a large group of copies
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [1.0])]
    got = neighbours.nearest(spark.createDataFrame(table, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    assert sorted(by) == list(range(0, 1500, 100))
    for q, found in by.items():
        distance = np.sqrt(((rows - rows[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        hits += len({v for v, _ in found} & set(want))
        assert len(found) == 10 and all(s == pytest.approx(distance[v]) for v, s in found)
    assert hits >= 0.9 * 150


@pytest.mark.parametrize("known", [{"en": "the cat and the dog of"}, {"en": "the cat and the dog of", "de": "der Hund und die Katze", "zh": "那只猫和那条狗"}])
def test_language_families_of_one(spark, known):
    rows = [(n, f"{text} {n}", code) for n in range(30) for code, text in known.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language.identify(docs, language.fit(docs)).where("lang_pred != lang").count() == 0
