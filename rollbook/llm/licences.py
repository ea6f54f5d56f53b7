"""Recognise licence texts and notices by the digest of their canonical form.

A text and each of its lines are brought to a canonical form: lower case, no
punctuation, no copyright lines, one spelling for equivalent words. Their
digests are joined with those of known licences. Only entire texts and entire
lines match, never parts of them. An entire text matches however its lines are
wrapped, and with or without the licence's name as its title.

A null or empty text has no licence. Repeated rows each get their row.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.text import let

#: Words that mean the same in a licence: pattern, canonical word.
EQUIVALENT = (
    (r"\blicen[cs]e([sd]?)\b", "license$1"),
    (r"\b(released|distributed|published|provided|available) under\b", "licensed under"),
    (r"\b(this|the) (work|software|file|program|project|code|document) is licensed\b", "licensed"),
    (r"\blicensed under (the )?(terms of )?(the )?", "licensed under "),
    (r"\b(version |v)(\d)", "$2"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bgnu general public license\b", "gpl"),
    (r"\bcopyright holders?\b|\bcopyright owners?\b|\bauthors? or copyright holders?\b", "holders"),
)

#: Names under which notices cite a licence, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL v3", "GPLv3"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL v2", "GPLv2"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
}

#: A line that only names a licence, in plain words.
TITLE = r"^(\S+ ){1,7}licen[cs]e( \S+){0,3}$"

#: Short licence texts, without their copyright lines; longer ones are files in licence_texts, named by SPDX identifier.
TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
}


def _plain(line: Column) -> Column:
    """One line in lower case without punctuation; empty for a copyright line."""
    form = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    return F.when(F.lower(line).rlike(r"^\W*(copyright|©|\(c\))\W.*\d{4}|^\W*all rights reserved\W*$"), "").otherwise(form)


def _unified(plain: Column) -> Column:
    """Plain words with one spelling for equivalent ones."""

    def unify(form: Column) -> Column:
        spelt = form
        for pattern, word in EQUIVALENT:
            spelt = F.regexp_replace(spelt, pattern, word)
        # Only texts that speak of licences or permissions have words to bring to one spelling.
        return F.when(form.rlike("licen[cs]e|under|copyright"), spelt).otherwise(form)

    return let(plain, unify)


def _forms(text: Column) -> Column:
    """(line_no, form) of each line that has one, and of the whole text as line -1.

    The whole text is joined before its words are unified, as a phrase may
    run over a line's end. A text with a title has a second form without it.
    """
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("line_no"), _plain(line).alias("form")))
    row = lambda line_no, plain: F.struct(line_no.alias("line_no"), _unified(plain).alias("form"))

    def forms(found: Column) -> Column:
        full = F.array_join(found["form"], " ")
        titled = (F.size(found) > 1) & F.get(found, F.lit(0))["form"].rlike(TITLE)
        untitled = F.array_join(F.slice(found, 2, F.size(found))["form"], " ")
        wholes = F.when(titled, F.array(full, untitled)).otherwise(F.array(full))
        return F.concat(F.transform(wholes, lambda x: row(F.lit(-1), x)), F.transform(found, lambda x: row(x["line_no"], x["form"])))

    return let(F.filter(lines, lambda x: x["form"] != ""), forms)


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence_id, text): whole texts, and a notice for each name of a licence."""
    rows = [(spdx, text) for spdx, text in TEXTS.items()]
    files = resources.files("rollbook.llm").joinpath("licence_texts").iterdir()
    rows += [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files]
    rows += [(spdx, f"Licensed under the {name}.") for spdx, names in NAMES.items() for name in names]
    rows += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES]
    return spark.createDataFrame(rows, "licence_id string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each row of `docs` (doc_id, text).

    Returns doc_id, whole_text (the licence that the entire text is, or null)
    and notices array<struct<line_no, licence_id>>, the lines that are a
    licence or a notice of one, counted from 0. `known` has licence_id and text.
    """
    known = known if known is not None else known_licences(docs.sparkSession)
    digest = lambda form: F.sha2(form, 256).alias("digest")
    digests = (
        known.select("licence_id", F.explode(_forms(F.col("text"))).alias("x")).where("x.line_no < 0")
        .groupBy(digest(F.col("x.form"))).agg(F.min("licence_id").alias("licence_id"))
    )
    keyed = docs.select(docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_key"), docs["text"].alias("text"))
    forms = keyed.select("doc_id", "text_key", F.explode_outer(_forms(F.col("text"))).alias("x"))
    found = (
        forms.select("doc_id", "text_key", "x.line_no", digest(F.col("x.form"))).join(digests, "digest")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.array_sort(F.collect_set(F.struct("line_no", "licence_id"))).alias("found"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    lines = lambda keep: F.filter(F.coalesce("found", F.array().cast("array<struct<line_no:int,licence_id:string>>")), keep)
    return keyed.join(found, same, "left").select(
        "doc_id", F.get(lines(lambda x: x["line_no"] < 0), F.lit(0))["licence_id"].alias("whole_text"),
        lines(lambda x: x["line_no"] >= 0).alias("notices"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document is, and the notices in its lines."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
