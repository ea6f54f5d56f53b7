"""Find credentials in texts: keywords first, then patterns, then checksums.

An Aho-Corasick automaton finds the keywords that open a credential; the
patterns are tried only where a keyword stands. Token formats that carry a
checksum count only if it holds. Hexadecimal keys have no keyword, so runs of
digits are searched for directly.

Spans are (kind, start, end) in code points, end exclusive. Matches of one
kind never overlap: the leftmost wins. A null text counts as empty.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import lean, texts

BASE = ("assign", "access", "hex")
#: Kinds in the order of equal starts.
KINDS = (*BASE, "github", "npm", "extended_key")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_GITHUB = re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])")
_NPM = re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])")
_EXTENDED_KEY = re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])")

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32, in base 62, of the thirty before them."""
    value, digits = zlib.crc32(token[4:-6].encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits.rjust(6, "0") == token[-6:]


def base58_holds(key: str) -> bool:
    """Whether the last four bytes open the double SHA-256 of the others."""
    value = 0
    for c in key:
        value = value * 58 + _BASE58.index(c)
    data = value.to_bytes(82, "big") if value.bit_length() <= 656 else b""
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


# keyword, in lower case: kind, pattern, test of a match
_OPENERS = {
    **dict.fromkeys(
        ("password", "passwd", "secret", "token", "apikey", "api_key"), ("assign", _ASSIGN, lambda m: len(m[2]) >= 6)
    ),
    "akia": ("access", _ACCESS, lambda m: len(m[0]) >= 20),
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), ("github", _GITHUB, lambda m: crc_holds(m[0]))),
    "npm_": ("npm", _NPM, lambda m: crc_holds(m[0])),
    "xprv": ("extended_key", _EXTENDED_KEY, lambda m: base58_holds(m[0])),
}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, rule in _OPENERS.items():
        found.add_word(word, (len(word), *rule))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every credential, by start, then by kind as listed."""
    spans, free_from = [], dict.fromkeys(KINDS, 0)
    hits = [(end - size + 1, *rule) for end, (size, *rule) in automaton.iter(_lower(text))] if text else []
    for start, kind, pattern, holds in sorted(hits, key=lambda hit: hit[0]):
        if start >= free_from[kind] and (m := pattern.match(text, start)):
            free_from[kind] = m.end()
            if holds(m):
                spans.append((start, kind, m.end()))
    spans += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans array<struct<kind, start, end>>) for each row of `docs` (doc_id, text)."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches):
        automaton = _automaton()
        for batch in lean(batches):
            found = [
                [{"kind": kind, "start": a, "end": b} for a, kind, b in find_spans(text or "", automaton)]
                for text in texts(batch["text"])
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    narrow = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
    return narrow.mapInArrow(run, "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of all documents: counts by base kind, a digest of the base spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(of, BASE), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
