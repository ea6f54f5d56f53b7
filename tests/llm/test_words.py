"""Operators over tables of distinct words, against the tokenizer library and a brute-force model."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.llm import bpe, ppm

# Made-up texts with what tokenizers trip over.
ODD = [
    None, "", "a<|endoftext|>b", " <|endoftext|> ", "don't  stop\n\n x", "ࡰࡱ a՘b", "x\x00\x85  y", "'stuff 's it's",
    "   ", "½²3 ①", "😀 👩‍👩‍👧", "a\x1cb \x1c c", "word " * 5000, "The cat. The CAT", "The cat. The CAT",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string").withColumn("ids", F.lit("clash"))


def test_bpe_matches_the_tokenizer_and_decodes_back(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs)).collect()}
    assert len(got) == len(ODD)
    for i, text in enumerate(ODD):
        assert got[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].text == (text or "")


def test_bpe_of_nothing(docs):
    assert bpe.round_trip_digests(docs.limit(0)).count() == 0


def test_null_large_and_repeated_ids_stay_with_their_rows(spark):
    big = 2**60 + 1
    rows = [(1, "one two"), (None, "three"), (big, "four five six"), *[(None, "same")] * 6]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    by_name = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.text) for r in bpe.round_trip(docs.checkpoint()).collect()), key=by_name) == sorted(rows, key=by_name)
    scored = ppm.score(docs.checkpoint()).collect()
    assert sorted(((r.doc_id, r.n_tokens) for r in scored), key=by_name) == sorted(((i, len(t.split()) + 1) for i, t in rows), key=by_name)


def brute_score(trained: list[bytes], text: bytes) -> float:
    """Partial matching by its definition, with dictionaries; a text starts with its first context."""
    seen = defaultdict(Counter)
    for t in trained:
        for p in range(ppm.ORDER, len(t)):
            for k in range(ppm.ORDER, -1, -1):
                new = t[p] not in seen[t[p - k : p]]
                seen[t[p - k : p]][t[p]] += 1
                if not new:
                    break
    total = 0.0
    for p in range(ppm.ORDER, len(text)):
        excluded = set()
        for k in range(ppm.ORDER, -1, -1):
            node = seen.get(text[p - k : p], {})
            rest = {s: n for s, n in node.items() if s not in excluded}
            if rest:
                if text[p] in rest:
                    total += math.log10((rest[text[p]] - 0.5) / sum(rest.values()))
                    break
                total += math.log10(len(rest) / 2 / sum(rest.values()))
            excluded |= set(node)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_scores_match_brute_force(docs):
    trained = F.col("doc_id") % 3 != 0
    got = {r.doc_id: r for r in ppm.score(docs, trained).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b"\xff"] for i, t in enumerate(ODD)}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    spelt = {i: b"\xff\xff\xff\xff " + b" ".join(ws) for i, ws in tokens.items()}
    known = [t for i, t in spelt.items() if i % 3]
    for i in range(len(ODD)):
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens[i])
        assert got[i].n_tokens == len(tokens[i])
        assert got[i].n_known == sum(counts[w] > 0 for w in tokens[i])
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(brute_score(known, spelt[i]))


def test_merging_in_several_steps_changes_nothing(docs, monkeypatch):
    spread = docs.repartition(6).checkpoint()
    scores = lambda: sorted(map(tuple, ppm.score(spread, F.col("doc_id") % 3 != 0).collect()))
    at_once = scores()
    monkeypatch.setattr(ppm, "FAN", 2)
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 2_000)
    in_steps = scores()
    assert [row[:5] for row in in_steps] == [row[:5] for row in at_once]
    assert [row[5:] for row in in_steps] == [pytest.approx(row[5:]) for row in at_once]


def test_word_order_changes_the_score(spark):
    rows = [(0, "the cat sat on a mat"), (1, "mat a on sat cat the")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in ppm.score(docs, F.col("doc_id") == 0).collect()}
    assert score[0] > score[1] + 1


def test_scores_without_training_or_rows(docs):
    assert all(r.n_known == 0 and r.score < 0 for r in ppm.score(docs, F.lit(False)).collect())
    assert ppm.score(docs.limit(0)).count() == 0
