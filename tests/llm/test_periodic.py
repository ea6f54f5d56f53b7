"""Runs of repeated words, compared with trying every period at every place."""

import hashlib
import random

import numpy as np

from rollbook.llm.periodic import collapse, find_runs, run_digests

SCHEMA = "doc_id bigint, text string"


def runs_by_trial(words, min_words, min_periods):
    n, found = len(words), []
    for q in range(1, n // 2 + 1):
        agree = [k + q < n and words[k] == words[k + q] for k in range(n)]
        for start in range(n):
            if agree[start] and not (start and agree[start - 1]):
                end = start
                while agree[end]:
                    end += 1
                end += q
                smaller = any(all(words[k] == words[k + r] for k in range(start, end - r)) for r in range(1, q))
                if end - start >= max(min_words, min_periods * q) and not smaller:
                    found.append((start, end, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_found_by_trial():
    draw = random.Random(7)
    for _ in range(400):
        letters = draw.choice([1, 2, 3, 6])
        words = [draw.randrange(letters) for _ in range(draw.randrange(70))]
        if words and draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randint(1, 9)
            for k in range(start + period, len(words)):
                words[k] = words[k - period]
        limits = draw.choice([(24, 3), (4, 2), (7, 3)])
        found = [tuple(run) for run in find_runs(np.array([*words, letters]), *limits).tolist()]
        assert found == runs_by_trial(words, *limits)


def test_texts_keep_one_period(spark):
    loop = "so it goes on and "
    rows = [
        (1, f"He said: {loop * 9}so then\u00a0stopped."), (1, "never"), (2, None), (3, ""), (4, " \t\n"),
        (5, "a " * 24), (6, "a " * 23), (None, "b\x0bb " * 40), (7, "ab " * 20_000),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(collapse(docs).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["collapsed"]))
    assert [(r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found] == [
        (1, [(2, 46, 5)], "He said: so it goes on and then\u00a0stopped."),
        (1, [], "never"), (2, [], ""), (3, [], ""), (4, [], ""),
        (5, [(0, 24, 1)], "a"), (6, [], " ".join("a" * 23)), (7, [(0, 20_000, 1)], "ab"), (None, [(0, 80, 1)], "b"),
    ]


def test_digests_name_the_most_repeated_run(spark):
    text = "a b " * 12 + "x " + "c d e " * 8 + "y " + "f g " * 12
    row = run_digests(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert tuple(row)[:6] == (1, 3, 0, 24, 2, 12_000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,24,2\n25,24,3\n50,24,2\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b x c d e y f g").hexdigest()


def test_no_texts_and_no_runs(spark):
    docs = spark.createDataFrame([(1, None, 3)], f"{SCHEMA}, runs int")
    empty = hashlib.sha256().hexdigest()
    assert [tuple(r) for r in run_digests(docs).collect()] == [(1, 0, None, None, None, None, empty, empty)]
    assert run_digests(docs.limit(0)).count() == 0
