"""The trie of shared openings, compared with one built from all prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from rollbook.llm import turn_trie
from rollbook.llm.radix import RadixTree
from rollbook.llm.turn_trie import gather_turns, prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>"


def trie_by_prefixes(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        if conv_id is None:
            continue
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for key in sorted(members, key=len, reverse=True):
        leaves[key] = sum(leaves[c] for c in children[key]) or 1
        saved[key] = sum(saved[c] for c in children[key]) + (len(members[key]) - 1) * (len(key[-1][1].split()) if key else 0)
        ids = ",".join(map(str, sorted(ends[key])))
        rows.append((
            min(members[key]), len(key), min(members[key[:-1]]) if key else None, len(members[key]), len(children[key]),
            leaves[key], saved[key], hashlib.sha256(ids.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def random_conversations(draw, count):
    # Made-up chats of few different turns, so that many begin alike.
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["hi", "hi there", "a b c", "", None]))
    found = [(n * 30_000, [turn() for _ in range(draw.choice([0, 1, 2, 3, 9]))]) for n in range(count)]
    return found + [(-5, None), (None, [("user", "hi")]), *found[:3], *((10**12 + n, [("user", "hi")] * 40) for n in range(50))]


@pytest.mark.parametrize("shared_by", [3, 100])
def test_openings_equal_those_of_all_prefixes(spark, monkeypatch, shared_by):
    monkeypatch.setattr(turn_trie, "SHARED_BY", shared_by)
    rows = random_conversations(random.Random(shared_by), 300)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == trie_by_prefixes(rows)


def test_one_turnless_conversation_and_none(spark):
    one = spark.createDataFrame([(4, [])], SCHEMA)
    assert [tuple(r) for r in prefix_trie(one).collect()] == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]
    assert prefix_trie(one.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    # Made-up turns; one has no number, two share one.
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", "z"), (1, 1, "user", None), (2, 0, "user", "q")]
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    assert found == {1: [("", "a"), ("user", ""), ("user", "z"), ("user", "c")], 2: [("user", "q")]}


def test_radix_tree_grows_and_walks_in_order():
    draw = random.Random(1)
    keys = {tuple(draw.choice([0, 1, 255, 256, draw.randrange(2**32), draw.randrange(300)]) for _ in range(draw.randrange(1, 5))) for _ in range(3_000)}
    tree = RadixTree()
    for key in keys:
        tree.insert(b"".join(n.to_bytes(4) for n in key), key)
    walked = list(tree.walk())
    assert {value for _, _, value in walked if value} == keys
    assert all(value is None or (value[-1], len(value)) == (number, depth) for number, depth, value in walked)
    prefixes = {key[:depth] for key in keys for depth in range(len(key) + 1)}
    assert len(walked) == len(prefixes) and walked[-1][:2] == (-1, 0)
