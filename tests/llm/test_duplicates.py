"""Near duplicates, repeated lines and benchmark passages, against brute force on made-up texts."""

import random

import numpy as np

import pytest
import xxhash

from rollbook.llm import decontaminate, lines, simhash


def components(values: list[int], bits: int) -> list[int]:
    parent = list(range(len(values)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= bits:
                a_root, b_root = sorted((root(i), root(j)))
                parent[b_root] = a_root
    return [root(i) for i in range(len(values))]


def test_near_duplicates(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(500)}" for _ in range(200)] for _ in range(12)]
    texts = [" ".join(w if rng.random() > 0.01 else "new" for w in rng.choice(base)) for _ in range(80)] + [None, "", " ", "a b", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    want = components([simhash.fingerprint(t, 3) for t in texts], 3)
    assert [got[i] for i in range(len(texts))] == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_texts_under_one_id_link_nothing(spark):
    """Three unrelated texts share an id; a fourth has none."""
    rng = random.Random(5)
    one, two, three, four = (" ".join(f"w{rng.randrange(500)}" for _ in range(100)) for _ in range(4))
    rows = [(9, one), (2, one), (9, two), (5, two), (9, three), (None, four)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(2, 2), (5, 5), (9, 2), (9, 5), (9, 9), (None, None)}


def test_fingerprint_by_its_definition():
    words = "the cat sat on THE mat and The cat sat on it".split()
    text = "  " + " \t".join(words) + "\n"
    lowered = [w.lower() for w in words]
    hashes = [xxhash.xxh64(" ".join(lowered[i : i + 3]).encode(), seed=42).intdigest() for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) % 2**64 == want


def test_links_across_shards(spark, monkeypatch):
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 2**63, 200)
    values = sorted({int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in rng.integers(0, 63, (4, 2))})
    monkeypatch.setattr(simhash, "LEAF", 20)
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 3, shard=100).collect()
    at = {v: i for i, v in enumerate(values)}
    parent = list(range(len(values)))
    for _ in range(len(values)):
        before = parent[:]
        for r in found:
            low = min(parent[at[r.src]], parent[at[r.dst]])
            parent[at[r.src]] = parent[at[r.dst]] = low
        if parent == before:
            break
    assert parent == components(values, 3)


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


@pytest.mark.parametrize("min_chars,block_chars", [(1, 256), (8, 256), (1, 5)])
def test_repeated_lines(spark, monkeypatch, min_chars, block_chars):
    monkeypatch.setattr(lines, "BLOCK_CHARS", block_chars)
    rng = random.Random(5)
    base = ["".join(rng.choice("abcé ") for _ in range(rng.choice([1, 2, 4, 5, 9, 10, 11, 12, 30]))) for _ in range(12)]

    def edited(x):
        i, kind = rng.randrange(len(x)), rng.random()
        return x if kind < 0.2 else x[:i] + "a" + x[i + 1 :] if kind < 0.5 else x[:i] + x[i + 1 :] if kind < 0.75 else x[:i] + "b" + x[i:]

    docs = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randrange(6)))) for i in range(60)] + [(60, None), (61, ""), (62, "\n\n")]
    want, seen = {}, []
    for i, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            bare = line.strip()
            near = [s for s in seen if len(s) >= max(1, min_chars) and within_one_edit(bare, s)] if len(bare) >= min_chars else []
            if not bare or not (near or bare in seen):
                kept.append(line)
            seen.append(bare)
        want[i] = None if text is None else "\n".join(kept)
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, line string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(frame, min_chars).collect()} == want
    assert lines.drop_repeated_lines(frame.limit(0)).count() == 0


def test_long_near_lines(spark):
    """Near lines of a megabyte meet by substitution and by a missing character, at block edges too."""
    rng = random.Random(8)
    line = "".join(rng.choices("abcdefgh ", k=300_000)).strip() + "x"
    edits = [line[:299_500] + "#" + line[299_501:], line[:1096] + line[1097:], line[:-1], "#" + line]
    far = line[:5] + "##" + line[7:]
    docs = spark.createDataFrame(list(enumerate([line, *edits, far])), "doc_id bigint, text string")
    assert [r.n_dropped for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 1, 1, 1, 1, 0]


def test_lines_below_a_given_length_go_only_when_repeated_exactly(spark):
    docs = spark.createDataFrame([(1, "Share\n\nOne"), (2, " Share \n\nOnes\nOne")], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, 5).collect()} == {1: "Share\n\nOne", 2: "\nOnes"}


def test_contamination(spark):
    rng = random.Random(3)
    words = ["a", "b", "c", "d", "É", "é", "zz"]
    docs = [(i % 37 if i % 9 else None, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 5, 12, 13, 14, 40, 80])))) for i in range(120)]
    passage = " ".join(rng.choices(words, k=60))
    docs += [(1, None), (2, ""), (3, "a"), (3, "a")] + [(900 + i, "x " * i + passage.upper().replace("É", "é") + " y" * i) for i in range(5)]
    items = [(1, None), (2, ""), (3, "a b c"), (4, "É"), (5, " ".join(passage.split()[5:30])), (7, passage + " q"), (7, passage + " q")]
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split()
    windows = {}
    for item, text in items:
        found = lower(text)
        size = min(13, len(found))
        for k in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[k : k + size]), set()).add(str(item))
    want = []
    for doc, text in docs:
        found, hit, by = lower(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if ids := windows.get(tuple(found[k : k + size])):
                    hit |= set(range(k, k + size))
                    by |= ids
        want.append((doc, len(found), len(hit), sorted(by), bool(hit) and 20 * len(hit) >= len(found)))
    frames = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in decontaminate.contamination(*frames).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert decontaminate.contamination(frames[0].limit(0), frames[1]).count() == 0
    assert not any(r.n_hit for r in decontaminate.contamination(frames[0], frames[1].limit(0)).collect())
