"""Find stretches of text that repeat themselves: word sequences of a short period.

A run is a stretch of words with a smallest period q, at least `MIN_WORDS`
long and three periods long, that can't be extended to either side. Generated
and scraped text is full of them (menus, loops of a model, padded pages).

Texts are numbered word by word and joined, each ended by a number of its own.
On their suffix array with longest common prefixes, each position p with a
common prefix of d words splits an interval of suffixes in two. For each
suffix i of the smaller side, the inverse array tells whether i + d or i - d
lies on the other side. If so, d words repeat at once and the repeat ends
there: the last square of a run of period d. Rotating it to the left as far as
the words agree gives the run. Squares of several periods that grow into the
same stretch are merged into the smallest. No tree is built, and each suffix is
tried once for each doubling of its interval at most.

A null text has no words. Repeated rows each get their row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import lean, texts

MIN_WORDS = 24
MIN_PERIODS = 3

#: Words that are searched together; a longer text is searched alone.
BLOCK_WORDS = 100_000
#: Suffixes that are tried at once, which bounds the memory for long texts.
TRIED_AT_ONCE = 1_000_000

_FOUND = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _stretch_ranks(words: np.ndarray) -> list[np.ndarray]:
    """ranks[k][i]: how many positions start a smaller stretch of 2**k words than i does.

    Equal only for equal stretches. The last item has no equal ranks: it is the
    inverse suffix array. `words` must end with a number that occurs once.
    """
    counts = np.bincount(words)
    rank = (np.cumsum(counts) - counts)[words].astype(np.int32)
    ranks, tied = [rank], np.flatnonzero(counts[words] > 1)
    while len(tied):
        step = 1 << (len(ranks) - 1)
        key = rank[tied].astype(np.int64) << 32 | rank[np.minimum(tied + step, len(words) - 1)]
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        places = np.arange(len(tied))
        new_key = np.append(True, key[1:] != key[:-1])
        new_group = np.append(True, key[1:] >> 32 != key[:-1] >> 32)
        first_of_key = np.maximum.accumulate(np.where(new_key, places, 0))
        first_of_group = np.maximum.accumulate(np.where(new_group, places, 0))
        rank = rank.copy()
        rank[tied] += (first_of_key - first_of_group).astype(np.int32)
        ranks.append(rank)
        tied = tied[~(new_key & np.append(new_key[1:], True))]
    return ranks


def _common_prefixes(ranks: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in the suffix array."""
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for k in reversed(range(len(ranks) - 1)):
        same = (ranks[k][a] == ranks[k][b]).astype(a.dtype) << k
        a += same
        b += same
    return np.append(0, a - suffixes[:-1])


def _reach(values: np.ndarray, places: np.ndarray, strictly: bool) -> np.ndarray:
    """How many values after each place are no smaller (strictly: greater) than the one there."""
    lows, end = [values], len(values)
    while 2 << (len(lows) - 1) <= end:
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    at, floor = places + 1, values[places] + strictly
    for k in reversed(range(len(lows))):
        low = lows[k][np.minimum(at, len(lows[k]) - 1)]
        at = np.where((at + (1 << k) <= end) & (low >= floor), at + (1 << k), at)
    return at - places - 1


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start, then period.

    `words` are numbers from 0; the last must occur once. A number that occurs
    once is part of no run, so such numbers keep joined texts apart.
    """
    ranks = _stretch_ranks(words)
    inverse = ranks[-1]
    suffixes = np.empty(len(words), np.int64)
    suffixes[inverse] = np.arange(len(words))
    common = _common_prefixes(ranks, suffixes)
    splits = np.flatnonzero(common)
    right = _reach(common, splits, strictly=False) + 1  # suffixes from the split on
    left = _reach(common[::-1], len(common) - 1 - splits, strictly=True) + 1  # suffixes before it
    from_left = left <= right
    size = np.where(from_left, left, right)
    tried = np.cumsum(size)
    squares = [np.zeros((0, 2), np.int64)]
    first = 0
    while first < len(splits):
        last = max(first + 1, int(np.searchsorted(tried, (tried[first - 1] if first else 0) + TRIED_AT_ONCE, "right")))
        part = slice(first, last)
        n = size[part]
        begin = np.where(from_left[part], splits[part] - left[part], splits[part])
        other = np.where(from_left[part], splits[part], splits[part] - left[part])
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        place = suffixes[np.repeat(begin, n) + within]
        depth = np.repeat(common[splits[part]], n)
        low, high = np.repeat(other, n), np.repeat(other + np.where(from_left[part], right[part], left[part]), n)
        for partner, start in ((place + depth, place), (place - depth, place - depth)):
            inside = (partner >= 0) & (partner < len(words))
            rank = inverse[np.where(inside, partner, 0)]
            hit = inside & (rank >= low) & (rank < high)
            squares.append(np.stack([start[hit], depth[hit]], 1))
        first = last
    start, period = np.concatenate(squares).T
    end = start + 2 * period
    for k in reversed(range(len(ranks) - 1)):  # rotate to the left
        moved = start - (1 << k)
        same = (moved >= 0) & (ranks[k][np.maximum(moved, 0)] == ranks[k][np.maximum(moved, 0) + period])
        start = np.where(same, moved, start)
    long = end - start >= np.maximum(min_words, min_periods * period)
    found = np.stack([start, end, period], 1)[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    merged = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))] if len(found) else found
    return merged[np.lexsort((merged[:, 2], merged[:, 0]))]


def _collapse_block(doc_ids: list[int | None], split: list[list[bytes]]) -> pa.RecordBatch:
    """The runs of some texts, and the texts without their repetitions."""
    lengths = np.array([len(words) for words in split])
    ends = np.cumsum(lengths + 1)  # each text is followed by a number of its own
    starts = ends - lengths - 1
    encoded = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    numbers = np.empty(ends[-1], np.int64)
    is_word = np.ones(ends[-1], bool)
    is_word[ends - 1] = False
    numbers[is_word] = encoded.indices.to_numpy()
    numbers[ends - 1] = len(encoded.dictionary) + np.arange(len(split))
    runs = find_runs(numbers)
    owner = np.searchsorted(ends, runs[:, 0], "right")
    edges = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges) == 0
    collapsed = []
    for k, words in enumerate(split):
        keep = kept[starts[k] : ends[k] - 1]
        collapsed.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
    fields = [runs[:, 0] - starts[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(split))))
    structs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
         pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["doc_id", "runs", "collapsed"],
    )


def collapse(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of `docs` (doc_id, text).

    `runs` has start (word number), length and period in words. `collapsed` is
    the text with one period of each run left, its words joined by a space.
    """

    def run(batches):
        ids, split, held = [], [], 0
        for batch in lean(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
                words = (text or "").encode().split()  # at ASCII white space alone
                if held and held + len(words) > BLOCK_WORDS:
                    yield _collapse_block(ids, split)
                    ids, split, held = [], [], 0
                ids.append(doc_id)
                split.append(words)
                held += len(words) + 1
        if ids:
            yield _collapse_block(ids, split)

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text")).mapInArrow(run, _FOUND)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each text the number of runs, its most repeated one, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest length for its period; the earliest
    and then the shortest period wins a tie.
    """
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    return collapse(docs).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
