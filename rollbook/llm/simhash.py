"""Near-duplicate documents by SimHash, linked exactly with vantage-point trees.

Each text's word shingles vote on the 64 bits of its fingerprint. Two
fingerprints link when they differ in at most `max_bits` bits; a component is
all documents reachable over links.

Links are found within vantage-point trees. A tree splits fingerprints by
their Hamming distance from a vantage point into an inner and an outer side; a
query within the link distance of the boundary visits both (triangle
inequality), so no link is lost. On whole fingerprints nearly every query
would lie near every boundary. Fingerprints that differ in three bits differ
in at most one bit in one of their halves, though, so there is one tree for
each half, searched within one bit, and whole fingerprints are compared at
the leaves.

A null or empty text has fingerprint zero and links like any other. Equal
fingerprints are linked through one representative, never pairwise, and a
leaf returns a spanning set of its links, so large groups of copies cost no
more than their size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import lean, texts
from rollbook.operators.graph import connected_components
from rollbook.session import fresh_folder

SEED = 42
#: Fingerprints of a shard, about, and of a leaf inside it.
SHARD, LEAF = 30_000, 1_000
#: Shards of a tree at most (beyond, they grow), and sampled fingerprints for each that choose vantage points.
MOST_SHARDS, SAMPLED = 4_096, 100


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: bit b is set if over half its shingles' hashes have it.

    Words are runs without ASCII white space, A-Z lower-cased. A shingle is
    `shingle_words` words joined by spaces; a shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, last)], "<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint) for each row of `docs` (doc_id, text)."""

    def run(batches):
        for batch in lean(batches):
            values = np.array([fingerprint(t, shingle_words) for t in texts(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    narrow = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
    return narrow.mapInArrow(run, "doc_id bigint, fingerprint bigint")


class Tree:
    """A vantage-point tree that routes half fingerprints to numbered leaves."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.nodes: list[tuple] = []
        self.leaves = 0
        self.root = self._grow(np.unique(sample), leaves)

    def _grow(self, points: np.ndarray, leaves: int) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        if leaves > 1 and len(points) > 2:
            vantage = points[len(points) // 2]
            distance = np.bitwise_count(points ^ vantage)
            # Of the radii near the median, the one with the fewest points at the boundary.
            radii = np.arange(int(np.quantile(distance, 0.3)), int(np.quantile(distance, 0.7)) + 1)
            radius = min(radii, key=lambda r: ((distance == r) | (distance == r + 1)).mean() + abs((distance <= r).mean() - 0.5))
            inner = distance <= radius
            if inner.any() and not inner.all():
                a = self._grow(points[inner], leaves // 2)
                b = self._grow(points[~inner], leaves - leaves // 2)
                self.nodes[at] = (vantage, radius, a, b)
                return at
        self.nodes[at] = (self.leaves,)
        self.leaves += 1
        return at

    def route(self, points: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs: the leaves that can hold a point within `slack` of each row."""
        rows, leaves, todo = [], [], [(self.root, np.arange(len(points)))]
        while todo:
            at, own = todo.pop()
            node = self.nodes[at]
            if len(node) == 1:
                rows.append(own)
                leaves.append(np.full(len(own), node[0]))
                continue
            vantage, radius, a, b = node
            distance = np.bitwise_count(points[own] ^ vantage).astype(np.int64)
            todo += [(a, own[distance <= radius + slack]), (b, own[distance > radius - slack])]
        return np.concatenate(rows), np.concatenate(leaves)


def _halves(values: np.ndarray) -> list[np.ndarray]:
    unsigned = values.view(np.uint64)
    return [(unsigned >> np.uint64(32)).astype(np.uint32), unsigned.astype(np.uint32)]


def _leaf_links(points: np.ndarray, queries: np.ndarray, max_bits: int, parent: dict) -> None:
    """Join the sets of all points and queries within `max_bits` of each other."""

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    step = max(1, 4_000_000 // max(len(points), 1))  # bounds the memory of a comparison
    for k in range(0, len(queries), step):
        some = queries[k : k + step]
        near = np.bitwise_count(some[:, None] ^ points[None, :]) <= max_bits
        near &= some[:, None] != points[None, :]
        for q in np.flatnonzero(near.any(axis=1)):
            own = root(int(some[q]))
            for other in points[near[q]].tolist():
                if (r := root(other)) != own:
                    parent[max(r, own)] = own = min(r, own)


def links(distinct: DataFrame, max_bits: int = 3, shard: int = SHARD) -> DataFrame:
    """Links (src, dst) that connect all of `distinct` (fingerprint bigint) within `max_bits`.

    The sample only places the vantage points; every fingerprint is searched.
    """
    count = distinct.count()
    shards = max(1, min(round(count / shard), MOST_SHARDS))
    sampled = distinct.sample(min(1.0, shards * SAMPLED / count), 7).collect() if shards > 1 else []
    trees = [Tree(half, shards) for half in _halves(np.array([r["fingerprint"] for r in sampled], np.int64))]
    shared = distinct.sparkSession.sparkContext.broadcast(trees)
    slack = max_bits // 2

    def route(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for side, (tree, half) in enumerate(zip(shared.value, _halves(values))):
                home = np.full(len(values), -1)
                rows, leaves = tree.route(half, 0)
                home[rows[::-1]] = leaves[::-1]
                rows, leaves = tree.route(half, slack)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves * 2 + side), pa.array(values[rows]), pa.array(home[rows] == leaves)],
                    ["shard", "fingerprint", "stored"],
                )

    def search(table: pa.Table) -> pa.Table:
        side = table["shard"][0].as_py() % 2
        values, stored = table["fingerprint"].to_numpy(), table["stored"].to_numpy()
        points, queries = values[stored].view(np.uint64), values.view(np.uint64)
        half = lambda x: _halves(x)[side]
        parent: dict = {}
        if len(points):
            tree = Tree(half(points), max(1, len(points) // LEAF))
            at, leaf = tree.route(half(points), 0)
            asked, asked_leaf = tree.route(half(queries), slack)
            at, leaf, asked, asked_leaf = *_by(leaf, at), *_by(asked_leaf, asked)
            for n in range(tree.leaves):
                a, b = np.searchsorted(leaf, [n, n + 1])
                c, d = np.searchsorted(asked_leaf, [n, n + 1])
                _leaf_links(points[at[a:b]], queries[asked[c:d]], max_bits, parent)
        pairs = []
        for x in parent:
            r = x
            while parent[r] != r:
                r = parent[r]
            if r != x:
                pairs.append((r, x))
        found = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"src": found[:, 0], "dst": found[:, 1]})

    routed = distinct.select("fingerprint").mapInArrow(route, "shard bigint, fingerprint bigint, stored boolean")
    return routed.groupBy("shard").applyInArrow(search, "src bigint, dst bigint")


def _by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(values, keys), both in the order of the keys."""
    order = np.argsort(keys, kind="stable")
    return values[order], keys[order]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint, component_id) for each row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links reach, itself included; null
    where no linked row has an id. Different texts under one id stay apart.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    # One node for each distinct fingerprint, so an id that repeats joins nothing.
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    nodes = spark.read.parquet(f"{folder}/distinct")
    links(nodes, max_bits).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    linked = found.select(F.col("src").alias("node")).union(found.select("dst")).distinct()
    labels = connected_components(linked, found).join(nodes.withColumnRenamed("fingerprint", "node"), "node")
    # A hot label holds one row for each distinct fingerprint; the minimum combines them before the shuffle.
    smallest = labels.groupBy("label").agg(F.min("first").alias("smallest"))
    reached = labels.join(smallest, "label").select(F.col("node").alias("fingerprint"), "smallest")
    classes = nodes.join(reached, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
