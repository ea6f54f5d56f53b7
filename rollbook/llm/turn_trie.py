"""The prefix trie of conversations: which openings are shared, by how many.

Conversations that begin with the same turns share work wherever a model reads
them in order. The trie has a node for each distinct opening: its members, its
place in the tree, and the words saved below it if every turn is read once.

The trie is cut into subtrees that hang from a small top. The top holds the
openings that a bounded sample finds in many conversations, so a first turn
that a third of all conversations share is split by the turns after it. Each
subtree is built in one task as an adaptive radix tree over numbered turns;
the top is put together from the sums over its subtrees. The sample only
decides where to cut, never a result.

Conversations with the same turns are merged before, and the ids of those that
end at a node are hashed from sorted pieces of bounded size, so that even a
conversation with very many copies is never gathered in one place.

Null roles and texts count as empty, and a null list of turns as no turns.
Conversations without an id are left out; repeated ids count each time.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import lean
from rollbook.llm.radix import RadixTree
from rollbook.session import fresh_folder

#: Bytes of the digest that stands for a turn.
TURN_BYTES = 16
#: Distinct conversations, about, that are sampled to find where to cut.
SAMPLED = 20_000
#: An opening that more sampled conversations share is cut below.
SHARED_BY = 100
#: Ids are joined in pieces of this width before they are hashed.
IDS_IN_A_PIECE = 50_000

_NO_IDS = hashlib.sha256().hexdigest()


@dataclass(slots=True)
class Opening:
    """A node of the trie; its fields are the columns of the result."""

    conv_id: int
    depth: int
    parent_conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends_sha256: str

    def sums(self) -> tuple[int, int, int, int, int]:
        """What the node adds to its parent."""
        return self.conv_id, self.n_convs, 1, self.n_leaves, self.saved_tokens


_COLUMNS = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row for each turn (conv_id, turn, role, text).

    Turns are ordered by number, null first, then by role and text; null roles
    and texts become empty.
    """
    blank = lambda name: F.coalesce(rows[name], F.lit("")).alias(name)
    turn = F.struct(rows["turn"].alias("turn"), blank("role"), blank("text"))
    ordered = rows.groupBy(rows["conv_id"].alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _merged(conversations: DataFrame) -> DataFrame:
    """Conversations with the same turns, one row for each piece of their ids.

    (key binary, words array<int>, piece, ids string, first, members): the
    digests of the turns, the words of each, and the ids of the piece.
    """
    kept = conversations.where(conversations["conv_id"].isNotNull())
    blank = lambda value: F.coalesce(value, F.lit(""))
    digest = lambda t: F.substring(F.sha2(F.concat_ws(":", F.char_length(blank(t["role"])), blank(t["role"]), blank(t["text"])), 256), 1, 2 * TURN_BYTES)
    words = lambda t: F.regexp_count(blank(t["text"]), F.lit(r"[^\x20\x09-\x0D]+"))
    each = kept.select(
        kept["conv_id"].cast("bigint").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join(F.transform(kept["turns"], digest), "")), F.lit(b"")).alias("key"),
        F.coalesce(F.transform(kept["turns"], words), F.array().cast("array<int>")).alias("words"),
    )
    return each.groupBy("key", F.expr(f"conv_id div {IDS_IN_A_PIECE}").alias("piece")).agg(
        F.first("words").alias("words"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.min("conv_id").alias("first"),
        F.count("*").alias("members"),
    )


def _shared_openings(merged: DataFrame) -> dict[bytes, int]:
    """Openings that many sampled conversations share, with the words of their last turn; always the empty one."""
    share = min(1.0, SAMPLED / max(1, merged.count()))
    held = [(bytes(row["key"]), row["words"]) for row in merged.select("key", "words").sample(share, seed=5).collect()]
    openings, depth = {b"": 0}, 0
    while held:
        depth += 1
        end = depth * TURN_BYTES
        uses = Counter(key[:end] for key, words in held if len(words) >= depth)
        held = [(key, words) for key, words in held if len(words) >= depth and uses[key[:end]] > SHARED_BY]
        openings |= {key[:end]: words[depth - 1] for key, words in held}
    return openings


def _cut(key: bytes, top: dict[bytes, int]) -> bytes:
    """The first opening of a conversation that isn't in the top, or all of it."""
    end = TURN_BYTES
    while end < len(key) and key[:end] in top:
        end += TURN_BYTES
    return key[:end]


def _subtree(members: Iterable[tuple[bytes, list[int], int, int, str]], skipped: int) -> Iterator[Opening]:
    """The openings of more than `skipped` turns that some conversations have; the shortest comes last.

    The conversations share `skipped` + 1 turns; each has its key, words,
    smallest id, number of ids and their digest.
    """
    tree, numbers, words_of = RadixTree(), {}, []
    for key, words, *ends in members:
        spelt = []
        for depth in range(skipped, len(words)):
            turn = key[depth * TURN_BYTES : (depth + 1) * TURN_BYTES]
            number = numbers.setdefault(turn, len(numbers))
            if number == len(words_of):
                words_of.append(words[depth])
            spelt.append(number.to_bytes(tree.width))
        tree.insert(b"".join(spelt), ends)
    unclaimed = defaultdict(list)  # finished nodes whose parent is still to come, by depth
    for number, depth, ends in tree.walk():
        children = unclaimed.pop(depth + 1, [])
        if depth == 0:
            yield from children
            return
        first, count, digest = ends or (None, 0, _NO_IDS)
        node = _joined([c.sums() for c in children], depth + skipped, words_of[number], first, count, digest)
        for child in children:
            child.parent_conv_id = node.conv_id
        unclaimed[depth].append(node)
        yield from children


def _joined(parts: list[tuple], depth: int, words: int, first: int | None, count: int, digest: str) -> Opening:
    """The node above some others, where `count` conversations end, the smallest being `first`.

    `parts` sum the nodes below up: smallest id, members, nodes, leaves and words saved.
    """
    conv_id = min([part[0] for part in parts] + ([] if first is None else [first]))
    _, n_convs, n_children, n_leaves, saved = map(sum, zip((0, count, 0, 0, 0), *parts))
    return Opening(conv_id, depth, None, n_convs, n_children, n_leaves or 1, (n_convs - 1) * words + saved, digest)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of `conversations` (conv_id, turns array<struct<role, text>>).

    conv_id, the smallest member; depth in turns; parent_conv_id; n_convs,
    members; n_children; n_leaves, openings below or here that nothing
    continues; saved_tokens, the words of all turns here and below that needn't
    be read again; ends_sha256, the digest of the ids that end here.
    """
    spark, folder = conversations.sparkSession, fresh_folder(conversations.sparkSession, "turn-trie")
    _merged(conversations).write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    top = _shared_openings(merged)
    shared = spark.sparkContext.broadcast(top)  # bounded by the sample

    def mark(batches):
        for batch in lean(batches):
            cuts = [_cut(key, shared.value) for key in batch["key"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cuts, pa.binary())], [*batch.schema.names, "cut"])

    def conversations_of(rows: Iterable[dict]) -> Iterator[tuple[bytes, list[int], int, int, str]]:
        for key, pieces in groupby(rows, lambda row: row["key"]):
            digest, first, members = hashlib.sha256(), None, 0
            for piece in pieces:
                digest.update(("," if members else "").encode() + piece["ids"].encode())
                first = piece["first"] if first is None else first
                members += piece["members"]
            yield key, piece["words"], first, members, digest.hexdigest()

    def build(batches):
        """The nodes of each subtree; `above` marks those right below the top, `ends` conversations that end in it."""
        rows = (row for batch in lean(batches) for piece in _pieces(batch) for row in piece.to_pylist())
        found = []
        for cut, group in groupby(rows, lambda row: row["cut"]):
            if cut in shared.value:
                found += [(key, True, Opening(first, 0, None, count, 0, 0, 0, digest)) for key, _, first, count, digest in conversations_of(group)]
            else:
                skipped = len(cut) // TURN_BYTES - 1
                nodes = list(_subtree(conversations_of(group), skipped))
                found += [(None, False, node) for node in nodes[:-1]] + [(cut[:-TURN_BYTES], False, nodes[-1])]
            if len(found) > 10_000:
                yield as_batch(found)
                found = []
        if found:
            yield as_batch(found)

    def as_batch(found: list[tuple[bytes | None, bool, Opening]]) -> pa.RecordBatch:
        columns = list(zip(*((above, ends, *astuple(node)) for above, ends, node in found)))
        types = [pa.binary(), pa.bool_(), *[pa.int64()] * 7, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["above", "ends", *Opening.__slots__])

    marked = merged.mapInArrow(mark, f"{_schema(merged)}, cut binary")
    dealt = marked.repartition("cut").sortWithinPartitions("key", "piece")
    dealt.mapInArrow(build, f"above binary, ends boolean, {_COLUMNS}").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    highest = _top_nodes(nodes, top)
    ids = spark.createDataFrame([(bytearray(key), node.conv_id) for key, node in highest.items()], "above binary, top_id bigint")
    below = nodes.where(~F.col("ends")).join(F.broadcast(ids), "above", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_id")).select(*Opening.__slots__)
    return below.union(spark.createDataFrame([astuple(node) for node in highest.values()], _COLUMNS))


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _pieces(batch: pa.RecordBatch, rows: int = 100) -> Iterator[pa.RecordBatch]:
    """Few rows at a time become Python objects: an `ids` text can be long."""
    return (batch.slice(k, rows) for k in range(0, len(batch), rows))


def _top_nodes(nodes: DataFrame, top: dict[bytes, int]) -> dict[bytes, Opening]:
    """The openings of the top, from sums over the subtrees below each: no more rows than the top has."""
    sums = nodes.where(F.col("above").isNotNull()).groupBy("above", "ends").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("*").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"),
    )
    parts, ending = defaultdict(list), {}
    for row in sums.collect():
        key = bytes(row["above"])
        if row["ends"]:
            ending[key] = row["conv_id"], row["n_convs"], row["ends_sha256"]
        else:
            parts[key].append((row["conv_id"], row["n_convs"], row["n_children"], row["n_leaves"], row["saved_tokens"]))
    found = {}
    for key in sorted(top, key=len, reverse=True):
        if key not in parts and key not in ending:
            continue  # there is no conversation at all
        found[key] = _joined(parts[key], len(key) // TURN_BYTES, top[key], *ending.get(key, (None, 0, _NO_IDS)))
        if key:
            parts[key[:-TURN_BYTES]].append(found[key].sums())
    for key, node in found.items():
        node.parent_conv_id = found[key[:-TURN_BYTES]].conv_id if key else None
    return found
