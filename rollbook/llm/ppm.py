"""Score texts by prediction by partial matching over byte contexts.

The model is a trie of byte contexts, gathered from the training documents.
A byte is predicted in the longest context in which it was seen; each
context that has not seen it costs an escape and excludes the bytes it has
seen from the shorter ones. Escapes are estimated by method D: half a count
for each kind of byte seen. A context counts a byte once for each longer
context that has seen it (update exclusion), as only those would escape to it.

The trie grows with the corpus and never lies in one place. Each task cuts its
documents into blocks and finds the distinct contexts of a block, with their
uses in training. These leave the task as packed, sorted keys, one row for each
part of the key space. A part holds all contexts that end in the same two
bytes, so it can be merged and scored on its own; the costs then go back to the
blocks, where the documents are read off. Where a part has more members than
`FAN`, it is merged in several steps, so no task gathers an unbounded group.
Tokens take the same way, by a 64-bit hash, and bring back their counts.

Contexts run over the spaces between words; a text begins after the end of
another. Tokens are words between ASCII white space, A-Z lower-cased, and one
end of text. A null text counts as empty: it has the end token alone. Repeated
rows each get their row, rows with a null id too. With no training documents
every byte is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import hand_back, lean, short, texts
from rollbook.session import fresh_folder

#: Context in bytes. A key holds the context and the byte after it.
ORDER = 5
#: Bytes of text in a block. A longer text is a block of its own.
BLOCK_BYTES = 32_000_000
#: Members that one task merges at a time.
FAN = 2_000
#: Parts of the contexts, and as many of the tokens.
PARTS = 256

SPACE, END = 0x20, 0xFF  # UTF-8 has no byte 0xFF
_HEAD, _TAIL = b"\xff\xff\xff\xff ", b" \xff"  # around every text; the head is its first context
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_LOWER[0x09:0x0E] = SPACE

_REQUESTS = "part int, member bigint, keys binary, uses binary"
_MERGED = "part int, team bigint, keys binary, uses binary, members array<bigint>, member_keys array<binary>"
_ANSWERS = "part int, member bigint, keys binary, values binary"


def _pack(values: np.ndarray) -> bytes:
    """Numbers as byte planes; the high planes are nearly constant and compress away."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes.T).tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def _merge(keys: list[np.ndarray], uses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with their summed uses."""
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = _starts(joined)
    return joined[first], np.add.reduceat(np.concatenate(uses)[order], first)


class _Block:
    """Texts one after another, lower-cased and with single spaces, each with its head and its end."""

    def __init__(self, data: np.ndarray):
        self.data = data  # closes with one more head
        marks = np.flatnonzero(data[: -len(_HEAD)] == END)
        self.first, self.last = marks[::5], marks[4::5]

    @classmethod
    def of(cls, parts: list[bytes]) -> _Block:
        data = _LOWER[np.frombuffer(b"".join([*parts, _HEAD]), np.uint8)]
        return cls(data[np.append(True, (data[1:] != SPACE) | (data[:-1] != SPACE))])

    def contexts(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The key of every byte, `size` bytes at a time, with the number of the byte's text."""
        heads = (self.last[:, None] + np.arange(1 - ORDER, 1)).ravel()  # their last byte lies in the next head
        stop = int(self.last[-1]) - ORDER + 1
        for low in range(0, stop, size):
            high = min(low + size, stop)
            keys = np.ndarray(high - low, ">u8", self.data, low, (1,)) >> np.uint64(8 * (7 - ORDER))
            a, b = np.searchsorted(self.first, [low, high - 1], side="right")
            text = np.repeat(np.arange(a - 1, b), np.diff(np.concatenate([[low], self.first[a:b], [high]])))
            real = np.ones(high - low, bool)
            a, b = np.searchsorted(heads, [low, high])
            real[heads[a:b] - low] = False
            if real.any():
                yield text[real], keys[real].astype(np.uint64)

    def tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct tokens, each token's place among them, and the tokens of each text."""
        spaces = np.flatnonzero(self.data == SPACE)
        offsets = pa.py_buffer((spaces + 1).astype(np.int32))
        tokens = pa.Array.from_buffers(pa.binary(), len(spaces) - 1, [None, offsets, pa.py_buffer(self.data)]).dictionary_encode()
        hashes = np.array([xxhash.xxh64_intdigest(t) for t in tokens.dictionary.to_pylist()], np.uint64)
        ends = np.flatnonzero(self.data[spaces[:-1] + 1] == END)
        return hashes, tokens.indices.to_numpy(), np.diff(ends, prepend=-1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list, _Block]]:
    """A digest, the ids and the training flags of each block, and the block."""

    def close():
        block = _Block.of(parts)
        digest = xxhash.xxh64(block.data)
        digest.update(str((ids, flags)).encode())
        return int(np.array(digest.intdigest(), np.uint64).view(np.int64)), ids, flags, block

    ids, flags, parts, held = [], [], [], 0
    for batch in short(batches):
        for doc_id, flag, text in zip(batch["doc_id"].to_pylist(), batch["flag"].to_pylist(), texts(batch["text"])):
            text = text or b""
            if parts and held + len(text) > BLOCK_BYTES:
                yield close()
                ids, flags, parts, held = [], [], [], 0
            ids.append(doc_id)
            flags.append(flag)
            parts += (_HEAD, text, _TAIL)
            held += len(text) + len(_HEAD) + len(_TAIL)
    if parts:
        yield close()


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct contexts and tokens of each block with their uses in training, by part."""
    for member, _, flags, block in _blocks(batches):
        flags = np.array(flags, np.uint64)
        keys, uses = [], []
        for text, key in block.contexts(1 << 22):
            found, times = np.unique(key << np.uint64(1) | flags[text], return_counts=True)
            keys.append(found >> np.uint64(1))
            uses.append(np.where(found & np.uint64(1), times, 0))
        keys, uses = _merge(keys, uses)
        part = ((keys >> np.uint64(8)) & np.uint64(0xFFFF)) * np.uint64(40503) % np.uint64(1 << 16) // np.uint64((1 << 16) // PARTS)
        hashes, numbers, lengths = block.tokens()
        times = np.bincount(numbers, np.repeat(flags, lengths).astype(float), len(hashes)).astype(np.int64)
        hashes, times = _merge([hashes], [times])
        rows = []
        for shift, part, keys, uses in ((0, part, keys, uses), (PARTS, hashes >> np.uint64(56), hashes, times)):
            order = np.argsort(part, kind="stable")
            first = _starts(part[order])
            for chosen in np.split(order, first[1:]):
                rows.append((shift + int(part[chosen[0]]), member, _pack_keys(keys[chosen]), _pack(uses[chosen])))
        yield _rows(rows, ["part", "member", "keys", "uses"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()])


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _merge_team(requests: pa.Table) -> pa.Table:
    """The requests of a team of members for one part, as one row."""
    pa.set_memory_pool(pa.system_memory_pool())
    hand_back()
    keys, uses, held = [], [], 0
    for packed, times in zip(texts(requests["keys"]), texts(requests["uses"])):
        keys.append(_unpack_keys(packed))
        uses.append(_unpack(times, np.int64))
        held += len(keys[-1])
        if held > max(2_000_000, 2 * len(keys[0])):
            keys, uses = ([merged] for merged in _merge(keys, uses))
            held = len(keys[0])
    keys, uses = _merge(keys, uses)
    return pa.table({
        "part": requests["part"][:1], "team": requests["team"][:1],
        "keys": pa.array([_pack_keys(keys)], pa.binary()), "uses": pa.array([_pack(uses)], pa.binary()),
        "members": pa.array([requests["member"].to_pylist()], pa.list_(pa.int64())),
        "member_keys": pa.array([requests["keys"].to_pylist()], pa.list_(pa.binary())),
    })


def _answer(row: dict, keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The values of a merged part for each of its members."""
    for first in range(0, len(row["members"]), 100):
        chosen = slice(first, first + 100)
        rows = [
            (row["part"], member, packed, _pack(values[np.searchsorted(keys, _unpack_keys(packed))]))
            for member, packed in zip(row["members"][chosen], row["member_keys"][chosen])
        ]
        yield _rows(rows, ["part", "member", "keys", "values"], [pa.int32(), pa.int64(), pa.binary(), pa.binary()])


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in short(batches, 1) for row in batch.to_pylist())


def log_probabilities(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of each key's byte in its context.

    `keys` are distinct and hold all keys whose contexts end in the same two
    bytes as one of theirs, so every context from two bytes up that they escape to.
    `counts` are their training counts, 0 for bytes only met outside
    training. `pairs` has the counts of each byte after each single byte,
    by update exclusion.
    """
    context, symbol = keys >> 8, keys & 0xFF
    singles, n = (pairs > 0).sum(axis=0).astype(float), len(keys)
    result, open_ = np.zeros(n), np.ones(n, bool)
    count_at = {0: singles[symbol], 1: pairs[context & 0xFF, symbol]}
    groups, longer = {}, counts
    for k in range(ORDER, 1, -1):
        node = ((context & ((1 << 8 * k) - 1)) << 8) | symbol
        nodes, first, inverse = np.unique(node, return_index=True, return_inverse=True)
        summed = np.bincount(inverse, longer, len(nodes))
        longer = np.zeros(n)
        longer[first] = summed > 0
        groups[k] = (nodes >> 8, first, summed, inverse)
        count_at[k] = summed[inverse]
    excluded, excluded_kinds = np.zeros(n), np.zeros(n)
    for k in range(ORDER, -1, -1):
        if k >= 2:
            owner, first, summed, inverse = groups[k]
            _, context_of = np.unique(owner, return_inverse=True)
            seen = summed > 0
            per_context = lambda x: np.bincount(context_of, x)[context_of][inverse]
            total, kinds = per_context(summed), per_context(seen.astype(float))
            below = per_context(np.where(seen, count_at[k - 1][first], 0))
        elif k == 1:
            last = context & 0xFF
            total, kinds = pairs.sum(axis=1)[last], (pairs > 0).sum(axis=1)[last].astype(float)
            below = np.where(pairs > 0, singles, 0).sum(axis=1)[last]
        else:
            total, kinds, below = np.full(n, singles.sum()), np.full(n, float((singles > 0).sum())), np.zeros(n)
        here = open_ & (total > 0)
        left, left_kinds = total - excluded, kinds - excluded_kinds
        choice = here & (left_kinds > 0)
        found = choice & (count_at[k] > 0)
        missed = choice & ~found
        result[found] += np.log10((count_at[k][found] - 0.5) / left[found])
        result[missed] += np.log10(left_kinds[missed] / 2 / left[missed])
        open_ &= ~found
        excluded, excluded_kinds = np.where(here, below, excluded), np.where(here, kinds, excluded_kinds)
    result[open_] -= np.log10(256 - excluded_kinds[open_])
    return result


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each merged part: how many contexts of two bytes saw each last pair of bytes; for tokens, uses (-1) and kinds (-2)."""
    for row in _each_row(batches):
        uses = _unpack(row["uses"], np.int64)
        if row["part"] >= PARTS:
            found = [(-1, int(uses.sum())), (-2, int((uses > 0).sum()))]
        else:
            seen = np.unique(_unpack_keys(row["keys"])[uses > 0] & np.uint64(0xFFFFFF)) & np.uint64(0xFFFF)
            found = [(int(pair), int(n)) for pair, n in zip(*np.unique(seen, return_counts=True))]
        yield _rows(found, ["what", "n"], [pa.int32(), pa.int64()])


def score(docs: DataFrame, training: Column | None = None) -> DataFrame:
    """Score each row of `docs` (doc_id, text) by a model of the training rows.

    `training` selects the rows to learn from (all by default). Returns
    doc_id, training, n_tokens, n_known (tokens met in training),
    train_tokens, base_score (add-one unigram log10 probability of the
    tokens) and score (log10 probability of the text by partial matching).
    `docs` must come from a stored table or a checkpoint, as it is read twice.
    """
    spark = docs.sparkSession
    flag = F.coalesce(training if training is not None else F.lit(True), F.lit(False))
    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), flag.alias("flag"), docs["text"].cast("binary").alias("text"))
    folder = fresh_folder(spark, "text-scores")

    by_task = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.sum(F.length("text")).alias("size"))
    size, tasks = by_task.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    teams, levels = 2 * size // BLOCK_BYTES + tasks, []
    requests = rows.mapInArrow(_requests, _REQUESTS)
    while not levels or teams > 1:
        teams = -(-teams // FAN) or 1
        levels.append(f"{folder}/merged-{len(levels)}")
        grouped = requests.withColumn("team", F.pmod(F.xxhash64("member"), F.lit(teams))).groupBy("part", "team")
        grouped.applyInArrow(_merge_team, _MERGED).write.parquet(levels[-1])
        requests = spark.read.parquet(levels[-1]).select("part", F.col("team").alias("member"), "keys", "uses")

    # Counts of a byte after a byte: 65,536 at most, whatever the corpus.
    top = spark.read.parquet(levels.pop())
    totals = top.select("part", "keys", "uses").mapInArrow(_totals, "what int, n bigint").groupBy("what").agg(F.sum("n"))
    totals = dict(map(tuple, totals.collect()))
    train_tokens, distinct = totals.pop(-1, 0), totals.pop(-2, 0)
    pairs = np.zeros((256, 256))
    for pair, n in totals.items():
        pairs[pair >> 8, pair & 0xFF] = n
    shared = spark.sparkContext.broadcast(pairs)

    def weigh(batches):
        for row in _each_row(batches):
            keys, uses = _unpack_keys(row["keys"]), _unpack(row["uses"], np.int64).astype(float)
            costs = uses if row["part"] >= PARTS else log_probabilities(keys.astype(np.int64), uses, shared.value).astype(np.float32)
            yield from _answer(row, keys, costs)

    def pass_on(batches):
        for row in _each_row(batches):
            yield from _answer(row, _unpack_keys(row["keys"]), _unpack(row["values"], float if row["part"] >= PARTS else np.float32))

    answers = top.mapInArrow(weigh, _ANSWERS)
    while levels:
        below = spark.read.parquet(levels.pop()).select("part", F.col("team").alias("member"), "members", "member_keys")
        answers = below.join(answers, ["part", "member"]).mapInArrow(pass_on, _ANSWERS)

    def read_off(left: pa.Table, right: pa.Table) -> pa.Table:
        pa.set_memory_pool(pa.system_memory_pool())
        hand_back()
        if not len(left) or not len(right):
            raise RuntimeError("a block lacks its texts or contexts: the documents differed between two passes; store them first")
        tables = []
        (keys, costs), (hashes, uses) = _values(right, False), _values(right, True)
        for row in left.to_pylist():
            block = _Block(np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8))
            distinct_tokens, numbers, lengths = block.tokens()
            seen = uses[np.searchsorted(hashes, distinct_tokens)]
            per_text = lambda value: np.add.reduceat(value[numbers], np.cumsum(lengths) - lengths)
            tables.append(pa.table({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "training": pa.array(row["flags"], pa.bool_()), "n_tokens": lengths,
                "n_known": per_text((seen > 0).astype(np.int64)), "train_tokens": np.full(len(lengths), train_tokens, np.int64),
                "base_score": per_text(np.log10(seen + 1)) - lengths * np.log10(train_tokens + distinct + 1),
                "score": _sum_costs(block, keys, costs),
            }))
        return pa.concat_tables(tables)

    return rows.mapInArrow(_block_texts, "block bigint, doc_ids array<bigint>, flags array<boolean>, data binary").groupBy("block").cogroup(
        answers.withColumnRenamed("member", "block").groupBy("block")
    ).applyInArrow(read_off, "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, ids, flags, block in _blocks(batches):
        data = zstandard.ZstdCompressor(level=1).compress(block.data)
        yield _rows([(key, ids, flags, data)], ["block", "doc_ids", "flags", "data"], [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary()])


def _values(answers: pa.Table, of_tokens: bool) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a block in order, with their values."""
    kind = float if of_tokens else np.float32
    chosen = answers.filter(pa.array((answers["part"].to_numpy() >= PARTS) == of_tokens))
    keys = np.concatenate([_unpack_keys(k) for k in texts(chosen["keys"])])
    values = np.concatenate([_unpack(v, kind) for v in texts(chosen["values"])])
    order = np.argsort(keys, kind="stable")
    return keys[order], values[order]


def _sum_costs(block: _Block, keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """The cost of each text. Equal contexts of a stretch are looked up once."""
    result = np.zeros(len(block.first))
    for text, key in block.contexts(1 << 18):  # fewer than 2 ** 16 texts
        ordered = np.sort(key << np.uint64(16) | (text - text[0]).astype(np.uint64))
        context = ordered >> np.uint64(16)
        first = _starts(context)
        each = np.repeat(costs[np.searchsorted(keys, context[first])], np.diff(np.append(first, len(context))))
        sums = np.bincount((ordered & np.uint64(0xFFFF)).astype(np.int64), each)
        result[text[0] : text[0] + len(sums)] += sums
    return result


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model that one in seven, held out by id, takes no part in."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(docs["doc_id"].cast("string")) % 7 == 2
    scored = score(docs, training=~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
