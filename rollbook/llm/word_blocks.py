"""Look every word of a corpus up in a table far larger than memory.

A corpus has many more words than distinct words, and joining each position
with a word table would shuffle the corpus several times over. Instead each
task cuts its documents into blocks of about two million words and numbers
the distinct words of a block. A block then leaves the task in two parts:

* its texts as compressed word numbers (about a byte and a half per word);
* one row for each distinct word: (block, number, word, uses).

The caller computes a value for each distinct word of the second part, and
`join_back` returns the values to their blocks, where the documents are read
off by position.

Both parts are computed from the same documents in separate passes, so the
documents must come from a stored table or a checkpoint. The block key is a
digest of the block's content: should a second pass differ, the join finds a
block without words and fails instead of mixing values up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from rollbook.llm.batches import hand_back, short

BLOCK_WORDS = 2_000_000

_TEXTS = "block bigint, doc_ids binary, nameless binary, flags binary, lengths binary, numbers binary"
_WORDS = "block bigint, number int, word string, uses bigint, flagged_uses bigint"


def pack(numbers: np.ndarray) -> bytes:
    """Word numbers as three byte planes; the high ones are nearly constant and compress away."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes.T).tobytes())


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that `pack` packed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class _Block:
    """Documents of one block: ids, which ids are null, flags, words per document, word numbers, distinct words."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]]):
        self.doc_ids, self.nameless, self.flags, self.lengths = (np.concatenate([p[k] for p in parts]) for k in range(4))
        encoded = pa.chunked_array([p[4] for p in parts], pa.string()).combine_chunks().dictionary_encode()
        numbers = encoded.indices.to_numpy(zero_copy_only=False)
        # Frequent words get small numbers, which makes the high planes nearly empty.
        uses = np.bincount(numbers, minlength=len(encoded.dictionary))
        order = np.argsort(-uses, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        self.numbers = rank[numbers]
        self.words = encoded.dictionary.take(pa.array(order))
        self.uses = uses[order]
        self.packed = pack(self.numbers)
        digest = xxhash.xxh64(self.packed)
        digest.update(self.doc_ids.tobytes())
        digest.update(self.nameless.tobytes())
        self.key = int(np.array(digest.intdigest(), np.uint64).view(np.int64))


def blocks(batches: Iterator[pa.RecordBatch], split_rest, block_words: int) -> Iterator[_Block]:
    parts, held = [], 0
    for batch in short(batches):  # few texts at a time become Python strings
        ids = pc.fill_null(batch["doc_id"], 0).to_numpy()  # nulls are told apart by a mask: floats would round large ids
        nameless = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        flags = batch["flag"].to_numpy(zero_copy_only=False).astype(np.uint8)
        lists = batch["words"]
        if split_rest is not None and batch["rest"].null_count < len(batch):
            words, rest = lists.to_pylist(), batch["rest"].to_pylist()
            lists = pa.array([w if r is None else split_rest(r) for w, r in zip(words, rest)], pa.list_(pa.string()))
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, flat = np.cumsum(lengths), lists.flatten()
        first = 0
        while first < len(ids):  # a batch of long texts is cut between documents
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + block_words - held, side="right")))
            cut = slice(first, last)
            parts.append((ids[cut], nameless[cut], flags[cut], lengths[cut], flat.slice(done, ends[last - 1] - done)))
            held += ends[last - 1] - done
            first = last
            if held >= block_words or first < len(ids):
                yield _Block(parts)
                parts, held = [], 0
    if parts:
        yield _Block(parts)


def block_texts(docs: DataFrame, split_rest: Callable[[str], list[str]] | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of each block as word numbers.

    `docs`: doc_id bigint, flag boolean, words array<string>; with
    `split_rest` also rest string, a text that the function splits in place of `words`.
    """

    def run(batches):
        for b in blocks(batches, split_rest, block_words):
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([b.key], pa.int64()),
                "doc_ids": pa.array([b.doc_ids.tobytes()], pa.binary()),
                "nameless": pa.array([b.nameless.tobytes()], pa.binary()),
                "flags": pa.array([b.flags.tobytes()], pa.binary()),
                "lengths": pa.array([b.lengths.tobytes()], pa.binary()),
                "numbers": pa.array([b.packed], pa.binary()),
            })

    return docs.mapInArrow(run, _TEXTS)


def block_vocabulary(docs: DataFrame, split_rest: Callable[[str], list[str]] | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The distinct words of each block with their uses, and their uses in flagged documents."""

    def run(batches):
        for b in blocks(batches, split_rest, block_words):
            weights = np.repeat(b.flags, b.lengths)
            flagged = np.bincount(b.numbers, weights=weights, minlength=len(b.words)).astype(np.int64)
            yield from pa.Table.from_pydict({
                "block": pa.array(np.full(len(b.words), b.key), pa.int64()),
                "number": pa.array(np.arange(len(b.words)), pa.int32()),
                "word": b.words,
                "uses": pa.array(b.uses, pa.int64()),
                "flagged_uses": pa.array(flagged, pa.int64()),
            }).to_batches(max_chunksize=20_000)

    return docs.mapInArrow(run, _WORDS)


def join_back(
    texts: DataFrame,
    values: DataFrame,
    read_off: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray, pa.Table], pa.Table],
    schema: str,
    prepare: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Bring the words' values to their blocks and read the documents off.

    `values` has block, number and the value columns. `read_off` gets a
    block's doc ids, flags, words per document, word numbers, and the values
    in the order of the numbers. With `prepare`, values may have any columns
    beside block: it turns a block's rows into number and the value columns.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        pa.set_memory_pool(pa.system_memory_pool())
        hand_back()
        right = (prepare(right) if prepare else right).sort_by("number").combine_chunks()
        number = right["number"].to_numpy()
        if (number[1:] == number[:-1]).any():  # equal blocks, from rows that repeat, have equal values
            right = right.filter(pa.array(np.append(True, number[1:] != number[:-1]))).combine_chunks()
        tables = []
        for row in left.to_pylist():
            numbers = unpack(row["numbers"]) if row["numbers"] else np.zeros(0, np.uint32)
            if len(numbers) and int(numbers.max()) >= len(right):
                raise RuntimeError("a block lacks words: the documents differed between two passes; store them first")
            tables.append(read_off(
                pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["nameless"], bool)),
                np.frombuffer(row["flags"], np.uint8),
                np.frombuffer(row["lengths"], np.int64), numbers, right,
            ))
        if not tables:
            raise RuntimeError("a block lacks texts: the documents differed between two passes; store them first")
        return pa.concat_tables(tables)

    return texts.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(run, schema)
