"""Byte-level BPE encoding and decoding through a table of distinct words.

Texts are split into words in Spark, each distinct word of the corpus is
encoded once, and the ids are joined back by the word's position. Decoding
looks each id's piece up in the vocabulary.

A null text counts as empty and gets no ids. Every text is encoded whole;
repeated rows each get their row.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.batches import gathered, short
from rollbook.llm.word_blocks import block_texts, block_vocabulary, join_back, pack, unpack

# The split pattern of the public byte-level vocabularies.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words that are encoded before their ids are packed for the blocks: more pack tighter.
GATHERED_WORDS = 100_000

_ENCODED = "doc_id bigint, ids array<int>"
_DECODED = f"{_ENCODED}, text string"
_DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _tokenizer(definition: str):
    """The tokenizer of a definition, once for each worker process."""
    # Spark runs a task for each core; more threads would only hold more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    if _LOADED.get("definition") != definition:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _LOADED.update(definition=definition, tokenizer=tokenizer)
    return _LOADED["tokenizer"]


_LOADED: dict = {}


def _split_with(shared, specials: list[str]):
    """A function that splits a text as the broadcast tokenizer does, special tokens first."""
    at_special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None

    def split(text: str) -> list[str]:
        splitter, words = _tokenizer(shared.value).pre_tokenizer, []
        for k, part in enumerate(at_special.split(text) if at_special else [text]):
            if k % 2:
                words.append(part)
            elif part:
                words += [part[a:b] for _, (a, b) in splitter.pre_tokenize_str(part)]
        return words

    return split


def _split_columns(text: Column, specials: list[str]) -> tuple[Column, Column]:
    """(words, rest): the words of a text, or the text itself where only the
    tokenizer can split it. That is where it holds a special token, or a
    character newer than the JVM's Unicode tables."""
    hard = (F.octet_length(text) != F.char_length(text)) & text.rlike(r"\p{Cn}")
    for special in specials:
        hard = hard | text.contains(special)
    words = F.when(~hard, F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)))
    return words, F.when(hard, text)


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, ids array<int>) for each row of `docs` (doc_id, text).

    `docs` must come from a stored table or a checkpoint, as it is read twice.
    """
    return _encoded(docs, tokenizer_file, lambda encoded: encoded, _ENCODED)


def _encoded(docs: DataFrame, tokenizer_file: str | None, finish: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """What `finish` makes of the encoded texts (doc_id, ids).

    It runs where the ids are joined to the texts, so that a task needs one
    Python worker, not two.
    """
    definition = _read(tokenizer_file or default_tokenizer())
    specials = [t["content"] for t in json.loads(definition)["added_tokens"]]
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file, not data
    split_rest = _split_with(shared, specials)
    words, rest = _split_columns(F.coalesce(docs["text"], F.lit("")), specials)
    split = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), F.lit(False).alias("flag"), words.alias("words"), rest.alias("rest"))

    def encode_words(batches):
        """Encode sorted words; a row for each block that waits for some of them."""
        tokenizer = _tokenizer(shared.value)
        for table in gathered(batches, GATHERED_WORDS):
            words = table["word"].combine_chunks().dictionary_encode()
            ids = pa.concat_arrays([
                pa.array([e.ids for e in tokenizer.encode_batch(words.dictionary[k : k + 1_000].to_pylist(), add_special_tokens=False)], pa.list_(pa.int32()))
                for k in range(0, len(words.dictionary), 1_000)
            ])
            blocks, numbers = table["block"].to_numpy(), table["number"].to_numpy()
            order = np.lexsort((numbers, blocks))
            blocks, numbers, ids = blocks[order], numbers[order], ids.take(words.indices.take(pa.array(order)))
            sizes, flat = pc.list_value_length(ids).to_numpy(), ids.flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            firsts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            packed = [
                pack(np.concatenate([[b - a], np.diff(numbers[a:b], prepend=0), sizes[a:b], flat[ends[a] : ends[b]]]))
                for a, b in zip(firsts, [*firsts[1:], len(order)])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(blocks[firsts]), pa.array(packed, pa.binary())], ["block", "packed"])

    def unpack_ids(table: pa.Table) -> pa.Table:
        numbers, sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for packed in table["packed"]:
            values = unpack(packed.as_py())
            n = int(values[0])
            numbers.append(np.cumsum(values[1 : n + 1], dtype=np.int64))
            sizes.append(values[n + 1 : 2 * n + 1])
            ids.append(values[2 * n + 1 :].astype(np.int32))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        return pa.table({"number": np.concatenate(numbers), "ids": lists})

    def read_off(doc_ids, _flags, lengths, numbers, values):
        ids = values["ids"].combine_chunks() if len(values) else pa.array([], pa.list_(pa.int32()))
        per_word = pc.list_value_length(ids).to_numpy(zero_copy_only=False).astype(np.int64)[numbers]
        ends = np.concatenate([[0], np.cumsum(per_word)])[np.concatenate([[0], np.cumsum(lengths)])]
        flat = ids.take(pa.array(numbers)).flatten()
        encoded = pa.record_batch({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)})
        return pa.Table.from_batches([finish(part) for part in short([encoded])] or [finish(encoded)])

    # Sorting brings the places of a word together without an array of them, which would grow with the corpus.
    distinct = block_vocabulary(split, split_rest).select("word", "block", "number").repartition("word").sortWithinPartitions("word")
    values = distinct.mapInArrow(encode_words, "block bigint, packed binary")
    return join_back(block_texts(split, split_rest), values, read_off, schema, unpack_ids)


def pieces(spark: SparkSession, tokenizer_file: str | None = None) -> DataFrame:
    """The vocabulary: (id int, piece binary), the bytes that each id stands for."""
    definition = json.loads(_read(tokenizer_file or default_tokenizer()))
    # Byte-level vocabularies spell a byte as a printable character: itself
    # where it is one, else the next free character from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    spelt = definition["model"]["vocab"] | {t["content"]: t["id"] for t in definition["added_tokens"]}
    rows = [(i, bytearray(byte_of[c] for c in s)) for s, i in spelt.items() if all(c in byte_of for c in s)]
    rows += [(i, bytearray(s.encode())) for s, i in spelt.items() if not all(c in byte_of for c in s)]
    return spark.createDataFrame(rows, "id int, piece binary")


def _decoder(spark: SparkSession, tokenizer_file: str | None) -> Callable[[pa.Array], list[str]]:
    """A function that decodes a column of id lists.

    The id-to-piece table is as large as the vocabulary, never as the data,
    so every task holds it whole and joins ids to pieces by position.
    """
    table = pieces(spark, tokenizer_file).orderBy("id").toPandas()
    by_id = [b""] * (int(table["id"].max()) + 1)
    for i, piece in zip(table["id"], table["piece"]):
        by_id[i] = bytes(piece)
    shared = spark.sparkContext.broadcast(pa.array(by_id, pa.binary()))

    def texts(lists: pa.Array) -> list[str]:
        taken = shared.value.take(lists.flatten())
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(taken).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[np.concatenate([[0], np.cumsum(lengths)])]
        joined = _value_bytes(taken)
        return [joined[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]

    return texts


def _with_text(spark: SparkSession, tokenizer_file: str | None) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    texts = _decoder(spark, tokenizer_file)
    return lambda batch: pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "text": pa.array(texts(batch["ids"]), pa.string())})


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """`encoded` (doc_id, ids) with the decoded `text` added.

    Bytes that are not valid UTF-8 become the replacement character.
    """
    add_text = _with_text(encoded.sparkSession, tokenizer_file)
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: map(add_text, short(batches)), _DECODED)


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every text and decode it again: (doc_id, ids, text)."""
    return _encoded(docs, tokenizer_file, _with_text(docs.sparkSession, tokenizer_file), _DECODED)


def _value_bytes(column: pa.Array) -> bytes:
    """The values of a binary column, one after another."""
    if not len(column):
        return b""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return column.buffers()[2][int(offsets[0]) : int(offsets[-1])].to_pybytes() if offsets[-1] > offsets[0] else b""


def round_trip_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every text: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The first digest is that of the ids as little-endian 32-bit integers.
    """
    texts = _decoder(docs.sparkSession, tokenizer_file)
    sha256 = lambda data: hashlib.sha256(data).hexdigest()

    def digest(batch):
        flat = batch["ids"].flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["ids"]).to_numpy())])
        return pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_tokens": pa.array(np.diff(ends), pa.int64()),
            "ids_sha256": pa.array([sha256(flat[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.string()),
            "decoded_sha256": pa.array([sha256(t.encode()) for t in texts(batch["ids"])], pa.string()),
        })

    return _encoded(docs, tokenizer_file, digest, _DIGESTS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, checked by decoding them again."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
