"""Byte-level BPE over a whole corpus: encode each distinct word once, decode by a byte table.

Merging is the costly part of BPE and words repeat, so documents are first cut into words whose
encoding cannot depend on their neighbours. Each block of documents becomes a list of its distinct
words and, per document, the sequence of their numbers. The words are shuffled by hash, so that a
distinct word meets its repetitions from all blocks and is merged once; its ids go back to the
blocks, where the numbers put them into the order of the text.

A common word adds one entry per block, not one per occurrence, so no word is too frequent. A task
holds the words of one block or of one hash bucket, whatever the size of the corpus.

Null and empty texts have no ids. Rows are encoded one by one: repeated rows and repeated or null
document ids give a row each. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField,
                               StructType)

# How a text is split before merging; each match is encoded on its own.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

BLOCK_CHARS = 64_000_000
# Documents handled at a time; gathering their bytes takes about 24 times as much memory.
DOCS_PER_ROW = 250
# Words travel in this many hash buckets per shuffle partition.
BUCKETS_PER_PARTITION = 4

# Between visible ASCII characters, a cut before a single space or line end, or after a single line
# end, always falls between two matches of PATTERN.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n][!-~])|(?<=[!-~]\n)(?=[!-~])")

_PACKET = StructType([
    StructField("block", LongType()), StructField("bucket", IntegerType()),
    StructField("packet", BinaryType())])


@functools.lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=4)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN,
                             mergeable_ranks=load_ranks(path), special_tokens={})


def cut_words(text: str) -> list[str]:
    """Cut ``text`` into keys of words that encode independently of each other.

    A word keeps the space or line end before it. Keys leave out that space, which nearly all
    words have; a key with a leading space is a word without one (see ``word_of``).
    """
    words = text.split()
    if not text:
        return []
    if " ".join(words) == text.replace("\n", " "):
        keys = text.replace("\n", " \n").split(" ")
        keys[0] = " " + keys[0]
        return keys
    return [w if w[0] == "\n" else w[1:] if w[0] == " " and w[1:2] not in ("", " ", "\n")
            else " " + w for w in _SAFE_CUT.split(text)]


def word_of(key: str) -> str:
    """The text that a key of ``cut_words`` stands for."""
    return key[1:] if key[0] == " " else key if key[0] == "\n" else " " + key


def pack(**columns: pa.Array) -> bytes:
    """Columns of one length as a compressed Arrow stream."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packet: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(packet) as stream:
        return stream.read_next_batch()


def _lists(lengths: list[int] | np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Lists of the given lengths that together hold ``values``."""
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _packets(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    blocks, buckets, packets = zip(*rows)
    return pa.record_batch([pa.array(blocks, pa.int64()), pa.array(buckets, pa.int32()),
                            pa.array(packets, pa.binary())], names=_PACKET.names)


def _number_words(buckets: int, words_only: bool):
    """Cut documents into blocks. Yields the packets of each block's distinct words, or those of
    its documents (bucket -1), with words numbered by first appearance."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, chars = None, 0
        # Keys are numbered in the order in which they come into the dictionary.
        number: dict[str, int] = defaultdict()
        number.default_factory = number.__len__

        def words() -> pa.RecordBatch:
            split: dict[int, list[int]] = defaultdict(list)
            keys = list(number)
            for i, key in enumerate(keys):
                split[zlib.crc32(key.encode()) % buckets].append(i)
            return _packets([(block, bucket, pack(
                word=pa.array([keys[i] for i in found]), number=pa.array(found, pa.int32())))
                for bucket, found in split.items()])

        for batch in batches:
            if block is None and batch.num_rows:
                block = batch.column(2)[0].as_py() << 32
            for start in range(0, batch.num_rows, DOCS_PER_ROW):
                part = batch.slice(start, DOCS_PER_ROW)
                texts = [t or "" for t in part.column(1).to_pylist()]
                cut = [cut_words(t) for t in texts]
                chars += sum(map(len, texts))
                if words_only:
                    for keys in cut:
                        number.update(dict.fromkeys(keys))
                else:
                    flat = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int32)
                    yield _packets([(block, -1, pack(
                        doc=part.column(0), words=_lists(list(map(len, cut)), flat)))])
                if chars >= BLOCK_CHARS:
                    if words_only:
                        yield words()
                    number.clear()
                    block, chars = block + 1, 0
        if number and words_only:
            yield words()
    return run


def _encode_words(path: str):
    """Replace the words of each packet by their ids; a bucket's packets follow one another."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(path).encode_ordinary
        current, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != current:
                    current, known = row["bucket"], {}
                packet = unpack(row["packet"])
                keys = packet.column("word").to_pylist()
                known.update((k, encode(word_of(k))) for k in keys if k not in known)
                yield _packets([(row["block"], current, pack(
                    number=packet.column("number"),
                    ids=pa.array([known[k] for k in keys], pa.list_(pa.int32()))))])
    return run


def _gather(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The slices of ``values`` at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def _reassemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block's word ids come first, then its documents."""
    current, parts, table = None, [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != current:
                current, parts, table = row["block"], [], None
            packet = unpack(row["packet"])
            if row["bucket"] >= 0:
                parts.append(packet)
                continue
            if table is None:
                table = _id_table(parts)
                parts = []
            starts, lengths, ids = table
            words = packet.column("words")
            flat = words.flatten().to_numpy()
            sizes = lengths[flat]
            ends = np.concatenate([[0], np.cumsum(sizes)])[words.offsets.to_numpy()]
            yield pa.record_batch(
                [packet.column("doc"), _lists(np.diff(ends), _gather(starts[flat], sizes, ids))],
                names=["doc", "ids"])


def _id_table(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By word number: where its ids start, and how many they are; and all ids."""
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    numbers = np.concatenate([p.column("number").to_numpy() for p in parts])
    counts = np.concatenate([np.diff(p.column("ids").offsets.to_numpy()) for p in parts])
    starts, lengths = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    starts[numbers], lengths[numbers] = np.cumsum(counts) - counts, counts
    return starts, lengths, np.concatenate([p.column("ids").flatten().to_numpy() for p in parts])


def encode(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``ids``, the token ids of its whole text.

    ``ranks`` is a file of base64 tokens and ranks that every executor can open. The documents are
    read twice and must come in the same partitions both times, as they do from a stored table.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"),
                         F.spark_partition_id().alias("part"))
    words = source.mapInArrow(_number_words(buckets, True), _PACKET)
    ids = (words.repartition(partitions, "bucket").sortWithinPartitions("bucket")
           .mapInArrow(_encode_words(ranks), _PACKET))
    numbered = source.mapInArrow(_number_words(buckets, False), _PACKET)
    # Bucket -1 holds the documents, which follow their block's words in descending order.
    blocks = (ids.unionByName(numbered).repartition(partitions, "block")
              .sortWithinPartitions("block", F.desc("bucket")))
    result = StructType([StructField("doc", source.schema["doc"].dataType),
                         StructField("ids", ArrayType(IntegerType()))])
    return blocks.mapInArrow(_reassemble, result).withColumnRenamed("doc", doc_id)


@functools.lru_cache(maxsize=4)
def _byte_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By token id: where its bytes start, and how many they are; and the bytes of all tokens."""
    tokens = {rank: token for token, rank in load_ranks(path).items()}
    every = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
    lengths = np.fromiter(map(len, every), np.int64)
    return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(every), np.uint8)


def decode(encoded: DataFrame, ranks: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for, by the table of token bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, lengths, table = _byte_table(ranks)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCS_PER_ROW):
                batch = whole.slice(start, DOCS_PER_ROW)
                column = batch.column(ids)
                flat = column.flatten().to_numpy()
                sizes = lengths[flat]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                # An encoded document without ids decodes to nothing, as does a null.
                counts = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False))
                ends = ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [
                    None, pa.py_buffer(ends.astype(np.int64)),
                    pa.py_buffer(_gather(starts[flat], sizes, table))])
                yield pa.record_batch([*batch.columns, texts.cast(pa.binary())],
                                      names=[*batch.schema.names, into])
    return encoded.mapInArrow(run, StructType(
        [*encoded.schema.fields, StructField(into, BinaryType())]))
