"""Token ids in compressed files: a static range asymmetric numeral system (rANS).

One table of token frequencies, counted over all documents, serves every file. A
file is a series of blocks. Each block encodes some ids by itself, in up to 1,024
interleaved lanes that numpy advances together; its header is a checkpoint (which
part of the corpus, how many ids came before, which documents) and a checksum, so
blocks can be decoded in parallel and damage is noticed.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksift.llm import segments
from ticksift.llm.storage import read_files, write_records, written
from ticksift.llm.tokens import Encoder, id_column, ids_of, read_tokenizer, tokenizer_path
from ticksift.session import run_dir

# Frequencies add up to 2^20. A lane's state stays in [2^31, 2^63) and gives off 32 bits at a time.
SCALE = 20
LOW = np.uint64(1 << 31)
LANES = 1024
BLOCK_IDS = 1 << 18
FILE_IDS = 1 << 23
SLICE_BYTES = 8 << 20
TEXT_BYTES = 2 << 20  # encoding takes some twenty times as much for a moment

# Magic, part, ids before, ids, lanes, words, documents; then the checksum of what follows.
HEADER = "<4sIQIIIII"
HEADER_BYTES = struct.calcsize(HEADER)
MAGIC = b"rANS"


def shared_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2^20; every id that occurs keeps at least 1."""
    used = counts > 0
    total = counts.sum()
    if not total:
        return np.zeros(len(counts), np.uint64)
    room = (1 << SCALE) - int(used.sum())
    table = used + (counts * (room / total)).astype(np.int64)
    table[np.argmax(counts)] += (1 << SCALE) - table.sum()
    return table.astype(np.uint64)


class Codec:
    """Encodes and decodes runs of ids with one frequency table."""

    def __init__(self, table: np.ndarray):
        self.size = table.astype(np.uint64)
        self.start = (np.cumsum(self.size) - self.size).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), self.size.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The final state of each lane and the words given off, in the order in which decoding needs them."""
        lanes = max(1, min(LANES, len(ids) // 64))
        state, words = np.full(lanes, LOW), []
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            row = ids[at:at + lanes]
            x, size = state[:len(row)], self.size[row]
            full = x >= size << np.uint64(63 - SCALE)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            whole, part = np.divmod(x, size)
            state[:len(row)] = (whole << np.uint64(SCALE)) + part + self.start[row]
        return state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, state: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        out, lanes, at = np.empty(n, np.uint32), len(state), 0
        state = state.copy()
        for row in range(0, n, lanes):
            x = state[:min(lanes, n - row)]
            slot = x & np.uint64((1 << SCALE) - 1)
            ids = self.symbol[slot]
            x = self.size[ids] * (x >> np.uint64(SCALE)) + slot - self.start[ids]
            short = np.flatnonzero(x < LOW)
            x[short] = (x[short] << np.uint64(32)) | words[at:at + len(short)]
            state[:len(x)], out[row:row + lanes], at = x, ids, at + len(short)
        return out


def pack_block(codec: Codec, part: int, before: int, ids: np.ndarray, docs: np.ndarray) -> bytes:
    """One block. ``docs`` has for each document its id, whether it has one, and its number of ids here.

    The number is negative if the document goes on in the next block.
    """
    state, words = codec.encode(ids)
    body = docs.astype("<i8").tobytes() + state.astype("<u8").tobytes() + words.astype("<u4").tobytes()
    return struct.pack(HEADER, MAGIC, part, before, len(ids), len(state), len(words), len(docs), zlib.crc32(body)) + body


def unpack_blocks(codec: Codec, data: bytes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Part, ids before, ids and documents of each block of a file."""
    at = 0
    while at < len(data):
        magic, part, before, n, lanes, n_words, n_docs, check = struct.unpack_from(HEADER, data, at)
        body = memoryview(data)[at + HEADER_BYTES:at + HEADER_BYTES + 24 * n_docs + 8 * lanes + 4 * n_words]
        if magic != MAGIC or zlib.crc32(body) != check:
            raise ValueError(f"damaged block at byte {at}")
        docs = np.frombuffer(body, "<i8", 3 * n_docs).reshape(-1, 3)
        state = np.frombuffer(body, "<u8", lanes, 24 * n_docs)
        words = np.frombuffer(body, "<u4", n_words, 24 * n_docs + 8 * lanes)
        yield part, before, codec.decode(state, words, n), docs
        at += HEADER_BYTES + len(body) + 1


def write_ids(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Encode all texts in ascending order of ``key`` and write their ids under ``path``.

    Returns the frequency table, also written beside the files. Each document is
    its ids and one end id; a null or empty text is the end id alone. A null key
    comes first; rows that repeat a key stay together. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    terms = Encoder(definition.value).tokenizer.get_vocab_size()
    table = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        for batch in segments.text_slices(batches, "text", TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_column(*encoder.encode(batch.column("text")))],
                                             ["doc_id", "ids"])

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in segments.text_slices(batches, "ids", SLICE_BYTES):
            total += np.bincount(ids_of(batch.column("ids"))[0], minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    encoded = written(table.mapInArrow(encode, "doc_id long, ids binary"), "token-ids", compression="zstd")
    # As many rows as the vocabulary has ids, at most.
    found = (encoded.select("ids").mapInArrow(count_ids, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(terms, np.int64)
    counts[[row.id for row in found]] = [row.n for row in found]
    frequencies = shared_table(counts)
    spark.createDataFrame([(int(k), int(frequencies[k])) for k in np.flatnonzero(frequencies)] or [],
                          "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, before = Codec(shared.value), TaskContext.get().partitionId(), 0
        for batch in segments.text_slices(batches, "ids", SLICE_BYTES):
            ids, bounds = ids_of(batch.column("ids"))
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            keys = batch.column("doc_id").fill_null(0).to_numpy()
            for at in range(0, len(ids), BLOCK_IDS):
                end = min(at + BLOCK_IDS, len(ids))
                first, last = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, end, "left")
                sizes = np.minimum(bounds[first + 1:last + 1], end) - np.maximum(bounds[first:last], at)
                sizes[-1] *= 1 if bounds[last] <= end else -1
                own = np.column_stack([keys[first:last], known[first:last], sizes])
                block = pack_block(codec, part, before, ids[at:end], own)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])
                before += end - at

    files = max(1, round(int(counts.sum()) / FILE_IDS))
    ordered = encoded.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
    write_records(ordered.mapInArrow(compress, "block binary"), f"{path}/blocks")
    return frequencies


def read_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode the files of ``write_ids``.

    Returns one row per document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` and ``ids`` as little-endian unsigned
    32-bit integers (null unless ``with_ids``).
    """
    rows = spark.read.parquet(f"{path}/frequencies").collect()  # at most the vocabulary
    frequencies = np.zeros(max([row.id for row in rows], default=0) + 1, np.uint64)
    frequencies[[row.id for row in rows]] = [row.frequency for row in rows]
    shared = spark.sparkContext.broadcast(frequencies)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for data in batch.column("content"):
                open_, check, size = [], 0, 0
                for part, before, ids, docs in unpack_blocks(codec, data.as_py()):
                    out, raw, at = [], ids.astype("<u4").tobytes(), 0
                    for key, known, n in docs.tolist():
                        piece = raw[4 * at:4 * (at + abs(n))]
                        at, size, check = at + abs(n), size + abs(n), zlib.crc32(piece, check)
                        if with_ids:
                            open_.append(piece)
                        if n > 0:
                            out.append((part, key if known else None, before + at - size, size, check,
                                        b"".join(open_) if with_ids else None))
                            open_, check, size = [], 0, 0
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(schema.names, row)) for row in out], schema)

    schema = pa.schema([("part", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())])
    ddl = "part long, doc_id long, at long, n_tokens long, ids_crc32 long, ids binary"
    decoded = read_files(spark, f"{path}/blocks").mapInArrow(decode, ddl)
    # Where each file begins follows from its headers alone: one row per file.
    ends = read_files(spark, f"{path}/blocks").mapInArrow(_file_sizes, "part long, n long")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = ends.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return decoded.join(starts, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"),
                                               "n_tokens", "ids_crc32", "ids")


def _file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("content"):
            view, at, total, part = data.as_buffer(), 0, 0, 0
            while at < view.size:
                _, part, _, n, lanes, n_words, n_docs, _ = struct.unpack_from(HEADER, view, at)
                total, at = total + n, at + HEADER_BYTES + 24 * n_docs + 8 * lanes + 4 * n_words + 1
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total])], ["part", "n"])


def stored_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document to compressed files and read them back."""
    path = run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    write_ids(docs, path, tokenizer_path("word_bpe_49k.json"))
    return read_ids(spark, path, with_ids=False).drop("ids")
