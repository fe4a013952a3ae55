"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A document's fingerprint has 64 bits; bit i is set if it is set in over half of
the hashes of the document's shingles. Fingerprints that differ in at most
``radius`` bits are linked. To find every such pair, each fingerprint enters
2^(radius+1) - 1 tables, each keyed by about half of its bits. Bit i stands for
a vector of radius+1 bits, and table v is keyed by the bits whose vector has odd
overlap with v. Any ``radius`` vectors leave some v with which none of them has
odd overlap, so every pair within the radius shares a key in some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksift.llm import segments
from ticksift.llm.storage import written
from ticksift.operators.graph import components

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
SLICE_BYTES = 4 << 20

# Buckets up to this size are searched in one piece; larger ones by half-way points.
BUCKET_SIZE = 32_768

# For each byte value, its bits spread over 16-bit lanes: bits 0-3 and bits 4-7.
LANES = np.array([[sum((value >> (4 * half + lane) & 1) << (16 * lane) for lane in range(4))
                   for value in range(256)] for half in range(2)], np.uint64)


def cover_masks(radius: int) -> list[int]:
    """The key bits of each table, as 64-bit masks."""
    tables = 2 ** (radius + 1)
    vector = [1 + bit % (tables - 1) for bit in range(BITS)]
    return [sum(1 << bit for bit in range(BITS) if (vector[bit] & v).bit_count() % 2) for v in range(1, tables)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """The SimHash of each text, zero for one without words."""
    data, offsets = segments.text_bytes(texts)
    data = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    starts, ends, first = segments.spans(data, offsets)
    n_words = np.diff(first)
    # The words again, one space after each, and where each begins and ends there.
    lengths = ends - starts
    end = np.cumsum(lengths + 1) - 1
    letters = np.ones(int(lengths.sum()) + len(lengths), bool)
    letters[end] = False
    joined = np.full(len(letters), 32, np.uint8)
    joined[letters] = data[segments.IS_WORD[data]]
    begin = end - lengths

    n_shingles = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    head = segments.running(n_shingles)
    at = np.arange(head[-1]) + np.repeat(first[:-1] - head[:-1], n_shingles)
    last = np.minimum(at + words, np.repeat(first[1:], n_shingles)) - 1
    view, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[s:e], SEED) for s, e in zip(begin[at].tolist(), end[last].tolist())),
                         np.uint64, len(at))

    # Set bits are added up in 16-bit lanes, over at most 65,535 shingles at a time.
    sums = np.zeros((len(n_words), BITS), np.int64)
    if len(hashes):
        cuts = [np.arange(s, e, 65_535) for s, e in zip(head[:-1][n_words > 0], head[1:][n_words > 0])]
        owner = np.repeat(np.flatnonzero(n_words > 0), [len(c) for c in cuts])
        cuts = np.concatenate(cuts)
        octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        for k in range(16):
            part = np.add.reduceat(LANES[k % 2][octets[:, k // 2]], cuts)
            np.add.at(sums[:, 4 * k:4 * k + 4], owner, part.astype("<u8").view("<u2").reshape(-1, 4))
    return np.packbits(2 * sums > n_shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _linked(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of values that chains of close pairs connect: the members found and the first of each."""
    while len(values) > 1:
        root, edge, values = values[0], values[:1], values[1:]
        while len(edge) and len(values):
            near = np.zeros(len(values), bool)
            for k in range(0, len(edge), 64):
                near |= (np.bitwise_count(edge[k:k + 64, None] ^ values) <= radius).any(axis=0)
            edge, values = values[near], values[~near]
            if len(edge):
                yield edge, root


def _bucket_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, roots = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            lists = batch.column("prints")
            bounds = lists.offsets.to_numpy()
            values = lists.values.to_numpy().view(np.uint64)
            pairs = bounds[:-1][np.diff(bounds) == 2]
            near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius]
            found.append(values[near])
            roots.append(values[near + 1])
            for row in np.flatnonzero(np.diff(bounds) > 2):
                for members, root in _linked(values[bounds[row]:bounds[row + 1]], radius):
                    found.append(members)
                    roots.append(np.full(len(members), root))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (found, roots)],
                                             ["a", "b"])
    return run


def _half_way(crowded: DataFrame, radius: int) -> DataFrame:
    """Links of very large buckets, through the values half-way between two fingerprints.

    Two values within the radius share some value that each reaches by flipping
    half as many bits. Few values surround any one point, so no group is large.
    """
    flips = {0}
    for _ in range((radius + 1) // 2):
        flips |= {mask ^ (1 << bit) for mask in flips for bit in range(BITS)}
    around = crowded.sparkSession.createDataFrame([(_signed(m), m.bit_count()) for m in sorted(flips)],
                                                  "flip long, n_flips int")
    reached = crowded.select("print").distinct().join(F.broadcast(around)).select(
        "print", "n_flips", F.col("print").bitwiseXOR(F.col("flip")).alias("point"))
    # The hub lies in the nearer half, so that an odd radius is not exceeded.
    hub = F.min(F.when(F.col("n_flips") <= radius // 2, F.col("print"))).over(Window.partitionBy("point"))
    return reached.select(F.col("print").alias("a"), hub.alias("b")).filter("a <> b").distinct()


def close_prints(prints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``print`` within the radius of each other.

    Not every close pair is listed, but every close pair is connected.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("at"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                     for k, mask in enumerate(cover_masks(radius))])
    tables = prints.select("print", F.explode(keys).alias("k")).select("print", "k.at", "k.key")
    size = F.count("*").over(Window.partitionBy("at", "key"))
    shared = written(tables.withColumn("size", size).filter("size > 1"), "print-buckets")
    small = (shared.filter(F.col("size") <= bucket_size).groupBy("at", "key")
             .agg(F.collect_list("print").alias("prints")).select("prints"))
    links = small.mapInArrow(_bucket_links(radius), "a long, b long")
    return links.union(_half_way(shared.filter(F.col("size") > bucket_size), radius))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Group documents whose fingerprints are within ``radius`` bits, directly or through others.

    Returns one row per input row: ``doc_id`` (the long column ``key``),
    ``fingerprint`` as 16 hexadecimal digits and ``component_id``, the smallest
    id of its group. Texts are read in lower case (A-Z only), in shingles of
    ``words`` words, repeats included; a shorter text is one shingle. Null and
    empty texts have fingerprint zero and are linked like any other. Rows that
    repeat an id each come out; a null id never names a group unless the group
    has no other. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments.text_slices(batches, "text", SLICE_BYTES):
            prints = fingerprints(batch.column("text"), words).astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "print"])

    table = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = written(table.mapInArrow(run, "doc_id long, print long"), "fingerprints")
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(close_prints(distinct.select("print"), radius, bucket_size))
    named = (distinct.join(roots.withColumnRenamed("a", "print"), "print", "left")
             .select("print", "first_id", F.coalesce("b", "print").alias("root")))
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = named.join(groups, "root").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
