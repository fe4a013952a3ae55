"""Draw documents that read like a target collection, by hashed word counts.

Every run of words falls into one of a fixed number of buckets. A bucket's gain
says how much more of the target than of the corpus lies in it, and a document's
weight is the sum of gains over its features. Adding seeded Gumbel noise to the
weights turns "the highest scores" into a weighted draw without replacement.

The highest scores come from parallel sorting by regular sampling: each partition
sorts its rows, every so-many-th row of these runs is a sample, and regular
samples of all runs split the scores into segments. The segments are exchanged and
sorted by themselves, and the counts of the segments before give exact ranks. No
segment can hold more than twice its even share of rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksift.llm import segments
from ticksift.llm.storage import written

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

# Letters, digits and bytes of other characters make words; A-Z counts as a-z.
WORD_BYTES = np.full(256, 32, np.uint8)
WORD_BYTES[48:58], WORD_BYTES[97:123], WORD_BYTES[128:] = range(48, 58), range(97, 123), range(128, 256)
WORD_BYTES[65:91] = WORD_BYTES[97:123]

# How much text a task looks at together, in bytes.
SLICE = 4 << 20

# There are as many segments as the square root of the number of these blocks of rows.
BLOCK_ROWS = 1000

PLACE_BITS = 33  # of monotonically_increasing_id, below those of the partition


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, text by text, then how many features and how many words lie before each text."""
    data, offsets = segments.text_bytes(texts)
    data = WORD_BYTES[data]
    starts, ends, before = segments.spans(data, offsets)
    coded = segments.pieces(data, data != 32, ends - starts).dictionary_encode()
    words, first = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    last = np.repeat(before[1:], np.diff(before))  # where the text of each word ends
    at, runs, names = np.arange(len(first)), first, words
    texts_of, found = [], []
    for size in range(1, longest + 1):
        if size > 1:
            more = at + size - 1 < last[at]
            at = at[more]
            pairs, runs = np.unique(runs[more] * len(words) + first[at + size - 1], return_inverse=True)
            names = [names[pair // len(words)] + b" " + words[pair % len(words)] for pair in pairs.tolist()]
        found.append(np.fromiter((zlib.crc32(name) % buckets for name in names), np.int64, len(names))[runs])
        texts_of.append(at)
    # All features of a text together, whatever their length; with single words they already are.
    place = np.searchsorted(before, np.concatenate(texts_of), "right") - 1
    order = np.argsort(place, kind="stable") if longest > 1 else slice(None)
    return np.concatenate(found)[order], segments.running(np.bincount(place, minlength=len(before) - 1)), before


def _features(longest: int, buckets: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments.text_slices(batches, "text", SLICE):
            found, before, words = hashed_features(batch.column("text"), longest, buckets)
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [
                None, pa.py_buffer(np.dtype(kind).itemsize * before), pa.py_buffer(found.astype(kind))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words)), pa.array(np.diff(before)), packed.cast(pa.binary())],
                ["doc_id", "n_words", "n_features", "features"])
    return run


def _bucket_counts(buckets: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            data, _ = segments.text_bytes(batch.column("features"))
            total += np.bincount(np.frombuffer(data.tobytes(), kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])
    return run


def _weights(gains: np.ndarray, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = segments.text_bytes(batch.column("features"))
            sums = segments.running(gains[np.frombuffer(data.tobytes(), kind)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n_words", "n_features")),
                 pa.array(np.diff(sums[offsets // np.dtype(kind).itemsize]))],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share of the target over its share of the corpus."""
    size = len(corpus)
    top, bottom = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * top / ((s + 1.0) * bottom)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _segment(splitters: np.ndarray):
    """Number each row's segment: how many splitters come no later than the row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = -batch.column("score").to_numpy(zero_copy_only=False)
            key = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            row = np.repeat([0, 1], [len(splitters), len(score)])
            order = np.lexsort((row, np.concatenate([splitters[:, 1], key]), np.concatenate([splitters[:, 0], score])))
            segment = np.zeros(len(row), np.int64)
            segment[order] = np.cumsum(row[order] == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment[len(splitters):])],
                                             [*batch.schema.names, "segment"])
    return run


def highest(rows: DataFrame, count: int) -> DataFrame:
    """Add ``rank``, from 1, to the ``count`` rows with the highest ``score``; it is null elsewhere.

    Ties go to the smaller ``doc_id``, null last. Both are long and ``score`` is never null.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    columns = rows.columns
    runs = written(rows.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "sorted-runs")
    sizes = [row.n for row in runs.groupBy(F.shiftright("place", PLACE_BITS)).agg(F.count("*").alias("n")).collect()]
    total, parts = sum(sizes), max(1, math.isqrt(sum(sizes) // BLOCK_ROWS))
    step = max(1, total // (parts * max(len(sizes), 1)))
    at = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    # One task orders the samples: the number of runs times that of segments.
    samples = (runs.filter(at % step == step - 1).select("score", "doc_id")
               .withColumn("at", F.row_number().over(Window.orderBy(*order))))
    splitters = samples.filter(F.col("at") % max(len(sizes), 1) == 0).orderBy("at").select(
        -F.col("score"), F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))).collect()
    splitters = np.array(splitters, np.int64).reshape(-1, 2)

    placed = runs.select(*columns).mapInArrow(_segment(splitters), ", ".join(
        f"`{name}` {kind}" for name, kind in [*rows.dtypes, ("segment", "long")]))
    before = F.coalesce(F.sum("n").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = placed.groupBy("segment").agg(F.count("*").alias("n")).select("segment", before.alias("before"))
    placed = placed.join(F.broadcast(counts), "segment")  # one row for each segment
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    first = placed.filter(F.col("before") < count).withColumn("rank", rank)
    rest = placed.filter(F.col("before") >= count).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).select(
        *columns, F.when(F.col("rank") <= count, F.col("rank")).cast("long").alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents so that their words are spread as in ``target``.

    Both tables have a column ``text``, ``docs`` a ``doc_id`` too; other columns are
    ignored. Features are all runs of up to ``longest`` words. Returns for every
    row ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, all long. Only
    documents of at least ``least_words`` words can be drawn; rank is null for the
    rest and for those not drawn. Null and empty texts have no features and weight
    0. Rows that repeat an id are documents of their own with the same noise; a
    null id is hashed as an empty one and comes last among equals. Empty tables
    give an empty result, and an empty target draws by how rare the words are.
    """
    kind = np.dtype(np.min_scalar_type(buckets - 1)).newbyteorder("<").str
    ddl = "doc_id long, n_words long, n_features long, features binary"
    own = lambda table, key: table.select(key.cast("long").alias("doc_id"), "text").mapInArrow(_features(longest, buckets, kind), ddl)
    features = written(own(docs, F.col("doc_id")), "word-features", "zstd")

    def counts(table: DataFrame) -> np.ndarray:
        total = np.zeros(buckets, np.int64)
        for bucket, n in (table.select("features").mapInArrow(_bucket_counts(buckets, kind), "bucket long, n long")
                          .groupBy("bucket").agg(F.sum("n")).collect()):
            total[bucket] = n
        return total

    gains = bucket_gains(counts(features), counts(own(target, F.lit(None))))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = (features.mapInArrow(_weights(gains, kind), "doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))))
    scored = written(scored, "scored-documents")
    long_enough = scored.filter(F.col("n_words") >= least_words).drop("n_words")
    drawn = highest(long_enough, long_enough.count() * percent // 100)
    short = scored.filter(F.col("n_words") < least_words).drop("n_words").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(short)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to read like the benchmark's texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
