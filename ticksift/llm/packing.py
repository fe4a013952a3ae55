"""Pack documents into training sequences, each filled with lexically related text.

Long documents fill windows of their own first. What is left of each document is
shorter than a window; these rests are dealt into shards, ordered by their most
telling term so that related texts meet, and every shard builds an inverted
index with BM25 weights. A seed rest asks it for its neighbours; the unused ones
fill the seed's window, best first. The last is cut where the window ends and
seeds the next window. Terms are token ids, and their document frequencies are
counted over all documents, so the shared statistics are bounded by the
vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift.llm import segments
from ticksift.llm.storage import written
from ticksift.llm.tokens import Encoder, id_column, ids_of, read_tokenizer, tokenizer_path

WINDOW = 2048
SHARD_TOKENS = 1 << 20
SLICE_BYTES = 8 << 20
TEXT_BYTES = 2 << 20  # encoding takes some twenty times as much for a moment

# BM25's usual constants: how soon repeats of a term stop counting, and how much length matters.
K1, B = 1.2, 0.75

# How many neighbours are sorted before the rest.
NEAR = 32

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
         "offset long, ids binary")
NAMES = [field.split()[0] for field in PIECE.split(", ")]


def _pieces(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    *columns, ids = zip(*rows) if rows else [()] * 7
    checks = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
    arrays = [pa.array(x, pa.int64()) for x in (*columns[:3], checks, *columns[3:6])]
    data = [x.astype("<u4").tobytes() if with_ids else None for x in ids]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(data, pa.binary())], NAMES)


class Shard:
    """An inverted index with BM25 weights over some texts' token ids."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, idf: np.ndarray, mean_length: float):
        lengths = np.diff(bounds)
        key, count = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(idf) + ids, return_counts=True)
        text, term = np.divmod(key, len(idf))
        telling = idf[term] > 0
        text, term, count = text[telling], term[telling], count[telling]
        weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[text] / mean_length))
        self.terms, self.first = term, np.searchsorted(text, np.arange(len(lengths) + 1))
        order = np.argsort(term, kind="stable")
        self.text, self.weight = text[order], weight[order]
        self.posting = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.size, self.places = len(lengths), np.arange(len(term))

    def scores(self, seed: int) -> np.ndarray:
        """Every text's BM25 score for the seed's distinct terms."""
        terms = self.terms[self.first[seed]:self.first[seed + 1]]
        starts, sizes = self.posting[terms], self.posting[terms + 1] - self.posting[terms]
        at = segments.gather(self.places, starts, sizes)
        return np.bincount(self.text[at], self.weight[at], self.size)

    def neighbours(self, seed: int, used: np.ndarray) -> Iterator[int]:
        """All unused texts, the most related first; ties in the order of the texts."""
        texts = np.flatnonzero(~used)
        order = -self.scores(seed)[texts]
        # A window rarely needs more than a few, so only those are put in order at first.
        near = np.flatnonzero(order < np.partition(order, NEAR)[NEAR]) if len(order) > 4 * NEAR else texts[:0]
        yield from texts[near[np.argsort(order[near], kind="stable")]].tolist()
        yield from texts[np.argsort(order, kind="stable")[len(near):]].tolist()


def fill_windows(lengths: np.ndarray, shard: Shard, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut texts into windows: sequence, place in it, text, first and last id of each piece."""
    used = np.zeros(len(lengths), bool)
    sequence, filled, seed = 0, 0, 0
    near: Iterator[int] = iter(())
    text, done = None, 0
    while True:
        if text is None:
            text = next((t for t in near if not used[t]), None)
            if text is None:
                while seed < len(used) and used[seed]:
                    seed += 1
                if seed == len(used):
                    return
                text, near = seed, shard.neighbours(seed, used)
            used[text], done = True, 0
        take = min(window - filled, int(lengths[text]) - done)
        yield sequence, filled, text, done, done + take
        filled, done = filled + take, done + take
        text = text if done < lengths[text] else None
        if filled == window:
            sequence, filled = sequence + 1, 0
            near = iter(()) if text is None else shard.neighbours(text, used)


def telling_terms(ids: np.ndarray, bounds: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The rarest term of each text that some other text has too, or -1. No text may be empty."""
    rarity = np.empty(len(frequency), np.int64)
    rarest = np.lexsort((np.arange(len(frequency)), -frequency))
    rarity[rarest] = np.arange(len(frequency))
    rarity[frequency < 2] = -1
    best = np.maximum.reduceat(rarity[ids], bounds[:-1])
    return np.where(best >= 0, rarest[best], -1)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = WINDOW,
         shard_tokens: int = SHARD_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``window`` ids.

    ``tokenizer`` is the path of a tokenizer file. Each document is its ids and
    one end id. Returns one row per piece: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (ids before it in the sequence) and ``ids`` as little-endian
    unsigned 32-bit integers (null unless ``with_ids``). Every id lies in one
    piece, and at most one sequence of each shard is not full. A null or empty
    text is its end id alone. Rows that repeat an id are packed separately.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    terms = Encoder(definition.value).tokenizer.get_vocab_size()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        for batch in segments.text_slices(batches, "text", TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), id_column(*encoder.encode(batch.column("text")))],
                                             ["doc_id", "ids"])

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in segments.text_slices(batches, "ids", SLICE_BYTES):
            ids, bounds = ids_of(batch.column("ids"))
            own = pc.unique(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds)) * terms + ids))
            total += np.bincount(own.to_numpy() % terms, minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    table = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    encoded = written(table.mapInArrow(encode, "doc_id long, ids binary"), "token-ids", compression="zstd")
    n_ids = F.length("ids") / 2
    n_docs, rests = encoded.agg(F.count("*"), F.coalesce(F.sum(n_ids % window), F.lit(0))).first()
    # As many rows as the vocabulary has ids, at most.
    found = encoded.mapInArrow(count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(terms)
    frequency[[row.term for row in found]] = [row.n for row in found]
    idf = np.maximum(0, np.log((n_docs - frequency + 0.5) / (frequency + 0.5)))
    mean_length = max(1.0, rests / max(1, n_docs))

    def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for batch in segments.text_slices(batches, "ids", SLICE_BYTES):
            ids, bounds = ids_of(batch.column("ids"))
            rows = []
            for doc, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                for at in range(first, last - window + 1, window):
                    rows.append((doc, at - first, window, last - first, 2 * sequence, 0, ids[at:at + window]))
                    sequence += 1
            yield _pieces(rows, with_ids)

    def cut_rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments.text_slices(batches, "ids", SLICE_BYTES):
            ids, bounds = ids_of(batch.column("ids"))
            lengths = np.diff(bounds)
            sizes = lengths % window
            own = np.flatnonzero(sizes)
            rest = segments.gather(ids, bounds[1:][own] - sizes[own], sizes[own])
            cuts = segments.running(sizes[own])
            lead = telling_terms(rest, cuts, frequency) if len(own) else own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(own)), pa.array(lengths[own]), id_column(rest, cuts),
                 pa.array(lead)], ["doc_id", "doc_tokens", "ids", "lead"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.Table.from_batches(found) if (found := list(batches)) else None
        if own is None or not own.num_rows:
            return
        ids, bounds = ids_of(own.column("ids"))
        lengths = np.diff(bounds)
        keys, totals = own.column("doc_id").to_pylist(), own.column("doc_tokens").to_pylist()
        sequence, rows = TaskContext.get().partitionId() << 32, []
        shard = Shard(ids, bounds, idf, mean_length)
        for k, place, at, first, last in fill_windows(lengths, shard, window):
            rows.append((keys[at], totals[at] - int(lengths[at]) + first, last - first, totals[at],
                         2 * (sequence + k) + 1, place, ids[bounds[at] + first:bounds[at] + last]))
        yield _pieces(rows, with_ids)

    shards = max(1, round(rests / shard_tokens))
    dealt = (encoded.mapInArrow(cut_rests, "doc_id long, doc_tokens long, ids binary, lead long")
             .withColumn("spread", F.xxhash64("doc_id", "ids"))
             .repartitionByRange(shards, "lead", "spread").sortWithinPartitions("lead", "spread"))
    long_docs = encoded.filter(n_ids >= window).mapInArrow(whole_windows, PIECE)
    return long_docs.union(dealt.mapInArrow(fill, PIECE))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into windows of 2,048 token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=False).drop("ids")
