"""Score documents for quality with histogram gradient-boosted trees.

Every document is reduced to a row of statistics. Trees are grown level by level
on binned statistics: each split is the best of all bin edges by the summed
gradients on either side. The trees are complete, so they flatten into plain
arrays, and numpy walks all documents down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift.llm import cleaning, segments
from ticksift.llm.storage import written

# At most so many labelled documents are used for training, those with the smallest hashes.
TRAINING_ROWS = 50_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 80, 4, 64, 0.15, 5.0
FOLDS = 5
THRESHOLD = 0.3
SLICE_BYTES = 4 << 20


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; shares of nothing are zero."""
    data, offsets = segments.text_bytes(texts)
    judged = cleaning.judge(texts, 1.0, with_text=False)
    starts, ends, first = segments.spans(data, offsets)
    n_words, n_bytes = np.diff(first), np.diff(offsets)
    share = lambda part, whole: part / np.maximum(whole, 1)
    count = lambda found, bounds: np.diff(segments.running(found)[bounds])
    ids, n_ids = segments.codes(segments.pieces(data, segments.IS_WORD[data], ends - starts))
    text = np.repeat(np.arange(len(n_words)), n_words)
    n_distinct = np.bincount(np.unique(text * max(n_ids, 1) + ids) // max(n_ids, 1), minlength=len(n_words))
    again = np.zeros(len(ids), bool)
    again[1:] = (ids[1:] == ids[:-1]) & (text[1:] == text[:-1])
    last = data[ends - 1]
    return np.column_stack([
        np.log1p(n_words), share(judged["word_chars"], n_words), share(judged["n_symbols"], n_bytes),
        share(judged["n_repeat_words"], n_words), share(judged["n_lost_words"], n_words),
        share(judged["n_dup_lines"], n_words), share(n_distinct, n_words), share(count(again, first), n_words),
        share(count((data >= 65) & (data <= 90), offsets), n_bytes), share(count((data >= 48) & (data <= 57), offsets), n_bytes),
        share(count(np.isin(last, np.frombuffer(b".!?", np.uint8)), first), n_words),
        share(count(last == 44, first), n_words), share(count(data == 10, offsets), n_words)]).astype(np.float32)


@dataclass
class Trees:
    """Complete trees as arrays: row t, column i has node i of tree t; a node's children are 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    edge: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, edge, leaf in zip(self.feature, self.edge, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > edge[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Fit trees to 0/1 labels by logistic loss. Without rows every score is one half."""
    n, inner = len(rows), 2 ** depth - 1
    share = (labels.sum() + 1) / (n + 2)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((0, inner), np.int64), np.zeros((0, inner)),
                  np.zeros((0, inner + 1)))
    if not n or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    bins = np.column_stack([np.searchsorted(edge, column, "left") for edge, column in zip(edges, rows.T)])
    columns = np.arange(rows.shape[1]) * BINS
    total, grown = np.full(n, model.base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        pull, weight = labels - chance, chance * (1 - chance)
        feature, edge, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * len(columns) * BINS + columns + bins).ravel()
            shape = (width, len(columns), BINS)
            sums = [np.bincount(cell, np.repeat(x, len(columns)), np.prod(shape)).reshape(shape).cumsum(axis=2)
                    for x in (pull, weight)]
            left, right = [[x for x in sums], [x[:, :, -1:] - x for x in sums]]
            gain = left[0] ** 2 / (left[1] + SMOOTHING) + right[0] ** 2 / (right[1] + SMOOTHING)
            for k, best in enumerate(gain.reshape(width, -1).argmax(axis=1)):
                column, cut = divmod(int(best), BINS)
                feature[first + k] = column
                if cut < len(edges[column]):
                    edge[first + k] = edges[column][cut]
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > edge[node])
        at = node - inner
        leaf = RATE * np.bincount(at, pull, inner + 1) / (np.bincount(at, weight, inner + 1) + SMOOTHING)
        total += leaf[at]
        grown.append((feature, edge, leaf))
    model.feature, model.edge, model.leaf = map(np.array, zip(*grown))
    return model


def held_out(key: str) -> Column:
    """Whether a row is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", most_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document between 0 and 1; higher means that label 1 is likelier.

    Trees are fitted to the labelled documents that aren't held out, at most
    ``most_rows`` of them. Only the text enters a score. Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` for each input row. A null or empty
    text is scored like any other; null labels are left out; other columns are
    ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segments.text_slices(batches, "text", SLICE_BYTES):
            rows = statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "stats"])

    table = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    measured = written(table.mapInArrow(measure, "doc_id long, stats array<float>"), "text-statistics")
    known = (labels.select(F.col(key).cast("long").alias("doc_id"), F.col(label).alias("label"))
             .filter(F.col("label").isNotNull() & ~held_out("doc_id")))
    sample = (measured.join(known, "doc_id").select("stats", "label", "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows).toArrow())
    values = sample.column("stats").combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(sample) else np.zeros(0)
    trees = grow(values.reshape(len(sample), -1 if len(sample) else 1), sample.column("label").to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.score(rows))], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")}
    return score_quality(tables["documents"].select("doc_id", "text"), tables["labels"].select("doc_id", "quality"))
