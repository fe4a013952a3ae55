"""Link vectors of like direction, exactly: every pair from a cosine up, and no other.

On unit vectors a cosine becomes a distance, so a range join in metric space finds
the pairs. Each vector lives in the cell of its nearest pivot. By the triangle
inequality a vector within range of one in another cell is at most twice the range
farther from that cell's pivot than from its own, so it is also copied to each cell
for which this holds, and each cell finds all links of its own vectors by itself.

How well pivots separate depends on the vectors. Where they lie in groups, most are
copied nowhere; where they point anywhere in many dimensions, no pivot rules out
another cell. So pivots are used only as far as they save comparisons in a bounded
sample; what is left in a large cell is compared in parts, each with each. Equal
vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift.operators.graph import components
from ticksift.llm.storage import written
from ticksift.llm.vectors import common_size, is_finite, matrix

COSINE = 0.95

# Pivots come from so many vectors, those with the smallest hashes, and are at most so many.
SAMPLE_ROWS, MOST_PIVOTS = 8192, 512

# Copying a vector to a cell costs about as much as comparing it so many times.
COPY_COST = 2048

# How many vectors of a cell meet in one task, and how many of them are compared at once.
PART_ROWS, TILE_ROWS = 16_384, 256

# Distances and cosines closer than this to a bound are decided by the longer way.
SLACK = 1e-9


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square is too large or too small."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def _reached(far: np.ndarray, reach: float) -> np.ndarray:
    """Which cells hold each row: its own, and those that may hold something within ``reach``."""
    return far <= far.min(axis=1, keepdims=True) + 2 * reach + SLACK


def choose_pivots(sample: np.ndarray, reach: float, rows: int) -> np.ndarray:
    """Pivots from a sample of unit vectors, as many as make joining ``rows`` vectors cheapest.

    No pivot is within reach of an earlier one, so that a dense group has one cell.
    """
    chosen, near = [0], _distances(sample, sample[:1])[:, 0]
    while len(chosen) < MOST_PIVOTS and near.max() > reach:
        chosen.append(int(np.argmax(near > reach)))
        near = np.minimum(near, _distances(sample, sample[chosen[-1:]])[:, 0])
    far, scale = _distances(sample, sample[chosen]), rows / len(sample)
    costs = {}
    for count in {min(1 << k, len(chosen)) for k in range(len(chosen).bit_length() + 1)}:
        held = _reached(far[:, :count], reach).sum(axis=0) * scale
        own = np.bincount(far[:, :count].argmin(axis=1), minlength=count) * scale
        costs[count] = own @ held + rows * count + COPY_COST * held.sum()
    return sample[chosen[:min(costs, key=lambda count: (costs[count], count))]]


def _deal(size: int, reach: float, pivots: np.ndarray):
    """Send each vector to its own cell and to those it may have links in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                own = batch.slice(at, 2048)
                far = _distances(_unit(matrix(own.column("vector"), size)), pivots)
                row, cell = np.nonzero(_reached(far, reach))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(far.argmin(axis=1)[row] == cell), *own.take(pa.array(row)).columns],
                    ["cell", "at_home", *batch.schema.names])
    return run


def join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of linked rows; ``root`` gives the first row of each row's set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _link(size: int, cosine: float):
    """Count the links of a cell's own vectors, and name a smaller vector that each linked one can reach."""
    def run(homes: pa.Table, others: pa.Table) -> pa.Table:
        ids = np.concatenate([homes.column("least").to_numpy(), others.column("least").to_numpy()])
        a, b = matrix(homes.column("vector"), size), matrix(others.column("vector"), size)
        unit_a, unit_b = _unit(a) if len(a) else a, _unit(b) if len(b) else b
        copies, links = others.column("copies").to_numpy(), np.zeros(len(ids), np.int64)
        # Rows in the order of their ids, so that the first row of a set has its smallest id.
        order = np.argsort(ids, kind="stable")
        place, root = np.empty_like(order), np.arange(len(ids))
        place[order] = np.arange(len(ids))
        for at in range(0, len(a), TILE_ROWS):
            scores = unit_a[at:at + TILE_ROWS] @ unit_b.T
            # Matrix products round differently from place to place; close calls are measured again.
            x, y = np.nonzero(np.abs(scores - cosine) < SLACK)
            scores[x, y] = np.einsum("pd,pd->p", unit_a[at + x], unit_b[y])
            x, y = np.nonzero(scores >= cosine)
            other = ids[at + x] != ids[len(a) + y]
            x, y = at + x[other], y[other]
            links[:len(a)] += np.bincount(x, weights=copies[y], minlength=len(a)).astype(np.int64)
            join_sets(root, place[x], place[len(a) + y])
        first = ids[order][root[place]]
        kept = (links > 0) | (first != ids)
        return pa.table([pa.array(column[kept]) for column in (ids, first, links)], ["least", "first", "links"])
    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each vector, with the vectors that it is linked to directly or through others.

    Returns ``vec_id``, ``n_links`` (how many other vectors have a cosine of at least
    ``cosine``, which must be positive, with it), ``component_id`` (the smallest id
    reachable by links, its own included) and ``kept`` (whether that is its own).

    Vectors that are null, empty, zero or hold a null or non-finite component link
    with nothing, nor do those whose number of components is not the most common
    one, or that have no id; the last have no component and are not kept. An id
    that several different vectors share has the links of all of them. Other
    columns are ignored.
    """
    if not 0 < cosine <= 1:
        raise ValueError("the cosine must be above 0 and at most 1")
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    usable = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    size = common_size(rows.filter(usable), "vector")
    usable &= F.size("vector") == size
    classes = written(rows.filter(usable).groupBy("vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies")),
                      "distinct-vectors")
    count, reach = classes.count(), math.sqrt(2 - 2 * cosine)
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept")]
    if not count:
        return rows.select("vec_id", *alone)
    sample = classes.select("vector").orderBy(F.xxhash64("least"), "least").limit(SAMPLE_ROWS).toArrow().column("vector")
    pivots = choose_pivots(_unit(matrix(sample, size)), reach, count)
    kind = rows.schema["vector"].dataType.simpleString()
    dealt = written(classes.mapInArrow(_deal(size, reach, pivots),
                                       f"cell long, at_home boolean, vector {kind}, least long, copies long"), "cells")

    # A cell's own vectors and all that it holds are cut into parts; each part of one meets each of the other.
    cuts = F.broadcast(dealt.groupBy("cell").agg(F.ceil(F.count_if("at_home") / PART_ROWS).alias("own_parts"),
                                                 F.ceil(F.count("*") / PART_ROWS).alias("all_parts"))
                       .filter("own_parts > 0"))  # at most one row for each pivot
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("least"), F.col(name))
    held, place = dealt.join(cuts, "cell"), ["cell", "own", "other"]
    homes = (held.filter("at_home").withColumn("own", own("own_parts")).withColumn("other", every("all_parts"))
             .select(*[F.col(name).alias(name) for name in (*place, "vector", "least")]))
    others = held.withColumn("other", own("all_parts")).withColumn("own", every("own_parts"))
    found = written(homes.groupBy(*place)
                    .cogroup(others.select(*place, "vector", "least", "copies").groupBy(*place))
                    .applyInArrow(_link(size, cosine), "least long, first long, links long"), "vector-links")

    links = found.groupBy("least").agg(F.sum("links").alias("links"))
    sets = components(found.select(F.col("least").alias("a"), F.col("first").alias("b"))).select(F.col("a").alias("least"), "b")
    # Only vectors with links or copies differ from lone ones; each is one row here.
    linked = (classes.join(links, "least", "left").join(sets, "least", "left").filter("copies > 1 OR links > 0")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("b", "least").alias("first"), F.lit(True).alias("usable")))
    out = rows.withColumn("usable", usable).join(linked, ["vector", "usable"], "left")
    first = F.coalesce("first", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), first.alias("component_id"),
                      F.coalesce(first == F.col("vec_id"), F.lit(False)).alias("kept"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their links, whatever their labels."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
