"""Nearest neighbours by inner product, from balanced posting lists.

Vectors are dealt to lists around centroids. The centroids come from cutting a
bounded sample in half again and again, so lists are of like size. A vector near
the border of several lists is posted to each of them. A query finds the nearest
centroids by a graph over them, the more the more lists there are, and searches
the lists that are near enough compared with the nearest. Largest
inner product becomes smallest distance by one more coordinate that gives all
stored vectors the same length. Of equal vectors only those with the smallest ids
can be among the nearest, so no others are posted. Neighbouring lists form
regions; a query goes to each region once, however many of its lists it searches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksift.llm.centroid_graph import CentroidGraph, squared_distances
from ticksift.llm.storage import written

NEAREST = 20
QUERY_STEP = 20

# The centroids are fitted to at most so many vectors, those with the smallest hashes.
SAMPLE_ROWS = 65_536
LIST_ROWS = 256
MOST_LISTS = 4096

# A vector is posted to up to COPIES lists at most COPY_RATIO times as far as its nearest.
COPIES, COPY_RATIO = 4, 1.1

# A query searches PROBES lists, or PROBE_GROWTH times the square root of their number if that is more.
# Of these, lists much further away than those that hold enough vectors are left out.
PROBES, PROBE_GROWTH, PROBE_RATIO = 64, 6, 1.5

# How many vectors or queries of a region meet in one task.
PART_ROWS = 65_536
FOUND = "query_id long, vec_id long, score double"


def balanced_centroids(rows: np.ndarray, lists: int) -> np.ndarray:
    """Centres of equal parts, cut along the line between two centres of each part."""
    parts = [np.arange(len(rows))]
    while len(parts) < lists and len(parts[0]) > 1:
        part = parts.pop(0)
        own = rows[part]
        low, high = own[0], own[np.argmax(((own - own[0]) ** 2).sum(axis=1))]
        for _ in range(4):
            near = own @ (high - low) > (high @ high - low @ low) / 2
            if near.all() or not near.any():
                break
            low, high = own[~near].mean(axis=0), own[near].mean(axis=0)
        order = np.argsort(own @ (high - low), kind="stable")
        parts += [part[order[len(order) // 2:]], part[order[:len(order) // 2]]]
    return np.array([rows[part].mean(axis=0) for part in parts])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def _post(size: int, region: int, lists_near):
    """Send each vector to its lists: one row for each region that has some of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                own = batch.slice(at, 512)
                which, lists = np.nonzero(lists_near(_matrix(own.column("vector"), size)))
                regions = lists // region
                first = np.flatnonzero(np.diff(which, prepend=-1) | np.diff(regions, prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(regions[first]), pa.ListArray.from_arrays(pa.array([*first, len(lists)], pa.int32()), pa.array(lists)),
                     *(own.column(name).take(pa.array(which[first])) for name in ("vec_id", "vector"))],
                    ["region", "lists", "vec_id", "vector"])
    return run


def _lists_of_stored(centroids, longest: float):
    """The lists that hold a stored vector, which gets its further coordinate here."""
    def near(rows: np.ndarray) -> np.ndarray:
        more = np.sqrt(np.maximum(longest - (rows ** 2).sum(axis=1), 0))
        far = squared_distances(np.column_stack([rows, more]), centroids.value.centroids)
        most, chosen = min(COPIES, far.shape[1]), np.zeros(far.shape, bool)
        np.put_along_axis(chosen, np.argpartition(far, most - 1, axis=1)[:, :most], True, axis=1)
        return chosen & (far <= COPY_RATIO ** 2 * far.min(axis=1, keepdims=True) + 1e-12)
    return near


def _lists_of_query(centroids, longest: float, held: np.ndarray, probes: int, count: int):
    """The lists that a query searches, found by the graph over their centroids.

    The nearest ones are taken until they hold enough vectors, and of the further
    ones those that are at most PROBE_RATIO times as far.
    """
    # A vector is in COPIES lists at most, and one of those found may be the query itself.
    needed = COPIES * (count + 1)

    def near(rows: np.ndarray) -> np.ndarray:
        # A query's length doesn't change the order of its neighbours.
        rows = rows * np.sqrt(longest / (rows ** 2).sum(axis=1))[:, None]
        points, chosen = np.column_stack([rows, np.zeros(len(rows))]), np.zeros((len(rows), len(held)), bool)
        left, most = np.arange(len(rows)), min(probes, len(held))
        while len(left):
            found, far = centroids.value.nearest(points[left], most)
            total = np.cumsum(held[found], axis=1)
            first = total - held[found] < needed
            reach = np.where(first, far, 0).max(axis=1, keepdims=True)
            searched = first | (np.arange(most) < probes) & (far <= PROBE_RATIO ** 2 * reach)
            done = (total[:, -1] >= needed) | (most == len(held))
            chosen[left[done, None], found[done]] = searched[done]
            left, most = left[~done], min(4 * most, len(held))
        return chosen
    return near


def _by_list(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of some rows in ascending order, and the row of each."""
    sizes = pc.list_value_length(column).to_numpy()
    lists = pc.list_flatten(column).to_numpy()
    order = np.argsort(lists, kind="stable")
    return lists[order], np.repeat(np.arange(len(sizes)), sizes)[order]


def _best(size: int, nearest: int):
    """The best of a region's vectors for some queries, each within the lists that it searches."""
    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if queries.num_rows and stored.num_rows:
            ids, rows = stored.column("vec_id").to_numpy(), _matrix(stored.column("vector"), size)
            lists, places = _by_list(stored.column("lists"))
            longest = np.sqrt((rows ** 2).sum(axis=1).max())
            for at in range(0, queries.num_rows, 1024):
                some = queries.slice(at, 1024)
                asked, asking = some.column("vec_id").to_numpy(), _matrix(some.column("vector"), size)
                # Matrix products round differently from place to place; what may be among the best is measured again.
                slack = 1e-12 * longest * np.sqrt((asking ** 2).sum(axis=1))
                searched, by = _by_list(some.column("lists"))
                pairs = [np.zeros(0, np.int64)]
                for name in np.unique(searched):
                    own = places[np.searchsorted(lists, name):np.searchsorted(lists, name, "right")]
                    who = by[np.searchsorted(searched, name):np.searchsorted(searched, name, "right")]
                    scores = asking[who] @ rows[own].T
                    scores[asked[who, None] == ids[own]] = -np.inf
                    good = np.isfinite(scores)
                    if len(own) > nearest:
                        good &= scores >= (np.partition(scores, -nearest, axis=1)[:, -nearest] - slack[who])[:, None]
                    q, v = np.nonzero(good)
                    pairs.append(who[q] * len(rows) + own[v])
                q, v = np.divmod(np.unique(np.concatenate(pairs)), len(rows))
                scores = np.einsum("pd,pd->p", asking[q], rows[v])
                order = np.lexsort((-scores, ids[v], q))
                q, found, scores = q[order], ids[v[order]], scores[order]
                once = (np.diff(q, prepend=-1) != 0) | (np.diff(found, prepend=0) != 0)
                q, found, scores = q[once], found[once], scores[once]
                order = np.lexsort((found, -scores, q))
                order = order[np.arange(len(q)) - np.searchsorted(q, q) < nearest]
                for column, values in zip(out, (asked[q[order]], found[order], scores[order])):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(x)) for x in out], ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, asks: Column, key: str = "vec_id", vector: str = "embedding",
            count: int = NEAREST, probes: int = PROBES) -> DataFrame:
    """Find for each row that ``asks`` selects the other rows with the largest inner products.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in double
    precision over the given components; ties go to the smaller id. Vectors that
    are null, zero, or hold a null or non-finite component take no part, nor do
    those whose number of components is not the most common one, nor rows
    without an id. Of rows that repeat an id each counts as its own candidate
    until the best score per id is kept. A query searches ``probes``
    lists if so many are near enough, and more where there are many or they hold
    few vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    power = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    valid = (vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), asks.alias("asks"))
             .filter(F.col("vec_id").isNotNull() & finite & (power > 0)).withColumn("power", power))
    sizes = (valid.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max("power").alias("longest"))
             .orderBy(F.desc("n"), "size").first())
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, _, longest = sizes
    valid = valid.filter(F.size("vector") == size)
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = written(valid.select("vec_id", "vector").withColumn("copy", copy).filter(F.col("copy") <= count + 1)
                   .drop("copy"), "vectors")
    sample = _matrix(rows.select("vector", "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
                     .toArrow().column("vector"), size)
    sample = np.column_stack([sample, np.sqrt(np.maximum(longest - (sample ** 2).sum(axis=1), 0))])
    centres = balanced_centroids(sample, min(MOST_LISTS, -(-rows.count() // LIST_ROWS)))
    centroids, region = spark.sparkContext.broadcast(CentroidGraph(centres)), math.isqrt(len(centres))

    ddl = f"region long, lists array<long>, vec_id long, vector {valid.schema['vector'].dataType.simpleString()}"
    posted = written(rows.mapInArrow(_post(size, region, _lists_of_stored(centroids, longest)), ddl), "posting-lists")
    held = np.zeros(len(centres), np.int64)
    for row in posted.select(F.explode("lists").alias("list")).groupBy("list").agg(F.count("*").alias("n")).collect():
        held[row.list] = row.n
    probes = max(probes, math.ceil(PROBE_GROWTH * math.sqrt(len(centres))))
    asked = written(valid.filter("asks").select("vec_id", "vector")
                    .mapInArrow(_post(size, region, _lists_of_query(centroids, longest, held, probes, count)), ddl),
                    "query-lists")

    # Regions with many vectors or queries are cut into parts; each part of one meets each of the other.
    parts = lambda table, name: table.groupBy("region").agg(F.ceil(F.count("*") / PART_ROWS).alias(name))
    cuts = parts(posted, "v_parts").join(parts(asked, "q_parts"), "region")
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name))
    stored = posted.join(cuts, "region").withColumn("v", own("v_parts")).withColumn("q", every("q_parts"))
    asking = asked.join(cuts, "region").withColumn("q", own("q_parts")).withColumn("v", every("v_parts"))
    place = ["region", "v", "q"]
    columns = [*place, "lists", "vec_id", "vector"]
    found = (asking.select(*columns).groupBy(*place)
             .cogroup(stored.select(*columns).groupBy(*place)).applyInArrow(_best(size, count), FOUND))
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(table, F.col("vec_id") % QUERY_STEP == 0)
