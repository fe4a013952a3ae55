"""Mix sources to target weights by fitting each source's word budget exactly.

Each source may give as many words as its weight earns. Whole passes over a
source come first; what is left of its budget is a subset-sum problem. Only the
number of documents of each exact length matters for it, so it is solved over
those counts: most of the budget is spread over all lengths alike, and a bounded
knapsack fits the rest to the word. Which documents of a length are taken
follows from a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksift.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
SEED = 17

# The knapsack fits budgets up to this many words; what exceeds it is filled length by length before.
FITTED_WORDS = 1 << 18

# How much of a budget the knapsack may choose freely where a smaller part can't be fitted to the word.
MOST_FITTED = 1 << 20

# Documents of one source and length are ranked in groups of about this size.
GROUP_ROWS = 100_000


def shared_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of all sizes by weight; no target exceeds ``most`` times its size.

    What a source can't take is shared again among the others.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _fill(lengths: np.ndarray, counts: np.ndarray, taken: np.ndarray, rest: int) -> np.ndarray:
    """Add documents to those taken, so that the added words come as near below ``rest`` as they can."""
    taken = taken.copy()
    # Bounded knapsack over sums up to the rest. Each length enters as bundles of
    # 1, 2, 4, ... documents; a sum remembers the bundle that first reached it.
    reached, by = 1, np.full(rest + 1, -1, np.int64)
    bundles: list[tuple[int, int]] = []
    within = (1 << (rest + 1)) - 1
    for k in np.argsort(lengths):
        free, size = int(min(counts[k] - taken[k], rest // int(lengths[k]))), 1
        while free > 0 and not reached >> rest & 1:
            size = min(size, free)
            new = (reached << size * int(lengths[k])) & within & ~reached
            if new:
                bits = np.frombuffer(new.to_bytes(rest // 8 + 1, "little"), np.uint8)
                by[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(bundles)
                reached |= new
            bundles.append((k, size))
            free, size = free - size, size * 2
    at = reached.bit_length() - 1
    while at > 0:
        k, size = bundles[by[at]]
        taken[k] += size
        at -= size * int(lengths[k])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their words come as near below the budget as they can.

    ``lengths`` are distinct and positive. The result never takes more than
    ``counts`` of a length. Most of the budget is spread over all lengths alike. If
    the rest can't be fitted to the word, more and more of that is given back to the
    knapsack. So the fit is the best one for every budget up to ``MOST_FITTED``
    times the lengths' common divisor; a larger one can fall short of it only
    where even that many words, freely chosen, don't add up.
    """
    if not len(lengths):
        return np.zeros_like(counts)
    unit = int(np.gcd.reduce(lengths))
    lengths = lengths // unit
    total = int((lengths * counts).sum())
    budget = min(budget // unit, total)
    best, least, free = np.zeros_like(counts), budget, 0
    while least:
        taken = np.floor(counts * (max(budget - free, 0) / total)).astype(np.int64)
        rest = budget - int((lengths * taken).sum())
        most = max(FITTED_WORDS, free)
        for k in np.argsort(-lengths):
            if rest <= most:
                break
            more = min(int(counts[k] - taken[k]), (rest - most) // int(lengths[k]) + 1, rest // int(lengths[k]))
            taken[k] += more
            rest -= more * int(lengths[k])
        taken = _fill(lengths, counts, taken, rest)
        short = budget - int((lengths * taken).sum())
        if short < least:
            best, least = taken, short
        if free >= min(budget, MOST_FITTED):
            break
        free = min(max(4 * free, 1024), budget, MOST_FITTED)
    return best


def _plan_source(group: pd.DataFrame) -> pd.DataFrame:
    """The whole passes over a source, and how many documents of each length are taken once more."""
    sizes, counts = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
    words = int((sizes * counts).sum())
    budget = round(float(group["target"].iloc[0]))
    passes = budget // words if words else 1
    extra = np.zeros_like(counts)
    some = sizes > 0
    if words:
        extra[some] = fit_budget(sizes[some], counts[some], budget - passes * words)
    return group.assign(passes=passes, extra=extra)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED,
                drawn_by: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words. Sources, ordered by code point
    with null last, take the weights in turn, again and again, and share the
    words of all documents by weight; none gets more than ``max_repeats`` times
    what it has. Returns one row per input row: ``doc_id``, ``size``,
    ``source_size``, ``target`` (of its source), ``taken`` (words) and ``copies``.
    A null or empty text has size 0 and is taken once per whole pass. Rows that
    repeat an id are chosen separately. The choice depends on the rows and the
    seed only: documents are drawn by a hash of the column ``drawn_by``, which is
    ``key`` unless given, and then by ``key``. Other columns are ignored.
    """
    sized = written(docs.select(
        F.col(key).alias("doc_id"), F.col(drawn_by or key).alias("drawn_by"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    lengths = written(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "length-counts")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).collect()
    totals.sort(key=lambda row: (row.source is None, (row.source or "").encode()))
    targets = shared_targets([row.source_size for row in totals],
                             [weights[i % len(weights)] for i in range(len(totals))], max_repeats)
    shares = docs.sparkSession.createDataFrame(
        [(row.source, row.source_size, target) for row, target in zip(totals, targets)],
        "source string, source_size long, target double")

    same_source = lengths.source.eqNullSafe(shares.source)
    plan = (lengths.join(shares, same_source).drop(shares.source)
            .groupBy("source").applyInPandas(_plan_source, "source string, size long, n long, source_size long, "
                                                           "target double, passes long, extra long"))
    plan = written(plan, "length-plan").withColumnRenamed("source", "of").withColumnRenamed("size", "length")

    # Documents of one length are ranked by hash. Where there are many, the hash
    # range is cut into groups, ranked apart, and each group starts after those below it.
    chance = F.xxhash64("drawn_by", F.lit(seed))
    joined = (sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
              .withColumn("chance", chance)
              .withColumn("part", F.pmod("chance", F.ceil(F.col("n") / GROUP_ROWS))))
    parts = joined.filter(F.col("n") > GROUP_ROWS).groupBy("of", "length", "part").agg(F.count("*").alias("rows"))
    below = F.coalesce(F.sum("rows").over(Window.partitionBy("of", "length").orderBy("part")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("of").alias("p_of"), F.col("length").alias("p_length"),
                         F.col("part").alias("p_part"), below.alias("below"))
    ranked = joined.withColumn("rank", F.row_number().over(
        Window.partitionBy("of", "length", "part").orderBy("chance", "doc_id")))
    ranked = ranked.join(parts, F.col("of").eqNullSafe(F.col("p_of")) & (F.col("length") == F.col("p_length"))
                         & (F.col("part") == F.col("p_part")), "left")
    more = F.col("rank") + F.coalesce("below", F.lit(0)) <= F.col("extra")
    copies = F.col("passes") + more.cast("long")
    return ranked.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                         copies.alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source"))
