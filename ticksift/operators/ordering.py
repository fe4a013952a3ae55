"""Ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one numbering block; each block is numbered by one task.
BLOCK = 1 << 16


def dense_position(df: DataFrame, order_col: str, out: str = "position",
                   block: int = BLOCK) -> DataFrame:
    """Number rows 0..n-1 without gaps in ``order_col`` order.

    ``order_col`` must be a unique integer. Rows are cut into value blocks of
    ``block`` consecutive values; every block is counted and numbered on its
    own, and a running total over the (far fewer) block counts gives each
    block its offset. No task ever holds more than one block, unlike a window
    without a partition key, which sends every row to one task.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).alias("_blk")
    keyed = df.withColumn("_blk", blk)
    counts = keyed.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_blk",
        F.coalesce(F.sum("_n").over(Window.orderBy("_blk").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    numbered = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_blk").orderBy(order_col)))
    return (numbered.join(offsets, "_blk")
            .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_blk", "_off", "_rn"))


# Below every count, so that a missing count never wins a "greatest" tie-break.
LOWEST = -(1 << 63)


def nulls_low(c):
    """A long column whose nulls order below every value (for struct min/max keys)."""
    return F.coalesce(c, F.lit(LOWEST))


def first_by(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key in ``order``.

    Planned as a window with a rank-1 filter, which Spark turns into a
    per-partition group limit before the shuffle, so a key repeated in many
    rows sends only one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")
