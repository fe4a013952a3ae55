"""Feed ingestion: parse raw lines, quarantine the bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift.session import run_dir, use_utc
from ticksift.sources.feed import parse_feed_lines
from ticksift.sources.store import SnapshotStore
from ticksift.sources.tables import TableFolder


def ingested_columns(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason") == "ok").select(
        "line_id", "received_at", F.col("post.id").alias("id"), F.col("post.text").alias("text"),
        F.col("post.created_at").alias("created_at"), F.col("post.lang").alias("lang"),
        F.col("post.user.id").alias("user_id"),
        F.when(F.col("post.entities.symbols").isNull(), F.lit(0))
        .otherwise(F.size("post.entities.symbols")).cast("int").alias("n_symbols"))


def ingest_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed feed posts; bad lines are written with their reason to a quarantine table.

    The parsed lines are written once and both outputs read from that copy.
    """
    use_utc(spark)
    store = SnapshotStore(spark, run_dir(spark, "ingest_feed_lines"))
    parsed = parse_feed_lines(TableFolder(spark, folder).feed_lines)
    path = store.write(parsed, "parsed", 0)
    parsed = spark.read.parquet(path)
    store.write(parsed.filter(F.col("reason") != "ok").select("line_id", "received_at", "line",
                                                                "reason"), "quarantine", 0)
    return ingested_columns(parsed)
