"""Load archives of JSON files: one record per line, in one folder per kind and UTC day.

Kind 'posts' holds post records as the search service returns them, kind 'attempts'
stored calls to the scoring service. Every record keeps the file that it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksift.schemas import SCORE_ATTEMPT, STATUS
from ticksift.sources.feed import NEEDED, parse_lines
from ticksift.sources.store import SnapshotStore

# Layout of each kind, the fields that a good record has, and the field that identifies it.
KINDS = {"posts": (STATUS, NEEDED, "id"), "attempts": (SCORE_ATTEMPT, ("user_id",), "user_id")}


def archive_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Every line of the archive's files, with its ``kind``, ``day`` and ``file``."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("kind", T.StringType()),
                           T.StructField("day", T.DateType())])
    return (spark.read.schema(schema).option("basePath", archive).text(f"{archive}/kind=*")
            .select("kind", "day", F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))


def load_archive(spark: SparkSession, archive: str, store: SnapshotStore) -> DataFrame:
    """Store the archive's good records as tables, its bad lines in ``quarantine``; returns counts per folder.

    The tables ``posts`` and ``attempts`` have the record's columns and its ``file``
    and ``day``. Counts are ``records``, ``bad`` and ``ids`` (distinct ones among
    good records) for each ``kind`` and ``day`` with at least one line.
    """
    lines, counts, bad = archive_lines(spark, archive), [], []
    for kind, (layout, needed, key) in KINDS.items():
        parsed = parse_lines(lines.filter(F.col("kind") == kind), "line", layout, needed, "record")
        good = F.col("reason") == "ok"
        parsed = parsed.withColumn("line", F.when(~good, F.col("line")))
        parsed = spark.read.parquet(store.write(parsed, f"parsed_{kind}", 0))
        store.write(parsed.filter(good).select("day", "file", "record.*"), kind, 0)
        bad.append(parsed.filter(~good).select("kind", "day", "file", "line", "reason"))
        counts.append(parsed.groupBy("kind", "day").agg(
            F.count(F.when(good, 1)).alias("records"), F.count(F.when(~good, 1)).alias("bad"),
            F.count_distinct(f"record.{key}").alias("ids")))
    store.write(bad[0].union(bad[1]), "quarantine", 0)
    return counts[0].union(counts[1])
