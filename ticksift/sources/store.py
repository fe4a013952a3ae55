"""Snapshot folders for the tables jobs keep: tweets, accounts, logs.

Parquet folders cannot be updated in place, and overwriting a folder a job is
reading destroys its input, so every new version of a table goes to a new
folder. Appends go to a numbered part so that a repeated batch rewrites its
own part instead of adding rows twice. A small progress log records each
finished step, which is what a restarted job resumes from.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_PROGRESS = T.StructType([
    T.StructField("step", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])


class SnapshotStore:
    """Versioned table folders under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self, pattern: str) -> bool:
        """Whether any path matches ``pattern``, on whatever file system holds it."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(conf).globStatus(path)
        return found is not None and len(found) > 0

    def finished(self, pattern: str) -> list[str]:
        """The folders matching ``pattern`` below the root whose last write came to its end."""
        jvm = self.spark.sparkContext._jvm
        mark = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}/_SUCCESS")
        found = mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(mark)
        return [file.getPath().getParent().toString() for file in found or ()]

    def part_once(self, make: Callable[[], DataFrame], table: str, part: int) -> DataFrame:
        """Part ``part`` of a table: as it was written, or made and written now.

        A step that is repeated after a stop thus goes on with what it first decided.
        """
        path = f"{self.root}/{table}/part={part}"
        if not self.finished(f"{table}/part={part}"):
            self.append_part(make(), table, part)
        return self.spark.read.parquet(path)

    def path(self, table: str, version: int | str) -> str:
        return f"{self.root}/{table}/v={version}"

    def write(self, df: DataFrame, table: str, version: int | str) -> str:
        """Write one version of a table; a repeated write of the same version replaces it."""
        path = self.path(table, version)
        df.write.mode("overwrite").parquet(path)
        return path

    def append_part(self, df: DataFrame, table: str, part: int) -> str:
        """Write part ``part`` of an append-only table (idempotent per part)."""
        path = f"{self.root}/{table}/part={part}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read(self, table: str, version: int | str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table, version))

    def read_parts(self, table: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """All appended parts (below ``upto`` when given); empty when none exist."""
        if not self.exists(f"{self.root}/{table}/part=*"):
            return self.spark.createDataFrame([], schema)
        try:
            df = (self.spark.read.schema(T.StructType(schema.fields + [
                T.StructField("part", T.LongType())]))
                .option("basePath", f"{self.root}/{table}")
                .parquet(f"{self.root}/{table}/part=*"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        if upto is not None:
            df = df.filter(df["part"] < upto)
        return df.select(*schema.fieldNames())

    def mark_done(self, step: int, label: str) -> None:
        """Record that ``step`` finished; written after the step's output."""
        row = [(step, label, datetime.now(timezone.utc))]
        (self.spark.createDataFrame(row, _PROGRESS)
         .write.mode("overwrite").parquet(f"{self.root}/_progress/{step:010d}"))

    def last_done(self, before: int | None = None) -> int | None:
        """The highest finished step (below ``before`` when given), or None."""
        if not self.exists(f"{self.root}/_progress/*"):
            return None
        try:
            df = self.spark.read.schema(_PROGRESS).parquet(f"{self.root}/_progress/*")
        except AnalysisException:
            return None
        if before is not None:
            df = df.filter(df["step"] < before)
        row = df.agg({"step": "max"}).first()
        return None if row is None else row[0]
