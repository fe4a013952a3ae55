"""Read the project's tables from a folder of Parquet files, schemas declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksift.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table with its declared schema; nothing is inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class TableFolder:
    """A folder holding ``<name>.parquet`` for each table a job reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def listing(self) -> DataFrame:
        return self.read("listing")

    @property
    def statuses(self) -> DataFrame:
        return self.read("statuses")

    @property
    def feed_lines(self) -> DataFrame:
        return self.read("feed_lines")

    @property
    def tweets(self) -> DataFrame:
        return self.read("tweets")

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def search_results(self) -> DataFrame:
        return self.read("search_results")

    @property
    def score_attempts(self) -> DataFrame:
        return self.read("score_attempts")
