"""Intermediate tables and binary files in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksift.session import run_dir


def written(table: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to a new shared folder and read it back, so that later steps start from it."""
    spark = table.sparkSession
    path = f"{run_dir(spark, name)}/table"
    table.write.parquet(path, compression=compression)
    return spark.read.schema(table.schema).parquet(path)


def write_records(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write the one column of binary records to files, each record followed by a line feed.

    Spark's text writer passes bytes through unchanged, so the files can be of
    any format whose records may end with a line feed. Each partition makes one
    file, on any file system that Spark can write.
    """
    records.select(records[0].cast("string").alias("value")).write.text(path, compression=compression)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Column ``content`` with the bytes of each file that ``write_records`` made."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .filter("length > 0").select("content"))
