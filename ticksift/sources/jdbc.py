"""Move the stored tables to and from a relational database over JDBC.

Reads are split on the integer key: the key range is asked of the database
first, then ``partitions`` tasks each read one slice of it in parallel.
Writes go out in batches from every task. The database must be reachable
from all executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     mode: str = "append", batch_size: int = 10_000) -> None:
    """Write a table; ``mode`` as in ``DataFrameWriter`` (append or overwrite)."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(properties or {})).mode(mode).save())


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str,
                    partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table in ``partitions`` parallel slices of its integer ``key``."""
    props = properties or {}
    bounds = (spark.read.format("jdbc").option("url", url).options(**props)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
              .load().first())
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions)).load())


def round_trip_changes(source: DataFrame, copy: DataFrame) -> int:
    """Rows of ``source`` with no identical row in ``copy`` (0 for an exact round trip)."""
    return source.exceptAll(copy.select(*source.columns)).count()
