"""Stored tables that can be queried by name, bucketed by the key they are merged on.

The rows lie in folders; the session's catalog only names them, so a new session
finds the tables again by their folders. Tables are cut into buckets by a hash of
their key. A join on that key reads the stored side as it lies and moves only the
new rows, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticksift.sources.store import SnapshotStore

# Enough for a few gigabytes; give a large table one bucket for every few hundred megabytes.
BUCKETS = 8


class NamedTables:
    """Bucketed tables in a database of the session's catalog, with their rows under one folder.

    A folder must always be opened with the number of buckets that it was begun with.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, buckets: int = BUCKETS):
        self.spark, self.database, self.buckets = spark, database, buckets
        self.store = SnapshotStore(spark, root)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def read(self, table: str) -> DataFrame:
        """A table's rows, for joins that meet in its buckets; no side is gathered and sent to every executor."""
        return self.spark.table(self.name(table)).hint("merge")

    def _versions(self, table: str) -> list[int]:
        """The versions of a table that were written to the end, oldest first."""
        found = self.store.finished(f"{table}/v=*")
        return sorted(int(path.rsplit("v=", 1)[1]) for path in found)

    def _create(self, table: str, name: str, schema: T.StructType, key: str, version: int) -> None:
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        path = self.store.path(table, version).replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                       f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def ensure(self, table: str, key: str, first: DataFrame) -> None:
        """Create a table that doesn't exist yet, with the rows of ``first``; leave an existing one alone."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        versions = self._versions(table)
        if versions:
            self._create(table, self.name(table), first.schema, key, versions[-1])
        else:
            self.replace(table, key, first)

    def append(self, table: str, key: str, rows: DataFrame) -> None:
        """Add rows; one file for each bucket that gets some."""
        columns = self.read(table).columns
        rows.select(*columns).repartition(self.buckets, key).write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def replace(self, table: str, key: str, rows: DataFrame) -> None:
        """Write a new version, which may be made from the present one, and let the name stand for it."""
        version = max(self._versions(table), default=-1) + 1
        draft = self.name(f"{table}_v{version}")
        self.spark.sql(f"DROP TABLE IF EXISTS {draft}")
        self._create(table, draft, rows.schema, key, version)
        rows.repartition(self.buckets, key).write.insertInto(draft, overwrite=True)
        # Only catalog entries go; the rows of a table with a folder of its own stay.
        self.spark.sql(f"DROP TABLE {draft}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self._create(table, self.name(table), rows.schema, key, version)
