"""Polling round by round: stops and restarts change nothing, and merges don't move the stored rows."""

import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import data_dir
from ticksift.schemas import ACCOUNT_COLUMNS, TWEET_COLUMNS
from ticksift.sources.catalog import NamedTables
from ticksift.sources.tables import TableFolder
from ticksift.streaming import polling


@pytest.fixture(scope="module")
def sample(spark):
    return TableFolder(spark, data_dir("sf0.001"))


def test_stopped_job_goes_on_with_its_round(spark, sample, tmp_path, monkeypatch):
    results, asked = sample.search_results, []
    search = lambda number: asked.append(number) or results.filter(F.col("round") == number)
    whole = polling.open_tables(sample, str(tmp_path / "whole"), "whole_run")
    expected = polling.poll_searches(whole, [2, 1, 3], search).orderBy("round").collect()
    assert asked == [1, 2, 3] and [r["round"] for r in expected] == [1, 2, 3]

    # The second run stops in round 2, after its posts were stored and before its authors are.
    asked.clear()
    stopped = polling.open_tables(sample, str(tmp_path / "stopped"), "stopped_run")
    append = NamedTables.append

    def fail_once(self, table, key, rows):
        if table == "accounts" and asked == [1, 2]:
            raise OSError("made-up failure of the test")
        append(self, table, key, rows)

    monkeypatch.setattr(NamedTables, "append", fail_once)
    with pytest.raises(StreamingQueryException):
        polling.poll_searches(stopped, [1, 2], search)
    monkeypatch.undo()
    # A new session has no catalog entries, only the folders.
    for table in ("tweets", "accounts"):
        spark.sql(f"DROP TABLE stopped_run.{table}")
    again = polling.open_tables(sample, str(tmp_path / "stopped"), "stopped_run")
    found = polling.poll_searches(again, [1, 2, 3], search).orderBy("round").collect()
    assert found == expected and asked == [1, 2, 2, 3]
    for table, columns in (("tweets", TWEET_COLUMNS), ("accounts", ACCOUNT_COLUMNS)):
        rows = lambda database: spark.sql(f"SELECT * FROM {database}.{table}").select(*columns)
        assert rows("whole_run").exceptAll(rows("stopped_run")).isEmpty()
        assert rows("whole_run").count() == rows("stopped_run").count() == getattr(found[-1], "posts" if table == "tweets" else "accounts")


def test_merge_gathers_no_side_of_small_tables(spark, tmp_path):
    """Round after round, rows that are sent to every executor would pass through the driver."""
    tables = NamedTables(spark, str(tmp_path), "small_tables")
    tables.ensure("tweets", "tweet_id", spark.range(100).select(F.col("id").alias("tweet_id")))
    merged = spark.range(50, 150).select(F.col("id").alias("tweet_id")).join(tables.read("tweets").select("tweet_id"), "tweet_id", "left_anti")
    assert merged.count() == 50
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()


def test_existing_tables_are_left_alone(spark, tmp_path):
    rows = lambda *keys: spark.createDataFrame([(k, str(k)) for k in keys], "id long, name string")
    tables = NamedTables(spark, str(tmp_path), "kept_tables")
    tables.ensure("names", "id", rows(1, 2))
    tables.append("names", "id", rows(3))
    tables.ensure("names", "id", rows(8, 9))
    assert sorted(r.id for r in spark.sql("SELECT id FROM kept_tables.names").collect()) == [1, 2, 3]
    tables.replace("names", "id", tables.read("names").filter("id > 1"))
    assert sorted(r.id for r in spark.sql("SELECT id FROM kept_tables.names").collect()) == [2, 3]


def test_merge_moves_only_new_rows(spark, tmp_path):
    """The stored side of a merge is read as it lies: nothing is exchanged above its scan."""
    tables = NamedTables(spark, str(tmp_path), "bucketed_tables")
    tables.ensure("tweets", "tweet_id", spark.range(100).select(F.col("id").alias("tweet_id")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        merged = spark.range(50, 150).select(F.col("id").alias("tweet_id")).join(tables.read("tweets"), "tweet_id", "left_anti")
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert merged.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1 and "Bucketed: true" in plan
