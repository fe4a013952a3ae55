"""Streams drained in several batches equal the batch jobs; restarts change nothing."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from ticksift.operators.scores import score_accounts
from ticksift.schemas import POLLED_STATUS, SCORE_ATTEMPT
from ticksift.sources.tables import TableFolder
from ticksift.streaming.common import table_stream
from ticksift.streaming.jobs import (run_stream_dedupe_exact, run_stream_hits_per_term,
                                     run_stream_scoring)


@pytest.fixture(scope="module")
def sample(spark):
    return TableFolder(spark, data_dir("sf0.01"))


def _slices(df, time_col, folder, pieces=4):
    """Write the table as time-ordered files, one per slice, oldest first."""
    ranked = df.withColumn("_slice", F.ntile(pieces).over(Window.orderBy(time_col)))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").write.mode("overwrite") \
            .parquet(f"{folder}/slice={i:02d}")
    return f"{folder}/slice=*"


def test_exact_dedupe_over_batches(spark, sample, tmp_path):
    src = _slices(sample.statuses, "polled_at", str(tmp_path / "in"))
    stream = table_stream(spark, src, POLLED_STATUS, files_per_batch=1)
    got = run_stream_dedupe_exact(spark, stream.select("id", "polled_at"), str(tmp_path / "out"))
    want = sample.statuses.groupBy("id").agg(F.min("polled_at").alias("polled_at"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_scoring_stream_equals_batch_and_survives_restart(spark, sample, tmp_path):
    src = _slices(sample.score_attempts, "requested_at", str(tmp_path / "in"))
    out = str(tmp_path / "out")
    stream = table_stream(spark, src, SCORE_ATTEMPT, files_per_batch=1)
    got = run_stream_scoring(spark, stream, sample.accounts, out)
    again = run_stream_scoring(spark, table_stream(spark, src, SCORE_ATTEMPT, files_per_batch=1),
                               sample.accounts, out)
    want = score_accounts(sample.accounts, sample.score_attempts)
    assert sorted(got.collect()) == sorted(want.collect())
    assert sorted(again.collect()) == sorted(want.collect())


def test_hits_stream_is_independent_of_batching(spark, sample, tmp_path):
    one = run_stream_hits_per_term(
        spark, table_stream(spark, f"{data_dir('sf0.01')}/statuses.parquet*", POLLED_STATUS),
        sample.listing, str(tmp_path / "one"))
    src = _slices(sample.statuses, "polled_at", str(tmp_path / "in"))
    many = run_stream_hits_per_term(spark, table_stream(spark, src, POLLED_STATUS, 1),
                                    sample.listing, str(tmp_path / "many"))
    assert sorted(one.collect()) == sorted(many.collect())
