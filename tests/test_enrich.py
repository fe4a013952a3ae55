"""Remote-call operators with made-up in-process services and no waiting."""

import time
import tracemalloc
import uuid

import pyarrow as pa
from pyspark.sql import functions as F

from ticksift.operators import enrich
from ticksift.operators.enrich import enrich_by_key, enriched_attempts, fetch_by_term
from ticksift.operators.pace import AskedToWait, shares


class Flaky:
    """Made-up search: '$OK' works, '$NINE' fails nine times then works, '$DOWN' always fails."""

    def __init__(self):
        self.calls = {}

    def __call__(self, term):
        n = self.calls[term] = self.calls.get(term, 0) + 1
        if term == "$DOWN" or (term == "$NINE" and n <= 9):
            raise ConnectionError("service unavailable")
        return [{"id": 1, "id_str": "1", "text": f"{term} post"}]


def test_fetch_retries_then_moves_on(spark):
    terms = spark.createDataFrame([("$OK", 0), ("$NINE", 1), ("$DOWN", 2)], "term string, position long")
    rows = {r.term: r for r in fetch_by_term(terms, Flaky(), max_tries=10, wait_s=0).collect()}
    assert rows["$OK"].tries == 1 and rows["$OK"].error is None
    assert rows["$NINE"].tries == 10 and rows["$NINE"].error is None
    assert rows["$DOWN"].tries == 10 and rows["$DOWN"].payload is None
    assert "ConnectionError" in rows["$DOWN"].error


def made_up_score(user_id):
    # Made-up scoring response; odd ids fail.
    if user_id % 2:
        raise LookupError("User not found.")
    return {"user": {"majority_lang": "en", "user_data": {"id_str": str(user_id)}},
            "cap": {"english": 0.5, "universal": 0.25}}


def test_enrich_gives_one_row_per_key(spark):
    keys = spark.createDataFrame([(i,) for i in range(10)], "user_id long")
    rows = enriched_attempts(enrich_by_key(keys, made_up_score)).collect()
    assert sorted(r.user_id for r in rows) == list(range(10))
    for r in rows:
        if r.user_id % 2:
            assert r.error.startswith("LookupError") and r.response is None
        else:
            assert r.error is None and r.response.cap.english == 0.5


def test_large_rows_are_read_in_turn():
    # Made-up pages: 2,000 rows of 10 kB each.
    batch = pa.RecordBatch.from_pylist([{"term": f"$T{k}", "posts": ["x" * 10_000]} for k in range(2000)])
    call = lambda row, tries: row["term"]
    tracemalloc.start()
    try:
        found = [call(row, 1) for row in enrich.rows_in_turn(batch)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [f"$T{k}" for k in range(2000)] and peak < 2_000_000


def test_shares_use_the_whole_limit():
    assert shares(10, [100, 0, 0, 100]) == [5, 0, 0, 5]
    assert shares(10, [1, 2, 100, 0]) == [1, 2, 7, 0]
    assert shares(3, [9, 9, 9, 9]) == [1, 1, 1, 0]
    assert shares(10, [1, 0, 2]) == [1, 0, 2]


class Noted:
    """Made-up service that notes the time of each call; every tenth account asks to wait once."""

    def __init__(self, folder):
        self.folder, self.waited = str(folder), set()

    def __call__(self, account):
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as file:
            file.write(str(time.time()))
        if account.user_id % 10 == 0 and account.user_id not in self.waited:
            self.waited.add(account.user_id)
            raise AskedToWait(0.5)
        return {"cap": {"english": 0.5}}


def test_tasks_share_one_limit(spark, tmp_path):
    # All accounts but three have one key, so that nearly all lie in one of the four partitions.
    keys = spark.range(60).select(F.col("id").alias("user_id"), F.when(F.col("id") < 57, 0).otherwise(F.col("id")).alias("part"))
    call = enrich._attempt(Noted(tmp_path), 1, 0.0, (Exception,))
    rows_of = lambda row, found, tries, error: [(row.user_id, None, None, tries, error)]
    done = enrich._call_for_each(keys, "part", call, rows_of, enrich.ENRICHED, enrich.ENRICHED_DDL, 20, 4).collect()
    assert sorted(r.user_id for r in done) == list(range(60)) and {r.tries for r in done} == {1}
    times = sorted(float(path.read_text()) for path in tmp_path.iterdir())
    assert len(times) == 66
    # 66 calls take 3.3 s at 20 a second; a quarter of the limit for each task would take over 12 s.
    assert 2.5 < times[-1] - times[0] < 9
    assert all(b - a > 0.5 for a, b in zip(times, times[21:]))
