"""Calls to a made-up scoring service: each account is asked once, also when tasks fail or runs are repeated."""

import collections
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ticksift.operators.calls import AskedToWait, NoAnswerYet, call_service


class Service:
    """Made-up service. Notes each call as a file; breaks its task once, at account 50."""

    def __init__(self, folder, breaks):
        self.folder, self.breaks, self.waited = str(folder), breaks, set()

    def __call__(self, account):
        key = account.user_id
        if key % 10 == 7 and key not in self.waited:
            self.waited.add(key)
            raise AskedToWait(0.001)
        if key % 10 == 8:
            raise NoAnswerYet
        if key == 50 and self.breaks and not os.path.exists(f"{self.folder}/broken"):
            open(f"{self.folder}/broken", "w").close()
            raise KeyboardInterrupt  # not an answer: it ends the task
        open(f"{self.folder}/{key}-{uuid.uuid4().hex}", "w").close()
        if key % 10 == 3:
            raise LookupError("User not found.")
        return {"name": account.name}


@pytest.mark.parametrize("log_every", [1, 7])
def test_no_answered_account_is_called_again(spark, tmp_path, log_every):
    calls = tmp_path / "calls"
    calls.mkdir()
    accounts = spark.range(100).select(F.col("id").alias("user_id"), F.concat(F.lit("u"), "id").alias("name"))
    with pytest.raises(Exception):
        call_service(accounts, Service(calls, True), str(tmp_path / "log"), log_every).collect()
    for _ in range(2):  # the run is started again, and then once more when all is done
        rows = {r.user_id: r for r in call_service(accounts, Service(calls, True), str(tmp_path / "log"), log_every).collect()}
    assert len(rows) == 100
    for key, r in rows.items():
        assert r.answered == (key % 10 != 8) and r.waits == (key % 10 == 7)
        assert r.error == ("LookupError: User not found." if key % 10 == 3 else None)
        assert r.payload == (None if key % 10 in (3, 8) else f'{{"name": "u{key}"}}')
    asked = collections.Counter(name.split("-")[0] for name in os.listdir(calls) if name != "broken")
    assert set(asked.values()) == {1} and len(asked) == 90
