"""Score accounts through a caller's service, calling none again that it has answered.

Every task logs the answers it gets in the shared folder before it hands them on. A
task that Spark repeats, or a run that starts again, first reads the log of its
accounts and calls only for the rest.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticksift.operators.enrich import _ship_by_value, rows_in_turn
from ticksift.operators.pace import AskedToWait

ANSWERS = pa.schema([("user_id", pa.int64()), ("payload", pa.string()), ("error", pa.string()), ("waits", pa.int64())])
ANSWERS_DDL = "user_id long, payload string, error string, waits long"

# Accounts are dealt to so many logs by a hash; a folder must keep the number it was begun with.
LOGS = 64


class NoAnswerYet(Exception):
    """Raised by a service that has no answer for an account at present; the account stays pending."""


class AnswerLog:
    """The answers to one log's accounts, in Parquet files that appear under their names only when complete."""

    def __init__(self, folder: str, number: int):
        self.files, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        self.path = f"{path}/log={number}"
        self.files.create_dir(self.path, recursive=True)

    def read(self) -> dict[int, dict]:
        found = self.files.get_file_info(fs.FileSelector(self.path))
        names = [file.path for file in found if file.path.endswith(".parquet")]
        return {row["user_id"]: row for name in names
                for row in pq.read_table(name, schema=ANSWERS, filesystem=self.files, partitioning=None).to_pylist()}

    def write(self, rows: list[dict]) -> None:
        name = f"{self.path}/{uuid.uuid4().hex}"
        pq.write_table(pa.Table.from_pylist(rows, ANSWERS), f"{name}.part", filesystem=self.files)
        self.files.move(f"{name}.part", f"{name}.parquet")


def ask(score: Callable[[Row], object], row: dict) -> tuple[dict, bool]:
    """Call for one account until the service answers or has nothing more; whether it answered comes second."""
    waits, answer = 0, {"user_id": row["user_id"], "payload": None, "error": None}
    while True:
        try:
            found = score(Row(**row))
            payload = found if found is None or isinstance(found, str) else json.dumps(found)
            return answer | {"payload": payload, "waits": waits}, True
        except AskedToWait as wait:
            waits += 1
            time.sleep(wait.seconds)
        except NoAnswerYet:
            return answer | {"waits": waits}, False
        except Exception as error:
            return answer | {"error": f"{type(error).__name__}: {error}", "waits": waits}, True


def call_service(accounts: DataFrame, score: Callable[[Row], object], log: str, log_every: int = 1) -> DataFrame:
    """One row for each account: ``user_id``, ``payload``, ``error``, ``waits`` and ``answered``.

    ``score`` gets the account's row, with all columns of ``accounts``, and returns a
    response as JSON text or as something that can become it. What it raises is
    an answer too, kept as ``error``, but for ``AskedToWait`` and ``NoAnswerYet``.
    ``log`` is a folder that all executors share; answers are logged there after
    every ``log_every`` calls, and when a call breaks the task off. A task that is
    killed outright can lose fewer than that. Accounts must have an id.
    """
    _ship_by_value(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs: dict[int, tuple[AnswerLog, dict]] = {}
        for batch in batches:
            out, new = [], {}

            def keep() -> None:
                for number, rows in new.items():
                    logs[number][0].write(rows)
                new.clear()

            try:
                for row in rows_in_turn(batch):
                    number = row.pop("log")
                    if number not in logs:
                        own = AnswerLog(log, number)
                        logs[number] = own, own.read()
                    known = logs[number][1].get(row["user_id"])
                    answer, final = (known, True) if known else ask(score, row)
                    if final and not known:
                        new.setdefault(number, []).append(answer)
                        if sum(map(len, new.values())) >= log_every:
                            keep()
                    out.append(answer | {"answered": final})
            finally:
                keep()
            yield pa.RecordBatch.from_pylist(out, ANSWERS.append(pa.field("answered", pa.bool_())))

    number = F.pmod(F.xxhash64("user_id"), F.lit(LOGS))
    return (accounts.withColumn("log", number).repartition(LOGS, "log")
            .mapInArrow(run, f"{ANSWERS_DDL}, answered boolean"))
