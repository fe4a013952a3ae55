"""Calls to caller-supplied remote functions, spread over partitions.

The search service (one term -> many post records) and the scoring service
(one account -> one response) are reached through functions the caller
passes in; their credentials stay inside those functions. A call that fails is
repeated as often as the caller allows and then becomes an error row, so one
failure never stops the other keys. A service can raise ``AskedToWait`` to be asked
again after a time that it names. All tasks share one limit on calls per second;
it needs as many free cores as there are partitions. Spark may rerun a partition,
which repeats its calls: write the output before using it.
"""

from __future__ import annotations

import json
import sys
import sysconfig
from datetime import datetime, timezone
from typing import Any, Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticksift.operators.pace import AskedToWait, Later, in_turn, under_limit
from ticksift.schemas import SCORE_RESPONSE, STATUS

FETCHED = pa.schema([("term", pa.string()), ("position", pa.int64()), ("payload", pa.string()), ("tries", pa.int32()),
                     ("error", pa.string())])
FETCHED_DDL = "term string, position bigint, payload string, tries int, error string"
ENRICHED = pa.schema([("user_id", pa.int64()), ("requested_at", pa.timestamp("us", "UTC")), ("payload", pa.string()),
                      ("tries", pa.int32()), ("error", pa.string())])
ENRICHED_DDL = "user_id bigint, requested_at timestamp, payload string, tries int, error string"


# A row can hold whole pages, so only so many become Python objects at a time.
ROWS_AT_ONCE = 16


def rows_in_turn(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch as dicts, made as they are asked for."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        yield from batch.slice(at, ROWS_AT_ONCE).to_pylist()


def _ship_by_value(*fns: Callable) -> None:
    """Send this package and the callers' own modules to the Python workers by value.

    Executors then need neither installed; installed libraries still load
    from the executors' own environment.
    """
    installed = sysconfig.get_paths()["purelib"]
    for name in {"ticksift", *(type(f).__module__ if not hasattr(f, "__module__") else f.__module__
                               for f in fns)}:
        top = sys.modules.get(name.split(".")[0])
        path = getattr(top, "__file__", None) or ""
        if top is None or name.split(".")[0] in ("__main__", "builtins") or path.startswith(installed):
            continue
        cloudpickle.register_pickle_by_value(top)


def _attempt(fn: Callable, max_tries: int, wait_s: float, retry_on: tuple) -> Callable:
    """One call as a step: (row, result, tries, error text), or when to call again."""
    def call(row: Row, tries: int):
        try:
            return row, fn(row), tries, None
        except AskedToWait as wait:
            return Later(wait.seconds, tries)
        except Exception as exc:
            if isinstance(exc, retry_on) and tries < max_tries:
                return Later(wait_s, tries + 1)
            return row, None, tries, f"{type(exc).__name__}: {exc}"
    return call


def _call_for_each(keys: DataFrame, by: str, call: Callable, rows_of: Callable, layout: pa.Schema, ddl: str,
                   rate_per_s: float | None, partitions: int | None) -> DataFrame:
    """Call for every row of ``keys``; ``rows_of`` turns an answer into rows of ``layout``."""
    k = partitions or keys.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = (Row(**row) for batch in batches for row in rows_in_turn(batch))
        answers = under_limit(own, call, rate_per_s) if rate_per_s else in_turn(own, call)
        for answer in answers:
            rows = rows_of(*answer)
            yield pa.RecordBatch.from_pylist([dict(zip(layout.names, row)) for row in rows], layout)

    return keys.repartition(k, by).mapInArrow(run, ddl, barrier=bool(rate_per_s))


def _as_json(value: Any) -> str:
    return value if isinstance(value, str) else json.dumps(value)


def fetch_by_term(terms: DataFrame, fetch: Callable[[Any], Iterable[Any]], max_tries: int = 10,
                  wait_s: float = 10.0, retry_on: tuple = (Exception,), rate_per_s: float | None = None,
                  partitions: int | None = None, whole_rows: bool = False) -> DataFrame:
    """One row per post record the search function returns for each term.

    ``fetch(term)`` returns post records (dicts or JSON text); with ``whole_rows``
    it gets the term's row of ``terms``. After ``max_tries`` failed tries a term
    gives one row with ``error`` set and no payload, and the next term goes on.
    ``tries`` counts the tries used.
    """
    _ship_by_value(fetch)
    call = _attempt(lambda row: list(fetch(row if whole_rows else row.term)), max_tries, wait_s, retry_on)

    def rows_of(row, found, tries, error):
        if error is not None:
            return [(row.term, row.position, None, tries, error)]
        return [(row.term, row.position, _as_json(record), tries, None) for record in found]

    keys = terms if whole_rows else terms.select("term", "position")
    return _call_for_each(keys, "term", call, rows_of, FETCHED, FETCHED_DDL, rate_per_s, partitions)


def fetched_statuses(fetched: DataFrame) -> DataFrame:
    """Typed post records of the successful fetch rows, with the term that found them."""
    return (fetched.filter(F.col("error").isNull() & F.col("payload").isNotNull())
            .select("term", "position", F.from_json("payload", STATUS).alias("post"))
            .select("term", "position", "post.*"))


def enrich_by_key(keys: DataFrame, score: Callable[[Any], Any], max_tries: int = 1, wait_s: float = 0.0,
                  retry_on: tuple = (Exception,), rate_per_s: float | None = None,
                  partitions: int | None = None, whole_rows: bool = False) -> DataFrame:
    """One response or one error row per ``user_id``, stamped with the time of the answer.

    ``score`` gets the id or, with ``whole_rows``, the account's row of ``keys``.
    """
    _ship_by_value(score)
    call = _attempt(lambda row: score(row if whole_rows else row.user_id), max_tries, wait_s, retry_on)

    def rows_of(row, found, tries, error):
        payload = None if found is None else _as_json(found)
        return [(row.user_id, datetime.now(timezone.utc), payload, tries, error)]

    return _call_for_each(keys if whole_rows else keys.select("user_id"), "user_id", call, rows_of, ENRICHED, ENRICHED_DDL,
                          rate_per_s, partitions)


def enriched_attempts(enriched: DataFrame) -> DataFrame:
    """Score attempts in the stored layout: ``user_id, requested_at, error, response``."""
    return enriched.select("user_id", "requested_at", "error",
                           F.from_json("payload", SCORE_RESPONSE).alias("response"))
