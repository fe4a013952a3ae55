"""Searches and scores through a caller's service, here ones that answer with the recorded searches and attempts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksift.operators.calls import AskedToWait, NoAnswerYet, call_service
from ticksift.operators.enrich import enrich_by_key, enriched_attempts, fetch_by_term
from ticksift.operators.scores import attempt_outcome, pending_users, score_accounts
from ticksift.schemas import SCORE_ATTEMPT
from ticksift.session import run_dir, use_utc
from ticksift.sources.store import SnapshotStore
from ticksift.sources.tables import TableFolder

# What the service says when it wants to be asked again later.
WAIT_ERROR = r"(?i)^\s*rate limit exceeded\s*$"

# Stored answers cost nothing to ask for again, so they are logged many at a time.
LOG_EVERY = 1000


class StoredAnswers:
    """A service that gives each account its stored answers in turn."""

    def __init__(self):
        self.given: dict[int, int] = {}

    def __call__(self, account: Row) -> str:
        at = self.given.get(account.user_id, 0)
        self.given[account.user_id] = at + 1
        if at == len(account.answers):
            raise NoAnswerYet
        answer = account.answers[at]
        if answer["asks_to_wait"]:
            raise AskedToWait
        return answer["attempt"]


def stored_answers(attempts: DataFrame) -> DataFrame:
    """Each account's distinct attempts in the order of their times; of equal times, results come first."""
    rank = F.when(attempt_outcome() == "scored", 0).when(F.col("error").isNull(), 1).otherwise(2)
    attempt = F.to_json(F.struct(F.unix_micros("requested_at").alias("at"), "error", "response"))
    answer = F.struct("requested_at", rank.alias("rank"), "error", attempt.alias("attempt"),
                      F.coalesce(F.col("error").rlike(WAIT_ERROR), F.lit(False)).alias("asks_to_wait"))
    told = lambda x: F.struct(x["attempt"].alias("attempt"), x["asks_to_wait"].alias("asks_to_wait"))
    answers = F.transform(F.sort_array(F.collect_set(answer)), told)
    return attempts.groupBy("user_id").agg(answers.alias("answers"))


def recorded_search(search: Row) -> list[str]:
    """A service that finds what the recorded search found, or fails as it did."""
    if search.error is not None:
        raise ConnectionError(search.error)
    return search.posts


def fetch_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat every recorded search: a row for each post found, or one with the error.

    ``position`` is the search's round. The posts of a search are one page, so
    they fit a row.
    """
    use_utc(spark)
    results = TableFolder(spark, folder).search_results
    posts = F.transform(F.sort_array(F.collect_list(F.when(F.col("post").isNotNull(), F.struct("result_id", F.to_json("post").alias("post"))))),
                        lambda x: x["post"])
    searches = (results.groupBy(F.col("search_term").alias("term"), F.col("round").alias("position"), "searched_at")
                .agg(F.max("error").alias("error"), posts.alias("posts")))
    fetched = fetch_by_term(searches, recorded_search, max_tries=2, wait_s=0.0, whole_rows=True)
    return spark.read.parquet(SnapshotStore(spark, run_dir(spark, "fetch_terms")).write(fetched, "fetched", 0))


class RecordedScores(StoredAnswers):
    """As ``StoredAnswers``, but gives the response alone and fails with the stored error."""

    def __call__(self, account: Row) -> dict | None:
        answer = json.loads(super().__call__(account))
        if "error" in answer:
            raise LookupError(answer["error"])
        return answer.get("response")


def enrich_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ask once for the score of every pending account: its response, or the error."""
    use_utc(spark)
    tables = TableFolder(spark, folder)
    asked = (pending_users(tables.accounts).join(stored_answers(tables.score_attempts), "user_id", "left")
             .withColumn("answers", F.coalesce("answers", F.array())))
    enriched = enriched_attempts(enrich_by_key(asked, RecordedScores(), whole_rows=True))
    return spark.read.parquet(SnapshotStore(spark, run_dir(spark, "enrich_accounts")).write(enriched, "attempts", 0))


def answered_attempts(called: DataFrame) -> DataFrame:
    """The final answers in the layout of stored attempts, with ``waits``; without a time where there was none."""
    answer = F.from_json("payload", T.StructType([T.StructField("at", T.LongType()), SCORE_ATTEMPT["error"], SCORE_ATTEMPT["response"]]))
    return (called.withColumn("answer", answer)
            .select("user_id", F.timestamp_micros("answer.at").alias("requested_at"), "answer.error", "answer.response",
                    "waits", "answered"))


def scoring_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Call the service for every pending account that has stored attempts: what came of each.

    The answers, errors included, stay in the log and in ``attempts``; the accounts
    with their new scores are written to ``accounts``. Accounts without a final
    answer stay pending.
    """
    use_utc(spark)
    tables = TableFolder(spark, folder)
    store = SnapshotStore(spark, run_dir(spark, "scoring_calls"))
    asked = (tables.accounts.filter(F.col("id_str").isNull()).select("user_id")
             .join(stored_answers(tables.score_attempts), "user_id"))
    called = call_service(asked, StoredAnswers(), f"{store.root}/log", LOG_EVERY)
    attempts = spark.read.parquet(store.write(answered_attempts(called), "attempts", 0))
    store.write(score_accounts(tables.accounts, attempts.filter("answered").select(*SCORE_ATTEMPT.fieldNames())), "accounts", 0)
    outcome = F.when(~F.col("answered"), F.lit("waiting")).otherwise(attempt_outcome())
    return attempts.select("user_id", "waits", outcome.alias("outcome"), F.col("requested_at").alias("answered_at"), "error")


# ------------------------------------------------------------ result SQL

SCORING_CALLS_SQL = r"""
WITH answers AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY requested_at, kind, error) AS place
  FROM (SELECT DISTINCT *,
          CASE WHEN error IS NOT NULL THEN 2 WHEN response.user.user_data.id_str IS NULL THEN 1 ELSE 0 END AS kind,
          coalesce(regexp_full_match(error, '\s*rate limit exceeded\s*', 'i'), false) AS waits
        FROM score_attempts)
  WHERE user_id IN (SELECT user_id FROM accounts WHERE id_str IS NULL)),
final AS (SELECT * FROM answers WHERE NOT waits QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) = 1)
SELECT a.user_id, count(*) FILTER (a.waits AND (f.place IS NULL OR a.place < f.place)) AS waits,
  CASE any_value(f.kind) WHEN 0 THEN 'scored' WHEN 1 THEN 'no_result' WHEN 2 THEN 'failed' ELSE 'waiting' END AS outcome,
  any_value(f.requested_at) AS answered_at, any_value(f.error) AS error
FROM answers a LEFT JOIN final f USING (user_id) GROUP BY a.user_id
"""
