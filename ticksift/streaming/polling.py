"""Keep polling the searches, round after round, into tables that can be queried by name.

A small stream source delivers one round number at a time; the checkpoint records
how far it came. For each round the job asks the caller for what the searches
found, removes retweets from the stored posts, stores the unseen posts, registers
their authors and reports what changed. Every step writes down what it decided
before it changes a table, so a round that was cut off is finished with the same
result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

import ticksift
from ticksift.functions import is_retweet
from ticksift.operators.merge import new_authors, purge_retweets
from ticksift.plans import sql
from ticksift.plans.searches import found_sql, checked_results, first_found
from ticksift.schemas import ACCOUNT_COLUMNS, TWEET_COLUMNS
from ticksift.session import run_dir, use_utc
from ticksift.sources.catalog import NamedTables
from ticksift.sources.tables import TableFolder

REPORT = T.StructType([T.StructField(name, T.LongType()) for name in (
    "round", "found", "purged", "posts_added", "posts", "accounts_added", "accounts")])


class RoundReader(SimpleDataSourceStreamReader):
    """Delivers the next round after the last one delivered."""

    def __init__(self, rounds: list[int]):
        self.rounds = sorted(rounds)

    def initialOffset(self) -> dict:
        return {"round": None}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        due = [r for r in self.rounds if start["round"] is None or r > start["round"]][:1]
        return iter([(r,) for r in due]), {"round": due[0]} if due else start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(r,) for r in self.rounds
                     if (start["round"] is None or r > start["round"]) and end["round"] is not None and r <= end["round"]])


class SearchRounds(DataSource):
    """Stream source ``search_rounds``: the numbers in the option ``rounds``, a JSON list, one per batch."""

    @classmethod
    def name(cls) -> str:
        return "search_rounds"

    def schema(self) -> str:
        return "round long"

    def simpleStreamReader(self, schema) -> RoundReader:
        return RoundReader(json.loads(self.options["rounds"]))


def round_stream(spark: SparkSession, rounds: list[int]) -> DataFrame:
    """The given rounds as a stream, in ascending order and one at a time."""
    cloudpickle.register_pickle_by_value(ticksift)
    spark.dataSource.register(SearchRounds)
    return spark.readStream.format("search_rounds").option("rounds", json.dumps(rounds)).load()


def store_round(tables: NamedTables, number: int, results: DataFrame) -> None:
    """Merge what one round of searches returned into the stored tweets and accounts, and report it."""
    store = tables.store
    if store.finished(f"report/part={number}"):
        return
    earlier = store.read_parts("report", REPORT, upto=number).orderBy(F.desc("round")).first()
    results.filter(F.col("error").isNotNull()).select("round", "search_term", "tries", "error") \
        .write.mode("overwrite").parquet(f"{store.root}/failed_searches/part={number}")
    checked = store.part_once(lambda: checked_results(results), "checked", number)
    good = checked.filter(F.col("reason").isNull())
    store.append_part(checked.filter(F.col("reason").isNotNull()), "quarantine", number)

    stored = tables.read("tweets")
    retweets = stored.filter(is_retweet(F.col("tweet_text_short")))
    left = retweets.count()
    if left:
        store.part_once(lambda: retweets, "purged", number)
        tables.replace("tweets", "tweet_id", purge_retweets(stored))
    n_purged = store.part_once(lambda: retweets, "purged", number).count() if store.finished(f"purged/part={number}") else 0

    def unseen() -> DataFrame:
        return first_found(checked).join(tables.read("tweets").select("tweet_id"), "tweet_id", "left_anti").select(*TWEET_COLUMNS)

    added = store.part_once(unseen, "tweets_added", number)
    tables.append("tweets", "tweet_id", added.join(tables.read("tweets").select("tweet_id"), "tweet_id", "left_anti"))
    # Whoever wrote what earlier rounds stored is known already.
    posts = tables.read("tweets") if earlier is None else added
    authors = store.part_once(lambda: new_authors(tables.read("accounts"), posts), "accounts_added", number)
    tables.append("accounts", "user_id", authors.join(tables.read("accounts").select("user_id"), "user_id", "left_anti"))

    # Totals follow from the last report and what was added, without a pass over the tables.
    n_posts, n_accounts = added.count(), authors.count()
    if earlier is None:
        totals = tables.read("tweets").count(), tables.read("accounts").count()
    else:
        totals = earlier.posts - n_purged + n_posts, earlier.accounts + n_accounts
    found = good.select("search_term", "tweet_id").distinct().count()
    row = (number, found, n_purged, n_posts, totals[0], n_accounts, totals[1])
    store.append_part(tables.spark.createDataFrame([row], REPORT), "report", number)


def poll_searches(tables: NamedTables, rounds: list[int], search: Callable[[int], DataFrame],
                  every: str | None = None) -> DataFrame:
    """Run all rounds that are due, and return the reports of all rounds that the store has seen.

    ``search(round)`` returns what the searches of a round found, in the layout of
    recorded search results. With ``every``, such as '30 minutes', rounds start at
    that distance. A stopped job goes on with the round in which it was stopped.
    """
    spark, store = tables.spark, tables.store

    def handle(batch: DataFrame, batch_id: int) -> None:
        for row in batch.orderBy("round").collect():  # a round number or a few
            store_round(tables, row["round"], search(row["round"]))

    writer = round_stream(spark, rounds).writeStream.foreachBatch(handle).option("checkpointLocation", f"{store.root}/checkpoint")
    query = (writer.trigger(processingTime=every) if every else writer).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return store.read_parts("report", REPORT)


def open_tables(tables: TableFolder, root: str, database: str) -> NamedTables:
    """The named tables under ``root``, begun with the posts and accounts of a folder if they are new."""
    named = NamedTables(tables.spark, root, database)
    named.ensure("tweets", "tweet_id", tables.tweets.select(*TWEET_COLUMNS))
    named.ensure("accounts", "user_id", tables.accounts.select(*ACCOUNT_COLUMNS))
    return named


def polled_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Poll every recorded search round into the stored posts and accounts: what each round changed."""
    use_utc(spark)
    tables, root = TableFolder(spark, folder), run_dir(spark, "polled_collection")
    results = tables.search_results
    rounds = [row["round"] for row in results.select("round").distinct().collect()]  # one per pass over all terms
    named = open_tables(tables, root, f"collection_{root.rsplit('/', 1)[-1]}")
    return poll_searches(named, rounds, lambda number: results.filter(F.col("round") == number))


# ------------------------------------------------------------ result SQL

POLLED_COLLECTION_SQL = f"""
WITH {found_sql('true')},
kept AS (SELECT * FROM tweets WHERE NOT {sql.is_retweet('tweet_text_short')}),
new AS (SELECT * FROM found WHERE tweet_id NOT IN (SELECT tweet_id FROM kept)),
rounds AS (SELECT DISTINCT "round" FROM search_results),
first AS (SELECT min("round") AS "round" FROM rounds),
authors AS (SELECT user_id, min("round") AS "round"
            FROM (SELECT user_id, "round" FROM kept, first UNION ALL SELECT user_id, "round" FROM new)
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts) GROUP BY user_id),
counts AS (
  SELECT "round",
    (SELECT count(DISTINCT (search_term, tweet_id)) FROM flat f WHERE f."round" = r."round" AND {sql.reason_sql()} IS NULL) AS found,
    CASE WHEN "round" = (SELECT "round" FROM first)
         THEN (SELECT count(*) FROM tweets) - (SELECT count(*) FROM kept) ELSE 0 END AS purged,
    (SELECT count(*) FROM new n WHERE n."round" = r."round") AS posts_added,
    (SELECT count(*) FROM authors a WHERE a."round" = r."round") AS accounts_added
  FROM rounds r)
SELECT "round", found, purged, posts_added,
  (SELECT count(*) FROM kept) + sum(posts_added) OVER (ORDER BY "round") AS posts, accounts_added,
  (SELECT count(*) FROM accounts) + sum(accounts_added) OVER (ORDER BY "round") AS accounts
FROM counts
"""
