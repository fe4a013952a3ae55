"""Streaming jobs over the live feed, the post archive and the scoring attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksift.functions import ascii_upper, is_retweet, status_time
from ticksift.operators.listing import listing_terms
from ticksift.operators.merge import new_authors
from ticksift.operators.ordering import first_by
from ticksift.operators.posts import filter_language, recent_window, with_created
from ticksift.operators.scores import earliest_attempt, pending_users, score_accounts
from ticksift.operators.search import match_terms, page_order, term_keys
from ticksift.plans import sql
from ticksift.plans.collection import staged_rows
from ticksift.schemas import (ACCOUNTS, FEED_LINES, POLLED_STATUS, SCORE_ATTEMPT,
                              TWEET_COLUMNS, TWEETS)
from ticksift.session import run_dir, use_utc
from ticksift.sources.feed import parse_feed_lines
from ticksift.sources.store import SnapshotStore
from ticksift.sources.tables import TableFolder
from ticksift.streaming.common import (STATE_STORE, first_seen, run_batches, run_complete, table_glob,
                                       table_stream)

_IDS = T.StructType([T.StructField("tweet_id", T.LongType())])


def _stored_ids(store: SnapshotStore, base: DataFrame, batch_id: int) -> DataFrame:
    earlier = store.read_parts("tweets_added", TWEETS, upto=batch_id).select("tweet_id")
    return base.select("tweet_id").unionByName(earlier)


def _known_accounts(store: SnapshotStore, accounts: DataFrame, batch_id: int) -> DataFrame:
    return accounts.select("user_id").unionByName(
        store.read_parts("accounts_added", ACCOUNTS, upto=batch_id).select("user_id"))


def carried_terms(posts: DataFrame, terms: DataFrame, lang: str = "en") -> DataFrame:
    """(row, term) pairs of rows in ``lang`` created no later than they were polled; any age."""
    posts = with_created(filter_language(posts, lang))
    return match_terms(posts.filter(recent_window(F.col("created_ts"), F.col("polled_at"), None)), terms)


def acceptable(matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Matches flattened under their term, without retweets and rows that cannot be stored."""
    return staged_rows(matches, group=keep).filter(F.col("reason").isNull() & ~F.col("is_retweet"))


# ----------------------------------------------------------- feed collection

def run_stream_collect(spark: SparkSession, lines: DataFrame, listing: DataFrame,
                       tweets: DataFrame, accounts: DataFrame, out: str,
                       n: int | None = None) -> DataFrame:
    """Parse, match, drop retweets and merge the feed, batch by batch.

    Every line is judged by itself, and a post is stored as its first
    qualifying line gives it, so the result does not depend on the batches. Bad
    lines go to a quarantine part per batch. With ``n``, a batch considers only
    the ``n`` newest posts of each term; how many it cut is written to ``cut``.
    """
    use_utc(spark)
    store = SnapshotStore(spark, out)
    terms = spark.read.parquet(store.write(listing_terms(listing), "terms", 0))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = spark.read.parquet(store.append_part(parse_feed_lines(batch), "parsed", batch_id))
        store.append_part(parsed.filter(F.col("reason") != "ok")
                          .select("line_id", "received_at", "line", "reason"), "quarantine", batch_id)
        posts = parsed.filter(F.col("reason") == "ok").select(
            "line_id", F.col("received_at").alias("polled_at"), "post.*")
        matches = carried_terms(posts, terms)
        if n is not None:
            newest = Window.partitionBy("term").orderBy(*page_order())
            matches = matches.withColumn("place", F.dense_rank().over(newest))
            store.append_part(matches.filter(F.col("place") > n).groupBy("term")
                              .agg(F.count_distinct("id").alias("posts")), "cut", batch_id)
            matches = matches.filter(F.col("place") <= n)
        first = first_by(acceptable(matches, ("line_id",)), ["tweet_id"],
                         [F.col("line_id"), F.col("position"), F.col("search_term")])
        chosen = spark.read.schema(TWEETS).parquet(
            store.append_part(first.select(*TWEET_COLUMNS), "chosen", batch_id))
        new = chosen.join(_stored_ids(store, tweets, batch_id), "tweet_id", "left_anti")
        store.append_part(new.select(*TWEET_COLUMNS), "tweets_added", batch_id)
        # From all chosen posts, so that a stop between the two writes loses no author.
        store.append_part(new_authors(_known_accounts(store, accounts, batch_id), chosen),
                          "accounts_added", batch_id)

    run_batches(lines, handle, f"{out}/checkpoint")
    return store.read_parts("tweets_added", TWEETS)


def stream_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the streamed feed added to tweets, once the feed has drained."""
    t = TableFolder(spark, folder)
    lines = table_stream(spark, table_glob(folder, "feed_lines"), FEED_LINES)
    return run_stream_collect(spark, lines, t.listing, t.tweets, t.accounts,
                              run_dir(spark, "stream_collect"))


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines per parse reason, kept as a running count over the stream."""
    use_utc(spark)
    out = run_dir(spark, "stream_quarantine_counts")
    lines = table_stream(spark, table_glob(folder, "feed_lines"), FEED_LINES)
    counts = parse_feed_lines(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    last = run_complete(counts, f"{out}/counts", f"{out}/checkpoint")
    schema = "reason string, n bigint"
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/counts/v={last}")


# ----------------------------------------------------------- archive streams

def run_stream_dedupe_exact(spark: SparkSession, statuses: DataFrame, out: str) -> DataFrame:
    """Each post id passes once, at its first arrival, across batches and restarts."""
    store = SnapshotStore(spark, out)
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("polled_at", T.TimestampType())])

    run_batches(first_seen(statuses, "id", "polled_at"), lambda batch, number: store.append_part(batch, "passed", number),
                f"{out}/checkpoint", mode="update")
    return store.read_parts("passed", schema)


def stream_dedupe_exact(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    s = table_stream(spark, table_glob(folder, "statuses"), POLLED_STATUS)
    return run_stream_dedupe_exact(spark, s.select("id", "polled_at"),
                                   run_dir(spark, "stream_dedupe_exact"))


def run_stream_dedupe_bounded(spark: SparkSession, statuses: DataFrame, out: str,
                              horizon: str = "7 days") -> DataFrame:
    """Deduplicate on id within an event-time horizon; state older than it is dropped.

    Rows whose creation time falls behind the watermark are dropped as too
    late, and rows without a parseable creation time have no event time.
    """
    spark.conf.set(*STATE_STORE)
    rows = (statuses.withColumn("created_ts", status_time(F.col("created_at")))
            .filter(F.col("created_ts").isNotNull())
            .withWatermark("created_ts", horizon)
            .dropDuplicatesWithinWatermark(["id"])
            .select("id", "polled_at", F.col("created_ts").alias("created_at")))
    (rows.writeStream.format("parquet").option("path", f"{out}/rows")
     .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return spark.read.schema("id bigint, polled_at timestamp, created_at timestamp") \
        .parquet(f"{out}/rows")


def stream_dedupe_bounded(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    s = table_stream(spark, table_glob(folder, "statuses"), POLLED_STATUS)
    return run_stream_dedupe_bounded(spark, s, run_dir(spark, "stream_dedupe_bounded"))


def run_stream_hits_per_term(spark: SparkSession, statuses: DataFrame, listing: DataFrame,
                             out: str) -> DataFrame:
    """Running count of distinct English non-retweet posts per listed term.

    A post is judged by its first arriving row (earliest poll). The terms for
    which a row counts are found first, so that Spark's state holds no more of a
    post than those. Each batch adds its new posts to the previous batch's counts,
    which are written as a new version; the last version is the result.
    """
    use_utc(spark)
    store = SnapshotStore(spark, out)
    keys = spark.read.parquet(store.write(term_keys(listing_terms(listing)), "terms", 0))
    counts_schema = T.StructType([T.StructField("term", T.StringType()),
                                  T.StructField("posts", T.LongType())])
    counted = (F.col("lang") == F.lit("en")) & ~is_retweet(F.col("text"))
    codes = F.array_sort(F.array_distinct(F.transform("entities.symbols", lambda s: ascii_upper(s["text"]))))
    judged = statuses.select("id", F.struct("polled_at", F.when(counted, codes).alias("codes")).alias("judged"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = (batch.select(F.explode("judged.codes").alias("_key")).join(keys, "_key")
                .groupBy("term").agg(F.count(F.lit(1)).alias("posts")))
        last = store.last_done(before=batch_id)
        if last is not None:
            hits = hits.unionByName(store.read("counts", last, counts_schema))
        store.write(hits.groupBy("term").agg(F.sum("posts").cast("bigint").alias("posts")),
                    "counts", batch_id)
        store.mark_done(batch_id, "hits batch")

    run_batches(first_seen(judged, "id", "judged"), handle, f"{out}/checkpoint", mode="update")
    last = store.last_done()
    if last is None:
        return spark.createDataFrame([], counts_schema)
    return store.read("counts", last, counts_schema)


def stream_hits_per_term(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    s = table_stream(spark, table_glob(folder, "statuses"), POLLED_STATUS)
    return run_stream_hits_per_term(spark, s, t.listing, run_dir(spark, "stream_hits_per_term"))


def run_stream_register_authors(spark: SparkSession, statuses: DataFrame, listing: DataFrame,
                                accounts: DataFrame, out: str) -> DataFrame:
    """Register the author of every row that qualifies, whatever other polls of the post say."""
    use_utc(spark)
    store = SnapshotStore(spark, out)
    terms = spark.read.parquet(store.write(listing_terms(listing), "terms", 0))

    authors = acceptable(carried_terms(statuses, terms)).select("user_id").filter(F.col("user_id").isNotNull())
    run_batches(first_seen(authors, "user_id"),
                lambda batch, number: store.append_part(new_authors(accounts, batch), "accounts_added", number),
                f"{out}/checkpoint", mode="update")
    return accounts.select(*ACCOUNTS.fieldNames()).unionByName(
        store.read_parts("accounts_added", ACCOUNTS))


def stream_register_authors(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    s = table_stream(spark, table_glob(folder, "statuses"), POLLED_STATUS)
    return run_stream_register_authors(spark, s, t.listing, t.accounts,
                                       run_dir(spark, "stream_register_authors"))


# ----------------------------------------------------------- scoring stream

def run_stream_scoring(spark: SparkSession, attempts: DataFrame, accounts: DataFrame,
                       out: str) -> DataFrame:
    """Apply each pending account's first arriving attempt; later ones are ignored.

    Every micro-batch writes a new accounts snapshot and the attempts it took,
    error texts included.
    """
    use_utc(spark)
    store = SnapshotStore(spark, out)
    taken_schema = SCORE_ATTEMPT

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = store.last_done(before=batch_id)
        current = accounts if last is None else store.read("accounts", last, ACCOUNTS)
        taken = store.read_parts("taken", taken_schema, upto=batch_id).select("user_id")
        first = (earliest_attempt(batch).join(taken, "user_id", "left_anti")
                 .join(pending_users(current), "user_id", "left_semi"))
        path = store.append_part(first.select(*SCORE_ATTEMPT.fieldNames()), "taken", batch_id)
        chosen = spark.read.schema(taken_schema).parquet(path)
        store.write(score_accounts(current, chosen), "accounts", batch_id)
        store.mark_done(batch_id, "scoring batch")

    run_batches(attempts, handle, f"{out}/checkpoint")
    last = store.last_done()
    return accounts if last is None else store.read("accounts", last, ACCOUNTS)


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    s = table_stream(spark, table_glob(folder, "score_attempts"), SCORE_ATTEMPT)
    return run_stream_scoring(spark, s, t.accounts, run_dir(spark, "stream_scoring"))


# ------------------------------------------------------------ result SQL
# The drained streams equal batch queries over the same tables.

def _result_sql():
    from ticksift.plans.accounts import SCORE_ACCOUNTS_SQL
    from ticksift.plans.sql import ARRIVAL_ORDER, MATCHES_CTE, TERMS_CTE, is_retweet as rt
    dedupe = "SELECT id, min(polled_at) AS polled_at FROM statuses GROUP BY id"
    hits = f"""
WITH {TERMS_CTE},
latest AS (SELECT * FROM statuses
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER}) = 1
           AND lang = 'en' AND NOT {rt('text')}),
{MATCHES_CTE}
SELECT term, count(DISTINCT id) AS posts FROM matches GROUP BY term
"""
    return dedupe, hits, SCORE_ACCOUNTS_SQL


STREAM_DEDUPE_EXACT_SQL, STREAM_HITS_PER_TERM_SQL, STREAM_SCORING_SQL = _result_sql()

STREAM_REGISTER_AUTHORS_SQL = f"""
WITH {sql.TERMS_CTE},
carrying AS (
  SELECT * FROM statuses s
  WHERE lang = 'en' AND {sql.status_time('created_at')} <= polled_at AND NOT {sql.is_retweet('text')}
    AND list_has_any(list_transform(entities.symbols, lambda x: {sql.ascii_upper('x.text')}),
                     (SELECT list({sql.ascii_upper('substr(term, 2)')}) FROM terms))),
flat AS (SELECT {sql.flat_sql('c', 'NULL::VARCHAR')} FROM carrying c)
SELECT * FROM accounts
UNION ALL BY NAME
SELECT DISTINCT user_id FROM flat
WHERE {sql.reason_sql()} IS NULL AND user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM accounts)
"""
