"""Jobs over recorded searches: store what they found, and find when a term went unsearched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksift.functions import is_retweet
from ticksift.operators.listing import listing_terms
from ticksift.operators.merge import new_authors
from ticksift.operators.ordering import first_by
from ticksift.operators.posts import filter_language, flatten_columns, latest_poll, recent_window, with_created
from ticksift.operators.scores import score_accounts
from ticksift.operators.search import match_terms
from ticksift.operators.validate import reject_reason
from ticksift.plans import sql
from ticksift.plans.accounts import SCORE_ACCOUNTS_SQL
from ticksift.schemas import ACCOUNTS, TWEET_COLUMNS, TWEETS
from ticksift.session import run_dir, use_utc
from ticksift.sources.store import SnapshotStore
from ticksift.sources.tables import TableFolder

FOUND = T.StructType(TWEETS.fields + [T.StructField("round", T.LongType())])
REGISTERED = T.StructType(ACCOUNTS.fields + [T.StructField("first_round", T.LongType())])


def checked_results(results: DataFrame) -> DataFrame:
    """The posts that searches returned, flattened under the term searched for, with their reject reason."""
    found = results.filter(F.col("error").isNull() & F.col("post").isNotNull())
    posts = found.select("round", "searched_at", "result_id", "search_term", "post.*")
    flat = posts.select("round", "searched_at", "result_id", *flatten_columns(F.col("search_term")))
    return flat.withColumn("reason", reject_reason())


def first_found(checked: DataFrame) -> DataFrame:
    """Each acceptable original once, as it was first found."""
    keep = checked.filter(F.col("reason").isNull() & ~is_retweet(F.col("tweet_text_short")))
    return first_by(keep, ["tweet_id"], [F.col("round"), F.col("searched_at"), F.col("result_id")])


def store_results(store: SnapshotStore, part: int, results: DataFrame, tweets: DataFrame,
                  accounts: DataFrame) -> str:
    """Append the unseen posts of some searches, then their authors; returns the path of the posts.

    Rejected posts are written to ``quarantine`` with a reason, and searches that
    failed to ``failed_searches``. An author is registered in the round that
    first stored one of their posts.
    """
    spark = store.spark
    store.append_part(results.filter(F.col("error").isNotNull())
                      .select("round", "search_term", "tries", "error"), "failed_searches", part)
    checked = spark.read.parquet(store.append_part(checked_results(results), "checked", part))
    store.append_part(checked.filter(F.col("reason").isNotNull()), "quarantine", part)
    new = first_found(checked).join(tweets.select("tweet_id"), "tweet_id", "left_anti")
    path = store.append_part(new.select(*TWEET_COLUMNS, "round"), "tweets_added", part)
    authors = (tweets.select("user_id", F.lit(None).cast("long").alias("round"))
               .unionByName(spark.read.schema(FOUND).parquet(path).select("user_id", "round"))
               .groupBy("user_id").agg(F.min("round").alias("first_round")))
    store.append_part(new_authors(accounts, authors).join(authors, "user_id"), "accounts_added", part)
    return path


def fetched_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the posts of recorded searches: the rows added to the stored tweets."""
    use_utc(spark)
    t = TableFolder(spark, folder)
    store = SnapshotStore(spark, run_dir(spark, "fetched_posts"))
    path = store_results(store, 0, t.search_results, t.tweets, t.accounts)
    return spark.read.schema(TWEETS).parquet(path)


def run_searches(spark: SparkSession, tables: TableFolder, out: str,
                 rounds_per_step: int | None = None) -> DataFrame:
    """Run the project on the store ``out``: terms, all new search rounds, authors, scores.

    A new store starts without tweets and accounts; an existing one is carried
    on after its last finished round. Each post belongs to the first round that
    found it, so many rounds can be stored in one step (all when
    ``rounds_per_step`` is None). Returns the accounts with the round that
    registered each and the number of their stored posts.
    """
    use_utc(spark)
    store, scoring = SnapshotStore(spark, out), SnapshotStore(spark, f"{out}/scoring")
    done = store.last_done()
    terms = spark.read.parquet(store.write(listing_terms(tables.listing), "terms", -1 if done is None else done))
    results = tables.search_results.join(terms.select(F.col("term").alias("search_term")), "search_term", "left_semi")
    # A handful of numbers: one per pass over all terms.
    rounds = [r[0] for r in tables.search_results.select("round").distinct().orderBy("round").collect()]
    rounds = [r for r in rounds if done is None or r > done]
    size = rounds_per_step or max(len(rounds), 1)
    for at in range(0, len(rounds), size):
        first, last = rounds[at], rounds[min(at + size, len(rounds)) - 1]
        store_results(store, last, results.filter(F.col("round").between(first, last)),
                      store.read_parts("tweets_added", TWEETS, upto=last),
                      store.read_parts("accounts_added", ACCOUNTS, upto=last))
        store.mark_done(last, f"{first}..{last}")

    registered = store.read_parts("accounts_added", REGISTERED)
    version = scoring.last_done()
    accounts = registered.select(*ACCOUNTS.fieldNames())
    if version is not None:
        scored = scoring.read("accounts", version, ACCOUNTS)
        accounts = scored.unionByName(accounts.join(scored.select("user_id"), "user_id", "left_anti"))
    version = (version or 0) + 1
    scoring.write(tables.score_attempts.filter(F.col("error").isNotNull())
                  .join(accounts.select("user_id"), "user_id", "left_semi"), "failed_attempts", version)
    path = scoring.write(score_accounts(accounts, tables.score_attempts), "accounts", version)
    scoring.mark_done(version, "scores")
    posts = store.read_parts("tweets_added", TWEETS).groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    return (spark.read.schema(ACCOUNTS).parquet(path)
            .join(registered.select("user_id", "first_round"), "user_id").join(posts, "user_id")
            .select(*ACCOUNTS.fieldNames(), "first_round", "posts"))


def run_from_empty_store(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts that the whole project makes of the listing, the searches and the scores alone."""
    return run_searches(spark, TableFolder(spark, folder), run_dir(spark, "run_from_empty_store"))


def search_gaps(terms: DataFrame, results: DataFrame) -> DataFrame:
    """Unbroken runs of rounds in which a term was not searched successfully.

    Each term gets a mark before the first and after the last round, so that a
    gap is always what lies between two neighbouring marks or searched rounds.
    """
    # One row per round of searches, so one task numbers them easily.
    rounds = results.select("round").distinct().withColumn("at", F.row_number().over(Window.orderBy("round")))
    total = rounds.count()
    searched = (results.filter(F.col("error").isNull())
                .groupBy(F.col("search_term").alias("term"), "round")
                .agg(F.min("searched_at").alias("earliest"), F.max("searched_at").alias("latest"))
                .join(terms.select("term"), "term", "left_semi").join(rounds, "round")
                .select("term", "at", "earliest", "latest"))
    none = F.lit(None).cast("timestamp")
    marks = terms.select("term", F.explode(F.array(F.lit(0), F.lit(total + 1))).alias("at"),
                         none.alias("earliest"), none.alias("latest"))
    order = Window.partitionBy("term").orderBy("at")
    gaps = searched.unionByName(marks).select(
        "term", (F.lag("at").over(order) + 1).alias("from"), (F.col("at") - 1).alias("to"),
        F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("searched_before"),
        F.min("earliest").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("searched_after"))
    first = rounds.select(F.col("at").alias("from"), F.col("round").alias("first_round"))
    last = rounds.select(F.col("at").alias("to"), F.col("round").alias("last_round"))
    return (gaps.filter(F.col("from") <= F.col("to")).join(first, "from").join(last, "to")
            .select("term", "first_round", "last_round", (F.col("to") - F.col("from") + 1).cast("long").alias("rounds"),
                    "searched_before", "searched_after"))


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """When each listed term went unsearched, so that its post counts can't be trusted."""
    use_utc(spark)
    t = TableFolder(spark, folder)
    return search_gaps(listing_terms(t.listing), t.search_results)


def coverage(terms: DataFrame, posts: DataFrame, results: DataFrame, stored: DataFrame) -> DataFrame:
    """Per term, how many of the posts that its searches should have found they did find.

    ``posts`` has ``id``, ``created_ts`` and ``entities``. A term's search times are
    kept in one list: one for each round.
    """
    good = results.filter(F.col("error").isNull())
    times = (good.groupBy(F.col("search_term").alias("term")).agg(F.collect_set("searched_at").alias("times"))
             .join(terms.select("term"), "term", "left_semi"))
    covers = F.exists("times", lambda at: recent_window(F.col("created_ts"), at))
    due = match_terms(posts, terms).select("term", "id", "created_ts").join(times, "term").filter(covers).select("term", "id")
    returned = (good.filter("post.id IS NOT NULL").select(F.col("search_term").alias("term"), F.col("post.id").alias("id"))
                .distinct().withColumn("returned", F.lit(1)))
    held = (results.select("post.id").union(stored.select("tweet_id")).filter("id IS NOT NULL")
            .distinct().withColumn("held", F.lit(1)))
    counts = (due.join(returned, ["term", "id"], "left").join(held, "id", "left").groupBy("term")
              .agg(F.count("*").alias("due"), F.count("returned").alias("found"),
                   F.count(F.when(F.col("held").isNull(), 1)).alias("lost")))
    whole = terms.select("term").join(times.select("term", F.size("times").cast("long").alias("searches")), "term", "left")
    return whole.join(counts, "term", "left").na.fill(0).select("term", "searches", "due", "found", "lost")


def search_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of what was posted on each cashtag the searches brought in."""
    use_utc(spark)
    t = TableFolder(spark, folder)
    posts = with_created(filter_language(latest_poll(t.statuses))).select("id", "created_ts", "entities")
    return coverage(listing_terms(t.listing), posts, t.search_results, t.tweets)


# ------------------------------------------------------------ result SQL

def found_sql(condition: str) -> str:
    """Each acceptable original that the searches returned, as first found."""
    return f"""
flat AS (SELECT r."round", r.searched_at, r.result_id, {sql.flat_sql('r.post', 'r.search_term')}
         FROM search_results r WHERE r.error IS NULL AND r.post IS NOT NULL AND {condition}),
found AS (SELECT * FROM flat WHERE {sql.reason_sql()} IS NULL AND NOT {sql.is_retweet('tweet_text_short')}
          QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY "round", searched_at, result_id) = 1)"""


FETCHED_POSTS_SQL = f"""
WITH {found_sql('true')}
SELECT {', '.join(TWEET_COLUMNS)} FROM found WHERE tweet_id NOT IN (SELECT tweet_id FROM tweets)
"""

RUN_FROM_EMPTY_STORE_SQL = f"""
WITH {sql.TERMS_CTE}, {found_sql('r.search_term IN (SELECT term FROM terms)')},
authors AS (SELECT user_id, min("round") AS first_round, count(*) AS posts FROM found
            WHERE user_id IS NOT NULL GROUP BY user_id),
stored AS (SELECT a.* FROM (SELECT * FROM accounts LIMIT 0) a
           UNION ALL BY NAME SELECT user_id FROM authors),
scored AS (WITH accounts AS (SELECT * FROM stored) SELECT * FROM ({SCORE_ACCOUNTS_SQL}))
SELECT scored.*, first_round, posts FROM scored JOIN authors USING (user_id)
"""

COLLECTION_GAPS_SQL = f"""
WITH {sql.TERMS_CTE},
rounds AS (SELECT "round", row_number() OVER (ORDER BY "round") AS place FROM (SELECT DISTINCT "round" FROM search_results)),
good AS (SELECT search_term AS term, "round", searched_at FROM search_results WHERE error IS NULL),
missed AS (SELECT term, "round", place - row_number() OVER (PARTITION BY term ORDER BY place) AS run
           FROM terms, rounds WHERE (term, "round") NOT IN (SELECT (term, "round") FROM good)),
gaps AS (SELECT term, min("round") AS first_round, max("round") AS last_round, count(*) AS rounds
         FROM missed GROUP BY term, run)
SELECT *, (SELECT max(searched_at) FROM good g WHERE g.term = gaps.term AND g."round" < first_round) AS searched_before,
       (SELECT min(searched_at) FROM good g WHERE g.term = gaps.term AND g."round" > last_round) AS searched_after
FROM gaps
"""

SEARCH_COVERAGE_SQL = f"""
WITH {sql.TERMS_CTE}, {sql.LATEST_CTE}, {sql.MATCHES_CTE},
searches AS (SELECT DISTINCT search_term AS term, searched_at FROM search_results WHERE error IS NULL),
due AS (SELECT DISTINCT m.term, m.id FROM matches m JOIN latest l USING (id) JOIN searches s USING (term)
        WHERE l.lang = 'en' AND {sql.status_time('l.created_at')} <= s.searched_at
          AND {sql.status_time('l.created_at')} > s.searched_at - INTERVAL 7 DAY),
marked AS (SELECT term, (term, id) IN (SELECT (search_term, post.id) FROM search_results WHERE error IS NULL AND post.id IS NOT NULL) AS found,
             id NOT IN (SELECT post.id FROM search_results WHERE post.id IS NOT NULL) AND id NOT IN (SELECT tweet_id FROM tweets) AS lost
           FROM due)
SELECT term, (SELECT count(*) FROM searches s WHERE s.term = terms.term) AS searches, count(found) AS due,
       count(*) FILTER (found) AS found, count(*) FILTER (lost) AS lost
FROM terms LEFT JOIN marked USING (term) GROUP BY term
"""
