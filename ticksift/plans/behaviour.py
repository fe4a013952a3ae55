"""Reports on signs of automation: bursts, authors who post in step, and the network of mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ticksift.functions import ascii_upper
from ticksift.operators.listing import listing_terms
from ticksift.operators.posts import with_created
from ticksift.operators.search import match_terms, term_keys
from ticksift.plans import sql
from ticksift.session import run_dir, use_utc
from ticksift.sources.store import SnapshotStore
from ticksift.sources.tables import TableFolder

# Days a burst is measured against, and the fewest posts it has.
USUAL_DAYS = 28
LEAST_POSTS = 5

# Authors meet when they post within this many microseconds of each other.
TOGETHER = 60_000_000

# Chance that a reader follows a mention instead of moving to any account.
FOLLOW = 0.85


def _whole(c: Column) -> Column:
    return c.cast("decimal(15,0)")


def cashtag_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Days with far more posts on a cashtag than in the 28 days before, and how bot-like their authors are.

    A burst has more posts than the usual mean plus three standard deviations,
    compared in whole numbers so that equality is exact. Posts are counted per
    author first, so a busy account meets its score once per term and day.
    """
    use_utc(spark)
    t = TableFolder(spark, folder)
    day = F.to_date("created_at")
    start = t.tweets.agg(F.min(day)).first()[0]
    tags = F.array_distinct(F.transform("cashtags", ascii_upper))
    by_author = (t.tweets.select("user_id", day.alias("day"), F.explode(tags).alias("_key"))
                 .join(term_keys(listing_terms(t.listing)), "_key")
                 .groupBy("term", "day", "user_id").agg(F.count(F.lit(1)).alias("n")))
    scored = by_author.join(t.accounts.select("user_id", "cap_english"), "user_id", "left")
    daily = scored.groupBy("term", "day").agg(
        F.sum("n").alias("posts"), F.count("user_id").alias("authors"),
        F.sum(F.col("n") * F.col("cap_english")).alias("cap"),
        F.sum(F.when(F.col("cap_english").isNotNull(), F.col("n"))).alias("capped"))
    before = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    posts = _whole(F.col("posts"))
    seen = daily.select(
        "*", F.coalesce(F.sum("posts").over(before), F.lit(0)).alias("total"),
        F.coalesce(F.sum(posts * posts).over(before), F.lit(0)).alias("squares"),
        (F.sum("cap").over(before) / F.sum("capped").over(before)).alias("usual_cap"))
    total = _whole(F.col("total"))
    above = _whole(USUAL_DAYS * F.col("posts") - F.col("total"))
    burst = (above > 0) & (above * above > 9 * (USUAL_DAYS * F.col("squares") - total * total))
    return (seen.filter((F.col("posts") >= LEAST_POSTS) & burst
                        & (F.datediff("day", F.lit(start)) >= USUAL_DAYS))
            .select("term", "day", "posts", "authors", (F.col("total") / USUAL_DAYS).alias("usual_posts"),
                    (F.col("cap") / F.col("capped")).alias("mean_cap"), "usual_cap"))


def authors_in_step(carried: DataFrame) -> DataFrame:
    """Pairs of authors who posted on one term within a minute, from (term, id, author, at) rows.

    Posts are dealt out by term and minute and meet those of the neighbouring
    minutes only, so even the busiest term is spread over many tasks.
    """
    slot = F.floor(F.col("at") / TOGETHER)
    near = carried.select("term", F.col("id").alias("other_id"), F.col("author").alias("author_b"),
                          F.col("at").alias("other_at"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"))
    met = (carried.withColumnRenamed("author", "author_a").withColumn("slot", slot).join(near, ["term", "slot"])
           .filter((F.col("author_a") < F.col("author_b")) & (F.col("id") != F.col("other_id"))
                   & (F.abs(F.col("at") - F.col("other_at")) <= TOGETHER)))
    posts = F.struct(F.least("id", "other_id"), F.greatest("id", "other_id"))
    return met.groupBy("author_a", "author_b").agg(F.count_distinct(posts).alias("meetings"),
                                                   F.count_distinct("term").alias("terms"))


def synchronised_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts that post about one cashtag within a minute, with both bot scores."""
    use_utc(spark)
    t = TableFolder(spark, folder)
    posts = with_created(t.statuses).select("id", F.col("user.id").alias("author"), "entities",
                                            F.unix_micros("created_ts").alias("at"))
    carried = match_terms(posts.filter("author IS NOT NULL AND at IS NOT NULL"), listing_terms(t.listing))
    pairs = authors_in_step(carried.select("term", "id", "author", "at").distinct())
    for side in ("a", "b"):
        caps = t.accounts.select(F.col("user_id").alias(f"author_{side}"), F.col("cap_english").alias(f"cap_{side}"))
        pairs = pairs.join(caps, f"author_{side}", "left")
    return pairs.select("author_a", "author_b", "meetings", "terms", "cap_a", "cap_b")


def mention_influence(mentions: DataFrame, store: SnapshotStore, tolerance: float = 5e-4) -> DataFrame:
    """The share of steps that a reader of mentions spends at each account, from (id, source, target) rows.

    Steps repeat until no account's share changes by more than ``tolerance`` of
    itself. Each step is written, so a lost executor repeats one step at most.
    """
    spark = store.spark
    pairs = mentions.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    pairs = spark.read.parquet(store.write(pairs, "pairs", 0))
    made = pairs.groupBy("source").agg(F.sum("n").alias("made"))
    links = spark.read.parquet(store.write(
        pairs.join(made, "source").select("source", "target", (F.col("n") / F.col("made")).alias("share")), "links", 0))
    received = (pairs.select(F.col("target").alias("user_id"), "n")
                .unionByName(pairs.select(F.col("source").alias("user_id"), F.lit(0).cast("long").alias("n")))
                .groupBy("user_id").agg(F.sum("n").alias("mentions")))
    accounts = spark.read.parquet(store.write(received, "mentioned", 0))
    count = max(accounts.count(), 1)
    base, step, moving = (1 - FOLLOW) / count, 0, accounts.count() > 0
    flow = accounts.select("user_id", F.lit(1 / count).alias("flow"))
    while moving:
        step += 1
        shares = flow.select(F.col("user_id").alias("source"), (FOLLOW * F.col("flow") + base).alias("influence"))
        into = (links.join(shares, "source").groupBy(F.col("target").alias("user_id"))
                .agg(F.sum(F.col("share") * F.col("influence")).alias("next")))
        new = flow.join(into, "user_id", "left").select("user_id", "flow", F.coalesce("next", F.lit(0.0)).alias("next"))
        change = FOLLOW * F.abs(F.col("next") - F.col("flow")) / (FOLLOW * F.col("next") + (1 - FOLLOW) / count)
        seen = Observation()
        path = store.write(new.observe(seen, F.sum("next").alias("followed"), F.max(change).alias("change"))
                           .select("user_id", F.col("next").alias("flow")), "flow", step)
        flow = spark.read.parquet(path)
        # Accounts that mention nobody send their readers anywhere.
        new_base = (1 - FOLLOW * seen.get["followed"]) / count
        moving = seen.get["change"] + abs(new_base - base) * count / (1 - FOLLOW) > tolerance
        base = new_base
    return accounts.join(flow, "user_id").select("user_id", (FOLLOW * F.col("flow") + base).alias("influence"), "mentions")


def influential_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by their standing in the network of mentions, next to their bot score."""
    use_utc(spark)
    t = TableFolder(spark, folder)
    mentions = (t.statuses.select("id", F.col("user.id").alias("source"),
                                  F.explode("entities.user_mentions.id").alias("target"))
                .filter("id IS NOT NULL AND source <> target").distinct())
    ranked = mention_influence(mentions, SnapshotStore(spark, run_dir(spark, "influential_accounts")))
    return (ranked.join(t.accounts.select("user_id", "cap_english"), "user_id", "left")
            .select("user_id", "influence", "mentions", "cap_english"))


# ------------------------------------------------------------ result SQL

CASHTAG_BURSTS_SQL = f"""
WITH {sql.TERMS_CTE},
tagged AS (SELECT tweet_id, t.user_id, timezone('UTC', created_at)::DATE AS day, cap_english,
                  unnest(list_distinct(list_transform(cashtags, lambda x: {sql.ascii_upper('x')}))) AS k
           FROM tweets t LEFT JOIN accounts a USING (user_id)),
carried AS (SELECT term, tagged.* FROM tagged JOIN terms ON k = {sql.ascii_upper('substr(term, 2)')}),
days AS (SELECT unnest(generate_series((SELECT min(day) FROM tagged), (SELECT max(day) FROM tagged), INTERVAL 1 DAY))::DATE AS day),
daily AS (SELECT term, days.day, count(tweet_id) AS posts, count(DISTINCT user_id) AS authors,
                 sum(cap_english) AS cap, count(cap_english) AS capped
          FROM terms CROSS JOIN days LEFT JOIN carried USING (term, day) GROUP BY ALL),
usual AS (SELECT *, avg(posts) OVER w AS usual_posts, sum(posts) OVER w AS s, sum(posts * posts) OVER w AS q,
                 sum(cap) OVER w / nullif(sum(capped) OVER w, 0) AS usual_cap
          FROM daily WINDOW w AS (PARTITION BY term ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT term, day, posts, authors, usual_posts, cap / nullif(capped, 0) AS mean_cap, usual_cap FROM usual
WHERE posts >= 5 AND day >= (SELECT min(timezone('UTC', created_at)::DATE) + 28 FROM tweets)
  AND 28 * posts > s AND (28 * posts - s) * (28 * posts - s) > 9 * (28 * q - s * s)
"""

SYNCHRONISED_AUTHORS_SQL = f"""
WITH {sql.TERMS_CTE},
tagged AS (SELECT id, "user".id AS author, epoch_us({sql.status_time('created_at')}) AS posted,
                  unnest(list_transform(entities.symbols, lambda x: {sql.ascii_upper('x.text')})) AS k FROM statuses),
carried AS (SELECT DISTINCT term, id, author, posted FROM tagged JOIN terms ON k = {sql.ascii_upper('substr(term, 2)')}
            WHERE author IS NOT NULL AND posted IS NOT NULL),
pairs AS (SELECT a.author AS author_a, b.author AS author_b, least(a.id, b.id) AS x, greatest(a.id, b.id) AS y, a.term
          FROM carried a JOIN carried b ON a.term = b.term AND a.author < b.author AND a.id <> b.id
            AND b.posted BETWEEN a.posted - 60000000 AND a.posted + 60000000)
SELECT author_a, author_b, count(DISTINCT (x, y)) AS meetings, count(DISTINCT term) AS terms,
       any_value(p.cap_english) AS cap_a, any_value(q.cap_english) AS cap_b
FROM pairs LEFT JOIN accounts p ON p.user_id = author_a LEFT JOIN accounts q ON q.user_id = author_b
GROUP BY author_a, author_b
"""
