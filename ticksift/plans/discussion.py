"""Reports on who drives the talk about a cashtag: conversations, words, and whether bots or people come first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksift.functions import ascii_upper, utc_day
from ticksift.operators.graph import components
from ticksift.operators.listing import listing_terms
from ticksift.operators.posts import drop_retweets, filter_language, latest_poll, with_created
from ticksift.operators.search import term_keys
from ticksift.plans import sql
from ticksift.session import run_dir, use_utc
from ticksift.sources.store import SnapshotStore
from ticksift.sources.tables import TableFolder

# Links end at white space of any script; tags are letters, digits and underscores after their sign.
LINK = r"(?i:https?://)[^\s\x0B\x85\p{Z}]*"
TAG = r"[@$#][\p{L}\p{Nd}_]*"
SPOKEN_WORD = r"\p{L}[\p{L}\p{M}]*"


def exact(probability: Column) -> Column:
    """A probability in whole units of 10^-18, so that sums don't depend on the order of rows."""
    return probability.cast("decimal(20,18)")


def conversations(posts: DataFrame, caps: DataFrame, store: SnapshotStore) -> DataFrame:
    """Posts joined by replies, from (id, reply_to, author, at) rows and the accounts' ``cap``.

    A post that is only replied to joins its replies but is not counted itself.
    """
    links = posts.filter("id IS NOT NULL AND reply_to IS NOT NULL").select(F.col("id").alias("a"), F.col("reply_to").alias("b"))
    under = components(links)
    members = under.select(F.col("a").alias("id"), F.col("b").alias("root")).union(under.select("b", "b").distinct())
    rows = posts.join(members, "id").select("root", "id", "author", "at")
    rows = store.spark.read.parquet(store.write(rows, "members", 0))
    whole = rows.groupBy("root").agg(
        F.min("id").alias("conversation_id"), F.count_distinct("id").alias("posts"), F.count_distinct("author").alias("authors"),
        F.min("at").alias("first_at"), F.max("at").alias("last_at")).filter("posts >= 2")
    mean = (rows.select("root", "author").distinct().join(caps, "author").filter("cap IS NOT NULL")
            .groupBy("root").agg(F.avg("cap").alias("mean_cap")))
    return whole.join(mean, "root", "left").drop("root")


def conversations_by_reply(spark: SparkSession, folder: str) -> DataFrame:
    """Whole conversations with their length, authors, times and likely automation."""
    use_utc(spark)
    t = TableFolder(spark, folder)
    posts = with_created(t.statuses).select("id", F.col("in_reply_to_status_id").alias("reply_to"),
                                            F.col("user.id").alias("author"), F.col("created_ts").alias("at"))
    caps = t.accounts.select(F.col("user_id").alias("author"), F.col("cap_english").alias("cap"))
    return conversations(posts, caps, SnapshotStore(spark, run_dir(spark, "conversations_by_reply")))


def lead_and_lag(daily: DataFrame, first, last) -> DataFrame:
    """How bots on a day go with people on the next day and the day before, from (term, day, posts, bots, people).

    Days from ``first`` to ``last`` without posts count as 0. Each correlation is
    null where a side never varies.
    """
    calendar = F.sequence(F.lit(first), F.lit(last))
    every = (daily.groupBy("term").agg(F.sum("posts").alias("total"))
             .select("term", "total", F.explode(calendar).alias("day")).join(daily, ["term", "day"], "left"))
    order = Window.partitionBy("term").orderBy("day")
    filled = every.select("term", "total", "day", *[F.coalesce(x, F.lit(0)).alias(x) for x in ("bots", "people")])
    beside = filled.select("*", F.lead("people").over(order).alias("after"), F.lag("people").over(order).alias("before"))

    def correlation(other: str) -> Column:
        bots, people = F.when(F.col(other).isNotNull(), F.col("bots")), F.col(other)
        varies = (F.min(bots) < F.max(bots)) & (F.min(people) < F.max(people))
        x, y = bots.cast("double"), people.cast("double")
        return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))

    return beside.groupBy("term").agg(F.first("total").alias("posts"), correlation("after").alias("lead"),
                                      correlation("before").alias("lag"))


def bots_before_people(spark: SparkSession, folder: str) -> DataFrame:
    """Per cashtag, whether posts of likely bots come a day before those of people, or a day after."""
    use_utc(spark)
    t = TableFolder(spark, folder)
    day = utc_day(F.col("created_at"))
    first, last = t.tweets.agg(F.min(day), F.max(day)).first()
    tags = F.array_distinct(F.transform("cashtags", ascii_upper))
    # Counted per author first, so that a busy account meets its score once per term and day.
    by_author = (t.tweets.filter("created_at IS NOT NULL").select("user_id", day.alias("day"), F.explode(tags).alias("_key"))
                 .join(term_keys(listing_terms(t.listing)), "_key").groupBy("term", "day", "user_id").agg(F.count("*").alias("n")))
    caps = t.accounts.filter("cap_english IS NOT NULL").select("user_id", exact(F.col("cap_english")).alias("p"))
    n = F.col("n").cast("decimal(12,0)")
    daily = (by_author.join(caps, "user_id").groupBy("term", "day")
             .agg(F.sum("n").alias("posts"), F.sum(n * F.col("p")).alias("bots"), F.sum(n * (1 - F.col("p"))).alias("people")))
    return lead_and_lag(daily, first, last)


def spoken_words(text: Column) -> Column:
    """The distinct words of a text in lower case, without links and tags."""
    rest = F.regexp_replace(F.regexp_replace(text, LINK, " "), TAG, " ")
    return F.array_distinct(F.transform(F.regexp_extract_all(rest, F.lit(SPOKEN_WORD), F.lit(0)), F.lower))


def words_of_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Each word with the mean automation of the authors who use it, and of those who don't."""
    use_utc(spark)
    t = TableFolder(spark, folder)
    posts = drop_retweets(filter_language(latest_poll(t.statuses))).select(F.col("user.id").alias("user_id"), "text")
    caps = t.accounts.filter("cap_english IS NOT NULL").select("user_id", exact(F.col("cap_english")).alias("cap"))
    store = SnapshotStore(spark, run_dir(spark, "words_of_bots"))
    said = posts.join(caps, "user_id").select("user_id", "cap", spoken_words(F.col("text")).alias("words"))
    said = spark.read.parquet(store.write(said, "words", 0))
    all_authors = said.select("user_id", "cap").distinct().agg(F.count("*").alias("n"), F.sum("cap").alias("cap")).first()
    by_author = said.select("user_id", "cap", F.explode("words").alias("word")).groupBy("word", "user_id", "cap").agg(F.count("*").alias("n"))
    words = by_author.groupBy("word").agg(F.sum("n").alias("posts"), F.count("*").alias("authors"), F.sum("cap").alias("cap"))
    others = F.lit(all_authors.n) - F.col("authors")
    return words.select("word", "posts", "authors", (F.col("cap").cast("double") / F.col("authors")).alias("cap_with"),
                        F.when(others > 0, (F.lit(all_authors.cap) - F.col("cap")).cast("double") / others).alias("cap_without"))


# ------------------------------------------------------------ result SQL

CONVERSATIONS_BY_REPLY_SQL = f"""
WITH RECURSIVE links AS (SELECT id AS a, in_reply_to_status_id AS b FROM statuses WHERE in_reply_to_status_id IS NOT NULL
                         UNION SELECT in_reply_to_status_id, id FROM statuses WHERE in_reply_to_status_id IS NOT NULL),
reach AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
roots AS (SELECT a AS id, min(b) AS root FROM reach GROUP BY a),
members AS (SELECT root, id, "user".id AS author, {sql.status_time('created_at')} AS posted FROM statuses JOIN roots USING (id)),
caps AS (SELECT root, avg(cap_english) AS mean_cap
         FROM (SELECT DISTINCT root, author FROM members) JOIN accounts ON author = user_id GROUP BY root)
SELECT min(id) AS conversation_id, count(DISTINCT id) AS posts, count(DISTINCT author) AS authors,
       min(posted) AS first_at, max(posted) AS last_at, any_value(mean_cap) AS mean_cap
FROM members LEFT JOIN caps USING (root) GROUP BY root HAVING count(DISTINCT id) >= 2
"""

BOTS_BEFORE_PEOPLE_SQL = f"""
WITH {sql.TERMS_CTE},
tagged AS (SELECT timezone('UTC', created_at)::DATE AS day, cap_english::DECIMAL(20,18) AS p,
                  unnest(list_distinct(list_transform(cashtags, lambda x: {sql.ascii_upper('x')}))) AS k
           FROM tweets JOIN accounts USING (user_id) WHERE cap_english IS NOT NULL AND created_at IS NOT NULL),
carried AS (SELECT term, day, p FROM tagged JOIN terms ON k = {sql.ascii_upper('substr(term, 2)')}),
days AS (SELECT unnest(generate_series(min(timezone('UTC', created_at)::DATE), max(timezone('UTC', created_at)::DATE),
                                       INTERVAL 1 DAY))::DATE AS day FROM tweets),
daily AS (SELECT term, days.day, count(p) AS n, coalesce(sum(p), 0) AS bots, coalesce(sum(1 - p), 0) AS people
          FROM (SELECT DISTINCT term FROM carried) CROSS JOIN days LEFT JOIN carried USING (term, day) GROUP BY ALL),
pairs AS (SELECT *, lead(people) OVER w AS later, lag(people) OVER w AS earlier FROM daily WINDOW w AS (PARTITION BY term ORDER BY day))
SELECT term, sum(n)::BIGINT AS posts,
  CASE WHEN count(DISTINCT bots) FILTER (later IS NOT NULL) > 1 AND count(DISTINCT later) > 1
       THEN corr(bots::DOUBLE, later::DOUBLE) END AS lead,
  CASE WHEN count(DISTINCT bots) FILTER (earlier IS NOT NULL) > 1 AND count(DISTINCT earlier) > 1
       THEN corr(bots::DOUBLE, earlier::DOUBLE) END AS lag
FROM pairs GROUP BY term
"""

WORDS_OF_BOTS_SQL = rf"""
WITH {sql.LATEST_CTE},
said AS (SELECT id, user_id, cap_english AS cap,
           regexp_replace(regexp_replace(text, '(?i:https?://)[^\s\x0B\x{{85}}\p{{Z}}]*', ' ', 'g'), '[@$#][\p{{L}}\p{{Nd}}_]*', ' ', 'g') AS rest
         FROM latest JOIN accounts ON "user".id = user_id
         WHERE latest.lang = 'en' AND cap_english IS NOT NULL AND NOT {sql.is_retweet('text')}),
authors AS (SELECT DISTINCT user_id, cap FROM said),
words AS (SELECT DISTINCT id, user_id, cap, lower(unnest(regexp_extract_all(rest, '\p{{L}}[\p{{L}}\p{{M}}]*'))) AS word FROM said),
totals AS (SELECT word, count(DISTINCT id) AS posts FROM words GROUP BY word),
users AS (SELECT word, count(*) AS authors, sum(cap) AS cap FROM (SELECT DISTINCT word, user_id, cap FROM words) GROUP BY word)
SELECT word, posts, authors, cap / authors AS cap_with,
       ((SELECT sum(cap) FROM authors) - cap) / nullif((SELECT count(*) FROM authors) - authors, 0) AS cap_without
FROM totals JOIN users USING (word)
"""
