"""Report jobs over the stored tweets, accounts and the post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift.operators import merge as MG
from ticksift.operators import metrics as M
from ticksift.operators import reports as R
from ticksift.operators.listing import listing_terms
from ticksift.operators.model import bot_score_model as fit_and_predict
from ticksift.operators.posts import latest_poll
from ticksift.operators.search import match_terms
from ticksift.plans.sql import LATEST_CTE, MATCHES_CTE, TERMS_CTE, ascii_upper
from ticksift.session import use_utc
from ticksift.sources.tables import TableFolder


def _t(spark: SparkSession, folder: str) -> TableFolder:
    use_utc(spark)
    return TableFolder(spark, folder)


def count_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return M.count_tweets(_t(spark, folder).tweets)


def count_new_authors(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return M.count_new_authors(t.accounts, t.tweets)


def distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return MG.distinct_authors(_t(spark, folder).tweets)


def daily_posts_per_term(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_posts_per_term(_t(spark, folder).tweets)


def bot_share_per_term(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.bot_share_per_term(t.tweets, t.accounts)


def top_authors_per_term(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_authors_per_term(_t(spark, folder).tweets)


def co_mentioned_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return R.co_mentioned_terms(t.tweets, listing_terms(t.listing))


def approx_authors_per_term(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    pairs = match_terms(latest_poll(t.statuses), listing_terms(t.listing))
    return R.approx_authors_per_term(pairs.select("term", F.col("user.id").alias("user_id")))


def approx_daily_active_authors(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_daily_active_authors(_t(spark, folder).statuses)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_quantiles(_t(spark, folder).accounts, "raw_eng_overall")


def engagement_growth(spark: SparkSession, folder: str) -> DataFrame:
    return R.engagement_growth(_t(spark, folder).statuses)


def latest_author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_author_profiles(_t(spark, folder).statuses)


def bot_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted English overall raw score for every pending account with a profile."""
    t = _t(spark, folder)
    profiles = R.latest_author_profiles(t.statuses)
    return fit_and_predict(profiles, t.score_attempts, t.accounts)


# ------------------------------------------------------------ result SQL

COUNT_TWEETS_SQL = "SELECT count(tweet_id) AS n FROM tweets"

COUNT_NEW_AUTHORS_SQL = """
SELECT count(DISTINCT user_id) AS n FROM tweets t
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = t.user_id)
"""

DISTINCT_AUTHORS_SQL = "SELECT DISTINCT user_id FROM tweets WHERE user_id IS NOT NULL"

DAILY_POSTS_PER_TERM_SQL = """
SELECT search_term, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS posts,
       count(DISTINCT user_id) AS authors
FROM tweets WHERE created_at IS NOT NULL AND search_term IS NOT NULL GROUP BY 1, 2
"""

BOT_SHARE_PER_TERM_SQL = """
SELECT t.search_term, count(*) AS posts,
       count(*) FILTER (WHERE a.id_str IS NOT NULL AND a.id_str <> 'suspended') AS scored_posts,
       count(*) FILTER (WHERE a.id_str = 'suspended') AS failed_posts,
       count(*) FILTER (WHERE a.id_str IS NULL) AS pending_posts,
       avg(a.cap_english) AS mean_cap_english
FROM tweets t LEFT JOIN accounts a USING (user_id) GROUP BY t.search_term
"""

TOP_AUTHORS_PER_TERM_SQL = """
SELECT search_term, CAST(rank AS INTEGER) AS rank, user_id, posts FROM (
  SELECT search_term, user_id, count(*) AS posts,
         row_number() OVER (PARTITION BY search_term ORDER BY count(*) DESC, user_id) AS rank
  FROM tweets WHERE user_id IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10
"""

CO_MENTIONED_TERMS_SQL = f"""
WITH {TERMS_CTE},
keys AS (SELECT {ascii_upper("substr(term, 2)")} AS k, term FROM terms),
carried AS (
  SELECT DISTINCT c.tweet_id, keys.term
  FROM (SELECT tweet_id, {ascii_upper("unnest(cashtags)")} AS k FROM tweets) c JOIN keys USING (k))
SELECT a.term AS term_a, b.term AS term_b, count(*) AS posts
FROM carried a JOIN carried b ON a.tweet_id = b.tweet_id AND a.term < b.term
GROUP BY 1, 2
"""

# Exact counts; the job's approximate counts are checked against these with a tolerance.
APPROX_AUTHORS_PER_TERM_EXACT_SQL = f"""
WITH {TERMS_CTE}, {LATEST_CTE}, {MATCHES_CTE}
SELECT m.term, count(DISTINCT l."user".id) AS authors
FROM matches m JOIN latest l USING (id) GROUP BY m.term
"""

APPROX_DAILY_ACTIVE_AUTHORS_EXACT_SQL = """
SELECT CAST(timezone('UTC', polled_at) AS DATE) AS day, count(DISTINCT statuses."user".id) AS authors
FROM statuses GROUP BY 1
"""

ENGAGEMENT_GROWTH_SQL = """
WITH ranked AS (
  SELECT id, polled_at, retweet_count, favorite_count,
         row_number() OVER (PARTITION BY id ORDER BY polled_at, retweet_count NULLS FIRST,
                            favorite_count NULLS FIRST) AS first_rank,
         row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, retweet_count DESC NULLS LAST,
                            favorite_count DESC NULLS LAST) AS last_rank,
         count(DISTINCT polled_at) OVER (PARTITION BY id) AS n_polls
  FROM statuses)
SELECT f.id, f.polled_at AS first_polled_at, l.polled_at AS last_polled_at,
       l.retweet_count - f.retweet_count AS retweet_delta,
       l.favorite_count - f.favorite_count AS favorite_delta
FROM ranked f JOIN ranked l ON f.id = l.id AND l.last_rank = 1
WHERE f.first_rank = 1 AND f.n_polls >= 2
"""

LATEST_AUTHOR_PROFILES_SQL = """
WITH ranked AS (
  SELECT s."user".id AS user_id, s."user".screen_name AS screen_name,
         s."user".followers_count AS followers_count, s."user".friends_count AS friends_count,
         s."user".statuses_count AS statuses_count, s."user".verified AS verified,
         s."user".default_profile_image AS default_profile_image,
         row_number() OVER (PARTITION BY s."user".id ORDER BY polled_at DESC,
                            s."user".statuses_count DESC NULLS LAST, id DESC) AS rn,
         count(DISTINCT id) OVER (PARTITION BY s."user".id) AS posts
  FROM statuses s WHERE s."user".id IS NOT NULL)
SELECT user_id, screen_name, followers_count, friends_count, statuses_count, verified,
       default_profile_image, posts FROM ranked WHERE rn = 1
"""
