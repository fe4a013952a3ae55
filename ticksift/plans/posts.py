"""Post jobs over the archive: per-row fields, filters, matching and pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift import functions as X
from ticksift.operators import posts as P
from ticksift.operators import search as S
from ticksift.operators.listing import listing_terms
from ticksift.operators.validate import validate_batch as check_rows
from ticksift.plans.collection import result_pages
from ticksift.plans.sql import (LATEST_CTE, MATCHES_CTE, PAGES_CTE, TERMS_CTE, flat_sql,
                                is_retweet, reason_sql, status_time)
from ticksift.plans.sql import list_text as list_text_sql
from ticksift.session import run_dir, use_utc
from ticksift.sources.tables import TableFolder

_KEYS = ("id", "polled_at")


def _statuses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return TableFolder(spark, folder).statuses


def latest_poll_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per post: its latest poll and how many distinct polls it had."""
    s = _statuses(spark, folder)
    latest = P.latest_poll(s).select("id", "polled_at", "retweet_count", "favorite_count")
    polls = s.groupBy("id").agg(F.count_distinct("polled_at").alias("n_polls"))
    return latest.join(polls, "id")


def filter_language(spark: SparkSession, folder: str, lang: str = "en") -> DataFrame:
    return P.filter_language(_statuses(spark, folder), lang).select(*_KEYS)


def filter_recent(spark: SparkSession, folder: str, as_of: datetime = P.DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    return (P.filter_recent(_statuses(spark, folder), as_of, days)
            .select(*_KEYS, F.col("created_ts").alias("created_at")))


def drop_retweets(spark: SparkSession, folder: str) -> DataFrame:
    return P.drop_retweets(_statuses(spark, folder)).select(*_KEYS)


def retweet_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses(spark, folder).select(*_KEYS, X.is_retweet(F.col("text")).alias("is_retweet"))


def entity_tags(spark: SparkSession, folder: str) -> DataFrame:
    e = F.col("entities")
    return _statuses(spark, folder).select(*_KEYS, X.entity_hashtags(e).alias("hashtags"),
                                           X.entity_cashtags(e).alias("cashtags"))


def list_text(spark: SparkSession, folder: str) -> DataFrame:
    e = F.col("entities")
    return _statuses(spark, folder).select(
        *_KEYS, X.list_text(X.entity_hashtags(e)).alias("hashtags_text"),
        X.list_text(X.entity_cashtags(e)).alias("cashtags_text"))


def first_mention(spark: SparkSession, folder: str) -> DataFrame:
    e = F.col("entities")
    return _statuses(spark, folder).select(
        *_KEYS, X.first_mention_id(e).alias("mention_id"),
        X.first_mention_screen_name(e).alias("mention_screen_name"))


def first_link(spark: SparkSession, folder: str) -> DataFrame:
    e = F.col("entities")
    return _statuses(spark, folder).select(*_KEYS, X.first_url(e).alias("url_in_tweet"),
                                           X.has_link(e).alias("has_link"))


def sensitive_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses(spark, folder).select(
        *_KEYS, "possibly_sensitive",
        X.sensitive_text(F.col("possibly_sensitive")).alias("flag_text"))


def status_times(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses(spark, folder).select(
        *_KEYS, X.status_time(F.col("created_at")).alias("created_ts"),
        X.status_time(F.col("user.created_at")).alias("user_created_ts"))


def source_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses(spark, folder).select(*_KEYS, X.source_label(F.col("source")).alias("app"))


def status_links(spark: SparkSession, folder: str) -> DataFrame:
    sn = F.col("user.screen_name")
    return _statuses(spark, folder).select(
        *_KEYS, X.status_url(sn, F.col("id_str")).alias("derived_url"),
        X.account_url(sn).alias("derived_account_url"))


def flatten_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Each post at its latest poll, in the 45 stored columns."""
    return P.flatten_status(P.latest_poll(_statuses(spark, folder)))


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected with a reason, per flattened post; rejects are quarantined."""
    out = run_dir(spark, "validate_batch")
    checked = check_rows(flatten_statuses(spark, folder))
    checked.write.parquet(f"{out}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{out}/checked")
    checked.filter("NOT accepted").write.parquet(f"{out}/quarantine")
    return checked.select("tweet_id", "accepted", "reason")


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return listing_terms(TableFolder(spark, folder).listing)


def match_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Every (post, listed term) pair, posts at their latest poll, no other filter."""
    posts = P.latest_poll(_statuses(spark, folder))
    return S.match_terms(posts, _terms(spark, folder)).select("id", "term", "position")


def recent_per_term(spark: SparkSession, folder: str, as_of: datetime = P.DEFAULT_AS_OF,
                    n: int = 300) -> DataFrame:
    page = result_pages(_statuses(spark, folder), _terms(spark, folder), as_of, n)
    return page.select("id", "term", F.col("rank").cast("int").alias("rank"))


def first_per_post(spark: SparkSession, folder: str, as_of: datetime = P.DEFAULT_AS_OF,
                   n: int = 300) -> DataFrame:
    page = result_pages(_statuses(spark, folder), _terms(spark, folder), as_of, n)
    return S.first_per_post(P.drop_retweets(page)).select("id", "term", "position")


def hits_per_term(spark: SparkSession, folder: str, as_of: datetime = P.DEFAULT_AS_OF,
                  n: int = 300) -> DataFrame:
    terms = _terms(spark, folder)
    return S.hits_per_term(terms, result_pages(_statuses(spark, folder), terms, as_of, n))


# ------------------------------------------------------------ result SQL

_T = status_time("created_at")

LATEST_POLL_PER_POST_SQL = f"""
WITH {LATEST_CTE},
polls AS (SELECT id, count(DISTINCT polled_at) AS n_polls FROM statuses GROUP BY id)
SELECT id, polled_at, retweet_count, favorite_count, n_polls FROM latest JOIN polls USING (id)
"""

FILTER_LANGUAGE_SQL = "SELECT id, polled_at FROM statuses WHERE lang = 'en'"

FILTER_RECENT_SQL = f"""
SELECT id, polled_at, created_at FROM (SELECT id, polled_at, {_T} AS created_at FROM statuses)
WHERE created_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  AND created_at > TIMESTAMPTZ '2024-01-24 00:00:00+00'
"""

DROP_RETWEETS_SQL = f"SELECT id, polled_at FROM statuses WHERE NOT {is_retweet('text')}"

RETWEET_FLAGS_SQL = f"SELECT id, polled_at, {is_retweet('text')} AS is_retweet FROM statuses"

ENTITY_TAGS_SQL = """
SELECT id, polled_at, coalesce(list_transform(entities.hashtags, lambda h: h.text), []) AS hashtags,
       coalesce(list_transform(entities.symbols, lambda s: s.text), []) AS cashtags
FROM statuses
"""


LIST_TEXT_SQL = f"""
SELECT id, polled_at, {list_text_sql("list_transform(entities.hashtags, lambda h: h.text)")} AS hashtags_text,
       {list_text_sql("list_transform(entities.symbols, lambda s: s.text)")} AS cashtags_text
FROM statuses
"""

FIRST_MENTION_SQL = """
SELECT id, polled_at, entities.user_mentions[1].id AS mention_id,
       entities.user_mentions[1].screen_name AS mention_screen_name
FROM statuses
"""

FIRST_LINK_SQL = """
SELECT id, polled_at, entities.urls[1].expanded_url AS url_in_tweet,
       coalesce(len(entities.urls) > 0, false) AS has_link
FROM statuses
"""

SENSITIVE_FLAG_SQL = """
SELECT id, polled_at, possibly_sensitive,
       CASE WHEN possibly_sensitive THEN '1' WHEN NOT possibly_sensitive THEN '0' ELSE '' END AS flag_text
FROM statuses
"""

STATUS_TIMES_SQL = f"""
SELECT id, polled_at, {_T} AS created_ts, {status_time('statuses."user".created_at')} AS user_created_ts
FROM statuses
"""

SOURCE_LABELS_SQL = "SELECT id, polled_at, regexp_replace(source, '<[^>]*>', '', 'g') AS app FROM statuses"

STATUS_LINKS_SQL = """
SELECT id, polled_at,
       'https://www.twitter.com/' || statuses."user".screen_name || '/status/' || id_str AS derived_url,
       'https://www.twitter.com/' || statuses."user".screen_name AS derived_account_url
FROM statuses
"""

MATCH_TERMS_SQL = f"WITH {TERMS_CTE}, {LATEST_CTE}, {MATCHES_CTE} SELECT id, term, position FROM matches"

RECENT_PER_TERM_SQL = f"WITH {PAGES_CTE} SELECT id, term, CAST(rank AS INTEGER) AS rank FROM page"

FIRST_PER_POST_SQL = f"""
WITH {PAGES_CTE}
SELECT id, term, position FROM page WHERE NOT {is_retweet('text')}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY position, term) = 1
"""

HITS_PER_TERM_SQL = f"""
WITH {PAGES_CTE}
SELECT t.term, count(p.id) AS hits FROM terms t LEFT JOIN page p USING (term) GROUP BY t.term
"""


def _flatten_sql() -> str:
    return f"WITH {LATEST_CTE} SELECT {flat_sql('l', 'CAST(NULL AS VARCHAR)')} FROM latest l"


def _validate_sql() -> str:
    return (f"WITH flat AS ({_flatten_sql()}), checked AS (SELECT tweet_id, {reason_sql()} AS reason "
            f"FROM flat) SELECT tweet_id, reason IS NULL AS accepted, reason FROM checked")


FLATTEN_STATUSES_SQL = _flatten_sql()
VALIDATE_BATCH_SQL = _validate_sql()
