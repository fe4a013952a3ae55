"""Post records: latest poll, filters, flattening to the stored columns."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksift.functions import (account_url, entity_cashtags, entity_hashtags, first_mention_id,
                                first_mention_screen_name, first_url, is_retweet, source_label,
                                status_time, status_url)
from ticksift.operators.ordering import first_by
from ticksift.schemas import TWEET_COLUMNS

# Default end of the collection window.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


# Fields that settle a tie between polls equal in time and counts, so that the
# same row is always chosen: present values before missing ones.
TIE_BREAK = ("text", "truncated", "source", "lang", "possibly_sensitive", "is_quote_status",
             "in_reply_to_status_id", "user.screen_name", "user.description", "user.location")


def latest_order(time_col: str = "polled_at") -> list[Column]:
    """Newest poll first; equal polls by the higher counts, then by ``TIE_BREAK``."""
    return ([F.col(time_col).desc(), F.col("retweet_count").desc_nulls_last(),
             F.col("favorite_count").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in TIE_BREAK])


def arrival_order(time_col: str = "polled_at") -> list[Column]:
    """Earliest poll first (the order a stream delivers them), then by ``TIE_BREAK``."""
    return [F.col(time_col).asc()] + [F.col(c).asc_nulls_last() for c in TIE_BREAK]


def latest_poll(statuses: DataFrame, keys: tuple[str, ...] = ("id",),
                time_col: str = "polled_at") -> DataFrame:
    """One row per post id: its latest poll (ties: more retweets, then more likes)."""
    return first_by(statuses, list(keys), latest_order(time_col))


def filter_language(statuses: DataFrame, lang: str = "en") -> DataFrame:
    """Keep posts whose language is exactly ``lang``; null never matches."""
    return statuses.filter(F.col("lang") == F.lit(lang))


def with_created(statuses: DataFrame, out: str = "created_ts") -> DataFrame:
    """Add the parsed creation time (null when unparseable)."""
    return statuses.withColumn(out, status_time(F.col("created_at")))


def recent_window(created: Column, as_of, days: int | None = 7) -> Column:
    """``as_of - days < created <= as_of``; no lower bound when ``days`` is None.

    ``as_of`` is a timestamp value or a timestamp column (one per round).
    """
    end = as_of if isinstance(as_of, Column) else F.lit(as_of)
    upper = created <= end
    if days is None:
        return upper
    return upper & (created > end - F.expr(f"INTERVAL {int(days)} DAYS"))


def filter_recent(statuses: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 7,
                  created: str = "created_ts") -> DataFrame:
    """Keep posts created in the ``days`` days up to ``as_of``; unparseable times drop."""
    if created not in statuses.columns:
        statuses = with_created(statuses, created)
    return statuses.filter(recent_window(F.col(created), as_of, days))


def drop_retweets(posts: DataFrame, text: str = "text") -> DataFrame:
    """Remove retweets by their text prefix; rows with null text stay."""
    return posts.filter(~is_retweet(F.col(text)))


def flatten_columns(term: Column | None = None) -> list[Column]:
    """The 45 stored columns of a nested post record, in table order."""
    u, e = F.col("user"), F.col("entities")
    cols = {
        "tweet_id": F.col("id"),
        "tweet_id_str": F.col("id_str"),
        "tweet_text_short": F.col("text"),
        "created_at": status_time(F.col("created_at")),
        "derived_url": status_url(u["screen_name"], F.col("id_str")),
        "source": source_label(F.col("source")),
        "truncated": F.col("truncated"),
        "in_reply_to_screen_name": F.col("in_reply_to_screen_name"),
        "in_reply_to_status_id": F.col("in_reply_to_status_id"),
        "in_reply_to_user_id": F.col("in_reply_to_user_id"),
        "is_quote_status": F.col("is_quote_status"),
        "retweet_count": F.col("retweet_count"),
        "tweet_language": F.col("lang"),
        "user_id": u["id"],
        "user_id_str": u["id_str"],
        "name": u["name"],
        "screen_name": u["screen_name"],
        "location": u["location"],
        "derived_account_url": account_url(u["screen_name"]),
        "profile_link": u["url"],
        "user_description": u["description"],
        "protected": u["protected"],
        "verified": u["verified"],
        "followers_count": u["followers_count"],
        "friends_count": u["friends_count"],
        "listed_count": u["listed_count"],
        "favourites_count": u["favourites_count"],
        "statuses_count": u["statuses_count"],
        "date_user_created": status_time(u["created_at"]),
        "user_utc_offset": u["utc_offset"],
        "user_time_zone": u["time_zone"],
        "geo_enabled": u["geo_enabled"],
        "user_lang": u["lang"],
        "contributors_enabled": u["contributors_enabled"],
        "is_translator": u["is_translator"],
        "default_profile": u["default_profile"],
        "default_profile_image": u["default_profile_image"],
        "favorite_count": F.col("favorite_count"),
        "parsed_user_mentions_id": first_mention_id(e),
        "parsed_user_mentions_screen_name": first_mention_screen_name(e),
        "possibly_sensitive": F.col("possibly_sensitive"),
        "url_in_tweet": first_url(e),
        "hashtags": entity_hashtags(e),
        "cashtags": entity_cashtags(e),
        "search_term": term if term is not None else F.lit(None).cast("string"),
    }
    assert list(cols) == TWEET_COLUMNS
    return [c.alias(name) for name, c in cols.items()]


def flatten_status(statuses: DataFrame, term: str | None = None) -> DataFrame:
    """Nested post records to the 45 stored columns; ``term`` fills ``search_term``."""
    return statuses.select(*flatten_columns(F.col(term) if term else None))
