"""Shared fragments of the result SQL (DuckDB dialect) kept beside the jobs.

Each job module states what its query returns as one SQL text over views
named after the tables; the tests run that text in DuckDB and compare.
"""

from ticksift.operators.validate import checked_columns

LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(expr: str) -> str:
    return f"translate({expr}, '{LOWER}', '{UPPER}')"


def status_time(expr: str) -> str:
    """The two accepted post time forms, as a UTC timestamp."""
    return (f"coalesce(try_strptime(substr({expr}, 5), '%b %d %H:%M:%S %z %Y'), "
            f"timezone('UTC', try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%gZ')))")


def is_retweet(expr: str) -> str:
    return f"coalesce(lower(strip_accents({expr})) LIKE 'rt @%', false)"


# Complete ordinary-share rows with their positions, and the cashtag terms.
TERMS_CTE = """
ordinary AS (
  SELECT *, row_number() OVER (ORDER BY source_row) - 1 AS position
  FROM listing
  WHERE source_row IS NOT NULL AND asx_code IS NOT NULL AND company_name IS NOT NULL
    AND security_type IS NOT NULL AND isin IS NOT NULL
    AND security_type = 'ORDINARY FULLY PAID'),
terms AS (SELECT '$' || asx_code AS term, min(position) AS position FROM ordinary GROUP BY 1)
"""

def _tie_break() -> str:
    from ticksift.operators.posts import TIE_BREAK
    return ", ".join(f"{c.replace('user.', 'statuses.\"user\".')} ASC NULLS LAST" for c in TIE_BREAK)


# Order of a post's polls, latest first.
LATEST_ORDER = ("polled_at DESC, retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, "
                + _tie_break())

# Order in which a stream delivers a post's polls.
ARRIVAL_ORDER = "polled_at ASC, " + _tie_break()

# Each post at its latest poll.
LATEST_CTE = f"""
latest AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_ORDER}) = 1)
"""

# Post and term pairs over the latest polls.
MATCHES_CTE = f"""
keys AS (SELECT {ascii_upper("substr(term, 2)")} AS k, term, position FROM terms),
syms AS (
  SELECT DISTINCT id, {ascii_upper("s.text")} AS k
  FROM (SELECT id, unnest(entities.symbols) AS s FROM latest)),
matches AS (SELECT syms.id, keys.term, keys.position FROM syms JOIN keys USING (k))
"""


def list_text(expr: str) -> str:
    items = f"list_transform(coalesce({expr}, []), lambda x: coalesce('''' || x || '''', 'None'))"
    return f"'[' || coalesce(array_to_string({items}, ', '), '') || ']'"


def flat_sql(a: str, term: str) -> str:
    """The 45 stored columns of a post record aliased ``a`` (DuckDB)."""
    u = f'{a}."user"'

    def same(*names):
        return [f"{a}.{n} AS {n}" for n in names]

    def user(*names):
        return [f"{u}.{n} AS {n}" for n in names]

    cols = [f"{a}.id AS tweet_id",
        f"{a}.id_str AS tweet_id_str", f"{a}.text AS tweet_text_short",
        f"{status_time(a + '.created_at')} AS created_at",
        f"'https://www.twitter.com/' || {u}.screen_name || '/status/' || {a}.id_str AS derived_url",
        f"regexp_replace({a}.source, '<[^>]*>', '', 'g') AS source"]
    cols += same("truncated", "in_reply_to_screen_name", "in_reply_to_status_id",
                 "in_reply_to_user_id", "is_quote_status", "retweet_count")
    cols += [f"{a}.lang AS tweet_language", f"{u}.id AS user_id", f"{u}.id_str AS user_id_str"]
    cols += user("name", "screen_name", "location")
    cols += [f"'https://www.twitter.com/' || {u}.screen_name AS derived_account_url",
             f"{u}.url AS profile_link", f"{u}.description AS user_description"]
    cols += user("protected", "verified", "followers_count", "friends_count", "listed_count",
                 "favourites_count", "statuses_count")
    cols += [f"{status_time(u + '.created_at')} AS date_user_created",
             f"{u}.utc_offset AS user_utc_offset", f"{u}.time_zone AS user_time_zone",
             f"{u}.geo_enabled AS geo_enabled", f"{u}.lang AS user_lang"]
    cols += user("contributors_enabled", "is_translator", "default_profile", "default_profile_image")
    cols += [f"{a}.favorite_count AS favorite_count",
             f"{a}.entities.user_mentions[1].id AS parsed_user_mentions_id",
             f"{a}.entities.user_mentions[1].screen_name AS parsed_user_mentions_screen_name",
             f"{a}.possibly_sensitive AS possibly_sensitive",
             f"{a}.entities.urls[1].expanded_url AS url_in_tweet",
             f"coalesce(list_transform({a}.entities.hashtags, lambda h: h.text), []) AS hashtags",
             f"coalesce(list_transform({a}.entities.symbols, lambda s: s.text), []) AS cashtags",
             f"{term} AS search_term"]
    return ", ".join(cols)


def reason_sql() -> str:
    """The reject reason of a flattened row, as in the batch check."""
    parts = ["WHEN tweet_id IS NULL THEN 'null_key'"]
    for name in checked_columns():
        expr = list_text(name) if name in ("hashtags", "cashtags") else name
        parts.append(f"WHEN length({expr}) > 255 THEN 'too_long:{name}'")
    return "CASE " + " ".join(parts) + " END"


# One page per term at the default as_of and n.
PAGES_CTE = f"""
{TERMS_CTE}, {LATEST_CTE}, {MATCHES_CTE},
page AS (
  SELECT m.id, m.term, m.position, l.text,
         row_number() OVER (PARTITION BY m.term ORDER BY {status_time('l.created_at')} DESC, m.id DESC) AS rank
  FROM matches m JOIN latest l USING (id)
  WHERE l.lang = 'en'
    AND {status_time('l.created_at')} <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
    AND {status_time('l.created_at')} > TIMESTAMPTZ '2024-01-24 00:00:00+00'
  QUALIFY rank <= 300)
"""
