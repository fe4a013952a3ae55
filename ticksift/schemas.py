"""Explicit schemas for every table the jobs read or write.

Nothing is inferred: ids stay exact 64-bit integers, listing codes such as
``1E5`` or ``NAN`` stay text, and nested post and score records keep their
structure until a job flattens them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                     T.DoubleType(), T.TimestampType())


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Securities listing, one row per security in sheet order.
LISTING = _struct([
    ("source_row", L), ("asx_code", S), ("company_name", S), ("security_type", S), ("isin", S),
])

# Cleaned ticker list: the listing rows plus their position and search terms.
TICKERS = _struct([
    ("position", L), ("source_row", L), ("asx_code", S), ("company_name", S),
    ("security_type", S), ("isin", S), ("hashtags", S), ("cashtags", S),
])

STATUS_USER = _struct([
    ("id", L), ("id_str", S), ("name", S), ("screen_name", S), ("location", S), ("url", S),
    ("description", S), ("protected", B), ("verified", B), ("followers_count", L),
    ("friends_count", L), ("listed_count", L), ("favourites_count", L), ("statuses_count", L),
    ("created_at", S), ("utc_offset", I), ("time_zone", S), ("geo_enabled", B), ("lang", S),
    ("contributors_enabled", B), ("is_translator", B), ("default_profile", B),
    ("default_profile_image", B),
])

ENTITIES = _struct([
    ("hashtags", T.ArrayType(_struct([("text", S)]))),
    ("symbols", T.ArrayType(_struct([("text", S)]))),
    ("user_mentions", T.ArrayType(_struct([("id", L), ("screen_name", S)]))),
    ("urls", T.ArrayType(_struct([("expanded_url", S)]))),
])

# One post record as the search service returns it.
STATUS = _struct([
    ("id", L), ("id_str", S), ("text", S), ("created_at", S), ("source", S), ("truncated", B),
    ("in_reply_to_screen_name", S), ("in_reply_to_status_id", L), ("in_reply_to_user_id", L),
    ("is_quote_status", B), ("retweet_count", L), ("favorite_count", L), ("lang", S),
    ("possibly_sensitive", B), ("user", STATUS_USER), ("entities", ENTITIES),
])

# The archive: one post record per poll, with the time it was fetched.
POLLED_STATUS = T.StructType(STATUS.fields + [T.StructField("polled_at", TS, True)])

# What recorded searches returned: one row per post, or one without a post.
SEARCH_RESULTS = _struct([
    ("result_id", L), ("round", L), ("search_term", S), ("searched_at", TS), ("tries", L), ("error", S),
    ("post", STATUS),
])

# Raw lines received from the live search feed.
FEED_LINES = _struct([("line_id", L), ("received_at", TS), ("line", S)])

# The seven leaves of every score family, in response order.
SCORE_LEAVES = ("astroturf", "fake_follower", "financial", "other", "overall",
                "self_declared", "spammer")
LEAVES = _struct([(leaf, D) for leaf in SCORE_LEAVES])

SCORE_RESPONSE = _struct([
    ("user", _struct([("majority_lang", S),
                      ("user_data", _struct([("id_str", S), ("screen_name", S)]))])),
    ("cap", _struct([("english", D), ("universal", D)])),
    ("display_scores", _struct([("english", LEAVES), ("universal", LEAVES)])),
    ("raw_scores", _struct([("english", LEAVES), ("universal", LEAVES)])),
])

# One stored call to the scoring service.
SCORE_ATTEMPT = _struct([
    ("user_id", L), ("requested_at", TS), ("error", S), ("response", SCORE_RESPONSE),
])

# Stored posts, 45 columns in table order.
TWEET_FIELDS = [
    ("tweet_id", L), ("tweet_id_str", S), ("tweet_text_short", S), ("created_at", TS),
    ("derived_url", S), ("source", S), ("truncated", B), ("in_reply_to_screen_name", S),
    ("in_reply_to_status_id", L), ("in_reply_to_user_id", L), ("is_quote_status", B),
    ("retweet_count", L), ("tweet_language", S), ("user_id", L), ("user_id_str", S),
    ("name", S), ("screen_name", S), ("location", S), ("derived_account_url", S),
    ("profile_link", S), ("user_description", S), ("protected", B), ("verified", B),
    ("followers_count", L), ("friends_count", L), ("listed_count", L),
    ("favourites_count", L), ("statuses_count", L), ("date_user_created", TS),
    ("user_utc_offset", I), ("user_time_zone", S), ("geo_enabled", B), ("user_lang", S),
    ("contributors_enabled", B), ("is_translator", B), ("default_profile", B),
    ("default_profile_image", B), ("favorite_count", L), ("parsed_user_mentions_id", L),
    ("parsed_user_mentions_screen_name", S), ("possibly_sensitive", B), ("url_in_tweet", S),
    ("hashtags", T.ArrayType(S)), ("cashtags", T.ArrayType(S)), ("search_term", S),
]
TWEETS = _struct(TWEET_FIELDS)
TWEET_COLUMNS = [n for n, _ in TWEET_FIELDS]

# Column-name forms of the score families and leaves.
FAMILY_NAMES = {"english": "eng", "universal": "universal"}
LEAF_NAMES = {"fake_follower": "fakefollower", "self_declared": "selfdeclared"}


def score_column(kind: str, family: str, leaf: str) -> str:
    """Accounts column holding one score leaf, e.g. ``raw_eng_selfdeclared``."""
    return f"{kind}_{FAMILY_NAMES[family]}_{LEAF_NAMES.get(leaf, leaf)}"


SCORE_COLUMNS = [score_column(kind, fam, leaf)
                 for kind in ("display", "raw")
                 for fam in ("english", "universal")
                 for leaf in SCORE_LEAVES]

# Stored accounts, 37 columns in table order.
ACCOUNT_FIELDS = ([("user_id", L), ("id_str", S), ("screen_name", S), ("majority_lang", S),
                   ("date_updated_iso", TS), ("date_updated_unix", L),
                   ("cap_english", D), ("cap_universal", D)]
                  + [(c, D) for c in SCORE_COLUMNS] + [("botolite_bs", D)])
ACCOUNTS = _struct(ACCOUNT_FIELDS)
ACCOUNT_COLUMNS = [n for n, _ in ACCOUNT_FIELDS]

# The 35 columns a successful scoring call writes.
SCORED_COLUMNS = ACCOUNT_COLUMNS[1:-1]

# Marker stored in ``accounts.id_str`` when scoring an account failed.
SUSPENDED = "suspended"

TABLE_SCHEMAS = {
    "listing": LISTING,
    "statuses": POLLED_STATUS,
    "feed_lines": FEED_LINES,
    "tweets": TWEETS,
    "accounts": ACCOUNTS,
    "score_attempts": SCORE_ATTEMPT,
    "search_results": SEARCH_RESULTS,
}
