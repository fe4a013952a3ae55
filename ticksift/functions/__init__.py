"""Column helpers built only from native Spark SQL functions."""
from ticksift.functions.layout import bool_text, float_text, sensitive_text, time_text
from ticksift.functions.text import ascii_upper, is_retweet, list_text, source_label
from ticksift.functions.times import epoch_seconds, status_time, utc_day
from ticksift.functions.urls import account_url, cashtag_term, hashtag_term, status_url

__all__ = [
    "account_url", "ascii_upper", "bool_text", "cashtag_term",
    "epoch_seconds",
    "float_text", "hashtag_term", "is_retweet", "list_text",
    "sensitive_text", "source_label", "status_time", "status_url", "time_text", "utc_day",
]
