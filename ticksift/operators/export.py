"""The all-text layout of the original relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksift.functions import bool_text, float_text, list_text, time_text
from ticksift.schemas import ACCOUNT_FIELDS, TWEET_FIELDS

# Optional post fields the original table stores as '' when absent.
EMPTY_WHEN_ABSENT = ("parsed_user_mentions_id", "parsed_user_mentions_screen_name",
                     "possibly_sensitive", "url_in_tweet")


def _text(name: str, dtype: T.DataType, floats: bool = False):
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        out = bool_text(c)
    elif isinstance(dtype, T.TimestampType):
        out = time_text(c)
    elif isinstance(dtype, T.ArrayType):
        out = list_text(c)
    elif isinstance(dtype, T.DoubleType) and floats:
        out = float_text(c)
    else:
        out = c.cast("string")
    return out


def tweets_text_layout(tweets: DataFrame) -> DataFrame:
    """All 45 tweet columns as text: '1'/'0', UTC times, list text, '' for absent optionals."""
    cols = []
    for name, dtype in TWEET_FIELDS:
        c = _text(name, dtype)
        if name in EMPTY_WHEN_ABSENT:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(name))
    return tweets.select(*cols)


def accounts_text_layout(accounts: DataFrame) -> DataFrame:
    """All 37 account columns as text; scores in single precision, shortest form.

    The score columns are formatted through one lambda over an array of them,
    so the formatting expression is generated once rather than per column.
    """
    doubles = [n for n, t in ACCOUNT_FIELDS if isinstance(t, T.DoubleType)]
    texts = F.transform(F.array(*[F.col(n) for n in doubles]), float_text)
    staged = accounts.withColumn("_scores", texts)
    cols = [F.col("_scores")[doubles.index(n)].alias(n) if n in doubles
            else _text(n, t).alias(n) for n, t in ACCOUNT_FIELDS]
    return staged.select(*cols)
