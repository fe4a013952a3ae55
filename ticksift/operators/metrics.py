"""Counts over the stored tables, each one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksift.operators.merge import new_authors
from ticksift.schemas import SUSPENDED


def count_tweets(tweets: DataFrame) -> DataFrame:
    return tweets.agg(F.count("tweet_id").alias("n"))


def count_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.agg(F.count("user_id").alias("n"))


def scan_progress(accounts: DataFrame) -> DataFrame:
    """Accounts tried (scored or failed) against all accounts, in one pass."""
    return accounts.agg(
        F.count("id_str").alias("tried"), F.count("user_id").alias("total"),
        F.count(F.when(F.col("id_str") == F.lit(SUSPENDED), 1)).alias("suspended"))


def count_new_authors(accounts: DataFrame, tweets: DataFrame) -> DataFrame:
    """How many pending rows registering the tweets' authors would add."""
    return new_authors(accounts, tweets).agg(F.count(F.lit(1)).alias("n"))
