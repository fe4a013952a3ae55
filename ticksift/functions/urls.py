"""Search terms and links derived from codes, screen names and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base of every post and account link.
SITE = "https://www.twitter.com/"


def hashtag_term(code: Column | str) -> Column:
    """``#CODE``; the code stays text."""
    return F.concat(F.lit("#"), F.col(code) if isinstance(code, str) else code)


def cashtag_term(code: Column | str) -> Column:
    """``$CODE``; the code stays text."""
    return F.concat(F.lit("$"), F.col(code) if isinstance(code, str) else code)


def status_url(screen_name: Column, id_str: Column) -> Column:
    """Link to a post; null when either part is null."""
    return F.concat(F.lit(SITE), screen_name, F.lit("/status/"), id_str)


def account_url(screen_name: Column) -> Column:
    """Link to an account; null when the screen name is null."""
    return F.concat(F.lit(SITE), screen_name)
