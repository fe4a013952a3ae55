"""From the securities listing to ordered search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksift.functions import cashtag_term, hashtag_term
from ticksift.operators.ordering import dense_position
from ticksift.schemas import LISTING

# Security type of the shares whose posts are collected (exact text).
ORDINARY = "ORDINARY FULLY PAID"


def drop_incomplete(listing: DataFrame) -> DataFrame:
    """Drop a row with a null in any column, used or not. '' is not null."""
    return listing.dropna(how="any")


def filter_security_type(listing: DataFrame, value: str = ORDINARY) -> DataFrame:
    """Keep rows whose security type equals ``value`` exactly (case and spaces count)."""
    return listing.filter(F.col("security_type") == F.lit(value))


def reindex(listing: DataFrame) -> DataFrame:
    """Complete ordinary-share rows, numbered 0..n-1 in ``source_row`` order."""
    return dense_position(filter_security_type(drop_incomplete(listing)), "source_row")


def dedupe_companies(rows: DataFrame, key: str = "company_name") -> DataFrame:
    """The first row (smallest ``source_row``) per ``key``; opt-in, off in the term list."""
    return rows.groupBy(key).agg(F.min("source_row").alias("source_row"))


def build_tickers(listing: DataFrame) -> DataFrame:
    """The cleaned ticker list: one row per complete ordinary share, in order.

    Repeated codes stay; other columns are copied unchanged.
    """
    return (reindex(listing)
            .select("position", *LISTING.fieldNames(),
                    hashtag_term("asx_code").alias("hashtags"),
                    cashtag_term("asx_code").alias("cashtags")))


def search_terms(tickers: DataFrame, column: str = "cashtags") -> DataFrame:
    """Distinct search terms, each at its smallest position."""
    return (tickers.groupBy(F.col(column).alias("term"))
            .agg(F.min("position").alias("position")))


def listing_terms(listing: DataFrame) -> DataFrame:
    """Cashtag terms with positions straight from the listing."""
    return search_terms(build_tickers(listing))
