"""Listing jobs: from the securities listing to the ordered search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksift.operators import listing as L
from ticksift.plans.sql import TERMS_CTE
from ticksift.schemas import LISTING
from ticksift.session import run_dir
from ticksift.sources.listing import scan_listing as read_listing
from ticksift.sources.listing import scan_tickers, write_tickers
from ticksift.sources.tables import TableFolder


def scan_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The listing with its declared schema; every code stays text."""
    return read_listing(spark, TableFolder(spark, folder).path("listing"))


def drop_incomplete_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with no null in any of the five columns."""
    return L.drop_incomplete(scan_listing(spark, folder))


def ordinary_shares(spark: SparkSession, folder: str, value: str = L.ORDINARY) -> DataFrame:
    """Listing rows whose security type is exactly the ordinary-share label."""
    return L.filter_security_type(scan_listing(spark, folder), value)


def reindex_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Complete ordinary-share rows numbered from 0 in listing order."""
    return L.reindex(scan_listing(spark, folder)).select("source_row", "position")


def dedupe_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The first complete ordinary-share row per company name (opt-in step)."""
    return (L.dedupe_companies(L.reindex(scan_listing(spark, folder)))
            .select("source_row", "company_name"))


def search_term_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cashtag terms, each at its smallest position."""
    return L.listing_terms(scan_listing(spark, folder))


def build_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned ticker list, also written as CSV under a new run folder."""
    tickers = L.build_tickers(scan_listing(spark, folder)).select(*_TICKER_COLUMNS)
    write_tickers(tickers, run_dir(spark, "build_search_terms") + "/tickers")
    return tickers


def tickers_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker list written as CSV and read back with its declared schema."""
    path = run_dir(spark, "tickers_round_trip") + "/tickers"
    write_tickers(L.build_tickers(scan_listing(spark, folder)), path)
    return scan_tickers(spark, path)


_TICKER_COLUMNS = ["position", *LISTING.fieldNames(), "hashtags", "cashtags"]

SCAN_LISTING_SQL = "SELECT source_row, asx_code, company_name, security_type, isin FROM listing"

DROP_INCOMPLETE_LISTINGS_SQL = """
SELECT source_row, asx_code, company_name, security_type, isin FROM listing
WHERE source_row IS NOT NULL AND asx_code IS NOT NULL AND company_name IS NOT NULL
  AND security_type IS NOT NULL AND isin IS NOT NULL
"""

ORDINARY_SHARES_SQL = """
SELECT source_row, asx_code, company_name, security_type, isin FROM listing
WHERE security_type = 'ORDINARY FULLY PAID'
"""

REINDEX_LISTING_SQL = f"WITH {TERMS_CTE} SELECT source_row, position FROM ordinary"

DEDUPE_COMPANIES_SQL = f"""
WITH {TERMS_CTE}
SELECT min(source_row) AS source_row, company_name FROM ordinary GROUP BY company_name
"""

SEARCH_TERM_LIST_SQL = f"WITH {TERMS_CTE} SELECT term, position FROM terms"

BUILD_SEARCH_TERMS_SQL = f"""
WITH {TERMS_CTE}
SELECT position, source_row, asx_code, company_name, security_type, isin,
       '#' || asx_code AS hashtags, '$' || asx_code AS cashtags
FROM ordinary
"""

TICKERS_ROUND_TRIP_SQL = BUILD_SEARCH_TERMS_SQL
