"""The securities listing and the cleaned ticker list on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksift.schemas import LISTING, TICKERS

# Written for every CSV value so that '' and null can be told apart on read.
_CSV_WRITE = {"header": "true", "escape": '"', "quoteAll": "false",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# An unquoted empty field reads as null, a quoted one ("") as ''.
_CSV_READ = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "\u0000", "emptyValue": ""}


def scan_listing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the listing with its declared schema; codes stay text, order is ``source_row``."""
    reader = spark.read.schema(LISTING)
    if fmt == "csv":
        return reader.options(**_CSV_READ).csv(path)
    return reader.format(fmt).load(path)


def write_tickers(tickers: DataFrame, path: str) -> None:
    """Write the ticker list as one CSV dataset with a header, position first, overwriting."""
    (tickers.select(*TICKERS.fieldNames())
     .write.mode("overwrite").options(**_CSV_WRITE).csv(path))


def scan_tickers(spark: SparkSession, path: str) -> DataFrame:
    """Read a ticker list written by :func:`write_tickers` with its declared schema."""
    return spark.read.schema(TICKERS).options(**_CSV_READ).csv(path)
