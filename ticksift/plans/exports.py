"""Export jobs: the stored tables in the original all-text layout, as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticksift.operators.export import EMPTY_WHEN_ABSENT, accounts_text_layout, tweets_text_layout
from ticksift.schemas import ACCOUNT_FIELDS, TWEET_FIELDS
from ticksift.session import run_dir, use_utc
from ticksift.sources.tables import TableFolder

# Keeps '' and null apart in the written CSV.
_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_CSV).csv(path)


def export_reference_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets in the all-text layout, also written as CSV with a header."""
    use_utc(spark)
    out = tweets_text_layout(TableFolder(spark, folder).tweets)
    write_csv(out, run_dir(spark, "export_reference_layout") + "/tweets")
    return out


def export_accounts_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts in the all-text layout, also written as CSV with a header."""
    use_utc(spark)
    out = accounts_text_layout(TableFolder(spark, folder).accounts)
    write_csv(out, run_dir(spark, "export_accounts_layout") + "/accounts")
    return out


# ------------------------------------------------------------ result SQL

def _duck_text(name: str, dtype, floats: bool) -> str:
    kind = dtype.typeName()
    if kind == "boolean":
        return f"CASE WHEN {name} THEN '1' WHEN NOT {name} THEN '0' END"
    if kind == "timestamp":
        return f"strftime(timezone('UTC', {name}), '%Y-%m-%d %H:%M:%S')"
    if kind == "array":
        items = f"list_transform({name}, lambda x: coalesce('''' || x || '''', 'None'))"
        return f"'[' || coalesce(array_to_string({items}, ', '), '') || ']'"
    if kind == "double" and floats:
        return f"CAST(CAST({name} AS FLOAT) AS VARCHAR)"
    return f"CAST({name} AS VARCHAR)"


def _layout_sql(fields, table: str, floats: bool) -> str:
    cols = []
    for name, dtype in fields:
        expr = _duck_text(name, dtype, floats)
        if name in EMPTY_WHEN_ABSENT and not floats:
            expr = f"coalesce({expr}, '')"
        cols.append(f"{expr} AS {name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


EXPORT_REFERENCE_LAYOUT_SQL = _layout_sql(TWEET_FIELDS, "tweets", floats=False)
EXPORT_ACCOUNTS_LAYOUT_SQL = _layout_sql(ACCOUNT_FIELDS, "accounts", floats=True)
