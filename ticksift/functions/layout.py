"""Text forms of the relational export layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text of the export layout, in UTC.
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def bool_text(c: Column) -> Column:
    """'1' for true, '0' for false; null stays null."""
    return c.cast("int").cast("string")


def sensitive_text(c: Column) -> Column:
    """'1', '0', or '' when the optional flag is absent."""
    return F.coalesce(bool_text(c), F.lit(""))


def time_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in the session zone (UTC in every job)."""
    return F.date_format(c, TIME_TEXT)


def float_text(c: Column) -> Column:
    """A double rounded to single precision, as the shortest text that reads back.

    The JVM gives the shortest digits of a float (``4.0E-4``, ``0.1468``);
    this rewrites them in positional form for 1e-4 <= |x| < 1e16 and as
    ``d.ddde-XX`` outside it, the same text Python prints for a float32.
    """
    s = c.cast("float").cast("string")
    sci = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 0) != ""
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int")
    positional = F.regexp_replace(
        F.regexp_replace(s.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    head = F.regexp_extract(s, r"^(-?\d)\.", 1)
    tail = F.regexp_replace(F.regexp_extract(s, r"\.(\d+)E", 1), "0+$", "")
    exp_text = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                        F.lpad(F.abs(exp).cast("string"), 2, "0"))
    scientific = F.concat(head, F.when(tail != "", F.concat(F.lit("."), tail)).otherwise(F.lit("")),
                          F.lit("e"), exp_text)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("nan"))
            .when(c == float("inf"), F.lit("inf"))
            .when(c == float("-inf"), F.lit("-inf"))
            .when(sci & ((exp < -4) | (exp >= 16)), scientific)
            .when(sci, positional)
            .otherwise(s))
