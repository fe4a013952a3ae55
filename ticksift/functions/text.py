"""Text rules: the retweet prefix, application names, list text, ASCII case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(c: Column) -> Column:
    """Upper-case ASCII letters only, so that non-ASCII text never changes."""
    return F.translate(c, _LOWER, _UPPER)


def is_retweet(text: Column) -> Column:
    """True when the text starts with ``RT @`` ignoring case and accents.

    ``rt @`` and accented forms such as ``ŔŤ @`` count; ``RT@x``, a leading
    space, empty and null text do not. Never null.
    """
    return F.coalesce(F.startswith(F.collate(text, "UNICODE_CI_AI"), F.lit("RT @")),
                      F.lit(False))


def source_label(html: Column) -> Column:
    """Posting application name: the source with every ``<...>`` tag removed."""
    return F.regexp_replace(html, "<[^>]*>", "")


def list_text(arr: Column) -> Column:
    """Render a string list as ``['A', 'B']``, or ``[]`` when empty.

    Items are quoted but not escaped; a null item renders as ``None``. A null
    list stays null.
    """
    items = F.transform(arr, lambda x: F.coalesce(F.concat(F.lit("'"), x, F.lit("'")),
                                                  F.lit("None")))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
