"""Matching posts to search terms and cutting one result page per term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksift.functions import ascii_upper
from ticksift.operators.ordering import first_by


def term_keys(terms: DataFrame) -> DataFrame:
    """Terms keyed by their code without '$', ASCII upper-cased.

    The term list comes from the listing, a bounded dimension; the join below
    is left to the planner, which broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    return terms.select(ascii_upper(F.expr("substring(term, 2)")).alias("_key"),
                        "term", "position")


def match_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per (post, term) where a symbol equals the term ignoring ASCII case.

    A symbol repeated in a post gives one row; symbols that are no term give
    none. All post columns are kept, plus ``term`` and ``position``.
    """
    keys = F.array_distinct(F.transform(F.col("entities.symbols"),
                                        lambda s: ascii_upper(s["text"])))
    exploded = posts.withColumn("_key", F.explode(keys))
    return exploded.join(term_keys(terms), "_key").drop("_key")


def page_order():
    """Newest first; equal times by the larger id."""
    return [F.col("created_ts").desc(), F.col("id").desc()]


def recent_per_term(matches: DataFrame, n: int = 300,
                    group: tuple[str, ...] = ("term",)) -> DataFrame:
    """The ``n`` newest matches per term, with ``rank`` 1 = newest.

    Kept as a plain ``row_number <= n`` filter so that Spark limits each
    term's rows in every partition before the shuffle; a term that appears in
    a large share of posts then sends at most ``n`` rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*page_order())
    return (matches.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n))


def first_per_post(rows: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Each post once, under the term with the smallest position."""
    return first_by(rows, list(keys), [F.col("position").asc(), F.col("term").asc()])


def hits_per_term(terms: DataFrame, page: DataFrame) -> DataFrame:
    """Rows per term in one round's pages; 0 for a term without hits."""
    counts = page.groupBy("term").agg(F.count(F.lit(1)).alias("hits"))
    return (terms.select("term").join(counts, "term", "left")
            .select("term", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))
