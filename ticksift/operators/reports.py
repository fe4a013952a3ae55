"""Reports over the stored and archived posts.

Every report aggregates before it joins or ranks: a term carried by a large
share of posts, or an account posting a tenth of them, reaches the shuffle as
one partial result per input partition rather than as all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksift.functions import ascii_upper, utc_day
from ticksift.operators.ordering import nulls_low
from ticksift.operators.search import term_keys
from ticksift.schemas import SUSPENDED

# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def daily_posts_per_term(tweets: DataFrame) -> DataFrame:
    """Stored posts and distinct authors per search term and UTC day."""
    rows = tweets.filter(F.col("created_at").isNotNull() & F.col("search_term").isNotNull())
    return (rows.groupBy("search_term", utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors")))


def bot_share_per_term(tweets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posts per term by the scoring state of their authors, and the mean ``cap_english``.

    Posts are first counted per (term, author), so the join with accounts
    sees each author once per term however many posts it wrote.
    """
    per_author = tweets.groupBy("search_term", "user_id").agg(F.count(F.lit(1)).alias("n"))
    acc = accounts.select("user_id", "id_str", "cap_english")
    j = per_author.join(acc, "user_id", "left")
    state = (F.when(F.col("id_str") == F.lit(SUSPENDED), F.lit("failed"))
             .when(F.col("id_str").isNotNull(), F.lit("scored")).otherwise(F.lit("pending")))
    j = j.withColumn("_state", state)

    def posts_in(s):
        return F.sum(F.when(F.col("_state") == s, F.col("n")).otherwise(0)).cast("bigint")

    with_cap = F.col("cap_english").isNotNull()
    return (j.groupBy("search_term")
            .agg(F.sum("n").cast("bigint").alias("posts"), posts_in("scored").alias("scored_posts"),
                 posts_in("failed").alias("failed_posts"), posts_in("pending").alias("pending_posts"),
                 (F.sum(F.when(with_cap, F.col("cap_english") * F.col("n")))
                  / F.sum(F.when(with_cap, F.col("n")))).alias("mean_cap_english")))


def top_authors_per_term(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active authors per term (ties by smaller user id)."""
    counts = (tweets.filter(F.col("user_id").isNotNull())
              .groupBy("search_term", "user_id").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("search_term").orderBy(F.col("posts").desc(), F.col("user_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("search_term", F.col("rank").cast("int"), "user_id", "posts"))


def carried_terms(tweets: DataFrame, terms: DataFrame) -> DataFrame:
    """(tweet_id, term) for every listed term a stored post carries in its cashtags; repeated posts repeat."""
    keys = F.array_distinct(F.transform(F.col("cashtags"), ascii_upper))
    return (tweets.select("tweet_id", F.explode(keys).alias("_key"))
            .join(term_keys(terms), "_key").select("tweet_id", "term"))


def co_mentioned_terms(tweets: DataFrame, terms: DataFrame) -> DataFrame:
    """Pairs of listed terms carried together by stored posts, with their post counts.

    A post's pairs are built inside its own row from its sorted term list, so
    the work per post is bounded by its own cashtags; the pair counts are
    then summed with a map-side partial aggregation.
    """
    per_post = (carried_terms(tweets, terms).groupBy("tweet_id")
                .agg(F.array_sort(F.collect_set("term")).alias("ts")))
    pairs = F.expr("flatten(transform(ts, (a, i) -> transform(slice(ts, i + 2, size(ts)), "
                   "b -> named_struct('term_a', a, 'term_b', b))))")
    return (per_post.select(F.explode(pairs).alias("p"))
            .groupBy("p.term_a", "p.term_b").agg(F.count(F.lit(1)).alias("posts")))


def approx_authors_per_term(matches: DataFrame) -> DataFrame:
    """Approximate distinct authors per term from (post, term) pairs with ``user_id``."""
    return (matches.groupBy("term")
            .agg(F.approx_count_distinct("user_id", SKETCH_RSD).alias("authors")))


def approx_daily_active_authors(statuses: DataFrame) -> DataFrame:
    """Approximate distinct posting authors per UTC day of polling."""
    return (statuses.groupBy(utc_day(F.col("polled_at")).alias("day"))
            .agg(F.approx_count_distinct("user.id", SKETCH_RSD).alias("authors")))


def approx_quantiles(df: DataFrame, column: str, qs=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a column, one row per requested ``q``."""
    probs = F.array(*[F.lit(float(q)) for q in qs])
    values = df.filter(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, probs, accuracy).alias("v"))
    return values.select(F.posexplode(F.arrays_zip(probs.alias("q"), F.col("v"))).alias("i", "z")) \
        .select(F.col("z.q").alias("q"), F.col("z.v").alias("value"))


def engagement_growth(statuses: DataFrame) -> DataFrame:
    """Retweet and like growth between each post's first and last poll."""
    order = F.struct("polled_at", nulls_low(F.col("retweet_count")).alias("_r"),
                     nulls_low(F.col("favorite_count")).alias("_f"),
                     F.col("retweet_count"), F.col("favorite_count"))
    g = statuses.groupBy("id").agg(F.min(order).alias("f"), F.max(order).alias("l"))
    return (g.filter(F.col("f.polled_at") != F.col("l.polled_at"))
            .select("id", F.col("f.polled_at").alias("first_polled_at"),
                    F.col("l.polled_at").alias("last_polled_at"),
                    (F.col("l.retweet_count") - F.col("f.retweet_count")).alias("retweet_delta"),
                    (F.col("l.favorite_count") - F.col("f.favorite_count")).alias("favorite_delta")))


PROFILE_FIELDS = ("screen_name", "followers_count", "friends_count", "statuses_count",
                  "verified", "default_profile_image")


def latest_author_profiles(statuses: DataFrame) -> DataFrame:
    """Each author's profile from its latest post row, plus its distinct post count."""
    u = F.col("user")
    latest = F.struct(F.col("polled_at").alias("_p"), nulls_low(u["statuses_count"]).alias("_s"),
                      F.col("id").alias("_i"), *[u[f].alias(f) for f in PROFILE_FIELDS])
    return (statuses.filter(u["id"].isNotNull()).groupBy(u["id"].alias("user_id"))
            .agg(F.max(latest).alias("m"), F.count_distinct("id").alias("posts"))
            .select("user_id", *[F.col(f"m.{f}").alias(f) for f in PROFILE_FIELDS], "posts"))
