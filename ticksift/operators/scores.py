"""Scoring attempts and the accounts table they update.

``accounts.id_str`` is a three-state flag: null means pending, 'suspended'
means the scoring call failed, anything else is the scored account id. An
account is tried once: only pending rows ever change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksift.functions import epoch_seconds
from ticksift.operators.ordering import first_by
from ticksift.schemas import (ACCOUNT_COLUMNS, SCORE_LEAVES, SCORED_COLUMNS, SUSPENDED,
                              score_column)

_ID = "response.user.user_data.id_str"


def pending(accounts: DataFrame) -> Column:
    return accounts["id_str"].isNull()


def pending_users(accounts: DataFrame) -> DataFrame:
    """Accounts never tried: ``id_str`` is null."""
    return accounts.filter(F.col("id_str").isNull()).select("user_id")


def lookup_accounts(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stored ``id_str`` and state for each account named in the attempts."""
    ids = attempts.select("user_id").distinct()
    acc = accounts.select("user_id", "id_str", F.lit(True).alias("_known"))
    state = (F.when(F.col("_known").isNull(), F.lit("unknown"))
             .when(F.col("id_str").isNull(), F.lit("pending"))
             .when(F.col("id_str") == F.lit(SUSPENDED), F.lit("failed"))
             .otherwise(F.lit("scored")))
    return ids.join(acc, "user_id", "left").select("user_id", "id_str", state.alias("state"))


def successful(attempts: DataFrame) -> DataFrame:
    """Attempts with no error and a response."""
    return attempts.filter(F.col("error").isNull() & F.col("response").isNotNull())


def leaf_columns(kind: str, family: str) -> list[Column]:
    """The seven leaves of one score family, named as the accounts columns."""
    base = f"response.{kind}_scores.{family}"
    return [F.col(f"{base}.{leaf}").alias(score_column(kind, family, leaf))
            for leaf in SCORE_LEAVES]


def score_identity(attempts: DataFrame) -> DataFrame:
    return successful(attempts).select(
        "user_id", "requested_at", F.col("response.user.majority_lang").alias("majority_lang"),
        F.col(_ID).alias("id_str"),
        F.col("response.user.user_data.screen_name").alias("screen_name"))


def score_cap(attempts: DataFrame) -> DataFrame:
    return successful(attempts).select(
        "user_id", "requested_at", F.col("response.cap.english").alias("cap_english"),
        F.col("response.cap.universal").alias("cap_universal"))


def score_family(attempts: DataFrame, kind: str, family: str) -> DataFrame:
    """One score family (``display``/``raw`` x ``english``/``universal``) per attempt."""
    return successful(attempts).select("user_id", "requested_at", *leaf_columns(kind, family))


def score_timestamps(attempts: DataFrame) -> DataFrame:
    """Update time of each attempt as a timestamp and as whole epoch seconds."""
    return attempts.select("user_id", F.col("requested_at").alias("date_updated_iso"),
                           epoch_seconds(F.col("requested_at")).alias("date_updated_unix"))


def scored_values() -> list[Column]:
    """The 35 account columns a successful attempt writes, in table order."""
    cols = [F.col(_ID).alias("id_str"),
            F.col("response.user.user_data.screen_name").alias("screen_name"),
            F.col("response.user.majority_lang").alias("majority_lang"),
            F.col("requested_at").alias("date_updated_iso"),
            epoch_seconds(F.col("requested_at")).alias("date_updated_unix"),
            F.col("response.cap.english").alias("cap_english"),
            F.col("response.cap.universal").alias("cap_universal")]
    for kind in ("display", "raw"):
        for family in ("english", "universal"):
            cols += leaf_columns(kind, family)
    return cols


def earliest_attempt(attempts: DataFrame) -> DataFrame:
    """Each account's earliest attempt; on equal times a row without error first."""
    return first_by(attempts, ["user_id"],
                    [F.col("requested_at").asc(), F.col("error").isNotNull().asc(),
                     F.col(_ID).isNull().asc()])


def attempt_outcome() -> Column:
    """'failed', 'no_result' or 'scored' for one attempt row."""
    return (F.when(F.col("error").isNotNull(), F.lit("failed"))
            .when(F.col("response").isNull() | F.col(_ID).isNull(), F.lit("no_result"))
            .otherwise(F.lit("scored")))


def _updates(chosen: DataFrame) -> DataFrame:
    return chosen.select("user_id", attempt_outcome().alias("_outcome"),
                         *[c.alias("_new_" + n) for c, n in zip(scored_values(), SCORED_COLUMNS)])


def _apply(accounts: DataFrame, chosen: DataFrame, write_failed: bool,
           write_scored: bool) -> DataFrame:
    """Apply one chosen attempt per account to the pending rows only."""
    joined = accounts.select(*ACCOUNT_COLUMNS).join(_updates(chosen), "user_id", "left")
    is_pending = F.col("id_str").isNull()
    scored = is_pending & (F.col("_outcome") == "scored") if write_scored else F.lit(False)
    failed = is_pending & (F.col("_outcome") == "failed") if write_failed else F.lit(False)
    out = []
    for name in ACCOUNT_COLUMNS:
        if name == "id_str":
            out.append(F.when(failed, F.lit(SUSPENDED))
                       .when(scored, F.col("_new_id_str")).otherwise(F.col("id_str")).alias(name))
        elif name in SCORED_COLUMNS:
            out.append(F.when(scored, F.col("_new_" + name)).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def score_accounts(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Apply each pending account's earliest attempt.

    An error marks the account 'suspended' and leaves the rest null; a
    response with an account id writes all 35 score fields; a response without
    one leaves the account pending. Attempts for unknown ids add no row.
    """
    return _apply(accounts, earliest_attempt(attempts), write_failed=True, write_scored=True)


def apply_scores(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Write only successful results: the earliest attempt that has an account id."""
    ok = successful(attempts).filter(F.col(_ID).isNotNull())
    return _apply(accounts, earliest_attempt(ok), write_failed=False, write_scored=True)


def mark_failed(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Mark a pending account 'suspended' when its earliest attempt has an error."""
    return _apply(accounts, earliest_attempt(attempts), write_failed=True, write_scored=False)


def repair_accounts(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Write scored accounts anew that lack a score, or failed although a full result exists.

    A damaged account takes all its fields from its earliest complete attempt, so
    that no row mixes two results. Adds ``repair``: 'repaired', 'damaged' (no
    complete attempt exists) or null. Pending accounts stay as they are.
    """
    scores = [name for name in SCORED_COLUMNS if name.startswith(("cap_", "display_", "raw_"))]
    missing = reduce(lambda a, b: a | b, [F.col(name).isNull() for name in scores])
    damaged = F.coalesce((F.col("id_str") == F.lit(SUSPENDED)) | (F.col("id_str").isNotNull() & missing), F.lit(False))
    results = attempts.filter(F.col("error").isNull()).select(
        "user_id", *[c.alias("_new_" + n) for c, n in zip(scored_values(), SCORED_COLUMNS)])
    complete = results.na.drop(subset=["_new_id_str", *["_new_" + name for name in scores]])
    chosen = first_by(complete, ["user_id"], [F.col("_new_" + name) for name in ("date_updated_iso", "cap_english", *SCORED_COLUMNS)])
    joined = accounts.select(*ACCOUNT_COLUMNS, damaged.alias("_damaged")).join(chosen, "user_id", "left")
    mended = F.col("_damaged") & F.col("_new_id_str").isNotNull()
    columns = [F.when(mended, F.col("_new_" + name)).otherwise(F.col(name)).alias(name) if name in SCORED_COLUMNS else F.col(name)
               for name in ACCOUNT_COLUMNS]
    return joined.select(*columns, F.when(mended, F.lit("repaired")).when(F.col("_damaged"), F.lit("damaged")).alias("repair"))


def skip_scanned(candidates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Candidates whose account exists and is still pending."""
    return (candidates.select("user_id").distinct()
            .join(pending_users(accounts), "user_id", "left_semi"))


def sample_pending(accounts: DataFrame, n: int = 50_000, seed: int = 0) -> DataFrame:
    """Uniform sample without replacement of ``min(n, pending)`` pending accounts.

    Accounts are taken in the order of a hash of the seed and the id, so the
    same seed and input give the same sample. The hash range is cut into 4,096
    parts; their sizes tell which parts the sample reaches, and each of those
    is ranked by itself, so no task sees the whole sample.
    """
    key = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("user_id").cast("string")))
    keyed = (pending_users(accounts).withColumn("_key", key)
             .withColumn("_part", F.coalesce(F.substring("_key", 1, 3), F.lit(""))))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    reached = (keyed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
               .select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
               .filter(F.col("_before") < n))
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_key", "user_id"))
    return (keyed.join(reached, "_part").withColumn("_place", place)
            .filter(F.col("_before") + F.col("_place") <= n).select("user_id"))


def attempt_outcomes(accounts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Outcome counts of one scoring run: skipped, failed, no_result, scored."""
    first = earliest_attempt(attempts).select("user_id", attempt_outcome().alias("_o"))
    acc = accounts.select("user_id", F.col("id_str").isNull().alias("_pending"))
    outcome = F.when(F.coalesce(F.col("_pending"), F.lit(False)), F.col("_o")) \
        .otherwise(F.lit("skipped"))
    return (first.join(acc, "user_id", "left").groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n")))


def attempt_status() -> Column:
    """'error', 'empty', 'no_id', 'partial' or 'ok' for one stored attempt."""
    r = F.col("response")
    parts = [r["cap"], r["display_scores"], r["raw_scores"],
             r["display_scores"]["english"], r["display_scores"]["universal"],
             r["raw_scores"]["english"], r["raw_scores"]["universal"]]
    partial = parts[0].isNull()
    for p in parts[1:]:
        partial = partial | p.isNull()
    return (F.when(F.col("error").isNotNull(), F.lit("error"))
            .when(r.isNull(), F.lit("empty"))
            .when(F.col(_ID).isNull(), F.lit("no_id"))
            .when(partial, F.lit("partial"))
            .otherwise(F.lit("ok")))


def validate_score_attempts(attempts: DataFrame) -> DataFrame:
    """Every attempt with its status."""
    return attempts.select("user_id", "requested_at", attempt_status().alias("status"))
