"""Account jobs: apply stored scoring results to pending accounts.

Every job that changes accounts writes a new snapshot folder rather than
updating the table in place, and keeps the attempts it applied, error texts
included, as a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksift.operators import metrics as M
from ticksift.operators import scores as SC
from ticksift.schemas import ACCOUNTS, SCORE_LEAVES, SCORED_COLUMNS, score_column
from ticksift.session import run_dir, use_utc
from ticksift.sources.store import SnapshotStore
from ticksift.sources.tables import TableFolder


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    use_utc(spark)
    return TableFolder(spark, folder)


def pending_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return SC.pending_users(_tables(spark, folder).accounts)


def lookup_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return SC.lookup_accounts(t.score_attempts, t.accounts)


def score_identity(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_identity(_tables(spark, folder).score_attempts)


def score_cap(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_cap(_tables(spark, folder).score_attempts)


def score_display_english(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_family(_tables(spark, folder).score_attempts, "display", "english")


def score_display_universal(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_family(_tables(spark, folder).score_attempts, "display", "universal")


def score_raw_english(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_family(_tables(spark, folder).score_attempts, "raw", "english")


def score_raw_universal(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_family(_tables(spark, folder).score_attempts, "raw", "universal")


def score_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_timestamps(_tables(spark, folder).score_attempts)


def skip_scanned(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return SC.skip_scanned(t.score_attempts, t.accounts)


def apply_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return SC.apply_scores(t.accounts, t.score_attempts)


def mark_failed(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return SC.mark_failed(t.accounts, t.score_attempts)


def run_score_accounts(spark: SparkSession, accounts: DataFrame, attempts: DataFrame,
                       out: str, version: int = 1) -> str:
    """Write the scored accounts snapshot and the applied attempts under ``out``."""
    store = SnapshotStore(spark, out)
    chosen = SC.earliest_attempt(attempts).join(SC.pending_users(accounts), "user_id", "left_semi")
    store.write(chosen.withColumn("outcome", SC.attempt_outcome()), "applied_attempts", version)
    return store.write(SC.score_accounts(accounts, attempts), "accounts", version)


def score_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table after applying each pending account's earliest attempt."""
    t = _tables(spark, folder)
    path = run_score_accounts(spark, t.accounts, t.score_attempts,
                              run_dir(spark, "score_accounts"))
    return spark.read.schema(ACCOUNTS).parquet(path)


def sample_pending(spark: SparkSession, folder: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    return SC.sample_pending(_tables(spark, folder).accounts, n, seed)


def attempt_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return SC.attempt_outcomes(t.accounts, t.score_attempts)


def validate_score_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every stored attempt; unusable ones go to a quarantine table."""
    checked = SC.validate_score_attempts(_tables(spark, folder).score_attempts)
    quarantine = run_dir(spark, "validate_score_attempts") + "/quarantine"
    checked.filter(~F.col("status").isin("ok", "error")).write.mode("overwrite").parquet(quarantine)
    return checked


def run_incremental_scoring(spark: SparkSession, accounts: DataFrame, attempts: DataFrame,
                            out: str, n: int = 50_000, seed: int = 42,
                            max_runs: int | None = None) -> DataFrame:
    """Resumable backfill: runs of up to ``n`` random pending accounts with an attempt.

    Run ``k`` reads the snapshot of run ``k-1``, samples among accounts that
    are pending, have an attempt and were never taken, applies their earliest
    attempts, and writes snapshot ``k`` plus the ids it took. Finished runs
    are recorded, so a stopped backfill resumes from the last snapshot; the
    final table equals scoring all pending accounts at once.
    """
    store = SnapshotStore(spark, out)
    done = store.last_done()
    run = 0 if done is None else done + 1
    has_attempt = attempts.select("user_id").distinct()
    runs = 0
    while max_runs is None or runs < max_runs:
        current = accounts if run == 0 else store.read("accounts", run - 1, ACCOUNTS)
        taken = store.read_parts("taken", ACCOUNTS.__class__([ACCOUNTS["user_id"]]), upto=run)
        candidates = (current.join(has_attempt, "user_id", "left_semi")
                      .join(taken, "user_id", "left_anti"))
        batch = SC.sample_pending(candidates, n, seed + run)
        path = store.append_part(batch, "taken", run)
        picked = spark.read.parquet(path)
        if picked.isEmpty():
            break
        chosen = attempts.join(picked, "user_id", "left_semi")
        store.write(SC.score_accounts(current, chosen), "accounts", run)
        store.mark_done(run, "scoring run")
        run += 1
        runs += 1
    last = store.last_done()
    return accounts if last is None else store.read("accounts", last, ACCOUNTS)


def incremental_scoring(spark: SparkSession, folder: str, n: int = 50_000) -> DataFrame:
    t = _tables(spark, folder)
    return run_incremental_scoring(spark, t.accounts, t.score_attempts,
                                   run_dir(spark, "incremental_scoring"), n)


def repair_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Mend half-written and wrongly failed accounts: the new snapshot, and a list of those to score again."""
    t = _tables(spark, folder)
    store = SnapshotStore(spark, run_dir(spark, "repair_accounts"))
    mended = spark.read.parquet(store.write(SC.repair_accounts(t.accounts, t.score_attempts), "accounts", 0))
    store.write(mended.filter("repair = 'damaged'").select("user_id"), "to_score_again", 0)
    return mended


def count_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return M.count_accounts(_tables(spark, folder).accounts)


def scan_progress(spark: SparkSession, folder: str) -> DataFrame:
    return M.scan_progress(_tables(spark, folder).accounts)


# ------------------------------------------------------------ result SQL

_ID = 'r."user".user_data.id_str'


def _source(col: str) -> str:
    """DuckDB expression of the attempt field a scored column takes."""
    fixed = {"id_str": _ID, "screen_name": 'r."user".user_data.screen_name',
             "majority_lang": 'r."user".majority_lang', "date_updated_iso": "f_at",
             "date_updated_unix": "CAST(floor(epoch_us(f_at) / 1000000) AS BIGINT)",
             "cap_english": "r.cap.english", "cap_universal": "r.cap.universal"}
    if col in fixed:
        return fixed[col]
    for kind in ("display", "raw"):
        for family in ("english", "universal"):
            for leaf in SCORE_LEAVES:
                if score_column(kind, family, leaf) == col:
                    return f"r.{kind}_scores.{family}.{leaf}"
    raise KeyError(col)


_EARLIEST = """
SELECT user_id, requested_at AS f_at, error AS f_error, response AS r FROM score_attempts {where}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at,
        error IS NOT NULL, response."user".user_data.id_str IS NULL) = 1
"""


def _apply_sql(where: str, failed: bool, scored: bool) -> str:
    fail = "a.id_str IS NULL AND f.user_id IS NOT NULL AND f_error IS NOT NULL" if failed else "false"
    ok = (f"a.id_str IS NULL AND f.user_id IS NOT NULL AND f_error IS NULL AND r IS NOT NULL "
          f"AND {_ID} IS NOT NULL") if scored else "false"
    cols = ["a.user_id"]
    for name in ACCOUNTS.fieldNames()[1:]:
        if name == "id_str":
            cols.append(f"CASE WHEN {fail} THEN 'suspended' WHEN {ok} THEN {_ID} ELSE a.id_str END AS id_str")
        elif name in SCORED_COLUMNS:
            cols.append(f"CASE WHEN {ok} THEN {_source(name)} ELSE a.{name} END AS {name}")
        else:
            cols.append(f"a.{name}")
    return (f"WITH f AS ({_EARLIEST.format(where=where)}) SELECT {', '.join(cols)} "
            f"FROM accounts a LEFT JOIN f ON a.user_id = f.user_id")


SCORE_ACCOUNTS_SQL = _apply_sql("", failed=True, scored=True)
INCREMENTAL_SCORING_SQL = SCORE_ACCOUNTS_SQL
APPLY_SCORES_SQL = _apply_sql(
    'WHERE error IS NULL AND response IS NOT NULL AND response."user".user_data.id_str IS NOT NULL',
    failed=False, scored=True)
MARK_FAILED_SQL = _apply_sql("", failed=True, scored=False)

_SCORES = [name for name in SCORED_COLUMNS if name.startswith(("cap_", "display_", "raw_"))]
_DAMAGED = f"coalesce(a.id_str = 'suspended' OR (a.id_str IS NOT NULL AND ({' OR '.join(f'a.{c} IS NULL' for c in _SCORES)})), false)"
REPAIR_ACCOUNTS_SQL = f"""
WITH f AS (SELECT * FROM (SELECT user_id, requested_at AS f_at, error, response AS r FROM score_attempts)
           WHERE error IS NULL AND {_ID} IS NOT NULL AND {' AND '.join(f'{_source(c)} IS NOT NULL' for c in _SCORES)}
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY f_at, r.cap.english) = 1)
SELECT a.user_id,
  {', '.join(f'CASE WHEN {_DAMAGED} AND f.user_id IS NOT NULL THEN {_source(c)} ELSE a.{c} END AS {c}' for c in SCORED_COLUMNS)},
  a.botolite_bs, CASE WHEN {_DAMAGED} THEN if(f.user_id IS NULL, 'damaged', 'repaired') END AS repair
FROM accounts a LEFT JOIN f USING (user_id)
"""

PENDING_ACCOUNTS_SQL = "SELECT user_id FROM accounts WHERE id_str IS NULL"

LOOKUP_ACCOUNTS_SQL = """
SELECT s.user_id, a.id_str,
       CASE WHEN a.user_id IS NULL THEN 'unknown' WHEN a.id_str IS NULL THEN 'pending'
            WHEN a.id_str = 'suspended' THEN 'failed' ELSE 'scored' END AS state
FROM (SELECT DISTINCT user_id FROM score_attempts) s LEFT JOIN accounts a USING (user_id)
"""

_OK = "FROM score_attempts WHERE error IS NULL AND response IS NOT NULL"

SCORE_IDENTITY_SQL = f"""
SELECT user_id, requested_at, response."user".majority_lang AS majority_lang,
       response."user".user_data.id_str AS id_str, response."user".user_data.screen_name AS screen_name
{_OK}
"""

SCORE_CAP_SQL = f"""
SELECT user_id, requested_at, response.cap.english AS cap_english,
       response.cap.universal AS cap_universal {_OK}
"""


def _family_sql(kind: str, family: str) -> str:
    leaves = ", ".join(f"response.{kind}_scores.{family}.{leaf} AS {score_column(kind, family, leaf)}"
                       for leaf in SCORE_LEAVES)
    return f"SELECT user_id, requested_at, {leaves} {_OK}"


SCORE_DISPLAY_ENGLISH_SQL = _family_sql("display", "english")
SCORE_DISPLAY_UNIVERSAL_SQL = _family_sql("display", "universal")
SCORE_RAW_ENGLISH_SQL = _family_sql("raw", "english")
SCORE_RAW_UNIVERSAL_SQL = _family_sql("raw", "universal")

SCORE_TIMESTAMPS_SQL = """
SELECT user_id, requested_at AS date_updated_iso,
       CAST(floor(epoch_us(requested_at) / 1000000) AS BIGINT) AS date_updated_unix
FROM score_attempts
"""

SKIP_SCANNED_SQL = """
SELECT DISTINCT s.user_id FROM score_attempts s JOIN accounts a USING (user_id) WHERE a.id_str IS NULL
"""

SAMPLE_PENDING_SQL = """
SELECT user_id FROM accounts WHERE id_str IS NULL
ORDER BY md5('42:' || CAST(user_id AS VARCHAR)), user_id LIMIT 50000
"""

ATTEMPT_OUTCOMES_SQL = f"""
WITH f AS ({_EARLIEST.format(where="")})
SELECT CASE WHEN a.user_id IS NULL OR a.id_str IS NOT NULL THEN 'skipped'
            WHEN f_error IS NOT NULL THEN 'failed'
            WHEN r IS NULL OR {_ID} IS NULL THEN 'no_result' ELSE 'scored' END AS outcome,
       count(*) AS n
FROM f LEFT JOIN accounts a USING (user_id) GROUP BY 1
"""

VALIDATE_SCORE_ATTEMPTS_SQL = """
SELECT user_id, requested_at,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN response IS NULL THEN 'empty'
            WHEN response."user".user_data.id_str IS NULL THEN 'no_id'
            WHEN response.cap IS NULL OR response.display_scores IS NULL OR response.raw_scores IS NULL
              OR response.display_scores.english IS NULL OR response.display_scores.universal IS NULL
              OR response.raw_scores.english IS NULL OR response.raw_scores.universal IS NULL
            THEN 'partial' ELSE 'ok' END AS status
FROM score_attempts
"""

COUNT_ACCOUNTS_SQL = "SELECT count(user_id) AS n FROM accounts"

SCAN_PROGRESS_SQL = """
SELECT count(id_str) AS tried, count(user_id) AS total,
       count(*) FILTER (WHERE id_str = 'suspended') AS suspended FROM accounts
"""
