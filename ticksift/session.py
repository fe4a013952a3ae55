"""Session set-up and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# splitting, and exact (ANSI) arithmetic.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The stored tweet rows are 45 derived columns checked by one long CASE;
    # inferring constraints through them grows combinatorially, so it is off.
    "spark.sql.constraintPropagation.enabled": "false",
    # JSON allows a field name twice; the last one holds.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Of the settings above, those a job may set on a running session.
RUNTIME_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.constraintPropagation.enabled",
                    "spark.sql.variant.allowDuplicateKeys")


def build_session(master: str | None = None, app_name: str = "ticksift",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings and the UI off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Prepare a session for a job: UTC days and times, no constraint inference, lenient JSON names."""
    for key in RUNTIME_SETTINGS:
        spark.conf.set(key, JOB_SETTINGS[key])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh temporary folder, which is then set as its checkpoint folder;
    a cluster session without it is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        path = getter() if getter else None
    if path:
        return path.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="ticksift-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder; its first writer creates it."""
    return f"{shared_dir(spark)}/ticksift-runs/{job}/{uuid.uuid4().hex}"
