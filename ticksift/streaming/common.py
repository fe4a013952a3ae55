"""Stream sources and the run-to-completion trigger shared by the streaming jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keyed state that outgrows memory is kept in RocksDB on local disk and
# snapshotted to the checkpoint folder.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Files under ``path`` (a folder or a glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def table_glob(folder: str, name: str) -> str:
    """Stream source path of table ``name`` in a folder of ``<name>.parquet`` files."""
    return f"{folder.rstrip('/')}/{name}.parquet*"


def first_seen(stream: DataFrame, key: str, first: str | None = None) -> DataFrame:
    """One row for each value of ``key``, in the batch in which it first arrives.

    With ``first``, the least value of that column in this batch comes along. Spark's state store keeps the keys for all time, so a batch
    costs by its own rows and not by those before it. A batch that is repeated after
    a stop has the same time as before and so gives the same rows. Needs output
    mode ``update``, and a clock that isn't set back between batches.
    """
    stream.sparkSession.conf.set(*STATE_STORE)
    now = F.current_timestamp()
    values = [] if first is None else [F.min(first).alias(first)]
    return (stream.withColumn("seen_at", now).groupBy(key).agg(*values, F.min("seen_at").alias("seen_at"))
            .filter(F.col("seen_at") == now).drop("seen_at"))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint: str, once: bool = True, mode: str = "append") -> None:
    """Run ``handle`` on every micro-batch until the input is drained.

    ``availableNow`` processes everything present and stops; the checkpoint
    records progress, so a restarted run continues after the last committed
    batch.
    """
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 minutes")
    writer.start().awaitTermination()


def run_complete(stream: DataFrame, out: str, checkpoint: str) -> int | None:
    """Run an aggregating stream in complete mode, writing each batch's full result.

    Returns the last batch id written (its result is at ``out/v=<id>``), also
    when a restart finds nothing new, or None if there is no result yet.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/v={batch_id}")

    query = (stream.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    session = stream.sparkSession
    written = session.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/v=*/_SUCCESS")
    found = written.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).globStatus(written)
    return max((int(file.getPath().getParent().getName().removeprefix("v=")) for file in found or ()), default=None)
