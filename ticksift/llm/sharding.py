"""Cut a document table into shards of bounded size by extendible hashing.

Each row has a 64-bit path, and a shard holds the rows whose paths begin with its
bits. A directory lists the shards. It starts as one bucket; a bucket over the
byte limit splits on its next bit, the others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ticksift.llm.storage import written
from ticksift.session import run_dir

SHARD_BYTES = 64 << 20

# The directory looks this many bits ahead in one pass over the rows.
STEP = 12


def row_path(key: str, text: str) -> Column:
    """Half of the path's bits come from the key; the rest tells rows with the same key apart."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 32), 32)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(key, text, F.lit(1)), 32))


def shard_directory(rows: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Split buckets until each fits: for each pass, the path's bits read so far and a table.

    The table gives for each ``cell`` (a path cut to those bits) the ``depth`` and
    ``bytes`` of its shard, or a null depth if its rows need the next pass.
    ``rows`` has ``path`` and ``n_bytes``. Rows with equal paths stay together.
    """
    passes, depth = [], 0
    while True:
        step = min(STEP, 64 - depth)
        read = depth + step
        cells = rows.groupBy(F.shiftrightunsigned("path", 64 - read).alias("cell")).agg(F.sum("n_bytes").alias("own"))
        level = cells.withColumn("up", F.explode(F.sequence(F.lit(0), F.lit(step))))
        above = Window.partitionBy("up", F.expr("shiftrightunsigned(cell, up)"))
        level = level.withColumn("bytes", F.sum("own").over(above))
        fits = (F.col("bytes") <= limit) | F.lit(read == 64) & (F.col("up") == 0)
        # The widest bucket that fits; at the very first bit of a later pass the bucket is known not to.
        widest = F.max(F.when(fits, F.struct("up", "bytes")))
        table = written(level.groupBy("cell").agg(widest.alias("shard")).select(
            "cell", (read - F.col("shard.up")).alias("depth"), F.col("shard.bytes").alias("bytes")), "shard-cells")
        passes.append((read, table))
        if table.filter("depth IS NULL").isEmpty():
            return passes
        full = table.filter("depth IS NULL").select("cell")
        rows = written(rows.withColumn("cell", F.shiftrightunsigned("path", 64 - read))
                       .join(full, "cell").select("path", "n_bytes"), "shard-rows")
        depth = read


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Add to every row its ``shard``, as struct ``row`` beside it so that no name can clash.

    ``shard`` is the path prefix in binary digits after an ``s``; a null or empty
    text counts no bytes. Each shard holds at most ``limit`` bytes of text, but for a
    single longer text, or rows equal in both key and text.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    sized = written(docs.select(row_path(key, text).alias("path"), size.alias("n_bytes")), "shard-rows")
    out = docs.select(F.struct("*").alias("row"), row_path(key, text).alias("path"), F.lit(None).cast("int").alias("depth"))
    for read, table in shard_directory(sized, limit):
        found = table.select(F.col("cell").alias("_cell"), F.col("depth").alias("_depth"))
        out = (out.join(found, F.shiftrightunsigned("path", 64 - read) == F.col("_cell"), "left")
               .select("row", "path", F.coalesce("depth", "_depth").cast("int").alias("depth")))
    digits = F.lpad(F.bin("path"), 64, "0")
    return out.select("row", F.concat(F.lit("s"), F.substring(digits, F.lit(1), F.col("depth"))).alias("shard"))


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write each shard as one Parquet file under ``path/shard=...``, each row as struct ``row``.

    Every shard is written by a task of its own. An empty table gives no files.
    """
    placed = assign_shards(docs, key, text, limit)
    # One row for each shard, so one task numbers them easily.
    numbers = written(placed.select("shard").distinct().withColumn(
        "number", (F.row_number().over(Window.orderBy("shard")) - 1).cast("int")), "shard-numbers")
    (placed.join(numbers, "shard").repartitionById(max(1, numbers.count()), "number")
     .select("row", "shard").write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards of at most 64 MiB of text and report each one's place."""
    path = f"{run_dir(spark, 'shards')}/documents"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    write_shards(docs, path)
    row = StructType([StructField("row", docs.schema), StructField("shard", StringType())])
    return spark.read.schema(row).parquet(path).select(
        "row.doc_id", "shard", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"))
