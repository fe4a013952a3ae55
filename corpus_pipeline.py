"""Turn a raw document table into packed training sequences.

The stages run in order, each over all that the one before kept. ``run`` writes
what a stage returns as Parquet and reads it again, so that a lost executor
repeats one stage at most. Every stage but the last returns the columns of the
document table.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ticksift
from ticksift.llm import cleaning, mixing, packing, repeats, simhash
from ticksift.llm.storage import written
from ticksift.llm.tokens import tokenizer_path

# A passage of so many words counts as long, even if the words are short.
PASSAGE_WORDS = 51

# Python workers load the package from the driver.
cloudpickle.register_pickle_by_value(ticksift)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that break a rule, and the documents that lose too much by it."""
    judged = cleaning.clean_lines(docs).filter("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*[(changed[name] if name in changed else F.col("row")[name]).alias(name) for name in docs.columns])


def keyed(docs: DataFrame) -> DataFrame:
    """Each row as struct ``row``, so that no name can clash, and its ``row_key``.

    The key differs from row to row even where ids are null or repeated. Its first
    part follows from the row's content. The table is written, so that keys stay the same.
    """
    key = F.struct(F.xxhash64("row").alias("content"), F.monotonically_increasing_id().alias("place"))
    return written(docs.select(F.struct("*").alias("row")).withColumn("row_key", key), "keyed-documents")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id; null ids come last."""
    rows = keyed(docs)
    groups = (simhash.near_duplicates(rows.select("row_key.place", "row.text"), key="place")
              .select(F.col("doc_id").alias("place"), "component_id"))
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "row_key")
    first = (rows.select(order.alias("order"), "row_key.place").join(groups, "place")
             .groupBy("component_id").agg(F.min("order").alias("order")).select("order.row_key"))
    return rows.join(first, "row_key", "left_semi").select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out long passages that occur again; documents left without a word go."""
    cut = repeats.cut_repeats(docs, words=PASSAGE_WORDS).filter((F.col("n_removed") == 0) | F.col("kept_text").rlike(mixing.WORD))
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*[(changed[name] if name in changed else F.col("row")[name]).alias(name) for name in docs.columns])


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    rows = keyed(docs)
    own = rows.select("row_key", "row.doc_id", "row.text", "row.source")
    copies = (mixing.mix_sources(own, key="row_key", drawn_by="doc_id").filter("copies > 0")
              .select(F.col("doc_id").alias("row_key"), "copies"))
    return (rows.join(copies, "row_key")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill training windows with the ids of related documents."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of a folder; returns what the last one makes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
