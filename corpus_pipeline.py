"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrun.llm import decontamination, exact_names, near_duplicates, packing, resampling
from flagrun.llm.encoding import tokenizer_path
from flagrun.llm.queries import table
from flagrun.session import stage_table


#: Tells rows apart through all stages, also those that share an id or have none.
ROW = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Rows with a unique key: the first row with an id has that id, all others get new numbers."""
    if ROW in docs.columns:
        return docs
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    placed = stage_table(docs.withColumn("place", F.monotonically_increasing_id()), "placed-rows")
    firsts = stage_table(placed.where("doc_id is not null").groupBy("doc_id").agg(F.min("place").alias("place"))
                         .withColumnRenamed("doc_id", ROW), "first-rows")
    unused = max(firsts.agg(F.max(ROW)).first()[0] or 0, 0) + 1
    return placed.join(firsts, "place", "left").select(
        *docs.columns, F.coalesce(ROW, F.col("place") + unused).alias(ROW))


def by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row's key as id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents but for those whose row's key is a doc_id of ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike labelled good ones."""
    docs = keyed(docs)
    labels = table(spark, folder, "labels").join(docs.select("doc_id", ROW), "doc_id").select(
        F.col(ROW).alias("doc_id"), "quality", "toxic")
    return without(docs, resampling.resample(by_row(docs), labels).where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, keep one."""
    docs = keyed(docs)
    return without(docs, exact_names.duplicate_groups(by_row(docs)).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of linked near duplicates, keep the document with the smallest key."""
    docs = keyed(docs)
    return without(docs, near_duplicates.duplicate_components(by_row(docs)).where("doc_id <> component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = keyed(docs)
    leaks = decontamination.benchmark_matches(by_row(docs), table(spark, folder, "benchmark"))
    return without(docs, leaks.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
