"""Streaming intake: landed match records in, each match id out once, restart-safe.

Matches land whole, so no micro-batch ever splits one.  Each micro-batch is
handled by ``foreachBatch``: collapse the batch to one row per match id (its
earliest landing), drop those the match table already holds from that time or an
earlier one, and append.  Readers take the earliest landing per id, so the order in
which records arrive doesn't matter.  The
append is keyed by the batch id, and the stream's checkpoint records which
batches are done, so a restart replays at most the unfinished batch and the
anti-join keeps it from adding an id twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagrun.sources.files import path_exists
from flagrun.sources.tables import SCHEMAS

MATCH_TABLE_COLUMNS = ["match_id", "map_id", "time_limit", "group_id", "duration_s",
                       "first_landed_at"]


def first_landings(batch: DataFrame, at: str = "landed_at") -> DataFrame:
    """One row per match id, from its earliest landing by column ``at``."""
    first = F.min(F.struct(F.col(at).alias("landed_at"), "map_id", "time_limit", "group_id", "duration_s"))
    return (batch.groupBy("match_id").agg(first.alias("f"))
            .select("match_id", "f.map_id", "f.time_limit", "f.group_id", "f.duration_s",
                    F.col("f.landed_at").alias("first_landed_at")))


def new_matches_writer(table_path: str):
    """A ``foreachBatch`` function appending landings earlier than any the table holds."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = first_landings(batch)
        if path_exists(spark, table_path):
            held = spark.read.parquet(table_path).select(
                F.col("match_id").alias("held_id"), F.col("first_landed_at").alias("held_at"))
            rows = rows.join(held, (F.col("match_id") == F.col("held_id"))
                             & (F.col("held_at") <= F.col("first_landed_at")), "left_anti")
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
            .parquet(table_path)
    return write


def landed_games_stream(spark: SparkSession, landing: str, pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed ``games`` records under folder ``landing`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(SCHEMAS["games"]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_landed_matches(spark: SparkSession, landing: str, table_path: str,
                          checkpoint: str, pattern: str = "*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the intake stream over everything landed so far, then read the match table.

    ``landing`` is a folder of landed ``games`` records in Parquet (files
    matching ``pattern``), read with the fixed schema.  ``trigger(availableNow=True)`` processes all
    available files in bounded batches and stops; running it again later picks
    up only files landed since, from the checkpoint.
    """
    stream = landed_games_stream(spark, landing, pattern, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(new_matches_writer(table_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, table_path):
        schema = T.StructType([f for f in SCHEMAS["games"].fields
                               if f.name in MATCH_TABLE_COLUMNS[:-1]]
                              + [T.StructField("first_landed_at", T.TimestampType())])
        return spark.createDataFrame([], schema)
    return first_landings(spark.read.parquet(table_path), "first_landed_at")
