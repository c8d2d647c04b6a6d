"""The operators on a folder's tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrun.llm import (backoff, decontamination, exact_names, licenses, near_duplicates, packing,
                         pseudonyms, resampling, substrings, token_files, token_lengths)
from flagrun.llm.encoding import tokenizer_path
from flagrun.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a fifth of them, by id, is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return backoff.score(docs.select("doc_id", "text", held_out.alias("held_out")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit would keep and cut of the documents."""
    return token_lengths.context_limits(table(spark, folder, "documents"), tokenizer_path())


def personal_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with pseudonyms; set spark.flagrun.pseudonymKey to a secret of your own."""
    key = spark.conf.get("spark.flagrun.pseudonymKey", "flagrun")
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), key.encode())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of linked near duplicates that each document belongs to."""
    return near_duplicates.duplicate_components(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents."""
    return licenses.license_notices(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as pieces of training sequences; texts are not returned, only checksums of ids."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of all with the same text stays."""
    return exact_names.duplicate_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one holds already, and a digest of the rest."""
    return substrings.remove_repeats(table(spark, folder, "documents")).drop("text")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of each document, and whether it is kept."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' token ids written as ORC files, and a checksum of each document read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, token_files.tokenizer_path())
    return token_files.checksums(token_files.read_token_files(spark, path))
