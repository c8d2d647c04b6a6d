"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings every job expects.  AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed ones; ANSI mode stays on,
# so the jobs use try_divide / try_cast wherever a value may be undefined.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app: str = "flagrun", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def reading_session(spark: SparkSession, split_bytes: int) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks read at most ``split_bytes`` of files."""
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            reader.conf.set(key, value)
    limit = min(split_bytes, _bytes(spark, "spark.sql.files.maxPartitionBytes"))
    reader.conf.set("spark.sql.files.maxPartitionBytes", str(limit))
    reader.conf.set("spark.sql.files.openCostInBytes", str(min(limit // 16, _bytes(spark, "spark.sql.files.openCostInBytes"))))
    return reader


def _bytes(spark: SparkSession, key: str) -> int:
    """A setting such as ``128MB`` as a number of bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it.  Whoever runs
    the job sets it; without it the session's warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is where the cluster keeps managed tables, so it
        # is shared storage wherever a cluster is set up for tables at all.
        root = spark.conf.get("spark.sql.warehouse.dir") + "/flagrun-work"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    Used where one costly intermediate (per-match statistics, say) feeds several
    branches of a plan: the branches then scan the written table instead of
    re-running its lineage, and a lost executor costs a re-read, not a rerun.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
