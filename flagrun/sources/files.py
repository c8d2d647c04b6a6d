"""Readers of landed bulk JSON and exported CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flagrun.sources.tables import SCHEMAS

# CSV settings shared by every export and import: names keep their surrounding
# white space (Spark trims it by default), and quotes escape quotes.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# A landed match record: the match fields plus its decoded roster, timeline and pops.
MATCH_RECORD = T.StructType(
    [f for f in SCHEMAS["games"].fields]
    + [T.StructField("players", T.ArrayType(T.StructType(
        [f for f in SCHEMAS["roster"].fields if f.name != "match_id"]))),
       T.StructField("timeline", T.ArrayType(T.StructType(
           [f for f in SCHEMAS["flag_log"].fields if f.name != "match_id"]))),
       T.StructField("splats", T.ArrayType(T.StructType(
           [f for f in SCHEMAS["splat_log"].fields if f.name != "match_id"])))])

def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder; 0 if there is none."""
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by :func:`flagrun.sources.sinks.write_json_table`.

    A missing path reads as an empty table of the given schema.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


VERSION_PREFIX = "version="


def table_versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """Versions of a published table: ``(number, folder, complete)``, oldest first.

    A version is complete once its ``_SUCCESS`` marker exists, which Spark's
    committer writes only after every task of the write has committed.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) \
                and name[len(VERSION_PREFIX):].isdigit():
            folder = status.getPath().toString()
            done = fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder + "/_SUCCESS"))
            out.append((int(name[len(VERSION_PREFIX):]), folder, done))
    return sorted(out)


def read_published_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the newest complete version of a table written by
    :func:`flagrun.sources.sinks.publish_json_table`; empty if there is none."""
    complete = [folder for _, folder, done in table_versions(spark, path) if done]
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(complete[-1])


def read_match_csvs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read per-match CSV exports laid out as ``match_id=<id>/part-*.csv``.

    The match id comes back from the folder name as a partition column.
    """
    fields = [f for f in schema.fields if f.name != "match_id"]
    return (spark.read.schema(T.StructType(fields + [T.StructField("match_id", T.LongType())]))
            .option("header", True).options(**CSV_OPTIONS).csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report CSV with a header row; only empty fields are null."""
    return (spark.read.schema(schema).option("header", True).options(**CSV_OPTIONS)
            .option("nullValue", "").option("enforceSchema", False).csv(path))
