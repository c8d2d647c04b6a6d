"""Typed loading of the decoded tables from a folder of Parquet files.

Each table is read with its fixed schema so that a scan only reads the
columns a job uses (the projection reaches the Parquet reader) and filters on
ids reach it as pushed predicates.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagrun.session import reading_session

_COUNTERS = ["time_s", "cd", "captures", "grabs", "hold", "drops", "pops", "returns",
             "tags", "prevent", "pups", "block", "button"]

# Counters carried by every stored player-match history row, in stored order.
HISTORY_COUNTERS = ["cd", "captures", "grabs", "hold", "drops", "pops", "returns", "tags",
                    "prevent", "pups", "pups_available", "block", "button", "support",
                    "hold_against", "ndpops", "nrtags", "kf", "long_holds", "flaccids",
                    "handoffs", "good_handoffs", "captures_off_handoffs", "quick_returns",
                    "key_returns", "returns_in_base"]


def _struct(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


L, I, S, D, B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "games": _struct([("match_id", L), ("map_id", L), ("time_limit", D), ("group_id", S),
                      ("duration_s", L), ("red_name", S), ("blue_name", S),
                      ("started_at", TS), ("landed_at", TS)]),
    "arenas": _struct([("map_id", L), ("map_name", S),
                       ("tiles", T.ArrayType(T.ArrayType(I)))]),
    "roster": _struct([("match_id", L), ("slot", I), ("player", S)] + [(c, L) for c in _COUNTERS]),
    "flag_log": _struct([("match_id", L), ("seq", L), ("clock", S), ("label", S), ("player", S)]),
    "splat_log": _struct([("match_id", L), ("seq", L), ("clock", S), ("x", L), ("y", L),
                          ("player", S), ("team", S)]),
    "history_rows": _struct([("match_id", L), ("run_id", L), ("player", S), ("team", S),
                             ("minutes", D)] + [(c, L) for c in HISTORY_COUNTERS]
                            + [("map_name", S)]),
    "web_landing": _struct([("url", S), ("fetched_at", TS), ("status", I), ("body", S)]),
    "name_aliases": _struct([("player", S), ("new_name", S)]),
    "profile_cache": _struct([("player", S), ("url", S)]),
    "rating_cache": _struct([("player", S), ("tier", S), ("skill", S), ("rank", S)]),
    "fetch_cursor": _struct([("next_match_id", L)]),
}

ROSTER_COUNTERS = _COUNTERS

#: Tables that hold far more rows per stored byte than others.
LOGS = ("flag_log", "splat_log")
#: Parquet bytes of a log that one task reads: about three million rows.
LOG_SPLIT_BYTES = 16 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    # The declared schema spares the planner a footer read per table.
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy handles on every table of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.folder, name)
            if name in LOGS:
                # The empty part is optimized away; it keeps the result in the caller's session.
                df = df.where(F.lit(False)).union(read_table(self._log_reader, self.folder, name))
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    @cached_property
    def _log_reader(self) -> SparkSession:
        """A task that deals out rows holds all it has read, so it must not read too many."""
        return reading_session(self.spark, LOG_SPLIT_BYTES)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @cached_property
    def names(self) -> list[str]:
        return list(SCHEMAS)

    # Tables holding rows of individual matches, keyed by match id.
    MATCH_TABLES = ("games", "roster", "flag_log", "splat_log", "history_rows")

    def for_match_range(self, lo: int, hi: int) -> "Tables":
        """The same tables with the per-match ones limited to ids ``lo..hi``."""
        return self.for_match_ranges([(lo, hi)])

    def for_match_ranges(self, ranges: list[tuple[int, int]]) -> "Tables":
        """The same tables with the per-match ones limited to some ranges of ids.

        The bounds are literals, so the filter reaches each Parquet scan as a
        pushed predicate and row groups outside all ranges are skipped.
        """
        scoped = Tables(self.spark, self.folder)
        for name in SCHEMAS:
            if name in self.__dict__:
                setattr(scoped, name, self.__dict__[name])
        for name in self.MATCH_TABLES:
            setattr(scoped, name, getattr(self, name).where(in_ranges(ranges)))
        return scoped


def in_ranges(ranges: list[tuple[int, int]]) -> Column:
    """Whether ``match_id`` lies in one of the ranges, ends included."""
    found = [F.col("match_id").between(F.lit(lo), F.lit(hi)) for lo, hi in ranges]
    return reduce(or_, found) if found else F.lit(False)
