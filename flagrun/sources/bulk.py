"""Matches, maps and player caches in their stored form: JSON objects keyed by id or name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrun.sources.keyed_json import read_keyed_json, write_keyed_json

#: A match's fields in the files, and what they are called in the tables.
MATCH_FIELDS = {"mapId": "map_id", "timeLimit": "time_limit", "group": "group_id", "duration": "duration_s",
                "teamRed": "red_name", "teamBlue": "blue_name"}
_MATCH = ("struct<mapId:bigint,timeLimit:double,group:string,duration:bigint,teamRed:string,teamBlue:string,"
          "started:bigint,landed:bigint>")
_MAP = "struct<name:string,tiles:array<array<int>>>"


def write_bulk_matches(games: DataFrame, path: str) -> None:
    """Every landing of a match as an entry under its id; a match without a group has no such field."""
    record = F.struct(*[F.col(c).alias(name) for name, c in MATCH_FIELDS.items()],
                      F.unix_micros("started_at").alias("started"), F.unix_micros("landed_at").alias("landed"))
    write_keyed_json(games.select(F.col("match_id").cast("string").alias("key"), F.to_json(record).alias("value")), path)


def read_bulk_matches(spark: SparkSession, path: str) -> DataFrame:
    """Match records of files ``{match_id: {mapId, timeLimit, group, ...}}`` as rows of ``games``.

    ``group_id`` is null where a record has no group.  An explicit null stands for a group
    without a name, not for a public game, and becomes 'null'.
    """
    entries = read_keyed_json(spark, path)
    record = F.from_json("value", _MATCH)
    named = F.array_contains(F.json_object_keys("value"), "group")
    return entries.select(F.col("key").cast("bigint").alias("match_id"), record.alias("r"), named.alias("named")).select(
        "match_id", *[F.col(f"r.{name}").alias(c) for name, c in MATCH_FIELDS.items() if c != "group_id"],
        F.when(F.col("named"), F.coalesce("r.group", F.lit("null"))).alias("group_id"),
        F.timestamp_micros("r.started").alias("started_at"), F.timestamp_micros("r.landed").alias("landed_at"))


def write_bulk_maps(arenas: DataFrame, path: str) -> None:
    record = F.struct(F.col("map_name").alias("name"), "tiles")
    write_keyed_json(arenas.select(F.col("map_id").cast("string").alias("key"),
                                   F.to_json(record, {"ignoreNullFields": "false"}).alias("value")), path)


def read_bulk_maps(spark: SparkSession, path: str) -> DataFrame:
    """Map records of files ``{map_id: {name, tiles}}`` as rows of ``arenas``."""
    return read_keyed_json(spark, path).select(F.col("key").cast("bigint").alias("map_id"),
                                               F.from_json("value", _MAP).alias("r")).select(
        "map_id", F.col("r")["name"].alias("map_name"), F.col("r")["tiles"].alias("tiles"))


def write_player_cache(cache: DataFrame, path: str) -> None:
    """A cache of players as an object keyed by name, with its other columns as fields."""
    fields = [c for c in cache.columns if c != "player"]
    write_keyed_json(cache.select(F.col("player").alias("key"), F.to_json(F.struct(*fields)).alias("value")), path)


def read_player_cache(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """player and the named text fields; a missing or broken file counts as empty."""
    record = F.from_json("value", "map<string,string>")
    return read_keyed_json(spark, path, broken_as_empty=True).select(F.col("key").alias("player"), record.alias("r")).select(
        "player", *[F.try_element_at("r", F.lit(f)).alias(f) for f in fields])
