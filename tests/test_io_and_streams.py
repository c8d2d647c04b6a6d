"""Sinks read back losslessly; streams and incremental runs never add a row twice."""

import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from flagrun.operators import matches
from flagrun.plans import jobs
from flagrun.sources import bulk, files
from flagrun.sources.tables import SCHEMAS, Tables
from flagrun.streaming import intake


def scratch():
    return tempfile.mkdtemp(prefix="flagrun-io-")


def test_bulk_match_json_keeps_absent_group_apart_from_null(spark):
    # made-up bulk records: without a group key, with an explicit null, and with an empty one
    path = scratch() + "/bulk.json"
    with open(path, "w") as fh:
        json.dump({"11": {"timeLimit": 8, "mapId": 3}, "12": {"timeLimit": 8, "group": None, "mapId": 3},
                   "13": {"group": ""}}, fh)
    got = {r["match_id"]: r["group_id"] for r in bulk.read_bulk_matches(spark, path).collect()}
    assert got == {11: None, 12: "null", 13: ""}


def test_stream_emits_each_match_once_across_restarts(spark, small_dir):
    games = Tables(spark, small_dir).games
    landing, store = scratch() + "/landing", scratch()
    ordered = games.orderBy("landed_at").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], SCHEMAS["games"]).write.parquet(landing + "/a")
    first = intake.stream_landed_matches(spark, landing + "/a", store + "/t", store + "/c")
    assert first.count() == first.select("match_id").distinct().count()
    # more files land, including re-landings of matches already emitted
    spark.createDataFrame(ordered[half:] + ordered[:5], SCHEMAS["games"]) \
        .write.mode("append").parquet(landing + "/a")
    again = intake.stream_landed_matches(spark, landing + "/a", store + "/t", store + "/c",
                                         max_files_per_trigger=1)
    ids = [r["match_id"] for r in again.collect()]
    assert len(ids) == len(set(ids))
    catalog = matches.landed_match_catalog(games, Tables(spark, small_dir).arenas)
    assert set(ids) == {r["match_id"] for r in catalog.collect()}
    firsts = {r["match_id"]: r["first_landed_at"] for r in catalog.collect()}
    assert all(firsts[r["match_id"]] == r["first_landed_at"] for r in again.collect())


def test_stream_keeps_the_earliest_landing_when_it_arrives_last(spark, small_dir):
    games = Tables(spark, small_dir).games.limit(1)
    landing, store = scratch() + "/landing", scratch()
    for day in (5, 3, 4):
        landed = F.lit(f"2025-01-0{day} 00:00:00").cast("timestamp")
        games.withColumn("landed_at", landed).coalesce(1).write.mode("append").parquet(landing)
        got = intake.stream_landed_matches(spark, landing, store + "/t", store + "/c").collect()
    assert [r["first_landed_at"].day for r in got] == [3]


def test_ingest_twice_writes_the_same_run(spark, small_dir):
    t = Tables(spark, small_dir)
    store = scratch()
    one = jobs.ingest_new_matches(spark, t, store)
    rows = sorted(one.collect())
    two = jobs.ingest_new_matches(spark, t, store)
    assert sorted(two.collect()) == [] or sorted(two.collect()) == rows
    held = spark.read.parquet(store + "/history")
    assert held.groupBy("match_id", "player", "run_id").count().where("count > 1").count() == \
        one.groupBy("match_id", "player", "run_id").count().where("count > 1").count()
    cursor = files.read_published_json(spark, store + "/cursor", SCHEMAS["fetch_cursor"]).first()[0]
    assert cursor >= t.fetch_cursor.first()[0]


def test_report_export_reads_back_losslessly(spark, small_dir):
    from flagrun.operators import history, reports
    t = Tables(spark, small_dir)
    store = scratch()
    got = jobs.export_reports(spark, t, store)
    clean = history.clean_history(t.history_rows)
    want = reports.overall_report(history.player_outcomes(clean, history.match_results(clean)),
                                  t.rating_cache)
    # CSV cannot tell an empty text from a missing one, so '' reads back as null.
    def rows(df):
        return sorted((tuple(None if v == "" else v for v in r) for r in df.collect()), key=repr)
    assert rows(got) == rows(want)
    per_map = spark.read.option("header", True).csv(store + "/maps")
    assert per_map.select("map_slug").distinct().count() >= 1


def test_bulk_maps_read_names_and_tiles(spark):
    # made-up bulk map file keyed by map id
    path = scratch() + "/maps.json"
    with open(path, "w") as fh:
        json.dump({"3": {"name": "Tiny", "tiles": [[0, 40], [30, 0]]}, "4": {"tiles": []}}, fh)
    got = {r["map_id"]: (r["map_name"], r["tiles"]) for r in bulk.read_bulk_maps(spark, path).collect()}
    assert got == {3: ("Tiny", [[0, 40], [30, 0]]), 4: (None, [])}
