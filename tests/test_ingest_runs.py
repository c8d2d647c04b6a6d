"""Runs of the ingest: every landed match has one outcome, whatever stops, repeats or lands late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from flagrun.operators.possessions import MatchAnalysis
from flagrun.plans import jobs
from flagrun.session import scratch_path
from flagrun.sources.runs import RunStore
from flagrun.sources.tables import SCHEMAS, Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    """The landed match records in four files, latest landings first."""
    games = Tables(spark, small_dir).games.orderBy(F.desc("landed_at")).collect()
    path = scratch_path(spark, "landing")
    for i in range(4):
        spark.createDataFrame(games[i::4], SCHEMAS["games"]).coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.mark.parametrize("job", [jobs.stream_match_outcomes, jobs.streaming_match_ingest])
def test_a_stop_in_mid_stream_changes_nothing(spark, small_dir, landing, monkeypatch, job):
    t = Tables(spark, small_dir)
    whole = job(spark, t, landing, scratch_path(spark, "whole"))
    store, commit = scratch_path(spark, "stopped"), jobs.publish_record

    def stop(when):
        def publish(runs, run, **record):
            if record["batch_id"] == 2 and when == "before":
                raise RuntimeError("stopped before the record")
            commit(runs, run, **record)
            if record["batch_id"] == 2:
                raise RuntimeError("stopped after the record")
        return publish

    for when in ("before", "after"):
        monkeypatch.setattr(jobs, "publish_record", stop(when))
        with pytest.raises(Exception, match="stopped"):
            job(spark, t, landing, store, max_files_per_trigger=1)
    monkeypatch.setattr(jobs, "publish_record", commit)
    resumed = job(spark, t, landing, store, max_files_per_trigger=1)
    assert rows(resumed.drop("run_id")) == rows(whole.drop("run_id")) != []
    assert len(RunStore(spark, store).records()) == 4


def test_backfill_brings_what_outcomes_promise_and_nothing_twice(spark, small_dir, landing):
    t, store = Tables(spark, small_dir), scratch_path(spark, "backfill")
    promised = jobs.stream_match_outcomes(spark, t, landing, scratch_path(spark, "ledger")).where("player_rows > 0")
    added = jobs.backfill_history(spark, t, store).groupBy("match_id").agg(F.count("*").alias("player_rows"))
    assert rows(added) == rows(promised.select("match_id", "player_rows")) != []
    assert jobs.backfill_history(spark, t, store).count() == 0


def test_late_logs_are_backfilled(spark, small_dir):
    t, store = Tables(spark, small_dir), scratch_path(spark, "late-logs")
    late = jobs.backfill_history(spark, t, scratch_path(spark, "all")).agg(F.min("match_id")).first()[0]
    early = Tables(spark, small_dir)
    early.flag_log = t.flag_log.where(F.col("match_id") != late)
    assert jobs.backfill_history(spark, early, store).where(F.col("match_id") == late).count() == 0
    found = jobs.backfill_history(spark, t, store)
    assert {r.match_id for r in found.collect()} == {late}


def test_runs_with_failures_only_keep_them(spark, small_dir):
    """A run that adds no player still has a number of its own, so the next one leaves its failures alone."""
    t, store = Tables(spark, small_dir), scratch_path(spark, "failures")
    runs = RunStore(spark, store)
    failed = [r.match_id for r in jobs.run_outcomes(t).where("outcome = 'failed'").orderBy("match_id").collect()][:2]
    for match_id in failed:
        jobs.ingest(t, runs, t.games.where(F.col("match_id") == match_id))
    kept = runs.table("outcomes", jobs.OUTCOME_ROWS)
    assert sorted(r.match_id for r in kept.collect()) == failed
    assert kept.select("run_id").distinct().count() == 2
    assert runs.table("history", jobs.HISTORY_ROWS).count() == 0


def test_records_without_logs_land_as_added_without_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    # An invented match on a complete map, of which nothing but the record has landed.
    map_id = jobs.run_outcomes(t).where("player_rows > 0").join(t.games, "match_id").first().map_id
    at = dt.datetime(2025, 3, 1)
    games = spark.createDataFrame([(77, map_id, 8.0, None, 480, "Red", "Blue", at, at)], SCHEMAS["games"])
    found = jobs.run_outcomes(t, games).first()
    assert (found.match_id, found.outcome, found.reason, found.player_rows) == (77, "added", None, 0)


def test_reprocessing_takes_old_rows_away_only_once_new_ones_are_complete(spark, small_dir, monkeypatch):
    t, store = Tables(spark, small_dir), scratch_path(spark, "reprocess")
    commit = jobs.publish_record
    monkeypatch.setattr(jobs, "publish_record", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.reprocess_history(spark, t, store)
    monkeypatch.setattr(jobs, "publish_record", commit)
    before = jobs.corrected_history(t, RunStore(spark, store))
    assert before.where("reprocessed").isEmpty() and before.count() == t.history_rows.count()
    once = rows(jobs.reprocess_history(spark, t, store).drop("run_id"))
    assert any(r[-1] for r in once)
    assert rows(jobs.reprocess_history(spark, t, store).drop("run_id")) == once


def test_a_run_reads_the_logs_once(spark, small_dir, monkeypatch):
    passes, frame = [], MatchAnalysis.frame.func

    def counted(analysis):
        passes.append(analysis)
        return frame(analysis)

    monkeypatch.setattr(MatchAnalysis, "frame", property(counted))
    added = jobs.backfill_history(spark, Tables(spark, small_dir), scratch_path(spark, "one-pass"))
    assert not added.isEmpty() and len(passes) == 1
