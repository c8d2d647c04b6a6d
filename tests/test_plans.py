"""Plan shapes the jobs rely on at scale, read from Spark's own explain output."""

import contextlib
import io
import re

from flagrun.operators import boxscore, possessions, timeline
from flagrun.operators.possessions import MatchAnalysis
from flagrun.plans import queries
from flagrun.sources import tables
from flagrun.sources.tables import Tables, read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_logs_are_shuffled_once_and_never_paired_up(spark, small_dir):
    text = plan_text(boxscore.match_player_stats(MatchAnalysis(Tables(spark, small_dir))))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", text)
    assert scans.count("flag_log") == 1
    assert scans.count("splat_log") == 1
    assert scans.count("roster") == 1
    # One repartition carries the union of timeline and pop rows; the roster has its own.
    assert len(re.findall(r"REPARTITION_BY_COL", text)) == 2
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_history_reports_scan_history_once(spark, small_dir):
    text = plan_text(queries.overall_player_report(spark, small_dir))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", text)
    assert scans.count("history_rows") == 1


def test_batch_range_reaches_the_scans(spark, small_dir):
    scoped = Tables(spark, small_dir).for_match_range(400000100, 400000200)
    text = plan_text(MatchAnalysis(scoped).possessions)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    ranged = [p for p in pushed if "GreaterThanOrEqual(match_id,400000100)" in p
              and "LessThanOrEqual(match_id,400000200)" in p]
    # games, flag_log and splat_log all skip row groups outside the batch.
    assert len(ranged) >= 3


def test_large_logs_get_partitions_by_their_size(spark, small_dir, monkeypatch):
    few = boxscore.match_player_stats(MatchAnalysis(Tables(spark, small_dir)))
    monkeypatch.setattr(possessions, "PARTITION_BYTES", 2000)
    many = boxscore.match_player_stats(MatchAnalysis(Tables(spark, small_dir)))
    dealt = re.findall(r"hashpartitioning\(match_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan_text(many))
    # The logs and the roster go to the same partitions, and nothing shuffles them again.
    assert len(dealt) == 2 and len(set(dealt)) == 1 and int(dealt[0]) >= 32
    assert sorted(many.collect(), key=str) == sorted(few.collect(), key=str)


def test_event_lists_are_dealt_out_in_smaller_parts(spark, small_dir, monkeypatch):
    whole = sorted(queries.bad_clock_matches(spark, small_dir).collect())
    monkeypatch.setattr(possessions, "LIST_BYTES", 2000)
    many = queries.bad_clock_matches(spark, small_dir)
    dealt = re.findall(r"hashpartitioning\(match_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan_text(many))
    assert len(dealt) == 2 and len(set(dealt)) == 1 and int(dealt[0]) >= 32
    assert sorted(many.collect()) == whole


def test_one_sort_serves_the_pops_and_the_ends_of_a_side(spark, small_dir):
    text = plan_text(MatchAnalysis(Tables(spark, small_dir)).frame)
    sorts = re.findall(r"Arguments: \[match_id#\d+L ASC NULLS FIRST, side#\d+ ASC[^\]]*\], false", text)
    assert len(sorts) == 1


def test_logs_are_read_in_small_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tables, "LOG_SPLIT_BYTES", 4000)
    for name in tables.LOGS:
        log = getattr(Tables(spark, small_dir), name)
        assert log.rdd.getNumPartitions() > read_table(spark, small_dir, name).rdd.getNumPartitions()
        assert log._jdf.sparkSession().equals(spark._jsparkSession)
        assert plan_text(log).count("Location:") == 1


def test_flag_events_find_their_teams_without_a_sort(spark, small_dir):
    assert "Window" not in plan_text(MatchAnalysis(Tables(spark, small_dir)).events)


def test_only_rows_with_a_bad_clock_are_dealt_out(spark, small_dir):
    a = MatchAnalysis(Tables(spark, small_dir))
    text = plan_text(timeline.bad_clock_matches(a.events, a.splats))
    conditions = re.findall(r"Condition : .*RLIKE", text)
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(?:flag|splat)_log\.parquet\]", text)
    assert len(conditions) == len(scans) == 2


def test_copies_of_log_rows_need_no_table_of_all_rows(spark, small_dir):
    text = plan_text(MatchAnalysis(Tables(spark, small_dir)).frame)
    assert not re.findall(r"Keys \[\d+\]: .*clock#", text)
