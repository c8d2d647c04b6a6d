"""History validity, outcomes and report invariants.  Names and scores are made up."""

from pyspark.sql import functions as F

from flagrun.operators import history, reports
from flagrun.plans import queries
from flagrun.sources.tables import SCHEMAS, HISTORY_COUNTERS


def rows(spark, data):
    full = []
    for match_id, run_id, player, team, minutes, captures in data:
        counters = {c: 0 for c in HISTORY_COUNTERS}
        counters["captures"] = captures
        full.append((match_id, run_id, player, team, minutes,
                     *[counters[c] for c in HISTORY_COUNTERS], "Map"))
    return spark.createDataFrame(full, SCHEMAS["history_rows"])


def test_match_outcomes(spark):
    data = [
        (1, 1, "a", "Red", 4.0, 5), (1, 1, "b", "Blue", 4.0, 0),     # mercy win for red
        (2, 1, "a", "Red", 4.0, 6), (2, 1, "b", "Blue", 4.0, 0),     # short, gap 6: dropped
        (3, 1, "a", "red", 7.9, 2), (3, 1, "b", "blue", 7.9, 1),     # short: dropped
        (4, 1, "a", " Red ", 8.0, 2), (4, 1, "b", "BLUE", 8.0, 1),   # full game, red wins
        (5, 1, "a", "Red", 3.0, 1), (5, 1, "b", "Blue", 3.0, 1),     # short tie: blue wins
        (6, 1, "a", "Red", 8.0, 3), (6, 1, "b", "Red", 8.0, 0),      # one team only: dropped
    ]
    clean = history.clean_history(rows(spark, data))
    got = {r["match_id"]: r["winner"] for r in history.match_results(clean).collect()}
    assert got == {1: "red", 4: "red", 5: "blue"}
    rejected = {r["match_id"]: r["reason"] for r in history.rejected_history_matches(clean).collect()}
    assert rejected == {2: "incomplete", 3: "incomplete", 6: "team_count"}


def test_spellings_and_keys(spark):
    data = [(m, 1, name, "Red" if i % 2 else "Blue", 8.0, 1)
            for i, (m, name) in enumerate([(1, "bob"), (1, "x"), (2, "Bob"), (2, "y"), (3, "bob"),
                                           (3, "z"), (4, "Bob"), (4, "w"), (5, "BOB"), (5, "v")])]
    data = [(m, r, p, "Blue" if p.lower() == "bob" else "Red", mi, c) for m, r, p, t, mi, c in data]
    hist = rows(spark, data)
    batch = {r["player_key"]: r["player"] for r in reports.batch_totals(hist).collect()}
    assert batch["bob"] == "Bob"
    clean = history.clean_history(hist)
    career = reports.career_rows(history.player_outcomes(clean, history.match_results(clean)))
    assert {r["player_key"]: r["player"] for r in career.collect()}["bob"] == "bob"


def test_team_rows_sum_to_player_rows(spark, small_dir):
    report = queries.per_map_report(spark, small_dir)
    sums = (report.groupBy("map_name", "entity_type")
            .agg(F.sum("games").alias("g"), F.sum("wins").alias("w"),
                 F.sum("captures").alias("c")).collect())
    by = {}
    for r in sums:
        by.setdefault(r["map_name"], {})[r["entity_type"]] = (r["g"], r["w"], r["c"])
    assert by and all(v["player"] == v["team"] for v in by.values())


def test_record_invariants(spark, odd_dir):
    rec = queries.player_overall_record(spark, odd_dir)
    assert rec.where(F.col("wins") + F.col("losses") != F.col("games")).count() == 0
    counters = queries.advanced_counters(spark, odd_dir)
    assert counters.where(F.col("good_handoffs") > F.col("handoffs")).count() == 0
