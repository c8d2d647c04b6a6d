"""The named jobs of the engine, one function each.

Every function takes a session and the folder holding the decoded tables and
returns a lazy DataFrame with the job's published columns.  They are thin
compositions of the operators; all work happens in Spark when the result is
consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagrun.functions.metrics import custom_ratios
from flagrun.operators import (audit, boxscore, credits, history, matches,
                               people, profiles, reports, strength, timeline)
from flagrun.operators.possessions import POSSESSION_COLUMNS, MatchAnalysis
from flagrun.plans import jobs
from flagrun.session import scratch_path, stage_table
from flagrun.sources import bulk
from flagrun.streaming import intake
from flagrun.sources.tables import Tables


def _analysis(spark: SparkSession, folder: str) -> MatchAnalysis:
    return MatchAnalysis(Tables(spark, folder))


# -- landed matches -----------------------------------------------------------------------

def landed_match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return matches.landed_match_catalog(t.games, t.arenas)


def eligible_matches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return matches.eligible_matches(t.games, t.arenas)


def map_flag_positions(spark: SparkSession, folder: str) -> DataFrame:
    return matches.map_flag_positions(Tables(spark, folder).arenas)


# -- timelines ------------------------------------------------------------------------------

def player_teams(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.player_teams(Tables(spark, folder).flag_log)


def flag_events(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).events.select("match_id", "seq", "kind", "t_cs", "player",
                                                  "team")


def bad_clock_matches(spark: SparkSession, folder: str) -> DataFrame:
    a = _analysis(spark, folder)
    return timeline.bad_clock_matches(a.events, a.splats)


def unknown_player_matches(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.unknown_player_matches(_analysis(spark, folder).events)


def splat_points(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).splats


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.order_events(_analysis(spark, folder).events)


# -- possessions and counters -------------------------------------------------------------

def cleaned_end_events(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).cleaned_ends


def possession_balance(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).balance


def possessions(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).possessions.select(*POSSESSION_COLUMNS)


def failed_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _analysis(spark, folder).failures


def _counter(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return credits.counter_table(_analysis(spark, folder), name)
    job.__name__ = name
    job.__doc__ = f"Per match and player, the number of {name.replace('_', ' ')} (at least 1)."
    return job


long_holds = _counter("long_holds")
flaccids = _counter("flaccids")
quick_returns = _counter("quick_returns")
handoffs = _counter("handoffs")
good_handoffs = _counter("good_handoffs")
captures_off_handoffs = _counter("captures_off_handoffs")
key_returns = _counter("key_returns")
returns_in_base = _counter("returns_in_base")


def audit_match_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Where a match's box score and its event log disagree."""
    return audit.audit_match_logs(_analysis(spark, folder))


def advanced_counters(spark: SparkSession, folder: str) -> DataFrame:
    return credits.advanced_counters(_analysis(spark, folder))


# -- box scores -------------------------------------------------------------------------------

def box_score(spark: SparkSession, folder: str) -> DataFrame:
    return boxscore.box_score(_analysis(spark, folder))


def pups_and_hold_against(spark: SparkSession, folder: str) -> DataFrame:
    box = boxscore.with_match_context(boxscore.box_score(_analysis(spark, folder)))
    return box.select("match_id", "slot", "pups_available", "hold_against")


def residual_counts(spark: SparkSession, folder: str) -> DataFrame:
    box = boxscore.with_residuals(boxscore.box_score(_analysis(spark, folder)))
    return box.select("match_id", "slot", "ndpops", "nrtags", "kf")


def box_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return boxscore.full_box_score(_analysis(spark, folder)).select(
        "match_id", "slot", "kd", "pup_pct", "score_pct", "hold_per_grab", "prevent_per_return",
        "prevent_per_hold_against")


def advanced_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return boxscore.match_player_stats(_analysis(spark, folder)).select(
        "match_id", "slot", "player", "flaccid_pct", "chain_pct", "qr_pct", "rib_pct")


def match_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    return boxscore.match_player_stats(_analysis(spark, folder))


def rename_players(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return boxscore.rename_players(t.roster, t.name_aliases)


# -- history ----------------------------------------------------------------------------------

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return history.clean_history(Tables(spark, folder).history_rows)


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    return history.outcomes(clean)


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("match_id", "run_id", "player", "team", "team_key",
                                        "captures", "minutes")


def team_captures(spark: SparkSession, folder: str) -> DataFrame:
    return history.team_captures(_clean(spark, folder))


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    return history.match_results(_clean(spark, folder))


def rejected_history_matches(spark: SparkSession, folder: str) -> DataFrame:
    return history.rejected_history_matches(_clean(spark, folder))


def player_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _outcomes(spark, folder).select("match_id", "run_id", "player", "colour", "minutes",
                                           "captures", "won", "map_name")


def duo_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Which pairs of team mates win together, over the imported history."""
    return history.duo_win_rates(_outcomes(spark, folder))


def player_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's rating from match results, allowing for team mates and opponents."""
    return strength.player_strength(_outcomes(spark, folder)).select("player_key", "matches", "rating")


def win_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How often the team with more of a counter wins, for every counter."""
    return history.win_factors(_outcomes(spark, folder))


def person_careers(spark: SparkSession, folder: str) -> DataFrame:
    """One career per person, for players with several names."""
    t = Tables(spark, folder)
    return people.person_careers(_outcomes(spark, folder), t.name_aliases, t.profile_cache)


def duplicate_run_matches(spark: SparkSession, folder: str) -> DataFrame:
    return history.duplicate_run_matches(Tables(spark, folder).history_rows)


def map_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.map_win_rates(match_results(spark, folder))


# -- career and per-map reports -----------------------------------------------------------------

def _record(spark: SparkSession, folder: str) -> DataFrame:
    return reports.career_rows(_outcomes(spark, folder))


def player_overall_record(spark: SparkSession, folder: str) -> DataFrame:
    return _record(spark, folder).select("player_key", "player", *reports.RECORD_COLUMNS)


def career_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _record(spark, folder).select("player_key", *reports.REPORT_TOTALS)


def career_ratios(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.with_career_ratios(_record(spark, folder))
    return rows.select("player_key", "pup_pct", "score_pct", "flaccid_pct", "chain_pct", "qr_pct",
                       "rib_pct", "kd", "hold_per_grab", "prevent_per_return",
                       "prevent_per_hold_against", "caps_per_min", "grabs_per_min",
                       "hold_per_min", "tags_per_min", "cd_per_min")


def per_8_minute_rates(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.with_career_ratios(_record(spark, folder))
    shown = ["captures", "grabs", "hold", "returns", "tags", "prevent", "pops", "key_returns"]
    return rows.select("player_key", *[f"{t}_per_8" for t in shown])


def player_map_record(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.map_player_rows(_outcomes(spark, folder))
    return rows.select("map_name", "player_key", "player", "games", "wins", "minutes",
                       "captures", "win_pct")


def team_map_record(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.map_team_rows(_outcomes(spark, folder))
    return rows.select("map_name", "team", "games", "wins", "minutes", "captures", "grabs",
                       "returns")


def map_report_slugs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.map_report_slugs(match_results(spark, folder))


def minutes_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.minutes_leaderboard(_record(spark, folder)).select(
        "position", "player_key", "player", "minutes", "games")


def map_minutes_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.map_player_rows(_outcomes(spark, folder))
    return reports.map_minutes_leaderboard(rows).select(
        "map_name", "position", "player_key", "minutes", "games")


def attach_skill(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.attach_skill(_record(spark, folder), Tables(spark, folder).rating_cache)
    return rows.select("player_key", "player", "games", "minutes", "skill")


def overall_player_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_report(_outcomes(spark, folder), Tables(spark, folder).rating_cache)


def per_map_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.per_map_report(_outcomes(spark, folder))


def batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.batch_totals(Tables(spark, folder).history_rows)
    return rows.select(
        "run_id", "player_key", "player", "minutes", "cd", "captures", "grabs", "hold", "drops",
        "pops", "returns", "tags", "pups", "pups_available", "flaccids", "handoffs",
        "good_handoffs", "quick_returns", "returns_in_base", "kd", "hold_per_grab", "score_pct",
        "pup_pct", "flaccid_pct", "chain_pct", "qr_pct", "rib_pct", "cd_per_min",
        "captures_per_min", "grabs_per_min", "hold_per_min", "pops_per_min", "returns_per_min",
        "tags_per_min")


def custom_ratio_metrics(spark: SparkSession, folder: str,
                         specs: dict[str, tuple[str, str]] | DataFrame) -> DataFrame:
    """Career totals with user-defined ratio columns added in one projection.

    ``specs`` names each new column and the two total columns it divides, as a
    mapping ``label -> (numerator, denominator)`` or a DataFrame of ``label,
    numerator, denominator`` rows.
    """
    totals = _record(spark, folder).select("player_key", "player", "minutes",
                                           *reports.REPORT_TOTALS)
    return custom_ratios(totals, specs)


def career_from_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The career report computed from raw timelines and rosters of eligible matches.

    Per-match statistics are built from the logs, given their match's map
    name, treated as one run, and fed through the same validity, outcome and
    report steps as imported history.

    The per-match rows are written once below the checkpoint root, since both
    the match results and the per-player outcomes read them.
    """
    as_history = stage_table(jobs.history_rows_of(_analysis(spark, folder), 0), "raw-career")
    clean = history.clean_history(as_history)
    outcomes = history.outcomes(clean)
    return reports.overall_report(outcomes, Tables(spark, folder).rating_cache)


def player_form(spark: SparkSession, folder: str) -> DataFrame:
    """How each player develops from month to month, from the raw logs of all accepted matches."""
    a = _analysis(spark, folder)
    return people.player_form(boxscore.match_player_stats(a), matches.latest_landings(a.t.games))


# -- profiles and ratings -----------------------------------------------------------------------

def distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.distinct_players(Tables(spark, folder).roster)


def players_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.players_missing_profile(t.roster, t.profile_cache)


def players_with_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.players_with_profile(t.roster, t.profile_cache)


def profile_search_urls(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_search_urls(players_missing_profile(spark, folder))


def extract_profile_links(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.extract_profile_links(profile_search_urls(spark, folder), t.web_landing)


def extract_profile_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiles.extract_profile_ratings(players_with_profile(spark, folder), t.web_landing)


def profile_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """All landed player profiles ranked by skill, whether or not a link to them is stored."""
    return profiles.profile_ladder(Tables(spark, folder).web_landing)


def upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed profile-link cache, stored as a new version once complete."""
    t = Tables(spark, folder)
    cache = profiles.upsert_profiles(t.profile_cache, extract_profile_links(spark, folder))
    return jobs.publish_cache(spark, cache, scratch_path(spark, "profiles"), "profile_cache")


def upsert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed rating cache, stored as a new version once complete."""
    t = Tables(spark, folder)
    cache = profiles.upsert_ratings(t.rating_cache, extract_profile_ratings(spark, folder))
    return jobs.publish_cache(spark, cache, scratch_path(spark, "ratings"), "rating_cache")


# -- incremental intake ---------------------------------------------------------------------------


def advance_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """The next cursor, stored only after the batch it closes has been written."""
    return jobs.store_new_batch_then_cursor(spark, Tables(spark, folder),
                                            scratch_path(spark, "cursor"))


# -- jobs that write ------------------------------------------------------------------------------

def ingest_new_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental run into a fresh store: the new history run's rows."""
    return jobs.ingest_new_matches(spark, Tables(spark, folder), scratch_path(spark, "ingest"))


def streaming_match_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of the landed match records into a fresh store."""
    return jobs.streaming_match_ingest(spark, Tables(spark, folder), folder,
                                       scratch_path(spark, "stream-ingest"), "games.parquet")


def match_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed match, kept by a stream over the landed records."""
    return jobs.stream_match_outcomes(spark, Tables(spark, folder), folder,
                                      scratch_path(spark, "outcomes"), "games.parquet")


def ingest_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One ingest run for every fetch of the site's match list, and what each run did."""
    return jobs.ingest_listings(spark, Tables(spark, folder), scratch_path(spark, "run-log"))


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows of every accepted match that history lacks, late ones included."""
    rows = jobs.backfill_history(spark, Tables(spark, folder), scratch_path(spark, "backfill"))
    return rows.select("match_id", "slot", *boxscore.BOX_COLUMNS, "pups_available", "hold_against",
                       "ndpops", "nrtags", "kf", *credits.COUNTERS, "map_name")


def reprocess_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history after its matches were recomputed from their landed logs."""
    rows = jobs.reprocess_history(spark, Tables(spark, folder), scratch_path(spark, "reprocess"))
    return rows.drop("run_id")


def stream_landed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming intake of landed match records: each id once, at its first landing."""
    store = scratch_path(spark, "intake")
    return intake.stream_landed_matches(spark, folder, f"{store}/matches",
                                        f"{store}/checkpoint", "games.parquet")


def refresh_player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.refresh_player_ratings(spark, Tables(spark, folder), scratch_path(spark, "ratings"))


def import_bulk_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed matches and the maps, written as bulk JSON files and loaded from them."""
    t, store = Tables(spark, folder), scratch_path(spark, "bulk")
    bulk.write_bulk_matches(t.games, f"{store}/matches")
    bulk.write_bulk_maps(t.arenas, f"{store}/maps")
    return jobs.import_bulk_files(spark, f"{store}/matches", f"{store}/maps")


def import_player_caches(spark: SparkSession, folder: str) -> DataFrame:
    """Both player caches, written as JSON objects keyed by name and loaded into one directory."""
    t, store = Tables(spark, folder), scratch_path(spark, "caches")
    bulk.write_player_cache(t.profile_cache, f"{store}/profiles")
    bulk.write_player_cache(t.rating_cache, f"{store}/ratings")
    return jobs.import_player_caches(spark, f"{store}/profiles", f"{store}/ratings")


def export_match_files(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_match_files(spark, Tables(spark, folder), scratch_path(spark, "export"))


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Career, per-map and map-result reports written as CSV; the career CSV read back."""
    return jobs.export_reports(spark, Tables(spark, folder), scratch_path(spark, "reports"))


def fixed_width_reports(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.fixed_width_reports(spark, Tables(spark, folder))
