"""Reference SQL (DuckDB dialect) stating what each job returns, where SQL can.

Each ``sql/<job>.sql`` file holds the final query of one job; files starting
with ``_`` are shared intermediate views.  :func:`oracle_sql` assembles one
self-contained statement per job, with the shared views as common table
expressions over the tables registered under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared views, in dependency order: (view name, file).
HELPERS = [
    ("latest_games", "_latest_games.sql"),
    ("eligible_matches", "eligible_matches.sql"),
    ("player_teams_v", "player_teams.sql"),
    ("flag_events_v", "_flag_events.sql"),
    ("splat_points_v", "splat_points.sql"),
    ("box_score_v", "_box_score.sql"),
    ("flag_tiles_v", "_flag_tiles.sql"),
    ("routed_v", "_routed_events.sql"),
    ("side_ends_v", "_side_ends.sql"),
    ("failures_v", "_match_failures.sql"),
    ("possessions_v", "_possessions.sql"),
    ("credits_v", "_credits.sql"),
    ("advanced_counters_v", "_advanced_counters.sql"),
    ("match_stats_v", "_match_stats.sql"),
    ("clean_history_v", "_clean_history.sql"),
    ("match_summary_v", "_match_summary.sql"),
    ("match_results_v", "_match_results.sql"),
    ("player_outcomes_v", "_player_outcomes.sql"),
    ("career_v", "_career.sql"),
    ("map_players_v", "_map_players.sql"),
    ("latest_index_v", "_latest_index.sql"),
]


def _read(name: str) -> str:
    return (SQL_DIR / name).read_text().strip().rstrip(";")


def statement(job: str) -> str:
    """One self-contained DuckDB statement for ``job``."""
    ctes = ",\n".join(f"{view} AS (\n{_read(f)}\n)" for view, f in HELPERS)
    lines = _read(job + ".sql").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)  # leading notes; the statement itself follows
    body = "\n".join(lines)
    if body.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{body.removeprefix('WITH RECURSIVE').lstrip()}"
    if body[:4].upper() == "WITH":
        # The job's own views follow the shared ones in the same WITH list.
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_sql() -> dict[str, str]:
    """Job name -> DuckDB statement, for every job with a reference query."""
    jobs = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))
    return {job: statement(job) for job in jobs}
