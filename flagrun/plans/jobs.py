"""End-to-end jobs that write: incremental ingest, streaming ingest, rating refresh, exports.

Each job writes below a store folder it is given (or a fresh folder under the
session's checkpoint root) and returns what it wrote, read back.  The ingests
share a store of runs (:mod:`flagrun.sources.runs`): history rows, the outcome of
every landed match and the next cursor become visible together, or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagrun.operators import boxscore, credits, history, incremental, profiles, reports
from flagrun.operators.matches import is_eligible, latest_landings
from flagrun.operators.outcomes import OUTCOMES, classified, judged_outcomes, match_outcomes, unjudged
from flagrun.operators.possessions import MatchAnalysis
from flagrun.session import stage_table
from flagrun.sources import bulk, published, sinks
from flagrun.sources.files import read_match_csvs, read_published_json, read_report_csv
from flagrun.sources.runs import Run, RunStore
from flagrun.sources.tables import SCHEMAS, Tables, in_ranges
from flagrun.streaming.intake import landed_games_stream

HISTORY_COLUMNS = [f.name for f in SCHEMAS["history_rows"].fields]
#: Stored rows also keep the roster slot they come from.
HISTORY_ROWS = T.StructType([*SCHEMAS["history_rows"].fields, T.StructField("slot", T.IntegerType())])
OUTCOME_ROWS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("match_id", T.LongType()), ("landed_at", T.TimestampType()), ("outcome", T.StringType()),
    ("reason", T.StringType()), ("player_rows", T.LongType()))])


def history_rows_of(analysis: MatchAnalysis, run_id, extra: tuple[str, ...] = (),
                    counters: DataFrame | None = None) -> DataFrame:
    """Per-match player statistics shaped as history rows of one run."""
    stats = boxscore.match_player_stats(analysis, counters)
    maps = analysis.context.select("match_id", F.coalesce("map_name", F.lit("Unknown Map"))
                                   .alias("map_name"))
    return (stats.join(maps, "match_id")
            .withColumn("run_id", run_id.cast("bigint") if hasattr(run_id, "cast")
                        else F.lit(run_id).cast("bigint"))
            .select(*HISTORY_COLUMNS, *extra))


def run_outcomes(tables: Tables, games: DataFrame | None = None) -> DataFrame:
    """What would become of landed matches (all, unless given) in a run over the imported history."""
    return match_outcomes(tables, tables.games if games is None else games, tables.history_rows)


def publish_record(store: RunStore, run: Run, **record) -> None:
    """The last step of every run."""
    run.commit(**record)


def ingest(tables: Tables, store: RunStore, games: DataFrame, with_rows: bool = True, **record) -> int:
    """One run over landed ``games``: store what became of each match, and the new players' rows.

    The logs are read once, for the matches' own id ranges only.  Nothing of the run is
    visible before its record is published, as the last step.  Returns the run's number.
    """
    ranges = incremental.id_ranges(games)
    run_id = _next_run(tables, store)
    run = store.begin(run_id)
    if ranges:
        scoped = tables.for_match_ranges(ranges)
        held = scoped.history_rows.select("match_id")
        if with_rows:
            held = held.unionByName(store.table("history", HISTORY_ROWS).where(in_ranges(ranges)).select("match_id"))
        if not with_rows:
            run.write("outcomes", match_outcomes(scoped, games, held))
        else:
            landed = stage_table(classified(scoped, games, held), "landed-matches")
            analysis = MatchAnalysis(scoped, games=unjudged(landed))
            players = stage_table(credits.judged_players(analysis), "judged-players")
            outcomes = run.write("outcomes", judged_outcomes(landed, analysis, players))
            # Matches whose logs are still missing bring no rows and stay out of history.
            added = outcomes.where("outcome = 'added' and player_rows > 0").select("match_id")
            accepted = players.where("reason is null and player is not null").drop("reason")
            analysis = MatchAnalysis(scoped, games=landed.join(added, "match_id", "left_semi"))
            run.write("history", history_rows_of(analysis, run_id, ("slot",), accepted))
            # The run's failed match ids also as plain text, one per line.
            sinks.write_failures(outcomes.where("outcome = 'failed'"),
                                 f"{store.path}/failed_ids/run_id={run_id}/attempt={run.attempt}")
    publish_record(store, run, **record)
    return run_id


def _next_run(tables: Tables, store: RunStore) -> int:
    """One past the newest run of the imported history and of the store, rows or not."""
    imported = tables.history_rows.agg(F.max("run_id")).first()[0] or 0
    return max([imported, *(r.run_id for r in store.records())]) + 1


def _ingest_up_to(spark: SparkSession, tables: Tables, store: RunStore, last: int | None) -> int:
    """One run over the landed matches from the stored cursor to ``last``; return its number."""
    # A store that earlier runs wrote goes on from the cursor the last one left.
    stored = read_published_json(spark, f"{store.path}/cursor", SCHEMAS["fetch_cursor"])
    ends = [r.next_match_id for r in store.records() if r.next_match_id is not None]
    ends += [r.next_match_id for r in stored.collect()]
    first = max(ends) if ends else (tables.fetch_cursor.agg(F.max("next_match_id")).first()[0] or 0)
    new = last is not None and last >= first
    games = tables.games.where(F.col("match_id").between(first, last) if new else F.lit(False))
    run_id = ingest(tables, store, games, first_match_id=first, last_match_id=last,
                    next_match_id=last + 1 if new else first)
    if new:
        # For readers of the cursor alone; a run that stops before this has its end on record.
        cursor = spark.createDataFrame([(last + 1,)], SCHEMAS["fetch_cursor"])
        sinks.publish_json_table(cursor, f"{store.path}/cursor")
    return run_id


def ingest_new_matches(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """One incremental run: landed matches past the cursor become a new history run.

    The run takes the matches between the stored cursor and the newest listed id,
    records what became of each, and appends the player rows of those it adds.  Its
    end becomes the next cursor.  A run that stops halfway leaves nothing behind that
    readers see, and the next one starts where it did.
    """
    runs = RunStore(spark, store)
    newest = incremental.latest_match_id(tables.web_landing).agg(F.max("latest_match_id")).first()[0]
    run_id = _ingest_up_to(spark, tables, runs, newest)
    return runs.table("history", HISTORY_ROWS, run_id).select(*HISTORY_COLUMNS)


def ingest_listings(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """One run for every time the site's match list was fetched; return the log of runs.

    Each run starts from the cursor that the one before it stored.
    """
    runs = RunStore(spark, store)
    # One row per fetch of the list; the runs depend on each other, so they go one by one.
    for listing in incremental.listings(tables.web_landing).orderBy("fetched_at").collect():
        _ingest_up_to(spark, tables, runs, listing.last_match_id)
    return run_log(runs)


def run_log(store: RunStore) -> DataFrame:
    """Per run, in order: its id range, the next cursor, and how many matches had each outcome."""
    counts = store.table("outcomes", OUTCOME_ROWS).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    numbers = store.spark.createDataFrame([(i, r.run_id) for i, r in enumerate(store.records(), 1)],
                                          "run bigint, run_id bigint")
    return (numbers.join(store.log(), "run_id").join(counts, "run_id", "left")
            .select("run", "first_match_id", "last_match_id", "next_match_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("landed", "added", "failed", "known", "skipped")]))


def backfill_history(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Append the matches that history lacks, wherever the cursor stands; return their rows.

    Work is chosen by what history lacks, so matches that landed late, or whose logs
    did, are found by the next backfill.  A second run finds nothing and adds nothing.
    """
    runs = RunStore(spark, store)
    held = tables.history_rows.select("match_id").unionByName(
        runs.table("history", HISTORY_ROWS).select("match_id"))
    lacking = stage_table(classified(tables, tables.games, held).where(F.col("eligible") & ~F.col("known"))
                          .select(*SCHEMAS["games"].names), "backfill")
    return runs.table("history", HISTORY_ROWS, ingest(tables, runs, lacking))


def reprocess_history(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Recompute the matches that history holds from their landed logs; return the corrected history.

    The new rows are stored as a run of corrections.  Until its record is published, as
    the last step, readers see the old rows; from then on they see the new ones instead.
    Matches that bring no row, such as those whose logs are missing, keep their old rows.
    """
    runs = RunStore(spark, store)
    held = imported_and_stored(tables, runs).select("match_id")
    games = stage_table(tables.games.join(held, "match_id", "left_semi"), "reprocess")
    run_id = _next_run(tables, runs)
    run = runs.begin(run_id)
    ranges = incremental.id_ranges(games)
    if ranges:
        analysis = MatchAnalysis(tables.for_match_ranges(ranges), games=games)
        run.write("corrections", history_rows_of(analysis, run_id, ("slot",)))
    publish_record(runs, run)
    return corrected_history(tables, runs)


def imported_and_stored(tables: Tables, store: RunStore) -> DataFrame:
    """The imported history and the rows that the store's ingest runs added."""
    return tables.history_rows.unionByName(store.table("history", HISTORY_ROWS).select(*HISTORY_COLUMNS))


def corrected_history(tables: Tables, store: RunStore) -> DataFrame:
    """The whole history, with ``reprocessed`` rows in place of those they correct.

    A match that was corrected more than once has the rows of its newest correction.
    """
    corrections = store.table("corrections", HISTORY_ROWS).select(*HISTORY_COLUMNS)
    newest = corrections.groupBy("match_id").agg(F.max("run_id").alias("run_id"))
    return (imported_and_stored(tables, store).join(newest.select("match_id"), "match_id", "left_anti")
            .select(*HISTORY_COLUMNS, F.lit(False).alias("reprocessed"))
            .unionByName(corrections.join(newest, ["match_id", "run_id"], "left_semi")
                         .select(*HISTORY_COLUMNS, F.lit(True).alias("reprocessed"))))


def append_run_to_history(spark: SparkSession, earlier: DataFrame, run_rows: DataFrame,
                          run_id, store: str) -> DataFrame:
    """Append one run to a history stored partitioned by ``run_id``; return the history.

    Only the run's rows for matches that no earlier run holds are written, into
    the run's own partition of ``store`` with dynamic partition overwrite, so
    rerunning the same run replaces that partition instead of adding to it.
    ``earlier`` is the history before the run (in a deployment, the other
    partitions of the same store); ``run_id`` is the run's id, a value or a
    scalar column.
    """
    sinks.write_history_run(incremental.fresh_run_rows(earlier, run_rows), store)
    written = spark.read.schema(run_rows.schema).parquet(store)
    return earlier.unionByName(written.where(F.col("run_id") == run_id))


def _stream_runs(spark: SparkSession, tables: Tables, landing: str, store: str, pattern: str,
                 with_rows: bool, max_files_per_trigger: int | None) -> RunStore:
    """Every micro-batch of landed match records as a run of the store.

    A run's record names its batch.  After a stop the stream repeats its last batch at
    most; if that batch is on record already, it is left alone.
    """
    runs = RunStore(spark, store)

    def write(batch: DataFrame, batch_id: int) -> None:
        if all(r.batch_id != batch_id for r in runs.records()):
            # The match records are those that landed; the games table may not have them yet.
            ingest(tables, runs, batch, with_rows, batch_id=batch_id)

    query = (landed_games_stream(spark, landing, pattern, max_files_per_trigger).writeStream
             .foreachBatch(write).option("checkpointLocation", f"{runs.path}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return runs


def streaming_match_ingest(spark: SparkSession, tables: Tables, landing: str, store: str,
                           pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The ingest as a stream: each micro-batch of landed matches becomes a history run.

    Only eligible matches not yet held by any run are analysed.  Run it again after
    more records have landed, or after a stop, and it goes on where it was.
    """
    runs = _stream_runs(spark, tables, landing, store, pattern, True, max_files_per_trigger)
    return runs.table("history", HISTORY_ROWS).select(*HISTORY_COLUMNS)


def stream_match_outcomes(spark: SparkSession, tables: Tables, landing: str, store: str,
                          pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A ledger of landed matches: what becomes of each when it meets the imported history.

    A match that lands again is judged again, and its latest landing counts, in
    whatever order the records arrive.
    """
    runs = _stream_runs(spark, tables, landing, store, pattern, False, max_files_per_trigger)
    latest = F.max(F.struct("landed_at", "run_id", "outcome", "reason", "player_rows"))
    return (runs.table("outcomes", OUTCOME_ROWS).groupBy("match_id").agg(latest.alias("o"))
            .select("match_id", "o.outcome", "o.reason", "o.player_rows"))


def store_new_batch_then_cursor(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Write the batch of new landed matches, then store the next cursor; return the cursor.

    The cursor is published only after the batch is safely written, so a
    failure in between leaves the old cursor and the batch is fetched again.
    """
    batch = incremental.select_new_matches(tables.games, tables.fetch_cursor, tables.web_landing)
    batch.write.mode("overwrite").parquet(f"{store}/batch")
    sinks.publish_json_table(incremental.advance_cursor(tables.fetch_cursor, tables.web_landing),
                             f"{store}/cursor")
    return read_published_json(spark, f"{store}/cursor", SCHEMAS["fetch_cursor"])


def publish_cache(spark: SparkSession, cache: DataFrame, store: str, table: str) -> DataFrame:
    """Store a refreshed cache as a new version and read back the published table."""
    sinks.publish_json_table(cache, f"{store}/{table}")
    return read_published_json(spark, f"{store}/{table}", SCHEMAS[table])


def refresh_player_ratings(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Find missing profile links, read ratings, and store both refreshed caches.

    Each cache is computed in full and written to a new version folder; the
    version is only published (its marker written) after the data is complete.
    """
    search = profiles.profile_search_urls(
        profiles.players_missing_profile(tables.roster, tables.profile_cache))
    found = profiles.extract_profile_links(search, tables.web_landing)
    new_profiles = profiles.upsert_profiles(tables.profile_cache, found)
    sinks.publish_json_table(new_profiles, f"{store}/profiles")
    stored = read_published_json(spark, f"{store}/profiles", SCHEMAS["profile_cache"])
    linked = profiles.players_with_profile(tables.roster, stored)
    rated = profiles.extract_profile_ratings(linked, tables.web_landing)
    sinks.publish_json_table(profiles.upsert_ratings(tables.rating_cache, rated), f"{store}/ratings")
    return read_published_json(spark, f"{store}/ratings", SCHEMAS["rating_cache"])


def import_bulk_files(spark: SparkSession, matches_path: str, maps_path: str) -> DataFrame:
    """Matches and maps from bulk files: one row per match, from its latest landing, with its map."""
    maps = bulk.read_bulk_maps(spark, maps_path).select("map_id", "map_name", F.size("tiles").cast("bigint").alias("grid_rows"))
    eligible = is_eligible() & F.coalesce(F.col("grid_rows") >= 1, F.lit(False))
    return (latest_landings(bulk.read_bulk_matches(spark, matches_path)).join(maps, "map_id", "left")
            .select("match_id", "map_id", "time_limit", "group_id", "duration_s", "red_name", "blue_name",
                    F.coalesce("map_name", F.lit("Unknown Map")).alias("map_name"), "grid_rows",
                    eligible.alias("eligible")))


def import_player_caches(spark: SparkSession, profiles_path: str, ratings_path: str) -> DataFrame:
    """One directory of known players from the stored profile links and ratings."""
    links = bulk.read_player_cache(spark, profiles_path, ["url"])
    return links.join(bulk.read_player_cache(spark, ratings_path, ["tier", "skill", "rank"]), "player", "full_outer")


def import_published_csvs(spark: SparkSession, match_files: str, master: str) -> DataFrame:
    """One history from a folder of published match files and a master file, with each row's source."""
    single = published.read_match_files(spark, match_files).withColumn("map_name", F.lit(None).cast("string"))
    return (single.select(F.lit("match_file").alias("source"), "*")
            .unionByName(published.read_master_csv(spark, master).select(F.lit("master").alias("source"), "*")))


def export_match_files(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Write each analysed match's statistics as its own CSV folder, and the
    batch's combined rows (with match id and map name); return the combined rows
    read back from the per-match files."""
    analysis = MatchAnalysis(tables)
    stats = stage_table(boxscore.match_player_stats(analysis), "export-stats")
    sinks.write_match_csvs(stats, f"{store}/matches")
    maps = analysis.context.select("match_id", F.coalesce("map_name", F.lit("Unknown Map"))
                                   .alias("map_name"))
    combined = stats.join(maps, "match_id")
    sinks.write_report_csv(combined, f"{store}/combined", ["match_id", "slot"])
    return read_match_csvs(spark, f"{store}/matches", stats.schema)


def export_reports(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Write the report set of a history: the career report, one CSV folder per map
    (players and team colours, most minutes first) and the map results.

    Returns the career report read back from its CSV, so a reader sees exactly
    what was exported.
    """
    clean = history.clean_history(tables.history_rows)
    results = history.match_results(clean)
    outcomes = history.outcomes(clean)
    overall = reports.overall_report(outcomes, tables.rating_cache)
    sinks.write_report_csv(overall, f"{store}/overall", [F.desc("minutes"), "player_key"])
    sinks.write_per_map_csvs(reports.per_map_report(outcomes), f"{store}/maps")
    sinks.write_report_csv(reports.map_win_rates(results), f"{store}/map_results", ["map_name"])
    return read_report_csv(spark, f"{store}/overall", overall.schema)


def fixed_width_reports(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aligned text renderings of the batch totals and the map results."""
    totals = reports.batch_totals(tables.history_rows).select(
        "run_id", "player", "minutes", "captures", "grabs", "hold", "kd", "score_pct")
    clean = history.clean_history(tables.history_rows)
    maps = reports.map_win_rates(history.match_results(clean))
    parts = [
        sinks.fixed_width_lines(totals, ["run_id", "player"], align_all_right=True)
        .withColumn("report", F.lit("batch_totals")),
        sinks.fixed_width_lines(maps, ["map_name"]).withColumn("report", F.lit("map_results")),
    ]
    return parts[0].unionByName(parts[1]).select("report", "line_no", "line")
