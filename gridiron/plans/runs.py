"""The write-side jobs as functions of a session and a source folder.

`source` holds the input tables as <name>.parquet and is only read, anew in
every run. A run writes its tables to a new folder under the shared warehouse
(see gridiron.sources.storage). Refreshed seasons are stored there; all other
stat lines are taken from the source as they are, so no run copies the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.operators import careers, comparables, corrections, game_logs, special_teams, team_ratings
from gridiron.plans import jobs, tables
from gridiron.sources.storage import run_folder
from gridiron.sources.tables import read_table, read_written, write_table


def _inputs(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "box_scores"), read_table(spark, source, "schedules")


def ingest_box_scores(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the landed payloads into stored lines partitioned by season."""
    folder = run_folder(spark, "ingest_box_scores")
    box, sched = _inputs(spark, source)
    return jobs.load_box_scores(spark, box, sched, f"{folder}/stat_lines", f"{folder}/rejected_fetches")


def build_season_marts(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild and write the four season tables from all stored lines."""
    return jobs.write_season_tables(
        spark, read_table(spark, source, "stat_lines"), run_folder(spark, "build_season_marts")
    )


def publish_season_csv(spark: SparkSession, source: str) -> DataFrame:
    """Publish the four season tables as headed CSV and return what a consumer reads there."""
    folder = run_folder(spark, "publish_season_csv")
    jobs.write_season_tables(spark, read_table(spark, source, "stat_lines"), folder, csv_root=f"{folder}/csv")
    return jobs.read_published(spark, f"{folder}/csv")


def ingest_json_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Stat lines of the raw weekly payload files."""
    return jobs.load_payload_files(read_table(spark, source, "payload_files"), run_folder(spark, "ingest_json_payloads"))


def stat_corrections(spark: SparkSession, source: str) -> DataFrame:
    """What each later payload file changed in the games it holds."""
    files = read_table(spark, source, "payload_files")
    return corrections.stat_corrections(jobs.store_parsed_files(files, run_folder(spark, "stat_corrections")))


def repair_stored_lines(spark: SparkSession, source: str) -> DataFrame:
    """The stored stat lines after each repeated load has given way to the latest."""
    folder = run_folder(spark, "repair_stored_lines")
    jobs.store_stat_lines(read_table(spark, source, "stat_lines"), f"{folder}/stat_lines", gather=False)
    return jobs.repair_stored_lines(spark, f"{folder}/stat_lines", f"{folder}/staging")


def refile_stray_lines(spark: SparkSession, source: str) -> DataFrame:
    """The stored stat lines after those filed under the opponent's school are back at the player's own."""
    folder = run_folder(spark, "refile_stray_lines")
    jobs.store_stat_lines(read_table(spark, source, "stat_lines"), f"{folder}/stat_lines", gather=False)
    schedules, rosters = read_table(spark, source, "schedules"), read_table(spark, source, "rosters")
    return jobs.refile_stray_lines(
        spark, schedules, rosters, f"{folder}/stat_lines", f"{folder}/staging", f"{folder}/moved_lines"
    )


def _written(table: DataFrame, job: str, by: tuple[str, ...] = ("season",)) -> DataFrame:
    """Write a table to a new folder of the job and return it as stored."""
    path = f"{run_folder(table.sparkSession, job)}/{job}"
    write_table(table, path, by)
    return read_written(table.sparkSession, path, table.columns, table.schema)


def prospect_profile(spark: SparkSession, source: str) -> DataFrame:
    """Write the prospects and their ages beside their receiver profiles."""
    ages, profile = tables.load_player_ages(spark, source), tables.receiver_profile(spark, source)
    return _written(careers.prospect_profile(ages, profile), "prospects", ())


def player_game_log(spark: SparkSession, source: str) -> DataFrame:
    """Write the game logs of all players by season."""
    lines, schedules = tables.clean_stat_lines(spark, source), read_table(spark, source, "schedules")
    return _written(game_logs.player_game_log(lines, schedules), "player_game_log")


def special_teams_mart(spark: SparkSession, source: str) -> DataFrame:
    """Write the season totals of kickers and punters."""
    return _written(special_teams.special_teams_mart(tables.clean_stat_lines(spark, source)), "special_teams_mart")


def team_ratings_from_results(spark: SparkSession, source: str) -> DataFrame:
    """Write every season's team ratings worked out from game results."""
    return _written(team_ratings.team_ratings(read_table(spark, source, "schedules")), "team_ratings")


def similar_receivers(spark: SparkSession, source: str) -> DataFrame:
    """The ten players with the most similar peak team shares to each qualifying receiver."""
    players = comparables.peak_shares(tables.season_peaks(spark, source))
    return comparables.similar_players(_written(players, "receiver_peak_shares", ()))


def _refreshed(spark: SparkSession, source: str, folder: str, seasons) -> DataFrame:
    """The source's stat lines with the chosen seasons replaced by freshly ingested ones.

    A chosen season without new lines keeps its stored ones.
    """
    box, sched = _inputs(spark, source)
    fresh = jobs.store_new_lines(box, sched, f"{folder}/stat_lines", seasons)
    replaced = jobs.touched_seasons(fresh)
    stored = read_table(spark, source, "stat_lines").select(*spec.STAT_LINE_COLUMNS)
    return stored.where(~F.col("season").isin(*replaced)).unionByName(fresh) if replaced else stored


def refresh_seasons(spark: SparkSession, source: str,
                    seasons=spec.DEFAULT_REFRESH_SEASONS) -> DataFrame:
    """All stat lines after replacing the chosen seasons' with freshly ingested ones."""
    return _refreshed(spark, source, run_folder(spark, "refresh_seasons"), seasons)


UPSERT_COLUMNS = ("player_id", "season", "name", "school", "games", "receptions", "rec_yds", "carries", "def_tot")


def upsert_season_marts(spark: SparkSession, source: str,
                        seasons=spec.DEFAULT_REFRESH_SEASONS) -> DataFrame:
    """Store player_seasons, then refresh the chosen seasons and rewrite only theirs."""
    folder = run_folder(spark, "upsert_season_marts")
    jobs.write_player_seasons(read_table(spark, source, "stat_lines"), folder)
    box, sched = _inputs(spark, source)
    table = jobs.upsert_season_marts(spark, box, sched, f"{folder}/stat_lines", folder, seasons)
    return table.select(*UPSERT_COLUMNS)


def weekly_refresh(spark: SparkSession, source: str,
                   seasons=spec.DEFAULT_REFRESH_SEASONS) -> DataFrame:
    """Refresh seasons, report rejects and rebuild every season table and the profile."""
    folder = run_folder(spark, "weekly_refresh")
    return jobs.rebuild_all_tables(
        spark, read_table(spark, source, "box_scores"), _refreshed(spark, source, folder, seasons), folder
    )


REBUILD_COLUMNS = (
    "season", "player_id", "name", "school", "games", "receptions", "rec_yds", "team_receptions", "team_attempts",
)


def rebuild_one_season(spark: SparkSession, source: str, season: int | None = None) -> DataFrame:
    """Rebuild the three marts of one season, by default the latest stored season."""
    lines = read_table(spark, source, "stat_lines")
    if season is None:
        season = lines.agg(F.max("season")).first()[0]
    return jobs.rebuild_one_season(spark, lines, run_folder(spark, "rebuild_one_season"), season).select(*REBUILD_COLUMNS)


def load_ratings(spark: SparkSession, source: str, seasons=spec.DEFAULT_SEASONS) -> DataFrame:
    folder = run_folder(spark, "load_ratings")
    return jobs.load_ratings(spark, read_table(spark, source, "ratings"), f"{folder}/ratings", seasons)


def load_rosters(spark: SparkSession, source: str) -> DataFrame:
    folder = run_folder(spark, "load_rosters")
    return jobs.load_rosters(
        spark, read_table(spark, source, "rosters"), read_table(spark, source, "stat_lines"), f"{folder}/rosters"
    )


def load_schedules(spark: SparkSession, source: str, seasons=spec.DEFAULT_SEASONS) -> DataFrame:
    folder = run_folder(spark, "load_schedules")
    return jobs.load_schedules(spark, read_table(spark, source, "schedules"), f"{folder}/schedules", seasons)
