"""Jobs that write tables: loads, refreshes and the season-table builds.

Every stored table is Parquet partitioned by season, and every write either
replaces a whole table or replaces exactly the season partitions it carries
(dynamic partition overwrite). So each job can be rerun after a stop at any
point and converges to the same tables, and a refresh never touches the
seasons it was not asked to rebuild. Later steps read the tables earlier
steps wrote, which cuts the lineage at each stored table.

Each job returns a small lazy DataFrame describing what it wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron import spec
from gridiron.operators import careers, corrections, ingest, marts, rosters as roster_checks
from gridiron.operators.lines import CLEAN_LINES_CTE, clean_stat_lines
from gridiron.operators.player_seasons import PLAYER_SEASONS_COLUMNS, player_seasons
from gridiron.sources.tables import (
    read_csv,
    read_stat_lines,
    read_written,
    rewrite_in_place,
    write_csv,
    write_partitions,
    write_table,
)

SEASON_TABLES = ("player_seasons", "skill_mart", "qb_mart", "defense_mart")
MART_COLUMNS = {
    "skill_mart": (*marts.SKILL_KEYS, *marts.SKILL_MEASURES),
    "qb_mart": (*marts.QB_KEYS, *marts.QB_MEASURES),
    "defense_mart": (*marts.DEFENSE_KEYS, *marts.DEFENSE_MEASURES),
}
TABLE_COLUMNS = {"player_seasons": PLAYER_SEASONS_COLUMNS, **MART_COLUMNS}
MART_BUILDERS = {
    "skill_mart": marts.skill_mart,
    "qb_mart": marts.qb_mart,
    "defense_mart": marts.defense_mart,
}


def _seasons(seasons: Iterable[int]) -> list[int]:
    return [int(s) for s in seasons]


def row_counts(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """One row per written table: its name and its row count, which needs no column."""
    parts = [
        spark.read.schema("season int").parquet(f"{root}/{n}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table"), F.col("rows").cast("long").alias("rows")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_stat_lines(lines: DataFrame, path: str, gather: bool = True) -> None:
    """Store stat lines partitioned by season, replacing the seasons `lines` carries.

    Turn `gather` off for lines that are stored as they were read (see write_partitions).
    """
    write_partitions(lines.select(*spec.STAT_LINE_COLUMNS), path, ("season",), gather)


#: The most exceptions to a table that are sent to every task. Beyond, they are joined by shuffling all lines.
MOST_SENT = 2_000_000


def _few(exceptions: DataFrame, path: str) -> tuple[DataFrame, bool]:
    """Exceptions found in a table, stored so that they are worked out once, and whether they are few."""
    write_table(exceptions, path)
    found = read_written(exceptions.sparkSession, path, exceptions.columns, exceptions.schema)
    few = found.count() <= MOST_SENT
    return (F.broadcast(found) if few else found), few


def write_player_seasons(lines: DataFrame, root: str) -> DataFrame:
    """Write the wide player-season table of all of `lines` and return it as stored."""
    wide = player_seasons(clean_stat_lines(lines))
    write_table(wide, f"{root}/player_seasons", ("season",))
    return read_written(lines.sparkSession, f"{root}/player_seasons", PLAYER_SEASONS_COLUMNS, wide.schema)


def write_season_tables(spark: SparkSession, lines: DataFrame, root: str,
                        csv_root: str | None = None) -> DataFrame:
    """Rebuild and write player_seasons and the three marts from `lines`, all seasons.

    player_seasons is written first and the marts are computed from the
    written table, so the wide table is computed once for all three. With
    `csv_root`, each table is also published there as headed CSV.
    """
    stored = {"player_seasons": write_player_seasons(lines, root)}
    for name, build in MART_BUILDERS.items():
        mart = build(stored["player_seasons"])
        write_table(mart, f"{root}/{name}", ("season",))
        stored[name] = read_written(spark, f"{root}/{name}", TABLE_COLUMNS[name], mart.schema)
    if csv_root is not None:
        for name, table in stored.items():
            write_csv(table.withColumnsRenamed(spec.PUBLISHED_NAMES), f"{csv_root}/{name}")
    return row_counts(spark, root, SEASON_TABLES)


def read_published(spark: SparkSession, csv_root: str) -> DataFrame:
    """The four published tables as one, with the table's name first and nulls for columns it lacks."""
    types = {"season": "integer", "name": "string", "school": "string"}
    out = None
    for name, columns in TABLE_COLUMNS.items():
        schema = T.StructType()
        for c in columns:
            schema.add(spec.PUBLISHED_NAMES.get(c, c), types.get(c, "long"))
        table = read_csv(spark, f"{csv_root}/{name}", schema).toDF(*columns).select(F.lit(name).alias("table"), *columns)
        out = table if out is None else out.unionByName(table, allowMissingColumns=True)
    return out


def store_parsed_files(files: DataFrame, root: str) -> DataFrame:
    """Parse landed payload files once, store their games and return them."""
    parsed = ingest.parse_payload_files(files)
    write_table(parsed, f"{root}/payloads")
    return read_written(files.sparkSession, f"{root}/payloads", parsed.columns, parsed.schema)


def load_payload_files(files: DataFrame, root: str) -> DataFrame:
    """Turn landed payload files into stored stat lines and return them.

    Files are parsed once. Those that can't be used are listed in
    rejected_files and never stop the others.
    """
    parsed = store_parsed_files(files, root)
    write_table(parsed.where("games IS NULL").drop("games"), f"{root}/rejected_files")
    return _store_and_read(ingest.payload_file_lines(parsed).select(*spec.STAT_LINE_COLUMNS), f"{root}/stat_lines")


def repair_stored_lines(spark: SparkSession, stored_path: str, staging: str) -> DataFrame:
    """Rid the stored lines of repeated loads, keeping each line's latest one. Returns the stored lines.

    Only games with a line that seems to be stored twice are compared line by line.
    All others are copied as they are, without a shuffle.
    """
    def latest(lines: DataFrame) -> DataFrame:
        games, few = _few(corrections.games_loaded_again(lines), f"{staging}/games-{uuid.uuid4().hex}")
        if not few:
            return corrections.latest_loads(lines).hint("rebalance", "season")
        same = lines["game_id"].eqNullSafe(games["game_id"])
        again = corrections.latest_loads(lines.join(games, same, "left_semi"))
        return lines.join(games, same, "left_anti").unionByName(again.hint("rebalance", "season"))

    rewrite_in_place(spark, stored_path, staging, latest)
    return read_stat_lines(spark, stored_path)


def refile_stray_lines(spark: SparkSession, schedules: DataFrame, rosters: DataFrame, stored_path: str,
                       staging: str, report_path: str) -> DataFrame:
    """Move stored lines filed under the opponent's school to the player's own. Returns the stored lines.

    The moved lines are listed first, with their former school. Each run needs a
    report folder of its own; a rerun after a stop takes the stopped run's, where
    seasons that are already mended keep their list. Stray players are found once;
    while they are few, no line is shuffled.
    """
    def refiled(lines: DataFrame) -> DataFrame:
        found = roster_checks.stray_lines(lines, schedules, rosters)
        strays, few = _few(found, f"{staging}/strays-{uuid.uuid4().hex}")
        write_partitions(roster_checks.moved_lines(lines, strays), report_path, ("season",))
        lines = roster_checks.refile_stray_lines(lines, strays)
        return lines if few else lines.hint("rebalance", "season")

    rewrite_in_place(spark, stored_path, staging, refiled)
    return read_stat_lines(spark, stored_path)


def write_receiver_profile(spark: SparkSession, root: str) -> None:
    """Write the receiver profile from the stored skill mart."""
    skill = read_written(spark, f"{root}/skill_mart", MART_COLUMNS["skill_mart"])
    write_table(careers.receiver_profile(skill), f"{root}/receiver_profile")


def rebuild_one_season(spark: SparkSession, lines: DataFrame, root: str, season: int) -> DataFrame:
    """Rebuild the three marts of one season from that season's clean lines alone.

    Nothing up to the marts crosses seasons, so the rows equal those built
    from all seasons. Only that season's partition of each mart is replaced.
    Returns the season's stored skill-mart rows.
    """
    season_rows = player_seasons(clean_stat_lines(lines.where(F.col("season") == F.lit(int(season)))))
    write_partitions(season_rows, f"{root}/player_seasons", ("season",))
    season_rows = read_written(spark, f"{root}/player_seasons", PLAYER_SEASONS_COLUMNS, season_rows.schema)
    season_rows = season_rows.where(F.col("season") == F.lit(int(season)))
    for name, build in MART_BUILDERS.items():
        write_partitions(build(season_rows), f"{root}/{name}", ("season",))
    skill = read_written(spark, f"{root}/skill_mart", MART_COLUMNS["skill_mart"])
    return skill.where(F.col("season") == F.lit(int(season)))


def new_lines(box_scores: DataFrame, schedules: DataFrame, seasons: Iterable[int]) -> DataFrame:
    """Freshly ingested clean lines of the chosen seasons."""
    chosen = _seasons(seasons)
    return ingest.ingest_box_scores(
        box_scores.where(F.col("season").isin(*chosen)), schedules.where(F.col("season").isin(*chosen))
    )


def store_new_lines(box_scores: DataFrame, schedules: DataFrame, path: str, seasons: Iterable[int]) -> DataFrame:
    """Ingest the chosen seasons once, store their lines and return them as stored."""
    return _store_and_read(new_lines(box_scores, schedules, seasons).select(*spec.STAT_LINE_COLUMNS), path)


def refresh_seasons(box_scores: DataFrame, schedules: DataFrame, stored_path: str,
                    seasons: Iterable[int] = spec.DEFAULT_REFRESH_SEASONS) -> None:
    """Replace the stored lines of the chosen seasons with freshly ingested lines.

    A chosen season whose new result is empty keeps its stored lines, and
    every other season is untouched. Rerunning gives the same table.
    """
    store_stat_lines(new_lines(box_scores, schedules, seasons), stored_path)


def touched_seasons(lines: DataFrame) -> list[int]:
    """Seasons present in `lines`, a refresh result over a bounded list of chosen seasons."""
    return sorted(r["season"] for r in lines.select("season").distinct().collect())


def upsert_season_marts(spark: SparkSession, box_scores: DataFrame, schedules: DataFrame,
                        stored_path: str, root: str,
                        seasons: Iterable[int] = spec.DEFAULT_REFRESH_SEASONS) -> DataFrame:
    """Refresh the chosen seasons' lines and rewrite only those seasons of player_seasons.

    Seasons the refresh did not change keep their stored rows; a refreshed
    season is replaced as a whole, never merged with its older rows.
    Returns the stored player-season table.
    """
    fresh = new_lines(box_scores, schedules, seasons)
    touched = touched_seasons(_store_and_read(fresh.select(*spec.STAT_LINE_COLUMNS), stored_path))
    if touched:
        refreshed = read_stat_lines(spark, stored_path, touched)
        write_partitions(player_seasons(clean_stat_lines(refreshed)), f"{root}/player_seasons", ("season",))
    return read_written(spark, f"{root}/player_seasons", PLAYER_SEASONS_COLUMNS)


def weekly_refresh(spark: SparkSession, box_scores: DataFrame, schedules: DataFrame,
                   stored_path: str, root: str,
                   seasons: Iterable[int] = spec.DEFAULT_REFRESH_SEASONS) -> DataFrame:
    """The weekly run: refresh seasons, report rejects, rebuild every table.

    The chosen seasons' lines are refreshed; rejected fetches are written to
    `rejected_fetches`; the four season tables and the receiver profile are
    rebuilt from all stored seasons. Returns one row per written table.
    """
    refresh_seasons(box_scores, schedules, stored_path, seasons)
    return rebuild_all_tables(spark, box_scores, read_stat_lines(spark, stored_path), root)


def rebuild_all_tables(spark: SparkSession, box_scores: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write the rejected fetches, the four season tables of `lines` and the receiver profile."""
    write_table(ingest.reject_bad_payloads(box_scores), f"{root}/rejected_fetches")
    write_season_tables(spark, lines, root)
    write_receiver_profile(spark, root)
    return row_counts(spark, root, (*SEASON_TABLES, "receiver_profile"))


def _store_and_read(df: DataFrame, path: str, by: tuple[str, ...] = ("season",)) -> DataFrame:
    """Replace the partitions that df has rows for, and return them as stored.

    Partitions that earlier runs left for other seasons are not part of the
    result. The list of partitions is bounded by seasons and season types.
    """
    df = df.persist()
    try:
        write_partitions(df, path, by)
        present = df.select(*by).distinct().collect()
    finally:
        df.unpersist()
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    written = F.lit(False)
    for row in present:
        same = F.lit(True)
        for c in by:
            same = same & (F.col(c) == F.lit(row[c]))
        written = written | same
    return stored.where(written)


def load_ratings(spark: SparkSession, ratings: DataFrame, path: str,
                 seasons: Iterable[int] = spec.DEFAULT_SEASONS) -> DataFrame:
    """Store the ratings of the chosen seasons as they come, one partition per season.

    A season with no ratings writes no partition. Returns the rows of this run.
    """
    return _store_and_read(ratings.where(F.col("season").isin(*_seasons(seasons))), path)


def load_rosters(spark: SparkSession, rosters: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Store rosters only for schools that have clean stat lines in that season.

    The (season, school) list is bounded by the number of teams per season;
    the semi-join keeps every roster row of a listed school, repeats included.
    Returns the rows of this run.
    """
    schools = clean_stat_lines(lines).select("season", "school").distinct()
    active = rosters.join(schools, ["season", "school"], "left_semi").select(*rosters.columns)
    return _store_and_read(active, path)


def load_schedules(spark: SparkSession, schedules: DataFrame, path: str,
                   seasons: Iterable[int] = spec.DEFAULT_SEASONS) -> DataFrame:
    """Store every schedule row of the chosen seasons and list the weeks to fetch.

    Rows are stored by season and season type; a season type with no games
    writes nothing. The weeks to fetch are every regular week and postseason
    weeks below 3, each with its number of games in this run.
    """
    chosen = schedules.where(F.col("season").isin(*_seasons(seasons)))
    return ingest.scheduled_weeks(_store_and_read(chosen, path, ("season", "season_type")))


def load_box_scores(spark: SparkSession, box_scores: DataFrame, schedules: DataFrame,
                    path: str, rejects_path: str) -> DataFrame:
    """Ingest payloads into stored lines partitioned by season, rejects set aside.

    Returns the stored lines of the seasons the payloads carry.
    """
    write_table(ingest.reject_bad_payloads(box_scores), rejects_path)
    fresh = ingest.ingest_box_scores(box_scores, schedules)
    return _store_and_read(fresh.select(*spec.STAT_LINE_COLUMNS), path)


# DuckDB SQL stating what each job leaves behind, over the input tables; see
# gridiron.operators.lines. Refreshed lines are the stored lines with each
# chosen season that has new lines replaced by them.

REFRESH_CTES = f"""{ingest.INGEST_CTES},
refreshed_lines AS (
  SELECT * FROM stat_lines
  WHERE season NOT IN (SELECT DISTINCT season FROM ingested WHERE season IN (2019, 2020))
  UNION ALL
  SELECT * FROM ingested WHERE season IN (2019, 2020))"""

REFRESHED_CAREER_CTES = careers.CAREER_CTES.replace("FROM stat_lines", "FROM refreshed_lines")

SELECT_SEASONS_SQL = "SELECT * FROM stat_lines WHERE season BETWEEN 2004 AND 2020"

BUILD_SEASON_MARTS_SQL = f"""WITH {careers.CAREER_CTES}
SELECT 'player_seasons' AS "table", COUNT(*) AS "rows" FROM player_seasons
UNION ALL SELECT 'skill_mart', COUNT(*) FROM skill_mart
UNION ALL SELECT 'qb_mart', COUNT(*) FROM (SELECT DISTINCT season, player_id, name FROM player_seasons WHERE name IS NOT NULL)
UNION ALL SELECT 'defense_mart', COUNT(*) FROM (SELECT DISTINCT season, player_id, name FROM player_seasons WHERE name IS NOT NULL)"""

REFRESH_SEASONS_SQL = f"WITH {REFRESH_CTES} SELECT * FROM refreshed_lines"

UPSERT_SEASON_MARTS_SQL = f"""WITH {REFRESH_CTES},
{REFRESHED_CAREER_CTES}
SELECT player_id, season, name, school, games, receptions, rec_yds, carries, def_tot FROM player_seasons"""

WEEKLY_REFRESH_SQL = f"""WITH {REFRESH_CTES},
{REFRESHED_CAREER_CTES}
SELECT 'player_seasons' AS "table", COUNT(*) AS "rows" FROM player_seasons
UNION ALL SELECT 'skill_mart', COUNT(*) FROM skill_mart
UNION ALL SELECT 'qb_mart', COUNT(*) FROM (SELECT DISTINCT season, player_id, name FROM player_seasons WHERE name IS NOT NULL)
UNION ALL SELECT 'defense_mart', COUNT(*) FROM (SELECT DISTINCT season, player_id, name FROM player_seasons WHERE name IS NOT NULL)
UNION ALL SELECT 'receiver_profile', COUNT(*) FROM peaks p JOIN careers c ON p.player_id_max = c.player_id_career"""

REBUILD_ONE_SEASON_SQL = f"""WITH {careers.CAREER_CTES}
SELECT season, player_id, name, school, games, receptions, rec_yds, team_receptions, team_attempts
FROM skill_mart WHERE season = (SELECT MAX(season) FROM stat_lines)"""

LOAD_RATINGS_SQL = "SELECT * FROM ratings WHERE season BETWEEN 2004 AND 2020"

LOAD_ROSTERS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT * FROM rosters r
WHERE EXISTS (SELECT 1 FROM clean_stat_lines c WHERE c.season = r.season AND c.school = r.school)"""

LOAD_SCHEDULES_SQL = """SELECT season, season_type, week, COUNT(*) AS games FROM schedules
WHERE season BETWEEN 2004 AND 2020 AND (season_type <> 'postseason' OR week < 3)
GROUP BY season, season_type, week"""

SQL_BY_TABLE = {
    "select_seasons": SELECT_SEASONS_SQL,
    "ingest_box_scores": ingest.INGEST_BOX_SCORES_SQL,
    "build_season_marts": BUILD_SEASON_MARTS_SQL,
    "refresh_seasons": REFRESH_SEASONS_SQL,
    "upsert_season_marts": UPSERT_SEASON_MARTS_SQL,
    "weekly_refresh": WEEKLY_REFRESH_SQL,
    "rebuild_one_season": REBUILD_ONE_SEASON_SQL,
    "load_ratings": LOAD_RATINGS_SQL,
    "load_rosters": LOAD_ROSTERS_SQL,
    "load_schedules": LOAD_SCHEDULES_SQL,
}
