"""Player tables by game and by week: game logs, and shares as they stood during a season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.operators.careers import with_shares
from gridiron.operators.lines import LINE_CTES, is_used
from gridiron.operators.team_games import TEAM_GAME, TEAM_GAME_TOTALS_CTE, measure_sum, sum_team_measures

#: Measures that players have and teams have no total of.
PLAYER_ONLY = tuple(
    spec.TeamMeasure(name, category, stat_type)
    for category in (spec.FUMBLES, spec.PUNT_RETURNS, spec.KICK_RETURNS)
    for stat_type, name in spec.PLAYER_MEASURES[category].items()
)
LOG_MEASURES = (
    "completions", "attempts", "pass_yds", "pass_tds", "pass_ints", "carries", "rush_yds", "rush_tds", "fumbles",
    "receptions", "rec_yds", "rec_tds", "punt_returns", "punt_return_yds", "punt_return_tds",
    "kick_returns", "kick_return_yds", "kick_return_tds", "def_int",
    "def_pd", "def_qb_hur", "def_sacks", "def_solo", "def_td", "def_tfl", "def_tot",
)


def player_game_log(clean_lines: DataFrame, schedules: DataFrame) -> DataFrame:
    """Everything a player did in a game in one row, with the opponent and the date.

    A measure without lines is 0. The name is one of those printed in that game.
    Opponent and date are null for games that aren't scheduled and for schools
    that don't take part in the scheduled game. Lines are added up before they
    meet the schedule.
    """
    measures = {m.name: m for m in (*spec.TEAM_MEASURES, *PLAYER_ONLY)}
    logs = clean_lines.where(is_used()).groupBy(*TEAM_GAME, "player_id").agg(
        F.max("name").alias("name"), *[measure_sum(measures[m], m) for m in LOG_MEASURES]
    )
    games = schedules.select("game_id", "home_team", "away_team", F.col("start_date").alias("start"))
    return logs.join(games, "game_id", "left").select(
        *TEAM_GAME, "player_id", "name",
        F.expr("CASE school WHEN home_team THEN away_team WHEN away_team THEN home_team END AS opponent"),
        F.expr("CASE WHEN school IN (home_team, away_team) THEN start END AS start_date"),
        *LOG_MEASURES,
    )


def season_to_date_shares(clean_lines: DataFrame) -> DataFrame:
    """Each receiver's totals and team shares after every week with a receiving line.

    Postseason weeks follow all others. A team-game counts from the first week
    in which the player has a line of it, and once only, even if its lines
    carry different weeks.
    """
    own, team = ["receptions", "rec_yds", "rec_tds"], ["receptions", "rec_yds", "rec_tds", "attempts"]
    player, week = list(spec.PLAYER_SEASON), ["postseason", "week"]
    lines = clean_lines.where(is_used([spec.RECEIVING])).withColumn("postseason", F.expr("season_type = 'postseason'"))
    by_game = sum_team_measures(lines, own, keys=[*TEAM_GAME, "player_id", *week])
    totals = sum_team_measures(clean_lines.where(is_used([spec.PASSING, spec.RECEIVING])), team, prefix="team_")
    first = F.row_number().over(Window.partitionBy(*TEAM_GAME, "player_id").orderBy(*week)) == 1
    weekly = (
        by_game.withColumn("first", first)
        .join(totals, TEAM_GAME)
        .groupBy(*player, *week)
        .agg(*[F.sum(c).alias(c) for c in own],
             *[F.expr(f"coalesce(sum(team_{c}) FILTER (WHERE first), 0) AS team_{c}") for c in team])
    )
    so_far = Window.partitionBy(*player).orderBy(*week).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = [*own, *[f"team_{c}" for c in team]]
    return with_shares(weekly.select(*player, *week, *[F.sum(c).over(so_far).alias(c) for c in columns]))


# DuckDB SQL stating the same tables; see gridiron.operators.lines.


def _sum_sql(name: str, category: str, stat_type: str, dtype: str = "BIGINT", text: str = "stat") -> str:
    value = f"TRY_CAST({text} AS {dtype})"
    return f"""CAST(COALESCE(SUM({value}) FILTER (category = '{category}' AND stat_type = '{stat_type}'), 0) AS {dtype}) AS {name}"""


PLAYER_GAME_LOG_SQL = f"""WITH {LINE_CTES},
logs AS (SELECT season, game_id, school, player_id, MAX(name) AS name,
    {_sum_sql("completions", "passing", "C/ATT", text="split_part(stat, '/', 1)")},
    {_sum_sql("attempts", "passing", "C/ATT", text="split_part(stat, '/', 2)")},
    {_sum_sql("pass_yds", "passing", "YDS")}, {_sum_sql("pass_tds", "passing", "TD")},
    {_sum_sql("pass_ints", "passing", "INT")}, {_sum_sql("carries", "rushing", "CAR")},
    {_sum_sql("rush_yds", "rushing", "YDS")}, {_sum_sql("rush_tds", "rushing", "TD")},
    {_sum_sql("fumbles", "fumbles", "FUM")}, {_sum_sql("receptions", "receiving", "REC")},
    {_sum_sql("rec_yds", "receiving", "YDS")}, {_sum_sql("rec_tds", "receiving", "TD")},
    {_sum_sql("punt_returns", "puntReturns", "NO")}, {_sum_sql("punt_return_yds", "puntReturns", "YDS")},
    {_sum_sql("punt_return_tds", "puntReturns", "TD")}, {_sum_sql("kick_returns", "kickReturns", "NO")},
    {_sum_sql("kick_return_yds", "kickReturns", "YDS")}, {_sum_sql("kick_return_tds", "kickReturns", "TD")},
    {_sum_sql("def_int", "interceptions", "INT")}, {_sum_sql("def_pd", "defensive", "PD", "DOUBLE")},
    {_sum_sql("def_qb_hur", "defensive", "QB HUR", "DOUBLE")}, {_sum_sql("def_sacks", "defensive", "SACKS", "DOUBLE")},
    {_sum_sql("def_solo", "defensive", "SOLO", "DOUBLE")}, {_sum_sql("def_td", "defensive", "TD", "DOUBLE")},
    {_sum_sql("def_tfl", "defensive", "TFL", "DOUBLE")}, {_sum_sql("def_tot", "defensive", "TOT", "DOUBLE")}
  FROM used_lines GROUP BY season, game_id, school, player_id)
SELECT l.*, s.start_date, CASE WHEN l.school = s.home_team THEN s.away_team ELSE s.home_team END AS opponent
FROM logs l LEFT JOIN schedules s ON s.game_id = l.game_id AND l.school IN (s.home_team, s.away_team)"""

SEASON_TO_DATE_SHARES_SQL = f"""WITH {LINE_CTES},
{TEAM_GAME_TOTALS_CTE},
lines AS (
  SELECT season, player_id, season_type = 'postseason' AS postseason, week, game_id, school, stat_type, CAST(stat AS BIGINT) AS value
  FROM used_lines WHERE category = 'receiving'),
weeks AS (SELECT DISTINCT season, player_id, postseason, week FROM lines),
own AS (
  SELECT w.*, CAST(COALESCE(SUM(value) FILTER (stat_type = 'REC'), 0) AS BIGINT) AS receptions,
         CAST(COALESCE(SUM(value) FILTER (stat_type = 'YDS'), 0) AS BIGINT) AS rec_yds,
         CAST(COALESCE(SUM(value) FILTER (stat_type = 'TD'), 0) AS BIGINT) AS rec_tds
  FROM weeks w JOIN lines l ON l.season = w.season AND l.player_id = w.player_id
    AND (l.postseason, l.week) <= (w.postseason, w.week)
  GROUP BY ALL),
games AS (
  SELECT DISTINCT w.*, l.game_id, l.school
  FROM weeks w JOIN lines l ON l.season = w.season AND l.player_id = w.player_id
    AND (l.postseason, l.week) <= (w.postseason, w.week)),
team AS (
  SELECT season, player_id, postseason, week,
         CAST(SUM(team_receptions) AS BIGINT) AS team_receptions, CAST(SUM(team_rec_yds) AS BIGINT) AS team_rec_yds,
         CAST(SUM(team_rec_tds) AS BIGINT) AS team_rec_tds, CAST(SUM(team_attempts) AS BIGINT) AS team_attempts
  FROM games JOIN team_game_totals USING (season, game_id, school) GROUP BY ALL)
SELECT *, CAST(receptions AS DOUBLE) / team_receptions AS ms_rec, CAST(rec_yds AS DOUBLE) / team_rec_yds AS ms_rec_yds,
       CAST(rec_tds AS DOUBLE) / team_rec_tds AS ms_rec_td, CAST(rec_yds AS DOUBLE) / team_attempts AS est_yprr
FROM own JOIN team USING (season, player_id, postseason, week)"""
