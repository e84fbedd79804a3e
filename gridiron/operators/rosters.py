"""What rosters tell about stat lines: stray schools, and production that returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions import ieee_divide
from gridiron.operators.lines import CLEAN_LINES_CTE
from gridiron.operators.opponents import game_opponents
from gridiron.operators.team_games import sum_team_measures

TEAM_PLACEHOLDER_ID = -1
PLAYER_GAME = ("season", "game_id", "school", "player_id")
PRODUCTION = ("pass_yds", "rush_yds", "rec_yds", "def_tot")


def rostered(rosters: DataFrame) -> DataFrame:
    """season, school and player_id, once for each athlete on a roster."""
    return rosters.select("season", "school", F.col("athlete_id").alias("player_id")).distinct()


def stray_lines(lines: DataFrame, schedules: DataFrame, rosters: DataFrame) -> DataFrame:
    """Players of a game filed under the opponent's school, with the school they belong to as own_school.

    A player is moved only if the opponent's roster of that season lists them
    and that of the school they are filed under doesn't. One row per player and
    game is compared, not every line.
    """
    athletes = rostered(rosters).groupBy("season", "player_id").agg(F.collect_set("school").alias("own_schools"))
    filed = lines.where(F.col("player_id") != TEAM_PLACEHOLDER_ID).select(*PLAYER_GAME).distinct()
    return (
        filed.join(athletes, ["season", "player_id"])
        .where("NOT array_contains(own_schools, school)")
        .join(game_opponents(schedules), ["game_id", "school"])
        .where("array_contains(own_schools, opponent)")
        .select(*PLAYER_GAME, F.col("opponent").alias("own_school"))
    )


def refile_stray_lines(lines: DataFrame, strays: DataFrame) -> DataFrame:
    """All lines, with those of stray players moved to the players' own school. Nothing else changes."""
    moved = lines.join(strays, list(PLAYER_GAME), "left")
    return moved.withColumn("school", F.coalesce("own_school", "school")).select(*lines.columns)


def moved_lines(lines: DataFrame, strays: DataFrame) -> DataFrame:
    """The lines that refile_stray_lines moves, under their new school, with the former one beside it."""
    moved = lines.join(strays, list(PLAYER_GAME))
    return moved.withColumns({"former_school": F.col("school"), "school": F.col("own_school")}).select(*lines.columns, "former_school")


def returning_production(clean_lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """The share of each team's production of last season that comes from players still on its roster.

    Only teams with a roster this season and lines last season have a row.
    Shares of a total of zero are infinite or NaN, as receivers' shares are.
    """
    team, player = ["season", "school"], ["season", "school", "player_id"]
    athletes = rostered(rosters)
    last = sum_team_measures(clean_lines, PRODUCTION, keys=player).withColumn("season", F.col("season") + 1)
    sums = (
        last.join(athletes.withColumn("returns", F.lit(True)), player, "left")
        .groupBy(*team)
        .agg(F.count(F.lit(1)).alias("players"), F.count("returns").alias("returning"),
             *[F.sum(m).alias(m) for m in PRODUCTION],
             *[F.expr(f"coalesce(sum({m}) FILTER (WHERE returns), 0) AS returning_{m}") for m in PRODUCTION])
    )
    return sums.join(athletes.select(*team).distinct(), team, "left_semi").select(
        *team, "players", "returning", *[ieee_divide(f"returning_{m}", m).alias(m) for m in PRODUCTION]
    )


# DuckDB SQL stating the same tables; see gridiron.operators.lines.

REFILE_STRAY_LINES_SQL = """WITH placed AS (
  SELECT l.*, CASE WHEN l.school = s.home_team THEN s.away_team ELSE s.home_team END AS other
  FROM stat_lines l LEFT JOIN schedules s ON s.game_id = l.game_id AND l.school IN (s.home_team, s.away_team))
SELECT p.* EXCLUDE (other) REPLACE (CASE
  WHEN player_id <> -1
   AND EXISTS (SELECT 1 FROM rosters r WHERE r.season = p.season AND r.athlete_id = p.player_id AND r.school = p.other)
   AND NOT EXISTS (SELECT 1 FROM rosters r WHERE r.season = p.season AND r.athlete_id = p.player_id AND r.school = p.school)
  THEN other ELSE school END AS school)
FROM placed p"""

RETURNING_PRODUCTION_SQL = f"""WITH {CLEAN_LINES_CTE},
lines AS (
  SELECT season + 1 AS season, school, player_id,
         CASE WHEN category = 'passing' AND stat_type = 'YDS' THEN TRY_CAST(stat AS DOUBLE) END AS pass_yds,
         CASE WHEN category = 'rushing' AND stat_type = 'YDS' THEN TRY_CAST(stat AS DOUBLE) END AS rush_yds,
         CASE WHEN category = 'receiving' AND stat_type = 'YDS' THEN TRY_CAST(stat AS DOUBLE) END AS rec_yds,
         CASE WHEN category = 'defensive' AND stat_type = 'TOT' THEN TRY_CAST(stat AS DOUBLE) END AS def_tot
  FROM clean_stat_lines),
flagged AS (
  SELECT *, (season, school, player_id) IN (SELECT (season, school, athlete_id) FROM rosters) AS back FROM lines
  WHERE (season, school) IN (SELECT (season, school) FROM rosters))
SELECT season, school, COUNT(DISTINCT player_id) AS players, COUNT(DISTINCT player_id) FILTER (back) AS returning,
       COALESCE(SUM(pass_yds) FILTER (back), 0) / COALESCE(SUM(pass_yds), 0) AS pass_yds,
       COALESCE(SUM(rush_yds) FILTER (back), 0) / COALESCE(SUM(rush_yds), 0) AS rush_yds,
       COALESCE(SUM(rec_yds) FILTER (back), 0) / COALESCE(SUM(rec_yds), 0) AS rec_yds,
       COALESCE(SUM(def_tot) FILTER (back), 0) / COALESCE(SUM(def_tot), 0) AS def_tot
FROM flagged GROUP BY season, school"""
