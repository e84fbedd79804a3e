"""Strength of schedule: who a team played, and how strong those teams were rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.operators.lines import CLEAN_LINES_CTE, is_used

SKILL_CATEGORIES = (spec.PASSING, spec.RUSHING, spec.RECEIVING, spec.PUNT_RETURNS, spec.KICK_RETURNS)


def game_opponents(schedules: DataFrame) -> DataFrame:
    """game_id, school and opponent, once for each side of every scheduled game."""
    home, away = F.col("home_team"), F.col("away_team")
    return schedules.select("game_id", home.alias("school"), away.alias("opponent")).union(
        schedules.select("game_id", away, home)
    ).dropDuplicates(["game_id", "school"])


def opponent_ratings(clean_lines: DataFrame, schedules: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating of the opponents behind each player-season and skill category.

    Every team-game with a used line of the category counts once, whatever the
    number of lines. Games that aren't scheduled, schools that didn't take part
    in the scheduled game and opponents without a rating of that season count
    as games but not as rated ones. Ratings are added up as decimals, so the
    mean doesn't depend on the order of rows.
    """
    team_games = clean_lines.where(is_used(SKILL_CATEGORIES, with_made_attempted=False)).select(
        "season", "player_id", "category", "game_id", "school"
    ).distinct()
    rated = ratings.dropDuplicates(["season", "school"]).select(
        "season", F.col("school").alias("opponent"), F.col("rating").cast("decimal(28,12)").alias("rating")
    )
    return (
        team_games.join(game_opponents(schedules), ["game_id", "school"], "left")
        .join(rated, ["season", "opponent"], "left")
        .groupBy("season", "player_id", "category")
        .agg(F.count(F.lit(1)).alias("games"), F.count("rating").alias("rated_games"), F.sum("rating").alias("sum"))
        .select(
            "season", "player_id", "category", "games", "rated_games",
            F.when(F.col("rated_games") > 0, F.round(F.col("sum").cast("double") / F.col("rated_games"), 8)).alias("opp_rating"),
        )
    )


OPPONENT_RATINGS_SQL = f"""WITH {CLEAN_LINES_CTE},
team_games AS (
  SELECT DISTINCT season, player_id, category, game_id, school FROM clean_stat_lines
  WHERE (category = 'passing' AND stat_type IN ('YDS', 'TD', 'INT'))
     OR (category = 'rushing' AND stat_type IN ('CAR', 'YDS', 'TD'))
     OR (category = 'receiving' AND stat_type IN ('REC', 'YDS', 'TD'))
     OR (category IN ('puntReturns', 'kickReturns') AND stat_type IN ('NO', 'YDS', 'TD'))),
strength AS (SELECT season, school, ANY_VALUE(rating) AS rating FROM ratings GROUP BY season, school)
SELECT t.season, t.player_id, t.category, COUNT(*) AS games, COUNT(r.rating) AS rated_games,
       ROUND(CAST(SUM(CAST(r.rating AS DECIMAL(28, 12))) AS DOUBLE) / NULLIF(COUNT(r.rating), 0), 8) AS opp_rating
FROM team_games t
LEFT JOIN schedules s ON s.game_id = t.game_id AND t.school IN (s.home_team, s.away_team)
LEFT JOIN strength r ON r.season = t.season
  AND r.school = CASE WHEN t.school = s.home_team THEN s.away_team ELSE s.home_team END
GROUP BY t.season, t.player_id, t.category"""
