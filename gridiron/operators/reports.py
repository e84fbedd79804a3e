"""Reports over the season tables and the stored lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.operators import ingest

SHARES = ("ms_rec", "ms_rec_yds", "ms_rec_td", "est_yprr")
LEADERS = 25


def season_leaders(shares: DataFrame, places: int = LEADERS) -> DataFrame:
    """Receivers with more than 30 receptions ranked by each team share, season by season.

    Ties share a rank, so a season may list more than `places` rows. Shares
    that are not finite numbers are not ranked, nor is the team placeholder.
    """
    pairs = ", ".join(f"'{m}', {m}" for m in SHARES)
    values = shares.where("receptions > 30 AND player_id != -1").selectExpr(
        "season", "player_id", "name", "school", f"stack({len(SHARES)}, {pairs}) AS (measure, value)"
    ).where("value < double('infinity') AND value > double('-infinity')")
    order = Window.partitionBy("season", "measure").orderBy(F.desc("value"))
    return (
        values.withColumn("rank", F.rank().over(order).cast("long"))
        .where(F.col("rank") <= places)
        .select("season", "measure", "rank", "player_id", "name", "school", "value")
    )


def missing_box_scores(schedules: DataFrame, lines: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Scheduled team-games without any stat line, stored or landed.

    whole_game tells whether the opponent has none either.
    """
    games = ingest.filter_postseason_weeks(schedules)
    week = ["season", "season_type", "week"]
    teams = games.select("game_id", F.col("home_team").alias("school"), F.col("away_team").alias("opponent"), *week).union(
        games.select("game_id", "away_team", "home_team", *week)
    )
    landed = ingest.flatten_box_scores(box_scores).select("game_id", "school")
    known = lines.select("game_id", "school").union(landed).distinct()
    missing = teams.join(known, ["game_id", "school"], "left_anti")
    return missing.select(
        "game_id", "school", "opponent", *week,
        (F.count(F.lit(1)).over(Window.partitionBy("game_id")) == 2).alias("whole_game"),
    )


SEASON_LEADERS_SQL = """
SELECT season, measure, rank, player_id, name, school, value FROM (
  SELECT *, rank() OVER (PARTITION BY season, measure ORDER BY value DESC) AS rank FROM (
    UNPIVOT (SELECT * FROM receiver_season_shares WHERE receptions > 30 AND player_id <> -1)
    ON ms_rec, ms_rec_yds, ms_rec_td, est_yprr INTO NAME measure VALUE value)
  WHERE isfinite(value))
WHERE rank <= 25"""
