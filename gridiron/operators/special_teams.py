"""The special-teams mart: season totals of kickers and punters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.functions import attempted_sql, made_sql, number_sql, sql_string
from gridiron.operators.lines import CLEAN_LINES_CTE

KICKING, PUNTING = "kicking", "punting"
#: Each measure's category, stat type and part of the printed value.
TOTALS = {
    "fg_made": (KICKING, "FG", "made"),
    "fg_attempted": (KICKING, "FG", "attempted"),
    "xp_made": (KICKING, "XP", "made"),
    "xp_attempted": (KICKING, "XP", "attempted"),
    "points": (KICKING, "PTS", "value"),
    "punts": (PUNTING, "NO", "value"),
    "punt_yds": (PUNTING, "YDS", "value"),
    "touchbacks": (PUNTING, "TB", "value"),
    "inside_20": (PUNTING, "In 20", "value"),
}
LONGEST = {"fg_long": (KICKING, "LONG", "value"), "punt_long": (PUNTING, "LONG", "value")}
COLUMNS = (
    "season", "player_id", "name", "games", "fg_made", "fg_attempted", "xp_made", "xp_attempted", "points", "fg_long",
    "punts", "punt_yds", "touchbacks", "inside_20", "punt_long",
)


def _value(category: str, stat_type: str, part: str) -> str:
    number = {"made": made_sql, "attempted": attempted_sql, "value": lambda: number_sql("stat", "BIGINT")}[part]()
    return f"CASE WHEN category = {sql_string(category)} AND stat_type = {sql_string(stat_type)} THEN {number} END"


def special_teams_mart(clean_lines: DataFrame) -> DataFrame:
    """Season totals of kickers and punters, once under every name of the player-season.

    games counts the games with a kicking or punting line. Totals without lines
    are 0, the longest kick and punt null. Schools play no part, so a transfer
    during a season doubles nothing.
    """
    player = list(spec.PLAYER_SEASON)
    by_game = clean_lines.where(F.col("category").isin(KICKING, PUNTING)).groupBy(*player, "game_id").agg(
        *[F.expr(f"sum({_value(*source)}) AS {m}") for m, source in TOTALS.items()],
        *[F.expr(f"max({_value(*source)}) AS {m}") for m, source in LONGEST.items()],
    )
    totals = by_game.groupBy(*player).agg(
        F.count("game_id").alias("games"),
        *[F.expr(f"coalesce(sum({m}), 0) AS {m}") for m in TOTALS], *[F.max(m).alias(m) for m in LONGEST],
    )
    names = clean_lines.where("name IS NOT NULL").select(*player, "name").distinct()
    return totals.join(names, player).select(*COLUMNS)


SPECIAL_TEAMS_MART_SQL = f"""WITH {CLEAN_LINES_CTE},
lines AS (SELECT *, category || ' ' || stat_type AS kind FROM clean_stat_lines WHERE category IN ('kicking', 'punting')),
totals AS (
  SELECT season, player_id, COUNT(DISTINCT game_id) AS games,
    CAST(COALESCE(SUM(TRY_CAST(split_part(stat, '/', 1) AS BIGINT)) FILTER (kind = 'kicking FG'), 0) AS BIGINT) AS fg_made,
    CAST(COALESCE(SUM(TRY_CAST(split_part(stat, '/', 2) AS BIGINT)) FILTER (kind = 'kicking FG'), 0) AS BIGINT) AS fg_attempted,
    CAST(COALESCE(SUM(TRY_CAST(split_part(stat, '/', 1) AS BIGINT)) FILTER (kind = 'kicking XP'), 0) AS BIGINT) AS xp_made,
    CAST(COALESCE(SUM(TRY_CAST(split_part(stat, '/', 2) AS BIGINT)) FILTER (kind = 'kicking XP'), 0) AS BIGINT) AS xp_attempted,
    CAST(COALESCE(SUM(TRY_CAST(stat AS BIGINT)) FILTER (kind = 'kicking PTS'), 0) AS BIGINT) AS points,
    MAX(TRY_CAST(stat AS BIGINT)) FILTER (kind = 'kicking LONG') AS fg_long,
    CAST(COALESCE(SUM(TRY_CAST(stat AS BIGINT)) FILTER (kind = 'punting NO'), 0) AS BIGINT) AS punts,
    CAST(COALESCE(SUM(TRY_CAST(stat AS BIGINT)) FILTER (kind = 'punting YDS'), 0) AS BIGINT) AS punt_yds,
    CAST(COALESCE(SUM(TRY_CAST(stat AS BIGINT)) FILTER (kind = 'punting TB'), 0) AS BIGINT) AS touchbacks,
    CAST(COALESCE(SUM(TRY_CAST(stat AS BIGINT)) FILTER (kind = 'punting In 20'), 0) AS BIGINT) AS inside_20,
    MAX(TRY_CAST(stat AS BIGINT)) FILTER (kind = 'punting LONG') AS punt_long
  FROM lines GROUP BY season, player_id)
SELECT n.name, t.* FROM totals t
JOIN (SELECT DISTINCT season, player_id, name FROM clean_stat_lines WHERE name IS NOT NULL) n USING (season, player_id)"""
