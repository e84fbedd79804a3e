"""The three season marts, each a sum of player_seasons rows.

From a stored player_seasons table they are a plain grouping. From stat lines
they come without those rows: each player-season is summed once, then meets its
names and schools.

Marts select columns, not players: everyone is in all three, mostly with
zeros. Rows with a null name (or, for the skill mart, a null school) are
left out, as a group key must be present. Where a player used two schools in
a season, the quarterback and defensive marts add both rows, so that season
counts twice; this is how the marts have always been defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.operators.lines import player_identities
from gridiron.operators.player_seasons import MERGE_ORDER, PLAYER_SEASON_CTES, category_lists, sum_of_rows

SKILL_MEASURES = (
    "games",
    "carries",
    "rush_yds",
    "rush_tds",
    "fumbles",
    "team_carries",
    "team_rush_yds",
    "team_rush_tds",
    "receptions",
    "rec_yds",
    "rec_tds",
    "team_receptions",
    "team_rec_yds",
    "team_rec_tds",
    "team_attempts",
    "punt_returns",
    "punt_return_yds",
    "punt_return_tds",
    "kick_returns",
    "kick_return_yds",
    "kick_return_tds",
)
QB_MEASURES = (
    "games",
    "completions",
    "attempts",
    "pass_yds",
    "pass_tds",
    "pass_ints",
    "carries",
    "rush_yds",
    "rush_tds",
    "fumbles",
    "team_carries",
    "team_rush_yds",
    "team_rush_tds",
)
DEFENSE_MEASURES = (
    "games",
    "def_pd",
    "def_qb_hur",
    "def_sacks",
    "def_solo",
    "def_td",
    "def_tfl",
    "def_tot",
    "def_int",
    "team_def_pd",
    "team_def_qb_hur",
    "team_def_sacks",
    "team_def_solo",
    "team_def_td",
    "team_def_tfl",
    "team_def_tot",
)

SKILL_KEYS = ("season", "player_id", "name", "school")
QB_KEYS = ("season", "player_id", "name")
DEFENSE_KEYS = ("season", "player_id", "name")


def _resum(player_seasons: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    present = player_seasons.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    return present.groupBy(*keys).agg(*[F.expr(f"CAST(sum({m}) AS BIGINT) AS {m}") for m in measures])


def skill_mart(player_seasons: DataFrame) -> DataFrame:
    """Rushing, receiving and return columns per season, player, name and school."""
    return _resum(player_seasons, SKILL_KEYS, SKILL_MEASURES)


def qb_mart(player_seasons: DataFrame) -> DataFrame:
    """Passing and rushing columns per season, player and name."""
    return _resum(player_seasons, QB_KEYS, QB_MEASURES)


def defense_mart(player_seasons: DataFrame) -> DataFrame:
    """Defensive columns and team defensive denominators per season, player and name.

    Every column is an integer, so no value can be infinite.
    """
    return _resum(player_seasons, DEFENSE_KEYS, DEFENSE_MEASURES)


def _from_lines(clean_lines: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """The mart with these keys and measures; a season counts once for each school under a name that lacks one in its key."""
    sums = sum_of_rows(category_lists(clean_lines, MERGE_ORDER), measures)
    present = player_identities(clean_lines).where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    identities = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return sums.join(identities, list(spec.PLAYER_SEASON)).selectExpr(*keys, *[f"{m} * rows AS {m}" for m in measures])


def skill_mart_from_lines(clean_lines: DataFrame) -> DataFrame:
    return _from_lines(clean_lines, SKILL_KEYS, SKILL_MEASURES)


def qb_mart_from_lines(clean_lines: DataFrame) -> DataFrame:
    return _from_lines(clean_lines, QB_KEYS, QB_MEASURES)


def defense_mart_from_lines(clean_lines: DataFrame) -> DataFrame:
    return _from_lines(clean_lines, DEFENSE_KEYS, DEFENSE_MEASURES)


# DuckDB SQL stating the same tables; see gridiron.operators.lines.

MART_CTES = f"""{PLAYER_SEASON_CTES},
skill_mart AS (
  SELECT season, player_id, name, school,
         CAST(SUM(games) AS BIGINT) AS games, CAST(SUM(carries) AS BIGINT) AS carries,
         CAST(SUM(rush_yds) AS BIGINT) AS rush_yds, CAST(SUM(rush_tds) AS BIGINT) AS rush_tds,
         CAST(SUM(fumbles) AS BIGINT) AS fumbles, CAST(SUM(team_carries) AS BIGINT) AS team_carries,
         CAST(SUM(team_rush_yds) AS BIGINT) AS team_rush_yds, CAST(SUM(team_rush_tds) AS BIGINT) AS team_rush_tds,
         CAST(SUM(receptions) AS BIGINT) AS receptions, CAST(SUM(rec_yds) AS BIGINT) AS rec_yds,
         CAST(SUM(rec_tds) AS BIGINT) AS rec_tds, CAST(SUM(team_receptions) AS BIGINT) AS team_receptions,
         CAST(SUM(team_rec_yds) AS BIGINT) AS team_rec_yds, CAST(SUM(team_rec_tds) AS BIGINT) AS team_rec_tds,
         CAST(SUM(team_attempts) AS BIGINT) AS team_attempts,
         CAST(SUM(punt_returns) AS BIGINT) AS punt_returns, CAST(SUM(punt_return_yds) AS BIGINT) AS punt_return_yds,
         CAST(SUM(punt_return_tds) AS BIGINT) AS punt_return_tds,
         CAST(SUM(kick_returns) AS BIGINT) AS kick_returns, CAST(SUM(kick_return_yds) AS BIGINT) AS kick_return_yds,
         CAST(SUM(kick_return_tds) AS BIGINT) AS kick_return_tds
  FROM player_seasons WHERE name IS NOT NULL AND school IS NOT NULL
  GROUP BY season, player_id, name, school)"""

SKILL_MART_SQL = f"WITH {MART_CTES} SELECT * FROM skill_mart"

QB_MART_SQL = f"""WITH {PLAYER_SEASON_CTES}
SELECT season, player_id, name,
       CAST(SUM(games) AS BIGINT) AS games, CAST(SUM(completions) AS BIGINT) AS completions,
       CAST(SUM(attempts) AS BIGINT) AS attempts, CAST(SUM(pass_yds) AS BIGINT) AS pass_yds,
       CAST(SUM(pass_tds) AS BIGINT) AS pass_tds, CAST(SUM(pass_ints) AS BIGINT) AS pass_ints,
       CAST(SUM(carries) AS BIGINT) AS carries, CAST(SUM(rush_yds) AS BIGINT) AS rush_yds,
       CAST(SUM(rush_tds) AS BIGINT) AS rush_tds, CAST(SUM(fumbles) AS BIGINT) AS fumbles,
       CAST(SUM(team_carries) AS BIGINT) AS team_carries, CAST(SUM(team_rush_yds) AS BIGINT) AS team_rush_yds,
       CAST(SUM(team_rush_tds) AS BIGINT) AS team_rush_tds
FROM player_seasons WHERE name IS NOT NULL
GROUP BY season, player_id, name"""

DEFENSE_MART_SQL = f"""WITH {PLAYER_SEASON_CTES}
SELECT season, player_id, name,
       CAST(SUM(games) AS BIGINT) AS games, CAST(SUM(def_pd) AS BIGINT) AS def_pd,
       CAST(SUM(def_qb_hur) AS BIGINT) AS def_qb_hur, CAST(SUM(def_sacks) AS BIGINT) AS def_sacks,
       CAST(SUM(def_solo) AS BIGINT) AS def_solo, CAST(SUM(def_td) AS BIGINT) AS def_td,
       CAST(SUM(def_tfl) AS BIGINT) AS def_tfl, CAST(SUM(def_tot) AS BIGINT) AS def_tot,
       CAST(SUM(def_int) AS BIGINT) AS def_int,
       CAST(SUM(team_def_pd) AS BIGINT) AS team_def_pd, CAST(SUM(team_def_qb_hur) AS BIGINT) AS team_def_qb_hur,
       CAST(SUM(team_def_sacks) AS BIGINT) AS team_def_sacks, CAST(SUM(team_def_solo) AS BIGINT) AS team_def_solo,
       CAST(SUM(team_def_td) AS BIGINT) AS team_def_td, CAST(SUM(team_def_tfl) AS BIGINT) AS team_def_tfl,
       CAST(SUM(team_def_tot) AS BIGINT) AS team_def_tot
FROM player_seasons WHERE name IS NOT NULL
GROUP BY season, player_id, name"""

SQL_BY_TABLE = {
    "skill_mart": SKILL_MART_SQL,
    "qb_mart": QB_MART_SQL,
    "defense_mart": DEFENSE_MART_SQL,
}
