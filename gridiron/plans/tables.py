"""Every table of the pipeline as a function of a session and a source folder.

`source` is a folder holding the input tables as <name>.parquet. Each
function reads what it needs there and returns the table as a lazy
DataFrame; nothing is collected. Jobs that write tables live in
gridiron.plans.jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.operators import careers, game_logs, ingest, lines, marts, opponents, player_seasons as ps, reports, rosters
from gridiron.operators import team_games as tg
from gridiron.sources.tables import load_player_ages as _load_player_ages
from gridiron.sources.tables import read_table

# Category used when a category-level table is asked for without one.
DEFAULT_CATEGORY = spec.RECEIVING


def stat_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "stat_lines")


def clean_stat_lines(spark: SparkSession, source: str) -> DataFrame:
    """The clean lines every season table is built from."""
    return lines.clean_stat_lines(stat_lines(spark, source))


def select_seasons(spark: SparkSession, source: str, seasons=spec.DEFAULT_SEASONS) -> DataFrame:
    """Stored stat lines of the chosen seasons only."""
    from gridiron.sources.tables import select_seasons as _select

    return _select(stat_lines(spark, source), seasons)


def filter_category(spark: SparkSession, source: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Clean lines of one category and its used stat types."""
    return lines.filter_category(clean_stat_lines(spark, source), category)


def split_made_attempted(spark: SparkSession, source: str) -> DataFrame:
    return lines.split_made_attempted(clean_stat_lines(spark, source))


def cast_stat_values(spark: SparkSession, source: str) -> DataFrame:
    return lines.cast_stat_values(clean_stat_lines(spark, source))


def player_identities(spark: SparkSession, source: str) -> DataFrame:
    return lines.player_identities(clean_stat_lines(spark, source))


# Team-game tables.


def team_game_passing(spark: SparkSession, source: str) -> DataFrame:
    return tg.team_game_passing(clean_stat_lines(spark, source))


def team_game_rushing(spark: SparkSession, source: str) -> DataFrame:
    return tg.team_game_rushing(clean_stat_lines(spark, source))


def team_game_receiving(spark: SparkSession, source: str) -> DataFrame:
    return tg.team_game_receiving(clean_stat_lines(spark, source))


def team_game_returns(spark: SparkSession, source: str) -> DataFrame:
    return tg.team_game_returns(clean_stat_lines(spark, source))


def team_game_interceptions(spark: SparkSession, source: str) -> DataFrame:
    return tg.team_game_interceptions(clean_stat_lines(spark, source))


def team_game_defense(spark: SparkSession, source: str) -> DataFrame:
    return tg.team_game_defense(clean_stat_lines(spark, source))


def team_game_totals(spark: SparkSession, source: str) -> DataFrame:
    return tg.team_game_totals(clean_stat_lines(spark, source))


def sum_by_team_game(spark: SparkSession, source: str) -> DataFrame:
    return tg.sum_by_team_game(clean_stat_lines(spark, source))


def attach_team_totals(spark: SparkSession, source: str) -> DataFrame:
    return tg.attach_team_totals(clean_stat_lines(spark, source))


def team_player_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return tg.team_player_reconciliation(clean_stat_lines(spark, source))


# Player-season tables.


def sum_count_by_player_season(spark: SparkSession, source: str) -> DataFrame:
    return ps.sum_count_by_player_season(clean_stat_lines(spark, source))


SUM_TEAM_DENOMINATORS_COLUMNS = (
    "team_completions",
    "team_attempts",
    "team_carries",
    "team_rush_yds",
    "team_rush_tds",
    "team_receptions",
    "team_rec_yds",
    "team_rec_tds",
    "team_def_sacks",
    "team_def_tot",
)


def sum_team_denominators(spark: SparkSession, source: str) -> DataFrame:
    return ps.sum_team_denominators(
        clean_stat_lines(spark, source), team_columns=SUM_TEAM_DENOMINATORS_COLUMNS
    ).select("season", "player_id", "category", "team_games", *SUM_TEAM_DENOMINATORS_COLUMNS)


def player_season_passing(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_season_passing(clean_stat_lines(spark, source))


def player_season_rushing(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_season_rushing(clean_stat_lines(spark, source))


def player_season_receiving(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_season_receiving(clean_stat_lines(spark, source))


def player_season_punt_returns(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_season_punt_returns(clean_stat_lines(spark, source))


def player_season_kick_returns(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_season_kick_returns(clean_stat_lines(spark, source))


def player_season_fumbles(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_season_fumbles(clean_stat_lines(spark, source))


def player_season_interceptions(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_season_interceptions(clean_stat_lines(spark, source))


def player_season_defense(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_season_defense(clean_stat_lines(spark, source))


def category_stats(spark: SparkSession, source: str, category: str = spec.DEFENSIVE,
                   team_level: bool = False) -> DataFrame:
    """Every defensive stat type pivoted into columns per player-season (by default)."""
    return ps.category_stats(clean_stat_lines(spark, source), category, team_level)


def merge_categories(spark: SparkSession, source: str) -> DataFrame:
    return ps.merge_categories(clean_stat_lines(spark, source))


def player_seasons(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_seasons(clean_stat_lines(spark, source))


def player_games(spark: SparkSession, source: str) -> DataFrame:
    return ps.player_games(clean_stat_lines(spark, source))


def attach_identity(spark: SparkSession, source: str) -> DataFrame:
    return ps.attach_identity(clean_stat_lines(spark, source))


# Marts.


def skill_mart(spark: SparkSession, source: str) -> DataFrame:
    return marts.skill_mart_from_lines(clean_stat_lines(spark, source))


def qb_mart(spark: SparkSession, source: str) -> DataFrame:
    return marts.qb_mart_from_lines(clean_stat_lines(spark, source))


def defense_mart(spark: SparkSession, source: str) -> DataFrame:
    return marts.defense_mart_from_lines(clean_stat_lines(spark, source))


# Receiver profiles.


def receiver_season_shares(spark: SparkSession, source: str) -> DataFrame:
    return careers.receiver_season_shares(skill_mart(spark, source))


def receiver_season_maxima(spark: SparkSession, source: str) -> DataFrame:
    return careers.receiver_season_maxima(skill_mart(spark, source))


def season_peaks(spark: SparkSession, source: str) -> DataFrame:
    return careers.season_peaks(skill_mart(spark, source))


def last_season(spark: SparkSession, source: str) -> DataFrame:
    return careers.last_season(skill_mart(spark, source))


def career_sums(spark: SparkSession, source: str) -> DataFrame:
    return careers.career_sums(skill_mart(spark, source))


def career_totals(spark: SparkSession, source: str) -> DataFrame:
    return careers.career_totals(skill_mart(spark, source))


def receiver_profile(spark: SparkSession, source: str) -> DataFrame:
    """Best-season peaks beside career totals: the pipeline's final result."""
    return careers.receiver_profile(skill_mart(spark, source))


# Box-score ingestion.


def box_scores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "box_scores")


def schedules(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "schedules")


def flatten_box_scores(spark: SparkSession, source: str) -> DataFrame:
    return ingest.flatten_box_scores(box_scores(spark, source))


def reject_bad_payloads(spark: SparkSession, source: str) -> DataFrame:
    return ingest.reject_bad_payloads(box_scores(spark, source))


def filter_postseason_weeks(spark: SparkSession, source: str) -> DataFrame:
    return ingest.filter_postseason_weeks(schedules(spark, source)).select(
        "game_id", "season", "week", "season_type", "start_date", "home_team", "away_team"
    )


def restrict_to_schedule(spark: SparkSession, source: str) -> DataFrame:
    restricted = ingest.restrict_to_schedule(box_scores(spark, source), schedules(spark, source))
    return restricted.select(
        "game_id",
        "season",
        "season_type",
        "week",
        "fetched_at",
        "error",
        F.when(F.col("teams").isNull(), 0).otherwise(F.size("teams")).cast("int").alias("teams_count"),
    )


def ingest_box_scores(spark: SparkSession, source: str) -> DataFrame:
    return ingest.ingest_box_scores(box_scores(spark, source), schedules(spark, source))


def union_stored_and_new_lines(spark: SparkSession, source: str) -> DataFrame:
    return ingest.union_stored_and_new_lines(stat_lines(spark, source), ingest_box_scores(spark, source))


def load_player_ages(spark: SparkSession, source: str) -> DataFrame:
    return _load_player_ages(read_table(spark, source, "player_ages"))


def category_stats_team_level(spark: SparkSession, source: str) -> DataFrame:
    """Every defensive stat type pivoted into columns per team-game; null where it has no such line."""
    table = ps.category_stats(clean_stat_lines(spark, source), spec.DEFENSIVE, team_level=True)
    keys = ("season", "game_id", "school")
    return table.toDF(*(c if c in keys else "def_" + c.lower().replace(" ", "_") for c in table.columns))


def opponent_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Mean rating of the opponents behind each player-season and skill category."""
    return opponents.opponent_ratings(
        clean_stat_lines(spark, source), schedules(spark, source), read_table(spark, source, "ratings")
    )


def season_leaders(spark: SparkSession, source: str) -> DataFrame:
    """The leading receivers of every season by each team share."""
    return reports.season_leaders(receiver_season_shares(spark, source))


def missing_box_scores(spark: SparkSession, source: str) -> DataFrame:
    """Scheduled team-games whose weeks should be fetched again."""
    return reports.missing_box_scores(*(read_table(spark, source, t) for t in ("schedules", "stat_lines", "box_scores")))


def season_to_date_shares(spark: SparkSession, source: str) -> DataFrame:
    """Each receiver's totals and team shares as they stood after every week played."""
    return game_logs.season_to_date_shares(clean_stat_lines(spark, source))


def returning_production(spark: SparkSession, source: str) -> DataFrame:
    """How much of each team's production of last season is still on its roster."""
    return rosters.returning_production(clean_stat_lines(spark, source), read_table(spark, source, "rosters"))
