"""Each table equals the DuckDB statement written for it, on real and on odd data.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from gridiron.operators import careers, game_logs, ingest, lines, marts, player_seasons, rosters, team_games
from gridiron.plans import tables
from tests.compare import assert_same_rows, duck_over
from tests.conftest import data_dir

CASES = {
    "clean_stat_lines": lines.CLEAN_STAT_LINES_SQL,
    "filter_category": lines.RECEIVING_LINES_SQL,
    "cast_stat_values": lines.CAST_STAT_VALUES_SQL,
    "split_made_attempted": lines.SPLIT_MADE_ATTEMPTED_SQL,
    "player_identities": lines.PLAYER_IDENTITIES_SQL,
    "team_game_totals": team_games.TEAM_GAME_TOTALS_SQL,
    "team_game_passing": team_games.TEAM_GAME_PASSING_SQL,
    "team_game_rushing": team_games.TEAM_GAME_RUSHING_SQL,
    "team_game_receiving": team_games.TEAM_GAME_RECEIVING_SQL,
    "team_game_returns": team_games.TEAM_GAME_RETURNS_SQL,
    "team_game_interceptions": team_games.TEAM_GAME_INTERCEPTIONS_SQL,
    "team_game_defense": team_games.TEAM_GAME_DEFENSE_SQL,
    "sum_by_team_game": team_games.SUM_BY_TEAM_GAME_SQL,
    "attach_team_totals": team_games.ATTACH_TEAM_TOTALS_SQL,
    "sum_count_by_player_season": player_seasons.SUM_COUNT_BY_PLAYER_SEASON_SQL,
    "sum_team_denominators": player_seasons.SUM_TEAM_DENOMINATORS_SQL,
    "player_season_passing": player_seasons.PLAYER_SEASON_PASSING_SQL,
    "player_season_rushing": player_seasons.PLAYER_SEASON_RUSHING_SQL,
    "player_season_receiving": player_seasons.PLAYER_SEASON_RECEIVING_SQL,
    "player_season_punt_returns": player_seasons.PLAYER_SEASON_PUNT_RETURNS_SQL,
    "player_season_kick_returns": player_seasons.PLAYER_SEASON_KICK_RETURNS_SQL,
    "player_season_fumbles": player_seasons.PLAYER_SEASON_FUMBLES_SQL,
    "player_season_interceptions": player_seasons.PLAYER_SEASON_INTERCEPTIONS_SQL,
    "player_season_defense": player_seasons.PLAYER_SEASON_DEFENSE_SQL,
    "merge_categories": player_seasons.MERGE_CATEGORIES_SQL,
    "player_seasons": player_seasons.PLAYER_SEASONS_SQL,
    "player_games": player_seasons.PLAYER_GAMES_SQL,
    "attach_identity": player_seasons.ATTACH_IDENTITY_SQL,
    "season_to_date_shares": game_logs.SEASON_TO_DATE_SHARES_SQL,
    "returning_production": rosters.RETURNING_PRODUCTION_SQL,
}
EXTRA = {}
for module in (marts, careers, ingest):
    EXTRA.update(getattr(module, "SQL_BY_TABLE", {}))
CASES.update(EXTRA)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_table_matches_sql(spark, source, name):
    con = duck_over(source)
    df = getattr(tables, name)(spark, source)
    assert_same_rows(df, con, CASES[name])
