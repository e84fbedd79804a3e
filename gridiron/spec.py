"""The stat vocabulary of a box score, as the season tables use it.

Every team-game and player-season table is driven by the declarations here:
which categories and stat types count, what each becomes as a measure, which
categories count toward games played and which team totals serve as a
player's denominators.
"""

from __future__ import annotations

from dataclasses import dataclass

# Names a feed prints for plays credited to the team rather than an athlete.
# Matching is exact: other spellings such as 'TEAM' or 'Team ' are kept.
PLACEHOLDER_NAMES = (" Team", "Team", "- Team")

# The value a feed prints where a stat does not apply.
MISSING_STAT = "--"

# Postseason weeks from this one on are not part of a season's tables.
FIRST_EXCLUDED_POSTSEASON_WEEK = 3

# Seasons a full load covers, and the seasons a weekly refresh rewrites.
DEFAULT_SEASONS = tuple(range(2004, 2021))
DEFAULT_REFRESH_SEASONS = (2019, 2020)

# Receiver profile thresholds: a peak season needs more receptions than this,
# and a career must end after this season. Both comparisons are strict.
PEAK_RECEPTIONS_ABOVE = 30
CAREER_LAST_SEASON_AFTER = 2005

PASSING = "passing"
RUSHING = "rushing"
RECEIVING = "receiving"
PUNT_RETURNS = "puntReturns"
KICK_RETURNS = "kickReturns"
FUMBLES = "fumbles"
INTERCEPTIONS = "interceptions"
DEFENSIVE = "defensive"

# The passing stat type that holds 'made/attempted' text.
MADE_ATTEMPTED = "C/ATT"

# Stat types each category contributes to the season tables; None keeps every type.
USED_STAT_TYPES: dict[str, tuple[str, ...] | None] = {
    PASSING: ("C/ATT", "YDS", "TD", "INT"),
    RUSHING: ("CAR", "YDS", "TD"),
    RECEIVING: ("REC", "YDS", "TD"),
    PUNT_RETURNS: ("NO", "YDS", "TD"),
    KICK_RETURNS: ("NO", "YDS", "TD"),
    FUMBLES: None,
    INTERCEPTIONS: None,
    DEFENSIVE: None,
}
CATEGORIES = tuple(USED_STAT_TYPES)

# Categories whose values are decimals (half sacks); every other one is an integer.
DECIMAL_CATEGORIES = (DEFENSIVE,)

# Player-season measure each (category, stat type) becomes.
PLAYER_MEASURES: dict[str, dict[str, str]] = {
    PASSING: {"YDS": "pass_yds", "TD": "pass_tds", "INT": "pass_ints"},
    RUSHING: {"CAR": "carries", "YDS": "rush_yds", "TD": "rush_tds"},
    RECEIVING: {"REC": "receptions", "YDS": "rec_yds", "TD": "rec_tds"},
    PUNT_RETURNS: {"NO": "punt_returns", "YDS": "punt_return_yds", "TD": "punt_return_tds"},
    KICK_RETURNS: {"NO": "kick_returns", "YDS": "kick_return_yds", "TD": "kick_return_tds"},
    FUMBLES: {"FUM": "fumbles"},
    INTERCEPTIONS: {"INT": "def_int"},
    DEFENSIVE: {
        "PD": "def_pd",
        "QB HUR": "def_qb_hur",
        "SACKS": "def_sacks",
        "SOLO": "def_solo",
        "TD": "def_td",
        "TFL": "def_tfl",
        "TOT": "def_tot",
    },
}

# The line-count column a category's player-season rows carry; the largest of
# these is games played. Returns and fumbles never count toward games.
GAMES_COLUMNS: dict[str, str] = {
    PASSING: "pass_games",
    RUSHING: "rush_games",
    RECEIVING: "rec_games",
    DEFENSIVE: "def_games",
    INTERCEPTIONS: "int_games",
}


@dataclass(frozen=True)
class TeamMeasure:
    """One team-game total: the sum of one part of one stat type's values."""

    name: str
    category: str
    stat_type: str
    part: str = "value"  # "value", or "made" / "attempted" for C/ATT text

    @property
    def is_decimal(self) -> bool:
        return self.category in DECIMAL_CATEGORIES


# The nineteen team-game totals, in table order.
TEAM_MEASURES: tuple[TeamMeasure, ...] = (
    TeamMeasure("completions", PASSING, MADE_ATTEMPTED, "made"),
    TeamMeasure("attempts", PASSING, MADE_ATTEMPTED, "attempted"),
    TeamMeasure("pass_yds", PASSING, "YDS"),
    TeamMeasure("pass_tds", PASSING, "TD"),
    TeamMeasure("pass_ints", PASSING, "INT"),
    TeamMeasure("carries", RUSHING, "CAR"),
    TeamMeasure("rush_yds", RUSHING, "YDS"),
    TeamMeasure("rush_tds", RUSHING, "TD"),
    TeamMeasure("receptions", RECEIVING, "REC"),
    TeamMeasure("rec_yds", RECEIVING, "YDS"),
    TeamMeasure("rec_tds", RECEIVING, "TD"),
    TeamMeasure("def_pd", DEFENSIVE, "PD"),
    TeamMeasure("def_qb_hur", DEFENSIVE, "QB HUR"),
    TeamMeasure("def_sacks", DEFENSIVE, "SACKS"),
    TeamMeasure("def_solo", DEFENSIVE, "SOLO"),
    TeamMeasure("def_td", DEFENSIVE, "TD"),
    TeamMeasure("def_tfl", DEFENSIVE, "TFL"),
    TeamMeasure("def_tot", DEFENSIVE, "TOT"),
    TeamMeasure("def_int", INTERCEPTIONS, "INT"),
)
TEAM_MEASURE_BY_NAME = {m.name: m for m in TEAM_MEASURES}

# Team totals a player's season carries for each category, summed over only the
# team-games in which the player has a line of that category.
DENOMINATORS: dict[str, tuple[str, ...]] = {
    PASSING: ("team_completions",),
    RUSHING: ("team_carries", "team_rush_yds", "team_rush_tds"),
    RECEIVING: ("team_receptions", "team_rec_yds", "team_rec_tds", "team_attempts"),
    DEFENSIVE: (
        "team_def_pd",
        "team_def_qb_hur",
        "team_def_sacks",
        "team_def_solo",
        "team_def_td",
        "team_def_tfl",
        "team_def_tot",
    ),
}

# Key columns.
TEAM_GAME = ("season", "game_id", "school")
PLAYER_SEASON = ("season", "player_id")
WEEK = ("season", "season_type", "week")

# Columns of the stored stat lines, in order.
STAT_LINE_COLUMNS = (
    "player_id",
    "name",
    "stat",
    "game_id",
    "school",
    "category",
    "stat_type",
    "season",
    "season_type",
    "week",
    "loaded_at",
)


def row_stat_types(category: str) -> tuple[str, ...] | None:
    """Stat types whose line counts define a category's player-season rows.

    Passing rows come from YDS, TD and INT; the made/attempted text is summed
    separately. None means every type of the category.
    """
    used = USED_STAT_TYPES[category]
    if used is None:
        return None
    return tuple(t for t in used if t != MADE_ATTEMPTED)


def check_category(category: str) -> str:
    if category not in USED_STAT_TYPES:
        raise ValueError(
            f"unknown category {category!r}; expected one of {', '.join(CATEGORIES)}"
        )
    return category

# Column names of the published CSV files, where they differ from the tables'.
PUBLISHED_NAMES = {
    "player_id": "id",
    "school": "game.teams.school",
    "carries": "statCAR",
    "receptions": "statREC",
    "pass_ints": "statINT",
    "fumbles": "statFUM",
    "team_carries": "team_statCAR",
    "team_receptions": "team_statREC",
    "punt_returns": "puntReturns",
    "punt_return_yds": "puntReturns_yds",
    "punt_return_tds": "puntReturns_tds",
    "kick_returns": "kickReturns",
    "kick_return_yds": "kickReturns_yds",
    "kick_return_tds": "kickReturns_tds",
    "def_int": "defINT",
    **{f"{side}def_{t.lower().replace(' ', '_')}": f"{side}def{t}"
       for side in ("", "team_") for t in ("PD", "QB HUR", "SACKS", "SOLO", "TD", "TFL", "TOT")},
}
