"""Team-game totals: the denominators of every player share.

A team-game is (season, game_id, school). Totals are sums over the clean
lines of every player, repeats included, so plays credited to a placeholder
'Team' name are in no total. Each table is one grouping on the team-game key
with conditional sums, so the lines are scanned and shuffled once per table
and the shuffle carries map-side partial sums, not lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.functions import attempted_sql, integer_value, made_sql, number_sql, sql_string, zero_if_null
from gridiron.operators.lines import CLEAN_LINES_CTE, LINE_CTES, cast_stat_values, is_used

TEAM_GAME = list(spec.TEAM_GAME)


def _measure_value(m: spec.TeamMeasure) -> str:
    if m.part == "made":
        return made_sql()
    if m.part == "attempted":
        return attempted_sql()
    return number_sql("stat", "DOUBLE" if m.is_decimal else "BIGINT")


def measure_sum(m: spec.TeamMeasure, alias: str) -> Column:
    """Sum of one measure over a group's lines; 0 when no line matches.

    The value is cast only inside the branch for its own category and type.
    """
    dtype = "DOUBLE" if m.is_decimal else "BIGINT"
    matches = f"category = {sql_string(m.category)} AND stat_type = {sql_string(m.stat_type)}"
    return F.expr(
        f"CAST(coalesce(sum(CASE WHEN {matches} THEN {_measure_value(m)} END), 0) AS {dtype}) AS {alias}"
    )


def _measures(names: Iterable[str]) -> list[spec.TeamMeasure]:
    return [spec.TEAM_MEASURE_BY_NAME[n] for n in names]


def sum_team_measures(
    lines: DataFrame, names: Iterable[str], prefix: str = "", keys: Iterable[str] = TEAM_GAME
) -> DataFrame:
    """Group `lines` by `keys` and sum each named team measure."""
    return lines.groupBy(*keys).agg(*[measure_sum(m, prefix + m.name) for m in _measures(names)])


def team_game_passing(clean_lines: DataFrame) -> DataFrame:
    """Completions, attempts, yards, touchdowns and interceptions thrown per team-game."""
    return sum_team_measures(
        clean_lines.where(is_used([spec.PASSING])),
        ["completions", "attempts", "pass_yds", "pass_tds", "pass_ints"],
    )


def team_game_rushing(clean_lines: DataFrame) -> DataFrame:
    """Carries, rushing yards and rushing touchdowns per team-game."""
    return sum_team_measures(
        clean_lines.where(is_used([spec.RUSHING])), ["carries", "rush_yds", "rush_tds"]
    )


def team_game_receiving(clean_lines: DataFrame) -> DataFrame:
    """Receptions, receiving yards and receiving touchdowns per team-game."""
    return sum_team_measures(
        clean_lines.where(is_used([spec.RECEIVING])), ["receptions", "rec_yds", "rec_tds"]
    )


def team_game_returns(clean_lines: DataFrame) -> DataFrame:
    """Punt or kick returns, return yards and return touchdowns per team-game and kind."""
    lines = clean_lines.where(is_used([spec.PUNT_RETURNS, spec.KICK_RETURNS]))

    def total(stat_type: str, alias: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("stat_type") == F.lit(stat_type), integer_value())), "long"
        ).alias(alias)

    return lines.groupBy(*TEAM_GAME, "category").agg(
        total("NO", "returns"), total("YDS", "return_yds"), total("TD", "return_tds")
    )


def team_game_interceptions(clean_lines: DataFrame) -> DataFrame:
    """Interceptions caught per team-game."""
    lines = clean_lines.where(
        (F.col("category") == F.lit(spec.INTERCEPTIONS)) & (F.col("stat_type") == F.lit("INT"))
    )
    return sum_team_measures(lines, ["def_int"])


DEFENSE_MEASURES = [
    "def_pd",
    "def_qb_hur",
    "def_sacks",
    "def_solo",
    "def_td",
    "def_tfl",
    "def_tot",
    "def_int",
]


def team_game_defense(clean_lines: DataFrame) -> DataFrame:
    """The seven defensive totals, fractions kept, plus interceptions caught, per team-game."""
    lines = clean_lines.where(
        (F.col("category") == F.lit(spec.DEFENSIVE))
        | ((F.col("category") == F.lit(spec.INTERCEPTIONS)) & (F.col("stat_type") == F.lit("INT")))
    )
    return sum_team_measures(lines, DEFENSE_MEASURES)


def team_game_totals(clean_lines: DataFrame) -> DataFrame:
    """All nineteen team totals, one row per team-game with any clean line.

    Columns are prefixed 'team_'; a category the team-game lacks gives 0, and
    defensive totals keep their fractions.
    """
    return sum_team_measures(clean_lines, [m.name for m in spec.TEAM_MEASURES], prefix="team_")


ATTACHED_TEAM_COLUMNS = [
    "team_completions",
    "team_attempts",
    "team_carries",
    "team_receptions",
    "team_rec_yds",
    "team_rec_tds",
    "team_def_sacks",
    "team_def_int",
]


def attach_team_totals(clean_lines: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Every clean line with its team-game's totals beside it.

    The totals are reduced to one row per team-game before the join, so the
    join widens each line by a handful of columns instead of re-grouping lines.
    Every line finds its team-game, so no line is lost or added. AQE splits a
    team-game that holds an outsized share of the lines.
    """
    if totals is None:
        totals = team_game_totals(clean_lines)
    line_columns = ["player_id", "name", "stat", "game_id", "school", "category", "stat_type", "season"]
    return clean_lines.select(*line_columns).join(
        totals.select(*TEAM_GAME, *ATTACHED_TEAM_COLUMNS), TEAM_GAME, "left"
    ).select(*line_columns, *ATTACHED_TEAM_COLUMNS)


def sum_by_team_game(clean_lines: DataFrame) -> DataFrame:
    """Each used stat type's total per team-game, in long form.

    Covers every used line but passing C/ATT; a group of only null values totals 0.
    """
    return (
        cast_stat_values(clean_lines)
        .groupBy(*TEAM_GAME, "category", "stat_type")
        .agg(zero_if_null(F.sum("value"), "double").alias("total"))
    )


def team_player_reconciliation(clean_lines: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Team-games and measures whose team total differs from the sum over players.

    `totals` is a team_game_totals table to be checked, such as a stored one;
    without it the totals come from the lines. Player totals are summed per
    player and then per team-game. Values are whole or half numbers, whose sums
    are exact in any order. A team-game that one side lacks counts as 0 there.
    """
    names = [m.name for m in spec.TEAM_MEASURES]
    team = team_game_totals(clean_lines) if totals is None else totals
    players = sum_team_measures(clean_lines, names, keys=[*TEAM_GAME, "player_id"])
    sides = team.select(*TEAM_GAME, *[f"team_{n}" for n in names]).unionByName(players.drop("player_id"), allowMissingColumns=True)

    def side(column: str) -> Column:
        return zero_if_null(F.sum(column), "double")

    compared = sides.groupBy(*TEAM_GAME).agg(*[
        F.struct(F.lit(n).alias("measure"), side(f"team_{n}").alias("team_value"), side(n).alias("player_value")).alias(n)
        for n in names
    ])
    differing = F.filter(F.array(*names), lambda m: m["team_value"] != m["player_value"])
    return compared.select(*TEAM_GAME, F.inline(differing))


# DuckDB SQL stating the same tables; see gridiron.operators.lines. Casts inside
# a CASE use TRY_CAST because DuckDB may evaluate a repeated cast on every row;
# the branch condition already selects the rows whose text is a number.

TEAM_GAME_TOTALS_CTE = """team_game_totals AS (
  SELECT season, game_id, school,
    CAST(COALESCE(SUM(CASE WHEN category = 'passing' AND stat_type = 'C/ATT' THEN TRY_CAST(split_part(stat, '/', 1) AS BIGINT) END), 0) AS BIGINT) AS team_completions,
    CAST(COALESCE(SUM(CASE WHEN category = 'passing' AND stat_type = 'C/ATT' THEN TRY_CAST(split_part(stat, '/', 2) AS BIGINT) END), 0) AS BIGINT) AS team_attempts,
    CAST(COALESCE(SUM(CASE WHEN category = 'passing' AND stat_type = 'YDS' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_pass_yds,
    CAST(COALESCE(SUM(CASE WHEN category = 'passing' AND stat_type = 'TD' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_pass_tds,
    CAST(COALESCE(SUM(CASE WHEN category = 'passing' AND stat_type = 'INT' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_pass_ints,
    CAST(COALESCE(SUM(CASE WHEN category = 'rushing' AND stat_type = 'CAR' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_carries,
    CAST(COALESCE(SUM(CASE WHEN category = 'rushing' AND stat_type = 'YDS' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_rush_yds,
    CAST(COALESCE(SUM(CASE WHEN category = 'rushing' AND stat_type = 'TD' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_rush_tds,
    CAST(COALESCE(SUM(CASE WHEN category = 'receiving' AND stat_type = 'REC' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_receptions,
    CAST(COALESCE(SUM(CASE WHEN category = 'receiving' AND stat_type = 'YDS' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_rec_yds,
    CAST(COALESCE(SUM(CASE WHEN category = 'receiving' AND stat_type = 'TD' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_rec_tds,
    COALESCE(SUM(CASE WHEN category = 'defensive' AND stat_type = 'PD' THEN TRY_CAST(stat AS DOUBLE) END), 0) AS team_def_pd,
    COALESCE(SUM(CASE WHEN category = 'defensive' AND stat_type = 'QB HUR' THEN TRY_CAST(stat AS DOUBLE) END), 0) AS team_def_qb_hur,
    COALESCE(SUM(CASE WHEN category = 'defensive' AND stat_type = 'SACKS' THEN TRY_CAST(stat AS DOUBLE) END), 0) AS team_def_sacks,
    COALESCE(SUM(CASE WHEN category = 'defensive' AND stat_type = 'SOLO' THEN TRY_CAST(stat AS DOUBLE) END), 0) AS team_def_solo,
    COALESCE(SUM(CASE WHEN category = 'defensive' AND stat_type = 'TD' THEN TRY_CAST(stat AS DOUBLE) END), 0) AS team_def_td,
    COALESCE(SUM(CASE WHEN category = 'defensive' AND stat_type = 'TFL' THEN TRY_CAST(stat AS DOUBLE) END), 0) AS team_def_tfl,
    COALESCE(SUM(CASE WHEN category = 'defensive' AND stat_type = 'TOT' THEN TRY_CAST(stat AS DOUBLE) END), 0) AS team_def_tot,
    CAST(COALESCE(SUM(CASE WHEN category = 'interceptions' AND stat_type = 'INT' THEN TRY_CAST(stat AS BIGINT) END), 0) AS BIGINT) AS team_def_int
  FROM clean_stat_lines
  GROUP BY season, game_id, school)"""

TEAM_GAME_TOTALS_SQL = f"WITH {CLEAN_LINES_CTE},\n{TEAM_GAME_TOTALS_CTE}\nSELECT * FROM team_game_totals"

TEAM_GAME_PASSING_SQL = f"""WITH {CLEAN_LINES_CTE},\n{TEAM_GAME_TOTALS_CTE}
SELECT season, game_id, school, team_completions AS completions, team_attempts AS attempts,
       team_pass_yds AS pass_yds, team_pass_tds AS pass_tds, team_pass_ints AS pass_ints
FROM team_game_totals t
WHERE EXISTS (SELECT 1 FROM clean_stat_lines c
              WHERE c.season = t.season AND c.game_id = t.game_id AND c.school = t.school
                AND c.category = 'passing' AND c.stat_type IN ('C/ATT', 'YDS', 'TD', 'INT'))"""

TEAM_GAME_RUSHING_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT season, game_id, school,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'CAR' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS carries,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'YDS' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS rush_yds,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS rush_tds
FROM clean_stat_lines WHERE category = 'rushing' AND stat_type IN ('CAR', 'YDS', 'TD')
GROUP BY season, game_id, school"""

TEAM_GAME_RECEIVING_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT season, game_id, school,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'REC' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS receptions,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'YDS' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS rec_yds,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS rec_tds
FROM clean_stat_lines WHERE category = 'receiving' AND stat_type IN ('REC', 'YDS', 'TD')
GROUP BY season, game_id, school"""

TEAM_GAME_RETURNS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT season, game_id, school, category,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'NO' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS returns,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'YDS' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS return_yds,
       CAST(COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN CAST(stat AS BIGINT) END), 0) AS BIGINT) AS return_tds
FROM clean_stat_lines
WHERE category IN ('puntReturns', 'kickReturns') AND stat_type IN ('NO', 'YDS', 'TD')
GROUP BY season, game_id, school, category"""

TEAM_GAME_INTERCEPTIONS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT season, game_id, school, CAST(COALESCE(SUM(CAST(stat AS BIGINT)), 0) AS BIGINT) AS def_int
FROM clean_stat_lines WHERE category = 'interceptions' AND stat_type = 'INT'
GROUP BY season, game_id, school"""

TEAM_GAME_DEFENSE_SQL = f"""WITH {CLEAN_LINES_CTE},\n{TEAM_GAME_TOTALS_CTE}
SELECT season, game_id, school, team_def_pd AS def_pd, team_def_qb_hur AS def_qb_hur,
       team_def_sacks AS def_sacks, team_def_solo AS def_solo, team_def_td AS def_td,
       team_def_tfl AS def_tfl, team_def_tot AS def_tot, team_def_int AS def_int
FROM team_game_totals t
WHERE EXISTS (SELECT 1 FROM clean_stat_lines c
              WHERE c.season = t.season AND c.game_id = t.game_id AND c.school = t.school
                AND (c.category = 'defensive' OR (c.category = 'interceptions' AND c.stat_type = 'INT')))"""

SUM_BY_TEAM_GAME_SQL = f"""WITH {LINE_CTES}
SELECT season, game_id, school, category, stat_type, COALESCE(SUM(value), 0) AS total
FROM stat_values GROUP BY season, game_id, school, category, stat_type"""

ATTACH_TEAM_TOTALS_SQL = f"""WITH {CLEAN_LINES_CTE},\n{TEAM_GAME_TOTALS_CTE}
SELECT c.player_id, c.name, c.stat, c.game_id, c.school, c.category, c.stat_type, c.season,
       t.team_completions, t.team_attempts, t.team_carries, t.team_receptions, t.team_rec_yds,
       t.team_rec_tds, t.team_def_sacks, t.team_def_int
FROM clean_stat_lines c JOIN team_game_totals t USING (season, game_id, school)"""

TEAM_PLAYER_RECONCILIATION_SQL = f"""WITH {CLEAN_LINES_CTE},
{TEAM_GAME_TOTALS_CTE},
per_player AS (
  SELECT season, game_id, school, player_id,
    SUM(CASE WHEN category = 'passing' AND stat_type = 'C/ATT' THEN TRY_CAST(split_part(stat, '/', 1) AS BIGINT) END) AS completions,
    SUM(CASE WHEN category = 'rushing' AND stat_type = 'CAR' THEN TRY_CAST(stat AS BIGINT) END) AS carries,
    SUM(CASE WHEN category = 'receiving' AND stat_type = 'REC' THEN TRY_CAST(stat AS BIGINT) END) AS receptions,
    SUM(CASE WHEN category = 'defensive' AND stat_type = 'SACKS' THEN TRY_CAST(stat AS DOUBLE) END) AS def_sacks
  FROM clean_stat_lines GROUP BY season, game_id, school, player_id),
player_sums AS (
  SELECT season, game_id, school, COALESCE(SUM(completions), 0) AS completions,
         COALESCE(SUM(carries), 0) AS carries, COALESCE(SUM(receptions), 0) AS receptions,
         COALESCE(SUM(def_sacks), 0) AS def_sacks
  FROM per_player GROUP BY season, game_id, school)
SELECT t.season, t.game_id, t.school, m.measure, m.team_value, m.player_value
FROM team_game_totals t JOIN player_sums p USING (season, game_id, school),
     LATERAL (VALUES ('completions', CAST(t.team_completions AS DOUBLE), CAST(p.completions AS DOUBLE)),
                     ('carries', CAST(t.team_carries AS DOUBLE), CAST(p.carries AS DOUBLE)),
                     ('receptions', CAST(t.team_receptions AS DOUBLE), CAST(p.receptions AS DOUBLE)),
                     ('def_sacks', t.team_def_sacks, p.def_sacks)) AS m(measure, team_value, player_value)
WHERE abs(m.team_value - m.player_value) > 1e-9 * greatest(1.0, abs(m.team_value))"""
