"""Player-season tables: per-category totals, denominators and their merge.

A player-season is (season, player_id). Three rules shape every table here:

* Games are line counts. For each stat type, `lines` counts the player's
  lines (repeats and null values included) and `total` sums their values. A
  category's row key includes that count, so a player-season whose stat types
  have different counts (a '--' value was dropped from one) splits into one
  row per distinct count. A measure fills only the row whose count equals its
  own type's count and is 0 on the others.
* Team denominators cover only the team-games in which the player has a line
  of that category, each team-game once.
* The wide table pairs every row of each category with every row of every
  other category for the same player-season; a category the player-season
  lacks contributes a row of zeros.

These rules reproduce the season tables exactly as the pipeline has always
published them, including the splits; consumers depend on those numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.functions import attempted, made, sql_string, stat_value, zero_if_null
from gridiron.operators.lines import (
    LINE_CTES,
    player_identities,
    cast_stat_values,
    is_used,
)
from gridiron.operators.team_games import TEAM_GAME, TEAM_GAME_TOTALS_CTE, sum_team_measures

PLAYER_SEASON = list(spec.PLAYER_SEASON)

# Columns each category contributes to a wide player-season row, in order.
CATEGORY_COLUMNS: dict[str, tuple[str, ...]] = {
    spec.PASSING: ("pass_games", "completions", "attempts", "pass_yds", "pass_tds", "pass_ints", "team_completions"),
    spec.RUSHING: ("rush_games", "carries", "rush_yds", "rush_tds", "team_carries", "team_rush_yds", "team_rush_tds"),
    spec.RECEIVING: (
        "rec_games",
        "receptions",
        "rec_yds",
        "rec_tds",
        "team_receptions",
        "team_rec_yds",
        "team_rec_tds",
        "team_attempts",
    ),
    spec.PUNT_RETURNS: ("punt_returns", "punt_return_yds", "punt_return_tds"),
    spec.KICK_RETURNS: ("kick_returns", "kick_return_yds", "kick_return_tds"),
    spec.FUMBLES: ("fumbles",),
    spec.INTERCEPTIONS: ("int_games", "def_int"),
    spec.DEFENSIVE: (
        "def_games",
        "def_pd",
        "def_qb_hur",
        "def_sacks",
        "def_solo",
        "def_td",
        "def_tfl",
        "def_tot",
        *spec.DENOMINATORS[spec.DEFENSIVE],
    ),
}

# Measures that keep fractions until the wide table truncates them.
DECIMAL_COLUMNS = frozenset(
    [*spec.PLAYER_MEASURES[spec.DEFENSIVE].values(), *spec.DENOMINATORS[spec.DEFENSIVE]]
)


def column_type(name: str) -> str:
    return "double" if name in DECIMAL_COLUMNS else "long"


def _categories(categories: Iterable[str] | None) -> tuple[str, ...]:
    cats = spec.CATEGORIES if categories is None else tuple(categories)
    for c in cats:
        spec.check_category(c)
    return cats


def sum_count_by_player_season(clean_lines: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """Value sum and line count per player-season, category and stat type.

    Covers used lines but passing C/ATT. Null values add nothing (an all-null
    group totals 0) but are counted, and a line appended twice counts twice.
    Partial aggregation runs before the shuffle, so a hot player id such as
    the team placeholder costs one partial row per task.
    """
    cats = _categories(categories)
    lines = clean_lines.where(is_used(cats)) if categories is not None else clean_lines
    return (
        cast_stat_values(lines)
        .groupBy(*PLAYER_SEASON, "category", "stat_type")
        .agg(
            zero_if_null(F.sum("value"), "double").alias("total"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def team_game_appearances(clean_lines: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Distinct (player-season, category, team-game) of the player's used lines.

    Passing appearances come from YDS, TD and INT lines only.
    """
    return (
        clean_lines.where(is_used(categories, with_made_attempted=False))
        .select(*PLAYER_SEASON, "category", "game_id", "school")
        .distinct()
    )


DENOMINATOR_CATEGORIES = tuple(spec.DENOMINATORS)
ALL_TEAM_COLUMNS = tuple(f"team_{m.name}" for m in spec.TEAM_MEASURES)


def sum_team_denominators(
    clean_lines: DataFrame,
    categories: Iterable[str] = DENOMINATOR_CATEGORIES,
    team_columns: Sequence[str] = ALL_TEAM_COLUMNS,
) -> DataFrame:
    """Team totals of only the team-games in which a player has a line of a category.

    One row per (season, player_id, category): team_games counts the distinct
    team-games and each team_ column sums the team-game totals over them, each
    team-game once however many lines the player has in it. The appearances are
    deduplicated (with partial aggregation) before the join, so the join sees
    one row per player, category and team-game rather than every line.
    """
    cats = _categories(categories)
    names = [c.removeprefix("team_") for c in team_columns]
    totals = sum_team_measures(clean_lines, names, prefix="team_")
    appearances = team_game_appearances(clean_lines, cats)
    return (
        appearances.join(totals, TEAM_GAME, "inner")
        .groupBy(*PLAYER_SEASON, "category")
        .agg(F.count(F.lit(1)).alias("team_games"), *[F.sum(c).alias(c) for c in team_columns])
    )


def stat_type_totals(clean_lines: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """Per player-season, category and stat type: line count, value sum and C/ATT halves.

    The pass over the lines that every player-season table starts from; map-side
    partial aggregation runs before the shuffle, so a hot player id costs one
    partial row per task.
    """
    cats = _categories(categories)
    is_made_attempted = (F.col("category") == F.lit(spec.PASSING)) & (
        F.col("stat_type") == F.lit(spec.MADE_ATTEMPTED)
    )
    return (
        clean_lines.where(is_used(cats))
        .groupBy(*PLAYER_SEASON, "category", "stat_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            zero_if_null(F.sum(F.when(~is_made_attempted, stat_value())), "double").alias("total"),
            F.sum(F.when(is_made_attempted, made())).alias("made"),
            F.sum(F.when(is_made_attempted, attempted())).alias("attempted"),
        )
    )


def _denominator_columns(categories: Iterable[str]) -> list[str]:
    return [d for c in categories if c in spec.DENOMINATORS for d in spec.DENOMINATORS[c]]


def _measure_sum(category: str, stat_type: str, name: str) -> Column:
    dtype = column_type(name).upper()
    matches = f"category = {sql_string(category)} AND stat_type = {sql_string(stat_type)}"
    return F.expr(f"CAST(coalesce(sum(CASE WHEN {matches} THEN total END), 0) AS {dtype}) AS {name}")


def split_rows(totals: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One row per player-season, category and line count.

    A measure is its stat type's total where that type's count equals the
    row's count, else 0; the row's count is the category's games column.
    The C/ATT halves are summed on the passing groups they fall in; `counted`
    is the number of other stat types in the group, so a group made only of
    C/ATT lines is not a row of its own.
    """
    is_made_attempted = (F.col("category") == F.lit(spec.PASSING)) & (
        F.col("stat_type") == F.lit(spec.MADE_ATTEMPTED)
    )
    measure_aggs = [
        _measure_sum(c, stat_type, name) for c in categories for stat_type, name in spec.PLAYER_MEASURES[c].items()
    ]
    return totals.groupBy(*PLAYER_SEASON, "category", F.col("lines").alias("n")).agg(
        F.count(F.when(~is_made_attempted, F.lit(1))).alias("counted"),
        F.sum("made").alias("made"),
        F.sum("attempted").alias("attempted"),
        *measure_aggs,
    )


def denominators(clean_lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Per player-season and category: team totals over the player's distinct team-games.

    The appearances are deduplicated with partial aggregation before the
    join, so the join sees one row per player, category and team-game rather
    than every line.
    """
    den_cols = _denominator_columns(categories)
    names = [d.removeprefix("team_") for d in den_cols]
    team_totals = sum_team_measures(clean_lines, names, prefix="team_")
    return (
        team_game_appearances(clean_lines, [c for c in categories if c in spec.DENOMINATORS])
        .join(team_totals, TEAM_GAME, "inner")
        .groupBy(*PLAYER_SEASON, "category")
        .agg(*[F.sum(d).alias(d) for d in den_cols])
    )


def _entries(clean_lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """The reduced inputs of a player-season, as rows of one shape.

    Split rows (with their C/ATT sums) and, for categories with team
    denominators, one denominator row per category. Both come from
    code-generated hash aggregations.
    """
    totals = stat_type_totals(clean_lines, categories)
    entries = split_rows(totals, categories)
    den_cats = [c for c in categories if c in spec.DENOMINATORS]
    if den_cats:
        entries = entries.unionByName(denominators(clean_lines, den_cats), allowMissingColumns=True)
    return entries


def category_lists(clean_lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One compact row per player-season with the rows of each category as a list.

    The reduced entries meet in one grouping by player-season, replacing a
    chain of full outer joins that would each reshuffle. A list holds at most
    one row for each distinct line count, so it is bounded by the stat types.
    Beside the lists `_<category>` stand the denominators `_den_<category>`
    and, for passing, the season's _completions and _attempts.
    """
    entries = _entries(clean_lines, categories)
    den_cats = [c for c in categories if c in spec.DENOMINATORS]
    fields = [c for c in entries.columns if c not in PLAYER_SEASON]
    grouped = entries.groupBy(*PLAYER_SEASON).agg(F.collect_list(F.struct(*fields)).alias("_entries"))

    def of(category: str, rows: bool) -> str:
        kind = "e.counted > 0" if rows else "e.counted IS NULL"
        return f"filter(_entries, e -> e.category = {sql_string(category)} AND {kind})"

    picked = [*PLAYER_SEASON, *[F.expr(f"{of(c, True)} AS _{c}") for c in categories]]
    if spec.PASSING in categories:
        passing = f"filter(_entries, e -> e.category = {sql_string(spec.PASSING)})"
        for part, alias in (("made", "_completions"), ("attempted", "_attempts")):
            picked.append(F.expr(f"aggregate({passing}, 0L, (acc, e) -> acc + coalesce(e.{part}, 0L)) AS {alias}"))
    picked += [F.expr(f"try_element_at({of(c, False)}, 1) AS _den_{c}") for c in den_cats]
    has_rows = " + ".join(f"size(_{c})" for c in categories)
    return grouped.select(*picked).where(F.expr(f"{has_rows} > 0"))


def _season_value(name: str, category: str) -> str | None:
    """Where a value that all rows of a category share stands in a compact row."""
    if name in ("completions", "attempts"):
        return f"_{name}"
    return f"_den_{category}.{name}" if name in spec.DENOMINATORS.get(category, ()) else None


def expand_lists(lists: DataFrame, categories: Sequence[str], keys: Sequence[str] = PLAYER_SEASON) -> DataFrame:
    """Every combination of one row per category, for each compact row.

    A category that the player-season lacks contributes one row of zeros, as
    do its denominators and, for passing, its completions and attempts.
    """
    out = lists
    for c in categories:
        out = out.select("*", F.explode_outer(f"_{c}").alias(f"_{c}_row"))

    def value(c: str, name: str) -> Column:
        dtype = column_type(name).upper()
        field = "n" if name == spec.GAMES_COLUMNS.get(c) else name
        source = _season_value(name, c) or f"_{c}_row.{field}"
        return F.expr(
            f"CAST(CASE WHEN _{c}_row IS NOT NULL THEN coalesce({source}, 0) ELSE 0 END AS {dtype}) AS {name}"
        )

    return out.select(*keys, *[value(c, name) for c in categories for name in CATEGORY_COLUMNS[c]])


def sum_of_rows(lists: DataFrame, measures: Sequence[str]) -> DataFrame:
    """What the wide rows of each player-season add up to, without making them.

    A category's row stands beside every combination of the other categories'
    rows, so its values count that many times. games is the largest line count
    of a combination: each count times the combinations it is the largest of.
    """

    def product(factors: Iterable[str]) -> str:
        return " * ".join(factors)

    def rows(c: str) -> str:
        return f"CAST(greatest(size(_{c}), 1) AS BIGINT)"

    def total(name: str) -> str:
        category = next(c for c in MERGE_ORDER if name in CATEGORY_COLUMNS[c])
        shared = _season_value(name, category)
        if shared:
            own = f"CAST(coalesce({shared}, 0) AS BIGINT) * size(_{category})"
        else:
            own = f"aggregate(_{category}, 0L, (acc, e) -> acc + CAST(coalesce(e.{name}, 0) AS BIGINT))"
        return f"{own} * {product(rows(c) for c in MERGE_ORDER if c != category)} AS {name}"

    def games() -> str:
        counts = [f"_{name}" for name in spec.GAMES_COLUMNS.values()]

        def combinations(test: str) -> str:
            return product(f"CAST(size(filter({c}, n -> n {test} most)) AS BIGINT)" for c in counts)

        return (
            f"aggregate(array_distinct(concat({', '.join(counts)})), 0L, (acc, most) -> acc + most *"
            f" ({combinations('<=')} - {combinations('<')}))"
            f" * {product(rows(c) for c in MERGE_ORDER if c not in spec.GAMES_COLUMNS)} AS games"
        )

    counted = lists.selectExpr("*", *[
        f"CASE WHEN size(_{c}) = 0 THEN array(0L) ELSE transform(_{c}, e -> e.n) END AS _{name}"
        for c, name in spec.GAMES_COLUMNS.items()
    ])
    return counted.selectExpr(*PLAYER_SEASON, *[games() if m == "games" else total(m) for m in measures])


def category_rows(clean_lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """The rows of the given categories, combined per player-season."""
    return expand_lists(category_lists(clean_lines, categories), categories)


def _single_category(clean_lines: DataFrame, category: str, columns: Sequence[str]) -> DataFrame:
    return category_rows(clean_lines, [category]).select(*PLAYER_SEASON, *columns)


def player_season_passing(clean_lines: DataFrame) -> DataFrame:
    """Passing totals, passing games and team completions of the games passed in.

    completions and attempts are the season sums of the C/ATT halves, on every
    row; a player-season with only C/ATT lines has no row.
    """
    return _single_category(clean_lines, spec.PASSING, CATEGORY_COLUMNS[spec.PASSING])


def player_season_rushing(clean_lines: DataFrame) -> DataFrame:
    """Rushing totals, rushing games and team rushing denominators."""
    return _single_category(clean_lines, spec.RUSHING, CATEGORY_COLUMNS[spec.RUSHING])


def player_season_receiving(clean_lines: DataFrame) -> DataFrame:
    """Receiving totals, receiving games and team receiving denominators."""
    return _single_category(clean_lines, spec.RECEIVING, CATEGORY_COLUMNS[spec.RECEIVING])


def player_season_punt_returns(clean_lines: DataFrame) -> DataFrame:
    """Punt returns, yards and touchdowns; one row per distinct line count."""
    return _single_category(clean_lines, spec.PUNT_RETURNS, CATEGORY_COLUMNS[spec.PUNT_RETURNS])


def player_season_kick_returns(clean_lines: DataFrame) -> DataFrame:
    """Kick returns, yards and touchdowns; one row per distinct line count."""
    return _single_category(clean_lines, spec.KICK_RETURNS, CATEGORY_COLUMNS[spec.KICK_RETURNS])


def player_season_fumbles(clean_lines: DataFrame) -> DataFrame:
    """Fumbles, one row per distinct line count of any fumbles type (LOST included)."""
    return _single_category(clean_lines, spec.FUMBLES, CATEGORY_COLUMNS[spec.FUMBLES])


def player_season_interceptions(clean_lines: DataFrame) -> DataFrame:
    """Interceptions caught and interception games."""
    return _single_category(clean_lines, spec.INTERCEPTIONS, CATEGORY_COLUMNS[spec.INTERCEPTIONS])


DEFENSE_COLUMNS = (
    "def_games",
    "int_games",
    "def_pd",
    "def_qb_hur",
    "def_sacks",
    "def_solo",
    "def_td",
    "def_tfl",
    "def_tot",
    "def_int",
    *spec.DENOMINATORS[spec.DEFENSIVE],
)


def player_season_defense(clean_lines: DataFrame) -> DataFrame:
    """Defensive totals and denominators paired with interceptions caught.

    Every defensive row of a player-season is paired with every interceptions
    row; a side the player-season lacks gives one row of zeros, so a player
    with only interceptions has zero team denominators. Fractions are kept.
    """
    cats = [spec.DEFENSIVE, spec.INTERCEPTIONS]
    return category_rows(clean_lines, cats).select(*PLAYER_SEASON, *DEFENSE_COLUMNS)


MERGE_ORDER = (
    spec.PASSING,
    spec.RUSHING,
    spec.FUMBLES,
    spec.RECEIVING,
    spec.PUNT_RETURNS,
    spec.KICK_RETURNS,
    spec.DEFENSIVE,
    spec.INTERCEPTIONS,
)


MERGE_CATEGORIES_COLUMNS = (
    "pass_games",
    "rush_games",
    "rec_games",
    "def_games",
    "int_games",
    "receptions",
    "carries",
    "fumbles",
    "punt_returns",
    "kick_returns",
    "def_sacks",
    "team_attempts",
)


def merge_categories(clean_lines: DataFrame) -> DataFrame:
    """The seven per-category tables combined, keeping a player-season found in any.

    Rows multiply when several categories split. Values are not yet truncated.
    """
    return category_rows(clean_lines, MERGE_ORDER).select(*PLAYER_SEASON, *MERGE_CATEGORIES_COLUMNS)


PLAYER_SEASON_MEASURES = (
    "completions",
    "attempts",
    "pass_yds",
    "pass_tds",
    "pass_ints",
    "team_completions",
    "carries",
    "rush_yds",
    "rush_tds",
    "team_carries",
    "team_rush_yds",
    "team_rush_tds",
    "fumbles",
    "receptions",
    "rec_yds",
    "rec_tds",
    "team_attempts",
    "team_receptions",
    "team_rec_yds",
    "team_rec_tds",
    "punt_returns",
    "punt_return_yds",
    "punt_return_tds",
    "kick_returns",
    "kick_return_yds",
    "kick_return_tds",
    "def_pd",
    "def_qb_hur",
    "def_sacks",
    "def_solo",
    "def_td",
    "def_tfl",
    "def_tot",
    "def_int",
    *spec.DENOMINATORS[spec.DEFENSIVE],
)
PLAYER_SEASONS_COLUMNS = ("player_id", "season", "name", "school", *PLAYER_SEASON_MEASURES, "games")


def player_seasons(clean_lines: DataFrame) -> DataFrame:
    """The wide player-season table, once per name and school used that season.

    A player with two names or two schools in a season gets the full season
    values on each row. Every measure is truncated toward zero after the season
    sum (2.5 sacks become 2), never on a line. games is the largest of the five
    line counts; returns and fumbles never count, so a player with only those
    has 0.

    Names and schools meet one compact row per player-season. The result is
    dealt out by the full identity before its categories are combined, so an id
    shared by many names spreads over all tasks.
    """
    identity = [*PLAYER_SEASON, "name", "school"]
    named = category_lists(clean_lines, MERGE_ORDER).join(player_identities(clean_lines), PLAYER_SEASON)
    return expand_lists(named.repartition(*identity), MERGE_ORDER, identity).selectExpr(
        "player_id", "season", "name", "school",
        *[f"CAST({m} AS BIGINT) AS {m}" for m in PLAYER_SEASON_MEASURES],
        f"greatest({', '.join(spec.GAMES_COLUMNS.values())}) AS games",
    )


def player_games(clean_lines: DataFrame) -> DataFrame:
    """Games played per player-season: the largest line count of a stat type that counts games.

    A player-season with only returns or fumbles has 0, one with only C/ATT
    lines no row.
    """
    counts = (
        clean_lines.where(is_used(with_made_attempted=False))
        .groupBy(*PLAYER_SEASON, "category", "stat_type")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    played = F.when(F.col("category").isin(*spec.GAMES_COLUMNS), F.col("lines")).otherwise(0)
    return counts.groupBy(*PLAYER_SEASON).agg(F.max(played).alias("games"))


def attach_identity(clean_lines: DataFrame) -> DataFrame:
    """Games played labelled with every name and school of the player-season."""
    return (
        player_games(clean_lines)
        .join(player_identities(clean_lines), PLAYER_SEASON, "inner")
        .select("season", "player_id", "name", "school", "games")
    )


def category_stats(clean_lines: DataFrame, category: str, team_level: bool,
                   stat_types: Sequence[str] | None = None) -> DataFrame:
    """Every stat type of fumbles, interceptions or defence pivoted into columns.

    At team level one row per team-game, null for a type it has no line of; at
    player level one row per player-season and line count (`games`), 0 for such
    a type, as in the per-category tables.
    Pass `stat_types` to fix the columns; otherwise the types present are
    discovered. Values are doubles for defence and longs otherwise.
    """
    if category not in (spec.FUMBLES, spec.INTERCEPTIONS, spec.DEFENSIVE):
        raise ValueError("category_stats pivots fumbles, interceptions or defensive only")
    dtype = "double" if category in spec.DECIMAL_CATEGORIES else "long"
    values = cast_stat_values(clean_lines.where(F.col("category") == F.lit(category)))
    if team_level:
        # A sum is null only where the team-game has no line of the type.
        grouped = values.withColumn("value", zero_if_null(F.col("value"), dtype)).groupBy(*TEAM_GAME)
    else:
        totals = sum_count_by_player_season(clean_lines, [category])
        values = totals.withColumnRenamed("total", "value")
        grouped = values.groupBy(*PLAYER_SEASON, F.col("lines").alias("games"))
    pivoted = grouped.pivot("stat_type", list(stat_types) if stat_types else None).agg(
        F.sum("value")
    )
    keys = TEAM_GAME if team_level else [*PLAYER_SEASON, "games"]
    if team_level:
        return pivoted
    return pivoted.select(
        *keys,
        *[zero_if_null(F.col(f"`{c}`"), dtype).alias(c) for c in pivoted.columns if c not in keys],
    )


# DuckDB SQL stating the same tables; see gridiron.operators.lines. Each
# category's rows come from a per-type count and sum; the merge is a chain of
# left joins from the set of player-seasons, which multiplies split rows and
# leaves NULLs (read as zeros) where a category is missing.

SUM_COUNT_BY_PLAYER_SEASON_SQL = f"""WITH {LINE_CTES}
SELECT season, player_id, category, stat_type, COALESCE(SUM(value), 0) AS total, COUNT(*) AS lines
FROM stat_values GROUP BY season, player_id, category, stat_type"""

PLAYER_SEASON_CTES = f"""{LINE_CTES},
{TEAM_GAME_TOTALS_CTE},
type_sums AS (
  SELECT season, player_id, category, stat_type, COUNT(*) AS n, COALESCE(SUM(value), 0) AS s
  FROM stat_values GROUP BY season, player_id, category, stat_type),
games_in AS (
  SELECT DISTINCT season, player_id, category, game_id, school FROM stat_values
  WHERE category IN ('passing', 'rushing', 'receiving', 'defensive')),
denominators AS (
  SELECT g.season, g.player_id, g.category, COUNT(*) AS team_games,
         SUM(t.team_completions) AS team_completions, SUM(t.team_attempts) AS team_attempts,
         SUM(t.team_carries) AS team_carries, SUM(t.team_rush_yds) AS team_rush_yds,
         SUM(t.team_rush_tds) AS team_rush_tds, SUM(t.team_receptions) AS team_receptions,
         SUM(t.team_rec_yds) AS team_rec_yds, SUM(t.team_rec_tds) AS team_rec_tds,
         SUM(t.team_def_pd) AS team_def_pd, SUM(t.team_def_qb_hur) AS team_def_qb_hur,
         SUM(t.team_def_sacks) AS team_def_sacks, SUM(t.team_def_solo) AS team_def_solo,
         SUM(t.team_def_td) AS team_def_td, SUM(t.team_def_tfl) AS team_def_tfl,
         SUM(t.team_def_tot) AS team_def_tot
  FROM games_in g JOIN team_game_totals t USING (season, game_id, school)
  GROUP BY g.season, g.player_id, g.category),
made_attempted AS (
  SELECT season, player_id,
         CAST(COALESCE(SUM(CAST(split_part(stat, '/', 1) AS BIGINT)), 0) AS BIGINT) AS completions,
         CAST(COALESCE(SUM(CAST(split_part(stat, '/', 2) AS BIGINT)), 0) AS BIGINT) AS attempts
  FROM clean_stat_lines WHERE category = 'passing' AND stat_type = 'C/ATT'
  GROUP BY season, player_id),
passing_rows AS (
  SELECT r.season, r.player_id, r.pass_games,
         COALESCE(m.completions, 0) AS completions, COALESCE(m.attempts, 0) AS attempts,
         r.pass_yds, r.pass_tds, r.pass_ints, CAST(d.team_completions AS BIGINT) AS team_completions
  FROM (SELECT season, player_id, n AS pass_games,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'YDS' THEN s END), 0) AS BIGINT) AS pass_yds,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN s END), 0) AS BIGINT) AS pass_tds,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'INT' THEN s END), 0) AS BIGINT) AS pass_ints
        FROM type_sums WHERE category = 'passing' GROUP BY season, player_id, n) r
  LEFT JOIN made_attempted m USING (season, player_id)
  JOIN denominators d ON d.season = r.season AND d.player_id = r.player_id AND d.category = 'passing'),
rushing_rows AS (
  SELECT r.*, CAST(d.team_carries AS BIGINT) AS team_carries,
         CAST(d.team_rush_yds AS BIGINT) AS team_rush_yds, CAST(d.team_rush_tds AS BIGINT) AS team_rush_tds
  FROM (SELECT season, player_id, n AS rush_games,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'CAR' THEN s END), 0) AS BIGINT) AS carries,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'YDS' THEN s END), 0) AS BIGINT) AS rush_yds,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN s END), 0) AS BIGINT) AS rush_tds
        FROM type_sums WHERE category = 'rushing' GROUP BY season, player_id, n) r
  JOIN denominators d ON d.season = r.season AND d.player_id = r.player_id AND d.category = 'rushing'),
receiving_rows AS (
  SELECT r.*, CAST(d.team_receptions AS BIGINT) AS team_receptions,
         CAST(d.team_rec_yds AS BIGINT) AS team_rec_yds, CAST(d.team_rec_tds AS BIGINT) AS team_rec_tds,
         CAST(d.team_attempts AS BIGINT) AS team_attempts
  FROM (SELECT season, player_id, n AS rec_games,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'REC' THEN s END), 0) AS BIGINT) AS receptions,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'YDS' THEN s END), 0) AS BIGINT) AS rec_yds,
               CAST(COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN s END), 0) AS BIGINT) AS rec_tds
        FROM type_sums WHERE category = 'receiving' GROUP BY season, player_id, n) r
  JOIN denominators d ON d.season = r.season AND d.player_id = r.player_id AND d.category = 'receiving'),
punt_return_rows AS (
  SELECT season, player_id,
         CAST(COALESCE(SUM(CASE WHEN stat_type = 'NO' THEN s END), 0) AS BIGINT) AS punt_returns,
         CAST(COALESCE(SUM(CASE WHEN stat_type = 'YDS' THEN s END), 0) AS BIGINT) AS punt_return_yds,
         CAST(COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN s END), 0) AS BIGINT) AS punt_return_tds
  FROM type_sums WHERE category = 'puntReturns' GROUP BY season, player_id, n),
kick_return_rows AS (
  SELECT season, player_id,
         CAST(COALESCE(SUM(CASE WHEN stat_type = 'NO' THEN s END), 0) AS BIGINT) AS kick_returns,
         CAST(COALESCE(SUM(CASE WHEN stat_type = 'YDS' THEN s END), 0) AS BIGINT) AS kick_return_yds,
         CAST(COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN s END), 0) AS BIGINT) AS kick_return_tds
  FROM type_sums WHERE category = 'kickReturns' GROUP BY season, player_id, n),
fumble_rows AS (
  SELECT season, player_id,
         CAST(COALESCE(SUM(CASE WHEN stat_type = 'FUM' THEN s END), 0) AS BIGINT) AS fumbles
  FROM type_sums WHERE category = 'fumbles' GROUP BY season, player_id, n),
interception_rows AS (
  SELECT season, player_id, n AS int_games,
         CAST(COALESCE(SUM(CASE WHEN stat_type = 'INT' THEN s END), 0) AS BIGINT) AS def_int
  FROM type_sums WHERE category = 'interceptions' GROUP BY season, player_id, n),
defensive_rows AS (
  SELECT r.*, d.team_def_pd, d.team_def_qb_hur, d.team_def_sacks, d.team_def_solo,
         d.team_def_td, d.team_def_tfl, d.team_def_tot
  FROM (SELECT season, player_id, n AS def_games,
               COALESCE(SUM(CASE WHEN stat_type = 'PD' THEN s END), 0) AS def_pd,
               COALESCE(SUM(CASE WHEN stat_type = 'QB HUR' THEN s END), 0) AS def_qb_hur,
               COALESCE(SUM(CASE WHEN stat_type = 'SACKS' THEN s END), 0) AS def_sacks,
               COALESCE(SUM(CASE WHEN stat_type = 'SOLO' THEN s END), 0) AS def_solo,
               COALESCE(SUM(CASE WHEN stat_type = 'TD' THEN s END), 0) AS def_td,
               COALESCE(SUM(CASE WHEN stat_type = 'TFL' THEN s END), 0) AS def_tfl,
               COALESCE(SUM(CASE WHEN stat_type = 'TOT' THEN s END), 0) AS def_tot
        FROM type_sums WHERE category = 'defensive' GROUP BY season, player_id, n) r
  JOIN denominators d ON d.season = r.season AND d.player_id = r.player_id AND d.category = 'defensive'),
defense_rows AS (
  SELECT k.season, k.player_id, COALESCE(d.def_games, 0) AS def_games, COALESCE(i.int_games, 0) AS int_games,
         COALESCE(d.def_pd, 0) AS def_pd, COALESCE(d.def_qb_hur, 0) AS def_qb_hur,
         COALESCE(d.def_sacks, 0) AS def_sacks, COALESCE(d.def_solo, 0) AS def_solo,
         COALESCE(d.def_td, 0) AS def_td, COALESCE(d.def_tfl, 0) AS def_tfl, COALESCE(d.def_tot, 0) AS def_tot,
         COALESCE(i.def_int, 0) AS def_int,
         COALESCE(d.team_def_pd, 0) AS team_def_pd, COALESCE(d.team_def_qb_hur, 0) AS team_def_qb_hur,
         COALESCE(d.team_def_sacks, 0) AS team_def_sacks, COALESCE(d.team_def_solo, 0) AS team_def_solo,
         COALESCE(d.team_def_td, 0) AS team_def_td, COALESCE(d.team_def_tfl, 0) AS team_def_tfl,
         COALESCE(d.team_def_tot, 0) AS team_def_tot
  FROM (SELECT season, player_id FROM defensive_rows UNION SELECT season, player_id FROM interception_rows) k
  LEFT JOIN defensive_rows d USING (season, player_id)
  LEFT JOIN interception_rows i USING (season, player_id)),
merged AS (
  SELECT k.season, k.player_id,
         COALESCE(p.pass_games, 0) AS pass_games, COALESCE(p.completions, 0) AS completions,
         COALESCE(p.attempts, 0) AS attempts, COALESCE(p.pass_yds, 0) AS pass_yds,
         COALESCE(p.pass_tds, 0) AS pass_tds, COALESCE(p.pass_ints, 0) AS pass_ints,
         COALESCE(p.team_completions, 0) AS team_completions,
         COALESCE(r.rush_games, 0) AS rush_games, COALESCE(r.carries, 0) AS carries,
         COALESCE(r.rush_yds, 0) AS rush_yds, COALESCE(r.rush_tds, 0) AS rush_tds,
         COALESCE(r.team_carries, 0) AS team_carries, COALESCE(r.team_rush_yds, 0) AS team_rush_yds,
         COALESCE(r.team_rush_tds, 0) AS team_rush_tds,
         COALESCE(f.fumbles, 0) AS fumbles,
         COALESCE(c.rec_games, 0) AS rec_games, COALESCE(c.receptions, 0) AS receptions,
         COALESCE(c.rec_yds, 0) AS rec_yds, COALESCE(c.rec_tds, 0) AS rec_tds,
         COALESCE(c.team_attempts, 0) AS team_attempts, COALESCE(c.team_receptions, 0) AS team_receptions,
         COALESCE(c.team_rec_yds, 0) AS team_rec_yds, COALESCE(c.team_rec_tds, 0) AS team_rec_tds,
         COALESCE(pr.punt_returns, 0) AS punt_returns, COALESCE(pr.punt_return_yds, 0) AS punt_return_yds,
         COALESCE(pr.punt_return_tds, 0) AS punt_return_tds,
         COALESCE(kr.kick_returns, 0) AS kick_returns, COALESCE(kr.kick_return_yds, 0) AS kick_return_yds,
         COALESCE(kr.kick_return_tds, 0) AS kick_return_tds,
         COALESCE(d.def_games, 0) AS def_games, COALESCE(d.int_games, 0) AS int_games,
         COALESCE(d.def_pd, 0) AS def_pd, COALESCE(d.def_qb_hur, 0) AS def_qb_hur,
         COALESCE(d.def_sacks, 0) AS def_sacks, COALESCE(d.def_solo, 0) AS def_solo,
         COALESCE(d.def_td, 0) AS def_td, COALESCE(d.def_tfl, 0) AS def_tfl, COALESCE(d.def_tot, 0) AS def_tot,
         COALESCE(d.def_int, 0) AS def_int,
         COALESCE(d.team_def_pd, 0) AS team_def_pd, COALESCE(d.team_def_qb_hur, 0) AS team_def_qb_hur,
         COALESCE(d.team_def_sacks, 0) AS team_def_sacks, COALESCE(d.team_def_solo, 0) AS team_def_solo,
         COALESCE(d.team_def_td, 0) AS team_def_td, COALESCE(d.team_def_tfl, 0) AS team_def_tfl,
         COALESCE(d.team_def_tot, 0) AS team_def_tot
  FROM (SELECT season, player_id FROM passing_rows UNION SELECT season, player_id FROM rushing_rows
        UNION SELECT season, player_id FROM fumble_rows UNION SELECT season, player_id FROM receiving_rows
        UNION SELECT season, player_id FROM punt_return_rows UNION SELECT season, player_id FROM kick_return_rows
        UNION SELECT season, player_id FROM defense_rows) k
  LEFT JOIN passing_rows p USING (season, player_id)
  LEFT JOIN rushing_rows r USING (season, player_id)
  LEFT JOIN fumble_rows f USING (season, player_id)
  LEFT JOIN receiving_rows c USING (season, player_id)
  LEFT JOIN punt_return_rows pr USING (season, player_id)
  LEFT JOIN kick_return_rows kr USING (season, player_id)
  LEFT JOIN defense_rows d USING (season, player_id)),
player_identities AS (SELECT DISTINCT season, player_id, name, school FROM clean_stat_lines),
player_seasons AS (
  SELECT m.player_id, m.season, i.name, i.school,
         completions, attempts, pass_yds, pass_tds, pass_ints, team_completions,
         carries, rush_yds, rush_tds, team_carries, team_rush_yds, team_rush_tds, fumbles,
         receptions, rec_yds, rec_tds, team_attempts, team_receptions, team_rec_yds, team_rec_tds,
         punt_returns, punt_return_yds, punt_return_tds, kick_returns, kick_return_yds, kick_return_tds,
         CAST(trunc(def_pd) AS BIGINT) AS def_pd, CAST(trunc(def_qb_hur) AS BIGINT) AS def_qb_hur,
         CAST(trunc(def_sacks) AS BIGINT) AS def_sacks, CAST(trunc(def_solo) AS BIGINT) AS def_solo,
         CAST(trunc(def_td) AS BIGINT) AS def_td, CAST(trunc(def_tfl) AS BIGINT) AS def_tfl,
         CAST(trunc(def_tot) AS BIGINT) AS def_tot, def_int,
         CAST(trunc(team_def_pd) AS BIGINT) AS team_def_pd, CAST(trunc(team_def_qb_hur) AS BIGINT) AS team_def_qb_hur,
         CAST(trunc(team_def_sacks) AS BIGINT) AS team_def_sacks, CAST(trunc(team_def_solo) AS BIGINT) AS team_def_solo,
         CAST(trunc(team_def_td) AS BIGINT) AS team_def_td, CAST(trunc(team_def_tfl) AS BIGINT) AS team_def_tfl,
         CAST(trunc(team_def_tot) AS BIGINT) AS team_def_tot,
         greatest(pass_games, rush_games, rec_games, def_games, int_games) AS games
  FROM merged m JOIN player_identities i USING (season, player_id))"""

SUM_TEAM_DENOMINATORS_SQL = f"""WITH {PLAYER_SEASON_CTES}
SELECT season, player_id, category, team_games,
       CAST(team_completions AS BIGINT) AS team_completions, CAST(team_attempts AS BIGINT) AS team_attempts,
       CAST(team_carries AS BIGINT) AS team_carries, CAST(team_rush_yds AS BIGINT) AS team_rush_yds,
       CAST(team_rush_tds AS BIGINT) AS team_rush_tds, CAST(team_receptions AS BIGINT) AS team_receptions,
       CAST(team_rec_yds AS BIGINT) AS team_rec_yds, CAST(team_rec_tds AS BIGINT) AS team_rec_tds,
       team_def_sacks, team_def_tot
FROM denominators"""

PLAYER_SEASON_PASSING_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM passing_rows"
PLAYER_SEASON_RUSHING_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM rushing_rows"
PLAYER_SEASON_RECEIVING_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM receiving_rows"
PLAYER_SEASON_PUNT_RETURNS_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM punt_return_rows"
PLAYER_SEASON_KICK_RETURNS_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM kick_return_rows"
PLAYER_SEASON_FUMBLES_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM fumble_rows"
PLAYER_SEASON_INTERCEPTIONS_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM interception_rows"
PLAYER_SEASON_DEFENSE_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM defense_rows"

MERGE_CATEGORIES_SQL = f"""WITH {PLAYER_SEASON_CTES}
SELECT season, player_id, pass_games, rush_games, rec_games, def_games, int_games, receptions, carries,
       fumbles, punt_returns, kick_returns, def_sacks, team_attempts
FROM merged"""

PLAYER_SEASONS_SQL = f"WITH {PLAYER_SEASON_CTES} SELECT * FROM player_seasons"

PLAYER_GAMES_SQL = f"""WITH {PLAYER_SEASON_CTES}
SELECT season, player_id, MAX(games) AS games FROM player_seasons GROUP BY season, player_id"""

ATTACH_IDENTITY_SQL = f"""WITH {PLAYER_SEASON_CTES}
SELECT g.season, g.player_id, i.name, i.school, g.games
FROM (SELECT season, player_id, MAX(games) AS games FROM player_seasons GROUP BY season, player_id) g
JOIN player_identities i USING (season, player_id)"""
