"""Stat-line operators: cleaning, category selection and value parsing.

A stat line is one athlete's value of one stat type in one game, exactly as
the feed printed it. Every season table is built from the clean lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.functions import attempted, made, sql_string, sql_strings, stat_value


def is_clean() -> Column:
    """True for a line that belongs in the season tables.

    Placeholder names and '--' values match exactly (case, spaces and Unicode
    form count); null names and null values are kept. Postseason weeks from
    the third on are excluded.
    """
    return F.expr(
        f"(name IS NULL OR name NOT IN ({sql_strings(spec.PLACEHOLDER_NAMES)}))"
        f" AND (stat IS NULL OR stat <> {sql_string(spec.MISSING_STAT)})"
        f" AND NOT coalesce(season_type = 'postseason'"
        f" AND week >= {spec.FIRST_EXCLUDED_POSTSEASON_WEEK}, false)"
    )


def clean_stat_lines(lines: DataFrame) -> DataFrame:
    """Remove placeholder rows, '--' values and excluded postseason weeks.

    Repeated rows all stay; nothing is deduplicated. Columns are unchanged.
    """
    return lines.where(is_clean())


def is_used(categories: Iterable[str] | None = None, *, with_made_attempted: bool = True) -> Column:
    """True for a line of one of `categories` whose stat type the tables use."""
    cats = spec.CATEGORIES if categories is None else tuple(categories)
    terms = []
    for cat in cats:
        spec.check_category(cat)
        types = spec.USED_STAT_TYPES[cat]
        if types is not None and not with_made_attempted:
            types = spec.row_stat_types(cat)
        term = f"category = {sql_string(cat)}"
        if types is not None:
            term += f" AND stat_type IN ({sql_strings(types)})"
        terms.append(f"({term})")
    return F.expr(" OR ".join(terms) if terms else "false")


def filter_category(clean_lines: DataFrame, category: str) -> DataFrame:
    """Clean lines of one category, keeping only the stat types the tables use.

    Skill categories keep their listed types (passing: C/ATT, YDS, TD, INT);
    fumbles, interceptions and defensive keep every type. An unknown category
    is an error.
    """
    spec.check_category(category)
    return clean_lines.where(is_used([category]))


def used_lines(clean_lines: DataFrame, categories: Iterable[str] | None = None) -> DataFrame:
    """Clean lines kept by filter_category for any of `categories` (default all eight)."""
    return clean_lines.where(is_used(categories))


def cast_stat_values(clean_lines: DataFrame) -> DataFrame:
    """Each used line's numeric value, passing C/ATT lines excepted.

    Integers for every category but defensive, decimals for defensive, all as
    doubles. A null stat gives a null value; text that is not a number raises.
    """
    return clean_lines.where(is_used(with_made_attempted=False)).select(
        "season",
        "game_id",
        "school",
        "player_id",
        "category",
        "stat_type",
        stat_value().alias("value"),
    )


def split_made_attempted(clean_lines: DataFrame) -> DataFrame:
    """Completions and attempts of each clean passing C/ATT line; nulls stay null."""
    return clean_lines.where(
        (F.col("category") == F.lit(spec.PASSING))
        & (F.col("stat_type") == F.lit(spec.MADE_ATTEMPTED))
    ).select(
        "season",
        "game_id",
        "school",
        "player_id",
        made().alias("completions"),
        attempted().alias("attempts"),
    )


def player_identities(clean_lines: DataFrame) -> DataFrame:
    """Every distinct (season, player, name, school) among clean lines of any category.

    Names compare exactly, so spelling variants are separate rows, and a null
    name is a row of its own.
    """
    return clean_lines.select("season", "player_id", "name", "school").distinct()


# DuckDB SQL over the input tables that states the same results independently
# of the DataFrame code; the tests compare the two. The CTEs are shared by the
# SQL of later tables.

CLEAN_LINES_CTE = """clean_stat_lines AS (
  SELECT * FROM stat_lines
  WHERE (name IS NULL OR name NOT IN (' Team', 'Team', '- Team'))
    AND (stat IS NULL OR stat <> '--')
    AND NOT (season_type = 'postseason' AND week >= 3))"""

USED_LINES_CTE = """used_lines AS (
  SELECT * FROM clean_stat_lines
  WHERE (category = 'passing' AND stat_type IN ('C/ATT', 'YDS', 'TD', 'INT'))
     OR (category = 'rushing' AND stat_type IN ('CAR', 'YDS', 'TD'))
     OR (category = 'receiving' AND stat_type IN ('REC', 'YDS', 'TD'))
     OR (category IN ('puntReturns', 'kickReturns') AND stat_type IN ('NO', 'YDS', 'TD'))
     OR category IN ('fumbles', 'interceptions', 'defensive'))"""

STAT_VALUES_CTE = """stat_values AS (
  SELECT season, game_id, school, player_id, category, stat_type,
         CASE WHEN category = 'defensive' THEN CAST(stat AS DOUBLE)
              ELSE CAST(CAST(stat AS BIGINT) AS DOUBLE) END AS value
  FROM used_lines
  WHERE NOT (category = 'passing' AND stat_type = 'C/ATT'))"""

LINE_CTES = f"{CLEAN_LINES_CTE},\n{USED_LINES_CTE},\n{STAT_VALUES_CTE}"

CLEAN_STAT_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean_stat_lines"

RECEIVING_LINES_SQL = f"""WITH {LINE_CTES}
SELECT player_id, name, stat, game_id, school, category, stat_type, season, season_type, week, loaded_at
FROM used_lines WHERE category = 'receiving'"""

CAST_STAT_VALUES_SQL = f"WITH {LINE_CTES} SELECT * FROM stat_values"

SPLIT_MADE_ATTEMPTED_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT season, game_id, school, player_id,
       CAST(split_part(stat, '/', 1) AS BIGINT) AS completions,
       CAST(split_part(stat, '/', 2) AS BIGINT) AS attempts
FROM clean_stat_lines WHERE category = 'passing' AND stat_type = 'C/ATT'"""

PLAYER_IDENTITIES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT DISTINCT season, player_id, name, school FROM clean_stat_lines"""
