"""Box-score ingestion: nested weekly payloads to clean flat stat lines.

A payload row is one game of one weekly fetch, nested as game -> teams ->
categories -> types -> athletes. A week is (season, season_type, week). Only
weeks in the schedule are used, postseason weeks below 3 only; within a week
only the latest successful fetch counts, so a re-fetch replaces the lines of
an earlier one. Failed fetches (an error message or no teams) are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.sources.schemas import PAYLOAD_GAMES
from gridiron.operators.lines import is_clean

WEEK = list(spec.WEEK)
PAYLOAD_KEYS = ["game_id", "season", "season_type", "week", "fetched_at"]


def is_postseason_week_kept() -> Column:
    return (F.col("season_type") != F.lit("postseason")) | (
        F.col("week") < F.lit(spec.FIRST_EXCLUDED_POSTSEASON_WEEK)
    )


def filter_postseason_weeks(schedules: DataFrame) -> DataFrame:
    """All regular-season games and the postseason games of weeks 1 and 2."""
    return schedules.where(F.coalesce(is_postseason_week_kept(), F.lit(True)))


def scheduled_weeks(schedules: DataFrame) -> DataFrame:
    """Distinct weeks of the filtered schedule, with their number of games."""
    return filter_postseason_weeks(schedules).groupBy(*WEEK).agg(F.count(F.lit(1)).alias("games"))


def restrict_to_schedule(box_scores: DataFrame, schedules: DataFrame) -> DataFrame:
    """Payload rows, failed fetches included, whose week is in the filtered schedule.

    The week list is bounded by seasons times weeks per season, so it is
    broadcast and the payloads are never shuffled for this semi-join.
    """
    weeks = F.broadcast(filter_postseason_weeks(schedules).select(*WEEK).distinct())
    return box_scores.join(weeks, WEEK, "left_semi")


def is_rejected() -> Column:
    return F.col("error").isNotNull() | F.col("teams").isNull()


def reject_bad_payloads(box_scores: DataFrame) -> DataFrame:
    """Fetches that cannot be used, whatever their week, so they can be fetched again."""
    return box_scores.where(is_rejected()).select("season", "season_type", "week", "fetched_at", "error")


def flatten_box_scores(box_scores: DataFrame, carried: list[str] = PAYLOAD_KEYS) -> DataFrame:
    """One row per athlete entry, with game, school, category and stat type carried along.

    Rows with null teams, and teams with null categories, give nothing. Text
    is unchanged and repeated entries stay. `carried` names the columns that come along.
    """
    teams = box_scores.select(*carried, F.explode("teams").alias("t"))
    categories = teams.select(
        *carried, F.col("t.school").alias("school"), F.explode("t.categories").alias("c")
    )
    types = categories.select(
        *carried, "school", F.col("c.name").alias("category"), F.explode("c.types").alias("y")
    )
    athletes = types.select(
        *carried,
        "school",
        "category",
        F.col("y.name").alias("stat_type"),
        F.explode("y.athletes").alias("a"),
    )
    return athletes.select(
        *carried,
        "school",
        "category",
        "stat_type",
        F.col("a.id").alias("athlete_id"),
        F.col("a.name").alias("name"),
        F.col("a.stat").alias("stat"),
    )


def latest_fetches(payloads: DataFrame) -> DataFrame:
    """The payload rows of each week's latest fetch that has teams.

    The latest fetch time is found per week with a tiny aggregate and joined
    back, rather than with a window, so a week with an outsized payload is
    never gathered into one task. The aggregate has one row per week, bounded
    by seasons times weeks per season, so it is broadcast and the nested
    payload rows are never shuffled.
    """
    # Testing one leaf of the nested payload for presence lets the scan behind
    # the aggregate read that leaf alone instead of every athlete entry.
    has_teams = F.col("teams.school").isNotNull()
    latest = payloads.where(has_teams).groupBy(*WEEK).agg(F.max("fetched_at").alias("fetched_at"))
    with_teams = payloads.where(F.col("teams").isNotNull())
    return with_teams.join(F.broadcast(latest), [*WEEK, "fetched_at"], "left_semi")


def payload_lines(payloads: DataFrame) -> DataFrame:
    """Clean stat lines of the given successful payload rows."""
    usable = payloads.where(F.col("error").isNull() & F.col("teams").isNotNull())
    flat = flatten_box_scores(usable)
    return flat.select(
        F.col("athlete_id").cast("long").alias("player_id"),
        "name",
        "stat",
        "game_id",
        "school",
        "category",
        "stat_type",
        "season",
        "season_type",
        "week",
        F.col("fetched_at").alias("loaded_at"),
    ).where(is_clean())


def parse_payload_files(files: DataFrame) -> DataFrame:
    """Each payload file's games, null unless its text is one complete JSON array.

    The array is parsed as the only field of an object, so that text after its
    end is an error too. Files are dealt out first, as a few are very long.
    """
    text = F.btrim("payload", F.lit(" \t\r\n"))
    framed = F.concat(F.lit('{"games":'), text, F.lit("}"))
    games = F.when(text.startswith("[") & text.endswith("]"), F.from_json(framed, PAYLOAD_GAMES)["games"])
    return files.repartition("file_id").select("file_id", *WEEK, "fetched_at", games.alias("games"))


def payload_file_lines(parsed: DataFrame) -> DataFrame:
    """Clean stat lines of parsed payload files, each game from the latest file that has it.

    Of files fetched at the same time the largest file_id counts. Games without
    an id can't be matched and all stay.
    """
    games = filter_postseason_weeks(parsed).select("file_id", *WEEK, "fetched_at", F.explode("games").alias("game")).select(
        F.col("game.id").alias("game_id"), *WEEK, "fetched_at", F.lit(None).cast("string").alias("error"),
        F.col("game.teams").alias("teams"), F.struct("fetched_at", "file_id").alias("file"),
    )
    latest = games.groupBy("game_id").agg(F.max("file").alias("latest"))
    current = games.join(latest, "game_id", "left").where("game_id IS NULL OR file <=> latest")
    return payload_lines(current)


def ingest_box_scores(box_scores: DataFrame, schedules: DataFrame) -> DataFrame:
    """Clean flat stat lines of each scheduled week's latest successful fetch.

    Placeholder names and '--' values are dropped (null names and values
    stay); the athlete id text becomes a 64-bit player id; loaded_at is the
    fetch time.
    """
    return payload_lines(latest_fetches(restrict_to_schedule(box_scores, schedules)))


def union_stored_and_new_lines(stored: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Stored history plus newly ingested lines, by column name, repeats and overlaps kept."""
    cols = list(spec.STAT_LINE_COLUMNS)
    return stored.select(*cols).unionByName(new_lines.select(*cols))


# DuckDB SQL stating the same tables; see gridiron.operators.lines.

SCHEDULED_WEEKS_CTE = """scheduled_weeks AS (
  SELECT DISTINCT season, season_type, week FROM schedules
  WHERE season_type <> 'postseason' OR week < 3)"""

ATHLETE_ENTRIES_CTE = """athlete_entries AS (
  SELECT b.game_id, b.season, b.season_type, b.week, b.fetched_at, b.error, t.school,
         c.name AS category, y.name AS stat_type, a.id AS athlete_id, a.name, a.stat
  FROM box_scores b, unnest(b.teams) AS u(t), unnest(t.categories) AS v(c),
       unnest(c.types) AS w(y), unnest(y.athletes) AS x(a))"""

INGEST_CTES = f"""{SCHEDULED_WEEKS_CTE},
{ATHLETE_ENTRIES_CTE},
latest_fetch AS (
  SELECT b.season, b.season_type, b.week, MAX(b.fetched_at) AS fetched_at
  FROM box_scores b JOIN scheduled_weeks s USING (season, season_type, week)
  WHERE b.teams IS NOT NULL GROUP BY b.season, b.season_type, b.week),
ingested AS (
  SELECT CAST(e.athlete_id AS BIGINT) AS player_id, e.name, e.stat, e.game_id, e.school, e.category,
         e.stat_type, e.season, e.season_type, e.week, e.fetched_at AS loaded_at
  FROM athlete_entries e JOIN latest_fetch l USING (season, season_type, week, fetched_at)
  WHERE e.error IS NULL
    AND (e.name IS NULL OR e.name NOT IN (' Team', 'Team', '- Team'))
    AND (e.stat IS NULL OR e.stat <> '--')
    AND NOT (e.season_type = 'postseason' AND e.week >= 3))"""

FLATTEN_BOX_SCORES_SQL = f"""WITH {ATHLETE_ENTRIES_CTE}
SELECT game_id, season, season_type, week, fetched_at, school, category, stat_type, athlete_id, name, stat
FROM athlete_entries"""

REJECT_BAD_PAYLOADS_SQL = """SELECT season, season_type, week, fetched_at, error FROM box_scores
WHERE error IS NOT NULL OR teams IS NULL"""

FILTER_POSTSEASON_WEEKS_SQL = """SELECT game_id, season, week, season_type, start_date, home_team, away_team
FROM schedules WHERE season_type <> 'postseason' OR week < 3"""

RESTRICT_TO_SCHEDULE_SQL = f"""WITH {SCHEDULED_WEEKS_CTE}
SELECT game_id, season, season_type, week, fetched_at, error, CAST(COALESCE(len(teams), 0) AS INTEGER) AS teams_count
FROM box_scores b SEMI JOIN scheduled_weeks s USING (season, season_type, week)"""

INGEST_BOX_SCORES_SQL = f"WITH {INGEST_CTES} SELECT * FROM ingested"

UNION_STORED_AND_NEW_LINES_SQL = f"""WITH {INGEST_CTES}
SELECT player_id, name, stat, game_id, school, category, stat_type, season, season_type, week, loaded_at
FROM stat_lines UNION ALL SELECT * FROM ingested"""

LOAD_PLAYER_AGES_SQL = "SELECT name, CAST(age AS DOUBLE) AS age FROM player_ages"

SQL_BY_TABLE = {
    "flatten_box_scores": FLATTEN_BOX_SCORES_SQL,
    "reject_bad_payloads": REJECT_BAD_PAYLOADS_SQL,
    "filter_postseason_weeks": FILTER_POSTSEASON_WEEKS_SQL,
    "restrict_to_schedule": RESTRICT_TO_SCHEDULE_SQL,
    "ingest_box_scores": INGEST_BOX_SCORES_SQL,
    "union_stored_and_new_lines": UNION_STORED_AND_NEW_LINES_SQL,
    "load_player_ages": LOAD_PLAYER_AGES_SQL,
}
