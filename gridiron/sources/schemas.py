"""Declared schemas of every input the tables are computed from."""

from __future__ import annotations

from pyspark.sql import types as T

STAT_LINES = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("stat", T.StringType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("school", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("stat_type", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ATHLETE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("stat", T.StringType()),
    ]
)
STAT_TYPE = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("athletes", T.ArrayType(ATHLETE))]
)
CATEGORY = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("types", T.ArrayType(STAT_TYPE))]
)
TEAM = T.StructType(
    [T.StructField("school", T.StringType()), T.StructField("categories", T.ArrayType(CATEGORY))]
)
TEAMS = T.ArrayType(TEAM)

# One row per game per weekly fetch, as landed.
BOX_SCORES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("teams", TEAMS),
    ]
)

# A game object of a raw weekly JSON payload; season, season type and week
# come from the folder it lands in.
BOX_SCORE_JSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("teams", TEAMS),
        T.StructField("error", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

SCHEDULES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("neutral_site", T.BooleanType()),
        T.StructField("conference_game", T.BooleanType()),
        T.StructField("attendance", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("home_conference", T.StringType()),
        T.StructField("home_points", T.IntegerType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("away_conference", T.StringType()),
        T.StructField("away_points", T.IntegerType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("school", T.StringType()),
        T.StructField("conference", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ranking", T.IntegerType()),
        T.StructField("sos", T.DoubleType()),
        T.StructField("offense", T.DoubleType()),
        T.StructField("defense", T.DoubleType()),
    ]
)

ROSTERS = T.StructType(
    [
        T.StructField("athlete_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("school", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("jersey", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("home_state", T.StringType()),
    ]
)

PLAYER_AGES = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("age", T.DoubleType())]
)

# One landed file of a week's raw payload per row, with its whole text.
PAYLOAD_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
PAYLOAD_GAMES = T.StructType(
    [T.StructField("games", T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("teams", TEAMS)])))]
)

BY_TABLE = {
    "stat_lines": STAT_LINES,
    "box_scores": BOX_SCORES,
    "schedules": SCHEDULES,
    "ratings": RATINGS,
    "rosters": ROSTERS,
    "player_ages": PLAYER_AGES,
    "payload_files": PAYLOAD_FILES,
}
