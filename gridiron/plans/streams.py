"""The box-score stream over a source folder, up to all that has landed there.

The stream reads the payload table's own files, one a batch, in whatever order
they are listed: the store keeps each week at its latest successful fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.sources.storage import run_folder
from gridiron.sources.tables import read_table, table_path
from gridiron.streaming.box_scores import current_lines, current_team_game_totals, start_box_score_stream

STREAM_TOTALS_COLUMNS = (
    "season", "game_id", "school", "team_attempts", "team_carries", "team_receptions",
    "team_rec_yds", "team_rec_tds", "team_def_sacks",
)


def _streamed(spark: SparkSession, source: str, job: str, team_totals: bool) -> str:
    store = run_folder(spark, job)
    # As a pattern, the path may name a single file as well as a folder of files.
    landing = table_path(source, "box_scores") + "*"
    schedules = read_table(spark, source, "schedules")
    start_box_score_stream(spark, landing, schedules, store, team_totals=team_totals).awaitTermination()
    return store


def stream_ingest_box_scores(spark: SparkSession, source: str) -> DataFrame:
    """Clean stat lines of each week's latest fetch, ingested as a stream."""
    return current_lines(spark, _streamed(spark, source, "stream_ingest_box_scores", team_totals=False))


def stream_team_game_totals(spark: SparkSession, source: str) -> DataFrame:
    """Team-game totals, kept current while payloads are ingested as a stream."""
    store = _streamed(spark, source, "stream_team_game_totals", team_totals=True)
    return current_team_game_totals(spark, store).select(*STREAM_TOTALS_COLUMNS)
