"""Continuous ingestion of landed box-score payloads.

Payload files land in a folder as fetches finish; a file-source stream picks
them up and each micro-batch is applied to a store of weekly versions:

* `versions` holds, per week, the fetch time of the latest successful fetch
  seen so far (as microseconds, the week's version).
* `lines` and `team_game_totals` are partitioned by week and version, lines
  also by micro-batch; a week's current rows are those of its current version.
* `rejected_fetches` lists failed fetches, one partition per micro-batch.

A batch's fetch of a week replaces the week if it is later than the stored
version and adds to it if it is the same, as a fetch may land in several files;
an older one that arrives late changes nothing. Lines are replaced by batch, so
a batch replayed after a stop rewrites its own files and no others: the stream's
checkpoint plus these idempotent writes give exactly-once results.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridiron import spec
from gridiron.operators import ingest
from gridiron.operators.team_games import TEAM_GAME, TEAM_GAME_TOTALS_CTE, sum_team_measures
from gridiron.sources import schemas
from gridiron.sources.tables import write_partitions

WEEK = list(spec.WEEK)
VERSIONED_WEEK = [*WEEK, "version"]
VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("version", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
TOTALS_COLUMNS = ("season", "game_id", "school", *[f"team_{m.name}" for m in spec.TEAM_MEASURES])
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("school", T.StringType()),
        *[
            T.StructField(f"team_{m.name}", T.DoubleType() if m.is_decimal else T.LongType())
            for m in spec.TEAM_MEASURES
        ],
    ]
)


def _stored_versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{root}/versions").select(*VERSIONS_SCHEMA.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], VERSIONS_SCHEMA)


def apply_fetches(batch: DataFrame, batch_id: int, schedules: DataFrame, root: str,
                  team_totals: bool = True) -> None:
    """Apply one micro-batch of payload rows to the weekly store under `root`."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        rejects = ingest.reject_bad_payloads(batch).withColumn("batch_id", F.lit(int(batch_id)))
        write_partitions(rejects, f"{root}/rejected_fetches", ("batch_id",))

        latest = ingest.latest_fetches(ingest.restrict_to_schedule(batch, schedules))
        candidates = latest.groupBy(*WEEK).agg(F.max("fetched_at").alias("fetched_at"))
        stored = _stored_versions(spark, root).select(*WEEK, F.col("version").alias("stored_version"))
        # The winning weeks are collected: one row per week this batch makes newer,
        # bounded by seasons times weeks per season. Holding them as a local table
        # keeps the versions table from being read while it is rewritten below.
        winning = (
            candidates.withColumn("version", F.unix_micros("fetched_at"))
            .join(F.broadcast(stored), WEEK, "left")
            .where(F.col("stored_version").isNull() | (F.col("version") >= F.col("stored_version")))
            .select(*VERSIONS_SCHEMA.fieldNames())
            .collect()
        )
        if not winning:
            return
        winners = spark.createDataFrame(winning, VERSIONS_SCHEMA)
        rows = latest.join(F.broadcast(winners.select(*WEEK, "fetched_at")), [*WEEK, "fetched_at"], "left_semi")
        lines = ingest.payload_lines(rows).withColumns(
            {"version": F.unix_micros("loaded_at"), "batch_id": F.lit(int(batch_id))}
        )
        write_partitions(lines, f"{root}/lines", [*VERSIONED_WEEK, "batch_id"])
        if team_totals:
            # Literal weeks let the scan skip all other partitions.
            current = F.lit(False)
            for won in winning:
                current = current | reduce(and_, (F.col(c) == F.lit(won[c]) for c in VERSIONED_WEEK))
            written = spark.read.schema(lines.schema).parquet(f"{root}/lines").where(current)
            totals = sum_team_measures(
                written, [m.name for m in spec.TEAM_MEASURES], prefix="team_",
                keys=[*TEAM_GAME, "season_type", "week", "version"],
            )
            write_partitions(totals, f"{root}/team_game_totals", VERSIONED_WEEK)
        write_partitions(winners, f"{root}/versions", WEEK)
    finally:
        batch.unpersist()


def current_rows(spark: SparkSession, root: str, table: str, columns, empty: T.StructType) -> DataFrame:
    """Rows of `table` that belong to each week's current version."""
    versions = _stored_versions(spark, root).select(*VERSIONED_WEEK)
    try:
        rows = spark.read.parquet(f"{root}/{table}")
    except AnalysisException:
        return spark.createDataFrame([], empty).select(*columns)
    # One row per week: bounded by seasons times weeks per season.
    return rows.join(F.broadcast(versions), VERSIONED_WEEK, "left_semi").select(*columns)


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stream's clean stat lines: each week's latest successful fetch."""
    return current_rows(spark, root, "lines", spec.STAT_LINE_COLUMNS, schemas.STAT_LINES)


def current_team_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Team-game totals of each week's current lines."""
    return current_rows(spark, root, "team_game_totals", TOTALS_COLUMNS, TOTALS_SCHEMA)


def start_box_score_stream(
    spark: SparkSession,
    landing: str,
    schedules: DataFrame,
    root: str,
    *,
    source_format: str = "parquet",
    files_per_batch: int = 1,
    available_now: bool = True,
    team_totals: bool = True,
) -> StreamingQuery:
    """Start ingesting payload files that land in `landing` into the store under `root`.

    Progress is checkpointed under `root`, so a stopped stream restarted with
    the same arguments resumes where it stopped without losing or repeating
    lines. With `available_now` the stream processes what has landed and stops.
    """
    reader = spark.readStream.schema(schemas.BOX_SCORES).option("maxFilesPerTrigger", files_per_batch)
    payloads = reader.format(source_format).load(landing)
    writer = (
        payloads.writeStream.foreachBatch(
            lambda batch, batch_id: apply_fetches(batch, batch_id, schedules, root, team_totals)
        )
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# DuckDB SQL stating the stream's final result over the whole payload table:
# the batch ingestion of every payload, and its team-game totals.

STREAM_INGEST_BOX_SCORES_SQL = ingest.INGEST_BOX_SCORES_SQL

STREAM_TEAM_GAME_TOTALS_SQL = f"""WITH {ingest.INGEST_CTES},
{TEAM_GAME_TOTALS_CTE.replace("FROM clean_stat_lines", "FROM ingested")}
SELECT season, game_id, school, team_attempts, team_carries, team_receptions, team_rec_yds,
       team_rec_tds, team_def_sacks
FROM team_game_totals"""
