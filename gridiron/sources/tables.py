"""Readers and writers of the project's tables.

Stored tables are Parquet folders partitioned by season, so a season filter
prunes partitions and a refresh rewrites only the seasons it touches. CSV and
JSON are exchange formats: raw weekly payloads arrive as JSON and the season
tables are published as headed CSV.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql import types as T

from gridiron import spec
from gridiron.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table `name` under `root` with its declared schema."""
    schema = schemas.BY_TABLE[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_stat_lines(spark: SparkSession, path: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Stored stat lines, optionally of chosen seasons only.

    With a season-partitioned folder the season filter prunes partitions; with
    a single file it becomes a Parquet row-group filter. A season with no rows
    gives no rows.
    """
    lines = spark.read.schema(schemas.STAT_LINES).parquet(path)
    if seasons is not None:
        lines = lines.where(F.col("season").isin(*[int(s) for s in seasons]))
    return lines.select(*spec.STAT_LINE_COLUMNS)


def select_seasons(lines: DataFrame, seasons: Iterable[int] = spec.DEFAULT_SEASONS) -> DataFrame:
    """Rows of the chosen seasons only, unchanged, repeats kept."""
    return lines.where(F.col("season").isin(*[int(s) for s in seasons]))


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextlib.contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables with a file open for each partition a task meets, up to 64.

    Otherwise every task first sorts its rows by partition, and tasks that read
    large files spill nearly all of them to disk for that.
    """
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, "64")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES)
        else:
            spark.conf.set(OPEN_FILES, before)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("season",), gather: bool = True) -> None:
    """Replace exactly the partitions present in `df`; every other partition stays.

    Dynamic partition overwrite makes the write idempotent: rerunning it after
    a stop rewrites the same partitions with the same rows. A partition with
    no rows in `df` is left as it was, so an empty result never replaces data.
    Rows are first brought together by partition, so the number of files follows
    the size of the data; large partitions are split over several tasks. That
    shuffles every row. Rows that come straight from files can be written as they
    are read, with `gather` off: there are about as many files as were read then.
    """
    _write(df, path, partition_by, gather, "dynamic")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True) -> None:
    """Replace a whole table, with its rows brought together by partition as in write_partitions."""
    _write(df, path, partition_by, gather, "static")


def _write(df: DataFrame, path: str, partition_by: Sequence[str], gather: bool, replaced: str) -> None:
    if partition_by and gather:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", replaced)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with contextlib.nullcontext() if gather else unsorted_writes(df.sparkSession):
        writer.parquet(path)


STEP_SCHEMA = "run string, step string, at timestamp"


def _note_step(spark: SparkSession, staging: str, run: str, step: str) -> None:
    row = spark.range(1).select(F.lit(run).alias("run"), F.lit(step).alias("step"), F.current_timestamp().alias("at"))
    row.coalesce(1).write.mode("append").parquet(f"{staging}/steps")


def rewrite_in_place(spark: SparkSession, path: str, staging: str, change: Callable[[DataFrame], DataFrame],
                     partition_by: Sequence[str] = ("season",)) -> None:
    """Replace a stored table by `change` of it, although the change reads that very table.

    The new rows are written to a folder of their own under `staging` first and
    replace the table's partitions only once they are complete. Each finished
    step is noted there. A run that finds rows of an earlier one that were
    complete but had not replaced everything replaces the table by them before
    it begins, so a stop at any point loses nothing. `change` must keep at
    least one row of each partition, and bring rows that it shuffles together by
    partition: no row is shuffled for the writes. Staged rows stay until the folder
    is cleared.
    """
    steps = spark.createDataFrame([], STEP_SCHEMA)
    with contextlib.suppress(AnalysisException):
        steps = spark.read.schema(STEP_SCHEMA).parquet(f"{staging}/steps")
    # One row for each run that was stopped between its two steps.
    stopped = steps.groupBy("run").agg(F.max(F.struct("at", "step")).alias("last")).where("last.step = 'staged'")
    unfinished = [row["run"] for row in stopped.orderBy("last.at").collect()]
    for run in [*unfinished, None]:
        if run is None:
            table = spark.read.parquet(path)
            run = uuid.uuid4().hex
            write_table(change(table).select(*table.columns), f"{staging}/{run}", partition_by, False)
            _note_step(spark, staging, run, "staged")
        write_partitions(spark.read.parquet(f"{staging}/{run}"), path, partition_by, False)
        _note_step(spark, staging, run, "replaced")


def read_written(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read back a table this package wrote, columns in their published order.

    With the schema it was written with, a table without rows reads as empty.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*columns)


#: Every value is quoted and lines end in a plain line feed, so that spaces, quotes and line breaks in names survive.
CSV_OPTIONS = {
    "header": True, "quoteAll": True, "escape": '"', "lineSep": "\n", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Publish a table as headed CSV. Null and empty text are written alike."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table that write_csv published. Empty text is null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(path)


def read_stat_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stat lines from headed CSV files with the declared types.

    A file whose header disagrees with the schema is an error rather than a
    silent column swap.
    """
    return (
        spark.read.schema(schemas.STAT_LINES)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with inferred types; a UTF-8 byte-order mark is dropped from the header."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return df.toDF(*[c.lstrip("﻿") for c in df.columns])


def load_player_ages(ages: DataFrame) -> DataFrame:
    """Hand-typed prospect ages: name exactly as typed, age a double or null when blank."""
    cols = {c.lower(): c for c in ages.columns}
    return ages.select(
        F.col(cols["name"]).cast("string").alias("name"),
        F.col(cols["age"]).cast("double").alias("age"),
    )


def read_json_feed(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """A fetched feed (schedules, ratings or rosters) landed as JSON.

    Files land under partition folders: schedules as season=S/season_type=T/,
    ratings as season=S/ and rosters as season=S/school=X/. Each line holds a
    record or an array of records; pass `multi_line` for files that are one
    pretty-printed document each. The declared schema types the records and
    the partition columns alike, and the columns come back in the table's
    own order.
    """
    schema = schemas.BY_TABLE[name]
    return spark.read.schema(schema).option("multiLine", multi_line).json(path).select(*schema.fieldNames())


def write_json_feed(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Land a feed as JSON under its partition folders, replacing the partitions it carries."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .json(path)
    )


FEED_PARTITIONS = {
    "schedules": ("season", "season_type"),
    "ratings": ("season",),
    "rosters": ("season", "school"),
}


def read_box_score_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw weekly payloads landed as JSON arrays of games.

    Files land as <path>/season=S/season_type=T/week=W/<fetch>.json, one file
    per fetch, and the file's modification time is the fetch time. A payload
    that is not valid JSON becomes one row with its text in _corrupt_record;
    an error object such as {"error": "..."} parses to a row without teams.
    Both are rejects, never a reason to stop the load.
    """
    schema = T.StructType(
        [
            *schemas.BOX_SCORE_JSON.fields,
            T.StructField("season", T.IntegerType()),
            T.StructField("season_type", T.StringType()),
            T.StructField("week", T.IntegerType()),
        ]
    )
    raw = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    error = F.coalesce(
        F.col("error"),
        F.when(F.col("_corrupt_record").isNotNull(), F.lit("invalid JSON payload")),
    )
    return raw.select(
        F.col("id").alias("game_id"),
        "season",
        "season_type",
        "week",
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        error.alias("error"),
        F.when(F.col("_corrupt_record").isNull(), F.col("teams")).alias("teams"),
    )
