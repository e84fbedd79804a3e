"""What later fetches and loads changed: corrections of a game, and lines that were loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.operators import ingest
from gridiron.operators.lines import is_clean

ENTRY = ("school", "category", "stat_type", "player_id", "stat")
#: What tells a stored line apart from others, however often it was loaded.
LINE_KEY = ("player_id", "game_id", "school", "category", "stat_type")


def stat_corrections(parsed: DataFrame) -> DataFrame:
    """Entries that a payload file added to a game or removed from it.

    `parsed` holds payload files as parse_payload_files returns them. Each
    file's version of a game is compared with the one before it, by fetch time
    and file id; a file without the game is passed over. A corrected value is
    one entry removed and one added. Repeats within a file and names don't
    count; games without an id can't be followed.
    """
    games = ingest.filter_postseason_weeks(parsed).select(
        "file_id", *spec.WEEK, "fetched_at", F.explode("games").alias("game")
    ).where("game.id IS NOT NULL").withColumn("game_id", F.col("game.id"))
    in_order = Window.partitionBy("game_id").orderBy("fetched_at", "file_id")
    versions = games.select("game_id", "file_id", "fetched_at").distinct().select(
        "game_id", "file_id", F.row_number().over(in_order).alias("version"),
        F.lead(F.struct("file_id", "fetched_at")).over(in_order).alias("next"),
    )
    payloads = games.join(versions, ["game_id", "file_id"]).withColumn("teams", F.col("game.teams"))
    carried = [*ingest.PAYLOAD_KEYS, "file_id", "version", "next"]
    entries = (
        ingest.flatten_box_scores(payloads, carried)
        .where(is_clean())
        .select("game_id", "file_id", "fetched_at", "version", "next", *ENTRY[:3], F.col("athlete_id").cast("long").alias("player_id"), "stat")
        .distinct()
    )
    same = Window.partitionBy("game_id", *ENTRY).orderBy("version")
    added = (F.col("version") > 1) & ~F.lag("version").over(same).eqNullSafe(F.col("version") - 1)
    removed = F.col("next").isNotNull() & ~F.lead("version").over(same).eqNullSafe(F.col("version") + 1)
    changes = F.array_compact(F.array(
        F.when(F.col("added"), F.struct("file_id", "fetched_at", F.lit("added").alias("change"))),
        F.when(F.col("removed"), F.struct("next.file_id", "next.fetched_at", F.lit("removed").alias("change"))),
    ))
    return entries.withColumns({"added": added, "removed": removed}).withColumn("found", F.explode(changes)).select(
        "found.file_id", "found.fetched_at", "game_id", *ENTRY, "found.change"
    )


def games_loaded_again(lines: DataFrame) -> DataFrame:
    """game_id of every game with a line that is stored more than once, and seldom one of another game.

    Lines are told apart by a short hash, which is all that is shuffled of them.
    """
    hashed = lines.select("game_id", F.hash(*LINE_KEY).alias("line")).repartition("game_id")
    return hashed.groupBy("game_id", "line").count().where("count > 1").select("game_id").distinct()


def latest_loads(lines: DataFrame) -> DataFrame:
    """Each stored line as it was last loaded, once.

    Rows of a line's latest load that differ in any column all stay. All rows
    of a line meet in one task, which also finds equal ones.
    """
    newest = F.max("loaded_at").over(Window.partitionBy(*LINE_KEY))
    return (
        lines.withColumn("newest", newest)
        .where("loaded_at <=> newest")
        .select(*lines.columns)
        .distinct()
    )


LATEST_LOADS_SQL = f"""SELECT DISTINCT * FROM stat_lines
QUALIFY loaded_at IS NOT DISTINCT FROM MAX(loaded_at) OVER (PARTITION BY {', '.join(LINE_KEY)})"""
