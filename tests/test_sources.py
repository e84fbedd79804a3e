"""Sources and sinks: raw JSON payloads, CSV exchange files and the ages file."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from gridiron.operators import ingest
from gridiron.sources import tables
from gridiron.sources.schemas import SCHEDULES
from tests import golden


def game(game_id, school, athletes_by_type, with_categories=True):
    team = {"school": school}
    if with_categories:
        team["categories"] = [
            {"name": "receiving", "types": [{"name": t, "athletes": a} for t, a in athletes_by_type.items()]}
        ]
    return {"id": game_id, "teams": [team]}


def land(root, season, season_type, week, name, text):
    folder = os.path.join(root, f"season={season}", f"season_type={season_type}", f"week={week}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def schedules(spark, weeks):
    start = dt.datetime(2019, 9, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i + 1, season, week, season_type, start, False, False, None, None, "A", None, None, "B", None, None)
        for i, (season, season_type, week) in enumerate(weeks)
    ]
    return spark.createDataFrame(rows, SCHEDULES)


def test_json_payloads_with_failed_fetches(spark, scratch_dir):
    # Made-up payloads: a good week, a truncated file, an empty week, an error
    # object, a team without categories and an excluded postseason week.
    good = [
        game(10, "A", {"REC": [{"id": "7", "name": "Wren", "stat": "5"}, {"id": "-1", "name": " Team", "stat": "1"}],
                       "YDS": [{"id": "7", "name": "Wren", "stat": "--"}]}),
        game(11, "B", {}, with_categories=False),
    ]
    land(scratch_dir, 2019, "regular", 1, "fetch.json", json.dumps(good))
    land(scratch_dir, 2019, "regular", 2, "fetch.json", json.dumps(good)[:40])
    land(scratch_dir, 2019, "regular", 3, "fetch.json", "[]")
    land(scratch_dir, 2019, "regular", 4, "fetch.json", json.dumps({"error": "rate limit exceeded"}))
    land(scratch_dir, 2019, "postseason", 3, "fetch.json", json.dumps(good))
    payloads = tables.read_box_score_json(spark, scratch_dir)

    rejects = {(r["week"], r["error"]) for r in ingest.reject_bad_payloads(payloads).collect()}
    assert rejects == {(2, "invalid JSON payload"), (4, "rate limit exceeded")}
    assert payloads.where("week = 3 AND season_type = 'regular'").count() == 0

    flat = ingest.flatten_box_scores(payloads).where("season_type = 'regular'")
    assert flat.count() == 3

    sched = schedules(spark, [(2019, "regular", w) for w in (1, 2, 3, 4)] + [(2019, "postseason", 3)])
    lines = ingest.ingest_box_scores(payloads, sched).collect()
    assert [(r["player_id"], r["name"], r["stat_type"], r["stat"]) for r in lines] == [(7, "Wren", "REC", "5")]
    assert lines[0]["loaded_at"] is not None


def test_stat_lines_csv_round_trip(spark, scratch_dir):
    lines = golden.lines(spark)
    path = os.path.join(scratch_dir, "lines")
    tables.write_csv(lines, path)
    back = tables.read_stat_lines_csv(spark, path)
    assert sorted(back.collect()) == sorted(lines.collect())
    assert back.where(F.col("name") == " Team").count() == 0
    assert back.where(F.col("name") == "Team").count() == 3


def test_csv_with_swapped_header_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "swapped.csv")
    with open(path, "w") as f:
        f.write("name,player_id,stat,game_id,school,category,stat_type,season,season_type,week,loaded_at\n")
        f.write("Wren,2,5,1,A,receiving,REC,2006,regular,1,2020-01-01T00:00:00Z\n")
    try:
        tables.read_stat_lines_csv(spark, path).collect()
    except Exception as e:
        assert "header" in str(e).lower() or "schema" in str(e).lower()
    else:
        raise AssertionError("a header that disagrees with the schema must fail")


def test_ages_file_with_bom_crlf_and_blanks(spark, scratch_dir):
    # Invented names; the file has a byte-order mark, CRLF endings, blanks,
    # a whole-number age, a stray apostrophe and no final newline.
    path = os.path.join(scratch_dir, "ages.csv")
    text = "Name,Age\r\nAda Lane,21.5\r\nBo Reyes,\r\nCy Oduya',22\r\nDee Marsh,24.3"
    with open(path, "wb") as f:
        f.write("﻿".encode() + text.encode())
    ages = tables.load_player_ages(tables.read_csv_inferred(spark, path))
    got = {r["name"]: r["age"] for r in ages.collect()}
    assert got == {"Ada Lane": 21.5, "Bo Reyes": None, "Cy Oduya'": 22.0, "Dee Marsh": 24.3}
    assert dict(ages.dtypes) == {"name": "string", "age": "double"}


def test_season_partitions_prune_and_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stored")
    lines = golden.lines(spark)
    tables.write_partitions(lines, path)
    back = tables.read_stat_lines(spark, path, [2007])
    assert sorted(back.collect()) == sorted(lines.where("season = 2007").collect())
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and "2007" in plan
    assert tables.read_stat_lines(spark, path, [1999]).count() == 0


def test_json_feeds_round_trip(spark, scratch_dir):
    from tests.conftest import data_dir

    for name, partitions in tables.FEED_PARTITIONS.items():
        source = tables.read_table(spark, data_dir("odd"), name)
        path = os.path.join(scratch_dir, name)
        tables.write_json_feed(source, path, partitions)
        back = tables.read_json_feed(spark, path, name)
        assert back.columns == source.columns
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0, name


def test_flattening_undoes_nesting(spark):
    lines = golden.lines(spark).withColumn("athlete_id", F.col("player_id").cast("string"))
    athletes = lines.groupBy("game_id", "season", "season_type", "week", "loaded_at", "school", "category", "stat_type").agg(
        F.collect_list(F.struct(F.col("athlete_id").alias("id"), "name", "stat")).alias("athletes"))
    types = athletes.groupBy("game_id", "season", "season_type", "week", "loaded_at", "school", "category").agg(
        F.collect_list(F.struct(F.col("stat_type").alias("name"), "athletes")).alias("types"))
    categories = types.groupBy("game_id", "season", "season_type", "week", "loaded_at", "school").agg(
        F.collect_list(F.struct(F.col("category").alias("name"), "types")).alias("categories"))
    games = categories.groupBy("game_id", "season", "season_type", "week", "loaded_at").agg(
        F.collect_list(F.struct("school", "categories")).alias("teams"))
    payloads = games.select("game_id", "season", "season_type", "week", F.col("loaded_at").alias("fetched_at"),
                            F.lit(None).cast("string").alias("error"), "teams")
    flat = ingest.flatten_box_scores(payloads)
    cols = ["game_id", "school", "category", "stat_type", "athlete_id", "name", "stat"]
    assert sorted(flat.select(*cols).collect()) == sorted(lines.select(*cols).collect())


def test_files_follow_the_size_of_the_data(spark, scratch_dir):
    """Eight tasks with rows of all seasons write one file a season."""
    rows = spark.range(4000).selectExpr("id AS value", "CAST(2010 + id % 5 AS int) AS season").repartition(8)
    for write, name in ((tables.write_partitions, "partitions"), (tables.write_table, "table")):
        path = os.path.join(scratch_dir, name)
        write(rows, path, ("season",))
        assert len([f for _, _, files in os.walk(path) for f in files if f.startswith("part-")]) == 5
        assert spark.read.parquet(path).count() == 4000
