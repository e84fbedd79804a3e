"""Jobs that write: season refreshes, marts rebuilds and the weekly run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gridiron import spec
from gridiron.operators import lines as line_ops, marts, player_seasons as ps
from gridiron.plans import jobs, runs
from gridiron.sources import tables
from gridiron.spec import STAT_LINE_COLUMNS
from gridiron.sources.schemas import BOX_SCORES, SCHEDULES
from tests import golden
from tests.conftest import data_dir

FETCHED = dt.datetime(2019, 9, 8, tzinfo=dt.timezone.utc)


def payload(game_id, week, fetched_at, yards, error=None, with_teams=True):
    # Made-up payload row: one receiver with one yardage line.
    teams = None
    if with_teams:
        athletes = [{"id": "7", "name": "Wren", "stat": str(yards)}]
        teams = [{"school": "A", "categories": [{"name": "receiving", "types": [{"name": "YDS", "athletes": athletes}]}]}]
    return (game_id, 2019, "regular", week, fetched_at, error, teams)


def schedule(spark, weeks):
    rows = [
        (100 + w, 2019, w, "regular", FETCHED, False, False, None, None, "A", None, None, "B", None, None)
        for w in weeks
    ]
    return spark.createDataFrame(rows, SCHEDULES)


def stored(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stat_lines")
    jobs.store_stat_lines(golden.lines(spark), path)
    return path


def test_refresh_replaces_only_chosen_seasons_and_is_idempotent(spark, scratch_dir):
    path = stored(spark, scratch_dir)
    later = FETCHED + dt.timedelta(days=30)
    box = spark.createDataFrame(
        [payload(101, 1, FETCHED, 10), payload(101, 1, later, 12), payload(102, 2, FETCHED, 0, "timeout", False)],
        BOX_SCORES,
    )
    sched = schedule(spark, [1, 2])
    before = sorted(tables.read_stat_lines(spark, path, [2006, 2007]).collect())
    jobs.refresh_seasons(box, sched, path, [2019, 2020])
    first = sorted(tables.read_stat_lines(spark, path).collect())
    jobs.refresh_seasons(box, sched, path, [2019, 2020])
    assert sorted(tables.read_stat_lines(spark, path).collect()) == first
    assert sorted(tables.read_stat_lines(spark, path, [2006, 2007]).collect()) == before
    new = tables.read_stat_lines(spark, path, [2019]).collect()
    assert [(r["stat"], r["loaded_at"].replace(tzinfo=None)) for r in new] == [("12", later.replace(tzinfo=None))]


def test_empty_refresh_keeps_stored_season(spark, scratch_dir):
    path = stored(spark, scratch_dir)
    box = spark.createDataFrame([payload(101, 1, FETCHED, 0, "rate limit", False)], BOX_SCORES)
    before = sorted(tables.read_stat_lines(spark, path).collect())
    jobs.refresh_seasons(box, schedule(spark, [1]), path, [2006, 2019])
    assert sorted(tables.read_stat_lines(spark, path).collect()) == before


def test_rebuild_one_season_matches_full_build(spark, scratch_dir):
    root = os.path.join(scratch_dir, "marts")
    lines = golden.lines(spark)
    jobs.write_season_tables(spark, lines, root)
    full = sorted(marts.skill_mart(ps.player_seasons(line_ops.clean_stat_lines(lines))).collect())
    rebuilt = jobs.rebuild_one_season(spark, lines, root, 2007).collect()
    assert sorted(rebuilt) == sorted(r for r in full if r["season"] == 2007)
    stored_2006 = tables.read_written(spark, f"{root}/skill_mart", jobs.MART_COLUMNS["skill_mart"]).where("season = 2006")
    assert sorted(stored_2006.collect()) == sorted(r for r in full if r["season"] == 2006)


def test_write_season_tables_counts_and_csv(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    counts = {r["table"]: r["rows"] for r in jobs.write_season_tables(
        spark, golden.lines(spark), root, csv_root=os.path.join(scratch_dir, "csv")).collect()}
    assert counts == {"player_seasons": 10, "skill_mart": 10, "qb_mart": 10, "defense_mart": 10}
    csv = spark.read.option("header", True).csv(os.path.join(scratch_dir, "csv", "skill_mart"))
    assert csv.columns == [spec.PUBLISHED_NAMES.get(c, c) for c in jobs.MART_COLUMNS["skill_mart"]]


def test_upsert_rewrites_only_touched_seasons(spark, scratch_dir):
    path = stored(spark, scratch_dir)
    root = os.path.join(scratch_dir, "upsert")
    lines = tables.read_stat_lines(spark, path)
    tables.write_table(ps.player_seasons(line_ops.clean_stat_lines(lines)), f"{root}/player_seasons", ("season",))
    before = sorted(tables.read_written(spark, f"{root}/player_seasons", ps.PLAYER_SEASONS_COLUMNS).collect())
    box = spark.createDataFrame([payload(101, 1, FETCHED, 10)], BOX_SCORES)
    table = jobs.upsert_season_marts(spark, box, schedule(spark, [1]), path, root)
    after = table.collect()
    assert sorted(r for r in after if r["season"] != 2019) == before
    assert [(r["name"], r["rec_yds"]) for r in after if r["season"] == 2019] == [("Wren", 10)]


def test_stored_lines_keep_their_columns(spark, scratch_dir):
    path = stored(spark, scratch_dir)
    assert tables.read_stat_lines(spark, path).columns == list(STAT_LINE_COLUMNS)
    assert tables.read_stat_lines(spark, path).where(F.col("season") == 2006).count() == 52


def test_loads_return_this_runs_rows_only(spark, scratch_dir):
    """Ratings made up for the test: a season withdrawn later, and a run without any season."""
    rows = "school string, season int, rating double"
    both = spark.createDataFrame([("A", 2006, 1.0), ("A", 2007, 2.0)], rows)
    path = f"{scratch_dir}/ratings"
    assert jobs.load_ratings(spark, both, path, [2006, 2007]).count() == 2
    later = both.where("season = 2007")
    assert [r.season for r in jobs.load_ratings(spark, later, path, [2006, 2007]).collect()] == [2007]
    assert jobs.load_ratings(spark, both.where("season = 1990"), path, [2006, 2007]).count() == 0


def test_runs_see_lines_appended_to_the_source(spark, scratch_dir):
    """A copy of the source gets one more line between two runs."""
    source = f"{scratch_dir}/source"
    for name in ("stat_lines", "box_scores", "schedules"):
        tables.read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{source}/{name}.parquet")
    before = runs.refresh_seasons(spark, source).count()
    line = tables.read_table(spark, source, "stat_lines").where("season = 2010").limit(1)
    spark.createDataFrame(line.collect(), line.schema).write.mode("append").parquet(f"{source}/stat_lines.parquet")
    assert runs.refresh_seasons(spark, source).count() == before + 1
