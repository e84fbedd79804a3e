"""The streaming ingest equals the batch ingest and survives a restart."""

from __future__ import annotations

import datetime as dt
import os

from gridiron.operators import ingest, team_games
from gridiron.sources.schemas import BOX_SCORES, SCHEDULES
from gridiron.streaming import box_scores as stream

START = dt.datetime(2019, 9, 8, tzinfo=dt.timezone.utc)


def payload(game_id, week, days_later, yards, catches, with_teams=True):
    # Made-up payload row of one game with one receiver.
    teams = None
    if with_teams:
        types = [
            {"name": "YDS", "athletes": [{"id": "7", "name": "Wren", "stat": str(yards)}]},
            {"name": "REC", "athletes": [{"id": "7", "name": "Wren", "stat": str(catches)}]},
        ]
        teams = [{"school": "A", "categories": [{"name": "receiving", "types": types}]}]
    error = None if with_teams else "timeout"
    return (game_id, 2019, "regular", week, START + dt.timedelta(days=days_later), error, teams)


def schedules(spark):
    rows = [(100 + w, 2019, w, "regular", START, False, False, None, None, "A", None, None, "B", None, None)
            for w in (1, 2)]
    return spark.createDataFrame(rows, SCHEDULES)


def land(spark, rows, folder):
    spark.createDataFrame(rows, BOX_SCORES).coalesce(1).write.mode("append").parquet(folder)


def run(spark, landing, sched, root):
    stream.start_box_score_stream(spark, landing, sched, root).awaitTermination()


def test_stream_matches_batch_across_restarts(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    sched = schedules(spark)
    first = [payload(101, 1, 0, 10, 1), payload(102, 2, 7, 20, 2)]
    refetch = [payload(101, 1, 30, 15, 3), payload(102, 2, 31, 0, 0, with_teams=False)]
    stale = [payload(101, 1, 1, 99, 9)]
    everything = first + refetch + stale

    land(spark, first, landing)
    run(spark, landing, sched, root)
    assert sorted(r["stat"] for r in stream.current_lines(spark, root).collect()) == ["1", "10", "2", "20"]

    land(spark, refetch, landing)
    run(spark, landing, sched, root)
    land(spark, stale, landing)
    run(spark, landing, sched, root)
    run(spark, landing, sched, root)

    batch = ingest.ingest_box_scores(spark.createDataFrame(everything, BOX_SCORES), sched)
    assert sorted(stream.current_lines(spark, root).collect()) == sorted(batch.collect())
    totals = team_games.team_game_totals(batch).select(*stream.TOTALS_COLUMNS)
    assert sorted(stream.current_team_game_totals(spark, root).collect()) == sorted(totals.collect())
    rejected = spark.read.parquet(os.path.join(root, "rejected_fetches")).collect()
    assert [(r["week"], r["error"]) for r in rejected] == [(2, "timeout")]


def test_a_fetch_may_land_in_several_files_and_without_lines(spark, scratch_dir):
    """Made-up payloads: one fetch in two batches, one of them replayed, after a fetch without lines."""

    def apply(number, row):
        batch = spark.createDataFrame([row], BOX_SCORES)
        stream.apply_fetches(batch, number, schedules(spark), scratch_dir)

    apply(0, (*payload(1, 1, 0, 0, 0)[:6], [{"school": "A", "categories": None}]))
    assert stream.current_lines(spark, scratch_dir).count() == 0
    apply(1, payload(1, 1, 1, 10, 1))
    apply(2, payload(2, 1, 1, 20, 2))
    apply(2, payload(2, 1, 1, 20, 2))
    assert sorted(r.stat for r in stream.current_lines(spark, scratch_dir).collect()) == ["1", "10", "2", "20"]
