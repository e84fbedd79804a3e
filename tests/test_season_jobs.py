"""Game logs, special teams, stray lines, ratings and comparable players, against SQL and by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridiron.operators import comparables, game_logs, rosters, special_teams, team_ratings
from gridiron.plans import jobs, runs, tables
from gridiron.sources import tables as sources
from gridiron.sources.schemas import ROSTERS, SCHEDULES, STAT_LINES
from tests.compare import assert_same_rows, duck_over, shuffled_writes
from tests.conftest import data_dir

WHEN = dt.datetime(2019, 9, 8, tzinfo=dt.timezone.utc)
CASES = {
    "player_game_log": game_logs.PLAYER_GAME_LOG_SQL,
    "special_teams_mart": special_teams.SPECIAL_TEAMS_MART_SQL,
    "refile_stray_lines": rosters.REFILE_STRAY_LINES_SQL,
    "similar_receivers": comparables.SIMILAR_RECEIVERS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    assert assert_same_rows(getattr(runs, name)(spark, data_dir(folder)), duck_over(data_dir(folder)), CASES[name])


def line(player_id, stat, category="rushing", stat_type="YDS", game_id=1, school="A", name="Wren", season=2019, kind="regular", week=1):
    return (player_id, name, stat, game_id, school, category, stat_type, season, kind, week, WHEN)


def game(game_id, home, away, home_points=None, away_points=None, season=2019):
    return (game_id, season, 1, "regular", WHEN, False, False, None, None, home, None, home_points, away, None, away_points)


def athlete(player_id, school, season=2019):
    return (player_id, season, school, *[None] * 9)


def test_game_logs_add_up_to_team_totals(spark):
    source = data_dir("sf0.01")
    logs = game_logs.player_game_log(tables.clean_stat_lines(spark, source), tables.schedules(spark, source))
    totals = tables.team_game_totals(spark, source)
    measures = [m for m in game_logs.LOG_MEASURES if f"team_{m}" in totals.columns]
    sums = logs.groupBy("season", "game_id", "school").agg(*[F.sum(m).alias(m) for m in measures])
    both = totals.join(sums, ["season", "game_id", "school"])
    assert both.count() > 0
    assert both.where(" OR ".join(f"team_{m} <> {m}" for m in measures)).count() == 0


def test_a_team_game_counts_once_although_its_lines_carry_two_weeks(spark):
    """Made-up lines of one game, some filed under the next week, and a postseason game of week 1."""
    rows = [
        line(7, "2", "receiving", "REC"), line(7, "1", "receiving", "REC", week=2), line(8, "5", "receiving", "REC"),
        line(7, "4", "receiving", "REC", game_id=2, kind="postseason"), line(9, "3/8", "passing", "C/ATT", game_id=2, kind="postseason"),
    ]
    found = game_logs.season_to_date_shares(spark.createDataFrame(rows, STAT_LINES)).where("player_id = 7")
    assert sorted((r.postseason, r.week, r.receptions, r.team_receptions, r.team_attempts) for r in found.collect()) == [
        (False, 1, 2, 8, 0), (False, 2, 3, 8, 0), (True, 1, 7, 12, 8),
    ]


def test_stray_lines_move_once_and_are_reported_even_after_a_stop(spark, scratch_dir, monkeypatch):
    """Made-up players: 1 belongs to the opponent, 2 to both, 3 to none; -1 is the team placeholder."""
    rows = [line(p, str(p)) for p in (1, 1, 2, 3, -1)] + [line(1, "9", game_id=5), line(4, None, school="C")]
    schedules = spark.createDataFrame([game(1, "B", "A")], SCHEDULES)
    athletes = spark.createDataFrame([athlete(p, s) for p, s in ((1, "B"), (1, "B"), (2, "A"), (2, "B"), (-1, "B"), (4, "B"))], ROSTERS)
    stored, staging, report = (os.path.join(scratch_dir, name) for name in ("lines", "staging", "moved"))
    jobs.store_stat_lines(spark.createDataFrame(rows, STAT_LINES), stored)
    note = sources._note_step

    def stopped(spark, staging, run, step):
        if step == "replaced":
            raise KeyboardInterrupt
        note(spark, staging, run, step)

    monkeypatch.setattr(sources, "_note_step", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.refile_stray_lines(spark, schedules, athletes, stored, staging, report)
    monkeypatch.setattr(sources, "_note_step", note)
    for _ in range(2):
        found = jobs.refile_stray_lines(spark, schedules, athletes, stored, staging, report).collect()
        assert sorted((r.player_id, r.game_id, r.school) for r in found) == [
            (-1, 1, "A"), (1, 1, "B"), (1, 1, "B"), (1, 5, "A"), (2, 1, "A"), (3, 1, "A"), (4, 1, "C"),
        ]
        assert [(r.player_id, r.former_school, r.school) for r in spark.read.parquet(report).collect()] == [(1, "A", "B")] * 2


def test_ratings_equal_a_dense_solution(spark):
    """Made-up results of two leagues that never meet, a repeated pairing, and games that don't count."""
    rng = random.Random(5)
    leagues = [[f"{league}{i}" for i in range(12)] for league in "AB"]
    games = [(*rng.sample(leagues[k % 2], 2), rng.randrange(50), rng.randrange(50)) for k in range(90)]
    rows = [game(k, *g) for k, g in enumerate(games)] + [game(900, "A0", "A1", 7), game(901, "A0", "A0", 7, 3), game(902, "X", "Y", 3, 1, 2018)]
    schools = sorted({s for g in games for s in g[:2]})
    at = {s: i for i, s in enumerate(schools)}
    matrix, margin = np.zeros((len(schools),) * 2), np.zeros(len(schools))
    for home, away, x, y in games:
        for own, other, points in ((home, away, x - y), (away, home, y - x)):
            matrix[at[own], at[own]] += 1
            matrix[at[own], at[other]] -= 1
            margin[at[own]] += points
    # Of all solutions the shortest averages 0 in every league.
    expected = np.linalg.pinv(matrix) @ margin
    found = team_ratings.team_ratings(spark.createDataFrame(rows, SCHEDULES)).collect()
    ratings = {r.school: r for r in found if r.season == 2019}
    assert sorted(ratings) == schools
    for school, i in at.items():
        r = ratings[school]
        assert r.rating == pytest.approx(expected[i], abs=2e-6)
        assert r.rating == pytest.approx(r.avg_margin + r.sos, abs=2e-6)
    assert sorted((r.school, r.rating) for r in found if r.season == 2018) == [("X", 1.0), ("Y", -1.0)]


@pytest.mark.parametrize("count", [0, 1, 7, 1500])
def test_similar_players_equal_a_full_comparison(spark, scratch_dir, count):
    """Made-up players in two dense groups with repeats and far-off ones; one measure is the same for all."""
    rng = random.Random(count)
    rows = []
    for i in range(count):
        spread = 40.0 if i % 97 == 0 else 0.05
        rows.append((i, f"P{i}", *[round((i % 2) + rng.gauss(0, spread), 2) for _ in range(3)], 0.5))
    players = spark.createDataFrame(rows, "player_id long, name string, ms_rec double, ms_rec_yds double, ms_rec_td double, est_yprr double")
    path = os.path.join(scratch_dir, "players")
    players.write.parquet(path)
    duck = duck_over(scratch_dir)
    duck.execute(f"CREATE VIEW players AS SELECT * FROM read_parquet('{path}/*.parquet')")
    rows = assert_same_rows(comparables.similar_players(spark.read.parquet(path)), duck, comparables.SIMILAR_PLAYERS_SQL)
    assert rows >= count * min(10, max(count - 1, 0))


def test_similar_players_are_never_sent_to_every_task(spark, scratch_dir, capsys):
    """A player is in many cells, so that even a small table of players, made up here, becomes a large one."""
    path = os.path.join(scratch_dir, "players")
    spark.range(50).selectExpr("id AS player_id", "'P' AS name", "double(id % 7) AS ms_rec").write.parquet(path)
    comparables.similar_players(spark.read.parquet(path), ("ms_rec",)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_refiling_few_lines_shuffles_none(spark, monkeypatch):
    noted = shuffled_writes(monkeypatch)
    runs.refile_stray_lines(spark, data_dir("sf0.01"))
    tables_of_lines = {path: shuffled for path, shuffled in noted.items() if not re.search("/(strays-|moved_lines|steps)", path)}
    assert len(tables_of_lines) == 2 and not any(tables_of_lines.values())


def test_refiling_many_lines_gives_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr(jobs, "MOST_SENT", 0)
    source = data_dir("odd")
    assert_same_rows(runs.refile_stray_lines(spark, source), duck_over(source), rosters.REFILE_STRAY_LINES_SQL)
