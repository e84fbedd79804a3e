"""Season leaders against SQL over the same shares, and missing team-games by hand."""

from __future__ import annotations

import datetime as dt

from gridiron.operators import reports
from gridiron.sources.schemas import BOX_SCORES, SCHEDULES, STAT_LINES
from tests.compare import assert_same_rows, duck_over

WHEN = dt.datetime(2019, 9, 8, tzinfo=dt.timezone.utc)


def test_season_leaders(spark, scratch_dir):
    """Made-up shares with ties, infinities and too few receptions."""
    rows = [(2019, i, f"P{i}", "A", 31 if i else 30, float(i // 2), 0.5, float("inf"), float("nan") if i % 3 else 1.0) for i in range(-1, 60)]
    shares = spark.createDataFrame(
        rows, "season int, player_id long, name string, school string, receptions long, ms_rec double, ms_rec_yds double, ms_rec_td double, est_yprr double"
    )
    duck = duck_over(scratch_dir)
    duck.register("receiver_season_shares", shares.toPandas())
    duck.execute("CREATE TABLE shares AS SELECT * FROM receiver_season_shares")
    leaders = reports.season_leaders(shares)
    assert_same_rows(leaders, duck, reports.SEASON_LEADERS_SQL)
    assert leaders.where("measure = 'ms_rec'").count() == 26


def test_missing_box_scores(spark):
    """Made-up games: one with lines of one team, one without any, one outside the weeks kept."""
    games = [(g, 2019, w, kind, WHEN, False, False, None, None, "A", None, None, "B", None, None)
             for g, w, kind in ((1, 1, "regular"), (2, 2, "regular"), (3, 3, "postseason"))]
    lines = spark.createDataFrame([(7, "Wren", "--", 1, "A", "receiving", "YDS", 2019, "regular", 1, WHEN)], STAT_LINES)
    missing = reports.missing_box_scores(
        spark.createDataFrame(games, SCHEDULES), lines, spark.createDataFrame([], BOX_SCORES)
    )
    assert sorted((r.game_id, r.school, r.opponent, r.whole_game) for r in missing.collect()) == [
        (1, "B", "A", False), (2, "A", "B", True), (2, "B", "A", True),
    ]
