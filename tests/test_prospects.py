"""Names of prospects, opponents' ratings and numbers that aren't numbers, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridiron.operators import careers, lines as line_ops, opponents, player_seasons, team_games
from gridiron.sources.schemas import STAT_LINES
from tests import golden

WHEN = dt.datetime(2019, 9, 8, tzinfo=dt.timezone.utc)

MATCHES = [
    ("Jose\u0301 Nun\u0303ez", "JOS\u00c9 NU\u00d1EZ", True), (" De'Andre Cole'' ", "de'andre cole", True),
    ("Amon\tRay", "amon\tray ", True), ("Jose Nunez", "Jos\u00e9 Nu\u00f1ez", False), ("Jose\u0300", "Jose\u0301", False), ("DeAndre Cole", "De'Andre Cole", False),
    ("Al Gray Jr.", "Al Gray", False), ("Al Gray Jr.", "Al Gray Jr", False), ("Al  Gray", "Al Gray", False), ("A. Gray", "Al Gray", False),
]


@pytest.mark.parametrize("typed, printed, same", MATCHES)
def test_names_match_but_for_how_they_were_typed(spark, typed, printed, same):
    ages = spark.createDataFrame([(typed, 21.5), ("Nobody", None)], "name string, age double")
    profile = spark.createDataFrame([(7, printed), (8, "Else")], "player_id_max long, name_max string")
    found = careers.prospect_profile(ages, profile).collect()
    assert sorted(map(tuple, found)) == sorted([("Nobody", None, None, None), (typed, 21.5, *((7, printed) if same else (None, None)))])


def test_repeated_names_each_count(spark):
    ages = spark.createDataFrame([("Al Gray", 20.0), ("AL GRAY'", None)], "name string, age double")
    profile = spark.createDataFrame([(7, "Al Gray"), (8, "Al Gray")], "player_id_max long, name_max string")
    assert careers.prospect_profile(ages, profile).count() == 4


def test_opponent_ratings(spark):
    """Player 1 has a scheduled game, one that isn't, one of other teams and one against an unrated team."""
    games = [(1, "A", "YDS"), (1, "A", "CAR"), (2, "A", "YDS"), (3, "A", "YDS"), (4, "A", "YDS"), (5, "A", "YDS"), (5, "A", "YDS")]
    lines = [(1, "Wren", "1", g, s, "rushing", t, 2019, "regular", 1, WHEN) for g, s, t in games]
    lines += [(1, "Wren", "1/2", 1, "A", "passing", "C/ATT", 2019, "regular", 1, WHEN), (2, "Sage", "1", 3, "A", "receiving", "REC", 2019, "regular", 1, WHEN)]
    schedule = spark.createDataFrame([(1, "A", "B"), (3, "B", "C"), (4, "D", "A"), (5, "C", "A")], "game_id long, home_team string, away_team string")
    ratings = spark.createDataFrame([(2019, "B", 3.5), (2019, "B", 3.5), (2019, "C", -1.25), (2018, "D", 9.0)], "season int, school string, rating double")
    found = opponents.opponent_ratings(line_ops.clean_stat_lines(spark.createDataFrame(lines, STAT_LINES)), schedule, ratings)
    assert sorted(map(tuple, found.collect())) == [(2019, 1, "rushing", 5, 2, 1.125), (2019, 2, "receiving", 1, 0, None)]


def test_defence_per_team_tells_no_line_from_no_value(spark):
    rows = [(5, "Dale", stat, g, "A", "defensive", kind, 2019, "regular", 1, WHEN)
            for g, kind, stat in ((1, "TOT", "4"), (1, "SACKS", None), (2, "TOT", "3"), (2, "TOT", "1.5"), (3, "SACKS", "--"))]
    table = player_seasons.category_stats(spark.createDataFrame(rows, STAT_LINES).where(line_ops.is_clean()), "defensive", team_level=True)
    assert {r.game_id: (r.TOT, r.SACKS) for r in table.collect()} == {1: (4.0, 0.0), 2: (4.5, None)}


@pytest.mark.parametrize("strict", ["true", "false"])
@pytest.mark.parametrize("category, kind, text", [("rushing", "CAR", "many"), ("rushing", "CAR", "4.5"), ("passing", "C/ATT", "3-4"), ("defensive", "TOT", "x")])
def test_text_that_is_no_number_is_an_error(spark, strict, category, kind, text):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", strict)
    try:
        clean = line_ops.clean_stat_lines(golden.lines(spark))
        assert team_games.team_game_totals(clean).agg(F.sum("team_carries")).first()[0] == 14
        bad = golden.lines(spark, [(1, "Quinn", text, 1, "A", category, kind, 2006, "regular", 1, WHEN)])
        with pytest.raises(Exception):
            team_games.team_game_totals(bad).collect()
        with pytest.raises(Exception):
            player_seasons.player_seasons(bad).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
