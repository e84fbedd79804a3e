"""Hand-worked results over the golden season, and one edit per rule."""

from __future__ import annotations

import math

import pytest

from gridiron.operators import careers, lines as line_ops, marts, player_seasons as ps, team_games
from tests import golden


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def skill(spark, data=None):
    clean = line_ops.clean_stat_lines(golden.lines(spark, data))
    return marts.skill_mart(ps.player_seasons(clean))


def test_cleaning_drops_placeholders_and_dashes(spark):
    raw = golden.lines(spark)
    assert raw.count() == 62
    assert line_ops.clean_stat_lines(raw).count() == 58


def test_team_game_totals(spark):
    clean = line_ops.clean_stat_lines(golden.lines(spark))
    got = by_key(team_games.team_game_totals(clean), "game_id")
    want = {
        1: (40, 4, 30, 300, 3, 1.5),
        2: (30, 10, 20, 200, 1, 1.0),
        3: (20, 0, 10, 100, 2, 0.0),
    }
    for game, (att, car, rec, yds, tds, sacks) in want.items():
        row = got[(game,)]
        assert (row["team_attempts"], row["team_carries"], row["team_receptions"]) == (att, car, rec)
        assert (row["team_rec_yds"], row["team_rec_tds"], row["team_def_sacks"]) == (yds, tds, sacks)


def test_player_seasons(spark):
    clean = line_ops.clean_stat_lines(golden.lines(spark))
    table = ps.player_seasons(clean)
    assert table.count() == 10
    got = by_key(table, "name", "season")
    expected = {
        ("Quinn", 2006): dict(games=2, pass_yds=500, carries=4, team_carries=4, completions=50, attempts=70),
        ("Quinn", 2007): dict(games=1, pass_yds=100),
        ("Wren", 2006): dict(games=2, receptions=35, team_receptions=50, team_attempts=70, punt_return_yds=25),
        ("Wren", 2007): dict(games=1, receptions=6, team_receptions=10, team_attempts=20),
        ("Sage", 2006): dict(games=1, receptions=10, team_receptions=30, carries=10, team_carries=10),
        ("Reed", 2006): dict(games=1, receptions=5, team_receptions=20, team_attempts=30),
        ("Reed", 2007): dict(games=1, receptions=4, team_receptions=10, team_attempts=20),
        ("Dale", 2006): dict(games=2, def_sacks=2, def_tfl=3, team_def_sacks=2),
        ("Indy", 2006): dict(games=1, def_int=1, team_def_sacks=0),
        ("Kit", 2006): dict(games=0, kick_returns=3, fumbles=1),
    }
    for key, values in expected.items():
        for column, value in values.items():
            assert got[key][column] == value, (key, column)


def test_receiver_profile(spark):
    profile = careers.receiver_profile(skill(spark)).collect()
    assert len(profile) == 1
    row = profile[0]
    assert row["name_max"] == "Wren"
    assert (row["receptions_max"], row["rec_yds_max"]) == (35, 350)
    assert row["ms_rec_max"] == pytest.approx(0.7)
    assert row["ms_rec_yds_max"] == pytest.approx(0.9)
    assert row["ms_rec_td_max"] == pytest.approx(0.75)
    assert row["est_yprr_max"] == pytest.approx(5.0)
    assert (row["receptions_career"], row["rec_yds_career"]) == (41, 440)
    assert row["ms_rec_career"] == pytest.approx(41 / 60)
    assert row["ms_rec_yds_career"] == pytest.approx(440 / 600)
    assert row["ms_rec_td_career"] == pytest.approx(4 / 6)
    assert row["est_yprr_career"] == pytest.approx(440 / 90)


def test_missing_value_splits_the_season(spark):
    data = golden.rows(golden.edited(lambda g: golden.set_stat(g, 2006, 2, 2, "receiving", "TD", "--")))
    clean = line_ops.clean_stat_lines(golden.lines(spark, data))
    wren = ps.player_seasons(clean).where("name = 'Wren' AND season = 2006")
    assert wren.count() == 2
    row = by_key(marts.skill_mart(ps.player_seasons(clean)), "name", "season")[("Wren", 2006)]
    assert (row["games"], row["receptions"], row["team_receptions"], row["punt_return_yds"]) == (3, 35, 100, 50)


def test_second_school_counts_the_season_twice(spark):
    data = golden.rows(school_of=lambda season, game, pid: "B" if (game, pid) == (2, 2) else "A")
    table = skill(spark, data).where("name = 'Wren' AND season = 2006").collect()
    assert sorted(r["receptions"] for r in table) == [35, 35]
    profile = careers.career_totals(skill(spark, data)).where("player_id_career = 2").collect()
    assert [r["receptions_career"] for r in profile] == [76]


def test_second_spelling_multiplies_profile_rows(spark):
    data = golden.rows(name_of=lambda season, game, pid, name: "Wren Jr." if (game, pid) == (2, 2) else name)
    table = skill(spark, data).where("player_id = 2 AND season = 2006")
    assert table.count() == 2
    assert careers.receiver_profile(skill(spark, data)).count() == 4


def test_season_without_receiving_removes_the_player(spark):
    games = [*golden.GAMES, (2008, 4, 2, "Wren", "rushing", [("CAR", "1"), ("YDS", "5"), ("TD", "0")])]
    maxima = careers.receiver_season_maxima(skill(spark, golden.rows(games))).where("player_id = 2").first()
    assert math.isnan(maxima["ms_rec"])
    assert careers.receiver_profile(skill(spark, golden.rows(games))).count() == 0


def test_zero_attempts_gives_an_infinite_peak(spark):
    data = golden.rows(golden.edited(lambda g: None if (g[1], g[4]) == (3, "passing") else g))
    rows = careers.receiver_profile(skill(spark, data)).collect()
    assert len(rows) == 1
    assert rows[0]["est_yprr_max"] == math.inf
    assert rows[0]["est_yprr_career"] == pytest.approx(440 / 70)


def test_exactly_thirty_receptions_is_not_a_peak(spark):
    data = golden.rows(golden.edited(lambda g: golden.set_stat(g, 2006, 2, 2, "receiving", "REC", "10")))
    assert careers.receiver_profile(skill(spark, data)).count() == 0


def test_career_must_end_after_2005(spark):
    data = golden.rows([(g[0] - 2, *g[1:]) for g in golden.GAMES])
    assert careers.receiver_profile(skill(spark, data)).count() == 0


def test_null_names_and_stats_are_kept_but_skip_the_marts(spark):
    # Made-up rows: a nameless receiver and a null yardage value.
    games = [*golden.GAMES, (2006, 2, 9, None, "receiving", [("REC", "3"), ("YDS", None), ("TD", "0")])]
    clean = line_ops.clean_stat_lines(golden.lines(spark, golden.rows(games)))
    seasons = ps.player_seasons(clean).where("player_id = 9").collect()
    assert len(seasons) == 1 and seasons[0]["name"] is None and seasons[0]["rec_yds"] == 0
    assert marts.skill_mart(ps.player_seasons(clean)).where("player_id = 9").count() == 0
    assert marts.qb_mart(ps.player_seasons(clean)).where("player_id = 9").count() == 0


def test_repeated_lines_count_twice(spark):
    data = golden.rows()
    doubled = data + [r for r in data if r[3] == 3]
    clean = line_ops.clean_stat_lines(golden.lines(spark, doubled))
    quinn = by_key(ps.player_seasons(clean), "name", "season")[("Quinn", 2007)]
    assert (quinn["games"], quinn["pass_yds"], quinn["completions"]) == (2, 200, 20)


def test_malformed_value_in_a_used_line_is_an_error(spark):
    # Made-up malformed text in a counted stat type.
    data = golden.rows(golden.edited(lambda g: golden.set_stat(g, 2006, 1, 2, "receiving", "YDS", "7.4")))
    clean = line_ops.clean_stat_lines(golden.lines(spark, data))
    with pytest.raises(Exception):
        ps.player_seasons(clean).collect()


def test_unknown_category_is_an_error(spark):
    with pytest.raises(ValueError):
        line_ops.filter_category(golden.lines(spark), "kicking")
