"""Plan shape and invariants over the sample tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridiron.operators import lines as line_ops, marts, player_seasons as ps, team_games
from gridiron.plans import tables
from gridiron.sources.schemas import STAT_LINES
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["player_seasons", "skill_mart", "receiver_profile", "attach_team_totals",
                                  "team_game_totals", "ingest_box_scores", "team_player_reconciliation"])
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_text(getattr(tables, name)(spark, data_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, (name, operator)


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(tables.team_game_totals(spark, data_dir("sf0.001")))
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_player_and_team_sums_agree(spark):
    assert tables.team_player_reconciliation(spark, data_dir("sf0.01")).count() == 0


def test_an_altered_team_total_is_found(spark):
    clean = line_ops.clean_stat_lines(tables.stat_lines(spark, data_dir("odd")))
    totals = team_games.team_game_totals(clean)
    one = totals.where("team_def_sacks > 0 AND school IS NOT NULL").orderBy("season", "game_id", "school").first()
    here = (F.col("game_id") == one.game_id) & (F.col("school") == one.school) & (F.col("season") == one.season)
    altered = totals.withColumn("team_def_sacks", F.col("team_def_sacks") + F.when(here, 0.5).otherwise(0))
    assert [tuple(r) for r in team_games.team_player_reconciliation(clean, altered).collect()] == [
        (one.season, one.game_id, one.school, "def_sacks", one.team_def_sacks + 0.5, one.team_def_sacks)
    ]


def test_many_names_under_one_id_are_dealt_out_before_rows_are_combined(spark):
    """One made-up player-season with 300 names, three passing and two rushing line counts."""
    types = [("passing", "YDS", 3), ("passing", "TD", 2), ("passing", "INT", 1), ("rushing", "YDS", 2), ("rushing", "CAR", 5)]
    lines = [
        (7, f"Name {i % 300}", "1", i, "Upton", category, stat_type, 2010, "regular", 1, None)
        for category, stat_type, n in types for i in range(n)
    ] + [(7, f"Name {i}", "1", i, "Upton", "punting", "NO", 2010, "regular", 1, None) for i in range(300)]
    clean = spark.createDataFrame(lines, STAT_LINES)
    wide = ps.player_seasons(clean)
    plan = plan_text(wide)
    assert plan.index("Generate explode") < plan.index("REPARTITION_BY_COL")
    rows = Counter((r.pass_yds, r.pass_tds, r.pass_ints, r.carries, r.rush_yds, r.games) for r in wide.collect())
    assert rows == dict.fromkeys(
        [(3, 0, 0, 5, 0, 5), (0, 2, 0, 5, 0, 5), (0, 0, 1, 5, 0, 5), (3, 0, 0, 0, 2, 3), (0, 2, 0, 0, 2, 2), (0, 0, 1, 0, 2, 2)], 300
    )
    skill = marts.skill_mart_from_lines(clean)
    assert "Generate" not in plan_text(skill)
    assert {(r.games, r.carries, r.rush_yds) for r in skill.collect()} == {(22, 15, 6)} and skill.count() == 300
    assert {(r.games, r.pass_yds, r.pass_tds, r.pass_ints) for r in marts.qb_mart_from_lines(clean).collect()} == {(22, 6, 4, 2)}


@pytest.mark.parametrize("name", ["skill_mart", "qb_mart", "defense_mart"])
def test_marts_from_lines_equal_sums_of_stored_rows(spark, name):
    clean = line_ops.clean_stat_lines(tables.stat_lines(spark, data_dir("odd")))
    direct = getattr(marts, f"{name}_from_lines")(clean)
    summed = getattr(marts, name)(ps.player_seasons(clean))
    assert Counter(map(tuple, direct.collect())) == Counter(map(tuple, summed.collect()))


def test_results_do_not_depend_on_partitioning(spark):
    raw = tables.stat_lines(spark, data_dir("odd"))
    one = ps.player_seasons(line_ops.clean_stat_lines(raw.coalesce(1)))
    many = ps.player_seasons(line_ops.clean_stat_lines(raw.repartition(13, "week")))
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, many.collect()))


def test_team_totals_equal_sum_of_players(spark):
    clean = line_ops.clean_stat_lines(tables.stat_lines(spark, data_dir("odd")))
    team = team_games.team_game_receiving(clean).groupBy().sum("receptions").first()[0]
    players = ps.player_season_receiving(clean).groupBy().sum("receptions").first()[0]
    assert team == players > 0


def test_category_stats_pivots_match_the_category_tables(spark):
    clean = line_ops.clean_stat_lines(tables.stat_lines(spark, data_dir("odd")))
    team = ps.category_stats(clean, "defensive", team_level=True)
    defense = team_games.team_game_defense(clean).where("def_tot <> 0 OR def_pd <> 0 OR def_sacks <> 0")
    joined = team.join(defense, ["season", "game_id", "school"])
    assert joined.where("SACKS <> def_sacks OR TOT <> def_tot OR `QB HUR` <> def_qb_hur").count() == 0
    assert joined.count() == defense.count() > 0

    players = ps.category_stats(clean, "fumbles", team_level=False)
    totals = ps.sum_count_by_player_season(clean, ["fumbles"])
    for stat_type in ("FUM", "LOST", "REC"):
        pivoted = players.groupBy().sum(stat_type).first()[0]
        summed = totals.where(f"stat_type = '{stat_type}'").groupBy().sum("total").first()[0]
        assert pivoted == summed, stat_type


def test_the_receiver_profile_computes_the_skill_mart_once(spark):
    scans = {name: plan_text(getattr(tables, name)(spark, data_dir("sf0.001"))).count("FileScan") for name in ("skill_mart", "receiver_profile")}
    assert scans["receiver_profile"] == scans["skill_mart"]
