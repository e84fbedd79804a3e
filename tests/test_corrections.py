"""Changes between fetches against a plain comparison, and repairs that survive a stop."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from gridiron.operators import corrections, ingest
from gridiron.plans import jobs, runs
from gridiron.sources import tables
from gridiron.sources.schemas import STAT_LINES
from tests.compare import assert_same_rows, duck_over, shuffled_writes
from tests.conftest import data_dir

DROPPED_NAMES = {" Team", "Team", "- Team"}
WHEN = dt.datetime(2020, 9, 1, tzinfo=dt.timezone.utc)


def plain_corrections(files):
    """The same comparison, game by game, over rows of payload_files."""
    last, out = {}, []
    for row in sorted(files, key=lambda r: (r["fetched_at"], r["file_id"])):
        if row["season_type"] == "postseason" and row["week"] >= 3:
            continue
        try:
            games = json.loads(row["payload"] or "")
        except ValueError:
            continue
        if not isinstance(games, list):
            continue
        held = {}
        for game in games:
            entries = held.setdefault(game["id"], set())
            for team in game.get("teams") or []:
                for category in team.get("categories") or []:
                    for kind in category.get("types") or []:
                        for a in kind.get("athletes") or []:
                            if a["name"] not in DROPPED_NAMES and a["stat"] != "--":
                                entries.add((team["school"], category["name"], kind["name"], int(a["id"]), a["stat"]))
        for game_id, entries in held.items():
            if game_id in last:
                changed = [(e, "added") for e in entries - last[game_id]] + [(e, "removed") for e in last[game_id] - entries]
                out += [(row["file_id"], row["fetched_at"], game_id, *entry, change) for entry, change in changed]
            last[game_id] = entries
    return sorted(out, key=repr)


def payload(*games):
    """Payload text made up for the test: each game has an id and (player, stat) pairs."""
    return json.dumps([
        {"id": game_id, "teams": [{"school": "A", "categories": [{"name": "rushing", "types": [{"name": "YDS", "athletes": [
            {"id": str(p), "name": "Wren", "stat": stat} for p, stat in entries
        ]}]}]}]} for game_id, entries in games
    ])


def test_a_game_missing_in_between_is_compared_with_the_last_that_had_it(spark):
    texts = [
        payload((1, [(7, "10"), (7, "10"), (8, None)]), (2, [(9, "1")])),
        payload((2, [(9, "1")])),
        payload((1, [(7, "11"), (8, None)]), (2, [])),
        "[{", None,
        payload((1, [(7, "11"), (8, None)]), (2, [(9, "1")])),
    ]
    rows = [(k, 2020, "regular", 1, WHEN + dt.timedelta(days=k // 2), text) for k, text in enumerate(texts)]
    files = spark.createDataFrame(rows, "file_id long, season int, season_type string, week int, fetched_at timestamp, payload string")
    found = corrections.stat_corrections(ingest.parse_payload_files(files))
    assert sorted((r.file_id, r.game_id, r.player_id, r.stat, r.change) for r in found.collect()) == [
        (2, 1, 7, "10", "removed"), (2, 1, 7, "11", "added"), (2, 2, 9, "1", "removed"), (5, 2, 9, "1", "added"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_equal_a_plain_comparison(spark, folder):
    files = tables.read_table(spark, data_dir(folder), "payload_files").collect()
    found = [tuple(r) for r in runs.stat_corrections(spark, data_dir(folder)).collect()]
    assert found
    assert sorted(found, key=repr) == plain_corrections(files)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_loads_equal_sql(spark, folder):
    stored = tables.read_table(spark, data_dir(folder), "stat_lines")
    assert_same_rows(corrections.latest_loads(stored), duck_over(data_dir(folder)), corrections.LATEST_LOADS_SQL)


def line(player_id, stat, season, days=0, name="Wren"):
    return (player_id, name, stat, season * 10, "A", "rushing", "YDS", season, "regular", 1, WHEN + dt.timedelta(days=days))


def test_repairing_twice_or_after_a_stop_loses_nothing(spark, scratch_dir, monkeypatch):
    """Made-up lines of two seasons, some loaded again later."""
    stored, staging = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "staging")
    rows = [line(1, "5", 2018), line(1, "5", 2018), line(1, "6", 2018, 3), line(1, "6", 2018, 3, "WREN"), line(2, None, 2019)]
    jobs.store_stat_lines(spark.createDataFrame(rows, STAT_LINES), stored)

    replace = tables.write_partitions

    def stopped(df, path, *args):
        # The first season is already gone when the run stops.
        monkeypatch.setattr(tables, "write_partitions", replace)
        replace(df.where("season = 2018").limit(1), path, *args)
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "write_partitions", stopped)
    with pytest.raises(KeyboardInterrupt):
        jobs.repair_stored_lines(spark, stored, staging)
    for _ in range(2):
        kept = [(r.player_id, r.name, r.stat) for r in jobs.repair_stored_lines(spark, stored, staging).collect()]
        assert sorted(kept, key=repr) == [(1, "WREN", "6"), (1, "Wren", "6"), (2, "Wren", None)]


def test_only_games_loaded_again_are_shuffled(spark, scratch_dir, monkeypatch):
    """Made-up lines of two games, one loaded twice; then all lines are compared, as if most games were."""
    stored, staging = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "staging")
    rows = [line(1, "5", 2018), line(1, "6", 2018, 3), line(1, "6", 2018, 3), line(1, "7", 2019), line(2, "7", 2019)]
    lines = spark.createDataFrame(rows, STAT_LINES)
    assert [r.game_id for r in corrections.games_loaded_again(lines).collect()] == [20180]
    for most in (jobs.MOST_SENT, 0):
        monkeypatch.setattr(jobs, "MOST_SENT", most)
        jobs.store_stat_lines(lines, stored)
        with monkeypatch.context() as patch:
            noted = shuffled_writes(patch)
            kept = jobs.repair_stored_lines(spark, stored, staging).collect()
        assert sorted((r.player_id, r.stat) for r in kept) == [(1, "6"), (1, "7"), (2, "7")]
        assert noted[stored] is False


@pytest.mark.parametrize("most", [jobs.MOST_SENT, 0])
def test_repaired_lines_equal_sql(spark, monkeypatch, most):
    monkeypatch.setattr(jobs, "MOST_SENT", most)
    source = data_dir("odd")
    assert_same_rows(runs.repair_stored_lines(spark, source), duck_over(source), corrections.LATEST_LOADS_SQL)
