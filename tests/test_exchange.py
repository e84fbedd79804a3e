"""Published CSV and raw JSON payload files. All names and payloads here are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

from gridiron.plans import jobs, runs
from gridiron.sources.schemas import PAYLOAD_FILES, STAT_LINES
from tests.conftest import data_dir

NAMES = [" Al ", 'The "Rock", Jr.', "two\nlines", "win\r\ndows", "old\rmac", "NA", "null", "back\\slash\\", "#1", "José", "Jose\u0301"]


def test_names_survive_publishing(spark, scratch_dir):
    lines = [(i, n, "3", 1, " Up, \"ton\" ", "receiving", "REC", 2010, "regular", 1, None) for i, n in enumerate(NAMES)]
    lines += [(50, "", "3", 1, "Upton", "receiving", "REC", 2010, "regular", 1, None)]
    jobs.write_season_tables(spark, spark.createDataFrame(lines, STAT_LINES), f"{scratch_dir}/t", csv_root=f"{scratch_dir}/csv")
    found = jobs.read_published(spark, f"{scratch_dir}/csv").collect()
    assert Counter(r.table for r in found) == dict.fromkeys(jobs.SEASON_TABLES, len(NAMES) + 1)
    for table in jobs.SEASON_TABLES:
        assert {r.player_id: r.name for r in found if r.table == table} == {**dict(enumerate(NAMES)), 50: None}
    assert {r.school for r in found if r.table == "skill_mart" and r.player_id < 50} == {" Up, \"ton\" "}
    header = spark.read.text(f"{scratch_dir}/csv/skill_mart").first()[0]
    assert header.startswith('"season","id","name","game.teams.school","games","statCAR"')


def _game(game_id, *athletes):
    types = [{"name": "YDS", "athletes": [{"id": str(i), "name": n, "stat": s} for i, n, s in athletes]}]
    return {"id": game_id, "teams": [{"school": "Upton", "categories": [{"name": "rushing", "types": types}]}, {"school": "Low", "categories": None}]}


def test_unusable_payload_files_are_set_aside(spark, scratch_dir):
    first = json.dumps([_game(1, (5, "Ann", "3"), (5, "Ann", "3"), (-1, " Team", "9")), _game(2, (6, None, None), (7, "Bo", "--"))])
    texts = [
        first, json.dumps([_game(1, (5, "Ann", "4"))], indent=2), first[:-1], first[:80], first + " x", first + first, '{"error": "limit"}', "<html>", "", None,
        "[]", json.dumps([_game(2, (8, "Late", "1"))]),
    ]
    week = [("regular", 1)] * 11 + [("postseason", 3)]
    files = [(i, 2019, *week[i], datetime(2020, 1, 1), t) for i, t in enumerate(texts)]
    found = jobs.load_payload_files(spark.createDataFrame(files, PAYLOAD_FILES), scratch_dir).collect()
    assert sorted((r.game_id, r.player_id, r.name, r.stat) for r in found) == [(1, 5, "Ann", "4"), (2, 6, None, None)]
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_files").collect()
    assert sorted(r.file_id for r in rejected) == [2, 3, 4, 5, 6, 7, 8, 9]


def test_payload_files_equal_plain_parsing(spark):
    source = data_dir("sf0.001")
    games: dict[int, tuple] = {}
    for f in spark.read.parquet(f"{source}/payload_files.parquet").collect():
        try:
            parsed = json.loads(f.payload or "")
        except ValueError:
            continue
        if not isinstance(parsed, list) or (f.season_type == "postseason" and f.week >= 3):
            continue
        for game in parsed:
            if game["id"] not in games or games[game["id"]][0] < (f.fetched_at, f.file_id):
                games[game["id"]] = ((f.fetched_at, f.file_id), game)
    expected = Counter(
        (int(a["id"]), a["name"], a["stat"], game_id, team["school"], category["name"], kind["name"])
        for game_id, (_, game) in games.items() for team in game["teams"] or [] for category in team["categories"] or []
        for kind in category["types"] or [] for a in kind["athletes"] or []
        if a["name"] not in (" Team", "Team", "- Team") and a["stat"] != "--"
    )
    found = runs.ingest_json_payloads(spark, source)
    assert Counter(tuple(r)[:7] for r in found.collect()) == expected
