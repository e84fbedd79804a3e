"""A small, hand-worked season of invented stat lines, and edits that each trigger one rule.

Every row is school 'A'. Each (type, value) pair is one stat line: 62 in all,
58 after cleaning (one '--' value and three lines of the placeholder 'Team').
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridiron.sources.schemas import STAT_LINES

# (season, game_id, player_id, name, category, [(stat_type, stat), ...]); all made up.
GAMES = [
    (2006, 1, 1, "Quinn", "passing", [("C/ATT", "30/40"), ("YDS", "300"), ("TD", "3"), ("INT", "1")]),
    (2006, 1, 1, "Quinn", "rushing", [("CAR", "4"), ("YDS", "-6"), ("TD", "0")]),
    (2006, 1, 2, "Wren", "receiving", [("REC", "20"), ("YDS", "200"), ("TD", "2"), ("AVG", "--")]),
    (2006, 1, 2, "Wren", "puntReturns", [("NO", "2"), ("YDS", "25"), ("TD", "0")]),
    (2006, 1, 3, "Sage", "receiving", [("REC", "10"), ("YDS", "100"), ("TD", "1")]),
    (2006, 1, 5, "Dale", "defensive", [("TOT", "8"), ("SOLO", "5"), ("SACKS", "1.5"), ("TFL", "2.5"),
                                       ("PD", "1"), ("QB HUR", "2"), ("TD", "0")]),
    (2006, 1, 6, "Indy", "interceptions", [("INT", "1")]),
    (2006, 1, 7, "Kit", "kickReturns", [("NO", "3"), ("YDS", "70"), ("TD", "1")]),
    (2006, 1, 7, "Kit", "fumbles", [("FUM", "1")]),
    (2006, 1, -1, "Team", "rushing", [("CAR", "1"), ("YDS", "-10"), ("TD", "0")]),
    (2006, 2, 1, "Quinn", "passing", [("C/ATT", "20/30"), ("YDS", "200"), ("TD", "1"), ("INT", "0")]),
    (2006, 2, 2, "Wren", "receiving", [("REC", "15"), ("YDS", "150"), ("TD", "1")]),
    (2006, 2, 3, "Sage", "rushing", [("CAR", "10"), ("YDS", "50"), ("TD", "1")]),
    (2006, 2, 4, "Reed", "receiving", [("REC", "5"), ("YDS", "50"), ("TD", "0")]),
    (2006, 2, 5, "Dale", "defensive", [("TOT", "4"), ("SOLO", "2"), ("SACKS", "1"), ("TFL", "1"),
                                       ("PD", "0"), ("QB HUR", "1"), ("TD", "0")]),
    (2007, 3, 1, "Quinn", "passing", [("C/ATT", "10/20"), ("YDS", "100"), ("TD", "2"), ("INT", "2")]),
    (2007, 3, 2, "Wren", "receiving", [("REC", "6"), ("YDS", "90"), ("TD", "1")]),
    (2007, 3, 4, "Reed", "receiving", [("REC", "4"), ("YDS", "10"), ("TD", "1")]),
]

LOADED_AT = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def rows(games=GAMES, school_of=None, name_of=None):
    out = []
    for season, game, pid, name, category, stats in games:
        for stat_type, stat in stats:
            school = school_of(season, game, pid) if school_of else "A"
            shown = name_of(season, game, pid, name) if name_of else name
            out.append((pid, shown, stat, game, school, category, stat_type, season, "regular", 1, LOADED_AT))
    return out


def lines(spark: SparkSession, data=None) -> DataFrame:
    return spark.createDataFrame(data if data is not None else rows(), STAT_LINES)


def edited(change) -> list:
    """The golden games with `change(game_tuple)` applied; None drops the entry."""
    out = []
    for g in GAMES:
        new = change(g)
        if new is not None:
            out.append(new)
    return out


def set_stat(g, season, game, pid, category, stat_type, value):
    if (g[0], g[1], g[2], g[4]) != (season, game, pid, category):
        return g
    return (*g[:5], [(t, value if t == stat_type else v) for t, v in g[5]])
