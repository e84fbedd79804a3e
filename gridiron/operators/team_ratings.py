"""Team ratings worked out from game results: points margins corrected for the strength of opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATINGS = "season int, school string, games long, avg_margin double, sos double, rating double"


def solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its pairs of schools, each pair given from both sides.

    Solves games * rating - sum of the opponents' ratings = sum of margins by
    conjugate gradients. Margins cancel out within a group of schools linked by
    games, so every step, and with it the solution, averages 0 in each group.
    """
    school, names = pd.factorize(pairs["school"], sort=True)
    opponent = pd.Index(names).get_indexer(pairs["opponent"])
    met = pairs["games"].to_numpy("float64")
    games = np.bincount(school, met)
    margin = np.bincount(school, pairs["margin"])

    def opponents_sum(values):
        return np.bincount(school, met * values[opponent], len(names))

    rating, residual = np.zeros(len(names)), margin.astype("float64")
    step, size = residual.copy(), residual @ residual
    enough = size * 1e-28
    for _ in range(10 * len(names)):
        if size <= enough:
            break
        change = games * step - opponents_sum(step)
        length = size / (step @ change)
        rating += length * step
        residual -= length * change
        size, before = residual @ residual, size
        step = residual + size / before * step
    return pd.DataFrame({
        "season": pairs["season"].iloc[0], "school": names, "games": games.astype("int64"),
        "avg_margin": margin / games, "sos": opponents_sum(rating) / games, "rating": rating,
    })


def team_ratings(schedules: DataFrame) -> DataFrame:
    """Every season's ratings, such that a rating is the mean margin plus the mean rating of the opponents.

    Games without a score and games of a school against itself don't count.
    Schools linked by games, directly or through others, average 0. Results are
    first added up by pair of schools; the pairs of one season, a few thousand,
    are then solved in one task, as every rating depends on all others.
    """
    played = schedules.where("home_points IS NOT NULL AND away_points IS NOT NULL AND home_team <> away_team")
    sides = played.selectExpr(
        "season", "inline(array(struct(home_team AS school, away_team AS opponent, home_points - away_points AS margin),"
        " struct(away_team AS school, home_team AS opponent, away_points - home_points AS margin)))"
    )
    pairs = sides.groupBy("season", "school", "opponent").agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin"))
    solved = pairs.groupBy("season").applyInPandas(solve_season, RATINGS)
    return solved.select("season", "school", "games", *[F.round(c, 6).alias(c) for c in ("avg_margin", "sos", "rating")])
