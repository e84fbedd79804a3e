"""Comparable careers: the receivers whose peak team shares are most alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.operators.careers import CAREER_CTES, SHARES

NEIGHBOURS = 10
#: Cells are halved this many times along each measure.
LEVELS = 16
DECIMALS = 6


def peak_shares(season_peaks: DataFrame) -> DataFrame:
    """Each player's best four shares over all spellings; players with an infinite one are left out."""
    players = season_peaks.groupBy(F.col("player_id_max").alias("player_id")).agg(
        F.max("name_max").alias("name"), *[F.max(f"{s}_max").alias(s) for s in SHARES]
    )
    return players.where(" AND ".join(f"abs({s}) < double('infinity')" for s in SHARES))


def similar_players(players: DataFrame, measures: tuple[str, ...] = SHARES, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The `neighbours` players most alike to each, ties included, by distance in standard deviations.

    `players` has player_id, name and the measures, one row per player. It is
    read several times, so pass a stored table. Players aren't all compared
    with each other. The space of measures is cut into cells at several levels.
    A player first meets those in the smallest cell around them that holds
    enough others, which bounds the distance to look at; then the cells within
    that distance are searched, so that the result is exact.
    """
    one = players.agg(*[F.struct(F.min(m), F.max(m), F.stddev_pop(m)).alias(m) for m in measures]).first()
    used = {m: one[m] for m in measures if one[m][2]}
    span = max([(high - low) / spread for low, high, spread in used.values()], default=1.0) * 1.001
    scaled = [f"(`{m}` - double('{low!r}')) / double('{spread!r}')" for m, (low, _, spread) in used.items()]
    points = players.selectExpr("player_id", "name", f"array({', '.join(scaled) or 'double(0)'}) AS at")

    def cell(level: str, value: str) -> str:
        return f"CAST(floor({value} * pow(2D, {level}) / {span!r}) AS INT)"

    celled = points.selectExpr("*", f"explode(sequence(0, {LEVELS})) AS level").selectExpr(
        "*", f"transform(at, x -> {cell('level', 'x')}) AS cell"
    )
    others = celled.select("level", "cell", F.col("player_id").alias("similar_id"), F.col("name").alias("similar_name"), F.col("at").alias("there"))
    # Players in all their cells are many more rows than the stored table lets Spark expect, too many to broadcast.
    others = others.hint("merge")
    squares = " + ".join(f"(at[{i}] - there[{i}]) * (at[{i}] - there[{i}])" for i in range(max(len(used), 1)))
    distance = F.expr(f"round(sqrt({squares}), {DECIMALS}) AS distance")
    # The smallest cell with enough players; the largest one holds everybody.
    crowded = celled.groupBy("level", "cell").count().where(f"count > {neighbours} OR level = 0").hint("merge")
    home = celled.join(crowded, ["level", "cell"]).groupBy("player_id").agg(F.max_by(F.struct("level", "cell", "at", "name"), "level").alias("home"))
    near = home.select("player_id", "home.*").join(others, ["level", "cell"]).where("player_id <> similar_id")
    nearest = Window.partitionBy("player_id").orderBy("distance")
    reach = (
        near.select("player_id", "name", "at", distance)
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= neighbours)
        .groupBy("player_id")
        .agg(F.first("name").alias("name"), F.first("at").alias("at"), (F.max("distance") + 10.0**-DECIMALS).alias("reach"))
    )
    # Cells at least as wide as the reach, so that at most three along each measure are within it.
    searched = reach.withColumn("level", F.expr(f"CAST(greatest(0, least({LEVELS}, floor(log2({span!r} / reach)))) AS INT)")).withColumn("cell", F.expr("array()").cast("array<int>"))
    for i in range(max(len(used), 1)):
        low, high = cell("level", f"greatest(at[{i}] - reach, 0D)"), cell("level", f"least(at[{i}] + reach, {span!r})")
        searched = searched.withColumn("next", F.explode(F.expr(f"sequence({low}, {high})"))).withColumn("cell", F.expr("concat(cell, array(next))")).drop("next")
    found = (
        searched.join(others, ["level", "cell"])
        .where("player_id <> similar_id")
        .select("player_id", "name", "similar_id", "similar_name", "reach", distance)
        .where("distance <= reach")
    )
    return (
        found.withColumn("rank", F.rank().over(nearest).cast("long"))
        .where(F.col("rank") <= neighbours)
        .select("player_id", "name", "rank", "similar_id", "similar_name", "distance")
    )


SIMILAR_PLAYERS_CTES = """scale AS (
  SELECT STDDEV_POP(ms_rec) AS a, STDDEV_POP(ms_rec_yds) AS b, STDDEV_POP(ms_rec_td) AS c, STDDEV_POP(est_yprr) AS d FROM players),
scaled AS (
  SELECT player_id, name, CASE WHEN a > 0 THEN ms_rec / a ELSE 0 END AS a, CASE WHEN b > 0 THEN ms_rec_yds / b ELSE 0 END AS b,
         CASE WHEN c > 0 THEN ms_rec_td / c ELSE 0 END AS c, CASE WHEN d > 0 THEN est_yprr / d ELSE 0 END AS d
  FROM players, scale),
pairs AS (
  SELECT p.player_id, p.name, q.player_id AS similar_id, q.name AS similar_name,
         ROUND(SQRT((p.a - q.a) ** 2 + (p.b - q.b) ** 2 + (p.c - q.c) ** 2 + (p.d - q.d) ** 2), 6) AS distance
  FROM scaled p JOIN scaled q ON p.player_id <> q.player_id)"""
SIMILAR_PLAYERS_SQL = f"""WITH {SIMILAR_PLAYERS_CTES}
SELECT *, RANK() OVER (PARTITION BY player_id ORDER BY distance) AS rank FROM pairs QUALIFY rank <= 10"""

SIMILAR_RECEIVERS_SQL = f"""WITH {CAREER_CTES},
players AS (
  SELECT player_id_max AS player_id, MAX(name_max) AS name, MAX(ms_rec_max) AS ms_rec, MAX(ms_rec_yds_max) AS ms_rec_yds,
         MAX(ms_rec_td_max) AS ms_rec_td, MAX(est_yprr_max) AS est_yprr
  FROM peaks GROUP BY player_id_max
  HAVING isfinite(MAX(ms_rec_max)) AND isfinite(MAX(ms_rec_yds_max)) AND isfinite(MAX(ms_rec_td_max)) AND isfinite(MAX(est_yprr_max))),
{SIMILAR_PLAYERS_CTES}
SELECT *, RANK() OVER (PARTITION BY player_id ORDER BY distance) AS rank FROM pairs QUALIFY rank <= 10"""
