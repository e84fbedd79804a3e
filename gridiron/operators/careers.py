"""Receiver profiles: best-season peaks beside career totals.

Both sides start from the skill mart and group by (player_id, name), so each
spelling of a name is its own player there; the two sides are then matched on
the id alone, so k spellings give up to k*k profile rows.

Shares are IEEE ratios: x/0 is an infinity and 0/0 is NaN. NaN is larger
than every number in Spark's max(), so a single season without receiving
(0/0) makes that peak NaN, and such players are dropped from the peaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron import spec
from gridiron.functions import ieee_divide
from gridiron.operators.marts import MART_CTES, SKILL_MEASURES

SHARES = ("ms_rec", "ms_rec_yds", "ms_rec_td", "est_yprr")
PEAK_MEASURES = ("rush_yds", "receptions", "rec_yds", "rec_tds", "punt_return_yds", "kick_return_yds")
TEAM_SUMS = (
    "team_carries",
    "team_rush_yds",
    "team_rush_tds",
    "team_receptions",
    "team_rec_yds",
    "team_rec_tds",
    "team_attempts",
)
CAREER_MEASURES = tuple(m for m in SKILL_MEASURES if m not in TEAM_SUMS)
CAREER_SUMS_COLUMNS = (
    "games",
    "carries",
    "rush_yds",
    "receptions",
    "rec_yds",
    "rec_tds",
    "team_receptions",
    "team_rec_yds",
    "team_rec_tds",
    "team_attempts",
    "kick_return_yds",
)
PLAYER_NAME = ("player_id", "name")


def with_shares(df: DataFrame) -> DataFrame:
    """Add the four receiving shares of a row's own sums."""
    return df.select(
        "*",
        ieee_divide("receptions", "team_receptions").alias("ms_rec"),
        ieee_divide("rec_yds", "team_rec_yds").alias("ms_rec_yds"),
        ieee_divide("rec_tds", "team_rec_tds").alias("ms_rec_td"),
        ieee_divide("rec_yds", "team_attempts").alias("est_yprr"),
    )


def receiver_season_shares(skill_mart: DataFrame) -> DataFrame:
    """Each skill-mart row's share of its team's receiving, and yards per team pass attempt.

    Denominators cover only the games in which the player caught a pass.
    """
    return with_shares(skill_mart).select(
        "season", "player_id", "name", "school", "receptions", "rec_yds", *SHARES
    )


def receiver_season_maxima(skill_mart: DataFrame) -> DataFrame:
    """Each column's best single-season value per (player_id, name), each taken on its own.

    One row may mix seasons and schools. A NaN share wins the maximum.
    """
    return (
        with_shares(skill_mart)
        .groupBy(*PLAYER_NAME)
        .agg(*[F.max(c).alias(c) for c in (*PEAK_MEASURES, *SHARES)])
    )


def _is_peak(receptions_above: int) -> Column:
    """True for maxima with enough receptions and neither null nor NaN in any column."""
    kept = F.col("receptions") > F.lit(receptions_above)
    for c in (*PLAYER_NAME, *PEAK_MEASURES, *SHARES):
        kept = kept & F.col(c).isNotNull()
    for c in SHARES:
        kept = kept & ~F.isnan(F.col(c))
    return kept


def season_peaks(skill_mart: DataFrame, receptions_above: int = spec.PEAK_RECEPTIONS_ABOVE) -> DataFrame:
    """Peaks of players with a season above `receptions_above` receptions, suffixed _max.

    Rows with NaN in any column are dropped; infinities stay.
    """
    peaks = receiver_season_maxima(skill_mart).where(_is_peak(receptions_above))
    return peaks.select(*[F.col(c).alias(f"{c}_max") for c in (*PLAYER_NAME, *PEAK_MEASURES, *SHARES)])


def last_season(skill_mart: DataFrame) -> DataFrame:
    """The latest season of each (player_id, name); the last season, not the best."""
    return skill_mart.groupBy(*PLAYER_NAME).agg(F.max("season").alias("last_season"))


def _career_sums(skill_mart: DataFrame) -> list:
    return [F.max("season").alias("last_season"), *[F.sum(m).cast("long").alias(m) for m in SKILL_MEASURES]]


def career_sums(skill_mart: DataFrame) -> DataFrame:
    """Career totals per (player_id, name) with the last season played; no filter.

    A season under two schools counts twice.
    """
    careers = skill_mart.groupBy(*PLAYER_NAME).agg(*_career_sums(skill_mart))
    return careers.select(*PLAYER_NAME, "last_season", *CAREER_SUMS_COLUMNS)


def career_totals(skill_mart: DataFrame, last_season_after: int = spec.CAREER_LAST_SEASON_AFTER) -> DataFrame:
    """Career sums and shares of those sums for careers ending after `last_season_after`.

    Columns are suffixed _career; the name, last season and team sums are
    dropped, so a player with k names gives k rows with the same id.
    """
    sums = skill_mart.groupBy(*PLAYER_NAME).agg(*_career_sums(skill_mart))
    careers = with_shares(sums.where(F.col("last_season") > F.lit(last_season_after)))
    return careers.select(*[F.col(c).alias(f"{c}_career") for c in ("player_id", *CAREER_MEASURES, *SHARES)])


def receiver_profile(skill_mart: DataFrame) -> DataFrame:
    """Season peaks beside career totals, matched on the player id alone.

    The skill mart is grouped by name once. A player's names, of which there are
    few, then meet in one row, and each name with a peak is paired with each
    that has a career.
    """
    per_name = (
        with_shares(skill_mart)
        .groupBy(*PLAYER_NAME)
        .agg(
            *[F.max(c).alias(c) for c in (*PEAK_MEASURES, *SHARES)],
            *[F.sum(m).cast("long").alias(f"_sum_{m}") for m in SKILL_MEASURES],
            F.max("season").alias("last_season"),
        )
    )
    peak = F.struct(*[F.col(c).alias(f"{c}_max") for c in (*PLAYER_NAME, *PEAK_MEASURES, *SHARES)])
    sums = F.struct(*[F.col(f"_sum_{m}").alias(m) for m in SKILL_MEASURES])
    players = per_name.groupBy("player_id").agg(
        F.collect_list(F.when(_is_peak(spec.PEAK_RECEPTIONS_ABOVE), peak)).alias("peaks"),
        F.collect_list(F.when(F.col("last_season") > spec.CAREER_LAST_SEASON_AFTER, sums)).alias("careers"),
    )
    pairs = players.select(F.explode("peaks").alias("peak"), "careers").select("peak", F.explode("careers").alias("career"))
    careers = with_shares(pairs.select("peak", "career.*"))
    return careers.select("peak.*", *[F.col(c).alias(f"{c}_career") for c in (*CAREER_MEASURES, *SHARES)])


def name_key(name: str) -> Column:
    """A name as people type it: without regard to case, outer white space, closing apostrophes and Unicode form.

    Other accents, inner signs and suffixes still count. The key can be
    compared and joined; it isn't meant to be read.
    """
    return F.collate(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}']+$", ""), "UNICODE_CI")


def prospect_profile(ages: DataFrame, profile: DataFrame) -> DataFrame:
    """Hand-typed prospects and their ages beside the receiver profiles of that name.

    A prospect without a profile stays, with nulls. Repeats on either side each count.
    """
    prospects = ages.select("name", "age", name_key("name").alias("key"))
    return prospects.join(profile.withColumn("key", name_key("name_max")), "key", "left").drop("key")


# DuckDB SQL stating the same tables; see gridiron.operators.lines. DuckDB's
# double division already follows IEEE rules and its max() lets NaN win.

CAREER_CTES = f"""{MART_CTES},
season_shares AS (
  SELECT *, CAST(receptions AS DOUBLE) / CAST(team_receptions AS DOUBLE) AS ms_rec,
         CAST(rec_yds AS DOUBLE) / CAST(team_rec_yds AS DOUBLE) AS ms_rec_yds,
         CAST(rec_tds AS DOUBLE) / CAST(team_rec_tds AS DOUBLE) AS ms_rec_td,
         CAST(rec_yds AS DOUBLE) / CAST(team_attempts AS DOUBLE) AS est_yprr
  FROM skill_mart),
maxima AS (
  SELECT player_id, name, MAX(rush_yds) AS rush_yds, MAX(receptions) AS receptions,
         MAX(rec_yds) AS rec_yds, MAX(rec_tds) AS rec_tds, MAX(punt_return_yds) AS punt_return_yds,
         MAX(kick_return_yds) AS kick_return_yds, MAX(ms_rec) AS ms_rec, MAX(ms_rec_yds) AS ms_rec_yds,
         MAX(ms_rec_td) AS ms_rec_td, MAX(est_yprr) AS est_yprr
  FROM season_shares GROUP BY player_id, name),
peaks AS (
  SELECT player_id AS player_id_max, name AS name_max, rush_yds AS rush_yds_max,
         receptions AS receptions_max, rec_yds AS rec_yds_max, rec_tds AS rec_tds_max,
         punt_return_yds AS punt_return_yds_max, kick_return_yds AS kick_return_yds_max,
         ms_rec AS ms_rec_max, ms_rec_yds AS ms_rec_yds_max, ms_rec_td AS ms_rec_td_max, est_yprr AS est_yprr_max
  FROM maxima
  WHERE receptions > 30 AND NOT isnan(ms_rec) AND NOT isnan(ms_rec_yds)
    AND NOT isnan(ms_rec_td) AND NOT isnan(est_yprr)),
career_group AS (
  SELECT player_id, name, MAX(season) AS last_season,
         CAST(SUM(games) AS BIGINT) AS games, CAST(SUM(carries) AS BIGINT) AS carries,
         CAST(SUM(rush_yds) AS BIGINT) AS rush_yds, CAST(SUM(rush_tds) AS BIGINT) AS rush_tds,
         CAST(SUM(fumbles) AS BIGINT) AS fumbles, CAST(SUM(receptions) AS BIGINT) AS receptions,
         CAST(SUM(rec_yds) AS BIGINT) AS rec_yds, CAST(SUM(rec_tds) AS BIGINT) AS rec_tds,
         CAST(SUM(team_receptions) AS BIGINT) AS team_receptions, CAST(SUM(team_rec_yds) AS BIGINT) AS team_rec_yds,
         CAST(SUM(team_rec_tds) AS BIGINT) AS team_rec_tds, CAST(SUM(team_attempts) AS BIGINT) AS team_attempts,
         CAST(SUM(punt_returns) AS BIGINT) AS punt_returns, CAST(SUM(punt_return_yds) AS BIGINT) AS punt_return_yds,
         CAST(SUM(punt_return_tds) AS BIGINT) AS punt_return_tds, CAST(SUM(kick_returns) AS BIGINT) AS kick_returns,
         CAST(SUM(kick_return_yds) AS BIGINT) AS kick_return_yds, CAST(SUM(kick_return_tds) AS BIGINT) AS kick_return_tds
  FROM skill_mart GROUP BY player_id, name),
careers AS (
  SELECT player_id AS player_id_career, games AS games_career, carries AS carries_career,
         rush_yds AS rush_yds_career, rush_tds AS rush_tds_career, fumbles AS fumbles_career,
         receptions AS receptions_career, rec_yds AS rec_yds_career, rec_tds AS rec_tds_career,
         punt_returns AS punt_returns_career, punt_return_yds AS punt_return_yds_career,
         punt_return_tds AS punt_return_tds_career, kick_returns AS kick_returns_career,
         kick_return_yds AS kick_return_yds_career, kick_return_tds AS kick_return_tds_career,
         CAST(receptions AS DOUBLE) / CAST(team_receptions AS DOUBLE) AS ms_rec_career,
         CAST(rec_yds AS DOUBLE) / CAST(team_rec_yds AS DOUBLE) AS ms_rec_yds_career,
         CAST(rec_tds AS DOUBLE) / CAST(team_rec_tds AS DOUBLE) AS ms_rec_td_career,
         CAST(rec_yds AS DOUBLE) / CAST(team_attempts AS DOUBLE) AS est_yprr_career
  FROM career_group WHERE last_season > 2005)"""

RECEIVER_SEASON_SHARES_SQL = f"""WITH {CAREER_CTES}
SELECT season, player_id, name, school, receptions, rec_yds, ms_rec, ms_rec_yds, ms_rec_td, est_yprr
FROM season_shares"""
RECEIVER_SEASON_MAXIMA_SQL = f"WITH {CAREER_CTES} SELECT * FROM maxima"
SEASON_PEAKS_SQL = f"WITH {CAREER_CTES} SELECT * FROM peaks"
LAST_SEASON_SQL = f"WITH {CAREER_CTES} SELECT player_id, name, last_season FROM career_group"
CAREER_SUMS_SQL = f"""WITH {CAREER_CTES}
SELECT player_id, name, last_season, games, carries, rush_yds, receptions, rec_yds, rec_tds,
       team_receptions, team_rec_yds, team_rec_tds, team_attempts, kick_return_yds
FROM career_group"""
CAREER_TOTALS_SQL = f"WITH {CAREER_CTES} SELECT * FROM careers"
RECEIVER_PROFILE_SQL = f"""WITH {CAREER_CTES}
SELECT p.*, c.* EXCLUDE (player_id_career)
FROM peaks p JOIN careers c ON p.player_id_max = c.player_id_career"""

PROSPECT_PROFILE_SQL = f"""WITH profile AS ({RECEIVER_PROFILE_SQL})
SELECT a.name, CAST(a.age AS DOUBLE) AS age, p.* FROM player_ages a LEFT JOIN profile p
  ON lower(nfc_normalize(regexp_replace(a.name, '^\\s+|[\\s'']+$', '', 'g')))
   = lower(nfc_normalize(regexp_replace(p.name_max, '^\\s+|[\\s'']+$', '', 'g')))"""

SQL_BY_TABLE = {
    "receiver_season_shares": RECEIVER_SEASON_SHARES_SQL,
    "receiver_season_maxima": RECEIVER_SEASON_MAXIMA_SQL,
    "season_peaks": SEASON_PEAKS_SQL,
    "last_season": LAST_SEASON_SQL,
    "career_sums": CAREER_SUMS_SQL,
    "career_totals": CAREER_TOTALS_SQL,
    "receiver_profile": RECEIVER_PROFILE_SQL,
}
