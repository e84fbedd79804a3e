"""Scalar helpers: stat parsing, IEEE shares, games played and SQL literals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gridiron.functions import (
    attempted,
    finite_or_null,
    games_played,
    ieee_divide,
    made,
    sql_string,
    stat_value,
)


def test_made_attempted_and_nulls(spark):
    df = spark.createDataFrame([("20/30",), (None,)], "stat string")
    got = [(r[0], r[1]) for r in df.select(made(), attempted()).collect()]
    assert got == [(20, 30), (None, None)]


def test_stat_value_by_category(spark):
    df = spark.createDataFrame([("defensive", "1.5"), ("rushing", "-6"), ("receiving", None)],
                               "category string, stat string")
    assert [r[0] for r in df.select(stat_value()).collect()] == [1.5, -6.0, None]


def test_integer_category_rejects_decimal_text(spark):
    # Made-up malformed value for an integer stat.
    df = spark.createDataFrame([("rushing", "7.4")], "category string, stat string")
    with pytest.raises(Exception):
        df.select(stat_value()).collect()


def test_ieee_division(spark):
    df = spark.createDataFrame([(3, 4), (5, 0), (-5, 0), (0, 0), (None, 2)], "n long, d long")
    got = [r[0] for r in df.select(ieee_divide("n", "d")).collect()]
    assert got[0] == 0.75 and got[1] == math.inf and got[2] == -math.inf
    assert math.isnan(got[3]) and got[4] is None


def test_finite_or_null(spark):
    df = spark.createDataFrame([(1.5,), (float("inf"),), (float("-inf"),)], "x double")
    assert [r[0] for r in df.select(finite_or_null("x")).collect()] == [1.5, None, None]


def test_games_played_is_the_largest_count(spark):
    df = spark.createDataFrame([(1, 3, 2)], "a long, b long, c long")
    assert df.select(games_played("a", "b", "c")).first()[0] == 3


def test_sql_string_escapes_quotes(spark):
    text = "D'Andre \\ Team"
    assert spark.range(1).select(F.expr(sql_string(text))).first()[0] == text
