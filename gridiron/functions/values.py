"""Column expressions over raw stat text and season measures.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gridiron import spec

INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_sql(text: str, dtype: str) -> str:
    """SQL for a text expression as a number. Text that is no number is an error.

    Casts already fail in sessions with ANSI rules, the default. Elsewhere they
    would give null or drop decimals, so the failure is written out.
    """
    if SparkSession.active().conf.get("spark.sql.ansi.enabled") == "true":
        return f"CAST({text} AS {dtype})"
    failure = f"raise_error(concat('not a number: ', {text}))"
    return f"coalesce(try_cast({text} AS {dtype}), CASE WHEN {text} IS NOT NULL THEN CAST({failure} AS {dtype}) END)"


def made_sql(stat: str = "stat") -> str:
    return number_sql(f"split_part({stat}, '/', 1)", "BIGINT")


def attempted_sql(stat: str = "stat") -> str:
    return number_sql(f"split_part({stat}, '/', 2)", "BIGINT")


def made(stat: str = "stat") -> Column:
    """The 'made' half of 'made/attempted' text, as a long."""
    return F.expr(made_sql(stat))


def attempted(stat: str = "stat") -> Column:
    """The 'attempted' half of 'made/attempted' text, as a long."""
    return F.expr(attempted_sql(stat))


def integer_value(stat: str = "stat") -> Column:
    """A count or yardage. Text that is no integer is an error."""
    return F.expr(number_sql(stat, "BIGINT"))


def decimal_value(stat: str = "stat") -> Column:
    """A defensive value such as 1.5 sacks."""
    return F.expr(number_sql(stat, "DOUBLE"))


def stat_value(category: str | Column = "category", stat: str = "stat") -> Column:
    """A used line's number: decimal for defensive categories, else an integer.

    The cast runs only in the branch for the line's own category, so a value
    that is valid for one category is never cast with another's rule.
    """
    return (
        F.when(_col(category).isin(*spec.DECIMAL_CATEGORIES), decimal_value(stat))
        .otherwise(integer_value(stat).cast("double"))
    )


def ieee_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Division with IEEE results for a zero denominator.

    x/0 is +infinity for x > 0, -infinity for x < 0 and NaN for 0/0. Spark's
    own division raises (ANSI) or gives NULL, and NULL would be skipped by
    max(), wrongly keeping a player whose share is undefined.
    """
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return (
        F.when(den != 0, num / den)
        .when(num > 0, F.lit(INF))
        .when(num < 0, F.lit(-INF))
        .when(num == 0, F.lit(float("nan")))
    )


def finite_or_null(value: str | Column) -> Column:
    """Replace +/-infinity by NULL."""
    v = _col(value)
    return F.when(F.abs(v) != F.lit(INF), v)


def games_played(*games_columns: str | Column) -> Column:
    """Games played: the largest of the per-category line counts."""
    return F.greatest(*[_col(c) for c in games_columns])


def sql_string(value: str) -> str:
    """A Spark SQL string literal for `value`."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_strings(values) -> str:
    return ", ".join(sql_string(v) for v in values)


def zero_if_null(value: Column, dtype: str) -> Column:
    return F.coalesce(value.cast(dtype), F.lit(0).cast(dtype))
