"""Scalar column expressions: stat parsing, IEEE shares and games played."""

from gridiron.functions.values import (
    attempted,
    attempted_sql,
    decimal_value,
    finite_or_null,
    games_played,
    ieee_divide,
    integer_value,
    made,
    made_sql,
    number_sql,
    sql_string,
    sql_strings,
    stat_value,
    zero_if_null,
)

__all__ = [
    "attempted",
    "attempted_sql",
    "decimal_value",
    "finite_or_null",
    "games_played",
    "ieee_divide",
    "integer_value",
    "made",
    "made_sql",
    "number_sql",
    "sql_string",
    "sql_strings",
    "stat_value",
    "zero_if_null",
]
