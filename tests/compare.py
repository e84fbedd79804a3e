"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import contextlib
import io
import math
import os
import re
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, DataFrameWriter

TABLES = ("stat_lines", "box_scores", "schedules", "ratings", "rosters", "player_ages", "documents")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            import datetime as dt

            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return v
    try:
        import numpy as np

        if isinstance(v, np.integer):
            return int(v)
        if isinstance(v, np.floating):
            return _norm(float(v))
    except ImportError:
        pass
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(_quote(c) for c in columns)} FROM ({sql}) q")
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _quote(c: str) -> str:
    return '"' + c.replace('"', '""') + '"'


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, columns=None) -> int:
    cols = list(columns or df.columns)
    got = Counter(spark_rows(df.select(*cols)))
    want = Counter(duck_rows(con, sql, cols))
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, duckdb {sum(want.values())}\n"
            f"columns {cols}\nonly in duckdb: {missing}\nonly in spark: {extra}"
        )
    return sum(got.values())


def shuffled_writes(monkeypatch) -> dict[str, bool]:
    """From now on, the path of every CSV or Parquet write, and whether the write shuffles rows."""
    noted = {}
    for name in ("csv", "parquet"):
        def write(self, path, *args, write=getattr(DataFrameWriter, name), **options):
            plan = io.StringIO()
            with contextlib.redirect_stdout(plan):
                self._df.explain()
            noted[path] = re.search(r"\bExchange ", plan.getvalue()) is not None
            write(self, path, *args, **options)

        monkeypatch.setattr(DataFrameWriter, name, write)
    return noted
