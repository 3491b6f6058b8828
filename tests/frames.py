"""Helpers that compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

from pyspark.sql import DataFrame

TABLES = ["student_records", "course_mat", "course_por", "course_mat_students", "course_por_students", "upload_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row):
    return tuple((v is not None, "" if v is None else (str(type(v).__name__), v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def diff(got: list[tuple], want: list[tuple], rel: float = 1e-9, ordered: bool = False) -> str | None:
    """None when the two row lists agree (as multisets unless ``ordered``), else a short report."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if not _close(g, w, rel):
            return f"row {i}: {g} != {w}"
    return None


def frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows)
