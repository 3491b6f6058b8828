"""Rare inputs, made up for the tests: constant columns, huge and finely divided
numbers, means just below a half, damaged upload lines."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from marksman.functions.numeric import pearson, plain_number_text
from marksman.operators import charts, cleaning, stats
from marksman.plans import exploration, refresh
from marksman.plans import warehouse as wh
from marksman.sources import uploads


@pytest.mark.parametrize("rows", [[(1.0, 5.0, 2.0), (2.0, 5.0, 1.0), (4.0, 5.0, 0.5)], [(1.0, 5.0, 2.0)]])
def test_undefined_correlations_are_null(spark, rows):
    df = spark.createDataFrame(rows, "y double, same double, x double")
    assert df.agg(pearson("same", "y").alias("r")).first()["r"] is None
    matrix = {(r["col_x"], r["col_y"]): r["r"] for r in stats.correlation_matrix(df, df.columns).collect()}
    assert all(matrix[c, "same"] is None and matrix["same", c] is None for c in df.columns)
    ranked = stats.rank_correlations(df, df.columns, "y").orderBy("rank").collect()
    if len(rows) > 1:
        assert [r["column_name"] for r in ranked] == ["y", "x", "same"] and ranked[0]["r"] == 1
        assert -1 <= matrix["x", "y"] == ranked[1]["r"] < 0
    else:
        assert {r["r"] for r in ranked} == {None}


def test_means_are_rounded_once(spark):
    """A mean of 12.3449999... stays 12.34; one of exactly a half goes up."""
    df = spark.createDataFrame([(Decimal("12.34"), 500_001), (Decimal("12.35"), 500_000), (None, 1)], "v decimal(5,2), n int")
    df = df.select("v", F.explode(F.sequence(F.lit(1), "n")).alias("i")).select("v")
    assert {r["v"] for r in cleaning.impute_mean(df, ["v"]).distinct().collect()} == {Decimal("12.34"), Decimal("12.35")}
    filled = cleaning.impute_mean(df, ["v"]).where("v = 12.34").count()
    assert filled == 500_002
    half = spark.createDataFrame([(Decimal("0.01"), 1), (Decimal("0.02"), 2), (None, None)], "v decimal(5,2), k int")
    assert {tuple(r) for r in cleaning.impute_mean(half, ["v", "k"]).collect()} >= {(Decimal("0.02"), 2)}
    sums = {c: (Decimal("12344999.99"), 1_000_000) for c in wh.IMPUTED}
    columns = [f"CAST({v} AS decimal(38,2)) AS sum_{c}, {n}L AS n_{c}" for c, (v, n) in sums.items()]
    codes = [f"1L AS sum_{c}, 1L AS n_{c}" for c in ("family_income", "distance_from_home")]
    profile = spark.sql(f"SELECT CAST(70 AS decimal(5,2)) AS exam_score, 1L AS rows, {', '.join(columns + codes)}")
    assert float(refresh.cleaning_statistics(profile).first()["hours_studied"]) == 12.34


def test_shortest_number_text(spark):
    values = [23.0, 23.5, 0.123456789012, 1e15, 100.0, 0.0001, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r["t"] for r in df.select("i", plain_number_text("v").alias("t")).orderBy("i").collect()]
    assert got == ["23", "23.5", "0.123456789012", "1000000000000000", "100", "0.0001", None]


def test_histogram_of_huge_values(spark):
    df = spark.createDataFrame([(0.0,), (1e15,), (2e15,)], "v double")
    assert {r["bin"]: r["n_in_bin"] for r in charts.histogram_equal_width(df, "v").where("n_in_bin > 0").collect()} == {0: 1, 50: 1, 99: 1}


def upload(spark, name: str, lines: dict[int, str]):
    rows = [(n, name, n, text) for n, text in lines.items()]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_damaged_course_lines_are_accepted_or_rejected_once(spark):
    names = [n for n, _ in uploads.COURSE_COLUMNS]
    good = ["x" if kind == "string" else "3" for _, kind in uploads.COURSE_COLUMNS]
    spaces = ["  " if n == "age" else v for n, v in zip(names, good)]
    returns = [*good[:-1], "3\r\r"]
    lines = {1: ";".join(names), 2: ";".join(good), 3: ";".join(good) + "\r", 4: ";".join(returns), 5: ";".join(spaces), 6: "junk"}
    headless = upload(spark, "u/course-por-b.csv", {12: ";".join(good), 13: "junk"})
    parsed = uploads.parse_course_lines(upload(spark, "u/course-mat-a.csv", lines).unionByName(headless))
    assert {r["line_id"] for r in parsed.rows.collect()} == {2, 3}
    assert {r["line_id"]: r["reason"] for r in parsed.rejected.collect()} == {
        4: "bad_value:g3", 5: "bad_value:age", 6: "field_count", 12: "no_header", 13: "no_header",
    }


def test_numbers_that_do_not_fit_staging_are_rejected(spark):
    names = [n for n, _ in uploads.FACTOR_COLUMNS]
    lines = {1: ",".join(names)}
    for n, value in enumerate(["7", "1234567890123456789012345", "0.123456789012"], 2):
        lines[n] = ",".join(value if c == "hours_studied" else "" for c in names)
    accepted, rejected = exploration.staging_rows_from_factors(uploads.parse_factor_lines(upload(spark, "u/factors-a.csv", lines)).rows)
    assert [r["student_id"] for r in accepted.collect()] == [2]
    assert {r["line_id"]: r["reason"] for r in rejected.collect()} == dict.fromkeys((3, 4), "does_not_fit:hours_studied")
