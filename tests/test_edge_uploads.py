"""Damaged quotes and numbers of any size in uploads, all made up for the tests."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from pyspark.sql import functions as F

from frames import diff, rows_of_spark
from marksman.functions.numeric import plain_number_text
from marksman.operators import charts
from marksman.operators.versions import read_last
from marksman.plans import exploration
from marksman.sources import uploads
from test_stored_jobs import lines_of
from test_uploads import FACTOR_NAMES, split_outside_quotes


@pytest.mark.parametrize("sep", [",", ";"])
def test_fields_split_from_left_to_right(spark, sep):
    pieces = ["a", '"', f"{sep}", " "]
    lines = ["".join(p) for n in range(7) for p in itertools.product(pieces, repeat=n)]
    lines += ['"' * 100_001 + sep, f'"x"{sep}' * 20_000]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    for r in df.select("line", uploads.split_fields(F.col("line"), sep).alias("fields")).collect():
        assert r["fields"] == split_outside_quotes(r["line"], sep)


def test_lines_with_unclosed_quotes(spark):
    row = ["1" if kind == "double" else "x" for _, kind in uploads.FACTOR_COLUMNS]

    def quoted(place: int, text: str) -> str:
        return ",".join(text if i == place else v for i, v in enumerate(row))

    last = len(row) - 1
    lines = [",".join(FACTOR_NAMES), quoted(2, 'x"'), quoted(10, '"x'), quoted(last, '1"'), quoted(2, '"x,y"'), quoted(2, '"""'), quoted(2, 'a"b,c"')]
    parsed = uploads.parse_factor_lines(lines_of(spark, "u/factors-a.csv", 0, lines))
    assert {r["line_id"]: r["reason"] for r in parsed.rejected.collect()} == {
        2: "field_count", 3: "field_count", 4: "bad_value:exam_score", 6: "field_count",
    }
    assert {r["line_id"]: r["parental_involvement"] for r in parsed.rows.collect()} == {5: "x,y", 7: 'a"b,c"'}


def exact_bin(x: float, lowest: float, highest: float, bins: int) -> int:
    x, a, b = (Fraction(repr(v)) for v in (x, lowest, highest))
    if a == b:
        a, b = a - Fraction(1, 2), b + Fraction(1, 2)
    return min(bins - 1, int(bins * (x - a) / (b - a)))


NUMBERS = [
    [0.0, 1e24, 5e23, 1e22, 9.99e23], [0.1, 0.2, 0.3, 0.123456789012, 0.15, 0.101], [7.0, 7.0], [1e308, -1e308, 0.0], [-0.5, 1e-20, 0.5],
    [0.1 * k for k in range(101)],
]


@pytest.mark.parametrize("values", NUMBERS)
def test_histogram_is_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, float("inf"), None]], "v double")
    found = {r["bin"]: r["n_in_bin"] for r in charts.histogram_equal_width(df, "v").collect()}
    placed = [exact_bin(v, min(values), max(values), 100) for v in values]
    assert found == {i: placed.count(i) for i in range(100)}


def test_scatter_grid_bounds_the_points(spark):
    chance = random.Random(1)
    rows = [(round(chance.random() * 9, 3), chance.choice([1.0, 2.0, None]), chance.random()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    found = charts.scatter_grid(df, ["a", "b"], "y", cells=10).collect()
    ys = [y for *_, y in rows]
    for place, name in enumerate(["a", "b"]):
        xs = [r[place] for r in rows if r[place] is not None]
        want: dict[tuple[int, int], int] = {}
        for r in rows:
            if r[place] is not None:
                cell = exact_bin(r[place], min(xs), max(xs), 10), exact_bin(r[2], min(ys), max(ys), 10)
                want[cell] = want.get(cell, 0) + 1
        assert {(r["x_bin"], r["y_bin"]): r["n"] for r in found if r["x_name"] == name} == want
        for r in found:
            if r["x_name"] == name:
                assert r["x_lower"] == pytest.approx(min(xs) + r["x_bin"] * (max(xs) - min(xs)) / 10)
    assert charts.scatter_grid(df.limit(0), ["a"], "y").isEmpty()


def test_numbers_of_any_size_are_written_out(spark):
    values = {1e20: "1" + "0" * 20, 1.5e24: "15" + "0" * 23, 1e-20: "0." + "0" * 19 + "1", -1.25e-5: "-0.0000125", -1.2345678e8: "-123456780",
              12345678.25: "12345678.25", 0.5: "0.5", 3.0: "3", 0.0: "0"}
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert {r["v"]: r["t"] for r in df.select("v", plain_number_text("v").alias("t")).collect()} == values


def test_the_exploration_job_survives_any_number(spark, tmp_path):
    def row(score: str, gender: str) -> str:
        return ",".join(gender if n == "gender" else score if kind == "double" else "x" for n, kind in uploads.FACTOR_COLUMNS)

    scores = ["40", "60.123456789012", "1234567890123456789012345", "80", "9" * 400]
    lines = [",".join(FACTOR_NAMES), *[row(score, "Male") for score in scores]]
    target = str(tmp_path)
    assert exploration.run_exploration_job(spark, lines_of(spark, "u/factors-a.csv", 0, lines), target).count() == 5
    for result in [*exploration.PROFILES, *exploration.STATISTICS]:
        read_last(spark, target, result.__name__).collect()
    drawn = read_last(spark, target, "exam_score_histogram").where("n_in_bin > 0")
    assert diff(rows_of_spark(drawn.select("bin", "n_in_bin")), [(0, 3), (99, 1)]) is None
    texts = {r["x_value"] for r in read_last(spark, target, "cohort_countplots").where("x_name = 'hours_studied'").collect()}
    assert texts == {"40", "60.123456789012", "1234567890123456800000000", "80", "Infinity"}
