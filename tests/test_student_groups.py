"""Low-score patterns and student segments against plain searches."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product

import numpy as np

from pyspark.sql import functions as F

from marksman.plans.score_patterns import low_scoring
from marksman.plans.student_segments import HABITS, segment_students
from marksman.plans.warehouse import WarehouseRun, records_path

HABIT_TYPES = ", ".join(f"{name} double" for name in HABITS)


def plain_patterns(rows: list[tuple], attributes: list[str]) -> dict[str, tuple[int, int, float]]:
    """All kept patterns, found by counting every subset of every row's labels."""
    scores = defaultdict(list)
    for *labels, score in rows:
        own = [(a, label.lower().strip(" ")) for a, label in zip(attributes, labels) if label is not None]
        for size in range(len(own) + 1):
            for pattern in combinations(own, size):
                scores[pattern].append(Fraction(score))
    mean = {pattern: sum(found) / len(found) for pattern, found in scores.items()}
    return {
        " & ".join("=".join(item) for item in pattern): (len(pattern), len(found), float(mean[pattern]))
        for pattern, found in scores.items()
        if pattern and len(found) * 50 >= len(rows)
        and all(mean[pattern] <= mean[pattern[:i] + pattern[i + 1 :]] - Fraction(1, 4) for i in range(len(pattern)))
    }


def test_low_scoring_patterns(spark):
    pick, attributes = random.Random(5), ["support", "income", "school", "peers", "rare"]
    rows = []
    for i in range(600):
        labels = [pick.choice(values) for values in (["Low", " low ", "high", None], ["low", "mid", "high"], ["a", "b"], ["x", "", None])]
        drop = 6 * (labels[0] in ("Low", " low ") and labels[2] == "b") + 2 * (labels[1] == "low")
        rows.append((*labels, f"r{i}", Decimal(7000 - 100 * drop + pick.randrange(200)) / 100))
    df = spark.createDataFrame(rows, ", ".join(f"{a} string" for a in attributes) + ", score decimal(5,2)")
    found = {r["pattern"]: (r["items"], r["records"], r["mean_exam_score"]) for r in low_scoring(df, attributes, "score").collect()}
    want = plain_patterns(rows, attributes)
    assert "support=low & school=b" in want and found.keys() == want.keys()
    assert all(found[p][:2] == want[p][:2] and abs(found[p][2] - want[p][2]) < 1e-9 for p in want)
    assert low_scoring(df.limit(0), attributes, "score").isEmpty()


def test_a_label_must_lower_the_mean_by_the_whole_gap(spark):
    rows = [("a", Decimal("50.00")), ("b", Decimal("50.50")), ("a", Decimal("50.00")), ("b", Decimal("50.50"))]
    df = spark.createDataFrame(rows, "label string, score decimal(5,2)")
    assert [tuple(r) for r in low_scoring(df, ["label"], "score").collect()] == [("label=a", 1, 2, 50.0)]
    assert low_scoring(df, ["label"], "score", points_below=26).isEmpty()


def spread(at: np.ndarray, groups: np.ndarray) -> float:
    return sum(((at[groups == g] - at[groups == g].mean(0)) ** 2).sum() for g in set(groups.tolist()))


def scaled(rows: list[tuple]) -> np.ndarray:
    at = np.array([r[2:] for r in rows], float)
    at = np.where(np.isnan(at), np.nanmean(at, 0), at)
    return (at - at.mean(0)) / np.where(at.std(0) > 0, at.std(0), 1)


def segments(spark, rows, tmp_path, name):
    df = spark.createDataFrame(rows, f"student_id long, exam_score double, {HABIT_TYPES}")
    found = segment_students(df, f"{tmp_path}/{name}")
    return {r["student_id"]: r["segment"] for r in found.collect()}, spark.read.parquet(f"{tmp_path}/{name}").orderBy("segment").collect()


def test_segments_are_as_tight_as_any(spark, tmp_path):
    pick = random.Random(3)
    kinds = [tuple(float(pick.randrange(9)) for _ in HABITS) for _ in range(7)]
    rows = [(i, float(50 + i % 7), *kinds[i % 7]) for i in range(70)]
    rows[0] = (0, None, None, *rows[0][3:])
    found, profiles = segments(spark, rows, tmp_path, "tight")
    at, groups = scaled(rows), np.array([found[i] for i in range(70)])
    best = min(spread(at, np.array([choice[i % 7] for i in range(70)])) for choice in product(range(4), repeat=7))
    assert spread(at, groups) <= 1.1 * best + 1e-9
    means = [p["mean_exam_score"] for p in profiles]
    assert [p["segment"] for p in profiles] == [1, 2, 3, 4] and means == sorted(means)
    assert [p["students"] for p in profiles] == [int((groups == s).sum()) for s in (1, 2, 3, 4)]


def test_fewer_kinds_of_students_than_segments(spark, tmp_path):
    same = (1.0,) * 5
    rows = [(1, None, 3.0, *same), (2, 60.0, 1.0, *same), (3, 50.0, 2.0, *same), (4, 52.0, 2.0, *same)]
    assert segments(spark, rows, tmp_path, "few")[0] == {3: 1, 4: 1, 2: 2, 1: 3}
    unknown = [(1, None, *[None] * 6), (2, 5.0, *[None] * 6)]
    assert segments(spark, unknown, tmp_path, "unknown")[0] == {1: 1, 2: 1}
    assert segments(spark, [], tmp_path, "none")[0] == {}


def test_segments_of_the_given_students(spark, data_root, tmp_path):
    students = WarehouseRun(spark, records_path(f"{data_root}/sf0.001")).cleaned_stored
    found = {r["student_id"]: r["segment"] for r in segment_students(students, f"{tmp_path}/given").collect()}
    rows = [tuple(r) for r in students.select("student_id", "exam_score", *[F.col(c).cast("double") for c in HABITS]).collect()]
    at, groups = scaled(rows), np.array([found[r[0]] for r in rows])
    assert len(found) == len(rows)

    centres = np.array([at[groups == s].mean(0) for s in (1, 2, 3, 4)])
    moved = ((at[:, None] - centres) ** 2).sum(2).min(1).sum()
    assert moved >= 0.999 * spread(at, groups)

    pick, best = np.random.default_rng(1), np.inf
    for _ in range(60):
        centres = at[pick.choice(len(at), 4, replace=False)]
        for _ in range(40):
            near = ((at[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([at[near == g].mean(0) if (near == g).any() else centres[g] for g in range(4)])
        best = min(best, spread(at, near))
    assert spread(at, groups) <= 1.1 * best
