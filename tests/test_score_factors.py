"""Ranking of the study factors and score prediction on small rows made up for the tests."""

from __future__ import annotations

from marksman.plans.score_factors import FACTORS, NUMBERS, explained_shares, predict_scores


def test_explained_shares(spark):
    rows = [(" A", 1, None, 10.0), ("a ", 2, None, 10.0), ("b", 1, None, 20.0), (None, 2, None, 40.0), ("c", 1, None, None)]
    df = spark.createDataFrame(rows, "label string, number int, missing string, score double")
    found = [tuple(r) for r in explained_shares(df, ["missing", "number", "label"], "score").collect()]
    assert [f[:3] for f in found] == [("label", 3, 2), ("number", 4, 2), ("missing", 0, 0)]
    assert abs(found[0][3] - 1) < 1e-9 and abs(found[1][3] - 100 / 600) < 1e-9 and found[2][3] is None


def test_prediction_finds_a_linear_rule(spark):
    kinds = ", ".join(f"{c} {'double' if c in NUMBERS else 'string'}" for c in FACTORS)

    def row(hours, label):
        values = {"hours_studied": hours, "school_type": label}
        return tuple(values.get(c) for c in FACTORS) + (None if hours is None else 50 + 2 * hours + 5 * (label == "x"),)

    known = spark.createDataFrame([row(float(h), label) for h in range(20) for label in "xy"], f"{kinds}, exam_score double")
    asked = spark.createDataFrame([row(7.5, "X "), row(30.0, "y"), row(None, "new")], known.schema)
    got = [r["predicted_exam_score"] for r in predict_scores(known, asked).collect()]
    assert abs(got[0] - 70) < 0.5 and abs(got[1] - 110) < 0.5 and got[2] is not None
    assert {r["predicted_exam_score"] for r in predict_scores(known.limit(0), asked).collect()} == {None}
