"""The exploration statistics against pandas and numpy over a line-by-line
parse of the same factors files (small tables only)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from frames import diff, rows_of_spark
from marksman.plans import exploration
from test_uploads import FACTOR_NAMES, parse_factors

NUMERIC = ["hours_studied", "attendance", "sleep_hours", "previous_scores", "tutoring_sessions",
           "physical_activity", "exam_score"]


def _band(x, labels):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return "Out of Range"
    if 0 <= x <= 50:
        return labels[0]
    if 50 < x <= 75:
        return labels[1]
    if 75 < x <= 101:
        return labels[2]
    return "Out of Range"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def parsed(request, data_root):
    path = f"{data_root}/{request.param}"
    frame = pd.DataFrame(parse_factors(path), columns=["line_id", "file_name", *FACTOR_NAMES])
    complete = frame.dropna(subset=FACTOR_NAMES).copy()
    complete["average_score"] = (complete["previous_scores"] + complete["exam_score"]) / 2
    complete["score_category"] = [_band(x, ["low", "medium", "high"]) for x in complete["previous_scores"]]
    complete["exam_score_category"] = [_band(x, ["Low", "Medium", "High"]) for x in complete["exam_score"]]
    return path, frame, complete


def _quantile(v: np.ndarray, p: float):
    if len(v) == 0:
        return None
    h = p * (len(v) - 1)
    lo = math.floor(h)
    hi = min(lo + 1, len(v) - 1)
    return float(v[lo] + (h - lo) * (v[hi] - v[lo]))


def _r(x: np.ndarray, y: np.ndarray):
    if len(x) < 2:
        return None
    dx, dy = x - x.mean(), y - y.mean()
    sxx, syy = (dx * dx).sum(), (dy * dy).sum()
    if sxx == 0 or syy == 0:
        return None
    return float((dx * dy).sum() / math.sqrt(sxx * syy))


def test_numeric_describe(spark, parsed):
    path, frame, _ = parsed
    want = []
    for c in NUMERIC:
        v = np.sort(frame[c].dropna().to_numpy(dtype=float))
        n = len(v)
        want.append((c, n, float(v.mean()) if n else None, float(v.std(ddof=1)) if n > 1 else None,
                     float(v[0]) if n else None, _quantile(v, 0.25), _quantile(v, 0.5), _quantile(v, 0.75),
                     float(v[-1]) if n else None))
    assert diff(rows_of_spark(exploration.numeric_describe(spark, path)), want, rel=1e-9) is None


def test_null_counts_and_summary(spark, parsed):
    path, frame, complete = parsed
    want = [(c, int(frame[c].isna().sum()), 0) for c in FACTOR_NAMES]
    assert diff(rows_of_spark(exploration.null_counts_before_after(spark, path)), want) is None
    summary = [(complete["previous_scores"].mean(), complete["exam_score"].mean(), complete["exam_score"].max(),
                complete["exam_score"].min(), frame["exam_score"].max())]
    summary = [tuple(None if pd.isna(v) else float(v) for v in summary[0])]
    assert diff(rows_of_spark(exploration.score_summary(spark, path)), summary) is None


def test_group_means_and_counts(spark, parsed):
    path, _, complete = parsed
    want = []
    for c in ["gender", "family_income", "extracurricular_activities"]:
        for value, g in complete.groupby(c):
            want.append((c, value, len(g), float(g["exam_score"].mean())))
    assert diff(rows_of_spark(exploration.notebook_group_means(spark, path)), want) is None
    bands = []
    for c in ["score_category", "exam_score_category", "school_type"]:
        counts = complete[c].value_counts()
        bands += sorted(((c, v, int(n)) for v, n in counts.items()), key=lambda t: (-t[2], t[1]))
    got = rows_of_spark(exploration.band_counts(spark, path))
    assert diff(got, bands) is None


def test_correlations(spark, parsed):
    path, _, complete = parsed
    y = complete["exam_score"].to_numpy(dtype=float)
    pairs = [(c, _r(complete[c].to_numpy(dtype=float), y)) for c in ["previous_scores", "hours_studied", "sleep_hours"]]
    assert diff(rows_of_spark(exploration.pair_correlations(spark, path)), pairs, rel=1e-9) is None
    cols = [*NUMERIC, "average_score"]
    matrix = [(a, b, _r(complete[a].to_numpy(dtype=float), complete[b].to_numpy(dtype=float)))
              for a in cols for b in cols]
    assert diff(rows_of_spark(exploration.correlation_matrix(spark, path)), matrix, rel=1e-9) is None


def test_value_shares(spark, parsed):
    path, _, complete = parsed
    charts = [("all", c) for c in ["score_category", "exam_score_category", "school_type"]]
    charts += [("Male", "family_income"), ("Male", "internet_access"), ("Female", "family_income"),
               ("Female", "teacher_quality"), ("Female", "internet_access")]
    want = []
    for cohort, c in charts:
        rows = complete if cohort == "all" else complete[complete["gender"] == cohort]
        for v, n in rows[c].value_counts().items():
            want.append((cohort, c, v, int(n), 100.0 * n / len(rows)))
    assert diff(rows_of_spark(exploration.value_shares(spark, path)), want, rel=1e-9) is None


def test_histogram_and_box_plot(spark, parsed):
    path, _, complete = parsed
    x = complete["exam_score"].to_numpy(dtype=float)
    if len(x):
        a, b = x.min(), x.max()
        if a == b:
            a, b = a - 0.5, a + 0.5
        w = (b - a) / 100
        bins = np.minimum(99, np.floor(100 * (x - a) / (b - a))).astype(int)
        want = [(i, a + i * w, a + i * w + w, int((bins == i).sum()), (bins == i).sum() / (len(x) * w))
                for i in range(100)]
    else:
        want = []
    got = rows_of_spark(exploration.exam_score_histogram(spark, path))
    assert diff(got, want, rel=1e-9) is None
    box = []
    for c in [*NUMERIC, "average_score"]:
        v = np.sort(complete[c].to_numpy(dtype=float))
        q1, q2, q3 = _quantile(v, 0.25), _quantile(v, 0.5), _quantile(v, 0.75)
        iqr = q3 - q1
        low = float(v[v >= q1 - 1.5 * iqr].min())
        high = float(v[v <= q3 + 1.5 * iqr].max())
        box.append((c, q1, q2, q3, low, high, int(((v < low) | (v > high)).sum())))
    assert diff(rows_of_spark(exploration.box_plot_stats(spark, path)), box, rel=1e-9) is None


def _text(v) -> str:
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return v


def test_density_and_study_hours(spark, parsed):
    path, _, complete = parsed
    v = complete["exam_score"].to_numpy(dtype=float)
    n = len(v)
    want = []
    if n > 1 and v.std(ddof=1) > 0:
        h = v.std(ddof=1) * n ** (-1 / 5)
        lo, hi = v.min() - 3 * h, v.max() + 3 * h
        for i in range(200):
            x = lo + i * (hi - lo) / 199
            want.append((i, x, float(np.exp(-(((x - v) / h) ** 2) / 2).sum() / (n * h * math.sqrt(2 * math.pi)))))
    assert diff(rows_of_spark(exploration.exam_score_density(spark, path)), want, rel=1e-7) is None
    edges = [0, 6, 11, 16, 21, 26, 31, 36, 41, 46]
    hours = complete["hours_studied"].to_numpy(dtype=float)
    bins = []
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        inside = (hours >= a) & ((hours <= b) if i == len(edges) - 2 else (hours < b))
        bins.append((float(a), float(b), int(inside.sum())))
    assert diff(rows_of_spark(exploration.study_hours_histogram(spark, path)), bins) is None


def test_points_bars_and_profile(spark, parsed):
    path, _, complete = parsed
    points = []
    for c in ["hours_studied", "sleep_hours"]:
        for (x, y), g in complete.groupby([c, "exam_score"]):
            points.append((c, float(x), float(y), len(g)))
    assert diff(rows_of_spark(exploration.scatter_points(spark, path)), points) is None
    bars = [(float(t), float(g["hours_studied"].mean())) for t, g in complete.groupby("tutoring_sessions")]
    assert diff(rows_of_spark(exploration.tutoring_hours_bars(spark, path)), bars, ordered=True) is None
    ordered = complete.sort_values("line_id").reset_index(drop=True)
    ordered["bucket"] = ordered.index // 1000
    profile = [(int(b), len(g), float(g["exam_score"].min()), float(g["exam_score"].mean()),
                float(g["exam_score"].max())) for b, g in ordered.groupby("bucket")]
    assert diff(rows_of_spark(exploration.index_profile(spark, path)), profile) is None


def test_countplots_and_fit(spark, parsed):
    path, _, complete = parsed
    pairs = [("family_income", "school_type"), ("motivation_level", "parental_involvement"),
             ("family_income", "learning_disabilities"), ("teacher_quality", "school_type"),
             ("peer_influence", "motivation_level"), ("hours_studied", "school_type"),
             ("internet_access", "school_type"), ("tutoring_sessions", "school_type")]
    want = []
    for cohort in ["Male", "Female"]:
        rows = complete[complete["gender"] == cohort]
        for x, hue in pairs:
            for (xv, hv), g in rows.groupby([x, hue]):
                want.append((cohort, x, _text(xv), hue, _text(hv), len(g)))
    assert diff(rows_of_spark(exploration.cohort_countplots(spark, path)), want) is None
    design = ["hours_studied", "attendance", "sleep_hours", "previous_scores", "tutoring_sessions",
              "physical_activity"]
    a = np.column_stack([np.ones(len(complete)), complete[design].to_numpy(dtype=float)])
    if len(complete) >= 7 and np.linalg.matrix_rank(a) == 7:
        coef = np.linalg.lstsq(a, complete["exam_score"].to_numpy(dtype=float), rcond=None)[0]
        fit = list(zip(["intercept", *design], map(float, coef)))
    else:
        fit = [(t, None) for t in ["intercept", *design]]
    assert diff(rows_of_spark(exploration.exam_score_linear_fit(spark, path)), fit, rel=1e-6) is None


def test_table_info_profile(spark, parsed):
    path, frame, _ = parsed
    want = [(c, i, "double" if c in NUMERIC else "string", int(frame[c].notna().sum()), len(frame), 20)
            for i, c in enumerate(FACTOR_NAMES, start=1)]
    assert diff(rows_of_spark(exploration.table_info_profile(spark, path)), want) is None
