"""Whole queries against the same results worked out in plain Python from the input tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from pyspark.sql import functions as F

from frames import diff, rows_of_spark
from marksman.operators import cleaning
from marksman.plans import delivery_drift, exploration, merge, refresh, research_release, score_factors, student_register, upload_load, warehouse
from marksman.plans.merge import MATCH_ATTRIBUTES
from marksman.sources import records as rec
from test_uploads import FACTOR_NAMES, FACTOR_NUMERIC, parse_courses, parse_factors


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def factors(folder) -> list[dict]:
    return [dict(zip(["line_id", "file_name", *FACTOR_NAMES], row)) for row in parse_factors(folder)]


def band(x: float | None, labels: list[str]) -> str:
    if x is None or not 0 <= x <= 101:
        return "Out of Range"
    return labels[0] if x <= 50 else labels[1] if x <= 75 else labels[2]


def average(r: dict) -> float | None:
    known = [r[c] for c in ("previous_scores", "exam_score") if r[c] is not None]
    return sum(known) / len(known) if known else None


def test_row_mean_skips_missing_scores(spark):
    df = spark.createDataFrame([(1, 4.0, 8.0), (2, None, 8.0), (3, 4.0, None), (4, None, None)], "i int, a double, b double")
    assert {r["i"]: r["m"] for r in cleaning.row_mean(df, ["a", "b"], "m").collect()} == {1: 6.0, 2: 8.0, 3: 4.0, 4: None}


def test_scores_bands_and_preview(spark, folder, factors):
    assert diff(rows_of_spark(exploration.average_score_column(spark, folder)), [(r["line_id"], average(r)) for r in factors]) is None
    bands = [(r["line_id"], band(r["previous_scores"], ["low", "medium", "high"]), band(r["exam_score"], ["Low", "Medium", "High"])) for r in factors]
    assert diff(rows_of_spark(exploration.score_bands(spark, folder)), bands) is None
    complete = sorted((r for r in factors if all(r[c] is not None for c in FACTOR_NAMES)), key=lambda r: r["line_id"])
    preview = [(r["line_id"], r["previous_scores"], r["exam_score"], average(r)) for r in complete]
    assert diff(rows_of_spark(exploration.table_preview(spark, folder)), preview[:5]) is None
    assert exploration.exploration_report(spark, folder).count() == len(complete)


def test_preview_of_few_rows(spark):
    rows = spark.range(3).selectExpr("id AS line_id", "1D AS previous_scores", "2D AS exam_score", "1.5D AS average_score")
    assert sorted(r["line_id"] for r in exploration.table_preview.of(rows).collect()) == [0, 1, 2]


def test_staging_from_uploads(spark, folder, factors):
    def fits(c: str, v) -> bool:
        if v is None:
            return True
        if c == "tutoring_sessions":
            return v == math.floor(v) and abs(v) < 2**31
        return abs(v) <= 999.99 and round(v, 2) == v if c in FACTOR_NUMERIC else len(v) <= (10 if c == "gender" else 50)

    want = [(r["line_id"], *(r[c] for c in FACTOR_NAMES)) for r in factors if all(fits(c, r[c]) for c in FACTOR_NAMES)]
    names = ["student_id", *("physical_activity_hw" if c == "physical_activity" else c for c in FACTOR_NAMES)]
    assert diff(rows_of_spark(upload_load.staging_from_uploads(spark, folder).select(names)), want) is None


def test_uploaded_course_merge(spark, folder):
    rows = defaultdict(Counter)
    for _, _, course, *values in parse_courses(folder):
        rows[course][tuple(values)] += 1
    sizes = {c: Counter() for c in ("mat", "por")}
    for course, own in rows.items():
        for values, n in own.items():
            sizes[course][values[:13]] += n
    found = merge.uploaded_course_merge(spark, folder).groupBy(*MATCH_ATTRIBUTES).count()
    assert diff(rows_of_spark(found), [(*k, n * sizes["por"][k]) for k, n in sizes["mat"].items() if k in sizes["por"]]) is None


def test_approximate_quantiles_lie_near_the_exact_ranks(spark, folder, factors):
    for r in exploration.approx_describe(spark, folder).collect():
        values = sorted(x[r["column_name"]] for x in factors if x[r["column_name"]] is not None)
        assert r["count"] == len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            near = values[max(0, math.floor(p * len(values)) - 2)], values[min(len(values) - 1, math.ceil(p * len(values)) + 2)]
            assert near[0] <= r[name] <= near[1]


def scores_by(rows, key: str) -> dict:
    out = defaultdict(list)
    for r in rows:
        if r[key] is not None and r["exam_score"] is not None:
            out[r[key]].append(r["exam_score"])
    return {k: sorted(v) for k, v in out.items()}


def test_approximate_group_quantiles(spark, folder):
    staged = rec.stage_records(rec.read_records(spark, warehouse.records_path(folder)), keep=["school_code"])
    facts = warehouse.WarehouseRun(spark, warehouse.records_path(folder)).published_rows
    for found, values, key in [
        (warehouse.approx_school_quantiles(spark, folder), scores_by(staged.collect(), "school_code"), "school_code"),
        (warehouse.approx_score_quantiles(spark, folder), scores_by(facts.collect(), "school_type"), "school_type"),
    ]:
        rows = found.collect()
        assert {r[key]: r["n"] for r in rows} == {k: len(v) for k, v in values.items()}
        for r in rows:
            own = values[r[key]]
            assert abs(sum(x <= r["q50"] for x in own) - sum(x >= r["q50"] for x in own)) <= own.count(r["q50"]) + 2


def test_profiles_that_rounding_merges_are_reported(spark):
    """Two unknown incomes take the mean code, which rounds to a known one."""
    rows = [("male", income, "positive", "no", "near") for income in ("low", "low", "low", "unknown")]
    cleaned = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in warehouse.PROFILE_ATTRS))
    run = warehouse.WarehouseRun(spark)
    run.cleaned_stored, run.members = cleaned, spark.createDataFrame([("school", 1, "a", None), ("school", 2, "a", None)], "dimension string, dim_key bigint, attr1 string, attr2 string")
    mixed = cleaned.unionByName(cleaned.withColumn("family_income", F.lit("high")).limit(1))
    assert [tuple(r) for r in run.duplicate_members().collect()] == [("school", ["a"], 2)]
    assert sorted(r["student_dim_id"] for r in warehouse.profile_groups(mixed, f"{run.work_dir}/mixed").collect()) == [1, 2, 3]
    near = spark.createDataFrame([("m", "low", "p", "n", d) for d in ["near"] * 99 + ["moderate", "?"]], cleaned.schema)
    merged = warehouse.profile_groups(near, f"{run.work_dir}/near").where("member_count > 1").collect()
    assert [(r["distance_from_home"], r["member_count"], r["student_dim_id"]) for r in merged] == [(5, 2, 1)]


def test_student_register(spark, folder, tmp_path):
    rolls = {c: {tuple(r) for r in df.collect()} for c, df in zip(["mat", "por"], merge.student_tables(spark, folder))}
    ids = {r[0] for rows in rolls.values() for r in rows}
    want, differing = [], 0
    by_id = {c: defaultdict(list) for c in rolls}
    for c, rows in rolls.items():
        for r in rows:
            by_id[c][r[0]].append(r[1:])
    for i in ids:
        own = by_id["mat"][i] + by_id["por"][i]
        values = [{r[k] for r in own} - {None} for k in range(13)]
        best = [max((r[-1] for r in by_id[c][i] if r[-1] is not None), default=None) for c in ("mat", "por")]
        conflicts = sum(len(v) > 1 for v in values)
        differing += conflicts
        want.append((i, *(min(v) if len(v) == 1 else None for v in values), len(by_id["mat"][i]), len(by_id["por"][i]), *best, conflicts))
    found = student_register.store_register(spark, *merge.student_tables(spark, folder), str(tmp_path))
    assert diff(rows_of_spark(found), want) is None
    assert student_register.read_last(spark, str(tmp_path), "disagreements").count() == differing


def test_research_release(spark, folder):
    facts = warehouse.WarehouseRun(spark, warehouse.records_path(folder)).published_rows.collect()
    columns = [*warehouse.MEASURES, *research_release.ATTRIBUTES, *warehouse.PROFILE_ATTRS]
    rows = [r.asDict() for r in facts]

    def profile(r: dict) -> tuple:
        return tuple(r[c] for c in warehouse.PROFILE_ATTRS)

    for column in ["distance_from_home", "learning_disabilities", "peer_influence", "family_income", "gender"]:
        common = Counter(map(profile, rows))
        rows = [r if common[profile(r)] >= 10 else r | {column: None} for r in rows]
    common = Counter(map(profile, rows))
    want = [tuple(r[c] for c in columns) for r in rows if common[profile(r)] >= 10]
    found = research_release.research_release(spark, folder)
    assert found.columns == columns
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_delivery_drift(spark, folder):
    records = {r["record_id"]: r for r in rec.read_records(spark, warehouse.records_path(folder)).collect()}
    months, want = defaultdict(list), []
    for r in records.values():
        months[r["loaded_at"].date().replace(day=1)].append(r)
    earlier = {c: Counter() for c in rec.STAGING_NAMES}
    for k, month in enumerate(sorted(months)):
        for c in rec.STAGING_NAMES:
            own, before = Counter(r[c] for r in months[month]), earlier[c]
            if k:
                gap = sum(abs(own[v] / own.total() - before[v] / before.total()) for v in own | before) / 2
                new = [n for v, n in own.items() if v not in before]
                want.append((month, c, own.total(), gap, len(new), sum(new)))
            earlier[c] = before + own
    found = delivery_drift.delivery_drift_report(spark, folder)
    assert found.columns == ["delivery_month", "column_name", "records", "drift", "new_values", "new_value_records"]
    assert diff(rows_of_spark(found), want) is None


def test_school_value_added(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [r for r in warehouse.WarehouseRun(spark, warehouse.records_path(folder)).cleaned.collect() if r["exam_score"] is not None and r["school_code"] is not None]
    labels = [[(c, None if r[c] is None else r[c].lower().strip(" ")) for c in warehouse.PROFILE_ATTRS] for r in rows]
    places = {x: i for i, x in enumerate({x for own in labels for x in own})}
    design = np.zeros((len(rows), len(places) + 2))
    for i, (r, own) in enumerate(zip(rows, labels)):
        design[i, -2:] = 1, float(r["previous_scores"])
        design[i, [places[x] for x in own]] = 1
    score = np.array([float(r["exam_score"]) for r in rows])
    fitted = design @ np.linalg.lstsq(design, score, rcond=None)[0]
    schools = defaultdict(list)
    for r, y, f in zip(rows, score, fitted):
        schools[r["school_code"]].append((y, f))
    found = {r["school_code"]: r for r in score_factors.school_value_added(spark, folder).collect()}
    assert found.keys() == schools.keys()
    for code, own in schools.items():
        mean, expected = np.mean(own, axis=0)
        r = found[code]
        assert (r["scored"], r["mean_exam_score"], r["expected_exam_score"]) == (len(own), pytest.approx(mean), pytest.approx(expected))
        assert abs(r["value_added"] - Decimal(mean - expected)) <= Decimal("0.00501")


def test_refreshed_warehouse_stays_near_a_rebuilt_one(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {r["table_name"]: r for r in refresh.warehouse_refresh_matches_rebuild(spark, folder).collect()}
    assert list(found) and set(found) == set(warehouse.PUBLISHED)
    assert all(r["rebuilt_rows"] - r["missing_rows"] == r["refreshed_rows"] - r["extra_rows"] for r in found.values())
    staged = warehouse.staging_load(spark, folder)
    filled = staged.where(" OR ".join(f"{c} IS NULL" for c in warehouse.IMPUTED)).count()
    near_bounds = staged.where("exam_score < 60 OR exam_score > 90").count()
    fact = found["fact_student_performance"]
    assert 0 < fact["rebuilt_rows"] and max(fact["missing_rows"], fact["extra_rows"]) <= filled + near_bounds
    assert all(found[t]["missing_rows"] == 0 for t in ("dim_school", "dim_teacher", "dim_resources", "dim_motivation"))


def test_compared_warehouses_pair_equal_rows_once(spark):
    def tables(scores: list[int], member: str) -> dict:
        keys = {table: (key, attrs) for _, attrs, key, table in warehouse.DIMENSIONS} | {"dim_student": ("student_dim_id", warehouse.PROFILE_ATTRS)}
        out = {t: spark.range(7, 8).select(F.col("id").alias(key), *[F.lit(member).alias(a) for a in attrs]) for t, (key, attrs) in keys.items()}
        fact = spark.createDataFrame([(s,) for s in scores], "exam_score int")
        return out | {"fact_student_performance": fact.select("*", *[F.lit(7).alias(key) for key, _ in keys.values()])}

    same = refresh.compare_warehouses(tables([1, 1, 2], "a"), tables([1, 2, 2, 3], "a")).where("table_name LIKE 'fact%'").first()
    assert tuple(same)[1:] == (3, 4, 1, 2)
    other = refresh.compare_warehouses(tables([1], "a"), tables([1], "b"))
    assert {tuple(r)[1:] for r in other.collect()} == {(1, 1, 1, 1)}


def test_facts_are_dealt_out_before_they_are_compared(spark):
    """Facts hardly repeat, so hashing them where they are read would only fill memory."""
    keys = {table: (key, attrs) for _, attrs, key, table in warehouse.DIMENSIONS} | {"dim_student": ("student_dim_id", warehouse.PROFILE_ATTRS)}

    def tables(first_key: int) -> dict:
        out = {t: spark.range(first_key, first_key + 2).select(F.col("id").alias(key), *[F.nullif(F.col("id") - first_key, F.lit(0)).alias(a) for a in attrs]) for t, (key, attrs) in keys.items()}
        fact = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "student_id int, member int")
        return out | {"fact_student_performance": fact.select("student_id", *[(F.col("member") + first_key).alias(key) for key, _ in keys.values()])}

    compared = refresh.compare_warehouses(tables(1), tables(5)).where("table_name LIKE 'fact%'")
    assert tuple(compared.first())[1:] == (3, 3, 0, 0)
    assert "REPARTITION_BY_NUM" in compared._jdf.queryExecution().executedPlan().toString()
