"""Jobs that store tables: they lose and repeat nothing when stopped and run again.

The upload lines are made up for the tests.
"""

from __future__ import annotations

import pytest

from frames import diff, duck, rows_of_spark, rows_of_sql
from marksman.operators.versions import committed, read_last
from marksman.plans import exploration, upload_load, warehouse
from marksman.plans.reports import report_rows
from marksman.plans.warehouse_sql import WAREHOUSE_SQL
from marksman.sources import uploads


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def lines_of(spark, name: str, first_id: int, lines: list[str]):
    rows = [(first_id + n, name, n, text) for n, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_uploads_are_loaded_once(spark, tmp_path, monkeypatch):
    names = [n for n, _ in uploads.FACTOR_COLUMNS]
    rows = [",".join("1234.5" if big and n == "attendance" else "" for n in names) for big in (False, True)]
    factors = lines_of(spark, "u/factors-a.csv", 0, [",".join(names), *rows, "junk", "", "  \r"])
    courses = lines_of(spark, "u/course-por-b.csv", 100, [";".join(n for n, _ in uploads.COURSE_COLUMNS), "junk"])
    target = str(tmp_path)
    with monkeypatch.context() as patched:
        patched.setattr(upload_load, "commit", stop)
        with pytest.raises(Stopped):
            upload_load.load_uploads(spark, factors, target)
    upload_load.load_uploads(spark, factors, target)
    for _ in range(2):
        files = upload_load.load_uploads(spark, factors.unionByName(courses), target)
    assert sorted(tuple(r) for r in files.collect()) == [
        ("u/course-por-b.csv", "por", 2, 0, 0, 1, None), ("u/factors-a.csv", "factors", 6, 2, 2, 1, 1),
    ]
    assert upload_load.read_table(spark, target, "staging").count() == 1
    assert sorted(r["line_id"] for r in upload_load.read_table(spark, target, "rejected_lines").collect()) == [4, 102]


def test_a_stopped_build_stays_unseen_and_reports_read_the_published_one(spark, data_root, tmp_path, monkeypatch):
    folder, target = f"{data_root}/sf0.001", str(tmp_path)
    first = rows_of_spark(warehouse.run_warehouse_job(spark, warehouse.records_path(folder), target))
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "publishable", lambda fact: fact.limit(0))
        patched.setattr(warehouse, "commit", stop)
        with pytest.raises(Stopped):
            warehouse.run_warehouse_job(spark, warehouse.records_path(folder), target)
    tables = warehouse.published_tables(spark, target)
    assert {(name, rows.count()) for name, rows in tables.items()} == set(first)

    found: dict[str, list[tuple]] = {}
    for report, *row in rows_of_spark(report_rows(tables)):
        found.setdefault(report, []).append(tuple(v for v in row[:2] if v is not None) + (row[2],))
    sql = duck(folder)
    for report in ("mean_exam_score", "exam_score_variance", "mean_score_by_gender", "mean_score_by_school_type", "gender_involvement_counts"):
        want = [(*map(str, keys), float(value)) for *keys, value in rows_of_sql(sql, WAREHOUSE_SQL[report])]
        assert diff(found[report], want) is None, report


def test_exploration_results_are_stored_as_whole_sets(spark, tmp_path, monkeypatch):
    names = [name for name, _ in uploads.FACTOR_COLUMNS]

    def row(score: int, gender: str) -> str:
        return ",".join(gender if n == "gender" else str(score) if kind == "double" else "x" for n, kind in uploads.FACTOR_COLUMNS)

    whole = [row(40, "Male"), row(60, "Female"), row(80, "Male")]
    lines = lines_of(spark, "u/factors-a.csv", 0, [",".join(names), *whole, "," * (len(names) - 1), "junk"])
    target = str(tmp_path)
    with monkeypatch.context() as patched:
        patched.setattr(exploration, "commit", stop)
        with pytest.raises(Stopped):
            exploration.run_exploration_job(spark, lines, target)
    assert read_last(spark, target, "band_counts") is None
    for _ in range(2):
        assert exploration.run_exploration_job(spark, lines, target).count() == 3
    assert committed(spark, target) == 1

    def stored(name: str) -> list[tuple]:
        return sorted(rows_of_spark(read_last(spark, target, name)))

    assert stored("gender_cohort") == [(2, "Male"), (3, "Female"), (4, "Male")]  # line 1 is the header
    assert stored("score_summary") == [(60.0, 60.0, 80.0, 40.0, 80.0)]
    assert len(stored("factor_rows")) == 4 and len(stored("rejected_lines")) == 1
    for result in [*exploration.PROFILES, *exploration.STATISTICS]:
        assert read_last(spark, target, result.__name__).count(), result.__name__
