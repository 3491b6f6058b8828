"""The incremental warehouse refresh: one batch equals a full build, more
batches stage every record once, and a repeated batch changes nothing."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import functions as F

from frames import diff, rows_of_spark
from marksman.operators.versions import committed, read_table
from marksman.plans import warehouse
from marksman.plans.refresh import refresh_warehouse

KEYS = ["tutoring_id", "teacher_id", "school_id", "resource_id", "motivation_id"]


def _records(spark, path):
    return spark.read.parquet(f"{path}/student_records.parquet")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_batch_equals_full_build(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    target = tempfile.mkdtemp(prefix="refresh-")
    refresh_warehouse(spark, target, _records(spark, path))
    got = read_table(spark, target, "fact_student_performance").drop("student_dim_id")
    want = warehouse.drop_incomplete_facts(spark, path).drop("student_dim_id")
    assert diff(rows_of_spark(got), rows_of_spark(want)) is None
    members = read_table(spark, target, "members")
    assert diff(rows_of_spark(members), rows_of_spark(warehouse.dimension_members(spark, path))) is None


def test_batches_stage_each_record_once_and_repeats_change_nothing(spark, data_root):
    path = f"{data_root}/odd"
    records = _records(spark, path)
    target = tempfile.mkdtemp(prefix="refresh-")
    day = F.dayofmonth("loaded_at")
    first, second = records.where(day <= 15), records.where(day > 15)
    refresh_warehouse(spark, target, first)
    refresh_warehouse(spark, target, second)
    staged = read_table(spark, target, "staging")
    want_ids = warehouse.staging_load(spark, path).select("student_id")
    assert sorted(rows_of_spark(staged.select("student_id"))) == sorted(rows_of_spark(want_ids))

    facts_before = read_table(spark, target, "fact_student_performance").count()
    refresh_warehouse(spark, target, second)
    assert committed(spark, target) == 2
    assert read_table(spark, target, "staging").count() == staged.count()
    assert read_table(spark, target, "fact_student_performance").count() == facts_before

    members = read_table(spark, target, "members")
    assert members.groupBy("dimension", "dim_key").count().where("count > 1").count() == 0
    assert members.groupBy("dimension", "attr1", "attr2").count().where("count > 1").count() == 0
    fact = read_table(spark, target, "fact_student_performance")
    for key, dim in zip(KEYS, ["tutoring", "teacher", "school", "resources", "motivation"]):
        dim_keys = members.where(F.col("dimension") == dim).select(F.col("dim_key").alias(key))
        assert fact.join(dim_keys, key, "left_anti").count() == 0
    students = read_table(spark, target, "dim_student")
    assert students.groupBy("student_dim_id").count().where("count > 1").count() == 0
