"""Course merge job: match the mathematics and language course rolls on 13
shared student attributes.

The attributes are not a key, so a tuple repeated a times on one side and b
times on the other yields a x b rows.  ``course_match_count`` gives that size
from per-tuple counts without building the pairs; ``course_merge`` builds
them with a null-safe equi-join (sort-merge or broadcast as the planner
chooses, with adaptive skew splitting for hot tuples).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.operators import modelling
from marksman.operators.scale import materialize, new_run_dir
from marksman.plans.exploration import ingest
from marksman.sources import uploads

log = logging.getLogger(__name__)

#: Attributes shared by both course rolls; equal tuples are taken to be the same student.
MATCH_ATTRIBUTES = [
    "school", "sex", "age", "address", "famsize", "pstatus", "medu", "fedu", "mjob", "fjob", "reason", "nursery",
    "internet",
]
COURSE_FIELDS = [name for name, _ in uploads.COURSE_COLUMNS]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*COURSE_FIELDS)


def _merged(mat: DataFrame, por: DataFrame, by: list[str]) -> DataFrame:
    """All pairs equal in ``by``.  How many there are is stored first, counted without
    building them, so that a merge that explodes shows before it runs."""
    run_dir = new_run_dir(mat.sparkSession, "course_merge")
    matches = materialize(modelling.count_matches(mat, por, by), f"{run_dir}/match_count").first()["matches"]
    log.warning("merging %d pairs, counted in %s/match_count", matches, run_dir)
    return modelling.merge_on_attributes(mat, por, by)


def course_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per matching (mathematics, language) pair."""
    mat, por = _table(spark, tables_dir, "course_mat"), _table(spark, tables_dir, "course_por")
    return _merged(mat, por, MATCH_ATTRIBUTES)


def course_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of matching pairs, without materialising them."""
    mat, por = _table(spark, tables_dir, "course_mat"), _table(spark, tables_dir, "course_por")
    return modelling.count_matches(mat, por, MATCH_ATTRIBUTES)


def uploaded_course_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge over course files parsed from the uploads."""
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/upload_lines.parquet")
    rows = ingest(uploads.parse_course_lines(lines), new_run_dir(spark, "uploaded_courses"))
    mat = rows.where(F.col("course") == "mat").select(*COURSE_FIELDS)
    por = rows.where(F.col("course") == "por").select(*COURSE_FIELDS)
    return _merged(mat, por, MATCH_ATTRIBUTES)


def student_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    paths = [f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("course_mat_students", "course_por_students")]
    return [spark.read.parquet(path).select("student_id", *COURSE_FIELDS) for path in paths]


def course_merge_by_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (mathematics, language) pair with the same student identifier."""
    mat, por = student_tables(spark, tables_dir)
    return _merged(mat, por, ["student_id"])


def course_merge_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the pairs matched on attributes are the same student, and how many such pairs are missed.

    Pairs are counted from per-tuple counts and never built.
    """
    mat, por = student_tables(spark, tables_dir)
    both = [*MATCH_ATTRIBUTES, "student_id"]

    def pairs(by: list[str]) -> Column:
        return modelling.count_matches(mat, por, by).scalar()

    def students(by: list[str]) -> Column:
        matched = modelling.merge_on_attributes(mat.select(by).distinct(), por.select(by).distinct(), by)
        return matched.agg(F.count_distinct("student_id")).scalar()

    counts = spark.range(1).select(
        pairs(MATCH_ATTRIBUTES).alias("attribute_pairs"), pairs(["student_id"]).alias("student_pairs"),
        pairs(both).alias("correct_pairs"), students(["student_id"]).alias("shared_students"), students(both).alias("found_students"),
    )
    return counts.select(
        "attribute_pairs", "student_pairs", "correct_pairs",
        (F.col("attribute_pairs") - F.col("correct_pairs")).alias("wrong_pairs"),
        (F.col("student_pairs") - F.col("correct_pairs")).alias("missed_pairs"),
        "shared_students", "found_students",
    )
