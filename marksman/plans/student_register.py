"""One register of all students, consolidated from both course rolls.

Each roll lists a student once per course result.  An attribute on which all entries
agree is taken over; one on which they differ stays empty in the register and is listed
with its values, so that the rolls can be corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.operators.scale import new_run_dir
from marksman.operators.versions import commit, next_step, read_last
from marksman.plans.merge import MATCH_ATTRIBUTES, student_tables


def consolidate(mat: DataFrame, por: DataFrame) -> DataFrame:
    """One row per student: entries and best final grade per course, and the different values of each attribute.

    Exact repeats of a row count once.
    """
    entries = mat.distinct().withColumn("course", F.lit("mat")).unionByName(por.distinct().withColumn("course", F.lit("por")))
    courses = [(c, F.col("course") == c) for c in ("mat", "por")]
    return entries.groupBy("student_id").agg(
        *[F.count_if(own).alias(f"{c}_entries") for c, own in courses],
        *[F.max(F.when(own, F.col("g3"))).alias(f"{c}_g3") for c, own in courses],
        *[F.array_sort(F.collect_set(a)).alias(a) for a in MATCH_ATTRIBUTES],
    )


def store_register(spark: SparkSession, mat: DataFrame, por: DataFrame, target: str) -> DataFrame:
    """Store the ``register`` and its ``disagreements`` (student, attribute, values) at ``target``,
    replacing what readers see there once both are whole; returns the register."""
    step = next_step(spark, target)
    consolidate(mat, por).write.parquet(step.folder(target, "consolidated"))
    found = spark.read.parquet(step.folder(target, "consolidated"))
    register = found.select(
        "student_id",
        *[F.when(F.size(a) == 1, F.col(a)[0]).alias(a) for a in MATCH_ATTRIBUTES],
        "mat_entries", "por_entries", "mat_g3", "por_g3",
        sum((F.when(F.size(a) > 1, 1).otherwise(0) for a in MATCH_ATTRIBUTES), F.lit(0)).alias("conflicts"),
    )
    register.write.parquet(step.folder(target, "register"))
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("array<string>").alias("values")) for a in MATCH_ATTRIBUTES])
    differing = F.filter(values, lambda v: F.size(v["values"]) > 1)
    found.select("student_id", F.inline(differing)).write.parquet(step.folder(target, "disagreements"))
    commit(spark, target, step)
    return read_last(spark, target, "register")


def student_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of the folder's two course rolls."""
    return store_register(spark, *student_tables(spark, tables_dir), new_run_dir(spark, "student_register"))
