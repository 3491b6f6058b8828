"""Typical student profiles by study habits and previous results.

Students are grouped by k-means over standardised numbers.  These have few
distinct values each, so students are first counted per combination of values,
and the iterations run over weighted combinations instead of students.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksman.operators.scale import materialize, new_run_dir
from marksman.plans.warehouse import WarehouseRun, records_path

HABITS = ["hours_studied", "attendance", "sleep_hours", "previous_scores", "tutoring_sessions", "physical_activity_hw"]


def standardized(df: DataFrame, names: list[str]) -> tuple[Column, dict[str, float]]:
    """An array of the columns with mean 0 and population deviation 1, and the columns' means.

    Nulls take the mean first.  A column that is constant or wholly null becomes 0.
    """
    x = {c: F.col(c).cast("double") for c in names}
    found = df.agg(
        *[F.avg(x[c]).alias(f"mean_{c}") for c in names],
        *[F.sqrt(F.var_pop(x[c]) * F.count(c) / F.count("*")).alias(f"deviation_{c}") for c in names],
    ).first()
    means = {c: found[f"mean_{c}"] or 0.0 for c in names}
    scaled = [
        F.coalesce((x[c] - means[c]) / found[f"deviation_{c}"], F.lit(0.0)) if found[f"deviation_{c}"] else F.lit(0.0) for c in names
    ]
    return F.array(*scaled), means


def find_centres(points: DataFrame, k: int, starts: int = 5) -> list[list[float]]:
    """Centres of ``k`` groups of the weighted ``points`` (``at``, ``n``): the tightest of several k-means runs.

    A run ends once no centre moves by a hundredth of a deviation.  With ``k`` distinct points or
    fewer, each is a centre.
    """
    few = points.select("at").limit(k + 1).collect()
    if len(few) <= k:
        return [list(r["at"]) for r in few]
    vectors = points.select(array_to_vector("at").alias("features"), F.col("n").cast("double").alias("n")).persist()
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=0.01, weightCol="n").fit(vectors) for seed in range(starts)]
    vectors.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best.clusterCenters()]


def nearest(at: Column, centres: list[list[float]]) -> Column:
    """Number of the centre nearest to ``at``, from 0."""
    away = [
        F.struct(sum(((at[i] - x) * (at[i] - x) for i, x in enumerate(centre)), F.lit(0.0)).alias("far"), F.lit(number).alias("centre"))
        for number, centre in enumerate(centres)
    ]
    return F.array_min(F.array(*away))["centre"]


def segment_students(students: DataFrame, target: str, k: int = 4) -> DataFrame:
    """``student_id`` and ``segment`` of every student, segment 1 having the lowest mean exam score.

    Writes one row per segment to ``target``: its size, mean habits in their own units (a
    missing value counts as the mean) and mean exam score.  Segments without scores come last.
    """
    run_dir = new_run_dir(students.sparkSession, "student_segments")
    at, means = standardized(students, HABITS)
    points = materialize(students.groupBy(at.alias("at")).agg(F.count("*").alias("n")), f"{run_dir}/points")
    centres = find_centres(points, k)
    if not centres:
        centres = [[0.0] * len(HABITS)]
    grouped = materialize(
        students.select("student_id", "exam_score", *HABITS, at.alias("at")).withColumn("centre", nearest(F.col("at"), centres)).drop("at"),
        f"{run_dir}/grouped",
    )
    profiles = grouped.groupBy("centre").agg(
        F.count("*").alias("students"),
        *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(means[c]))).alias(c) for c in HABITS],
        F.avg(F.col("exam_score").cast("double")).alias("mean_exam_score"),
    )
    # one row per segment
    by_score = Window.orderBy(F.asc_nulls_last("mean_exam_score"), *HABITS)
    profiles = materialize(profiles.withColumn("segment", F.row_number().over(by_score)), target)
    return grouped.join(F.broadcast(profiles.select("centre", "segment")), "centre").select("student_id", "segment")


def student_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student's segment; the segments' profiles are written to the run's folder."""
    run = WarehouseRun(spark, records_path(tables_dir))
    return segment_students(run.cleaned_stored, f"{run.work_dir}/segment_profiles")
