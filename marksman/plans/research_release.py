"""Release exam facts to outside researchers without singling anyone out.

Identifiers and keys stay behind.  Profile values are withheld, one column a round, from
rows whose profile too few rows share; rows that are still rare afterwards are left out.
What happens to a row depends on its profile alone, so the rounds run on one
row per profile, and the facts are read once to count profiles and once to release them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksman.operators.scale import broadcast_if_small, materialize, new_run_dir
from marksman.operators.versions import commit, next_step, read_last
from marksman.plans.warehouse import MEASURES, PROFILE_ATTRS, WarehouseRun, records_path

#: Profile columns in the order in which they are withheld.
WITHHELD = ["distance_from_home", "learning_disabilities", "peer_influence", "family_income", "gender"]

#: What the keys of a fact stand for.
ATTRIBUTES = ["tutoring_sessions", "teacher_quality", "school_type", "access_to_resources", "parental_involvement", "motivation_level"]


def released_profiles(facts: DataFrame, least_rows: int = 10) -> DataFrame:
    """Each profile that may be released: as it stands in ``facts``, and as the struct ``shown``."""
    profiles = facts.groupBy(*PROFILE_ATTRS).agg(F.count("*").alias("n"))
    shown = profiles.select("*", *[F.col(c).alias(f"shown_{c}") for c in PROFILE_ATTRS])
    alike = F.sum("n").over(Window.partitionBy(*[f"shown_{c}" for c in PROFILE_ATTRS]))
    for column in WITHHELD:
        rare = shown.withColumn("alike", alike)
        shown = rare.withColumn(f"shown_{column}", F.when(F.col("alike") >= least_rows, F.col(f"shown_{column}")))
    kept = shown.withColumn("alike", alike).where(F.col("alike") >= least_rows)
    return kept.select(*PROFILE_ATTRS, F.struct(*[F.col(f"shown_{c}").alias(c) for c in PROFILE_ATTRS]).alias("shown"))


def release(facts: DataFrame, least_rows: int = 10) -> DataFrame:
    """``facts`` with measures, attributes and what may be shown of the profile, which has no nulls."""
    profiles = materialize(released_profiles(facts, least_rows), new_run_dir(facts.sparkSession, "released_profiles"))
    return facts.join(broadcast_if_small(profiles), PROFILE_ATTRS).select(*MEASURES, *ATTRIBUTES, "shown.*")


def store_release(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build the facts from the records at ``source`` and replace the ``release`` table at ``target``."""
    step = next_step(spark, target)
    run = WarehouseRun(spark, source)
    facts = materialize(run.published_rows, f"{run.work_dir}/published_rows")
    release(facts).write.parquet(step.folder(target, "release"))
    commit(spark, target, step)
    return read_last(spark, target, "release")


def research_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release of the folder's records."""
    return store_release(spark, records_path(tables_dir), new_run_dir(spark, "research_release"))
