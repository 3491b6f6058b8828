"""Staging of delivered student records.

A delivery repeats whole rows; rows with equal ``record_id`` are copies of one
record, so every result here counts a record once.  Most ids come once: the ids
alone are counted, and only rows of an id that comes again (or is missing) are
shuffled whole and compared.  Width checks run before that shuffle, so rejected
rows never travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.functions.text import normalized_label, over_width
from marksman.operators.scale import fits_broadcast, materialize, new_run_dir, task_count

#: The typed staging table: column name and Spark type, in table order.
STAGING_COLUMNS: list[tuple[str, str]] = [
    ("hours_studied", "decimal(5,2)"),
    ("attendance", "decimal(5,2)"),
    ("parental_involvement", "string"),
    ("access_to_resources", "string"),
    ("extracurricular_activities", "string"),
    ("sleep_hours", "decimal(5,2)"),
    ("previous_scores", "decimal(5,2)"),
    ("motivation_level", "string"),
    ("internet_access", "string"),
    ("tutoring_sessions", "int"),
    ("family_income", "string"),
    ("teacher_quality", "string"),
    ("school_type", "string"),
    ("peer_influence", "string"),
    ("physical_activity_hw", "decimal(5,2)"),
    ("learning_disabilities", "string"),
    ("parental_education_level", "string"),
    ("distance_from_home", "string"),
    ("gender", "string"),
    ("exam_score", "decimal(5,2)"),
]

STAGING_NAMES = [name for name, _ in STAGING_COLUMNS]
TEXT_COLUMNS = [name for name, kind in STAGING_COLUMNS if kind == "string"]

#: Staging column widths in characters: gender is VARCHAR(10), other text VARCHAR(50).
TEXT_WIDTHS = {name: (10 if name == "gender" else 50) for name in TEXT_COLUMNS}

#: Up to so many repeated ids are broadcast to find their rows; beyond, all rows are shuffled by id.
MAX_REPEATED_IDS = 2_000_000

#: Record metadata carried next to the staging columns but not stored in staging.
RECORD_METADATA = ["school_code", "exam_date", "loaded_at"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered records, conforming the staging columns to their types."""
    return conform_records(spark.read.parquet(path))


def conform_records(raw: DataFrame) -> DataFrame:
    """Delivered records with the staging columns cast to their types."""
    return raw.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        *[F.col(name).cast(kind).alias(name) for name, kind in STAGING_COLUMNS],
        *RECORD_METADATA,
    )


def _too_long(widths: dict[str, int] = TEXT_WIDTHS):
    cond = F.lit(False)
    for name, width in widths.items():
        cond = cond | over_width(name, width)
    return cond


def stage_records(
    records: DataFrame, keep: list[str] | None = None, by_id: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """Accepted records, one row per ``record_id``, as ``student_id`` plus the
    staging columns and any ``keep`` metadata columns, or plus ``columns`` alone.

    ``by_id`` removes repeats by ``record_id`` alone; a stream uses it so its
    deduplication state holds one id per record instead of whole rows.
    """
    columns = columns or [*STAGING_NAMES, *(keep or [])]
    accepted = records.where(~_too_long()).select(F.col("record_id").alias("student_id"), *columns)
    if by_id:
        return accepted.dropDuplicates(["student_id"])
    return _without_copies(accepted, records)


def _without_copies(accepted: DataFrame, records: DataFrame) -> DataFrame:
    """The distinct rows of ``accepted``, which holds rows of ``records``.

    Hashing whole rows takes memory and shuffle for every one of them, so only
    those whose id is not unique among ``records`` are hashed.
    """
    tasks = task_count(records)
    ids = records.select("record_id").repartition(tasks, "record_id").groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
    again = ids.where((F.col("n") > 1) | F.col("record_id").isNull()).select("record_id")
    again = materialize(again, new_run_dir(records.sparkSession, "repeated_ids"))
    if again.isEmpty():
        return accepted
    if not fits_broadcast(again, MAX_REPEATED_IDS):
        return accepted.repartition(tasks, "student_id").distinct()
    same_id = F.col("student_id") == F.col("record_id")
    once = accepted.where(F.col("student_id").isNotNull()).join(F.broadcast(again), same_id, "left_anti")
    repeated = accepted.join(F.broadcast(again), same_id, "left").where(F.col("record_id").isNotNull() | F.col("student_id").isNull())
    return once.unionByName(repeated.drop("record_id").distinct())


def staging_table(records: DataFrame) -> DataFrame:
    """The staging table: ``student_id`` and the 20 staging columns."""
    return stage_records(records).select("student_id", *STAGING_NAMES)


def quarantine(records: DataFrame) -> DataFrame:
    """One row per record and text column whose value exceeds the column width."""
    offending = F.array(
        *[
            F.when(
                over_width(name, width),
                F.struct(F.lit(name).alias("column_name"), F.char_length(name).alias("value_length")),
            )
            for name, width in TEXT_WIDTHS.items()
        ]
    )
    return (
        records.where(_too_long())
        .select("record_id", F.explode(F.filter(offending, lambda x: x.isNotNull())).alias("v"))
        .select("record_id", "v.column_name", F.col("v.value_length").cast("int").alias("value_length"))
        .dropDuplicates(["record_id", "column_name"])
    )


def repeated_deliveries(records: DataFrame) -> DataFrame:
    """Record ids delivered more than once, with their number of copies."""
    return (
        records.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def label_inventory(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every raw value of each text column with its record count and the
    lower-cased, space-trimmed form the cleaning rules compare."""
    columns = columns or TEXT_COLUMNS
    one_per_record = records.select("record_id", *columns).dropDuplicates(["record_id"])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
    )
    return (
        one_per_record.select(F.explode(pairs).alias("p"))
        .groupBy("p.column_name", "p.raw_value")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("normalized", normalized_label("raw_value"))
    )
