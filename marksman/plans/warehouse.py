"""Warehouse job: stage, clean, model, validate and report on student records.

Stages, in order:

1. **Stage** - conform delivered records to the typed staging table, set
   over-long text aside, count each ``record_id`` once.
2. **Clean** - fill attendance with 0, lower-case gender, drop exam-score
   outliers (3 population standard deviations), impute means, repair gender
   typos, normalise labels.
3. **Model** - five dimensions (tutoring, teacher, school, resources,
   motivation), the student profile dimension with mean-filled codes, and the
   performance fact with six keys.
4. **Validate** - duplicate members, orphan keys, domain rules, row counts.
5. **Publish** - drop incomplete facts; the reports read the published fact.

The cleaned rows and the dimensions are materialised once per run under the
session's shared folder: the dimensions are read by the fact, the checks and
the reports, and materialising them gives an exact row count before they are
broadcast.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.functions.encode import ordinal_code
from marksman.functions.text import ascii_trim
from marksman.operators import cleaning, modelling, quality, stats
from marksman.operators.scale import fits_broadcast, materialize, new_run_dir, shared_dir, with_positions
from marksman.operators.versions import commit, next_step, read_last
from marksman.sources import records as rec

#: Warehouse codes of the family-income labels.
INCOME_CODES = {"low": 20000, "moderate": 50000, "high": 100000}
#: Warehouse codes of the distance-from-home labels.
DISTANCE_CODES = {"near": 5, "moderate": 10, "far": 20}
#: Whole-value gender typo repairs (matched ignoring case).
GENDER_TYPOS = {"femlae": "Female", "mlae": "Male"}

#: Measures filled with their mean after outlier removal.
IMPUTED = ["hours_studied", "sleep_hours", "previous_scores", "tutoring_sessions"]
#: Labels lower-cased and trimmed in the last cleaning step.
NORMALIZED = [
    "gender",
    "school_type",
    "parental_involvement",
    "access_to_resources",
    "extracurricular_activities",
    "motivation_level",
    "internet_access",
    "teacher_quality",
    "peer_influence",
]

#: Dimensions built from distinct attribute tuples: name, attributes, fact key, table.
DIMENSIONS = [
    ("tutoring", ["tutoring_sessions"], "tutoring_id", "dim_tutoring"),
    ("teacher", ["teacher_quality"], "teacher_id", "dim_teacher"),
    ("school", ["school_type"], "school_id", "dim_school"),
    ("resources", ["access_to_resources", "parental_involvement"], "resource_id", "dim_resources"),
    ("motivation", ["motivation_level"], "motivation_id", "dim_motivation"),
]
PROFILE_ATTRS = ["gender", "family_income", "peer_influence", "learning_disabilities", "distance_from_home"]

MEASURES = ["hours_studied", "attendance", "sleep_hours", "previous_scores", "exam_score"]
FACT_KEYS = ["tutoring_id", "teacher_id", "school_id", "resource_id", "motivation_id", "student_dim_id"]
FACT_COLUMNS = ["student_id", *MEASURES, *FACT_KEYS, *PROFILE_ATTRS]

#: Value rules of the fact validation: columns that must not be negative, and allowed values.
NON_NEGATIVE = [*MEASURES, "tutoring_id", "teacher_id", "school_id", "resource_id", "motivation_id"]
ALLOWED_VALUES = {
    "gender": ["male", "female"],
    "family_income": [20000, 50000, 100000],
    "peer_influence": ["positive", "neutral", "negative", "some"],
    "learning_disabilities": ["yes", "no", "none"],
    "distance_from_home": [5, 10, 20],
}


def records_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/student_records.parquet"


# --------------------------------------------------------------------------- cleaning


def without_outliers(staged: DataFrame) -> DataFrame:
    return cleaning.remove_outliers(staged, "exam_score", k=3.0)


def clean_staging_rows(staged: DataFrame) -> DataFrame:
    """The cleaning steps in the job's order (the order changes results)."""
    df = cleaning.fill_constant(staged, {"attendance": 0})
    df = df.withColumn("gender", F.lower("gender"))
    df = without_outliers(df)
    df = cleaning.impute_mean(df, IMPUTED)
    df = cleaning.fix_values(df, "gender", GENDER_TYPOS)
    df = cleaning.normalize_text(df, NORMALIZED, trim=True)
    return cleaning.normalize_text(df, ["learning_disabilities"], trim=False)


def income_distance_codes(df: DataFrame) -> DataFrame:
    return df.select(
        "student_id",
        ordinal_code("family_income", INCOME_CODES).alias("family_income"),
        ordinal_code("distance_from_home", DISTANCE_CODES).alias("distance_from_home"),
    )


def codes_with_mean_fallback(df: DataFrame) -> DataFrame:
    return cleaning.encode_ordinal_means(df, {"family_income": INCOME_CODES, "distance_from_home": DISTANCE_CODES})


# --------------------------------------------------------------------------- modelling


def profile_groups(cleaned: DataFrame, work_dir: str) -> DataFrame:
    """Distinct student profiles with rounded codes, their number of unrounded
    members and ``student_dim_id`` (smallest member number).

    Members are numbered in ascending order of their rounded profile.
    """
    members = codes_with_mean_fallback(cleaned).select(*PROFILE_ATTRS).distinct().select(
        "gender",
        F.round("family_income", 0).cast("int").alias("family_income"),
        "peer_influence",
        "learning_disabilities",
        F.round("distance_from_home", 0).cast("int").alias("distance_from_home"),
    )
    numbered = with_positions(members, [F.col(c).asc_nulls_first() for c in PROFILE_ATTRS], "number", work_dir)
    return numbered.groupBy(*PROFILE_ATTRS).agg(F.count("*").alias("member_count"), F.min("number").alias("student_dim_id"))


def build_fact(cleaned: DataFrame, members: DataFrame, dim_student: DataFrame) -> DataFrame:
    """One fact row per cleaned row: measures, six keys, copied profile labels."""
    small_members = fits_broadcast(members)
    small_profiles = fits_broadcast(dim_student)
    df = cleaned
    for name, attrs, key, _ in DIMENSIONS:
        dim = modelling.dimension_of(members, name, key, attrs)
        on = [(F.col(a).cast("string"), a) for a in attrs]
        df = modelling.lookup_key(df, dim, on, key, broadcast=small_members)
    profile_on = [
        (F.col("gender"), "gender"),
        (ordinal_code("family_income", INCOME_CODES, trim=False), "family_income"),
        (F.col("peer_influence"), "peer_influence"),
        (F.col("learning_disabilities"), "learning_disabilities"),
        (ordinal_code("distance_from_home", DISTANCE_CODES, trim=False), "distance_from_home"),
    ]
    df = modelling.lookup_key(df, dim_student, profile_on, "student_dim_id", broadcast=small_profiles)
    return df.select(
        "student_id",
        *MEASURES,
        *FACT_KEYS,
        F.coalesce(ascii_trim("gender"), F.lit("")).alias("gender"),
        ordinal_code("family_income", INCOME_CODES).alias("family_income"),
        F.coalesce(ascii_trim("peer_influence"), F.lit("")).alias("peer_influence"),
        F.coalesce(ascii_trim("learning_disabilities"), F.lit("")).alias("learning_disabilities"),
        ordinal_code("distance_from_home", DISTANCE_CODES).alias("distance_from_home"),
    )


def publishable(fact: DataFrame) -> DataFrame:
    """Fact rows complete in every column but ``student_dim_id``."""
    return cleaning.drop_incomplete(fact, [c for c in FACT_COLUMNS if c != "student_dim_id"])


class WarehouseRun:
    """The stages of one warehouse run over one records table, or over rows ``staged`` elsewhere.

    Intermediate results that several later stages read are materialised once
    in ``work_dir`` (by default a fresh folder under the session's shared
    folder).
    """

    def __init__(self, spark: SparkSession, source: str = "", work_dir: str | None = None, staged: DataFrame | None = None):
        self.spark = spark
        self.source = source
        self.work_dir = work_dir or new_run_dir(spark, "warehouse")
        if staged is not None:
            self.staged = staged

    @cached_property
    def records(self) -> DataFrame:
        return rec.read_records(self.spark, self.source)

    @cached_property
    def staged(self) -> DataFrame:
        """Staging rows plus their ``school_code``."""
        return rec.stage_records(self.records, keep=["school_code"])

    @cached_property
    def staged_stored(self) -> DataFrame:
        """The staging rows written once: cleaning reads them three times, two of these for a few columns."""
        return materialize(self.staged, f"{self.work_dir}/staged")

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_staging_rows(self.staged_stored)

    @cached_property
    def cleaned_stored(self) -> DataFrame:
        return materialize(self.cleaned, f"{self.work_dir}/cleaned")

    @cached_property
    def members(self) -> DataFrame:
        dims = [(name, attrs) for name, attrs, _, _ in DIMENSIONS]
        return materialize(modelling.build_dimensions(self.cleaned_stored, dims), f"{self.work_dir}/members")

    @cached_property
    def profiles(self) -> DataFrame:
        return materialize(profile_groups(self.cleaned_stored, f"{self.work_dir}/profile_members"), f"{self.work_dir}/profiles")

    @cached_property
    def dim_student(self) -> DataFrame:
        return self.profiles.select("student_dim_id", *PROFILE_ATTRS)

    def dimension(self, name: str) -> DataFrame:
        for dim_name, attrs, key, _ in DIMENSIONS:
            if dim_name == name:
                return modelling.dimension_of(self.members, name, key, attrs)
        raise KeyError(name)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.cleaned_stored, self.members, self.dim_student)

    @cached_property
    def published(self) -> DataFrame:
        return publishable(self.fact)

    @cached_property
    def published_rows(self) -> DataFrame:
        """The published fact with the attributes its keys stand for instead of the keys.

        Dimensions hold every tuple of the cleaned rows without nulls, so a key
        is null exactly when one of its attributes is; reports that need no key
        value need no lookup.
        """
        attributes = [a for _, attrs, _, _ in DIMENSIONS for a in attrs]
        labels = [F.coalesce(ascii_trim(c), F.lit("")).alias(c) for c in ("gender", "peer_influence", "learning_disabilities")]
        codes = [
            ordinal_code("family_income", INCOME_CODES).alias("family_income"),
            ordinal_code("distance_from_home", DISTANCE_CODES).alias("distance_from_home"),
        ]
        return cleaning.drop_incomplete(self.cleaned.select("student_id", *MEASURES, *attributes, *labels, *codes))

    def school_members(self) -> DataFrame:
        return self.members.where(F.col("dimension") == "school").select(
            F.col("dim_key").alias("school_id"), F.col("attr1").alias("school_type")
        )

    # checks -------------------------------------------------------------------

    def duplicate_members(self) -> DataFrame:
        dims = quality.duplicate_keys(self.members, ["dimension", "attr1", "attr2"]).select(
            "dimension",
            F.when(F.col("dimension") == "resources", F.array("attr1", "attr2"))
            .otherwise(F.array("attr1"))
            .alias("tuple"),
            "member_count",
        )
        student = self.profiles.where(F.col("member_count") > 1).select(
            F.lit("student").alias("dimension"),
            F.array(*[F.col(c).cast("string") for c in PROFILE_ATTRS]).alias("tuple"),
            F.col("member_count").cast("bigint").alias("member_count"),
        )
        return dims.unionByName(student)

    def orphans(self) -> DataFrame:
        keys = {"student_dim_id": self.dim_student.select("student_dim_id")}
        for name, _, key, _ in DIMENSIONS:
            keys[key] = self.members.where(F.col("dimension") == name).select("dim_key")
        fact = materialize(self.fact.select("student_id", *FACT_KEYS), f"{self.work_dir}/fact_keys")
        return quality.orphan_keys(fact, keys, "student_id")

    def violations(self) -> DataFrame:
        return quality.domain_violations(self.fact, NON_NEGATIVE, ALLOWED_VALUES)

    def table_counts(self, fact: DataFrame) -> DataFrame:
        tables = {"dim_student": self.dim_student}
        for name, _, _, table in DIMENSIONS:
            tables[table] = self.members.where(F.col("dimension") == name)
        tables["fact_student_performance"] = fact
        return quality.row_counts(tables)


# --------------------------------------------------------------------------- job


PUBLISHED = ["dim_student", *[table for *_, table in DIMENSIONS], "fact_student_performance"]


def published_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The dimensions and the fact of the last complete build at ``target``."""
    return {table: read_last(spark, target, table) for table in PUBLISHED}


def publish(run: WarehouseRun, target: str, quarantine: DataFrame | None = None) -> DataFrame:
    """Write a run's tables and validation results to ``target`` as one new build.

    The validation results are taken before incomplete facts are dropped.
    Readers see the earlier build until every table of the new one is written.
    Returns ``(table_name, row_count)`` of the published tables.
    """
    target = target.rstrip("/")
    step = next_step(run.spark, target)
    fact = materialize(run.fact, f"{run.work_dir}/student_fact")
    keys = {key: run.members.where(F.col("dimension") == name).select("dim_key") for name, _, key, _ in DIMENSIONS}
    tables = {
        "staging": run.staged_stored.select("student_id", *rec.STAGING_NAMES),
        "dim_student": run.dim_student,
        **{table: run.dimension(name) for name, _, _, table in DIMENSIONS},
        "check_duplicate_members": run.duplicate_members(),
        "check_orphan_keys": quality.orphan_keys(
            fact, {"student_dim_id": run.dim_student.select("student_dim_id"), **keys}, "student_id"
        ),
        "check_domain_violations": quality.domain_violations(fact, NON_NEGATIVE, ALLOWED_VALUES),
        "check_row_counts": run.table_counts(fact),
        "fact_student_performance": publishable(fact),
    }
    if quarantine is not None:
        tables["staging_quarantine"] = quarantine
    for name, rows in tables.items():
        rows.write.parquet(step.folder(target, name))
    commit(run.spark, target, step)
    return quality.row_counts(published_tables(run.spark, target))


def run_warehouse_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build the warehouse from the records at ``source`` and publish it in ``target``."""
    run = WarehouseRun(spark, source)
    return publish(run, target, rec.quarantine(run.records))


# --------------------------------------------------------------------------- reports


def load_staging(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace the ``staging`` table at ``target`` and its ``staging_quarantine`` by the records at ``source``.

    Readers see the earlier contents until both tables are whole.  Returns the new staging table.
    """
    step = next_step(spark, target)
    records = rec.read_records(spark, source)
    materialize(rec.quarantine(records), step.folder(target, "staging_quarantine"))
    materialize(rec.staging_table(records), step.folder(target, "staging"))
    commit(spark, target, step)
    return read_last(spark, target, "staging")


def staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows, one per accepted record, stored beside the quarantine."""
    return load_staging(spark, records_path(tables_dir), new_run_dir(spark, "staging_load"))


def staging_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose text does not fit the staging widths, per offending column."""
    return rec.quarantine(rec.read_records(spark, records_path(tables_dir)))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids delivered more than once."""
    return rec.repeated_deliveries(spark.read.parquet(records_path(tables_dir)))


def raw_label_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw labels per text column with frequency and normalised form."""
    return rec.label_inventory(rec.read_records(spark, records_path(tables_dir)))


def staged_columns(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Some columns of the staging rows, written once, for statistics that read them more than once."""
    accepted = rec.stage_records(rec.read_records(spark, records_path(tables_dir)), columns=columns)
    return materialize(accepted, new_run_dir(spark, "staged_columns"))


def remove_exam_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows left after the 3-sigma exam-score delete."""
    return without_outliers(staged_columns(spark, tables_dir, ["exam_score"]))


def impute_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of the surviving rows with attendance 0-filled and means imputed."""
    staged = staged_columns(spark, tables_dir, ["exam_score", "attendance", *IMPUTED])
    df = cleaning.fill_constant(without_outliers(staged), {"attendance": 0})
    df = cleaning.impute_mean(df, IMPUTED)
    return df.select("student_id", "hours_studied", "attendance", "sleep_hours", "previous_scores", "tutoring_sessions")


def clean_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned staging rows."""
    run = WarehouseRun(spark, records_path(tables_dir))
    return run.cleaned.select("student_id", *rec.STAGING_NAMES)


def encode_income_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and distance codes of the cleaned rows; unknown labels null."""
    return income_distance_codes(WarehouseRun(spark, records_path(tables_dir)).cleaned)


def encode_with_mean_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and distance codes with unknown labels set to the mean code."""
    coded = codes_with_mean_fallback(WarehouseRun(spark, records_path(tables_dir)).cleaned)
    return coded.select("student_id", "family_income", "distance_from_home")


def dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the five attribute dimensions with surrogate keys."""
    return WarehouseRun(spark, records_path(tables_dir)).members


def student_profile_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dim_student`` after keeping the lowest key of merged profiles."""
    return WarehouseRun(spark, records_path(tables_dir)).dim_student


def dimension_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute tuples held by several members of a dimension as first built."""
    return WarehouseRun(spark, records_path(tables_dir)).duplicate_members()


def student_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The performance fact before incomplete rows are dropped."""
    return WarehouseRun(spark, records_path(tables_dir)).fact


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose key is null or matches no dimension member, per key."""
    return WarehouseRun(spark, records_path(tables_dir)).orphans()


def fact_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows breaking any of the fifteen value rules."""
    return WarehouseRun(spark, records_path(tables_dir)).violations()


def warehouse_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the six dimensions and of the fact before the incomplete-row drop."""
    run = WarehouseRun(spark, records_path(tables_dir))
    return run.table_counts(run.fact)


def drop_incomplete_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact: fact rows complete in all columns but ``student_dim_id``."""
    return WarehouseRun(spark, records_path(tables_dir)).published


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job, publishing into the session's shared folder, and
    return the published tables' row counts."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    target = f"{shared_dir(spark)}/marksman/published/{digest}"
    return run_warehouse_job(spark, records_path(tables_dir), target)


def mean_exam_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean exam score of the published fact."""
    fact = WarehouseRun(spark, records_path(tables_dir)).published_rows
    return stats.mean_value(fact, "exam_score", "average_exam_score")


def mean_exam_score_high_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean exam score of published facts with income code 100000."""
    fact = WarehouseRun(spark, records_path(tables_dir)).published_rows
    return stats.mean_value(fact.where(F.col("family_income") == 100000), "exam_score", "average_exam_score")


def exam_score_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population variance of the published exam scores."""
    fact = WarehouseRun(spark, records_path(tables_dir)).published_rows
    return stats.population_variance(fact, "exam_score", "variance_exam_score")


def mean_score_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean exam score per exact gender value."""
    fact = WarehouseRun(spark, records_path(tables_dir)).published_rows
    return stats.group_mean(fact, ["gender"], "exam_score", "average_exam_score")


def mean_score_by_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean exam score per income code."""
    fact = WarehouseRun(spark, records_path(tables_dir)).published_rows
    return stats.group_mean(fact, ["family_income"], "exam_score", "average_exam_score")


def mean_score_by_school_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean exam score per school type through the school dimension."""
    run = WarehouseRun(spark, records_path(tables_dir))
    return stats.group_mean(run.published_rows, ["school_type"], "exam_score", "average_exam_score")


def gender_school_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published facts per gender and school type."""
    run = WarehouseRun(spark, records_path(tables_dir))
    return run.published_rows.groupBy("gender", "school_type").agg(F.count(F.lit(1)).alias("n"))


def gender_involvement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published facts per gender and parental involvement, sorted."""
    run = WarehouseRun(spark, records_path(tables_dir))
    return stats.crosstab(run.published_rows, ["gender", "parental_involvement"])


def median_score_by_school_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower median exam score for every school member, null without facts."""
    run = WarehouseRun(spark, records_path(tables_dir))
    per_school = run.published.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("n"), stats.lower_median("exam_score").alias("m")
    )
    return run.school_members().join(per_school, "school_id", "left").select(
        "school_type",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("m").cast("decimal(5,2)").alias("median_exam_score"),
    )


def measure_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each value of four measures of the published fact."""
    fact = WarehouseRun(spark, records_path(tables_dir)).published_rows
    return stats.frequency_table(fact, ["hours_studied", "sleep_hours", "attendance", "previous_scores"], "decimal(5,2)")


def school_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam statistics per school code over the cleaned rows.

    All statistics are mergeable aggregates (the lower median keeps one
    counter per distinct score), so the school holding a large share of the
    rows is reduced map-side like any other.
    """
    cleaned = WarehouseRun(spark, records_path(tables_dir)).cleaned
    score = F.col("exam_score")
    return (
        cleaned.where(F.col("school_code").isNotNull())
        .groupBy("school_code")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(score).alias("scored"),
            F.avg(score.cast("double")).alias("mean_exam_score"),
            F.stddev_pop(score.cast("double")).alias("stddev_exam_score"),
            stats.lower_median("exam_score").cast("decimal(5,2)").alias("median_exam_score"),
        )
    )


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate exam-score quartiles per school type of the published fact."""
    run = WarehouseRun(spark, records_path(tables_dir))
    return stats.approx_group_quantiles(
        run.published_rows, ["school_type"], "exam_score", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    )


def approx_school_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of staged exam scores per school code."""
    staged = staged_columns(spark, tables_dir, ["school_code", "exam_score"])
    scored = staged.where(F.col("school_code").isNotNull() & F.col("exam_score").isNotNull())
    return stats.approx_group_quantiles(scored, ["school_code"], "exam_score", [0.5, 0.9], ["q50", "q90"])
