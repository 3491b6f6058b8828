"""Exploration job: profile uploaded factors files, keep complete rows, and
compute the statistics and chart tables of the exploratory report.

Order matters: the profiles (shape, types, missing values, numeric summary,
raw maximum score) describe every parsed row; everything after the
incomplete-row drop sees complete rows only.  Text comparisons are exact
(case and spaces matter), standard deviations are sample ones and quartiles
interpolate linearly, as in the report this job reproduces.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.operators import charts, cleaning, quality, stats
from marksman.operators.scale import materialize, new_run_dir, with_positions
from marksman.operators.versions import commit, next_step
from marksman.sources import records as rec
from marksman.sources import uploads
from marksman.sources.uploads import FACTOR_COLUMNS

DATA_COLUMNS = [name for name, _ in FACTOR_COLUMNS]
NUMERIC_FACTORS = [name for name, kind in FACTOR_COLUMNS if kind == "double"]
#: Numeric columns of the exploration frame: the numeric factors and the derived average.
FRAME_NUMERIC = [*NUMERIC_FACTORS, "average_score"]

#: Score band edges (right-closed) and labels: previous scores in lower case, exam scores capitalised.
BAND_EDGES = [0, 50, 75, 101]
PREVIOUS_BANDS = ["low", "medium", "high"]
EXAM_BANDS = ["Low", "Medium", "High"]
OUT_OF_RANGE = "Out of Range"

#: Study-hour histogram edges; bins are [a, b) and the last is closed.
STUDY_HOUR_EDGES = [0, 6, 11, 16, 21, 26, 31, 36, 41, 46]

#: Cohorts by exact gender label.
COHORTS = ["Male", "Female"]
#: (x, hue) pairs of the count plots drawn for each cohort.
COUNTPLOT_PAIRS = [
    ("family_income", "school_type"),
    ("motivation_level", "parental_involvement"),
    ("family_income", "learning_disabilities"),
    ("teacher_quality", "school_type"),
    ("peer_influence", "motivation_level"),
    ("hours_studied", "school_type"),
    ("internet_access", "school_type"),
    ("tutoring_sessions", "school_type"),
]
#: (cohort, column) of the pie charts; cohort 'all' is every complete row.
PIE_CHARTS = [
    ("all", "score_category"),
    ("all", "exam_score_category"),
    ("all", "school_type"),
    ("Male", "family_income"),
    ("Male", "internet_access"),
    ("Female", "family_income"),
    ("Female", "teacher_quality"),
    ("Female", "internet_access"),
]
#: Regressors of the exam-score linear model.
FIT_TERMS = ["hours_studied", "attendance", "sleep_hours", "previous_scores", "tutoring_sessions", "physical_activity"]


def _upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/upload_lines.parquet")


def parsed_factors(spark: SparkSession, tables_dir: str) -> uploads.Parsed:
    return uploads.parse_factor_lines(_upload_lines(spark, tables_dir))


def factor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed factors rows, written once under the shared folder and read back.

    Every statistic of the job reads these rows; reading the written table
    keeps the parsing expressions out of the statistics' plans.
    """
    rows = parsed_factors(spark, tables_dir).rows
    return materialize(rows, f"{new_run_dir(spark, 'exploration')}/factor_rows")


def with_derived(df: DataFrame) -> DataFrame:
    """Add ``average_score`` and both score bands."""
    df = cleaning.row_mean(df, ["previous_scores", "exam_score"], "average_score")
    df = cleaning.band_scores(df, "previous_scores", "score_category", BAND_EDGES, PREVIOUS_BANDS, OUT_OF_RANGE)
    return cleaning.band_scores(df, "exam_score", "exam_score_category", BAND_EDGES, EXAM_BANDS, OUT_OF_RANGE)


def complete_rows(rows: DataFrame) -> DataFrame:
    """Parsed rows without a null in any data column, with the derived columns."""
    return with_derived(cleaning.drop_incomplete(rows, DATA_COLUMNS)).drop("file_name")


def _over_parsed_rows(statistic: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``statistic`` take a folder of tables; its ``of`` takes the parsed rows themselves."""

    @functools.wraps(statistic)
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        return statistic(factor_rows(spark, tables_dir))

    query.of = statistic
    return query


def _over_complete_rows(*columns: str) -> Callable[..., Callable[..., DataFrame]]:
    """Let a statistic of the complete rows' ``columns`` take a folder of tables.

    Only these columns are written.  Its ``of`` takes the complete rows themselves.
    """

    def wrap(statistic: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(statistic)
        def query(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
            rows = complete_rows(parsed_factors(spark, tables_dir).rows).select(*columns)
            return statistic(materialize(rows, f"{new_run_dir(spark, 'exploration')}/complete_rows"), **options)

        query.of = statistic
        return query

    return wrap


# --------------------------------------------------------------------------- ingest


def ingest(parsed: uploads.Parsed, target: str) -> DataFrame:
    """Store accepted lines in ``target``/rows and those set aside in ``target``/quarantine, from one parse."""
    judged = parsed.stored(f"{target}/judged")
    materialize(judged.rejected, f"{target}/quarantine")
    return materialize(judged.rows, f"{target}/rows")


def score_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the uploaded factors files, stored beside the lines that were set aside."""
    return ingest(parsed_factors(spark, tables_dir), new_run_dir(spark, "factors_ingest"))


def course_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the uploaded course files, stored beside the lines that were set aside."""
    return ingest(uploads.parse_course_lines(_upload_lines(spark, tables_dir)), new_run_dir(spark, "course_ingest"))


def upload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the uploaded factors and course files that were set aside, with
    the file kind, file name, line number and the reason.  Together with the
    accepted rows they cover every non-blank data line exactly once."""
    lines = _upload_lines(spark, tables_dir)
    factors = uploads.parse_factor_lines(lines).rejected.withColumn("file_kind", F.lit("factors"))
    courses = uploads.parse_course_lines(lines).rejected.withColumn("file_kind", F.lit("course"))
    return factors.unionByName(courses).select("line_id", "file_kind", "file_name", "line_no", "reason")


def staging_rows_from_factors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conform parsed factors rows to the staging table: (accepted, rejected).

    A decimal(5,2) value must have at most two decimals and lie within
    +/-999.99; tutoring sessions must be a whole number in int range; text
    must fit the staging widths.
    """
    renamed = rows.withColumnRenamed("physical_activity", "physical_activity_hw")
    checks = []
    for name, kind in rec.STAGING_COLUMNS:
        c = F.col(name)
        if kind.startswith("decimal"):
            exact = c.try_cast("decimal(38,18)")  # null if the number is too large
            ok = c.isNull() | F.coalesce((exact == F.round(exact, 2)) & (F.abs(exact) <= F.lit(999.99)), F.lit(False))
        elif kind == "int":
            ok = c.isNull() | ((c == F.floor(c)) & c.between(-(2**31), 2**31 - 1))
        else:
            ok = c.isNull() | (F.char_length(c) <= rec.TEXT_WIDTHS[name])
        checks.append(F.when(~ok, F.lit(f"does_not_fit:{name}")))
    reason = F.coalesce(*checks)
    judged = renamed.withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("student_id"), *[F.col(n).try_cast(k).alias(n) for n, k in rec.STAGING_COLUMNS]
    )
    rejected = judged.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")
    return accepted, rejected


# --------------------------------------------------------------------------- profiles (all parsed rows)


@_over_parsed_rows
def table_info_profile(rows: DataFrame) -> DataFrame:
    """Shape, types and non-null counts of the parsed factors rows."""
    return quality.table_info(rows, DATA_COLUMNS)


@_over_parsed_rows
def numeric_describe(rows: DataFrame) -> DataFrame:
    """Numeric summary with exact interpolated quartiles."""
    return quality.describe_numeric(rows, NUMERIC_FACTORS)


@_over_parsed_rows
def approx_describe(rows: DataFrame) -> DataFrame:
    """Numeric summary with approximate quartiles (bounded memory)."""
    return quality.describe_numeric(rows, NUMERIC_FACTORS, approx_accuracy=10_000)


@_over_parsed_rows
def null_counts_before_after(rows: DataFrame) -> DataFrame:
    """Null count per data column over all parsed rows and over the complete rows.

    One aggregate: a row counts "after" only when every data column is present.
    """
    complete = F.lit(True)
    for c in DATA_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    wide = rows.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__b") for c in DATA_COLUMNS],
        *[F.count_if(F.col(c).isNull() & complete).alias(f"{c}__a") for c in DATA_COLUMNS],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__b").cast("bigint").alias("nulls_before"),
                F.col(f"{c}__a").cast("bigint").alias("nulls_after"),
            )
            for c in DATA_COLUMNS
        ]
    )
    return wide.select(F.explode(cells).alias("c")).select("c.*")


def average_score_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row mean of previous and exam score, skipping a missing one."""
    rows = parsed_factors(spark, tables_dir).rows
    return cleaning.row_mean(rows, ["previous_scores", "exam_score"], "average_score").select("line_id", "average_score")


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-score and exam-score bands of every parsed row."""
    return with_derived(parsed_factors(spark, tables_dir).rows).select("line_id", "score_category", "exam_score_category")


def numeric_columns_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind (numeric or categorical) of each column of the exploration frame."""
    frame = cleaning.row_mean(parsed_factors(spark, tables_dir).rows, ["previous_scores", "exam_score"], "average_score")
    frame = frame.select(*DATA_COLUMNS, "average_score")
    return spark.createDataFrame(cleaning.column_kinds(frame), "column_name string, position int, kind string")


# --------------------------------------------------------------------------- complete rows


@_over_parsed_rows
def score_summary(rows: DataFrame) -> DataFrame:
    """Averages and extremes of the complete rows, and the raw maximum score."""
    raw_max = rows.agg(F.max("exam_score")).scalar()
    complete = cleaning.drop_incomplete(rows, DATA_COLUMNS)
    return complete.agg(
        F.avg("previous_scores").alias("average_previous_score"),
        F.avg("exam_score").alias("average_exam_score"),
        F.max("exam_score").alias("highest_exam_score"),
        F.min("exam_score").alias("lowest_exam_score"),
    ).withColumn("highest_raw_exam_score", raw_max)


@_over_complete_rows("gender", "family_income", "extracurricular_activities", "exam_score")
def notebook_group_means(df: DataFrame) -> DataFrame:
    """Mean exam score per gender, income and extracurricular value."""
    groups = F.array(
        *[F.struct(F.lit(c).alias("group_column"), F.col(c).alias("group_value")) for c in
          ["gender", "family_income", "extracurricular_activities"]]
    )
    return (
        df.select(F.explode(groups).alias("g"), "exam_score")
        .groupBy("g.group_column", "g.group_value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("exam_score").alias("mean_exam_score"))
    )


@_over_complete_rows("line_id", "gender")
def gender_cohort(df: DataFrame) -> DataFrame:
    """Members of the exact 'Male' and 'Female' cohorts."""
    return df.where(F.col("gender").isin(COHORTS)).select("line_id", F.col("gender").alias("cohort"))


@_over_complete_rows("line_id", "previous_scores", "exam_score", "average_score")
def table_preview(df: DataFrame) -> DataFrame:
    """First five complete rows by line id (a top-k, not a full sort)."""
    return df.orderBy("line_id").limit(5).select("line_id", "previous_scores", "exam_score", "average_score")


@_over_complete_rows("previous_scores", "hours_studied", "sleep_hours", "exam_score")
def pair_correlations(df: DataFrame) -> DataFrame:
    """Pearson r of exam score with previous scores, study and sleep hours."""
    xs = ["previous_scores", "hours_studied", "sleep_hours"]
    from marksman.functions.numeric import pearson

    wide = df.agg(*[pearson(x, "exam_score").alias(x) for x in xs])
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(x).alias("column_name"), F.col(x).alias("r")) for x in xs])).alias("p")
    ).select("p.*")


@_over_complete_rows(*FRAME_NUMERIC)
def correlation_matrix(df: DataFrame) -> DataFrame:
    """Pearson matrix of the frame's numeric columns."""
    return stats.correlation_matrix(df, FRAME_NUMERIC)


@_over_complete_rows(*FRAME_NUMERIC)
def exam_score_correlation_ranking(df: DataFrame) -> DataFrame:
    """Numeric columns ranked by correlation with exam score."""
    return stats.rank_correlations(df, FRAME_NUMERIC, "exam_score")


@_over_complete_rows("score_category", "exam_score_category", "school_type")
def band_counts(df: DataFrame) -> DataFrame:
    """Head counts per band and per school type."""
    return stats.value_counts(df, ["score_category", "exam_score_category", "school_type"])


@_over_complete_rows("gender", *dict.fromkeys(column for _, column in PIE_CHARTS))
def value_shares(df: DataFrame) -> DataFrame:
    """Percentages behind the pie charts."""
    return stats.value_shares(df, PIE_CHARTS, cohort_col="gender")


@_over_complete_rows("exam_score", *FIT_TERMS)
def exam_score_linear_fit(df: DataFrame) -> DataFrame:
    """Least-squares coefficients of exam score on the numeric study factors."""
    terms, coefs = stats.linear_fit(df, "exam_score", FIT_TERMS)
    return df.sparkSession.createDataFrame(list(zip(terms, coefs)), "term string, coefficient double")


@_over_complete_rows("gender", *dict.fromkeys(column for pair in COUNTPLOT_PAIRS for column in pair))
def cohort_countplots(df: DataFrame) -> DataFrame:
    """Two-way counts of the count plots within each gender cohort."""
    return charts.cohort_crosstabs(df, "gender", COHORTS, COUNTPLOT_PAIRS)


@_over_complete_rows("exam_score")
def exam_score_histogram(df: DataFrame) -> DataFrame:
    """One hundred equal-width exam-score bins."""
    return charts.histogram_equal_width(df, "exam_score", bins=100)


@_over_complete_rows("exam_score")
def exam_score_density(df: DataFrame) -> DataFrame:
    """Gaussian kernel density of exam scores on 200 points."""
    return charts.kernel_density(df, "exam_score", points=200, cut=3.0)


@_over_complete_rows("hours_studied")
def study_hours_histogram(df: DataFrame) -> DataFrame:
    """Study-hour counts on the fixed edges."""
    return charts.histogram_edges(df, "hours_studied", STUDY_HOUR_EDGES)


@_over_complete_rows(*FRAME_NUMERIC)
def box_plot_stats(df: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts per numeric column."""
    return charts.box_stats(df, FRAME_NUMERIC)


@_over_complete_rows("hours_studied", "sleep_hours", "exam_score")
def scatter_points(df: DataFrame) -> DataFrame:
    """Study and sleep hours against exam score, with multiplicity."""
    return charts.scatter_points(df, ["hours_studied", "sleep_hours"], "exam_score")


@_over_complete_rows("hours_studied", "sleep_hours", "exam_score")
def scatter_plot_grid(df: DataFrame) -> DataFrame:
    """Study and sleep hours against exam score on a grid of 100 by 100 cells, for any number of points."""
    return charts.scatter_grid(df, ["hours_studied", "sleep_hours"], "exam_score")


@_over_complete_rows("line_id", "exam_score")
def index_profile(df: DataFrame, bucket: int = 1000) -> DataFrame:
    """Exam score per block of ``bucket`` consecutive complete rows."""
    work = new_run_dir(df.sparkSession, "index_profile")
    positioned = with_positions(df, [F.col("line_id")], "position", f"{work}/tagged")
    return charts.index_profile(positioned, "position", "exam_score", bucket)


@_over_complete_rows("tutoring_sessions", "hours_studied")
def tutoring_hours_bars(df: DataFrame) -> DataFrame:
    """Mean study hours per number of tutoring sessions."""
    return charts.bar_values(df, "tutoring_sessions", "hours_studied", "mean_hours_studied")


# --------------------------------------------------------------------------- the whole job

#: Results over every parsed row, and over the complete rows, that the job stores under their names.
PROFILES = [table_info_profile, numeric_describe, null_counts_before_after, score_summary]
STATISTICS = [
    notebook_group_means, gender_cohort, pair_correlations, correlation_matrix, exam_score_correlation_ranking,
    band_counts, value_shares, exam_score_linear_fit, cohort_countplots, exam_score_histogram, exam_score_density,
    study_hours_histogram, box_plot_stats, scatter_points, scatter_plot_grid, index_profile, tutoring_hours_bars,
]


def run_exploration_job(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Parse uploaded ``lines`` once and store rows, rejected lines, profiles,
    statistics and chart tables in ``target``; returns the complete rows.

    A rerun stores a new set, which ``versions.read_last`` reads once it is whole.
    """
    step = next_step(spark, target)

    def store(name: str, rows: DataFrame) -> DataFrame:
        return materialize(rows, step.folder(target, name))

    parsed = uploads.parse_factor_lines(lines).stored(step.folder(target, "judged_lines"))
    store("rejected_lines", parsed.rejected)
    rows = store("factor_rows", parsed.rows)
    for profile in PROFILES:
        store(profile.__name__, profile.of(rows))
    complete = store("complete_rows", complete_rows(rows))
    for statistic in STATISTICS:
        store(statistic.__name__, statistic.of(complete))
    commit(spark, target, step)
    return complete


def exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the folder's uploads: complete rows with average score and bands."""
    return run_exploration_job(spark, _upload_lines(spark, tables_dir), new_run_dir(spark, "exploration_report"))
