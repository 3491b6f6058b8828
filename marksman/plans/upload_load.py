"""Load delivered upload files into stored tables, and report on them.

``load_uploads`` takes the lines of one delivery and adds its new files to

* ``factor_rows`` and ``course_rows`` - accepted lines, typed,
* ``rejected_lines`` - lines set aside, with file, line number and reason,
* ``staging`` - factors rows that fit the typed staging table,
* ``staging_quarantine`` - those that do not, with the reason,
* ``files`` - one row per file that accounts for each of its lines.

A file is loaded once: files in ``files`` are passed over, and a delivery that
stopped half way counts as not loaded, so its rerun loads it.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.operators.scale import broadcast_if_small, materialize, new_run_dir
from marksman.operators.versions import commit, next_step, read_table
from marksman.plans import warehouse
from marksman.plans.exploration import staging_rows_from_factors
from marksman.plans.reports import report_rows
from marksman.sources import uploads

_COUNTS = ["lines", "blank_lines", "accepted_lines", "rejected_lines", "misfits"]


def _file_counts(parts: dict[str, DataFrame]) -> DataFrame:
    """Rows per file of each part, side by side; 0 where a part has none."""
    marked = [rows.select("file_name", F.lit(name).alias("part")) for name, rows in parts.items()]
    return functools.reduce(DataFrame.unionByName, marked).groupBy("file_name").pivot("part", _COUNTS).count().na.fill(0)


def load_uploads(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Add the files in ``lines`` that ``target`` lacks; returns its ``files`` table."""
    step = next_step(spark, target)
    new = lines.where(F.col("file_name").contains("/factors-") | F.col("file_name").contains("/course-"))
    if (loaded := read_table(spark, target, "files")) is not None:
        new = new.join(broadcast_if_small(loaded.select("file_name")), "file_name", "left_anti")

    def store(name: str, rows: DataFrame) -> DataFrame:
        return materialize(rows, step.folder(target, name))

    factors = uploads.parse_factor_lines(new).stored(step.folder(target, "judged_factors"))
    courses = uploads.parse_course_lines(new).stored(step.folder(target, "judged_courses"))
    factor_rows, course_rows = store("factor_rows", factors.rows), store("course_rows", courses.rows)
    rejected = store("rejected_lines", factors.rejected.unionByName(courses.rejected))
    fitting, misfits = staging_rows_from_factors(factor_rows)
    store("staging", fitting)

    counts = _file_counts({
        "lines": new,
        "blank_lines": new.where((F.col("line_no") > 1) & uploads.is_blank("line")),
        "accepted_lines": factor_rows.select("file_name").unionByName(course_rows.select("file_name")),
        "rejected_lines": rejected,
        "misfits": store("staging_quarantine", misfits),
    })
    is_factors = F.col("file_name").contains("/factors-")
    store("files", counts.select(
        "file_name",
        F.when(is_factors, "factors").otherwise(uploads.course_of("file_name")).alias("kind"),
        *_COUNTS[:-1],
        F.when(is_factors, F.col("accepted_lines") - F.col("misfits")).alias("staged_rows"),
    ))
    commit(spark, target, step)
    return read_table(spark, target, "files")


def _upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/upload_lines.parquet")


def upload_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the folder's uploads into fresh tables; one row per file with what became of its lines."""
    return load_uploads(spark, _upload_lines(spark, tables_dir), new_run_dir(spark, "upload_load"))


def staging_from_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after loading the folder's uploads; rows that do not fit are stored with their reason."""
    target = new_run_dir(spark, "upload_staging")
    load_uploads(spark, _upload_lines(spark, tables_dir), target)
    return read_table(spark, target, "staging")


def warehouse_reports_from_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse job from uploaded factors files to its stored reports."""
    target = new_run_dir(spark, "uploaded_warehouse")
    load_uploads(spark, _upload_lines(spark, tables_dir), f"{target}/uploads")
    run = warehouse.WarehouseRun(spark, staged=read_table(spark, f"{target}/uploads", "staging"))
    warehouse.publish(run, f"{target}/warehouse")
    return materialize(report_rows(warehouse.published_tables(spark, f"{target}/warehouse")), f"{target}/reports")
