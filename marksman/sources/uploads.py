"""Parsing uploaded delimited files that arrive as raw lines.

``upload_lines`` holds one row per line of every uploaded file.  Each file is
read by its own header (line 1): data lines are joined to their file's header
and every target column is picked by header name, so files that order their
columns differently, or add columns, parse alike.  All parsing is built-in
string expressions; malformed lines go to a quarantine frame with a reason.

Scale: a file may be huge, so lines are never grouped per file; the header
table (one row per file) is broadcast after a row-count check, and otherwise
joined by shuffle, where adaptive execution splits a hot file's partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksman.functions.text import strip_enclosing_quotes
from marksman.operators.scale import broadcast_if_small, materialize, new_run_dir

#: Missing-value tokens of the exploration job's CSV reader (compared after trimming spaces).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA"]

#: Columns of the factors files: lower-cased header name and parsed type, in header order.
FACTOR_COLUMNS: list[tuple[str, str]] = [
    ("hours_studied", "double"),
    ("attendance", "double"),
    ("parental_involvement", "string"),
    ("access_to_resources", "string"),
    ("extracurricular_activities", "string"),
    ("sleep_hours", "double"),
    ("previous_scores", "double"),
    ("motivation_level", "string"),
    ("internet_access", "string"),
    ("tutoring_sessions", "double"),
    ("family_income", "string"),
    ("teacher_quality", "string"),
    ("school_type", "string"),
    ("peer_influence", "string"),
    ("physical_activity", "double"),
    ("learning_disabilities", "string"),
    ("parental_education_level", "string"),
    ("distance_from_home", "string"),
    ("gender", "string"),
    ("exam_score", "double"),
]

#: Columns of the course files: lower-cased header name and parsed type, in header order.
COURSE_COLUMNS: list[tuple[str, str]] = [
    ("school", "string"),
    ("sex", "string"),
    ("age", "int"),
    ("address", "string"),
    ("famsize", "string"),
    ("pstatus", "string"),
    ("medu", "int"),
    ("fedu", "int"),
    ("mjob", "string"),
    ("fjob", "string"),
    ("reason", "string"),
    ("nursery", "string"),
    ("internet", "string"),
    ("studytime", "int"),
    ("failures", "int"),
    ("absences", "int"),
    ("g1", "int"),
    ("g2", "int"),
    ("g3", "int"),
]

_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class Parsed:
    """Every data line of some files, judged once: typed values and, where a line is set aside, the reason in ``set_aside``."""

    judged: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Accepted lines."""
        return self.judged.where(F.col("set_aside").isNull()).drop("line_no", "set_aside")

    @property
    def rejected(self) -> DataFrame:
        """Lines set aside."""
        lines = self.judged.where(F.col("set_aside").isNotNull())
        return lines.select("line_id", "file_name", "line_no", F.col("set_aside").alias("reason"))

    def stored(self, path: str) -> Parsed:
        """The same, written to ``path``, so that accepted and rejected lines come from one parse."""
        return Parsed(materialize(self.judged, path))


def split_fields(line: Column, sep: str) -> Column:
    """Split at ``sep`` outside double quotes, keeping empty fields.

    The line is read from left to right: each quote opens or closes a quoted part,
    and one that never closes runs to the end of the line.  Lines without a quote
    use a plain split; only quoted lines pay for the quote-aware pattern.
    """
    plain = F.split(line, sep, -1)
    # a field follows each separator, the one put before the line included; possessive, so nothing is tried twice
    field = rf'{sep}((?:[^"{sep}]++|"[^"]*+(?:"|\z))*+)'
    quoted = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field), F.lit(1))
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def is_blank(line: str) -> Column:
    """True for lines without anything but white space, which count neither as accepted nor as rejected."""
    return ~F.col(line).rlike(r"\S")


def course_of(file_name: str) -> Column:
    """``mat`` or ``por``, from a course file's name."""
    return F.regexp_extract(file_name, r"/course-([a-z]+)-", 1)


def _file_lines(upload_lines: DataFrame, name_part: str) -> DataFrame:
    text = F.regexp_replace("line", "\\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)
    return upload_lines.where(F.col("file_name").contains(name_part)).select(
        "line_id", "file_name", "line_no", text.alias("text")
    )


def _parse(
    lines: DataFrame,
    sep: str,
    columns: Sequence[tuple[str, str]],
    valid: dict[str, Column],
    cast: dict[str, Column],
    extra: dict[str, Column],
    max_broadcast_files: int,
) -> Parsed:
    """Split data lines, place their fields by their file's header, judge them.

    The fields array is computed on the line side below the header join, and
    the header is reduced to one row per file holding the position of every
    target column; the join keeps the optimizer from copying the split into
    every later column expression.
    """
    data = lines.where((F.col("line_no") > 1) & ~is_blank("text")).select(
        "line_id",
        "file_name",
        "line_no",
        *[c.alias(n) for n, c in extra.items()],
        F.transform(split_fields(F.col("text"), sep), strip_enclosing_quotes).alias("fields"),
    )
    header = F.transform(split_fields(F.col("text"), sep), lambda f: F.lower(strip_enclosing_quotes(f)))
    positions = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", header.alias("header"))
        .select(
            "file_name",
            F.size("header").alias("_n_header"),
            *[F.array_position("header", F.lit(name)).cast("int").alias(f"_pos_{name}") for name, _ in columns],
        )
    )
    # one small row per file, written so that counting it does not read the lines again
    positions = materialize(positions, new_run_dir(lines.sparkSession, "upload_headers"))
    joined = data.join(broadcast_if_small(positions, max_broadcast_files), "file_name", "left")
    raw = joined.select(
        "line_id",
        "file_name",
        "line_no",
        *extra,
        F.when(F.col("_n_header").isNull(), "no_header")
        .when(F.size("fields") != F.col("_n_header"), "field_count").alias("_bad_line"),
        *[
            F.when(F.col(f"_pos_{name}") > 0, F.try_element_at(F.col("fields"), F.col(f"_pos_{name}"))).alias(name)
            for name, _ in columns
        ],
    )
    reason = F.when(F.col("_bad_line").isNotNull(), F.col("_bad_line"))
    for name, check in valid.items():
        reason = reason.when(~check, F.lit(f"bad_value:{name}"))
    return Parsed(raw.select(
        "line_id", "file_name", "line_no", reason.alias("set_aside"), *extra, *[cast[name].alias(name) for name, _ in columns]
    ))


def parse_factor_lines(upload_lines: DataFrame, max_broadcast_files: int = 100_000) -> Parsed:
    """Typed rows of the comma-separated factors files (``/factors-`` in the name).

    A data line is rejected if its field count differs from its header's, or
    a numeric field is neither missing nor a decimal number.  Missing is any
    of ``MISSING_TOKENS`` after trimming spaces, in any column.  Text keeps the
    field exactly; numbers are doubles.
    """
    lines = _file_lines(upload_lines, "/factors-")
    valid, cast = {}, {}
    for name, kind in FACTOR_COLUMNS:
        v = F.trim(F.col(name))
        is_missing = F.col(name).isNull() | v.isin(MISSING_TOKENS)
        if kind == "double":
            valid[name] = is_missing | v.rlike(_DECIMAL_TEXT)
            cast[name] = F.when(~is_missing, v.try_cast("double"))
        else:
            cast[name] = F.when(~is_missing, F.col(name))
    return _parse(lines, ",", FACTOR_COLUMNS, valid, cast, {}, max_broadcast_files)


def parse_course_lines(upload_lines: DataFrame, max_broadcast_files: int = 100_000) -> Parsed:
    """Typed rows of the semicolon-separated course files (``/course-`` in the name).

    ``course`` is ``mat`` or ``por`` from the file name.  Missing is ``NA``
    (quoted or not) or, in an integer column, an empty field.  A line is
    rejected if an integer column holds anything else than missing or an
    integer, or if its field count differs from its header's.  Lines of a file
    without line 1 are rejected as ``no_header``.
    """
    lines = _file_lines(upload_lines, "/course-")
    valid, cast = {}, {}
    for name, kind in COURSE_COLUMNS:
        c = F.col(name)
        if kind == "int":
            is_missing = c.isNull() | c.isin("NA", "")
            valid[name] = is_missing | (c.rlike(_INTEGER_TEXT) & c.try_cast("int").isNotNull())
            cast[name] = F.when(~is_missing, c.try_cast("int"))
        else:
            cast[name] = F.when(c != "NA", c)
    return _parse(lines, ";", COURSE_COLUMNS, valid, cast, {"course": course_of("file_name")}, max_broadcast_files)
