"""The upload parsers against a line-by-line Python parse of the same files.

The Python parse follows the file rules directly (per file, lines in order,
header first) and runs on the small tables only; the Spark parse must give
the same accepted rows.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from frames import diff, rows_of_spark
from marksman.plans import exploration

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA"}
FACTOR_NAMES = [
    "hours_studied", "attendance", "parental_involvement", "access_to_resources", "extracurricular_activities",
    "sleep_hours", "previous_scores", "motivation_level", "internet_access", "tutoring_sessions", "family_income",
    "teacher_quality", "school_type", "peer_influence", "physical_activity", "learning_disabilities",
    "parental_education_level", "distance_from_home", "gender", "exam_score",
]
FACTOR_NUMERIC = {"hours_studied", "attendance", "sleep_hours", "previous_scores", "tutoring_sessions",
                  "physical_activity", "exam_score"}
COURSE_NAMES = ["school", "sex", "age", "address", "famsize", "pstatus", "medu", "fedu", "mjob", "fjob", "reason",
                "nursery", "internet", "studytime", "failures", "absences", "g1", "g2", "g3"]
COURSE_INTS = {"age", "medu", "fedu", "studytime", "failures", "absences", "g1", "g2", "g3"}


def split_outside_quotes(line: str, sep: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == sep and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(field: str) -> str:
    return field[1:-1] if len(field) >= 2 and field[0] == '"' and field[-1] == '"' else field


def files_of(path: str, marker: str) -> dict[str, list[tuple[int, int, str]]]:
    table = pq.read_table(f"{path}/upload_lines.parquet", columns=["line_id", "file_name", "line_no", "line"])
    files: dict[str, list[tuple[int, int, str]]] = {}
    for line_id, name, no, line in zip(*(table.column(c).to_pylist() for c in table.column_names)):
        if marker in name:
            files.setdefault(name, []).append((no, line_id, line))
    return {name: sorted(lines) for name, lines in files.items()}


def parse_factors(path: str) -> list[tuple]:
    out = []
    for name, lines in files_of(path, "/factors-").items():
        header = None
        for no, line_id, line in lines:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                header = [unquote(h).lower() for h in split_outside_quotes(text.removeprefix("\ufeff"), ",")]
                continue
            if text == "":
                continue
            fields = [unquote(f) for f in split_outside_quotes(text, ",")]
            if len(fields) != len(header):
                continue
            by_name = dict(zip(header, fields))
            row, ok = [line_id, name], True
            for col in FACTOR_NAMES:
                value = by_name.get(col)
                if value is None or value.strip(" ") in MISSING:
                    row.append(None)
                elif col in FACTOR_NUMERIC:
                    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value.strip(" ")):
                        ok = False
                        break
                    row.append(float(value.strip(" ")))
                else:
                    row.append(value)
            if ok:
                out.append(tuple(row))
    return out


def parse_courses(path: str) -> list[tuple]:
    out = []
    for name, lines in files_of(path, "/course-").items():
        course = "mat" if "/course-mat" in name else "por"
        header = None
        for no, line_id, line in lines:
            text = line[:-1] if line.endswith("\r") else line
            if no == 1:
                header = [unquote(h).lower() for h in split_outside_quotes(text.removeprefix("\ufeff"), ";")]
                continue
            if text == "":
                continue
            fields = split_outside_quotes(text, ";")
            if len(fields) != len(header):
                continue
            by_name = dict(zip(header, fields))
            row, ok = [line_id, name, course], True
            for col in COURSE_NAMES:
                raw = by_name.get(col)
                value = None if raw is None else unquote(raw)
                if value is None or value == "NA" or (col in COURSE_INTS and value == ""):
                    row.append(None)
                elif col in COURSE_INTS:
                    if not re.fullmatch(r"[+-]?[0-9]+", value):
                        ok = False
                        break
                    row.append(int(value))
                else:
                    row.append(value)
            if ok:
                out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_factor_lines_parse_like_line_by_line(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert diff(rows_of_spark(exploration.score_csv_ingest(spark, path)), parse_factors(path)) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_course_lines_parse_like_line_by_line(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert diff(rows_of_spark(exploration.course_csv_ingest(spark, path)), parse_courses(path)) is None


def test_quote_aware_split():
    assert split_outside_quotes('a,"b,c",d', ",") == ["a", '"b,c"', "d"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_data_line_is_accepted_or_set_aside_once(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    accepted = [r[0] for r in exploration.score_csv_ingest(spark, path).select("line_id").collect()]
    accepted += [r[0] for r in exploration.course_csv_ingest(spark, path).select("line_id").collect()]
    rejected = exploration.upload_quarantine(spark, path)
    assert rejected.where("reason IS NULL").count() == 0
    set_aside = [r[0] for r in rejected.select("line_id").collect()]
    expected = []
    for marker in ["/factors-", "/course-"]:
        for lines in files_of(path, marker).values():
            for no, line_id, line in lines:
                text = line[:-1] if line.endswith("\r") else line
                if no > 1 and text != "":
                    expected.append(line_id)
    assert sorted(accepted + set_aside) == sorted(expected)
