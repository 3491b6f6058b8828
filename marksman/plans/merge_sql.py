"""The course merge stated as plain SQL (DuckDB dialect), for testing.

Both course rolls are matched on the 13 shared attributes with a null-safe
equality, so a tuple repeated a times on the left and b times on the right
gives a x b rows.
"""

from __future__ import annotations

_MATCH = " AND ".join(
    f"m.{c} IS NOT DISTINCT FROM p.{c}"
    for c in ["school", "sex", "age", "address", "famsize", "pstatus", "medu", "fedu", "mjob", "fjob", "reason",
              "nursery", "internet"]
)

COURSE_MERGE_SQL = f"""
SELECT m.school, m.sex, m.age, m.address, m.famsize, m.pstatus, m.medu, m.fedu, m.mjob, m.fjob, m.reason,
       m.nursery, m.internet,
       m.studytime AS studytime_x, m.failures AS failures_x, m.absences AS absences_x,
       m.g1 AS g1_x, m.g2 AS g2_x, m.g3 AS g3_x,
       p.studytime AS studytime_y, p.failures AS failures_y, p.absences AS absences_y,
       p.g1 AS g1_y, p.g2 AS g2_y, p.g3 AS g3_y
FROM course_mat m JOIN course_por p ON {_MATCH}"""

COURSE_MATCH_COUNT_SQL = f"SELECT count(*) AS matches FROM course_mat m JOIN course_por p ON {_MATCH}"

COURSE_MERGE_ACCURACY_SQL = f"""
WITH pairs AS (
    SELECT m.student_id AS left_id, p.student_id AS right_id, {_MATCH} AS alike
    FROM course_mat_students m JOIN course_por_students p ON m.student_id = p.student_id OR ({_MATCH})
)
SELECT count(*) FILTER (alike) AS attribute_pairs,
       count(*) FILTER (left_id = right_id) AS student_pairs,
       count(*) FILTER (alike AND left_id = right_id) AS correct_pairs,
       count(*) FILTER (alike AND left_id <> right_id) AS wrong_pairs,
       count(*) FILTER (NOT alike) AS missed_pairs,
       count(DISTINCT left_id) FILTER (left_id = right_id) AS shared_students,
       count(DISTINCT left_id) FILTER (alike AND left_id = right_id) AS found_students
FROM pairs"""

_REST = ["school", "sex", "age", "address", "famsize", "pstatus", "medu", "fedu", "mjob", "fjob", "reason", "nursery",
         "internet", "studytime", "failures", "absences", "g1", "g2", "g3"]

COURSE_MERGE_BY_STUDENT_SQL = f"""
SELECT m.student_id, {", ".join(f"m.{c} AS {c}_x" for c in _REST)}, {", ".join(f"p.{c} AS {c}_y" for c in _REST)}
FROM course_mat_students m JOIN course_por_students p ON m.student_id = p.student_id"""

#: Report name -> SQL.
MERGE_SQL = {
    "course_merge": COURSE_MERGE_SQL,
    "course_match_count": COURSE_MATCH_COUNT_SQL,
    "course_merge_accuracy": COURSE_MERGE_ACCURACY_SQL,
    "course_merge_by_student": COURSE_MERGE_BY_STUDENT_SQL,
}
