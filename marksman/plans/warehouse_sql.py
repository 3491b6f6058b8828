"""The warehouse reports stated as plain SQL (DuckDB dialect), for testing.

Each constant is one self-contained query over the input table
``student_records``; the shared stages are common table expressions, so a
report reads the same way the job runs: stage, clean, model, publish.  The
tests run these next to the Spark plans and compare the results.
"""

from __future__ import annotations

#: Staging: one row per record id, text over the column width set aside.
STAGING_CTE = """
delivered AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS rn
        FROM student_records) WHERE rn = 1
),
staging AS (
    SELECT record_id AS student_id, hours_studied, attendance, parental_involvement,
           access_to_resources, extracurricular_activities, sleep_hours, previous_scores,
           motivation_level, internet_access, tutoring_sessions, family_income, teacher_quality,
           school_type, peer_influence, physical_activity_hw, learning_disabilities,
           parental_education_level, distance_from_home, gender, exam_score, school_code
    FROM delivered
    WHERE coalesce(length(gender), 0) <= 10
      AND greatest(coalesce(length(parental_involvement), 0), coalesce(length(access_to_resources), 0),
                   coalesce(length(extracurricular_activities), 0), coalesce(length(motivation_level), 0),
                   coalesce(length(internet_access), 0), coalesce(length(family_income), 0),
                   coalesce(length(teacher_quality), 0), coalesce(length(school_type), 0),
                   coalesce(length(peer_influence), 0), coalesce(length(learning_disabilities), 0),
                   coalesce(length(parental_education_level), 0),
                   coalesce(length(distance_from_home), 0)) <= 50
)"""

#: Cleaning in the job's order: fill, lower, outliers, means, typos, labels.
CLEANED_CTE = STAGING_CTE + """,
bounds AS (
    SELECT round(avg(exam_score::DOUBLE) - 3 * stddev_pop(exam_score::DOUBLE), 9) AS lo,
           round(avg(exam_score::DOUBLE) + 3 * stddev_pop(exam_score::DOUBLE), 9) AS hi
    FROM staging
),
kept AS (
    SELECT s.* FROM staging s, bounds b
    WHERE s.exam_score IS NULL OR (s.exam_score >= b.lo AND s.exam_score <= b.hi)
),
means AS (
    SELECT round(sum(hours_studied)::DECIMAL(38, 10) / count(hours_studied), 2) AS hours_studied,
           round(sum(sleep_hours)::DECIMAL(38, 10) / count(sleep_hours), 2) AS sleep_hours,
           round(sum(previous_scores)::DECIMAL(38, 10) / count(previous_scores), 2) AS previous_scores,
           round(sum(tutoring_sessions)::DECIMAL(38, 10) / count(tutoring_sessions), 0) AS tutoring_sessions
    FROM kept
),
filled AS (
    SELECT k.student_id,
           coalesce(k.hours_studied, m.hours_studied)::DECIMAL(5, 2) AS hours_studied,
           coalesce(k.attendance, 0)::DECIMAL(5, 2) AS attendance,
           k.parental_involvement, k.access_to_resources, k.extracurricular_activities,
           coalesce(k.sleep_hours, m.sleep_hours)::DECIMAL(5, 2) AS sleep_hours,
           coalesce(k.previous_scores, m.previous_scores)::DECIMAL(5, 2) AS previous_scores,
           k.motivation_level, k.internet_access,
           coalesce(k.tutoring_sessions, m.tutoring_sessions)::INTEGER AS tutoring_sessions,
           k.family_income, k.teacher_quality, k.school_type, k.peer_influence, k.physical_activity_hw,
           k.learning_disabilities, k.parental_education_level, k.distance_from_home,
           CASE lower(k.gender) WHEN 'femlae' THEN 'Female' WHEN 'mlae' THEN 'Male' ELSE lower(k.gender) END
               AS gender,
           k.exam_score, k.school_code
    FROM kept k, means m
),
cleaned AS (
    SELECT student_id, hours_studied, attendance,
           trim(lower(parental_involvement), ' ') AS parental_involvement,
           trim(lower(access_to_resources), ' ') AS access_to_resources,
           trim(lower(extracurricular_activities), ' ') AS extracurricular_activities,
           sleep_hours, previous_scores,
           trim(lower(motivation_level), ' ') AS motivation_level,
           trim(lower(internet_access), ' ') AS internet_access,
           tutoring_sessions, family_income,
           trim(lower(teacher_quality), ' ') AS teacher_quality,
           trim(lower(school_type), ' ') AS school_type,
           trim(lower(peer_influence), ' ') AS peer_influence,
           physical_activity_hw, lower(learning_disabilities) AS learning_disabilities,
           parental_education_level, distance_from_home,
           trim(lower(gender), ' ') AS gender, exam_score, school_code
    FROM filled
)"""

#: Dimensions, the student profile dimension and the loaded and published fact.
FACT_CTE = CLEANED_CTE + """,
members AS (
    SELECT 'tutoring' AS dimension, row_number() OVER (ORDER BY t NULLS FIRST) AS dim_key,
           t::VARCHAR AS attr1, NULL::VARCHAR AS attr2
    FROM (SELECT DISTINCT tutoring_sessions AS t FROM cleaned)
    UNION ALL
    SELECT 'teacher', row_number() OVER (ORDER BY t NULLS FIRST), t, NULL
    FROM (SELECT DISTINCT teacher_quality AS t FROM cleaned)
    UNION ALL
    SELECT 'school', row_number() OVER (ORDER BY t NULLS FIRST), t, NULL
    FROM (SELECT DISTINCT school_type AS t FROM cleaned)
    UNION ALL
    SELECT 'resources', row_number() OVER (ORDER BY a NULLS FIRST, p NULLS FIRST), a, p
    FROM (SELECT DISTINCT access_to_resources AS a, parental_involvement AS p FROM cleaned)
    UNION ALL
    SELECT 'motivation', row_number() OVER (ORDER BY t NULLS FIRST), t, NULL
    FROM (SELECT DISTINCT motivation_level AS t FROM cleaned)
),
coded AS (
    SELECT *,
           CASE trim(lower(family_income), ' ') WHEN 'low' THEN 20000 WHEN 'moderate' THEN 50000
               WHEN 'high' THEN 100000 END AS income_code,
           CASE trim(lower(distance_from_home), ' ') WHEN 'near' THEN 5 WHEN 'moderate' THEN 10
               WHEN 'far' THEN 20 END AS distance_code,
           CASE lower(family_income) WHEN 'low' THEN 20000 WHEN 'moderate' THEN 50000
               WHEN 'high' THEN 100000 END AS income_raw_code,
           CASE lower(distance_from_home) WHEN 'near' THEN 5 WHEN 'moderate' THEN 10
               WHEN 'far' THEN 20 END AS distance_raw_code
    FROM cleaned
),
profile_tuples AS (
    SELECT DISTINCT c.gender,
           coalesce(c.income_code::DOUBLE, m.income_mean) AS family_income,
           c.peer_influence, c.learning_disabilities,
           coalesce(c.distance_code::DOUBLE, m.distance_mean) AS distance_from_home
    FROM coded c, (SELECT avg(income_code) AS income_mean, avg(distance_code) AS distance_mean FROM coded) m
),
profiles AS (
    SELECT gender, round(family_income)::INTEGER AS family_income, peer_influence,
           learning_disabilities, round(distance_from_home)::INTEGER AS distance_from_home,
           rank() OVER (ORDER BY gender NULLS FIRST, round(family_income) NULLS FIRST,
                        peer_influence NULLS FIRST, learning_disabilities NULLS FIRST,
                        round(distance_from_home) NULLS FIRST) AS student_dim_id
    FROM profile_tuples
),
dim_student AS (
    SELECT min(student_dim_id) AS student_dim_id, gender, family_income, peer_influence,
           learning_disabilities, distance_from_home
    FROM profiles GROUP BY ALL
),
student_fact AS (
    SELECT c.student_id, c.hours_studied, c.attendance, c.sleep_hours, c.previous_scores, c.exam_score,
           tu.dim_key AS tutoring_id, te.dim_key AS teacher_id, sc.dim_key AS school_id,
           re.dim_key AS resource_id, mo.dim_key AS motivation_id, ds.student_dim_id,
           coalesce(trim(c.gender, ' '), '') AS gender, c.income_code AS family_income,
           coalesce(trim(c.peer_influence, ' '), '') AS peer_influence,
           coalesce(trim(c.learning_disabilities, ' '), '') AS learning_disabilities,
           c.distance_code AS distance_from_home
    FROM coded c
    LEFT JOIN members tu ON tu.dimension = 'tutoring' AND tu.attr1 = c.tutoring_sessions::VARCHAR
    LEFT JOIN members te ON te.dimension = 'teacher' AND te.attr1 = c.teacher_quality
    LEFT JOIN members sc ON sc.dimension = 'school' AND sc.attr1 = c.school_type
    LEFT JOIN members re ON re.dimension = 'resources' AND re.attr1 = c.access_to_resources
        AND re.attr2 = c.parental_involvement
    LEFT JOIN members mo ON mo.dimension = 'motivation' AND mo.attr1 = c.motivation_level
    LEFT JOIN dim_student ds ON ds.gender = c.gender AND ds.peer_influence = c.peer_influence
        AND ds.learning_disabilities = c.learning_disabilities
        AND ds.family_income = c.income_raw_code AND ds.distance_from_home = c.distance_raw_code
),
published AS (
    SELECT * FROM student_fact
    WHERE hours_studied IS NOT NULL AND attendance IS NOT NULL AND sleep_hours IS NOT NULL
      AND previous_scores IS NOT NULL AND exam_score IS NOT NULL AND tutoring_id IS NOT NULL
      AND teacher_id IS NOT NULL AND school_id IS NOT NULL AND resource_id IS NOT NULL
      AND motivation_id IS NOT NULL AND gender IS NOT NULL AND family_income IS NOT NULL
      AND peer_influence IS NOT NULL AND learning_disabilities IS NOT NULL
      AND distance_from_home IS NOT NULL
)"""

STAGING_COLUMNS = """student_id, hours_studied, attendance, parental_involvement, access_to_resources,
    extracurricular_activities, sleep_hours, previous_scores, motivation_level, internet_access,
    tutoring_sessions, family_income, teacher_quality, school_type, peer_influence, physical_activity_hw,
    learning_disabilities, parental_education_level, distance_from_home, gender, exam_score"""

STAGING_LOAD_SQL = f"WITH {STAGING_CTE} SELECT {STAGING_COLUMNS} FROM staging"

REPEATED_DELIVERIES_SQL = """
SELECT record_id, count(*) AS copies FROM student_records GROUP BY record_id HAVING count(*) > 1"""

STAGING_QUARANTINE_SQL = """
WITH delivered AS (SELECT DISTINCT ON (record_id) * FROM student_records),
long AS (
    UNPIVOT (SELECT record_id, parental_involvement, access_to_resources, extracurricular_activities,
                    motivation_level, internet_access, family_income, teacher_quality, school_type,
                    peer_influence, learning_disabilities, parental_education_level, distance_from_home,
                    gender FROM delivered)
    ON COLUMNS(* EXCLUDE (record_id)) INTO NAME column_name VALUE value
)
SELECT record_id, column_name, length(value)::INTEGER AS value_length FROM long
WHERE length(value) > CASE column_name WHEN 'gender' THEN 10 ELSE 50 END"""

RAW_LABEL_INVENTORY_SQL = """
WITH delivered AS (SELECT DISTINCT ON (record_id) * FROM student_records),
labels AS (
    SELECT record_id, parental_involvement, access_to_resources, extracurricular_activities,
           motivation_level, internet_access, family_income, teacher_quality, school_type,
           peer_influence, learning_disabilities, parental_education_level, distance_from_home,
           gender FROM delivered
),
long AS (
    SELECT * FROM labels UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        parental_involvement, access_to_resources, extracurricular_activities, motivation_level,
        internet_access, family_income, teacher_quality, school_type, peer_influence,
        learning_disabilities, parental_education_level, distance_from_home, gender))
)
SELECT column_name, raw_value, count(DISTINCT record_id) AS records,
       trim(lower(raw_value), ' ') AS normalized
FROM long GROUP BY column_name, raw_value"""

REMOVE_EXAM_OUTLIERS_SQL = f"WITH {CLEANED_CTE} SELECT student_id, exam_score FROM kept"

IMPUTE_MEANS_SQL = f"""WITH {CLEANED_CTE}
SELECT student_id, hours_studied, attendance, sleep_hours, previous_scores, tutoring_sessions FROM filled"""

CLEAN_STAGING_SQL = f"WITH {CLEANED_CTE} SELECT {STAGING_COLUMNS} FROM cleaned"

ENCODE_INCOME_DISTANCE_SQL = f"""WITH {FACT_CTE}
SELECT student_id, income_code AS family_income, distance_code AS distance_from_home FROM coded"""

ENCODE_WITH_MEAN_FALLBACK_SQL = f"""WITH {FACT_CTE}
SELECT student_id,
       coalesce(income_code::DOUBLE, avg(income_code) OVER ()) AS family_income,
       coalesce(distance_code::DOUBLE, avg(distance_code) OVER ()) AS distance_from_home
FROM coded"""

DIMENSION_MEMBERS_SQL = f"WITH {FACT_CTE} SELECT dimension, dim_key, attr1, attr2 FROM members"

STUDENT_PROFILE_DIMENSION_SQL = f"""WITH {FACT_CTE}
SELECT student_dim_id, gender, family_income, peer_influence, learning_disabilities, distance_from_home
FROM dim_student"""

STUDENT_FACT_SQL = f"WITH {FACT_CTE} SELECT * FROM student_fact"

DROP_INCOMPLETE_FACTS_SQL = f"WITH {FACT_CTE} SELECT * FROM published"

FACT_ORPHAN_KEYS_SQL = f"""WITH {FACT_CTE}
SELECT 'student_dim_id' AS key_name, student_id FROM student_fact f
WHERE f.student_dim_id IS NULL OR f.student_dim_id NOT IN (SELECT student_dim_id FROM dim_student)
UNION ALL
SELECT k.key_name, f.student_id FROM student_fact f,
    (VALUES ('tutoring_id', 'tutoring'), ('teacher_id', 'teacher'), ('school_id', 'school'),
            ('resource_id', 'resources'), ('motivation_id', 'motivation')) k(key_name, dimension)
WHERE NOT EXISTS (
    SELECT 1 FROM members m WHERE m.dimension = k.dimension AND m.dim_key = CASE k.key_name
        WHEN 'tutoring_id' THEN f.tutoring_id WHEN 'teacher_id' THEN f.teacher_id
        WHEN 'school_id' THEN f.school_id WHEN 'resource_id' THEN f.resource_id
        ELSE f.motivation_id END)"""

FACT_DOMAIN_VIOLATIONS_SQL = f"""WITH {FACT_CTE}
SELECT * FROM student_fact
WHERE hours_studied < 0 OR attendance < 0 OR sleep_hours < 0 OR previous_scores < 0 OR exam_score < 0
   OR tutoring_id < 0 OR teacher_id < 0 OR school_id < 0 OR resource_id < 0 OR motivation_id < 0
   OR gender NOT IN ('male', 'female')
   OR family_income NOT IN (20000, 50000, 100000)
   OR peer_influence NOT IN ('positive', 'neutral', 'negative', 'some')
   OR learning_disabilities NOT IN ('yes', 'no', 'none')
   OR distance_from_home NOT IN (5, 10, 20)"""

WAREHOUSE_ROW_COUNTS_SQL = f"""WITH {FACT_CTE}
SELECT 'dim_student' AS table_name, count(*) AS row_count FROM dim_student
UNION ALL
SELECT 'dim_' || d.dimension, (SELECT count(*) FROM members m WHERE m.dimension = d.dimension)
FROM (VALUES ('tutoring'), ('teacher'), ('school'), ('resources'), ('motivation')) d(dimension)
UNION ALL
SELECT 'fact_student_performance', count(*) FROM student_fact"""

MEAN_EXAM_SCORE_SQL = f"WITH {FACT_CTE} SELECT avg(exam_score::DOUBLE) AS average_exam_score FROM published"

MEAN_EXAM_SCORE_HIGH_INCOME_SQL = f"""WITH {FACT_CTE}
SELECT avg(exam_score::DOUBLE) AS average_exam_score FROM published WHERE family_income = 100000"""

EXAM_SCORE_VARIANCE_SQL = f"""WITH {FACT_CTE}
SELECT var_pop(exam_score::DOUBLE) AS variance_exam_score FROM published"""

MEAN_SCORE_BY_GENDER_SQL = f"""WITH {FACT_CTE}
SELECT gender, avg(exam_score::DOUBLE) AS average_exam_score FROM published GROUP BY gender"""

MEAN_SCORE_BY_INCOME_SQL = f"""WITH {FACT_CTE}
SELECT family_income, avg(exam_score::DOUBLE) AS average_exam_score FROM published GROUP BY family_income"""

MEAN_SCORE_BY_SCHOOL_TYPE_SQL = f"""WITH {FACT_CTE}
SELECT m.attr1 AS school_type, avg(f.exam_score::DOUBLE) AS average_exam_score
FROM published f JOIN members m ON m.dimension = 'school' AND m.dim_key = f.school_id
GROUP BY m.attr1"""

GENDER_SCHOOL_COUNTS_SQL = f"""WITH {FACT_CTE}
SELECT f.gender, m.attr1 AS school_type, count(*) AS n
FROM published f JOIN members m ON m.dimension = 'school' AND m.dim_key = f.school_id
GROUP BY f.gender, m.attr1"""

GENDER_INVOLVEMENT_COUNTS_SQL = f"""WITH {FACT_CTE}
SELECT f.gender, m.attr2 AS parental_involvement, count(*) AS n
FROM published f JOIN members m ON m.dimension = 'resources' AND m.dim_key = f.resource_id
GROUP BY f.gender, m.attr2
ORDER BY f.gender NULLS FIRST, m.attr2 NULLS FIRST"""

MEDIAN_SCORE_BY_SCHOOL_TYPE_SQL = f"""WITH {FACT_CTE}
SELECT m.attr1 AS school_type, count(f.student_id) AS n,
       quantile_disc(f.exam_score, 0.5) AS median_exam_score
FROM members m LEFT JOIN published f ON f.school_id = m.dim_key
WHERE m.dimension = 'school'
GROUP BY m.dim_key, m.attr1"""

MEASURE_FREQUENCIES_SQL = f"""WITH {FACT_CTE}
SELECT measure, value, count(*) AS n FROM (
    SELECT 'hours_studied' AS measure, hours_studied AS value FROM published
    UNION ALL SELECT 'sleep_hours', sleep_hours FROM published
    UNION ALL SELECT 'attendance', attendance FROM published
    UNION ALL SELECT 'previous_scores', previous_scores FROM published)
GROUP BY measure, value ORDER BY measure, value"""

SCHOOL_SCORECARD_SQL = f"""WITH {CLEANED_CTE}
SELECT school_code, count(*) AS records, count(exam_score) AS scored,
       avg(exam_score::DOUBLE) AS mean_exam_score, stddev_pop(exam_score::DOUBLE) AS stddev_exam_score,
       quantile_disc(exam_score, 0.5) AS median_exam_score
FROM cleaned WHERE school_code IS NOT NULL GROUP BY school_code"""

#: Report name -> SQL, for the queries whose result SQL states exactly.
WAREHOUSE_SQL = {
    "staging_load": STAGING_LOAD_SQL,
    "repeated_deliveries": REPEATED_DELIVERIES_SQL,
    "staging_quarantine": STAGING_QUARANTINE_SQL,
    "raw_label_inventory": RAW_LABEL_INVENTORY_SQL,
    "remove_exam_outliers": REMOVE_EXAM_OUTLIERS_SQL,
    "impute_means": IMPUTE_MEANS_SQL,
    "clean_staging": CLEAN_STAGING_SQL,
    "encode_income_distance": ENCODE_INCOME_DISTANCE_SQL,
    "encode_with_mean_fallback": ENCODE_WITH_MEAN_FALLBACK_SQL,
    "dimension_members": DIMENSION_MEMBERS_SQL,
    "student_profile_dimension": STUDENT_PROFILE_DIMENSION_SQL,
    "student_fact": STUDENT_FACT_SQL,
    "drop_incomplete_facts": DROP_INCOMPLETE_FACTS_SQL,
    "fact_orphan_keys": FACT_ORPHAN_KEYS_SQL,
    "fact_domain_violations": FACT_DOMAIN_VIOLATIONS_SQL,
    "warehouse_row_counts": WAREHOUSE_ROW_COUNTS_SQL,
    "mean_exam_score": MEAN_EXAM_SCORE_SQL,
    "mean_exam_score_high_income": MEAN_EXAM_SCORE_HIGH_INCOME_SQL,
    "exam_score_variance": EXAM_SCORE_VARIANCE_SQL,
    "mean_score_by_gender": MEAN_SCORE_BY_GENDER_SQL,
    "mean_score_by_income": MEAN_SCORE_BY_INCOME_SQL,
    "mean_score_by_school_type": MEAN_SCORE_BY_SCHOOL_TYPE_SQL,
    "gender_school_counts": GENDER_SCHOOL_COUNTS_SQL,
    "gender_involvement_counts": GENDER_INVOLVEMENT_COUNTS_SQL,
    "median_score_by_school_type": MEDIAN_SCORE_BY_SCHOOL_TYPE_SQL,
    "measure_frequencies": MEASURE_FREQUENCIES_SQL,
    "school_scorecard": SCHOOL_SCORECARD_SQL,
}
