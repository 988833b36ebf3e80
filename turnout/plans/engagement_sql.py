"""DuckDB SQL equivalents of the ``engagement`` jobs."""

SCHOOL_ROLLUP = """
SELECT teacher_id, count(school_id) AS n_schools, count(completed_raw) AS n_schools_done
FROM schools WHERE teacher_id IS NOT NULL GROUP BY teacher_id
"""

STUDENT_ROLLUP = """
SELECT teacher_id, count(student_id) AS n_students, count(completed_raw) AS n_students_done,
       count(DISTINCT grade) AS n_grades
FROM students WHERE teacher_id IS NOT NULL GROUP BY teacher_id
"""

LABELLED_TEACHERS = f"""
SELECT teachers.*,
       coalesce(s.n_schools, 0) AS n_schools, coalesce(s.n_schools_done, 0) AS n_schools_done,
       coalesce(p.n_students, 0) AS n_students, coalesce(p.n_students_done, 0) AS n_students_done,
       coalesce(p.n_grades, 0) AS n_grades,
       (coalesce(s.n_schools, 0) + coalesce(p.n_students, 0) > 0)::INTEGER AS engaged
FROM teachers
LEFT JOIN ({SCHOOL_ROLLUP}) s ON s.teacher_id = teachers.teacher_id
LEFT JOIN ({STUDENT_ROLLUP}) p ON p.teacher_id = teachers.teacher_id
"""


def parse_date_sql(col_name: str, lenient: bool = False) -> str:
    """Build a SQL expression that parses a raw ``/Date(millis)/`` column into a timestamp."""
    millis_pattern = "(-?[0-9]+)(?:[+-][0-9]{4})?" if lenient else "([0-9]+)"
    millis_expr = rf"try_cast(regexp_extract({col_name}, '/Date\({millis_pattern}\)/', 1) AS BIGINT)"
    return f"CASE WHEN {millis_expr} BETWEEN -9223372036854 AND 9223372036854 THEN epoch_ms({millis_expr}) END"


def row_features_sql(source: str, lenient: bool = False) -> str:
    """Build a query that adds profile flags and temporal features to ``source``."""
    lower_bound = 0 if lenient else 1
    return f"""
SELECT *,
       CASE WHEN reg_hour BETWEEN {lower_bound} AND 6 THEN 'night'
            WHEN reg_hour BETWEEN 7 AND 12 OR reg_hour IS NULL THEN 'morning'
            WHEN reg_hour BETWEEN 13 AND 18 THEN 'afternoon'
            WHEN reg_hour >= 19 THEN 'evening' END AS daypart,
       CASE WHEN age BETWEEN {lower_bound} AND 30 THEN '<30'
            WHEN age BETWEEN 31 AND 40 OR age IS NULL THEN '30-40'
            WHEN age BETWEEN 41 AND 50 THEN '40-50'
            WHEN age BETWEEN 51 AND 60 THEN '50-60'
            WHEN age BETWEEN 61 AND 100 THEN '60+' END AS age_band
FROM (
    SELECT *, (city IS NOT NULL)::INTEGER AS has_city, (state IS NOT NULL)::INTEGER AS has_state,
           (city IS NOT NULL AND state IS NOT NULL)::INTEGER AS profile_complete,
           month(registered_at)::INTEGER AS reg_month,
           (isodow(registered_at) - 1)::INTEGER AS reg_weekday,
           day(registered_at)::INTEGER AS reg_day, hour(registered_at)::INTEGER AS reg_hour,
           (2025 - year(born_at))::INTEGER AS age
    FROM (
        SELECT *, {parse_date_sql("registered_raw", lenient)} AS registered_at,
               {parse_date_sql("birth_raw", lenient)} AS born_at
        FROM {source}
    )
)
"""


TEACHERS_WITH_FEATURES = row_features_sql(f"({LABELLED_TEACHERS})")

ENGAGEMENT_MEASURES = """
count(*) AS n_teachers, count(*) FILTER (engaged = 1) AS n_engaged, avg(engaged) AS engagement_rate
"""

TEACHER_ENGAGEMENT = (
    f"SELECT * EXCLUDE (registered_raw, birth_raw) FROM ({LABELLED_TEACHERS})"
)

ENGAGEMENT_RATE = f"SELECT {ENGAGEMENT_MEASURES} FROM ({LABELLED_TEACHERS})"

LABEL_DISTRIBUTION = f"""
SELECT engaged, count(*) AS n_teachers, count(*) / (SELECT count(*) FROM teachers) AS share
FROM ({LABELLED_TEACHERS}) GROUP BY engaged
"""

STATE_PROFILE = f"""
SELECT state, count(*) AS state_freq, avg(engaged) AS state_rate,
       avg(n_schools) AS state_avg_schools, avg(n_students) AS state_avg_students
FROM ({LABELLED_TEACHERS}) WHERE state IS NOT NULL GROUP BY state
"""

ENGAGEMENT_BY_SIGNUP_TIME = f"""
SELECT reg_month, reg_weekday, daypart, {ENGAGEMENT_MEASURES}
FROM ({TEACHERS_WITH_FEATURES}) WHERE registered_at IS NOT NULL GROUP BY ALL
"""

ENGAGEMENT_BY_PROFILE = f"""
SELECT has_city, has_state, age_band, {ENGAGEMENT_MEASURES} FROM ({TEACHERS_WITH_FEATURES}) GROUP BY ALL
"""

REGISTRATION_FUNNEL = """
WITH registrations AS (
    SELECT teacher_id, 'school' AS kind, completed_raw FROM schools WHERE school_id IS NOT NULL
    UNION ALL
    SELECT teacher_id, 'student', completed_raw FROM students WHERE student_id IS NOT NULL
), per_teacher AS (
    SELECT teacher_id, state, count(*) FILTER (kind = 'school') AS n_schools,
           count(*) FILTER (kind = 'student') AS n_students,
           count(kind) AS started, count(completed_raw) AS finished
    FROM teachers LEFT JOIN registrations USING (teacher_id) GROUP BY ALL
)
SELECT state, count(*) AS n_teachers,
       count(*) FILTER (n_schools > 0 AND n_students = 0) AS n_schools_only,
       count(*) FILTER (n_schools = 0 AND n_students > 0) AS n_students_only,
       count(*) FILTER (n_schools > 0 AND n_students > 0) AS n_both,
       count(*) FILTER (started > 0) AS n_engaged,
       count(*) FILTER (started > 0 AND finished = started) AS n_all_finished,
       sum(finished) / nullif(sum(started), 0) AS finished_share
FROM per_teacher GROUP BY state
"""
