"""DuckDB SQL equivalents of the ``audits`` jobs."""

from turnout.plans.engagement_sql import parse_date_sql

TABLE_ROW_COUNTS = """
SELECT 'teachers' AS dataset, count(*) AS n_rows FROM teachers
UNION ALL SELECT 'schools', count(*) FROM schools
UNION ALL SELECT 'students', count(*) FROM students
"""

_TABLE_AUDIT_TEMPLATE = """
SELECT '{table}' AS dataset, count(*) AS n_rows,
       count(*) FILTER (r.teacher_id IS NULL) AS n_no_teacher,
       count(*) FILTER (r.teacher_id IS NOT NULL AND t.teacher_id IS NULL) AS n_orphan,
       count(*) FILTER (t.teacher_id IS NOT NULL AND {id} IS NULL) AS n_no_id,
       count(*) FILTER (t.teacher_id IS NOT NULL AND {id} IS NOT NULL) AS n_counted,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeats,
       (SELECT count({id}) FROM (
           SELECT {id} FROM {table} GROUP BY {id} HAVING count(DISTINCT teacher_id) > 1
       )) AS n_shared_ids
FROM {table} r LEFT JOIN teachers t ON r.teacher_id = t.teacher_id
"""

REGISTRATION_AUDIT = f"""
{_TABLE_AUDIT_TEMPLATE.format(table="schools", id="school_id")}
UNION ALL
{_TABLE_AUDIT_TEMPLATE.format(table="students", id="student_id")}
"""

DATE_PARSE_AUDIT = rf"""
WITH raw_dates AS (
    SELECT 'teachers.registered_raw' AS date_column, registered_raw AS raw FROM teachers
    UNION ALL SELECT 'teachers.birth_raw', birth_raw FROM teachers
    UNION ALL SELECT 'schools.completed_raw', completed_raw FROM schools
    UNION ALL SELECT 'students.completed_raw', completed_raw FROM students
), counted AS (
    SELECT date_column,
           CASE WHEN raw IS NULL THEN 'missing'
                WHEN {parse_date_sql("raw")} IS NOT NULL THEN 'parsed'
                WHEN regexp_matches(raw, '/Date\([0-9]+\)/') THEN 'overflow'
                WHEN regexp_matches(raw, '/Date\(-[0-9]+\)/') THEN 'negative'
                WHEN regexp_matches(raw, '/Date\(-?[0-9]+[+-][0-9]{{4}}\)/') THEN 'zoned'
                ELSE 'other' END AS outcome,
           count(*) AS n
    FROM raw_dates GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY date_column) AS share FROM counted
"""
