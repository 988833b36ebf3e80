"""DuckDB reference queries for the expected contents of the streaming tables after all input is processed."""

from turnout.plans.engagement_sql import LABELLED_TEACHERS
from turnout.plans.evaluation_sql import class_metrics_sql

STATE_ENGAGEMENT = f"""
SELECT state, count(*) AS n_teachers, sum(n_schools)::BIGINT AS n_schools,
       sum(n_students)::BIGINT AS n_students, sum(engaged)::BIGINT AS n_engaged,
       avg(engaged) AS engagement_rate
FROM ({LABELLED_TEACHERS}) WHERE state IS NOT NULL GROUP BY state
"""

DAILY_COUNTS = """
SELECT sent_at::DATE AS sent_on, state, count(*) AS n_messages,
       count(*) FILTER (state IS NOT NULL AND city IS NOT NULL) AS n_complete
FROM (SELECT DISTINCT * FROM signup_feed) GROUP BY ALL
"""

WEEKLY_METRICS = class_metrics_sql(
    "model, date_trunc('week', scored_at)::DATE AS week_start"
)
