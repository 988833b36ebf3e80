"""DuckDB SQL equivalents of the jobs in ``features``."""

from turnout.operators.profiles import DATE_FEATURES
from turnout.plans.engagement_sql import LABELLED_TEACHERS, row_features_sql

_TEMPORAL_COLUMNS = (
    "teacher_id, reg_month, reg_weekday, reg_day, reg_hour, daypart, age, age_band"
)

PROFILE_FLAGS = f"""
SELECT teacher_id, has_city, has_state, profile_complete FROM ({row_features_sql("teachers")})
"""

PARSED_DATES = (
    f"SELECT teacher_id, registered_at, born_at FROM ({row_features_sql('teachers')})"
)

TEMPORAL_FEATURES = f"SELECT {_TEMPORAL_COLUMNS} FROM ({row_features_sql('teachers')})"

LENIENT_TEMPORAL_FEATURES = (
    f"SELECT {_TEMPORAL_COLUMNS} FROM ({row_features_sql('teachers', lenient=True)})"
)

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({f}, median({f}::DOUBLE) OVER ()) AS {f}" for f in DATE_FEATURES
)
_IMPUTED_COUNT = " + ".join(
    f"({f} IS NULL AND count({f}) OVER () > 0)::INTEGER" for f in DATE_FEATURES
)

IMPUTED_DATE_FEATURES = f"""
SELECT teacher_id, {_IMPUTED_COLUMNS}, {_IMPUTED_COUNT} AS n_imputed FROM ({row_features_sql("teachers")})
"""

_ENCODINGS_TEMPLATE = """
SELECT teacher_id, state,
       CASE WHEN {known} THEN count(*) OVER peers ELSE 0 END AS {name}_freq,
       CASE WHEN {known} THEN avg(engaged) OVER peers ELSE avg(engaged) OVER () END AS {name}_rate,
       CASE WHEN {known} THEN avg(n_schools) OVER peers ELSE 0 END AS {name}_avg_schools,
       CASE WHEN {known} THEN avg(n_students) OVER peers ELSE 0 END AS {name}_avg_students
FROM ({teachers}) WINDOW peers AS (PARTITION BY {category})
"""

_BY_STATE = _ENCODINGS_TEMPLATE.format(
    name="state",
    category="state",
    known="state IS NOT NULL",
    teachers=LABELLED_TEACHERS,
)

_BY_CITY = _ENCODINGS_TEMPLATE.format(
    name="city",
    category="state, city",
    known="state IS NOT NULL AND city IS NOT NULL",
    teachers=LABELLED_TEACHERS,
)

STATE_FREQUENCIES = f"SELECT teacher_id, state, state_freq FROM ({_BY_STATE})"

STATE_RATES = f"SELECT teacher_id, state, state_rate FROM ({_BY_STATE})"

STATE_MEANS = f"SELECT teacher_id, state, state_avg_schools, state_avg_students FROM ({_BY_STATE})"

CITY_ENCODINGS = f"SELECT * EXCLUDE (state) FROM ({_BY_CITY})"
