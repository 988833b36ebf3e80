"""DuckDB SQL equivalents of the jobs in ``preparation``."""

from turnout.operators.features import FEATURES
from turnout.operators.profiles import DATE_FEATURES
from turnout.plans.engagement_sql import TEACHERS_WITH_FEATURES, ENGAGEMENT_MEASURES


def encoded_features_sql(columns: str, source: str, fit_table: str) -> str:
    """Build a query for ``columns`` and the twelve features of ``source``, fitted on ``fit_table``."""
    date_columns = ", ".join(
        f"""CASE WHEN (SELECT 2 * count({name}) > count(*) FROM {fit_table})
            THEN coalesce({name}, (SELECT median({name}::DOUBLE) FROM {fit_table})) END AS {name}"""
        for name in DATE_FEATURES
    )
    return f"""
SELECT {columns}, has_city::DOUBLE AS has_city, has_state::DOUBLE AS has_state,
       profile_complete::DOUBLE AS profile_complete, coalesce(size, 0)::DOUBLE AS state_freq,
       coalesce(rate, (SELECT avg(engaged) FROM {fit_table})) AS state_rate,
       coalesce(mean_schools, 0) AS state_avg_schools,
       coalesce(mean_students, 0) AS state_avg_students, {date_columns}
FROM {source} LEFT JOIN (
    SELECT state, count(*) AS size, avg(engaged) AS rate, avg(n_schools) AS mean_schools,
           avg(n_students) AS mean_students
    FROM {fit_table} GROUP BY state
) USING (state)
"""


def scaled_features_sql(columns: str, source: str, fit_table: str) -> str:
    """Build a query for ``columns`` and the features of ``source``, scaled by ``fit_table`` statistics."""
    scaled_columns = ", ".join(f"""({name} - (SELECT avg({name}) FROM {fit_table})) / (
            SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM {fit_table}
        ) AS {name}""" for name in FEATURES)
    return f"SELECT {columns}, {scaled_columns} FROM {source}"


# Defines the ``assigned`` CTE: teachers with their row-level features, split and fold.
SPLIT_ASSIGNMENT_CTES = f"""
WITH shuffled AS (
    SELECT *, count(*) OVER () AS total, sum(engaged) OVER () AS positives,
           row_number() OVER (
               PARTITION BY engaged ORDER BY left(md5('42:' || teacher_id), 15), teacher_id
           ) AS nth
    FROM ({TEACHERS_WITH_FEATURES})
), sized AS (
    SELECT *, (total + 4) // 5 AS n_test,
           (2 * n_test * positives + total - 1) // (2 * total) AS test_positives,
           total - n_test AS rest, (rest + 4) // 5 AS n_validation,
           (2 * n_validation * (positives - test_positives) + rest - 1)
               // nullif(2 * rest, 0) AS validation_positives,
           if(engaged = 1, test_positives, n_test - test_positives) AS in_test,
           if(engaged = 1, validation_positives, n_validation - validation_positives) AS in_validation,
           rest - n_validation - positives + test_positives + validation_positives AS train_negatives
    FROM shuffled
), assigned AS MATERIALIZED (
    SELECT *,
           CASE WHEN nth <= in_test THEN 'test'
                WHEN nth <= in_test + in_validation THEN 'validation' ELSE 'train' END AS split,
           CASE WHEN nth > in_test + in_validation
                THEN (nth - 1 - in_test - in_validation + engaged * train_negatives) % 5
           END::INTEGER AS fold
    FROM sized
)
"""

_BASE_COLUMNS = "teacher_id, engaged, split"

FOLDS = f"{SPLIT_ASSIGNMENT_CTES} SELECT {_BASE_COLUMNS}, fold FROM assigned"

SPLITS = f"{SPLIT_ASSIGNMENT_CTES} SELECT {_BASE_COLUMNS} FROM assigned"

TWO_WAY_SPLIT = f"""
{SPLIT_ASSIGNMENT_CTES} SELECT teacher_id, engaged, if(split = 'test', 'test', 'train') AS split FROM assigned
"""

SPLIT_SUMMARY = f"{SPLIT_ASSIGNMENT_CTES} SELECT split, {ENGAGEMENT_MEASURES} FROM assigned GROUP BY split"

CONSTANT_BASELINE = f"""
{SPLIT_ASSIGNMENT_CTES}
SELECT count(*) AS n, 0::BIGINT AS tp, 0::BIGINT AS fp, count(*) FILTER (engaged = 1) AS fn,
       count(*) FILTER (engaged = 0) AS tn, coalesce(avg(1 - engaged), 0) AS accuracy,
       0::DOUBLE AS "precision", 0::DOUBLE AS recall, 0::DOUBLE AS f1
FROM assigned WHERE split = 'test'
"""

TRAIN_ONLY_FEATURES = f"""
{SPLIT_ASSIGNMENT_CTES}, train AS (FROM assigned WHERE split = 'train')
{encoded_features_sql(_BASE_COLUMNS, "assigned", "train")}
"""

STANDARDIZED_FEATURES = f"""
{SPLIT_ASSIGNMENT_CTES}, encoded AS MATERIALIZED ({encoded_features_sql(_BASE_COLUMNS, "assigned", "assigned")}),
train AS (FROM encoded WHERE split = 'train')
{scaled_features_sql(_BASE_COLUMNS, "encoded", "train")}
"""

FEATURE_TABLE = f"""
WITH described AS MATERIALIZED ({TEACHERS_WITH_FEATURES})
{encoded_features_sql("teacher_id, engaged", "described", "described")}
"""
