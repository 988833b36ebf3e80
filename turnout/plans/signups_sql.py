"""DuckDB SQL equivalents of the jobs in ``signups``."""

from turnout.operators.features import FEATURES
from turnout.plans.engagement_sql import TEACHERS_WITH_FEATURES, row_features_sql
from turnout.plans.preparation_sql import encoded_features_sql, scaled_features_sql

MERGED_TEACHERS = """
WITH latest AS (
    FROM signup_feed
    QUALIFY row_number() OVER (PARTITION BY teacher_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT m.teacher_id, m.state, m.city, m.registered_raw, m.birth_raw, m.message_id,
       CASE WHEN t.teacher_id IS NULL THEN 'inserted'
            WHEN m.state IS DISTINCT FROM t.state OR m.city IS DISTINCT FROM t.city
                 OR m.registered_raw IS DISTINCT FROM t.registered_raw
                 OR m.birth_raw IS DISTINCT FROM t.birth_raw THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM latest m LEFT JOIN teachers t ON m.teacher_id = t.teacher_id
UNION ALL
SELECT *, NULL, 'unchanged' FROM teachers ANTI JOIN latest USING (teacher_id)
"""

# Defines the ``known`` (scaled teacher features) and ``arrived`` (scaled message features) CTEs.
SCALED_FEATURE_CTES = f"""
WITH described AS MATERIALIZED ({TEACHERS_WITH_FEATURES}),
messages AS ({row_features_sql("(SELECT DISTINCT * FROM signup_feed)")}),
raw_known AS MATERIALIZED ({encoded_features_sql("teacher_id, engaged", "described", "described")}),
raw_arrived AS ({encoded_features_sql("message_id, teacher_id", "messages", "described")}),
known AS MATERIALIZED ({scaled_features_sql("teacher_id, engaged", "raw_known", "raw_known")}),
arrived AS MATERIALIZED ({scaled_features_sql("message_id, teacher_id", "raw_arrived", "raw_known")})
"""

MESSAGE_FEATURES = f"{SCALED_FEATURE_CTES} FROM arrived"

UNPIVOT_FEATURES = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{', '.join(FEATURES)}]) AS x"
)

NAIVE_BAYES_SCORES = f"""
{SCALED_FEATURE_CTES}, known_values AS (SELECT engaged, {UNPIVOT_FEATURES} FROM known), normals AS (
    SELECT engaged, feature, count(*) AS n, avg(x) AS mean, var_pop(x) + 1e-9 * (
               SELECT max(v) FROM (SELECT var_pop(x) AS v FROM known_values GROUP BY feature)
           ) AS variance
    FROM known_values GROUP BY engaged, feature
), evidence AS (
    SELECT message_id, teacher_id, feature, sum((2 * engaged - 1) * ln(n)) AS prior_odds,
           sum((1 - 2 * engaged) * (x - mean) ** 2 / variance) / 2
               + sum((1 - 2 * engaged) * ln(variance)) / 2 AS odds
    FROM (SELECT message_id, teacher_id, {UNPIVOT_FEATURES} FROM arrived) JOIN normals USING (feature)
    GROUP BY ALL
), posteriors AS (
    SELECT message_id, teacher_id, 1 / (1 + exp(least(-max(prior_odds) - sum(odds), 700))) AS p
    FROM evidence GROUP BY ALL
)
SELECT message_id, teacher_id, if(p < 1e-300, 0, p) AS score, (p > 0.5)::INTEGER AS prediction
FROM posteriors
"""
