"""DuckDB SQL equivalents of the ``diagnostics`` jobs."""

from turnout.plans.evaluation_sql import VALID_SCORES, rank_sum_auc_sql
from turnout.plans.preparation_sql import SPLIT_ASSIGNMENT_CTES
from turnout.plans.signups_sql import UNPIVOT_FEATURES, SCALED_FEATURE_CTES

ENCODING_LEAKAGE = f"""
{SPLIT_ASSIGNMENT_CTES}, keyed AS (
    SELECT *, unnest(['state', 'city']) AS category,
           unnest([[state], [state, city]]) AS place
    FROM (SELECT *, unnest(['all', 'train']) AS fitted_on FROM assigned)
), rates AS (
    SELECT category, fitted_on, engaged AS label, coalesce(
               avg(if(list_count(place) = len(place), seen, NULL))
                   OVER (PARTITION BY category, fitted_on, place),
               avg(seen) OVER (PARTITION BY category, fitted_on)
           ) AS score
    FROM (SELECT *, if(fitted_on IN ('all', split), engaged, NULL) AS seen FROM keyed)
    QUALIFY split <> 'train'
)
{rank_sum_auc_sql("category, fitted_on", "rates")}
"""

SIGNUP_DRIFT = f"""
{SCALED_FEATURE_CTES}
SELECT feature, teacher_mean, feed_mean, (feed_mean - teacher_mean) / spread AS shift
FROM (
    SELECT feature, avg(x) AS teacher_mean, if(min(x) < max(x), stddev_pop(x), NULL) AS spread
    FROM (SELECT {UNPIVOT_FEATURES} FROM raw_known) WHERE x IS NOT NULL GROUP BY feature
) LEFT JOIN (
    SELECT feature, avg(x) AS feed_mean FROM (SELECT {UNPIVOT_FEATURES} FROM raw_arrived) GROUP BY feature
) USING (feature)
"""

SCORE_RELIABILITY = f"""
SELECT model, least(floor(score * 10), 9)::INTEGER AS band, count(*) AS n, avg(score) AS mean_score,
       avg(label) AS engagement_rate
FROM {VALID_SCORES} GROUP BY ALL
"""
