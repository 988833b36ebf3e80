"""DuckDB SQL equivalents of the ``evaluation`` jobs."""

# Check NaN explicitly: Parquet statistics exclude it, so DuckDB may skip a range filter they appear to satisfy.
_HAS_VALID_SCORE = "score BETWEEN 0 AND 1 AND NOT isnan(score)"

VALID_SCORES = f"(SELECT * FROM score_log WHERE label IN (0, 1) AND {_HAS_VALID_SCORE})"

_OUTCOME_COUNTS = """
count(*) AS n, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 1 AND prediction = 0) AS fn,
count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""


def class_metrics_sql(group_cols: str) -> str:
    """Build a query for confusion counts, accuracy, precision, recall and F1 per score log group."""
    return f"""
SELECT *, (tp + tn) / n AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT {group_cols}, {_OUTCOME_COUNTS}
    FROM score_log WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY ALL
)
"""


def rank_sum_auc_sql(group_cols: str, source: str = VALID_SCORES) -> str:
    """Build a query for each group's ROC AUC from the rank sum of its positives (Mann-Whitney U)."""
    return f"""
SELECT {group_cols}, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
       (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM {source} WINDOW ascending AS (PARTITION BY {group_cols} ORDER BY score)
) GROUP BY {group_cols}
"""


def _metrics_with_auc_sql(*group_cols: str) -> str:
    join_condition = " AND ".join(
        f"m.{name} IS NOT DISTINCT FROM a.{name}" for name in group_cols
    )
    return f"""
SELECT m.*, a.auc FROM ({class_metrics_sql(", ".join(group_cols))}) m
LEFT JOIN ({rank_sum_auc_sql(", ".join(group_cols))}) a ON {join_condition}
"""


_METRICS_BY_STAGE = class_metrics_sql("model, stage")

CLASSIFICATION_METRICS = _metrics_with_auc_sql("model", "stage")

METRICS_BY_STATE = _metrics_with_auc_sql("model", "stage", "state")

ROC_AUCS = rank_sum_auc_sql("model, stage, fold")

CONFUSION_MATRIX = f"""
SELECT *, n / nullif(sum(n) OVER (PARTITION BY model, stage, label), 0) AS share
FROM (
    SELECT model, stage, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
           unnest([tn, fp, fn, tp]) AS n
    FROM ({_METRICS_BY_STAGE})
)
"""

BASELINE_LIFT = f"""
SELECT *, f1 - baseline_f1 AS f1_gain,
       100 * (f1 - baseline_f1) / greatest(baseline_f1, 0.001) AS lift_pct
FROM (
    SELECT model, stage, unnest([0, 1]) AS baseline_class, f1,
           unnest([0, 2 * (tp + fn) / (n + tp + fn)]) AS baseline_f1
    FROM ({_METRICS_BY_STAGE})
)
"""

ROC_CURVES = f"""
WITH steps AS (
    SELECT model, stage, score AS threshold, sum(label) AS pos, sum(1 - label) AS neg
    FROM {VALID_SCORES} GROUP BY ALL
), corners AS (
    SELECT model, stage, threshold, sum(neg) OVER falling / sum(neg) OVER curve AS fpr,
           sum(pos) OVER falling / sum(pos) OVER curve AS tpr
    FROM steps
    WINDOW curve AS (PARTITION BY model, stage),
           falling AS (PARTITION BY model, stage ORDER BY threshold DESC)
    QUALIFY sum(pos) OVER curve > 0 AND sum(neg) OVER curve > 0 AND (
        row_number() OVER falling = 1 OR pos IS DISTINCT FROM lead(pos) OVER falling
        OR neg IS DISTINCT FROM lead(neg) OVER falling
    )
)
SELECT model, stage,
       row_number() OVER (PARTITION BY model, stage ORDER BY threshold DESC) - 1 AS point_no,
       threshold, fpr, tpr
FROM (FROM corners UNION ALL SELECT DISTINCT model, stage, 'inf'::DOUBLE, 0, 0 FROM corners)
"""

MODEL_RANKING = f"""
WITH folds AS (
    SELECT model, count(*) AS n_folds, avg(f1) AS cv_f1, stddev_pop(f1) AS cv_f1_sd
    FROM ({class_metrics_sql("model, stage, fold")}) WHERE stage = 'cv' AND fold IS NOT NULL GROUP BY ALL
)
SELECT *, place = 1 AS is_best, place <= 3 AS top_three
FROM (
    SELECT model, f1 AS validation_f1, coalesce(n_folds, 0) AS n_folds, cv_f1, cv_f1_sd,
           (row_number() OVER (ORDER BY f1 DESC, model))::INTEGER AS place
    FROM ({_METRICS_BY_STAGE}) LEFT JOIN folds USING (model) WHERE stage = 'validation'
)
"""

BLENDED_SCORES = f"""
WITH votes AS (
    SELECT teacher_id, stage, model, avg(score) AS vote
    FROM score_log WHERE {_HAS_VALID_SCORE} GROUP BY ALL
), members AS (
    SELECT model FROM ({_METRICS_BY_STAGE})
    WHERE stage = 'validation' AND model IN (SELECT model FROM votes) ORDER BY f1 DESC, model LIMIT 3
)
SELECT teacher_id, stage, count(*)::INTEGER AS n_votes, avg(vote) AS score,
       (round(avg(vote), 9) > 0.5)::INTEGER AS prediction
FROM votes JOIN members USING (model) GROUP BY teacher_id, stage
"""

BEST_THRESHOLDS = f"""
WITH cut_offs AS (
    SELECT model, score AS threshold, count(*) OVER falling AS n_flagged,
           2 * sum(label) OVER falling
               / (count(*) OVER falling + sum(label) OVER (PARTITION BY model)) AS validation_f1
    FROM {VALID_SCORES} WHERE stage = 'validation'
    WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
), best AS (
    FROM cut_offs
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY validation_f1 DESC, threshold DESC) = 1
), tested AS (
    SELECT model, coalesce(2 * sum(label) FILTER (score >= threshold)
               / nullif(count(*) FILTER (score >= threshold) + sum(label), 0), 0) AS test_f1
    FROM {VALID_SCORES} JOIN best USING (model) WHERE stage = 'test' GROUP BY model
)
SELECT model, threshold, validation_f1, n_flagged, test_f1 FROM best LEFT JOIN tested USING (model)
"""

EVALUATION_REPORT = f"""
WITH measured AS ({CLASSIFICATION_METRICS}), winner AS (
    SELECT model AS best_model, f1 AS validation_f1, count(*) OVER () AS n_models
    FROM measured WHERE stage = 'validation' ORDER BY f1 DESC, model LIMIT 1
)
SELECT winner.*, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn,
       coalesce(tn, 0) AS tn, coalesce(accuracy, 0) AS accuracy,
       coalesce("precision", 0) AS "precision", coalesce(recall, 0) AS recall,
       coalesce(f1, 0) AS f1, auc, 100 * coalesce(f1, 0) / 0.001 AS lift_pct
FROM winner LEFT JOIN measured ON model = best_model AND stage = 'test'
"""
