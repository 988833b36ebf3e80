"""Every job that SQL can state returns what DuckDB computes from the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, run_sql
from turnout.plans import (
    audits,
    audits_sql,
    diagnostics,
    diagnostics_sql,
    engagement,
    engagement_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    preparation,
    preparation_sql,
    signups,
    signups_sql,
)
from turnout.streaming import messages, monitoring, registrations, stored_tables_sql

SQL_BY_JOB = {
    audits.table_row_counts: audits_sql.TABLE_ROW_COUNTS,
    audits.registration_audit: audits_sql.REGISTRATION_AUDIT,
    audits.date_parse_audit: audits_sql.DATE_PARSE_AUDIT,
    engagement.school_rollup: engagement_sql.SCHOOL_ROLLUP,
    engagement.student_rollup: engagement_sql.STUDENT_ROLLUP,
    engagement.teacher_engagement: engagement_sql.TEACHER_ENGAGEMENT,
    engagement.label_distribution: engagement_sql.LABEL_DISTRIBUTION,
    engagement.engagement_rate: engagement_sql.ENGAGEMENT_RATE,
    engagement.state_profile: engagement_sql.STATE_PROFILE,
    engagement.engagement_by_signup_time: engagement_sql.ENGAGEMENT_BY_SIGNUP_TIME,
    engagement.engagement_by_profile: engagement_sql.ENGAGEMENT_BY_PROFILE,
    engagement.registration_funnel: engagement_sql.REGISTRATION_FUNNEL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.metrics_by_state: evaluation_sql.METRICS_BY_STATE,
    evaluation.baseline_lift: evaluation_sql.BASELINE_LIFT,
    evaluation.roc_auc: evaluation_sql.ROC_AUCS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.rank_logged_models: evaluation_sql.MODEL_RANKING,
    evaluation.blend_logged_scores: evaluation_sql.BLENDED_SCORES,
    evaluation.best_f1_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORT,
    exports.export_header_check: exports_sql.HEADER_CHECK,
    exports.export_rejects: exports_sql.REJECTS,
    exports.read_teacher_export: exports_sql.TEACHER_RECORDS,
    exports.read_registration_exports: exports_sql.REGISTRATION_RECORDS,
    exports.infer_export_schema: exports_sql.COLUMN_TYPES,
    exports.coverage_screen: exports_sql.FEATURE_COVERAGE,
    features.profile_flags: features_sql.PROFILE_FLAGS,
    features.parse_epoch_dates: features_sql.PARSED_DATES,
    features.temporal_features: features_sql.TEMPORAL_FEATURES,
    features.temporal_features_lenient: features_sql.LENIENT_TEMPORAL_FEATURES,
    features.median_impute: features_sql.IMPUTED_DATE_FEATURES,
    features.frequency_encode: features_sql.STATE_FREQUENCIES,
    features.target_encode: features_sql.STATE_RATES,
    features.group_mean_encode: features_sql.STATE_MEANS,
    features.city_encodings: features_sql.CITY_ENCODINGS,
    preparation.build_feature_table: preparation_sql.FEATURE_TABLE,
    preparation.stratified_folds: preparation_sql.FOLDS,
    preparation.stratified_split: preparation_sql.TWO_WAY_SPLIT,
    preparation.train_validation_test_split: preparation_sql.SPLITS,
    preparation.split_summary: preparation_sql.SPLIT_SUMMARY,
    preparation.constant_baseline: preparation_sql.CONSTANT_BASELINE,
    preparation.standardize: preparation_sql.STANDARDIZED_FEATURES,
    preparation.train_only_features: preparation_sql.TRAIN_ONLY_FEATURES,
    signups.merge_signups: signups_sql.MERGED_TEACHERS,
    signups.transform_signups: signups_sql.MESSAGE_FEATURES,
    signups.gaussian_naive_bayes: signups_sql.NAIVE_BAYES_SCORES,
    diagnostics.encoding_leakage: diagnostics_sql.ENCODING_LEAKAGE,
    diagnostics.signup_drift: diagnostics_sql.SIGNUP_DRIFT,
    diagnostics.score_reliability: diagnostics_sql.SCORE_RELIABILITY,
    registrations.stream_student_rollup: engagement_sql.STUDENT_ROLLUP,
    registrations.stream_state_profile: stored_tables_sql.STATE_ENGAGEMENT,
    messages.stream_signup_counts: stored_tables_sql.DAILY_COUNTS,
    monitoring.stream_model_monitor: stored_tables_sql.WEEKLY_METRICS,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """The outcome of each selected job. Batch jobs run side by side, and streams one at a time."""
    own_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected = dict.fromkeys(test.callspec.params["job"] for test in own_tests)

    def run(job):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as batches, ThreadPoolExecutor(1) as streams:
        pools = {
            job: streams if job.__name__.startswith("stream_") else batches
            for job in selected
        }
        return {job: pool.submit(run, job) for job, pool in pools.items()}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_statement(results, data_dir, job):
    assert_same_table(results[job].result(), run_sql(data_dir, SQL_BY_JOB[job]))
