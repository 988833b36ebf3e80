"""Jobs that evaluate, rank, blend and calibrate models from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.measures import (
    CONFUSION_COLUMNS,
    class_measures,
    predicted_class,
)
from turnout.learners.comparison import ENSEMBLE_SIZE
from turnout.operators import metrics, roc
from turnout.operators.bootstrap import bootstrap_f1_intervals
from turnout.operators.calibration import fit_sigmoids
from turnout.operators.lookup import Lookup
from turnout.operators.ranking import with_place
from turnout.plans.reports import write_test_tables
from turnout.sources.tables import read_table, write_table
from turnout.workspace import materialize, resolve_output_folder

_MODEL_STAGE_KEYS = ("model", "stage")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and stage, with shares normalized by actual class."""
    outcomes_df = metrics.count_outcomes(
        _read_score_log(spark, data_dir), _MODEL_STAGE_KEYS
    )
    return metrics.confusion_cells(outcomes_df, _MODEL_STAGE_KEYS)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and ROC AUC per model and stage."""
    return metrics.evaluate(_read_score_log(spark, data_dir), _MODEL_STAGE_KEYS)


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per model, stage and state to compare performance across states."""
    return metrics.evaluate(
        _read_score_log(spark, data_dir), [*_MODEL_STAGE_KEYS, "state"]
    )


def baseline_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's F1 per stage with baselines that always predict one class."""
    outcomes_df = metrics.count_outcomes(
        _read_score_log(spark, data_dir), _MODEL_STAGE_KEYS
    )
    return metrics.compute_baseline_lift(outcomes_df, _MODEL_STAGE_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model, stage and fold."""
    return roc.compute_roc_auc(
        _read_score_log(spark, data_dir), [*_MODEL_STAGE_KEYS, "fold"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per model and stage, dropping redundant points."""
    return roc.compute_roc_curve(_read_score_log(spark, data_dir), _MODEL_STAGE_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per model and stage to within 0.001, without shuffling the score log."""
    return roc.estimate_roc_auc(_read_score_log(spark, data_dir), _MODEL_STAGE_KEYS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ROC curve of each model and stage to 101 points for plotting."""
    return roc.estimate_roc_curve(_read_score_log(spark, data_dir), _MODEL_STAGE_KEYS)


def rank_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by validation F1, report their cross-validation F1 and flag the top models."""
    is_cv = F.col("stage") == "cv"
    holdout_df = _read_score_log(spark, data_dir).filter(
        "stage = 'validation' OR stage = 'cv' AND fold IS NOT NULL"
    )
    metrics_df = metrics.class_metrics(
        holdout_df.withColumn("fold", F.when(is_cv, F.col("fold"))),
        [*_MODEL_STAGE_KEYS, "fold"],
    )
    fold_f1 = F.when(is_cv, F.col("f1"))
    per_model_df = metrics_df.groupBy("model").agg(
        F.max(F.when(~is_cv, F.col("f1"))).alias("validation_f1"),
        F.count(fold_f1).alias("n_folds"),
        F.avg(fold_f1).alias("cv_f1"),
        F.stddev_pop(fold_f1).alias("cv_f1_sd"),
    )
    validated_df = materialize(per_model_df.filter("validation_f1 IS NOT NULL"))
    rank_flags = {
        "is_best": F.col("place") == 1,
        "top_three": F.col("place") <= ENSEMBLE_SIZE,
    }
    return with_place(validated_df, "validation_f1", ["model"]).withColumns(rank_flags)


def blend_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average scores per teacher and stage over the top three models (by validation F1) with valid scores."""
    score_log_df = _read_score_log(spark, data_dir)
    candidates_df = (
        score_log_df.groupBy("model")
        .agg(
            F.bool_or(roc.has_valid_score()).alias("scores"),
            *metrics.outcome_count_exprs("stage = 'validation'"),
        )
        .filter("scores AND tp + fp + fn + tn > 0")
        .withColumns(class_measures())
    )
    ensemble_models = [
        row.model
        for row in candidates_df.orderBy(F.desc("f1"), "model").take(ENSEMBLE_SIZE)
    ]
    blended_df = (
        score_log_df.filter(
            roc.has_valid_score() & F.col("model").isin(ensemble_models)
        )
        .groupBy("teacher_id", "stage", "model")
        .agg(F.avg("score").alias("vote"))
        .groupBy("teacher_id", "stage")
        .agg(F.count("*").cast("int").alias("n_votes"), F.avg("vote").alias("score"))
    )
    # Round so that floating-point summation order cannot flip a prediction at the decision threshold.
    return blended_df.withColumn("prediction", predicted_class(F.round("score", 9)))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid probability calibration (Platt scaling) on each model's cross-validation scores."""
    cv_scores_df = roc.filter_valid_scores(
        _read_score_log(spark, data_dir).filter("stage = 'cv'")
    )
    return fit_sigmoids(roc.count_by_score(cv_scores_df, ["model"]), ["model"])


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's validation F1, and report its test F1."""
    scores_df = roc.filter_valid_scores(_read_score_log(spark, data_dir))
    thresholds_df = roc.find_best_threshold(
        scores_df.filter("stage = 'validation'"), ["model"]
    )
    threshold_lookup = Lookup.of(
        thresholds_df.withColumnRenamed("f1", "validation_f1"), ["model"]
    )
    test_df = scores_df.filter("stage = 'test'").select(
        "teacher_id", "model", "label", "score"
    )
    predictions_df = threshold_lookup.attach(test_df).withColumn(
        "prediction", F.expr("int(score >= threshold)")
    )
    test_f1_df = metrics.class_metrics(predictions_df, ["model"]).selectExpr(
        "model", "f1 AS test_f1"
    )
    return threshold_lookup.table.join(test_f1_df, "model", "left")


def evaluation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the model with the best validation F1 and evaluate its test predictions.

    Writes ``confusion_matrix``, ``roc_curve`` if the selected model has scores, and the one-row
    ``report``, which is empty if no model was validated.
    """
    output = resolve_output_folder(spark, output, "evaluation")
    score_log_df = _read_score_log(spark, data_dir)
    best_model, validation_f1, n_models = _select_best_model(score_log_df)
    test_df = score_log_df.filter(
        (F.col("stage") == "test") & (F.col("model") == F.lit(best_model))
    )
    report_df = write_test_tables(
        materialize(test_df.select("label", "prediction", "score")), output
    ).select(
        F.lit(best_model).cast("string").alias("best_model"),
        F.lit(validation_f1).cast("double").alias("validation_f1"),
        F.lit(n_models).cast("bigint").alias("n_models"),
        *CONFUSION_COLUMNS,
        *("accuracy", "precision", "recall", "f1", "auc", "lift_pct"),
    )
    return write_table(report_df.filter("n_models > 0"), f"{output}/report")


def f1_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each model's test F1 and its gap to the best model on validation."""
    score_log_df = _read_score_log(spark, data_dir)
    return bootstrap_f1_intervals(
        score_log_df.filter("stage = 'test'"),
        "teacher_id",
        leader=_select_best_model(score_log_df)[0],
    )


def _select_best_model(score_log_df: DataFrame) -> tuple[str | None, float | None, int]:
    """Return the model with the best validation F1, its F1 and the number of validated models."""
    sort_key = F.struct(-F.col("f1"), "model")
    validation_metrics_df = metrics.class_metrics(
        score_log_df.filter("stage = 'validation'"), ["model"]
    )
    return validation_metrics_df.agg(
        F.min_by("model", sort_key), F.max("f1"), F.count("*")
    ).first()


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")
