"""Expanding-window backtest that refits the model at the start of each month and scores its sign-ups."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import parse_date
from turnout.learners.catalog import LEARNERS
from turnout.learners.training_set import TrainingSet
from turnout.operators.features import Preprocessing
from turnout.operators.metrics import evaluate
from turnout.operators.rollups import summarize_engagement
from turnout.plans.engagement import load_labelled_teachers
from turnout.plans.preparation import materialize_teacher_features
from turnout.session import map_concurrently
from turnout.sources.tables import create_local_table, write_table
from turnout.workspace import materialize, resolve_output_folder


def monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "logistic_regression",
) -> DataFrame:
    """Score each monthly sign-up cohort using preprocessing and a model fitted only on earlier months.

    The score is null if the teacher has no sign-up date or the earlier months do not contain both
    classes. Writes ``monthly_metrics`` for the months that were scored.
    """
    labelled_df = load_labelled_teachers(spark, data_dir)
    signup_ts = (
        parse_date("registered_raw")
        if "registered_raw" in labelled_df.columns
        else F.lit(None)
    )
    with_month_df = labelled_df.withColumn(
        "signup_month", F.trunc(signup_ts.cast("date"), "month")
    )
    features_df = materialize_teacher_features(
        with_month_df, "teacher_id", "signup_month"
    )

    # Safe to collect: parsed dates end in 2262, so there are at most 3,508 months.
    history_sizes = []
    trainable_months = []
    n_prior = 0
    n_prior_engaged = 0
    for cohort in sorted(
        summarize_engagement(features_df, "signup_month").dropna().collect()
    ):
        history_sizes.append((cohort.signup_month, n_prior))
        if 0 < n_prior_engaged < n_prior:
            trainable_months.append(cohort.signup_month)
        n_prior = n_prior + cohort.n_teachers
        n_prior_engaged = n_prior_engaged + cohort.n_engaged

    def score_month(month: date) -> DataFrame:
        history_df = features_df.filter(F.col("signup_month") < month)
        preprocessing = Preprocessing.fit(history_df)
        input_exprs = ("teacher_id AS key", "engaged AS label", "0 AS fold", "features")
        with TrainingSet(
            preprocessing.transform(history_df).selectExpr(*input_exprs)
        ) as training_set:
            fitted_model = LEARNERS[model].fit(training_set)
        cohort_df = preprocessing.transform(
            features_df.filter(F.col("signup_month") == month)
        ).selectExpr(*input_exprs)
        return materialize(
            fitted_model.score(cohort_df).select("key", "score", "prediction")
        )

    empty_df = create_local_table(
        spark, [], "teacher_id bigint, score double, prediction int"
    )
    scores_df = reduce(
        DataFrame.union,
        map_concurrently(spark, score_month, trainable_months),
        empty_df,
    )
    sizes_df = F.broadcast(
        create_local_table(spark, history_sizes, "signup_month date, n_history bigint")
    )
    df = (
        features_df.join(sizes_df, "signup_month", "left")
        .fillna(0, ["n_history"])
        .join(scores_df, "teacher_id", "left")
    )
    backtest_df = materialize(
        df.select(
            "teacher_id", "signup_month", "n_history", "engaged", "score", "prediction"
        )
    )
    metrics_df = evaluate(
        backtest_df.withColumnRenamed("engaged", "label"), ["signup_month"]
    )
    write_table(
        metrics_df,
        f"{resolve_output_folder(spark, output, 'backtest')}/monthly_metrics",
    )
    return backtest_df
