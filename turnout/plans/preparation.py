"""Jobs that split, encode and scale labelled teachers for model training."""

from pyspark.sql import DataFrame, SparkSession

from turnout.operators.features import FEATURES, FeatureEncoder, Preprocessing
from turnout.operators.metrics import class_metrics
from turnout.operators.profiles import DATE_FEATURES, FLAGS, with_row_features
from turnout.operators.rollups import class_balance, summarize_engagement
from turnout.operators.sampling import HOLD_OUTS, assign_splits
from turnout.plans.engagement import load_labelled_teachers
from turnout.session import run_concurrently
from turnout.sources.fitted import save_fitted
from turnout.sources.tables import create_local_table, write_tables
from turnout.workspace import Store, materialize, resolve_output_folder, scratch


def materialize_teacher_features(
    labelled_df: DataFrame,
    key: str = "teacher_id",
    *extra_columns: str,
    store: Store = materialize,
) -> DataFrame:
    """Materialize the columns needed for fitting so that registrations are scanned only once."""
    columns = (
        key,
        "engaged",
        "n_schools",
        "n_students",
        "state",
        *FLAGS,
        *DATE_FEATURES,
        *extra_columns,
    )
    return store(with_row_features(labelled_df).select(*columns))


def split_and_scale(
    labelled_df: DataFrame,
    key: str = "teacher_id",
    encode_on_train: bool = False,
    store: Store = materialize,
) -> tuple[DataFrame, Preprocessing]:
    """Split teachers and return their scaled features along with the fitted preprocessing.

    The scaler is fitted on the training split. State encodings and medians are fitted on all
    teachers, unless ``encode_on_train`` is set to prevent leakage of held-out labels. The returned
    DataFrame depends on the split data materialized by ``store``.
    """
    with scratch() as temp_store:
        features_df = materialize_teacher_features(labelled_df, key, store=temp_store)
        split_df, encoder = run_concurrently(
            labelled_df.sparkSession,
            lambda: store(assign_splits(features_df, key, "engaged")),
            lambda: None if encode_on_train else FeatureEncoder.fit(features_df),
        )
    preprocessing = Preprocessing.fit(split_df.filter("split = 'train'"), encoder)
    return preprocessing.transform(split_df), preprocessing


def build_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the labelled feature table for all teachers, with feature screening and imputation.

    Writes ``features``, ``class_counts``, ``feature_screen`` and the fitted ``encoder``.
    """
    output = resolve_output_folder(spark, output, "features")
    features_df = materialize_teacher_features(load_labelled_teachers(spark, data_dir))
    encoder = FeatureEncoder.fit(features_df)
    save_fitted(spark, encoder, f"{output}/encoder")
    screening_rows = [
        (name, name in encoder.kept, encoder.imputer.medians.get(name))
        for name in FEATURES
    ]
    return write_tables(
        output,
        features=encoder.transform(features_df).select(
            "teacher_id", "engaged", *FEATURES
        ),
        class_counts=class_balance(features_df),
        feature_screen=create_local_table(
            spark, screening_rows, "feature string, kept boolean, median double"
        ),
    )["features"]


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the teachers and assign the training rows to five stratified folds."""
    return assign_splits(_labels(spark, data_dir), "teacher_id", "engaged")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the teachers 80/20 into train and test sets, with no validation set."""
    test_holdout = {"test": HOLD_OUTS["test"]}
    return assign_splits(
        _labels(spark, data_dir), "teacher_id", "engaged", test_holdout
    ).drop("fold")


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the teachers 64/16/20, stratified by label and with exact split sizes."""
    return stratified_folds(spark, data_dir).drop("fold")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and engagement rate of the train, validation and test sets."""
    return summarize_engagement(train_validation_test_split(spark, data_dir), "split")


def constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for a baseline that always predicts no engagement."""
    test_df = train_validation_test_split(spark, data_dir).filter("split = 'test'")
    return class_metrics(test_df.selectExpr("engaged AS label", "0 AS prediction"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every teacher's features using statistics from the training split."""
    scaled_df, _ = split_and_scale(load_labelled_teachers(spark, data_dir))
    return scaled_df.select("teacher_id", "engaged", "split", *FEATURES)


def train_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled features, fitting the encoder on the training split to avoid label leakage."""
    features_df = materialize_teacher_features(load_labelled_teachers(spark, data_dir))
    split_df = materialize(assign_splits(features_df, "teacher_id", "engaged"))
    encoder = FeatureEncoder.fit(split_df.filter("split = 'train'"))
    return encoder.transform(split_df).select(
        "teacher_id", "engaged", "split", *FEATURES
    )


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_labelled_teachers(spark, data_dir).select("teacher_id", "engaged")
    )
