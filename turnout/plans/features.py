"""Feature engineering jobs, each deriving one group of features for every teacher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import parse_date
from turnout.operators import profiles
from turnout.operators.encoding import (
    CategoryEncoder,
    encoding_column_names,
    with_frequency,
)
from turnout.operators.preprocessing import MedianImputer, sketch_medians
from turnout.plans.engagement import load_labelled_teachers
from turnout.sources.tables import read_table


def profile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each teacher's profile has a city, a state, and both."""
    teachers_df = read_table(spark, data_dir, "teachers")
    return profiles.with_profile_flags(teachers_df).select(
        "teacher_id", *profiles.FLAGS
    )


def parse_epoch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each teacher's ``/Date(millis)/`` sign-up and birth dates into UTC timestamps."""
    return read_table(spark, data_dir, "teachers").select(
        "teacher_id",
        parse_date("registered_raw").alias("registered_at"),
        parse_date("birth_raw").alias("born_at"),
    )


def temporal_features(
    spark: SparkSession, data_dir: str, lenient: bool = False
) -> DataFrame:
    """Derive calendar fields, daypart, age and age band from the available date columns."""
    features_df = profiles.with_temporal_features(
        read_table(spark, data_dir, "teachers"), lenient
    )
    available_cols = [
        name for name in profiles.TEMPORAL_FEATURES if name in features_df.columns
    ]
    return features_df.select("teacher_id", *available_cols)


def temporal_features_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive temporal features, also accepting pre-1970 dates, timezone offsets and hour 0."""
    return temporal_features(spark, data_dir, lenient=True)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing date features with exact medians and count the imputed values per teacher."""
    feature_cols = profiles.DATE_FEATURES
    features_df = profiles.with_row_features(read_table(spark, data_dir, "teachers"))
    imputer = MedianImputer.fit(features_df, feature_cols)
    imputed_flags = [
        F.isnull(name).cast("int")
        for name in feature_cols
        if imputer.medians[name] is not None
    ]
    with_count_df = features_df.withColumn("n_imputed", sum(imputed_flags, F.lit(0)))
    return imputer.transform(with_count_df).select(
        "teacher_id", *feature_cols, "n_imputed"
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of every date feature, with exact non-null and null counts."""
    features_df = profiles.with_row_features(read_table(spark, data_dir, "teachers"))
    return sketch_medians(features_df, profiles.DATE_FEATURES)


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each teacher's state as its teacher count; a null state defaults to 0."""
    teachers_df = read_table(spark, data_dir, "teachers").select("teacher_id", "state")
    return with_frequency(teachers_df, ["state"], "state_freq").select(
        *teachers_df.columns, "state_freq"
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each teacher's state as its engagement rate; a null state defaults to the global rate."""
    return _encode_category(spark, data_dir, "state").select(
        "teacher_id", "state", "state_rate"
    )


def group_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each teacher's state as its mean school and student counts; a null state defaults to 0."""
    mean_cols = ("state_avg_schools", "state_avg_students")
    return _encode_category(spark, data_dir, "state").select(
        "teacher_id", "state", *mean_cols
    )


def city_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all four encodings to the high-cardinality (state, city) category."""
    return _encode_category(spark, data_dir, "state", "city").select(
        "teacher_id", *encoding_column_names("city")
    )


def _encode_category(spark: SparkSession, data_dir: str, *category: str) -> DataFrame:
    """Encode ``category`` for every teacher, using its last column name as the output column prefix."""
    encoder = CategoryEncoder.fit(
        load_labelled_teachers(spark, data_dir), category, category[-1]
    )
    return encoder.transform(
        read_table(spark, data_dir, "teachers").select("teacher_id", *category)
    )
