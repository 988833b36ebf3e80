"""Jobs that label teachers and aggregate engagement metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import rollups
from turnout.operators.encoding import compute_category_stats
from turnout.operators.profiles import with_profile_flags, with_temporal_features
from turnout.sources.tables import read_table

# Maps each registration table to its id column.
REGISTRATIONS = {"schools": "school_id", "students": "student_id"}

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
REACH_SKETCH_BITS = 14


def load_labelled_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the teachers table with registration counts and the ``engaged`` label."""
    source_dfs = [
        read_table(spark, data_dir, table_name)
        for table_name in ("teachers", *REGISTRATIONS)
    ]
    return rollups.label_engagement(*source_dfs)


def school_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered and completed schools per teacher id, including ids not in the teachers table."""
    return rollups.count_schools(read_table(spark, data_dir, "schools"))


def student_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered and completed students and distinct grades per teacher id."""
    return rollups.count_students(read_table(spark, data_dir, "students"))


def teacher_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration counts per teacher, labelling those with any registration as engaged."""
    output_cols = ("teacher_id", "state", "city", *rollups.COUNT_COLUMNS, "engaged")
    return load_labelled_teachers(spark, data_dir).select(*output_cols)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each class; the share of class 1 is the engagement rate."""
    return rollups.class_balance(load_labelled_teachers(spark, data_dir))


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary with the teacher count, engaged count and engagement rate."""
    return rollups.summarize_engagement(load_labelled_teachers(spark, data_dir))


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teacher count, engagement rate and mean school and student counts per state."""
    with_state_df = load_labelled_teachers(spark, data_dir).filter("state IS NOT NULL")
    return compute_category_stats(with_state_df, ["state"], "state")


def engagement_by_signup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by month, weekday and daypart for teachers with a parseable sign-up date."""
    with_date_df = with_temporal_features(
        load_labelled_teachers(spark, data_dir)
    ).filter("reg_month IS NOT NULL")
    return rollups.summarize_engagement(
        with_date_df, "reg_month", "reg_weekday", "daypart"
    )


def engagement_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by the city and state completeness flags and age band."""
    features_df = with_temporal_features(
        with_profile_flags(load_labelled_teachers(spark, data_dir))
    )
    return rollups.summarize_engagement(
        features_df, "has_city", "has_state", "age_band"
    )


def registration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teachers per state who registered schools, students or both, with completion metrics."""
    teachers_df = read_table(spark, data_dir, "teachers")
    for table_name, id_col in REGISTRATIONS.items():
        registrations_df = read_table(spark, data_dir, table_name).filter(
            F.isnotnull(id_col)
        )
        count_exprs = {
            f"n_{table_name}": F.count("*"),
            f"n_{table_name}_done": F.count("completed_raw"),
        }
        per_teacher_df = rollups.roll_up(registrations_df, "teacher_id", **count_exprs)
        teachers_df = teachers_df.join(per_teacher_df, "teacher_id", "left").fillna(
            0, list(count_exprs)
        )
    has_schools = F.col("n_schools") > 0
    has_students = F.col("n_students") > 0
    n_started = F.col("n_schools") + F.col("n_students")
    n_completed = F.col("n_schools_done") + F.col("n_students_done")
    return teachers_df.groupBy("state").agg(
        F.count("*").alias("n_teachers"),
        F.count_if(has_schools & ~has_students).alias("n_schools_only"),
        F.count_if(has_students & ~has_schools).alias("n_students_only"),
        F.count_if(has_schools & has_students).alias("n_both"),
        F.count_if(rollups.is_engaged()).alias("n_engaged"),
        F.count_if(rollups.is_engaged() & (n_completed == n_started)).alias(
            "n_all_finished"
        ),
        F.try_divide(F.sum(n_completed), F.sum(n_started)).alias("finished_share"),
    )


def approx_state_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct schools and students registered by each state's teachers.

    Ids are pre-aggregated into one HyperLogLog sketch per teacher before the join, then merged per state.
    """
    teachers_df = read_table(spark, data_dir, "teachers").filter("state IS NOT NULL")
    total_exprs, estimate_exprs = [], []
    for table_name, id_col in REGISTRATIONS.items():
        count_col = f"n_{id_col.removesuffix('_id')}_rows"
        sketch_col = f"distinct_{table_name}"
        agg_exprs = {
            count_col: F.count("*"),
            sketch_col: F.hll_sketch_agg(id_col, REACH_SKETCH_BITS),
        }
        registrations_df = read_table(spark, data_dir, table_name).filter(
            F.isnotnull(id_col)
        )
        per_teacher_df = rollups.roll_up(registrations_df, "teacher_id", **agg_exprs)
        teachers_df = teachers_df.join(per_teacher_df, "teacher_id", "left")
        total_exprs.append(F.sum(count_col).alias(count_col))
        estimate_exprs.append(
            F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)
        )
    return teachers_df.groupBy("state").agg(*total_exprs, *estimate_exprs).fillna(0)
