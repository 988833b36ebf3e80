"""Per-teacher registration counts and the engagement label derived from them.

Registrations are always aggregated to one row per teacher before joining to the teachers table.
Map-side partial aggregation prevents bulk-upload accounts from causing skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.lookup import salted_left_join

COUNT_COLUMNS = (
    "n_schools",
    "n_schools_done",
    "n_students",
    "n_students_done",
    "n_grades",
)


def roll_up(df: DataFrame, key: str, **aggregations: Column) -> DataFrame:
    """Return one row per non-null ``key`` with the named aggregations."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*agg_exprs)


def count_schools(schools: DataFrame) -> DataFrame:
    """Count non-null school ids and completion dates (parseable or not) per teacher."""
    return roll_up(
        schools,
        "teacher_id",
        n_schools=F.count("school_id"),
        n_schools_done=F.count("completed_raw"),
    )


def count_students(students: DataFrame) -> DataFrame:
    """Count non-null student ids, non-null completion dates and distinct grades per teacher."""
    return roll_up(
        students,
        "teacher_id",
        n_students=F.count("student_id"),
        n_students_done=F.count("completed_raw"),
        n_grades=F.count_distinct("grade"),
    )


def is_engaged() -> Column:
    """Check whether a teacher registered a school or a student, regardless of completion."""
    return (F.col("n_schools") > 0) | (F.col("n_students") > 0)


def label_engagement(
    teachers: DataFrame,
    schools: DataFrame,
    students: DataFrame,
    unique_ids: bool = True,
) -> DataFrame:
    """Add the five ``COUNT_COLUMNS`` and the 0/1 ``engaged`` label to every row of ``teachers``.

    Pass ``unique_ids=False`` for raw records, where null or duplicate ids may skew the join.
    """
    school_counts_df = count_schools(schools)
    student_counts_df = count_students(students)
    if unique_ids:
        joined_df = teachers.join(school_counts_df, "teacher_id", "left").join(
            student_counts_df, "teacher_id", "left"
        )
    else:
        counts_df = school_counts_df.join(student_counts_df, "teacher_id", "full")
        joined_df = salted_left_join(teachers, counts_df, ["teacher_id"])
    return joined_df.fillna(0, list(COUNT_COLUMNS)).withColumn(
        "engaged", is_engaged().cast("int")
    )


def summarize_engagement(labelled_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the teacher count, engaged count and engagement rate, per group or overall."""
    return labelled_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_teachers"),
        F.count_if(F.col("engaged") == 1).alias("n_engaged"),
        F.avg("engaged").alias("engagement_rate"),
    )


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return the count and proportion of each non-empty class, majority class first."""
    n_teachers = F.col("n_teachers")
    n_engaged = F.col("n_engaged")
    class_structs = [
        F.struct(
            size.alias("n_teachers"),
            F.lit(label).alias("engaged"),
            F.try_divide(size, n_teachers).alias("share"),
        )
        for label, size in enumerate((n_teachers - n_engaged, n_engaged))
    ]
    class_counts_df = summarize_engagement(labelled_df).select(
        F.inline(F.sort_array(F.array(*class_structs), asc=False))
    )
    return class_counts_df.filter("n_teachers > 0").select(
        "engaged", "n_teachers", "share"
    )
