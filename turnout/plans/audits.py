"""Data quality jobs that report what labelling and date parsing silently drop or double-count."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.dates import parse_outcome
from turnout.plans.engagement import REGISTRATIONS
from turnout.sources.tables import read_table

SEASON_TABLES = ("teachers", *REGISTRATIONS)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in a season's three tables, as a first sanity check on newly delivered data."""
    count_dfs = [
        read_table(spark, data_dir, table_name).agg(
            F.lit(table_name).alias("dataset"), F.count("*").alias("n_rows")
        )
        for table_name in SEASON_TABLES
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def registration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations with no matching teacher or no id, duplicate rows and ids shared by teachers."""
    teachers = read_table(spark, data_dir, "teachers")
    audit_dfs = []
    for table_name, id_col in REGISTRATIONS.items():
        df = read_table(spark, data_dir, table_name)
        metrics_df = _classify_registrations(df, id_col, teachers).unionByName(
            _count_duplicates(df, id_col), allowMissingColumns=True
        )
        sum_exprs = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics_df.columns
        ]
        audit_dfs.append(metrics_df.agg(F.lit(table_name).alias("dataset"), *sum_exprs))
    return reduce(DataFrame.unionByName, audit_dfs)


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw date column by parse outcome: success or the failure reason."""
    outcome_dfs = []
    for table_name in SEASON_TABLES:
        df = read_table(spark, data_dir, table_name)
        outcome_dfs += [
            df.select(
                F.lit(f"{table_name}.{column}").alias("date_column"),
                parse_outcome(F.col(column)).alias("outcome"),
            )
            for column in df.columns
            if column.endswith("_raw")
        ]
    combined_df = reduce(DataFrame.unionByName, outcome_dfs)
    counts_df = combined_df.groupBy("date_column", "outcome").agg(
        F.count("*").alias("n")
    )
    column_total = F.sum("n").over(Window.partitionBy("date_column"))
    return counts_df.withColumn("share", F.col("n") / column_total)


def _classify_registrations(
    df: DataFrame, id_col: str, teachers: DataFrame
) -> DataFrame:
    """For each teacher id, including null, count rows used for the label and rows excluded, by reason."""
    per_teacher_df = df.groupBy("teacher_id").agg(
        F.count("*").alias("n_rows"), F.count(id_col).alias("n_ids")
    )
    teacher_ids_df = teachers.select("teacher_id", F.lit(True).alias("known"))
    return per_teacher_df.join(teacher_ids_df, "teacher_id", "left").selectExpr(
        "n_rows",
        "if(teacher_id IS NULL, n_rows, 0) AS n_no_teacher",
        "if(teacher_id IS NOT NULL AND known IS NULL, n_rows, 0) AS n_orphan",
        "if(known, n_rows - n_ids, 0) AS n_no_id",
        "if(known, n_ids, 0) AS n_counted",
    )


def _count_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """For each id, including null, count exact duplicate rows. Flag non-null ids with multiple teachers."""
    is_shared = F.isnotnull(id_col) & (F.min("teacher_id") < F.max("teacher_id"))
    return (
        df.groupBy(*df.columns)
        .agg((F.count("*") - 1).alias("surplus"))
        .groupBy(id_col)
        .agg(
            F.sum("surplus").alias("n_repeats"),
            is_shared.cast("int").alias("n_shared_ids"),
        )
        .drop(id_col)
    )
