"""Binary classification metrics over ``label``, ``prediction`` and ``score`` columns.

Every operator takes grouping columns, so one aggregation covers all models, stages or folds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import (
    CONFUSION_COLUMNS,
    class_measures,
    f1_score,
    lift_pct,
)
from turnout.operators.roc import compute_roc_auc

# The (label, prediction) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def outcome_count_exprs(condition: str = "true") -> list[Column]:
    """Return aggregates that count ``tp``, ``fp``, ``fn`` and ``tn`` over rows matching ``condition``."""
    return [
        F.expr(
            f"count_if(label = {label} AND prediction = {prediction} AND ({condition}))"
        ).alias(name)
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]


def count_outcomes(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts per group, over rows whose label and prediction are 0 or 1."""
    return (
        predictions.filter("label IN (0, 1) AND prediction IN (0, 1)")
        .groupBy(*group_cols)
        .agg(*outcome_count_exprs())
    )


def class_metrics(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, confusion matrix counts, accuracy, precision, recall and F1 per group."""
    n = F.expr(" + ".join(CONFUSION_COLUMNS)).alias("n")
    return (
        count_outcomes(predictions, group_cols)
        .select(*group_cols, n, *CONFUSION_COLUMNS)
        .withColumns(class_measures())
    )


def evaluate(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``class_metrics`` and the exact ``auc``, which is null unless both classes have scores."""
    # Union and re-aggregate instead of joining, so that null group keys also match.
    metrics = class_metrics(predictions, group_cols)
    union_df = metrics.unionByName(
        compute_roc_auc(predictions, group_cols).select(*group_cols, "auc"),
        allowMissingColumns=True,
    )
    aggs = [
        F.max(name).alias(name) for name in union_df.columns if name not in group_cols
    ]
    return union_df.groupBy(*group_cols).agg(*aggs).filter("n IS NOT NULL")


def confusion_cells(
    outcome_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot outcome counts to one row per confusion matrix cell, with its share of the actual class."""
    class_totals = {0: F.col("fp") + F.col("tn"), 1: F.col("tp") + F.col("fn")}
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(name).alias("n"),
            F.try_divide(name, class_totals[label]).alias("share"),
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return outcome_counts.select(*group_cols, F.inline(F.sort_array(F.array(*cells))))


def compute_baseline_lift(
    outcome_counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare each row's F1 with the constant baselines that always predict 0 and always predict 1."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    baselines = F.array(F.lit(0.0), f1_score(tp + fn, fp + tn, F.lit(0)))
    comparison_df = outcome_counts.select(
        *group_cols,
        f1_score(tp, fp, fn).alias("f1"),
        F.posexplode(baselines).alias("baseline_class", "baseline_f1"),
    )
    f1 = F.col("f1")
    baseline_f1 = F.col("baseline_f1")
    lift_cols = (f1 - baseline_f1).alias("f1_gain"), lift_pct(f1, baseline_f1).alias(
        "lift_pct"
    )
    return comparison_df.select(
        *group_cols, "baseline_class", "f1", "baseline_f1", *lift_cols
    )


def summarize_folds(fold_metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the fold count and the mean and population standard deviation of ``f1`` per group."""
    return fold_metrics.groupBy(*group_cols).agg(
        F.count("*").alias("n_folds"),
        F.avg("f1").alias("cv_f1"),
        F.stddev_pop("f1").alias("cv_f1_sd"),
    )
