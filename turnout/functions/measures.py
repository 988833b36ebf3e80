"""Binary classification metrics as column expressions over counts. Class 1 is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# Lower bound on the baseline F1 used as the denominator of lift.
LIFT_FLOOR = 0.001


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if undefined."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def class_measures() -> dict[str, Column]:
    """Return accuracy, precision, recall and F1 expressions over ``CONFUSION_COLUMNS``."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return {
        "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
    }


def lift_pct(f1: Column, baseline_f1: Column) -> Column:
    """Return the F1 improvement over a baseline, as a percentage of that baseline."""
    return 100 * (f1 - baseline_f1) / F.greatest(baseline_f1, F.lit(LIFT_FLOOR))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def predicted_class(score: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, else 0."""
    return (score > 0.5).cast("int")
