"""Per-group sigmoid calibration of scores by Platt scaling (Platt, 1999).

Newton's method keeps its state in a DataFrame with one row per group. Each iteration joins it to
the score counts and aggregates the loss and its derivatives, so neither scores nor groups are
collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.lookup import Lookup
from turnout.workspace import materialize, materialize_and_release

MAX_PASSES = 100

# Fitting converges once every group's predicted relative loss decrease is within this tolerance.
# The final step is still applied, and leaves a parameter error of about the same magnitude.
TOLERANCE = 1e-10


def fit_sigmoids(score_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit ``p = 1 / (1 + exp(-(slope * score + intercept)))`` to each group of ``count_by_score``.

    Targets are smoothed with one pseudo-count per class, so a finite fit exists even for perfectly
    separable classes. Group keys must be non-null. Groups with only one distinct score cannot be
    fitted and are omitted. ``log_loss`` is the mean cross-entropy at the minimum.
    """
    score_counts = materialize_and_release(score_counts)
    fits = Lookup.of(_initialize_fits(score_counts, group_cols), group_cols)
    for _ in range(MAX_PASSES):
        joined_df = fits.attach(score_counts).filter("fixed IS NOT NULL")
        fits = replace(
            fits,
            table=materialize(
                _newton_step(_compute_derivatives(joined_df, group_cols))
            ),
        )
        if fits.table.filter("NOT done").isEmpty():
            return fits.table.selectExpr(
                *group_cols,
                "fixed.n_positive",
                "fixed.n_negative",
                "(a + da) / fixed.span AS slope",
                "b + db - (a + da) * fixed.centre / fixed.span AS intercept",
                "(loss - promise / 2) / (fixed.n_positive + fixed.n_negative) AS log_loss",
            )
    raise ArithmeticError(f"Calibration did not settle within {MAX_PASSES} passes.")


def _initialize_fits(score_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Initialize each group with zero slope. The log odds are ``a * x + b`` for centred, rescaled scores."""
    group_stats = score_counts.groupBy(*group_cols).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.expr(
            "sum(score * (positives + negatives)) / sum(positives + negatives)"
        ).alias("centre"),
        (F.max("score") - F.min("score")).alias("span"),
    )
    return group_stats.filter("span > 0").selectExpr(
        *group_cols,
        "struct(n_positive, n_negative, centre, span) AS fixed",
        "0D AS a",
        "ln((n_positive + 1) / (n_negative + 1)) AS b",
        "0D AS da",
        "0D AS db",
        "double('inf') AS loss",
    )


def _compute_derivatives(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's loss, gradient and Hessian at the trial point ``(a + da, b + db)``."""
    terms = (
        df.selectExpr(
            "*",
            "(score - fixed.centre) / fixed.span AS x",
            "positives + negatives AS n",
            "positives * ((fixed.n_positive + 1) / (fixed.n_positive + 2))"
            " + negatives / (fixed.n_negative + 2) AS target",
        )
        .selectExpr("*", "(a + da) * x + b + db AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr(
            "*", "n * p - target AS excess", "n * p / (1 + exp(z)) AS curvature"
        )
    )
    sum_exprs = {
        "trial_loss": "n * (greatest(z, 0D) + log1p(exp(-abs(z)))) - target * z",
        "ga": "excess * x",
        "gb": "excess",
        "haa": "curvature * x * x",
        "hab": "curvature * x",
        "hbb": "curvature",
    }
    grouped = terms.groupBy(*group_cols, "fixed", "a", "b", "da", "db", "loss")
    return grouped.agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in sum_exprs.items())
    )


def _newton_step(derivatives: DataFrame) -> DataFrame:
    """Accept a trial point that lowers the loss and compute the next step; otherwise halve the step."""
    steps_df = derivatives.selectExpr(
        "*",
        f"trial_loss <= loss * (1 + {TOLERANCE}) AND haa * hbb > hab * hab AS better",
        "try_divide(hab * gb - hbb * ga, haa * hbb - hab * hab) AS next_da",
        "try_divide(hab * ga - haa * gb, haa * hbb - hab * hab) AS next_db",
    ).selectExpr("*", "-(ga * next_da + gb * next_db) AS promise")
    updates = {
        "a": "if(better, a + da, a)",
        "b": "if(better, b + db, b)",
        "da": "if(better, next_da, da / 2)",
        "db": "if(better, next_db, db / 2)",
        "loss": "if(better, trial_loss, loss)",
        "done": f"better AND promise <= {TOLERANCE} * trial_loss",
    }
    temp_cols = (
        "trial_loss",
        "ga",
        "gb",
        "haa",
        "hab",
        "hbb",
        "better",
        "next_da",
        "next_db",
    )
    return steps_df.withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    ).drop(*temp_cols)
