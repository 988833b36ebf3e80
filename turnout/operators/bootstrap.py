"""Bootstrap confidence intervals for F1, computed from aggregated counts without resampling rows.

A teacher contributes to F1 only through their true positive and error counts. Teachers with the
same counts under a model and under the leader are interchangeable, so Spark builds a histogram of
these outcomes and each resample is a single multinomial draw from it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.workspace import materialize, ship_package

N_RESAMPLES = 10_000
CONFIDENCE = 0.95

_OUTCOME_COLUMNS = ("hits", "errors", "leader_hits", "leader_errors")
_METRIC_COLUMNS = ("f1", "f1_low", "f1_high", "gap", "gap_low", "gap_high")
_RESAMPLES_PER_BATCH = 100


def bootstrap_f1_intervals(
    predictions: DataFrame, unit_col: str, leader: str | None, seed: int = 42
) -> DataFrame:
    """Return each model's ``f1`` and its ``gap`` to the ``leader``, with ``_low`` and ``_high`` bounds.

    Uses a paired cluster bootstrap: values of ``unit_col`` are sampled with replacement, together
    with their rows for all models. Only rows whose label and prediction are 0 or 1 are included.
    The gap columns are null if ``leader`` is None.
    """
    valid_df = predictions.filter("label IN (0, 1) AND prediction IN (0, 1)")
    tp = F.expr("count_if(label + prediction = 2) AS hits")
    errors = F.expr("count_if(label != prediction) AS errors")
    unit_outcomes = materialize(valid_df.groupBy(unit_col, "model").agg(tp, errors))
    leader_aggs = [
        F.sum(F.when(F.col("model") == F.lit(leader), F.col(name)).otherwise(0)).alias(
            f"leader_{name}"
        )
        for name in _OUTCOME_COLUMNS[:2]
    ]
    leader_outcomes = unit_outcomes.groupBy(unit_col).agg(*leader_aggs)
    leader_histogram = {
        row[:2]: row[2]
        for row in leader_outcomes.groupBy(*_OUTCOME_COLUMNS[2:]).count().collect()
    }

    def compute_intervals(group: pa.Table) -> pa.Table:
        # Units with no rows for this model contribute zeros to it, but still count toward the leader.
        histogram = {
            (0, 0, *outcome): count for outcome, count in leader_histogram.items()
        }
        for *outcome, count in zip(
            *group.select([*_OUTCOME_COLUMNS, "count"]).to_pydict().values(),
            strict=True,
        ):
            histogram[0, 0, *outcome[2:]] -= count
            histogram[*outcome] = histogram.get(tuple(outcome), 0) + count
        metrics = _compute_bootstrap_metrics(dict(sorted(histogram.items())), seed)
        values = metrics[:3] + [None] * 3 if leader is None else metrics
        columns = [pa.array([value], pa.float64()) for value in values]
        return pa.table([group["model"][:1], *columns], ["model", *_METRIC_COLUMNS])

    ship_package(predictions.sparkSession)
    histogram_df = (
        unit_outcomes.join(leader_outcomes, unit_col)
        .groupBy("model", *_OUTCOME_COLUMNS)
        .count()
    )
    schema = ", ".join(
        ["model string", *(f"{name} double" for name in _METRIC_COLUMNS)]
    )
    return histogram_df.groupBy("model").applyInArrow(compute_intervals, schema)


def _compute_bootstrap_metrics(
    histogram: dict[tuple[int, ...], int], seed: int
) -> list[float]:
    outcomes = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    rng = np.random.default_rng(seed)
    n_units = counts.sum()
    batches = range(N_RESAMPLES // _RESAMPLES_PER_BATCH)
    draws = (
        rng.multinomial(n_units, counts / n_units, _RESAMPLES_PER_BATCH)
        for _ in batches
    )
    sums = np.vstack([counts @ outcomes, *(draw @ outcomes for draw in draws)]).T
    model_f1, leader_f1 = 2 * sums[::2] / np.maximum(2 * sums[::2] + sums[1::2], 1)
    quantiles = [(1 - CONFIDENCE) / 2, (1 + CONFIDENCE) / 2]
    return [
        value
        for observed, *resampled in (model_f1, leader_f1 - model_f1)
        for value in (
            observed,
            *np.quantile(resampled, quantiles, method="inverted_cdf"),
        )
    ]
