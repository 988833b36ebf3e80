"""ROC AUC, ROC curves and decision thresholds for rows with a ``label`` and a ``score``.

The exact operators need cumulative sums in score order, and one group may have as many distinct
scores as the table has rows. Rows are therefore first counted by score, which collapses ties, and
then bucketed into bands of roughly equal size. Each window partition covers either one band of a
group or the group's band totals, never the entire group.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.functions.measures import f1_score
from turnout.session import get_shuffle_partitions
from turnout.workspace import materialize

MAX_BANDS = 1 << 14
MIN_BAND_SCORES = 200

# Number and accuracy of the quantiles that approximate each class. These bound the error of its
# score distribution at 0.00035, and the error of the ROC AUC at twice that.
SKETCH_POINTS = 2_000
SKETCH_ACCURACY = 10_000


def has_valid_score() -> Column:
    """Check that ``score`` is in [0, 1], which excludes null and NaN."""
    return F.col("score").between(0, 1)


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Keep the rows with a 0/1 label and a valid score."""
    return scored_df.filter(F.col("label").isin(0, 1) & has_valid_score())


def count_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score."""
    return scored_df.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def compute_roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and exact ``auc`` per group. Ties count half; single-class groups give null."""
    # Count pairs within each band first; pairs across bands only need the band totals.
    within_band = Window.partitionBy("_group", "_band").orderBy(F.desc("score"))
    band_totals_df = (
        _banded_counts(scored_df, by)
        .withColumn("won", _concordant_pairs(within_band, tie=0.5))
        .groupBy("_group", "_band")
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "won")))
    )
    cross_band_pairs = _concordant_pairs(
        Window.partitionBy("_group").orderBy(F.desc("_band")), tie=0.0
    )
    auc_df = (
        band_totals_df.withColumn("won", F.col("won") + cross_band_pairs)
        .groupBy("_group")
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            _auc(),
        )
    )
    return auc_df.select(*_unpack_group_key(by), "n_positive", "n_negative", "auc")


def compute_roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve per group with both classes, from the origin by descending threshold.

    An intermediate point is dropped when its incoming and outgoing steps are equal.
    """
    thresholds_df = _count_by_threshold(scored_df, by).filter(
        "n_positive > 0 AND n_negative > 0"
    )
    is_max_threshold = F.expr("tp = positives AND fp = negatives")
    curve_df = thresholds_df.filter(
        is_max_threshold | ~F.col("next_step").eqNullSafe(_roc_step())
    ).select(
        "_group",
        "_band",
        "score",
        F.expr("fp / n_negative").alias("fpr"),
        F.expr("tp / n_positive").alias("tpr"),
    )
    numbered_df = _with_cumulative_sums(
        materialize(curve_df), running={"point_no": F.lit(1)}
    )
    point = "struct(point_no, score AS threshold, fpr, tpr)"
    origin = "struct(0L AS point_no, double('inf') AS threshold, 0D AS fpr, 0D AS tpr)"
    points = F.expr(f"if(point_no = 1, array({origin}, {point}), array({point}))")
    return numbered_df.select(*_unpack_group_key(by), F.inline(points))


def find_best_threshold(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's highest ``threshold`` that maximizes ``f1``, and the row count at or above it."""
    tp, fp = F.col("tp"), F.col("fp")
    candidate = F.struct(
        f1_score(tp, fp, F.col("n_positive") - tp).alias("f1"),
        F.col("score").alias("threshold"),
        (tp + fp).alias("n_flagged"),
    )
    best_df = (
        _count_by_threshold(scored_df, by)
        .groupBy("_group")
        .agg(F.max(candidate).alias("best"))
    )
    return best_df.select(
        *_unpack_group_key(by), "best.threshold", "best.f1", "best.n_flagged"
    )


def estimate_roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate ``compute_roc_auc`` to within 0.001 in one scan, shuffling only quantile sketches."""
    score_window = Window.partitionBy("_group").orderBy(F.desc("score"))
    auc_df = (
        _sketched_counts(scored_df, by)
        .withColumn("won", _concordant_pairs(score_window, tie=0.5))
        .groupBy("_group")
        .agg(
            *(F.max(name).alias(name) for name in ("n_positive", "n_negative")), _auc()
        )
    )
    return auc_df.select(*_unpack_group_key(by), "n_positive", "n_negative", "auc")


def estimate_roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate each group's ``tpr`` at every integer false positive percentage, ``fpr_pct``."""
    group_window = Window.partitionBy("_group")
    cumulative_window = group_window.orderBy(F.desc("score"))
    totals = {
        "tp": F.sum("positives").over(cumulative_window),
        "fp": F.sum("negatives").over(cumulative_window),
        "n_points": F.sum(F.col("positives") + F.col("negatives")).over(group_window),
    }
    steps_df = _sketched_counts(scored_df, by).withColumns(totals)
    # Interpolate each step of the curve at every FPR percentage that it spans.
    points_per_pct = SKETCH_POINTS // 100
    fpr_pcts = F.expr(
        f"sequence(int((fp - negatives) / {points_per_pct}), int(fp / {points_per_pct}))"
    )
    excess_fp = F.col("fp") - F.col("fpr_pct") * points_per_pct
    interpolated_tp = F.col("tp") - F.col("positives") * excess_fp / F.greatest(
        "negatives", F.lit(1)
    )
    curve_df = (
        steps_df.filter(F.col("n_points") == 2 * SKETCH_POINTS)
        .withColumn("fpr_pct", F.explode(fpr_pcts))
        .filter(excess_fp <= F.col("negatives"))
        .groupBy("_group", "fpr_pct")
        .agg((F.max(interpolated_tp) / SKETCH_POINTS).alias("tpr"))
    )
    return curve_df.select(*_unpack_group_key(by), "fpr_pct", "tpr")


def _with_group_key(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep valid rows and pack the grouping columns into a struct, which acts as a null-safe join key."""
    group_key = F.struct(*by) if by else F.lit(0)
    # Adding zero normalizes -0.0 to 0.0.
    score = F.col("score") + 0.0
    return filter_valid_scores(scored_df).select(
        group_key.alias("_group"), "label", score.alias("score")
    )


def _unpack_group_key(by: Sequence[str]) -> list[Column]:
    return [F.col("_group")[name].alias(name) for name in by]


def _banded_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``count_by_score`` with an ascending score bucket, ``_band``. Edges do not affect results."""
    counts_df = materialize(count_by_score(_with_group_key(scored_df, by), ["_group"]))
    n_bands = min(4 * get_shuffle_partitions(scored_df.sparkSession), MAX_BANDS)
    probabilities = ", ".join(f"{band / n_bands}D" for band in range(1, n_bands))
    quantiles_sql = f"percentile_approx(score, array({probabilities}), {4 * n_bands})"
    n_scores, quantiles = counts_df.selectExpr("count(*)", quantiles_sql).first()
    stride = 1 + n_bands * MIN_BAND_SCORES // (n_scores + 1)
    edges = {0.5, *(quantiles or [])[::stride]}
    splits = [float("-inf"), *sorted(edges), float("inf")]
    banded_df = Bucketizer(
        splits=splits, inputCol="score", outputCol="_band"
    ).transform(counts_df)
    return banded_df.withColumn("_band", F.col("_band").cast("int"))


def _sketched_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count by score after reducing each class of a group to ``SKETCH_POINTS`` quantiles."""
    probabilities = ", ".join(
        f"{(point + 0.5) / SKETCH_POINTS}D" for point in range(SKETCH_POINTS)
    )
    quantiles = F.expr(
        f"percentile_approx(score, array({probabilities}), {SKETCH_ACCURACY})"
    )
    by_class = _with_group_key(scored_df, by).groupBy("_group", "label")
    sketches_df = by_class.agg(F.count("*").alias("n"), quantiles.alias("scores"))
    points_df = sketches_df.select(
        "_group", "label", "n", F.explode("scores").alias("score")
    )
    return points_df.groupBy("_group", "score").agg(
        F.expr("count_if(label = 1)").alias("positives"),
        F.expr("count_if(label = 0)").alias("negatives"),
        F.expr("max(if(label = 1, n, 0))").alias("n_positive"),
        F.expr("max(if(label = 0, n, 0))").alias("n_negative"),
    )


def _concordant_pairs(desc_window: WindowSpec, tie: float) -> Column:
    """Count pairs of a row's negatives with higher-scored positives, weighting tied pairs by ``tie``."""
    positives_above = F.sum("positives").over(desc_window) - F.col("positives")
    return F.col("negatives") * (positives_above + tie * F.col("positives"))


def _auc() -> Column:
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum("won"), n_pairs).alias("auc")


def _roc_step() -> Column:
    return F.struct("positives", "negatives")


def _count_by_threshold(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tp`` and ``fp`` using each distinct score as an inclusive threshold."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    return _with_cumulative_sums(
        _banded_counts(scored_df, by),
        running={"tp": positives, "fp": negatives},
        totals={"n_positive": positives, "n_negative": negatives},
        following={"next_step": _roc_step()},
    )


def _with_cumulative_sums(
    banded_df: DataFrame,
    running: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative sums, totals and lead values per group, ordered by descending score."""
    totals, following = totals or {}, following or {}
    group_window = Window.partitionBy("_group")
    across_bands = group_window.orderBy(F.desc("_band"))
    within_band = Window.partitionBy("_group", "_band").orderBy(F.desc("score"))
    band_totals_df = banded_df.groupBy("_group", "_band").agg(
        *(F.sum(value).alias(name) for name, value in {**running, **totals}.items()),
        *(F.max_by(value, "score").alias(name) for name, value in following.items()),
    )
    band_offsets_df = band_totals_df.withColumns(
        {name: F.sum(name).over(across_bands) - F.col(name) for name in running}
        | {name: F.sum(name).over(group_window) for name in totals}
        | {name: F.lead(name).over(across_bands) for name in following}
    )
    return banded_df.join(band_offsets_df, ["_group", "_band"]).withColumns(
        {
            name: F.col(name) + F.sum(value).over(within_band)
            for name, value in running.items()
        }
        | {
            name: F.coalesce(F.lead(value).over(within_band), name)
            for name, value in following.items()
        }
    )
