"""Coverage checks, imputation and scaling for numeric columns. Each fit is one global aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error of an approximate median is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def has_sufficient_coverage(name: str) -> Column:
    """Return an aggregate that checks whether a column is non-null in strictly more than half the rows."""
    return 2 * F.count(name) > F.count("*")


def compute_coverage(
    df: DataFrame, candidate_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values per group and candidate column, and flag those with sufficient coverage.

    A candidate column missing from ``df`` is treated as all null.
    """
    padded_df = df.withColumns(
        {name: F.lit(None) for name in candidate_cols if name not in df.columns}
    )
    coverage_exprs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(order).alias("feature_order"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_filled"),
            has_sufficient_coverage(name).alias("kept"),
        )
        for order, name in enumerate(candidate_cols, start=1)
    ]
    coverage_df = padded_df.groupBy(*by).agg(F.array(*coverage_exprs).alias("verdicts"))
    return coverage_df.select(*by, F.inline("verdicts"))


def sketch_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts and an approximate median for each column. Suitable for any cardinality."""
    summary_exprs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_filled"),
            (F.count("*") - F.count(name)).alias("n_missing"),
            F.percentile_approx(name, 0.5, SKETCH_ACCURACY)
            .cast("double")
            .alias("median_value"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summary_exprs).alias("summaries")).select(
        F.inline("summaries")
    )


@dataclass(frozen=True)
class MedianImputer:
    """Impute nulls with exact medians, and record which columns have sufficient coverage.

    For an even count, the median is the mean of the two middle values. An exact median keeps one
    counter per distinct value. That suits calendar fields and ages, which have under 600 distinct
    values at any table size; use ``sketch_medians`` for continuous columns.
    """

    medians: dict[str, float | None]
    covered: Sequence[str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MedianImputer":
        """Compute each column's median and coverage. The median of an all-null column is None."""
        agg_exprs = [
            F.struct(F.median(name), has_sufficient_coverage(name)).alias(name)
            for name in columns
        ]
        stats = df.agg(*agg_exprs).first().asDict()
        medians = {name: median for name, (median, _) in stats.items()}
        return cls(medians, [name for name, (_, covered) in stats.items() if covered])

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast the fitted columns to double and fill nulls with their medians."""
        imputed_cols = {
            name: F.coalesce(F.col(name).cast("double"), F.lit(median))
            for name, median in self.medians.items()
        }
        return df.withColumns(imputed_cols)


@dataclass(frozen=True)
class Scaler:
    """Standardize columns by mean and population standard deviation. Constant columns are only centred."""

    centres: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute each column's mean and standard deviation. Empty input gives an identity transform."""
        agg_exprs = [
            F.expr(f"struct(avg(`{c}`), stddev_pop(`{c}`), min(`{c}`), max(`{c}`))")
            for c in columns
        ]
        stats = df.agg(*agg_exprs).first() if columns else ()
        means, scales = {}, {}
        for name, (mean, stddev, min_value, max_value) in zip(
            columns, stats, strict=True
        ):
            # Use min and max for constant columns, as the mean and stddev carry floating-point error.
            is_constant = min_value == max_value
            means[name], scales[name] = (
                (min_value or 0.0, 1.0) if is_constant else (mean, stddev)
            )
        return cls(means, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Centre and scale the fitted columns."""
        scaled_cols = {
            name: F.expr(f"(`{name}` - {mean!r}D) / {self.spreads[name]!r}D")
            for name, mean in self.centres.items()
        }
        return df.withColumns(scaled_cols)
