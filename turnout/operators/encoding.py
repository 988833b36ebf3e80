"""Frequency, target (engagement rate) and mean registration encodings for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.lookup import Lookup


def encoding_column_names(prefix: str) -> tuple[str, str, str, str]:
    """Return the column names of the frequency, target and two mean encodings."""
    return (
        f"{prefix}_freq",
        f"{prefix}_rate",
        f"{prefix}_avg_schools",
        f"{prefix}_avg_students",
    )


def compute_category_stats(
    labelled_df: DataFrame, category_cols: Sequence[str], prefix: str
) -> DataFrame:
    """Compute teacher count, engagement rate and mean school and student counts per category, including null."""
    aggs = (F.count("*"), F.avg("engaged"), F.avg("n_schools"), F.avg("n_students"))
    named_aggs = zip(aggs, encoding_column_names(prefix), strict=True)
    return labelled_df.groupBy(*category_cols).agg(
        *(agg.alias(name) for agg, name in named_aggs)
    )


def with_frequency(
    df: DataFrame, category_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the row count of each row's category, or 0 for a null category. Does not require labels."""
    counts = df.groupBy(*category_cols).agg(F.count("*").alias(output_col))
    return Lookup.of(counts, category_cols).attach(df).fillna(0, [output_col])


@dataclass(frozen=True)
class CategoryEncoder:
    """An encoder backed by ``compute_category_stats``.

    The statistics stay in a DataFrame because free-text categories have unbounded cardinality.
    """

    profile: Lookup
    prefix: str
    overall_rate: float | None

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, category_cols: Sequence[str], prefix: str
    ) -> "CategoryEncoder":
        """Compute category statistics in one pass. The overall rate includes null categories."""
        stats = Lookup.of(
            compute_category_stats(labelled_df, category_cols, prefix), category_cols
        )
        freq, rate = map(F.col, encoding_column_names(prefix)[:2])
        overall_rate = stats.table.agg(
            F.sum(F.rint(freq * rate)) / F.sum(freq)
        ).first()[0]
        return cls(stats, prefix, overall_rate)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the four encodings. Null or unseen categories get the overall rate, and 0 for the other three."""
        freq_col, rate_col, *mean_cols = encoding_column_names(self.prefix)
        encoded_df = self.profile.attach(df).fillna(0, [freq_col, *mean_cols])
        return encoded_df.withColumn(
            rate_col, F.coalesce(rate_col, F.lit(self.overall_rate))
        )
