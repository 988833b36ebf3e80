"""Fit and transform steps for the twelve candidate teacher features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.encoding import CategoryEncoder, encoding_column_names
from turnout.operators.preprocessing import MedianImputer, Scaler
from turnout.operators.profiles import DATE_FEATURES, FLAGS
from turnout.session import run_concurrently

STATE_FEATURES = encoding_column_names("state")
FEATURES = (*FLAGS, *STATE_FEATURES, *DATE_FEATURES)


@dataclass(frozen=True)
class FeatureEncoder:
    """State encoding, feature selection and median imputation.

    ``fit`` and ``transform`` both expect the output of ``with_row_features``.
    """

    states: CategoryEncoder
    imputer: MedianImputer

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "FeatureEncoder":
        """Fit the state encoder and the imputer on ``labelled_df`` only."""
        state_encoder, imputer = run_concurrently(
            labelled_df.sparkSession,
            lambda: CategoryEncoder.fit(labelled_df, ["state"], "state"),
            lambda: MedianImputer.fit(labelled_df, DATE_FEATURES),
        )
        return cls(state_encoder, imputer)

    @property
    def kept(self) -> list[str]:
        """Features selected for sufficient non-null coverage. Always includes flags and state encodings."""
        return [*FLAGS, *STATE_FEATURES, *self.imputer.covered]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add all ``FEATURES`` as doubles. Selected features are never null; the rest are always null."""
        imputed_df = self.imputer.transform(self.states.transform(df))
        exprs = {name: name if name in self.kept else "NULL" for name in FEATURES}
        return imputed_df.withColumns(
            {name: F.expr(f"double({expr})") for name, expr in exprs.items()}
        )


@dataclass(frozen=True)
class Preprocessing:
    """A fitted pipeline that converts row-level teacher features to model input."""

    encoder: FeatureEncoder
    scaler: Scaler

    @classmethod
    def fit(
        cls, df: DataFrame, encoder: FeatureEncoder | None = None
    ) -> "Preprocessing":
        """Fit the scaler on ``df``, first fitting an encoder if none is provided."""
        encoder = encoder or FeatureEncoder.fit(df)
        return cls(encoder, Scaler.fit(encoder.transform(df), encoder.kept))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled ``FEATURES`` and assemble the selected ones into the ``features`` array."""
        scaled_df = self.scaler.transform(self.encoder.transform(df))
        return scaled_df.withColumn("features", F.array(*self.encoder.kept))
