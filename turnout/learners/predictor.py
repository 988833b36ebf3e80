"""A fitted model bundled with the preprocessing used to train it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.learners.base import Model
from turnout.operators.features import Preprocessing
from turnout.operators.profiles import with_row_features
from turnout.sources.fitted import load_fitted, save_fitted


@dataclass(frozen=True)
class Predictor:
    """Scores raw teacher records. Nothing is fitted at inference time, so records are scored independently."""

    name: str
    preprocessing: Preprocessing
    model: Model

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Predictor":
        """Load the predictor saved at ``path``, regardless of model type."""
        return load_fitted(spark, path)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessing and the model to ``path``, overwriting any previous save."""
        save_fitted(spark, self, path)

    def score(self, records: DataFrame, key_col: str) -> DataFrame:
        """Add features, ``score`` and ``prediction`` to ``records``. Values in ``key_col`` must be unique."""
        features_df = self.preprocessing.transform(with_row_features(records))
        return self.model.score(features_df.withColumn("key", F.col(key_col))).drop(
            "key"
        )
