"""A static lookup table, hash-partitioned by key so that small lookups read only a few files."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.sources import files
from turnout.sources.fitted import is_saved, load_fitted, save_fitted

BUCKET_ROWS = 1 << 18


@dataclass(frozen=True)
class Directory:
    """A lookup table whose ``rows`` are partitioned on ``_bucket`` into ``n_buckets`` hash buckets."""

    rows: DataFrame
    key: str
    n_buckets: int

    @classmethod
    def open_or_build(cls, table: DataFrame, key: str, folder: str) -> "Directory":
        """Open the lookup table in ``folder``, building it from ``table`` if it is not saved yet."""
        spark = table.sparkSession
        if not is_saved(spark, folder):
            n_buckets = max(math.ceil(table.count() / BUCKET_ROWS), 1)
            bucketed_df = table.withColumn(
                "_bucket", _bucket(key, n_buckets)
            ).repartition("_bucket")
            bucketed_df.write.partitionBy("_bucket").parquet(
                f"{folder}/rows", mode="overwrite"
            )
            save_fitted(spark, n_buckets, folder)
        reader = spark.read.schema(table.withColumn("_bucket", _bucket(key, 1)).schema)
        return cls(
            reader.parquet(files.escape_glob(f"{folder}/rows")),
            key,
            load_fitted(spark, folder),
        )

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the lookup table on ``key`` with partition pruning. Reads ``df`` twice."""
        buckets = [
            row[0]
            for row in df.select(_bucket(self.key, self.n_buckets)).distinct().collect()
        ]
        return df.join(
            self.rows.filter(F.col("_bucket").isin(buckets)).drop("_bucket"), self.key
        )


def _bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(n_buckets))
