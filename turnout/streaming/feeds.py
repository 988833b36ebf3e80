"""Helpers for writing streams to keyed tables.

Micro-batch ``n`` is written as version ``n + 1`` of a ``KeyedTable``; version 0 is reserved for the
initial load. On restart, Spark replays the unfinished batch with the same batch ID and overwrites
the same version, so no row is lost or double-counted. No stream sets a watermark, so late data is
never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from turnout.sources.keyed_table import KeyedTable

# Use RocksDB because per-teacher and per-message state would outgrow the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    changes_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch of changes and its version.

    The query stops after processing all available data, unless ``trigger_interval`` is set, in which
    case it keeps polling for files. ``STATE_SETTINGS`` are defaults that session config overrides.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        changes_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1))
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the defaults can be unset afterwards.
    conf = changes_df.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
