"""Build duplicate clusters from per-tile links without materializing all pairs.

Exact duplicates are compared once, through their *representative*, the row with the smallest id. Each
tile emits a link count per row, and only the links needed to preserve connectivity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import Columns
from turnout.llm.components import connected_components
from turnout.llm.skew import salted_join
from turnout.workspace import materialize_and_release

LINKS_SCHEMA = "id long, other long, n_links long"


class LinkAccumulator:
    """Accumulates the links between the member rows and probe rows of one tile."""

    def __init__(self, members: pa.RecordBatch):
        self._ids = members["id"].to_numpy()
        self._copies = members["n_copies"].to_numpy()
        self._n_links = np.zeros(len(members), np.int64)
        self._leaders = np.arange(len(members))
        self._rows = []

    def __bool__(self) -> bool:
        return bool(self._rows)

    def add(self, probe_id: int, n_copies: int, member_indices: np.ndarray) -> None:
        """Record links from a probe row and its exact duplicates to the members at ``member_indices``."""
        if not len(member_indices):
            return
        self._n_links[member_indices] += n_copies
        root, *other_roots = np.unique(self._leaders[member_indices])
        self._rows.append(
            (probe_id, self._ids[root], self._copies[member_indices].sum())
        )
        if other_roots:
            self._leaders[np.isin(self._leaders, other_roots)] = root

    def columns(self) -> Columns:
        """Return ``LINKS_SCHEMA`` columns with one row for each probe and each member that has links."""
        member_rows = np.column_stack(
            [self._ids, self._ids[self._leaders], self._n_links]
        )
        rows = np.vstack(
            [np.array(self._rows, np.int64), member_rows[self._n_links > 0]]
        )
        return dict(zip(("id", "other", "n_links"), rows.T, strict=True))


def deduplicate_by_digest(df: DataFrame, content_col: str) -> DataFrame:
    """Return one row per non-null ``digest``, with its smallest ``id``, ``n_copies`` and the content column."""
    grouped = df.dropna(subset=["digest"]).groupBy("digest")
    return materialize_and_release(
        grouped.agg(
            F.min("id").alias("id"),
            F.count("*").alias("n_copies"),
            F.first(content_col).alias(content_col),
        )
    )


def with_components(
    df: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``df``, given ``LINKS_SCHEMA`` links between its representatives."""
    links = materialize_and_release(links)
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    vertices = representatives.select("digest", "id", "n_copies").join(
        degrees, "id", "left"
    )
    clusters = vertices.join(connected_components(links), "id", "left").select(
        "digest",
        F.col("n_copies").alias("n_rows"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "id"),
    }
    return (
        salted_join(df, clusters, ["digest"], ["id"], "left")
        .withColumns(defaults)
        .drop("n_rows")
    )
