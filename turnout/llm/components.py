"""Connected components by randomized contraction (after Bögeholz, Brand and Todor, 2020)."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import Batches, Columns, map_batches, rebatch
from turnout.llm.skew import salted_join, salted_join_materialized
from turnout.sources import files
from turnout.sources.tables import create_local_table, write_table
from turnout.workspace import materialize_and_release, get_shared_folder

BLOCK_EDGES = 50_000


def connected_components(
    links: DataFrame, edges_per_block: int = BLOCK_EDGES
) -> DataFrame:
    """Assign each node linked by an (``id``, ``other``) edge its smallest reachable id as ``component_id``.

    Nodes are ranked by a hash, which permutes the 64-bit integers and so breaks up long chains of
    increasing ids. Each iteration relabels every node with the lowest-hash node reachable within one
    block of ``edges_per_block`` edges, then merges nodes with the same label. However the edges are
    partitioned into blocks, a star contracts in two iterations and a path shrinks geometrically. Joins
    are salted to handle skew from high-degree nodes and large components.
    """
    spark, table_ids = links.sparkSession, count()
    with files.temporary_folder(
        spark, get_shared_folder(spark), "components"
    ) as temp_dir:
        # A checkpoint inherits its plan's size estimate, which every join multiplies, so after a dozen
        # iterations the planner stalls on numbers with millions of digits. A table reports its actual size.
        def materialize(df: DataFrame) -> DataFrame:
            return write_table(df, f"{temp_dir}/{next(table_ids)}")

        edges, mappings = (
            materialize(_distinct_edges(links.selectExpr("id AS a", "other AS b"))),
            [],
        )
        while n_edges := edges.count():
            n_partitions = math.ceil(n_edges / edges_per_block)
            mapping = materialize(
                _compute_label_mapping(
                    edges.coalesce(n_partitions), edges_per_block
                ).coalesce(n_partitions)
            )
            edges = materialize(
                _relabel_edges(edges.coalesce(n_partitions), n_edges, mapping).coalesce(
                    n_partitions
                )
            )
            mappings.append(mapping.select("id", "name"))
        if not mappings:
            return create_local_table(spark, [], "id long, component_id long")

        roots = mappings.pop()
        for mapping in reversed(mappings):
            roots = materialize(_compose_mappings(mapping, roots))
        components = roots.groupBy("name").agg(
            F.min("id").alias("component_id"), F.count("*").alias("n_rows")
        )
        return materialize_and_release(
            salted_join(roots, components, ["name"], ["id"]).select(
                "id", "component_id"
            )
        )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_label_mapping(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Return each node's ``id``, next label (``name``) and degree (``n_rows``)."""

    def propose_labels(batches: Batches) -> Iterator[Columns]:
        for block in rebatch(batches, edges_per_block):
            ranks = np.concatenate([block["rank_a"], block["rank_b"]])
            _, first_idx, ends, degrees = np.unique(
                ranks, return_index=True, return_inverse=True, return_counts=True
            )
            ids = np.concatenate([block["a"], block["b"]])[first_idx]
            yield {
                "id": ids,
                "name": ids[_leaders(ends.reshape(2, -1), len(ids))],
                "n_rows": degrees,
            }

    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(endpoint) for endpoint in "ab"}
    )
    proposals = map_batches(
        ranked, propose_labels, "id long, name long, n_rows long"
    ).groupBy("id")
    return proposals.agg(
        F.min_by("name", F.xxhash64("name")).alias("name"),
        F.sum("n_rows").alias("n_rows"),
    )


def _leaders(ends: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edge endpoints in ``ends``."""
    parents = np.arange(n_nodes)
    while ends.size:
        np.minimum.at(parents, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        ends = parents[ends]
        ends = ends[:, ends[0] != ends[1]]
    return parents


def _relabel_edges(edges: DataFrame, n_edges: int, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = salted_join_materialized(
            edges,
            mapping.toDF(endpoint, f"new_{endpoint}", "n_rows"),
            2 * n_edges,
            [endpoint],
            ["a", "b"],
        )
        edges = edges.drop("n_rows")
    return _distinct_edges(edges.selectExpr("new_a AS a", "new_b AS b"))


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Apply ``next_mapping`` to the labels in ``mapping``, leaving unmatched labels unchanged."""
    labels = (
        mapping.groupBy("name")
        .agg(F.count("*").alias("n_rows"))
        .join(next_mapping.toDF("name", "root"), "name", "left")
    )
    return salted_join(mapping, labels, ["name"], ["id"]).select(
        "id", F.coalesce("root", "name").alias("name")
    )
