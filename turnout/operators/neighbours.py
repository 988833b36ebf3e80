"""Exact or approximate k-nearest-neighbour search by Euclidean distance, without a cross join.

The indexed points are partitioned into compact cells. A query first searches its home cell (the one
containing it), which bounds the distance to its k-th neighbour, and then only the other cells whose
bounding boxes lie within that bound. Adjacent cells form a region, which one task searches, so a query
is shuffled once to its home region and once to each other region that may contain a closer point.

Points have a unique ``key``, a ``label``, a ``fold`` and ``features``. Queries have a unique
``key``, ``features`` and ``held_out``, the fold to exclude from their search.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.arrays import (
    Record,
    as_matrix,
    as_records,
    map_parts,
    probe_partitions_balanced,
)
from turnout.operators.lookup import digest
from turnout.sources.tables import create_local_table
from turnout.workspace import Store, materialize, scratch, ship_package

POINTS_PER_CELL = 2048
REGION_CELLS = 24

# Cell boundaries are estimated from a sample, as in a range partitioner, and do not affect exact results.
# Each task splits a sample of at most about TASK_SAMPLE points; oversized cells are split again.
SAMPLE_PER_CELL = 64
TASK_SAMPLE = 1 << 16

PROBES_PER_TASK = 1 << 16
PROBES_PER_BATCH = 1 << 14
DISTANCES_PER_BATCH = 1 << 17

# A cell's points are assigned round-robin to this many lanes; the lane minima bound the k-th distance.
LANES = 64

# Distances are rounded to this many decimals for comparison, and ties are broken by the lower key.
DECIMALS = 9
_DISTANCE_TOLERANCE = 1e-8

# A probe searches the cells within its span and matches the points within its radius.
_PROBE_SCHEMA = "key bigint, held_out int, features array<double>, part int, radius double, span double"
_CANDIDATE_SCHEMA = (
    "key bigint, neighbour bigint, label int, distance double, rounded double"
)
_BOUNDED_SCHEMA = f"{_PROBE_SCHEMA}, found array<struct<{_CANDIDATE_SCHEMA}>>"
_CELLS_SCHEMA = "part int, axis array<bigint>, border array<double>, left array<bigint>"

# Parallel arrays of probe index, rank, point index and distance.
_Candidates = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class Cells:
    """A k-d tree. A node's children are ``left`` and ``left + 1``; ``left`` is -1 for a leaf cell."""

    axis: np.ndarray
    border: np.ndarray
    left: np.ndarray

    @classmethod
    def draw(cls, sample: np.ndarray, capacity: int) -> "Cells":
        """Build a tree by splitting ``sample`` on variance until no cell exceeds ``capacity``."""
        indices_by_node = [np.arange(len(sample))]
        nodes = []
        for indices in indices_by_node:
            split = None
            if len(indices) > capacity:
                split = _find_best_split(
                    sample[indices], capacity // 4
                ) or _find_best_split(sample[indices], 1)
            nodes.append((*split, len(indices_by_node)) if split else (0, 0.0, -1))
            if split:
                right_mask = sample[indices, split[0]] > split[1]
                indices_by_node += [indices[~right_mask], indices[right_mask]]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def grafted(self, subtrees: dict[int, "Cells"]) -> "Cells":
        """Return a copy of this tree with the given leaf cells replaced by subtrees."""
        nodes = list(zip(self.axis, self.border, self.left, strict=True))
        for cell, subtree in subtrees.items():
            left = np.where(subtree.left < 0, -1, subtree.left + len(nodes) - 1)
            nodes[cell], *descendants = zip(
                subtree.axis, subtree.border, left, strict=True
            )
            nodes += descendants
        return Cells(*map(np.array, zip(*nodes, strict=True)))

    def regions(self, max_cells: int) -> np.ndarray:
        """Map each node to the root of its largest enclosing subtree with at most ``max_cells`` cells, or -1."""
        n_cells = np.ones(len(self.left), int)
        internal_nodes = np.flatnonzero(self.left >= 0)
        for node in internal_nodes[::-1]:
            n_cells[node] = n_cells[self.left[node] : self.left[node] + 2].sum()
        region_ids = np.where(n_cells <= max_cells, np.arange(len(n_cells)), -1)
        for node in internal_nodes[region_ids[internal_nodes] >= 0]:
            region_ids[self.left[node] : self.left[node] + 2] = region_ids[node]
        return region_ids

    def descend(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the leaf cell containing each vector."""
        node_ids = np.zeros(len(vectors), np.int32)
        while len(rows := np.flatnonzero(self.left[node_ids] >= 0)):
            current = node_ids[rows]
            node_ids[rows] = self.left[current] + (
                vectors[rows, self.axis[current]] > self.border[current]
            )
        return node_ids

    def home(self) -> Column:
        """Return a column with the id of the leaf cell containing each row's ``features``."""

        @F.arrow_udf("int")
        def descend(features: pa.Array) -> pa.Array:
            return pa.array(self.descend(as_matrix(features)))

        return descend("features")


@dataclass(frozen=True)
class NeighbourIndex:
    """A spatial index: the points with their cell id in ``part``, and each tree node's bounding box."""

    points: DataFrame
    cells: Cells
    lowest: np.ndarray
    highest: np.ndarray
    k: int

    @classmethod
    def build(
        cls, points: DataFrame, k: int, cell_points: int = POINTS_PER_CELL
    ) -> "NeighbourIndex":
        """Build the index, splitting any cell over twice ``cell_points`` unless its points are identical.

        Duplicate points are limited to the ``k`` lowest keys per fold, as the rest can never be selected.
        """
        ship_package(points.sparkSession)
        duplicate_window = Window.partitionBy(*digest("features", "fold").values())
        duplicate_rank = F.row_number().over(duplicate_window.orderBy("key"))
        ranked_df = points.select(
            "key", "label", "fold", "features", duplicate_rank.alias("_nth")
        )
        with scratch() as store:
            partitioned_df = store(
                ranked_df.filter(F.col("_nth") <= k).drop("_nth")
            ).withColumn("part", F.lit(0))
            cells = Cells.draw(np.empty((0, 0)), 0)
            while subtrees := _split_large_cells(
                partitioned_df, cell_points, seed=len(cells.left)
            ):
                cells = cells.grafted(subtrees)
                partitioned_df = store(partitioned_df.withColumn("part", cells.home()))
            partitioned_df = materialize(partitioned_df)
        return cls(
            partitioned_df, cells, *_compute_bounding_boxes(partitioned_df, cells), k
        )

    def nearest(
        self, queries: DataFrame, reach: float = 1.0, store: Store = materialize
    ) -> DataFrame:
        """Return each query's ``k`` nearest points as ``place``, ``neighbour``, ``label`` and ``distance``.

        A ``reach`` below 1 makes the search approximate by pruning cells beyond that fraction of the
        initial bound. Each returned distance is then at most the true distance at that rank divided
        by ``reach``. The returned DataFrame reads the probes from ``store``.
        """
        spark = queries.sparkSession
        region_ids = self.cells.regions(REGION_CELLS)
        ship_package(spark)
        region_tree = Cells(
            self.cells.axis,
            self.cells.border,
            np.where(region_ids < 0, self.cells.left, -1),
        )
        cell_regions = [
            (cell, int(region_ids[cell]))
            for cell in np.flatnonzero(self.cells.left < 0).tolist()
        ]
        cell_regions_df = F.broadcast(
            create_local_table(spark, cell_regions, "cell int, part int")
        )
        points = self.points.withColumnRenamed("part", "cell").join(
            cell_regions_df, "cell"
        )
        search = _NeighbourSearch(
            self.cells, region_tree, self.lowest, self.highest, self.k, reach
        )

        def run_step(probes: DataFrame, step: Callable, schema: str) -> DataFrame:
            return probe_partitions_balanced(
                points,
                probes,
                F.lit(1),
                PROBES_PER_TASK,
                partial(_probe_in_batches, step),
                schema,
                store,
            )

        home_probes_df = queries.select(
            "key", "held_out", "features", region_tree.home().alias("part")
        )
        bounded_df = store(run_step(home_probes_df, search.at_home, _BOUNDED_SCHEMA))
        unresolved_df = bounded_df.filter("features IS NOT NULL")
        remote_probes_df = unresolved_df.drop("found").mapInArrow(
            search.fan_out, _PROBE_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy("rounded", "neighbour")
        )
        candidates_df = unresolved_df.select(F.inline("found")).union(
            run_step(remote_probes_df, search.abroad, _CANDIDATE_SCHEMA)
        )
        merged_df = candidates_df.withColumn("place", rank).filter(
            F.col("place") <= self.k
        )
        resolved_df = (
            bounded_df.filter("features IS NULL")
            .select(F.posexplode("found"))
            .selectExpr("col.*", "pos + 1")
        )
        return merged_df.union(resolved_df).drop("rounded")


class _Region:
    """The points of one region, sorted by cell."""

    def __init__(self, points: pa.Table):
        points = points.sort_by("cell")
        self._known = (
            as_matrix(points["features"]) if points.num_rows else np.empty((0, 0))
        )
        self._cells, self._keys, self._folds, self._labels = (
            points[name].to_numpy() for name in ("cell", "key", "fold", "label")
        )

    def closest(
        self,
        probes: pa.Table,
        radius: np.ndarray,
        probe_cells: Iterable[tuple],
        k: int,
        *prior_candidates: _Candidates,
    ) -> _Candidates:
        """Return each probe's ``k`` nearest among ``prior_candidates`` and in-radius points of its ``probe_cells``."""
        query_vectors = as_matrix(probes["features"])
        held_out = probes["held_out"].to_numpy()
        probe_idx, cell_ids = map(np.concatenate, zip(*probe_cells, strict=True))
        folds, fold_idx = np.unique(held_out, return_inverse=True)
        group_keys = cell_ids.astype(np.int64) * len(folds) + fold_idx[probe_idx]
        order = np.argsort(group_keys, kind="stable")
        pairs = [
            (*np.empty((2, 0), np.int64), np.empty(0)),
            *((found[0], *found[2:]) for found in prior_candidates),
        ]
        for group_idx in np.split(
            order, np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        )[1:]:
            rows = probe_idx[group_idx]
            cell_point_idx = np.arange(
                *np.searchsorted(self._cells, cell_ids[group_idx[0]] + np.int32([0, 1]))
            )
            if not len(
                eligible_idx := cell_point_idx[
                    self._folds[cell_point_idx] != held_out[rows[0]]
                ]
            ):
                continue
            # Prefilter with fast dot products, then recompute distances directly to avoid cancellation error.
            for query_idx, point_idx in _iter_candidate_pairs(
                self._known[eligible_idx], query_vectors[rows], radius[rows], k
            ):
                query_idx = rows[query_idx]
                point_idx = eligible_idx[point_idx]
                pairs.append(
                    (
                        query_idx,
                        point_idx,
                        np.linalg.norm(
                            query_vectors[query_idx] - self._known[point_idx], axis=1
                        ),
                    )
                )
        query_idx, point_idx, distance = map(np.concatenate, zip(*pairs, strict=True))
        sort_columns = {
            "row": query_idx,
            "rounded": distance.round(DECIMALS),
            "key": self._keys[point_idx],
        }
        order = pc.sort_indices(
            pa.table(sort_columns), [(name, "ascending") for name in sort_columns]
        ).to_numpy()
        rank = (
            1
            + np.arange(len(query_idx))
            - np.searchsorted(query_idx[order], query_idx[order])
        )
        top_k = order[rank <= k]
        return query_idx[top_k], rank[rank <= k], point_idx[top_k], distance[top_k]

    def candidates(self, probes: pa.Table, found: _Candidates) -> pa.RecordBatch:
        """Convert search results to a record batch matching ``_CANDIDATE_SCHEMA``."""
        probe_idx, _, point_idx, distance = found
        columns = {
            "key": probes["key"].to_numpy()[probe_idx],
            "neighbour": self._keys[point_idx],
            "label": self._labels[point_idx],
        }
        return pa.record_batch(
            {**columns, "distance": distance, "rounded": distance.round(DECIMALS)}
        )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Executor-side search steps. ``regions`` is the ``cells`` tree truncated at the region roots."""

    cells: Cells
    regions: Cells
    lowest: np.ndarray
    highest: np.ndarray
    k: int
    reach: float

    def at_home(self, region: _Region, probes: pa.Table) -> pa.Table:
        """Search each probe's home region, adding its ``k`` nearest points as ``found`` and their ``radius``.

        The radius is infinite if fewer are found. Features are set to null if no other region needs searching.
        """
        vectors = as_matrix(probes["features"])
        rows = np.arange(probes.num_rows)
        home_cells = self.cells.descend(vectors)
        region_ids = probes["part"].to_numpy()
        radius = np.full(len(rows), np.inf)
        probe_idx, rank, _, distance = found = region.closest(
            probes, radius, [(rows, home_cells)], self.k
        )
        radius[probe_idx[rank == self.k]] = distance[rank == self.k]
        span = radius * self.reach
        probe_cells = _exclude_home_leaves(
            home_cells, self._in_reach(self.cells, region_ids, vectors, span)
        )
        probe_idx, rank, _, distance = found = region.closest(
            probes, radius, probe_cells, self.k, found
        )
        radius[probe_idx[rank == self.k]] = distance[rank == self.k]
        span = np.minimum(span, radius)
        is_resolved = np.ones(len(rows), bool)
        for unresolved_rows, _ in _exclude_home_leaves(
            region_ids, self._in_reach(self.regions, 0, vectors, span)
        ):
            is_resolved[unresolved_rows] = False
        candidates = region.candidates(probes, found).to_struct_array()
        candidate_lists = pa.ListArray.from_arrays(
            np.searchsorted(probe_idx, np.arange(len(rows) + 1)), candidates
        )
        features = probes["features"].take(pa.array(rows, mask=is_resolved))
        probe_columns = {
            "key": probes["key"],
            "held_out": probes["held_out"],
            "features": features,
            "part": region_ids,
        }
        return pa.table(
            {**probe_columns, "radius": radius, "span": span, "found": candidate_lists}
        )

    def fan_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each probe to every region within its span, excluding its home region."""
        for batch in batches:
            probe_regions = self._in_reach(
                self.regions, 0, as_matrix(batch["features"]), batch["span"].to_numpy()
            )
            for rows, region_ids in _exclude_home_leaves(
                batch["part"].to_numpy(), probe_regions
            ):
                yield batch.take(rows).set_column(
                    batch.schema.get_field_index("part"), "part", pa.array(region_ids)
                )

    def abroad(self, region: _Region, probes: pa.Table) -> pa.Table:
        """Search a non-home region for up to ``k`` nearest points within each probe's radius."""
        region_ids, span, radius = (
            probes[name].to_numpy() for name in ("part", "span", "radius")
        )
        probe_cells = self._in_reach(
            self.cells, region_ids, as_matrix(probes["features"]), span
        )
        return pa.table(
            region.candidates(
                probes, region.closest(probes, radius, probe_cells, self.k)
            )
        )

    def _in_reach(
        self, tree: Cells, root: np.ndarray | int, vectors: np.ndarray, span: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse breadth-first from ``root``, yielding (row, leaf) pairs whose box is within the row's span."""
        rows = np.arange(len(vectors))
        node_ids = np.full(len(vectors), root, np.int64)
        left = tree.left
        while len(rows):
            active_vectors = vectors.take(rows, 0)
            delta = active_vectors - np.minimum(
                np.maximum(active_vectors, self.lowest.take(node_ids, 0)),
                self.highest.take(node_ids, 0),
            )
            in_span = (
                np.sqrt(np.einsum("ij,ij->i", delta, delta))
                <= span[rows] + _DISTANCE_TOLERANCE
            )
            leaf_mask = in_span & (left[node_ids] < 0)
            internal_mask = in_span & (left[node_ids] >= 0)
            yield rows[leaf_mask], node_ids[leaf_mask].astype(np.int32)
            rows = np.repeat(rows[internal_mask], 2)
            node_ids = (left[node_ids[internal_mask], None] + (0, 1)).ravel()


def _probe_in_batches(
    step: Callable[[_Region, pa.Table], pa.Table], points: pa.Table, probes: pa.Table
) -> pa.Table:
    region = _Region(points)
    offsets = range(0, probes.num_rows, PROBES_PER_BATCH)
    return pa.concat_tables(
        step(region, probes.slice(offset, PROBES_PER_BATCH)) for offset in offsets
    )


def _exclude_home_leaves(
    home_leaves: np.ndarray, probe_leaves: Iterable[tuple]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows, leaf_ids in probe_leaves:
        non_home_mask = leaf_ids != home_leaves[rows]
        yield rows[non_home_mask], leaf_ids[non_home_mask]


def _split_large_cells(
    partitioned_df: DataFrame, cell_points: int, seed: int
) -> dict[int, Cells]:
    """Return a subtree for each oversized, splittable cell, built by one task from a sample of its points."""
    oversized_cells = (
        partitioned_df.groupBy("part")
        .count()
        .filter(F.col("count") > 2 * cell_points)
        .collect()
    )
    if not oversized_cells:
        return {}
    capacity = min(SAMPLE_PER_CELL, cell_points)
    fractions = [
        (cell, min(capacity / cell_points, TASK_SAMPLE / size))
        for cell, size in oversized_cells
    ]
    with_fraction_df = partitioned_df.join(
        F.broadcast(
            create_local_table(
                partitioned_df.sparkSession, fractions, "part int, share double"
            )
        ),
        "part",
    )
    sample_df = with_fraction_df.filter(
        F.xxhash64("key", F.lit(seed)) / 2.0**64 + 0.5 < F.col("share")
    )

    def build_subtree(cell_sample: pa.Table) -> Record:
        return vars(Cells.draw(as_matrix(cell_sample["features"]), capacity))

    trees = map_parts(
        sample_df.select("part", "features"),
        len(oversized_cells),
        build_subtree,
        _CELLS_SCHEMA,
    ).toArrow()
    split_trees = [
        tree for tree in as_records(trees.sort_by("part")) if len(tree["left"]) > 1
    ]
    return {
        tree["part"]: Cells(tree["axis"], tree["border"], tree["left"])
        for tree in split_trees
    }


def _find_best_split(
    vectors: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the axis and threshold that most reduce variance with at least ``min_leaf_size`` per side, or None."""
    sorted_values = np.sort(vectors, axis=0)
    n_left = np.arange(1, len(sorted_values))[:, None]
    n_right = len(sorted_values) - n_left
    gain = np.cumsum(sorted_values - sorted_values.mean(axis=0), axis=0)[:-1] ** 2 / (
        n_left * n_right
    )
    is_valid = (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(n_left, n_right) >= min_leaf_size
    )
    if not is_valid.any():
        return None
    row, axis = np.unravel_index(np.where(is_valid, gain, -1).argmax(), is_valid.shape)
    return int(axis), float(sorted_values[row : row + 2, axis].mean())


def _compute_bounding_boxes(
    partitioned_df: DataFrame, cells: Cells
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bounds of each node. Collects one row per cell to the driver."""
    [n_axes] = partitioned_df.select(F.size("features")).first() or [1]
    bound_exprs = [
        F.expr(
            f"array({', '.join(f'{agg_func}(features[{axis}])' for axis in range(n_axes))})"
        )
        for agg_func in ("min", "max")
    ]
    lower_bounds = np.full((len(cells.left), n_axes), np.inf)
    upper_bounds = -lower_bounds
    for cell, lower, upper in (
        partitioned_df.groupBy("part").agg(*bound_exprs).collect()
    ):
        lower_bounds[cell], upper_bounds[cell] = lower, upper
    for node in np.flatnonzero(cells.left >= 0)[::-1]:
        children = slice(cells.left[node], cells.left[node] + 2)
        lower_bounds[node], upper_bounds[node] = lower_bounds[children].min(
            axis=0
        ), upper_bounds[children].max(axis=0)
    return lower_bounds, upper_bounds


def _iter_candidate_pairs(
    known: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (query, point) index pairs, a superset of each query's ``k`` nearest within its radius."""
    known_sq_norms = np.square(known).sum(axis=1)
    query_sq_norms = np.square(queries).sum(axis=1)
    tolerance = _DISTANCE_TOLERANCE * (1 + query_sq_norms + known_sq_norms.max())
    # The product of these augmented matrices is the squared distance minus the query's squared norm.
    known_aug = np.column_stack([-2 * known, known_sq_norms])
    query_aug = np.column_stack([queries, np.ones(len(queries))])
    n_lanes = max(LANES, k)
    batch_size = max(DISTANCES_PER_BATCH // len(known), 1)
    for offset in range(0, len(queries), batch_size):
        rows = slice(offset, offset + batch_size)
        sq_distances = np.empty(
            (len(known) + -len(known) % n_lanes, len(query_aug[rows]))
        )
        sq_distances[len(known) :] = np.inf
        np.matmul(known_aug, query_aug[rows].T, out=sq_distances[: len(known)])
        lanes = sq_distances.reshape(-1, n_lanes, sq_distances.shape[1])
        lane_minima = lanes.min(axis=0)
        limit = radius[rows] ** 2 - query_sq_norms[rows]
        rows_over_k = np.flatnonzero((lane_minima <= limit).sum(axis=0) > k)
        limit[rows_over_k] = np.partition(lane_minima.T[rows_over_k], k - 1, axis=1)[
            :, k - 1
        ]
        limit = np.minimum(limit + tolerance[rows], np.finfo(float).max)
        lane_idx, query_idx = np.nonzero(lane_minima <= limit)
        lane_position, pair_idx = np.nonzero(
            lanes[:, lane_idx, query_idx] <= limit[query_idx]
        )
        if len(pair_idx):
            yield offset + query_idx[pair_idx], lane_position * n_lanes + lane_idx[
                pair_idx
            ]
