"""Tests that neighbour search results do not depend on region size or query batching."""

import pytest
from numpy.testing import assert_array_equal

from tests.examples import Examples
from tests.support import to_sorted_tuples
from turnout.learners import knn
from turnout.learners.training_set import FOLDS
from turnout.operators import neighbours
from turnout.workspace import materialize


@pytest.fixture(scope="module")
def index(spark):
    return neighbours.NeighbourIndex.build(
        Examples.noisy(spark).frame, k=5, cell_points=16
    )


@pytest.mark.parametrize("reach", [1.0, 0.5])
def test_regions_reduce_query_replication_without_changing_neighbours(
    spark, index, monkeypatch, reach
):
    queries_df = Examples.noisy(spark, 150, seed=5).frame.withColumnRenamed(
        "fold", "held_out"
    )

    def search(cells_per_region):
        materialized_dfs = []

        def materialize_spy(df):
            materialized_dfs.append(materialize(df))
            return materialized_dfs[-1]

        monkeypatch.setattr(neighbours, "REGION_CELLS", cells_per_region)
        return (
            to_sorted_tuples(index.nearest(queries_df, reach, materialize_spy)),
            materialized_dfs[-1].count(),
        )

    (expected, copies_by_cell), (actual, copies_by_region) = search(1), search(24)
    assert actual == expected
    assert copies_by_region < copies_by_cell / 2


def test_query_batching_does_not_change_scores(spark, index, monkeypatch):
    model = knn.NeighbourModel(FOLDS, index)
    queries = Examples.noisy(spark, 500, seed=5)
    expected = queries.scored(model, by_fold=True)
    monkeypatch.setattr(knn, "QUERIES_PER_TURN", 1)
    assert_array_equal(queries.scored(model, by_fold=True), expected)
