"""Tests nearest-neighbour search and embedding deduplication against brute-force pairwise comparison."""

import math
from functools import reduce
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.llm import plain
from tests.support import parametrize_concurrently, to_sorted_tuples
from turnout.llm.cap_filters import CapFilters, ProductCode
from turnout.llm.cross_polytope import CrossPolytopeTables, pseudo_rotate
from turnout.llm.embedding_dedup import cluster_embeddings
from turnout.llm.sign_sketch import SignSketch
from turnout.llm.vector_search import find_nearest_neighbours

INVALID_VECTORS = (
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
)


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def sample_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_pseudo_rotate_matches_explicit_hadamard_product():
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (3, 16))
    hadamard = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    expected = reduce(np.matmul, [flips[:, None] * hadamard for flips in signs])
    assert_allclose(pseudo_rotate(np.eye(16), signs), expected, atol=1e-12)


def test_probes_start_at_query_bucket_and_increase_in_cost():
    tables = CrossPolytopeTables.draw(dimension=20, n_buckets=350, n_tables=1, seed=1)
    unit_vectors = l2_normalize(
        np.random.default_rng(0).normal(size=(30, tables.width))
    )
    probe_costs = []
    for signs, n_axes in zip(tables.signs[0], tables.axes, strict=True):
        rotated = pseudo_rotate(unit_vectors, signs)[:, :n_axes]
        probe_costs.append(
            (
                np.abs(rotated).max(axis=1, keepdims=True)
                - np.hstack([rotated, -rotated])
            )
            ** 2
        )
    expected = np.argsort(
        (probe_costs[0][:, :, None] + probe_costs[1][:, None]).reshape(30, -1), axis=1
    )
    assert (tables.axes, tables.n_buckets) == ((32, 3), 384)
    for n_probes in (1, 25, 999):
        assert (
            tables.buckets(unit_vectors, n_probes)[:, 0].tolist()
            == expected[:, :n_probes].tolist()
        )


@parametrize_concurrently("bucket_rows", [512, 8])
def test_search_reaches_90_percent_recall_with_exact_scores(spark, bucket_rows):
    points = np.random.default_rng(2).normal(size=(3000, 48))
    embeddings_df = plain.embeddings(spark, list(enumerate(points.tolist())))
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        bucket_rows=bucket_rows,
        tuning_queries=50,
    )
    query, rank, neighbour, score = (
        np.array(column).reshape(300, 5)
        for column in zip(*sorted(neighbours_df.collect()))
    )
    cosines = l2_normalize(points) @ l2_normalize(points).T - 9 * np.eye(3000)
    assert (rank == np.arange(1, 6)).all() and (np.diff(score) <= 0).all()
    assert_allclose(score, cosines[query, neighbour], atol=1e-14)
    assert (score >= np.sort(cosines[::10])[:, -5, None] - 1e-12).mean() >= 0.9


def test_search_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [
        *((n, [3.0, 4.0]) for n in range(100, 3000)),
        *((n, vector) for n, vector in enumerate(INVALID_VECTORS, 10)),
        *[
            (1, [1e300]),
            (2, [1e-300, 0.0]),
            (2, [1e-300, 0.0]),
            (3, [-1.0, 0.0]),
            (None, [1.0, 0.0]),
        ],
    ]
    embeddings_df = plain.embeddings(spark, rows)
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id IN (1, 101) OR vec_id BETWEEN 10 AND 20"),
        k=3,
        recall=1,
    )
    assert to_sorted_tuples(neighbours_df) == [
        *[
            (1, 1, 2, 1.0),
            (1, 2, 100, pytest.approx(0.6)),
            (1, 3, 101, pytest.approx(0.6)),
        ],
        *[(101, 1, 100, 1.0), (101, 2, 102, 1.0), (101, 3, 103, 1.0)],
    ]


def test_search_handles_tiny_and_empty_tables(spark):
    opposite_df = plain.embeddings(spark, [(0, [1.0]), (1, [-1.0])])
    empty_df = plain.embeddings(spark, [])
    assert to_sorted_tuples(find_nearest_neighbours(opposite_df, opposite_df)) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]
    assert (
        find_nearest_neighbours(empty_df, opposite_df).collect()
        == find_nearest_neighbours(empty_df, empty_df).collect()
        == []
    )


@pytest.mark.parametrize("cap_share", [0.01, 2e-5])
def test_list_decoding_finds_all_matching_filters(cap_share):
    rng = np.random.default_rng(4)
    code = ProductCode.draw(30, cap_share, rng)
    unit_vectors = l2_normalize(rng.normal(size=(50, 30)))
    directions = (
        np.array([np.concatenate(codewords) for codewords in product(*code.subcodes)])
        @ code.rotation
    )
    projections = unit_vectors @ directions.T
    in_cap = projections >= code.height
    is_nearest = projections == projections.max(axis=1, keepdims=True)
    assert np.array_equal(code.decode(unit_vectors), np.nonzero(in_cap | is_nearest))
    assert 30 < in_cap.sum() < 150
    assert not in_cap.any(axis=1).all()


def test_near_duplicates_share_a_filter_even_outside_all_caps():
    rng = np.random.default_rng(5)
    filters = CapFilters.design(64, 0.001, 0.95, miss_rate=0.05, seed=1)
    originals = l2_normalize(rng.normal(size=(4000, 64)))
    matches = [
        filters.passed(unit_vectors)
        for unit_vectors in (originals, sample_at_cosine(rng, originals, 0.9999))
    ]
    pairs = zip(
        *(
            np.split(filter_ids, np.cumsum(counts)[:-1])
            for filter_ids, counts in matches
        ),
        strict=True
    )
    assert not any(set(a).isdisjoint(b) for a, b in pairs)


def test_filter_miss_rate_is_near_target():
    rng = np.random.default_rng(6)
    filters = CapFilters.design(64, 0.001, 0.95, miss_rate=0.02, seed=1)
    originals = l2_normalize(np.abs(rng.normal(size=(4000, 64))))
    matches = [
        filters.passed(unit_vectors)
        for unit_vectors in (originals, sample_at_cosine(rng, originals, 0.95))
    ]
    pairs = zip(
        *(
            np.split(filter_ids, np.cumsum(counts)[:-1])
            for filter_ids, counts in matches
        ),
        strict=True
    )
    assert np.mean([set(a).isdisjoint(b) for a, b in pairs]) < 0.05


@pytest.mark.parametrize("n_bits", [64, 128, 320])
def test_sketches_have_high_recall_and_few_false_positives(n_bits):
    rng = np.random.default_rng(8)
    sketch = SignSketch.design(64, n_bits, 0.95, miss_rate=0.02, seed=1)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    near_duplicates = sample_at_cosine(rng, originals, 0.95)
    is_candidate = sketch.alike(sketch.of(originals), sketch.of(near_duplicates))
    assert 0 < 1 - is_candidate.diagonal().mean() < 0.03
    assert np.triu(is_candidate, 1).mean() < 1e-4
    hamming_distances = (
        n_bits
        - np.sign(originals @ sketch.planes)
        @ np.sign(near_duplicates @ sketch.planes).T
    ) / 2
    assert np.array_equal(is_candidate, hamming_distances <= sketch.max_distance)


@parametrize_concurrently("tile_rows", [512, 40])
def test_clusters_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(7)
    base_vectors = l2_normalize(rng.normal(size=(200, 24)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(sample_at_cosine(rng, chain[-1], 0.96))
    dense_cluster = sample_at_cosine(rng, np.tile(base_vectors[1], (200, 1)), 0.975)
    near_threshold = [
        sample_at_cosine(rng, base_vectors[20:60], cosine)
        for cosine in (0.9500001, 0.9499999)
    ]
    points = np.vstack(
        [
            base_vectors,
            *chain,
            dense_cluster,
            *near_threshold,
            np.tile(dense_cluster[:2], (30, 1)),
            1e200 * base_vectors[2:4],
        ]
    )
    rows = plain.assign_random_ids(
        [*points.tolist(), [2.0], [1.0, 0.01], *INVALID_VECTORS, *INVALID_VECTORS]
    )
    unit_vectors = {
        vec_id: plain.normalize_vector(vector, 24) for vec_id, vector in rows
    }
    expected = plain.find_components(
        unit_vectors, lambda a, b: a is not None and b is not None and a @ b >= 0.95
    )

    actual = cluster_embeddings(
        plain.embeddings(spark, rows), miss_rate=1e-7, tile_rows=tile_rows
    ).collect()
    assert len(actual) == len(rows)
    assert {row.vec_id: (row.component_id, row.n_links) for row in actual} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_distinct_vectors_with_same_id_share_links(spark):
    rows = [
        (1, [1.0, 0.01]),
        (2, [0.01, 1.0]),
        (7, [1.0, 0.0]),
        (7, [0.0, 1.0]),
        (9, [-1.0, 0.0]),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (7, 2, 1, False),
        (7, 2, 1, False),
        (9, 0, 9, True),
    ]
    assert (
        to_sorted_tuples(cluster_embeddings(plain.embeddings(spark, rows))) == expected
    )


def test_clustering_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, [1.0]), (3, [1.0]), (3, [1.0]), (5, [2.0])]
    expected = [
        (3, 2, 3, True),
        (3, 2, 3, True),
        (5, 2, 3, False),
        (None, 0, None, True),
    ]
    assert (
        to_sorted_tuples(cluster_embeddings(plain.embeddings(spark, rows))) == expected
    )
    assert cluster_embeddings(plain.embeddings(spark, [])).collect() == []
