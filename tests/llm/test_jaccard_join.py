"""Tests that the Jaccard join exactly matches a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm import plain
from tests.support import parametrize_concurrently, to_sorted_tuples
from turnout.llm import divide_skip
from turnout.llm.jaccard_join import cluster_by_jaccard


@pytest.mark.parametrize("page", [8, divide_skip.PAGE])
def test_divide_skip_matches_brute_force_overlap_counts(monkeypatch, page):
    monkeypatch.setattr(divide_skip, "PAGE", page)
    rng = np.random.default_rng(page)
    token_sets = [
        np.unique(rng.zipf(1.3, rng.integers(1, 30)) % 200) for _ in range(700)
    ]
    index = divide_skip.InvertedIndex(
        np.concatenate(token_sets), np.array([len(tokens) for tokens in token_sets])
    )
    for query in [*token_sets[:40], np.array([-1, 999])]:
        overlaps = np.array([len(set(query) & set(tokens)) for tokens in token_sets])
        for min_overlap in range(1, len(query) + 2):
            start_id = rng.integers(len(token_sets) + 1)
            expected = start_id + np.flatnonzero(overlaps[start_id:] >= min_overlap)
            actual, actual_overlaps = index.search(query, min_overlap, start_id)
            assert (actual.tolist(), actual_overlaps.tolist()) == (
                expected.tolist(),
                overlaps[expected].tolist(),
            )


def make_near_duplicate_corpus():
    """Build a corpus with many near duplicates, a chain of edits, pairs at the threshold and shared boilerplate."""
    rng = random.Random(5)
    article = plain.random_words(rng, 120)
    footer = plain.random_words(rng, 60)
    versions = [plain.random_words(rng, 90)]
    for _ in range(25):
        versions.append(plain.apply_random_edits(rng, versions[-1], 1))
    prefix_source = plain.random_words(rng, 130)
    long_doc = plain.random_words(rng, 30_000)
    texts = [
        *(plain.apply_random_edits(rng, article, rng.randrange(4)) for _ in range(300)),
        *versions,
        *(prefix_source[:n] for n in (3, 4, 5, 6, 8, 9, 83, 84, 104, 129, 130)),
        *(plain.random_words(rng, n) + footer for n in range(40)),
        *(plain.random_words(rng, rng.randrange(1, 40), n_kinds=2) for _ in range(60)),
        *(plain.random_words(rng, 50) for _ in range(30)),
        *(long_doc, plain.apply_random_edits(rng, long_doc, 300)),
    ]
    return plain.assign_random_ids(
        [*map(" ".join, texts), "\n".join(article).upper(), *plain.EDGE_CASE_TEXTS]
    )


@parametrize_concurrently(
    ("n_words", "percent", "tile_shingles"), [(5, 80, 1 << 19), (3, 55, 30_000)]
)
def test_matches_all_pairs_comparison(spark, n_words, percent, tile_shingles):
    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    rows = make_near_duplicate_corpus()
    shingles = {doc_id: plain.shingles(text, n_words) for doc_id, text in rows}
    expected = [
        (doc_id, len(shingles[doc_id]), *node_info)
        for doc_id, node_info in plain.find_components(shingles, is_similar).items()
    ]
    actual = cluster_by_jaccard(
        plain.documents(spark, rows), n_words, percent, tile_shingles
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (7, "A\tb"),
        (7, "other"),
        (8, None),
        (9, None),
    ]
    assert to_sorted_tuples(cluster_by_jaccard(plain.documents(spark, rows))) == [
        (4, 1, 4, 2),
        (4, 1, 4, 2),
        (7, 1, 4, 2),
        (7, 1, 7, 0),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
        (None, 1, None, 0),
    ]


def test_empty_input_returns_empty_output(spark):
    assert cluster_by_jaccard(plain.documents(spark, [])).collect() == []
