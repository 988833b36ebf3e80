"""Tests that the FM-index and sharded substring deduplication match brute-force scans."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.support import settings as session_settings
from tests.support import to_sorted_tuples
from turnout.llm import ragged
from turnout.llm.fm_index import END, FMIndex
from turnout.llm.passages import WindowRouter
from turnout.llm.substring_dedup import dedup_substrings
from turnout.llm.wavelet_tree import WaveletTree
from turnout.llm.words import Words

passages = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=5
)


@given(st.lists(st.none() | st.text("ab é\n\t\x00\x1c", max_size=30), max_size=5))
@settings(deadline=None)
def test_words_are_split_hashed_and_rejoined(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [plain.split_words(text) for text in texts]
    flat_words = [word for text in expected for word in text]
    all_indices = np.arange(len(flat_words))
    assert words.joined(all_indices, words.counts).to_pylist() == [
        " ".join(text).encode() for text in expected
    ]
    assert words.with_spacing(all_indices, words.counts).to_pylist() == [
        (text or "").encode() for text in texts
    ]
    assert (
        len(set(zip(flat_words, words.hashes(), strict=True)))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_wavelet_tree_ranks_are_exact_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    _, symbols, counts = np.unique(
        rng.zipf(1.5, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 300)
    positions = rng.integers(0, len(symbols) + 1, (2, 300))
    expected = [
        [
            (symbols < symbol).sum() + (symbols[:pos] == symbol).sum()
            for symbol, pos in zip(query_symbols, row, strict=True)
        ]
        for row in positions
    ]
    assert tree.sorted_positions(query_symbols, positions).tolist() == expected
    entropy_bytes = -(counts * np.log2(counts / len(symbols))).sum() / 8
    assert tree.n_bytes < 2 * entropy_bytes


@given(passages, passages, st.integers(0, 6))
@settings(deadline=None)
def test_matching_statistics_match_brute_force(indexed, patterns, n_visible):
    indexed = [*indexed, [1, 2, 3]]
    text = bytes(symbol for passage in indexed for symbol in (*passage, END))
    index = FMIndex(np.array(list(text), np.int32))
    sizes = np.array([len(passage) for passage in indexed])
    starts = ragged.lengths_to_offsets(sizes + 1)

    def assert_matches_brute_force(queries, limits):
        suffixes = [
            bytes(pattern[i:]) for pattern in queries for i in range(len(pattern))
        ]
        expected = [
            sum(0 <= text.find(suffix[:n]) < limit for n in range(1, len(suffix) + 1))
            for suffix, limit in zip(suffixes, limits, strict=True)
        ]
        counts = np.array([len(pattern) for pattern in queries])
        assert (
            index.matching_statistics(np.concatenate(queries), counts, limits).tolist()
            == expected
        )

    assert_matches_brute_force(indexed, ragged.concat_ranges(starts[:-1], sizes))
    assert_matches_brute_force(
        patterns, np.full(sum(map(len, patterns)), starts[min(n_visible, len(indexed))])
    )


@pytest.mark.parametrize(
    ("window", "route_words", "batch_rows"),
    [(20, 1 << 18, 10_000), (20, 300, 40), (3, 50, 500)],
)
def test_dedup_matches_sequential_scan_in_id_order(
    spark, window, route_words, batch_rows
):
    rng = random.Random(window)
    shared_phrase = plain.random_words(rng, 23)
    article = plain.random_words(rng, 300)
    texts = [
        *(
            plain.random_words(rng, 15)
            + shared_phrase[: rng.randrange(17, 24)]
            + plain.random_words(rng, 5)
            for _ in range(40)
        ),
        *(
            plain.apply_random_edits(rng, article, n_edits)
            for n_edits in (0, 0, 1, 5, 20)
        ),
        *(["again"] * n for n in (19, 20, 21, 400)),
        ["twice"] * 21,
        ["to", "and", "fro"] * 30,
        plain.random_words(rng, 1500, n_kinds=2),
        plain.random_words(rng, 60_000) + article[:50],
    ]
    spaced_texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text)
        for text in texts
    ]
    rows = sorted(plain.assign_random_ids([*spaced_texts, *plain.EDGE_CASE_TEXTS]))
    words = [plain.split_words(text) for _, text in rows]

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = dedup_substrings(
            plain.documents(spark, rows), window, False, route_words
        ).collect()
    for row, before, after in zip(
        sorted(actual), words, plain.remove_repeated_windows(words, window), strict=True
    ):
        assert (row.text, row.n_words, row.n_removed) == (
            " ".join(after),
            len(before),
            len(before) - len(after),
        )
        assert sum(span.end - span.start for span in row.removed) == row.n_removed


def test_dedup_handles_whitespace_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\na  b c\ty\n"),
        (2, "p q r s t"),
        (3, "A b c"),
    ]
    assert to_sorted_tuples(
        dedup_substrings(plain.documents(spark, rows), window=3).select(
            "doc_id", "text"
        )
    ) == [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ny\n"),
        (2, "p q r s t"),
        (3, "A b c"),
        (None, "a b c"),
    ]


def test_frequent_phrase_is_spread_across_routes_to_limit_skew():
    rng = random.Random(0)
    router = WindowRouter(window=20, route_words=1000)
    phrase = plain.random_words(rng, 19)
    texts = [
        " ".join(plain.random_words(rng, 15) + phrase + plain.random_words(rng, 15))
        for _ in range(300)
    ]
    batch = pa.record_batch({"doc_id": range(300), "variant": [0] * 300, "text": texts})
    anchors, counts = np.unique(
        router.anchors(batch)["anchors"].flatten(), return_counts=True
    )
    repeated_anchors = [
        {"anchor": anchor, "n_routes": 80} for anchor in anchors[counts > 1].tolist()
    ]
    routes = router.passages(
        batch.append_column("repeated", pa.array([repeated_anchors] * 300))
    )["route"]
    assert counts.max() > 250
    assert np.unique(routes, return_counts=True)[1].max() < 80


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(plain.documents(spark, [])).collect() == []
