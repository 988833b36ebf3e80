"""Tests that token budgets follow the weight hierarchy and each leaf yields a prefix of its shuffled epochs."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.llm import plain
from tests.support import parametrize_concurrently, to_sorted_tuples
from turnout.llm.mixing import ANY, MixConfig, compute_leaf_budgets, mix_sources
from turnout.sources.tables import create_local_table

AVAILABLE_TOKENS = {
    ("web", "en", "a"): 100,
    ("web", "en", "b"): 5000,
    ("web", "de", "a"): 5000,
    ("books", "en", "c"): 300,
    ("books", None, None): 150,
    ("spam", "en", "d"): 9000,
}
WEIGHTS = {("web",): 1, ("books",): 1, ("spam",): 0, (ANY, "en"): 3, ("books", "en"): 1}


def corpus(spark, rows):
    schema = "doc_id long, domain string, lang string, source string, n_tokens long"
    return plain.with_conflicting_columns(create_local_table(spark, rows, schema))


@parametrize_concurrently(
    ("n_tokens", "expected"),
    [
        (400, [75, 75, 50, 100, 100]),
        (800, [100, 200, 100, 250, 150]),
        (2450, [100, 1400, 500, 300, 150]),
        (10**15, [100, 5000, 5000, 300, 150]),
    ],
    ids=["enough", "siblings_step_in", "ancestors_step_in", "all_there_is"],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(
    spark, n_tokens, expected
):
    docs = corpus(
        spark,
        [
            (doc_id, *path, n_available)
            for doc_id, (path, n_available) in enumerate(AVAILABLE_TOKENS.items())
        ],
    )
    budgets = compute_leaf_budgets(docs, MixConfig(WEIGHTS, n_tokens)).collect()
    assert {row[:3]: row.budget for row in budgets} == dict(
        zip(AVAILABLE_TOKENS, expected, strict=False)
    )


def test_each_leaf_yields_exact_prefix_of_shuffled_epochs(spark):
    rng = random.Random(1)
    paths = rng.choices(list(AVAILABLE_TOKENS), [1, 30, 5, 2, 1, 3], k=1500)
    docs = corpus(
        spark,
        [(doc_id, *path, rng.randrange(1, 99)) for doc_id, path in enumerate(paths)],
    )
    config = MixConfig(
        {**WEIGHTS, ("web", ANY, "b"): 1.7}, n_tokens=70_001, max_epochs=3
    )
    budgets = {
        row[:3]: row.budget for row in compute_leaf_budgets(docs, config).collect()
    }
    assert sum(budgets.values()) == 70_001

    ids_by_leaf_epoch = defaultdict(list)
    expected = []
    for row in (
        mix_sources(docs, replace(config, n_tokens=10**9))
        .orderBy("epoch", "draw")
        .collect()
    ):
        ids_by_leaf_epoch[row[1:4], row.epoch].append(row.doc_id)
        if tokens_taken := min(row.n_tokens, budgets[row[1:4]]):
            budgets[row[1:4]] -= tokens_taken
            expected.append((*row[:-1], tokens_taken))
    first, second, third = (
        ids_by_leaf_epoch[("web", "en", "b"), epoch] for epoch in range(3)
    )
    assert first != second != third and sorted(first) == sorted(second) == sorted(third)
    assert len(first) == paths.count(("web", "en", "b"))
    assert Counter(
        map(tuple, mix_sources(docs.repartition(5), config).collect())
    ) == Counter(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    leaf = (None, None, None)
    rows = [
        (1, *leaf, 10),
        (1, *leaf, 10),
        (None, *leaf, 10),
        (2, *leaf, 0),
        (3, *leaf, None),
        (4, *leaf, 2**40),
    ]
    sampled_df = mix_sources(corpus(spark, rows), MixConfig()).select(
        "doc_id", "tokens_taken"
    )
    assert to_sorted_tuples(sampled_df) == [(1, 10), (1, 10), (4, 2**40), (None, 10)]
    assert to_sorted_tuples(
        mix_sources(corpus(spark, rows[:2]), MixConfig(share=0.75)).select(
            "tokens_taken"
        )
    ) == [(10,), (5,)]
    assert mix_sources(corpus(spark, []), MixConfig()).collect() == []


@pytest.mark.parametrize(
    "weights", [{("web",): -1}, {("web",): float("nan")}, {"web": 1}, {(): 1}]
)
def test_mix_config_rejects_invalid_weights_and_paths(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
