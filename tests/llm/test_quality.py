"""Tests that the CRF matches brute-force enumeration of labellings and separates good lines from bad."""

import random
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.llm import plain
from turnout.llm.crf import LinearChainCRF
from turnout.llm.quality import GOOD_QUALITY_PRIOR, fit_quality_model, score_quality
from turnout.sources.tables import create_local_table

LABELS_SCHEMA = "doc_id long, quality int"


def sentence(chance):
    words = [
        "".join(chance.choices("aeiounrst", k=chance.randrange(2, 9)))
        for _ in range(chance.randrange(8, 30))
    ]
    return f"{' '.join(words).capitalize()}."


def junk(chance):
    """Generate a low-quality line: all caps with exclamation marks, a pipe-delimited menu, or a repeated prefix."""
    text = sentence(chance)
    return chance.choice(
        [text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:5] * 20]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, "\n".join((sentence if n % 3 else junk)(rng) for _ in range(1 + n % 5)))
        for n in range(600)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(700)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (-1, 1),
        (-2, 0),
    ]
    documents_df = plain.documents(spark, [*rows, rows[0], (-1, None), (-2, " ")])
    return fit_quality_model(
        documents_df,
        plain.with_conflicting_columns(
            create_local_table(spark, labels, LABELS_SCHEMA)
        ),
        max_documents=500,
    )


def test_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    counts = np.array([4, 0, 1, 3])
    features = rng.normal(size=(8, 2))
    labels = rng.random(8) < 0.5
    chain_ids = np.repeat(np.arange(4), counts)
    adjacency = np.eye(8, k=-1) * (chain_ids[:, None] == chain_ids)

    def compute_sufficient_stats(states):
        feature_sums = [
            states @ context @ features
            for context in (np.eye(8), adjacency, adjacency.T)
        ]
        return np.append(feature_sums, (adjacency * (states[:, None] == states)).sum())

    parameters = rng.normal(size=7)
    labellings = np.array(list(product((0, 1), repeat=8)))
    all_stats = np.array([compute_sufficient_stats(states) for states in labellings])
    weights = np.exp(all_stats @ parameters)
    crf = LinearChainCRF(parameters[:-1].reshape(3, 2), parameters[-1])
    loss, gradient = crf.loss(features, counts, labels)
    assert_allclose(
        crf.marginals(features, counts), weights @ labellings / weights.sum()
    )
    assert loss == pytest.approx(
        np.log(weights.sum()) - compute_sufficient_stats(labels) @ parameters
    )
    assert_allclose(
        gradient, weights @ all_stats / weights.sum() - compute_sufficient_stats(labels)
    )


def test_mixed_document_score_is_length_weighted_fraction_of_good_lines(spark, model):
    rng = random.Random(1)
    good_lines = [sentence(rng) for _ in range(8)]
    bad_lines = [sentence(rng).replace(" ", " | ") for _ in range(3)]
    text = "\n".join([*good_lines[:4], "", *bad_lines, *good_lines[4:]])
    row = score_quality(plain.documents(spark, [(1, text)]), model).first()
    assert row.bad_lines == [5, 6, 7]
    assert row.score == pytest.approx(
        len("".join(good_lines)) / len("".join(good_lines + bad_lines)), abs=0.05
    )


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, model):
    rng = random.Random(2)
    texts = [*plain.EDGE_CASE_TEXTS, "\n".join(sentence(rng) for _ in range(20_000))]
    documents_df = plain.documents(
        spark, [*enumerate(texts), *((None, text) for text in texts)]
    )
    actual = score_quality(
        documents_df.withColumn("score", F.lit("mine")), model
    ).collect()
    scores = {row.text: row.score for row in actual}
    assert len(actual) == 2 * len(texts) and all(
        0 <= row.score == scores[row.text] <= 1 for row in actual
    )
    assert (
        scores[None] == scores[""] == scores["\n\n\n\n\n"] == 0
        and scores[texts[-1]] > 0.95
    )
    assert [actual[0][name] for name in plain.CONFLICTING_COLUMNS] == list(
        plain.CONFLICTING_COLUMNS
    )


def test_handles_empty_labels_and_documents(spark):
    empty_df = plain.documents(spark, [])
    prior_only_model = fit_quality_model(
        empty_df, create_local_table(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(plain.documents(spark, [(1, "Some text.")]), prior_only_model)
        .first()
        .score
        == GOOD_QUALITY_PRIOR
    )
    assert score_quality(empty_df, prior_only_model).collect() == []
