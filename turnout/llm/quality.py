"""Classify lines as good or bad and aggregate the predictions into a document quality score."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import corpus, ragged
from turnout.llm.batches import Columns, map_texts, make_text_udf
from turnout.llm.crf import LinearChainCRF, fit_crf
from turnout.llm.line_features import CONSTANT_FEATURE, Lines

RUN_LINES = 16
GOOD_QUALITY_PRIOR = 0.9


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_runs: int = 6000,
    penalty: float = 0.1,
    seed: int = 42,
) -> LinearChainCRF:
    """Fit a line-level conditional random field to ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Each line inherits its document's label. A seeded sample of up to ``max_documents`` documents is
    split into runs of up to ``RUN_LINES`` lines, and at most ``max_runs`` runs are sampled, which
    bounds the training set regardless of corpus size. Runs are concatenated in random pairs so the
    model sees transitions between good and bad text.

    Null labels and blank texts are ignored. If a document has several labels, the lowest is used.
    With no labelled lines, the model predicts ``GOOD_QUALITY_PRIOR`` for every line.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_documents
    )
    sample = corpus.select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    runs = map_texts(
        sample,
        _extract_line_runs,
        "doc_id long, variant int, run long, good boolean, features array<float>",
    )
    runs = (
        runs.orderBy(F.xxhash64(F.lit(seed), *corpus.DOCUMENT_KEY_COLUMNS, "run"))
        .limit(max_runs)
        .toArrow()
    )

    n_features = Lines.of(pa.array([], pa.string())).features.shape[1]
    if not len(runs):
        weights = np.zeros((3, n_features))
        weights[0, CONSTANT_FEATURE] = np.log(
            GOOD_QUALITY_PRIOR / (1 - GOOD_QUALITY_PRIOR)
        )
        return LinearChainCRF(weights, 0.0)
    values, sizes = ragged.from_lists(runs["features"].combine_chunks())
    n_lines = sizes // n_features
    chain_lengths = np.bincount(ragged.lengths_to_row_ids(n_lines) // 2)
    line_labels = np.repeat(runs["good"].to_numpy(), n_lines)
    return fit_crf(
        values.to_numpy().reshape(-1, n_features).astype(float),
        chain_lengths,
        line_labels,
        penalty,
    )


def score_quality(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``score`` and ``bad_lines`` to every document, without a shuffle.

    The forward-backward algorithm gives each line's probability of being good. ``score`` is the
    length-weighted mean of these probabilities, i.e. the expected fraction of good text.
    ``bad_lines`` lists the zero-based indices of lines with a probability below 0.5.

    The score depends only on ``text`` and is 0 for null or blank text. Existing ``score`` and
    ``bad_lines`` columns are overwritten; other columns pass through.
    """
    score_udf = make_text_udf(
        documents.sparkSession,
        partial(_score_texts, model),
        "score double, bad_lines array<int>",
    )
    scored = corpus.wrap(documents).select(
        "row", score_udf("row.text").alias("verdict")
    )
    return corpus.unwrap(
        scored, score=F.col("verdict.score"), bad_lines=F.col("verdict.bad_lines")
    )


def _score_texts(model: LinearChainCRF, texts: pa.Array) -> pa.StructArray:
    lines = Lines.of(texts)
    p_good = model.marginals(lines.features, lines.counts)
    good_bytes = ragged.row_sums(p_good * lines.sizes, lines.counts)
    total_bytes = ragged.row_sums(lines.sizes, lines.counts, np.int64)
    score = np.round(good_bytes / np.maximum(total_bytes, 1), 12)
    is_bad = p_good < 0.5
    bad_lines = ragged.to_lists(
        lines.numbers[is_bad], ragged.row_sums(is_bad, lines.counts, np.int64)
    )
    return pa.StructArray.from_arrays(
        [score, bad_lines.cast(pa.list_(pa.int32()))], ["score", "bad_lines"]
    )


def _extract_line_runs(batch: pa.RecordBatch) -> Columns:
    lines = Lines.of(batch["text"])
    n_runs = -(-lines.counts // RUN_LINES)
    row_ids = ragged.lengths_to_row_ids(n_runs)
    run_ids = ragged.concat_ranges(0, n_runs)
    n_lines = np.minimum(lines.counts[row_ids] - run_ids * RUN_LINES, RUN_LINES)
    features = ragged.to_lists(
        lines.features.astype(np.float32).ravel(), n_lines * lines.features.shape[1]
    )
    passthrough_columns = {
        name: batch[name].take(row_ids)
        for name in (*corpus.DOCUMENT_KEY_COLUMNS, "good")
    }
    return passthrough_columns | {"run": run_ids, "features": features}
