"""Deduplicate long word sequences across the corpus by exact substring matching."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm import corpus, ragged
from turnout.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_by_text_bytes,
)
from turnout.llm.fm_index import END, FMIndex
from turnout.llm.passages import (
    ANCHORS_SCHEMA,
    PASSAGES_SCHEMA,
    WindowRouter,
    first_occurrence_mask,
    sort_and_deduplicate,
)
from turnout.llm.skew import salted_join
from turnout.llm.words import Words
from turnout.workspace import materialize_and_release

ROUTE_WORDS = 1 << 18
SPANS_SCHEMA = "doc_id long, variant int, start int, end int"
RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def dedup_substrings(
    documents: DataFrame,
    window: int = 20,
    keep_layout: bool = True,
    route_words: int = ROUTE_WORDS,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that duplicates an earlier one.

    Occurrences are ordered by ``doc_id``, then word position. Windows are evaluated on the original
    text and words are compared exactly; hashes are used only for partitioning.

    Documents are split into passages and sharded by content, which co-locates identical windows
    without replicating documents to every shard. Passages with a unique anchor are skipped. Each
    shard builds an FM-index of its distinct passages, queries it with every passage, and emits the
    spans where the matching statistics against earlier text are at least ``window``.

    Returns one row per document: ``doc_id``, the deduplicated ``text``, ``n_words``, ``n_removed``
    and ``removed``, the merged ``[start, end)`` spans of word indices. With ``keep_layout``, retained
    words keep their trailing whitespace; otherwise they are joined by single spaces.

    A null text is treated as empty. Rows with a null ``doc_id`` are excluded from matching and keep
    all their words. Duplicate rows count as one document and get the same result; different texts
    with the same id are ordered by text hash. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    router = WindowRouter(window, route_words)
    texts = corpus.select_texts(documents)
    passages = map_texts(
        texts.join(_find_repeated_anchors(texts, router), "doc_id"),
        router.passages,
        PASSAGES_SCHEMA,
    )
    shards = passages.repartition("route").sortWithinPartitions(
        "route", *corpus.DOCUMENT_KEY_COLUMNS, "start"
    )
    spans = map_batches(
        shards, lambda batches: _search_shards(batches, window), SPANS_SCHEMA
    )
    doc_spans = spans.groupBy(*corpus.DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    with_spans = texts.join(
        materialize_and_release(doc_spans), corpus.DOCUMENT_KEY_COLUMNS, "left"
    )
    return map_texts(
        with_spans, lambda batch: _remove_spans(batch, keep_layout), RESULT_SCHEMA
    )


def _find_repeated_anchors(texts: DataFrame, router: WindowRouter) -> DataFrame:
    """Collect each document's anchors that occur more than once in the corpus, omitting documents with none."""
    anchor_lists = map_texts(
        texts.select("doc_id", "text").dropna(), router.anchors, ANCHORS_SCHEMA
    )
    anchors = anchor_lists.select("doc_id", F.explode("anchors").alias("anchor"))
    counts = anchors.groupBy("anchor").agg(F.count("*").alias("n_rows"))
    repeated_anchors = salted_join(
        anchors, counts.filter("n_rows > 1"), ["anchor"], ["doc_id"]
    )
    entry = F.struct("anchor", router.n_routes(F.col("n_rows")).alias("n_routes"))
    by_document = repeated_anchors.repartition("doc_id").groupBy("doc_id")
    return materialize_and_release(
        by_document.agg(F.collect_list(entry).alias("repeated"))
    )


def _search_shards(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the duplicate spans in each shard.

    A shard is one slice of passages plus the distinct passages carried over from the previous
    shard's last route, since a route can span multiple slices.
    """
    carryover = []
    for batch in slice_by_text_bytes(batches):
        yield batch.filter(batch["text"].is_null())
        batch = batch.drop_null()
        if len(batch):
            shard = sort_and_deduplicate(
                pa.concat_batches([*carryover, batch]),
                *corpus.DOCUMENT_KEY_COLUMNS,
                "start"
            )
            is_indexed = first_occurrence_mask(shard["text"])
            yield _find_repeated_spans(shard, is_indexed, window)
            carryover = [
                shard.filter(
                    is_indexed
                    & (shard["route"].to_numpy() == batch["route"][-1].as_py())
                )
            ]


def _find_repeated_spans(
    shard: pa.RecordBatch, is_indexed: np.ndarray, window: int
) -> Columns:
    """Find spans of at least ``window`` words that also occur earlier in the shard.

    Passages must be in corpus order so that earlier windows have lower positions in the index.
    """
    words, counts = ragged.from_lists(pc.split_pattern(shard["text"], " "))
    symbols = words.dictionary_encode().indices.to_numpy() + 1
    in_index = np.repeat(is_indexed, counts)
    offsets = ragged.concat_ranges(0, counts)
    index = FMIndex(np.insert(symbols[in_index], np.cumsum(counts[is_indexed]), END))
    limits = (
        np.repeat(ragged.lengths_to_offsets((counts + 1) * is_indexed)[:-1], counts)
        + offsets * in_index
    )
    match_lengths = index.matching_statistics(symbols, counts, limits)

    # Skip matches that are suffixes of the previous match, since they cover no additional words.
    hits = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    spans = shard.select([*corpus.DOCUMENT_KEY_COLUMNS, "start"]).take(
        ragged.lengths_to_row_ids(counts)[hits]
    )
    starts = spans["start"].to_numpy() + offsets[hits]
    return {
        "doc_id": spans["doc_id"],
        "variant": spans["variant"],
        "start": starts,
        "end": starts + match_lengths[hits],
    }


def _remove_spans(batch: pa.RecordBatch, keep_layout: bool) -> Columns:
    words = Words.of(batch["text"])
    spans, n_spans = ragged.from_lists(batch["spans"])
    # Pad each text by one position so that spans from adjacent texts do not merge.
    offsets = ragged.lengths_to_offsets(words.counts + 1)
    start_counts, end_counts = (
        np.bincount(
            np.repeat(offsets[:-1], n_spans) + spans.field(endpoint).to_numpy(),
            minlength=offsets[-1],
        )
        for endpoint in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    merged_spans = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2)
    n_merged = np.diff(np.searchsorted(merged_spans[:, 0], offsets))
    starts, ends = merged_spans.T - np.repeat(offsets[:-1], n_merged)
    n_removed = ragged.row_sums(ends - starts, n_merged)
    retained_indices = np.flatnonzero(~np.delete(is_removed, offsets[1:] - 1))
    rebuild_text = words.with_spacing if keep_layout else words.joined
    return {
        "doc_id": batch["doc_id"],
        "text": rebuild_text(retained_indices, words.counts - n_removed),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": ragged.to_lists(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), n_merged
        ),
    }
