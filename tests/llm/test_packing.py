"""Tests that sequence packing preserves every document's token ids and adds little padding."""

import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import plain
from tests.support import parametrize_concurrently, to_sorted_tuples
from turnout.llm import bin_slack, tokens
from turnout.llm.packing import assemble_sequences, pack_documents

FRAGMENTS = (
    *"as'é.,1 \n\t\u00a0\u0085\u2028\u3000\x1c語\U0001f600",
    "  ",
    "'ll",
    "<|endoftext|>",
)
edge_case_texts = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    max_size=6,
)


def make_reference_encoder(file_name):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder(tokens.DEFAULT_TOKENIZER)


def encoded(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]


@given(edge_case_texts)
@settings(deadline=None, max_examples=300)
def test_word_cache_preserves_token_ids(ids_of, texts):
    assert encoded(tokens.encoder(tokens.read_tokenizer()), texts) == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("file_name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(monkeypatch, file_name):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 500)
    rng = random.Random(0)
    reference_encoder = make_reference_encoder(file_name)
    encoder = tokens.Encoder(
        tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    )
    for _ in range(5):
        texts = [
            " ".join(plain.random_words(rng, 80, n_kinds=60)),
            *plain.EDGE_CASE_TEXTS,
        ]
        assert encoded(encoder, texts) == list(map(reference_encoder, texts))


@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_window_minimizes_slack_over_remaining_items(lengths):
    windows = bin_slack.pack(lengths, 30)
    remaining = sorted(lengths)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    for window in windows:
        *others, longest = remaining
        totals = [
            longest + sum(subset)
            for n in range(len(remaining))
            for subset in combinations(others, n)
        ]
        assert sum(lengths[item] for item in window) == max(
            total for total in totals if total <= 30
        )
        for item in window:
            remaining.remove(lengths[item])


@parametrize_concurrently(("max_slack", "most_padding"), [(2, 0.02), (128, 0.1)])
def test_sequences_unpack_to_original_documents(spark, ids_of, max_slack, most_padding):
    rng = random.Random(2)
    texts = [
        " ".join(plain.random_words(rng, rng.randrange(15, 45))) for _ in range(400)
    ]
    rows = plain.assign_random_ids(
        [
            *texts,
            *texts[:1] * 50,
            " a" * 127,
            " a" * 128,
            " long" * 50_000,
            *plain.EDGE_CASE_TEXTS,
        ]
    )
    options = {"capacity": 128, "max_slack": max_slack, "pool_bytes": 100_000}
    packed_df = pack_documents(plain.documents(spark, rows), **options)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 128, padding=7).collect()
    }

    unpacked = defaultdict(list)
    filled_positions = defaultdict(list)
    for segment in packed_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[segment.sequence_id].ids, "<u4")[
            segment.offset :
        ][: segment.length]
        assert ids.tobytes() == segment.ids and segment.start == len(
            unpacked[segment.doc_id, segment.doc_tokens]
        )
        assert max_slack < 128 or segment.start % 128 == 0
        unpacked[segment.doc_id, segment.doc_tokens] += ids.tolist()
        filled_positions[segment.sequence_id] += range(
            segment.offset, segment.offset + segment.length
        )
    assert unpacked == {
        (doc_id, len(ids_of(text)) + 1): [*ids_of(text), 0] for doc_id, text in rows
    }
    for sequence_id, row in sequences.items():
        assert (
            sorted(filled_positions[sequence_id]) == list(range(row.n_tokens))
            and row.n_tokens <= 128
        )
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * n_padding
    assert (
        1 - np.mean([row.n_tokens for row in sequences.values()]) / 128 < most_padding
    )
    assert to_sorted_tuples(
        pack_documents(plain.documents(spark, rows[::-1]).coalesce(1), **options)
    ) == to_sorted_tuples(packed_df)


def test_every_row_is_packed_and_counted(spark):
    rows = [(None, "one two"), (1, "one"), (1, "one"), (2, None)]
    packed_df = pack_documents(plain.documents(spark, rows)).select(
        "doc_id", "length", "sequence_id"
    )
    assert to_sorted_tuples(packed_df) == [
        (1, 2, 0),
        (1, 2, 0),
        (2, 1, 0),
        (None, 3, 0),
    ]
    counts_df = tokens.count_tokens(plain.documents(spark, rows)).select(
        "doc_id", "n_tokens"
    )
    assert to_sorted_tuples(counts_df) == [(1, 1), (1, 1), (2, 0), (None, 2)]
    assert pack_documents(plain.documents(spark, [])).collect() == []
