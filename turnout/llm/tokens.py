"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import functools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from turnout.llm import ragged
from turnout.llm.batches import BATCH_BYTES, make_text_udf
from turnout.llm.words import in_range

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MEMORY_BYTES = 24 << 20
SEGMENTS_PER_BATCH = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, which is 0 for a null or empty ``text``."""
    definition = read_tokenizer(tokenizer_file)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(definition).encode(texts)[1])

    return documents.withColumn(
        "n_tokens",
        make_text_udf(documents.sparkSession, count_batch_tokens, "long", BATCH_BYTES)(
            "text"
        ),
    )


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer definition, cached across tasks in the same Python worker."""
    return Encoder(definition)


class Encoder:
    """Caching wrapper that produces the same ids as the tokenizer, without adding special tokens.

    Special token strings in the input are treated as ordinary text. A byte-level tokenizer never
    merges across word boundaries, so each distinct word is tokenized once and stored in a cache of
    at most ``MEMORY_BYTES``. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls are treated as empty."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), False, False
            )
            ids, counts = ragged.from_lists(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
            return ids.to_numpy(), counts
        data, text_offsets = ragged.from_binary(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        ids, counts = ragged.from_lists(
            self._look_up(ragged.to_binary(data, split_offsets))
        )
        return ids.to_numpy(), ragged.row_sums(
            counts, np.diff(np.searchsorted(split_offsets, text_offsets))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        dict_indices = pc.index_in(self._words, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        cache_misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._tokenize(cache_misses)])
        self._uses = np.pad(self._uses, (0, len(cache_misses)))
        self._uses[cache_indices] += np.bincount(dict_array.indices.to_numpy())
        ids = self._ids.take(cache_indices).take(dict_array.indices)
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget_rare_words()
        return ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        segments = words.cast(pa.large_string()).to_pylist()
        ids = []
        for start in range(0, len(segments), SEGMENTS_PER_BATCH):
            [encoding] = self._tokenizer.encode_batch_fast(
                [segments[start : start + SEGMENTS_PER_BATCH]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        ids = np.array(ids, np.uint32)
        token_offsets = np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[ids]),
            ragged.from_binary(words)[1],
        )
        return ragged.to_lists(ids, np.diff(token_offsets))

    def _forget_rare_words(self) -> None:
        is_frequent = self._uses > 1
        self._words, self._ids = self._words.filter(is_frequent), self._ids.filter(
            is_frequent
        )
        self._uses = self._uses[is_frequent] // 2


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus interior offsets that no byte-level token can span.

    Splits fall before a space that follows a visible character, and between a lowercase letter and a
    full stop or comma. Every two-byte character from U+00C0 onwards counts as visible.
    """
    is_visible = in_range(data, "!", "~")
    is_visible[1:] |= in_range(data[:-1], "\xc3", "\xdf")
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (next_bytes == ord(" "))
    is_boundary[1:-1] |= in_range(prev_bytes, "a", "z") & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
