"""Extract per-line features that apply to any language with space-separated words."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm import ragged
from turnout.llm.words import Words, hash_ngrams, mix64

PROSE_PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in PROSE_PUNCTUATION),
)
SHORT_WORD_BYTES = 3
CONSTANT_FEATURE = 0

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Lines:
    """Non-blank lines: the count per text, and each line's number, size in bytes and features."""

    counts: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts on line feeds and compute features for non-blank lines. A null text has no lines."""
        lines, counts = ragged.from_lists(pc.split_pattern(texts, "\n"))
        lines = pc.ascii_trim_whitespace(lines)
        sizes = pc.binary_length(lines).to_numpy()
        non_blank = sizes > 0
        text_ids = ragged.lengths_to_row_ids(counts)[non_blank]
        return cls(
            np.bincount(text_ids, minlength=len(texts)),
            ragged.concat_ranges(0, counts)[non_blank],
            sizes[non_blank],
            _compute_features(lines.filter(non_blank), text_ids),
        )


def _compute_features(lines: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    data, offsets = ragged.from_binary(lines)
    sizes, words = np.diff(offsets), Words.of(lines)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    hashes = words.hashes()
    line_ids = ragged.lengths_to_row_ids(words.counts)
    line_hashes = ragged.row_sums(
        mix64(hashes + ragged.concat_ranges(0, words.counts).view(np.uint64)),
        words.counts,
    )
    _, unique_line_ids, n_occurrences = np.unique(
        line_hashes + mix64(text_ids.view(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    ratios = [
        *(
            ragged.row_sums(classes == n + 1, sizes, np.int32) / sizes
            for n in range(len(CHARACTER_CLASSES))
        ),
        ragged.row_sums(words.lengths <= SHORT_WORD_BYTES, words.counts, np.int32)
        / words.counts,
        *(
            _count_repeated_ngrams(hashes, line_ids, n, len(lines)) / words.counts
            for n in (1, 3)
        ),
    ]
    # Ratios are more reliable on longer lines, so weight them by word count, up to a cap.
    length_weight = np.log1p(np.minimum(words.counts, 100)) / np.log(101)
    return np.column_stack(
        [
            np.ones(len(lines)),
            length_weight,
            *ratios,
            *(length_weight * np.sqrt(ratio) for ratio in ratios),
            np.log(np.minimum(sizes / words.counts, 50) / 5),
            classes[offsets[:-1]] == 1,
            classes[offsets[1:] - 1] == 3,
            1 - 1 / n_occurrences[unique_line_ids],
        ]
    )


def _count_repeated_ngrams(
    hashes: np.ndarray, line_ids: np.ndarray, n: int, n_lines: int
) -> np.ndarray:
    """Count, for each line, the word n-grams that duplicate an earlier n-gram in that line."""
    ngrams = hash_ngrams(hashes, n).view(np.uint64)
    within_line = line_ids[: len(ngrams)] == line_ids[n - 1 :]
    line_bits = max(n_lines.bit_length(), 1)
    keys = np.sort(
        ngrams[within_line] << line_bits
        | line_ids[: len(ngrams)][within_line].view(np.uint64)
    )
    repeat_line_ids = keys[~ragged.changes(keys)] & ((1 << line_bits) - 1)
    return np.bincount(repeat_line_ids.view(np.int64), minlength=n_lines)
