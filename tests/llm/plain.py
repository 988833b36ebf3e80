"""Synthetic corpora and single-machine reference implementations of the operators, written for clarity."""

import random
import re
import string
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from turnout.sources.tables import create_local_table

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "variant",
        "salt",
        "n_rows",
        "digest",
        "bucket",
        "path",
        "band",
        "pool",
        "place",
    ),
    *(
        "lines",
        "verdict",
        "vector",
        "start",
        "size",
        "count",
        "record",
        "payload",
        "odd.name",
    ),
)

# Null, blank, case-variant, non-ASCII and very long texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "é\u00a0É \x00 \U0001f600",
    "\n\n\n\n\n",
    "x" * 5000,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "doc_id long, text string")
    ).repartition(3)


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "vec_id long, embedding array<double>")
    ).repartition(3)


def random_words(rng, n_words, n_kinds=5000):
    return [f"w{rng.randrange(n_kinds)}" for _ in range(n_words)]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(1, 3)
        )
    return edited


def assign_random_ids(texts, seed=0):
    """Return (id, text) pairs with unique random ids, which may be negative."""
    return list(
        zip(
            random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts)),
            texts,
            strict=True,
        )
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def remove_repeated_windows(sequences, window_size, is_eligible=lambda window: True):
    """Scan the sequences in order and remove items covered by a repeat of an earlier eligible window."""
    seen, deduped = set(), []
    for items in sequences:
        duplicate_indices = set()
        for start in range(len(items) - window_size + 1):
            window = tuple(items[start : start + window_size])
            if window in seen and is_eligible(window):
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        deduped.append(
            [item for index, item in enumerate(items) if index not in duplicate_indices]
        )
    return deduped


def shingles(text, n_words=5):
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def find_components(values_by_id, has_edge):
    """Map each id to a tuple of (smallest id in its connected component, node degree)."""
    neighbors = {node: set() for node in values_by_id}
    for a, b in combinations(values_by_id, 2):
        if has_edge(values_by_id[a], values_by_id[b]):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_ids = {}
    for node in sorted(values_by_id):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = node
                stack += neighbors[current]
    return {node: (component_ids[node], len(neighbors[node])) for node in values_by_id}


def normalize_vector(vector, dimension):
    """Return the zero-padded unit vector, or None if the input is missing, all zeros or non-finite."""
    values = np.array(vector or [], float)
    if not (np.isfinite(values).all() and values.any()):
        return None
    values = np.pad(values, (0, dimension - len(values))) / np.abs(values).max()
    return values / np.linalg.norm(values)
