"""Tests that line deduplication matches a sequential scan of the corpus."""

import random

from pyspark.sql import functions as F

from tests.llm import plain
from tests.support import parametrize_concurrently, to_sorted_tuples
from turnout.llm.line_dedup import dedup_lines


@parametrize_concurrently("window", [1, 3])
def test_matches_sequential_scan_in_id_order(spark, window):
    rng = random.Random(window)
    texts = [
        "\n".join(rng.choices(["a", "b", "ab", "", " ", "a\r"], k=rng.randrange(12)))
        for _ in range(60)
    ]
    footer_texts = [f"page {n}\nhome\ncontact\nimprint" for n in range(200)]
    long_text = "\n".join(plain.random_words(rng, 30_000, n_kinds=40))
    rows = sorted(
        plain.assign_random_ids(
            [*texts, *footer_texts, long_text, *plain.EDGE_CASE_TEXTS]
        )
    )
    input_lines = [[] if text is None else text.split("\n") for _, text in rows]
    expected_lines = plain.remove_repeated_windows(
        input_lines, window, lambda lines: plain.split_words("".join(lines))
    )

    actual = (
        dedup_lines(plain.documents(spark, rows), window).orderBy("doc_id").collect()
    )
    assert len(actual) == len(rows)
    for row, before, after in zip(actual, input_lines, expected_lines, strict=True):
        assert row.text == ("\n".join(after) if before else None)
        assert (row.n_lines, row.n_removed) == (len(before), len(before) - len(after))
        boundaries = [boundary for span in row.removed for boundary in span]
        assert boundaries == sorted(set(boundaries))
        assert [row[name] for name in plain.CONFLICTING_COLUMNS] == list(
            plain.CONFLICTING_COLUMNS
        )


def test_windows_with_different_line_breaks_are_not_duplicates(spark):
    rows = [(1, "ab\nc\nd"), (2, "a\nbc\nd"), (3, "ab\nc\nd")]
    assert to_sorted_tuples(
        dedup_lines(plain.documents(spark, rows)).select("doc_id", "n_removed")
    ) == [(1, 0), (2, 0), (3, 3)]


def test_handles_duplicate_rows_null_ids_and_output_column_collisions(spark):
    text = "a\nb\nc"
    rows = [(None, text), (1, text), (1, text), (2, f"{text}\nd"), (2, "w\nx\ny\nz")]
    docs = plain.documents(spark, rows).withColumn("n_removed", F.lit("mine"))
    assert to_sorted_tuples(
        dedup_lines(docs).select("doc_id", "text", "n_removed")
    ) == [
        (1, text, 0),
        (1, text, 0),
        (2, "d", 3),
        (2, "w\nx\ny\nz", 0),
        (None, text, 0),
    ]


def test_empty_input_returns_empty_output(spark):
    assert dedup_lines(plain.documents(spark, [])).collect() == []
