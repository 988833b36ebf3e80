"""Deduplicate sequences of consecutive lines across the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm import corpus
from turnout.llm.skew import salted_join
from turnout.operators.lookup import digest
from turnout.workspace import materialize


def dedup_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove every sequence of ``window`` consecutive lines that duplicates an earlier one.

    Occurrences are ordered by ``doc_id``, then line number. Windows overlap and are evaluated on
    the original text. Lines are split on line feeds and compared without normalization, using a
    128-bit hash. Duplicate detection shuffles only hashes; texts are shuffled once, to join them
    with the spans to remove.

    Returns every input row with its deduplicated ``text``, plus ``n_lines``, ``n_removed`` and
    ``removed``, the merged ``[start, end)`` spans of line numbers. Existing columns with those
    names are overwritten; other columns pass through.

    A null text stays null and has no lines. Rows with a null ``doc_id`` and all-blank windows are
    excluded from matching. Duplicate rows count as one document and get the same result; different
    texts with the same id are ordered by text hash.
    """
    if window < 1:
        raise ValueError("A window holds at least one line.")
    duplicates = _find_duplicate_windows(
        materialize(_windows(corpus.select_texts(documents), window))
    )
    starts = duplicates.groupBy("place.doc_id", "place.variant").agg(
        F.sort_array(F.collect_set("place.line")).alias("starts")
    )
    spans = starts.select(
        *corpus.DOCUMENT_KEY_COLUMNS,
        _merge_spans(F.col("starts"), window).alias("removed"),
    )
    with_spans = corpus.wrap(documents).join(spans, corpus.DOCUMENT_KEY_COLUMNS, "left")
    with_spans = with_spans.select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
    lines, removed = F.col("lines"), F.col("removed")
    return corpus.unwrap(
        with_spans,
        text=F.array_join(_mask_lines_in_spans(lines, removed), "\n"),
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)),
        n_removed=F.aggregate(
            removed, F.lit(0), lambda total, span: total + span["end"] - span["start"]
        ),
        removed=removed,
    )


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the position and hash of every non-blank window."""
    split = texts.dropna().select(
        *corpus.DOCUMENT_KEY_COLUMNS, F.split("text", "\n").alias("lines")
    )
    n_windows = F.greatest(F.array_size("lines") - window + 1, F.lit(0))
    shifted = [
        F.slice("lines", offset + 1, n_windows).alias(f"line_{offset}")
        for offset in range(window)
    ]
    windows = split.select(
        *corpus.DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.arrays_zip(*shifted)).alias("line", "window"),
    )
    content = F.concat(*(f"window.line_{offset}" for offset in range(window)))
    hashes = [value.alias(name) for name, value in digest("window").items()]
    return windows.filter(content.rlike(r"\S")).select(
        F.struct(*corpus.DOCUMENT_KEY_COLUMNS, "line").alias("place"), *hashes
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    hash_columns = windows.drop("place").columns
    groups = windows.groupBy(*hash_columns).agg(
        F.min("place").alias("first"), F.count("*").alias("n_rows")
    )
    return salted_join(
        windows, groups.filter("n_rows > 1"), hash_columns, ["place"]
    ).filter("place > first")


def _merge_spans(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into spans, given their sorted start positions."""
    first_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start - F.get(starts, i - 1) > window)
    )
    last_index = F.array_size(starts) - 1
    last_starts = F.filter(
        starts,
        lambda start, i: (i == last_index) | (F.get(starts, i + 1) - start > window),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda a, b: F.struct(a.alias("start"), (b + window).alias("end")),
    )


def _mask_lines_in_spans(lines: Column, spans: Column) -> Column:
    """Replace the lines inside ``spans`` with null."""

    def build_mask_segment(previous_end: Column, span: Column) -> Column:
        gap = F.array_repeat(F.lit(False), span["start"] - previous_end)
        return F.concat(gap, F.array_repeat(F.lit(True), span["end"] - span["start"]))

    previous_ends = F.slice(F.array_prepend(spans["end"], 0), 1, F.array_size(spans))
    mask = F.flatten(F.zip_with(previous_ends, spans, build_mask_segment))
    return F.zip_with(
        lines, mask, lambda line, is_masked: F.when(is_masked, None).otherwise(line)
    )
