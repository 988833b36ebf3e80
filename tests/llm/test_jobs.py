"""Integration tests for the jobs and the corpus pipeline on the sample tables."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import plain
from tests.support import parametrize_concurrently, assert_same_table, to_sorted_tuples
from turnout.llm import jobs, jobs_sql
from turnout.llm.corpus import read_corpus_table
from turnout.sources.tables import create_local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@parametrize_concurrently(
    ("job", "statement"),
    [
        (jobs.deduplicated_lines, jobs_sql.DEDUPLICATED_LINES),
        (jobs.deduplicated_substrings, jobs_sql.DEDUPLICATED_SUBSTRINGS),
        (jobs.near_duplicate_documents, jobs_sql.NEAR_DUPLICATE_DOCUMENTS),
        (jobs.archived_pages, jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["lines", "substrings", "shingles", "archives"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(statement))
    assert_same_table(job(spark, sample_dir), expected)


def test_quality_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    scored_df = jobs.quality_scores(spark, sample_dir)
    held_out = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() > 0.85
    ).all()

    flipped = F.when(
        F.col("doc_id").isin(held_out.doc_id.tolist()), 1 - F.col("quality")
    )
    labels_df.withColumn("quality", flipped.otherwise(F.col("quality"))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert to_sorted_tuples(
        jobs.quality_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(scored_df)


def test_nearest_neighbor_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors = np.argsort(-(vectors @ vectors.T) + 9 * np.eye(len(ids)))[:, :5]
    expected = {
        (ids[row], ids[neighbor])
        for row in np.flatnonzero(ids % 50 == 0)
        for neighbor in neighbors[row]
    }
    actual = set(
        to_sorted_tuples(
            jobs.nearest_embeddings(spark, sample_dir).select("query_id", "vec_id")
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_pipeline_applies_every_stage_to_edge_case_documents(
    spark, sample_dir, tmp_path
):
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    edge_case_rows = [
        (-n, text, None, None, None) for n, text in enumerate(plain.EDGE_CASE_TEXTS, 1)
    ]
    duplicates_df = sample_df.where("doc_id < 20")
    null_id_df = duplicates_df.withColumn("doc_id", F.lit(None))
    docs = (
        sample_df.union(duplicates_df)
        .union(null_id_df)
        .union(create_local_table(spark, edge_case_rows, DOCUMENTS_SCHEMA))
    )
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 9 > 0, F.col("lang")))
    passthrough_columns = dict.fromkeys(
        ("score", "n_removed", "component_id", "n_tokens", "domain"), F.lit("mine")
    )
    docs = plain.with_conflicting_columns(docs.withColumns(passthrough_columns))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{sample_dir}/labels.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").toPandas()
    outputs = [
        pq.read_table(f"{tmp_path}/out/{name}").to_pandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for pdf in outputs:
        assert list(pdf.columns) == docs.columns and (
            pdf[list(passthrough_columns)] == "mine"
        ).all(axis=None)
    filtered, line_deduped, doc_deduped, mixed = (
        dict(sorted(pdf[["doc_id", "text"]].dropna().values.tolist()))
        for pdf in outputs
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    assert (labels.doc_id.isin(filtered) == labels.quality).mean() > 0.93
    expected_lines = plain.remove_repeated_windows(
        [text.split("\n") for text in filtered.values()],
        3,
        lambda window: "".join(window).strip(),
    )
    assert (
        line_deduped
        == {
            doc_id: "\n".join(lines)
            for doc_id, lines in zip(filtered, expected_lines, strict=True)
            if lines
        }
        != filtered
    )
    assert (outputs[1].text.str.len() == outputs[1].n_chars)[
        outputs[1].doc_id >= 0
    ].all()
    shingles = {doc_id: plain.shingles(text) for doc_id, text in line_deduped.items()}
    components = plain.find_components(
        shingles, lambda a, b: 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    assert (
        set(doc_deduped)
        == {min_id for min_id, _ in components.values()}
        < set(line_deduped)
    )
    assert outputs[2].doc_id.is_unique
    assert mixed.items() < doc_deduped.items() and set(chunks.doc_id) == set(mixed)
    assert (
        0.75 < len("".join(mixed.values())) / len("".join(doc_deduped.values())) < 0.9
    )


@parametrize_concurrently("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_empty_output_for_empty_input(spark, small_dir, stage):
    assert (
        stage(
            spark, create_local_table(spark, [], DOCUMENTS_SCHEMA), small_dir
        ).collect()
        == []
    )
