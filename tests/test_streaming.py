"""Tests that streaming results match batch results across micro-batches, restarts and a replayed batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_same_table,
    run_sql,
    to_sorted_tuples,
    write_rows,
)
from turnout.learners.predictor import Predictor
from turnout.operators.profiles import get_latest_messages
from turnout.plans import engagement_sql
from turnout.plans.signups import score_new_signups, train_predictor
from turnout.sources import directory
from turnout.sources.keyed_table import KeyedTable
from turnout.sources.tables import read_table, stream_table
from turnout.streaming import (
    feeds,
    messages,
    monitoring,
    registrations,
    stored_tables_sql,
)

N_INCREMENTS = 3


def run_incrementally(run, source_dir, streamed_tables, landing_dir, monkeypatch):
    """Write ``streamed_tables`` in increments, running the job after each. The second run fails before commit."""
    landing_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{source_dir}/teachers.parquet"),
        landing_dir / "teachers.parquet",
    )
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes, version):
        original_upsert(table, changes, version)
        raise InterruptedError("stopped before the batch was committed")

    for increment in range(N_INCREMENTS):
        for name in streamed_tables:
            rows = pq.read_table(f"{source_dir}/{name}.parquet")
            folder = landing_dir / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            pq.write_table(
                rows[increment::N_INCREMENTS], folder / f"{increment}.parquet"
            )
        if increment == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(KeyedTable, "upsert", upsert_then_fail)
                run(str(landing_dir))
        else:
            result = run(str(landing_dir))
    return result


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    [
        (
            registrations.stream_student_rollup,
            ["students"],
            engagement_sql.STUDENT_ROLLUP,
        ),
        (
            registrations.stream_state_profile,
            ["schools", "students"],
            stored_tables_sql.STATE_ENGAGEMENT,
        ),
        (
            messages.stream_signup_counts,
            ["signup_feed"],
            stored_tables_sql.DAILY_COUNTS,
        ),
        (
            monitoring.stream_model_monitor,
            ["score_log"],
            stored_tables_sql.WEEKLY_METRICS,
        ),
    ],
    ids=["students", "states", "days", "weeks"],
)
def test_counts_survive_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, job, streamed, statement
):
    def run(folder):
        return job(spark, folder, str(tmp_path / "out"))

    result = run_incrementally(run, awkward_dir, streamed, tmp_path / "in", monkeypatch)
    assert_same_table(result, run_sql(awkward_dir, statement))


def test_deduplicates_redelivered_messages_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "signup_feed.parquet").mkdir()
    feed = pq.read_table(f"{awkward_dir}/signup_feed.parquet")
    for batch_id, rows in enumerate([feed[:60], feed, feed[30:]]):
        pq.write_table(rows, tmp_path / f"signup_feed.parquet/{batch_id}.parquet")
    stream_df = stream_table(spark, str(tmp_path), "signup_feed", files_per_batch=1)
    counts = messages.start_daily_counts_stream(stream_df, str(tmp_path / "out"))
    assert_same_table(
        counts.result(), run_sql(awkward_dir, stored_tables_sql.DAILY_COUNTS)
    )
    assert counts.table.next_version() == 4


def test_scores_use_original_model_and_latest_message_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    train_predictor(spark, awkward_dir, model_dir, "decision_tree")
    latest_df = get_latest_messages(read_table(spark, awkward_dir, "signup_feed"))
    columns = ("teacher_id", "message_id", "sent_at", "score", "prediction")
    expected = (
        Predictor.load(spark, model_dir)
        .score(latest_df, "teacher_id")
        .select(*columns)
        .toArrow()
    )

    def run(folder):
        result = messages.stream_score_signups(
            spark, folder, f"{tmp_path}/out", model_folder=model_dir
        )
        Path(model_dir, "manifest.json").write_text("")
        return result

    result = run_incrementally(
        run, awkward_dir, ["signup_feed"], tmp_path / "in", monkeypatch
    )
    assert_same_table(result, expected)


def test_default_streaming_scores_match_batch_scores(spark, awkward_dir):
    expected = score_new_signups(spark, awkward_dir).drop("state")
    streamed_df = messages.stream_score_signups(spark, awkward_dir)
    new_signups_df = streamed_df.join(
        read_table(spark, awkward_dir, "teachers"), "teacher_id", "left_anti"
    )
    assert_same_table(new_signups_df.select(expected.columns), expected)


@pytest.mark.parametrize(
    ("job", "stored", "changed_row"),
    [
        (registrations.stream_student_rollup, "teachers", (7, 2, 0, 2)),
        (
            registrations.stream_state_profile,
            "teacher_states",
            ("S1", 20, 0, 21, 20, 1.0),
        ),
    ],
    ids=["students", "states"],
)
def test_single_row_batch_reads_only_matching_bucket_files(
    spark, tmp_path, monkeypatch, job, stored, changed_row
):
    monkeypatch.setattr(directory, "BUCKET_ROWS", 10)
    landing_dir = write_rows(
        tmp_path / "in",
        teachers=[(n, f"S{n % 2}", None, None, None) for n in range(40)],
    )
    Path(landing_dir, "students.parquet").mkdir()

    def ingest_batch(name, rows):
        pq.write_table(
            arrow_table("students", rows),
            f"{landing_dir}/students.parquet/{name}.parquet",
        )
        return job(spark, landing_dir, str(tmp_path / "out"))

    ingest_batch("many", [(n, n, "first", None) for n in range(40)])
    files = list((tmp_path / "out" / stored).rglob("*.parquet"))
    matching = [
        path
        for path in files
        if "_bucket" in str(path) and 7 in pq.read_table(path)["teacher_id"].to_pylist()
    ]
    backups = {path: path.read_bytes() for path in files if path not in matching}
    for path in backups:
        path.write_bytes(b"spoiled on purpose, so that reading it fails")
    result = ingest_batch("one", [(99, 7, "second", None)])
    for path, content in backups.items():
        path.write_bytes(content)
    assert backups and changed_row in to_sorted_tuples(result)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    monitoring.stream_model_monitor(spark, awkward_dir, str(tmp_path))
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()
    assert [spark.conf.get(name, None) for name in feeds.STATE_SETTINGS] == [None, None]


def test_states_are_listed_before_any_registration_arrives(spark, tmp_path):
    folder = write_rows(
        tmp_path, teachers=[(1, "AA", None, None, None), (2, None, None, None, None)]
    )
    assert to_sorted_tuples(registrations.stream_state_profile(spark, folder)) == [
        ("AA", 1, 0, 0, 0, 0.0)
    ]
