"""Streaming jobs for school and student registrations. Batch cost scales with changed rows, not table size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.rollups import roll_up
from turnout.sources.directory import Directory
from turnout.sources.keyed_table import KeyedTable
from turnout.sources.tables import read_table, stream_table
from turnout.streaming.feeds import StreamingTable, start
from turnout.workspace import materialize, resolve_output_folder, ship_package

_STATE_COUNT_COLUMNS = ("n_teachers", "n_schools", "n_students", "n_engaged")


def start_student_counts_stream(
    students: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts student and distinct grade counts per teacher into ``<folder>/teachers``.

    Totals are kept in the state store, so a micro-batch never reads the target table. Each
    (teacher, grade) pair is counted on first occurrence, which avoids collecting a teacher's grades into a set.
    """
    schema = (
        "teacher_id bigint, n_students bigint, n_students_done bigint, n_grades bigint"
    )
    teachers_table = KeyedTable(
        students.sparkSession, f"{folder}/teachers", schema, ["teacher_id"]
    )
    new_grades = _deduplicate_stream(students.select("teacher_id", "grade"))
    totals = roll_up(
        students.unionByName(new_grades, allowMissingColumns=True),
        "teacher_id",
        n_students=F.count("student_id"),
        n_students_done=F.count("completed_raw"),
        n_grades=F.count("is_new"),
    )
    return StreamingTable(
        start(totals, teachers_table.upsert, folder, every), teachers_table
    )


def start_state_engagement_stream(
    teachers: DataFrame,
    schools: DataFrame,
    students: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingTable:
    """Start a stream that upserts registration and engaged-teacher counts per state into ``<folder>/states``.

    ``teachers`` is static, and the first run builds a teacher-to-state lookup ``Directory`` from it.
    Each micro-batch aggregates by teacher, looks up only those teachers, and increments the totals
    for their states. The state store tracks which teachers are already engaged.
    """
    teacher_states = teachers.filter("state IS NOT NULL").select("teacher_id", "state")
    state_lookup = Directory.open_or_build(
        teacher_states, "teacher_id", f"{folder}/teacher_states"
    )
    counts_schema = ", ".join(f"{name} bigint" for name in _STATE_COUNT_COLUMNS)
    states_schema = f"state string, {counts_schema}, engagement_rate double"
    states_table = KeyedTable(
        teachers.sparkSession, f"{folder}/states", states_schema, ["state"]
    )

    def increment_totals(increments: DataFrame, version: int) -> None:
        totals = states_table.plus(
            increments.select("state", *_STATE_COUNT_COLUMNS), version
        )
        states_table.upsert(
            totals.withColumn(
                "engagement_rate", F.try_divide("n_engaged", "n_teachers")
            ),
            version,
        )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        count_columns = {
            "n_schools": "school_id",
            "n_students": "student_id",
            "n_engaged": "is_new",
        }
        increments = roll_up(
            batch_df,
            "teacher_id",
            **{name: F.count(column) for name, column in count_columns.items()},
        )
        increment_totals(
            state_lookup.join(materialize(increments)).withColumn(
                "n_teachers", F.lit(0)
            ),
            version,
        )

    if states_table.next_version() == 0:
        increment_totals(
            teacher_states.withColumns(
                {c: F.lit(int(c == "n_teachers")) for c in _STATE_COUNT_COLUMNS}
            ),
            0,
        )
    combined = schools.unionByName(students, allowMissingColumns=True).select(
        "teacher_id", "school_id", "student_id"
    )
    registered = combined.filter("coalesce(school_id, student_id) IS NOT NULL")
    events = registered.unionByName(
        _deduplicate_stream(registered.select("teacher_id")), allowMissingColumns=True
    )
    return StreamingTable(start(events, upsert_batch, folder, every), states_table)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop rows with nulls and emit each distinct row, flagged ``is_new``, in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` shuffles every row, so each Arrow batch is deduplicated first to
    reduce the shuffle for bulk uploads.
    """
    ship_package(stream_df.sparkSession)

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        stream_df.dropna()
        .mapInArrow(dedupe_batches, stream_df.schema)
        .dropDuplicates()
        .withColumn("is_new", F.lit(True))
    )


def stream_student_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available student files into a table of counts per teacher."""
    students = stream_table(spark, data_dir, "students")
    return start_student_counts_stream(
        students, resolve_output_folder(spark, output, "students"), every
    ).result()


def stream_state_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the available school and student files into a table of engagement by state."""
    streams = [stream_table(spark, data_dir, name) for name in ("schools", "students")]
    teachers = read_table(spark, data_dir, "teachers")
    folder = resolve_output_folder(spark, output, "states")
    return start_state_engagement_stream(teachers, *streams, folder, every).result()
