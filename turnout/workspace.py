"""Utilities for the shared folder that stores checkpoints and intermediate tables.

Results that a job reuses are written there, so recovering from a lost executor requires only a
re-read rather than a job restart.
"""

import functools
import io
import logging
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from turnout.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A function that materializes a DataFrame and returns the stored result.
Store = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)
_lock = threading.RLock()
_shipped_app_ids: set[str] = set()
_checkpoint_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured shared folder and set it as Spark's checkpoint directory.

    In local mode the setting is optional and defaults to a temporary folder that is removed when
    the process exits.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not configured_folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    with _lock:
        folder = configured_folder or _get_temporary_folder().name
        cache_key = (sc.applicationId, folder)
        checkpoint_dir = sc.getCheckpointDir()
        if checkpoint_dir is None or checkpoint_dir != _checkpoint_folders.get(
            cache_key
        ):
            sc.setCheckpointDir(folder)
            _checkpoint_folders[cache_key] = sc.getCheckpointDir()
    return folder


@functools.cache
def _get_temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="turnout-", ignore_cleanup_errors=True)


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output: str | None, output_name: str
) -> str:
    """Return ``output`` if provided; otherwise generate, log and return a new path in the shared folder."""
    if output:
        return output
    folder = new_folder_path(spark, output_name)
    _log.warning(
        "No output folder was given, so %s is written to %s", output_name, folder
    )
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and have Spark delete its upstream shuffle files afterwards.

    Otherwise they fill the executors' disks until the next garbage collection.
    """
    return materialize(_with_shuffle_cleanup(frame))


def collect_and_release(frame: DataFrame) -> pa.Table:
    """Collect a small result as an Arrow table and have Spark delete its upstream shuffle files afterwards."""
    return _with_shuffle_cleanup(frame).toArrow()


def _with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    conf = frame.sparkSession.conf
    # A DataFrame captures the value of this setting when it is created.
    with _lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return frame.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch() -> Iterator[Store]:
    """Yield a ``materialize_and_release`` wrapper whose checkpoints are deleted when the ``with`` block exits."""
    checkpoints = []

    def checkpoint_and_track(frame: DataFrame) -> DataFrame:
        checkpoints.append(checkpointed_df := materialize_and_release(frame))
        return checkpointed_df

    try:
        yield checkpoint_and_track
    finally:
        for df in checkpoints:
            rdd = df.unpersist()._jdf.logicalPlan().rdd()
            fs, checkpoint_path = files.resolve_hadoop_path(
                df.sparkSession, rdd.getCheckpointFile().get()
            )
            fs.delete(checkpoint_path, True)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so Python tasks can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        # A package that was imported from an archive has already been shipped with --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_folder_path(spark, package_dir.name)}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)
