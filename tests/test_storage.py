"""Tests for export folders, table upserts, model persistence and the shared folder."""

import gzip
import json
import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import settings, to_sorted_tuples
from turnout import workspace
from turnout.sources.fitted import is_saved, load_fitted, save_fitted
from turnout.sources.keyed_table import KeyedTable
from turnout.sources.tables import read_table, create_local_table

# Synthetic exports; the third line of teachers.csv is deliberately malformed.
EXPORTS = {
    "teachers.csv": '\N{BYTE ORDER MARK}UF;IDProfessor;Municipio\r\nNA;1;"São; X"\r\nAA;x;Y\r\n',
    "schools/1.csv": "IDEscola;IDProfessor;DataConclusaoCadastro\n5;1;\n",
    "schools/2.csv": "\nDataConclusaoCadastro;IDProfessor;IDEscola\ndone;1;6",
    "schools/._1.csv": "left behind by a file manager",
    "schools/notes.txt": "not an export",
    "students.csv": "IDAluno;IDProfessor;Serie;DataConclusaoCadastro\n",
}


def write_folder(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def test_upsert_handles_replays_snapshots_and_incomplete_writes(spark, tmp_path):
    schema = "k string, age int, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], ["age"], snapshot_every=2)
    batches = [
        [("a", 5, 0), (None, 1, 0)],
        [("a", 4, 1)],
        [(None, 1, 2)],
        [("b", None, 3)],
    ]
    for version in (0, 1, 2, 2, 3):
        table.upsert(create_local_table(spark, batches[version], schema), version)
    create_local_table(spark, [("a", 9, 9)], schema).write.parquet(
        f"{tmp_path}/changes-0000000004"
    )
    assert (tmp_path / "snapshot-0000000002").exists()
    assert to_sorted_tuples(table.read()) == [("a", 5, 0), ("b", None, 3), (None, 1, 2)]
    assert to_sorted_tuples(table.read(1)) == [("a", 5, 0), (None, 1, 0)]
    assert table.next_version() == 4


def test_partial_save_is_not_loaded(spark, tmp_path):
    save_fitted(spark, [1], str(tmp_path))
    with pytest.raises(TypeError):
        save_fitted(spark, [2, object()], str(tmp_path))
    assert not is_saved(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_fitted(spark, str(tmp_path))


def test_load_rejects_manifest_referencing_external_code(spark, tmp_path):
    (tmp_path / "manifest.json").write_text(
        json.dumps({"$class": "os:getcwd", "fields": {}}) + "\n"
    )
    with pytest.raises(ValueError, match="not a fitted object"):
        load_fitted(spark, str(tmp_path))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    workspace.materialize(spark.range(3))
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - before) == 1
    assert workspace.new_folder_path(spark, "anything").startswith(checkpoint_dir)


def test_materialize_picks_up_checkpoint_dir_changes(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        spark.builder.config("spark.checkpoint.dir", str(tmp_path)).getOrCreate()
        materialized_df = workspace.materialize(spark.range(3))
    finally:
        spark.builder.config("spark.checkpoint.dir", original_dir).getOrCreate()
    workspace.materialize(materialized_df)
    assert len(list(tmp_path.glob("*/rdd-*"))) == 1


def test_materialized_result_is_readable_after_shuffle_cleanup(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    before = list_shuffle_files()
    deadline = time.monotonic() + 10
    shuffled_df = spark.range(100).repartition(3)
    materialized_df = workspace.materialize_and_release(shuffled_df)
    while list_shuffle_files() - before:
        assert time.monotonic() < deadline
        time.sleep(0.05)
    assert materialized_df.count() == 100
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
