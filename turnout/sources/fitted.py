"""Persistence for fitted preprocessing steps and models.

A fitted object is a dataclass. Its DataFrames are stored as Parquet tables, its MLlib models in
MLlib's format and everything else in one JSON manifest, so loading never executes stored code. The
manifest is truncated first and written last, so a partial save is never treated as complete.
"""

import dataclasses
import hashlib
import importlib
import itertools
import json
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnout.sources import files
from turnout.sources.tables import write_table

_MANIFEST = "manifest.json"
_PACKAGE = __name__.partition(".")[0]


@dataclasses.dataclass(frozen=True)
class CheckpointStore:
    """Persists results across restarts, each under a hash of its key's ``repr``."""

    spark: SparkSession
    folder: str

    def keep(self, key: object, result: Any) -> None:
        """Save ``result`` under ``key``."""
        save_fitted(self.spark, result, self._path(key))

    def recall(self, key: object) -> Any:
        """Load the result saved under ``key``, or return ``None`` if there is none."""
        return (
            load_fitted(self.spark, self._path(key))
            if is_saved(self.spark, self._path(key))
            else None
        )

    def everything(self) -> list:
        """Load all saved results."""
        paths = files.glob_paths(self.spark, self.folder, "*")
        return [
            load_fitted(self.spark, path)
            for path in paths
            if is_saved(self.spark, path)
        ]

    def _path(self, key: object) -> str:
        return f"{self.folder}/{hashlib.sha256(repr(key).encode()).hexdigest()[:20]}"


def save_fitted(spark: SparkSession, fitted: Any, folder: str) -> None:
    """Save ``fitted`` to ``folder``, overwriting any previous save."""
    artifact_ids = itertools.count()

    def encode(value: Any) -> Any:
        if isinstance(value, DataFrame):
            name = f"table-{next(artifact_ids)}"
            write_table(value, f"{folder}/{name}")
            return {"$table": name, "schema": value.schema.json()}
        if isinstance(value, Transformer):
            name = f"mllib-{next(artifact_ids)}"
            PipelineModel([value]).write().overwrite().save(f"{folder}/{name}")
            return {"$mllib": name}
        if isinstance(value, np.ndarray):
            return {
                "$array": value.ravel().tolist(),
                "type": value.dtype.name,
                "shape": value.shape,
            }
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: getattr(value, field.name)
                for field in dataclasses.fields(value)
            }
            return {
                "$class": f"{type(value).__module__}:{type(value).__name__}",
                "fields": fields,
            }
        raise TypeError(f"Cannot save a value of type {type(value).__name__}.")

    mark_unfinished(spark, folder)
    manifest = json.dumps(fitted, default=encode)
    files.write_bytes(spark, f"{folder}/{_MANIFEST}", f"{manifest}\n".encode())


def mark_unfinished(spark: SparkSession, folder: str) -> None:
    """Invalidate any previous save in ``folder`` by truncating its manifest."""
    files.write_bytes(spark, f"{folder}/{_MANIFEST}", b"")


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a complete save."""
    path = f"{folder}/{_MANIFEST}"
    return files.exists(spark, path) and files.read_bytes(spark, path).endswith(b"\n")


def load_fitted(spark: SparkSession, folder: str) -> Any:
    """Load the object that ``save_fitted`` wrote to ``folder``."""

    def decode(value: dict) -> Any:
        if "$table" in value:
            schema = StructType.fromJson(json.loads(value["schema"]))
            path = files.escape_glob(f"{folder}/{value['$table']}")
            return spark.read.schema(schema).parquet(path)
        if "$mllib" in value:
            return PipelineModel.load(f"{folder}/{value['$mllib']}").stages[0]
        if "$array" in value:
            return np.array(value["$array"], value["type"]).reshape(value["shape"])
        if "$class" in value:
            return _resolve_package_dataclass(value["$class"])(**value["fields"])
        return value

    if not is_saved(spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished save.")
    return json.loads(
        files.read_bytes(spark, f"{folder}/{_MANIFEST}"), object_hook=decode
    )


def _resolve_package_dataclass(class_path: str) -> type:
    module, _, name = class_path.partition(":")
    if module.partition(".")[0] == _PACKAGE:
        resolved_class = getattr(importlib.import_module(module), name, None)
        if dataclasses.is_dataclass(resolved_class):
            return resolved_class
    raise ValueError(f"{class_path} is not a fitted object of this package.")
