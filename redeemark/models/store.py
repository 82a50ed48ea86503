"""Versioned model storage. Each save creates a new version, so a model never changes during a scoring job."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from redeemark.models.dump import dump_ensemble, read_ensemble
from redeemark.models.trees import Ensemble
from redeemark.schemas import MODEL_TREES
from redeemark.sources import files
from redeemark.sources.logs import read_raw_table
from redeemark.sources.tables import PartitionedTable


class ModelStore:
    """A directory of model versions, each a table of tree dumps with the ordered feature names as metadata."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self._spark = spark
        self.versions = PartitionedTable(spark, f"{model_dir}/model", MODEL_TREES)

    def save(
        self,
        model: Ensemble,
        extra_metadata: Mapping[str, Any] | None = None,
        version: int | None = None,
    ) -> int:
        """Save the model, by default as the next version, and return the version number."""
        metadata = {
            **(extra_metadata or {}),
            "inputs": model.inputs,
            "base_score": model.base_score,
        }
        return self.versions.write(
            dump_ensemble(self._spark, model).coalesce(1), version, metadata
        )

    def trees(self) -> DataFrame:
        """Return the tree dumps of the latest version."""
        return self.versions.read([self.versions.latest()])

    def load(self, version: int | None = None) -> Ensemble:
        """Load a model version, by default the latest."""
        version = self.versions.latest() if version is None else version
        metadata = self.versions.about(version)
        return read_ensemble(
            self.versions.read([version]), metadata["inputs"], metadata["base_score"]
        )


def load_tree_dumps(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the tree dumps of the model that :func:`load_stored_model` loads."""
    if _is_model_store(spark, model_dir):
        return ModelStore(spark, model_dir).trees()
    return read_raw_table(spark, model_dir or data_dir, "model_trees")


def load_stored_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Ensemble:
    """Load the latest model saved in ``model_dir``.

    Falls back to the ``model_trees`` table in ``model_dir``, or in ``data_dir`` if no ``model_dir`` is given.
    """
    if _is_model_store(spark, model_dir):
        return ModelStore(spark, model_dir).load()
    return read_ensemble(load_tree_dumps(spark, data_dir, model_dir))


def _is_model_store(spark: SparkSession, model_dir: str | None) -> bool:
    if model_dir is None:
        return False
    return files.exists(spark, f"{model_dir}/model") or not files.exists(
        spark, f"{model_dir}/model_trees.parquet"
    )
